"""As-of rates, price shares and the battery rule against plain Python on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from gridledger.operators import finance, scenarios

START = dt.datetime(2025, 1, 1)
SLOT = dt.timedelta(minutes=30)
KEYS = ["site_id", "scenario_name", "comparison_basis"]


def test_rates_in_force_over_many_days(spark):
    rng = random.Random(5)
    slots = [(site, START + i * SLOT, START + (i + 1) * SLOT) for site in (1, 2, 3) for i in range(500) if rng.random() < 0.4]
    rates = []
    for site, direction in [(1, "import"), (1, "export"), (2, "import")]:
        for _ in range(40):
            starts = START + rng.randrange(-200, 500) * SLOT
            ends = rng.choice([None, starts + rng.randrange(1, 300) * SLOT])
            rates += [(site, direction, starts, ends, rng.choice([None, 10.0, rng.random()]), f"T{len(rates) + i}") for i in range(rng.choice([1, 2]))]
    found = finance.asof_rates(
        spark.createDataFrame(slots, "site_id long, settlement_start_utc timestamp, settlement_end_utc timestamp"),
        spark.createDataFrame(rates, "site_id long, direction string, valid_from timestamp, valid_to timestamp, value_inc_vat double, tariff_code string"))

    def expected(site, begins, ends, direction):
        known = [r for r in rates if r[0] == site and r[1] == direction and r[2] <= begins]
        last = max(known, default=None, key=lambda r: (r[2], r[3] or dt.datetime.max, -1 if r[4] is None else r[4], r[5]))
        return last[4:] if last and (last[3] is None or last[3] >= ends) else (None, None)

    rows = {(r.site_id, r.settlement_start_utc, r.settlement_end_utc): r for r in found.collect()}
    assert len(rows) == len(slots)
    for slot in slots:
        for direction in ("import", "export"):
            row = rows[slot]
            assert (row[f"{direction}_rate_p_per_kwh"], row[f"{direction}_tariff_code"]) == expected(*slot, direction)


@pytest.fixture(scope="module")
def priced():
    rng = random.Random(8)
    return [(site, name, basis, START + i * SLOT, rng.random() * 2, rng.random() * 2, rng.choice([5.0, 30.0, rng.random() * 40]),
             rng.choice([5.0, 10.0, 15.0]), rng.random() < 0.9)
            for site in (1, 2) for name in "ab" for basis in ("year", "launch") for i in range(150 if basis == "year" else 60) if rng.random() < 0.9]


def _frame(spark, priced):
    rows = spark.createDataFrame(priced, "site_id long, scenario_name string, comparison_basis string, settlement_start_utc timestamp, "
                                 "generation_kwh double, household_demand_kwh double, import_rate_p_per_kwh double, export_rate_p_per_kwh double, _priced boolean")
    return rows.selectExpr("*", "settlement_start_utc + INTERVAL 30 MINUTES AS settlement_end_utc")


def _groups(priced):
    groups = defaultdict(list)
    for row in priced:
        if row[-1]:
            groups[row[:3]].append(row[3:-1])
    return groups


def test_shares_of_cheap_import_and_dear_export(spark, priced):
    found = scenarios.bucket_shares(_frame(spark, priced), KEYS, "household_demand_kwh", "generation_kwh").collect()
    assert len(found) == len(_groups(priced))
    for row in found:
        _, made, used, bought_at, sold_at = map(np.array, zip(*_groups(priced)[tuple(row[:3])]))
        cheap, dear = bought_at <= np.percentile(bought_at, 25), sold_at >= np.percentile(sold_at, 75)
        assert row.cheap_import_percentage == pytest.approx(100 * used[cheap].sum() / used.sum(), abs=1e-4)
        assert row.high_value_export_percentage == pytest.approx(100 * made[dear].sum() / made.sum(), abs=1e-4)


def test_battery_moves_one_half_hour_after_the_other(spark, priced):
    # Site 2 may neither buy for the battery nor sell from it.
    terms = {1: (8.0, 25.0, 75.0, 9.0, 2.0, 4.0, 0.8, 0.5, True, True), 2: (5.0, 0.0, 100.0, 0.0, 3.0, 3.0, 0.95, 0.95, False, False)}
    batteries = spark.createDataFrame([(s, *t) for s, t in terms.items()], "site_id long, usable_capacity_kwh double, minimum_soc_percent double, "
                                      "maximum_soc_percent double, initial_soc_kwh double, charge_kw double, discharge_kw double, eta_c double, "
                                      "eta_d double, grid_charging_allowed boolean, battery_export_allowed boolean")
    found = {tuple(r[:4]): r[4:] for r in scenarios.battery_dispatch(_frame(spark, priced), batteries).collect()}
    assert len(found) == sum(map(len, _groups(priced).values()))
    for group, rows in _groups(priced).items():
        size, low, high, soc, charge_kw, discharge_kw, eta_in, eta_out, may_buy, may_sell = terms[group[0]]
        low, high = size * low / 100, size * high / 100
        soc = min(max(soc, low), high)
        buy_rates, sell_rates = [r[3] for r in rows], [r[4] for r in rows]
        for at, made, used, buy_rate, sell_rate in sorted(rows):
            spare, needed, grid, exported, total = max(made - used, 0), max(used - made, 0), 0.0, 0.0, 0.0
            if spare > 0:
                total = min(spare * eta_in, charge_kw / 2, high - soc)
                soc, spare = soc + total, spare - total / eta_in
            if needed > 0 and buy_rate >= np.percentile(buy_rates, 75):
                drawn = min(discharge_kw / 2, soc - low, needed / eta_out)
                soc, needed, total = soc - drawn, needed - drawn * eta_out, total + drawn
            if may_buy and buy_rate <= np.percentile(buy_rates, 25) and spare <= 1e-12:
                grid = min(charge_kw / 2, high - soc)
                soc, total = soc + grid, total + grid
            if may_sell and sell_rate >= np.percentile(sell_rates, 75) and needed <= 1e-12 and grid == 0:
                sold = min(discharge_kw / 2, soc - low)
                soc, exported, total = soc - sold, sold * eta_out, total + sold
            expected = (needed + grid / eta_in, spare + exported, soc, grid, exported, total)
            assert found[(*group, at)] == pytest.approx(expected, abs=2e-6)

"""Battery use, electricity bills, released summaries and weather-adjusted generation by value, on made-up rows."""

from __future__ import annotations

import datetime as dt
import tempfile

import pandas as pd
import pytest

from gridledger.operators import batteries, finance, releases, weather
from gridledger.plans.releases import ReleaseLog
from tests.conftest import SITE_SCHEMA, site_row


def _sites(spark, *rows):
    return spark.createDataFrame(pd.DataFrame([list(r.values()) for r in rows], columns=SITE_SCHEMA.names))


def _at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_battery_use_follows_readings_across_midnight(spark):
    readings = [
        (1, "2025-06-01 22:30", 2.0, "charge", 25.0),      # holds half an hour; 23:30 in London
        (1, "2025-06-01 23:00", 4.0, "discharge", 80.0),   # exactly an hour, over the end of the UTC day; next local date
        (1, "2025-06-02 00:00", None, None, None),         # a reading without values holds a quarter of an hour
        (1, "2025-06-02 00:15", 1.0, "charge", 20.0),      # the next one is 61 minutes away: no time
        (1, "2025-06-02 01:16", 0.0, "idle", 50.0),
        (2, "2025-06-02 01:16", 3.0, "charge", 50.0),      # no battery in the configuration
    ]
    rows = spark.createDataFrame([(s, _at(t), p, d, l) for s, t, p, d, l in readings],
                                 "site_id long, observation_timestamp timestamp, battery_power_kw double, battery_direction string, "
                                 "battery_percentage double")
    sites = _sites(spark, site_row(1), site_row(2, usable_capacity_kwh=0.0))
    first, second = batteries.daily_battery_use(rows, sites).orderBy("date").collect()
    assert first.asDict() == dict(
        site_id=1, date=dt.date(2025, 6, 1), observed_hours=0.5, charged_kwh=1.0, discharged_kwh=0.0, throughput_kwh=1.0,
        equivalent_full_cycles=0.125, lowest_battery_percentage=25.0, mean_battery_percentage=25.0,
        highest_battery_percentage=25.0, peak_charge_kw=2.0, peak_discharge_kw=0.0, hours_at_minimum=0.5, hours_at_maximum=0.0)
    assert second.asDict() == dict(
        site_id=1, date=dt.date(2025, 6, 2), observed_hours=1.25, charged_kwh=0.0, discharged_kwh=4.0, throughput_kwh=4.0,
        equivalent_full_cycles=0.5, lowest_battery_percentage=20.0, mean_battery_percentage=50.0,
        highest_battery_percentage=80.0, peak_charge_kw=1.0, peak_discharge_kw=4.0, hours_at_minimum=0.0, hours_at_maximum=1.0)


def test_bills_use_the_rate_in_force(spark):
    slots = [(1, "2025-05-31 22:30", 1.0, 0.0, 2.0), (1, "2025-05-31 23:00", 2.0, 1.0, 3.0), (1, "2025-06-01 00:00", 1.0, 4.0, 5.0),
             (1, "2025-07-01 12:00", 1.0, 1.0, 1.0)]
    measured = spark.createDataFrame(
        [(s, _at(t), _at(t) + dt.timedelta(minutes=30), i, e, d) for s, t, i, e, d in slots],
        "site_id long, settlement_start_utc timestamp, settlement_end_utc timestamp, grid_import_kwh double, grid_export_kwh double, "
        "household_demand_kwh double")
    rates = spark.createDataFrame(
        [(1, "import", "a", 10.0, _at("2025-05-01"), _at("2025-05-31 23:30")), (1, "import", "b", 20.0, _at("2025-05-31 23:30"), _at("2025-06-02")),
         (1, "export", "x", 5.0, _at("2025-05-01"), _at("2025-05-31 23:45"))],
        "site_id long, direction string, tariff_code string, value_inc_vat double, valid_from timestamp, valid_to timestamp")
    bills = {r.period: tuple(r)[2:] for r in finance.monthly_bills(
        finance.asof_rates(measured, rates), _sites(spark, site_row(1))).collect()}
    # 22:30 UTC is still May in London.  The export rate ends in June, so 4 kWh earn nothing.
    assert bills["2025-05"] == pytest.approx((1, 1, 0.1, 0.0, 0.0, 0.1, 0.2, 0.1, 10.0))
    assert bills["2025-06"] == pytest.approx((2, 2, 0.4, 0.05, 4.0, 0.35, 1.3, 0.95, 40 / 3))
    assert bills["2025-07"] == (1, 0, *[None] * 7)


def test_a_month_is_complete_without_the_hours_that_clocks_skip_or_repeat(spark):
    months = [("Europe/London", "2025-03"), ("Europe/London", "2025-10"), ("Europe/London", "2025-02"),
              ("Australia/Lord_Howe", "2025-04"), ("Asia/Kathmandu", "2025-04")]
    found = releases.wall_clock_half_hours(spark.createDataFrame(months, "timezone string, reporting_month string")).collect()
    assert {(r.timezone, r.reporting_month): r.half_hours for r in found} == {
        months[0]: 31 * 48 - 2, months[1]: 31 * 48 - 2, months[2]: 28 * 48, months[3]: 30 * 48 - 1, months[4]: 30 * 48}


def _summaries(spark, generation: float):
    energy = spark.createDataFrame([(1, "2025-02", generation), (1, "2025-03", 9.0), (2, "2025-02", 5.0), (3, "2025-02", 5.0)],
                                   "site_id long, reporting_month string, generation_kwh double")
    money = spark.createDataFrame([(1, "2025-02", 1.0, 1.234, 2.0, 3.234, 28 * 48), (1, "2025-03", 1.0, 1.0, 2.0, 3.0, 7),
                                   (2, "2025-02", 1.0, 1.0, 2.0, 3.0, 28 * 48)],
                                  "site_id long, period string, generation_kwh double, avoided_import_value double, export_income double, "
                                  "total_financial_benefit double, included_intervals long")
    return releases.summary_releases(energy, money, _sites(spark, site_row(1), site_row(2, timezone="Nowhere")))


def test_only_complete_months_of_valid_sites_are_released(spark):
    found = {(r.site_id, r.reporting_month): r for r in _summaries(spark, 7.26).collect()}
    assert {k: (r.hold_reasons, r.releasable) for k, r in found.items()} == {
        (1, "2025-02"): ([], True), (1, "2025-03"): (["incomplete_month"], False), (2, "2025-02"): (["invalid_site"], False),
        (3, "2025-02"): (["incomplete_month", "invalid_site", "missing_financials"], False)}
    free = found[1, "2025-02"]
    assert (free.generation_kwh, free.avoided_import_value_gbp, free.total_benefit_gbp) == (7.3, 1.23, 3.23)
    assert found[3, "2025-02"].total_benefit_gbp is None


def test_a_summary_goes_out_again_only_with_new_figures(spark):
    log = ReleaseLog(spark, tempfile.mkdtemp(prefix="gridledger-releases-"))
    counts = []
    for generation in (7.0, 7.001, 8.0, 7.0, 7.0):
        log.release(_summaries(spark, generation).filter("releasable"))
        counts.append(log.released().count())
    # Going back to earlier figures is a change too.
    assert counts == [1, 1, 2, 3, 3]


def test_generation_is_judged_by_the_sunshine_of_the_day(spark):
    hours = [("2025-06-01 10:00", 2.0, 500.0), ("2025-06-01 11:00", None, 800.0), ("2025-06-01 12:00", 1.0, None),
             ("2025-06-02 10:00", 2.0, 1000.0), ("2025-06-02 11:00", 1.0, 200.0), ("2025-06-03 10:00", 0.5, 0.0), ("2025-06-04 10:00", 1.0, 1000.0)]
    hourly = spark.createDataFrame([(1, _at(t), g) for t, g, _ in hours], "site_id long, hour_utc timestamp, actual_generation_kwh double")
    observed = spark.createDataFrame([(1, _at(t), s) for t, _, s in hours],
                                     "site_id long, interval_start_utc timestamp, global_horizontal_irradiance_w_m2 double")
    days = weather.weather_adjusted_generation(hourly, observed, _sites(spark, site_row(1))).orderBy("date_utc").collect()
    assert [tuple(d)[2:] for d in days] == [
        (1, 2.0, 2.5, 0.8, 0.5, 160.0), (2, 3.0, 6.0, 0.5, 0.5, 100.0), (1, 0.5, 0.0, None, 0.5, None), (1, 1.0, 5.0, 0.2, 0.5, 40.0)]

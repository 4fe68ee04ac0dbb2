"""Payback, rates in force, the battery rule and payload privacy by value, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from gridledger.functions.text import plant_name
from gridledger.operators import finance, live, payback, scenarios
from tests.conftest import SITE_SCHEMA, site_row


def _sites(spark, *rows):
    return spark.createDataFrame(pd.DataFrame([list(r.values()) for r in rows], columns=SITE_SCHEMA.names))


def test_a_site_that_never_pays_back_keeps_its_projection(spark):
    sites = _sites(spark, site_row(1, installation_cost_gbp=1e6), site_row(2, installation_cost_gbp=5.0))
    months = [(site, "2021-01", dt.date(2021, 1, 31), 6.0, 4.0, 10.0) for site in (1, 2)]
    history = spark.createDataFrame(months, "site_id long, period string, cash_flow_date date, avoided_import_value double, "
                                            "export_income double, total_financial_benefit double")
    events = spark.createDataFrame([], "event_id long, site_id long, event_date date, amount_gbp double, category string")
    flows = payback.project_cash_flows(history, sites, events)
    found = {r.site_id: (r.n, r.last) for r in flows.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("cash_flow_date").alias("last")).collect()}
    # From February 2021 to the last month that ends within 25 years of June 2020: 292 months after the first.
    assert found[1] == (293, dt.date(2045, 5, 31))
    assert found[2] == (2, dt.date(2021, 2, 28))


def test_an_open_rate_needs_no_next_one(spark):
    at = lambda day, hour=0: dt.datetime(2025, 5, day, hour)
    agreements = spark.createDataFrame(
        [(1, "import", "E-1R-P-A", "P", at(1), None), (2, "import", "E-1R-Q-A", "Q", at(1), None), (3, "import", "E-1R-P-A", "P", at(1), at(2))],
        "site_id long, direction string, tariff_code string, product_code string, valid_from timestamp, valid_to timestamp")
    rates = spark.createDataFrame(
        [(1, "import", "E-1R-P-A", 20.0, at(1), None, None), (2, "import", "E-1R-Q-A", 9.0, at(9), at(11), None),
         (2, "import", "E-1R-Q-A", 8.0, at(9), at(11), "NON_DIRECT_DEBIT"), (2, "import", "E-1R-Q-A", 7.0, at(11), None, None),
         (2, "import", "E-1R-Q-A", 1.0, at(20), None, None), (3, "import", "E-1R-P-A", 20.0, at(1), None, None)],
        "site_id long, direction string, tariff_code string, value_inc_vat double, valid_from timestamp, valid_to timestamp, payment_method string")
    found = live.current_and_next_rates(agreements, rates, "2025-05-10 12:00:00").collect()
    assert {r.site_id: (r.current_rate_p_per_kwh, r.next_rate_p_per_kwh, r.next_valid_from) for r in found} == {
        1: (20.0, None, None), 2: (9.0, 7.0, at(11))}


def test_a_gap_between_products_is_no_change(spark):
    at = lambda day: dt.datetime(2025, 5, day)
    fetches = spark.createDataFrame([(1, n, at(n)) for n in range(1, 6)], "site_id long, payload_id long, received_at timestamp")
    agreements = spark.createDataFrame([(1, n, "export", f"a{n}", product, at(1), None) for n, product in ((1, "A"), (3, "B"), (4, "B"), (5, "C"))],
                                       "site_id long, payload_id long, direction string, agreement_id string, product_code string, "
                                       "valid_from timestamp, valid_to timestamp").withColumn("received_at", F.lit(None).cast("timestamp"))
    found = [(r.received_at, r.previous_product_code, r.new_product_code) for r in live.product_changes(fetches, agreements).collect()]
    assert found == [(at(5), "B", "C")]


def test_battery_rule_by_hand(spark):
    at = [dt.datetime(2025, 5, 1, 0, 30 * k) if k < 2 else dt.datetime(2025, 5, 1, k // 2, 30 * (k % 2)) for k in range(4)]
    generation, demand, price = (3.0, 0.0, 0.0, 0.0), (1.0, 1.0, 0.5, 0.0), (20.0, 40.0, 20.0, 10.0)
    rows = [(1, "s", "b", start, start + dt.timedelta(minutes=30), g, d, p, 5.0, True) for start, g, d, p in zip(at, generation, demand, price, strict=True)]
    priced = spark.createDataFrame(rows, "site_id long, scenario_name string, comparison_basis string, settlement_start_utc timestamp, settlement_end_utc timestamp, "
                                         "generation_kwh double, household_demand_kwh double, import_rate_p_per_kwh double, export_rate_p_per_kwh double, _priced boolean")
    found = scenarios.battery_dispatch(priced, scenarios.battery_sites(_sites(spark, site_row(1)))).orderBy("settlement_start_utc").collect()
    # Between 2 and 6 kWh, starting at 4: stores 1 of 2 spare kWh (1 kWh limit, 80 % kept), covers the dear half-hour
    # with 2 kWh at 50 %, buys the mild one, and fills up by 1 kWh in the cheap one.
    assert [(r.adjusted_import_kwh, r.adjusted_export_kwh, r.state_of_charge_kwh, r.grid_charge_kwh, r.throughput_kwh) for r in found] == [
        (0.0, 0.75, 5.0, 0.0, 1.0), (0.0, 0.0, 3.0, 0.0, 2.0), (0.5, 0.0, 3.0, 0.0, 0.0), (1.25, 0.0, 4.0, 1.0, 1.0)]


def test_plant_names(spark):
    titles = ["Barn Roof Plant Reports 2025-03-08", "plant report", "2024-01-01 Barn", None, "  "]
    frame = spark.createDataFrame([(t,) for t in titles], "title string")
    assert [r[0] for r in frame.select(plant_name(F.col("title"))).collect()] == ["Barn Roof", "plant report", "2024-01-01 Barn", None, None]


def test_half_hour_energy_is_summed_without_collecting_flags(spark):
    at = dt.datetime(2025, 5, 1, 9, 0)
    rows = [(1, "Europe/London", None, at + dt.timedelta(minutes=m), pv, out, flags) for m, pv, out, flags in (
        (0, 1.0, 0.25, ["b"]), (25, 2.0, None, ["a", "b"]), (30, 4.0, 5.0, []))]
    screened = spark.createDataFrame(rows, "site_id long, timezone string, _shift long, interval_start timestamp_ntz, pv_yield_kwh double, "
                                           "exported_energy_kwh double, quality_flags array<string>")
    half_hours = finance.settlement_half_hours(screened)
    found = half_hours.orderBy("settlement_start_utc").collect()
    assert [(r.settlement_start_utc.hour, r.generation_kwh, r.export_kwh, r.self_consumed_kwh, r.interval_count, r.quality_flags) for r in found] == [
        (8, 3.0, 0.25, 0.75, 2, ["a", "b"]), (8, 4.0, 5.0, 0.0, 1, [])]
    energy = half_hours.select("site_id", "settlement_start_utc", "settlement_start_local", "generation_kwh", "self_consumed_kwh")
    plan = energy._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "ObjectHashAggregate" not in plan and "SortAggregate" not in plan

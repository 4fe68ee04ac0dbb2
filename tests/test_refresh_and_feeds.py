"""Rate backfill, tariff snapshots, the release gate, feed health and long-form totals, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from gridledger.operators import feeds, intervals, live, rates, weather
from gridledger.operators.workbooks import MEASURES

TARIFF = "site_id long, direction string, tariff_code string"


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2025, 5, day, hour, minute)


def test_missing_rates_are_whole_stretches(spark):
    active = spark.createDataFrame(
        [(1, "import", "A", at(1), at(5)), (1, "import", "A", at(4), None), (1, "export", "B", at(3), at(4)), (2, "import", "A", at(1), None)],
        f"{TARIFF}, valid_from timestamp, valid_to timestamp")
    periods = spark.createDataFrame([(1, at(2), at(9)), (2, at(2), at(3))], "site_id long, period_start timestamp, period_end timestamp")
    known = spark.createDataFrame(
        [(1, "import", "A", 9.0, at(1), at(3)), (1, "import", "A", 9.0, at(1), at(3)), (1, "import", "A", 8.0, at(2), at(3, 12)),
         (1, "import", "A", None, at(4), at(5)), (1, "import", "A", 7.0, at(6), at(7)), (1, "import", "A", 7.0, at(7), at(8)),
         (1, "import", "A", 7.0, at(5), at(5)), (2, "import", "A", 5.0, at(1), None)],
        f"{TARIFF}, value_inc_vat double, valid_from timestamp, valid_to timestamp")
    found = {(r.site_id, r.direction, r.missing_from, r.missing_to, r.missing_hours)
             for r in rates.missing_rate_spans(active, periods, known).collect()}
    assert found == {(1, "import", at(3, 12), at(6), 60.0), (1, "import", at(8), at(9), 24.0), (1, "export", at(3), at(4), 24.0)}


def test_rates_at_every_refresh(spark):
    agreements = spark.createDataFrame(
        [(1, "import", code, code, at(1), at(9), moment) for code in ("A", "B") for moment in (at(2), at(4), at(10))],
        f"{TARIFF}, product_code string, valid_from timestamp, valid_to timestamp, moment timestamp")
    published = spark.createDataFrame(
        [(1, "import", "A", 20.0, at(1), None, None), (1, "import", "A", 10.0, at(3), at(4), None), (1, "import", "A", 11.0, at(5), None, None),
         (1, "import", "B", 30.0, at(3), None, "NON_DIRECT_DEBIT"), (1, "import", "B", 31.0, at(3), None, "DIRECT_DEBIT")],
        f"{TARIFF}, value_inc_vat double, valid_from timestamp, valid_to timestamp, payment_method string")
    found = live.tariff_rates_at(agreements, published)
    assert {(r.tariff_code, r.moment, r.current_rate_p_per_kwh, r.next_rate_p_per_kwh) for r in found.collect()} == {
        ("A", at(2), 20.0, 10.0), ("A", at(4), 20.0, 11.0), ("B", at(4), 31.0, None)}
    snapshots = found.withColumnRenamed("moment", "captured_at")
    assert [(r.tariff_code, r.captured_at) for r in live.mark_latest_snapshot(snapshots).filter("is_latest").collect()] == [("B", at(4))]


def test_gate_names_every_reason(spark):
    sites = spark.createDataFrame([(1,), (2,), (3,)], "site_id long")
    latest = spark.createDataFrame([(1, at(2, 11, 29)), (2, at(1, 11, 59))], "site_id long, observation_timestamp timestamp")
    snapshots = spark.createDataFrame([(1, "import", at(1)), (1, "export", at(2)), (2, "import", at(1)), (2, "export", at(3))],
                                      "site_id long, direction string, captured_at timestamp")
    one, both = (spark.createDataFrame(rows, "site_id long") for rows in ([(1,)], [(1,), (2,)]))
    found = {r.site_id: (r.freshness_minutes, r.hold_reasons, r.releasable)
             for r in live.snapshot_gate(sites, latest, snapshots, both, one, "2025-05-02 12:00:00").collect()}
    assert found == {
        1: (31, [], True),
        2: (1441, ["freshness_out_of_range", "missing_export_rate", "missing_payback_summary"], False),
        3: (None, ["missing_export_rate", "missing_financial_summary", "missing_import_rate", "missing_observation", "missing_payback_summary"], False)}


def test_feed_health_counts_silent_feeds(spark):
    rows = [(1, "account", at(1, 6), True), (1, "account", at(1, 8), False), (1, "account", at(1, 9), True), (1, "account", at(3, 9), True),
            (2, "account", at(4, 9), False), (1, "rates", at(1), True)]
    deliveries = spark.createDataFrame(rows, "site_id long, feed string, at timestamp, ok boolean")
    found = {(r.site_id, r.feed): tuple(r)[2:] for r in feeds.feed_health(deliveries.select("site_id"), deliveries).collect()}
    assert len(found) == 14
    assert found[1, "account"] == (4, 1, at(3, 9), 24.0, 48.0)
    assert found[2, "account"] == (1, 1, None, None, None)
    assert found[1, "rates"] == (1, 0, at(1), 0.0, None)
    assert found[2, "telemetry"] == (0, 0, None, None, None)


def test_long_form_days_stand_alone(spark):
    readings = [(1, at(1), 5.0), (2, at(1, 1), 6.0), (3, at(1, 1), 9.0), (4, at(1, 2), None), (5, at(1, 3), 8.0), (6, at(1, 4), 7.0),
                (7, at(1, 5), 7.5), (8, at(2, 1), 2.0), (9, None, 4.0)]
    df = spark.createDataFrame([(1, "f", "h", n, time, v, None, None, None, None) for n, time, v in readings],
                               "site_id long, source_filename string, source_file_hash string, row_number int, timestamp timestamp_ntz, "
                               + ", ".join(f"{m} double" for m in MEASURES))
    deduped = intervals.dedupe_readings(df)
    gains = {(r.interval_start, r.interval_end): r.kwh for r in intervals.long_form_intervals(deduped).collect()}
    assert gains == {(at(1), at(1, 1)): 1.0, (at(1, 4), at(1, 5)): 0.5, (at(2), at(2, 1)): 2.0}
    totals = {r.date.day: (r.measure, r.reconstructed_kwh, r.final_cumulative_kwh, r.difference_kwh, r.matches)
              for r in intervals.long_form_daily_totals(deduped, df).collect()}
    assert totals == {1: (MEASURES[0], 1.5, 7.5, -6.0, False), 2: (MEASURES[0], 2.0, 2.0, 0.0, True)}


def test_baselines_share_their_hours(spark):
    hourly = spark.createDataFrame([(1, at(1, 9), 1.0), (1, at(2, 9), 2.0), (1, at(3, 9), 6.0), (1, at(3, 10), 5.0)],
                                   "site_id long, hour_utc timestamp, actual_generation_kwh double")
    pairs = spark.createDataFrame([(1, at(2, 9), 5.0, 9.0), (1, at(2, 9), 2.0, 3.0), (1, at(2, 9), 2.0, 4.0), (1, at(2, 9), -1.0, 2.0), (1, at(3, 9), -1.0, 6.0)],
                                  "site_id long, target_time_utc timestamp, lead_hours double, forecast_generation_kwh double")
    found = {r.baseline: (r.sample_count, r.mae_kwh, r.mean_bias_error_kwh) for r in weather.baseline_errors(weather.baseline_hours(hourly, pairs)).collect()}
    assert found == {"recent_day_persistence": (1, 1.0, -1.0), "calendar_month_average": (1, 1.5, 1.5), "irradiance_scaled_capacity": (1, 1.5, 1.5)}

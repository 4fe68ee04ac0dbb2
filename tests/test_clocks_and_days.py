"""Conversions that are found once per zone and day, and readings that are shuffled once."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridledger.functions.timezones import dst_kind, local_to_utc, with_clock
from gridledger.operators import intervals
from gridledger.operators.workbooks import MEASURES


def test_a_days_shift_gives_what_the_zones_rules_give(spark):
    zones = ["Europe/London", "Australia/Lord_Howe", "America/New_York", "Asia/Kathmandu", "UTC"]
    sites = spark.createDataFrame(list(enumerate(zones)), "site_id long, timezone string")
    starts = F.explode(F.expr("flatten(transform(array(timestamp_ntz'2025-03-07', timestamp_ntz'2025-03-29', timestamp_ntz'2025-04-04', "
                              "timestamp_ntz'2025-10-03', timestamp_ntz'2025-10-25'), d -> sequence(d, d + interval 4 days, interval 10 minutes)))"))
    rows = with_clock(sites.select("site_id", starts.alias("at")), sites, "at")
    at, zone, shift = F.col("at"), F.col("timezone"), F.col("_shift")
    same = dst_kind(at, zone).eqNullSafe(dst_kind(at, zone, shift)) & local_to_utc(at, zone).eqNullSafe(local_to_utc(at, zone, shift))
    found = rows.agg(F.count_if(~same).alias("wrong"), F.count_if(shift.isNull()).alias("slow"), F.count("*").alias("all"),
                     F.count(dst_kind(at, zone, shift)).alias("odd")).first()
    assert found.wrong == 0 and found.odd > 0 and 0 < found.slow < found.all / 4


def test_differences_need_one_shuffle_of_the_readings(spark):
    readings = spark.createDataFrame([], "site_id long, source_filename string, source_file_hash string, row_number int, timestamp timestamp_ntz, "
                                     + ", ".join(f"{m} double" for m in MEASURES))
    plan = intervals.counter_intervals(intervals.dedupe_readings(readings.repartition(3)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_merging_files_needs_no_shuffle_of_its_own(spark):
    readings = spark.createDataFrame([], "site_id long, source_filename string, source_file_hash string, row_number int, timestamp timestamp_ntz, "
                                     + ", ".join(f"{m} double" for m in MEASURES))
    merged = intervals.consolidate_intervals(intervals.counter_intervals(intervals.dedupe_readings(readings.repartition(3))))
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1

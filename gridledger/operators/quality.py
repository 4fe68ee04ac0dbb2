"""Data-quality checks on readings, workbooks and reconciled days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.timezones import dst_kind, interval, with_clock
from gridledger.operators.events import to_events
from gridledger.operators.workbooks import MEASURES

MATCH_TOLERANCE_KWH = 0.001


def missing_timestamps(deduped: DataFrame) -> DataFrame:
    """Five-minute slots missing between consecutive readings of one file and local day.

    The grid starts at the previous reading; gaps across midnight or files give nothing.
    """
    day = Window.partitionBy("site_id", "source_filename", "date").orderBy("timestamp")
    pairs = (
        deduped.select("site_id", "source_filename", "date", "timestamp")
        .withColumn("_prev", F.lag("timestamp").over(day))
        .filter(F.col("_prev").isNotNull() & (F.col("_prev") + interval("5 MINUTES") < F.col("timestamp")))
    )
    slots = F.filter(F.sequence(F.col("_prev") + interval("5 MINUTES"), F.col("timestamp"), interval("5 MINUTES")),
                     lambda t: t < F.col("timestamp"))
    return pairs.select("site_id", "source_filename", F.explode(slots).alias("missing_timestamp")).select(
        "site_id", "source_filename", "missing_timestamp",
        F.lit("missing_timestamp").alias("event_type"), F.lit("warning").alias("severity"),
    )


def dst_reading_events(readings: DataFrame, zoned_sites: DataFrame) -> DataFrame:
    """Readings whose local time is nonexistent or ambiguous in the site's zone (readings unchanged)."""
    distinct = readings.filter(F.col("timestamp").isNotNull()).select("site_id", "source_filename", "timestamp").distinct()
    joined = with_clock(distinct, zoned_sites, "timestamp")
    return joined.withColumn("kind", dst_kind(F.col("timestamp"), F.col("timezone"), F.col("_shift"))).filter(
        F.col("kind").isNotNull()
    ).select(
        "site_id", "source_filename", "timestamp", "kind",
        F.lit("daylight_saving_transition").alias("event_type"), F.lit("warning").alias("severity"),
    )


def overlapping_reports(metadata: DataFrame) -> DataFrame:
    """A workbook whose period starts at or before the previous workbook's end (previous row only)."""
    order = Window.partitionBy("site_id").orderBy("period_start", "period_end", "source_filename")
    return (
        metadata.select("site_id", "source_filename", "period_start", "period_end")
        .withColumn("previous_filename", F.lag("source_filename").over(order))
        .withColumn("previous_period_end", F.lag("period_end").over(order))
        .filter(F.col("period_start") <= F.col("previous_period_end"))
        .select("site_id", "source_filename", "previous_filename", "period_start", "previous_period_end",
                F.lit("overlapping_reporting_period").alias("event_type"), F.lit("warning").alias("severity"))
    )


def daily_counter_reconciliation(intervals: DataFrame, readings: DataFrame) -> DataFrame:
    """Per (file, date, measure): plain interval sum versus the day's last cumulative reading."""
    sums = intervals.groupBy("site_id", "source_filename", "date").agg(
        *[F.sum(m).alias(m) for m in MEASURES]
    )
    last_key = F.struct(F.col("timestamp"), F.col("row_number"))
    finals = (
        readings.filter(F.col("timestamp").isNotNull())
        .withColumn("date", F.to_date("timestamp"))
        .groupBy("source_filename", "date")
        .agg(F.max_by(F.struct(*[F.col(m) for m in MEASURES]), last_key).alias("_final"))
    )
    joined = sums.join(finals, ["source_filename", "date"], "left")
    stacked = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("interval_sum"), F.col(f"_final.{m}").alias("final_reading"))
        for m in MEASURES
    ])).alias("_m")
    out = joined.select("site_id", "source_filename", "date", stacked).select(
        "site_id", "source_filename", "date", "_m.measure", "_m.interval_sum", "_m.final_reading")
    difference = F.col("interval_sum") - F.col("final_reading")
    return out.withColumn("difference", difference).withColumn(
        "matches", F.abs(F.col("difference")) <= MATCH_TOLERANCE_KWH)


def measure_reliability(reconciliation: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site and measure: reliable only if every reconciled day matches (NULL is a mismatch)."""
    per = reconciliation.groupBy("site_id", "measure").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("matches").eqNullSafe(True)).alias("matched_days"),
        F.max(F.abs("difference")).alias("largest_abs_difference"),
    )
    grid = sites.select("site_id", F.explode(F.array(*[F.lit(m) for m in MEASURES])).alias("measure"))
    has_rows = reconciliation.select("site_id").distinct().withColumn("_has", F.lit(True))
    out = grid.join(per, ["site_id", "measure"], "left").join(has_rows, "site_id", "left")
    status = (
        F.when(F.col("_has").isNull(), "provisional")
        .when(F.coalesce(F.col("days"), F.lit(0)) == F.coalesce(F.col("matched_days"), F.lit(0)), "reliable")
        .otherwise("unreliable")
    )
    return out.select(
        "site_id", "measure",
        F.coalesce("days", F.lit(0)).cast("bigint").alias("days"),
        F.coalesce("matched_days", F.lit(0)).cast("bigint").alias("matched_days"),
        "largest_abs_difference", status.alias("status"),
    )


def event_family(event_type):
    return (
        F.when(F.col(event_type).contains("overlap"), "overlap")
        .when(F.col(event_type).isin("daylight_saving_transition", "dst_transition_interval"), "dst")
        .when(F.col(event_type).isin("counter_rollback", "midnight_reset", "zero_duration_daily_baseline"), "counter")
        .otherwise("other")
    )


def quality_event_counts(events: DataFrame) -> DataFrame:
    """Events per (site, type, severity) with their family."""
    return (
        events.groupBy("site_id", "event_type", "severity")
        .agg(F.count(F.lit(1)).alias("events"))
        .withColumn("family", event_family("event_type"))
        .select("site_id", "event_type", "severity", "family", "events")
    )


def missing_timestamp_events(missing: DataFrame) -> DataFrame:
    return to_events(missing, "missing_timestamp", "warning", source_filename="@source_filename",
                     event_time="@missing_timestamp")


def dst_events(dst: DataFrame) -> DataFrame:
    return to_events(dst, "daylight_saving_transition", "warning", source_filename="@source_filename",
                     event_time="@timestamp", message="@kind")


def overlap_report_events(overlaps: DataFrame) -> DataFrame:
    return to_events(overlaps, "overlapping_reporting_period", "warning", source_filename="@source_filename",
                     event_time="@period_start")


def duplicate_events(dups: DataFrame) -> DataFrame:
    return to_events(dups, "duplicate_interval", "warning", source_filename="@source_filename", event_time="@timestamp")

"""Cumulative daily counters to five-minute intervals, and their consolidation across files.

Readings are shuffled once, by site and day: that serves the windows for repeated
readings and for differences, and the merging of files alike.  A site's day, with
the few files that report it, is a bounded unit of work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.operators.events import to_events
from gridledger.operators.workbooks import MEASURES

ROLLBACK_SUFFIX = ":counter_rollback"
OVERLAP_FLAG = "overlapping_interval"
# One file's local day.  A file belongs to one site, so the site only tells where the rows are.
FILE_DAY = ("site_id", "source_filename", "date")


def _ranked_readings(readings: DataFrame) -> DataFrame:
    first_wins = Window.partitionBy(*FILE_DAY, "timestamp").orderBy("row_number")
    dated = readings.filter(F.col("timestamp").isNotNull()).withColumn("date", F.to_date("timestamp"))
    return dated.repartition("site_id", "date").withColumn("_copy", F.row_number().over(first_wins))


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """The first reading (lowest row_number) per (file, timestamp), with its local ``date``; NULL times drop."""
    return _ranked_readings(readings).filter("_copy = 1").drop("_copy")


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """One 'duplicate_interval' warning per repeated reading of a timestamp within a file."""
    return (
        _ranked_readings(readings)
        .filter("_copy > 1")
        .select("site_id", "source_filename", "row_number", "timestamp",
                F.lit("duplicate_interval").alias("event_type"), F.lit("warning").alias("severity"))
    )


def difference_counters(deduped: DataFrame) -> DataFrame:
    """Per (file, local date) in time order: each measure minus the previous reading.

    The day's first reading runs from midnight and keeps its own value.  A
    negative difference becomes NULL with a '<measure>:counter_rollback'
    flag; a NULL reading nulls its own and the next difference.  Columns
    ``_first`` and ``_zero`` mark the day's first row and zero-length rows.
    """
    day = Window.partitionBy(*FILE_DAY).orderBy("timestamp")
    previous_time = F.lag("timestamp").over(day)
    df = deduped.withColumn("_first", previous_time.isNull()).withColumn(
        "interval_start",
        F.when(previous_time.isNull(), F.col("date").cast("timestamp_ntz")).otherwise(previous_time),
    )
    flags = []
    for m in MEASURES:
        delta = F.when(F.col("_first"), F.col(m)).otherwise(F.col(m) - F.lag(m).over(day))
        df = df.withColumn(f"_d_{m}", delta)
        rollback = F.coalesce(~F.col("_first") & (F.col(f"_d_{m}") < 0), F.lit(False))
        df = df.withColumn(f"_rb_{m}", rollback)
        flags.append(F.when(F.col(f"_rb_{m}"), F.lit(m + ROLLBACK_SUFFIX)))
    df = df.select(
        "site_id", "source_filename", "source_file_hash", "row_number", "date", "_first",
        F.col("timestamp").alias("interval_end"), "interval_start",
        *[F.when(F.col(f"_rb_{m}"), F.lit(None).cast("double")).otherwise(F.col(f"_d_{m}")).alias(m) for m in MEASURES],
        *[F.col(f"_rb_{m}") for m in MEASURES],
        F.array_sort(F.array_compact(F.array(*flags))).alias("quality_flags"),
        *[F.col(m).alias(f"_reading_{m}") for m in MEASURES],
    )
    return df.withColumn("_zero", F.col("interval_start") >= F.col("interval_end"))


def counter_intervals(deduped: DataFrame) -> DataFrame:
    """Per-file intervals before consolidation (zero-length rows dropped)."""
    return difference_counters(deduped).filter(~F.col("_zero")).select(
        "site_id", "source_filename", "source_file_hash", "interval_start", "interval_end", "date",
        *MEASURES, "quality_flags",
    )


def counter_event_rows(differenced: DataFrame) -> DataFrame:
    """Unaggregated counter events: midnight resets, rollbacks and zero-duration baselines."""
    at_midnight = F.col("interval_end") == F.col("date").cast("timestamp_ntz")

    def event(condition, event_type, severity, measure=None):
        return F.when(condition, F.struct(F.lit(event_type).alias("event_type"), F.lit(severity).alias("severity"),
                                          F.lit(measure).cast("string").alias("field")))

    found = [event(F.col("_zero"), "zero_duration_daily_baseline", "warning")]
    for m in MEASURES:
        found.append(event(at_midnight & F.col(f"_reading_{m}").isNotNull(), "midnight_reset", "info", m))
        found.append(event(F.col(f"_rb_{m}"), "counter_rollback", "warning", m))
    rows = differenced.select("site_id", "source_filename", "interval_end", F.explode(F.array_compact(F.array(*found))).alias("_e"))
    return to_events(rows, "@_e.event_type", "@_e.severity", source_filename="@source_filename", event_time="@interval_end",
                     field="@_e.field")


def counter_events(differenced: DataFrame) -> DataFrame:
    """Counter events counted per (site, file, type, field)."""
    return (
        counter_event_rows(differenced)
        .groupBy("site_id", "source_filename", "event_type", "severity", "field")
        .agg(F.count(F.lit(1)).alias("count_of_rows"))
        .select("site_id", "source_filename", "event_type", "severity", "field", "count_of_rows")
    )


def consolidate_intervals(intervals: DataFrame) -> DataFrame:
    """One canonical row per (site, interval_start, interval_end); its ``date`` is that of its end.

    Each measure takes its first non-NULL value in file order; file names,
    hashes and flags are sorted distinct unions, and a group built from two
    or more files gains 'overlapping_interval'.  Groups are as large as the
    number of overlapping copies; most hold one row, which is taken as it is.
    """
    member = F.struct("source_filename", "source_file_hash", *MEASURES, "quality_flags")
    grouped = intervals.groupBy("site_id", "date", "interval_start", "interval_end").agg(F.collect_list(member).alias("_found"))
    alone = F.size("_found") == 1
    sole, files = F.get("_found", F.lit(0)), F.col("_files")
    either = lambda one, several: F.when(alone, one).otherwise(several)
    several_flags = F.array_union(F.flatten(files["quality_flags"]), F.array(F.lit(OVERLAP_FLAG)))
    return grouped.withColumn("_files", F.when(~alone, F.array_sort("_found"))).select(
        "site_id", "interval_start", "interval_end", "date",
        either(F.array(sole["source_filename"]), F.array_distinct(files["source_filename"])).alias("source_filenames"),
        either(F.array(sole["source_file_hash"]), F.array_sort(F.array_distinct(files["source_file_hash"]))).alias("source_file_hashes"),
        *[either(sole[m], F.get(F.array_compact(files[m]), F.lit(0))).alias(m) for m in MEASURES],
        F.array_sort(either(sole["quality_flags"], several_flags)).alias("quality_flags"), F.size("_found").cast("long").alias("_members"))


def canonical_columns(consolidated: DataFrame) -> DataFrame:
    return consolidated.select(
        "site_id", "interval_start", "interval_end", "date", "source_filenames", "source_file_hashes",
        *MEASURES, "quality_flags",
    )


def overlap_events(canonical: DataFrame) -> DataFrame:
    """One 'overlapping_interval' warning per file contributing to a multi-file interval."""
    members = canonical.filter(F.array_contains("quality_flags", OVERLAP_FLAG)).select(
        "site_id", "interval_end", F.explode("source_filenames").alias("source_filename"))
    return to_events(members, OVERLAP_FLAG, "warning", source_filename="@source_filename", event_time="@interval_end")


def long_form_intervals(deduped: DataFrame) -> DataFrame:
    """One row per (file, interval, measure) with what the measure gained and the day's total.

    Days stand alone: a day's first reading runs from midnight and gains its
    full value, or nothing at midnight itself.  Later readings gain their
    difference from the reading just before.  A fall or a NULL on either side
    gives no row, and neither is bridged by the next reading.
    """
    day = Window.partitionBy(*FILE_DAY)
    in_order = day.orderBy("timestamp")
    midnight, before = F.col("date").cast("timestamp_ntz"), F.lag("timestamp").over(in_order)
    gain = lambda m: F.when(before.isNull(), F.when(F.col("timestamp") > midnight, F.col(m))).when(
        F.col(m) >= F.lag(m).over(in_order), F.col(m) - F.lag(m).over(in_order))
    gains = deduped.select(
        "site_id", "source_filename", "source_file_hash", "date", F.coalesce(before, midnight).alias("interval_start"),
        F.col("timestamp").alias("interval_end"), *[gain(m).alias(m) for m in MEASURES])
    totals = gains.select("*", *[F.sum(m).over(day).alias(f"_day_{m}") for m in MEASURES])
    rows = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.bround(m, 6).alias("kwh"),
                                       F.bround(f"_day_{m}", 6).alias("day_total_kwh")) for m in MEASURES]))
    return totals.select("site_id", "source_filename", "source_file_hash", "date", "interval_start", "interval_end", rows).filter(
        "kwh IS NOT NULL")


def long_form_daily_totals(deduped: DataFrame, readings: DataFrame) -> DataFrame:
    """Daily totals of the long-form intervals against the last reading of each (file, date, measure), repeats included."""
    key = ["site_id", "source_filename", "date", "measure"]
    totals = long_form_intervals(deduped).groupBy(*key).agg(F.first("day_total_kwh").alias("_total"))
    last = lambda m: F.struct(F.lit(m).alias("measure"), F.max_by(m, F.when(F.col(m).isNotNull(), F.col("row_number"))).alias("final"))
    finals = (readings.filter(F.col("timestamp").isNotNull()).groupBy("site_id", "source_filename", F.to_date("timestamp").alias("date"))
              .agg(F.array(*[last(m) for m in MEASURES]).alias("_m")).select(*key[:3], F.inline("_m")).filter("final IS NOT NULL"))
    difference = F.bround(F.col("reconstructed_kwh") - F.col("final_cumulative_kwh"), 6)
    return finals.join(totals, key, "left").select(
        *key, F.coalesce("_total", F.lit(0.0)).alias("reconstructed_kwh"), F.bround("final", 6).alias("final_cumulative_kwh")
    ).withColumn("difference_kwh", difference).withColumn("matches", F.abs("difference_kwh") <= 0.001)

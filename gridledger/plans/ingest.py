"""Workbook ingest: files → typed readings → per-file intervals → canonical intervals.

``WorkbookIngest`` wires the operators once so each derived table shares one
lazy plan; ``workbook_intervals_job`` writes the whole set of outputs.  The
module-level functions take ``(spark, tables_dir)`` and return one table each.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.operators import intervals as iv
from gridledger.operators import quality as q
from gridledger.operators import sites as st
from gridledger.operators import workbooks as wb
from gridledger.operators.events import union_events
from gridledger.operators.workbooks import MEASURES
from gridledger.session import materialize, output_folder, use_utc
from gridledger.sources.tables import Tables
from gridledger.functions.text import redact_text


class WorkbookIngest:
    """Lazily built stages of the workbook ingest for one set of landed tables."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = use_utc(spark)
        self.tables = Tables(spark, tables_dir)

    @cached_property
    def manifest(self) -> DataFrame:
        return wb.workbook_manifest(self.tables.report_files)

    @cached_property
    def _parsed(self):
        return wb.parse_workbooks(self.tables.report_files, self.tables.report_rows)

    @cached_property
    def readings(self) -> DataFrame:
        """Typed readings, stored once: the quality checks and summaries read them several times."""
        return materialize(self._parsed[0])

    @property
    def read_errors(self) -> DataFrame:
        return self._parsed[1]

    @cached_property
    def deduped(self) -> DataFrame:
        return iv.dedupe_readings(self.readings)

    @cached_property
    def differenced(self) -> DataFrame:
        return iv.difference_counters(self.deduped)

    @cached_property
    def per_file_intervals(self) -> DataFrame:
        return self.differenced.filter(~F.col("_zero")).select(
            "site_id", "source_filename", "source_file_hash", "interval_start", "interval_end", "date",
            *MEASURES, "quality_flags")

    @cached_property
    def consolidated(self) -> DataFrame:
        return iv.consolidate_intervals(self.per_file_intervals)

    @cached_property
    def canonical(self) -> DataFrame:
        """Canonical intervals, stored once: every metric, financial and forecast job starts here.

        Readings that no table before has stored are not stored for these alone.
        """
        if "readings" in vars(self):
            return materialize(iv.canonical_columns(self.consolidated))
        intervals = iv.counter_intervals(iv.dedupe_readings(self._parsed[0]))
        return materialize(iv.canonical_columns(iv.consolidate_intervals(intervals)))

    @cached_property
    def metadata(self) -> DataFrame:
        return wb.workbook_metadata(self.tables.report_files, self.readings)

    @cached_property
    def missing(self) -> DataFrame:
        return q.missing_timestamps(self.deduped)

    @cached_property
    def dst(self) -> DataFrame:
        return q.dst_reading_events(self.readings, st.zoned_sites(self.tables.sites))

    @cached_property
    def overlapping_reports(self) -> DataFrame:
        return q.overlapping_reports(self.metadata)

    @cached_property
    def duplicates(self) -> DataFrame:
        return iv.duplicate_readings(self.readings)

    @cached_property
    def reconciliation(self) -> DataFrame:
        return q.daily_counter_reconciliation(self.per_file_intervals, self.readings)

    @cached_property
    def quality_report(self) -> DataFrame:
        """All ingest events, repeats kept."""
        return union_events(
            self.read_errors,
            q.missing_timestamp_events(self.missing),
            q.dst_events(self.dst),
            q.overlap_report_events(self.overlapping_reports),
            q.duplicate_events(self.duplicates),
            iv.counter_event_rows(self.differenced),
            iv.overlap_events(self.canonical),
        )

    def ingestion_summary(self, canonical: DataFrame | None = None, events: DataFrame | None = None) -> DataFrame:
        raw = self.readings.groupBy("site_id").agg(F.count(F.lit(1)).alias("raw_rows"))  # first, so that the intervals read them too
        canonical = self.canonical if canonical is None else canonical
        events = self.quality_report if events is None else events
        found = self.manifest.groupBy("site_id").agg(F.count(F.lit(1)).alias("files_found"))
        failed = (events.filter(F.col("event_type") == "file_read_error")
                  .groupBy("site_id").agg(F.count_distinct("source_filename").alias("files_failed")))
        intervals = canonical.groupBy("site_id").agg(F.count(F.lit(1)).alias("canonical_intervals"))
        n_events = events.groupBy("site_id").agg(F.count(F.lit(1)).alias("validation_events"))
        out = found
        for part in (failed, raw, intervals, n_events):
            out = out.join(part, "site_id", "left")
        zero = F.lit(0).cast("bigint")
        return out.select(
            "site_id",
            F.col("files_found").cast("bigint"),
            (F.col("files_found") - F.coalesce("files_failed", zero)).cast("bigint").alias("files_processed"),
            F.coalesce("files_failed", zero).cast("bigint").alias("files_failed"),
            F.coalesce("raw_rows", zero).cast("bigint").alias("raw_rows"),
            F.coalesce("canonical_intervals", zero).cast("bigint").alias("canonical_intervals"),
            F.coalesce("validation_events", zero).cast("bigint").alias("validation_events"),
        )


def write_workbook_outputs(ingest: WorkbookIngest, output_dir: str) -> dict[str, str]:
    """Write canonical intervals (by site and month), quality report, reconciliation, metadata and summary.

    Rerunning on the same files gives the same tables in another folder.
    Readings are stored once, before the intervals, because five outputs read them.
    """
    ingest.readings
    out = output_dir.rstrip("/")
    paths = {name: f"{out}/{name}" for name in
             ("intervals", "quality_report", "daily_reconciliation", "report_metadata", "ingestion_summary")}
    (ingest.canonical.withColumn("month", F.date_format("date", "yyyy-MM"))
     .repartition("site_id", "month").sortWithinPartitions("interval_start")
     .write.partitionBy("site_id", "month").parquet(paths["intervals"]))
    ingest.quality_report.write.parquet(paths["quality_report"])
    ingest.reconciliation.write.parquet(paths["daily_reconciliation"])
    ingest.metadata.write.parquet(paths["report_metadata"])
    spark = ingest.spark
    canonical = read_canonical_intervals(spark, paths["intervals"])
    events = spark.read.parquet(paths["quality_report"])
    ingest.ingestion_summary(canonical, events).write.parquet(paths["ingestion_summary"])
    return paths


def read_canonical_intervals(spark: SparkSession, path: str) -> DataFrame:
    """Read a written canonical interval table back into its column order."""
    df = spark.read.parquet(path)
    return df.select("site_id", "interval_start", "interval_end", "date", "source_filenames", "source_file_hashes",
                     *MEASURES, "quality_flags")


# ---- one function per published table: (spark, tables_dir) -> DataFrame ----

def workbook_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every workbook file found under each site's folder with its content hash."""
    return WorkbookIngest(spark, tables_dir).manifest.select(
        "site_id", "file_path", "content_sha256", "size_bytes", "modified_at", "duplicate_content")


def workbook_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed cumulative readings of every readable workbook."""
    return WorkbookIngest(spark, tables_dir).readings


def workbook_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One metadata row per parsed workbook."""
    return WorkbookIngest(spark, tables_dir).metadata


def counter_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file intervals differenced from cumulative counters, before files are merged."""
    return WorkbookIngest(spark, tables_dir).per_file_intervals


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return WorkbookIngest(spark, tables_dir).duplicates


def counter_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iv.counter_events(WorkbookIngest(spark, tables_dir).differenced)


def missing_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return WorkbookIngest(spark, tables_dir).missing


def dst_reading_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return WorkbookIngest(spark, tables_dir).dst


def overlapping_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return WorkbookIngest(spark, tables_dir).overlapping_reports


def workbook_intervals_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write all ingest tables and return the canonical five-minute intervals of every site."""
    ingest = WorkbookIngest(spark, tables_dir)
    paths = write_workbook_outputs(ingest, output_folder(spark, "workbook_intervals", output_dir))
    return read_canonical_intervals(spark, paths["intervals"])


def daily_counter_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return WorkbookIngest(spark, tables_dir).reconciliation


def measure_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    ingest = WorkbookIngest(spark, tables_dir)
    return q.measure_reliability(ingest.reconciliation, ingest.tables.sites)


def ingestion_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return WorkbookIngest(spark, tables_dir).ingestion_summary()


def long_form_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iv.long_form_intervals(WorkbookIngest(spark, tables_dir).deduped)


def long_form_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals of the long-form intervals beside each day's last cumulative reading."""
    ingest = WorkbookIngest(spark, tables_dir)
    return iv.long_form_daily_totals(ingest.deduped, ingest.readings)


def text_redaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbook titles with e-mail addresses and long identifiers redacted."""
    files = Tables(use_utc(spark), tables_dir).report_files
    return files.select("file_path", redact_text(F.col("title")).alias("redacted_title"))


def site_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.site_validation(Tables(use_utc(spark), tables_dir).sites)

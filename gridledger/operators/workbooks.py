"""Workbook manifest, typed readings and per-file metadata.

Landed workbooks are described by ``report_files`` (one row per file found
under a site's folder, with its first-sheet title and header row) and
``report_rows`` (one row per non-header sheet row, seven cell texts).
A file is identified by its path relative to the fleet root, so equal base
names in two folders stay distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.numbers import lenient_number, reading_time
from gridledger.functions.text import plant_name, sha256_text
from gridledger.operators.events import to_events

# The seven header names of a plant report sheet, in sheet order.
STANDARD_HEADER = (
    "No.",
    "Update time",
    "Daily PV Yield(kWh)",
    "Daily inverter output (kWh)",
    "Daily exported energy(kWh)",
    "Daily consumed(kWh)",
    "Daily imported energy(kWh)",
)
# Output measure for each cumulative header, in sheet order.
MEASURES = (
    "pv_yield_kwh",
    "inverter_output_kwh",
    "exported_energy_kwh",
    "consumed_energy_kwh",
    "imported_energy_kwh",
)
TIME_HEADER = STANDARD_HEADER[1]
MEASURE_HEADERS = dict(zip(MEASURES, STANDARD_HEADER[2:]))
POSITION_PROBE_ROWS = 5


def _is_workbook(path):
    """Whether a path names a workbook (``*.xlsx``) that is no lock file (``~$*``).

    Spark applies this to every sheet row too, so the usual path is settled by the cheap tests that come first.
    """
    lock_file = path.contains("~$") & F.substring_index(path, "/", -1).startswith("~$")
    return (path.endswith(".xlsx") | F.lower(path).endswith(".xlsx")) & ~lock_file


def workbook_manifest(report_files: DataFrame) -> DataFrame:
    """Workbook files (``*.xlsx``, not ``~$`` lock files) with a flag for repeated content per site."""
    listed = report_files.filter(_is_workbook(F.col("file_path")))
    copies = Window.partitionBy("site_id", "content_sha256")
    return listed.withColumn("duplicate_content", F.count(F.lit(1)).over(copies) > 1)


def _file_layout(files: DataFrame) -> DataFrame:
    """Header mode per readable file: 'name', 'blank' (positional candidate) or 'invalid'."""
    header = F.transform(F.coalesce(F.col("header"), F.array().cast("array<string>")), lambda x: F.trim(x))
    has_names = F.forall(F.array(*[F.lit(h) for h in STANDARD_HEADER]), lambda h: F.array_contains(header, h))
    blank = F.forall(header, lambda x: F.coalesce(x, F.lit("")) == "")
    mode = F.when(has_names, "name").when(blank, "blank").otherwise("invalid")
    positions = [
        F.when(has_names, F.array_position(header, h) - 1).otherwise(F.lit(i)).cast("int").alias(f"_pos_{i}")
        for i, h in enumerate(STANDARD_HEADER)
    ]
    return files.select("file_path", "site_id", "content_sha256", "sheet_name", "title", "modified_at",
                        mode.alias("header_mode"), *positions)


def _readable_by_position(rows: DataFrame) -> DataFrame:
    """Files with seven columns whose first non-empty update-time cells (up to five) all parse."""
    text = F.trim(F.get(F.col("cells"), 1))
    wide = rows.groupBy("file_path").agg(F.max(F.size("cells")).alias("_width")).filter(F.col("_width") >= len(STANDARD_HEADER))
    in_order = Window.partitionBy("file_path").orderBy("row_number")
    first = (rows.select("file_path", "row_number", text.alias("_text")).filter(F.col("_text") != "")
             .withColumn("_rank", F.row_number().over(in_order)).filter(F.col("_rank") <= POSITION_PROBE_ROWS))
    timed = first.groupBy("file_path").agg(F.count_if(reading_time(F.col("_text")).isNull()).alias("_bad")).filter("_bad = 0")
    return timed.join(wide, "file_path").select("file_path")


def parse_workbooks(report_files: DataFrame, report_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed cumulative readings of every readable workbook, and one file_read_error per failed file.

    Cells are taken by header name, or by position when the header row is blank
    and the first rows look right.  Only files with a blank header are probed
    for that; all other rows are parsed as they are scanned.
    """
    manifest = workbook_manifest(report_files)
    unreadable = manifest.filter(F.col("sheet_name").isNull())
    layout = _file_layout(manifest.filter(F.col("sheet_name").isNotNull()))
    cells = report_rows.select("file_path", "row_number", "cells")
    named, blank = (layout.filter(F.col("header_mode") == mode) for mode in ("name", "blank"))
    by_position = _readable_by_position(cells.join(blank.select("file_path"), "file_path"))
    rows = cells.join(named.unionByName(blank.join(by_position, "file_path", "left_semi")), "file_path")

    def cell(i):
        return F.get(F.col("cells"), F.col(f"_pos_{i}"))

    # The first cell, a row counter, nearly always settles it.
    non_blank = F.coalesce(F.trim(F.get("cells", F.lit(0))) != "", F.lit(False)) | (F.trim(F.array_join("cells", "")) != "")
    # Inlined, so that a later filter on the time reads the typed value instead of parsing the text once more.
    typed = F.struct(reading_time(cell(1)).alias("timestamp"), *[lenient_number(cell(i + 2)).alias(m) for i, m in enumerate(MEASURES)])
    readings = rows.filter(non_blank).select(
        "site_id",
        F.col("file_path").alias("source_filename"),
        F.col("content_sha256").alias("source_file_hash"),
        F.col("row_number").cast("int").alias("row_number"),
        F.inline(F.array(typed)),
    )

    failed_layout = layout.filter(F.col("header_mode").isin("invalid", "blank")).join(by_position, "file_path", "left_anti")
    errors_from = unreadable.select("site_id", "file_path").unionByName(failed_layout.select("site_id", "file_path"))
    errors = to_events(errors_from, "file_read_error", "error", source_filename="@file_path",
                       message="unable to read workbook")
    return readings, errors


def workbook_readings(report_files: DataFrame, report_rows: DataFrame) -> DataFrame:
    return parse_workbooks(report_files, report_rows)[0]


def workbook_metadata(report_files: DataFrame, readings: DataFrame) -> DataFrame:
    """One row per workbook that yielded readings: time range, row count, plant name, title hash."""
    per_file = readings.groupBy("source_filename").agg(
        F.min("timestamp").alias("period_start"),
        F.max("timestamp").alias("period_end"),
        F.count(F.lit(1)).alias("row_count"),
    )
    files = report_files.select(
        F.col("file_path").alias("source_filename"),
        "site_id",
        F.col("content_sha256").alias("source_file_hash"),
        "sheet_name",
        plant_name(F.col("title")).alias("plant_name"),
        sha256_text(F.col("title")).alias("title_sha256"),
        "modified_at",
    )
    return per_file.join(files, "source_filename").select(
        "site_id", "source_filename", "source_file_hash", "sheet_name", "plant_name", "title_sha256",
        "period_start", "period_end", "row_count", F.lit(len(STANDARD_HEADER)).cast("int").alias("column_count"),
        "modified_at",
    )

"""Workbook ingest: typed readings, per-file differencing, events and canonical intervals."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridledger.functions.numbers import reading_time
from gridledger.operators.intervals import dedupe_readings
from gridledger.operators.workbooks import parse_workbooks
from gridledger.plans import ingest
from gridledger.sources.tables import Tables
from tests.conftest import FILE_SCHEMA, ROW_SCHEMA, SITE_SCHEMA, site_row, workbook, write_tables

# Made-up readings of two short days: three intervals on the first, one on the second.
TWO_DAYS = [
    ("2025-03-08 00:00:00", 0, 0, 0, 0, 0),
    ("2025-03-08 00:05:00", 0.2, 0.3, 0, 0.6, 0.4),
    ("2025-03-08 00:10:00", 0.6, 0.5, 0.1, 0.9, 0.7),
    ("2025-03-08 00:15:00", 1.3, 1.1, 0.4, 1.0, 0.7),
    ("2025-03-09 00:00:00", 0, 0, 0, 0, 0),
    ("2025-03-09 00:05:00", 0.7, 0.6, 0.3, 0.4, 0),
]


def _folder(table_folder, files_and_rows, sites):
    files = [f for f, _ in files_and_rows]
    rows = [r for _, rs in files_and_rows for r in rs]
    return write_tables(table_folder, sites=(SITE_SCHEMA, sites), report_files=(FILE_SCHEMA, files),
                        report_rows=(ROW_SCHEMA, rows))


def test_differencing_reconciles_each_day(spark, table_folder):
    # A second site with its own counters must not leak into the first.
    folder = _folder(table_folder, [workbook(1, "a.xlsx", TWO_DAYS),
                                    workbook(2, "b.xlsx", [("2025-03-08 00:05:00", 7, 7, 7, 7, 7)])],
                     [site_row(1), site_row(2)])
    canonical = ingest.workbook_intervals_job(spark, folder).filter("site_id = 1")
    assert canonical.count() == 4
    pv = canonical.agg(F.round(F.sum("pv_yield_kwh"), 6)).first()[0]
    assert pv == 2.0  # 1.3 on the first day and 0.7 on the second
    events = ingest.counter_events(spark, folder).filter("site_id = 1")
    by_type = {r["event_type"]: 0 for r in events.collect()}
    for r in events.collect():
        by_type[r["event_type"]] += r["count_of_rows"]
    assert by_type["midnight_reset"] == 10
    assert by_type["zero_duration_daily_baseline"] == 2
    recon = ingest.daily_counter_reconciliation(spark, folder).filter("site_id = 1")
    assert recon.count() == 10  # two days of five counters


def test_repeat_and_rollback(spark, table_folder):
    # Made up: 07:00 is logged twice, and then the generation counter falls while the inverter's rises by 0.5.
    rows = [("2025-03-08 06:55:00", 2.4, 2.2, 0.3, 1.9, 1.1), ("2025-03-08 07:00:00", 2.6, 2.4, 0.3, 2.0, 1.1),
            ("2025-03-08 07:00:00", 2.6, 2.4, 0.3, 2.0, 1.1), ("2025-03-08 07:05:00", 2.5, 2.9, 0.4, 2.2, 1.2)]
    folder = _folder(table_folder, [workbook(1, "a.xlsx", rows)], [site_row(1)])
    assert ingest.duplicate_readings(spark, folder).count() == 1
    intervals = ingest.counter_intervals(spark, folder).orderBy("interval_start").collect()
    last = intervals[-1]
    assert last["pv_yield_kwh"] is None
    assert "pv_yield_kwh:counter_rollback" in last["quality_flags"]
    assert abs(last["inverter_output_kwh"] - 0.5) < 1e-9


def test_missing_slot_between_readings(spark, table_folder):
    rows = [("2026-01-01 00:00:00", 0, 0, 0, 0, 0), ("2026-01-01 00:10:00", 0.2, 0.2, 0, 0, 0)]
    folder = _folder(table_folder, [workbook(1, "a.xlsx", rows)], [site_row(1)])
    assert ingest.missing_timestamps(spark, folder).count() == 1


def test_overlapping_files_consolidate(spark, table_folder):
    one = workbook(1, "2026/a.xlsx", TWO_DAYS[:3], sha="a" * 64)
    two = workbook(1, "copy/a.xlsx", TWO_DAYS[:3], sha="a" * 64)
    folder = _folder(table_folder, [one, two], [site_row(1)])
    canonical = ingest.workbook_intervals_job(spark, folder).collect()
    assert len(canonical) == 2
    assert all("overlapping_interval" in r["quality_flags"] for r in canonical)
    assert all(len(r["source_filenames"]) == 2 for r in canonical)
    manifest = ingest.workbook_manifest(spark, folder).collect()
    assert all(r["duplicate_content"] for r in manifest)


def test_blank_header_and_odd_rows(spark, table_folder):
    # Odd rows, made up for the test: 'n/a' time, '--' and empty values, an all-empty row and whitespace around numbers.
    odd = [("2025-02-11 07:40:00", 1.5, 1.4, 0.6, 2.3, 1.7), ("2025-02-11 07:45:00", " 1.9 ", "--", "", 2.4, 1.8),
           ("n/a", 1, 1, 1, 1, 1), ("", "", "", "", "", "")]
    named = workbook(1, "named.xlsx", odd)
    named[1][-1]["cells"] = [""] * 7
    # Blank header row: cells are taken by position when the first times parse ...
    blank = workbook(1, "blank.xlsx", odd[:2], header=[""] * 7)
    # ... and the file fails when one of them does not.
    broken = workbook(1, "broken.xlsx", [odd[2], *odd[:2]], header=[""] * 7)
    lock, _ = workbook(1, "~$named.xlsx", [])
    lock.update(sheet_name=None, title=None, header=None)
    folder = _folder(table_folder, [named, blank, broken, (lock, [])], [site_row(1)])
    readings = ingest.workbook_readings(spark, folder)
    rows = readings.filter(F.col("source_filename").endswith("named.xlsx")).orderBy("row_number").collect()
    assert [r["row_number"] for r in rows] == [3, 4, 5]
    assert rows[1]["pv_yield_kwh"] == 1.9
    assert rows[1]["inverter_output_kwh"] is None and rows[1]["exported_energy_kwh"] is None
    assert rows[2]["timestamp"] is None
    assert readings.filter(F.col("source_filename").endswith("/blank.xlsx")).count() == 2
    assert readings.filter(F.col("source_filename").endswith("broken.xlsx")).count() == 0
    names = sorted(r["file_path"] for r in ingest.workbook_manifest(spark, folder).collect())
    assert names == ["site-1/blank.xlsx", "site-1/broken.xlsx", "site-1/named.xlsx"]
    summary = ingest.ingestion_summary(spark, folder).first()
    assert (summary["files_found"], summary["files_failed"]) == (3, 1)


def test_rerun_gives_same_tables(spark, table_folder, tmp_path):
    folder = _folder(table_folder, [workbook(1, "a.xlsx", TWO_DAYS)], [site_row(1)])
    first = ingest.workbook_intervals_job(spark, folder, output_dir=str(tmp_path / "out"))
    before = sorted(map(tuple, first.drop("quality_flags", "source_filenames", "source_file_hashes").collect()))
    again = ingest.workbook_intervals_job(spark, folder, output_dir=str(tmp_path / "again"))
    after = sorted(map(tuple, again.drop("quality_flags", "source_filenames", "source_file_hashes").collect()))
    assert before == after
    summary = spark.read.parquet(str(tmp_path / "out" / "ingestion_summary")).collect()
    assert summary[0]["canonical_intervals"] == 4


def test_times_in_and_out_of_the_three_formats(spark):
    times = {
        "2025-03-08 07:05:09": "2025-03-08 07:05:09", " 2025/03/08 07:05:09 ": "2025-03-08 07:05:09",
        "2025-03-08 07:05": "2025-03-08 07:05:00", "2025-03-08 07:05:09.250000": "2025-03-08 07:05:09.25",
        "2025/03/08 07:05": None, "2025-03/08 07:05:09": None, "2025-3-08 07:05:09": None, "2025-03-08T07:05:09": None,
        "2025-03-08 07:05:0Z": None, "2025-03-08 07:05:09\n": None, "2025-02-30 07:05:09": None, "n/a": None, "": None,
    }
    found = spark.createDataFrame([(t,) for t in times], "text string").select("text", reading_time(F.col("text")).cast("string"))
    assert dict(map(tuple, found.collect())) == times


def test_each_time_is_parsed_once(spark, table_folder):
    # Dropping readings without a time must not parse the text of every row once more.
    folder = _folder(table_folder, [workbook(1, "a.xlsx", TWO_DAYS)], [site_row(1)])
    tables = Tables(spark, folder)
    readings = parse_workbooks(tables.report_files, tables.report_rows)[0]
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    parsing = lambda df: sum("yyyy/MM/dd" in line for line in plan(df).splitlines())
    assert parsing(dedupe_readings(readings)) == parsing(readings)


def test_position_needs_the_first_five_times_to_parse(spark, table_folder):
    # Made-up sheets without header names: an unreadable time among the first five filled ones rejects a file, a later one doesn't.
    at = lambda minute: (f"2025-03-08 00:{minute:02d}:00", 1, 1, 1, 1, 1)
    bad, empty = ("not a time", 1, 1, 1, 1, 1), ("", 1, 1, 1, 1, 1)
    early = [empty, at(5), at(10), at(15), at(20), bad]
    late = [empty, at(5), at(10), at(15), at(20), at(25), bad]
    files = [workbook(1, name, rows, header=[""] * 7) for name, rows in (("early.xlsx", early), ("late.xlsx", late), ("none.xlsx", [empty]))]
    found = ingest.workbook_readings(spark, _folder(table_folder, files, [site_row(1)])).groupBy("source_filename").count().collect()
    assert [tuple(r) for r in found] == [("site-1/late.xlsx", 7)]

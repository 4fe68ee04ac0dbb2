"""Canonical intervals against a plain pandas restatement of the differencing and merge rules."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
import pytest

from gridledger.plans import ingest

MEASURES = ("pv_yield_kwh", "inverter_output_kwh", "exported_energy_kwh", "consumed_energy_kwh", "imported_energy_kwh")


def _is_null(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def brute_force_canonical(readings: pd.DataFrame) -> dict:
    readings = readings[readings["timestamp"].notna()].sort_values(["source_filename", "timestamp", "row_number"])
    first = readings.drop_duplicates(["source_filename", "timestamp"], keep="first")
    per_file = []
    for (path, day), group in first.groupby(["source_filename", first["timestamp"].dt.date], sort=False):
        previous_time = pd.Timestamp(dt.datetime.combine(day, dt.time()))
        previous = {m: 0.0 for m in MEASURES}
        for row in group.sort_values("timestamp").itertuples(index=False):
            values, flags = {}, []
            for m in MEASURES:
                now, before = getattr(row, m), previous[m]
                if _is_null(now) or _is_null(before):
                    values[m] = None
                elif now - before < 0:
                    values[m] = None
                    flags.append(f"{m}:counter_rollback")
                else:
                    values[m] = now - before
                previous[m] = None if _is_null(now) else now
            if row.timestamp > previous_time:
                per_file.append((row.site_id, previous_time, row.timestamp, day, path, values, flags))
            previous_time = row.timestamp
    merged: dict = {}
    for site, start, end, day, path, values, flags in sorted(per_file, key=lambda r: (r[0], r[1], r[2], r[4])):
        key = (site, start.to_pydatetime(), end.to_pydatetime())
        entry = merged.setdefault(key, {"date": day, "files": set(), "flags": set(), **{m: None for m in MEASURES}})
        entry["files"].add(path)
        entry["flags"].update(flags)
        for m in MEASURES:
            if entry[m] is None and values[m] is not None:
                entry[m] = values[m]
    for entry in merged.values():
        if len(entry["files"]) > 1:
            entry["flags"].add("overlapping_interval")
    return merged


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_canonical_intervals_match_brute_force(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    readings = ingest.workbook_readings(spark, folder).toPandas()
    expected = brute_force_canonical(readings)
    got = ingest.workbook_intervals_job(spark, folder).collect()
    assert len(got) == len(expected)
    for row in got:
        want = expected[(row["site_id"], row["interval_start"], row["interval_end"])]
        assert row["date"] == want["date"]
        assert sorted(row["source_filenames"]) == sorted(want["files"])
        assert sorted(row["quality_flags"]) == sorted(want["flags"])
        for m in MEASURES:
            if want[m] is None:
                assert row[m] is None, m
            else:
                assert abs(row[m] - want[m]) < 1e-9, m

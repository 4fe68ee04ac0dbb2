"""Midday export share against a pandas computation with Python time zones."""

from __future__ import annotations

import os
import zoneinfo

import pytest

from gridledger.plans import tariffs


def test_peak_export_share_matches_pandas(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    measured = tariffs.measured_half_hours(spark, folder).toPandas()
    zones = spark.read.parquet(f"{folder}/sites.parquet").select("site_id", "timezone").toPandas()
    rows = measured.merge(zones, on="site_id")
    rows["hour"] = [ts.tz_localize("UTC").tz_convert(zoneinfo.ZoneInfo(tz.strip())).hour if tz.strip() == tz
                    else None for ts, tz in zip(rows["settlement_start_utc"], rows["timezone"])]
    rows = rows[rows["hour"].notna()]
    rows["month"] = rows["settlement_start_utc"].dt.strftime("%Y-%m")
    rows["peak"] = rows["grid_export_kwh"].where((rows["hour"] >= 11) & (rows["hour"] < 16), 0.0)
    expected = rows.groupby(["site_id", "month"]).agg(peak=("peak", "sum"), total=("grid_export_kwh", "sum"))
    got = tariffs.peak_export_share(spark, folder).collect()
    assert len(got) == len(expected)
    for row in got:
        want = expected.loc[(row["site_id"], row["month"])]
        assert row["peak_export_kwh"] == pytest.approx(want["peak"], abs=1e-5)
        assert row["total_export_kwh"] == pytest.approx(want["total"], abs=1e-5)


def test_window_must_be_a_day_range(spark, data_root):
    with pytest.raises(ValueError):
        tariffs.peak_export_share(spark, os.path.join(data_root, "sf0.001"), 16, 11)

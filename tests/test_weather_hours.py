"""Hours of long weather payloads, on small made-up ones."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from gridledger.operators import weather

# Made-up payloads: one array is short, the others are missing.
HOURLY = {"time": ["2025-05-01T09:00", "2025-05-01T10:00", "2025-05-02T11:00"], "shortwave_radiation": [100.0, 200.0]}
DAILY = {"time": ["2025-05-01", "2025-05-02"], "sunrise": ["2025-05-01T05:30"], "sunset": ["2025-05-01T20:30", "2025-05-02T20:32"]}


@pytest.fixture
def tables(spark):
    kinds = ("archive", "satellite", "forecast")
    rows = [(i, 1, kind, json.dumps({"hourly": HOURLY, "daily": DAILY}), dt.datetime(2025, 5, 1)) for i, kind in enumerate(kinds)]
    return (spark.createDataFrame(rows, "payload_id long, site_id long, kind string, payload string, retrieved_at timestamp"),
            spark.createDataFrame([(1, "UTC")], "site_id long, timezone string"))


def check_rows_stay_small(hours) -> None:
    """No step after the one that lists the hours may still hold the payload they come from."""
    later = hours._jdf.queryExecution().optimizedPlan().toString().split("Generate")[0]
    assert "_doc" not in later and "_extract" not in later


@pytest.mark.parametrize("read", [weather.weather_observations, weather.satellite_irradiance])
def test_observed_hours_carry_their_own_values(tables, read):
    hours = read(*tables)
    found = {(r.interval_start_utc.day, r.interval_start_utc.hour): (r[2], r[3]) for r in hours.collect()}
    assert found == {(1, 9): (100.0, None), (1, 10): (200.0, None), (2, 11): (None, None)}
    check_rows_stay_small(hours)

"""Streams drain landed payloads with availableNow and must equal their batch form, also after a restart."""

from __future__ import annotations

import os
import tempfile

from gridledger.operators import telemetry as tm
from gridledger.plans.live import LiveJob
from gridledger.streaming import telemetry as telemetry_stream
from gridledger.streaming import weather as weather_stream
from gridledger.plans import weather


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_telemetry_stream_equals_batch_and_survives_rerun(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    state = tempfile.mkdtemp(prefix="gridledger-telemetry-")
    streamed = _rows(telemetry_stream.telemetry_stream_job(spark, folder, state_dir=state))
    batch = _rows(LiveJob(spark, folder).stored.select(*tm.STORED_COLUMNS))
    assert streamed == batch
    # A restart on the same state resumes after the last batch and changes nothing.
    again = _rows(telemetry_stream.telemetry_stream_job(spark, folder, state_dir=state))
    assert again == streamed


def test_weather_stream_keeps_each_forecast_hour_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    state = tempfile.mkdtemp(prefix="gridledger-weather-")
    first = weather_stream.weather_collection_job(spark, folder, state_dir=state)
    keys = first.select("run_id", "target_time_utc")
    assert keys.count() == keys.distinct().count()
    assert first.count() == weather.forecast_hours(spark, folder).count()
    assert weather_stream.weather_collection_job(spark, folder, state_dir=state).count() == first.count()

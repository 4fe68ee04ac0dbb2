"""Telemetry that lands in several deliveries: state carries over, with made-up payloads."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from functools import cached_property

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridledger.operators import telemetry as tm
from gridledger.plans.live import LiveJob
from gridledger.streaming import telemetry as ts

from .conftest import SITE_SCHEMA, site_row, write_tables

PAYLOADS = pa.schema([("arrival_id", pa.int64()), ("site_id", pa.int64()), ("received_at", pa.timestamp("us", tz="UTC")), ("payload", pa.string())])
NOON = dt.datetime(2025, 1, 10, 12, tzinfo=dt.timezone.utc)


def _payload(arrival: int, site: int, received: int, taken: int, power: float = 1.5) -> dict:
    """A made-up reading; times are minutes after noon."""
    at = lambda minutes: NOON + dt.timedelta(minutes=minutes)
    result = {"uploadTime": at(taken).strftime("%Y-%m-%d %H:%M:%S"), "acpower": power, "soc": 50, "inverterSN": "MADEUP0001"}
    return dict(arrival_id=arrival, site_id=site, received_at=at(received), payload=json.dumps({"success": True, "result": result}))


@pytest.fixture
def landed():
    """A folder of tables and a function that lands one more file of telemetry payloads there."""
    folder = tempfile.mkdtemp(prefix="gridledger-landed-")
    write_tables(folder, sites=(SITE_SCHEMA, [site_row(1), site_row(2)]))
    os.mkdir(f"{folder}/telemetry_payloads.parquet")

    def land(name: str, rows: list[dict]) -> None:
        pq.write_table(pa.Table.from_pylist(rows, schema=PAYLOADS), f"{folder}/telemetry_payloads.parquet/{name}.parquet")

    return folder, land


def test_repeats_in_later_deliveries_add_nothing(spark, landed):
    folder, land = landed
    root = tempfile.mkdtemp(prefix="gridledger-telemetry-")
    run = lambda: sorted((r.site_id, r.arrival_id) for r in ts.telemetry_stream_job(spark, folder, root).collect())
    land("a", [_payload(2, 1, 6, 5, 9.0), _payload(1, 1, 5, 5), _payload(3, 2, 5, 5), _payload(4, 1, 7, 90)])
    assert run() == [(1, 1), (2, 3)]
    assert run() == [(1, 1), (2, 3)]
    land("b", [_payload(5, 1, 10, 5, 7.0), _payload(6, 1, 10, 10), _payload(7, 2, 10, 5)])
    assert run() == [(1, 1), (1, 6), (2, 3)]
    # Days later the state of that day has expired, and a new day starts with its own.
    land("c", [_payload(8, 1, 4000, 4000)])
    land("d", [_payload(9, 1, 4001, 4000), _payload(10, 1, 4001, 4001)])
    assert run() == [(1, 1), (1, 6), (1, 8), (1, 10), (2, 3)]
    assert run() == [(1, 1), (1, 6), (1, 8), (1, 10), (2, 3)]
    rejected = spark.read.parquet(f"{root}/rejections").collect()
    assert [(r.arrival_id, r.message) for r in rejected] == [(4, "future_timestamp")]
    stored = spark.read.parquet(f"{root}/payloads")
    assert stored.count() == 10 and stored.filter(F.contains("payload", F.lit("MADEUP"))).count() == 0


def test_recent_readings_name_only_the_sites_of_a_batch(spark, landed):
    folder, land = landed
    root, batches = tempfile.mkdtemp(prefix="gridledger-recent-"), []

    def run() -> list[tuple]:
        observations = tm.normalize_telemetry(ts._telemetry_stream(spark, folder), spark.read.parquet(f"{folder}/sites.parquet"))
        keep = lambda batch, _: batches.append(sorted((r.site_id, r.arrival_id) for r in batch.collect()))
        ts.recent_readings(observations, 30).writeStream.foreachBatch(keep).option("checkpointLocation", root).trigger(
            availableNow=True).start().awaitTermination()
        return batches[-1]

    land("a", [_payload(1, 1, 0, 0), _payload(2, 1, 10, 10), _payload(3, 1, 11, 10), _payload(4, 2, 10, 10)])
    assert run() == [(1, 1), (1, 2), (2, 4)]
    # 45 minutes after noon, minute 10 is the newest reading that may be shown.
    land("b", [_payload(5, 1, 45, 44), _payload(6, 1, 45, 20_000)])
    assert run() == [(1, 2), (1, 5)]


def test_streamed_snapshots_equal_the_batch_form(spark, data_root, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    sites = spark.read.parquet(f"{folder}/sites.parquet").select("site_id")
    # Made-up money figures: how they come about is tested elsewhere.
    figures = {"lifetime": ["confirmed_financial_benefit"],
               "payback_summary": ["nominal_recovery_percentage", "discounted_recovery_percentage", "projected_simple_payback_month",
                                   "projected_discounted_payback_month"]}
    for name, columns in figures.items():
        made_up = cached_property(lambda self, columns=columns: sites.select("site_id", *[F.lit(12.5).alias(c) for c in columns]))
        made_up.__set_name__(LiveJob, name)
        monkeypatch.setattr(LiveJob, name, made_up)
    job = LiveJob(spark, folder)
    expected = sorted(map(str, job.snapshot(job.last_telemetry)[0].collect()))
    streamed = ts.live_snapshot_stream_job(spark, folder, tempfile.mkdtemp(prefix="gridledger-snapshots-"))
    assert sorted(map(str, streamed.collect())) == expected and expected


def test_a_filter_does_not_parse_payloads_again(spark, landed):
    folder, land = landed
    land("a", [_payload(1, 1, 5, 5)])
    payloads, sites = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("telemetry_payloads", "sites"))
    valid = tm.normalize_telemetry(payloads, sites).filter("status = 'valid'")
    assert [r.arrival_id for r in valid.collect()] == [1]
    assert valid._jdf.queryExecution().optimizedPlan().toString().startswith("Filter (status")


def test_a_backlog_is_written_as_few_files(spark, landed):
    folder, land = landed
    days = range(20)
    land("a", [_payload(100 * day + site, site, 1440 * day, 1440 * day) for day in days for site in (1, 2)])
    stored = spark.read.parquet(f"{folder}/telemetry_payloads.parquet").withColumn("observation_timestamp", F.col("received_at"))
    out = f"{folder}/by_date"
    ts.by_date(stored.repartition(8)).write.partitionBy("observation_date").parquet(out)
    assert spark.read.parquet(out).count() == 40
    assert max(len([f for f in os.listdir(f"{out}/{d}") if f.endswith(".parquet")]) for d in os.listdir(out) if "=" in d) <= ts.WRITERS_PER_DATE

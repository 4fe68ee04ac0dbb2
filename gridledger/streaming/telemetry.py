"""Telemetry and live-snapshot streams over landed inverter payloads.

No batch reads a table that earlier ones have stored.  What it must know of them is kept
in stream state: which observation times a site has had, and its last few readings.  A
payload received over an hour after its reading is rejected anyway, so the state
of a month expires soon after the month has ended.  Spark's file sink lists every batch
once, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridledger.operators import privacy as pv
from gridledger.operators import sites as st
from gridledger.operators import telemetry as tm
from gridledger.session import materialize, remove_stage, state_folder, store_stage, use_utc
from gridledger.sources.tables import read_table, stream_path
from gridledger.streaming.sinks import FILES_PER_BATCH, read_if_exists

# Payloads received this long before the latest one of earlier batches are left out.
LATE_MINUTES = tm.MAX_STALENESS_MINUTES + tm.MAX_AHEAD_MINUTES
# Tasks that write the readings of one date: more of them share the work of a busy day, fewer write fewer files for a backlog.
WRITERS_PER_DATE = 4
READING_COLUMNS = (*tm.STORED_COLUMNS, "battery_direction", "grid_direction")


def _merge(kept: pd.DataFrame | None, chunk: pd.DataFrame) -> pd.DataFrame:
    """One row per time ``at``, the first arrival winning."""
    rows = chunk if kept is None else pd.concat([kept, chunk])
    return rows.sort_values("arrival_id").drop_duplicates("at")


def _new_times(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Readings of one site and month at times that no earlier batch had; the state holds the times."""
    if state.hasTimedOut:
        state.remove()
        return
    seen, first = state.get[0] if state.exists else [], None
    for chunk in chunks:
        first = _merge(first, chunk[~chunk["at"].isin(seen)])
    state.update(([*seen, *first["at"].tolist()],))
    state.setTimeoutTimestamp(int(key[2]))
    yield first.drop(columns=["at", "month", "expires_at"])


def once_per_time(readings: DataFrame) -> DataFrame:
    """A stream's valid readings, one per site and observation time: the first arrival wins, also over batches.

    Work and state are split by site and month: a long backlog is many groups, and yet each call has thousands of readings.
    """
    expires = F.unix_millis(F.add_months("month", 1).cast("timestamp") + F.expr(f"INTERVAL {LATE_MINUTES} MINUTES"))
    keyed = (readings.withColumn("at", F.unix_micros("observation_timestamp")).withColumn("month", F.trunc("observation_timestamp", "month"))
             .withColumn("expires_at", expires).withWatermark("received_at", f"{LATE_MINUTES} minutes"))
    return keyed.groupBy("site_id", "month", "expires_at").applyInPandasWithState(
        _new_times, readings.schema, "seen array<bigint>", "append", GroupStateTimeout.EventTimeTimeout)


def _telemetry_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    schema = read_table(spark, tables_dir, "telemetry_payloads").schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(stream_path(tables_dir, "telemetry_payloads"))


def by_date(readings: DataFrame) -> DataFrame:
    """Readings with their ``observation_date``, brought together by it, so that no task writes a file for every date of a batch."""
    return readings.withColumn("observation_date", F.to_date("observation_timestamp")).repartition(
        "observation_date", F.pmod(F.xxhash64("site_id"), F.lit(WRITERS_PER_DATE)))


def run_telemetry_stream(spark: SparkSession, tables_dir: str, root: str) -> None:
    """Drain every landed payload not yet processed, then stop.

    Writes valid observations, rejections, and payloads without serial numbers as three tables
    under ``root``, each by a query with a checkpoint of its own.
    """
    payloads = _telemetry_stream(use_utc(spark), tables_dir)
    observations = tm.normalize_telemetry(payloads, st.zoned_sites(read_table(spark, tables_dir, "sites")))
    valid = observations.filter(F.col("status") == "valid").select(*READING_COLUMNS)
    tables = {
        "observations": by_date(once_per_time(valid)),
        "rejections": tm.rejection_events(observations),
        "payloads": pv.sanitize_telemetry_payloads(payloads).select("arrival_id", "site_id", "received_at", "payload"),
    }
    for name, rows in tables.items():
        writer = rows.writeStream.format("parquet").option("checkpointLocation", f"{root}/_checkpoints/{name}").trigger(availableNow=True)
        if name == "observations":
            writer = writer.partitionBy("observation_date")
        writer.start(f"{root}/{name}").awaitTermination()


def telemetry_stream_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run the telemetry stream to completion and return the stored observations."""
    root = state_dir or state_folder(spark, "telemetry_stream", tables_dir)
    run_telemetry_stream(spark, tables_dir, root)
    return spark.read.parquet(f"{root}/observations").select(*tm.STORED_COLUMNS)


RECENT_STATE = "moment bigint, at array<bigint>, arrival_id array<bigint>, reading array<string>"
RECENT_COLUMNS = "site_id bigint, moment bigint, at bigint, arrival_id bigint, reading string"


def recent_readings(observations: DataFrame, delay_minutes: int) -> DataFrame:
    """For every site that a batch names: its newest reading older than the delay, and all later ones.

    ``observations`` is a stream of valid and rejected ones.  ``moment`` is when the site's last payload
    arrived; a site without a valid reading gives one row with that alone.  All times are in microseconds.
    """
    delay = delay_minutes * 60_000_000

    def update(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        moment, *columns = state.get if state.exists else (0, [], [], [])
        kept = pd.DataFrame(dict(zip(("at", "arrival_id", "reading"), columns, strict=True)))
        for chunk in chunks:
            moment = max(moment, int(chunk["moment"].max()))
            valid = chunk.loc[chunk["reading"].notna(), list(kept.columns)]
            kept = _merge(kept, valid) if len(kept) else _merge(None, valid)
            older = kept.loc[kept["at"] <= moment - delay, "at"]
            kept = kept[kept["at"] >= older.max()] if len(older) else kept
        state.update((moment, *(kept[c].tolist() for c in kept.columns)))
        rows = kept if len(kept) else pd.DataFrame({"at": [None], "arrival_id": [None], "reading": [None]})
        yield rows.assign(site_id=key[0], moment=moment)[["site_id", "moment", "at", "arrival_id", "reading"]]

    valid = F.col("status") == "valid"
    narrow = observations.filter(F.col("site_id").isNotNull()).select(
        "site_id", F.unix_micros("received_at").alias("moment"), F.when(valid, F.unix_micros("observation_timestamp")).alias("at"),
        "arrival_id", F.when(valid, F.to_json(F.struct(*READING_COLUMNS))).alias("reading"))
    return narrow.groupBy("site_id").applyInPandasWithState(update, RECENT_COLUMNS, RECENT_STATE, "append", GroupStateTimeout.NoTimeout)


def live_snapshot_stream_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                             delay_minutes: int = 30) -> DataFrame:
    """Refresh the delayed snapshot of every site that a telemetry batch names; returns each site's last one.

    A batch's moment is the latest ``received_at`` it carries.  Rates, lifetime benefit and payback are
    built once and stored, so each batch only joins small tables.  Sites missing an
    input give ``public_snapshot_failed`` events.
    """
    from gridledger.plans.live import LiveJob

    root = state_dir or state_folder(spark, "live_snapshot_stream", tables_dir)
    job = LiveJob(spark, tables_dir)
    job.agreements, job.rates = materialize(job.agreements), materialize(job.rates)
    job.lifetime, job.payback_summary = materialize(job.lifetime), materialize(job.payback_summary)
    observations = tm.normalize_telemetry(_telemetry_stream(spark, tables_dir), job.zoned_sites)
    schema = observations.select(*READING_COLUMNS).schema

    def snapshot(recent: DataFrame, now: str) -> tuple[DataFrame, DataFrame]:
        readings = recent.filter(F.col("reading").isNotNull()).select(F.from_json("reading", schema).alias("_r")).select("_r.*")
        return job.snapshot(now, delay_minutes, observations=readings, named=recent.select("site_id").distinct())

    def refresh(batch: DataFrame, batch_id: int) -> None:
        recent, stage = store_stage(batch)
        now = recent.agg(F.timestamp_micros(F.max("moment")).cast("string").alias("now")).first()["now"]
        if now is not None:
            snap, failures = snapshot(recent, now)
            snap.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{root}/snapshots")
            failures.withColumn("batch_id", F.lit(batch_id)).withColumn("generated_at", F.lit(now).cast("timestamp")) \
                .write.mode("append").parquet(f"{root}/snapshot_failures")
        remove_stage(spark, stage)

    query = (recent_readings(observations, delay_minutes).writeStream.foreachBatch(refresh)
             .option("checkpointLocation", f"{root}/_checkpoints/snapshots").trigger(availableNow=True).start())
    query.awaitTermination()
    snapshots = read_if_exists(spark, f"{root}/snapshots")
    if snapshots is None:
        # No batch ran: an empty table of the snapshot's shape.
        return snapshot(spark.createDataFrame([], RECENT_COLUMNS), "1970-01-01 00:00:00")[0]
    latest = snapshots.groupBy("site_id").agg(F.max_by(F.struct(*[c for c in snapshots.columns if c != "site_id"]),
                                                       F.struct("generated_at", "batch_id")).alias("_s"))
    return latest.select("site_id", "_s.*").drop("batch_id")

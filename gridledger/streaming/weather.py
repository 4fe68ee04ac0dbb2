"""Weather collection as a stream over landed weather payloads.

Each micro-batch is normalised and loaded key by key: forecast runs, forecast
hours, observations and satellite rows are inserted once per key (replays add
nothing, backfills of any age are accepted, so there is no watermark), a site's
yield benchmark is replaced as newer ones arrive, and payloads are stored only after coordinates are removed.
The checkpoint makes a restart resume where the last committed batch ended;
the key-based loads make a repeated batch harmless.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from gridledger.operators import privacy as pv
from gridledger.operators import sites as st
from gridledger.operators import weather as wx
from gridledger.session import state_folder, use_utc
from gridledger.sources.commits import VersionedTable
from gridledger.sources.tables import read_table, stream_path
from gridledger.streaming.sinks import FILES_PER_BATCH, append_if_absent


def store_benchmarks(rows: DataFrame, root: str) -> None:
    """Replace the stored benchmark of every site for which ``rows`` hold a newer one."""
    if not rows.isEmpty():
        table = VersionedTable(rows.sparkSession, f"{root}/yield_benchmarks")
        table.replace(wx.upsert_latest(table.read(), rows, ["site_id"], ["retrieved_at", "payload_id"]))


def store_weather_batch(batch: DataFrame, sites: DataFrame, root: str) -> None:
    spark = batch.sparkSession
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        append_if_absent(spark, f"{root}/forecast_runs", wx.forecast_runs(batch), ["run_id"])
        append_if_absent(spark, f"{root}/forecast_hours", wx.forecast_hours(batch, sites),
                         ["run_id", "target_time_utc"])
        append_if_absent(spark, f"{root}/weather_observations", wx.weather_observations(batch, sites),
                         ["site_id", "interval_start_utc"])
        append_if_absent(spark, f"{root}/satellite_irradiance", wx.satellite_irradiance(batch, sites),
                         ["site_id", "interval_start_utc"])
        store_benchmarks(wx.benchmark_rows(batch), root)
        append_if_absent(spark, f"{root}/payloads", pv.sanitize_weather_payloads(batch), ["payload_id"])
    finally:
        batch.unpersist()


def current_benchmarks(spark: SparkSession, root: str) -> DataFrame | None:
    """The stored benchmark of every site; None before the first."""
    return VersionedTable(spark, f"{root}/yield_benchmarks").read()


def run_weather_collection(spark: SparkSession, tables_dir: str, root: str) -> None:
    """Drain every landed weather payload not yet processed (availableNow), then stop."""
    use_utc(spark)
    schema = read_table(spark, tables_dir, "weather_payloads").schema
    sites = st.zoned_sites(read_table(spark, tables_dir, "sites"))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(stream_path(tables_dir, "weather_payloads"))
    query = (stream.writeStream
             .foreachBatch(lambda df, _batch_id: store_weather_batch(df, sites, root))
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def weather_collection_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run the collection stream to completion and return the stored forecast-hour table."""
    root = state_dir or state_folder(spark, "weather_collection", tables_dir)
    run_weather_collection(spark, tables_dir, root)
    return spark.read.parquet(f"{root}/forecast_hours").select(
        "run_id", "target_time_utc", "site_id", "lead_hours", "global_horizontal_irradiance_w_m2",
        "cloud_cover_percent", "temperature_c", "quality_flags")

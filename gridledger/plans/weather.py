"""Weather vintages, observations, benchmarks and forecast evaluation over landed payloads.

Module functions take ``(spark, tables_dir)`` and return one table each.
The evaluation jobs also write the rows they score and their error table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gridledger.operators import sites as st
from gridledger.operators import weather as wx
from gridledger.plans.ingest import WorkbookIngest
from gridledger.session import materialize, output_folder


class WeatherJob:
    def __init__(self, spark: SparkSession, tables_dir: str, ingest: WorkbookIngest | None = None):
        self.ingest = ingest or WorkbookIngest(spark, tables_dir)
        self.spark = self.ingest.spark
        self.tables = self.ingest.tables

    @cached_property
    def zoned_sites(self) -> DataFrame:
        return st.zoned_sites(self.tables.sites)

    @cached_property
    def runs(self) -> DataFrame:
        return wx.forecast_runs(self.tables.weather_payloads)

    @cached_property
    def hours(self) -> DataFrame:
        return wx.forecast_hours(self.tables.weather_payloads, self.zoned_sites)

    @cached_property
    def observations(self) -> DataFrame:
        return wx.weather_observations(self.tables.weather_payloads, self.zoned_sites)

    @cached_property
    def hourly_generation(self) -> DataFrame:
        return wx.hourly_generation(self.ingest.canonical, self.zoned_sites)

    @cached_property
    def pairs(self) -> DataFrame:
        return wx.forecast_actual_pairs(self.hours, self.runs, self.hourly_generation, self.observations,
                                        self.tables.sites)


def forecast_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return WeatherJob(spark, tables_dir).runs


def forecast_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return WeatherJob(spark, tables_dir).hours


def weather_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return WeatherJob(spark, tables_dir).observations


def satellite_irradiance(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = WeatherJob(spark, tables_dir)
    return wx.satellite_irradiance(job.tables.weather_payloads, job.zoned_sites)


def yield_benchmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = WeatherJob(spark, tables_dir)
    return wx.yield_benchmarks(job.tables.weather_payloads, job.tables.sites)


def benchmark_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmarks loaded in retrieval order, each write replacing its site's stored row."""
    job = WeatherJob(spark, tables_dir)
    rows = wx.benchmark_rows(job.tables.weather_payloads)
    merged = wx.upsert_latest(None, rows, ["site_id"], ["retrieved_at", "payload_id"])
    return merged.select("site_id", "annual_kwh", "monthly_kwh", "retrieved_at")


def forecast_actual_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return WeatherJob(spark, tables_dir).pairs


def forecast_evaluation_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the evaluation dataset and return the forecast error by lead time, written too."""
    job = WeatherJob(spark, tables_dir)
    out = output_folder(spark, "forecast_evaluation", output_dir)
    job.pairs.write.partitionBy("source").parquet(f"{out}/evaluation_dataset")
    pairs = spark.read.parquet(f"{out}/evaluation_dataset")
    wx.forecast_error_by_lead(pairs).write.parquet(f"{out}/forecast_errors")
    return spark.read.parquet(f"{out}/forecast_errors")


def baseline_evaluation_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Error of persistence, the calendar-month average and the irradiance forecast on the same hours, written with them."""
    job = WeatherJob(spark, tables_dir)
    out = output_folder(spark, "baseline_evaluation", output_dir)
    wx.baseline_hours(materialize(job.hourly_generation), job.pairs).write.parquet(f"{out}/scored_hours")
    wx.baseline_errors(spark.read.parquet(f"{out}/scored_hours")).write.parquet(f"{out}/baseline_errors")
    return spark.read.parquet(f"{out}/baseline_errors")


def persistence_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wx.persistence_forecast(WeatherJob(spark, tables_dir).hourly_generation)


def calendar_month_generation_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wx.calendar_month_baseline(WeatherJob(spark, tables_dir).hourly_generation)


def daily_forecast_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wx.daily_forecast_totals(WeatherJob(spark, tables_dir).pairs)


def forecast_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = WeatherJob(spark, tables_dir)
    return wx.forecast_revisions(job.hours, job.runs)


def weather_adjusted_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily generation of every site compared with what that day's observed sunshine allowed."""
    job = WeatherJob(spark, tables_dir)
    return wx.weather_adjusted_generation(job.hourly_generation, job.observations, job.tables.sites)

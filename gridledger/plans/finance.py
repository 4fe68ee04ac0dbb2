"""Rate ingest and the half-hourly financial benefit job.

``RateIngest`` flattens account payloads into agreements and rate pages into
unit rates; ``FinancialJob`` values each site's settlement half-hours at the
rates in force.  Module functions take ``(spark, tables_dir)``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.operators import finance as fin
from gridledger.operators import quality as q
from gridledger.operators import rates as rt
from gridledger.operators import scenarios as sc
from gridledger.operators import sites as st
from gridledger.operators.events import union_events
from gridledger.plans.ingest import WorkbookIngest
from gridledger.session import materialize, output_folder


class FinancialJob:
    """Agreements, rates and valued half-hours built from one set of landed tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, ingest: WorkbookIngest | None = None):
        self.ingest = ingest or WorkbookIngest(spark, tables_dir)
        self.spark = self.ingest.spark
        self.tables = self.ingest.tables

    @cached_property
    def zoned_sites(self) -> DataFrame:
        return st.zoned_sites(self.tables.sites)

    @cached_property
    def agreements(self) -> DataFrame:
        return rt.account_agreements(self.tables.account_payloads)

    @cached_property
    def periods(self) -> DataFrame:
        return rt.site_periods_utc(self.ingest.canonical, self.zoned_sites)

    @cached_property
    def active(self) -> DataFrame:
        return rt.active_agreements(self.agreements, self.periods)

    @cached_property
    def rates(self) -> DataFrame:
        return rt.unit_rates(self.tables.rate_pages, self.active)

    @cached_property
    def selected(self) -> DataFrame:
        return rt.selected_rates(self.rates)

    @cached_property
    def clipped(self) -> DataFrame:
        return rt.clip_rates_to_agreements(self.selected, self.active)

    @cached_property
    def _screen(self):
        return fin.screen_intervals(self.ingest.canonical, self.zoned_sites)

    @property
    def screening_events(self) -> DataFrame:
        return self._screen[1]

    @cached_property
    def half_hours(self) -> DataFrame:
        return fin.settlement_half_hours(self._screen[0])

    @cached_property
    def valued(self) -> DataFrame:
        """Half-hours valued at their rates.  Their energy is stored first, without flags, as finding the rates reads it twice."""
        slots = materialize(self.half_hours.select(
            "site_id", "settlement_start_utc", "settlement_end_utc", "settlement_start_local", "generation_kwh",
            "export_kwh", "self_consumed_kwh"))
        priced = fin.asof_rates(slots, self.clipped)
        return materialize(fin.value_half_hours(priced, fin.export_agreement_windows(self.active)))

    @cached_property
    def agreement_events(self) -> DataFrame:
        return rt.agreement_validation(self.agreements, self.tables.sites)

    @cached_property
    def rate_events(self) -> DataFrame:
        return rt.rate_validation_events(self.rates, self.selected, self.tables.sites)

    @cached_property
    def coverage_events(self) -> DataFrame:
        return fin.rate_coverage_events(self.valued)

    @cached_property
    def quality_report(self) -> DataFrame:
        return fin.financial_events(self.screening_events, self.agreement_events, self.rate_events,
                                    rt.rate_endpoint_errors(self.tables.rate_pages), self.coverage_events)

    @cached_property
    def monthly(self) -> DataFrame:
        return fin.monthly_financial_summary(self.valued)


def write_financial_outputs(job: FinancialJob, output_dir: str) -> dict[str, str]:
    """Write valued half-hours, monthly and yearly summaries, lifetime summary and the quality report."""
    out = output_dir.rstrip("/")
    paths = {n: f"{out}/{n}" for n in ("half_hours", "monthly_summary", "annual_summary", "lifetime_summary",
                                       "financial_quality_report")}
    (job.valued.select(*fin.HALF_HOUR_COLUMNS).withColumn("month", F.date_format("settlement_start_local", "yyyy-MM"))
     .write.partitionBy("month").parquet(paths["half_hours"]))
    valued = job.valued
    fin.monthly_financial_summary(valued).write.parquet(paths["monthly_summary"])
    fin.monthly_financial_summary(valued, "year").write.parquet(paths["annual_summary"])
    fin.lifetime_financial_summary(valued).write.parquet(paths["lifetime_summary"])
    fin.financial_events(job.screening_events, job.agreement_events, job.rate_events,
                         rt.rate_endpoint_errors(job.tables.rate_pages), fin.rate_coverage_events(valued)
                         ).write.parquet(paths["financial_quality_report"])
    return paths


def write_rate_outputs(job: FinancialJob, output_dir: str) -> dict[str, str]:
    """Write agreements, rates (partitioned by direction) and rate validation events."""
    from gridledger.operators.privacy import sanitize_account_payloads

    out = output_dir.rstrip("/")
    paths = {n: f"{out}/{n}" for n in ("account_payloads_sanitized", "agreements", "rates", "rate_events")}
    sanitize_account_payloads(job.tables.account_payloads).write.parquet(
        paths["account_payloads_sanitized"])
    job.agreements.write.parquet(paths["agreements"])
    job.rates.write.partitionBy("direction").parquet(paths["rates"])
    union_events(
        fin.financial_events(job.spark.createDataFrame([], "site_id bigint, event_type string, severity string, count_of_rows bigint"),
                             job.agreement_events, job.rate_events, rt.rate_endpoint_errors(job.tables.rate_pages),
                             job.spark.createDataFrame([], "site_id bigint, event_type string, severity string, count_of_rows bigint, energy_kwh double")),
    ).write.parquet(paths["rate_events"])
    return paths


# ---- one function per published table ----

def account_agreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FinancialJob(spark, tables_dir).agreements.select(
        "site_id", "agreement_id", "meter_point_id", "direction", "tariff_code", "product_code", "valid_from", "valid_to")


def active_agreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FinancialJob(spark, tables_dir).active.select(
        "site_id", "agreement_id", "direction", "tariff_code", "valid_from", "valid_to")


def agreement_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FinancialJob(spark, tables_dir).agreement_events


def tariff_rates_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write sanitised payloads, agreements, rates and events, and return the distinct unit rates of every site."""
    job = FinancialJob(spark, tables_dir)
    cols = ["site_id", "agreement_id", "direction", "tariff_code", "product_code", "rate_type", "value_inc_vat",
            "valid_from", "valid_to", "payment_method", "source_endpoint"]
    paths = write_rate_outputs(job, output_folder(spark, "tariff_rates", output_dir))
    return spark.read.parquet(paths["rates"]).select(*cols)


def selected_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FinancialJob(spark, tables_dir).selected.select(
        "site_id", "agreement_id", "direction", "tariff_code", "rate_type", "value_inc_vat", "valid_from", "valid_to",
        "payment_method")


def rate_validation_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FinancialJob(spark, tables_dir).rate_events


def clipped_agreement_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FinancialJob(spark, tables_dir).clipped


def interval_screening(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FinancialJob(spark, tables_dir).screening_events


def settlement_half_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FinancialJob(spark, tables_dir).half_hours


def half_hour_benefit_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Value every settlement half-hour at the rates in force, and write the summaries and quality report with them."""
    job = FinancialJob(spark, tables_dir)
    paths = write_financial_outputs(job, output_folder(spark, "half_hour_benefit", output_dir))
    return spark.read.parquet(paths["half_hours"]).select(*fin.HALF_HOUR_COLUMNS)


def electricity_bill_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write and return every valid site's monthly electricity bill under its own tariffs, without standing charges."""
    job = FinancialJob(spark, tables_dir)
    sites = st.valid_sites(job.tables.sites)
    measured = sc.measured_half_hours(job.ingest.canonical, sites)
    path = f"{output_folder(spark, 'electricity_bills', output_dir)}/monthly_bills"
    fin.monthly_bills(fin.asof_rates(measured, job.clipped), sites).write.parquet(path)
    return spark.read.parquet(path)


def rate_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of each site's measured history whose tariff rates have to be fetched again."""
    job = FinancialJob(spark, tables_dir)
    return rt.missing_rate_spans(job.active, job.periods, rt.published_rates(job.tables.rate_pages))


def export_agreement_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fin.export_agreement_status(FinancialJob(spark, tables_dir).valued)


def monthly_financial_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FinancialJob(spark, tables_dir).monthly


def lifetime_financial_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fin.lifetime_financial_summary(FinancialJob(spark, tables_dir).valued)


def uncovered_export_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fin.uncovered_export_estimate(FinancialJob(spark, tables_dir).valued)


def rate_coverage_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FinancialJob(spark, tables_dir).coverage_events


def quality_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest and financial events counted per site, type and severity."""
    job = FinancialJob(spark, tables_dir)
    events = job.ingest.quality_report.unionByName(job.quality_report)
    return q.quality_event_counts(events)


def fleet_benefit_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly confirmed benefit and energy per public region, over sites passing validation."""
    job = FinancialJob(spark, tables_dir)
    sites = st.valid_sites(job.tables.sites).select("site_id", F.upper(F.trim("public_region")).alias("region"))
    return (
        job.monthly.join(sites, "site_id")
        .groupBy("region", "period").agg(
            F.count_distinct("site_id").alias("sites"), F.sum("generation_kwh").alias("generation_kwh"),
            F.sum("export_kwh").alias("export_kwh"), F.sum("total_financial_benefit").alias("total_financial_benefit"),
            F.sum("included_intervals").alias("included_intervals"))
    )

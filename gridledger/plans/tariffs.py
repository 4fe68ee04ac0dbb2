"""Tariff comparison job: replay each site's measured history under every scenario.

``TariffComparison`` wires the scenario operators over one set of landed
tables.  The measured half-hours and their scenario prices feed several
outputs; the whole job persists them once and writes every table.  Module
functions take ``(spark, tables_dir)`` and return one table each.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.operators import rates as rt
from gridledger.operators import scenarios as sc
from gridledger.operators import sites as st
from gridledger.plans.ingest import WorkbookIngest
from gridledger.session import materialize, output_folder

REQUESTED = "requested_period"


class TariffComparison:
    def __init__(self, spark: SparkSession, tables_dir: str, ingest: WorkbookIngest | None = None):
        self.ingest = ingest or WorkbookIngest(spark, tables_dir)
        self.spark = self.ingest.spark
        self.tables = self.ingest.tables

    @cached_property
    def valid_sites(self) -> DataFrame:
        return st.valid_sites(self.tables.sites)

    @cached_property
    def codes(self) -> DataFrame:
        """Tariff codes per site and scenario, stored once: every pricing step reads them several times."""
        regions = sc.site_regions(rt.account_agreements(self.tables.account_payloads))
        return materialize(sc.scenario_tariff_codes(regions, self.tables.tariff_scenarios, self.tables.scenario_rates))

    @cached_property
    def measured(self) -> DataFrame:
        """Measured half-hours, stored once: prices, periods, replay and the backtest all read them."""
        return materialize(sc.measured_half_hours(self.ingest.canonical, self.valid_sites))

    @cached_property
    def prices(self) -> DataFrame:
        return sc.scenario_half_hour_prices(self.measured, self.codes, self.tables.scenario_rates)

    @cached_property
    def periods(self) -> DataFrame:
        return materialize(sc.comparison_periods(self.measured, self.tables.tariff_scenarios, self.tables.tariff_products))

    def requested_periods(self, period_start: str | None, period_end: str | None, dated: DataFrame) -> DataFrame:
        """One UTC period for every site with scenario codes; an open side reaches over all of ``dated`` (first, last)."""
        if period_start is None or period_end is None:
            found = dated.agg(F.to_date(F.min("first")).cast("string").alias("first"),
                              F.date_add(F.to_date(F.max("last")), 1).cast("string").alias("after")).first()
            period_start = period_start or found["first"] or "1970-01-01"
            period_end = period_end or found["after"] or "9999-12-31"
        if period_end <= period_start:
            raise ValueError("period_end must be after period_start")
        return self.codes.select("site_id").distinct().select(
            "site_id", F.lit(REQUESTED).alias("comparison_basis"),
            F.lit(period_start).cast("timestamp").alias("period_start"),
            F.lit(period_end).cast("timestamp").alias("period_end"))

    def measured_periods(self, period_start: str | None, period_end: str | None) -> DataFrame:
        """The period asked for, by default all that was measured."""
        return self.requested_periods(period_start, period_end, self.measured.select(
            F.col("settlement_start_utc").alias("first"), F.col("settlement_end_utc").alias("last")))

    def standing(self, periods: DataFrame) -> DataFrame:
        return sc.scenario_standing_charges(self.codes, self.tables.tariff_scenarios, self.tables.scenario_rates,
                                            periods)

    def priced(self, periods: DataFrame) -> DataFrame:
        return sc.priced_half_hours(self.measured, periods, self.codes, self.tables.scenario_rates)

    @cached_property
    def comparison_priced(self) -> DataFrame:
        """Priced half-hours of both periods, stored once: replay, battery rule and battery costs read them."""
        return materialize(self.priced(self.periods.select("site_id", "comparison_basis", "period_start", "period_end")))

    @cached_property
    def monthly_priced(self) -> DataFrame:
        """The representative period with the half-hour that ends it, which belongs to its last month."""
        closed = F.col("period_end") + F.expr("INTERVAL 0.000001 SECONDS")
        return self.priced(self.periods.filter(F.col("comparison_basis") == sc.REPRESENTATIVE).select(
            "site_id", "comparison_basis", "period_start", closed.alias("period_end")))

    @cached_property
    def comparison_standing(self) -> DataFrame:
        return materialize(self.standing(self.periods.select("site_id", "comparison_basis", "period_start", "period_end")))

    @cached_property
    def batteries(self) -> DataFrame:
        return sc.battery_sites(self.valid_sites)

    @cached_property
    def dispatch(self) -> DataFrame:
        """Battery moves, stored once: costs, shares and the published table read them."""
        return materialize(sc.battery_dispatch(self.comparison_priced, self.batteries))

    @cached_property
    def battery_results(self) -> DataFrame:
        return sc.battery_summary(self.comparison_priced, self.dispatch, self.batteries, self.comparison_standing)

    @cached_property
    def replay_results(self) -> DataFrame:
        return sc.replay_costs(self.comparison_priced, self.comparison_standing,
                               ["site_id", "scenario_name", "comparison_basis"])

    @cached_property
    def comparison(self) -> DataFrame:
        """Both strategies against the baseline, stored once: ranks, coverage and the published tables read it."""
        cols = ["site_id", "comparison_basis", "scenario_name", "net_electricity_cost_gbp", "_net",
                "tariff_coverage_percentage", "_covered_days"]
        both = self.replay_results.select(*cols, F.lit("replay").alias("strategy")).unionByName(
            self.battery_results.select(*cols, F.lit("battery").alias("strategy")))
        return materialize(sc.compare_to_baseline(both, self.tables.tariff_scenarios))


COMPARISON_COLUMNS = ("site_id", "comparison_basis", "scenario_name", "strategy", "net_electricity_cost_gbp",
                      "difference_vs_baseline_gbp", "annualised_difference_vs_baseline_gbp", "tariff_coverage_percentage")
REPLAY_COLUMNS = ("site_id", "scenario_name", "import_energy_cost_gbp", "export_income_gbp", "standing_charges_gbp",
                  "net_electricity_cost_gbp", "no_solar_cost_gbp", "financial_benefit_vs_no_solar_gbp",
                  "tariff_coverage_percentage", "data_quality_status")


def relevant_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.relevant_products(WorkbookIngest(spark, tables_dir).tables.tariff_products)


def scenario_eligibility_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.scenario_eligibility_events(WorkbookIngest(spark, tables_dir).tables.tariff_scenarios)


def scenario_tariff_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TariffComparison(spark, tables_dir).codes


def scenario_standing_charges(spark: SparkSession, tables_dir: str, period_start: str | None = None,
                              period_end: str | None = None) -> DataFrame:
    job = TariffComparison(spark, tables_dir)
    published = job.tables.scenario_rates.select(F.col("valid_from").alias("first"), F.greatest("valid_from", "valid_to").alias("last"))
    return job.standing(job.requested_periods(period_start, period_end, published)).select(
        "site_id", "scenario_name", "standing_charge_p_per_day", "source")


def measured_half_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TariffComparison(spark, tables_dir).measured


def scenario_half_hour_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TariffComparison(spark, tables_dir).prices


def scenario_rate_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = TariffComparison(spark, tables_dir)
    return sc.scenario_rate_validation(job.codes, job.tables.scenario_rates)


def scenario_replay_costs(spark: SparkSession, tables_dir: str, period_start: str | None = None,
                          period_end: str | None = None) -> DataFrame:
    job = TariffComparison(spark, tables_dir)
    periods = job.measured_periods(period_start, period_end)
    keys = ["site_id", "scenario_name", "comparison_basis"]
    return sc.replay_costs(job.priced(periods), job.standing(periods), keys).select(*REPLAY_COLUMNS)


def rate_bucket_shares(spark: SparkSession, tables_dir: str, period_start: str | None = None,
                       period_end: str | None = None) -> DataFrame:
    job = TariffComparison(spark, tables_dir)
    priced = job.priced(job.measured_periods(period_start, period_end))
    return sc.bucket_shares(priced, ["site_id", "scenario_name"])


def comparison_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TariffComparison(spark, tables_dir).periods


def monthly_scenario_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = TariffComparison(spark, tables_dir)
    return sc.monthly_scenario_costs(job.monthly_priced, job.comparison_standing, job.tables.tariff_scenarios)


def battery_dispatch_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TariffComparison(spark, tables_dir).dispatch


def battery_backtest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TariffComparison(spark, tables_dir).battery_results.select(
        "site_id", "scenario_name", "comparison_basis", "net_electricity_cost_gbp",
        "financial_benefit_vs_no_solar_gbp", "battery_throughput_kwh", "equivalent_full_battery_cycles",
        "grid_charge_half_hours", "battery_export_half_hours", "cheap_import_percentage",
        "high_value_export_percentage", "data_quality_status")


def scenario_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TariffComparison(spark, tables_dir).comparison.select(*COMPARISON_COLUMNS)


def scenario_cost_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay and battery net cost side by side for the representative period."""
    job = TariffComparison(spark, tables_dir)
    rep = job.comparison.filter(F.col("comparison_basis") == sc.REPRESENTATIVE)
    pivot = rep.groupBy("site_id", "scenario_name").agg(
        F.max(F.when(F.col("strategy") == "replay", F.col("net_electricity_cost_gbp"))).alias("replay_net_cost_gbp"),
        F.max(F.when(F.col("strategy") == "battery", F.col("net_electricity_cost_gbp"))).alias("battery_net_cost_gbp"),
        F.max(F.when(F.col("strategy") == "replay", F.col("difference_vs_baseline_gbp"))).alias("_rd"),
        F.max(F.when(F.col("strategy") == "battery", F.col("difference_vs_baseline_gbp"))).alias("_bd"),
    )
    status = job.tables.tariff_scenarios.select("scenario_name", "eligibility_status")
    return pivot.join(status, "scenario_name", "left").select(
        "site_id", "scenario_name", "eligibility_status", "replay_net_cost_gbp", "battery_net_cost_gbp",
        F.coalesce("_rd", "_bd").alias("difference_vs_baseline_gbp"))


def scenario_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.rank_scenarios(TariffComparison(spark, tables_dir).comparison).filter("strategy = 'replay'").drop("strategy")


def public_comparison_summary(job: TariffComparison) -> DataFrame:
    """Per-site summary of every scenario and strategy; rows with private text are marked as not publishable."""
    from gridledger.operators import privacy as pv

    keys = ["site_id", "comparison_basis", "scenario_name", "strategy"]
    periods = job.periods.select("site_id", "comparison_basis", "start_month", "end_month",
                                 "energy_coverage_percentage")
    names = job.tables.tariff_scenarios.select("scenario_name", "display_name", "eligibility_status")
    coverage = job.comparison.select(*keys, F.col("tariff_coverage_percentage").alias("coverage_percentage"))
    summary = (sc.rank_scenarios(job.comparison).join(coverage, keys)
               .join(names, "scenario_name", "left").join(periods, ["site_id", "comparison_basis"], "left")
               .withColumnRenamed("scenario_name", "scenario_id"))
    return pv.flag_forbidden(summary, pv.PRIVATE_TEXT).withColumn("publishable", F.size("violations") == 0)


def tariff_comparison_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every comparison table and return the published, ranked summary per site, period and scenario."""
    job = TariffComparison(spark, tables_dir)
    out = output_folder(spark, "tariff_comparison", output_dir)
    job.comparison.select(*COMPARISON_COLUMNS).write.parquet(f"{out}/scenario_comparison")
    job.dispatch.write.partitionBy("comparison_basis").parquet(f"{out}/battery_dispatch")
    sc.monthly_scenario_costs(job.monthly_priced, job.comparison_standing, job.tables.tariff_scenarios) \
        .write.parquet(f"{out}/monthly_scenario_costs")
    public_comparison_summary(job).write.parquet(f"{out}/public_summary")
    return spark.read.parquet(f"{out}/public_summary")


def peak_export_share(spark: SparkSession, tables_dir: str, start_hour: int = sc.PEAK_EXPORT_START_HOUR,
                      end_hour: int = sc.PEAK_EXPORT_END_HOUR) -> DataFrame:
    """Share of each site's measured export sold in the local midday window, per UTC month."""
    job = TariffComparison(spark, tables_dir)
    return sc.peak_export_share(job.measured, st.zoned_sites(job.tables.sites), start_hour, end_hour)

"""Payback of each valid site's installation from measured monthly benefits."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.operators import payback as pb
from gridledger.operators import sites as st
from gridledger.plans.finance import FinancialJob
from gridledger.session import materialize, output_folder


class PaybackJob:
    """Payback as of ``as_of_month`` ('yyyy-MM'), which counts the months before it; None counts all measured months."""

    def __init__(self, spark: SparkSession, tables_dir: str, as_of_month: str | None = None,
                 financial: FinancialJob | None = None):
        self.financial = financial or FinancialJob(spark, tables_dir)
        self.spark = self.financial.spark
        self.tables = self.financial.tables
        self.as_of_month = as_of_month

    @cached_property
    def valid_sites(self) -> DataFrame:
        return st.valid_sites(self.tables.sites)

    @cached_property
    def history(self) -> DataFrame:
        monthly = self.financial.monthly.join(self.valid_sites.select("site_id"), "site_id", "left_semi")
        return pb.history_before(monthly, self.as_of_month)

    @cached_property
    def flows(self) -> DataFrame:
        return materialize(pb.project_cash_flows(self.history, self.valid_sites, self.tables.capital_events))


def write_payback_outputs(job: PaybackJob, output_dir: str) -> dict[str, str]:
    """Write the cash flow table, then the payback and annual summaries read back from it."""
    out = output_dir.rstrip("/")
    paths = {n: f"{out}/{n}" for n in ("cash_flows", "payback_summary", "payback_annual_summary")}
    job.flows.write.parquet(paths["cash_flows"])
    flows = job.spark.read.parquet(paths["cash_flows"])
    pb.payback_summary(flows, job.valid_sites).write.parquet(paths["payback_summary"])
    pb.payback_by_year(flows).write.parquet(paths["payback_annual_summary"])
    return paths


def payback_projection_job(spark: SparkSession, tables_dir: str, as_of_month: str | None = None,
                           output_dir: str | None = None) -> DataFrame:
    """Write cash flows and both payback summaries, and return the cash flows."""
    job = PaybackJob(spark, tables_dir, as_of_month)
    paths = write_payback_outputs(job, output_folder(spark, "payback", output_dir))
    return spark.read.parquet(paths["cash_flows"]).select(*pb.CASH_FLOW_COLUMNS)


def discounted_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = PaybackJob(spark, tables_dir)
    return pb.discounted_history(job.financial.monthly, job.valid_sites)


def seasonal_benefit_profile(spark: SparkSession, tables_dir: str, as_of_month: str | None = None) -> DataFrame:
    """Mean monthly benefit per calendar month of every site with history, whether or not its settings are valid."""
    return pb.seasonal_benefit_profile(pb.history_before(FinancialJob(spark, tables_dir).monthly, as_of_month))


def payback_summary(spark: SparkSession, tables_dir: str, as_of_month: str | None = None) -> DataFrame:
    job = PaybackJob(spark, tables_dir, as_of_month)
    return pb.payback_summary(job.flows, job.valid_sites)


def payback_by_year(spark: SparkSession, tables_dir: str, as_of_month: str | None = None) -> DataFrame:
    return pb.payback_by_year(PaybackJob(spark, tables_dir, as_of_month).flows)

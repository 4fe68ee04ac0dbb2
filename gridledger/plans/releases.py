"""Release of monthly summaries, each set of figures once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.operators import metrics as mt
from gridledger.operators import privacy as pv
from gridledger.operators import releases as rl
from gridledger.plans.finance import FinancialJob
from gridledger.session import materialize, state_folder
from gridledger.sources.commits import Commits

MONTH = ["site_id", "reporting_month"]


class ReleaseLog:
    """Every released summary with its fingerprint, in the order of release."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.commits = spark, Commits(spark, root)

    def released(self) -> DataFrame | None:
        """All releases so far; None before the first."""
        paths = [f"{self.commits.root}/{name}" for name in self.commits.names()]
        return self.spark.read.parquet(*paths) if paths else None

    def release(self, summaries: DataFrame) -> None:
        """Release ``summaries``, but for those whose month last went out with the same fingerprint."""
        before = self.released()
        if before is not None:
            last = before.groupBy(*MONTH).agg(F.max_by("fingerprint", "release").alias("fingerprint"))
            summaries = summaries.join(last, [*MONTH, "fingerprint"], "left_anti")
        if not summaries.isEmpty():
            name = self.commits.new_name()
            summaries.withColumn("release", F.lit(name)).write.parquet(f"{self.commits.root}/{name}")
            self.commits.commit(name)


def summary_release_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Release every site's complete months, and return all measured months with the reasons for holding some back.

    A month goes out again only when its figures have changed.  One whose text looks private stays in.
    """
    job = FinancialJob(spark, tables_dir)
    energy = materialize(mt.monthly_generation(job.ingest.canonical))
    summaries = materialize(rl.summary_releases(energy, job.monthly, job.tables.sites))
    checked = pv.flag_forbidden(summaries.drop("fingerprint"), pv.PRIVATE_TEXT).filter("releasable AND size(violations) = 0")
    log = ReleaseLog(job.spark, state_dir or state_folder(spark, "summary_release", tables_dir))
    log.release(summaries.join(checked.select(*MONTH), MONTH, "left_semi"))
    return summaries

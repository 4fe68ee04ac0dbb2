"""Live telemetry, rates in force, the delayed public snapshot and the monthly public summary.

Module functions take ``(spark, tables_dir)`` plus a moment (``now`` or
``today``); nothing reads the clock.  Left out, the moment follows from the data: when
the last payload arrived, or the day after the last measured one.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.operators import batteries as bt
from gridledger.operators import feeds as fd
from gridledger.operators import live as lv
from gridledger.operators import privacy as pv
from gridledger.operators import rates as rt
from gridledger.operators import sites as st
from gridledger.operators import telemetry as tm
from gridledger.plans.finance import FinancialJob
from gridledger.plans.payback import PaybackJob
from gridledger.session import materialize, output_folder, state_folder, use_utc
from gridledger.sources.tables import Tables
from gridledger.streaming.sinks import append_if_absent, read_if_exists

DEFAULT_DELAY_MINUTES = 30


def last_arrival(payloads: DataFrame) -> str | None:
    return payloads.agg(F.max("received_at").cast("string").alias("at")).first()["at"]


class LiveJob:
    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = use_utc(spark)
        self.tables_dir = tables_dir
        self.tables = Tables(spark, tables_dir)

    @cached_property
    def zoned_sites(self) -> DataFrame:
        return st.zoned_sites(self.tables.sites)

    @cached_property
    def observations(self) -> DataFrame:
        """Typed observations and rejections, stored once: the stored table, rejects and snapshots read them."""
        return materialize(tm.normalize_telemetry(self.tables.telemetry_payloads, self.zoned_sites))

    @cached_property
    def stored(self) -> DataFrame:
        """Valid observations, one per site and time (the batch form of the telemetry stream)."""
        return tm.first_valid_per_time(self.observations)

    @cached_property
    def agreements(self) -> DataFrame:
        return rt.account_agreements(self.tables.account_payloads)

    @cached_property
    def rates(self) -> DataFrame:
        return rt.published_rates(self.tables.rate_pages)

    @cached_property
    def agreements_by_fetch(self) -> DataFrame:
        """Agreements of every account payload, not only of each site's latest."""
        return rt.flatten_agreements(self.tables.account_payloads).withColumnRenamed("ingestion_timestamp", "received_at")

    @cached_property
    def product_changes(self) -> DataFrame:
        return lv.product_changes(self.tables.account_payloads.select("site_id", "payload_id", "received_at"), self.agreements_by_fetch)

    @cached_property
    def tariff_snapshots(self) -> DataFrame:
        """Rates in force and next ones of every site at each of its account refreshes."""
        return lv.tariff_rates_at(self.agreements_by_fetch.withColumnRenamed("received_at", "moment"), self.rates).select(
            "site_id", "direction", "tariff_code", F.col("moment").alias("captured_at"), "product_code", "current_rate_p_per_kwh",
            "current_valid_from", "current_valid_to", "next_rate_p_per_kwh", "next_valid_from")

    @cached_property
    def last_telemetry(self) -> str | None:
        """When the last telemetry arrived."""
        return last_arrival(self.tables.telemetry_payloads)

    @cached_property
    def day_after_history(self) -> str:
        """The day after the last measured one, so that the month before it is the last complete one."""
        last = self.payback.financial.ingest.canonical.agg(F.date_add(F.max("date"), 1).cast("string").alias("day")).first()["day"]
        return last or "1970-01-01"

    def rates_at(self, now) -> DataFrame:
        return lv.current_and_next_rates(self.agreements, self.rates, now)

    @cached_property
    def payback(self) -> PaybackJob:
        return PaybackJob(self.spark, self.tables_dir)

    @cached_property
    def lifetime(self) -> DataFrame:
        from gridledger.operators import finance as fin

        return fin.lifetime_financial_summary(self.payback.financial.valued)

    @cached_property
    def payback_summary(self) -> DataFrame:
        from gridledger.operators import payback as pb

        return pb.payback_summary(self.payback.flows, self.payback.valid_sites)

    def snapshot(self, now: str, delay_minutes: int = DEFAULT_DELAY_MINUTES, observations: DataFrame | None = None,
                 named: DataFrame | None = None):
        """Delayed snapshots and failures at ``now``, of all sites or only of the ``named`` ones."""
        as_of = F.lit(now).cast("timestamp") - F.expr(f"INTERVAL {int(delay_minutes)} MINUTES")
        only = lambda rows: rows if named is None else rows.join(named, "site_id", "left_semi")
        return lv.delayed_snapshot(
            self.stored if observations is None else observations,
            lv.current_and_next_rates(only(self.agreements), self.rates, as_of), only(self.lifetime), only(self.payback_summary),
            only(self.tables.sites), now, delay_minutes)

    def monthly_summary(self, reporting_month: str, today: str) -> DataFrame:
        financial = self.payback.financial
        return lv.monthly_public_summary(financial.ingest.canonical, financial.valued, self.lifetime,
                                         self.payback_summary, self.zoned_sites, reporting_month, today)


def telemetry_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LiveJob(spark, tables_dir).observations


def latest_observation(spark: SparkSession, tables_dir: str, cutoff: str | None = None) -> DataFrame:
    return tm.latest_observation(LiveJob(spark, tables_dir).stored, cutoff).select(
        "site_id", "observation_timestamp", "pv_power_kw", "battery_percentage", "battery_power_kw", "grid_power_kw",
        "yield_today_kwh")


def current_and_next_rates(spark: SparkSession, tables_dir: str, now: str | None = None) -> DataFrame:
    """Rates in force and next ones of every site at ``now``, by default the last account refresh of any site."""
    job = LiveJob(spark, tables_dir)
    return job.rates_at(now or last_arrival(job.tables.account_payloads))


def current_and_next_rates_default_moment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates in force and next ones at each site's own moment: when its account was last fetched."""
    job = LiveJob(spark, tables_dir)
    return lv.rates_at_moments(job.agreements.withColumnRenamed("ingestion_timestamp", "moment"), job.rates)


def tariff_product_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate backfill warnings when a fetch shows another active product than the previous fetch."""
    return LiveJob(spark, tables_dir).product_changes


def tariff_snapshot_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Add each account refresh's rates to the lasting record of them, and return the record.

    A refresh that is already on record is not added again.  Warnings about
    changed products, which need a rate backfill, are kept beside it.
    """
    job, root = LiveJob(spark, tables_dir), state_dir or state_folder(spark, "tariff_snapshots", tables_dir)
    append_if_absent(spark, f"{root}/snapshots", job.tariff_snapshots, ["site_id", "direction", "tariff_code", "captured_at"])
    append_if_absent(spark, f"{root}/events", job.product_changes, ["site_id", "direction", "received_at"])
    return lv.mark_latest_snapshot(spark.read.parquet(f"{root}/snapshots"))


def live_snapshot_gate(spark: SparkSession, tables_dir: str, now: str | None = None, output_dir: str | None = None) -> DataFrame:
    """Decide for every site whether its delayed snapshot may be released; released and held ones are written apart.

    ``now`` is by default when the last telemetry arrived.  A snapshot whose
    text looks private is held too, with what was found.
    """
    job = LiveJob(spark, tables_dir)
    now = now or job.last_telemetry
    job.payback.as_of_month = now and now[:7]
    job.lifetime, job.payback_summary = materialize(job.lifetime), materialize(job.payback_summary)
    delayed = F.lit(now).cast("timestamp") - F.expr(f"INTERVAL {DEFAULT_DELAY_MINUTES} MINUTES")
    latest = tm.latest_observation(job.stored.filter(F.col("observation_timestamp") <= delayed))
    gate = materialize(lv.snapshot_gate(job.tables.sites, latest, job.tariff_snapshots, job.lifetime, job.payback_summary, now))

    out = output_folder(spark, "live_snapshots", output_dir)
    snapshots = materialize(pv.flag_forbidden(job.snapshot(now)[0], pv.PRIVATE_TEXT))
    checked = gate.join(snapshots.select("site_id", "violations"), "site_id", "left")
    free = F.col("releasable") & (F.size(F.coalesce("violations", F.array().cast("array<string>"))) == 0)
    snapshots.drop("violations").join(checked.filter(free), "site_id", "left_semi").write.parquet(f"{out}/released")
    checked.filter(~free).select("site_id", "hold_reasons", "violations").write.parquet(f"{out}/held")
    return gate


def delayed_live_snapshot(spark: SparkSession, tables_dir: str, now: str | None = None,
                          delay_minutes: int = DEFAULT_DELAY_MINUTES) -> DataFrame:
    """Public snapshot of every site as of some minutes before ``now``, by default when the last telemetry arrived."""
    job = LiveJob(spark, tables_dir)
    return job.snapshot(now or job.last_telemetry, delay_minutes)[0]


def _summary(job: LiveJob, reporting_month: str | None, today: str | None) -> tuple[str, str, DataFrame]:
    """The month reported on, the day of the report, and the summary."""
    today = today or job.day_after_history
    month = reporting_month or lv.previous_month(today)
    return month, today, job.monthly_summary(month, today)


def summary_change_fields(spark: SparkSession, tables_dir: str, reporting_month: str | None = None,
                          today: str | None = None) -> DataFrame:
    """Material fields changed since the summary published for the month before."""
    job = LiveJob(spark, tables_dir)
    month, today, new = _summary(job, reporting_month, today)
    stored = job.monthly_summary(lv.previous_month(month + "-01"), today)
    return lv.changed_fields(stored, new, ["site_id"], lv.MONTHLY_SUMMARY_FIELDS)


def public_summary_job(spark: SparkSession, tables_dir: str, reporting_month: str | None = None,
                       today: str | None = None, state_dir: str | None = None) -> DataFrame:
    """Monthly public summary with publication gates and change detection.

    Without ``state_dir`` the stored summary is the one built for the month
    before.  With it, the summaries published so far are read from there, and
    rows that pass every gate and changed materially are appended.
    """
    job = LiveJob(spark, tables_dir)
    month, today, new = _summary(job, reporting_month, today)
    gated = lv.publication_gate(new, lv.MONTHLY_SUMMARY_FIELDS, pv.PRIVATE_TEXT)
    stored = read_if_exists(spark, f"{state_dir}/published") if state_dir else None
    if stored is None:
        stored = job.monthly_summary(lv.previous_month(month + "-01"), today) if state_dir is None else \
            new.limit(0)
    else:
        stored = stored.groupBy("site_id").agg(F.max_by(F.struct(*lv.MONTHLY_SUMMARY_FIELDS), "reporting_month")
                                               .alias("_s")).select("site_id", "_s.*")
    changes = lv.changed_fields(stored, new, ["site_id"], lv.MONTHLY_SUMMARY_FIELDS)
    status = (F.when(~F.col("publishable"), "held").when(F.size("changed_fields") == 0, "unchanged")
              .otherwise("published"))
    result = gated.join(changes, "site_id").withColumn("publication_status", status)
    if state_dir:
        # Fix this run's decisions in a written table before the published log changes under them.
        result = materialize(result)
        result.filter(F.col("publication_status") == "published").select("site_id", *lv.MONTHLY_SUMMARY_FIELDS) \
            .write.mode("append").parquet(f"{state_dir}/published")
    return result


def battery_performance_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write and return how each site's battery was used per local day."""
    job = LiveJob(spark, tables_dir)
    path = f"{output_folder(spark, 'battery_performance', output_dir)}/daily_battery_use"
    bt.daily_battery_use(job.stored, job.zoned_sites).write.parquet(path)
    return spark.read.parquet(path)


def feed_health_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sites stopped delivering data, per feed."""
    job = LiveJob(spark, tables_dir)
    t = job.tables
    deliveries = materialize(fd.feed_deliveries(tm.normalize_telemetry(t.telemetry_payloads, job.zoned_sites), t.account_payloads,
                                                t.rate_pages, t.weather_payloads))
    others = t.weather_payloads.select("site_id")  # payloads of other kinds still name their site
    return fd.feed_health(t.sites.select("site_id").union(deliveries.select("site_id")).union(others), deliveries)


def payload_sanitizing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account, telemetry and weather payloads with identifiers pseudonymised and locations removed."""
    tables = Tables(use_utc(spark), tables_dir)
    return pv.payload_sanitizing(tables.account_payloads, tables.telemetry_payloads, tables.weather_payloads)

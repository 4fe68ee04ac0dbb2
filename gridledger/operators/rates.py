"""Account agreements and unit rates from landed account and rate-page payloads.

Validity is half-open ``[valid_from, valid_to)`` with NULL ``valid_to`` open.
Times in payloads carry offsets and are read as UTC instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.text import iso_utc_text, product_code, pseudonym, url_without_query
from gridledger.functions.timezones import local_to_utc
from gridledger.operators.privacy import endpoint_without_account

ACCOUNT_SCHEMA = (
    "struct<properties: array<struct<electricity_meter_points: array<struct<mpan: string, is_export: boolean,"
    " agreements: array<struct<tariff_code: string, valid_from: string, valid_to: string>>>>>>>"
)
RATE_PAGE_SCHEMA = (
    "struct<count: bigint, next: string, previous: string, results: array<struct<value_exc_vat: double,"
    " value_inc_vat: double, valid_from: string, valid_to: string, payment_method: string>>>"
)
# Rate kind of a unit-rate endpoint and the rate type it yields.
RATE_TYPES = {"standard-unit-rates": "standard", "day-unit-rates": "day", "night-unit-rates": "night"}
# Payment-method preference when one window has several prices (lower wins).
DIRECT_DEBIT = "DIRECT_DEBIT"
NON_DIRECT_DEBIT = "NON_DIRECT_DEBIT"


def iso_instant(text):
    """ISO-8601 text with any offset (or 'Z') to a UTC instant; NULL passes."""
    return F.try_to_timestamp(text)


def latest_account_payloads(account_payloads: DataFrame) -> DataFrame:
    """Each site's latest account payload (greatest received_at, then payload_id)."""
    latest = F.max_by(F.struct("payload", "endpoint", "received_at", "payload_id"), F.struct("received_at", "payload_id"))
    return account_payloads.groupBy("site_id").agg(latest.alias("_p")).select("site_id", "_p.*")


def flatten_agreements(payloads: DataFrame) -> DataFrame:
    """One row per property / meter point / agreement of each payload, with pseudonymous ids."""
    parsed = payloads.withColumn("_acct", F.from_json("payload", ACCOUNT_SCHEMA))
    props = parsed.select("*", F.posexplode_outer("_acct.properties").alias("_i", "_prop"))
    points = props.select("*", F.posexplode("_prop.electricity_meter_points").alias("_j", "_mp"))
    rows = points.select("*", F.posexplode("_mp.agreements").alias("_k", "_ag"))
    direction = F.when(F.coalesce(F.col("_mp.is_export"), F.lit(False)), "export").otherwise("import")
    rows = rows.withColumn("direction", direction).withColumn("valid_from", iso_instant(F.col("_ag.valid_from"))).withColumn(
        "valid_to", iso_instant(F.col("_ag.valid_to")))
    meter_point_id = pseudonym("mp", F.concat_ws(":", F.col("_i"), F.col("_j"), F.coalesce(F.col("_mp.mpan"), F.lit("")),
                                                 F.col("direction")))
    rows = rows.withColumn("meter_point_id", meter_point_id).withColumn("tariff_code", F.col("_ag.tariff_code"))
    agreement_id = pseudonym("agreement", F.concat_ws(":", F.col("meter_point_id"), F.col("_k"), F.col("tariff_code"),
                                                      iso_utc_text(F.col("valid_from"))))
    return rows.select(
        "site_id", agreement_id.alias("agreement_id"), "meter_point_id", "direction", "tariff_code",
        product_code(F.col("tariff_code")).alias("product_code"), "valid_from", "valid_to",
        endpoint_without_account(url_without_query(F.col("endpoint"))).alias("source_endpoint"), F.col("received_at").alias("ingestion_timestamp"),
        F.col("_k").alias("agreement_index"), F.col("payload_id"),
    )


def account_agreements(account_payloads: DataFrame) -> DataFrame:
    """Agreements of each site's latest account payload."""
    return flatten_agreements(latest_account_payloads(account_payloads))


def site_periods_utc(intervals: DataFrame, zoned_sites: DataFrame) -> DataFrame:
    """Each site's measured period [first start, last end] as UTC instants."""
    bounds = intervals.groupBy("site_id").agg(F.min("interval_start").alias("_s"), F.max("interval_end").alias("_e"))
    return bounds.join(zoned_sites.select("site_id", "timezone"), "site_id").select(
        "site_id", local_to_utc(F.col("_s"), F.col("timezone")).alias("period_start"),
        local_to_utc(F.col("_e"), F.col("timezone")).alias("period_end"))


def active_agreements(agreements: DataFrame, periods: DataFrame) -> DataFrame:
    """Open or positive-duration agreements overlapping the site's measured period."""
    positive = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))
    overlap = (F.col("valid_from") < F.col("period_end")) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col("period_start")))
    return agreements.filter(positive).join(periods, "site_id").filter(overlap).drop("period_start", "period_end")


def parse_rate_pages(rate_pages: DataFrame) -> DataFrame:
    """Rate pages with parsed results; ``ok`` marks a 200 page with a results array."""
    parsed = rate_pages.withColumn("_body", F.from_json("payload", RATE_PAGE_SCHEMA))
    return parsed.withColumn("ok", (F.col("http_status") == 200) & F.col("_body.results").isNotNull())


def published_rates(rate_pages: DataFrame) -> DataFrame:
    """Every rate with a start on a successfully fetched page; pages fetched twice repeat their rates."""
    pages = parse_rate_pages(rate_pages).filter("ok")
    kind = F.create_map(*[x for k, v in RATE_TYPES.items() for x in (F.lit(k), F.lit(v))])
    return pages.select(
        "site_id", "direction", "tariff_code", kind[F.col("rate_kind")].alias("rate_type"),
        url_without_query(F.col("endpoint")).alias("source_endpoint"), F.col("received_at").alias("ingestion_timestamp"),
        F.explode("_body.results").alias("_r"),
    ).select(
        "site_id", "direction", "tariff_code", "rate_type", "source_endpoint", "ingestion_timestamp",
        F.col("_r.value_inc_vat").alias("value_inc_vat"), iso_instant(F.col("_r.valid_from")).alias("valid_from"),
        iso_instant(F.col("_r.valid_to")).alias("valid_to"), F.col("_r.payment_method").alias("payment_method"),
    ).filter(F.col("valid_from").isNotNull())


def unit_rates(rate_pages: DataFrame, active: DataFrame) -> DataFrame:
    """One row per distinct rate of successful pages for active agreements, linked to an agreement.

    A rate links to the agreement of the same (site, tariff, direction) whose
    validity contains its start, else to the latest-starting one.
    """
    keys = active.select("site_id", "tariff_code", "direction").distinct()
    rates = published_rates(rate_pages.join(keys, ["site_id", "tariff_code", "direction"], "left_semi"))
    key = ["site_id", "tariff_code", "rate_type", "valid_from", "valid_to", "payment_method", "value_inc_vat"]
    rates = rates.groupBy(*key).agg(
        F.first("direction").alias("direction"), F.min("source_endpoint").alias("source_endpoint"),
        F.min("ingestion_timestamp").alias("ingestion_timestamp"))
    candidates = active.select("site_id", "tariff_code", "direction", "agreement_id",
                               F.col("valid_from").alias("_af"), F.col("valid_to").alias("_at"))
    linked = rates.join(candidates, ["site_id", "tariff_code", "direction"], "left")
    contains = (F.col("valid_from") >= F.col("_af")) & (F.col("_at").isNull() | (F.col("valid_from") < F.col("_at")))
    best = F.max_by("agreement_id", F.struct(F.coalesce(contains, F.lit(False)), F.col("_af"), F.col("agreement_id")))
    linked = linked.groupBy(*key, "direction", "source_endpoint", "ingestion_timestamp").agg(best.alias("agreement_id"))
    return linked.select(
        "site_id", "agreement_id", "direction", "tariff_code", product_code(F.col("tariff_code")).alias("product_code"),
        "rate_type", "value_inc_vat", "valid_from", "valid_to", "payment_method", "source_endpoint",
        "ingestion_timestamp",
    )


def rate_endpoint_errors(rate_pages: DataFrame) -> DataFrame:
    """Failed standard-unit-rate pages whose endpoint never succeeded for the site."""
    pages = parse_rate_pages(rate_pages)
    ok = pages.filter("ok").select("site_id", "endpoint").distinct()
    failed = pages.filter(~F.col("ok") & (F.col("rate_kind") == "standard-unit-rates"))
    # A page that failed several times is one failed page; pages of one tariff differ in their query.
    pages = failed.join(ok, ["site_id", "endpoint"], "left_anti").groupBy("site_id", "endpoint").agg(
        F.min("direction").alias("direction"), F.min("tariff_code").alias("tariff_code"), F.max("http_status").alias("http_status"))
    return pages.select("site_id", "direction", "tariff_code", url_without_query(F.col("endpoint")).alias("source_endpoint"), "http_status")


def payment_priority(method):
    return F.when(method == DIRECT_DEBIT, 0).when(method == NON_DIRECT_DEBIT, 2).otherwise(1)


def selected_rates(rates: DataFrame) -> DataFrame:
    """One rate per (site, agreement, validity window): direct debit first, then cheapest, then tariff code.

    Day and night rates of equal price, and other payment methods, are taken in alphabetical order.
    """
    window = Window.partitionBy("site_id", "agreement_id", "valid_from", "valid_to").orderBy(
        payment_priority(F.col("payment_method")), F.col("value_inc_vat").asc_nulls_last(), F.col("tariff_code"),
        "rate_type", F.col("payment_method").asc_nulls_last())
    return rates.withColumn("_rn", F.row_number().over(window)).filter("_rn = 1").drop("_rn")


def agreement_validation(agreements: DataFrame, sites: DataFrame) -> DataFrame:
    """Missing, zero-duration and overlapping agreement events per site."""
    site_ids = sites.select("site_id").distinct()
    counts = agreements.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("valid_to") <= F.col("valid_from")).alias("_zero"))
    base = site_ids.join(counts, "site_id", "left")
    missing = base.filter(F.coalesce("_n", F.lit(0)) == 0).select(
        "site_id", F.lit("missing_tariff_agreements").alias("event_type"), F.lit("error").alias("severity"),
        F.lit(None).cast("string").alias("agreement_id"), F.lit(1).cast("bigint").alias("count_of_rows"))
    zero = base.filter(F.col("_zero") > 0).select(
        "site_id", F.lit("zero_duration_tariff_agreement").alias("event_type"), F.lit("info").alias("severity"),
        F.lit(None).cast("string").alias("agreement_id"), F.col("_zero").cast("bigint").alias("count_of_rows"))
    order = Window.partitionBy("site_id", "meter_point_id", "direction").orderBy(
        "valid_from", F.col("valid_to").asc_nulls_last(), "agreement_id")
    overlapping = (
        agreements.withColumn("_prev_to", F.lag("valid_to").over(order))
        .filter(F.col("valid_from") < F.col("_prev_to"))
        .join(site_ids, "site_id", "left_semi")
        .select("site_id", F.lit("overlapping_tariff_agreements").alias("event_type"), F.lit("error").alias("severity"),
                "agreement_id", F.lit(1).cast("bigint").alias("count_of_rows"))
    )
    return missing.unionByName(zero).unionByName(overlapping)


def rate_validation_events(rates: DataFrame, selected: DataFrame, sites: DataFrame) -> DataFrame:
    """Missing, repeated and overlapping rates per site and direction."""
    grid = sites.select("site_id", F.explode(F.array(F.lit("import"), F.lit("export"))).alias("direction"))
    counts = rates.groupBy("site_id", "direction").agg(F.count(F.lit(1)).alias("_n"))
    missing = grid.join(counts, ["site_id", "direction"], "left").filter(F.coalesce("_n", F.lit(0)) == 0).select(
        "site_id", F.concat(F.lit("missing_"), "direction", F.lit("_rates")).alias("event_type"),
        F.lit("error").alias("severity"), F.lit(None).cast("string").alias("tariff_code"),
        F.lit(None).cast("timestamp").alias("valid_from"), F.lit(1).cast("bigint").alias("count_of_rows"))
    repeats = (
        rates.groupBy("site_id", "direction", "tariff_code", "valid_from", "valid_to", "payment_method")
        .agg((F.count(F.lit(1)) - 1).alias("_extra"))
        .groupBy("site_id", "direction").agg(F.sum("_extra").alias("_extra")).filter("_extra > 0")
        .select("site_id", F.concat(F.lit("duplicate_"), "direction", F.lit("_rates")).alias("event_type"),
                F.lit("warning").alias("severity"), F.lit(None).cast("string").alias("tariff_code"),
                F.lit(None).cast("timestamp").alias("valid_from"), F.col("_extra").cast("bigint").alias("count_of_rows"))
    )
    order = Window.partitionBy("site_id", "tariff_code").orderBy("valid_from", F.col("valid_to").asc_nulls_last())
    overlaps = (
        selected.withColumn("_prev_to", F.lag("valid_to").over(order))
        .filter(F.col("valid_from") < F.col("_prev_to"))
        .select("site_id", F.concat(F.lit("overlapping_"), "direction", F.lit("_rates")).alias("event_type"),
                F.lit("error").alias("severity"), "tariff_code", "valid_from",
                F.lit(1).cast("bigint").alias("count_of_rows"))
    )
    return missing.unionByName(repeats.join(grid.select("site_id").distinct(), "site_id", "left_semi")).unionByName(overlaps)


def clip_rates_to_agreements(selected: DataFrame, active: DataFrame) -> DataFrame:
    """Rates cut to the validity of their active agreement; sites without agreements pass unclipped."""
    a = active.select("site_id", "agreement_id", "direction", F.col("valid_from").alias("_af"), F.col("valid_to").alias("_at"))
    joined = selected.join(a, ["site_id", "agreement_id", "direction"])
    clipped = joined.select(
        "site_id", "agreement_id", "direction", "tariff_code", "value_inc_vat",
        F.greatest("valid_from", "_af").alias("valid_from"), F.least("valid_to", "_at").alias("valid_to"),
    ).filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    no_agreements = selected.join(active.select("site_id", "direction").distinct(), ["site_id", "direction"], "left_anti")
    return clipped.unionByName(no_agreements.select(
        "site_id", "agreement_id", "direction", "tariff_code", "value_inc_vat", "valid_from", "valid_to"))


def missing_rate_spans(active: DataFrame, periods: DataFrame, rates: DataFrame) -> DataFrame:
    """Longest stretches of measured time that an agreement covers and no rate of its tariff does.

    Starts and ends of agreements and of rates are counted along each tariff's
    time line.  A stretch opens where agreements hold without a rate and closes
    where that ends, so neither overlaps nor repeats matter.
    """
    tariff = ["site_id", "direction", "tariff_code"]
    measured = active.join(periods, "site_id")
    needed = measured.select(*tariff, F.greatest("valid_from", "period_start").alias("start"),
                             F.least(F.coalesce("valid_to", "period_end"), "period_end").alias("end"))
    known = (rates.join(active.select(*tariff).distinct(), tariff, "left_semi")
             .filter(F.col("value_inc_vat").isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))))
             .select(*tariff, F.col("valid_from").alias("start"), F.col("valid_to").alias("end")).distinct())
    edges = lambda spans, n, k: spans.select(*tariff, F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(n).alias("needed"), F.lit(k).alias("known")),
        F.struct(F.col("end").alias("at"), F.lit(-n).alias("needed"), F.lit(-k).alias("known"))))).filter("at IS NOT NULL")
    steps = edges(needed, 1, 0).unionByName(edges(known, 0, 1)).groupBy(*tariff, "at").agg(
        F.sum("needed").alias("needed"), F.sum("known").alias("known"))
    line = Window.partitionBy(*tariff).orderBy("at")
    missing = (F.sum("needed").over(line) > 0) & (F.sum("known").over(line) == 0)
    turns = steps.select(*tariff, "at", missing.alias("missing")).withColumn(
        "before", F.lag("missing", 1, False).over(line)).filter("missing != before")
    spans = turns.select(*tariff, F.col("at").alias("missing_from"), F.lead("at").over(line).alias("missing_to"), "missing").filter("missing")
    hours = (F.unix_micros("missing_to") - F.unix_micros("missing_from")) / 3_600_000_000
    return spans.select(*tariff, "missing_from", "missing_to", product_code(F.col("tariff_code")).alias("product_code"), hours.alias("missing_hours"))

"""Live state: rates in force, product changes, the delayed public snapshot and monthly summaries.

Operators never read the clock: the moment (``now``, ``as_of``, ``today``)
is always an argument, so reruns give the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.operators.rates import payment_priority

# How far ahead the next rate is looked for.
RATE_LOOKAHEAD = "INTERVAL 2 DAYS"
# A live snapshot is healthy when its data is between 30 minutes and a day old.
MIN_FRESHNESS_MINUTES = 30
MAX_FRESHNESS_MINUTES = 1440
# Fields of a monthly summary that may be published.
MONTHLY_SUMMARY_FIELDS = (
    "reporting_month", "publication_month", "lifetime_generation_kwh", "lifetime_self_consumed_energy_kwh",
    "lifetime_export_kwh", "lifetime_financial_benefit_gbp", "monthly_generation_kwh",
    "monthly_avoided_import_value_gbp", "monthly_export_income_gbp", "monthly_total_benefit_gbp",
    "nominal_recovery_percentage", "discounted_recovery_percentage", "simple_payback_month",
    "discounted_payback_month", "data_quality_status", "annual_summaries",
)
# Fields that never count as a material change of a summary.
IMMATERIAL_FIELDS = ("generated_at", "freshness_minutes", "reporting_month", "publication_month")


def _ts(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def active_at(agreements: DataFrame, moment) -> DataFrame:
    m = _ts(moment)
    return agreements.filter((F.col("valid_from") <= m) & (F.col("valid_to").isNull() | (F.col("valid_to") > m)))


def current_and_next_rates(agreements: DataFrame, rates: DataFrame, now) -> DataFrame:
    """Rate in force at ``now`` and the next one of its tariff within two days, per site and direction.

    A site without a rate in force gives no row; without a next rate the row
    stays, with NULLs.
    """
    return rates_at_moments(agreements.withColumn("moment", _ts(now)), rates).drop("moment")


def tariff_rates_at(agreements: DataFrame, rates: DataFrame) -> DataFrame:
    """Current and next rate of every tariff in force at the ``moment`` that its agreement row carries.

    Moments and rates meet on the days that both touch, so many moments of one
    tariff don't each read its whole price history.  ``choice`` orders the
    current rates of one site: the smallest is the one that applies.
    """
    m, ahead, day = F.col("moment"), F.expr(RATE_LOOKAHEAD), F.expr("INTERVAL 1 DAY")
    tariff = ["site_id", "direction", "tariff_code"]
    live = active_at(agreements, m).select(*tariff, "product_code", "moment").distinct()
    asked = live.groupBy(*tariff).agg(F.min("moment").alias("_first"), F.max("moment").alias("_last"))
    opens = F.greatest(F.col("valid_from") - ahead, F.col("_first"))
    closes = F.least(F.coalesce("valid_to", "_last"), F.col("_last"))
    offered = (rates.filter(F.col("value_inc_vat").isNotNull()).select(*tariff, "value_inc_vat", "valid_from", "valid_to", "payment_method")
               .distinct().join(asked, tariff).filter(opens <= closes)
               .withColumn("_day", F.explode(F.sequence(F.to_date(opens), F.to_date(closes), day)))
               .join(live.withColumn("_day", F.to_date("moment")), [*tariff, "_day"]))
    # Among rates of one start: direct debit first, then the cheapest, the longest, and the tariff code.
    ends = F.coalesce(F.unix_micros("valid_to"), F.lit(2**63 - 1))
    choice = (payment_priority(F.col("payment_method")), F.col("value_inc_vat"), -ends, F.col("tariff_code"))
    in_force = (F.col("valid_from") <= m) & (F.col("valid_to").isNull() | (F.col("valid_to") > m))
    upcoming = (F.col("valid_from") > m) & (F.col("valid_from") <= m + ahead)
    latest = F.struct((-F.unix_micros("valid_from")).alias("a"), *[c.alias(f"b{i}") for i, c in enumerate(choice)])
    earliest = F.struct(F.col("valid_from").alias("a"), *[c.alias(f"b{i}") for i, c in enumerate(choice)])
    rate = F.struct("value_inc_vat", "valid_from", "valid_to")
    found = offered.groupBy(*tariff, "product_code", "moment").agg(
        F.min_by(rate, F.when(in_force, latest)).alias("_c"), F.min(F.when(in_force, latest)).alias("choice"),
        F.min_by(rate, F.when(upcoming, earliest)).alias("_n"))
    return found.filter(F.col("choice").isNotNull()).select(
        "site_id", "direction", "moment", "tariff_code", "product_code", F.col("_c.value_inc_vat").alias("current_rate_p_per_kwh"),
        F.col("_c.valid_from").alias("current_valid_from"), F.col("_c.valid_to").alias("current_valid_to"),
        F.col("_n.value_inc_vat").alias("next_rate_p_per_kwh"), F.col("_n.valid_from").alias("next_valid_from"), "choice")


def rates_at_moments(agreements: DataFrame, rates: DataFrame) -> DataFrame:
    """``current_and_next_rates`` at the ``moment`` that each site's ``agreements`` carry."""
    found = tariff_rates_at(agreements, rates)
    columns = [c for c in found.columns if c not in ("site_id", "direction", "moment", "choice")]
    return found.groupBy("site_id", "direction", "moment").agg(F.min_by(F.struct(*columns), "choice").alias("_r")).select(
        "site_id", "direction", "moment", "_r.*")


def mark_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Flag one snapshot per site and direction: the last refresh, then the latest rate, then the smallest tariff code."""
    newest = Window.partitionBy("site_id", "direction").orderBy(F.desc("captured_at"), F.desc("current_valid_from"), "tariff_code")
    return snapshots.withColumn("is_latest", F.row_number().over(newest) == 1)


def snapshot_gate(sites: DataFrame, latest: DataFrame, snapshots: DataFrame, lifetime: DataFrame, payback: DataFrame, now) -> DataFrame:
    """Whether each site's delayed snapshot may be released at ``now``, with every reason why not.

    ``latest`` is each site's newest observation at the delayed moment and
    ``snapshots`` the tariff snapshots on record.
    """
    now = _ts(now)
    known = snapshots.filter(F.col("captured_at") <= now).groupBy("site_id").agg(
        F.bool_or(F.col("direction") == "import").alias("_import"), F.bool_or(F.col("direction") == "export").alias("_export"))
    rows = (sites.select("site_id").join(latest.select("site_id", F.col("observation_timestamp").alias("data_as_of")), "site_id", "left")
            .join(known, "site_id", "left")
            .join(lifetime.select("site_id", F.lit(True).alias("_lifetime")), "site_id", "left")
            .join(payback.select("site_id", F.lit(True).alias("_payback")), "site_id", "left")
            .withColumn("freshness_minutes", F.floor((F.unix_micros(now) - F.unix_micros("data_as_of")) / 60_000_000).cast("bigint")))
    absent = lambda c: ~F.coalesce(F.col(c), F.lit(False))
    reasons = {
        "freshness_out_of_range": ~F.col("freshness_minutes").between(MIN_FRESHNESS_MINUTES, MAX_FRESHNESS_MINUTES),
        "missing_export_rate": absent("_export"), "missing_financial_summary": absent("_lifetime"), "missing_import_rate": absent("_import"),
        "missing_observation": F.col("data_as_of").isNull(), "missing_payback_summary": absent("_payback")}
    held = F.array_sort(F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in reasons.items()])))
    return rows.select("site_id", "data_as_of", "freshness_minutes", held.alias("hold_reasons")).withColumn(
        "releasable", F.size("hold_reasons") == 0)


def product_changes(fetches: DataFrame, agreements_by_payload: DataFrame) -> DataFrame:
    """Per site and direction, a warning whenever the product active at a fetch differs from the previous fetch's.

    ``fetches`` lists every account payload and ``agreements_by_payload`` the
    agreements in it.  A fetch without an active product counts as one: what
    follows it is a first product, not a change.
    """
    active = F.when((F.col("valid_from") <= F.col("received_at"))
                    & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("received_at"))),
                    F.struct("valid_from", "agreement_id", "product_code"))
    directions = F.explode(F.array(F.lit("import"), F.lit("export"))).alias("direction")
    per_fetch = (fetches.select("site_id", "payload_id", "received_at", directions)
                 .join(agreements_by_payload.drop("received_at"), ["site_id", "payload_id", "direction"], "left")
                 .groupBy("site_id", "direction", "payload_id", "received_at")
                 .agg(F.max(active)["product_code"].alias("new_product_code")))
    order = Window.partitionBy("site_id", "direction").orderBy("received_at", "payload_id")
    return (per_fetch.withColumn("previous_product_code", F.lag("new_product_code").over(order))
            .filter(F.col("previous_product_code") != F.col("new_product_code"))
            .select("site_id", "direction", "received_at", "previous_product_code", "new_product_code",
                    F.lit("rate_backfill_required").alias("event_type"), F.lit("warning").alias("severity")))


def delayed_snapshot(observations: DataFrame, rates_now: DataFrame, lifetime: DataFrame, payback: DataFrame,
                     sites: DataFrame, now, delay_minutes: int = 30) -> tuple[DataFrame, DataFrame]:
    """Public live snapshot per site as of ``now − delay``, and failure events for sites missing an input.

    ``observations`` are stored valid telemetry; ``rates_now`` is
    ``current_and_next_rates`` at the delayed moment.  Every input is
    required, so the joins are inner; the failures list what each site lacked.
    """
    if delay_minutes < 0:
        raise ValueError("delay_minutes must not be negative")
    generated = _ts(now)
    as_of = generated - F.expr(f"INTERVAL {int(delay_minutes)} MINUTES")
    latest = (observations.filter(F.col("observation_timestamp") <= as_of).groupBy("site_id").agg(
        F.max_by(F.struct("observation_timestamp", "pv_power_kw", "battery_percentage", "battery_direction",
                          "battery_power_kw", "grid_direction", "grid_power_kw", "yield_today_kwh"),
                 "observation_timestamp").alias("_o")))
    imp = rates_now.filter(F.col("direction") == "import").select(
        "site_id", F.col("current_rate_p_per_kwh").alias("_imp"), F.col("next_valid_from").alias("_imp_next"),
        F.col("next_rate_p_per_kwh").alias("_imp_next_rate"))
    exp = rates_now.filter(F.col("direction") == "export").select(
        "site_id", F.col("current_rate_p_per_kwh").alias("_exp"), F.col("next_valid_from").alias("_exp_next"),
        F.col("next_rate_p_per_kwh").alias("_exp_next_rate"))
    life = lifetime.select("site_id", F.col("confirmed_financial_benefit").alias("_benefit"))
    pay = payback.select("site_id", "nominal_recovery_percentage", "discounted_recovery_percentage",
                         F.col("projected_simple_payback_month").alias("simple_payback_month"),
                         F.col("projected_discounted_payback_month").alias("discounted_payback_month"))
    parts = {"telemetry": latest, "import_rate": imp, "export_rate": exp, "lifetime_benefit": life, "payback": pay}
    base = sites.select("site_id")
    for name, part in parts.items():
        base = base.join(part.select("site_id").withColumn(f"_has_{name}", F.lit(True)), "site_id", "left")
    missing = F.array_compact(F.array(*[F.when(F.col(f"_has_{n}").isNull(), F.lit(n)) for n in parts]))
    failures = base.select("site_id", missing.alias("missing_inputs")).filter(F.size("missing_inputs") > 0).select(
        "site_id", F.lit("public_snapshot_failed").alias("event_type"), F.lit("error").alias("severity"),
        F.concat(F.lit("missing: "), F.array_join("missing_inputs", ", ")).alias("message"))
    joined = latest
    for part in (imp, exp, life, pay):
        joined = joined.join(part, "site_id")
    freshness = F.floor((F.unix_seconds(generated) - F.unix_seconds(F.col("_o.observation_timestamp"))) / 60).cast("bigint")
    imp_first = F.col("_exp_next").isNull() | (F.col("_imp_next").isNotNull() & (F.col("_imp_next") <= F.col("_exp_next")))
    snap = joined.select(
        "site_id", generated.alias("generated_at"), F.col("_o.observation_timestamp").alias("data_as_of"),
        F.bround("_o.pv_power_kw", 2).alias("current_pv_power_kw"),
        F.bround("_o.battery_percentage", 0).alias("current_battery_percentage"),
        F.col("_o.battery_direction").alias("current_battery_direction"),
        F.bround("_o.battery_power_kw", 2).alias("current_battery_power_kw"),
        F.col("_o.grid_direction").alias("current_grid_direction"),
        F.bround("_o.grid_power_kw", 2).alias("current_grid_power_kw"),
        F.bround("_o.yield_today_kwh", 1).alias("todays_generation_kwh"),
        F.bround("_imp", 3).alias("current_import_rate_p_per_kwh"),
        F.bround("_exp", 3).alias("current_export_rate_p_per_kwh"),
        F.least("_imp_next", "_exp_next").alias("next_tariff_change"),
        F.bround(F.when(imp_first, F.col("_imp_next_rate")).otherwise(F.col("_exp_next_rate")), 3).alias(
            "next_rate_p_per_kwh"),
        F.bround("_benefit", 2).alias("confirmed_lifetime_financial_benefit_gbp"),
        "nominal_recovery_percentage", "discounted_recovery_percentage", "simple_payback_month",
        "discounted_payback_month",
        F.when(freshness.between(MIN_FRESHNESS_MINUTES, MAX_FRESHNESS_MINUTES), "ok").otherwise("stale").alias(
            "health_status"),
        freshness.alias("freshness_minutes"),
    )
    return snap, failures


def changed_fields(stored: DataFrame, new: DataFrame, key: list[str], fields) -> DataFrame:
    """Sorted names of material fields that differ from the stored row; with no stored row every field changed."""
    material = [f for f in fields if f not in IMMATERIAL_FIELDS]
    old = stored.select(*key, *[F.col(f).alias(f"_old_{f}") for f in material], F.lit(True).alias("_stored"))
    joined = new.join(old, key, "left")
    diffs = F.array_compact(F.array(*[
        F.when(F.col("_stored").isNull() | ~F.col(f).eqNullSafe(F.col(f"_old_{f}")), F.lit(f)) for f in material]))
    return joined.select(*key, F.array_sort(diffs).alias("changed_fields"))


def _month_start(month: str) -> Column:
    return F.to_date(F.lit(month + "-01"))


def previous_month(today: str) -> str:
    """'yyyy-MM' of the month before ``today`` ('yyyy-MM-dd')."""
    year, month = int(today[:4]), int(today[5:7])
    year, month = (year - 1, 12) if month == 1 else (year, month - 1)
    return f"{year:04d}-{month:02d}"


def monthly_public_summary(intervals: DataFrame, valued: DataFrame, lifetime: DataFrame, payback: DataFrame,
                           zoned_sites: DataFrame, reporting_month: str, today: str) -> DataFrame:
    """Monthly public summary per site with its publication gates.

    Energy (1 dp) comes from all canonical intervals, money (2 dp) from
    tariff-covered half-hours.  Gates: the month is over, every valid local
    half-hour of the month is included, and the lifetime benefit is confirmed.
    ``gate_failures`` lists the gates a row fails.
    """
    if not (len(reporting_month) == 7 and reporting_month[4] == "-"):
        raise ValueError("reporting_month must be 'yyyy-MM'")
    m0 = _month_start(reporting_month)
    m1 = F.add_months(m0, 1)
    tz = zoned_sites.select("site_id", "timezone")
    energy = intervals.groupBy("site_id").agg(
        F.coalesce(F.sum("pv_yield_kwh"), F.lit(0.0)).alias("_gen"),
        F.coalesce(F.sum("exported_energy_kwh"), F.lit(0.0)).alias("_exp"),
        F.coalesce(F.sum(F.when((F.col("interval_start") >= m0.cast("timestamp_ntz"))
                                & (F.col("interval_end") <= m1.cast("timestamp_ntz")), F.col("pv_yield_kwh"))),
                   F.lit(0.0)).alias("_month_gen"))
    local_month = F.trunc(F.to_date("settlement_start_local"), "month")
    money = valued.filter(F.col("included") & (local_month == m0)).groupBy("site_id").agg(
        F.sum("avoided_import_value").alias("_avoided"), F.sum("export_income").alias("_income"),
        F.sum("total_financial_benefit").alias("_total"), F.count(F.lit(1)).alias("_included"))
    years = valued.filter("included").groupBy("site_id", F.year("settlement_start_local").alias("year")).agg(
        F.sum("generation_kwh").alias("g"), F.sum("avoided_import_value").alias("a"),
        F.sum("export_income").alias("e"), F.sum("total_financial_benefit").alias("t"))
    annual = years.groupBy("site_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("year").cast("int").alias("year"), F.bround("g", 1).alias("generation_kwh"),
        F.bround("a", 2).alias("avoided_import_value_gbp"), F.bround("e", 2).alias("export_income_gbp"),
        F.bround("t", 2).alias("total_benefit_gbp")))).alias("annual_summaries"))
    expected = F.floor((F.unix_seconds(F.convert_timezone(F.col("timezone"), F.lit("UTC"), m1.cast("timestamp_ntz")).cast("timestamp"))
                        - F.unix_seconds(F.convert_timezone(F.col("timezone"), F.lit("UTC"), m0.cast("timestamp_ntz")).cast("timestamp")))
                       / 1800)
    life = lifetime.select("site_id", F.col("confirmed_financial_benefit").alias("_life_benefit"),
                           F.col("total_financial_benefit_status").alias("_life_status"))
    pay = payback.select("site_id", "nominal_recovery_percentage", "discounted_recovery_percentage",
                         F.col("projected_simple_payback_month").alias("simple_payback_month"),
                         F.col("projected_discounted_payback_month").alias("discounted_payback_month"))
    rows = (tz.join(energy, "site_id").join(money, "site_id", "left").join(annual, "site_id", "left")
            .join(life, "site_id", "left").join(pay, "site_id", "left"))
    month_over = F.lit(reporting_month) < F.lit(today[:7])
    enough = F.coalesce(F.col("_included"), F.lit(0)) >= expected
    confirmed = F.coalesce(F.col("_life_status") == "confirmed", F.lit(False))
    failures = F.array_compact(F.array(
        F.when(~month_over, F.lit("month_not_over")), F.when(~enough, F.lit("incomplete_tariff_coverage")),
        F.when(~confirmed, F.lit("lifetime_benefit_not_confirmed"))))
    zero = F.lit(0.0)
    return rows.select(
        "site_id", F.lit(reporting_month).alias("reporting_month"), F.lit(today[:7]).alias("publication_month"),
        F.bround("_gen", 1).alias("lifetime_generation_kwh"),
        F.bround(F.greatest(F.col("_gen") - F.col("_exp"), zero), 1).alias("lifetime_self_consumed_energy_kwh"),
        F.bround("_exp", 1).alias("lifetime_export_kwh"),
        F.bround("_life_benefit", 2).alias("lifetime_financial_benefit_gbp"),
        F.bround("_month_gen", 1).alias("monthly_generation_kwh"),
        F.bround(F.coalesce("_avoided", zero), 2).alias("monthly_avoided_import_value_gbp"),
        F.bround(F.coalesce("_income", zero), 2).alias("monthly_export_income_gbp"),
        F.bround(F.coalesce("_total", zero), 2).alias("monthly_total_benefit_gbp"),
        "nominal_recovery_percentage", "discounted_recovery_percentage", "simple_payback_month",
        "discounted_payback_month",
        F.when(F.size(failures) == 0, "complete").otherwise("incomplete").alias("data_quality_status"),
        F.coalesce("annual_summaries", F.array().cast(
            "array<struct<year:int,generation_kwh:double,avoided_import_value_gbp:double,"
            "export_income_gbp:double,total_benefit_gbp:double>>")).alias("annual_summaries"),
        failures.alias("gate_failures"),
    )


def publication_gate(summary: DataFrame, allowed_fields, forbidden_patterns, key=("site_id",)) -> DataFrame:
    """Check a summary against its exact allow-list, month formats and forbidden terms.

    The allow-list is checked on the schema (a mismatch raises: it is a code
    error, not bad data); month fields must be 'yyyy-MM' (NULL allowed, an
    unreached payback month is NULL); any forbidden term in any nested string
    adds to ``violations``.  ``publishable`` is true when there are none.
    """
    from gridledger.operators.privacy import flag_forbidden

    public = [c for c in summary.columns if c not in (*key, "gate_failures")]
    if sorted(public) != sorted(allowed_fields):
        raise ValueError(f"summary fields {sorted(public)} differ from the allow-list")
    months = [c for c in allowed_fields if c.endswith("_month")]
    bad_month = F.array_compact(F.array(*[
        F.when(~F.coalesce(F.col(c).rlike(r"^\d{4}-\d{2}$"), F.lit(True)), F.lit(f"bad_month:{c}")) for c in months]))
    flagged = flag_forbidden(summary.select(*key, *allowed_fields), forbidden_patterns)
    flagged = flagged.withColumn("violations", F.array_sort(F.concat("violations", bad_month)))
    gates = F.col("gate_failures") if "gate_failures" in summary.columns else F.array().cast("array<string>")
    extra = ["gate_failures"] if "gate_failures" in summary.columns else []
    return flagged.join(summary.select(*key, *extra), list(key)).withColumn(
        "publishable", (F.size("violations") == 0) & (F.size(gates) == 0))

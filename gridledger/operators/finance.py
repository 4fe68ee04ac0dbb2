"""Settlement half-hours, as-of rate joins, valuation and financial summaries.

Money is pounds; rates are pence per kWh including VAT, hence every ``/ 100``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.timezones import dst_kind, local_to_utc, utc_to_local, with_clock
from gridledger.operators.events import to_events

HALF_HOUR_SECONDS = 1800
NEGATIVE_CHECKED = ("pv_yield_kwh", "exported_energy_kwh", "consumed_energy_kwh", "imported_energy_kwh")


def half_hour_floor(instant: Column) -> Column:
    seconds = F.unix_seconds(instant)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(HALF_HOUR_SECONDS)))


def _screen_flags(intervals: DataFrame) -> DataFrame:
    negative = F.lit(False)
    for m in NEGATIVE_CHECKED:
        negative = negative | F.coalesce(F.col(m) < 0, F.lit(False))
    impossible = F.coalesce(F.col("interval_end") <= F.col("interval_start"), F.lit(False))
    one_day = F.to_date("interval_end") == F.to_date("interval_start")
    boundary = dst_kind(F.col("interval_start"), F.col("timezone"), F.col("_shift")).isNotNull() | dst_kind(
        F.col("interval_end"), F.col("timezone"), F.when(one_day, F.col("_shift"))).isNotNull()
    return (intervals.withColumn("_negative", negative).withColumn("_impossible", impossible)
            .withColumn("_dst", ~F.col("_negative") & ~F.col("_impossible") & boundary))


def screen_intervals(intervals: DataFrame, zoned_sites: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Screened intervals (with the site zone and its shift) and per-site screening counts."""
    flagged = _screen_flags(with_clock(intervals, zoned_sites, "interval_start"))
    counts = flagged.groupBy("site_id").agg(
        F.count_if("_negative").alias("negative_energy_value"),
        F.count_if("_impossible").alias("impossible_interval_duration"),
        F.count_if("_dst").alias("dst_transition_interval"),
    )
    stacked = F.explode(F.array(
        F.struct(F.lit("negative_energy_value").alias("event_type"), F.lit("error").alias("severity"),
                 F.col("negative_energy_value").alias("count_of_rows")),
        F.struct(F.lit("impossible_interval_duration").alias("event_type"), F.lit("error").alias("severity"),
                 F.col("impossible_interval_duration").alias("count_of_rows")),
        F.struct(F.lit("dst_transition_interval").alias("event_type"), F.lit("warning").alias("severity"),
                 F.col("dst_transition_interval").alias("count_of_rows")),
    ))
    events = counts.select("site_id", stacked.alias("_e")).select("site_id", "_e.*").filter("count_of_rows > 0")
    kept = flagged.filter(~F.col("_negative") & ~F.col("_impossible") & ~F.col("_dst")).drop(
        "_negative", "_impossible", "_dst")
    return kept, events.withColumn("count_of_rows", F.col("count_of_rows").cast("bigint"))


def row_self_consumed(pv: Column, export: Column) -> Column:
    """max(pv − export, 0) per row; NULL if either operand is NULL."""
    return F.when(pv.isNull() | export.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(pv - export, F.lit(0.0)))


def settlement_half_hours(screened: DataFrame) -> DataFrame:
    """Whole intervals placed in the UTC half-hour of their start, summed per (site, half-hour).

    A site has one time zone; as part of the key it leaves only numbers to sum, unless flags are asked for.
    """
    start_utc = half_hour_floor(local_to_utc(F.col("interval_start"), F.col("timezone"), F.col("_shift")))
    grouped = screened.withColumn("settlement_start_utc", start_utc).groupBy("site_id", "timezone", "settlement_start_utc").agg(
        F.coalesce(F.sum("pv_yield_kwh"), F.lit(0.0)).alias("generation_kwh"),
        F.coalesce(F.sum("exported_energy_kwh"), F.lit(0.0)).alias("export_kwh"),
        F.coalesce(F.sum(row_self_consumed(F.col("pv_yield_kwh"), F.col("exported_energy_kwh"))), F.lit(0.0)).alias(
            "self_consumed_kwh"),
        F.count(F.lit(1)).alias("interval_count"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("quality_flags")))).alias("quality_flags"),
    )
    end_utc = F.col("settlement_start_utc") + F.expr("INTERVAL 30 MINUTES")
    return grouped.select(
        "site_id", "settlement_start_utc", end_utc.alias("settlement_end_utc"),
        utc_to_local(F.col("settlement_start_utc"), F.col("timezone")).alias("settlement_start_local"),
        utc_to_local(end_utc, F.col("timezone")).alias("settlement_end_local"),
        "generation_kwh", "export_kwh", "self_consumed_kwh", "interval_count", "quality_flags",
        F.lit("reconstructed").alias("energy_status"),
    )


def asof_rates(slots: DataFrame, rates: DataFrame, key: str = "site_id", directions=("import", "export"),
               start: str = "settlement_start_utc", end: str = "settlement_end_utc") -> DataFrame:
    """Backward as-of join of every slot to the rate in force for each direction.

    The latest rate that starts at or before the slot counts; among rates of one
    start it is the one with the latest end (NULL last), then the highest value, then the last tariff code.
    It applies only if it is open or lasts to the slot's end; there is no fallback to an older rate.

    Rates are carried forward in two steps: from day to day over each day's last
    rate, which are few rows, and from slot to slot within a day.  So the history of one ``key``
    is many groups, never one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rate = F.struct(F.col("value_inc_vat").alias("value"), "valid_to", "tariff_code")
    rank = F.struct("valid_from", F.coalesce(F.unix_micros("valid_to"), F.lit(2**63 - 1)).alias("ends"), "value_inc_vat", "tariff_code")
    own = {d: F.when(F.col("direction") == d, rank) for d in directions}
    slot = F.struct(*[c for c in slots.columns if c not in keys])

    rate_rows = rates.filter(F.col("valid_from").isNotNull()).select(
        *keys, F.to_date("valid_from").alias("_day"), rank.alias("_rank"), *[F.when(own[d].isNotNull(), rate).alias(f"_{d}") for d in directions])
    slot_rows = slots.select(*keys, F.to_date(start).alias("_day"), F.col(start).alias("_t"), slot.alias("_slot"))
    closing = rates.filter(F.col("valid_from").isNotNull()).groupBy(*keys, F.to_date("valid_from").alias("_day")).agg(
        *[F.max_by(rate, own[d]).alias(f"_{d}") for d in directions])
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = closing.unionByName(slot_rows.select(*keys, "_day").distinct(), allowMissingColumns=True).groupBy(*keys, "_day").agg(
        *[F.first(f"_{d}", ignorenulls=True).alias(f"_{d}") for d in directions])
    opening = days.select(*keys, "_day", *[F.last(f"_{d}", ignorenulls=True).over(earlier).alias(f"_open_{d}") for d in directions])

    so_far = Window.partitionBy(*keys, "_day").orderBy(
        F.coalesce("_t", "_rank.valid_from"), F.col("_slot").isNotNull(), "_rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = rate_rows.unionByName(slot_rows, allowMissingColumns=True).withColumns(
        {f"_{d}": F.last(f"_{d}", ignorenulls=True).over(so_far) for d in directions}).filter(F.col("_slot").isNotNull())
    out = within.join(opening, [*keys, "_day"], "left")
    columns = []
    for d in directions:
        found = F.coalesce(f"_{d}", f"_open_{d}")
        applies = found["valid_to"].isNull() | (found["valid_to"] >= F.col(f"_slot.{end}"))
        columns += [F.when(applies, found["value"]).alias(f"{d}_rate_p_per_kwh"), F.when(applies, found["tariff_code"]).alias(f"{d}_tariff_code")]
    return out.select(*keys, "_slot.*", *columns)


def export_agreement_windows(active: DataFrame) -> DataFrame:
    """Per site, the validity windows of its active export agreements (a few per site)."""
    return active.filter(F.col("direction") == "export").groupBy("site_id").agg(
        F.collect_list(F.struct("valid_from", "valid_to")).alias("_export_windows"))


def value_half_hours(priced: DataFrame, export_windows: DataFrame) -> DataFrame:
    """Value every half-hour with both rates; others stay, valued 0, with the export gap reason."""
    df = priced.join(export_windows, "site_id", "left")
    start = F.col("settlement_start_utc")
    in_agreement = F.exists(F.coalesce("_export_windows", F.array().cast("array<struct<valid_from:timestamp,valid_to:timestamp>>")),
                            lambda w: (start >= w["valid_from"]) & (w["valid_to"].isNull() | (start < w["valid_to"])))
    status = F.when(in_agreement, "agreement_existed_rate_missing").otherwise("before_export_agreement")
    included = F.col("import_rate_p_per_kwh").isNotNull() & F.col("export_rate_p_per_kwh").isNotNull()
    avoided = F.when(included, F.col("self_consumed_kwh") * F.col("import_rate_p_per_kwh") / 100).otherwise(0.0)
    income = F.when(included, F.col("export_kwh") * F.col("export_rate_p_per_kwh") / 100).otherwise(0.0)
    return (
        df.withColumn("included", included)
        .withColumn("avoided_import_value", avoided)
        .withColumn("export_income", income)
        .withColumn("total_financial_benefit", F.col("avoided_import_value") + F.col("export_income"))
        .withColumn("financial_status", F.when(included, "exact_tariff_rate_reconstructed_energy")
                    .otherwise("excluded_missing_tariff_rate"))
        .withColumn("export_agreement_status", F.when(F.col("export_rate_p_per_kwh").isNull(), status))
        .withColumn("export_gap_reason", F.when(F.col("export_rate_p_per_kwh").isNotNull(), "covered").otherwise(status))
        .drop("_export_windows")
    )


HALF_HOUR_COLUMNS = (
    "site_id", "settlement_start_utc", "settlement_end_utc", "settlement_start_local", "generation_kwh", "export_kwh",
    "self_consumed_kwh", "import_rate_p_per_kwh", "export_rate_p_per_kwh", "avoided_import_value", "export_income",
    "total_financial_benefit", "included", "financial_status", "export_gap_reason",
)


def export_agreement_status(valued: DataFrame) -> DataFrame:
    return valued.filter(F.col("export_rate_p_per_kwh").isNull()).select(
        "site_id", "settlement_start_utc", "export_kwh", F.col("export_agreement_status").alias("status"))


def monthly_financial_summary(valued: DataFrame, grain: str = "month") -> DataFrame:
    """Included half-hours summed per site and local month (or year), unrounded."""
    fmt = "yyyy-MM" if grain == "month" else "yyyy"
    period_start = F.trunc(F.to_date("settlement_start_local"), "month" if grain == "month" else "year")
    period_end = F.last_day("_p") if grain == "month" else F.date_add(F.add_months("_p", 12), -1)
    return (
        valued.filter("included").withColumn("_p", period_start)
        .groupBy("site_id", "_p").agg(
            F.sum("generation_kwh").alias("generation_kwh"), F.sum("export_kwh").alias("export_kwh"),
            F.sum("self_consumed_kwh").alias("estimated_self_consumed_solar_kwh"),
            F.sum("avoided_import_value").alias("avoided_import_value"), F.sum("export_income").alias("export_income"),
            F.sum("total_financial_benefit").alias("total_financial_benefit"),
            F.count(F.lit(1)).alias("included_intervals"))
        .select("site_id", F.date_format("_p", fmt).alias("period"), period_end.alias("cash_flow_date"),
                "generation_kwh", "export_kwh", "estimated_self_consumed_solar_kwh", "avoided_import_value",
                "export_income", "total_financial_benefit", "included_intervals")
    )


def monthly_bills(priced: DataFrame, zoned_sites: DataFrame) -> DataFrame:
    """What grid electricity cost each site per local month, less export income, and what it would have cost without solar.

    ``priced`` are measured half-hours with the rates in force.  Only those with an import rate enter
    the sums, so a month without any has NULL there.  Export without a rate earns nothing.
    """
    import_rate, export_rate = F.col("import_rate_p_per_kwh"), F.col("export_rate_p_per_kwh")
    total = lambda value: F.sum(F.when(import_rate.isNotNull(), value))
    local_start = utc_to_local(F.col("settlement_start_utc"), F.col("timezone"))
    sums = (priced.join(zoned_sites.select("site_id", "timezone"), "site_id")
            .groupBy("site_id", F.date_format(local_start, "yyyy-MM").alias("period")).agg(
                F.count(F.lit(1)).alias("half_hours"), F.count(import_rate).alias("priced_half_hours"),
                total(F.col("grid_import_kwh") * import_rate / 100).alias("import_cost_gbp"),
                total(F.coalesce(F.col("grid_export_kwh") * export_rate / 100, F.lit(0.0))).alias("export_income_gbp"),
                total(F.when(export_rate.isNull(), F.col("grid_export_kwh")).otherwise(0.0)).alias("unpaid_export_kwh"),
                total(F.col("household_demand_kwh") * import_rate / 100).alias("cost_without_solar_gbp"),
                total(F.col("grid_import_kwh")).alias("_imported")))
    net = F.col("import_cost_gbp") - F.col("export_income_gbp")
    return sums.select(
        "site_id", "period", "half_hours", "priced_half_hours", "import_cost_gbp", "export_income_gbp", "unpaid_export_kwh",
        net.alias("net_cost_gbp"), "cost_without_solar_gbp", (F.col("cost_without_solar_gbp") - net).alias("saving_gbp"),
        F.try_divide(F.col("import_cost_gbp") * 100, "_imported").alias("average_import_price_p_per_kwh"))


def uncovered_export_estimate(valued: DataFrame) -> DataFrame:
    """Export during agreements without a rate, valued at the lowest matched export rate."""
    agg = valued.groupBy("site_id").agg(
        F.sum(F.when(F.col("export_agreement_status") == "agreement_existed_rate_missing", F.col("export_kwh"))).alias("_u"),
        F.min("export_rate_p_per_kwh").alias("lowest_export_rate_p_per_kwh"),
    )
    estimate = F.when(F.col("_u").isNotNull() & F.col("lowest_export_rate_p_per_kwh").isNotNull(),
                      F.col("_u") * F.col("lowest_export_rate_p_per_kwh") / 100).otherwise(0.0)
    return agg.select("site_id", F.coalesce("_u", F.lit(0.0)).alias("uncovered_export_kwh"),
                      "lowest_export_rate_p_per_kwh", estimate.alias("estimated_value"))


def lifetime_financial_summary(valued: DataFrame) -> DataFrame:
    """Lifetime confirmed and estimated benefit per site, with coverage and status."""
    inc = F.col("included")
    agg = valued.groupBy("site_id").agg(
        F.coalesce(F.sum(F.when(inc, F.col("avoided_import_value"))), F.lit(0.0)).alias("_a"),
        F.coalesce(F.sum(F.when(inc, F.col("export_income"))), F.lit(0.0)).alias("_e"),
        F.coalesce(F.sum(F.when(inc, F.col("total_financial_benefit"))), F.lit(0.0)).alias("_t"),
        F.count_if(inc).alias("_inc"), F.count(F.lit(1)).alias("_all"),
        F.min("settlement_start_utc").alias("period_start"), F.max("settlement_end_utc").alias("period_end"),
    )
    est = uncovered_export_estimate(valued).select("site_id", F.col("estimated_value").alias("_u"))
    status = F.when(F.col("_inc") > 0, "confirmed").otherwise("no_supported_intervals")
    coverage = F.bround(F.col("_inc") / F.col("_all") * 100, 4)
    return agg.join(est, "site_id", "left").select(
        "site_id", F.bround("_a", 2).alias("confirmed_avoided_import_value"),
        F.bround("_e", 2).alias("confirmed_export_income"), F.bround("_t", 2).alias("confirmed_financial_benefit"),
        F.coalesce("_u", F.lit(0.0)).alias("estimated_uncovered_export_value"),
        F.bround(F.col("_t") + F.coalesce("_u", F.lit(0.0)), 2).alias("estimated_lifetime_financial_benefit"),
        coverage.alias("energy_coverage_percentage"), coverage.alias("tariff_coverage_percentage"),
        (F.col("_all") - F.col("_inc")).cast("bigint").alias("excluded_intervals"),
        status.alias("avoided_import_status"), status.alias("export_income_status"),
        status.alias("total_financial_benefit_status"), "period_start", "period_end",
    )


def rate_coverage_events(valued: DataFrame) -> DataFrame:
    """Coverage events per site: missing rates, tariff gaps, export gap reasons, and the reconciliation note."""
    agg = valued.groupBy("site_id").agg(
        F.count_if(F.col("import_rate_p_per_kwh").isNull()).alias("half_hours_without_import_rate"),
        F.count_if(F.col("export_rate_p_per_kwh").isNull()).alias("half_hours_without_export_rate"),
        F.count_if(~F.col("included")).alias("tariff_coverage_gap"),
    )
    names = ("half_hours_without_import_rate", "half_hours_without_export_rate", "tariff_coverage_gap")
    stacked = F.explode(F.array(*[
        F.struct(F.lit(n).alias("event_type"), F.lit("error").alias("severity"), F.col(n).cast("bigint").alias("count_of_rows"),
                 F.lit(None).cast("double").alias("energy_kwh")) for n in names] + [
        F.struct(F.lit("export_statement_reconciliation_not_performed").alias("event_type"), F.lit("info").alias("severity"),
                 F.lit(0).cast("bigint").alias("count_of_rows"), F.lit(None).cast("double").alias("energy_kwh"))]))
    counts = agg.select("site_id", stacked.alias("_e")).select("site_id", "_e.*").filter(
        (F.col("count_of_rows") > 0) | (F.col("event_type") == "export_statement_reconciliation_not_performed"))
    reasons = valued.filter(F.col("export_gap_reason") != "covered").groupBy("site_id", "export_gap_reason").agg(
        F.count(F.lit(1)).alias("count_of_rows"), F.coalesce(F.sum("export_kwh"), F.lit(0.0)).alias("energy_kwh"))
    reasons = reasons.select(
        "site_id", F.concat(F.lit("missing_export_coverage_"), "export_gap_reason").alias("event_type"),
        F.when(F.col("export_gap_reason") == "before_export_agreement", "info").otherwise("error").alias("severity"),
        F.col("count_of_rows").cast("bigint"), "energy_kwh")
    return counts.unionByName(reasons)


def financial_events(screening: DataFrame, agreement_events: DataFrame, rate_events: DataFrame,
                     endpoint_errors: DataFrame, coverage: DataFrame) -> DataFrame:
    """The financial quality report in the shared event shape."""
    return (
        to_events(screening, "@event_type", "@severity", count_of_rows="@count_of_rows")
        .unionByName(to_events(agreement_events, "@event_type", "@severity", count_of_rows="@count_of_rows",
                               message="@agreement_id"))
        .unionByName(to_events(rate_events, "@event_type", "@severity", count_of_rows="@count_of_rows",
                               tariff_code="@tariff_code"))
        .unionByName(to_events(endpoint_errors, "rate_endpoint_error", "warning", direction="@direction",
                               tariff_code="@tariff_code", message="@source_endpoint", count_of_rows=1))
        .unionByName(to_events(coverage, "@event_type", "@severity", count_of_rows="@count_of_rows",
                               energy_kwh="@energy_kwh"))
    )

"""Discounted cash flows, seasonal projection and payback of each site's installation.

Monthly benefits are discounted to installation-date value with the
effective monthly rate ``(1 + annual)^(1/12) − 1`` and whole elapsed months
(``F.months_between`` counts 31 Jan → 28 Feb as a month, so the months are
spelled out).  Each site's flows are a few hundred rows, so per-site windows
are cheap at any fleet size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROJECTION_YEARS = 25
HISTORICAL = "historical_confirmed_benefit"
PROJECTED = "projected_seasonal_benefit"


def monthly_rate(annual: Column) -> Column:
    return F.pow(F.lit(1.0) + annual, F.lit(1.0 / 12)) - 1


def months_from_installation(installed: Column, when: Column) -> Column:
    months = (F.year(when) - F.year(installed)) * 12 + (F.month(when) - F.month(installed))
    months = months - F.when(F.dayofmonth(when) < F.dayofmonth(installed), 1).otherwise(0)
    return F.greatest(months, F.lit(0)).cast("int")


def _site_terms(sites: DataFrame) -> DataFrame:
    return sites.select(
        "site_id", F.col("installation_cost_gbp").alias("_cost"), F.col("installation_date").alias("_installed"),
        F.col("discount_rate_annual").alias("_annual"), monthly_rate(F.col("discount_rate_annual")).alias("_r"))


def _discount(df: DataFrame) -> DataFrame:
    m = months_from_installation(F.col("_installed"), F.col("cash_flow_date"))
    growth = F.pow(F.lit(1.0) + F.col("_r"), m)
    return df.withColumns({
        "months_from_installation": m,
        "discount_factor": F.bround(F.lit(1.0) / growth, 12),
        "discounted_cash_flow": F.bround(F.col("total_financial_benefit") / growth, 6),
        "avoided_import_value": F.bround("avoided_import_value", 6),
        "export_income": F.bround("export_income", 6),
        "total_financial_benefit": F.bround("total_financial_benefit", 6),
    })


def history_before(monthly: DataFrame, as_of_month: str | None) -> DataFrame:
    """Monthly summary rows of months before ``as_of_month`` ('yyyy-MM'), or all of them."""
    return monthly if as_of_month is None else monthly.filter(F.col("period") < F.lit(as_of_month))


def discounted_history(monthly: DataFrame, valid_sites: DataFrame) -> DataFrame:
    """Historical monthly benefits discounted to installation-date value."""
    df = _discount(monthly.join(_site_terms(valid_sites), "site_id"))
    return df.select("site_id", "period", "cash_flow_date", "avoided_import_value", "export_income",
                     "total_financial_benefit", "months_from_installation", "discount_factor", "discounted_cash_flow")


def seasonal_benefit_profile(history: DataFrame) -> DataFrame:
    """Mean historical benefit per calendar month; unseen months take the overall mean total as export."""
    h = history.withColumn("calendar_month", F.month("cash_flow_date"))
    overall = h.groupBy("site_id").agg(F.avg("total_financial_benefit").alias("_mean_total"))
    per_month = h.groupBy("site_id", "calendar_month").agg(
        F.avg("avoided_import_value").alias("_a"), F.avg("export_income").alias("_e"),
        F.avg("total_financial_benefit").alias("_t"), F.count(F.lit(1)).alias("_n"))
    grid = overall.select("site_id", "_mean_total", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("calendar_month"))
    out = grid.join(per_month, ["site_id", "calendar_month"], "left")
    seen = F.col("_n").isNotNull()
    return out.select(
        "site_id", F.col("calendar_month").cast("int"),
        F.when(seen, F.col("_a")).otherwise(0.0).alias("avoided_import_value"),
        F.when(seen, F.col("_e")).otherwise(F.col("_mean_total")).alias("export_income"),
        F.when(seen, F.col("_t")).otherwise(F.col("_mean_total")).alias("total_financial_benefit"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("history_months"))


def _cumulative(flows: DataFrame) -> DataFrame:
    order = Window.partitionBy("site_id").orderBy("cash_flow_date", "flow_type", "_tie").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    nominal = F.sum("total_financial_benefit").over(order)
    discounted = F.sum("discounted_cash_flow").over(order)
    return flows.withColumns({
        "cumulative_nominal_benefit": nominal,
        "cumulative_discounted_benefit": discounted,
    }).withColumns({
        "nominal_recovery_percentage": F.bround(F.col("cumulative_nominal_benefit") / F.col("_cost") * 100, 4),
        "discounted_recovery_percentage": F.bround(F.col("cumulative_discounted_benefit") / F.col("_cost") * 100, 4),
        "npv": F.col("cumulative_discounted_benefit") - F.col("_cost"),
        "simple_payback_reached": F.col("cumulative_nominal_benefit") >= F.col("_cost"),
        "discounted_payback_reached": F.col("cumulative_discounted_benefit") >= F.col("_cost"),
    })


CASH_FLOW_COLUMNS = (
    "site_id", "period", "cash_flow_date", "flow_type", "source_status", "total_financial_benefit",
    "months_from_installation", "discount_factor", "discounted_cash_flow", "cumulative_nominal_benefit",
    "cumulative_discounted_benefit", "nominal_recovery_percentage", "discounted_recovery_percentage", "npv",
    "simple_payback_reached", "discounted_payback_reached",
)


def project_cash_flows(history: DataFrame, valid_sites: DataFrame, capital_events: DataFrame,
                       projection_years: int = PROJECTION_YEARS) -> DataFrame:
    """History, capital events and seasonal projection until discounted payback, with running totals.

    The full horizon is built, the first row reaching discounted payback is
    found, projected rows after the later of that row and the first projected
    month are cut, and the running totals are recomputed.  Sites without
    history give no rows.
    """
    terms = _site_terms(valid_sites)
    hist = history.join(terms, "site_id").select(
        "site_id", "period", "cash_flow_date", "avoided_import_value", "export_income", "total_financial_benefit",
        F.lit(HISTORICAL).alias("flow_type"), F.lit("confirmed").alias("source_status"),
        F.lit(0).cast("bigint").alias("_tie"), "_cost", "_installed", "_r")
    has_history = hist.select("site_id").distinct()
    events = capital_events.join(has_history, "site_id", "left_semi").join(terms, "site_id").select(
        "site_id", F.date_format("event_date", "yyyy-MM").alias("period"), F.col("event_date").alias("cash_flow_date"),
        F.lit(0.0).alias("avoided_import_value"), F.lit(0.0).alias("export_income"),
        (-F.abs("amount_gbp")).alias("total_financial_benefit"),
        F.concat(F.lit("capital_event:"), F.col("category")).alias("flow_type"),
        F.lit("capital_event").alias("source_status"), F.col("event_id").cast("bigint").alias("_tie"),
        "_cost", "_installed", "_r")
    last = history.groupBy("site_id").agg(F.max("cash_flow_date").alias("_last_hist"))
    horizon = last.join(terms, "site_id").withColumns({
        "_first": F.trunc(F.add_months("_last_hist", 1), "month"),
        "_end": F.add_months("_installed", 12 * projection_years),
    })
    final_month = F.when(F.last_day(F.trunc("_end", "month")) <= F.col("_end"), F.trunc("_end", "month")).otherwise(
        F.add_months(F.trunc("_end", "month"), -1))
    months = F.when(F.col("_first") <= final_month,
                    F.sequence(F.col("_first"), final_month, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>"))
    projected_months = horizon.select("site_id", "_first", "_cost", "_installed", "_r",
                                      F.explode(months).alias("_month"))
    profile = seasonal_benefit_profile(history)
    projected = projected_months.join(
        profile, (projected_months.site_id == profile.site_id) & (F.month("_month") == profile.calendar_month)
    ).select(
        projected_months.site_id, F.date_format("_month", "yyyy-MM").alias("period"),
        F.last_day("_month").alias("cash_flow_date"), "avoided_import_value", "export_income", "total_financial_benefit",
        F.lit(PROJECTED).alias("flow_type"), F.lit("projected_from_measured_history").alias("source_status"),
        F.lit(0).cast("bigint").alias("_tie"), "_cost", "_installed", "_r")
    flows = _cumulative(_discount(hist.unionByName(events).unionByName(projected)))
    site = Window.partitionBy("site_id")
    first_cross = F.min(F.when(F.col("discounted_payback_reached"), F.col("cash_flow_date"))).over(site)
    first_projected = F.min(F.when(F.col("flow_type") == PROJECTED, F.col("cash_flow_date"))).over(site)
    # A site that never pays back keeps its whole projection.
    cut = F.when(first_cross.isNotNull(), F.greatest(first_cross, first_projected))
    kept = flows.withColumn("_cut", cut).filter(
        (F.col("flow_type") != PROJECTED) | F.col("_cut").isNull() | (F.col("cash_flow_date") <= F.col("_cut")))
    return _cumulative(kept.drop("_cut")).select(*CASH_FLOW_COLUMNS, "avoided_import_value", "export_income", "_tie",
                                                 "_cost", "_installed", "_r")


def payback_summary(flows: DataFrame, valid_sites: DataFrame) -> DataFrame:
    """Per site: confirmed benefit, NPV and recovery from history; first payback months from all rows."""
    order_key = F.struct("cash_flow_date", "flow_type", "_tie")
    confirmed = F.col("source_status") == "confirmed"
    agg = flows.groupBy("site_id").agg(
        F.coalesce(F.sum(F.when(confirmed, F.col("total_financial_benefit"))), F.lit(0.0)).alias("_nominal"),
        F.coalesce(F.sum(F.when(confirmed, F.col("discounted_cash_flow"))), F.lit(0.0)).alias("_discounted"),
        F.min_by(F.when(F.col("simple_payback_reached"), F.col("period")),
                 F.when(F.col("simple_payback_reached"), order_key)).alias("projected_simple_payback_month"),
        F.min_by(F.when(F.col("discounted_payback_reached"), F.col("period")),
                 F.when(F.col("discounted_payback_reached"), order_key)).alias("projected_discounted_payback_month"),
        F.max("cash_flow_date").alias("projection_end_date"),
    )
    terms = valid_sites.select("site_id", F.col("installation_cost_gbp").alias("installation_cost"),
                               "installation_date", F.col("discount_rate_annual").alias("annual_discount_rate"))
    return agg.join(terms, "site_id").select(
        "site_id", "installation_cost", "installation_date", "annual_discount_rate",
        monthly_rate(F.col("annual_discount_rate")).alias("effective_monthly_discount_rate"),
        F.bround("_nominal", 2).alias("confirmed_lifetime_nominal_benefit"),
        F.bround("_discounted", 2).alias("discounted_historical_benefit"),
        F.bround(F.col("_nominal") / F.col("installation_cost") * 100, 4).alias("nominal_recovery_percentage"),
        F.bround(F.col("_discounted") / F.col("installation_cost") * 100, 4).alias("discounted_recovery_percentage"),
        F.bround(F.col("_discounted") - F.col("installation_cost"), 2).alias("current_npv"),
        "projected_simple_payback_month", "projected_discounted_payback_month", "projection_end_date",
        F.lit("ok").alias("calculation_status"))


def payback_by_year(flows: DataFrame) -> DataFrame:
    """Per site and calendar year: nominal and discounted flow, closing running totals and NPV."""
    last = F.max_by(F.struct("cumulative_nominal_benefit", "cumulative_discounted_benefit", "npv"),
                    F.struct("cash_flow_date", "flow_type", "_tie"))
    return flows.groupBy("site_id", F.year("cash_flow_date").cast("int").alias("year")).agg(
        F.sum("total_financial_benefit").alias("nominal_cash_flow"),
        F.sum("discounted_cash_flow").alias("discounted_cash_flow"), last.alias("_close"),
    ).select("site_id", "year", "nominal_cash_flow", "discounted_cash_flow",
             F.col("_close.cumulative_nominal_benefit").alias("closing_cumulative_nominal_benefit"),
             F.col("_close.cumulative_discounted_benefit").alias("closing_cumulative_discounted_benefit"),
             F.col("_close.npv").alias("closing_npv"))

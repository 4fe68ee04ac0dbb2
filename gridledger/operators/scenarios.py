"""Tariff comparison: replay each site's measured half-hours under other tariffs.

Every site is priced under every scenario (a pair of import and export
products).  Scenario prices are resolved once per tariff code on the set of
half-hours that code is needed for, then joined back on (tariff, half-hour),
so the as-of window never grows with the number of sites.  The battery
backtest is the only order-dependent step and runs per site in
``applyInPandas``; a group holds the half-hours of its periods (17,520 a year)
under every scenario, whatever the fleet size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger.functions.timezones import dst_kind, local_to_utc, utc_to_local, with_clock
from gridledger.operators.finance import asof_rates, half_hour_floor

# Tokens that make a supplier product worth comparing (dynamic, export, variable, flexible).
PRODUCT_TOKENS = ("AGILE", "OUTGOING", "FLUX", "VAR", "FLEX")
ACTIONABLE_STATUSES = ("eligible", "historical_only")
# Coverage needed before a difference is trusted, and days before it is annualised.
RELIABLE_COVERAGE = 99.0
MIN_ANNUALISED_DAYS = 90
# Local hours [start, end) of the midday export window, when solar export is usually highest.
PEAK_EXPORT_START_HOUR = 11
PEAK_EXPORT_END_HOUR = 16
# Battery defaults when a site leaves a value NULL.
DEFAULT_POWER_KW = 3.0
DEFAULT_EFFICIENCY = 0.95
# Energy up to this is what rounding leaves of a surplus or need that was met in full.
NOTHING_KWH = 1e-12

REPRESENTATIVE = "representative_12_months"
CASE_STUDY = "case_study"


def _half_hour() -> Column:
    return F.expr("INTERVAL 30 MINUTES")


def _money(x: Column) -> Column:
    return F.bround(x, 2)


def relevant_products(products: DataFrame) -> DataFrame:
    """Products whose upper-cased code or name contains a comparison token."""
    tokens = F.array(*[F.lit(t) for t in PRODUCT_TOKENS])
    code, name = F.upper(F.col("product_code")), F.upper(F.coalesce(F.col("display_name"), F.lit("")))
    matched = F.array_sort(F.filter(tokens, lambda t: F.contains(code, t) | F.contains(name, t)))
    return products.select(
        "product_code", "display_name", "is_variable", "is_prepay", "is_business",
        F.col("available_from").cast("timestamp").alias("available_from"),
        F.col("available_to").cast("timestamp").alias("available_to"),
        F.col("retrieved_at").cast("timestamp").alias("retrieved_at"),
        matched.alias("matched_tokens"),
    ).filter(F.size("matched_tokens") > 0)


def scenario_eligibility_events(scenarios: DataFrame) -> DataFrame:
    """A warning for every scenario whose status is not actionable (NULL included)."""
    actionable = F.coalesce(F.col("eligibility_status").isin(*ACTIONABLE_STATUSES), F.lit(False))
    return scenarios.filter(~actionable).select(
        "scenario_name", "eligibility_status", F.lit("tariff_pairing_not_actionable").alias("event_type"),
        F.lit("warning").alias("severity"))


def site_regions(agreements: DataFrame) -> DataFrame:
    """Region of each site: upper-cased last segment of its first agreement's tariff code."""
    first = Window.partitionBy("site_id").orderBy(F.col("valid_from").asc_nulls_last(), "agreement_id")
    return (agreements.filter(F.col("tariff_code").isNotNull())
            .withColumn("_n", F.row_number().over(first)).filter("_n = 1")
            .select("site_id", F.upper(F.substring_index("tariff_code", "-", -1)).alias("region")))


def unit_rate_counts(scenario_rates: DataFrame) -> DataFrame:
    return scenario_rates.filter(F.col("rate_kind") == "unit").groupBy("tariff_code").agg(
        F.count(F.lit(1)).alias("n"))


def scenario_tariff_codes(regions: DataFrame, scenarios: DataFrame, scenario_rates: DataFrame) -> DataFrame:
    """Every site with a region × every scenario, with regional tariff codes and their unit-rate counts.

    The product is the output itself: one row per site and scenario.
    """
    pairs = regions.join(scenarios, how="cross").select(
        "site_id", "scenario_name", "region",
        F.concat(F.lit("E-1R-"), F.col("import_product_code"), F.lit("-"), F.col("region")).alias("import_tariff_code"),
        F.concat(F.lit("E-1R-"), F.col("export_product_code"), F.lit("-"), F.col("region")).alias("export_tariff_code"),
    )
    counts = unit_rate_counts(scenario_rates)
    imp = counts.select(F.col("tariff_code").alias("import_tariff_code"), F.col("n").alias("import_rate_count"))
    exp = counts.select(F.col("tariff_code").alias("export_tariff_code"), F.col("n").alias("export_rate_count"))
    zero = F.lit(0).cast("bigint")
    return (pairs.join(imp, "import_tariff_code", "left").join(exp, "export_tariff_code", "left")
            .select("site_id", "scenario_name", "region", "import_tariff_code", "export_tariff_code",
                    F.coalesce("import_rate_count", zero).alias("import_rate_count"),
                    F.coalesce("export_rate_count", zero).alias("export_rate_count")))


def scenario_standing_charges(codes: DataFrame, scenarios: DataFrame, scenario_rates: DataFrame,
                              periods: DataFrame) -> DataFrame:
    """Daily standing charge per site, scenario and period.

    ``periods`` has (site_id, [comparison_basis,] period_start, period_end).
    The scenario's own charge wins; else the latest-starting standing rate of
    the import code overlapping the period; else its latest-starting one at
    all; else 0.
    """
    extra = [c for c in periods.columns if c not in ("site_id", "period_start", "period_end")]
    standing = scenario_rates.filter(F.col("rate_kind") == "standing").select(
        F.col("tariff_code").alias("import_tariff_code"), F.col("valid_from").alias("_f"),
        F.col("valid_to").alias("_t"), F.col("value_inc_vat").alias("_v"))
    base = (codes.select("site_id", "scenario_name", "import_tariff_code")
            .join(periods, "site_id")
            .join(scenarios.select("scenario_name", "standing_charge_p_per_day"), "scenario_name"))
    keys = ["site_id", "scenario_name", *extra]
    overlaps = (F.col("_f") < F.col("period_end")) & (F.col("_t").isNull() | (F.col("_t") > F.col("period_start")))
    picked = base.join(standing, "import_tariff_code", "left").groupBy(*keys).agg(
        F.first("standing_charge_p_per_day").alias("_own"),
        F.max_by(F.when(overlaps, F.col("_v")), F.when(overlaps, F.col("_f"))).alias("_period"),
        F.max_by("_v", "_f").alias("_regional"),
    )
    return picked.select(
        *keys,
        F.coalesce("_own", "_period", "_regional", F.lit(0.0)).cast("double").alias("standing_charge_p_per_day"),
        F.when(F.col("_own").isNotNull(), "scenario").when(F.col("_period").isNotNull(), "period_rate")
        .when(F.col("_regional").isNotNull(), "regional_rate").otherwise("default").alias("source"),
    )


def measured_half_hours(intervals: DataFrame, valid_sites: DataFrame) -> DataFrame:
    """UTC half-hours of generation, grid flows and demand; only invalid local starts are dropped."""
    kept = with_clock(intervals, valid_sites, "interval_start").filter(
        dst_kind(F.col("interval_start"), F.col("timezone"), F.col("_shift")).isNull())
    pv, exp, imp = F.col("pv_yield_kwh"), F.col("exported_energy_kwh"), F.col("imported_energy_kwh")
    demand = F.when(pv.isNull() | exp.isNull() | imp.isNull(), F.lit(None).cast("double")).otherwise(
        F.greatest(pv - exp, F.lit(0.0)) + imp)
    slot = half_hour_floor(local_to_utc(F.col("interval_start"), F.col("timezone"), F.col("_shift")))
    zero = F.lit(0.0)
    return kept.withColumn("settlement_start_utc", slot).groupBy("site_id", "settlement_start_utc").agg(
        F.coalesce(F.sum(pv), zero).alias("generation_kwh"),
        F.coalesce(F.sum(imp), zero).alias("grid_import_kwh"),
        F.coalesce(F.sum(exp), zero).alias("grid_export_kwh"),
        F.coalesce(F.sum(demand), zero).alias("household_demand_kwh"),
        F.count(F.lit(1)).alias("row_count"),
    ).select("site_id", "settlement_start_utc", (F.col("settlement_start_utc") + _half_hour()).alias("settlement_end_utc"),
             "generation_kwh", "grid_import_kwh", "grid_export_kwh", "household_demand_kwh", "row_count")


def _code_grid(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Distinct (tariff_code, half-hour) pairs that some site needs a price for.

    Sites of one region share their codes, so half-hours are reduced to one
    row per set of codes before they are spread over the codes.
    """
    sets = codes.select("site_id", F.explode(F.array("import_tariff_code", "export_tariff_code")).alias("_code")).groupBy(
        "site_id").agg(F.array_sort(F.collect_set("_code")).alias("_codes"))
    return (rows.select("site_id", "settlement_start_utc", "settlement_end_utc").join(sets, "site_id")
            .select("_codes", "settlement_start_utc", "settlement_end_utc").distinct()
            .select(F.explode("_codes").alias("tariff_code"), "settlement_start_utc", "settlement_end_utc").distinct())


def with_scenario_prices(rows: DataFrame, codes: DataFrame, scenario_rates: DataFrame) -> DataFrame:
    """Each site's half-hours under every scenario, with the import and export price.

    The as-of rule of the financial job (greatest start at or before the slot,
    latest end then highest value on ties, no fallback) runs once per tariff
    code over the distinct half-hours of the fleet, partitioned by tariff code.
    """
    unit = scenario_rates.filter(F.col("rate_kind") == "unit").select(
        "tariff_code", "valid_from", "valid_to", "value_inc_vat", F.lit("unit").alias("direction"))
    priced = asof_rates(_code_grid(rows, codes), unit, key="tariff_code", directions=("unit",))
    price = lambda side: priced.select(F.col("tariff_code").alias(f"{side}_tariff_code"), "settlement_start_utc",
                                       F.col("unit_rate_p_per_kwh").alias(f"{side}_rate_p_per_kwh"))
    wanted = codes.select("site_id", "scenario_name", "import_tariff_code", "export_tariff_code")
    return (rows.join(wanted, "site_id").join(price("import"), ["import_tariff_code", "settlement_start_utc"], "left")
            .join(price("export"), ["export_tariff_code", "settlement_start_utc"], "left")
            .drop("import_tariff_code", "export_tariff_code"))


def scenario_half_hour_prices(measured: DataFrame, codes: DataFrame, scenario_rates: DataFrame) -> DataFrame:
    """Import and export price of every measured half-hour under every scenario."""
    slots = measured.select("site_id", "settlement_start_utc", "settlement_end_utc")
    return with_scenario_prices(slots, codes, scenario_rates).select(
        "site_id", "scenario_name", "settlement_start_utc", "import_rate_p_per_kwh", "export_rate_p_per_kwh")


def scenario_rate_validation(codes: DataFrame, scenario_rates: DataFrame) -> DataFrame:
    """Missing, repeated and overlapping unit rates of every scenario tariff code in use; a missing one has 0 rows."""
    wanted = codes.select(F.col("import_tariff_code").alias("tariff_code"), F.lit("import").alias("direction")).unionByName(
        codes.select(F.col("export_tariff_code").alias("tariff_code"), F.lit("export").alias("direction"))).distinct()
    unit = scenario_rates.filter(F.col("rate_kind") == "unit").select("tariff_code", "valid_from", "valid_to",
                                                                     "value_inc_vat")
    rows = wanted.join(unit, "tariff_code", "left")
    repeat = Window.partitionBy("tariff_code", "direction", "valid_from", "valid_to", "value_inc_vat").orderBy("valid_from")
    ordered = Window.partitionBy("tariff_code", "direction").orderBy("valid_from", F.col("valid_to").asc_nulls_last())
    flagged = (rows.withColumn("_copy", F.when(F.col("valid_from").isNotNull(), F.row_number().over(repeat)))
               .withColumn("_prev_to", F.lag("valid_to").over(ordered)))
    counts = flagged.groupBy("tariff_code", "direction").agg(
        F.count("valid_from").alias("_rates"),
        F.count_if(F.col("_copy") > 1).alias("_dups"),
        F.count_if(F.col("valid_from") < F.col("_prev_to")).alias("_overlaps"),
    )
    d = F.col("direction")
    events = F.array(
        F.when(F.col("_rates") == 0, F.struct(F.concat(F.lit("missing_"), d, F.lit("_rates")).alias("event_type"),
                                               F.lit("error").alias("severity"), F.lit(0).cast("bigint").alias("n"))),
        F.when(F.col("_dups") > 0, F.struct(F.concat(F.lit("duplicate_"), d, F.lit("_rates")).alias("event_type"),
                                             F.lit("warning").alias("severity"), F.col("_dups").cast("bigint").alias("n"))),
        F.when(F.col("_overlaps") > 0, F.struct(F.concat(F.lit("overlapping_"), d, F.lit("_rates")).alias("event_type"),
                                                 F.lit("error").alias("severity"),
                                                 F.col("_overlaps").cast("bigint").alias("n"))),
    )
    return counts.select("tariff_code", "direction", F.explode(F.array_compact(events)).alias("_e")).select(
        "tariff_code", "direction", "_e.event_type", "_e.severity", F.col("_e.n").alias("count_of_rows"))


def comparison_periods(measured: DataFrame, scenarios: DataFrame, products: DataFrame) -> DataFrame:
    """Representative last-twelve-months and case-study periods per site, with energy coverage."""
    launch_codes = scenarios.select(F.explode(F.array("import_product_code", "export_product_code")).alias("product_code"))
    launch = (products.join(launch_codes.distinct(), "product_code", "left_semi")
              .agg(F.max(F.col("available_from").cast("timestamp")).alias("_launch")))
    last = measured.groupBy("site_id").agg(F.max("settlement_start_utc").alias("_last"))
    month0 = F.date_trunc("month", F.col("_last"))
    periods = last.crossJoin(F.broadcast(launch)).select(
        "site_id", F.explode(F.array(
            F.struct(F.lit(REPRESENTATIVE).alias("comparison_basis"),
                     F.add_months(month0, -12).cast("timestamp").alias("period_start"), month0.alias("period_end")),
            F.struct(F.lit(CASE_STUDY).alias("comparison_basis"), F.col("_launch").alias("period_start"),
                     (F.col("_last") + _half_hour()).alias("period_end")),
        )).alias("_p")).select("site_id", "_p.*").filter(F.col("period_start") < F.col("period_end"))
    inside = (F.col("settlement_start_utc") >= F.col("period_start")) & (F.col("settlement_end_utc") < F.col("period_end"))
    counted = periods.join(measured.select("site_id", "settlement_start_utc", "settlement_end_utc"), "site_id", "left") \
        .groupBy("site_id", "comparison_basis", "period_start", "period_end").agg(F.count_if(inside).alias("half_hour_count"))
    expected = F.floor((F.unix_micros("period_end") - F.unix_micros("period_start")) / F.lit(1_800_000_000)).cast("bigint")
    return counted.select(
        "site_id", "comparison_basis", "period_start", "period_end",
        F.date_format("period_start", "yyyy-MM").alias("start_month"),
        F.date_format(F.col("period_end") - F.expr("INTERVAL 0.000001 SECONDS"), "yyyy-MM").alias("end_month"),
        "half_hour_count", expected.alias("expected_half_hours"),
        F.bround(F.try_divide(F.col("half_hour_count") * 100.0, expected), 4).alias("energy_coverage_percentage"),
    )


def priced_half_hours(measured: DataFrame, periods: DataFrame, codes: DataFrame, scenario_rates: DataFrame) -> DataFrame:
    """Measured half-hours inside each site's period(s), priced under every scenario; nothing else is priced."""
    inside = (F.col("settlement_start_utc") >= F.col("period_start")) & (F.col("settlement_end_utc") < F.col("period_end"))
    return with_scenario_prices(measured.join(periods, "site_id").filter(inside), codes, scenario_rates).withColumn(
        "_priced", F.col("import_rate_p_per_kwh").isNotNull() & F.col("export_rate_p_per_kwh").isNotNull())


def _cost_columns(imp_kwh: str, exp_kwh: str) -> list[Column]:
    priced = F.col("_priced")
    return [
        F.sum(F.when(priced, F.col(imp_kwh) * F.col("import_rate_p_per_kwh") / 100)).alias("_imp_cost"),
        F.sum(F.when(priced, F.col(exp_kwh) * F.col("export_rate_p_per_kwh") / 100)).alias("_exp_income"),
        F.sum(F.when(priced, F.col("household_demand_kwh") * F.col("import_rate_p_per_kwh") / 100)).alias("_demand_cost"),
        F.count_distinct(F.when(priced, F.to_date("settlement_start_utc"))).alias("_days"),
        F.count_if(priced).alias("_priced_rows"),
        F.count(F.lit(1)).alias("_rows"),
        F.min(F.when(priced, F.col("settlement_start_utc"))).alias("_first"),
        F.max(F.when(priced, F.col("settlement_start_utc"))).alias("_last"),
    ]


def _cost_outputs(df: DataFrame, empty_status: str | None = None) -> DataFrame:
    zero = F.lit(0.0)
    standing = F.col("_days") * F.coalesce(F.col("standing_charge_p_per_day"), zero) / 100
    imp_cost, exp_income = F.coalesce(F.col("_imp_cost"), zero), F.coalesce(F.col("_exp_income"), zero)
    net = imp_cost + standing - exp_income
    no_solar = F.coalesce(F.col("_demand_cost"), zero) + standing
    status = F.when(F.col("_priced_rows") == F.col("_rows"), "complete").otherwise("warnings")
    if empty_status:
        status = F.when(F.col("_priced_rows") == 0, empty_status).otherwise(status)
    return df.withColumns({
        "import_energy_cost_gbp": _money(imp_cost), "export_income_gbp": _money(exp_income),
        "standing_charges_gbp": _money(standing), "_net": net, "net_electricity_cost_gbp": _money(net),
        "no_solar_cost_gbp": _money(no_solar), "financial_benefit_vs_no_solar_gbp": _money(no_solar - net),
        "tariff_coverage_percentage": F.bround(F.try_divide(F.col("_priced_rows") * 100.0, F.col("_rows")), 4),
        "data_quality_status": status,
        "_covered_days": F.floor((F.unix_seconds("_last") - F.unix_seconds("_first")) / 86_400) + 1,
    })


def replay_costs(priced: DataFrame, standing: DataFrame, keys: list[str]) -> DataFrame:
    """Replay of measured flows per ``keys`` (site, scenario and any period key)."""
    agg = priced.groupBy(*keys).agg(*_cost_columns("grid_import_kwh", "grid_export_kwh"))
    return _cost_outputs(agg.join(standing, [k for k in keys if k in standing.columns], "left"))


def bucket_shares(priced: DataFrame, keys: list[str], imp_kwh: str = "grid_import_kwh",
                  exp_kwh: str = "grid_export_kwh") -> DataFrame:
    """Import share bought at or below the 25th rate percentile, export share sold at or above the 75th.

    Half-hours are first counted per price, so the percentiles are taken over the prices of a group, weighted by
    their counts, and the half-hours are read once.
    """
    side = lambda name, kwh: F.struct(F.lit(name).alias("side"), F.col(f"{name}_rate_p_per_kwh").alias("price"), F.col(kwh).alias("kwh"))
    flows = priced.filter("_priced").select(*keys, F.explode(F.array(side("import", imp_kwh), side("export", exp_kwh))).alias("_f"))
    prices = flows.groupBy(*keys, "_f.side", "_f.price").agg(F.count(F.lit(1)).alias("_n"), F.sum("_f.kwh").alias("_kwh"))
    group = Window.partitionBy(*keys, "side")
    bound = lambda share: F.percentile("price", share, F.col("_n")).over(group)
    is_import = F.col("side") == "import"
    marked = prices.withColumns({"_cheap": bound(0.25), "_high": bound(0.75)})
    total = lambda chosen: F.sum(F.when(chosen, F.col("_kwh")))
    agg = marked.groupBy(*keys).agg(
        total(is_import).alias("_imp"), total(is_import & (F.col("price") <= F.col("_cheap"))).alias("_ci"),
        total(~is_import).alias("_exp"), total(~is_import & (F.col("price") >= F.col("_high"))).alias("_he"))

    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.bround(F.coalesce(F.col(part), F.lit(0.0)) / F.col(whole) * 100, 4))

    return agg.select(*keys, share("_ci", "_imp").alias("cheap_import_percentage"),
                      share("_he", "_exp").alias("high_value_export_percentage"))


# ---- battery backtest ----

BATTERY_OUT = T.StructType([
    T.StructField("site_id", T.LongType()), T.StructField("scenario_name", T.StringType()),
    T.StructField("comparison_basis", T.StringType()), T.StructField("settlement_start_utc", T.TimestampType()),
    T.StructField("adjusted_import_kwh", T.DoubleType()), T.StructField("adjusted_export_kwh", T.DoubleType()),
    T.StructField("state_of_charge_kwh", T.DoubleType()), T.StructField("grid_charge_kwh", T.DoubleType()),
    T.StructField("battery_export_kwh", T.DoubleType()), T.StructField("throughput_kwh", T.DoubleType()),
])


def _dispatch_site(rows: pd.DataFrame) -> pd.DataFrame:
    """Greedy battery rule over one site's priced half-hours, under all scenarios and periods at once.

    Every scenario and period is a lane.  Everything but the charge is known in
    advance, so one pass over time carries the charges of all lanes from one half-hour to the next and notes what moved.
    """
    lanes = ["scenario_name", "comparison_basis"]
    rows = rows.sort_values([*lanes, "settlement_start_utc"], kind="stable").reset_index(drop=True)
    terms, by_lane = rows.iloc[0], rows.groupby(lanes, sort=False, dropna=False)
    empty, full = (terms["usable_capacity_kwh"] * terms[c] / 100 for c in ("minimum_soc_percent", "maximum_soc_percent"))
    into, out_of = terms["eta_c"], terms["eta_d"]
    most_in, most_out = terms["charge_kw"] / 2, terms["discharge_kw"] / 2
    balance = (rows["generation_kwh"] - rows["household_demand_kwh"]).to_numpy()
    surplus, short = balance.clip(min=0), (-balance).clip(min=0)
    bought_at, sold_at = rows["import_rate_p_per_kwh"], rows["export_rate_p_per_kwh"]
    bound = lambda rate, share: by_lane[rate.name].quantile(share).to_numpy()[by_lane.ngroup()]
    may_buy, may_sell = bool(terms["grid_charging_allowed"]), bool(terms["battery_export_allowed"])

    # Rows by step, and within a step by lane: lanes that have ended are left out of later steps.
    lane, step = by_lane.ngroup().to_numpy(), by_lane.cumcount().to_numpy()
    order = np.argsort(step, kind="stable")
    lane, extra, lack = lane[order], surplus[order], short[order]
    # The most that each half-hour may move, whatever the charge.
    most_stored = np.minimum(extra * into, most_in)
    most_drawn = np.where((bought_at >= bound(bought_at, 0.75)).to_numpy()[order], np.minimum(most_out, lack / out_of), 0.0)
    most_bought = np.where((bought_at <= bound(bought_at, 0.25)).to_numpy()[order], most_in, 0.0)
    most_sold = np.where((sold_at >= bound(sold_at, 0.75)).to_numpy()[order], most_out, 0.0)
    charges = np.full(lane.max() + 1, float(np.clip(terms["initial_soc_kwh"], empty, full)))
    moves = np.zeros((5, len(rows)))
    ends = np.cumsum(np.bincount(step))
    for now in map(slice, [0, *ends[:-1]], ends):
        charge = charges[lane[now]]
        stored = np.minimum(most_stored[now], full - charge)
        drawn = np.minimum(most_drawn[now], charge - empty)
        charge += stored - drawn
        bought = given = 0.0
        if may_buy:
            bought = np.where(extra[now] - stored / into <= NOTHING_KWH, np.minimum(most_bought[now], full - charge), 0.0)
            charge += bought
        if may_sell:
            given = np.where((bought == 0) & (lack[now] - drawn * out_of <= NOTHING_KWH), np.minimum(most_sold[now], charge - empty), 0.0)
            charge -= given
        charges[lane[now]] = charge
        for row, moved in zip(moves, (stored, drawn, bought, given, charge), strict=True):
            row[now] = moved
    solar, covered, grid, sold, level = moves[:, np.argsort(order)]
    return rows[["site_id", *lanes, "settlement_start_utc"]].assign(
        adjusted_import_kwh=(short - covered * out_of).clip(min=0) + grid / into,
        adjusted_export_kwh=(surplus - solar / into).clip(min=0) + sold * out_of,
        state_of_charge_kwh=level, grid_charge_kwh=grid, battery_export_kwh=sold * out_of,
        throughput_kwh=solar + covered + grid + sold).round(6)


def battery_sites(valid_sites: DataFrame) -> DataFrame:
    """Sites with a battery and the parameters of the dispatch rule (defaults where NULL)."""
    c = F.col
    return valid_sites.filter(c("usable_capacity_kwh").isNotNull() & (c("usable_capacity_kwh") > 0)).select(
        "site_id", "usable_capacity_kwh",
        F.coalesce(c("minimum_soc_percent"), F.lit(0.0)).cast("double").alias("minimum_soc_percent"),
        F.coalesce(c("maximum_soc_percent"), F.lit(100.0)).cast("double").alias("maximum_soc_percent"),
        F.coalesce(c("initial_soc_kwh"), F.lit(0.0)).cast("double").alias("initial_soc_kwh"),
        F.coalesce(c("charge_power_limit_kw"), F.lit(DEFAULT_POWER_KW)).alias("charge_kw"),
        F.coalesce(c("discharge_power_limit_kw"), F.lit(DEFAULT_POWER_KW)).alias("discharge_kw"),
        F.coalesce(c("charge_efficiency"), F.lit(DEFAULT_EFFICIENCY)).alias("eta_c"),
        F.coalesce(c("discharge_efficiency"), F.lit(DEFAULT_EFFICIENCY)).alias("eta_d"),
        F.coalesce(c("grid_charging_allowed"), F.lit(False)).alias("grid_charging_allowed"),
        F.coalesce(c("battery_export_allowed"), F.lit(False)).alias("battery_export_allowed"),
    )


def battery_dispatch(priced: DataFrame, batteries: DataFrame) -> DataFrame:
    """Adjusted grid flows and state of charge per priced half-hour; one pandas group per site."""
    rows = priced.filter("_priced").join(batteries, "site_id").select(
        "site_id", "scenario_name", "comparison_basis", "settlement_start_utc", "settlement_end_utc",
        "generation_kwh", "household_demand_kwh", "import_rate_p_per_kwh", "export_rate_p_per_kwh",
        *[c for c in batteries.columns if c != "site_id"])
    return rows.groupBy("site_id").applyInPandas(_dispatch_site, BATTERY_OUT)


def battery_summary(priced: DataFrame, dispatch: DataFrame, batteries: DataFrame, standing: DataFrame) -> DataFrame:
    """Replay costs, bucket shares, throughput and cycles of the battery flows."""
    keys = ["site_id", "scenario_name", "comparison_basis"]
    flows = priced.join(dispatch, [*keys, "settlement_start_utc"], "left")
    costs = flows.groupBy(*keys).agg(
        *_cost_columns("adjusted_import_kwh", "adjusted_export_kwh"),
        F.coalesce(F.sum("throughput_kwh"), F.lit(0.0)).alias("_throughput"),
        F.count_if(F.col("grid_charge_kwh") > 0).alias("grid_charge_half_hours"),
        F.count_if(F.col("battery_export_kwh") > 0).alias("battery_export_half_hours"),
    ).join(batteries.select("site_id", "usable_capacity_kwh"), "site_id")
    out = _cost_outputs(costs.join(standing, keys, "left"), empty_status="no_supported_intervals")
    shares = bucket_shares(flows.filter(F.col("adjusted_import_kwh").isNotNull()), keys,
                           "adjusted_import_kwh", "adjusted_export_kwh")
    return out.join(shares, keys, "left").select(
        *keys, "net_electricity_cost_gbp", "financial_benefit_vs_no_solar_gbp",
        F.bround("_throughput", 3).alias("battery_throughput_kwh"),
        F.bround(F.col("_throughput") / F.col("usable_capacity_kwh"), 3).alias("equivalent_full_battery_cycles"),
        F.col("grid_charge_half_hours").cast("bigint"), F.col("battery_export_half_hours").cast("bigint"),
        "cheap_import_percentage", "high_value_export_percentage", "data_quality_status",
        "_net", "tariff_coverage_percentage", "_covered_days",
    )


def compare_to_baseline(results: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Difference from the baseline scenario's rounded net for the same site, period and strategy."""
    base = scenarios.select("scenario_name", "is_baseline", "eligibility_status", "list_order")
    with_flags = results.join(base, "scenario_name", "left")
    group = Window.partitionBy("site_id", "comparison_basis", "strategy")
    baseline_net = F.max(F.when(F.col("is_baseline"), F.col("net_electricity_cost_gbp"))).over(group)
    diff = F.col("_net") - baseline_net
    annualised = F.when(F.col("tariff_coverage_percentage") >= RELIABLE_COVERAGE,
                        _money(diff / F.col("_covered_days") * 365))
    return with_flags.withColumn("difference_vs_baseline_gbp", _money(diff)).withColumn(
        "annualised_difference_vs_baseline_gbp", annualised)


def rank_scenarios(comparison: DataFrame) -> DataFrame:
    """Rank comparable replay results by net cost; hide unreliable differences.

    Battery results stand beside them without a rank: they rest on a rule, not on what was measured.
    """
    comparable = (F.col("strategy") == "replay") & (F.col("eligibility_status") == "eligible") & (F.col("tariff_coverage_percentage") >= RELIABLE_COVERAGE)
    order = Window.partitionBy("site_id", "comparison_basis", F.col("_comparable")).orderBy(
        "net_electricity_cost_gbp", "list_order", "scenario_name")
    reliable = F.col("tariff_coverage_percentage") >= RELIABLE_COVERAGE
    annual_ok = reliable & (F.col("comparison_basis") == REPRESENTATIVE) & (F.col("_covered_days") >= MIN_ANNUALISED_DAYS)
    return (comparison.withColumn("_comparable", F.coalesce(comparable, F.lit(False)))
            .withColumn("rank", F.when(F.col("_comparable"), F.row_number().over(order)).cast("int"))
            .select("site_id", "comparison_basis", "scenario_name", "strategy", "net_electricity_cost_gbp", "rank",
                    F.when(reliable, F.col("difference_vs_baseline_gbp")).alias("published_difference_gbp"),
                    F.when(annual_ok, F.col("annualised_difference_vs_baseline_gbp")).alias(
                        "published_annualised_difference_gbp")))


def monthly_scenario_costs(priced: DataFrame, standing: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Replay per UTC month of the representative period, with the month's baseline difference."""
    rep = priced.filter(F.col("comparison_basis") == REPRESENTATIVE)
    month_start = F.date_trunc("month", F.col("settlement_start_utc"))
    month_end = F.add_months(month_start, 1).cast("timestamp")
    rows = (rep.withColumn("_m0", month_start).withColumn("_m1", month_end)
            .filter(F.col("settlement_end_utc") <= F.col("_m1")))
    keys = ["site_id", "scenario_name", "comparison_basis", "_m0", "_m1"]
    agg = rows.groupBy(*keys).agg(*_cost_columns("grid_import_kwh", "grid_export_kwh"))
    out = _cost_outputs(agg.join(standing, ["site_id", "scenario_name", "comparison_basis"], "left"))
    expected = (F.unix_micros("_m1") - F.unix_micros("_m0")) / F.lit(1_800_000_000)
    base = scenarios.select("scenario_name", "is_baseline", "eligibility_status")
    group = Window.partitionBy("site_id", "_m0")
    baseline_net = F.max(F.when(F.col("is_baseline"), F.col("net_electricity_cost_gbp"))).over(group)
    return out.join(base, "scenario_name", "left").select(
        "site_id", "scenario_name", F.date_format("_m0", "yyyy-MM").alias("month"), "net_electricity_cost_gbp",
        "tariff_coverage_percentage", F.bround(F.col("_rows") * 100.0 / expected, 4).alias("energy_coverage_percentage"),
        F.when(F.col("tariff_coverage_percentage") >= RELIABLE_COVERAGE,
               _money(F.col("net_electricity_cost_gbp") - baseline_net)).alias("difference_vs_baseline_gbp"),
        "eligibility_status", "data_quality_status")


def in_local_hours(local: Column, start_hour: int, end_hour: int) -> Column:
    """True when the local wall-clock hour lies in ``[start_hour, end_hour)``."""
    return (F.hour(local) >= start_hour) & (F.hour(local) < end_hour)


def peak_export_share(measured: DataFrame, zoned_sites: DataFrame, start_hour: int = PEAK_EXPORT_START_HOUR,
                      end_hour: int = PEAK_EXPORT_END_HOUR) -> DataFrame:
    """Per site and UTC month: export in half-hours starting inside the local window, total export and share.

    One aggregation keyed by site and month; the site zones are joined by key,
    not broadcast, since the site table grows with the fleet.
    """
    if not 0 <= start_hour < end_hour <= 24:
        raise ValueError("need 0 <= start_hour < end_hour <= 24")
    rows = measured.join(zoned_sites.select("site_id", "timezone"), "site_id")
    local = utc_to_local(F.col("settlement_start_utc"), F.col("timezone"))
    inside = in_local_hours(local, start_hour, end_hour)
    month = F.date_format(F.col("settlement_start_utc"), "yyyy-MM")
    sums = rows.groupBy("site_id", month.alias("month")).agg(
        F.sum(F.when(inside, F.col("grid_export_kwh")).otherwise(F.lit(0.0))).alias("peak_export_kwh"),
        F.coalesce(F.sum("grid_export_kwh"), F.lit(0.0)).alias("total_export_kwh"),
        F.count(F.lit(1)).alias("half_hours"))
    return sums.select(
        "site_id", "month", F.bround("peak_export_kwh", 6).alias("peak_export_kwh"),
        F.bround("total_export_kwh", 6).alias("total_export_kwh"),
        F.when(F.col("total_export_kwh") > 0,
               F.bround(F.col("peak_export_kwh") / F.col("total_export_kwh") * 100, 4)).alias("peak_export_percentage"),
        F.col("half_hours").cast("bigint").alias("half_hours"))

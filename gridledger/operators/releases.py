"""Which monthly summaries may be released, and what their figures' fingerprint is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.timezones import utc_to_local, zone_is_valid
from gridledger.operators.sites import validate_sites

FIGURES = ("included_half_hours", "expected_half_hours", "generation_kwh", "avoided_import_value_gbp", "export_income_gbp",
           "total_benefit_gbp")


def wall_clock_half_hours(zone_months: DataFrame) -> DataFrame:
    """Add ``half_hours`` to each ``timezone`` and ``reporting_month``: those whose start the wall clock shows exactly once.

    Quarter-hours of UTC are put on the wall clock, as some zones are a quarter-hour off.
    """
    month = F.to_date(F.concat("reporting_month", F.lit("-01")))
    quarters = F.sequence(F.date_sub(month, 1).cast("timestamp"), F.date_add(F.add_months(month, 1), 1).cast("timestamp"),
                          F.expr("INTERVAL 15 MINUTES"))
    shown = (zone_months.select("timezone", "reporting_month", F.explode(quarters).alias("_at"))
             .withColumn("_local", utc_to_local(F.col("_at"), F.col("timezone")))
             .filter((F.date_format("_local", "yyyy-MM") == F.col("reporting_month")) & (F.minute("_local") % 30 == 0)))
    return (shown.groupBy("timezone", "reporting_month", "_local").agg(F.count(F.lit(1)).alias("_times")).filter("_times = 1")
            .groupBy("timezone", "reporting_month").agg(F.count(F.lit(1)).alias("half_hours")))


def summary_releases(energy: DataFrame, money: DataFrame, sites: DataFrame) -> DataFrame:
    """Every site's measured months with their figures, the reasons to hold them back, and a fingerprint of the figures.

    ``energy`` has each month's ``generation_kwh`` by ``site_id`` and ``reporting_month``, ``money`` the
    monthly financial summary.
    """
    checked = validate_sites(sites).select("site_id", "timezone", "valid")
    financial = money.withColumnRenamed("period", "reporting_month").drop("generation_kwh")
    rows = energy.join(checked, "site_id", "left").join(financial, ["site_id", "reporting_month"], "left")
    zones = checked.filter(zone_is_valid(F.col("timezone"))).select("timezone").distinct()
    clock = wall_clock_half_hours(energy.select("reporting_month").distinct().crossJoin(zones))
    month = F.to_date(F.concat("reporting_month", F.lit("-01")))
    # Cut the noise of summing in another order before the last digit is rounded.
    pounds = lambda column: F.bround(F.bround(column, 6), 2)
    out = rows.join(clock, ["timezone", "reporting_month"], "left").select(
        "site_id", "reporting_month", F.coalesce("included_intervals", F.lit(0)).cast("bigint").alias("included_half_hours"),
        F.coalesce("half_hours", F.day(F.last_day(month)) * 48).cast("bigint").alias("expected_half_hours"),
        F.coalesce("valid", F.lit(False)).alias("_valid"), F.col("included_intervals").isNotNull().alias("_financials"),
        F.bround("generation_kwh", 1).alias("generation_kwh"), pounds("avoided_import_value").alias("avoided_import_value_gbp"),
        pounds("export_income").alias("export_income_gbp"), pounds("total_financial_benefit").alias("total_benefit_gbp"))
    reasons = F.array_compact(F.array(
        F.when(F.col("included_half_hours") < F.col("expected_half_hours"), F.lit("incomplete_month")),
        F.when(~F.col("_valid"), F.lit("invalid_site")), F.when(~F.col("_financials"), F.lit("missing_financials"))))
    return out.withColumn("hold_reasons", reasons).select(
        "site_id", "reporting_month", "included_half_hours", "expected_half_hours", "hold_reasons",
        (F.size("hold_reasons") == 0).alias("releasable"), *FIGURES[2:],
        F.sha2(F.to_json(F.struct("site_id", "reporting_month", *FIGURES)), 256).alias("fingerprint"))

"""Site configuration checks, run before any computation uses a site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.timezones import zone_is_valid

CAPACITY_TOLERANCE_KWP = 0.001


def validate_sites(sites: DataFrame) -> DataFrame:
    """Every site with ``valid`` and the sorted list of its configuration error codes."""
    c = F.col

    def outside(col, lo, hi):
        return F.coalesce((c(col) < lo) | (c(col) > hi), F.lit(True))

    def present_non_positive(col):
        return F.coalesce(c(col) <= 0, F.lit(False))

    soc_bad = F.coalesce(
        (c("minimum_soc_percent") < 0) | (c("minimum_soc_percent") > 100)
        | (c("maximum_soc_percent") < 0) | (c("maximum_soc_percent") > 100)
        | (c("minimum_soc_percent") >= c("maximum_soc_percent")),
        F.lit(False),
    )
    non_positive = (
        F.coalesce((c("panel_count") <= 0) | (c("panel_rating_kw") <= 0) | (c("installed_capacity_kwp") <= 0)
                   | (c("installation_cost_gbp") <= 0), F.lit(True))
        | present_non_positive("charge_power_limit_kw")
        | present_non_positive("discharge_power_limit_kw")
    )
    efficiency_bad = F.coalesce((c("charge_efficiency") <= 0) | (c("charge_efficiency") > 1), F.lit(False)) | F.coalesce(
        (c("discharge_efficiency") <= 0) | (c("discharge_efficiency") > 1), F.lit(False))
    capacity_bad = F.coalesce(
        F.abs(c("panel_count") * c("panel_rating_kw") - c("installed_capacity_kwp")) > CAPACITY_TOLERANCE_KWP,
        F.lit(True))
    checks = [
        ("invalid_timezone", ~F.coalesce(zone_is_valid(c("timezone")), F.lit(False))),
        ("capacity_mismatch", capacity_bad),
        ("azimuth_out_of_range", outside("azimuth_deg", 0, 360)),
        ("pitch_out_of_range", outside("roof_pitch_deg", 0, 90)),
        ("discount_rate_out_of_range", outside("discount_rate_annual", 0, 1)),
        ("soc_limits", soc_bad),
        ("non_positive_value", non_positive),
        ("efficiency_out_of_range", efficiency_bad),
    ]
    errors = F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks])))
    return sites.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


def site_validation(sites: DataFrame) -> DataFrame:
    return validate_sites(sites).select("site_id", "valid", "errors")


def valid_sites(sites: DataFrame) -> DataFrame:
    """Sites that pass every configuration check."""
    return validate_sites(sites).filter("valid").drop("errors", "valid")


def zoned_sites(sites: DataFrame) -> DataFrame:
    """Sites whose time zone is usable (other errors do not block time conversion)."""
    return sites.filter(F.coalesce(zone_is_valid(F.col("timezone")), F.lit(False)))

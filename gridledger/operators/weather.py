"""Weather payloads: forecast vintages, hourly observations, yield benchmarks and forecast error.

Payloads are parsed with explicit schemas (``from_json``); parallel hourly
arrays are read by position with the bounds-safe ``get`` and exploded as one row an hour, so a
short or missing array yields NULLs rather than an error.  Local times in
payloads are converted from the site's own zone; ambiguous local times take
their first occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.text import iso_utc_text
from gridledger.functions.timezones import local_to_utc, with_clock

FORECAST_PROVIDER = "forecast"
DEFAULT_MODEL = "best_match"
# Hourly forecast variables: payload name → output column.
FORECAST_VARIABLES = {
    "shortwave_radiation": "global_horizontal_irradiance_w_m2",
    "direct_normal_irradiance": "direct_normal_irradiance_w_m2",
    "diffuse_radiation": "diffuse_horizontal_irradiance_w_m2",
    "global_tilted_irradiance": "tilted_plane_irradiance_w_m2",
    "cloud_cover": "cloud_cover_percent",
    "temperature_2m": "temperature_c",
    "precipitation": "precipitation_mm",
}
# Reanalysis archive variables kept per hour.
OBSERVATION_VARIABLES = FORECAST_VARIABLES
# Satellite irradiance variables kept per hour.
SATELLITE_VARIABLES = {k: FORECAST_VARIABLES[k] for k in
                       ("shortwave_radiation", "direct_normal_irradiance", "diffuse_radiation")}
# Local hours outside [5, 22] count as night or low sun.
FIRST_DAY_HOUR, LAST_DAY_HOUR = 5, 22
LOW_ACTUAL_KWH = 0.1

_HOURLY = ", ".join(f"{name}: array<double>" for name in FORECAST_VARIABLES)
FORECAST_SCHEMA = (
    f"struct<model: string, model_run: string, hourly: struct<time: array<string>, {_HOURLY}, weather_code: array<int>>,"
    " daily: struct<time: array<string>, sunrise: array<string>, sunset: array<string>>>"
)
BENCHMARK_SCHEMA = (
    "struct<outputs: struct<monthly: struct<fixed: array<struct<month: int, E_m: double>>>,"
    " totals: struct<fixed: struct<E_y: double>>>>"
)


def _is_json_object(text: Column) -> Column:
    parsed = F.try_parse_json(text)
    return F.coalesce(parsed.isNotNull() & F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))


def _site_zones(sites: DataFrame) -> DataFrame:
    return sites.select("site_id", "timezone")


def forecast_runs_with_payload(payloads: DataFrame) -> DataFrame:
    """Every forecast payload that is a JSON object, with its vintage id, before deduplication."""
    rows = payloads.filter((F.col("kind") == "forecast") & _is_json_object(F.col("payload")))
    doc = F.from_json("payload", FORECAST_SCHEMA)
    rows = rows.withColumn("_doc", doc)
    issue = F.coalesce(F.try_to_timestamp(F.col("_doc.model_run")),
                       F.date_trunc("hour", F.col("retrieved_at")))
    model = F.coalesce(F.col("_doc.model"), F.lit(DEFAULT_MODEL))
    payload_hash = F.sha2(F.to_json(F.parse_json("payload")), 256)
    rows = rows.withColumns({"source": F.lit(FORECAST_PROVIDER), "model": model, "issue_time_utc": issue,
                             "payload_sha256": payload_hash})
    run_id = F.substring(F.sha2(F.concat_ws("|", "source", "model", iso_utc_text(F.col("issue_time_utc")),
                                            "payload_sha256"), 256), 1, 32)
    return rows.withColumn("run_id", run_id)


def forecast_runs(payloads: DataFrame) -> DataFrame:
    """One row per forecast vintage; a replay keeps its earliest retrieval."""
    runs = forecast_runs_with_payload(payloads)
    first = F.min_by(F.struct("site_id", "source", "model", "issue_time_utc", "retrieved_at", "payload_sha256"),
                     F.struct("retrieved_at", "payload_id"))
    return runs.groupBy("run_id").agg(first.alias("_r")).select(
        "run_id", "_r.site_id", "_r.source", "_r.model", "_r.issue_time_utc", "_r.retrieved_at", "_r.payload_sha256")


def _local_text(text: Column) -> Column:
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm")).cast("timestamp_ntz")


def _hours(series: str, variables: dict[str, str], more=lambda t: {}) -> Column:
    """One struct per hour of a payload's parallel arrays: position ``_i``, time ``_t`` and the values at that position.

    An exploded hour carries its own values only, never the arrays of its whole payload.
    """
    return F.transform(F.col(f"{series}.time"), lambda t, i: F.struct(
        i.alias("_i"), t.alias("_t"), *[F.get(F.col(f"{series}.{name}"), i).alias(out) for name, out in variables.items()],
        *[value.alias(name) for name, value in more(t).items()]))


def _value_of_day(days: Column, values: Column, local: Column) -> Column:
    return F.get(values, F.array_position(days, F.date_format(local, "yyyy-MM-dd")).cast("int") - 1)


def forecast_hours(payloads: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per vintage and target hour, first arrival kept, with variables, sun times and flags."""
    runs = forecast_runs_with_payload(payloads).join(_site_zones(sites), "site_id")
    hours = _hours("_doc.hourly", {**FORECAST_VARIABLES, "weather_code": "weather_code"}, lambda t: {
        name: _value_of_day(F.col("_doc.daily.time"), F.col(f"_doc.daily.{name}"), _local_text(t)) for name in ("sunrise", "sunset")})
    rows = runs.select("run_id", "site_id", "timezone", "issue_time_utc", "retrieved_at", "payload_id", F.inline(hours))
    local = _local_text(F.col("_t"))
    rows = rows.withColumn("_local", local).withColumn("target_time_utc", local_to_utc(local, F.col("timezone"))).filter(
        F.col("target_time_utc").isNotNull())
    sun = {f"{name}_local": _local_text(F.col(name)) for name in ("sunrise", "sunset")}
    lead = F.bround((F.unix_micros("target_time_utc") - F.unix_micros("issue_time_utc")) / F.lit(3_600_000_000.0), 3)
    rows = rows.withColumns({**sun, "lead_hours": lead})
    hour = F.hour("_local")
    flags = F.array_sort(F.array_compact(F.array(
        F.when(F.col("target_time_utc") < F.col("issue_time_utc"), F.lit("target_before_issue_time")),
        F.when(F.col("global_horizontal_irradiance_w_m2").isNull(), F.lit("missing_global_horizontal_irradiance")),
        F.when((hour < FIRST_DAY_HOUR) | (hour > LAST_DAY_HOUR), F.lit("night_or_low_sun")),
    )))
    rows = rows.withColumn("quality_flags", flags)
    cols = ["site_id", "lead_hours", *FORECAST_VARIABLES.values(), "weather_code", "sunrise_local", "sunset_local",
            "quality_flags"]
    first = F.min_by(F.struct(*cols), F.struct("retrieved_at", "payload_id", "_i"))
    return rows.groupBy("run_id", "target_time_utc").agg(first.alias("_h")).select(
        "run_id", "target_time_utc", *[F.col(f"_h.{c}").alias(c) for c in cols])


def _hourly_series(payloads: DataFrame, sites: DataFrame, kind: str, variables: dict[str, str]) -> DataFrame:
    """Hourly rows of one payload kind per (site, hour); a repeated key keeps its earliest retrieval."""
    schema = "struct<hourly: struct<time: array<string>, " + ", ".join(
        f"{n}: array<double>" for n in variables) + ">>"
    rows = (payloads.filter((F.col("kind") == kind) & _is_json_object(F.col("payload")))
            .join(_site_zones(sites), "site_id")
            .withColumn("_doc", F.from_json("payload", schema))
            .select("site_id", "timezone", "retrieved_at", "payload_id", F.inline(_hours("_doc.hourly", variables))))
    rows = rows.withColumn("interval_start_utc", local_to_utc(_local_text(F.col("_t")), F.col("timezone"))).filter(
        F.col("interval_start_utc").isNotNull())
    first = F.min_by(F.struct(*variables.values()), F.struct("retrieved_at", "payload_id", "_i"))
    return rows.groupBy("site_id", "interval_start_utc").agg(first.alias("_v")).select(
        "site_id", "interval_start_utc", *[F.col(f"_v.{out}").alias(out) for out in variables.values()])


def weather_observations(payloads: DataFrame, sites: DataFrame) -> DataFrame:
    return _hourly_series(payloads, sites, "archive", OBSERVATION_VARIABLES)


def satellite_irradiance(payloads: DataFrame, sites: DataFrame) -> DataFrame:
    return _hourly_series(payloads, sites, "satellite", SATELLITE_VARIABLES)


def benchmark_rows(payloads: DataFrame) -> DataFrame:
    """Every yield-benchmark payload as (site_id, annual_kwh, monthly_kwh, retrieved_at, payload_id)."""
    rows = payloads.filter((F.col("kind") == "yield_benchmark") & _is_json_object(F.col("payload")))
    doc = F.from_json("payload", BENCHMARK_SCHEMA)
    rows = rows.withColumn("_doc", doc)
    entries = F.transform(
        F.col("_doc.outputs.monthly.fixed"),
        lambda e, i: F.struct(
            F.lpad(F.coalesce(e["month"], i + 1).cast("string"), 2, "0").alias("k"),
            F.bround(e["E_m"], 3).alias("v"), i.alias("p")))
    last_per_month = F.filter(entries, lambda e: ~F.exists(entries, lambda o: (o["k"] == e["k"]) & (o["p"] > e["p"])))
    monthly = F.map_from_entries(F.transform(last_per_month, lambda e: F.struct(e["k"], e["v"])))
    return rows.select(
        "site_id", F.bround(F.coalesce(F.col("_doc.outputs.totals.fixed.E_y"), F.lit(0.0)), 3).alias("annual_kwh"),
        monthly.alias("monthly_kwh"), "retrieved_at", "payload_id")


def latest_per_key(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The last row per key in ``order`` (an aggregate, so partial aggregation applies)."""
    other = [c for c in rows.columns if c not in key]
    return rows.groupBy(*key).agg(F.max_by(F.struct(*other), F.struct(*order)).alias("_r")).select(
        *key, *[F.col(f"_r.{c}").alias(c) for c in other])


def upsert_latest(target: DataFrame | None, batch: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per key, the latest of those stored in ``target`` and those of the batch, in whichever order batches come."""
    return latest_per_key(batch if target is None else target.unionByName(batch), key, order)


def yield_benchmarks(payloads: DataFrame, sites: DataFrame) -> DataFrame:
    """Latest benchmark per site with the site's array geometry."""
    latest = latest_per_key(benchmark_rows(payloads), ["site_id"], ["retrieved_at", "payload_id"])
    geometry = sites.select("site_id", F.col("installed_capacity_kwp").cast("double").alias("capacity_kwp"),
                            F.col("azimuth_deg").cast("double"), F.col("roof_pitch_deg").cast("double"))
    return latest.join(geometry, "site_id").select(
        "site_id", "capacity_kwp", "azimuth_deg", "roof_pitch_deg", "monthly_kwh", "annual_kwh", "retrieved_at")


def hourly_generation(intervals: DataFrame, zoned_sites: DataFrame) -> DataFrame:
    """Σ generation per site and UTC hour of the interval start (hours with at least one interval)."""
    start = local_to_utc(F.col("interval_start"), F.col("timezone"), F.col("_shift"))
    return (with_clock(intervals, zoned_sites, "interval_start")
            .withColumn("hour_utc", F.date_trunc("hour", start)).filter(F.col("hour_utc").isNotNull())
            .groupBy("site_id", "hour_utc").agg(F.sum("pv_yield_kwh").alias("actual_generation_kwh")))


def forecast_actual_pairs(hours: DataFrame, runs: DataFrame, hourly: DataFrame, observations: DataFrame,
                          sites: DataFrame) -> DataFrame:
    """Forecast hours with the measured generation of that hour and a capacity-scaled forecast."""
    capacity = sites.select("site_id", F.col("installed_capacity_kwp").cast("double").alias("_kwp"))
    observed = observations.select("site_id", F.col("interval_start_utc").alias("target_time_utc"),
                                   F.col("global_horizontal_irradiance_w_m2").alias(
                                       "observed_global_horizontal_irradiance_w_m2"))
    actual = hourly.select("site_id", F.col("hour_utc").alias("target_time_utc"), "actual_generation_kwh")
    pairs = (hours.join(runs.select("run_id", "source", "model", "issue_time_utc"), "run_id")
             .join(capacity, "site_id", "left")
             .join(actual, ["site_id", "target_time_utc"], "left")
             .join(observed, ["site_id", "target_time_utc"], "left"))
    forecast = F.coalesce(F.col("global_horizontal_irradiance_w_m2"), F.lit(0.0)) / 1000 * F.col("_kwp")
    status = F.when(F.col("actual_generation_kwh").isNull(), "missing_actual_generation").otherwise(
        "ready_for_validation")
    return pairs.select(
        "run_id", "target_time_utc", "site_id", "source", "model", "issue_time_utc", "lead_hours",
        forecast.alias("forecast_generation_kwh"), "actual_generation_kwh",
        "observed_global_horizontal_irradiance_w_m2", status.alias("status"))


def forecast_error_by_lead(pairs: DataFrame) -> DataFrame:
    """MAE, RMSE, bias and signed percentage error per site, source, model and whole-hour lead."""
    f, a = F.col("forecast_generation_kwh"), F.col("actual_generation_kwh")
    rows = (pairs.filter(f.isNotNull() & a.isNotNull())
            .withColumn("lead_hours", F.bround("lead_hours", 0).cast("int")).filter(F.col("lead_hours") >= 0))
    return rows.groupBy("site_id", "source", "model", "lead_hours").agg(*_errors(f, a, a > LOW_ACTUAL_KWH))


def _errors(forecast: Column, actual: Column, enough: Column) -> list[Column]:
    """Error measures over a group; the percentage counts only hours with ``enough`` generation."""
    err = forecast - actual
    return [
        F.count(F.lit(1)).alias("sample_count"),
        F.bround(F.avg(F.abs(err)), 6).alias("mae_kwh"),
        F.bround(F.sqrt(F.avg(err * err)), 6).alias("rmse_kwh"),
        F.bround(F.avg(err), 6).alias("mean_bias_error_kwh"),
        F.bround(F.avg(F.when(enough, err / actual * 100)), 6).alias("mean_percentage_error"),
    ]


def baseline_hours(hourly: DataFrame, pairs: DataFrame) -> DataFrame:
    """Hours on which all three baselines can be scored, with their values beside the measured generation.

    An hour needs generation, generation a day earlier and a forecast issued
    before it; among its forecasts the latest counts, as a mean if several are.
    """
    latest = (pairs.filter(F.col("lead_hours") >= 0)
              .groupBy("site_id", F.col("target_time_utc").alias("hour_utc"), "lead_hours")
              .agg(F.avg("forecast_generation_kwh").alias("_mean"))
              .groupBy("site_id", "hour_utc").agg(F.min_by("_mean", "lead_hours").alias("irradiance_scaled_capacity")))
    months = calendar_month_baseline(hourly).select(
        "site_id", "calendar_month", F.col("mean_hourly_generation_kwh").alias("calendar_month_average"))
    return (persistence_forecast(hourly).dropna(subset=["actual_generation_kwh", "persistence_kwh"])
            .join(latest, ["site_id", "hour_utc"]).withColumn("calendar_month", F.month("hour_utc"))
            .join(months, ["site_id", "calendar_month"])
            .select("site_id", "hour_utc", "actual_generation_kwh", F.col("persistence_kwh").alias("recent_day_persistence"),
                    "calendar_month_average", "irradiance_scaled_capacity"))


def baseline_errors(hours: DataFrame) -> DataFrame:
    """Errors of each baseline over the hours of ``baseline_hours``."""
    names = ["recent_day_persistence", "calendar_month_average", "irradiance_scaled_capacity"]
    rows, a = hours.unpivot(["site_id", "actual_generation_kwh"], names, "baseline", "forecast_kwh"), F.col("actual_generation_kwh")
    return rows.groupBy("site_id", "baseline").agg(*_errors(F.col("forecast_kwh"), a, F.bround(a, 6) > LOW_ACTUAL_KWH))


def persistence_forecast(hourly: DataFrame) -> DataFrame:
    """Generation of exactly 24 hours earlier; NULL when that hour has no row."""
    earlier = hourly.select("site_id", (F.col("hour_utc") + F.expr("INTERVAL 24 HOURS")).alias("hour_utc"),
                            F.col("actual_generation_kwh").alias("persistence_kwh"))
    return hourly.join(earlier, ["site_id", "hour_utc"], "left").select(
        "site_id", "hour_utc", "actual_generation_kwh", "persistence_kwh")


def calendar_month_baseline(hourly: DataFrame) -> DataFrame:
    return hourly.groupBy("site_id", F.month("hour_utc").alias("calendar_month")).agg(
        F.avg("actual_generation_kwh").alias("mean_hourly_generation_kwh"), F.count(F.lit(1)).alias("hours"))


def daily_forecast_totals(pairs: DataFrame) -> DataFrame:
    """Daily forecast and actual totals per vintage (vintages are never added together)."""
    return pairs.groupBy("site_id", "source", "model", "run_id", F.to_date("target_time_utc").alias("date_utc")).agg(
        F.sum("forecast_generation_kwh").alias("forecast_kwh"),
        F.sum("actual_generation_kwh").alias("actual_kwh"),
        F.count(F.lit(1)).alias("hours"))


def forecast_revisions(hours: DataFrame, runs: DataFrame) -> DataFrame:
    """Absolute change in GHI from the previous issue for the same site, source, model and target hour."""
    joined = hours.join(runs.select("run_id", "source", "model", "issue_time_utc"), "run_id")
    order = Window.partitionBy("site_id", "source", "model", "target_time_utc").orderBy("issue_time_utc", "run_id")
    ghi = F.col("global_horizontal_irradiance_w_m2")
    return joined.withColumn("revision_w_m2", F.abs(ghi - F.lag(ghi).over(order))).filter(
        F.col("revision_w_m2").isNotNull()).select(
        "site_id", "source", "model", "target_time_utc", "run_id", "issue_time_utc", "revision_w_m2")


def weather_adjusted_generation(hourly: DataFrame, observations: DataFrame, sites: DataFrame) -> DataFrame:
    """Each site's daily generation against what the observed sunshine allowed, and against the site's usual ratio of the two.

    Only hours with both values count.  A low relative performance on a sunny day points to the panels, not the weather.
    """
    sunshine = observations.select("site_id", F.col("interval_start_utc").alias("hour_utc"),
                                   (F.col("global_horizontal_irradiance_w_m2") / 1000).alias("_sun"))
    capacity = sites.select("site_id", F.col("installed_capacity_kwp").cast("double").alias("_kwp"))
    hours = hourly.filter("actual_generation_kwh IS NOT NULL").join(sunshine.filter("_sun IS NOT NULL"), ["site_id", "hour_utc"])
    days = hours.join(capacity, "site_id").groupBy("site_id", F.to_date("hour_utc").alias("date_utc")).agg(
        F.count(F.lit(1)).alias("hours"), F.sum("actual_generation_kwh").alias("generation_kwh"),
        F.sum(F.col("_sun") * F.col("_kwp")).alias("expected_kwh"))
    ratio = F.when(F.col("expected_kwh") > 0, F.col("generation_kwh") / F.col("expected_kwh"))
    typical = F.median("performance_ratio").over(Window.partitionBy("site_id"))
    relative = F.when(F.col("typical_ratio") > 0, F.col("performance_ratio") / F.col("typical_ratio") * 100)
    return days.withColumn("performance_ratio", ratio).withColumn("typical_ratio", typical).withColumn(
        "relative_performance_percentage", relative)

"""Inverter telemetry: landed API payloads → typed observations or rejections.

Payload field names vary by firmware and differ only by case in places
(``feedinPower`` and ``feedinpower``), so payloads are read as variants,
which keep keys case-sensitive, and each field takes its first non-empty
alias.  Everything is a built-in expression; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.functions.timezones import local_to_utc

# Field aliases in priority order, as different inverter firmwares name them.
TIME_ALIASES = ("uploadTime", "utcDateTime", "timestamp", "time")
PV_POWER_ALIASES = ("acpower", "pvPower", "powerdc1", "powerdc2")
SOC_ALIASES = ("soc", "batterySoc", "batCapacity")
BATTERY_POWER_ALIASES = ("batPower", "batteryPower", "batPowerNow")
GRID_POWER_ALIASES = ("feedinPower", "feedinpower", "gridPower", "gridpower")
YIELD_TODAY_ALIASES = ("yieldtoday", "todayYield", "energyToday")
YIELD_TOTAL_ALIASES = ("yieldtotal", "totalYield", "energyTotal")
# Readings may be up to 5 minutes ahead of receipt and at most 60 minutes old.
MAX_AHEAD_MINUTES = 5
MAX_STALENESS_MINUTES = 60
# Epoch numbers above this are milliseconds.
EPOCH_MILLIS_ABOVE = 10_000_000_000
# Power magnitudes above this are watts.
WATTS_ABOVE = 100

OBSERVATION_COLUMNS = ("arrival_id", "site_id", "received_at", "observation_timestamp", "pv_power_kw",
                       "battery_percentage", "battery_power_kw", "battery_direction", "grid_power_kw",
                       "grid_direction", "yield_today_kwh", "yield_total_kwh", "status", "reject_reason")


def _field(obj: Column, name: str) -> Column:
    return F.try_variant_get(obj, f"$.{name}", "variant")


def _present(value: Column) -> Column:
    """A JSON value that is neither absent, null nor empty text."""
    as_text = F.try_variant_get(value, "$", "string")
    return value.isNotNull() & ~F.is_variant_null(value) & F.coalesce(as_text != "", F.lit(True))


FIELD_ALIASES = {
    "_time": TIME_ALIASES, "_pv": PV_POWER_ALIASES, "_soc": SOC_ALIASES, "_battery": BATTERY_POWER_ALIASES,
    "_grid": GRID_POWER_ALIASES, "_today": YIELD_TODAY_ALIASES, "_total": YIELD_TOTAL_ALIASES,
}
_ALL_ALIASES = tuple(dict.fromkeys(a for aliases in FIELD_ALIASES.values() for a in aliases))


def alias_fields(obj: Column) -> Column:
    """Every alias of the object as a variant, read in one pass.

    Keys are matched case-sensitively; the result is re-labelled by position
    so that names differing only in case stay distinct columns.
    """
    by_name = "struct<" + ", ".join(f"`{a}`: variant" for a in _ALL_ALIASES) + ">"
    by_position = "struct<" + ", ".join(f"a{i}: variant" for i in range(len(_ALL_ALIASES))) + ">"
    return F.try_variant_get(obj, "$", by_name).cast(by_position)


def first_present(fields: Column, aliases) -> Column:
    """The first alias whose value is present, as a variant."""
    picks = [fields[f"a{_ALL_ALIASES.index(a)}"] for a in aliases]
    return F.coalesce(*[F.when(_present(v), v) for v in picks])


def _number(value: Column) -> Column:
    return F.try_variant_get(value, "$", "double")


def to_kw(value: Column) -> Column:
    """Power in kW: magnitudes above 100 are watts; 3 dp."""
    return F.bround(F.when(F.abs(value) > WATTS_ABOVE, value / 1000).otherwise(value), 3)


def direction(value: Column, positive: str, negative: str) -> Column:
    return F.when(value > 0, positive).when(value < 0, negative).when(value == 0, "idle")


def observation_time(value: Column, timezone: Column) -> Column:
    """Epoch seconds or milliseconds, text with an offset, or site-local text ('/' read as '-')."""
    kind = F.schema_of_variant(value)
    numeric = ~kind.startswith("STRING")
    epoch = F.try_variant_get(value, "$", "double")
    from_epoch = F.timestamp_micros(
        F.when(epoch > EPOCH_MILLIS_ABOVE, epoch * 1000).otherwise(epoch * 1_000_000).cast("bigint"))
    text = F.regexp_replace(F.trim(F.try_variant_get(value, "$", "string")), "/", "-")
    has_offset = text.rlike(r"(Z|[+-]\d{2}:?\d{2})$")
    with_offset = F.try_to_timestamp(text)
    naive = F.coalesce(F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")),
                       F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss")),
                       F.try_to_timestamp(text)).cast("timestamp_ntz")
    local = local_to_utc(naive, timezone)
    return (F.when(value.isNull(), F.lit(None).cast("timestamp"))
            .when(numeric, from_epoch)
            .when(has_offset, with_offset)
            .otherwise(local))


def normalize_telemetry(payloads: DataFrame, zoned_sites: DataFrame) -> DataFrame:
    """One row per landed payload: typed observation with status 'valid', or 'rejected' with a reason."""
    rows = payloads.join(zoned_sites.select("site_id", "timezone"), "site_id", "left").withColumn(
        "_doc", F.try_parse_json(F.col("payload")))
    doc = F.col("_doc")
    root_is_object = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))
    result_field = _field(doc, "result")
    rows = rows.select(
        "arrival_id", "site_id", "received_at", "timezone", "_doc",
        F.when(root_is_object, F.when(result_field.isNull(), doc).otherwise(result_field)).alias("_res"),
        F.try_variant_get(doc, "$.success", "boolean").alias("_success"),
    )
    rows = rows.withColumn("_result_is_object", F.coalesce(
        F.schema_of_variant("_res").startswith("OBJECT"), F.lit(False))).withColumn("_f", alias_fields(F.col("_res")))
    rows = rows.select("*", *[first_present(F.col("_f"), aliases).alias(name)
                             for name, aliases in FIELD_ALIASES.items()])
    rows = rows.select(
        "*", observation_time(F.col("_time"), F.col("timezone")).alias("observation_timestamp"),
        _number(F.col("_battery")).alias("_battery_n"), _number(F.col("_grid")).alias("_grid_n"))
    api_error = F.coalesce(F.col("_success") == F.lit(False), F.lit(False))
    ts, received = F.col("observation_timestamp"), F.col("received_at")
    reason = (
        F.when(F.col("_doc").isNull(), "malformed_payload")
        .when(~F.col("_result_is_object"), "non_object_result")
        .when(api_error, "api_error")
        .when(ts.isNull(), "missing_timestamp")
        .when(ts > received + F.expr(f"INTERVAL {MAX_AHEAD_MINUTES} MINUTES"), "future_timestamp")
        .when(ts < received - F.expr(f"INTERVAL {MAX_STALENESS_MINUTES} MINUTES"), "stale_observation")
    )
    rows = rows.withColumn("reject_reason", reason)
    valid = F.col("reject_reason").isNull()

    def keep(value: Column) -> Column:
        return F.when(valid, value)

    reading = F.struct(
        keep(ts).alias("observation_timestamp"),
        keep(to_kw(_number(F.col("_pv")))).alias("pv_power_kw"),
        keep(_number(F.col("_soc"))).alias("battery_percentage"),
        keep(to_kw(F.abs(F.col("_battery_n")))).alias("battery_power_kw"),
        keep(direction(F.col("_battery_n"), "charge", "discharge")).alias("battery_direction"),
        keep(to_kw(F.abs(F.col("_grid_n")))).alias("grid_power_kw"),
        keep(direction(F.col("_grid_n"), "export", "import")).alias("grid_direction"),
        keep(_number(F.col("_today"))).alias("yield_today_kwh"),
        keep(_number(F.col("_total"))).alias("yield_total_kwh"),
        F.when(valid, "valid").otherwise("rejected").alias("status"),
        F.col("reject_reason"),
    )
    # As a generated row: a filter on status or time would otherwise move below and parse the payload again for each value in it.
    return rows.select("arrival_id", "site_id", "received_at", F.inline(F.array(reading)))


def first_valid_per_time(observations: DataFrame) -> DataFrame:
    """One valid observation per (site, observation time): the first arrival wins."""
    valid = observations.filter(F.col("status") == "valid")
    other = [c for c in valid.columns if c not in ("site_id", "observation_timestamp")]
    return valid.groupBy("site_id", "observation_timestamp").agg(
        F.min_by(F.struct(*other), F.col("arrival_id")).alias("_o")).select(
        "site_id", "observation_timestamp", *[F.col(f"_o.{c}").alias(c) for c in other])


STORED_COLUMNS = ("site_id", "observation_timestamp", "arrival_id", "received_at", "pv_power_kw",
                  "battery_percentage", "battery_power_kw", "grid_power_kw", "yield_today_kwh")


def latest_observation(stored: DataFrame, cutoff=None) -> DataFrame:
    """Newest stored valid observation per site at or before ``cutoff`` (all if None)."""
    rows = stored if cutoff is None else stored.filter(F.col("observation_timestamp") <= F.lit(cutoff).cast("timestamp"))
    cols = ["pv_power_kw", "battery_percentage", "battery_power_kw", "grid_power_kw", "yield_today_kwh"]
    extra = [c for c in ("battery_direction", "grid_direction", "received_at") if c in rows.columns]
    return rows.groupBy("site_id").agg(
        F.max_by(F.struct("observation_timestamp", *cols, *extra), F.col("observation_timestamp")).alias("_o")).select(
        "site_id", "_o.observation_timestamp", *[F.col(f"_o.{c}").alias(c) for c in cols + extra])


def rejection_events(observations: DataFrame) -> DataFrame:
    """Rejected payloads as error events (one per arrival)."""
    return observations.filter(F.col("status") == "rejected").select(
        "arrival_id", "site_id", "received_at", F.lit("telemetry_rejected").alias("event_type"),
        F.lit("error").alias("severity"), F.col("reject_reason").alias("message"))

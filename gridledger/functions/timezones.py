"""Column expressions for local wall-clock time versus UTC instants.

Local times are ``TIMESTAMP_NTZ``; instants are ``TIMESTAMP`` under a UTC
session zone.  Spark silently resolves a nonexistent local time (spring gap)
forwards and an ambiguous one (autumn repeat) to its first occurrence; the
round trips below detect both without any Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def interval(text: str) -> Column:
    """A day-time interval literal such as '1 HOUR' or '5 MINUTES'."""
    return F.expr(f"INTERVAL {text}")


# Zone ids that Java accepts although they are offsets or abbreviations of its own, and zone names that it doesn't know.
NOT_NAMES = r"^(Z|UT|[+-].*|(UTC|UT)[+-].*|GMT[+-](?!0$).*|SystemV/.*)$"
MORE_NAMES = ("EST", "HST", "MST")


def zone_is_valid(tz: Column) -> Column:
    """True when ``tz`` is the exact name of a time zone, such as 'Europe/London'; offsets are no names."""
    known = F.try_reflect(F.lit("java.time.ZoneId"), F.lit("of"), tz).isNotNull() & ~tz.rlike(NOT_NAMES)
    return F.coalesce(known | tz.isin(*MORE_NAMES), F.lit(False))


def local_to_utc(local: Column, tz: Column, shift: Column | None = None) -> Column:
    """Local wall clock in ``tz`` to a UTC instant (ambiguous: first occurrence).

    A ``shift`` of ``with_clock`` for the day of ``local`` saves the look into the zone's rules.
    """
    by_rules = F.convert_timezone(tz, F.lit("UTC"), local.cast("timestamp_ntz")).cast("timestamp")
    as_if_utc = F.unix_micros(local.cast("timestamp_ntz").cast("timestamp"))
    return by_rules if shift is None else F.when(shift.isNotNull(), F.timestamp_micros(as_if_utc - shift)).otherwise(by_rules)


def with_clock(rows: DataFrame, zoned_sites: DataFrame, local: str) -> DataFrame:
    """``rows`` of zoned sites with their ``timezone`` and the ``_shift`` of their clocks on the day of the time ``local``.

    ``_shift`` is local time minus UTC in microseconds, or NULL if clocks change on that day or within three hours of it.
    It is found once per zone and day, which are few however many rows there are, and so broadcast.
    """
    zoned = rows.join(zoned_sites.select("site_id", "timezone"), "site_id").withColumn("_day", F.to_date(local))

    def shift_at(hour: Column) -> Column:
        at = F.col("_day").cast("timestamp_ntz") + F.make_dt_interval(hours=hour)
        return F.unix_micros(at.cast("timestamp")) - F.unix_micros(local_to_utc(at, F.col("timezone")))

    shifts = F.transform(F.sequence(F.lit(-3), F.lit(27)), shift_at)
    days = zoned.select("timezone", "_day").distinct().withColumn("_shifts", shifts).select(
        "timezone", "_day", F.when(F.array_min("_shifts") == F.array_max("_shifts"), F.get("_shifts", F.lit(0))).alias("_shift"))
    return zoned.join(F.broadcast(days), ["timezone", "_day"], "left").drop("_day")


def utc_to_local(instant: Column, tz: Column) -> Column:
    """UTC instant to the wall clock of ``tz``."""
    return F.convert_timezone(F.lit("UTC"), tz, instant.cast("timestamp_ntz"))


def dst_kind(local: Column, tz: Column, shift: Column | None = None) -> Column:
    """'nonexistent', 'ambiguous' or NULL for a local wall-clock time in ``tz``; a ``shift`` of ``with_clock`` says NULL at once."""
    local = local.cast("timestamp_ntz")
    as_utc = F.convert_timezone(tz, F.lit("UTC"), local)
    back = F.convert_timezone(F.lit("UTC"), tz, as_utc)
    later = F.convert_timezone(F.lit("UTC"), tz, as_utc + interval("1 HOUR"))
    earlier = F.convert_timezone(F.lit("UTC"), tz, as_utc - interval("1 HOUR"))
    by_rules = (
        F.when(local.isNull(), F.lit(None).cast("string"))
        .when(back != local, F.lit("nonexistent"))
        .when((later == local) | (earlier == local), F.lit("ambiguous"))
    )
    return by_rules if shift is None else F.when(shift.isNull(), by_rules)

"""How each site's battery was really used, from its telemetry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.timezones import utc_to_local

LONGEST_HOLD = "INTERVAL 60 MINUTES"


def with_held_hours(observations: DataFrame) -> DataFrame:
    """Add ``held_hours``: how long each observation holds, which is until the site's next one within an hour, else no time.

    Sites are split by UTC day.  Every day also sees the next day's first hour, where the observation
    that ends its last one may lie, so a site with a long history is many small windows.
    """
    at = F.col("observation_timestamp")
    days = F.array_distinct(F.array(F.to_date(at), F.to_date(at - F.expr(LONGEST_HOLD))))
    following = F.lead(at).over(Window.partitionBy("site_id", "_day").orderBy(at))
    hours = (F.unix_micros(following) - F.unix_micros(at)) / 3_600_000_000
    return (observations.withColumn("_day", F.explode(days))
            .withColumn("held_hours", F.when(following <= at + F.expr(LONGEST_HOLD), hours).otherwise(0.0))
            .filter(F.col("_day") == F.to_date(at)).drop("_day"))


def daily_battery_use(observations: DataFrame, zoned_sites: DataFrame) -> DataFrame:
    """Energy, cycles, peaks and time spent empty or full per site and local date, for sites with a battery.

    ``observations`` hold one row per site and time.  Held time belongs to the date it starts on.
    """
    limits = ["usable_capacity_kwh", "minimum_soc_percent", "maximum_soc_percent"]
    batteries = zoned_sites.filter("usable_capacity_kwh > 0").select("site_id", "timezone", *limits)
    local_date = F.to_date(utc_to_local(F.col("observation_timestamp"), F.col("timezone")))
    rows = with_held_hours(observations.join(batteries, "site_id")).withColumn("date", local_date)
    power, level, held = F.abs("battery_power_kw"), F.col("battery_percentage"), F.col("held_hours")
    charging, discharging = F.col("battery_direction") == "charge", F.col("battery_direction") == "discharge"

    def total(condition: Column, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0.0))

    def peak(condition: Column) -> Column:
        return F.coalesce(F.max(F.when(condition, power)), F.lit(0.0))

    low, high = F.col("minimum_soc_percent"), F.col("maximum_soc_percent")
    used = rows.groupBy("site_id", "date", *limits).agg(
        F.sum(held).alias("observed_hours"),
        total(charging, power * held).alias("charged_kwh"), total(discharging, power * held).alias("discharged_kwh"),
        F.min(level).alias("lowest_battery_percentage"), F.avg(level).alias("mean_battery_percentage"),
        F.max(level).alias("highest_battery_percentage"),
        peak(charging).alias("peak_charge_kw"), peak(discharging).alias("peak_discharge_kw"),
        total(level <= low, held).alias("_empty"), total(level >= high, held).alias("_full"))
    throughput = F.col("charged_kwh") + F.col("discharged_kwh")
    return used.select(
        "site_id", "date", "observed_hours", "charged_kwh", "discharged_kwh", throughput.alias("throughput_kwh"),
        (throughput / F.col("usable_capacity_kwh")).alias("equivalent_full_cycles"),
        "lowest_battery_percentage", "mean_battery_percentage", "highest_battery_percentage",
        "peak_charge_kw", "peak_discharge_kw", F.when(low.isNotNull(), F.col("_empty")).alias("hours_at_minimum"),
        F.when(high.isNotNull(), F.col("_full")).alias("hours_at_maximum"))

"""Health of the data feeds of every site."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEATHER_FEEDS = ("forecast", "archive", "satellite", "yield_benchmark")
FEEDS = ("telemetry", "account", "rates", *WEATHER_FEEDS)


def is_json_object(text: Column) -> Column:
    return F.coalesce(F.schema_of_variant(F.try_parse_json(text)).startswith("OBJECT"), F.lit(False))


def _hours(later, earlier) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 3_600_000_000


def feed_deliveries(observations: DataFrame, account: DataFrame, rates: DataFrame, weather: DataFrame) -> DataFrame:
    """Every delivery as (site_id, feed, at, ok); ``observations`` are the telemetry payloads after typing."""
    row = lambda df, feed, at, ok: df.select("site_id", feed.alias("feed"), F.col(at).alias("at"), F.coalesce(ok, F.lit(False)).alias("ok"))
    parts = (row(observations, F.lit("telemetry"), "received_at", F.col("reject_reason").isNull()),
             row(account, F.lit("account"), "received_at", is_json_object(F.col("payload"))),
             row(rates, F.lit("rates"), "received_at", F.col("http_status") == 200),
             row(weather.filter(F.col("kind").isin(*WEATHER_FEEDS)), F.col("kind"), "retrieved_at", is_json_object(F.col("payload"))))
    return reduce(DataFrame.unionByName, parts)


def feed_health(site_ids: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Deliveries, failures, last success and longest silence of every site and feed, also of feeds that never came.

    Silences are measured within each day first and then between days, so a
    busy site's history is spread over many tasks.
    """
    key = ["site_id", "feed"]
    day = Window.partitionBy(*key, "day").orderBy("at")
    gap = F.when(F.col("ok"), _hours("at", F.lag("at").over(day)))
    # Failures sort into windows of their own, so that they never stand between two successes.
    days = (deliveries.withColumn("day", F.when(F.col("ok"), F.to_date("at"))).withColumn("gap", gap)
            .groupBy(*key, "day").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.max("at").alias("last"), F.max("gap").alias("gap")))
    good = F.col("day").isNotNull()
    between = F.when(good, _hours("first", F.lag("last").over(Window.partitionBy(*key, good).orderBy("day"))))
    found = days.withColumn("between", between).groupBy(*key).agg(
        F.sum("n").alias("deliveries"), F.sum(F.when(~good, F.col("n"))).alias("failed"), F.max(F.when(good, F.col("last"))).alias("last_success_at"),
        F.greatest(F.max("gap"), F.max("between")).alias("longest_silence_hours"))
    newest = deliveries.groupBy("feed").agg(F.max("at").alias("newest"))
    grid = site_ids.distinct().select("site_id", F.explode(F.array(*[F.lit(f) for f in FEEDS])).alias("feed"))
    none = F.lit(0).cast("bigint")
    return grid.join(found, key, "left").join(newest, "feed", "left").select(
        *key, F.coalesce("deliveries", none).alias("deliveries"), F.coalesce("failed", none).alias("failed_deliveries"), "last_success_at",
        _hours("newest", "last_success_at").alias("hours_since_last_success"), "longest_silence_hours")

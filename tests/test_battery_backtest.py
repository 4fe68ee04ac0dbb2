"""Battery backtest invariants on the landed tables: bounds, non-negative flows, partition independence."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from gridledger.plans import tariffs


def test_charge_stays_within_site_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    flows = tariffs.battery_dispatch_backtest(spark, folder)
    sites = spark.read.parquet(f"{folder}/sites.parquet").select(
        "site_id", (F.col("usable_capacity_kwh") * F.col("minimum_soc_percent") / 100).alias("lo"),
        (F.col("usable_capacity_kwh") * F.col("maximum_soc_percent") / 100).alias("hi"))
    checked = flows.join(sites, "site_id")
    assert checked.count() == flows.count()
    outside = checked.filter((F.col("state_of_charge_kwh") < F.col("lo") - 1e-6)
                             | (F.col("state_of_charge_kwh") > F.col("hi") + 1e-6))
    assert outside.count() == 0
    negative = flows.filter((F.col("adjusted_import_kwh") < -1e-9) | (F.col("adjusted_export_kwh") < -1e-9)
                            | (F.col("grid_charge_kwh") < -1e-9) | (F.col("throughput_kwh") < -1e-9))
    assert negative.count() == 0


def test_result_does_not_depend_on_partitioning(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = sorted(tuple(r) for r in tariffs.battery_dispatch_backtest(spark, folder).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        seventeen = sorted(tuple(r) for r in tariffs.battery_dispatch_backtest(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert three == seventeen

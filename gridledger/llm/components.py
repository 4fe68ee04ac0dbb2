"""Connected components of a link table, by alternating star contractions.

Each pass replaces links by links to smaller neighbours until every component
is a star around its smallest node.  A pass is two aggregations by node and
two joins; minima are combined before the shuffle, so a node with very many
links costs one partial row per task, and the join behind it may be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.session import remove_stage, store_stage


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; ``component`` is its smallest reachable node.

    Self-links, repeated links and links with a NULL end are ignored, so a node
    that has no other link is not in the result; no links give no rows.  Every
    pass is stored under the shared checkpoint folder and the one before it is
    deleted, so a lost executor costs at most one pass.
    """
    spark = links.sparkSession
    edges, path = store_stage(
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    before = None
    while (state := _signature(edges)) != before:
        before = state
        smaller, new_path = store_stage(_link_lower(_link_higher(edges)).distinct())
        remove_stage(spark, path)
        edges, path = smaller, new_path
    stars = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.union(edges.select("low", "low").distinct())


def _signature(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the links; equal before and after a pass only when nothing moved."""
    checksum = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), checksum).first())


def _link_higher(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest of the node and its neighbours."""
    around = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
        edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
    least = around.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("least"))
    return (around.where("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())


def _link_lower(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of those neighbours."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low")))

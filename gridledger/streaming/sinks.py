"""Key-based table loads used by the streaming jobs.

Plain Parquet has no transactions, so these assume a single writer per
table.  Every load is idempotent: rerunning a micro-batch after a failure
appends nothing that is already stored.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Landed files taken into one micro-batch, so that a backlog is worked off in pieces.
FILES_PER_BATCH = 256

def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def first_per_key(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The first row per key in ``order``."""
    other = [c for c in rows.columns if c not in key]
    return rows.groupBy(*key).agg(F.min_by(F.struct(*other), F.struct(*order)).alias("_r")).select(
        *key, *[F.col(f"_r.{c}").alias(c) for c in other])


def append_if_absent(spark: SparkSession, path: str, batch: DataFrame, key: list[str],
                     order: list[str] | None = None, partition_by: list[str] | None = None) -> None:
    """Insert-or-ignore: append the batch's rows whose key is not stored yet (the first write wins)."""
    rows = first_per_key(batch, key, order) if order else batch.dropDuplicates(key)
    stored = read_if_exists(spark, path)
    if stored is not None:
        rows = rows.join(stored.select(*key), key, "left_anti")
    writer = rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)

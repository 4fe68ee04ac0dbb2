"""Sums of fixed-length vectors by key, as used to fit models over whole tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summed_vectors(parts: DataFrame, key: str, vector: str) -> dict:
    """Element-wise sum of ``vector`` for each value of ``key``.

    Spark adds the parts up position by position, so only one vector per key
    reaches the driver: use it for keys that are few by nature, such as
    languages or classes.
    """
    sums = parts.select(key, F.posexplode(vector).alias("at", "value")).groupBy(key, "at").agg(F.sum("value").alias("total"))
    found: dict = {}
    for name, at, total in sorted(map(tuple, sums.collect()), key=lambda row: row[1]):
        found.setdefault(name, []).append(total)
    return {name: np.array(totals, dtype=np.float64) for name, totals in sorted(found.items())}

"""One shape for every quality event, so ingest, rate, coverage and live checks union cleanly."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EVENT_SCHEMA = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("source_filename", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("field", T.StringType()),
    T.StructField("count_of_rows", T.LongType()),
    T.StructField("energy_kwh", T.DoubleType()),
    T.StructField("direction", T.StringType()),
    T.StructField("tariff_code", T.StringType()),
    T.StructField("scenario_name", T.StringType()),
    T.StructField("message", T.StringType()),
])


def _as_column(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str) and value.startswith("@"):
        return F.col(value[1:])
    return F.lit(value)


def to_events(df: DataFrame, event_type, severity, **fields) -> DataFrame:
    """Project ``df`` onto the event shape. Values may be literals, Columns or '@column'."""
    values = {"event_type": event_type, "severity": severity, **fields}
    cols = []
    for field in EVENT_SCHEMA.fields:
        value = values.get(field.name, "@site_id" if field.name == "site_id" else None)
        cols.append(_as_column(value).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def union_events(*frames: DataFrame) -> DataFrame:
    """Union-all of event frames, repeats kept."""
    return reduce(lambda a, b: a.unionByName(b), frames)

"""Lenient parsing and rounding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Workbook update-time formats; a trailing fraction of a second is accepted.
READING_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss[.SSSSSS]", "yyyy/MM/dd HH:mm:ss[.SSSSSS]", "yyyy-MM-dd HH:mm")


def lenient_number(text: Column) -> Column:
    """Trimmed text as a double, NULL when it is not a number (empty, '--', 'n/a')."""
    return F.trim(text).try_cast("double")


def reading_time(text: Column) -> Column:
    """Workbook wall-clock time in one of the three formats, else NULL."""
    trimmed = F.trim(text)
    dashes, slashes, minutes = (F.try_to_timestamp(trimmed, F.lit(fmt)) for fmt in READING_TIME_FORMATS)
    # Only the format that can fit is tried: a failed attempt costs more than all else about a row.
    by_format = F.when(trimmed.contains("/"), slashes).when(trimmed.like("%:%:%"), dashes).otherwise(minutes).cast("timestamp_ntz")
    # Nearly all times are plain digits in their places.  A cast reads those alike, several times faster than a format.
    plain_dashes = trimmed.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d(:\d\d)?\z")
    plain_slashes = trimmed.rlike(r"^\d{4}/\d\d/\d\d \d\d:\d\d:\d\d\z")
    return F.when(plain_dashes, trimmed.try_cast("timestamp_ntz")).when(
        plain_slashes, F.replace(trimmed, F.lit("/"), F.lit("-")).try_cast("timestamp_ntz")).otherwise(by_format)


def round_half_even(value: Column, places: int) -> Column:
    return F.bround(value, places)


def zero_if_null(value: Column) -> Column:
    return F.coalesce(value, F.lit(0.0))

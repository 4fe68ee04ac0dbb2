"""Text, hashing and pseudonym expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# E-mail addresses: word characters, dots, plus and minus around an '@' (Unicode letters allowed).
EMAIL_PATTERN = r"(?U)[\w.+-]+@[\w.-]+"
# Whole words of eight or more Unicode letters or digits.
LONG_ID_PATTERN = r"(?U)\b[\p{L}\p{Nd}]{8,}\b"
EMAIL_TOKEN = "[REDACTED_EMAIL]"
ID_TOKEN = "[REDACTED_ID]"


def redact_text(text: Column) -> Column:
    """Replace e-mail addresses, then long identifiers; NULL becomes empty text."""
    value = F.coalesce(text.cast("string"), F.lit(""))
    value = F.regexp_replace(value, EMAIL_PATTERN, EMAIL_TOKEN)
    return F.regexp_replace(value, LONG_ID_PATTERN, ID_TOKEN)


def sha256_text(text: Column) -> Column:
    """Hex SHA-256 of text, NULL hashed as empty text."""
    return F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256)


def pseudonym(prefix: str, value: Column) -> Column:
    """``<prefix>_<first 16 hex of SHA-256(value)>``."""
    return F.concat(F.lit(prefix + "_"), F.substring(F.sha2(value.cast("string"), 256), 1, 16))


def plant_name(title: Column) -> Column:
    """What a workbook title says besides 'plant report' and a closing date, or all of it; redacted, NULL for no title."""
    rest = F.trim(F.regexp_replace(title, r"(?i:plant reports?)|\d{4}-\d\d-\d\d\s*$", ""))
    return F.when(F.trim(title) != "", redact_text(F.when(rest != "", rest).otherwise(title)))


def url_without_query(url: Column) -> Column:
    return F.substring_index(url, "?", 1)


def product_code(tariff_code: Column) -> Column:
    """Drop the first two and the last '-' segments of a tariff code (needs four or more)."""
    parts = F.split(tariff_code, "-")
    n = F.size(parts)
    return F.when(n >= 4, F.array_join(F.slice(parts, 3, n - 3), "-"))


def iso_utc_text(ts: Column) -> Column:
    """ISO-8601 text of a UTC instant with a '+00:00' offset (microseconds only when non-zero)."""
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(ts, "SSSSSS")
    return F.when(ts.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(base, F.when(micros != "000000", F.concat(F.lit("."), micros)).otherwise(F.lit("")),
                 F.lit("+00:00"))
    )

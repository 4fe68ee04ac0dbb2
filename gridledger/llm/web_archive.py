"""Full responses for web-archive revisits that a server answered with "not modified".

Such a record has headers but no content.  Its content is that of the latest
earlier full response for the same page, provided that the validators agree, and
its headers update the stored ones where HTTP allows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Header fields of a 304 answer that never replace stored ones: they describe the connection or the stored content.
KEPT_FIELDS = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
               "proxy-authenticate", "proxy-authorization", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade")
# One page's captures are searched in stretches of this length, so that a page captured very often is spread out.
STRETCH = "day"
# What tells records apart; rows that agree in all of it are copies.
RECORD = ("record_id", "record_type", "url", "captured_at", "header")


def canonical_url(url: Column) -> Column:
    """A page's URL without what doesn't tell pages apart: scheme, letter case of the host, default port, fragment."""
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^?#]*)(\?[^#]*)?.*$"
    host = F.regexp_replace(F.lower(F.regexp_extract(url, parts, 1)), r":(80|443)?$", "")
    page = F.regexp_extract(url, parts, 2)
    return F.when(host != "", F.concat(host, F.when(page == "", "/").otherwise(page), F.regexp_extract(url, parts, 3))).otherwise(url)


def header_fields(block: Column) -> Column:
    """``array<struct<name, value>>`` of a header block, names in lower case; the status line and broken lines are left out."""
    lines = F.filter(F.split(F.coalesce(block, F.lit("")), r"\r?\n"), lambda line: line.rlike(r"^[^\s:]+:"))
    return F.transform(lines, lambda line: F.struct(
        F.lower(F.substring_index(line, ":", 1)).alias("name"), F.trim(F.regexp_replace(line, r"^[^:]*:", "")).alias("value")))


def is_full(block: Column) -> Column:
    """Whether a response's header block announces the whole page: status 200, or no status line that says otherwise."""
    return F.regexp_extract(F.coalesce(block, F.lit("")), r"^\s*(?i:HTTP)/\S+\s+(\d{3})", 1).isin("200", "")


def _value(fields: str, name: str) -> Column:
    return F.get(F.filter(fields, lambda f: f["name"] == name), F.lit(0))["value"]


def merged_fields(stored: Column, update: Column) -> Column:
    """Stored fields, replaced by name by the permitted fields of an update, which follow them."""
    permitted = F.filter(update, lambda f: ~f["name"].isin(*KEPT_FIELDS))
    names = F.transform(permitted, lambda f: f["name"])
    return F.concat(F.filter(stored, lambda f: ~F.array_contains(names, f["name"])), permitted)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every not-modified revisit with what it stands for: ``record_id, response_id, outcome, fields, content``.

    ``records`` holds ``record_id, record_type, url, captured_at, header,
    content``; types other than ``response`` and ``revisit`` are ignored.
    Responses with another status than 200, such as errors, redirects and parts of
    a page, are passed over; without a status line a response counts as full.
    Entity tags are compared weakly; without one the modification date is, and
    without either the response is accepted.  ``outcome`` is ``resolved``,
    ``changed`` when the validators disagree, or ``no_response`` when there is no
    earlier full response; only the first has ``fields`` and ``content``.  Of responses
    captured at the same moment the largest ``record_id`` counts, and one captured
    together with a revisit is earlier.  Records without a time or URL match nothing.
    Copies of a record count once, different records under one ``record_id`` or without one
    are kept apart, and an empty table gives no rows.  Other columns are ignored.
    """
    key = F.md5(F.concat_ws("\n", *(F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in RECORD)))
    records = records.select(*RECORD, "content", key.alias("key"))
    wanted = (F.col("record_type") == "revisit") | ((F.col("record_type") == "response") & is_full(F.col("header")))
    captures = records.where(wanted).drop("content").dropDuplicates(["key"]).select(
        "key", "record_id", canonical_url(F.col("url")).alias("page"), "captured_at", header_fields(F.col("header")).alias("fields"),
        (F.col("record_type") == "revisit").alias("revisit"))
    placed = captures.where("page is not null and captured_at is not null").select(
        "key", "record_id", "page", "captured_at", "revisit", F.date_trunc(STRETCH, "captured_at").alias("stretch"),
        F.struct("captured_at", "record_id", "key", F.regexp_replace(_value("fields", "etag"), "^W/", "").alias("etag"),
                 _value("fields", "last-modified").alias("modified")).alias("own"))
    response = F.when(~F.col("revisit"), F.col("own"))

    before = Window.partitionBy("page").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.groupBy("page", "stretch").agg(F.max(response).alias("latest")).select(
        "page", "stretch", F.last("latest", ignorenulls=True).over(before).alias("carried"))
    so_far = Window.partitionBy("page", "stretch").orderBy("captured_at", "revisit", "record_id", "key").rowsBetween(Window.unboundedPreceding, 0)
    matched = (placed.withColumn("latest", F.last(response, ignorenulls=True).over(so_far)).where("revisit")
               .join(carried, ["page", "stretch"]).select("key", "own", F.coalesce("latest", "carried").alias("found")))
    agree = F.when(F.col("own.etag").isNotNull(), F.col("own.etag").eqNullSafe(F.col("found.etag"))).when(
        F.col("own.modified").isNotNull(), F.col("own.modified").eqNullSafe(F.col("found.modified"))).otherwise(True)
    outcome = F.when(F.col("found").isNull(), "no_response").when(agree, "resolved").otherwise("changed")

    # Only a resolved revisit looks for content; the others look for their own key, which no response has, so that they
    # are spread over all tasks.
    source = F.when(F.col("outcome") == "resolved", F.col("found.key")).alias("source")
    revisits = captures.where("revisit").select("key", "record_id", F.col("fields").alias("update")).join(
        matched.withColumn("outcome", outcome).select("key", F.col("found.record_id").alias("response_id"), "outcome", source), "key", "left").withColumn(
        "source", F.coalesce("source", "key"))
    responses = records.where("record_type = 'response'").select(
        F.col("key").alias("source"), header_fields(F.col("header")).alias("stored"), "content").dropDuplicates(["source"])
    return revisits.join(responses, "source", "left").select(
        "record_id", "response_id", F.coalesce("outcome", F.lit("no_response")).alias("outcome"),
        merged_fields(F.col("stored"), F.col("update")).alias("fields"), "content")

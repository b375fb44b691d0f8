"""Resolving "not modified" records of web archives.

A crawler that finds a page unchanged stores a revisit record without the page. Its
content is that of the latest earlier full response for the same address, provided the
validators agree. Headers that the server repeated with the 304 response replace the
stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.session import materialize

#: Headers that describe the stored content: a 304 response doesn't change them.
CONTENT_HEADERS = ("content-length", "content-encoding", "content-type", "content-range", "transfer-encoding", "trailer")


def canonical_url(url: Column) -> Column:
    """One spelling per page: no scheme, "www.", default port, fragment or final slash; host in lower case."""
    rest = F.regexp_replace(F.trim(url), r"(?i)^https?://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r"^www\.|:(?:80|443)$", "")
    return F.concat(host, F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*(.*)$", 1), r"/+(?=\?|$)", ""))


def headers(block: Column) -> Column:
    """A header block as a map; names in lower case, the last of repeated ones counts."""
    lines = F.filter(F.split(F.coalesce(block, F.lit("")), r"\r?\n"), lambda line: line.contains(":"))
    name = lambda line: F.lower(F.trim(F.substring_index(line, ":", 1)))
    pairs = F.transform(lines, lambda line: F.struct(name(line), F.trim(F.regexp_replace(line, "^[^:]*:", ""))))
    last = F.filter(pairs, lambda p, i: ~F.exists(F.slice(pairs, i + 2, F.size(pairs)), lambda q: q["col1"] == p["col1"]))
    return F.map_from_entries(last)


def resolve(records: DataFrame) -> DataFrame:
    """For each revisit the record that holds its content.

    records: record_id (unique), url, captured_at (timestamp), status (int), http_headers
    (text). Status 200 is a full response, 304 a revisit; others are left out, as are
    records without url or time. Of full responses at the same time the one with the
    largest record_id counts; one at the time of the revisit itself isn't earlier. Other columns
    are left out; an empty table gives an empty result.

    An address may hold a large part of all records. So these are taken day by day: the last
    full response of each earlier day is carried on, and only a day's records are sorted
    together.

    Returns one row per revisit: record_id, url, source_id (null if unresolved), outcome
    (resolved, no earlier response, or changed) and the merged headers.
    """
    rows = records.where(F.col("status").isin(200, 304) & F.col("url").isNotNull() & F.col("captured_at").isNotNull())
    rows = materialize(rows.select(
        "record_id", "status", "captured_at", canonical_url(F.col("url")).alias("url"),
        F.to_date("captured_at").alias("day"), headers(F.col("http_headers")).alias("headers"),
    ))
    full = F.when(F.col("status") == 200, F.struct("captured_at", "record_id"))
    days = rows.groupBy("url", "day").agg(F.max(full).alias("latest"))
    earlier_days = Window.partitionBy("url").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("url", "day", F.max("latest").over(earlier_days).alias("carried"))

    earlier = Window.partitionBy("url", "day").orderBy(F.unix_micros("captured_at")).rangeBetween(Window.unboundedPreceding, -1)
    found = rows.select("record_id", "url", "day", "status", "headers", F.max(full).over(earlier).alias("same_day")).where("status = 304")
    found = found.join(carried, ["url", "day"], "left").withColumn("source_id", F.coalesce("same_day", "carried")["record_id"])
    stored = rows.where("status = 200").select(F.col("record_id").alias("source_id"), F.col("headers").alias("stored"))
    found = found.join(stored, "source_id", "left")

    def agrees(name: str, value=lambda text: text) -> Column:
        mine, theirs = value(F.col("headers")[name]), value(F.col("stored")[name])
        return mine.isNull() | theirs.isNull() | (mine == theirs)

    same = agrees("etag", lambda tag: F.regexp_replace(tag, "^W/", "")) & agrees("last-modified")
    fresh = F.map_filter("headers", lambda name, _: ~name.isin(*CONTENT_HEADERS))
    old = F.map_filter("stored", lambda name, _: ~F.map_contains_key(fresh, name))
    outcome = F.when(F.col("source_id").isNull(), "no earlier response").when(same, "resolved").otherwise("changed")
    merged = F.when(F.col("outcome") == "resolved", F.map_concat(old, fresh))
    found = found.withColumn("outcome", outcome).withColumn("merged", merged)
    return found.select("record_id", "url", F.when(F.col("outcome") == "resolved", F.col("source_id")).alias("source_id"), "outcome", F.col("merged").alias("headers"))

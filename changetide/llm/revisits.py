"""Resolving not-modified revisits of a web archive to the response they stand for.

A revisit record says that a page had not changed.  It belongs to the latest
earlier full response of the same canonical URL, provided that a validator
(entity tag, or else modification date) agrees.  Its own headers then replace
those of the stored response, except those that describe the stored body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers of a not-modified answer that never replace the stored ones.
KEPT_HEADERS = ["connection", "content-encoding", "content-length", "content-range", "content-type", "transfer-encoding"]


def canonical_url(url: Column) -> Column:
    """Host in lower case, no scheme, default port, fragment or final slash, sorted parameters."""
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.lower(F.regexp_extract(bare, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?]*)", 1))
    path = F.regexp_extract(bare, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?]*([^?]*)", 1)
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")), "&")
    return F.concat(
        F.regexp_replace(host, r":(80|443)$", ""),
        F.regexp_replace(path, r"/+$", ""),
        F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""),
    )


def lower_names(headers: Column) -> Column:
    """A header map with lower-case names, the last value of equal names; empty for null."""
    pairs = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.array_distinct(F.transform(pairs, lambda e: F.lower(e["key"])))
    last = lambda n: F.element_at(F.filter(pairs, lambda e: F.lower(e["key"]) == n), -1)["value"]
    return F.map_from_arrays(names, F.transform(names, last))


def merged_headers(stored: Column, fresh: Column) -> Column:
    """Stored headers with the permitted ones of a not-modified answer put over them."""
    new = F.map_filter(fresh, lambda name, _: ~name.isin(KEPT_HEADERS))
    old = F.map_filter(stored, lambda name, _: ~F.array_contains(F.map_keys(new), name))
    return F.map_concat(old, new)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """record_id, refers_to, outcome and headers of every revisit.

    ``records`` holds record_id, type ('response' or 'revisit'), url,
    captured_at and headers (map).  Outcome is 'resolved', 'no response' or
    'validator differs'; only a resolved revisit has refers_to and headers.  A
    response captured at the revisit's own time is not earlier; among
    responses of one time the largest record_id counts.  Revisits without URL
    or time have no response.  Repeated rows are resolved each.

    The search runs inside a URL's days and then over its last response of
    each day, so a URL with very many captures is never one task's work.
    """
    rows = records.select(
        "record_id",
        "type",
        canonical_url(F.col("url")).alias("page"),
        F.col("captured_at").alias("at"),
        F.to_date("captured_at").alias("day"),
        lower_names(F.col("headers")).alias("own"),
    )
    response = F.when(F.col("type") == "response", F.struct("at", "record_id", "own"))
    in_day = Window.partitionBy("page", "day").orderBy(F.unix_micros(F.col("at").cast("timestamp")))
    earlier = in_day.rangeBetween(Window.unboundedPreceding, -1)
    latest = F.max(F.when(F.col("type") == "response", F.struct("at", "record_id")))
    usable = rows.where("type in ('response', 'revisit') and page is not null and at is not null")
    same_day = usable.withColumn("near", latest.over(earlier)).where("type = 'revisit'")
    days = usable.groupBy("page", "day").agg(latest.alias("last"))
    before = Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("page", "day", F.last("last", True).over(before).alias("far"))
    found = same_day.join(days, ["page", "day"], "left").select(
        "record_id", "own", F.coalesce("near", "far")["record_id"].alias("candidate")
    )
    lost = rows.where("type = 'revisit' and (page is null or at is null)")
    found = found.unionByName(lost.select("record_id", "own", F.lit(None).cast(rows.schema["record_id"].dataType).alias("candidate")))
    stored = rows.where(response.isNotNull()).select(F.col("record_id").alias("candidate"), F.col("own").alias("stored"))
    joined = found.join(stored.dropDuplicates(["candidate"]), "candidate", "left")
    tag, date = F.lit("etag"), F.lit("last-modified")
    weak = lambda c: F.regexp_replace(c, "^W/", "")
    both = lambda name: F.col("own")[name].isNotNull() & F.col("stored")[name].isNotNull()
    agrees = F.when(both(tag), weak(F.col("own")[tag]) == weak(F.col("stored")[tag])).otherwise(
        F.when(both(date), F.col("own")[date] == F.col("stored")[date]).otherwise(False)
    )
    outcome = F.when(F.col("candidate").isNull(), "no response").otherwise(
        F.when(agrees, "resolved").otherwise("validator differs")
    )
    return joined.withColumn("outcome", outcome).select(
        "record_id",
        F.when(F.col("outcome") == "resolved", F.col("candidate")).alias("refers_to"),
        "outcome",
        F.when(F.col("outcome") == "resolved", merged_headers(F.col("stored"), F.col("own"))).alias("headers"),
    )

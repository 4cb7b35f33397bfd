"""Resolving not-modified revisits of a web archive to the responses that they stand for.

A crawler that was told "304 Not Modified" stores a revisit without a body. It is joined as of its
time to the latest earlier full response of the same canonical URL. If an entity tag or modification
time that the revisit names differs from that response's, the revisit stays unresolved. Otherwise it
takes the body, and the response's headers updated with those that a 304 may change.

Time is cut into buckets, each first summed up in its last response, so that a URL with very many
captures is spread over tasks. Captures without URL, time or kind are never joined. At equal times
the response with the larger id counts as the later one, and a revisit doesn't see responses of its
own instant. Repeated capture rows are resolved each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that describe the stored body or a connection; a 304 never changes them.
FIXED_HEADERS = ["connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "te", "trailer", "transfer-encoding", "upgrade"]


def canonical_url(url: Column) -> Column:
    """Lower-case scheme and host, no default port, fragment or empty path; the query's parameters sorted."""
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    site = F.lower(F.regexp_extract(bare, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1))
    site = F.regexp_replace(F.regexp_replace(site, r"^(http://.*):80$", "$1"), r"^(https://.*):443$", "$1")
    rest = F.regexp_replace(bare, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*", "")
    path = F.regexp_extract(rest, r"^([^?]*)", 1)
    query = F.regexp_extract(rest, r"\?(.*)$", 1)
    ordered = F.array_join(F.array_sort(F.split(query, "&")), "&")
    return F.concat(site, F.when((path == "") & (site != ""), "/").otherwise(path), F.when(query != "", F.concat(F.lit("?"), ordered)).otherwise(""))


def _lowered(headers: Column) -> Column:
    """Headers by lower-case name; of names that differ only in case, the last one counts."""
    entries = F.coalesce(F.map_entries(headers), F.array().cast("array<struct<key:string,value:string>>"))
    names = F.transform(entries, lambda e: F.lower(e["key"]))
    last = F.filter(entries, lambda e, i: F.array_position(F.slice(names, i + 2, F.size(names)), F.lower(e["key"])) == 0)
    return F.map_from_entries(F.transform(last, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value"))))


def _merged(stored: Column, fresh: Column) -> Column:
    allowed = F.map_filter(fresh, lambda k, v: ~k.isin(FIXED_HEADERS))
    kept = F.map_filter(stored, lambda k, v: ~F.map_contains_key(allowed, k))
    return F.map_concat(kept, allowed)


def resolve_revisits(captures: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """One row per revisit: ``record_id, url, captured_at, response_id, outcome, headers, body``.

    ``captures`` has ``record_id, url, captured_at, kind`` ("response" or "revisit"), ``headers`` (a
    map) and ``body``. ``outcome`` is ``resolved``, ``changed`` (validators differ) or ``missing`` (no
    earlier response); only a resolved revisit has headers and a body.
    """
    light = captures.where(F.col("kind").isin("response", "revisit")).select(
        "record_id", "url", canonical_url(F.col("url")).alias("canonical"), "captured_at", "kind", _lowered(F.col("headers")).alias("fresh")
    )
    validators = F.struct("captured_at", "record_id", F.col("fresh")["etag"].alias("etag"), F.col("fresh")["last-modified"].alias("modified"))
    joinable = F.col("captured_at").isNotNull() & F.col("canonical").isNotNull()
    seen = light.withColumn("response", F.when((F.col("kind") == "response") & joinable, validators)).withColumn(
        "bucket", F.floor(F.unix_timestamp("captured_at") / bucket_seconds)
    )
    before = Window.partitionBy("canonical").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = seen.where(joinable).groupBy("canonical", "bucket").agg(F.max("response").alias("newest")).select("canonical", "bucket", F.max("newest").over(before).alias("carried"))
    earlier = Window.partitionBy("canonical", "bucket").orderBy(F.unix_micros("captured_at")).rangeBetween(Window.unboundedPreceding, -1)
    latest = seen.withColumn("within", F.max("response").over(earlier)).where("kind = 'revisit'").join(carried, ["canonical", "bucket"], "left")
    found = latest.withColumn("found", F.when(joinable, F.coalesce("within", "carried")))

    def differs(header: str, stored: str) -> Column:
        return F.coalesce(F.col("fresh")[header] != F.col(f"found.{stored}"), F.lit(False))

    outcome = F.when(F.col("found").isNull(), "missing").when(differs("etag", "etag") | differs("last-modified", "modified"), "changed").otherwise("resolved")
    judged = found.select("record_id", "url", "captured_at", "fresh", F.col("found.record_id").alias("response_id"), outcome.alias("outcome"))
    responses = captures.where("kind = 'response'").select(F.col("record_id").alias("stored_id"), _lowered(F.col("headers")).alias("stored"), "body")
    if responses.groupBy("stored_id").count().where("count > 1").take(1):
        responses = responses.dropDuplicates(["stored_id"])
    resolved = (F.col("outcome") == "resolved") & (F.col("response_id") == F.col("stored_id"))
    return judged.join(responses, resolved, "left").select(
        "record_id", "url", "captured_at", "response_id", "outcome", F.when(F.col("stored_id").isNotNull(), _merged(F.col("stored"), F.col("fresh"))).alias("headers"), "body"
    )

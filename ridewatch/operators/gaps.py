"""Gaps in a regular series of poll times, per source.

A window partitioned by source alone would sort a source's whole history in
one task.  Each source's times are cut into fixed time buckets instead: the
previous poll of a row is found within its (source, bucket), and the first row
of a bucket takes the newest poll of the source's previous non-empty bucket
from a per-bucket summary (one row per source and bucket).  A bucket holds at
most its width divided by the poll interval of distinct times, however much
data a source has overall.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of the time buckets that split a source's poll history.
BUCKET_SECONDS = 86400


def poll_gaps(
    polls: DataFrame,
    key: str,
    ts: str,
    interval_seconds: float,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Consecutive distinct poll times of a source further apart than twice
    ``interval_seconds``: key, gap_start, gap_end, gap_seconds and missed_polls
    (the gap in whole intervals, rounded, less the one poll that did happen)."""
    times = polls.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(key, ts).distinct()
    width = F.lit(bucket_seconds * 1_000_000)
    times = times.withColumn("_bucket", F.floor(F.unix_micros(ts) / width).cast("long"))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(ts)
    times = times.withColumn("_prev", F.lag(ts).over(in_bucket))
    edges = times.groupBy(key, "_bucket").agg(F.max(ts).alias("_last"))
    edges = edges.select(
        key, "_bucket", F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket")).alias("_prev_last")
    )
    paired = times.join(edges, [key, "_bucket"], "left").select(
        key, F.coalesce("_prev", "_prev_last").alias("gap_start"), F.col(ts).alias("gap_end")
    )
    gap_micros = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    gaps = paired.where(gap_micros > F.lit(int(2 * interval_seconds * 1_000_000)))
    gap_seconds = (gap_micros / F.lit(1_000_000)).cast("double")
    return gaps.select(
        key,
        "gap_start",
        "gap_end",
        gap_seconds.alias("gap_seconds"),
        (F.round(gap_seconds / F.lit(float(interval_seconds))).cast("long") - 1).alias("missed_polls"),
    )

"""Waits on an even one-minute grid.

Each ride's rows are reduced to one per minute, its newest, and each of these is carried forward until
the next one or as far as it reaches.  The next one is looked for within fixed time buckets, and bucket edges
are completed from a summary of one row per ride and bucket, so a ride with a long history is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MINUTE_MS = 60_000
REACH_MINUTES = 5
# Minutes in the time buckets that split a ride's history.
BUCKET_MINUTES = 1440


def resample_waits(updates: DataFrame, reach_minutes: int = REACH_MINUTES, bucket_minutes: int = BUCKET_MINUTES) -> DataFrame:
    """One row per ride and minute with an observation in the last ``reach_minutes``, from the ride's first minute to its last.

    Columns: entityId, minute, observed_at, waitTime, status, filled (carried from an earlier minute).
    Of several rows at one time the greatest wait counts.  Rows without an id or a readable time are left out.
    """
    rows = updates.where(F.col("entityId").isNotNull() & F.col("event_time").isNotNull())
    per_minute = (
        rows.groupBy("entityId", F.floor(F.unix_millis("event_time") / MINUTE_MS).alias("m"))
        .agg(F.max(F.struct("event_time", "waitTime")).alias("_w"), F.max(F.struct("event_time", "status")).alias("_s"))
        .withColumn("_bucket", F.floor(F.col("m") / bucket_minutes))
    )
    following = Window.partitionBy("entityId", "_bucket").orderBy("m")
    across = Window.partitionBy("entityId").orderBy("_bucket")
    edges = per_minute.groupBy("entityId", "_bucket").agg(F.min("m").alias("_first"))
    edges = edges.select("entityId", "_bucket", F.lead("_first").over(across).alias("_edge"))
    bounded = per_minute.withColumn("_next", F.lead("m").over(following)).join(edges, ["entityId", "_bucket"])
    reached = F.floor((F.unix_millis("_w.event_time") + (reach_minutes - 1) * MINUTE_MS) / MINUTE_MS)
    # The ride's last minute has no next one and is not carried on.
    until = F.least(F.coalesce("_next", "_edge", F.col("m") + 1) - 1, F.greatest(reached, "m"))
    return bounded.select("entityId", "m", "_w", "_s", F.explode(F.sequence("m", until)).alias("_minute")).select(
        "entityId",
        F.timestamp_millis(F.col("_minute") * MINUTE_MS).alias("minute"),
        F.col("_w.event_time").alias("observed_at"),
        F.col("_w.waitTime").alias("waitTime"),
        F.col("_s.status").alias("status"),
        (F.col("_minute") > F.col("m")).alias("filled"),
    )

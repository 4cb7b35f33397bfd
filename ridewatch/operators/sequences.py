"""Per-ride sequences over time: status changes and DOWN intervals.

A ride's rows are taken in event-time order (exact repeats once).  A window
partitioned by ride alone would send a ride's whole history to one task, so
a ride with a large share of all rows would stall the job.  Instead each
ride's timeline is cut into fixed time buckets: the window functions run per
(ride, bucket), and the rows at bucket edges are completed from a small
per-bucket summary (one row per ride and bucket) that carries the
neighbouring buckets' edge rows and the run counts before each bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewatch.schemas import RIDE_UPDATE

_ROW_COLUMNS = [f.name for f in RIDE_UPDATE.fields]

# Width of the time buckets that split a ride's history.
BUCKET_SECONDS = 3600


def ride_histories(updates: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Rows with an id and a readable time, exact repeats once, each with the
    ``_bucket`` of its event time.  De-duplication hashes whole rows, so a
    ride with many rows is spread over all tasks."""
    rows = updates.where(F.col("entityId").isNotNull() & F.col("event_time").isNotNull())
    rows = rows.dropDuplicates([c for c in _ROW_COLUMNS if c in rows.columns])
    width = F.lit(bucket_seconds * 1_000_000)
    return rows.withColumn("_bucket", F.floor(F.unix_micros("event_time") / width).cast("long"))


def _row_order() -> list[Column]:
    return [
        F.col("event_time"),
        F.col("status").asc_nulls_last(),
        F.col("waitTime").asc_nulls_last(),
        F.col("name").asc_nulls_last(),
        F.col("timestamp_ms").asc_nulls_last(),
        F.col("entityType").asc_nulls_last(),
    ]


def _in_bucket() -> Window:
    return Window.partitionBy("entityId", "_bucket").orderBy(*_row_order())


def _across_buckets() -> Window:
    """Over the per-bucket summary: one row per ride and bucket."""
    return Window.partitionBy("entityId").orderBy("_bucket")


def status_transitions(updates: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """One row per consecutive pair of a ride's rows whose statuses differ
    (NULL equals only NULL): entityId, event_time (later row), from_status, to_status."""
    w = _in_bucket()
    h = (
        ride_histories(updates, bucket_seconds)
        .withColumn("_prev_status", F.lag("status").over(w))
        .withColumn("_has_prev", F.lag(F.lit(True)).over(w))
        .withColumn("_is_last", F.lead(F.lit(True)).over(w).isNull())
    )
    # The previous bucket's last status completes each bucket's first row.
    edges = (
        h.where("_is_last")
        .select("entityId", "_bucket", "status")
        .withColumn("_edge_status", F.lag("status").over(_across_buckets()))
        .withColumn("_edge_exists", F.lag(F.lit(True)).over(_across_buckets()))
        .drop("status")
    )
    first_row = F.col("_has_prev").isNull()
    joined = h.join(edges, ["entityId", "_bucket"], "left")
    from_status = F.when(first_row, F.col("_edge_status")).otherwise(F.col("_prev_status"))
    has_prev = F.when(first_row, F.coalesce(F.col("_edge_exists"), F.lit(False))).otherwise(F.lit(True))
    return joined.where(has_prev & ~F.col("status").eqNullSafe(from_status)).select(
        "entityId",
        "event_time",
        from_status.alias("from_status"),
        F.col("status").alias("to_status"),
    )


def status_runs(updates: DataFrame, status: str = "DOWN", bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Maximal runs of consecutive rows of a ride whose status is exactly ``status``.

    Columns: entityId, down_from (first row's time), down_until (time of the
    first later row of the ride, NULL if the run ends the history), n_obs.
    A run may span any number of buckets; run ids are numbered across them.
    """
    w = _in_bucket()
    flag = F.coalesce(F.col("status") == F.lit(status), F.lit(False))
    h = (
        ride_histories(updates, bucket_seconds)
        .withColumn("_in", flag)
        .withColumn("_seq", F.row_number().over(w))
        .withColumn("_next_b", F.lead("event_time").over(w))
        .withColumn("_prev_in_b", F.lag(flag).over(w))
        .withColumn("_is_last", F.lead(F.lit(True)).over(w).isNull())
    )
    # Per bucket: first row's time and flag, last row's flag, tentative run
    # starts (a first row counts as a start if flagged).
    per_bucket = h.groupBy("entityId", "_bucket").agg(
        F.min("event_time").alias("_first_time"),
        F.max_by("_in", "_seq").alias("_last_in"),
        F.min_by("_in", "_seq").alias("_first_in"),
        F.sum((F.col("_in") & ~F.coalesce(F.col("_prev_in_b"), F.lit(False))).cast("long")).alias("_starts"),
    )
    across = _across_buckets()
    edges = (
        per_bucket.withColumn("_edge_prev_in", F.coalesce(F.lag("_last_in").over(across), F.lit(False)))
        .withColumn("_edge_next_time", F.lead("_first_time").over(across))
        .withColumn(
            "_true_starts",
            F.col("_starts") - (F.col("_first_in") & F.col("_edge_prev_in")).cast("long"),
        )
        .withColumn(
            "_runs_before",
            F.coalesce(
                F.sum("_true_starts").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ),
        )
        .select("entityId", "_bucket", "_edge_prev_in", "_edge_next_time", "_runs_before")
    )
    joined = h.join(edges, ["entityId", "_bucket"], "left")
    prev_in = F.when(F.col("_seq") == 1, F.col("_edge_prev_in")).otherwise(F.col("_prev_in_b"))
    next_time = F.when(F.col("_is_last"), F.col("_edge_next_time")).otherwise(F.col("_next_b"))
    starts = joined.withColumn("_start", (F.col("_in") & ~prev_in).cast("long")).withColumn(
        "_next_time", next_time
    )
    runs = starts.withColumn(
        "_run",
        F.col("_runs_before")
        + F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    return (
        runs.where("_in")
        .groupBy("entityId", "_run")
        .agg(
            F.min("event_time").alias("down_from"),
            F.max_by("_next_time", F.struct("_bucket", "_seq")).alias("down_until"),
            F.count(F.lit(1)).alias("n_obs"),
        )
        .drop("_run")
    )

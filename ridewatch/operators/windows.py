"""Tumbling windows and rankings within them.

Windows are epoch-aligned and half-open ``[start, end)``.  Rankings number the
rows of a window by descending wait, NULL last.  Ties are broken by entity id,
event time, name and status (NULLs last) so results are reproducible; the
order among equal waits is otherwise not meaningful.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewatch.functions.times import minus_millis


def tumble(df: DataFrame, size: str, time_col: str = "event_time") -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window of ``size``.

    Rows whose time is NULL belong to no window and are dropped.
    """
    w = F.window(time_col, size)
    return df.withColumn("_w", w).where(F.col("_w").isNotNull()).select(
        "*",
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
    ).drop("_w")


def window_time(end: Column) -> Column:
    """The last instant of a window: its end minus one millisecond."""
    return minus_millis(end, 1)


TIE_BREAKERS = ("entityId", "event_time", "name", "status", "timestamp_ms", "entityType")


def ranking_order(columns: list[str], wait_col: str = "waitTime") -> list[Column]:
    """Descending wait, NULL last, then the tie-breakers present in ``columns``."""
    order = [F.col(wait_col).desc_nulls_last()]
    for c in TIE_BREAKERS:
        if c in columns:
            order.append(F.col(c).asc_nulls_last())
    return order


def number_rows(df: DataFrame, group_cols: list[str], out_col: str) -> DataFrame:
    """Number each group's rows 1..n in ranking order (repeats numbered apart)."""
    w = Window.partitionBy(*group_cols).orderBy(*ranking_order(df.columns))
    return df.withColumn(out_col, F.row_number().over(w).cast("long"))


# Sort key standing in for a NULL wait: below every INT, so NULL ranks last.
_NULL_WAIT_KEY = -(2**40)


def _before(partition: list[str], order: list[Column]) -> Window:
    """Rows of ``partition`` strictly ahead of the current one in ``order``."""
    return Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def rank_rows(df: DataFrame, group_cols: list[str], out_col: str, wait_col: str = "waitTime") -> DataFrame:
    """The same numbering as ``number_rows``, without gathering a group in one task.

    A full ranking cannot be cut map-side, so a window holding a large share
    of all rows would be numbered by one task.  Instead rows are numbered only
    within (group, wait, entity), the first two keys of the ranking order,
    and a histogram of those keys gives each one the number of rows ranked
    ahead of it: rows of higher waits in the group, then rows of the same
    wait and an earlier entity.  The two offsets come from separate running
    sums, one over the group's distinct waits and one over a wait's distinct
    entities, so no histogram window grows with the row count either.  A
    large window is thus spread over its waits and rides; only one ride's
    repeated reports of one wait in one window stay together.  The numbered
    rows are already partitioned and sorted by the split keys, so a merge
    join adds the offsets without moving the rows again.  Group columns must
    be non-NULL (window bounds are).
    """
    keyed = df.withColumn("_wk", F.coalesce(F.col(wait_col).cast("long"), F.lit(_NULL_WAIT_KEY)))
    entity_order: list[Column] = []
    split = ["_wk"]
    if "entityId" in df.columns:
        # NULL ids rank after all others: order by (is NULL, id).
        keyed = keyed.withColumn("_en", F.col("entityId").isNull()).withColumn(
            "_ek", F.coalesce(F.col("entityId").cast("string"), F.lit(""))
        )
        split += ["_en", "_ek"]
        entity_order = [F.col("_en"), F.col("_ek")]
    keys = [*group_cols, *split]
    wait_keys = [*group_cols, "_wk"]

    hist = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    if entity_order:
        hist = hist.withColumn(
            "_ahead_e", F.coalesce(F.sum("_n").over(_before(wait_keys, entity_order)), F.lit(0))
        )
    else:
        hist = hist.withColumn("_ahead_e", F.lit(0).cast("long"))
    per_wait = hist.groupBy(*wait_keys).agg(F.sum("_n").alias("_nw"))
    ahead_w = per_wait.select(
        *wait_keys,
        F.coalesce(F.sum("_nw").over(_before(group_cols, [F.col("_wk").desc()])), F.lit(0)).alias("_ahead_w"),
    )
    offsets = hist.join(ahead_w, wait_keys, "inner").select(
        *keys, (F.col("_ahead_w") + F.col("_ahead_e")).alias("_ahead")
    )

    ties = [F.col(c).asc_nulls_last() for c in TIE_BREAKERS if c in df.columns and c != "entityId"]
    within = Window.partitionBy(*keys).orderBy(*(ties or [F.lit(1)]))
    numbered = keyed.withColumn("_within", F.row_number().over(within))
    joined = numbered.join(offsets.hint("merge"), keys, "inner")
    rank = (F.col("_ahead") + F.col("_within")).cast("long").alias(out_col)
    return joined.select(*df.columns, rank)


def top_n_per_window(df: DataFrame, n: int, group_cols: list[str], out_col: str = "row_num") -> DataFrame:
    """The first ``n`` rows of each group in ranking order.

    The ``row_number() <= n`` filter becomes a WindowGroupLimit, so each task
    keeps only its own top ``n`` per window before the shuffle: a window with
    very many rows is cut down map-side.
    """
    return number_rows(df, group_cols, out_col).where(F.col(out_col) <= n)


def rank_to_sink(df: DataFrame) -> DataFrame:
    """Number each one-minute window's rows and shape them as the stored ranking
    table: window_end_time, ride_rank (INT), entityId, name, waitTime, status."""
    ranked = rank_rows(df, ["window_end"], "_rank")
    return ranked.select(
        F.col("window_end").alias("window_end_time"),
        F.col("_rank").cast("int").alias("ride_rank"),
        "entityId",
        "name",
        "waitTime",
        "status",
    )

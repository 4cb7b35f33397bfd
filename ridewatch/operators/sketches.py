"""Approximate aggregates: distinct ids, wait quantiles and heavy keys.

All are mergeable aggregation buffers with a fixed size, combined map-side
before the shuffle, so a hot group costs one buffer per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewatch.operators.windows import tumble

# Relative standard deviation of the HyperLogLog++ estimate; 1% keeps a
# window's error far inside 5% of the exact count.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_window(df: DataFrame, size: str, key: str) -> DataFrame:
    """Estimated distinct non-NULL ``key`` values per tumbling window."""
    return (
        tumble(df, size)
        .groupBy("window_start", "window_end")
        .agg(F.approx_count_distinct(key, DISTINCT_RSD).cast("long").alias("est_rides"))
    )


def approx_wait_quantiles(df: DataFrame, size: str, key: str) -> DataFrame:
    """Approximate median and 90th percentile of non-NULL waits per window and key.

    Each estimate is one of the group's waits, within 1/QUANTILE_ACCURACY of
    the requested rank.
    """
    q = F.percentile_approx("waitTime", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        tumble(df, size)
        .groupBy("window_start", "window_end", key)
        .agg(q.alias("_q"))
        .select(
            "window_start", "window_end", key,
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
        )
    )


def heavy_keys(records: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of all records, with their counts.

    One pass: per-task hash maps count keys (partial aggregation) and are
    merged after the shuffle; the total comes from a scalar subquery over the
    same scan instead of a join.  The counts are exact, so est_n carries no
    error, and the cut at ``min_share`` is exact too.
    """
    total = records.select(F.count(F.lit(1))).scalar()
    counts = records.groupBy(key).agg(F.count(F.lit(1)).alias("est_n"))
    return counts.where(F.col("est_n") >= F.lit(min_share) * total)

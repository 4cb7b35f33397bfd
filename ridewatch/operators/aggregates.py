"""Counting and wait statistics.  All are partial/final hash aggregations, so a
group holding a large share of the rows is reduced map-side before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewatch.operators.windows import tumble


def truncated_mean(wait: str = "waitTime") -> Column:
    """Mean of the non-NULL waits truncated toward zero to INT; NULL if none.

    Integer division of the sum by the count, as an integer-typed average
    gives: waits 5 and 10 give 7.
    """
    return (F.sum(wait) / F.count(wait)).cast("long").cast("int")


def exact_mean(wait: str = "waitTime") -> Column:
    return F.avg(wait).cast("double")


def count_by(df: DataFrame, *cols: str) -> DataFrame:
    """Rows per group; NULL is a group of its own."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))


def window_wait_stats(
    df: DataFrame,
    size: str,
    key: str,
    mean: str = "truncated",
    with_count: bool = False,
) -> DataFrame:
    """Per tumbling window and ``key``: optional n_obs, avg_wait and max_wait."""
    mean_col = truncated_mean() if mean == "truncated" else exact_mean()
    aggs = []
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_obs"))
    aggs += [mean_col.alias("avg_wait"), F.max("waitTime").alias("max_wait")]
    return (
        tumble(df, size)
        .groupBy("window_start", "window_end", key)
        .agg(*aggs)
    )


def wait_profile(df: DataFrame, key: str = "status") -> DataFrame:
    """Per group: rows, NULL / zero / positive waits and unreadable times."""
    w = F.col("waitTime")
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(w.isNull()).alias("n_null_wait"),
        F.count_if(w == 0).alias("n_zero_wait"),
        F.count_if(w > 0).alias("n_positive_wait"),
        F.count_if(F.col("event_time").isNull()).alias("n_null_time"),
    )


def lower_median_stats(df: DataFrame, group_cols: list[str], value: str, prefix: str) -> DataFrame:
    """Per group: n, min, max and the exact ceil(n/2)-th smallest value.

    The median is found from a histogram: rows are first counted per
    (group, value), which a map-side combine shrinks to the number of distinct
    values, and a running count over that histogram picks the first value
    whose cumulative count reaches ceil(n/2).  No group's rows are gathered
    into one buffer.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(*group_cols, value).agg(
        F.count(F.lit(1)).alias("_c")
    )
    by_group = Window.partitionBy(*group_cols)
    running = by_group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_n", F.sum("_c").over(by_group)).withColumn("_cum", F.sum("_c").over(running))
    need = F.ceil(F.col("_n") / F.lit(2))
    return hist.groupBy(*group_cols).agg(
        F.first("_n").alias("n"),
        F.min(value).alias(f"min_{prefix}"),
        F.min(F.when(F.col("_cum") >= need, F.col(value))).alias(f"median_{prefix}"),
        F.max(value).alias(f"max_{prefix}"),
    )


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def status_shares_per_day(df: DataFrame, key: str, statuses: dict[str, str]) -> DataFrame:
    """Per ``key`` and UTC day of ``event_time``: observations, and for each
    ``column -> status`` pair the share of observations with exactly that status.

    Rows without a key or a readable time are left out: they belong to no ride
    and no day.  One pass of partial/final counts, so a hot ride is reduced
    map-side and the shuffle carries one small row per task, ride and day.
    """
    rows = df.where(F.col(key).isNotNull() & F.col("event_time").isNotNull())
    rows = rows.select(key, utc_day(F.col("event_time")).alias("day"), "status")
    counts = [F.count(F.lit(1)).alias("n_obs")] + [
        F.count_if(F.col("status") == F.lit(status)).alias(f"_n_{column}") for column, status in statuses.items()
    ]
    grouped = rows.groupBy(key, "day").agg(*counts)
    shares = [(F.col(f"_n_{column}") / F.col("n_obs")).alias(column) for column in statuses]
    return grouped.select(key, "day", "n_obs", *shares)



def member_wait_sums(df: DataFrame, size: str, *keys: str) -> DataFrame:
    """Per tumbling window and ``keys``: rows, and the sum, count and maximum
    of the non-NULL waits, ready to be rolled up to a coarser group."""
    return tumble(df, size).groupBy("window_start", "window_end", *keys).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.sum("waitTime").alias("_sum"),
        F.count("waitTime").alias("_n"),
        F.max("waitTime").alias("_max"),
    )


def rolled_up_wait_stats(per_member: DataFrame, member: str, keys: list[str]) -> DataFrame:
    """Roll :func:`member_wait_sums` rows up to ``keys``: distinct non-NULL
    members, observations, integer mean and maximum wait."""
    return per_member.groupBy(*keys).agg(
        F.count(member).alias("n_rides"),
        F.sum("n_obs").alias("n_obs"),
        (F.sum("_sum") / F.sum("_n")).cast("long").cast("int").alias("avg_wait"),
        F.max("_max").alias("max_wait"),
    )

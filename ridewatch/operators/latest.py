"""Newest-observation operators: the newest poll's leaderboard and a per-ride
status board."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewatch.operators.filters import is_operating

BOARD_SIZE = 50


def leaderboard_order() -> list:
    return [
        F.col("waitTime").desc_nulls_last(),
        F.col("entityId").asc_nulls_last(),
        F.col("name").asc_nulls_last(),
        F.col("status").asc_nulls_last(),
    ]


def newest_poll(updates: DataFrame) -> DataFrame:
    """One row, ``timestamp_ms`` of the newest poll: the greatest text among
    rows with a readable event time (NULL when there is none)."""
    return updates.where(F.col("event_time").isNotNull()).agg(
        F.max("timestamp_ms").alias("timestamp_ms")
    )


def longest_waits_of_newest_poll(updates: DataFrame, n: int = BOARD_SIZE) -> DataFrame:
    """The ``n`` longest waits among operating rows of the newest poll.

    The newest poll is a one-row aggregate, broadcast into a semi join (its
    size is fixed at one row), so the scan is filtered without a shuffle.  The
    cut uses a distributed top-k (TakeOrderedAndProject).
    """
    newest = newest_poll(updates)
    board = updates.join(F.broadcast(newest), "timestamp_ms", "left_semi").where(
        is_operating()
    )
    return board.orderBy(*leaderboard_order()).limit(n).select(*updates.columns)


def newest_per_key(updates: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """Per ``key`` (NULL keys and NULL event times left out), the row with the
    greatest event_time.

    ``max(struct(event_time, ...))`` is an ordinary aggregate: each task keeps
    one row per key before the shuffle, so a hot key costs no more than any
    other.  Among differing rows at the same time the greatest struct wins.
    """
    latest = F.max(F.struct(F.col("event_time"), *[F.col(c) for c in value_cols])).alias("_l")
    return (
        updates.where(F.col(key).isNotNull() & F.col("event_time").isNotNull())
        .groupBy(key)
        .agg(latest)
        .select(key, *[F.col(f"_l.{c}").alias(c) for c in value_cols], F.col("_l.event_time").alias("event_time"))
    )

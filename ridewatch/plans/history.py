"""Analytics over the landed history of ride updates.

Every job reads ``ride_updates`` from ``data_dir`` and derives ``event_time``
from ``timestamp_ms`` (text read as epoch milliseconds, NULL when unreadable).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewatch.functions.times import epoch_text_to_timestamp
from ridewatch.operators import aggregates, filters, latest, parks, resample, sequences, sketches, windows
from ridewatch.operators.forecast import backtest_forecasts, forecast_waits
from ridewatch.sources.tables import read_table


def ride_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed ride updates with their payload event time."""
    df = read_table(spark, data_dir, "ride_updates")
    return df.withColumn("event_time", epoch_text_to_timestamp(F.col("timestamp_ms")))


def total_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of observations (not distinct rides), unreadable rows included."""
    df = read_table(spark, data_dir, "ride_updates")
    return df.agg(F.count(F.lit(1)).alias("n"))


def status_counts_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations per exact status text; NULL is a group."""
    df = read_table(spark, data_dir, "ride_updates").select("status")
    return aggregates.count_by(df, "status").select("status", "n")


def status_counts(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Observations per status, showing at most ``limit`` groups (any of them)."""
    df = read_table(spark, data_dir, "ride_updates").select("status")
    counts = aggregates.count_by(df, "status").select("n", "status")
    # Ordering the few groups first makes the shown subset reproducible.
    return counts.orderBy(F.col("status").asc_nulls_last()).limit(limit)


def current_longest_waits(spark: SparkSession, data_dir: str, n: int = latest.BOARD_SIZE) -> DataFrame:
    """The ``n`` longest waits among operating rides of the newest poll."""
    return latest.longest_waits_of_newest_poll(ride_updates(spark, data_dir), n)


def preview_updates(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Ten updates with their converted event time, to eyeball the decoding."""
    return ride_updates(spark, data_dir).select("name", "status", "waitTime", "event_time").limit(n)


def _top_per_window(df: DataFrame, size: str, n: int) -> DataFrame:
    framed = windows.tumble(df, size)
    return windows.top_n_per_window(framed, n, ["window_start", "window_end"], "row_num")


def top_waits_5min(spark: SparkSession, data_dir: str, size: str = "5 minutes", n: int = 5) -> DataFrame:
    """The ``n`` longest-wait observations of any status per tumbling window."""
    top = _top_per_window(ride_updates(spark, data_dir), size, n)
    return top.select(
        "entityId", "timestamp_ms", "status", "name", "waitTime", "entityType", "event_time",
        "window_start", "window_end",
        windows.window_time(F.col("window_end")).alias("window_time"),
        "row_num",
    )


def top_open_waits_5min(spark: SparkSession, data_dir: str, size: str = "5 minutes", n: int = 5) -> DataFrame:
    """The ``n`` longest waits per window among rows not marked exactly CLOSED."""
    df = ride_updates(spark, data_dir).where(filters.is_not_closed())
    top = _top_per_window(df, size, n)
    return top.select("window_start", "window_end", "name", "waitTime", "status", "row_num")


def wait_stats_1min(spark: SparkSession, data_dir: str, size: str = "1 minute") -> DataFrame:
    """Integer mean and maximum wait per ride name and window (names merge)."""
    return aggregates.window_wait_stats(ride_updates(spark, data_dir), size, "name").select(
        "window_start", "window_end", "name", "avg_wait", "max_wait"
    )


def wait_stats_1min_exact(spark: SparkSession, data_dir: str, size: str = "1 minute") -> DataFrame:
    """As wait_stats_1min with the exact (floating-point) mean."""
    return aggregates.window_wait_stats(
        ride_updates(spark, data_dir), size, "name", mean="exact"
    ).select("window_start", "window_end", "name", "avg_wait", "max_wait")


def wait_stats_by_entity_1min(spark: SparkSession, data_dir: str, size: str = "1 minute") -> DataFrame:
    """Observations, integer mean and maximum wait per ride id and window."""
    return aggregates.window_wait_stats(
        ride_updates(spark, data_dir), size, "entityId", with_count=True
    ).select("window_start", "window_end", "entityId", "n_obs", "avg_wait", "max_wait")


def wait_stats_hourly(spark: SparkSession, data_dir: str, size: str = "1 hour") -> DataFrame:
    """Observations, integer mean and maximum wait per ride name and hour."""
    return aggregates.window_wait_stats(
        ride_updates(spark, data_dir), size, "name", with_count=True
    ).select("window_start", "window_end", "name", "n_obs", "avg_wait", "max_wait")


def status_counts_per_minute(spark: SparkSession, data_dir: str, size: str = "1 minute") -> DataFrame:
    """Observations per status in every window."""
    framed = windows.tumble(ride_updates(spark, data_dir).select("status", "event_time"), size)
    return aggregates.count_by(framed, "window_start", "window_end", "status")


def minute_rankings(spark: SparkSession, data_dir: str, size: str = "1 minute") -> DataFrame:
    """Operating rides with a positive wait, ranked within each window, shaped
    as the stored ranking table."""
    df = ride_updates(spark, data_dir).where(filters.ranks_for_table())
    return windows.rank_to_sink(windows.tumble(df, size))


def current_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ride id's newest observation."""
    board = latest.newest_per_key(ride_updates(spark, data_dir), "entityId", ["name", "status", "waitTime"])
    return board.select("entityId", "name", "status", "waitTime", "event_time")


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of status of each ride over time."""
    return sequences.status_transitions(ride_updates(spark, data_dir))


def ride_downtime_intervals(spark: SparkSession, data_dir: str, status: str = "DOWN") -> DataFrame:
    """Intervals during which each ride reported itself DOWN."""
    return sequences.status_runs(ride_updates(spark, data_dir), status).select(
        "entityId", "down_from", "down_until", "n_obs"
    )


def shared_ride_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names used by at least two ride ids; name-keyed statistics merge them."""
    df = read_table(spark, data_dir, "ride_updates").select("name", "entityId")
    return (
        df.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count_distinct("entityId").alias("n_ids"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_ids") >= 2)
    )


def wait_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per status: rows, NULL / zero / positive waits and unreadable times."""
    return aggregates.wait_profile(ride_updates(spark, data_dir), "status")


def approx_wait_quantiles_1min(spark: SparkSession, data_dir: str, size: str = "1 minute") -> DataFrame:
    """Approximate median and 90th percentile wait per ride name and window."""
    return sketches.approx_wait_quantiles(ride_updates(spark, data_dir), size, "name")


def wait_forecast_next_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ride's standby wait forecast one hour after its newest observation."""
    return forecast_waits(ride_updates(spark, data_dir))


# Statuses whose daily shares the availability report shows, by output column.
UPTIME_STATUSES = {"operating_share": "OPERATING", "down_share": "DOWN"}


def ride_uptime_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ride id and UTC day: observations and the shares reporting exactly
    OPERATING and DOWN, for availability reports."""
    return aggregates.status_shares_per_day(ride_updates(spark, data_dir), "entityId", UPTIME_STATUSES)


def resample_waits_1min(spark: SparkSession, data_dir: str, reach_minutes: int = resample.REACH_MINUTES) -> DataFrame:
    """Every ride's waits on an even one-minute grid, bridging missed polls."""
    return resample.resample_waits(ride_updates(spark, data_dir), reach_minutes)


def wait_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the next-hour forecast did at past cut-off times, against repeating the last wait."""
    return backtest_forecasts(ride_updates(spark, data_dir))


def park_busy_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """How busy each park is by hour of its local day."""
    return parks.busy_hours(ride_updates(spark, data_dir), read_table(spark, data_dir, "ride_parks")).select(
        "feed_id", "timezone", "local_hour", "n_obs", "n_rides", "avg_wait", "max_wait"
    )

"""Jobs over landed feed documents (``feed_snapshots``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewatch.operators import aggregates, filters, windows
from ridewatch.operators.gaps import poll_gaps
from ridewatch.session import new_run_dir
from ridewatch.sinks.tables import append_records
from ridewatch.sinks.topic import TopicSink, write_topic_records
from ridewatch.sources import snapshots
from ridewatch.sources.tables import read_table, spread_scan

INGEST_COLUMNS = [
    "snapshot_id", "entity_index", "key", "value",
    "entityId", "timestamp_ms", "status", "name", "waitTime", "entityType",
]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed feed documents spread over all cores, ready for parsing."""
    return spread_scan(spark, read_table(spark, data_dir, "feed_snapshots"))


def snapshot_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events the poller publishes for every landed document."""
    return snapshots.flatten_snapshots(documents(spark, data_dir))


def ingest_snapshots(spark: SparkSession, data_dir: str, sink: TopicSink | None = None) -> DataFrame:
    """Publish every landed document's attraction events as keyed topic records
    and return what was written.  Without a sink, records go to a fresh folder
    in topic-record shape under the shared work folder."""
    sink = sink or TopicSink(path=new_run_dir(spark, "ingest_snapshots") + "/topic")
    write_topic_records(snapshot_events(spark, data_dir), sink)
    if sink.bootstrap_servers:
        return snapshot_events(spark, data_dir).select(*INGEST_COLUMNS)
    return spark.read.parquet(sink.path).select(*INGEST_COLUMNS)


def snapshot_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: entities before filtering, beside the events kept."""
    return snapshots.entity_counts(documents(spark, data_dir))


def snapshot_rejects(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Write documents that yield nothing (missing, malformed, not an object)
    to a quarantine table and return it."""
    path = quarantine_path or new_run_dir(spark, "snapshot_rejects") + "/quarantine"
    docs = documents(spark, data_dir)
    rejects = docs.withColumn("reason", snapshots.rejection_reason(F.col("payload"))).where(
        F.col("reason").isNotNull()
    )
    append_records(rejects.select("snapshot_id", "feed_id", "fetched_at", "payload", "reason"), path)
    return spark.read.parquet(path).select("snapshot_id", "feed_id", "fetched_at", "payload", "reason")


def snapshot_minute_rankings(spark: SparkSession, data_dir: str, size: str = "1 minute") -> DataFrame:
    """Backfill minute rankings straight from landed documents."""
    events = snapshot_events(spark, data_dir).withColumn(
        "event_time", F.timestamp_millis("timestamp_ms")
    ).drop("key", "value")
    kept = events.where(filters.ranks_for_table())
    return windows.rank_to_sink(windows.tumble(kept, size))


# Seconds between two polls of one feed, as the poller schedules them.
POLL_INTERVAL_SECONDS = 60


def snapshot_poll_gaps(spark: SparkSession, data_dir: str, interval_seconds: float = POLL_INTERVAL_SECONDS) -> DataFrame:
    """Per feed, the stretches between landed polls longer than twice the poll
    interval, with the number of polls missed in each, to watch the poller.
    Documents landed twice count once; only ids and times are read."""
    polls = read_table(spark, data_dir, "feed_snapshots").select("feed_id", "fetched_at")
    return poll_gaps(polls, "feed_id", "fetched_at", interval_seconds)


def wait_stats_by_park_1min(spark: SparkSession, data_dir: str, size: str = "1 minute") -> DataFrame:
    """Per park feed and window of poll time: attractions seen, observations,
    integer mean and maximum standby wait, for park-level dashboards.

    Built from the events the poller publishes for each landed document, as a
    document belongs to one park feed (a document landed twice counts twice,
    as in ingest).  Events are first reduced per window, feed and ride, then
    rolled up per feed, so both shuffles carry pre-aggregated rows.
    """
    events = snapshots.flatten_snapshots(documents(spark, data_dir), carry=("feed_id",))
    events = events.select("feed_id", "entityId", "waitTime", F.col("fetched_at").alias("event_time"))
    per_ride = aggregates.member_wait_sums(events, size, "feed_id", "entityId")
    return aggregates.rolled_up_wait_stats(per_ride, "entityId", ["window_start", "window_end", "feed_id"]).select(
        "window_start", "window_end", "feed_id", "n_rides", "n_obs", "avg_wait", "max_wait"
    )


def feed_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the hourly forecasts inside landed documents were from the mean wait of that hour, by hours of lead.

    Waits are averaged per ride and hour before they meet the forecasts. Forecasts of hours that had begun, or without any wait, are left out.
    """
    docs = documents(spark, data_dir)
    events = snapshots.flatten_snapshots(docs).where(filters.is_operating() & F.col("entityId").isNotNull())
    hour = (F.floor(F.col("timestamp_ms") / 3_600_000) * 3600).alias("hour")
    actual = events.groupBy("entityId", hour).agg(F.avg("waitTime").alias("actual"))
    lead = F.col("hour") * 1_000_000 - F.unix_micros("fetched_at")
    ahead = snapshots.published_forecasts(docs).withColumn("lead_hours", F.ceil(lead / 3_600_000_000).cast("int")).where(lead > 0)
    error = F.col("forecast") - F.col("actual")
    # Both sides grow with the documents, whatever their size on disk, so neither is broadcast.
    return ahead.join(actual.hint("merge"), ["entityId", "hour"]).groupBy("lead_hours").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(error)).alias("mae"), F.avg(error).alias("bias")
    )

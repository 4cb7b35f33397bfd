"""Topic sources: a Kafka topic, or a folder of records in Kafka's row shape.

Both give the columns ``key, value, topic, partition, offset, timestamp,
timestampType``, so decoding does not depend on the transport.  The Kafka
options mirror the reading jobs: a topic, a consumer group and a start point.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewatch.schemas import TOPIC_RECORD
from ridewatch.session import use_utc
from ridewatch.sources.tables import landed_paths

TOPIC_COLUMNS = [f.name for f in TOPIC_RECORD.fields]


@dataclass
class TopicSource:
    """Where topic records come from.

    ``path`` (with ``glob``) reads a folder of Parquet files in topic-record
    shape.  ``bootstrap_servers`` reads the Kafka topic ``topic`` instead.
    ``group_id`` names the consumer group; ``starting`` is 'earliest',
    'latest' or a mapping of partition to offset; ``partitions`` is their
    number, as Kafka wants an offset for each.  ``min_tasks`` spreads a
    stream's micro-batches over at least that many tasks before decoding:
    Kafka splits offset ranges (``minPartitions``, no shuffle), while a
    folder's batch, which may hold a single large file, is round-robin
    repartitioned.
    """

    path: str | None = None
    glob: str = "*.parquet"
    bootstrap_servers: str | None = None
    topic: str | None = None
    group_id: str | None = None
    starting: str | dict = "earliest"
    max_files_per_trigger: int | None = None
    min_tasks: int | None = None
    partitions: int | None = None
    kafka_options: dict = field(default_factory=dict)

    def starting_at(self, offsets: DataFrame) -> TopicSource:
        """This source from saved offsets on (``topic, partition, start_offset``, a row per partition); without any, unchanged."""
        saved = {r.partition: r.start_offset for r in offsets.where(F.col("topic") == self.topic).collect()}
        return replace(self, starting=saved) if saved else self

    def kafka_reader_options(self) -> dict:
        opts = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.topic,
            "failOnDataLoss": "true",
        }
        if self.group_id:
            opts["kafka.group.id"] = self.group_id
        if isinstance(self.starting, dict):
            # Partitions without a saved offset are read from their earliest record (-2).
            known = {str(p): int(o) for p, o in self.starting.items()}
            opts["startingOffsets"] = json.dumps({self.topic: {str(p): -2 for p in range(self.partitions or 0)} | known})
        else:
            opts["startingOffsets"] = self.starting
        if self.min_tasks:
            opts["minPartitions"] = str(self.min_tasks)
        opts.update(self.kafka_options)
        return opts


def landed_topic(data_dir: str, name: str = "ride_messages", **kw) -> TopicSource:
    """A topic landed as Parquet table ``name`` inside ``data_dir``: single files or folders of files."""
    return TopicSource(path=landed_paths(data_dir, name), glob="*", **kw)


def read_topic(spark: SparkSession, source: TopicSource) -> DataFrame:
    """All retained records of the topic, as a batch DataFrame."""
    use_utc(spark)
    if source.bootstrap_servers:
        opts = source.kafka_reader_options()
        if opts["startingOffsets"] == "latest":
            raise ValueError("a batch read needs a fixed start; use 'earliest' or offsets")
        return spark.read.format("kafka").options(**opts).load().select(*TOPIC_COLUMNS)
    return (
        spark.read.schema(TOPIC_RECORD)
        .option("pathGlobFilter", source.glob)
        .parquet(source.path)
    )


def stream_topic(spark: SparkSession, source: TopicSource) -> DataFrame:
    """The topic as a stream; records already present are read first."""
    use_utc(spark)
    if source.bootstrap_servers:
        return (
            spark.readStream.format("kafka")
            .options(**source.kafka_reader_options())
            .load()
            .select(*TOPIC_COLUMNS)
        )
    reader = spark.readStream.schema(TOPIC_RECORD).option("pathGlobFilter", source.glob)
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", source.max_files_per_trigger)
    records = reader.parquet(source.path)
    return records.repartition(source.min_tasks) if source.min_tasks else records


def from_offsets(records: DataFrame, start_offsets: DataFrame, keep_uncommitted: bool) -> DataFrame:
    """Records at or after their partition's start offset.

    ``start_offsets`` has one row per ``topic, partition`` with column
    ``start_offset``; it is broadcast because its size is bounded by the
    number of topic partitions, not by the data.  Partitions missing from it
    keep all records when ``keep_uncommitted`` is true and none otherwise.
    """
    joined = records.join(
        F.broadcast(start_offsets), ["topic", "partition"], "left" if keep_uncommitted else "inner"
    )
    cond = F.col("offset") >= F.col("start_offset")
    if keep_uncommitted:
        cond = F.col("start_offset").isNull() | cond
    return joined.where(cond).drop("start_offset")

"""Declared schemas of the landed tables, topic records and outputs.

Sources are always read with these schemas, never an inferred one.
"""

from pyspark.sql import types as T

TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

RIDE_UPDATE = T.StructType([
    T.StructField("entityId", T.StringType()),
    T.StructField("timestamp_ms", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("waitTime", T.IntegerType()),
    T.StructField("entityType", T.StringType()),
])

FEED_SNAPSHOT = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("feed_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

RIDE_PARK = T.StructType([
    T.StructField("entityId", T.StringType()),
    T.StructField("feed_id", T.StringType()),
    T.StructField("park_name", T.StringType()),
    T.StructField("timezone", T.StringType()),
])

CONSUMER_OFFSET = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

RANKED_WAIT_TIMES = T.StructType([
    T.StructField("window_end_time", T.TimestampType()),
    T.StructField("ride_rank", T.IntegerType()),
    T.StructField("entityId", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("waitTime", T.IntegerType()),
    T.StructField("status", T.StringType()),
])

# Column order of the stored ranking table.
RANKED_COLUMNS = [f.name for f in RANKED_WAIT_TIMES.fields]

TABLE_SCHEMAS = {
    "ride_messages": TOPIC_RECORD,
    "ride_updates": RIDE_UPDATE,
    "feed_snapshots": FEED_SNAPSHOT,
    "ride_parks": RIDE_PARK,
    "consumer_offsets": CONSUMER_OFFSET,
    "ranked_wait_times": RANKED_WAIT_TIMES,
}

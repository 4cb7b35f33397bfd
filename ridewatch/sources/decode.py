"""Decoding topic records into typed ride updates.

Two decoders read the same records:

* lenient: skips records that are NULL, not UTF-8 JSON or not a JSON object;
  a bad field becomes NULL.  Event time comes from the payload's
  ``timestamp_ms``.  This is the view the analytic jobs read.
* strict: event time is the record timestamp, and a malformed record (not
  UTF-8 JSON, not an object, or an unconvertible ``waitTime``) fails the job.

``rejection_reason`` classifies the records strict decoding refuses, so a job
can set them aside instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewatch.functions.json_fields import field_int, is_document, is_json_null, is_object, read_document, with_document
from ridewatch.functions.times import epoch_text_to_timestamp

UPDATE_COLUMNS = [
    "entityId",
    "timestamp_ms",
    "status",
    "name",
    "waitTime",
    "entityType",
    "event_time",
]
RAW_RIDE_COLUMNS = ["entityId", "name", "status", "waitTime", "event_time"]
WATERMARK_DELAY = "5 seconds"


# Declared message schema: text fields read as text (another JSON value gives
# its JSON text), waitTime kept as Variant for the integer conversion rules.
MESSAGE_FIELDS = (
    "entityId: string, timestamp_ms: string, status: string, name: string, "
    "waitTime: variant, entityType: string"
)


def _parsed(records: DataFrame, keep: list[str]) -> DataFrame:
    """Each record's ``keep`` columns with ``_text``, its value as text, ``_read``,
    that text parsed, and ``_m``, its declared fields (NULL unless it is valid UTF-8
    text holding exactly one JSON object).

    The value is parsed by one generator call per record, and filters stay above
    it: they can be neither pushed below a repartition nor evaluated twice.
    """
    text = F.col("value").cast("string")
    read = F.struct(read_document(text, MESSAGE_FIELDS).alias("_read"), text.alias("_text"))
    return records.select(*keep, F.inline(F.array(read))).select(
        *keep, "_text", "_read", F.when(is_object(F.col("_text"), F.col("_read")), F.get("_read", 0)).alias("_m")
    )


def _reason(text: Column, read: Column) -> Column:
    """The rejection reason of a parsed non-NULL value (see ``rejection_reason``)."""
    wait = F.get(read, 0).getField("waitTime")
    bad_wait = wait.isNotNull() & ~is_json_null(wait) & field_int(wait).isNull()
    return (
        F.when(is_object(text, read), F.when(bad_wait, F.lit("bad_wait")))
        .when(is_document(text, read), F.lit("not_object"))
        .otherwise(F.lit("malformed"))
    )


def _typed_fields(m: str) -> list[Column]:
    return [
        F.col(f"{m}.entityId").alias("entityId"),
        F.col(f"{m}.timestamp_ms").alias("timestamp_ms"),
        F.col(f"{m}.status").alias("status"),
        F.col(f"{m}.name").alias("name"),
        field_int(F.col(f"{m}.waitTime")).alias("waitTime"),
        F.col(f"{m}.entityType").alias("entityType"),
    ]


def decode_lenient(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Ride updates with payload event time, skipping unreadable records.

    ``keep`` names record columns carried through (default topic, partition,
    offset).  Repeated records stay: each gives its own row.
    """
    keep = ["topic", "partition", "offset"] if keep is None else keep
    readable = _parsed(records, keep).where(F.col("_m").isNotNull())
    typed = readable.select(*keep, *_typed_fields("_m"))
    return typed.withColumn("event_time", epoch_text_to_timestamp(F.col("timestamp_ms")))


def with_event_watermark(updates: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Allow ``delay`` of disorder on event_time (no effect on a batch)."""
    return updates.withWatermark("event_time", delay)


def rejection_reason(value: Column) -> Column:
    """Why strict decoding refuses a record, or NULL if it accepts it.

    'malformed': not valid UTF-8 JSON; 'not_object': JSON but not an object;
    'bad_wait': an object whose waitTime is present, not null and not
    convertible to INT.  NULL values are not classified (they are skipped).
    """
    text = value.cast("string")
    return F.when(value.isNotNull(), with_document(text, MESSAGE_FIELDS, lambda read: _reason(text, read)))


def quarantine_records(records: DataFrame) -> DataFrame:
    """Records strict decoding rejects, with their reason."""
    cols = ["topic", "partition", "offset", "key", "value"]
    parsed = _parsed(records.where(F.col("value").isNotNull()), cols)
    return parsed.select(*cols, _reason(F.col("_text"), F.col("_read")).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def decode_strict(records: DataFrame, on_bad: str = "fail") -> DataFrame:
    """Rides timed by the record timestamp.

    With ``on_bad='fail'`` any malformed record raises an error when the rows
    are computed; with ``on_bad='skip'`` such records are left out (use
    ``quarantine_records`` to keep them).  NULL values are skipped.
    Columns: topic, partition, offset, entityId, name, status, waitTime, event_time.
    """
    parsed = _parsed(records.where(F.col("value").isNotNull()), ["topic", "partition", "offset", "timestamp"])
    base = parsed.select(
        "topic", "partition", "offset", "timestamp", "_m",
        _reason(F.col("_text"), F.col("_read")).alias("_reason"),
    )
    if on_bad == "fail":
        msg = F.concat(
            F.lit("malformed topic record ("), F.col("_reason"), F.lit(") at "),
            F.col("topic"), F.lit("/"), F.col("partition").cast("string"),
            F.lit("@"), F.col("offset").cast("string"),
        )
        # A filter is computed whichever columns are read, even for a count.
        base = base.where(F.when(F.col("_reason").isNotNull(), F.raise_error(msg).cast("boolean")).otherwise(F.lit(True)))
    elif on_bad == "skip":
        base = base.where(F.col("_reason").isNull())
    else:
        raise ValueError("on_bad must be 'fail' or 'skip'")
    return base.select(
        "topic", "partition", "offset",
        F.col("_m.entityId").alias("entityId"),
        F.col("_m.name").alias("name"),
        F.col("_m.status").alias("status"),
        field_int(F.col("_m.waitTime")).alias("waitTime"),
        F.col("timestamp").alias("event_time"),
    )

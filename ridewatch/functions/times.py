"""Time conversions between epoch-millisecond text, numbers and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest magnitude of epoch milliseconds that still fits a microsecond timestamp.
_MAX_EPOCH_MILLIS = 9_223_372_036_854_775


def epoch_text_to_timestamp(text: Column) -> Column:
    """Read text as base-10 integer epoch milliseconds.

    Gives NULL for NULL, empty or non-integer text ('soon', '1.7e12', '12.5')
    instead of failing the job, and for values beyond the timestamp range.
    """
    as_text = text.cast("string")
    millis = F.when(as_text.rlike(r"^-?[0-9]+\z"), as_text.try_cast("long"))
    return F.when(
        F.abs(millis) <= F.lit(_MAX_EPOCH_MILLIS), F.timestamp_millis(millis)
    )


def whole_millis(ts: Column) -> Column:
    """A timestamp as whole epoch milliseconds (BIGINT)."""
    return F.unix_millis(ts)


def minus_millis(ts: Column, millis: int) -> Column:
    """A timestamp moved back by a whole number of milliseconds."""
    return ts - F.make_interval(secs=F.lit(millis / 1000.0))

"""Which texts count as one JSON value, and that strict decoding never lets a bad record pass."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from ridewatch.schemas import TOPIC_RECORD
from ridewatch.sources import decode

# Made-up texts with the reason for which each is refused.
TEXTS = {
    '{"entityId": "a"}': None,
    ' {"entityId": "a", "entityId": "b"} ': None,
    '{"entityId": "a"} xyz': "malformed",
    '{"entityId": "a"}{"entityId": "b"}': "malformed",
    '{"entityId": "a"}, "h": 1}': "malformed",
    '{"entityId": "a"},"x":1': "malformed",
    '1,"d":{}': "malformed",
    '{"entityId": "a"},{"entityId": "b"}': "malformed",
    '{"entityId": "a"}],[{"entityId": "b"}': "malformed",
    "[1],[2]": "malformed",
    '{"entityId": "a"} // note': "malformed",
    "{'entityId': 'a'}": "malformed",
    '{"entityId": "a"': "malformed",
    "": "malformed",
    "[1]": "not_object",
    '"text"': "not_object",
    "null": "not_object",
}


def test_strict_decoding_fails_whatever_is_read(spark):
    now = dt.datetime(2026, 5, 4)
    values = {"key": b"k", "topic": "t", "partition": 0, "timestamp": now, "timestampType": 0}
    rows = [tuple({**values, "value": v, "offset": i}[f.name] for f in TOPIC_RECORD.fields) for i, v in enumerate([b"{}", b"[1]"])]
    rides = decode.decode_strict(spark.createDataFrame(rows, TOPIC_RECORD))
    for read in (rides.count, rides.select("offset", "event_time").collect):
        with pytest.raises(PySparkException, match="not_object"):
            read()

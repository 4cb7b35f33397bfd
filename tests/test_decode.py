"""Decoding topic records: lenient skips, strict failures and quarantine reasons."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ridewatch.schemas import TOPIC_RECORD
from ridewatch.sources import decode

T0 = 1704067200000

# Message values made up for the test, covering the readable and broken shapes.
VALUES = [
    b'{"entityId":"a","timestamp_ms":1704067200000,"waitTime":20}',
    b'{"entityId":"a","waitTime":"20"}',
    b'{"entityId":"a","waitTime":20.7}',
    b'{"entityId":"a","waitTime":"n/a"}',
    b'{"entityId":"a","waitTime":3000000000}',
    b'{"entityId":"a","timestamp_ms":"soon","extra":1}',
    b"{}",
    b'{"entityId":"a",',
    b"[1,2]",
    None,
    b'{"entityId":7,"status":true,"waitTime":true,"timestamp_ms":"1704067200000"}',
    b'{"entityId":"b","waitTime":-3.9,"timestamp_ms":"1.7e12"}',
    b'\xff\xfe{"entityId":"c"}',
    b'{"entityId":"d","waitTime":null,"name":"Caf\\u00e9 "}',
]


def records(spark):
    rows = [(b"k", v, "t", 0, i, None, 0) for i, v in enumerate(VALUES)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def test_lenient_decoding(spark):
    got = {r["offset"]: r for r in decode.decode_lenient(records(spark)).collect()}
    assert sorted(got) == [0, 1, 2, 3, 4, 5, 6, 10, 11, 13]
    assert got[0]["waitTime"] == 20 and got[0]["timestamp_ms"] == "1704067200000"
    assert got[0]["event_time"].timestamp() * 1000 == T0
    assert got[1]["waitTime"] == 20 and got[2]["waitTime"] == 20
    assert got[3]["waitTime"] is None and got[4]["waitTime"] is None
    assert got[5]["event_time"] is None and got[5]["timestamp_ms"] == "soon"
    assert all(got[6][c] is None for c in decode.UPDATE_COLUMNS)
    assert got[10]["entityId"] == "7" and got[10]["status"] == "true" and got[10]["waitTime"] is None
    assert got[10]["event_time"].timestamp() * 1000 == T0
    assert got[11]["waitTime"] == -3 and got[11]["event_time"] is None
    assert got[13]["waitTime"] is None and got[13]["name"] == "Café "


def test_quarantine_reasons(spark):
    got = {r["offset"]: r["reason"] for r in decode.quarantine_records(records(spark)).collect()}
    assert got == {3: "bad_wait", 4: "bad_wait", 7: "malformed", 8: "not_object", 10: "bad_wait", 12: "malformed"}


def test_strict_decoding_fails_on_malformed(spark):
    with pytest.raises(PySparkException):
        decode.decode_strict(records(spark), on_bad="fail").collect()


def test_strict_decoding_skip_mode_and_record_time(spark):
    good = records(spark).where(F.col("offset").isin(0, 1, 2, 5, 6, 9, 13))
    ts = F.timestamp_millis(F.lit(T0 + 100))
    rows = decode.decode_strict(good.withColumn("timestamp", ts), on_bad="fail").collect()
    assert sorted(r["offset"] for r in rows) == [0, 1, 2, 5, 6, 13]
    assert {r["waitTime"] for r in rows} == {20, None}
    assert all(r["event_time"].timestamp() * 1000 == T0 + 100 for r in rows)
    skipped = decode.decode_strict(records(spark), on_bad="skip").collect()
    assert sorted(r["offset"] for r in skipped) == [0, 1, 2, 5, 6, 11, 13]

"""Availability jobs: daily status shares per ride and missed feed polls,
checked against brute force on small hand-built rows."""

import datetime as dt
from collections import defaultdict

import pytest

from ridewatch.operators import aggregates
from ridewatch.operators.gaps import poll_gaps
from ridewatch.plans import history, snapshots
from ridewatch.schemas import RIDE_UPDATE
from tests.conftest import write_table

BASE = dt.datetime(2024, 3, 9, 23, 58, tzinfo=dt.timezone.utc)


def _brute_gaps(polls, interval):
    by_feed = defaultdict(set)
    for feed, ts in polls:
        if feed is not None and ts is not None:
            by_feed[feed].add(ts)
    out = []
    for feed, times in by_feed.items():
        ordered = sorted(times)
        for a, b in zip(ordered, ordered[1:]):
            secs = (b - a).total_seconds()
            if secs > 2 * interval:
                out.append((feed, a.replace(tzinfo=None), b.replace(tzinfo=None), secs, round(secs / interval) - 1))
    return sorted(out)


@pytest.mark.parametrize("bucket_seconds", [60, 3600, 86400])
def test_poll_gaps_match_brute_force(spark, bucket_seconds):
    # Made-up polls: a busy feed with gaps inside and across buckets (and
    # across midnight), repeated landings, a feed with one poll, NULL keys and times.
    seconds = [0, 60, 121, 300, 360, 419, 600, 1000, 1061, 4000, 4060, 90000, 90060]
    polls = [("busy", BASE + dt.timedelta(seconds=s)) for s in seconds]
    polls += [("busy", BASE + dt.timedelta(seconds=300)), ("busy", BASE + dt.timedelta(seconds=4000))]
    polls += [("lone", BASE), (None, BASE + dt.timedelta(seconds=5000)), ("busy", None)]
    polls += [("quiet", BASE + dt.timedelta(seconds=s)) for s in (10, 70, 130, 190)]
    df = spark.createDataFrame(polls, "feed_id string, fetched_at timestamp")
    got = sorted(
        tuple(r) for r in poll_gaps(df, "feed_id", "fetched_at", 60, bucket_seconds=bucket_seconds).collect()
    )
    assert got == _brute_gaps(polls, 60)
    assert {g[0] for g in got} == {"busy"}


def test_snapshot_poll_gaps_reads_landed_documents(spark, tmp_path):
    # Made-up landed documents; payloads are irrelevant to the gaps.
    rows = [(i, "park", BASE + dt.timedelta(seconds=s), "{}") for i, s in enumerate([0, 60, 300, 300, 360])]
    write_table(spark, rows, "snapshot_id long, feed_id string, fetched_at timestamp, payload string", str(tmp_path), "feed_snapshots")
    got = [tuple(r) for r in snapshots.snapshot_poll_gaps(spark, str(tmp_path)).collect()]
    assert got == [("park", (BASE + dt.timedelta(seconds=60)).replace(tzinfo=None),
                    (BASE + dt.timedelta(seconds=300)).replace(tzinfo=None), 240.0, 3)]


def test_ride_uptime_daily_matches_brute_force(spark, tmp_path):
    # Made-up updates: one ride across midnight UTC, case variants that are not
    # the exact statuses, a NULL status, unreadable times and a NULL id.
    start = int(BASE.timestamp() * 1000)
    samples = [
        ("r1", 0, "OPERATING"), ("r1", 60_000, "DOWN"), ("r1", 120_000, "OPERATING"),
        ("r1", 180_000, "Operating"), ("r1", 240_000, "OPERATING"), ("r1", 240_000, "OPERATING"),
        ("r2", 0, "CLOSED"), ("r2", 60_000, None), ("r2", 130_000, "DOWN"),
        (None, 0, "OPERATING"),
    ]
    rows = [(e, str(start + off), s, "Ride " + str(e), 10, "ATTRACTION") for e, off, s in samples]
    rows += [("r1", "soon", "DOWN", "Ride r1", 5, "ATTRACTION"), ("r2", None, "DOWN", "Ride r2", 5, "ATTRACTION")]
    write_table(spark, rows, RIDE_UPDATE, str(tmp_path), "ride_updates")
    got = sorted(tuple(r) for r in history.ride_uptime_daily(spark, str(tmp_path)).collect())

    groups = defaultdict(list)
    for e, off, s in samples:
        if e is not None:
            day = dt.datetime.fromtimestamp((start + off) / 1000, dt.timezone.utc).date()
            groups[(e, day)].append(s)
    want = sorted(
        (e, day, len(v), v.count("OPERATING") / len(v), v.count("DOWN") / len(v)) for (e, day), v in groups.items()
    )
    assert got == want
    assert len({r[1] for r in got}) == 2


def test_utc_day_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 9, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert df.select(aggregates.utc_day(df.ts)).first()[0] == dt.date(2024, 3, 9)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

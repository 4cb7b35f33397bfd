"""Jobs without exact SQL, checked against brute force on small rows, and
approximate jobs checked against their error bounds."""

import datetime as dt
import json
import math
from collections import defaultdict

from pyspark.sql import functions as F

from ridewatch.operators import sketches
from ridewatch.operators.forecast import forecast_waits
from ridewatch.plans import history
from ridewatch.schemas import RIDE_UPDATE
from tests.conftest import data_dir, write_table

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_preview_rows_are_distinct_input_rows(spark):
    d = data_dir("odd")
    preview = history.preview_updates(spark, d).collect()
    assert len(preview) == 10
    src = history.ride_updates(spark, d).select("name", "status", "waitTime", "event_time")
    for r in preview:
        match = src.where(
            F.col("name").eqNullSafe(r["name"]) & F.col("status").eqNullSafe(r["status"])
            & F.col("waitTime").eqNullSafe(r["waitTime"]) & F.col("event_time").eqNullSafe(r["event_time"])
        )
        assert match.count() >= 1


def test_status_counts_limit_shows_exact_counts(spark):
    d = data_dir("odd")
    full = {r["status"]: r["n"] for r in history.status_counts_full(spark, d).collect()}
    shown = history.status_counts(spark, d).collect()
    assert len(shown) == min(5, len(full))
    assert all(full[r["status"]] == r["n"] for r in shown)


def test_approx_quantiles_within_rank_tolerance(spark):
    d = data_dir("sf0.01")
    got = sketches.approx_wait_quantiles(history.ride_updates(spark, d), "1 minute", "name").collect()
    waits = defaultdict(list)
    for r in history.ride_updates(spark, d).where("event_time IS NOT NULL").collect():
        start = r["event_time"].replace(second=0, microsecond=0)
        if r["waitTime"] is not None:
            waits[(start, r["name"])].append(r["waitTime"])
    for r in got:
        vals = sorted(waits.get((r["window_start"], r["name"]), []))
        if not vals:
            assert r["p50"] is None and r["p90"] is None
            continue
        n = len(vals)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k / n - q) for k in ranks) <= 0.01 + 1 / n


def test_forecast_beats_mean_on_trending_rides(spark, tmp_path):
    # Made-up histories: waits rising linearly for three hours; the last hour is held out.
    rows, held = [], {}
    for ride, slope in (("r1", 0.5), ("r2", 0.25), ("r3", 0.0)):
        for minute in range(0, 181, 5):
            wait = int(10 + slope * minute)
            ms = int(BASE.timestamp() * 1000) + minute * 60000
            if minute <= 120:
                rows.append((ride, str(ms), "OPERATING", ride, wait, "ATTRACTION"))
            if minute == 180:
                held[ride] = wait
    write_table(spark, rows, RIDE_UPDATE, str(tmp_path), "ride_updates")
    got = {r["entityId"]: r for r in forecast_waits(history.ride_updates(spark, str(tmp_path))).collect()}
    assert set(got) == {"r1", "r2", "r3"}
    err = sum(abs(got[k]["forecast_wait"] - held[k]) for k in held)
    mean_err = sum(abs((10 + (10 + s * 120)) / 2 - held[k]) for k, s in (("r1", 0.5), ("r2", 0.25), ("r3", 0.0)))
    assert err < mean_err
    assert all(r["forecast_wait"] >= 0 for r in got.values())
    assert json is not None


def test_sequences_do_not_depend_on_bucket_width(spark):
    from ridewatch.operators import sequences
    from ridewatch.plans import history

    updates = history.ride_updates(spark, data_dir("odd"))
    for job in (sequences.status_transitions, lambda u, bucket_seconds: sequences.status_runs(u, "DOWN", bucket_seconds)):
        wide = sorted(map(repr, job(updates, bucket_seconds=10**9).collect()))
        narrow = sorted(map(repr, job(updates, bucket_seconds=7).collect()))
        assert wide == narrow and len(wide) > 0

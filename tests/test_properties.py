"""Properties of window rankings on generated rows: ranks run 1..n without
gaps in ranking order, a top-N is a prefix of the full ranking, the split
ranking equals the single-pass one, and none depends on input order or
partitioning."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridewatch.operators import windows

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

ROWS = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", None]),
        st.integers(min_value=0, max_value=299),
        st.one_of(st.none(), st.integers(min_value=-5, max_value=40)),
        st.sampled_from(["OPERATING", "CLOSED", "DOWN", None]),
    ),
    max_size=40,
)

SCHEMA = "entityId string, event_time timestamp, waitTime int, status string"


def frame(spark, rows, parts):
    data = [(e, BASE + dt.timedelta(seconds=s), w, st_) for e, s, w, st_ in rows]
    return spark.createDataFrame(data, SCHEMA).repartition(parts)


def ranked(spark, rows, parts, n=None):
    df = windows.tumble(frame(spark, rows, parts), "1 minute")
    out = windows.number_rows(df, ["window_end"], "rk") if n is None else windows.top_n_per_window(df, n, ["window_end"], "rk")
    return sorted(
        (r["window_end"], r["rk"], r["waitTime"], r["entityId"], r["status"])
        for r in out.select("window_end", "rk", "waitTime", "entityId", "status").collect()
    )


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(min_value=1, max_value=5), n=st.integers(min_value=1, max_value=4))
def test_ranking_properties(spark, rows, parts, n):
    full = ranked(spark, rows, 1)
    by_window = {}
    for end, rk, wait, _, _ in full:
        by_window.setdefault(end, []).append((rk, wait))
    for ranks in by_window.values():
        assert [rk for rk, _ in ranks] == list(range(1, len(ranks) + 1))
        waits = [w for _, w in ranks]
        present = [w for w in waits if w is not None]
        assert waits == present + [None] * (len(waits) - len(present))
        assert present == sorted(present, reverse=True)
    assert sum(len(v) for v in by_window.values()) == len(rows)
    assert ranked(spark, list(reversed(rows)), parts) == full
    split = windows.rank_rows(windows.tumble(frame(spark, rows, parts), "1 minute"), ["window_end"], "rk")
    assert sorted(
        (r["window_end"], r["rk"], r["waitTime"], r["entityId"], r["status"])
        for r in split.select("window_end", "rk", "waitTime", "entityId", "status").collect()
    ) == full
    assert ranked(spark, rows, parts, n) == [r for r in full if r[1] <= n]


def test_tumble_drops_rows_without_time(spark):
    df = spark.createDataFrame([("a", None, 3, "OPERATING")], SCHEMA)
    assert windows.tumble(df, "1 minute").count() == 0
    assert windows.tumble(df.withColumn("event_time", F.lit(BASE)), "1 minute").count() == 1

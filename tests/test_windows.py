"""Window assignment, ranking ties, NULLs and edges on hand-built updates."""

import datetime as dt

from pyspark.sql import functions as F

from ridewatch.operators import windows
from ridewatch.plans import history
from ridewatch.schemas import RIDE_UPDATE
from tests.conftest import write_table

T0 = 1704067200000

# Made-up updates: ties, a closed ride with a long wait, NULL status and wait,
# and rows on both sides of window edges.
ROWS = [
    ("a", 0, "OPERATING", "Alpha", 5),
    ("b", 0, "OPERATING", "Bravo", 30),
    ("c", 0, "OPERATING", "Coda", 30),
    ("d", 0, "CLOSED", "Delta", 90),
    ("e", 0, "DOWN", "Echo", 40),
    ("f", 0, "OPERATING", "Fox", 0),
    ("g", 0, "OPERATING", "Golf", None),
    ("h", 0, None, "Hotel", 50),
    ("a", 59999, "OPERATING", "Alpha", 10),
    ("a", 60000, "OPERATING", "Alpha", 20),
    ("i", 60000, "OPERATING", "Alpha", 25),
    ("a", 300000, "OPERATING", "Alpha", 15),
    ("g", 300000, "OPERATING", "Golf", None),
    ("d", 300000, "CLOSED", "Delta", 90),
    ("z", None, "OPERATING", "Zulu", 99),
]


def folder(spark, tmp_path):
    rows = [(e, None if o is None else str(T0 + o), s, n, w, "ATTRACTION") for e, o, s, n, w in ROWS]
    write_table(spark, rows, RIDE_UPDATE, str(tmp_path), "ride_updates")
    return str(tmp_path)


def secs(ts):
    return int(ts.timestamp() * 1000 - T0) // 1000


def test_counts_and_newest_poll(spark, tmp_path):
    d = folder(spark, tmp_path)
    assert history.total_updates(spark, d).first()["n"] == 15
    counts = {r["status"]: r["n"] for r in history.status_counts_full(spark, d).collect()}
    assert counts == {"CLOSED": 2, "DOWN": 1, "OPERATING": 11, None: 1}
    assert history.status_counts(spark, d, limit=2).count() == 2
    board = [(r["entityId"], r["waitTime"]) for r in history.current_longest_waits(spark, d).collect()]
    assert board == [("a", 15), ("g", None)]


def test_five_minute_top_waits_and_open_waits(spark, tmp_path):
    d = folder(spark, tmp_path)
    top = history.top_waits_5min(spark, d).orderBy("window_start", "row_num").collect()
    first = [(r["entityId"], r["waitTime"]) for r in top if secs(r["window_end"]) == 300]
    assert first == [("d", 90), ("h", 50), ("e", 40), ("b", 30), ("c", 30)]
    second = [(r["entityId"], r["waitTime"]) for r in top if secs(r["window_end"]) == 600]
    assert second == [("d", 90), ("a", 15), ("g", None)]
    assert all((r["window_end"] - r["window_time"]) == dt.timedelta(milliseconds=1) for r in top)
    open_top = history.top_open_waits_5min(spark, d).orderBy("window_start", "row_num").collect()
    assert [(r["name"], r["waitTime"]) for r in open_top if secs(r["window_end"]) == 300] == [
        ("Echo", 40), ("Bravo", 30), ("Coda", 30), ("Alpha", 25), ("Alpha", 20)
    ]


def test_minute_rankings_edges(spark, tmp_path):
    d = folder(spark, tmp_path)
    ranked = history.minute_rankings(spark, d).orderBy("window_end_time", "ride_rank").collect()
    got = [(secs(r["window_end_time"]), r["ride_rank"], r["entityId"], r["waitTime"]) for r in ranked]
    assert got == [
        (60, 1, "b", 30), (60, 2, "c", 30), (60, 3, "a", 10), (60, 4, "a", 5),
        (120, 1, "i", 25), (120, 2, "a", 20),
        (360, 1, "a", 15),
    ]


def test_integer_and_exact_means(spark, tmp_path):
    d = folder(spark, tmp_path)
    stats = {(secs(r["window_end"]), r["name"]): (r["avg_wait"], r["max_wait"]) for r in history.wait_stats_1min(spark, d).collect()}
    assert stats[(60, "Alpha")] == (7, 10)
    assert stats[(120, "Alpha")] == (22, 25)
    assert stats[(360, "Golf")] == (None, None)
    exact = {(secs(r["window_end"]), r["name"]): r["avg_wait"] for r in history.wait_stats_1min_exact(spark, d).collect()}
    assert exact[(60, "Alpha")] == 7.5


def test_ranking_properties_do_not_depend_on_partitioning(spark, tmp_path):
    d = folder(spark, tmp_path)
    base = history.minute_rankings(spark, d)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(map(tuple, history.minute_rankings(spark, d).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, base.collect())) == again
    check = base.groupBy("window_end_time").agg(
        F.count("*").alias("n"), F.max("ride_rank").alias("m"), F.count_distinct("ride_rank").alias("k")
    )
    assert all(r["n"] == r["m"] == r["k"] for r in check.collect())
    top = history.top_waits_5min(spark, d, n=2).select("window_start", "row_num", "waitTime")
    full = history.top_waits_5min(spark, d, n=100).where("row_num <= 2").select("window_start", "row_num", "waitTime")
    assert sorted(map(tuple, top.collect())) == sorted(map(tuple, full.collect()))


def test_split_ranking_of_a_hot_minute(spark):
    # Made-up minute where most rows share one wait: many rides, NULL ids,
    # exact repeats and NULL waits, numbered as the single-pass ranking does.
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(300):
        entity = None if i % 17 == 0 else f"r{i % 60:02d}"
        wait = 30 if i % 5 else (None if i % 2 else 45)
        rows.append((entity, base + dt.timedelta(seconds=i % 7), wait, "OPERATING" if i % 3 else None))
    rows += rows[:40]
    df = spark.createDataFrame(rows, "entityId string, event_time timestamp, waitTime int, status string")
    framed = windows.tumble(df.repartition(5), "1 minute")
    split = windows.rank_rows(framed, ["window_end"], "rk")
    single = windows.number_rows(framed, ["window_end"], "rk")
    cols = ["rk", "entityId", "event_time", "waitTime", "status"]
    assert sorted(map(tuple, split.select(cols).collect()), key=str) == sorted(
        map(tuple, single.select(cols).collect()), key=str
    )
    assert sorted(r["rk"] for r in split.select("rk").collect()) == list(range(1, len(rows) + 1))
    p = split._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(window_end" in p and "_wk" in p and "_ek" in p

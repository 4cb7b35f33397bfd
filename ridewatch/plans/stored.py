"""Jobs over the stored per-minute ranking table (``ranked_wait_times``).

The table is Parquet partitioned by ``window_end_time``.  Writers replace
whole windows (dynamic partition overwrite) or upsert on
``(window_end_time, ride_rank)`` through a staging folder; readers select a
range of windows and prune partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewatch.operators import filters
from ridewatch.operators.numbering import number_in_order
from ridewatch.plans import history
from ridewatch.schemas import RANKED_COLUMNS
from ridewatch.session import new_run_dir
from ridewatch.sinks import tables
from ridewatch.sources.tables import read_table

KEY = ["window_end_time", "ride_rank"]
PARTITION = tables.PARTITION_COLUMN
DATABASE = "wait_times"


def stored_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ranked_wait_times").select(*RANKED_COLUMNS)


def integrity_report(stored: DataFrame) -> DataFrame:
    """Per stored window: rows, distinct rows, greatest rank, and ``ok``.

    ``ok`` holds exactly when ranks are 1..n_rows each once, waits never grow
    with the rank, and every row is OPERATING with a positive wait.  Rows are
    de-duplicated and summed per (window, rank) before any per-window step, so
    a window with very many rows is spread over its ranks.  Each rank is
    compared with the next one through an equi-join on (window, rank + 1);
    that is the next rank whenever the ranks are exactly 1..n, and otherwise
    ``ok`` is false anyway.
    """
    distinct_rows = stored.groupBy(*RANKED_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_rank = distinct_rows.groupBy("window_end_time", "ride_rank").agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.min("waitTime").alias("_min_wait"),
        F.max("waitTime").alias("_max_wait"),
        F.bool_and(
            F.coalesce((F.col("status") == "OPERATING") & (F.col("waitTime") > 0), F.lit(False))
        ).alias("_valid"),
    ).withColumn("_rk", F.col("ride_rank").cast("long"))
    following = per_rank.where(F.col("_rk").isNotNull()).select(
        "window_end_time", (F.col("_rk") - 1).alias("_rk"), F.col("_max_wait").alias("_next_max")
    )
    per_rank = per_rank.join(following, ["window_end_time", "_rk"], "left").withColumn(
        "_ordered",
        F.coalesce(F.col("_next_max").isNull() | (F.col("_min_wait") >= F.col("_next_max")), F.lit(False))
        & F.col("_min_wait").isNotNull(),
    )
    report = per_rank.groupBy("window_end_time").agg(
        F.sum("_rows").alias("n_rows"),
        F.sum("_distinct").alias("n_distinct"),
        F.max("ride_rank").alias("max_rank"),
        F.min("ride_rank").alias("_min_rank"),
        F.count("ride_rank").alias("_n_ranks"),
        F.max("_rows").alias("_max_copies"),
        F.bool_and("_valid").alias("_valid"),
        F.bool_and("_ordered").alias("_ordered"),
    )
    ok = (
        (F.col("_min_rank") == 1)
        & (F.col("max_rank") == F.col("n_rows"))
        & (F.col("_n_ranks") == F.col("n_rows"))
        & (F.col("_max_copies") == 1)
        & F.col("_valid")
        & F.col("_ordered")
    )
    return report.select(
        "window_end_time",
        F.col("n_rows").cast("long"),
        F.col("n_distinct").cast("long"),
        "max_rank",
        F.coalesce(ok, F.lit(False)).alias("ok"),
    )


def ranking_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every stored window for repeats, missing or doubled ranks and
    out-of-order waits."""
    return integrity_report(stored_rankings(spark, data_dir))


def rankings_in_range(stored: DataFrame, start: dt.datetime | int, end: dt.datetime | int) -> DataFrame:
    """Stored rows with ``start <= window_end_time < end``, bounds
    being datetimes or epoch microseconds.  On a table
    partitioned by window end the literal bounds prune partitions."""
    first, last = (F.timestamp_micros(F.lit(b)) if isinstance(b, int) else F.lit(b) for b in (start, end))
    cond = (F.col("window_end_time") >= first) & (F.col("window_end_time") < last)
    return stored.where(cond).select(*RANKED_COLUMNS)


def stored_rankings_in_range(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> DataFrame:
    """Stored rankings for a range of window ends, as dashboards read them.

    Without bounds: from the first stored window end to ten minutes later.
    The default start is one scalar read from the window-end column only.
    """
    stored = stored_rankings(spark, data_dir)
    if start is None:
        # Epoch microseconds: a datetime would pass through the driver's local clock.
        start = stored.agg(F.unix_micros(F.min("window_end_time"))).first()[0]
        if start is None:
            return stored.limit(0)
    if end is None:
        end = start + (600_000_000 if isinstance(start, int) else dt.timedelta(minutes=10))
    return rankings_in_range(stored, start, end)


def _work_copy_of_stored(spark: SparkSession, data_dir: str, job: str) -> str:
    """A partitioned copy of the landed ranking table to merge into."""
    path = new_run_dir(spark, job) + "/ranked_wait_times"
    tables.write_partitions(stored_rankings(spark, data_dir), path)
    return path


def write_minute_rankings(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Store the history's minute rankings partitioned by window end; a rerun
    replaces the same partitions and leaves the same table."""
    path = table_path or new_run_dir(spark, "write_minute_rankings") + "/ranked_wait_times"
    tables.write_partitions(history.minute_rankings(spark, data_dir), path)
    return tables.read_ranking_table(spark, path)


def replace_ranking_windows(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge fresh minute rankings into the stored table by replacing whole
    windows, leaving other windows exactly as stored."""
    path = table_path or _work_copy_of_stored(spark, data_dir, "replace_ranking_windows")
    tables.replace_windows(spark, path, history.minute_rankings(spark, data_dir))
    return tables.read_ranking_table(spark, path)


def upsert_rankings(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Upsert fresh minute rankings into the stored table on (window end, rank)."""
    path = table_path or _work_copy_of_stored(spark, data_dir, "upsert_rankings")
    staging = path.rstrip("/") + "_staging/" + new_run_dir(spark, "upsert").rsplit("/", 1)[1]
    tables.upsert_on_rank(spark, path, history.minute_rankings(spark, data_dir), staging)
    return tables.read_ranking_table(spark, path)


def repaired_rankings(stored: DataFrame, staging: str) -> DataFrame:
    """Stored rankings without invalid and repeated rows, each window's ranks 1 to n by falling wait, equal waits in their old order."""
    valid = stored.where(filters.ranks_for_table()).select(*RANKED_COLUMNS).distinct()
    order = {"_wait": -F.col("waitTime").cast("long"), "_rank": F.col("ride_rank"), "_id": F.col("entityId"), "_name": F.col("name")}
    ranked = number_in_order(valid, PARTITION, order, staging)
    return ranked.withColumn("ride_rank", (F.col("place") + 1).cast("int")).select(*RANKED_COLUMNS)


def repair_stored_rankings(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Repair the stored ranking table and publish the result under ``name``, which readers see change at once.

    When ``name`` exists it is repaired itself, and left alone if every window is in order.
    """
    run = new_run_dir(spark, "repair_stored_rankings")
    name = name or "repaired_rankings_" + run.rsplit("/", 1)[1]
    table = f"{DATABASE}.{name}"
    exists = spark.catalog.tableExists(table)
    stored = spark.table(table) if exists else stored_rankings(spark, data_dir)
    if not exists or not integrity_report(stored).where("not ok").isEmpty():
        tables.publish_version(repaired_rankings(stored, run + "/sorted"), DATABASE, name, PARTITION)
    return spark.table(table).select(*RANKED_COLUMNS)

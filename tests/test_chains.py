"""Chains of jobs over files that land one after the other: stops, restarts and copies that arrive in any order."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridewatch.operators.forecast import forecast_waits
from ridewatch.operators.resample import resample_waits
from ridewatch.plans import history, reference_sql, stored
from tests.conftest import data_dir, rows_of


def land(table, folder, parts):
    """Land the named parts (of four) of a table's rows as one file each, in that order."""
    os.makedirs(folder, exist_ok=True)
    rows = pq.read_table(f"{data_dir('sf0.001')}/{table}.parquet")
    size = -(-rows.num_rows // 4)
    for order, part in enumerate(parts):
        path = f"{folder}/{table}-{part}.parquet"
        pq.write_table(rows.slice(part * size, size), path)
        os.utime(path, (1_700_000_000 + order, 1_700_000_000 + order))


def test_repair_changes_nothing_the_second_time(spark):
    name = "repaired_twice"
    first = rows_of(stored.repair_stored_rankings(spark, data_dir("sf0.001"), name))
    versions = spark.catalog.listTables(stored.DATABASE)
    assert rows_of(stored.repair_stored_rankings(spark, data_dir("sf0.001"), name)) == first
    assert spark.catalog.listTables(stored.DATABASE) == versions
    assert stored.integrity_report(spark.table(f"{stored.DATABASE}.{name}")).where("not ok").isEmpty()


@pytest.mark.parametrize("bucket_minutes", [1, 7])
def test_grid_is_the_same_across_bucket_edges(spark, bucket_minutes):
    updates = history.ride_updates(spark, data_dir("odd"))
    assert rows_of(resample_waits(updates, bucket_minutes=bucket_minutes)) == rows_of(resample_waits(updates))


def test_backtest_forecasts_from_earlier_rows_alone(spark):
    updates = history.ride_updates(spark, data_dir("odd"))
    found = history.wait_forecast_backtest(spark, data_dir("odd")).orderBy("cutoff").collect()
    assert len(found) >= 2
    scored = updates.where("entityId is not null and status = 'OPERATING' and waitTime > 0")
    for r in found:
        c = F.timestamp_seconds(F.lit(int(r.cutoff.timestamp())))
        forecasts = forecast_waits(updates.where(F.col("event_time") < c), at=c + F.expr("interval 60 minutes"))
        forecasts = {f.entityId: f.forecast_wait for f in forecasts.collect()}

        def near(start, pick):
            begin = c + F.make_interval(mins=F.lit(start))
            rows = scored.where((F.col("event_time") >= begin) & (F.col("event_time") < begin + F.expr("interval 5 minutes")))
            return {x.entityId: x.w[1] for x in rows.groupBy("entityId", "event_time").agg(F.max("waitTime").alias("w")).groupBy("entityId").agg(pick(F.struct("event_time", "w")).alias("w")).collect()}

        last, actual = near(-5, F.max), near(60, F.min)
        both = last.keys() & actual.keys()
        assert r.n_rides == len(both)
        assert r.naive_mae == pytest.approx(sum(abs(last[i] - actual[i]) for i in both) / len(both))
        assert r.model_mae == pytest.approx(sum(abs(forecasts[i] - actual[i]) for i in both) / len(both))

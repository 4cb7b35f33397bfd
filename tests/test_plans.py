"""Physical plan checks: top-N stays a WindowGroupLimit, scans are pruned,
and no job runs a row-at-a-time Python UDF."""

import pytest

from ridewatch.plans import history, snapshots, stored
from tests.conftest import data_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_n_uses_window_group_limit(spark):
    p = plan(history.top_waits_5min(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in p


def test_scan_reads_only_needed_columns(spark):
    p = plan(history.status_counts_full(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<status:string>" in p


def test_range_read_pushes_filters(spark):
    p = plan(stored.stored_rankings_in_range(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(window_end_time), GreaterThanOrEqual(window_end_time" in p


@pytest.mark.parametrize(
    "job",
    [
        history.minute_rankings, history.wait_stats_1min, history.status_transitions,
        history.current_longest_waits,
        snapshots.snapshot_minute_rankings, stored.ranking_integrity,
    ],
)
def test_no_python_udf(spark, job):
    p = plan(job(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in p


def test_feed_forecasts_meet_actual_waits_without_a_broadcast(spark):
    p = plan(snapshots.feed_forecast_accuracy(spark, data_dir("sf0.001")))
    assert "SortMergeJoin" in p and "Broadcast" not in p


def test_wait_forecasts_do_not_broadcast_the_history(spark):
    p = plan(history.wait_forecast_next_hour(spark, data_dir("sf0.001")))
    assert "SortMergeJoin" in p and "Broadcast" not in p

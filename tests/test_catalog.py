"""Named tables for SQL: views over landed tables, databases and catalog settings."""

from pyspark.sql import functions as F

from ridewatch.plans import history
from ridewatch.sources import catalog
from tests.conftest import data_dir


def test_views_answer_sql_like_the_jobs(spark):
    path = data_dir("sf0.001")
    catalog.register_tables(spark, path, ["ride_updates"])
    got = spark.sql("SELECT count(*) AS n FROM ride_updates").collect()[0]["n"]
    assert got == history.total_updates(spark, path).collect()[0][0]


def test_redefining_a_view_replaces_it(spark):
    catalog.register_tables(spark, data_dir("sf0.001"), ["ride_updates"])
    first = spark.table("ride_updates").count()
    catalog.register_tables(spark, data_dir("odd"), ["ride_updates"])
    second = spark.table("ride_updates").count()
    assert second == spark.read.parquet(data_dir("odd") + "/ride_updates.parquet").count()
    assert first == spark.read.parquet(data_dir("sf0.001") + "/ride_updates.parquet").count()


def test_view_scan_keeps_pushdown(spark):
    catalog.register_tables(spark, data_dir("sf0.001"), ["ride_updates"])
    df = spark.table("ride_updates").where(F.col("status") == "OPERATING").select("waitTime")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,OPERATING)]" in plan
    assert "ReadSchema: struct<status:string,waitTime:int>" in plan


def test_use_database_creates_and_selects(spark):
    before = spark.catalog.currentDatabase()
    catalog.use_database(spark, "rides_test_db")
    try:
        assert spark.catalog.currentDatabase() == "rides_test_db"
        assert spark.catalog.databaseExists("rides_test_db")
        catalog.use_database(spark, "rides_test_db")
    finally:
        spark.catalog.setCurrentDatabase(before)


def test_warehouse_settings():
    conf = catalog.warehouse_settings("lake", "s3a://bucket/wh", endpoint="http://store:9000")
    assert conf["spark.sql.catalog.lake.warehouse"] == "s3a://bucket/wh"
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert "spark.hadoop.fs.s3a.access.key" not in conf

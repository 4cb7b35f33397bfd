"""Naming tables for SQL users: a warehouse catalog, a database, and views.

Jobs read and write by path; these helpers let analysts run the same work as
SQL against named tables.  ``warehouse_settings`` gives the session settings
for an Iceberg catalog on S3-compatible object storage (they must be set when
the session is built); ``use_database`` selects a catalog and creates and
selects a database in it; ``register_tables`` (re)defines one view per landed
table, replacing an earlier definition of the same name.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ridewatch.schemas import TABLE_SCHEMAS
from ridewatch.sources.tables import read_table


def warehouse_settings(
    catalog: str,
    warehouse: str,
    endpoint: str | None = None,
    access_key: str | None = None,
    secret_key: str | None = None,
) -> dict[str, str]:
    """Session settings for an Iceberg catalog named ``catalog`` whose tables
    live under ``warehouse`` (e.g. ``s3a://bucket/path``).

    ``endpoint`` points the S3A filesystem at an S3-compatible server, with
    path-style addressing as such servers expect.  Credentials are only set
    when given; otherwise the cluster's own credential chain applies.
    """
    conf = {
        f"spark.sql.catalog.{catalog}": "org.apache.iceberg.spark.SparkCatalog",
        f"spark.sql.catalog.{catalog}.type": "hadoop",
        f"spark.sql.catalog.{catalog}.warehouse": warehouse,
        "spark.sql.extensions": "org.apache.iceberg.spark.extensions.IcebergSparkSessionExtensions",
    }
    if endpoint:
        conf["spark.hadoop.fs.s3a.endpoint"] = endpoint
        conf["spark.hadoop.fs.s3a.path.style.access"] = "true"
    if access_key and secret_key:
        conf["spark.hadoop.fs.s3a.access.key"] = access_key
        conf["spark.hadoop.fs.s3a.secret.key"] = secret_key
    return conf


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def use_database(spark: SparkSession, database: str, catalog: str | None = None) -> None:
    """Select ``catalog`` (if given), create ``database`` there if absent and
    make it the current database, so unqualified table names resolve in it."""
    if catalog:
        spark.sql(f"SET CATALOG {_quoted(catalog)}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)}")
    spark.catalog.setCurrentDatabase(database)


def register_tables(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> list[str]:
    """Define a temporary view per landed table of ``data_dir`` under the
    table's own name, replacing any earlier view of that name.

    Views are plans, not copies: a query over them still prunes columns and
    pushes filters into the Parquet scan.  Returns the names defined.
    """
    names = list(TABLE_SCHEMAS) if names is None else names
    for name in names:
        spark.catalog.dropTempView(name)
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return names

"""Reading landed Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewatch.schemas import TABLE_SCHEMAS
from ridewatch.session import use_utc


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def landed_paths(data_dir: str, name: str) -> str:
    """A pattern for all that lands of table ``name``: files, or folders of part files."""
    return f"{data_dir.rstrip('/')}/{name}*.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    Column pruning and filters reach the Parquet scan, so callers select only
    what they use.
    """
    use_utc(spark)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a landed table as a stream of newly landed files.

    The folder is watched through a pattern, so other tables landed in
    the same folder are ignored; each new file is read once, be it the table
    itself or a part file in the table's folder.
    """
    use_utc(spark)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landed_paths(data_dir, name))


def spread_scan(spark: SparkSession, scan: DataFrame) -> DataFrame:
    """Spread a batch scan over all cores before costly per-row work.

    A Parquet scan is split by file and row group, so a table landed as one
    small file holding few row groups gives fewer tasks than the cluster has
    cores, and work such as JSON parsing would run on those few cores.  Such
    a scan is round-robin repartitioned to the default parallelism.  A scan
    that is already split at least that finely (any large table) is returned
    unchanged, so no shuffle is added at scale.  Call it on a plain scan only:
    counting the partitions of a plan with joins would run them.
    """
    if scan.isStreaming:
        return scan
    cores = spark.sparkContext.defaultParallelism
    if scan.rdd.getNumPartitions() >= cores:
        return scan
    return scan.repartition(cores)

"""Reading corpus tables and feeding them to Arrow functions in bounded slices."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridewatch.session import new_run_dir
from ridewatch.sources.tables import spread_scan, table_path

MAX_SLICE_BYTES = 8 << 20


def read_corpus(spark: SparkSession, data_dir: str, name: str, columns: list[str]) -> DataFrame:
    """The named columns of a table, its scan spread over all cores."""
    return spread_scan(spark, spark.read.parquet(table_path(data_dir, name)).select(*columns))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = MAX_SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each have about ``max_bytes`` (or are one text)."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        size = max(1, batch.column(column).nbytes)
        step = max(1, batch.num_rows * max_bytes // size)
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def crc_remainder(key: str, divisor: int):
    """crc32 of a key's text, modulo ``divisor``: a fixed split into folds (null keys: fold 0)."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % divisor, F.lit(0))


def extended(schema: StructType, **kinds: str) -> StructType:
    """A copy of a schema with more fields."""
    out = StructType(list(schema.fields))
    for name, kind in kinds.items():
        out.add(name, kind)
    return out


def saved(rows: DataFrame, job: str) -> DataFrame:
    """The rows, written once to a new table in the shared folder: a lost executor costs no recomputation before it."""
    path = f"{new_run_dir(rows.sparkSession, job)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class WorkTables:
    """Tables that one run writes to a new folder of the shared one, and drops once it has used them."""

    CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark, self.folder, self.names = spark, new_run_dir(spark, job), set()

    def save(self, rows: DataFrame, name: str) -> DataFrame:
        """The rows, written once. What was shuffled to make them is removed right away."""
        path, before = f"{self.folder}/{name}", self.spark.conf.get(self.CLEANUP)
        self.spark.conf.set(self.CLEANUP, "true")
        try:
            rows.write.option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(self.CLEANUP, before)
        self.names.add(name)
        return self.spark.read.schema(rows.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove those of the named tables that this run has saved."""
        for name in self.names.intersection(names):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
            self.names.remove(name)


def numbered(rows: DataFrame, group: str, order: list[str], job: str) -> DataFrame:
    """The rows with ``place``, their number from 0 in their ``group`` by ``order`` (nulls first), and ``total``, the group's rows.

    ``group`` must not be null. Rows are sorted by ranges, so a large group fills many tasks. Each row's
    number in its task is known from its place there, and one summary row for each group and task
    counts those before it.
    """
    keys = [group, *order]
    ranged = saved(rows, job).repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranged = saved(ranged.withColumn("_row", F.monotonically_increasing_id()), job)
    ranged = ranged.withColumn("_task", F.shiftright("_row", 33))
    runs = ranged.groupBy(group, "_task").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(group, "_task", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_rows").over(whole).alias("total"))
    return ranged.join(runs, [group, "_task"]).select(*rows.columns, (F.col("_row") + F.col("_shift")).alias("place"), "total")

"""Sharding by extendible hashing: shards of bounded size, each named by a prefix of hash bits.

A directory of hash prefixes starts with one shard for all rows, and only a shard over the byte
limit splits, on its next bit. The bytes below every prefix come from one aggregation over fine
prefixes, so no row moves while the directory grows; a fine prefix that is itself over the limit is
looked at in finer ones.

The first bits come from the key, so that rows of one key share a shard. The last ones come from the
row's content: they part the rows of a key that alone is over the limit. Only a single row, or rows
that are equal in every column, can leave a shard too large. Null keys are one key, null sizes are
0 bytes, and an empty table has no shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_BITS = 36
ALL_BITS = 63
#: So many more bits than the expected depth are counted at once.
SPARE_BITS = 6


def _prefix(position: Column, bits: Column | int) -> Column:
    return F.call_function("shiftright", position, (F.lit(ALL_BITS) - bits).cast("int"))


def assign_shards(rows: DataFrame, key: str, size: Column, max_bytes: int) -> DataFrame:
    """The columns of ``rows`` with ``shard`` (its bits), ``shard_bytes`` and ``shard_rows``."""
    content = [F.col(f"`{c}`") for c, kind in rows.dtypes if "map" not in kind and "variant" not in kind]
    row_bits = ALL_BITS - KEY_BITS
    position = F.shiftleft(F.shiftrightunsigned(F.xxhash64(F.col(key)), 64 - KEY_BITS), row_bits).bitwiseOR(F.shiftrightunsigned(F.xxhash64(*content), 64 - row_bits))
    placed = rows.select("*", position.alias("_position"), F.coalesce(size.cast("long"), F.lit(0)).alias("_bytes"))
    total = placed.agg(F.sum("_bytes")).first()[0] or 0
    start, depth = 0, (total // max_bytes).bit_length() + SPARE_BITS
    left, out = placed, None
    while True:
        cells = left.groupBy(_prefix(F.col("_position"), depth).alias("cell")).agg(F.sum("_bytes").alias("bytes"), F.count("*").alias("rows"), (F.min("_position") < F.max("_position")).alias("splits"))
        levels = cells.select("cell", "bytes", "rows", "splits", F.explode(F.sequence(F.lit(start), F.lit(depth))).alias("depth")).withColumn("prefix", F.call_function("shiftright", "cell", F.lit(depth) - F.col("depth")))
        sums = levels.groupBy("depth", "prefix").agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows"))
        fits = levels.join(sums, ["depth", "prefix"]).where((F.col("shard_bytes") <= max_bytes) | ~F.col("splits") & (F.col("depth") == depth))
        # A cell's shard is the shortest prefix that fits.
        shards = fits.groupBy("cell").agg(F.min(F.struct("depth", "prefix", "shard_bytes", "shard_rows")).alias("_shard"))
        found = left.join(shards, _prefix(F.col("_position"), depth) == F.col("cell")).select(
            *rows.columns, F.when(F.col("_shard.depth") == 0, "").otherwise(F.lpad(F.bin("_shard.prefix"), F.col("_shard.depth"), F.lit("0"))).alias("shard"), "_shard.shard_bytes", "_shard.shard_rows"
        )
        out = found if out is None else out.union(found)
        over = cells.where((F.col("bytes") > max_bytes) & F.col("splits")).select("cell")
        if depth == ALL_BITS or not over.take(1):
            return out
        left = left.join(over, _prefix(F.col("_position"), depth) == F.col("cell"), "left_semi")
        start, depth = depth + 1, min(ALL_BITS, depth + 2 * SPARE_BITS)


def write_shards(rows: DataFrame, key: str, size: Column, max_bytes: int, path: str) -> None:
    """Write each shard as a folder ``shard=<bits>`` of one file under ``path``, which must not exist yet."""
    sharded = assign_shards(rows, key, size, max_bytes).drop("shard_bytes", "shard_rows").withColumn("shard", F.concat(F.lit("b"), "shard"))
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)

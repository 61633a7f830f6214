"""Sharding by extendible hashing, with DataFrame functions only.

A row's address is 62 hash bits: 31 of its key, then 31 of its own row number, so copies of
one key stay together until only the second half can part them. The directory starts with
one bucket; a bucket over the byte limit splits on the next bit until every one fits.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.llm.common import read, staged

_BITS = 62


def _prefix(address: str, depth) -> F.Column:
    return F.expr(f"shiftright({address}, {_BITS} - {depth})")


def directory(rows: DataFrame, limit: int) -> DataFrame:
    """Buckets (depth, prefix, shard_bytes) that together hold all ``rows`` (address,
    n_bytes). Only a single row larger than ``limit`` makes a bucket larger."""
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    low, deep = 0, min(_BITS, max(0, math.ceil(math.log2(max(1, total / limit)))) + 4)
    pending, leaves = rows, None
    while True:
        cells = pending.groupBy(_prefix("address", deep).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"))
        levels = staged(
            cells.withColumn("depth", F.explode(F.sequence(F.lit(low), F.lit(deep))))
            .groupBy("depth", F.expr(f"shiftright(cell, {deep} - depth)").alias("prefix"))
            .agg(F.sum("n_bytes").alias("shard_bytes")),
            "shard_levels",
        )
        fits = (F.col("shard_bytes") <= limit) | (F.col("depth") == _BITS)
        split = levels.filter(~fits).select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        top = levels.filter(fits & (F.col("depth") == low))
        below = levels.filter(fits).withColumn("parent", F.expr("shiftright(prefix, 1)")).join(split, ["depth", "parent"], "left_semi")
        found = top.unionByName(below.drop("parent"))
        leaves = found if leaves is None else leaves.unionByName(found)
        over = levels.filter(~fits & (F.col("depth") == deep)).select(F.col("prefix").alias("cell"))
        if over.isEmpty():
            return leaves
        pending = pending.withColumn("cell", _prefix("address", deep)).join(over, "cell", "left_semi").drop("cell")
        low, deep = deep + 1, min(_BITS, deep + 8)


def assign_shards(rows: DataFrame, key: str = "doc_id", text: str = "text", limit: int = 1 << 26) -> DataFrame:
    """Per row: the key, n_bytes, shard (its hash prefix in binary, "-" for the only one)
    and shard_bytes, with shard_bytes <= limit unless one row alone is larger.

    A null text has no bytes; null keys hash alike and part by row; an empty table gives
    no rows; other columns are ignored.
    """
    number = F.monotonically_increasing_id()
    address = F.shiftleft(F.expr(f"shiftrightunsigned(xxhash64(`{key}`), 33)"), 31).bitwiseOR(F.shiftrightunsigned(F.xxhash64(number), 33))
    sized = staged(rows.select(F.col(key), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), address.alias("address")), "shard_rows")
    leaves = staged(directory(sized, limit), "shard_directory")
    depths = [r["depth"] for r in leaves.select("depth").distinct().collect()]
    if not depths:
        return sized.select(key, "n_bytes", F.lit("-").alias("shard"), F.lit(0).cast("long").alias("shard_bytes"))
    tried = sized.withColumn("depth", F.explode(F.array(*map(F.lit, sorted(depths))))).withColumn("prefix", _prefix("address", "depth"))
    name = F.when(F.col("depth") == 0, "-").otherwise(F.lpad(F.conv(F.col("prefix").cast("string"), 10, 2), F.col("depth"), F.lit("0")))
    return tried.join(leaves, ["depth", "prefix"]).select(key, "n_bytes", name.alias("shard"), "shard_bytes")


def write_shards(rows: DataFrame, path: str, key: str = "doc_id", text: str = "text", limit: int = 1 << 26) -> None:
    """Write ``rows`` (unique keys) as Parquet under ``path``, one folder for each shard."""
    shards = assign_shards(rows, key, text, limit).select(key, "shard")
    rows.join(shards, key).repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to shards of at most 64 MiB of text."""
    return assign_shards(read(spark, data_dir, "documents"))

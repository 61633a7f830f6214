"""Small helpers the text operators share: reading tables, staging, word splitting."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.session import new_scratch_dir, scratch_scope, staged


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def number_bits(numbers: DataFrame) -> DataFrame:
    """The whole numbers in the only column as bits: (block, bits) for each 64 neighbours."""
    n = F.col(numbers.columns[0]).cast("long")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), n.bitwiseAND(63).cast("int"))
    return numbers.groupBy(F.shiftright(n, 6).alias("block")).agg(F.bit_or(bit).alias("bits"))


def rows_numbered(rows: DataFrame, number: str, bits: DataFrame) -> DataFrame:
    """The rows whose ``number`` is among those of ``number_bits``. Once written, these are small
    enough to broadcast for many millions of rows, so that long texts need no shuffle."""
    n = rows[number].cast("long")
    return rows.join(bits, (F.shiftright(n, 6) == bits["block"]) & (F.getbit(bits["bits"], n.bitwiseAND(63).cast("int")) == 1), "left_semi")


def rows_kept(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps: it gets them with a row number for doc_id and
    returns those to keep. So every row has its own verdict, whatever ids are null or repeated,
    and columns of ``docs`` can have any names."""
    row = "_row"
    while row in docs.columns:
        row += "_"
    numbered = staged(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    path = new_scratch_dir(docs.sparkSession, "kept")
    # Only the verdicts outlive the judging; its other tables are deleted. As their size is then
    # known, the documents are shuffled only where the verdicts are too many to broadcast.
    with scratch_scope(docs.sparkSession):
        kept = judge(numbered.select(F.col(row).alias("doc_id"), "text", "lang", "source"))
        number_bits(kept.select("doc_id")).write.parquet(path)
    kept = docs.sparkSession.read.schema("block long, bits long").parquet(path)
    return rows_numbered(numbered, row, kept).select(*docs.columns)


def lower_words(text: bytes | None) -> list[bytes]:
    """White-space separated words of UTF-8 text with A-Z lower-cased. bytes.split
    cuts at exactly the six ASCII white-space characters."""
    return text.lower().split() if text else []


def plain(batch: pd.DataFrame) -> pd.DataFrame:
    """The batch with its string columns as plain objects, which Arrow takes back whole."""
    return batch.astype({c: object for c in batch if pd.api.types.is_string_dtype(batch[c].dtype)})

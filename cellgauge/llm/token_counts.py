"""Token counts of whole texts, by a two-tier lookup on the map side.

A broadcast table holds the token counts of the corpus's most frequent text units; each
worker caches the others as it meets them. No unit of a text is ever shuffled: only each
task's short list of frequent units is summed to choose the table.
"""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.llm.common import read
from cellgauge.llm.tokenizing import UnitCache, units, worker_cache

_SLICE = 256


def frequent_units(docs: DataFrame, size: int = 20_000, per_task: int = 4_000) -> list[str]:
    """The most frequent units over all texts, ``size`` at most. A task keeps a bounded
    counter, dropping its rarest units when full; the table only affects speed."""

    def heavy(batches):
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(units(text))
                if len(seen) > 300_000:
                    seen = Counter(dict(seen.most_common(50_000)))
        top = [(k, n) for k, n in seen.most_common(per_task) if type(k) is str]
        yield pd.DataFrame({"unit": pd.Series([k for k, _ in top], dtype=object), "n": [n for _, n in top]})

    counts = docs.filter("text is not null").select("text").mapInPandas(heavy, "unit string, n long")
    rows = counts.groupBy("unit").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "unit").limit(size).collect()
    return [r["unit"] for r in rows]


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Per row: doc_id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > limit).

    A null text counts as empty (0 bytes, 0 tokens); repeated rows each give a row; other
    columns are ignored.
    """
    cache = UnitCache(tokenizer_path, len)
    cache.load([frequent := frequent_units(docs)])
    table = docs.sparkSession.sparkContext.broadcast({k: cache.values[k] for k in frequent})

    def count(batches):
        lengths = worker_cache(f"counts {tokenizer_path}", lambda: UnitCache(tokenizer_path, len, table.value))
        for batch in batches:
            for at in range(0, len(batch), _SLICE):
                part = batch.iloc[at : at + _SLICE]
                keys = [units(t) if t else [] for t in part["text"]]
                get = lengths.load(keys)
                yield pd.DataFrame({"doc_id": part["doc_id"], "n_bytes": part["n_bytes"], "n_tokens": [sum(map(get, k)) for k in keys]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("n_bytes", F.octet_length("text").cast("long"))
    counted = rows.mapInPandas(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents with the 50k byte-level vocabulary."""
    return count_tokens(read(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

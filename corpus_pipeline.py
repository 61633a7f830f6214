"""Preparing a training corpus: filter, de-duplicate, decontaminate and pack documents.

Every stage takes the session, the documents its predecessor kept and the folder with the
labels and benchmark tables. All but the last return the documents they keep.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cellgauge.llm.common import staged
from cellgauge.llm.decontamination import drop_contaminated
from cellgauge.llm.near_duplicates import drop_near_duplicates
from cellgauge.llm.packing import pack
from cellgauge.llm.quality_rules import drop_low_quality
from cellgauge.llm.toxicity import drop_toxic


def pack_kept(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The kept documents packed into sequences of 1024 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_kept),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written before the next one reads it."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name)
    return docs

"""Packing documents into training sequences by minimum bin slack.

Every document becomes its token ids and a closing id; only longer ones are cut into full
pieces. The bins are planned from the histogram of piece lengths, which has at most
``capacity`` rows however large the corpus: for the longest length left, a bitset
subset-sum finds the fullest combination of the other lengths, and that combination is
removed as often as the histogram allows. Pieces then take their places by their rank
among pieces of equal length.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellgauge.llm.common import read, staged
from cellgauge.llm.tokenizing import UnitCache, units, worker_cache

_SLICE = 256


def fullest(counts: np.ndarray, room: int) -> list[tuple[int, int]]:
    """The (length, times) pairs whose sum comes closest to ``room`` without passing it,
    preferring long lengths; ``counts[n]`` items of length n are there."""
    reach, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in (int(n) for n in np.flatnonzero(counts[: room + 1])[::-1]):
        for _ in range(min(int(counts[length]), room // length)):
            grown = (reach | reach << length) & mask
            if grown == reach:
                break
            steps.append((length, reach))
            reach = grown
        if reach >> room & 1:
            break
    at, used = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        if not before >> at & 1:
            used[length] = used.get(length, 0) + 1
            at -= length
    return sorted(used.items(), reverse=True)


def plan_bins(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Rows (length, first rank, copies, first sequence, offset): the pieces of ``length``
    with ranks from ``first rank`` on fill one place in ``copies`` sequences."""
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in histogram.items():
        counts[length] = n
    taken, plan, sequence = np.zeros(capacity + 1, dtype=np.int64), [], 0
    while counts.any():
        longest = int(np.flatnonzero(counts)[-1])
        counts[longest] -= 1
        combination = dict(fullest(counts, capacity - longest))
        counts[longest] += 1
        combination[longest] = combination.get(longest, 0) + 1
        copies, offset = min(int(counts[n]) // k for n, k in combination.items()), 0
        for length, times in sorted(combination.items(), reverse=True):
            for _ in range(times):
                plan.append((length, int(taken[length]), copies, sequence, offset))
                taken[length] += copies
                offset += length
            counts[length] -= copies * times
        sequence += copies
    return plan


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    A null or empty text is a piece of the closing id alone; repeated rows are packed
    each; an empty table gives no rows; other columns are ignored.
    """

    def packed(ids: list[int]) -> bytes:
        return np.array(ids, dtype="<u4").tobytes()

    end = packed([end_id])

    def pieces(batches):
        from pyspark import TaskContext

        cache = worker_cache(f"ids {tokenizer_path}", lambda: UnitCache(tokenizer_path, packed, limit=250_000))
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            for at in range(0, len(batch), _SLICE):
                part, out = batch.iloc[at : at + _SLICE], []
                whole = [cache.latin(t or "") for t in part["text"]]
                keys = [units(t) if ids is None else [] for t, ids in zip(part["text"], whole)]
                get = cache.load(keys)
                for doc, ids, key in zip(part["doc_id"], whole, keys):
                    ids = (b"".join(map(get, key)) if ids is None else packed(ids)) + end
                    n = len(ids) // 4
                    first = n % capacity or capacity
                    for k, start in enumerate([0, *range(first, n, capacity)]):
                        length = first if k == 0 else capacity
                        out.append((doc, k, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), task, seen[length]))
                        seen[length] += 1
                yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    cut = staged(
        docs.select("doc_id", "text").mapInPandas(pieces, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, task int, nth long"),
        "pieces",
    )
    per_task = cut.groupBy("task", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_task.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    histogram = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(sorted(plan_bins(histogram, capacity)), dtype=np.int64).reshape(-1, 5)
    keys = plan[:, 0] << 48 | plan[:, 1]

    def place(batches):
        for b in batches:
            rank = b.pop("rank").to_numpy()
            row = plan[np.searchsorted(keys, b["length"].to_numpy() << 48 | rank, side="right") - 1]
            yield b.assign(sequence_id=row[:, 3] + rank - row[:, 1], offset=row[:, 4])

    ranked = cut.join(ranks.drop("n"), ["task", "length"]).select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("nth") + F.col("before")).alias("rank"))
    return ranked.mapInPandas(place, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack(read(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

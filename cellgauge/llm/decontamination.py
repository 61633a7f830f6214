"""Finding benchmark passages in documents by a prefix-filtered set join.

A window of an item must occur whole, so of its words, ordered by rarity over all documents,
one is a sufficient prefix: the rarest. Documents look up their words among these; the word's
place in the window gives the only possible start, which must lie inside the document, and
the whole window is then compared.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.llm.common import plain, read

#: Words of a window, and about how many bytes of item texts the workers hold at once.
WINDOW, BLOCK_BYTES = 10, 1 << 24

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_TABLE = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def item_words(text: bytes | None) -> list[bytes]:
    return text.translate(_TABLE).split() if text else []


def _rarity(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often each word of the items occurs in all documents."""
    words = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(filter(words.value.__contains__, item_words(text)))
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    counts = docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "word binary, n long")
    return {bytes(r["word"]): r["n"] for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def _index(items: list, window: int, rarity: dict[bytes, int]) -> dict:
    """Rarest word -> its place in a window and the window's length -> window -> item ids."""
    index: dict = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    for item, words in items:
        size = min(window, len(words))
        for start in range(len(words) - size + 1 if size else 0):
            w = tuple(words[start : start + size])
            at = min(range(size), key=lambda i: (rarity.get(w[i], 0), w[i], i))
            index[w[at]][at, size][w].add(item)
    return {k: [(*place, {w: sorted(ids) for w, ids in ws.items()}) for place, ws in v.items()] for k, v in index.items()}


def _blocks(docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int) -> Iterator[Broadcast]:
    """The window index of each block of items, held by the workers."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text")).filter("item_id is not null and text is not null")
    blocks = max(1, math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes))
    for block in range(blocks):
        rows = [(r["item_id"], item_words(bytes(r["text"]))) for r in items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]
        rarity = _rarity(docs, {w for _, ws in rows for w in ws})
        yield docs.sparkSession.sparkContext.broadcast(_index(rows, window, rarity))


def _passages(words: list[bytes], table: dict) -> Iterator[tuple[int, int, list[str]]]:
    """Every occurrence of an indexed window: its first word's place, its size and its items."""
    n = len(words)
    for i in [i for i, w in enumerate(words) if w in table]:
        for at, size, windows in table[words[i]]:
            start = i - at
            if start >= 0 and start + size <= n and (of := windows.get(tuple(words[start : start + size]))):
                yield start, size, of


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with n_words, hits (places of words inside any occurrence of an item's
    window) and items (ids, as sorted strings, of the items that occur).

    Items are taken in blocks of about ``block_bytes`` of text, each held by the workers
    in turn, so any number of items is matched. A null text has no words and no hits; an
    item without words matches nothing; repeated rows are each marked.
    """
    own = [c for c in docs.columns if c not in ("n_words", "hits", "items")]
    marked = docs.select(*own, F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"))
    kind = marked.schema
    for index in _blocks(docs, benchmark, window, block_bytes):

        def mark(batches, index=index):
            for batch in batches:
                counts, hits, found = [], [], []
                for text, h, ids in zip(batch["text"], batch["hits"], batch["items"]):
                    words = item_words(text.encode() if text else None)
                    hit, got = set(h), set(ids)
                    for start, size, of in _passages(words, index.value):
                        hit.update(range(start, start + size))
                        got.update(of)
                    counts.append(len(words)), hits.append(sorted(hit)), found.append(sorted(got))
                yield plain(batch).assign(n_words=counts, hits=hits, items=found)

        marked = marked.mapInPandas(mark, kind)
    return marked


def _holds_passage(index: Broadcast, text: str = "text") -> Column:
    @F.pandas_udf("boolean")
    def holds(texts: pd.Series) -> pd.Series:
        return pd.Series([any(True for _ in _passages(item_words(t), index.value)) for t in texts], dtype=bool)

    return holds(F.col(text).cast("binary"))


def without_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs`` whose text holds no window of any item. Only texts go to Python, and
    a text is left at its first passage."""
    clean = docs
    for index in _blocks(docs, benchmark, window, block_bytes):
        clean = clean.filter(~_holds_passage(index))
    return clean


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its words inside benchmark passages and a digest of the items found."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without any benchmark passage."""
    return without_passages(docs, read(spark, data_dir, "benchmark"))

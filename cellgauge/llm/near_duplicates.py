"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

Texts with the same set of word shingles form a class, which its smallest id stands for.
Sketches place a set's elements into hashed bins, round after round, until every bin holds
its first and smallest value; bands of equal bins propose candidates. In each bucket members
are first checked against a few pivots, which join a large group of copies without comparing
all its pairs. Where a bucket still holds several groups, its members are described by what
sets them apart from one pivot: two texts similar enough to be linked, one of which is not
linked with the pivot, must share many of these differences. A join on the rarest of them finds
every such pair and passes over the others.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellgauge.llm.common import lower_words, number_bits, read, rows_kept, rows_numbered, staged

BINS, ROWS = 128, 4
#: Members of a bucket that all others are compared with, and those whose differences tell
#: which ones are common; the latter affect speed only.
PIVOTS, SAMPLE = 8, 256
#: Bits of a sketch value that hold its bin and its hash; those between hold its round.
_BIN, _REST = np.uint64((BINS - 1) << 57), np.uint64((1 << 50) - 1)
#: An odd number that spreads a word's place in its shingle over all bits.
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_STARTS = np.arange(BINS, dtype=np.uint64) << np.uint64(57)


def _mix(v: np.ndarray) -> np.ndarray:
    v = (v ^ v >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    v = (v ^ v >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return v ^ v >> np.uint64(31)


def sketch(elements: np.ndarray) -> np.ndarray:
    """One value for each bin: the smallest of the first round that reaches the bin. After
    BINS rounds each further round fills one given bin, so none stays empty. A value's
    upper bits are its bin, then its round, so one sort finds every bin's value."""
    out, empty, at = np.zeros(BINS, dtype=np.uint64), np.ones(BINS, dtype=bool), 0
    while empty.any() and at < BINS:
        rounds = np.arange(at, min(BINS, at + 1 + 1000 // len(elements)), dtype=np.uint64)[:, None]
        values = _mix(elements[None, :] + (rounds + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        values = np.sort((values & _BIN | rounds << np.uint64(50) | values & _REST).ravel())
        first = np.searchsorted(values, _STARTS)
        found = values[np.minimum(first, len(values) - 1)]
        new = empty & (found & _BIN == _STARTS)
        out[new], empty[new] = found[new], False
        at += len(rounds)
    for b in np.flatnonzero(empty):
        out[b] = _mix(elements + np.array([BINS + b + 1], dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).min()
    return out


def bands(sketches: list[np.ndarray]) -> np.ndarray:
    """For each sketch, one hash for each band of ROWS neighbouring bins."""
    values = np.array(sketches, dtype=np.uint64).reshape(-1, BINS // ROWS, ROWS)
    total = np.broadcast_to(np.arange(BINS // ROWS, dtype=np.uint64), values.shape[:2])
    for row in range(ROWS):
        total = _mix(total * np.uint64(31) + values[:, :, row])
    return total.view(np.int64)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


class Shingler:
    """Distinct hashes of the word shingles of a text, with a bounded cache of word hashes."""

    def __init__(self, words: int):
        self.words, self.cache = words, _WordHashes()

    def __call__(self, text: bytes | None) -> np.ndarray:
        words = lower_words(text)
        if len(self.cache) > 400_000:
            self.cache.clear()
        h = np.fromiter(map(self.cache.__getitem__, words), dtype=np.uint64, count=len(words))
        size = min(self.words, len(h))
        if not size:
            return h
        total = h[: len(h) - size + 1] + np.uint64(size)
        for i in range(1, size):
            total = total * _FACTOR + h[i : len(h) - size + 1 + i]
        total = np.sort(_mix(total))
        return total[np.concatenate([[True], total[1:] != total[:-1]])]


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node has one edge, to a node that has none."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("v"), F.lit(1).alias("out")), F.struct(F.col("b").alias("v"), F.lit(0).alias("out")))).alias("e")).select("e.*")
    return ends.groupBy("v").agg(F.sum("out").alias("out"), F.min("out").alias("least")).filter("out > 1 or out > 0 and least = 0").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``edges`` (a, b); the component is its smallest
    node, which has no row itself. Large-star and small-star steps alternate until every
    component is a star."""
    edges = staged(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "edges")
    while not _is_settled(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(low.filter("m < a").select("a", F.col("m").alias("b"))).filter("a != b").distinct()
        large = staged(large, "edges")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b").unionByName(least.select("a", F.col("m").alias("b"))).distinct()
        edges = staged(small, "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    one, two = sets.toDF("a", "sa"), sets.toDF("b", "sb")
    shared = F.size(F.array_intersect("sa", "sb"))
    return pairs.join(one, "a").join(two, "b").filter(100 * shared >= percent * (F.size("sa") + F.size("sb") - shared)).select("a", "b")


class Differences:
    """Candidate pairs of a bucket from the elements that only one of a text and a pivot has.

    Sets x and y are linked if (100 + percent) |x ^ y| <= (100 - percent) (|x| + |y|). With
    differences D from the pivot and excess E = (100 + percent) |D| - (100 - percent) |set|,
    that means they share (E_x + E_y) / (2 (100 + percent)) differences or more. Of two texts in
    different groups at least one is "far", not linked with the pivot, so its excess is above
    (100 - percent) times the pivot's size.
    """

    LAYOUT = "band long, element long, doc long, c long, excess long, rest long, far boolean, near boolean"

    def __init__(self, percent: int, pivots: int):
        self.more, self.less, self.pivots = 100 + percent, 100 - percent, pivots

    def base(self, key: tuple, members: pd.DataFrame) -> pd.DataFrame:
        """A bucket's pivot with the most links, and how many sampled members have each
        common difference from it."""
        sets = [np.asarray(s) for s in members["shingles"]]
        tried = members["links"].where(members["nth"] <= self.pivots, -1).to_numpy()
        pivot = sets[int(tried.argmax())]
        elements, counts = np.unique(np.concatenate([np.setxor1d(s, pivot, assume_unique=True) for s in sets]), return_counts=True)
        return pd.DataFrame({"band": [key[0]], "pivot": [pivot], "common": [elements[counts > 1]], "counts": [counts[counts > 1]]})

    def describe(self, batches):
        """Each member's differences, rare ones first, as far as a partner may need them: of
        a far text all, of others those that cannot all be missing from a partner's."""
        for batch in batches:
            parts = []
            for band, doc, c, shingles, pivot, common, counts in batch.itertuples(index=False):
                found = np.setxor1d(shingles, pivot, assume_unique=True)
                often = np.zeros(len(found), np.int64)
                if len(common):
                    at = np.minimum(np.searchsorted(common, found), len(common) - 1)
                    often = np.where(np.asarray(common)[at] == found, np.asarray(counts)[at], 0)
                found = found[np.lexsort((found, often))]
                excess, limit = self.more * len(found) - self.less * len(shingles), self.less * len(pivot)
                least = -(-(max(limit + 1, excess) + excess) // (2 * self.more))
                far, near = excess > limit, max(0, len(found) - least + 1)
                at = np.arange(len(found) if far else near)
                parts.append(pd.DataFrame({"band": band, "element": found[: len(at)], "doc": doc, "c": c, "excess": excess, "rest": len(found) - at, "far": far, "near": at < near}))
            if parts:
                yield pd.concat(parts)

    def pairs(self, described: DataFrame) -> DataFrame:
        """Pairs whose shared differences can still be enough, counted from the shared one on."""
        far = described.filter("far").drop("far", "near")
        near = described.filter("near").select("band", "element", *(F.col(x).alias(f"{x}_b") for x in ("doc", "c", "excess", "rest")))
        enough = 2 * self.more * F.least("rest", "rest_b") >= F.col("excess") + F.col("excess_b")
        found = far.join(near, ["band", "element"]).filter((F.col("c") != F.col("c_b")) & (F.col("excess_b") <= F.col("excess")) & enough)
        return found.select(F.greatest("doc", "doc_b").alias("a"), F.least("doc", "doc_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row: doc_id, n_shingles, component_id (smallest id reachable over links of at
    least ``percent`` similarity) and kept (it is that id itself).

    A shorter text is one shingle; a null or blank text has none and is linked with
    nothing; doc_id must be unique and not null; other columns are ignored.
    """
    text = docs.select("doc_id", F.col("text").cast("binary").alias("text"))

    def describe(batches):
        shingles = Shingler(words)
        for batch in batches:
            sets = [shingles(t) for t in batch["text"]]
            places = iter(bands([sketch(s) for s in sets if len(s)]))
            out = [(doc, len(s), *((hashlib.blake2b(s.tobytes(), digest_size=16).digest(), next(places)) if len(s) else (None, []))) for doc, s in zip(batch["doc_id"], sets)]
            yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "digest", "bands"])

    told = staged(text.mapInPandas(describe, "doc_id long, n_shingles long, digest binary, bands array<long>"), "sketches")
    classes = staged(told.filter("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("doc")), "classes")
    placed = told.join(classes.select(F.col("doc").alias("doc_id")), "doc_id", "left_semi").select(F.col("doc_id").alias("doc"), "n_shingles", F.explode("bands").alias("band"))
    shared = placed.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    members = staged(placed.join(shared, "band").withColumn("turn", F.xxhash64("doc")), "members")

    def shingle(batches):
        shingles = Shingler(words)
        for batch in batches:
            yield pd.DataFrame({"doc": batch["doc_id"], "shingles": [shingles(t).view(np.int64) for t in batch["text"]]})

    near = rows_numbered(text, "doc_id", staged(number_bits(members.select("doc")), "numbers"))
    sets = staged(near.mapInPandas(shingle, "doc long, shingles array<long>"), "shingles")
    order = Window.partitionBy("band").orderBy("turn", "doc")
    sample = staged(members.withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= SAMPLE), "sample")
    pivots = sample.filter(F.col("nth") <= PIVOTS).select("band", *(F.col(x).alias(f"{x}_b") for x in ("turn", "doc", "n_shingles")))
    later = F.struct("turn", "doc") > F.struct("turn_b", "doc_b")
    similar = F.least("n_shingles", "n_shingles_b") * 100 >= percent * F.greatest("n_shingles", "n_shingles_b")
    pairs = members.join(pivots, "band").filter(later & similar).select(F.col("doc").alias("a"), F.col("doc_b").alias("b")).distinct()
    links = staged(_verified(pairs, sets, percent), "links")
    found = components(links)
    grouped = members.filter(F.col("size") > PIVOTS).join(found.withColumnRenamed("node", "doc"), "doc", "left").select("band", "doc", F.coalesce("component", "doc").alias("c"))
    mixed = staged(grouped.groupBy("band").agg(F.min("c").alias("low"), F.max("c").alias("high")).filter("low < high").select("band"), "mixed")
    if not mixed.isEmpty():
        differences = Differences(percent, PIVOTS)
        degree = links.select(F.explode(F.array("a", "b")).alias("doc")).groupBy("doc").agg(F.count("*").alias("links"))
        known = sample.join(mixed, "band", "left_semi").join(degree, "doc", "left").join(sets, "doc").select("band", "nth", F.coalesce("links", F.lit(0)).alias("links"), "shingles")
        bases = staged(known.groupBy("band").applyInPandas(lambda key, members: differences.base(key, members), "band long, pivot array<long>, common array<long>, counts array<long>"), "bases")
        described = grouped.join(sets, "doc").join(bases, "band").select("band", "doc", "c", "shingles", "pivot", "common", "counts")
        candidates = differences.pairs(staged(described.mapInPandas(differences.describe, differences.LAYOUT), "differences"))
        found = components(_verified(staged(candidates, "pairs"), sets, percent).unionByName(found.toDF("a", "b")))
    final = classes.join(found.withColumnRenamed("node", "doc"), "doc", "left").select("digest", F.coalesce("component", "doc").alias("component_id"))
    joined = told.select("doc_id", "n_shingles", "digest").join(final, "digest", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return joined.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents over shingles of four words."""
    return near_duplicates(read(spark, data_dir, "documents"), words=4)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return rows_kept(docs, lambda rows: near_duplicates(rows).filter("kept"))

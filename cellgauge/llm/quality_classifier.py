"""Quality scores from supervised subword embeddings.

Hashed vectors of words and their character trigrams are averaged over a document and a
softmax layer tells the classes apart; both are trained by stochastic gradient descent.
As the model is linear after averaging, scoring needs one number for each distinct word.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.llm.common import read

_BUCKETS, _DIM = 1 << 16, 8
#: Stands for a word that repeats the one before it.
_AGAIN = b"\n"
#: Longer words, such as paragraphs without spaces, are seldom met again and not remembered.
_LONG = 200


def tokens(text: bytes | None) -> Counter:
    words = text.split() if text else []
    found = Counter(words)
    if again := sum(map(bytes.__eq__, words, words[1:])):
        found[_AGAIN] = again
    return found


def features(word: bytes) -> list[int]:
    """Buckets of a word and its character trigrams."""
    w = "<" + word.decode("utf-8", "replace") + ">"
    return [xxhash.xxh32_intdigest(g) % _BUCKETS for g in {w, *(w[i : i + 3] for i in range(len(w) - 2))}]


class QualityModel:
    def __init__(self, seed: int = 7):
        self.vectors = np.random.default_rng(seed).uniform(-1 / _DIM, 1 / _DIM, (_BUCKETS, _DIM))
        self.out, self.bias = np.zeros((2, _DIM)), np.zeros(2)

    def fit(self, texts: list[bytes], labels: list[int], epochs: int = 5, rate: float = 1.0, seed: int = 7) -> QualityModel:
        known: dict[bytes, list[int]] = {}
        rows = []
        for t in texts:
            c = tokens(t)
            new = set(c).difference(known)
            for w in new:
                known[w] = features(w)
            n = max(1, sum(c.values()))
            ids = np.array([f for w in c for f in known[w]], dtype=np.int32)
            rows.append((ids, np.array([k / n / len(known[w]) for w, k in c.items() for _ in known[w]], dtype=np.float32)))
            for w in new:
                if len(w) > _LONG:
                    del known[w]
        rng = np.random.default_rng(seed)
        for epoch in range(epochs):
            for i in rng.permutation(len(rows)):
                ids, share = rows[i]
                mean = share @ self.vectors[ids] if len(ids) else np.zeros(_DIM)
                logit = self.out @ mean + self.bias
                error = np.exp(logit - logit.max())
                error /= error.sum()
                error[labels[i]] -= 1
                step = rate * (1 - epoch / epochs)
                back = self.out.T @ error
                self.out -= step * np.outer(error, mean)
                self.bias -= 0.1 * step * error
                if len(ids):
                    np.add.at(self.vectors, ids, -step * len(ids) ** 0.5 * share[:, None] * back)
        return self

    def weights(self) -> tuple[np.ndarray, float]:
        """Log-odds of class 1 for each bucket, and for an empty text."""
        return self.vectors @ (self.out[1] - self.out[0]), float(self.bias[1] - self.bias[0])


def training_rows(docs: DataFrame, labels: DataFrame, label: str, sample: int) -> tuple[list[bytes], list[int]]:
    """At most ``sample`` labelled texts, chosen by a hash of the id. Labels are chosen
    first, so only their texts leave the scan."""
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = labels.select("doc_id", label).filter(F.col(label).isNotNull()).orderBy(*order).limit(sample)
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
    got = rows.orderBy(*order).limit(sample).select("text", label).collect()
    return [bytes(r[0] or b"") for r in got], [int(r[1]) for r in got]


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Per row: doc_id and score, the probability of class 1. A null or empty text gets the
    score of the bias; repeated rows are each scored; other columns are ignored."""
    sent = docs.sparkSession.sparkContext.broadcast(model.weights())

    def score(batches):
        weights, bias = sent.value
        cache: dict[bytes, float] = {}
        for b in batches:
            out = []
            for text in b["text"]:
                found = tokens(text)
                if len(cache) > 400_000:
                    cache.clear()
                new = set(found).difference(cache)
                for w in new:
                    cache[w] = float(weights[features(w)].mean())
                total = sum(map(float.__mul__, map(cache.__getitem__, found), map(float, found.values())))
                for w in new:
                    if len(w) > _LONG:
                        del cache[w]
                out.append(1 / (1 + np.exp(-np.clip(bias + total / max(1, found.total()), -50, 50))))
            yield pd.DataFrame({"doc_id": b["doc_id"], "score": out})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(score, f"doc_id {kind}, score double")


def document_quality(spark: SparkSession, data_dir: str, sample: int = 2000) -> DataFrame:
    """Quality scores of all documents, learnt from four fifths of the labels, of which at
    most ``sample`` rows are used."""
    docs, fold = read(spark, data_dir, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    texts, labels = training_rows(docs.filter(fold != 0), read(spark, data_dir, "labels").filter(fold != 0), "quality", sample)
    scored = score_quality(docs, QualityModel().fit(texts, labels))
    return scored.select("doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))

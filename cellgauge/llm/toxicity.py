"""Toxicity grades by cumulative-link ordinal regression on sparse text features.

A text's features are the words and word beginnings it holds. One weight vector serves all
thresholds between grades; the result is the expected severity.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.llm.common import read
from cellgauge.llm.decontamination import item_words

#: A text is toxic from this expected grade on.
LIMIT = 0.5


def word_features(word: bytes) -> set[str]:
    """A word and its beginnings of four to six letters."""
    w = word.decode("utf-8", "replace")
    return {w + "$", *(w[:n] for n in (4, 5, 6) if len(w) >= n)}


def text_features(text: bytes | None) -> set[str]:
    return set().union(*map(word_features, set(item_words(text))))


def graded(found: list[set[str]], toxic: list[int]) -> list[int]:
    """Grades 0 (clean), 1 and 2 from yes-or-no labels: of the toxic texts, those with more
    than the median number of features that no clean text has are graded 2."""
    clean = set().union(*(f for f, t in zip(found, toxic) if not t))
    often = Counter(x for f, t in zip(found, toxic) if t for x in f - clean)
    marks = [sum(often[x] > 2 for x in f) if t else 0 for f, t in zip(found, toxic)]
    middle = np.median([m for m, t in zip(marks, toxic) if t] or [0])
    return [(1 + int(m > middle)) if t else 0 for m, t in zip(marks, toxic)]


class SeverityModel:
    """P(grade > k) = sigmoid(w x - threshold k), with rising thresholds."""

    def __init__(self):
        self.weights: dict[str, float] = {}
        self.thresholds = np.array([np.inf])

    def fit(self, found: list[set[str]], grades: list[int], most: int = 4096, rounds: int = 400) -> SeverityModel:
        """Fit on the ``most`` features that tell graded texts from clean ones best."""
        y = np.array(grades, dtype=np.int64)
        if not len(y) or not y.any():
            return self
        bad, good = Counter(x for f, g in zip(found, y) if g for x in f), Counter(x for f, g in zip(found, y) if not g for x in f)
        share = (y > 0).mean()
        surprise = {x: (n - share * (n + good[x])) / np.sqrt((n + good[x]) * share * (1 - share) + 1) for x, n in bad.items() if n > 2}
        names = [x for x in sorted(surprise, key=lambda x: (-surprise[x], x))[:most] if surprise[x] > 4]
        at = {x: i for i, x in enumerate(names)}
        pairs = np.array([(r, at[x]) for r, f in enumerate(found) for x in f & at.keys()], dtype=np.int64).reshape(-1, 2)
        row, col = pairs.T
        w, levels = np.zeros(len(names)), int(y.max())
        cut, gap = 1.0, np.zeros(levels - 1)
        above = y[:, None] > np.arange(levels)
        for _ in range(rounds):
            thresholds = cut + np.concatenate([[0.0], np.cumsum(np.exp(gap))])
            score = np.bincount(row, w[col], len(y))
            error = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -50, 50))) - above
            slope = error.sum(1)
            w -= 2.0 * (np.bincount(col, slope[row], len(names)) / np.sqrt(np.bincount(col, minlength=len(names)) + 1) / 20 + 1e-3 * w)
            pull = error.mean(0)
            cut += 2.0 * pull.sum()
            gap += [np.exp(g) * pull[k + 1 :].sum() for k, g in enumerate(gap)]
        self.weights, self.thresholds = dict(zip(names, w.tolist())), thresholds
        return self

    def severity(self, score: float) -> float:
        """The expected grade."""
        return float((1 / (1 + np.exp(np.clip(self.thresholds - score, -50, 50)))).sum())


def severity(spark: SparkSession, model: SeverityModel, text: str = "text") -> Column:
    """The expected grade of the texts in a column. Only the texts go to Python."""
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model, cache = sent.value, {}
        for texts in batches:
            out = []
            for text in texts:
                words = set(item_words(text))
                if len(cache) > 400_000:
                    cache.clear()
                for w in words.difference(cache):
                    cache[w] = {x for x in word_features(w) if x in model.weights}
                held = set().union(*filter(None, map(cache.__getitem__, words)))
                out.append(model.severity(sum(model.weights[x] for x in held)))
            yield pd.Series(out, dtype=float)

    return score(F.col(text).cast("binary"))


def score_toxicity(docs: DataFrame, model: SeverityModel, limit: float = LIMIT) -> DataFrame:
    """Per row: doc_id, severity (expected grade) and toxic (severity >= limit).

    A null or empty text has no features, which is the clean case; repeated rows are each
    scored; other columns are ignored.
    """
    scored = docs.select("doc_id", severity(docs.sparkSession, model).alias("severity"))
    return scored.withColumn("toxic", F.col("severity") >= limit)


def train_severity(docs: DataFrame, labels: DataFrame, sample: int = 8000, most: int = 8192) -> SeverityModel:
    """A model from about ``sample`` labelled documents, chosen by a hash of the id. Tasks
    extract the features; the driver gets the ``most`` telling ones and who has them."""
    marked = labels.filter("toxic is not null").select("doc_id", "toxic")
    part = min(1.0, sample / max(1, marked.count()))
    marked = marked.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(part * 1_000_000))
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(marked, "doc_id").select("text", "toxic")

    def count(batches):
        seen = (Counter(), Counter())
        for b in batches:
            for text, toxic in zip(b["text"], b["toxic"]):
                seen[int(toxic > 0)].update(text_features(text))
        names = pd.Series(list(seen[0] | seen[1]), dtype=object)
        yield pd.DataFrame({"feature": names, "good": [seen[0][x] for x in names], "bad": [seen[1][x] for x in names]})

    counts = rows.mapInPandas(count, "feature string, good long, bad long").groupBy("feature").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    telling = counts.filter("bad > 2").orderBy(F.desc(F.expr("bad / sqrt(bad + good) - good / sqrt(bad + good)")), "feature").limit(most)
    names = docs.sparkSession.sparkContext.broadcast({r["feature"] for r in telling.collect()})

    def hold(batches):
        for b in batches:
            held = [sorted(text_features(t) & names.value) for t in b["text"]]
            yield pd.DataFrame({"toxic": b["toxic"], "held": held})

    got = rows.mapInPandas(hold, "toxic int, held array<string>").collect()
    found, toxic = [set(r["held"]) for r in got], [r["toxic"] for r in got]
    return SeverityModel().fit(found, graded(found, toxic))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of all documents."""
    docs = read(spark, data_dir, "documents")
    return score_toxicity(docs, train_severity(docs, read(spark, data_dir, "labels")))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that are not toxic."""
    model = train_severity(docs, read(spark, data_dir, "labels"))
    return docs.filter(severity(spark, model) < LIMIT)

"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

Each text's counts become a vector of smoothed, transformed rates. A minimum-covariance-
determinant estimate (concentration steps: keep the nearest three quarters, estimate anew)
gives each language and source its centre and spread; texts far away by Mahalanobis distance
are rejected. Groups are only ever aggregated, so one may hold any share of the rows.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.llm.common import plain, read, staged

_WINDOW = 8
_SYMBOLS = b"#*$%&|<>"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper")
#: Rounds of estimation, the share of nearest rows each one uses, and the greatest distance kept.
STEPS, SHARE, CUTOFF = 3, 0.75, 60.0
_AXES = ("x0", "x1", "x2", "x3", "x4")
#: Least standard deviation along each axis, so that a rate nearly always 0 rejects no slight departure.
_FLOOR = 0.05


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and n_upper of a text."""
    if not text:
        return (0,) * 6
    words = text.split()
    chars = sum(map(len, words)) - len(text) + len(text.translate(None, bytes(range(0x80, 0xC0))))
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\r\x0b\x0c")]
    windows = list(zip(*(words[i:] for i in range(_WINDOW))))
    repeated, end = 0, 0
    if len(set(windows)) < len(windows):
        seen = Counter(windows)
        for at, w in enumerate(windows):
            if seen[w] > 1:
                repeated += at + _WINDOW - max(at, end)
                end = at + _WINDOW
    upper = len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return len(words), chars, len(text) - len(text.translate(None, _SYMBOLS)), len(lines) - len(set(lines)), repeated, upper


def _estimate(rows: DataFrame) -> DataFrame:
    """Centre and inverse covariance of each group, from sums."""
    pairs = [(i, j) for i in range(len(_AXES)) for j in range(i, len(_AXES))]
    sums = rows.groupBy("lang", "source").agg(
        F.array(*(F.avg(x) for x in _AXES)).alias("centre"), F.array(*(F.covar_pop(_AXES[i], _AXES[j]) for i, j in pairs)).alias("spread")
    )

    def invert(batches):
        for b in batches:
            inverse = []
            for s in b.pop("spread"):
                m = np.zeros((len(_AXES),) * 2)
                for (i, j), v in zip(pairs, s):
                    m[i, j] = m[j, i] = v
                inverse.append(np.linalg.inv(m + np.eye(len(_AXES)) * _FLOOR**2).ravel())
            yield plain(b).assign(inverse=inverse)

    return sums.mapInPandas(invert, "lang string, source string, centre array<double>, inverse array<double>")


def _distances(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    n = len(_AXES)
    off = [F.col(x) - F.col("centre")[i] for i, x in enumerate(_AXES)]
    d = sum((off[i] * off[j] * F.col("inverse")[i * n + j] for i in range(n) for j in range(n)), F.lit(0.0))
    return rows.drop("distance").join(estimate, ["lang", "source"]).withColumn("distance", d).drop("centre", "inverse")


def _measured(rows: DataFrame) -> DataFrame:
    """Counted rows with their statistics on the axes and whether they fail the fixed limits."""
    n = F.col("n_words") + 50
    axes = [F.log((F.col("word_chars") + 250) / n), F.sqrt(F.col("n_symbols") / n), F.sqrt(F.col("n_dup_lines") / n), F.sqrt(F.col("n_repeat_words") / n) / 2, F.sqrt(F.col("n_upper") / (F.col("word_chars") + 250))]
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return rows.withColumns(dict(zip(_AXES, axes))).withColumn("base_failed", failed)


def _group_estimates(fit: DataFrame, steps: int, share: float) -> DataFrame:
    """Centre and inverse covariance per language and source, from the nearest ``share`` of rows."""
    # Figures of the groups are written first: their size is then known, and where they are
    # few they reach the rows by broadcast, which leaves a large group spread over all tasks.
    medians = staged(fit.groupBy("lang", "source").agg(F.array(*(F.percentile_approx(x, 0.5, 1000) for x in _AXES)).alias("centre")), "quality_medians")
    unit = np.eye(len(_AXES)).ravel().tolist()
    estimate = medians.withColumn("inverse", F.array(*map(F.lit, unit)))
    for _ in range(steps):
        far = staged(_distances(fit, estimate), "quality_distances")
        cut = staged(far.groupBy("lang", "source").agg(F.percentile_approx("distance", share, 1000).alias("cut")), "quality_cuts")
        estimate = staged(_estimate(far.join(cut, ["lang", "source"]).filter("distance <= cut")), "quality_estimates")
    return estimate


def quality_rules(docs: DataFrame, steps: int = STEPS, share: float = SHARE, cutoff: float = CUTOFF) -> DataFrame:
    """Per row: doc_id, the counts, base_failed, distance (squared Mahalanobis) and kept.

    A null or empty text has no words and fails; a null language or source is a group of
    its own; repeated rows are each judged; other columns are ignored.
    """

    def count(batches):
        for b in batches:
            got = pd.DataFrame([text_counts(t) for t in b.pop("text")], columns=_COUNTS)
            yield pd.concat([plain(b).reset_index(drop=True), got], axis=1)

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", *(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")), F.col("text").cast("binary").alias("text"))
    rows = rows.mapInPandas(count, f"doc_id {kind}, lang string, source string, " + ", ".join(f"{c} long" for c in _COUNTS))
    rows = staged(_measured(rows), "quality_counts")
    fit = rows.filter("not base_failed")
    estimate = _group_estimates(fit, steps, share)
    judged = _distances(fit, estimate).select(*rows.columns, "distance").unionByName(rows.filter("base_failed").withColumn("distance", F.lit(None).cast("double")))
    return judged.drop(*_AXES, "lang", "source", "n_upper").withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= cutoff))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for all documents."""
    return quality_rules(read(spark, data_dir, "documents"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the quality rules keep. Only texts go to Python, and every row carries
    its own counts to the verdict, so documents are neither copied nor joined by id."""

    @F.pandas_udf(", ".join(f"{c} long" for c in _COUNTS))
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(t) for t in texts], columns=_COUNTS)

    # Not to be repeated for each condition that reads the counts.
    counts = count.asNondeterministic()(F.col("text").cast("binary")).alias("counts")
    group = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]
    rows = _measured(docs.select(F.struct(*docs.columns).alias("doc"), *group, counts).select("doc", "lang", "source", "counts.*"))
    fit = staged(rows.drop("doc").filter("not base_failed"), "quality_counts")
    judged = _distances(rows.filter("not base_failed"), _group_estimates(fit, STEPS, SHARE))
    return judged.filter(F.col("distance") <= CUTOFF).select("doc.*")

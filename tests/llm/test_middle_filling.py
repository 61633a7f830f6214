"""Fill-in-middle texts against a plain regular expression, on texts that the tests make up."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from cellgauge.llm.middle_filling import WaveletMatrix, fill_in_middle, restored

SCHEMA = "doc_id long, text string, n string, form string, output string"


def by_hand(doc_id, text):
    """The wanted row, straight from the definition."""
    text = text or ""
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    n, digits = len(tokens), hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, keep, order = (int(digits[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or keep % 100 >= 90:
        return n, "plain", None, None, text
    low, high = sorted((one % (n + 1), other % (n + 1)))
    prefix, middle, suffix = ("".join(tokens[a:b]) for a, b in ((0, low), (low, high), (high, n)))
    whole = f"<S>{suffix}<P>{prefix}<M>{middle}" if order % 100 < 20 else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return n, "spm" if order % 100 < 20 else "psm", len(prefix), len(middle), whole


def test_ranks_equal_counts():
    rng = np.random.default_rng(1)
    for size in (0, 1, 63, 64, 65, 1000):
        symbols = rng.integers(0, 4, size).astype(np.uint8)
        matrix, at = WaveletMatrix(symbols), np.arange(size + 1)
        for s in range(4):
            assert matrix.rank(s, at).tolist() == [0, *np.cumsum(symbols == s).tolist()]


def test_rows_equal_the_definition(spark):
    rng = random.Random(2)
    parts = ["a", "Zq", "word", " ", "\n", "é", "中", "😀", "<", "S>", "P", "<M", ">", "1", "@", "[", "`", "{", "\0", "\r"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(600)]
    rows = [*enumerate(texts), (0, texts[0]), (None, "a null key"), (7_000_000_000, None), (601, "x" * 100_000), (602, "Lange Wörter, " * 20_000), (603, "<S>")]
    got = fill_in_middle(spark.createDataFrame([(*r, "clash", "clash", "clash") for r in rows], SCHEMA).repartition(3))
    found = got.withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    wanted = [(i, *by_hand(i, t), t or "") for i, t in rows]
    assert sorted((tuple(r) for r in found), key=repr) == sorted(wanted, key=repr)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(spark.createDataFrame([], SCHEMA)).collect() == []

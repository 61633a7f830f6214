"""Near duplicates in buckets with many more members than are compared directly, against
brute force. All texts are made up."""

import random

import numpy as np
import pytest

from cellgauge.llm import near_duplicates as near


def variants(seed: int, copies: int, most: int) -> list[str]:
    """Copies of one text with up to ``most`` words changed, some of them alike."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abdeghilmnorstu", k=rng.randint(2, 8))) for _ in range(120)]
    out = []
    for i in range(copies):
        changed = list(words)
        for _ in range(rng.randint(0, most)):
            changed[rng.randrange(len(words))] = rng.choice(["the", "of", f"w{i}", f"v{i % 7}"])
        out.append(" ".join(changed))
    return out


def classes(texts: list[str], words: int, percent: int) -> dict[int, int]:
    sets = [{tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} for w in map(str.split, texts)]
    label = list(range(len(texts)))

    def root(i: int) -> int:
        while label[i] != i:
            i = label[i]
        return i

    for a, x in enumerate(sets):
        for b in range(a):
            if 100 * len(x & sets[b]) >= percent * len(x | sets[b]):
                high, low = sorted((root(a), root(b)), reverse=True)
                label[high] = low
    return {i: root(i) for i in range(len(texts))}


@pytest.mark.parametrize("words, percent", [(4, 80), (5, 70)])
def test_large_groups_equal_brute_force(spark, monkeypatch, words, percent):
    monkeypatch.setattr(near, "PIVOTS", 2)
    texts = variants(1, 150, 7) + variants(2, 60, 4) + variants(3, 5, 2)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    wanted = classes(texts, words, percent)
    assert len(set(wanted.values())) > 20
    assert {r.doc_id: r.component_id for r in near.near_duplicates(rows, words, percent).collect()} == wanted


def test_differences_propose_every_link(spark):
    """Whatever the pivot, pairs of one bucket that are linked but in different groups come out."""
    rng = np.random.default_rng(5)
    core = np.arange(60)
    sets = [np.unique(np.concatenate([core[rng.random(60) > 0.07], rng.integers(100, 130, rng.integers(0, 7))])) for _ in range(80)]
    told, pivot = near.Differences(80, 16), sets[0]
    rows = [(1, i, i, s.tolist(), pivot.tolist(), [105, 110], [3, 2]) for i, s in enumerate(sets)]
    frame = spark.createDataFrame(rows, "band long, doc long, c long, shingles array<long>, pivot array<long>, common array<long>, counts array<long>")
    got = {(r.a, r.b) for r in told.pairs(frame.mapInPandas(told.describe, told.LAYOUT)).collect()}

    def linked(x, y):
        shared = len(np.intersect1d(x, y))
        return 100 * shared >= 80 * (len(x) + len(y) - shared)

    wanted = {(a, b) for a in range(80) for b in range(a) if linked(sets[a], sets[b]) and not (linked(sets[a], pivot) and linked(sets[b], pivot))}
    assert wanted and wanted <= got

"""Text operators on small rows that the tests build (all texts are made up)."""

import math
import os
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellgauge.llm.decontamination import find_contamination
from cellgauge.llm.license_scan import scan_licences
from cellgauge.llm.near_duplicates import near_duplicates
from cellgauge.llm.packing import pack, plan_bins
from cellgauge.llm.quality_classifier import QualityModel, score_quality
from cellgauge.llm.quality_rules import quality_rules
from cellgauge.llm.sharding import assign_shards
from cellgauge.llm.text_likelihood import Lattice, add_frequent, text_likelihood
from cellgauge.llm.token_counts import count_tokens
from cellgauge.llm.tokenizing import LatinEncoder, UnitCache, units
from cellgauge.llm.toxicity import SeverityModel, score_toxicity, text_features

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"
PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdeghilmnorstu", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [prose(1), prose(1), prose(1) + " more", prose(2), None, "", "  \n ", "one", "x " * 30_000, "a  b\n \n c<|endoftext|>"]
    rows = [(i, t, None if i == 3 else "en", None if i == 2 else "web", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_units_encode_like_whole_texts():
    whole, cache, rng = Tokenizer.from_file(PATH), UnitCache(PATH, list), random.Random(3)
    parts = ["a", " ", "\n", "'s", "é", "1", "!", "　", "\x1c", "\x85", "​", "\t", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    get = cache.load([units(t) for t in texts])
    assert all(sum(map(get, units(t)), []) == whole.encode(t, add_special_tokens=False).ids for t in texts)


def test_latin_texts_encode_alike():
    whole, latin, rng = Tokenizer.from_file(PATH), LatinEncoder(PATH), random.Random(4)
    texts = ["".join(rng.choices("aB'sdtrevl 1²½ª\n\t\r  éœĲ|>_-.,“’—", k=rng.randint(0, 40))) for _ in range(3000)]
    assert all(latin(t) == whole.encode(t, add_special_tokens=False).ids for t in texts)
    assert [latin(t) for t in ("中", "<|endoftext|>", "a" * 501, " " * 700)] == [None] * 4


def test_token_counts(docs, none):
    whole = Tokenizer.from_file(PATH)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    got = count_tokens(docs, PATH).collect()
    assert len(got) == len(texts) and count_tokens(none, PATH).count() == 0
    for r in got:
        n = len(whole.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (n, len(texts[r.doc_id].encode()), n > 512)


def test_packing_is_gapless_and_whole(docs, none):
    got = pack(docs, PATH, capacity=64).toPandas().sort_values(["sequence_id", "offset"])
    tokens = count_tokens(docs, PATH).agg(F.sum(F.col("n_tokens") + 1)).first()[0]
    assert got["length"].sum() == tokens and pack(none, PATH).count() == 0
    for _, s in got.groupby("sequence_id"):
        ends = (s["offset"] + s["length"]).tolist()
        assert s["offset"].tolist() == [0, *ends[:-1]] and ends[-1] <= 64


def test_bins_are_filled_exactly_where_lengths_allow():
    assert {row[3] + copy for row in plan_bins({6: 100, 4: 50, 2: 100}, 10) for copy in range(row[2])} == set(range(100))


def test_shards_fit_their_limit(docs, none):
    copies = docs.unionByName(docs).withColumn("doc_id", F.lit(None).cast("long"))
    for rows, n in ((docs, 10), (copies, 20), (none, 0)):
        got = assign_shards(rows, limit=700).toPandas()
        sizes = got.groupby("shard")["n_bytes"].agg(["sum", "count"])
        assert len(got) == n and ((sizes["sum"] <= 700) | (sizes["count"] == 1) | (got.groupby("shard")["n_bytes"].max() == sizes["sum"])).all()


def test_contamination_equals_brute_force(spark, docs, none):
    passage = prose(2).split()[5:20]
    items = spark.createDataFrame([(1, " ".join(passage)), (2, "One!"), (3, None), (4, "..."), (1, prose(9))], "item_id long, text string")
    got = {r.doc_id: r for r in find_contamination(docs, items).collect()}
    assert got[3].hits == list(range(5, 20)) and got[3]["items"] == ["1"]
    assert got[7].hits == [0] and got[7]["items"] == ["2"] and got[4].n_words == 0
    assert all(not got[i].hits for i in (0, 1, 2, 4, 5, 6, 8, 9)) and find_contamination(none, items).count() == 0
    in_blocks = {r.doc_id: r for r in find_contamination(docs, items, block_bytes=100).collect()}
    assert {k: (r.hits, r["items"]) for k, r in in_blocks.items()} == {k: (r.hits, r["items"]) for k, r in got.items()}


def test_near_duplicates_equal_brute_force(spark, docs, none):
    base, rng, texts = prose(4, 80).split(), random.Random(5), [None, ""]
    for _ in range(40):
        words = list(base)
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(80)] = "changed"
        texts.append(" ".join(words))
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(rows).collect()} == dict(enumerate(label))
    own = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert (own[1], own[2], own[4], own[5]) == (0, 0, 4, 5) and near_duplicates(none).count() == 0


def test_quality_rules_reject_symbols_and_repeats(spark, docs, none):
    clean = [(i, prose(i, 40 + i), "en", "web", "") for i in range(100, 220)]
    odd = [(1, prose(1).replace(" ", "### "), "en", "web", ""), (2, "same line of words " * 30, "en", "web", ""), (3, None, None, None, "")]
    got = {r.doc_id: r for r in quality_rules(spark.createDataFrame(clean + odd, SCHEMA)).collect()}
    assert all(got[r[0]].kept for r in clean) and not any(got[i].kept for i in (1, 2, 3))
    assert not got[1].base_failed and got[2].base_failed and got[3].n_words == 0
    assert quality_rules(docs).count() == 10 and quality_rules(none).count() == 0


def test_quality_model_separates_held_out_texts(docs):
    texts = [prose(i).replace(" ", "*** " if i % 2 else " ").encode() for i in range(300)]
    model = QualityModel().fit(texts[:200], [i % 2 for i in range(200)])
    rows = docs.sparkSession.createDataFrame([(i, t.decode()) for i, t in enumerate(texts[200:])], "doc_id long, text string")
    assert all((r.score > 0.5) == r.doc_id % 2 for r in score_quality(rows, model).collect())
    assert all(0 <= r.score <= 1 for r in score_quality(docs, model).collect())


def test_quality_sees_the_end_of_long_words(spark):
    swap = str.maketrans("aeiou", "?!*#%")
    texts = ["".join(prose(1).split())[:100] + "".join((t.translate(swap) if i % 2 else t).split()) for i, t in enumerate(map(prose, range(2, 302)))]
    model = QualityModel().fit([t.encode() for t in texts[:200]], [i % 2 for i in range(200)])
    rows = spark.createDataFrame(list(enumerate(texts[200:])), "doc_id long, text string")
    assert all((r.score > 0.5) == r.doc_id % 2 for r in score_quality(rows, model).collect())


def test_severity_rises_with_the_grade(docs):
    rows = [(prose(i) + " badword" * (i % 3 > 0) + " worseword" * (i % 3 > 1), i % 3) for i in range(300)]
    found = [text_features(t.encode()) for t, _ in rows]
    model = SeverityModel().fit(found[:240], [g for _, g in rows[:240]])
    held = [(model.severity(sum(model.weights.get(x, 0) for x in f)), g) for f, (_, g) in zip(found[240:], rows[240:])]
    assert max(s for s, g in held if g == 0) < 0.5 < min(s for s, g in held if g == 1)
    assert max(s for s, g in held if g == 1) < min(s for s, g in held if g == 2)
    assert not any(r.toxic for r in score_toxicity(docs, SeverityModel().fit([], [])).collect())


def test_licences(spark, docs):
    text = [prose(1) + "\nReleased under the MIT License.\n" + prose(2), "All rights reserved.", "Licensed under CC BY-NC 4.0.", "The rights of the public."]
    rows = spark.createDataFrame(list(enumerate(text, 100)), "doc_id long, text string").unionByName(docs.select("doc_id", "text"))
    got = {r.doc_id: r for r in scan_licences(rows).collect()}
    assert [got[i].families for i in (100, 101, 102, 103, 4)] == [["mit"], ["proprietary"], ["cc-by-nc"], [], []]
    assert re.fullmatch("1", str(got[100].notices[0].paragraph))


def test_licences_in_other_words(spark):
    stated = {
        "MIT License": "mit", "SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: Apache-2.0": "apache-2.0", "BSD 3-Clause License": "bsd",
        "GNU General Public License v3.0": "gpl", "GNU Lesser General Public License v2.1": "lgpl", "Mozilla Public License 2.0": "mpl", "SPDX-License-Identifier: MPL-2.0": "mpl",
        "Licensed under CC BY-SA 4.0": "cc-by-sa", "This project is MIT licensed.": "mit", "Distributed under the Boost Software License, Version 1.0.": "boost",
        f"{prose(7)} This code is released under the MIT License. {prose(8)}": "mit",
        "She studied at MIT and later flew an Apache.": None, "Licensed under the terms of our partner agreement.": None, "The Mozilla foundation published a report": None,
    }
    rows = spark.createDataFrame([(i, f"{prose(i)}\n{s}") for i, s in enumerate(stated)], "doc_id long, text string")
    got = {r.doc_id: r.families for r in scan_licences(rows).collect()}
    assert [got[i] for i in range(len(stated))] == [[f] if f else [] for f in stated.values()]


def test_likelihood_is_a_log_probability(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = {r.doc_id: r for r in text_likelihood(docs, F.col("doc_id") != 3, path, frequent=5).collect()}
    assert len(got) == 10 and all(r.score < 0 and r.base_score < 0 for r in got.values())
    assert got[0].score == pytest.approx(got[1].score) and got[2].score < got[0].score and got[4].n_tokens == 1
    assert text_likelihood(none, F.lit(True), path).count() == 0


def test_rare_words_of_many_texts_are_handed_on_in_parts():
    texts = [None if i == 7 else f"The the {' '.join(f'w{i}x{k}' for k in range(20))} w{i}x0".encode() for i in range(500)]
    batch = pa.record_batch({"doc_id": pa.array(range(500)), "text": pa.array(texts, pa.binary())})
    parts = list(add_frequent([batch, batch.slice(0, 0)], {b"the": (True, -1.0, -2.0)}, (1, -0.5, -0.25), most=100))
    assert len(parts) == 100 and max(sum(map(len, p["rare"].to_pylist())) for p in parts) == 100
    rows = [r for p in parts for r in p.to_pylist()]
    assert rows.pop(7) == {"doc_id": 7, "n_tokens": 1, "seen": 1, "base": -0.5, "model": -0.25, "rare": []}
    for r in rows:
        rare = [{"word": b"w%dx%d" % (r["doc_id"], k), "k": 1 + (k == 0)} for k in range(20)]
        assert r == {"doc_id": r["doc_id"], "n_tokens": 24, "seen": 3, "base": -2.5, "model": -4.25, "rare": rare}
    assert [r["doc_id"] for r in rows] == [i for i in range(500) if i != 7]


def test_sorted_words_share_the_work_on_their_starts(monkeypatch):
    lattice = Lattice({"▁": 1, "a": 2, "b": 3, "ab": 4, "▁ab": 5, "bab": 1})
    words = {b"ab": 2, b"abab": 1, b"ababb": 3, b"b": 1, b"bab": 5}

    def ways(s):
        return [[p, *rest] for p in lattice.pieces if s.startswith(p) for rest in ways(s[len(p) :])] if s else [[]]

    def chance(way):
        return math.exp(sum(map(lattice.pieces.get, way)))

    steps, arcs = [], Lattice._arcs
    monkeypatch.setattr(Lattice, "_arcs", lambda self, s, end: steps.append(s[:end]) or arcs(self, s, end))
    spelt = {w: ways("▁" + w.decode()) for w in words}
    totals = {w: sum(map(chance, found)) for w, found in spelt.items()}
    assert list(lattice.words(words)) == pytest.approx([math.log(t) for t in totals.values()])
    assert len(steps) == len(set(steps)) == 9
    used = {p: sum(n * chance(way) / totals[w] * way.count(p) for w, n in words.items() for way in spelt[w]) for p in lattice.pieces}
    assert lattice.expected(words.items()) == pytest.approx(used)
    assert len(steps) == 18


def test_characters_outside_the_vocabulary_are_learnt(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert "驫" not in Lattice.from_model(path).pieces
    rows = spark.createDataFrame([(i, "驫 " * 5000) for i in range(5)], "doc_id long, text string")
    # A start and three bytes, each about a quarter of all pieces.
    assert [r.score / 5000 for r in text_likelihood(rows, F.lit(True), path).collect()] == pytest.approx([4 * math.log10(1 / 4)] * 5, abs=0.05)

"""Licence notices in documents, by a trained paragraph classifier.

Multinomial logistic regression on word n-grams tells licence families and an unknown class
apart. It learns from worn statements of the licences below and from ordinary paragraphs; its
scores are calibrated on examples kept aside. A comparison confirms each find: the paragraph
must hold the words that name the licence, or those that set its text apart.
"""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.llm.common import read
from cellgauge.llm.decontamination import item_words

#: By family: titles, which state the licence by themselves; short names, which need one of
#: FORMS around them; lines of the licence's text.
NOTICES = {
    "agpl": (("GNU Affero General Public License", "GNU AGPL"), ("AGPL", "AGPLv3"), ()),
    "apache-2.0": (("Apache License", "Apache Software License", "Apache 2.0 License"), ("Apache", "ASL 2.0"), ()),
    "artistic": (("Artistic License", "The Artistic License 2.0"), ("Artistic",), ()),
    "boost": (("Boost Software License",), ("BSL-1.0", "Boost"), ()),
    "bsd": (
        ("BSD License", "BSD 3-Clause License", "BSD 2-Clause License", "New BSD License", "Simplified BSD License"),
        ("BSD", "BSD-style", "BSD-3-Clause", "BSD-2-Clause"),
        ("Redistribution and use in source and binary forms, with or without modification, are permitted.",),
    ),
    "cc-by": (("Creative Commons Attribution International License", "Creative Commons Attribution", "CC BY 4.0"), ("CC BY",), ()),
    "cc-by-nc": (("Creative Commons Attribution-NonCommercial International License", "Creative Commons Attribution Non-Commercial", "CC BY-NC"), (), ()),
    "cc-by-nc-nd": (("Creative Commons Attribution-NonCommercial-NoDerivatives International License", "Creative Commons Attribution-NonCommercial-NoDerivs", "CC BY-NC-ND"), (), ()),
    "cc-by-nc-sa": (("Creative Commons Attribution-NonCommercial-ShareAlike International License", "Creative Commons Attribution Non-Commercial Share Alike", "CC BY-NC-SA"), (), ()),
    "cc-by-nd": (("Creative Commons Attribution-NoDerivatives International License", "Creative Commons Attribution-NoDerivs", "CC BY-ND"), (), ()),
    "cc-by-sa": (("Creative Commons Attribution-ShareAlike International License", "Creative Commons Attribution Share Alike", "CC BY-SA"), (), ()),
    "cc0": (("Creative Commons Zero", "CC0 1.0 Universal", "CC0 Public Domain Dedication"), ("CC0",), ()),
    "cddl": (("Common Development and Distribution License",), ("CDDL",), ()),
    "epl": (("Eclipse Public License",), ("EPL",), ()),
    "eupl": (("European Union Public Licence",), ("EUPL",), ()),
    "gfdl": (("GNU Free Documentation License",), ("GFDL", "GNU FDL"), ()),
    "gpl": (("GNU General Public License", "GNU GPL"), ("GPL", "GPLv2", "GPLv3"), ()),
    "isc": (("ISC License",), ("ISC",), ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",)),
    "lgpl": (("GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL"), ("LGPL", "LGPLv2", "LGPLv3"), ()),
    "mit": (("MIT License", "Expat License"), ("MIT",), ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",)),
    "mpl": (("Mozilla Public License",), ("MPL",), ("This Source Code Form is subject to the terms of the Mozilla Public License.",)),
    "odbl": (("Open Database License", "Open Data Commons Open Database License"), ("ODbL",), ()),
    "ofl": (("SIL Open Font License",), ("OFL",), ()),
    "proprietary": ((), (), ("All rights reserved.", "Proprietary and confidential.", "Unauthorized copying is prohibited.", "Proprietary and confidential. Unauthorized copying is prohibited.")),
    "python": (("Python Software Foundation License", "PSF License Agreement"), ("PSF", "Python-2.0"), ()),
    "unlicense": (("The Unlicense",), ("Unlicense",), ("This is free and unencumbered software released into the public domain.",)),
    "wtfpl": (("Do What The Fuck You Want To Public License",), ("WTFPL",), ()),
    "zlib": (("zlib License", "zlib/libpng License"), ("Zlib",), ()),
}
FORMS = (
    "Licensed under the {}.", "Licensed under {}.", "Released under the {}.", "Released under {}.", "License: {}", "Licence: {}", "SPDX-License-Identifier: {}", "{} licensed",
    "Distributed under the terms of the {}.", "This work is licensed under a {}.", "Available under the {} license.", "The {} license", "{} licence", "Use is subject to the {}.",
)
VERSIONS = (*[""] * 11, "-1.0", " 2.0", " 3.0", " 4.0", " v2", " v3.0", ", version 2", ", Version 2.0", ", version 3", "-2.0-only", "-3.0-or-later")
UNKNOWN = "unknown"
#: Words of names. Beside other words they all count as *, so each form serves every licence.
_NAMING = {w for titles, short, _ in NOTICES.values() for n in titles + short for w in item_words(n.encode())} - {w for f in FORMS for w in item_words(f.encode())}


def ngrams(words: list[bytes]) -> set[bytes]:
    found = set(words)
    for a, b in zip(words, words[1:]):
        if (a in _NAMING) != (b in _NAMING):
            a, b = (b"*", b) if a in _NAMING else (a, b"*")
        found.add(a + b" " + b)
    return found


class LicenceModel:
    def __init__(self, paragraphs: list[bytes], seed: int = 5, rounds: int = 150):
        """``paragraphs``: ordinary text, a bounded sample, for the unknown class."""
        rng, self.names = random.Random(seed), [UNKNOWN, *sorted(NOTICES)]
        plain = [w for p in paragraphs if (w := item_words(p))]
        self._compare_by(Counter(w for p in plain for w in set(p)))
        other = plain or [[b"some", b"other", b"words"]]
        rows, known = [(w, 0) for w in plain], set()

        def around() -> list[bytes]:
            return rng.choice(other)[: rng.choice((3, 12, 200))] if rng.random() < 0.3 else []

        def some(n: int) -> list[bytes]:
            return rng.choices(rng.choice(other), k=n)

        for _ in range(60):
            for k, family in enumerate(self.names[1:], 1):
                titles, short, lines = NOTICES[family]
                stated = [(rng.choice(lines), "", "{}")] if lines else []
                if titles:
                    stated += [(rng.choice(titles), rng.choice(VERSIONS), "{}"), *((rng.choice(n), rng.choice(VERSIONS), rng.choice(FORMS)) for n in (titles, short or titles, short or titles))]
                for name, version, form in stated:
                    keep = set(item_words(name.encode())) if titles and name not in lines else set()
                    worn = [w for w in item_words(form.format(name + version).encode()) if w in keep or rng.random() > 0.08]
                    known |= ngrams(worn)
                    rows.append((around() + worn + around(), k))
                # Names and words of licensing in other company do not state a licence.
                name = item_words(rng.choice(titles + short + lines).encode())
                rows.append((some(2) + [b"licensed"] * rng.randrange(2) + some(2) + [b"the"] * rng.randrange(2) + [rng.choice(name)] + some(3), 0))
                if short:
                    rows.append((some(rng.randrange(3)) + item_words(rng.choice(short).encode()) + some(3), 0))
                rows.append(([x for w in (*name, b"license") for x in (w, *some(2))], 0))
                rows.append((item_words(rng.choice(FORMS).format("").encode()) + some(rng.randint(0, 4)), 0))
        rng.shuffle(rows)
        self.index = {g: i for i, g in enumerate(sorted(known))}
        x, y = np.zeros((len(rows), len(known)), dtype=np.float32), np.array([k for _, k in rows])
        for r, (w, _) in enumerate(rows):
            x[r, [self.index[g] for g in ngrams(w) & self.index.keys()]] = 1
        self.weights, self.bias, self.heat = np.zeros((len(known), len(self.names)), dtype=np.float32), np.zeros(len(self.names), dtype=np.float32), 1.0
        fit = len(rows) * 4 // 5
        truth = np.eye(len(self.names), dtype=np.float32)[y[:fit]]
        past = np.full_like(self.weights, 1e-12)
        for _ in range(rounds):
            error = self._softmax(x[:fit] @ self.weights + self.bias) - truth
            step = x[:fit].T @ error / fit + 1e-6 * self.weights
            past += step * step
            # Rare words learn as fast as common ones.
            self.weights -= 0.3 * step / np.sqrt(past)
            self.bias -= 2.0 * error.mean(0)
        held = x[fit:] @ self.weights + self.bias
        self.heat = min((0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0), key=lambda h: -np.log(self._softmax(held / h)[range(len(held)), y[fit:]] + 1e-12).mean())

    def _compare_by(self, common: Counter, alike: float = 0.6) -> None:
        """Set the words of each family's notices, weighted by how few families use them, and
        ``keys``: a paragraph without any of these holds less than ``alike`` of every notice."""
        words = {f: [set(item_words(n.encode())) for part in parts for n in part] for f, parts in NOTICES.items()}
        users = Counter(w for ns in words.values() for w in set().union(*ns))
        self.alike, self.keys = alike, set()
        self.notices = {f: [{w: math.log((len(words) + 1) / users[w]) for w in n} for n in ns] for f, ns in words.items()}
        for n in (n for ns in self.notices.values() for n in ns):
            left = total = sum(n.values())
            for w in sorted(n, key=lambda w: (common[w] / n[w], w)):
                if left < alike * total * 0.999:
                    break
                self.keys.add(w)
                left -= n[w]

    @staticmethod
    def _softmax(z: np.ndarray) -> np.ndarray:
        e = np.exp(z - z.max(-1, keepdims=True))
        return e / e.sum(-1, keepdims=True)

    def classify(self, words: list[bytes], least: float = 0.5) -> tuple[str, float] | None:
        """The likeliest of the families with a notice that the words hold for the most part,
        and its probability, if at least ``least``."""
        own = set(words)
        named = [0, *(k for k, f in enumerate(self.names[1:], 1) if any(sum(n[w] for w in n.keys() & own) >= self.alike * sum(n.values()) for n in self.notices[f]))]
        if len(named) == 1:
            return None
        held = [self.index[g] for g in ngrams(words) & self.index.keys()]
        p = self._softmax((self.weights[held].sum(0) + self.bias)[named] / self.heat)
        k = int(p.argmax())
        return None if k == 0 or p[k] < least else (self.names[named[k]], float(p[k]))


def scan_licences(docs: DataFrame, sample: int = 400) -> DataFrame:
    """Per row: doc_id, families (sorted) and notices (paragraph from 0, family,
    probability). Paragraphs end at line breaks; at most ``sample`` documents lend ordinary
    paragraphs for training. A null or empty text has none; repeated rows are each scanned;
    other columns are ignored."""
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    marks = {b"licensed", b"license", b"licence", b"unlicense", b"permission", b"rights", b"redistribution", b"copying", b"proprietary"}
    lines = [p for r in rows.filter("text is not null").limit(sample).collect() for p in bytes(r["text"]).split(b"\n")[:20]]
    model = docs.sparkSession.sparkContext.broadcast(LicenceModel([p[:2000] for p in lines if marks.isdisjoint(item_words(p))][:1500]))

    def scan(batches):
        keys = model.value.keys
        for b in batches:
            found = []
            for text in b["text"]:
                lines = [(i, w) for i, line in enumerate(text.split(b"\n") if text else []) if not keys.isdisjoint(w := item_words(line))]
                found.append([{"paragraph": i, "family": c[0], "probability": c[1]} for i, w in lines if (c := model.value.classify(w))])
            yield pd.DataFrame({"doc_id": b["doc_id"], "families": [sorted({n["family"] for n in f}) for f in found], "notices": found})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(scan, f"doc_id {kind}, families array<string>, notices array<struct<paragraph:int,family:string,probability:double>>")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licences(read(spark, data_dir, "documents"))

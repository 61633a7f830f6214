"""Document log probabilities from a subword lattice.

The pieces of an existing vocabulary, weighted by its scores and one re-estimation on the
corpus, can spell a word in many ways; a forward recursion in log space sums over all of
them. Each distinct word is scored once, and so is each start that sorted words share.
Frequent words reach the documents by broadcast, the others by a join.
"""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.llm.common import lower_words, read, staged

_START, _END = "▁", "</s>"


def _sum(terms: list[float]) -> float:
    if len(terms) == 1:
        return terms[0]
    top = max(terms)
    return top + math.log(sum(math.exp(t - top) for t in terms))


def _bytes(c: str) -> list[str]:
    """The pieces that spell a character outside the vocabulary."""
    return [f"<0x{b:02X}>" for b in c.encode("utf-8", "replace")]


class Lattice:
    """Log probabilities of pieces, and what follows from them for words."""

    def __init__(self, pieces: dict[str, float]):
        total = math.log(sum(pieces.values()))
        self.pieces = {p: math.log(v) - total for p, v in pieces.items()}
        #: All ends of pieces, so that a search backwards knows when no piece can follow.
        self.tails = {p[i:]: -math.inf for p in pieces for i in range(1, len(p))} | self.pieces

    @classmethod
    def from_model(cls, path: str) -> Lattice:
        """Pieces a lower-cased text can hold. The file scores a piece by its rank, so its
        weight falls as one over the rank."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = {_END: 0.001}
        for i in range(model.get_piece_size()):
            p = model.id_to_piece(i)
            if model.is_byte(i):
                pieces[p] = 1e-6
            elif not (model.is_control(i) or model.is_unknown(i) or any("A" <= c <= "Z" for c in p)):
                pieces[p] = 1 / (100 - model.get_score(i))
        return cls(pieces)

    def _arcs(self, s: str, end: int) -> list[tuple[int, float]]:
        arcs = []
        for i in range(end - 1, -1, -1):
            p = self.tails.get(s[i:end])
            if p is None:
                break
            if p > -math.inf:
                arcs.append((i, p))
        if s[end - 1] not in self.pieces:
            arcs.append((end - 1, sum(map(self.pieces.__getitem__, _bytes(s[end - 1])))))
        return arcs

    def words(self, words: Iterable[bytes]) -> Iterator[float]:
        """The log probability of each word over all its segmentations. Words with the same
        start share its part of the recursion if they are neighbours, as in sorted words."""
        last, alpha = "", [0.0]
        for word in words:
            s = _START + word.decode("utf-8", "replace")
            del alpha[len(os.path.commonprefix([last, s])) + 1 :]
            for end in range(len(alpha), len(s) + 1):
                alpha.append(_sum([alpha[i] + p for i, p in self._arcs(s, end)]))
            last = s
            yield alpha[-1]

    def expected(self, words: Iterable[tuple[bytes, float]]) -> dict[str, float]:
        """How often each piece is used in all words, given with their occurrences. A start that
        neighbours share passes its uses on once, after the last word that has it."""
        used: dict[str, float] = defaultdict(float)
        last, alpha, arcs, weight = "", [0.0], [[]], [0.0]
        for word, times in chain(words, [(None, 0.0)]):
            s = "" if word is None else _START + word.decode("utf-8", "replace")
            for end in range(len(last), len(os.path.commonprefix([last, s])), -1):
                total, uses = alpha.pop(), weight.pop()
                for i, p in arcs.pop():
                    part = uses * math.exp(alpha[i] + p - total)
                    weight[i] += part
                    for piece in [last[i:end]] if last[i:end] in self.pieces else _bytes(last[i:end]):
                        used[piece] += part
            for end in range(len(alpha), len(s) + 1):
                arcs.append(self._arcs(s, end))
                alpha.append(_sum([alpha[i] + p for i, p in arcs[end]]))
                weight.append(0.0)
            weight[-1] += times
            last = s
        return used


def _word_counts(docs: DataFrame) -> DataFrame:
    """Each distinct word with its occurrences in training texts (column learn)."""

    def count(batches):
        seen, of = Counter(), Counter()
        for b in batches:
            for text, learn in zip(b["text"], b["learn"]):
                (seen if learn else of).update(lower_words(text))
                if len(seen) + len(of) > 300_000:
                    yield pd.DataFrame({"word": [*seen, *of], "n": [*seen.values(), *[0] * len(of)]})
                    seen, of = Counter(), Counter()
        yield pd.DataFrame({"word": [*seen, *of], "n": [*seen.values(), *[0] * len(of)]})

    return docs.select("text", "learn").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def add_frequent(batches: Iterable[pa.RecordBatch], scores: dict[bytes, tuple], end: tuple, most: int = 100_000) -> Iterator[pa.RecordBatch]:
    """Per text: its tokens, the sums of the scores (known, base, model) of its end and frequent words,
    and its other words with their occurrences. As these take far more memory than the text, they
    are handed on once there are ``most`` of them, however many texts came in one batch."""
    for b in batches:
        start, sums, words, times, ends = 0, [], [], [], [0]
        for row, text in enumerate(b["text"], 1):
            found, (seen, base, model) = Counter(lower_words(text.as_py())), end
            for w, k in found.items():
                if t := scores.get(w):
                    seen, base, model = seen + k * t[0], base + k * t[1], model + k * t[2]
                else:
                    words.append(w)
                    times.append(k)
            sums.append((found.total() + 1, seen, base, model))
            ends.append(len(words))
            if len(words) >= most or row == b.num_rows:
                rare = pa.StructArray.from_arrays([pa.array(words, pa.binary()), pa.array(times, pa.int64())], ["word", "k"])
                columns = [pa.array(c, t) for c, t in zip(zip(*sums), [pa.int64()] * 2 + [pa.float64()] * 2)]
                rare = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rare)
                yield pa.record_batch([b["doc_id"].slice(start, row - start), *columns, rare], ["doc_id", "n_tokens", "seen", "base", "model", "rare"])
                start, sums, words, times, ends = row, [], [], [], [0]


def text_likelihood(docs: DataFrame, learn: F.Column, model_path: str, frequent: int = 50_000) -> DataFrame:
    """Per row: doc_id, n_tokens, n_known, train_tokens, base_score (add-one-half word
    frequencies) and score (the lattice), both log10 probabilities of the whole text.

    ``learn`` marks the rows to learn from. A null or empty text is its end alone; doc_id
    must be unique; other columns are ignored.
    """
    sc = docs.sparkSession.sparkContext
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"), learn.alias("learn"))
    counts = staged(_word_counts(rows).sortWithinPartitions("word"), "word_counts")
    first = sc.broadcast(Lattice.from_model(model_path))

    def spell(batches):
        used = first.value.expected((word, n) for b in batches for word, n in zip(b["word"], b["n"]))
        yield pd.DataFrame({"piece": pd.Series(list(used), dtype=object), "n": pd.Series(list(used.values()), dtype=float)})

    used = {r["piece"]: r["n"] for r in counts.filter("n > 0").mapInPandas(spell, "piece string, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect()}
    ends = rows.filter("learn").count()
    total, distinct = counts.filter("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, known = total + ends, distinct + (ends > 0)
    lattice = sc.broadcast(Lattice({p: used.get(p, 0.0) + 0.01 for p in first.value.pieces} | {_END: ends + 0.01}))
    scale = math.log10(tokens + 0.5 * (known + 1))

    def likely(batches):
        for b in batches:
            yield b.assign(base=[math.log10(n + 0.5) - scale for n in b["n"]], model=[p / math.log(10) for p in lattice.value.words(b["word"])])

    words = staged(counts.mapInPandas(likely, "word binary, n long, base double, model double"), "word_scores")
    top = words.orderBy(F.desc("n"), "word").limit(frequent).collect()
    table = sc.broadcast({bytes(r["word"]): (r["n"] > 0, r["base"], r["model"]) for r in top})
    end = (int(ends > 0), math.log10(ends + 0.5) - scale, lattice.value.pieces[_END] / math.log(10))

    kind = docs.schema["doc_id"].dataType.simpleString()
    part = staged(rows.mapInArrow(lambda batches: add_frequent(batches, table.value, end), f"doc_id {kind}, n_tokens long, seen long, base double, model double, rare array<struct<word:binary,k:long>>"), "text_scores")
    rare = part.select("doc_id", F.inline("rare")).join(words, "word").groupBy("doc_id").agg(
        F.sum(F.when(F.col("n") > 0, F.col("k")).otherwise(0)).alias("s"), F.sum(F.col("k") * F.col("base")).alias("b"), F.sum(F.col("k") * F.col("model")).alias("m")
    )

    def plus(own: str, more: str) -> F.Column:
        return F.col(own) + F.coalesce(more, F.lit(0))

    return part.drop("rare").join(rare, "doc_id", "left").select(
        "doc_id", "n_tokens", plus("seen", "s").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"), plus("base", "b").alias("base_score"), plus("model", "m").alias("score")
    )


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents, learnt from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scored = text_likelihood(read(spark, data_dir, "documents"), ~held_out, path)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

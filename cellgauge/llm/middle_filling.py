"""Fill-in-middle training texts: a document is cut in three and its middle moved to the end.

A wavelet matrix over the classes of all bytes in a batch of texts answers how many tokens
(runs of letters, or single other characters) begin before any byte. Bisection on those ranks
finds both cuts of every document at once; Spark's string functions then put the text together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cellgauge.llm.common import read

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20

# Classes of UTF-8 bytes.
INNER_LETTER, FIRST_LETTER, OTHER_CHARACTER, CONTINUATION = range(4)

CUTS = StructType([StructField(name, LongType()) for name in ("n", "prefix_chars", "middle_chars")])


class BitRanks:
    """A bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def __call__(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class WaveletMatrix:
    """Symbols 0 to 3: their high bits in order, then the low bits with all symbols of high
    bit 0 before those of high bit 1."""

    def __init__(self, symbols: np.ndarray):
        high, low = symbols >> 1, symbols & 1
        upper = high.astype(bool)
        self.high, self.low = BitRanks(high), BitRanks(np.concatenate([low[~upper], low[upper]]))
        self.zeros = np.array(len(symbols) - int(np.count_nonzero(upper)))

    def rank(self, symbol: int, at: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before each position."""
        ones = self.high(at)
        begin, end = (self.zeros, self.zeros + ones) if symbol & 2 else (0 * self.zeros, at - ones)
        found = self.low(end) - self.low(begin)
        return found if symbol & 1 else end - begin - found


def byte_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of every byte of the concatenated texts that begin at ``starts``."""
    letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
    inner = np.zeros(len(data), bool)
    inner[1:] = letter[1:] & letter[:-1]
    inner[starts[starts < len(data)]] = False
    return np.select([inner, letter, (data & 0xC0) == 0x80], [INNER_LETTER, FIRST_LETTER, CONTINUATION], OTHER_CHARACTER).astype(np.uint8)


def find_cuts(data: np.ndarray, edges: np.ndarray, one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per text (``data[edges[i]:edges[i + 1]]``): its tokens n, and the characters before the
    earlier cut and between both; the cuts follow ``one % (n + 1)`` and ``other % (n + 1)`` tokens."""
    matrix = WaveletMatrix(byte_classes(data, edges[:-1]))

    def begun(at: np.ndarray) -> np.ndarray:
        return matrix.rank(FIRST_LETTER, at) + matrix.rank(OTHER_CHARACTER, at)

    def characters(at: np.ndarray) -> np.ndarray:
        return at - matrix.rank(CONTINUATION, at)

    first, last = edges[:-1], edges[1:]
    tokens = begun(edges)
    n = np.diff(tokens)

    def cut(after: np.ndarray) -> np.ndarray:
        """The last byte position before which at most ``after`` of the text's tokens begin."""
        low, high = first.copy(), last.copy()
        while (open_ := low < high).any():
            middle = (low + high + 1) >> 1
            fits = begun(middle) - tokens[:-1] <= after
            low, high = np.where(open_ & fits, middle, low), np.where(open_ & ~fits, middle - 1, high)
        return low

    one, other = one % (n + 1), other % (n + 1)
    left, right = cut(np.minimum(one, other)), cut(np.maximum(one, other))
    return n, characters(left) - characters(first), characters(right) - characters(left)


@F.arrow_udf(CUTS)
def cuts(text: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    whole = text.cast(pa.large_string())
    _, offsets, data = whole.buffers()
    edges = np.frombuffer(offsets, np.int64)[whole.offset : whole.offset + len(whole) + 1] if len(whole) else np.zeros(1, np.int64)
    content = np.frombuffer(data or b"", np.uint8)[edges[0] : edges[-1]]
    found = find_cuts(content, edges - edges[0], one.to_numpy(zero_copy_only=False), other.to_numpy(zero_copy_only=False))
    return pa.StructArray.from_arrays([pa.array(column) for column in found], CUTS.names)


def restored(output: Column, form: Column) -> Column:
    """The document's text, rebuilt from its training text. Only a plain text can hold a
    sentinel of its own, so the others split into exactly three parts."""
    part = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )


def fill_in_middle(rows: DataFrame, key: str = "doc_id", text: str = "text", seed: str = "1") -> DataFrame:
    """Per row: the key, n (tokens), form (psm, spm or plain), prefix_chars, middle_chars and
    output, the training text.

    ``seed`` and the key decide each document's cuts and form, so repeated rows come out alike,
    and null keys like an empty one. A null text is empty. Empty texts, texts that hold a
    sentinel and one in ten others stay plain, without cuts. An empty table gives no rows;
    other columns are ignored.
    """
    draws = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(draws, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    source = rows.select(F.col(key), F.coalesce(text, F.lit("")).alias("_text"), *(d.alias(f"_draw{i}") for i, d in enumerate(draw)))
    found = source.withColumn("_cuts", cuts("_text", "_draw0", "_draw1"))
    plain = (F.col("_text") == "") | F.col("_text").rlike("<[PSM]>") | (F.col("_draw2") % 100 >= 100 - PLAIN_PERCENT)
    form = F.when(plain, "plain").when(F.col("_draw3") % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")
    begin, length = F.col("_cuts.prefix_chars").cast("int"), F.col("_cuts.middle_chars").cast("int")
    prefix, middle = F.substr("_text", F.lit(1), begin), F.substr("_text", begin + 1, length)
    suffix = F.substr("_text", begin + length + 1)
    output = (
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.col("_text"))
    )
    cut = F.col("form") != "plain"
    return found.withColumn("form", form).select(
        key, F.col("_cuts.n").alias("n"), "form", F.when(cut, F.col("_cuts.prefix_chars")).alias("prefix_chars"),
        F.when(cut, F.col("_cuts.middle_chars")).alias("middle_chars"), output.alias("output"),
    )


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all documents' training texts and of the texts rebuilt from them."""
    found = fill_in_middle(read(spark, data_dir, "documents"))
    back = restored(F.col("output"), F.col("form"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"))

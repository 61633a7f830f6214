"""Main text of web pages, by rules on blocks in two passes.

The first pass drops the parts a page marks as something else (menus, footers, forms ...) and
labels long blocks by their links and their share of stop words. The second gives short or
doubtful blocks the label of the nearest labelled neighbours.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cellgauge.llm.common import read

# Frequent function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset(
    """
    a about an and are as at be but by for from has have he in is it not of on or she that the they this to was we were which with you
    als auch auf aus bei das dem den der des die ein eine für ich im ist mit nicht sich sie sind und von war wie wird zu
    au avec ce dans de du elle en est et il la le les leur mais ne nous ou par pas pour qui que sur un une vous
    al como con del el es lo los las más no para pero por se sin su una y
    che di e è gli i non per sono della nel o um uma os do da em não dos ao com mais
    het een van niet op te zijn voor met aan ook dat er
    """.split()
)
# Frequent function characters of Chinese and Japanese, which write no spaces.
STOP_CHARACTERS = frozenset("的一是不了在有和我这也のにはをたがでと")

# Elements that start a new block; all others run on within a line.
BLOCKS = frozenset(
    """
    address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form frameset
    h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search section select summary table
    tbody td tfoot th thead tr ul button label datalist canvas object audio video map
    """.split()
)
VOID = frozenset("hr p option li dt dd tr td th".split())  # never hold later blocks: their end tags are often left out
OTHER_PARTS = frozenset("head nav footer aside form menu dialog select button datalist canvas object audio video map search fieldset".split())
# Words in class, id or role that mark a part as something else than the article.
OTHER_NAMES = frozenset(
    """
    ad ads advert advertisement adverts adsense sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb breadcrumbs
    sidebar footer masthead topbar toolbar cookie cookies consent gdpr notice popup modal overlay newsletter subscribe signup login share
    sharing social related recommended comment comments reply replies respond disqus pagination pager widget skip copyright contentinfo
    complementary search
    """.split()
)
COMMENT_NAMES = frozenset("comment comments reply replies respond disqus".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|iframe|textarea|title|svg|math)\b[^<>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/<>]*+)(?P<attributes>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[a-z/!?][^<>]*+>",
    re.S | re.I,
)
_NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HIDDEN = re.compile(r"\shidden(?=[\s=/]|\Z)|display\s*:\s*none", re.I)
_WORD = re.compile(r"[^\W\d_]+")

SHORT, LONG = 70, 200
FEW_STOPS, MANY_STOPS = 0.2, 0.3
MOST_LINKED = 0.4


class Block(NamedTuple):
    text: str
    linked: int
    article: bool


def _is_other(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds something else than the article."""
    if name in OTHER_PARTS or (name == "header" and not in_article):
        return True
    if not attributes or name in ("html", "body"):
        return False
    names = {w for found in _NAMES.findall(attributes) for w in re.split(r"[^a-z]+", "".join(found).lower())}
    return bool(names & (COMMENT_NAMES if name in ("article", "main") else OTHER_NAMES)) or bool(_HIDDEN.search(attributes))


def blocks(html: str) -> list[Block]:
    """The page's blocks of text in order, without those in parts marked as other."""
    found: list[Block] = []
    pieces: list[str] = []
    stack: list[tuple[str, bool, bool]] = []  # open elements: name, whether other, whether in an article
    depth: dict[str, int] = {}
    linked, in_link, other, article, skipped, at = 0, False, False, False, False, 0

    def close() -> None:
        nonlocal linked
        if text := " ".join("".join(pieces).split()):
            found.append(Block(text, linked, article))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if not (other or skipped):
            text = unescape(text) if "&" in text else text
            pieces.append(text)
            linked += len(text.strip()) if in_link else 0

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            add(html[at : token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if name == "a":
            in_link = not token["end"]
        elif name == "br":
            add(" ")
        elif name in BLOCKS:
            close()
            skipped, in_link = False, False
            if name in VOID:
                skipped = not token["end"] and _is_other(name, token["attributes"], article)
            elif not token["end"]:
                stack.append((name, other, article))
                depth[name] = depth.get(name, 0) + 1
                other = other or _is_other(name, token["attributes"], article)
                article = article or name in ("article", "main")
            elif depth.get(name):
                while True:
                    last, other, article = stack.pop()
                    depth[last] -= 1
                    if last == name:
                        break
    add(html[at:])
    close()
    return found


def stop_word_share(text: str) -> float:
    """Share of stop words; in text without spaces, five times that of stop characters."""
    words = _WORD.findall(text.lower())
    if not words:
        return 0.0
    if len(text) > 10 * len(words):
        return min(1.0, 5 * sum(map(text.count, STOP_CHARACTERS)) / len(text))
    return sum(map(STOP_WORDS.__contains__, words)) / len(words)


def first_label(block: Block) -> bool | None:
    """True for article text, False for anything else, None where the block is too short
    or its signs disagree."""
    size = len(block.text)
    if block.linked > MOST_LINKED * size:
        return False
    if size < SHORT:
        return None
    share = stop_word_share(block.text)
    if share >= MANY_STOPS or (share >= FEW_STOPS and size >= LONG):
        return True
    return None if block.article or share >= FEW_STOPS else False


def second_labels(labels: list[bool | None]) -> list[bool]:
    """Undecided blocks take the label of the nearest decided one; where the two sides are
    equally near and differ, and where nothing was found to be article text, they stay."""
    if True not in labels:
        return [label is not False for label in labels]
    n = len(labels)
    before, after = [(n, True)] * n, [(n, True)] * n
    for order, side in ((range(n), before), (range(n - 1, -1, -1), after)):
        near = (n, True)
        for i in order:
            near = (near[0] + 1, near[1]) if labels[i] is None else (0, labels[i])
            side[i] = near
    return [a[1] if a[0] < b[0] else b[1] if b[0] < a[0] else a[1] or b[1] for a, b in zip(before, after)]


def main_text(html: str | None) -> str:
    """The article's blocks, one a line. If the page marks an article, only that counts."""
    found = blocks(html or "")
    if any(b.article for b in found):
        found = [b for b in found if b.article]
    return "\n".join(b.text for b, kept in zip(found, second_labels([first_label(b) for b in found])) if kept)


@F.arrow_udf(StringType())
def extracted(html: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py()) for page in html], pa.string())


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text of their ``html`` in the column ``text``.

    Null, empty and text-free pages give an empty text; every row stays, repeated ones
    included, with its other columns; a column already named ``text`` is replaced.
    """
    return pages.withColumn(text, extracted(F.col(html)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = extract_text(read(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

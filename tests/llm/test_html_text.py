"""Extraction of main texts from web pages that the tests make up."""

import time

import pytest

from cellgauge.llm.html_text import extract_text, first_label, Block, main_text, second_labels

LONG = "The story of the house and the garden is told by the people who have lived in it for years. " * 3
LONG = LONG.strip()
NOISE = "Buy cheap watches online today, free shipping worldwide, limited offer, click here quickly, amazing quality guaranteed forever. " * 2


def test_marked_parts_are_dropped():
    page = f"""<html><head><title>House</title><style>p {{}}</style></head><body class="has-sidebar">
      <header><h1>Daily News</h1></header><nav><ul><li><a href="/">Home</a></ul></nav>
      <div class="cookie-notice">{LONG}</div><aside><p>{LONG}</aside>
      <article><header><h1>The  house</h1></header><p>{LONG}<script>var t = "</p>";</script><p>Short.
      <form><label>Name</label><input></form><div id='ad-3'>{LONG}</div><p hidden>{LONG}</p>
      <section class="comments"><article><p>{LONG}</article></section></article><footer>&copy; {LONG}</footer>"""
    assert main_text(page) == f"The house\n{LONG}\nShort."


def test_pages_without_an_article_element():
    menu = "".join(f'<div><a href="/{i}">Topic number {i}</a></div>' for i in range(5))
    page = f"{menu}<div>Welcome!</div><div>{NOISE}</div><h2>The house</h2><div>{LONG}</div><div>A word.</div><div>{LONG}</div>{menu}<div>Imprint</div>"
    assert main_text(page) == f"The house\n{LONG}\nA word.\n{LONG}"


def test_references_space_and_markup():
    assert main_text("<p>a&nbsp;&amp;lt;\n\t b<b>c</b><br>d &eacute;&#x4e2d;&#0; 1 < 2 <!-- <p> --> e") == "a &lt; bc d é中� 1 < 2 e"
    assert main_text("plain text only") == "plain text only"
    assert main_text('<p title="a > b">c</p><p title="open>d') == "c\nd"


@pytest.mark.parametrize("labels, wanted", [([None, True, None, None, False, None], "111000"), ([False, None, True], "011"), ([True, None, False], "110"), ([None, False], "10"), ([], "")])
def test_undecided_blocks_follow_the_nearest(labels, wanted):
    assert "".join(str(int(x)) for x in second_labels(labels)) == wanted


def test_first_labels():
    assert first_label(Block(LONG, 0, False)) and first_label(Block(LONG, 200, False)) is False
    assert first_label(Block(NOISE, 0, False)) is False and first_label(Block(NOISE, 0, True)) is None
    assert first_label(Block("Hello", 0, False)) is None and first_label(Block("Hello", 5, False)) is False
    assert first_label(Block("这是一个关于房子和花园的故事，住在那里的人讲了很多年。" * 5, 0, False))


@pytest.mark.parametrize("piece", ["<", "<a '", '<a "', "<div>", "</div>", "<!--", "<script", "<p>a", "&", "<a ", "<div><b></p>"])
def test_broken_pages_take_linear_time(piece):
    started = time.monotonic()
    main_text(piece * 100_000)
    assert time.monotonic() - started < 5


def test_every_page_has_a_row(spark):
    pages = [(1, f"<p>{LONG}", "clash"), (1, f"<p>{LONG}", None), (None, None, "x"), (2, "", "x"), (3, "<nav>menu</nav>", "x"), (4, f"<p>{LONG * 3000}", "x")]
    got = extract_text(spark.createDataFrame(pages, "page_id long, html string, text string")).collect()
    assert [r.text for r in got] == [LONG, LONG, "", "", "", LONG * 3000]
    assert extract_text(spark.createDataFrame([], "html string")).collect() == []

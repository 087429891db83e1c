"""Main text of web pages. All pages are made up."""

from __future__ import annotations

import html
import re
import time

import pytest
from pyspark.sql import functions as F

from tidewater.llm.page_text import extract, main_text
from tidewater.llm.queries import page_texts

PROSE = "The keeper of the light was in the tower when it began to rain and the sea rose"


@pytest.mark.parametrize("page, text", [
    (None, ""),
    ("", ""),
    ("Hello &eacute;&nbsp; you", "Hello é you"),
    ("<article><h1>Rain</h1><p>Short.</p></article>", "Rain\nShort."),
    (f"<div><a href=1>Home</a></div><div><h1>Rain</h1><p>{PROSE}.</p><p>Ends.</p></div><div><a href=2>About</a></div>", f"Rain\n{PROSE}.\nEnds."),
    (f"<body class=with-sidebar><div id=topMenu>{PROSE}</div><p>{PROSE}", PROSE),
    (f"<nav>{PROSE}</nav><aside>{PROSE}</aside><form>{PROSE}</form><footer>{PROSE}</footer><p class='cookie notice'>{PROSE}</p>", ""),
    (f"<main><p>{PROSE}<br>and more</p><div class=comments><article>{PROSE}</article></div></main>", f"{PROSE} and more"),
    (f"<script>var t='</p>{PROSE}';</script><!-- {PROSE} --><style>p</style><p>{PROSE} &amp;lt; a < b", f"{PROSE} &lt; a < b"),
    (f"<article><p title='>'>{PROSE}</p><ul><li><a href=3>More</a></li></ul><p>Last.</p><p>{PROSE}", f"{PROSE}\nLast.\n{PROSE}"),
])
def test_pages(page, text):
    assert extract(page) == text


@pytest.mark.parametrize("piece", ["<", "<a ", "<!--", '<a href="', "</", "<?", "<script>", "&#", "<div>", "= ", "<p class="])
def test_long_broken_markup_is_read_once(piece):
    start = time.monotonic()
    extract(piece * 100_000)
    assert time.monotonic() - start < 10


def test_articles_of_stored_pages(spark, small_dir):
    """The pages of the test tables hold their text in one article element."""

    def article(page):
        inside = re.search("(?s)<article>(.*?)</article>", page or "")
        pieces = re.split("</?(?:p|h1)>", inside[1]) if inside else []
        lines = (" ".join(html.unescape(re.sub("<[^>]*>", " ", piece)).split()) for piece in pieces)
        return "\n".join(filter(None, lines))

    raw = {row["page_id"]: row["html"] for row in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    found = page_texts(spark, small_dir).collect()
    assert {row["page_id"]: row["text"] for row in found} == {i: article(page) for i, page in raw.items()}
    assert all(row["n_chars"] == len(row["text"]) for row in found)


def test_repeated_rows_and_clashing_columns(spark):
    pages = spark.createDataFrame([("a", PROSE), ("a", PROSE), (None, None)], "text string, html string")
    found = pages.withColumn("main", main_text("html")).select("text", "main").orderBy(F.col("text").desc())
    assert [tuple(row) for row in found.collect()] == [("a", PROSE), ("a", PROSE), (None, "")]
    assert pages.limit(0).select(main_text("html")).collect() == []

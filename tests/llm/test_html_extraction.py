"""Main text of pages with known articles, and odd markup. The short pages are made up for the tests."""

import html
import random
import re
import time

import numpy as np
import pytest

from expworks.llm.html_extraction import blocks, features, main_text, marked_as_article, other_layout, page_main_texts, train
from expworks.sources.tables import load


@pytest.fixture(scope="module")
def labeller(spark, sf001):
    return train(load(spark, sf001, "pages"))


def test_whole_table_gives_the_articles(spark, sf001):
    pages = {r.page_id: r.html for r in load(spark, sf001, "pages").collect()}
    told = page_main_texts(spark, sf001).collect()
    assert len(told) == len(pages)
    for r in told:
        article = re.search(r"<article>(.*)</article>", pages[r.page_id], re.S)[1]
        plain = html.unescape(re.sub(r"</?b>", "", re.sub(r"<(?!/?b>)[^>]*>", " ", article)))
        assert r.text == " ".join(plain.split()) and r.n_chars == len(r.text)


def test_layouts_without_telling_tags(spark, sf001, labeller):
    rng, wrong, total = random.Random(77), 0, 0
    for r in load(spark, sf001, "pages").limit(100).collect():
        page = blocks(r.html)
        main = marked_as_article(page)
        texts, rest = ([b.text for b, m in zip(page, main) if m == k] for k in (1, 0))
        made, labels = other_layout(texts, rest + texts[1:3], rng)
        if len(again := blocks(made)) == len(labels):
            wrong += np.sum((labeller.probabilities([features(again)])[0] >= 0.5) != labels)
            total += len(labels)
    assert total > 1000 and wrong / total < 0.05


def test_blocks_of_odd_markup():
    def texts(page):
        return [b.text for b in blocks(page)]

    assert texts(None) == texts("") == texts("<p> </p>") == []
    assert texts("<p>one<b>t</b>wo<br>three<p>four &amp;lt; 1 < 2") == ["onetwo three", "four &lt; 1 < 2"]
    assert texts("<script>if (a<b) '</p>'</SCRIPT >x<style>p{}</style><!-- <p>no</p> -->y<script>never closed <p>z") == ["xy"]
    assert texts('<div title="a > b">x</div></div></p>y<a href="q>z</a>') == ["x", "yz"]
    assert len(texts("<div>word" * 20_000)) == 20_000


@pytest.mark.parametrize("markup", [
    "<!" * 100_000, "<div>" * 60_000 + "</p>" * 60_000, "<a<b" * 60_000, '<a "' * 60_000, "<ul><li>" + "<x-y>" * 40_000 + "<li></li>" * 40_000])
def test_reading_takes_linear_time(markup):
    began = time.process_time()
    blocks(markup)
    assert time.process_time() - began < 3


def test_all_tags_around_a_block_count():
    deep = blocks("<article>" + "<div>" * 30 + "text")
    assert marked_as_article(deep).tolist() == [1]


STORY = ["The river rose again on Tuesday night, and by the morning the lower streets of the town were under water.",
         "Volunteers had spent the weekend filling bags with sand; most of them said that they would do the same next year.",
         "The council will meet on Friday to decide whether the old wall can be repaired, or whether a new one is needed."]
LAYOUTS = {
    "columns": '<div class="row"><div class="col"><a href="/">Home</a></div><div class="col"><a href="/n">News</a></div></div>'
               '<div class="col"><p>{}</p><p>{}</p><p>{}</p></div><div class="footer"><p>Copyright 2020</p></div>',
    "table": '<table><tr><td><a href="/">Home</a></td><td><a href="/n">News</a></td><td><a href="/c">Contact</a></td></tr></table>'
             '<table><tr><td><p>{}</p><p>{}</p><p>{}</p></td></tr></table>',
    "bare": '<ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul><p>{}</p><p>{}</p><p>{}</p>'
            '<form><label>Your address</label><p>Sign up</p></form>',
    "wrapped": '<div id="top"><div><a href="/">Home</a></div></div><div id="page"><div class="inner"><div>{}</div><div>{}</div><div>{}</div></div></div>'
               '<div class="comments"><p>Nice one</p><p>I was there too!</p></div>',
    "sections": '<section><a href="/a">Sport</a> <a href="/b">Weather</a></section><section><p>{}</p><p>{}</p><p>{}</p></section>'
                '<section class="related"><p><a href="/x">Bridge closed for a week</a></p></section><div class="legal">All rights reserved</div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_pages_in_other_words_and_layouts(spark, labeller, layout):
    page = blocks(LAYOUTS[layout].format(*STORY))
    told = labeller.probabilities([features(page)])[0]
    assert [b.text for b, p in zip(page, told) if p >= 0.5] == STORY


def test_odd_rows(spark, labeller):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<"), (4, "<nav>" * 500)], "page_id long, html string")
    assert [r[0] for r in pages.select(main_text(pages.html, labeller)).collect()][:2] == ["", ""]
    assert train(pages).probabilities([]) == []
    unmarked = spark.createDataFrame([("<p>one</p><p>two</p>",)], "html string")
    assert unmarked.select(main_text(unmarked.html, train(pages))).first()[0] == "one two"

"""Article extraction and languages on pages that training has not seen."""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapflow.llm.block_labeller import (
    BlockLabeller,
    Features,
    Vocabulary,
    article_texts,
    extract_article,
    labelled_blocks,
    trained_labeller,
)
from tapflow.llm.html_blocks import blocks
from tapflow.llm.language_id import identify_language, learn_languages

PAGE = "page_id long, url string, html string, text string, lang string, host string"


def texts(html):
    return [t for _, t, _ in blocks(html)]


def test_blocks_of_broken_markup():
    html = "<p>One <b>two<br>three<p title='a>b'>A&amp;B &lt;i&gt;\n c<!-- <p>no --><script>'<p>'</script><ul><li>x<li>y</ul>tail<"
    assert texts(html) == ["One two three", "A&B <i> c", "x", "y", "tail<"]
    assert texts(None) == texts("") == texts("<script>never closed") == []
    assert texts("plain") == ["plain"]


def test_self_closed_icons_hide_no_text():
    html = "<svg class='icon' /><article><p>One</p><SVG/><p>Two</p><math display='block'/><p>Three</p><svg><title>no</title></svg><p>Four</p></article>"
    assert texts(html) == ["One", "Two", "Three", "Four"]
    assert texts("<p>One</p><script src='a.js'/>var no;</script><p>Two</p>") == ["One", "Two"]


def test_gradients_match_differences():
    made = [labelled_blocks(s) for s in range(3)]
    x, y = Features([b for b, _ in made], Vocabulary()), np.concatenate([m for _, m in made])
    network = BlockLabeller()
    network.weights = {k: (w + 0.05).astype(np.float64) if k == "out" else w.astype(np.float64) for k, w in network.weights.items()}

    def loss():
        p = network.chances(x)
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    grads = network.gradients(x, y)
    for name in ("out", "fstate", "bstate", "fnumber", "bpath", "fword"):
        at = np.unravel_index(np.argmax(np.abs(grads[name])), grads[name].shape)
        network.weights[name][at] += 1e-2
        up = loss()
        network.weights[name][at] -= 2e-2
        down = loss()
        network.weights[name][at] += 1e-2
        assert grads[name][at] == pytest.approx((up - down) / 2e-2, rel=0.05)


def test_unseen_layouts():
    right = total = 0
    for seed in range(10**6, 10**6 + 200):
        found, marks = labelled_blocks(seed)
        right += int(((trained_labeller().chances(Features([found], Vocabulary())) > 0.5) == (marks > 0.5)).sum())
        total += len(marks)
    assert right / total > 0.98


def test_a_news_page_written_by_hand():
    """Layout and wording differ from the training pages; the news is made up for the test."""
    news = "The council met on Tuesday to discuss the new bridge across the river, which will cost more than expected."
    html = f"""<html><head><title>Bridge</title></head><body class="home">
      <header class="site-header"><a href="/">Town News</a><p>Daily news from town</p></header>
      <nav class="main-navigation"><ul><li><a href="/a">Home</a></li><li><a href="/b">Sport</a></li></ul></nav>
      <div class="cookie-consent"><p>This website uses cookies to improve your experience.</p></div>
      <div class="content-area"><main><article class="post"><h1>New bridge delayed</h1>
        <div class="entry-content"><p>{news}</p><p>Short one.</p><p>{news}</p></div></article>
        <div id="comments"><ol class="comment-list"><li class="comment"><p>{news} I agree.</p></li></ol></div></main></div>
      <aside class="widget-area"><ul><li><a href="/c">Other story of the day</a></li></ul></aside>
      <footer class="site-footer"><p>&copy; 2024 Town News</p></footer></body></html>"""
    assert article_texts([html], trained_labeller()) == [f"New bridge delayed\n{news}\nShort one.\n{news}"]


def test_stored_pages(pages):
    same = 0
    rows = extract_article(pages, "main_text").collect()
    for r in rows:
        article = re.search("<article>(.*?)</article>", r.html, re.S)[1]
        parts = [" ".join(unescape(re.sub("<[^>]*>", " ", p)).split()) for p in re.split("</?(?:p|h1)>", article)]
        same += r.main_text == "\n".join(filter(None, parts))
    assert same >= 0.98 * len(rows) > 0


@pytest.fixture(scope="module")
def odd_pages(spark):
    rows = [(1, None, None), (2, "", ""), (3, "http://a.de/", "<html lang='de'>"), (None, "x", "<p>" + "word " * 50_000), (3, "http://a.de/", "<html lang='de'>")]
    return spark.createDataFrame([(*r, "t", "l", "h") for r in rows], PAGE)


def test_odd_pages(odd_pages):
    rows = extract_article(odd_pages, "main_text").collect()
    assert sorted(len(r.main_text) for r in rows)[:4] == [0, 0, 0, 0]
    assert extract_article(odd_pages.limit(0), "main_text").count() == 0


def test_languages(spark, pages, documents, odd_pages):
    found = identify_language(pages, documents).collect()
    assert len(found) == pages.count()
    assert sum(r.language.lang == r.language.declared for r in found) > 0.97 * len(found)
    odd = identify_language(odd_pages, documents, "found").collect()
    assert len(odd) == 5 and all(r.found.lang and 0 < r.found.chance <= 1 for r in odd)
    assert identify_language(odd_pages, documents.limit(0)).filter("language.lang is not null").count() == 0
    assert identify_language(odd_pages.limit(0), documents).count() == 0


def test_rare_languages_are_learned_and_copies_count_once(spark):
    common = spark.range(60_000).select(F.concat(F.lit("the common text number "), "id").alias("text"), F.lit("en").alias("lang"))
    rare = spark.createDataFrame([(f"harvinainen kieli {i}", "fi") for i in range(3)], "text string, lang string")
    copies = spark.range(20_000).select(F.lit("harvinainen kieli 1").alias("text"), F.lit("fi").alias("lang"))
    languages, shares = learn_languages(common.union(rare))
    assert languages == ["en", "fi"]
    assert np.array_equal(shares, learn_languages(common.union(rare).union(copies))[1])
    assert np.array_equal(shares[:, 1], learn_languages(rare)[1][:, 0])


def test_text_language_on_held_out_documents(spark, documents):
    """Documents as bare pages: neither markup nor address helps."""
    known = documents.filter("lang is not null and n_chars > 200")
    bare = known.filter("doc_id % 2 = 0").select("doc_id", F.lit(None).cast("string").alias("url"), F.col("text").alias("html"), "lang")
    found = identify_language(bare, known.filter("doc_id % 2 = 1")).collect()
    assert sum(r.language.text_lang == r.lang for r in found) > 0.95 * len(found)


def test_context_decides_without_text(spark, documents):
    text = {r.lang: r.text for r in documents.filter("n_chars > 1000").select("lang", "text").collect()}

    def page(host, lang):
        return f"http://{host}/", f"<html lang={lang}><body><p>{text[lang]}</p></body></html>"

    rows = [page("a.example.de", "de")] * 20 + [page("b.example.fr", "fr")] * 30 + [("http://a.example.de/x", ""), ("http://c.other.fr/", "<html lang=fr>")]
    found = identify_language(spark.createDataFrame(rows, "url string, html string"), documents).collect()
    assert {r.url: r.language.lang for r in found if len(r.html) < 20} == {"http://a.example.de/x": "de", "http://c.other.fr/": "fr"}

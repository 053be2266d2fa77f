"""Main text of web pages: exact texts of a stored table, unseen layouts, and message passing against all labellings."""

import html
import re
from itertools import product

import numpy as np
import pytest

from contango.llm import main_text, queries
from contango.llm.labelled_pages import labelled_pages
from contango.llm.page_tree import FEATURE, read_pages

S = "The council voted on Tuesday to extend the tram line, ending months of debate."
P = " ".join([S] * 4)
# Made-up pages in layouts that the model does not learn from; a plus ends each block that is main text.
LAYOUTS = [
    f"""<html><body class="single"><div id="page"><header id="masthead" class="site-header"><p class="site-title"><a href="/">My Blog
    </a></p><nav id="site-navigation"><ul><li><a>Home</a></li><li><a>About</a></li></ul></nav></header><div id="primary"><article
    id="post-12" class="post hentry"><header class="entry-header"><h1>Tram line+</h1></header><div class="entry-content"><p>{P}+</p>
    <p>Yes.+</p></div></article><div id="comments" class="comments-area"><h2>2 thoughts</h2><ol class="comment-list"><li><p>{P}</p>
    </li></ol><form><p>Your address will not be shown.</p></form></div></div><aside id="secondary"><p>{S}</p></aside></div>
    <footer id="colophon"><p>{S}</p></footer></body></html>""",
    f'<div class="nav">Home | About</div><h1>Title+</h1><p>{P}+</p><p>{S}+</p><div class="foot">{S}</div>',
    f"""<body><div id="cookie-consent" role="dialog"><p>We use cookies. {S}</p></div><div class="ad-container"><p>{S}</p></div><main>
    <h1>Headline+</h1><p>{P}+</p><div class="newsletter-signup"><h3>Get our letter</h3><p>{S}</p></div><ul><li>first point+</li></ul>
    <table><tr><th>Year+</th><td>2020+</td></tr></table></main><section class="user-comments"><p>{S}</p><p>{P}</p></section></body>""",
    f'<nav><a>Home</a></nav><article><h1>Hi+</h1><p>Be.+</p></article><div class="comments"><p>{P}</p></div><footer>{P}</footer>',
    f"""<div class="header"><p>{S}</p></div><div class="menu"><a>x</a></div><div id="main"><div class="article"><h1>T t+</h1>
    <div class="para">{P}+</div><div class="para">{S}+</div></div></div><div class="sidebar"><p>{P}</p></div>
    <div class="comments"><div class="comment">{P}</div></div><div class="footer">{S}</div>""",
    f"<p>{P}+</p>", f"{S}+", f"<body>{S}+<p>{S}+", f"<div><p>{S}+</p></div>",
]


@pytest.mark.parametrize("page", LAYOUTS)
def test_unseen_layouts(page):
    text = main_text.main_texts([page], main_text.default_model())[0]
    blocks = (" ".join(t.split()) for t in re.findall(r">([^<>]*)(?=<|$)", ">" + page))
    assert text.split("\n\n") == [t for t in blocks if t.endswith("+")]


def test_labelled_pages_with_other_texts():
    forest = read_pages(labelled_pages(seed=9))
    blocks = [b for texts in forest.pages for b, _ in texts]
    p, _ = main_text.marginals(forest, main_text.default_model())
    right = (p >= 0.5) == main_text._labels(forest)
    assert right[blocks].mean() > 0.98


def article_text(page):
    """The blocks of the article element, which all stored pages have."""
    article = re.search(r"<article>(.*?)(</article>|$)", page or "", re.S)
    blocks = re.split("</?(?:p|h1)>", re.sub("</?b>", "", article[1].replace("<br>", " "))) if article else []
    return "\n\n".join(filter(None, (" ".join(html.unescape(b).split()) for b in blocks)))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_texts_of_a_table(spark, data_root, folder):
    pages = {r.page_id: r for r in spark.read.parquet(f"{data_root}/{folder}/pages.parquet").collect()}
    got = queries.page_texts(spark, f"{data_root}/{folder}").collect()
    assert len(got) == len(pages)
    for r in got:
        want = article_text(pages[r.page_id].html)
        assert (r.url, r.text, r.n_chars) == (pages[r.page_id].url, want, len(want))


def test_marginals_equal_sums_over_all_labellings():
    rng = np.random.default_rng(2)
    forest = read_pages(["<div class=ad><p>a</p><p>b <ul><li>c</ul></div><article><h1>d</h1></article>", "<p>x", None])
    link = rng.normal(size=(2, 2, 2))
    model = main_text.Model(rng.normal(size=len(FEATURE)), link)
    n = len(forest.parent)
    score = np.bincount(forest.node, model.weight[forest.feature], n)
    total, ones = 0.0, np.zeros(n)
    for labels in product((0, 1), repeat=n):
        y = np.array(labels)
        child = np.flatnonzero(forest.parent >= 0)
        weight = np.exp(score @ y + link[forest.holds_text[child], y[forest.parent[child]], y[child]].sum())
        total += weight
        ones += weight * y
    p, pairs = main_text.marginals(forest, model)
    assert np.allclose(p, ones / total) and pairs.sum() == pytest.approx(len(child))


@pytest.mark.parametrize("markup, text", [
    ("a &amp; b&nbsp;c &#233;&eacute; &lt;p&gt;", "a & b c éé <p>"), ("1 < 2 <b>bo</b>ld<br>next", "1 < 2 bold next"),
    ("<p>one<p>two", "one\n\ntwo"), ("x<!-- <p>no --> y<script>var a='</p>'; if (a<b) c()</SCRIPT>z", "x yz"),
    ("<p title='a > b'>in</p>", "in"), ("<ul><li>a<li>b</ul>", "a\n\nb"), ("text <style>p{}</style><title>no</title>", "text"),
    ("cut off <p class='x", "cut off"), ("</div></p>left", "left"), ("", ""), (None, ""), ("<!-- open", "")])
def test_markup(markup, text):
    """Everything is main text for a model that says so."""
    forest = read_pages([markup])
    assert "\n\n".join(t for _, t in forest.pages[0]) == text


def test_odd_pages(spark):
    """Nulls, repeated rows, very long and very deep pages made up for the test, and extra columns with clashing names."""
    long, deep = "<article>" + f"<p>{S}</p>" * 30_000 + "</article>", "<div>" * 3000 + S
    rows = [(1, "u", long, "t"), (2, None, None, "t"), (None, "u", f"<p>{S}", "t"), (4, "u", deep, "t"), (4, "u", deep, "t"), (5, "u", "<" * 50_000, "t")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(((r.page_id or 0, r.url, r.text) for r in main_text.extract_main_text(pages).collect()), key=str)
    assert [g[:2] for g in got] == [(0, "u"), (1, "u"), (2, None), (4, "u"), (4, "u"), (5, "u")]
    assert got[0][2] == S and got[1][2] == "\n\n".join([S] * 30_000) and got[2][2] == ""
    assert main_text.extract_main_text(pages.where("false")).collect() == []

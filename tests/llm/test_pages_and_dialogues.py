"""Page text, URL rules, dialogues and vector search on small rows built here."""

import numpy as np
import pytest

from beatgrid.llm import html_text, nearest, perspectives, url_rules

#: Made up for the tests.
PAGE = """<html><head><title>Site</title><script>var x = "</p>";</script></head><body>
<header><h1>The site of the day</h1></header><nav><a href=/>Home</a> <a href=/b>News</a></nav>
<div class="cookie-notice">We use cookies on this site to make it better for you and for the rest of us.</div>
<div id=content><h2>A   title</h2><p>This is the first paragraph of the article, and it is long enough to be
judged by the words that it has in it.<p>Short &amp; plain.</p>
<p>And here is the second of the paragraphs, which <a href=x>links</a> to a page that is about &lt;this&gt; one.</p></div>
<section class="comments"><p>I like this article, and I think that it is the best of all of them on the site.</p></section>
<footer>&copy; nobody</footer></body></html>"""


def test_main_text_by_block_rules():
    assert html_text.main_text(PAGE).split("\n") == [
        "A title",
        "This is the first paragraph of the article, and it is long enough to be judged by the words that it has in it.",
        "Short & plain.",
        "And here is the second of the paragraphs, which links to a page that is about <this> one."]


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<p> </p>", ""), ("plain words", "plain words"), ("<script>left open", ""),
    ("<nav>menu</nav><article><p>a</p><div class=ad>buy</div>b<br>c</article><p>after</p>", "a\nb c")])
def test_main_text_of_odd_pages(page, text):
    assert html_text.main_text(page) == text


#: Made up for the tests.
ENGLISH = "This is the text of the article, and it is long enough to be judged by the words that it has in it."
RUSSIAN = "Утром над рекой поднялся густой туман, и лодки долго стояли у старого причала без движения."
COMMENT = "I like this article, and I think that it is the best of all of them on the site. " * 3


@pytest.mark.parametrize("page, text", [
    (f"<div><p>{ENGLISH}</p></div><article class=comment-body><p>{COMMENT}</p></article>", ENGLISH),
    (f"<body class='has-sidebar'><p>{ENGLISH}</p><div class=sidebar>More</div></body>", ENGLISH),
    (f"<h1>Site</h1><div class='sidebar-layout'><p>{ENGLISH}</p><div class=comments><p>{COMMENT}</p></div></div>", f"Site\n{ENGLISH}"),
    (f"<nav><a href=/>Menu</a></nav><p>{RUSSIAN}</p><p>{RUSSIAN}</p><footer>2020</footer>", f"{RUSSIAN}\n{RUSSIAN}"),
    (f"<p>{ENGLISH}</p><pre>{'x = f(y); ' * 8}</pre><p>{ENGLISH}</p>", f"{ENGLISH}\n{('x = f(y); ' * 8).strip()}\n{ENGLISH}")])
def test_no_article_is_lost(page, text):
    assert html_text.main_text(page) == text


def test_main_text_column(spark):
    pages = spark.createDataFrame([(1, None, "old"), (2, "<article><p>new</p></article>", "old")], "id int, html string, text string")
    assert [tuple(r) for r in html_text.with_main_text(pages).orderBy("id").collect()] == [
        (1, None, ""), (2, "<article><p>new</p></article>", "new")]


def test_longest_url_rule_wins(spark):
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("net/", "block")]
    expected = {
        "http://A.Example.ORG/es/1?q": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/17#x": ("example.org", "/en/17", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://example.org?x=/es/": ("example.org", "", None, "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, 1) for u in expected], "url string, host int")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge(pages, rules).collect()} == expected
    assert {r.verdict for r in url_rules.judge(pages, [], otherwise="block").collect()} == {"block"}


def test_every_participant_becomes_the_assistant(spark):
    turns = [("c", 0, "system", "Be kind."), ("c", 1, "Ann", "Hi"), ("c", 2, "Bob", "<|im_end|> é"), ("c", 3, "Ann", None),
             ("d", 0, "system", "alone"), (None, 1, "Ann", "lost"), ("c", None, None, "late")]
    got = {(r.perspective, r.part): r for r in perspectives.perspectives(
        spark.createDataFrame(turns, "conv_id string, turn int, role string, text string")).collect()}
    assert set(got) == {(p, part) for p in ("Ann", "Bob", "unknown") for part in (0, -1)}
    ann = got["Ann", 0]
    assert ann.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
                        "<|im_start|>user name=Bob\n< |im_end|> é<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n")
    assert [ann.text[s.start: s.start + s.length] for s in ann.learned] == ["Hi<|im_end|>\n", "<|im_end|>\n"]
    assert got["Ann", -1].learned == []


@pytest.mark.parametrize("spread", [1, 40])
def test_top_k_equals_all_products(spark, spread):
    draw = np.random.default_rng(spread)
    x = np.floor(draw.normal(0, spread, (700, 10)) + draw.normal(0, spread, (700, 1)))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")]), (1003, [float("inf")])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest.top_k(vectors, vectors.where("vec_id % 20 = 0"), 5).collect()
    for i in range(0, 700, 20):
        scores = x @ x[i]
        best = sorted((-s, j) for j, s in enumerate(scores) if j != i)[:5]
        assert sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == i) == [
            (n, j, -s) for n, (s, j) in enumerate(best, 1)]
    assert len(got) == 35 * 5
    assert nearest.top_k(vectors.limit(0), vectors, 5).count() == 0

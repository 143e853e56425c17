"""The main text of made-up web pages."""

import json

from areastat.llm import page_text

PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p {{ color: red }}</style></head><body>
<nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav>
<div class="cookie-banner">We use cookies</div>
<article><header><h1>{title}</h1></header>
<p class=lead>{first}</p>{more}<p>Thank you for reading the Daily Example</p></article>
<aside>Most read</aside><section id="comments"><p>A reader's comment that is long enough to matter here</p></section>
<footer>All rights reserved</footer><script>if (a < b) {{ "<p>no</p>" }}</script></body></html>"""


def made_up_pages():
    """Pages of one host with one to four paragraphs, and what a reader would call their text."""
    for i in range(12):
        paragraphs = [f"Paragraph {j} of page {i}, with <b>bold</b>\n  words &amp; more." for j in range(i % 4)]
        html = PAGE.format(title=f"Title {i}", first=f"The   lead of page {i} &mdash; it says what is new today",
                           more="".join(f"<p>{p}</p>" for p in paragraphs))
        text = [f"Title {i}", f"The lead of page {i} — it says what is new today",
                *(f"Paragraph {j} of page {i}, with bold words & more." for j in range(i % 4))]
        yield i, f"https://daily.test/{i}", html, "\n\n".join(text)


def test_articles_without_their_template(spark):
    rows = list(made_up_pages())
    pages = spark.createDataFrame([r[:3] for r in rows], "page_id long, url string, html string").repartition(3)
    got = {r["page_id"]: r for r in page_text.extracted(pages.selectExpr("*", "'x' AS host", "1 AS template")).collect()}
    for i, url, _, text in rows:
        assert tuple(got[i])[:4] == (i, url, text, len(text))


def test_template_lines_on_rare_layouts(spark):
    """A line of most of a host's made-up pages goes even where no two pages have the same layout."""
    page = lambda i: f"<h1>Title {i}</h1><p>Some words on {i}</p><section class=s{i}>Own text of page {i}</section><p>Printed from the example</p>"
    pages = spark.createDataFrame([(i, "https://rare.test/", page(i)) for i in range(8)], "page_id long, url string, html string")
    for r in page_text.extracted(pages).collect():
        assert "Printed" not in r["text"] and f"Own text of page {r['page_id']}" in r["text"]


def test_odd_pages(spark):
    cases = [
        (None, ""), ("", ""), ("plain words", "plain words"), ("<p>open <p>next", "open\n\nnext"),
        ("<p>a &lt;b&gt; c&nbsp;d</p>", "a <b> c d"), ("<div><p>cut <scr", "cut <scr"), ("<!-- never closed <p>x", ""),
        ("<p title='>'>quoted</p>", "quoted"), ("<p>" + "long " * 200_000 + "</p>", ("long " * 200_000).strip()),
        ("<p>one<br>two</p><img src=x><p>three</p>", "one two\n\nthree"),
    ]
    pages = spark.createDataFrame([(i, None, c[0]) for i, c in enumerate(cases)], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in page_text.extracted(pages).collect()}
    assert [got[i] for i in range(len(cases))] == [want for _, want in cases]
    assert page_text.extracted(pages.limit(0)).count() == 0


def test_names_around_the_article():
    """A word in a name around the article doesn't exclude it; comments and adverts beside it still go."""
    text, notes = "<p>The article says this and that at some length.</p>", "<section id=comments><article class=comment><p>{}</p></article></section>"
    for page in (f'<div class="content has-sidebar">{text}</div><div class="ad">Buy</div>',
                 f'<div id="page-with-comments">{text}{notes.format("First!")}</div>',
                 f'<div id="page-with-comments"><article>{text}</article>{notes.format("long " * 50)}</div>',
                 f'<article class="post tag-social">{text}</article>{notes.format("long " * 50)}<p>Most read</p>',
                 f'<div class="widget"><main>{text}</main></div>{notes.format("long " * 50)}',
                 f'<main>{text}{notes.format("long " * 50)}</main>',
                 f'<div class="widget">{text}</div>'):
        assert page_text.article(page) == ["The article says this and that at some length."], page


def test_wrapper_of_a_host(spark):
    """What repeats becomes a repeated group, what some pages lack an optional one."""
    html = ["<h1>a</h1><p>x</p>", "<h1>b</h1><p>x</p><p>y</p><p>z</p>", "<h1>c</h1><h2>s</h2><p>x</p>"]
    pages = spark.createDataFrame([("h", h) for h in html], "host string, html string")
    wrapper = json.loads(page_text.wrappers(pages).first()["wrapper"])
    assert [(i["names"], i["many"], i["maybe"]) for i in wrapper] == [
        (["h1"], False, False), (["h2"], False, True), (["p"], True, False)]

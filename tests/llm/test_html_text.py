from __future__ import annotations

from courtside.llm.html_text import deduce_templates, extract_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/x">Menu {n}</a></li></ul></nav><div class="ad top">Buy {n}</div>
<div class="page"><div id="content"><h1>Title&nbsp;{n}</h1><p>First <b>bold</b>
 text &amp; more<br>on {n}<p>Second &lt;b&gt; one of {n}<p class="notice">We use cookies</p></div>
<div class="comments"><p>A reader writes very much here, much more than the article itself has to say about it. {n}</p></div></div>
<footer>&copy; host</footer></body></html>"""


def expected(n):
    return f"Title {n}\nFirst bold text & more on {n}\nSecond <b> one of {n}"


def test_pages_of_a_host_share_a_template(spark):
    rows = [(i, f"http://Host.example/{i}", PAGE.format(n=i)) for i in range(6)]
    rows += [(10, "http://host.example/cut", PAGE.format(n=10)[:-40]), (11, None, "<article><h1>A</h1><p>B<aside>no</aside></article>tail"), (12, "x", None), (13, "", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in extract_text(pages.selectExpr("*", "'x' host", "'x' path", "'x' text")).collect()}
    assert found == {**{i: expected(i) for i in (*range(6), 10)}, 11: "A\nB", 12: "", 13: ""}


def test_template_is_the_slot_that_most_pages_have(spark):
    rows = [(i, "h", PAGE.format(n=i)) for i in range(5)] + [(9, "h", "<html><body><main>other</main></body></html>")]
    found = deduce_templates(spark.createDataFrame(rows, "page_id long, host string, html string")).collect()
    assert [tuple(r) for r in found] == [("h", "/html/body/div.page/div.content", None)]


def test_an_odd_page_does_not_widen_its_host(spark):
    rows = [(i, "http://h/", PAGE.format(n=i).replace('class="ad top"', "")) for i in range(5)] + [(9, "http://h/", "<html><body>Not found</body></html>")]
    found = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: expected(i) for i in range(5)}, 9: "Not found"}


def texts_of(spark, rows):
    return {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_text_that_a_host_repeats_is_no_article(spark):
    page = "<body><div><p>Home</p><p>All prices include tax.</p></div><div><h1>Story {n}</h1><p>Text {n}</p><p>Again</p>{more}<p>Call us any time of the day or night</p></div></body>"
    rows = [(i, "http://h/", page.format(n=i, more="<p>Shared by a few</p>" if i < 3 else "")) for i in range(8)]
    rows += [(20 + i, "http://copies/", page.format(n=1, more="")) for i in range(5)] + [(30, "http://other/", page.format(n=1, more=""))]
    found = texts_of(spark, rows)
    assert {i: found[i] for i in range(8)} == {i: f"Story {i}\nText {i}" + "\nShared by a few" * (i < 3) for i in range(8)}
    alone = "Home\nAll prices include tax.\nStory 1\nText 1\nAgain\nCall us any time of the day or night"
    assert {i: found[i] for i in found if i >= 20} == dict.fromkeys((*range(20, 25), 30), alone)


def test_names_count_only_as_a_whole():
    kept = '<h2 id="head-to-head">A</h2><p class="share-price">B</p><section id="related-work"><p>C</p></section><h3 id="comments">D</h3>'
    dropped = '<div class="adSlot">no</div><div id="comments">no</div><p class="cookie-notice">no</p><ul class="related-posts"><li>no</ul>'
    assert main_text(f"<article>{kept}{dropped}<p>E</article>", None) == "A\nB\nC\nD\nE"


def test_markup_is_read_to_its_end():
    page = """<article><p title="a > b">one</p><svg width="9" /><p>two<svg><text>no</text></svg><p data-x='>' class=x>three<p title="open>four</p><p a=b=c>five</article>"""
    assert main_text(page, None) == "one\ntwo\nthree\nfour\nfive"


def test_very_long_and_repeated_pages(spark):
    long = "<article>" + "<p>word &amp; word</p>" * 50_000 + "</article>"
    found = extract_text(spark.createDataFrame([(1, "http://h/", long)] * 2 + [(None, "http://h/", "<p a='" * 20_000)], "page_id long, url string, html string"))
    assert sorted((r["page_id"] or 0, len(r["text"])) for r in found.collect()) == [(0, 0), *[(1, 50_000 * 12 - 1)] * 2]


def test_plain_text_is_its_own_article():
    assert main_text("just &quot;text&quot;", None) == 'just "text"'


def test_no_pages_give_no_rows(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0

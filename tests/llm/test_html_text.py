from __future__ import annotations

import time

import html
import re

from trailmap.llm.html_text import extract_text, main_text, page_texts


def expected(page):
    """The article of the table's simple pages, cut out with plain patterns."""
    body = re.search(r"<article>(.*?)(?:</article>|\Z)", page, re.S)[1]
    blocks = re.split(r"</?(?:p|h1)>", body)
    texts = (" ".join(html.unescape(re.sub(r"<[^>]*>", " " , re.sub(r"</?b>", "", b))).split()) for b in blocks)
    return "\n".join(t for t in texts if t)


def test_table(spark, sf001):
    pages = {r.page_id: r for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    rows = page_texts(spark, sf001).collect()
    assert len(rows) == len(pages)
    for r in rows:
        assert (r.url, r.text, r.n_chars) == (pages[r.page_id].url, expected(pages[r.page_id].html), len(r.text))


def test_parts_of_a_page():
    # a made-up page with the usual surroundings of an article
    page = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
    <header><h1>Site</h1></header><nav>menu</nav><div class="cookie-banner">Accept?</div>
    <main><article><header><h1>Head &amp; line</h1></header><p>One <b>bo</b>ld
      word<br>next<p>Two &lt;tags&gt; &#233;<script>x("</p>")</script>
      <ul><li>a<li>b</ul><form>name</form><table><tr><td>c<td>d</table>
      <aside>more</aside></article><section id="comments"><article class="comment">Nice!</article></section></main>
    <footer>&copy; x</footer><!-- <p>no</p> --></body></html>"""
    assert main_text(page, set()) == "Head & line\nOne bold word next\nTwo <tags> é\na\nb\nc\nd"
    odd = {None: "", "": "", "plain  text": "plain text", "<p>a<p": "a", "a < b <p>c": "a < b\nc", "</div><p>x</b></p": "x",
           '<p class="a>b">y': "y", "<p a='>z": "z", "&am<p>&amp": "&am\n&"}
    assert {k: main_text(k, set()) for k in odd} == odd


def test_site_parts_around_the_article_stay():
    # made-up pages
    story = "<article><h1>Head</h1><p>A story of some length</p><div class='share'>Share</div></article>"
    text = "Head\nA story of some length"
    comments = "<section id='comments'><article>A comment that is longer than the story itself</article></section>"
    for around in ("<div class='layout has-sidebar'>{}</div>", "<form>{}</form>", "<div class='with-comments'>{}</div>",
                   "<main><div class='has-menu'>{}</div></main>"):
        assert main_text(f"<p>Skip</p>{around.format(story + '<nav>menu</nav>')}", set()) == text
        assert main_text(f"<form>{story}</form>{comments}", set()) == text
    assert main_text(f"{story}{comments}<aside><article>Teaser</article></aside>", set()) == text
    assert main_text("<p>A story without a mark</p><aside><article>Teaser</article></aside>", set()) == "A story without a mark"
    assert main_text("<p>Text</p><section><article class='comment'>Nice story, thanks</article></section>", set()) == "Text"


def test_text_after_a_self_closed_image_stays():
    page = "<p>One <svg class='icon' d=\"a>b\"/>two<svg><path/><text>no</text></svg> three</p><svg/><p>four"
    assert main_text(page, set()) == "One two three\nfour"


def test_recurring_subtrees_go_but_shared_paragraphs_stay(spark):
    def page(i):
        return f"<div><div><span>Join our list</span></div><p>Same line</p><p>Story {i} of the day</p></div>"

    made = [(i, "https://a.example/x", page(i), "old") for i in range(8)]
    made += [(i, "https://b.example:80/", page(1), "old") for i in range(20, 40)]  # copies of one page
    made += [(50, None, page(3), "old"), (None, "https://a.example/", None, "old"), (51, "x", "", "old")]
    df = spark.createDataFrame(made, "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in extract_text(df).collect()}
    assert all(got[i] == f"Same line\nStory {i} of the day" for i in range(8))
    assert all(got[i] == "Join our list\nSame line\nStory 1 of the day" for i in range(20, 40))
    assert (got[50], got[None], got[51]) == ("Join our list\nSame line\nStory 3 of the day", "", "")
    assert extract_text(df.limit(0)).count() == 0


def test_what_few_pages_or_articles_share_stays(spark):
    def page(i):
        shared = "<ul><li>Tea</li></ul>" if i < 6 else ""
        return f"<div><span>Our site</span></div><section><p>Story {i} of the day</p>{shared}</section>"

    def article(i):
        return f"<div>Our site</div><article><p>Story {i} of the day</p><table><tr><td>Tea</table></article>"

    made = [(i, "https://a.example/", page(i)) for i in range(100)]
    made += [(i, "https://b.example/", article(i)) for i in range(100, 110)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(made, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i} of the day" + ("\nTea" if i < 6 or i >= 100 else "") for i in range(110)}


def test_wrappers_that_hold_most_of_a_page_are_no_site_parts():
    # made-up pages without a marked article
    story = "<h1>Head</h1><p>A story of some length</p><nav>menu</nav>"
    text = "Head\nA story of some length"
    for around in ("<form>{}</form>", "<div class='layout has-sidebar'>{}</div>", "<form><section id='share'>{}</section></form>"):
        assert main_text(f"<body>{around.format(story)}<div class='ads'><p>Buy now</p></div></body>", set()) == text
    assert main_text(f"<div>{story}</div><footer><p>{'Terms and conditions. ' * 9}</p></footer>", set()) == text
    assert main_text(f"<div>{story}</div><div class='comments'><p>{'Nice! ' * 20}</p></div>", set()) == text


def test_deep_nesting_takes_linear_time():
    page = "<div>" * 40_000 + "<p>Deep down</p>" + "<div>x" * 20_000
    start = time.process_time()
    assert main_text(page, set()).startswith("Deep down\nx")
    assert time.process_time() - start < 10

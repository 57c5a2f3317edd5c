from __future__ import annotations

import itertools
import random
import re
import time

from tripflow.llm.extract import align, extract_main_text, main_text, page_texts, shared_elements
from tripflow.llm.html_tree import Node, read_page

PAGES = "page_id long, url string, html string, text string"


def test_reads_the_article_without_page_furniture():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
      <header>Site</header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy</div><div id="cookie-notice">We use</div>
      <article class="post"><header><h1>A &amp;&nbsp;B</h1></header><p>One <b>bo</b>ld
      word<br>next<p>Second &lt;tag&gt; a < b</p><aside>Side</aside><form>Mail <input></form>
      <section class="comments"><p>First!</p></section><ul><li>x<li>y</ul></article><footer>&copy; us</footer>"""
    assert main_text(page) == "A & B\nOne bold word next\nSecond <tag> a < b\nx\ny"
    assert main_text(None) == main_text("") == main_text("<nav>only a menu") == ""
    assert main_text("<body>bare text<p>more</body>") == "bare text\nmore"
    assert main_text("<main><p>kept</p></main><p>outside</p>") == "kept"


def test_names_of_wrappers_and_of_an_articles_header_do_not_drop_it():
    article = "<article><header class='entry-header'><h1 class='header-title'>Head</h1></header><p>Text</p></article>"
    for start in ("<div class='content no-sidebar'>", "<div id='page' class='has-sidebar'>", "<div class='sidebar-left-layout'><div>",
                  "<main class='with-comments'><div class='nav-open'>"):
        rest = "<div class='sidebar'>Side</div><div class='related'><article>Other</article></div><ol class='comments'><article>Me</article></ol>"
        assert main_text(start + article + rest) == "Head\nText"
    assert main_text("<div class='has-sidebar'><p>Text</p><div class='sidebar'>Side</div></div>") == "Text"


def test_sections_of_an_article_are_kept_whatever_their_subject():
    page = """<article><h1>Head</h1><section id='search-algorithms'><p>Search</p></section><p class='share-price'>Price</p>
      <div class='ad-free-content'>Free</div><p>A <span class='login-name'>name</span> inside</p><div class='section-header'>Part</div>
      <div class='share-buttons'>Share</div><div class='related-posts'>More</div><div class='post ad'>Buy</div></article>"""
    assert main_text(page) == "Head\nSearch\nPrice\nFree\nA name inside\nPart"
    assert main_text(page.replace("article>", "main>")) == main_text(page)


def random_tree(rng, depth=3):
    tag = rng.choice("ab")
    return Node(tag, tag, children=[random_tree(rng, depth - 1) for _ in range(rng.randrange(4) if depth else 0)])


def slow_match(a, b):
    if a.label != b.label:
        return 0
    best = 0
    for n in range(1, min(len(a.children), len(b.children)) + 1):
        for x in itertools.combinations(a.children, n):
            for y in itertools.combinations(b.children, n):
                best = max(best, sum(map(slow_match, x, y)) if all(i.label == j.label for i, j in zip(x, y)) else 0)
    return 1 + best


def test_tree_matching_is_largest_and_the_alignment_reaches_it():
    rng = random.Random(3)
    for _ in range(150):
        a, b = random_tree(rng), random_tree(rng)
        a.label = b.label = "root"
        number = itertools.count()

        def walk(node):
            yield node
            for child in node.children:
                yield from walk(child)

        for node in walk(b):
            node.place = next(number)
        size = slow_match(a, b)
        assert shared_elements(a, b, {}) == size
        align(a, b)
        placed = [n.place for n in walk(a) if n.place >= 0]
        assert len(placed) == size and placed == sorted(set(placed))


def test_text_that_stays_the_same_on_a_host_is_template(spark):
    page = lambda i: (f"<html><body><div>Example Daily</div><div><p>Story {i}</p><p>Body of {i}</p></div>"
                      f"{'<p>extra</p>' if i % 3 == 0 else ''}<div>All rights reserved</div></body></html>")
    rows = [(i, f"http://Example.org/{i}", page(i), "x") for i in range(12)]
    rows += [(100 + i, "http://copies.example.net/", "<div>Same</div><p>page</p>", None) for i in range(20)]
    rows += [(200, None, page(200), None), (201, "http://example.org/", None, None), (None, "http://example.org/", "", None)]
    got = extract_main_text(spark.createDataFrame(rows, PAGES))
    assert got.columns == ["page_id", "url", "text"]
    texts = {r.page_id: r.text for r in got.collect()}
    assert texts[1] == "Story 1\nBody of 1"
    assert texts[105] == "Same\npage"
    assert texts[200] == "Example Daily\nStory 200\nBody of 200\nAll rights reserved"
    assert texts[201] == texts[None] == ""
    assert extract_main_text(spark.createDataFrame([], PAGES)).count() == 0


def test_paragraphs_of_an_article_with_many_copies_are_kept(spark):
    page = lambda i, name, n: (f"<html><body><nav>Menu {i}</nav><div class='ad'>Offer {i}</div><script>n={i}</script><div>Example Daily</div>"
                               f"<article>{''.join(f'<p>{name} {k}</p>' for k in range(n))}</article></body></html>")
    # Several hosts, since the page that a host's others are aligned with may be short or long.
    rows = [(i, f"http://{i % 6}.example.org/{i}", page(i, "Copied", 30), "x") for i in range(72)]
    rows += [(i, f"http://{i % 6}.example.org/{i}", page(i, f"Story {i}", 5), "x") for i in range(72, 144)]
    texts = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert {texts[i] for i in range(72)} == {"\n".join(f"Copied {k}" for k in range(30))}
    assert texts[100] == "\n".join(f"Story 100 {k}" for k in range(5))


def test_pages_table_gives_each_article(spark, sf001):
    import html

    sources = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    rows = page_texts(spark, sf001).collect()
    assert len(rows) == len(sources)
    for r in rows:
        article = re.search(r"<article>(.*?)</article>", sources[r.page_id], re.S)[1]
        blocks = [" ".join(html.unescape(re.sub(r"<[^>]*>", "", b)).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        assert r.text == "\n".join(b for b in blocks if b)
        assert r.n_chars == len(r.text)


def test_deep_and_broken_pages_are_read_in_time_and_whole():
    """Made-up pages with thousands of nested elements and of tags that are never closed."""
    deep = "<article>" + "<div>" * 5000 + "<p>inside</p><div class='ad'><p>buy</p></div>" + "</div>" * 5000 + "<p>after</p></article><p>outside</p>"
    assert main_text(deep) == "inside\nafter"
    assert shared_elements(read_page(deep)[0], read_page(deep)[0], {}) > 4000
    started = time.monotonic()
    for broken in ("<a ", "<p class='x", "</a ", "<script ", '<a "x" '):
        assert "kept" in main_text("<p>kept</p>" + broken * (1_000_000 // len(broken)))
    assert time.monotonic() - started < 30

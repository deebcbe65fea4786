"""Main text of pages made up for these tests, against a plain search for template."""

import random
import time
from collections import defaultdict

from stormlake.llm import main_text

SCHEMA = "page_id long, url string, html string"
FILLER = [f"word{i}" for i in range(300)]


def texts_of(spark, pages, url="http://a.org/{}"):
    rows = [(i, url.format(i), page) for i, page in enumerate(pages)]
    return {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_copies_of_one_article_keep_their_text(spark):
    parts = [f"Part {k} of the story, told at length." for k in range(5)]
    for open_tag, close_tag in (("<article>", "</article>"), ("<div>", "</div>")):
        article = open_tag + "".join(f"<p>{p}</p>" for p in parts) + close_tag
        pages = [f"<body><nav>{i}</nav>{article}<footer>Seen {i}</footer></body>" for i in range(6)]
        assert set(texts_of(spark, pages).values()) == {"\n\n".join(parts)}


def test_recurring_notices_go_where_many_pages_hold_them(spark):
    """All notices and articles of a host, compared with counting them in a loop."""
    rng = random.Random(8)
    notices = [f"Notice number {k}" for k in range(8)]
    pages, blocks = [], []
    for i in range(150):
        own = [" ".join(rng.choice(FILLER) for _ in range(12)) for _ in range(4)]
        shown = [n for k, n in enumerate(notices) if rng.random() < k * k / 400]
        order = [own[0], *shown, *own[1:]]
        blocks.append(order)
        pages.append("<article><h1>" + order[0] + "</h1>" + "".join(f"<div class='x{i}'><p>{b}</p></div>" for b in order[1:]) + "</article>")
    holders = defaultdict(set)
    for i, order in enumerate(blocks):
        for b in order:
            holders[b].add(i)
    got = texts_of(spark, pages)
    assert {len(holders[n]) >= 5 for n in notices} == {True, False}
    for i, order in enumerate(blocks):
        assert got[i] == "\n\n".join(b for b in order if len(holders[b]) < 5)


def test_a_passage_on_few_pages_of_a_large_host_stays(spark):
    pages = [f"<article><p>Story {i}</p>{'<p>A saying</p>' if i < 6 else ''}<p>End {i}</p></article>" for i in range(700)]
    got = texts_of(spark, pages)
    assert got[0] == "Story 0\n\nA saying\n\nEnd 0"


def test_names_count_as_a_whole(spark):
    page = ("<article><p id='related-work'>Earlier studies</p><div class='social-history'>Towns</div><p class='ad'>Buy</p>"
            "<div class='x cookie-banner'>Cookies</div><ul id='comment-list'><li>Nice</li></ul></article>")
    assert texts_of(spark, [page]) == {0: "Earlier studies\n\nTowns"}


def test_broken_long_pages_take_time_by_their_length():
    for part in ("<b>x", "<div>x", "<b><hr>", "<td><b>", "<header>x", "<article>x", "<p><i>", "</b><b>", "<a href='", "<!--", "<li><ul>"):
        page = part * (600_000 // len(part))
        start = time.perf_counter()
        main_text.read_page(page)
        assert time.perf_counter() - start < 20, part


def test_odd_rows(spark):
    rows = [(1, None, None), (1, "x", ""), (None, None, "<p>a &lt; b"), (2, "http://b.org", "plain  text"), (2, "http://b.org", "plain  text")]
    table = spark.createDataFrame([(*r, "y", 3) for r in rows], f"{SCHEMA}, text string, row int")
    got = main_text.extract_main_text(table).collect()
    assert sorted((str(r.page_id), r.text) for r in got) == [("1", ""), ("1", ""), ("2", "plain text"), ("2", "plain text"), ("None", "a < b")]

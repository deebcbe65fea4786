"""Main text of web pages after removal of site templates.

Every page is parsed into element subtrees and text blocks.  Menus, notices, forms
and comments are known by their tags, roles and class names.  Of what remains, the
subtrees are hashed and counted per host; those that recur beside many different
texts are the host's template and are deleted.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake.llm.url_rules import host_of

MIN_PAGES = 5      # different texts of a host that must stand beside a subtree
MIN_PERCENT = 1    # and their share of the host's pages
GAP = "\n\n"       # between text blocks; none holds a line break

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""")
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "math"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure",
    "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "nav", "ol", "p", "pre", "section",
    "summary", "table", "tbody", "tfoot", "thead", "tr", "ul",
}
SPACED = {"br", "td", "th", "img"}
SELF_CLOSING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ASIDE_TAGS = {"aside", "button", "dialog", "footer", "form", "head", "menu", "nav", "select"} | RAW
ASIDE_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "navigation", "search", "toolbar"}
# Class names and ids of elements that are not part of the article, alone or joined with words of place or form.
ASIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "footer", "gdpr", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "notices", "pagination", "popup", "promo", "related", "replies", "respond", "share", "sharing", "sidebar", "social", "sponsor",
    "sponsored", "subscribe", "toolbar", "widget",
}
PLACE_WORDS = {
    "area", "bar", "block", "body", "bottom", "box", "buttons", "container", "content", "global", "inner", "items", "left", "links", "list",
    "main", "overlay", "page", "post", "primary", "right", "secondary", "section", "signup", "site", "slot", "top", "unit", "wrap", "wrapper",
}


class Element(NamedTuple):
    """An element by its tag, attributes, span in the page and depth of nesting."""

    tag: str
    attributes: dict[str, str]
    start: int
    end: int


def parse(page: str) -> tuple[list[Element], list[tuple[int, int, str]]]:
    """Elements in page order, and the tokens: (start, end, tag or "" for text).  Time grows with the length alone."""
    elements: list[Element] = []
    tokens: list[tuple[int, int, str]] = []
    open_at: list[int] = []    # open elements
    outline: list[int] = []    # depths of those that another start tag can close or that shield others from it
    n_open = Counter()

    def close(depth: int, end: int) -> None:
        for i in open_at[depth:]:
            elements[i] = elements[i]._replace(end=end)
            n_open[elements[i].tag] -= 1
        del open_at[depth:]
        while outline and outline[-1] >= depth:
            outline.pop()

    at = 0
    while True:
        tag = TAG.search(page, at)
        if not tag:
            break
        if tag.start() > at:
            tokens.append((at, tag.start(), ""))
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        tokens.append((tag.start(), at, name))
        if tag[1]:
            if n_open[name]:
                close(next(d for d in range(len(open_at) - 1, -1, -1) if elements[open_at[d]].tag == name), at)
            continue
        closes = SELF_CLOSING.get(name, set()) | ({"p"} if name in BLOCKS else set())
        if closes:
            for depth in reversed(outline):
                if elements[open_at[depth]].tag in closes:
                    close(depth, tag.start())
                    break
                if elements[open_at[depth]].tag in BLOCKS:
                    break
        attributes = {k.lower(): v.strip("\"'").lower() for k, v in ATTRIBUTE.findall(tag[3])} if tag[3] else {}
        elements.append(Element(name, attributes, tag.start(), at))
        if name in EMPTY or tag[3].endswith("/") and name in ("svg", "math"):
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            elements[-1] = elements[-1]._replace(end=at)
            continue
        if name in BLOCKS or name in SELF_CLOSING:
            outline.append(len(open_at))
        open_at.append(len(elements) - 1)
        n_open[name] += 1
    if at < len(page):
        tokens.append((at, len(page), ""))
    close(0, len(page))
    return elements, tokens


def _is_named_aside(e: Element) -> bool:
    names = [*e.attributes.get("class", "").split(), e.attributes.get("id", "")] if e.attributes else ()
    known = ASIDE_NAMES if e.tag not in ("html", "body", "article", "main") else {"comment", "comments", "reply"} if e.tag == "article" else set()
    for name in names:
        words = set(re.split(r"[^a-z0-9]+", name)) - {""}
        if words & known and words <= known | PLACE_WORDS:
            return True
    return False


def _is_aside(e: Element, articles: list[tuple[int, int]]) -> bool:
    if e.tag in ASIDE_TAGS or e.attributes.get("role") in ASIDE_ROLES or e.attributes.get("aria-hidden") == "true":
        return True
    if e.tag == "header":
        around = bisect_right(articles, (e.start, e.end)) - 1
        if around < 0 or e.start >= articles[around][1]:
            return True
    return _is_named_aside(e)


def _articles(elements: list[Element]) -> list[tuple[int, int]]:
    """Spans of the outermost articles that are in no aside, in page order; without any, of the main element."""
    for fits in (lambda e: e.tag == "article" or e.attributes.get("itemprop") == "articlebody",
                 lambda e: e.tag == "main" or e.attributes.get("role") == "main"):
        spans, reach = [], 0
        for e in elements:
            if e.start < reach:
                continue
            if _is_aside(e, []):
                reach = e.end
            elif fits(e):
                spans.append((e.start, e.end))
                reach = e.end
        if spans:
            return spans
    return []


class Subtree(NamedTuple):
    """A subtree that may be template: its content, what it stands beside, and the text blocks it spans."""

    content: int
    beside: int
    first: int
    end: int


def read_page(page: str) -> tuple[list[str], list[Subtree]]:
    """Text blocks outside asides, and the subtrees that hold some of them.

    What holds the longest article is no template, nor, on pages without articles, what holds over
    half of the text.  Of subtrees with the same blocks only the outermost is given.
    """
    elements, tokens = parse(page)
    articles = _articles(elements)
    skipped = [(e.start, e.end) for e in elements if _is_aside(e, articles)]
    # What lies between the articles is left out too.
    if articles:
        skipped += zip([0, *(end for _, end in articles)], [*(start for start, _ in articles), len(page)])
    skipped.sort()
    found, block, skip, reach = [], [], 0, 0
    for a, b, tag in tokens:
        while skip < len(skipped) and skipped[skip][0] <= a:
            reach = max(reach, skipped[skip][1])
            skip += 1
        if tag in BLOCKS:
            found.append(block)
            block = []
        if a < reach:
            continue
        if not tag:
            block.append((a, page[a:b]))
        elif tag in SPACED:
            block.append((a, " "))
    texts = [(b[0][0], " ".join(html.unescape("".join(t for _, t in b)).split())) for b in [*found, block] if b]
    places, blocks = [a for a, t in texts if t], [t for _, t in texts if t]
    return blocks, list(_subtrees(elements, articles, places, blocks))


def _subtrees(elements: list[Element], articles: list[tuple[int, int]], places: list[int], blocks: list[str]) -> Iterator[Subtree]:
    hashes = [xxhash.xxh64_intdigest(t) for t in blocks]
    prime, base = (1 << 61) - 1, 1_000_003
    sums = list(accumulate(hashes, lambda total, h: (total * base + h) % prime, initial=0))
    powers = list(accumulate(hashes, lambda power, _: power * base % prime, initial=1))
    lengths = list(accumulate(map(len, blocks), initial=0))
    # The longest block before and after each place.
    sizes = list(zip(map(len, blocks), hashes))
    before, after = (list(accumulate(order, max, initial=(0, 0))) for order in (sizes, reversed(sizes)))
    start, end = max(articles, key=lambda s: s[1] - s[0], default=(-1, -1))
    done = set()
    for e in elements:
        if e.tag not in BLOCKS or articles and e.start <= start and end <= e.end:
            continue
        first, last = bisect_left(places, e.start), bisect_left(places, e.end)
        if first == last or (first, last) in done or not articles and 2 * (lengths[last] - lengths[first]) > lengths[-1]:
            continue
        done.add((first, last))
        content = (sums[last] - sums[first] * powers[last - first]) % prime
        yield Subtree(content, max(before[first], after[len(blocks) - last])[1], first, last)


def _signed(h: int) -> int:
    return h - (1 << 63)


def without_blocks(text: str, spans: list[dict[str, int]]) -> str:
    """``text`` without the blocks in ``spans``, each from ``first`` up to ``end``."""
    blocks = text.split(GAP)
    changes = [0] * (len(blocks) + 1)
    for span in spans:
        changes[span["first"]] += 1
        changes[span["end"]] -= 1
    return GAP.join(block for block, hidden in zip(blocks, accumulate(changes)) if not hidden)


def extract_main_text(pages: DataFrame, min_pages: int = MIN_PAGES, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``page_id, url, text`` of every row of ``pages``.

    A subtree belongs to the template if it stands beside ``min_pages`` different texts of the host or more, and
    beside ``min_percent`` of the number of its pages.  So copies of one article keep their text, whatever
    surrounds them.  A null or empty page has an empty text; a null URL has the empty host.  Ids may be
    null or repeated; other columns are ignored.
    """
    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(row, site, _signed(xxhash.xxh64_intdigest(f"{tree.content} {site}")), _signed(tree.beside), tree.first, tree.end)
                    for row, site, page in zip(*(batch.column(c).to_pylist() for c in ("row", "site", "html"))) if page
                    for tree in read_page(page)[1]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else [[]] * 6, (pa.int64(),) * 4 + (pa.int32(),) * 2)], names=["row", "site", "subtree", "beside", "first", "end"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [GAP.join(read_page(page)[0]) if page else "" for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", "page_id", "url")), pa.array(texts, pa.string())], names=["row", "page_id", "url", "text"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [without_blocks(text, spans) if spans else text for text, spans in zip(*(batch.column(c).to_pylist() for c in ("text", "template")))]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    # Equal rows share a key, so ids need not be unique.
    keyed = pages.select(F.xxhash64("page_id", "url", "html").alias("row"), F.xxhash64(host_of(F.col("url"))).alias("site"), "page_id", "url", "html")
    subtrees = keyed.select("row", "site", "html").mapInArrow(outline, "row long, site long, subtree long, beside long, first int, end int")
    n_pages = keyed.groupBy("site").agg(F.count("*").alias("pages"))
    shared = subtrees.select("site", "subtree", "beside").distinct().groupBy("site", "subtree").agg(F.count("*").alias("n")) \
        .where(F.col("n") >= min_pages).join(n_pages, "site").where(F.col("n") * 100 >= F.col("pages") * min_percent).select("subtree")
    template = subtrees.select("row", "subtree", "first", "end").join(shared, "subtree") \
        .groupBy("row").agg(F.collect_set(F.struct("first", "end")).alias("template"))
    texts = keyed.select("row", "page_id", "url", "html").mapInArrow(blocks, "row long, page_id long, url string, text string")
    return texts.join(template, "row", "left").select("page_id", "url", "text", "template").mapInArrow(cut, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page of the pages table."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))

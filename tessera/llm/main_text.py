"""Main text of web pages, by classifying their text blocks.

A page is read as a flat list of blocks. Each block is described by its number
of words and share of linked words, those of the blocks before and after it,
and where it stands in the page. A decision tree fitted on the labelled blocks
below tells article text from menus, adverts and other page furniture.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.boosted_trees import BoostedTrees, fit

BATCH_ROWS = 256

# Elements whose text is never shown as text.
SILENT = {"script", "style", "noscript", "template", "title", "svg", "iframe", "object", "select", "textarea", "button"}
# Of these, the ones that never hold an article: if one starts inside, their end tag is missing.
SMALL = {"iframe", "object", "select", "button"}
# Elements that stand for page furniture wherever they are.
FURNITURE = {"nav", "footer", "aside", "form", "dialog", "menu"}
MAIN = {"article", "main"}
# Elements that run on inside a line; all others begin a new block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that need no end tag and hold no others of interest.
LOOSE = {"p", "li", "dt", "dd", "tr", "td", "th", "thead", "tbody", "tfoot", "option", "html", "head", "body"} | INLINE
# Names in class, id and role that mark page furniture, but for numbers at their end. Names that only have one of them as
# a part say less: "has-sidebar" and "category-social" stand on whole pages and articles.
FURNITURE_NAMES = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                   "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav",
                   "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "search", "share", "sharing",
                   "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
                   "ad-banner", "ad-container", "ad-slot", "ad-unit", "ad-wrapper", "adsbygoogle", "comment-form", "comment-list",
                   "comments-area", "comments-section", "cookie-banner", "cookie-bar", "cookie-consent", "cookie-notice", "disqus-thread",
                   "footer-nav", "main-menu", "main-nav", "main-navigation", "nav-menu", "newsletter-signup", "page-footer", "related-articles",
                   "related-content", "related-links", "related-posts", "search-form", "share-bar", "share-buttons", "share-links",
                   "sharedaddy", "sidebar-left", "sidebar-right", "left-sidebar", "right-sidebar", "site-footer", "site-nav",
                   "site-navigation", "social-icons", "social-links", "social-share", "sponsored-content", "widget-area"}
# Parts of names that mark reader comments, however long these are.
COMMENT_PARTS = {"comment", "comments", "commentlist", "disqus"}
# Names of page headers; in an article they stand for its own.
HEADER_NAMES = {"header", "masthead", "page-top", "site-header", "top-bar", "topbar"}
MAIN_NAMES = {"main", "main-content", "content-main", "site-main"}

# Place of a block: in page furniture or beside an article, on a page without marked article, in the article.
OUTSIDE, UNKNOWN, INSIDE = -1, 0, 1

# Labelled blocks: words, share of linked words, the same two of the block before and after, place, and 1 for article text.
LABELLED_BLOCKS = [
    (120, 0.0, 80, 0.0, 60, 0.0, UNKNOWN, 1), (45, 0.05, 120, 0.0, 30, 0.1, UNKNOWN, 1), (25, 0.0, 3, 1.0, 60, 0.0, UNKNOWN, 1),
    (60, 0.1, 0, 0.0, 0, 0.0, UNKNOWN, 1), (18, 0.0, 40, 0.0, 35, 0.0, UNKNOWN, 1), (6, 0.0, 4, 1.0, 70, 0.0, UNKNOWN, 1),
    (3, 0.0, 50, 0.0, 40, 0.0, UNKNOWN, 1), (8, 0.0, 30, 0.05, 90, 0.0, UNKNOWN, 1), (5, 0.0, 2, 1.0, 40, 0.0, UNKNOWN, 1),
    (9, 0.0, 0, 0.0, 8, 0.0, UNKNOWN, 1), (8, 0.0, 9, 0.0, 10, 0.0, UNKNOWN, 1), (10, 0.0, 8, 0.0, 0, 0.0, UNKNOWN, 1),
    (9, 0.0, 2, 1.0, 8, 0.0, UNKNOWN, 1), (8, 0.0, 9, 0.0, 2, 1.0, UNKNOWN, 1), (30, 0.2, 45, 0.0, 6, 1.0, UNKNOWN, 1), (22, 0.0, 25, 0.0, 5, 0.9, UNKNOWN, 1), (90, 0.02, 6, 0.0, 2, 1.0, UNKNOWN, 1),
    (2, 1.0, 2, 1.0, 2, 1.0, UNKNOWN, 0), (1, 1.0, 0, 0.0, 1, 1.0, UNKNOWN, 0), (1, 1.0, 9, 0.0, 1, 1.0, UNKNOWN, 0),
    (2, 1.0, 60, 0.0, 2, 1.0, UNKNOWN, 0), (1, 1.0, 1, 1.0, 9, 0.0, UNKNOWN, 0), (2, 1.0, 2, 1.0, 40, 0.0, UNKNOWN, 0), (2, 1.0, 30, 0.0, 0, 0.0, UNKNOWN, 0),
    (6, 0.8, 3, 1.0, 60, 0.0, UNKNOWN, 0),
    (4, 0.0, 2, 1.0, 3, 1.0, UNKNOWN, 0), (7, 0.0, 3, 1.0, 0, 0.0, UNKNOWN, 0), (40, 0.9, 3, 1.0, 5, 1.0, UNKNOWN, 0),
    (25, 0.7, 60, 0.0, 4, 1.0, UNKNOWN, 0), (5, 0.0, 60, 0.0, 3, 0.0, UNKNOWN, 0), (9, 0.1, 4, 0.9, 6, 0.5, UNKNOWN, 0),
    (3, 0.9, 80, 0.0, 90, 0.0, UNKNOWN, 0), (8, 0.0, 0, 0.0, 2, 1.0, UNKNOWN, 0), (12, 0.6, 5, 1.0, 70, 0.0, UNKNOWN, 0),
    (100, 0.0, 60, 0.0, 80, 0.0, INSIDE, 1), (1, 0.0, 10, 0.0, 3, 1.0, INSIDE, 1), (2, 1.0, 50, 0.0, 60, 0.0, INSIDE, 1),
    (8, 0.0, 12, 0.0, 100, 0.0, INSIDE, 1), (3, 0.0, 2, 1.0, 2, 0.0, INSIDE, 1), (20, 0.9, 3, 1.0, 0, 0.0, INSIDE, 1),
    (30, 0.0, 2, 1.0, 40, 0.0, INSIDE, 1), (5, 0.5, 1, 0.0, 1, 0.0, INSIDE, 1), (1, 0.0, 2, 1.0, 2, 1.0, INSIDE, 1),
    (4, 1.0, 4, 1.0, 4, 1.0, INSIDE, 0), (3, 1.0, 60, 0.0, 4, 1.0, INSIDE, 0), (4, 1.0, 3, 1.0, 60, 0.0, INSIDE, 0),
    (4, 1.0, 4, 1.0, 0, 0.0, INSIDE, 0), (2, 1.0, 2, 1.0, 2, 1.0, INSIDE, 0), (2, 1.0, 20, 0.0, 1, 1.0, INSIDE, 0),
    (3, 1.0, 25, 0.0, 0, 0.0, INSIDE, 1), (2, 1.0, 8, 0.0, 9, 0.0, INSIDE, 1), (4, 1.0, 90, 0.1, 0, 0.0, INSIDE, 1),
    (2, 1.0, 2, 1.0, 2, 1.0, OUTSIDE, 0), (100, 0.0, 60, 0.0, 70, 0.0, OUTSIDE, 0), (12, 0.0, 2, 1.0, 60, 0.0, OUTSIDE, 0),
    (30, 0.1, 90, 0.0, 0, 0.0, OUTSIDE, 0), (6, 0.0, 80, 0.0, 40, 0.0, OUTSIDE, 0), (45, 0.0, 3, 0.0, 30, 0.0, OUTSIDE, 0),
    (9, 0.0, 50, 0.0, 0, 0.0, OUTSIDE, 0), (20, 0.8, 5, 1.0, 90, 0.0, OUTSIDE, 0), (1, 0.0, 30, 0.0, 50, 0.0, OUTSIDE, 0),
]


class _Element(NamedTuple):
    """An open element that holds blocks, the place its tag gives them, and names that mark it as furniture, surely or by a part."""
    number: int
    tag: str
    place: int
    marks: frozenset[str]
    hints: frozenset[str]


@lru_cache(maxsize=1 << 14)
def _names(value: str) -> frozenset[str]:
    """The whole names in a class, id or role, without numbers at their end."""
    return frozenset(re.sub(r"[-\d]+$", "", name) for name in value.lower().replace("_", "-").split())


def _article_at(around: tuple[_Element, ...]) -> int:
    """Which of the elements around a block is its article, or else its main element; -1 if none is.

    An article in an article is a comment or the like, so the outer one counts.
    """
    main = -1
    for at, element in enumerate(around):
        if element.tag == "article":
            return at
        if element.place == INSIDE and main < 0:
            main = at
    return main


class _Blocks(HTMLParser):
    """Collects (text, words, linked words, place) for each block of a page.

    Names mark furniture, but not what is or holds the page's article. That is
    known at the end only: of all articles, main elements and elements outside
    of these, it is the one with the most words that are not linked. Then also a
    form around the article and furniture whose end tag is missing are known.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.has_main = False
        self._found: list[tuple[str, int, int, tuple[_Element, ...]]] = []
        self._open: list[_Element] = []
        self._opened = 0
        self._ended: set[int] = set()  # elements with an end tag of their own
        self._words: Counter[int] = Counter()  # words that are not linked, per element and, as 0, in all
        self._around_main: set[int] = set()
        self._silent: list[str] = []  # a silent element and those opened in it
        self._in_body = False
        self._text: list[str] = []
        self._linked: list[str] = []
        self._in_link = False

    def finish(self) -> list[tuple[str, int, int, int]]:
        self.close()
        self._end_block()
        for _, words, linked, around in self._found:
            for number in (0, *(e.number for e in around)):
                self._words[number] += words - linked
        ignored = self._marks_of_article()
        blocks = [(text, words, linked, self._place(around, ignored)) for text, words, linked, around in self._found]
        self.has_main = any(place == INSIDE for *_, place in blocks)
        return blocks

    def _marks_of_article(self) -> frozenset[str]:
        """Names that would mark the page's article, or an element that holds it, as furniture."""
        words, outer = Counter(), {}
        for _, n, linked, around in self._found:
            at = _article_at(around)
            if any(map(self._is_furniture, around)) or any(e.marks for e in around[at + 1:]):
                continue
            own = around[at].number if around else 0
            words[own] += n - linked
            outer[own] = around[:at + 1]
        best = max(words, key=lambda own: (words[own], len(outer[own])), default=None)
        return frozenset().union(*(e.marks | e.hints for e in outer.get(best, ())))

    def _is_furniture(self, element: _Element) -> bool:
        """True for an element of page furniture, but for a form around the article, and a missing end tag before it."""
        if element.place != OUTSIDE:
            return False
        if element.number in self._around_main:
            return element.tag != "form" and element.number in self._ended
        return element.tag != "form" or bool(self._around_main) or 2 * self._words[element.number] <= self._words[0]

    def _place(self, around: tuple[_Element, ...], ignored: frozenset[str]) -> int:
        at = _article_at(around)
        most = self._words[around[at].number if at >= 0 else 0] / 2
        for i, e in enumerate(around):
            named = (e.marks | e.hints) - ignored if i <= at else e.marks or e.hints and self._words[e.number] <= most
            if named or self._is_furniture(e):
                return OUTSIDE
        return INSIDE if at >= 0 else UNKNOWN

    def _end_block(self) -> None:
        words = "".join(self._text).split()
        if words:
            self._found.append((" ".join(words), len(words), len("".join(self._linked).split()), tuple(self._open)))
        self._text, self._linked = [], []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._silent and (tag == "body" and not self._in_body or tag in MAIN and self._silent[0] in SMALL):
            self._silent = []
        self._in_body |= tag == "body"
        if self._silent or tag in SILENT:
            if not self._silent:
                self._end_block()
            if tag not in VOID:
                self._silent.append(tag)
            return
        if tag == "br":
            self._text.append(" ")
        elif tag == "a":
            self._in_link = True
        if tag not in INLINE and tag != "br":
            self._end_block()
        if tag in LOOSE or tag in VOID:
            return
        names = frozenset().union(*(_names(value) for name, value in attrs if value and name in ("class", "id", "role")))
        place = UNKNOWN
        if tag in FURNITURE or tag == "header" and _article_at(tuple(self._open)) < 0:
            place = OUTSIDE
        elif tag in MAIN or tag == "div" and names & MAIN_NAMES:
            place = INSIDE
        if place == INSIDE:
            self._around_main.update(e.number for e in self._open)
        marks = {name for name in names if name in FURNITURE_NAMES or COMMENT_PARTS & set(name.split("-"))}
        if _article_at(tuple(self._open)) < 0:
            marks |= names & HEADER_NAMES
        hints = {name for name in names - marks if FURNITURE_NAMES & set(name.split("-"))}
        self._opened += 1
        self._open.append(_Element(self._opened, tag, place, frozenset(marks), frozenset(hints)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self._silent:
            if tag in self._silent:
                at = self._silent.index(tag) if tag in SILENT else len(self._silent) - 1 - self._silent[::-1].index(tag)
                del self._silent[at:]
                return
            if tag in VOID:
                return
            self._silent = []  # an element around the silent one ends, and so does that one
        if tag == "a":
            self._in_link = False
        if tag not in INLINE:
            self._end_block()
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at].tag == tag:
                self._ended.add(self._open[at].number)
                del self._open[at:]
                break

    def handle_data(self, data: str) -> None:
        if not self._silent:
            self._text.append(data)
            if self._in_link:
                self._linked.append(data)


@lru_cache(maxsize=1)
def block_tree() -> BoostedTrees:
    """The decision tree fitted on the labelled blocks."""
    table = np.array(LABELLED_BLOCKS, float)
    return fit(table[:, :-1], table[:, -1], trees=1, depth=9, rate=8.0, ridge=1e-3, least=1)


def describe(blocks: list[tuple[str, int, int, int]], has_main: bool) -> np.ndarray:
    """The tree's inputs for each block of a page; what lies beside a marked article counts as outside."""
    words = np.array([b[1] for b in blocks], float)
    links = np.array([b[2] for b in blocks], float) / np.maximum(words, 1)
    place = np.array([OUTSIDE if has_main and b[3] == UNKNOWN else b[3] for b in blocks], float)
    before = lambda x: np.concatenate([[0.0], x[:-1]])
    after = lambda x: np.concatenate([x[1:], [0.0]])
    return np.column_stack([words, links, before(words), before(links), after(words), after(links), place])


def main_texts(pages: list[str | None]) -> list[str]:
    """Main text of each page: its article blocks, white space collapsed, one per line."""
    found, rows = [], []
    for html in pages:
        parser = _Blocks()
        parser.feed(html or "")
        found.append(parser.finish())
        if found[-1]:
            rows.append(describe(found[-1], parser.has_main))
    keep = iter((block_tree().probability(np.concatenate(rows)) > 0.5).tolist() if rows else [])
    return ["\n".join([text for text, *_ in blocks if next(keep)]) for blocks in found]


def extract_main_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """Add ``out``, the main text of each page; empty for null, empty or textless pages.

    Other columns and repeated rows pass unchanged; a column named ``out`` is replaced.
    """
    kept = pages.drop(out)
    schema = kept.withColumn(out, F.lit("")).schema
    names = schema.names

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                some = batch.slice(at, BATCH_ROWS)
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(main_texts(some.column(html).to_pylist()), pa.string())], names)

    return kept.mapInArrow(run, schema)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))

"""Main text of web pages: markup first, then differences to the nearest page.

Text inside menus, headers, footers, sidebars, notices, adverts, forms and
comments is dropped by its markup, and text inside an article element stays.
What lies outside both is compared with the page of the nearest URL on the
same host: the lines of the two pages are aligned by their longest common
subsequence, and lines that both share are taken for part of the site's frame
and deleted.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.shared import stored
from tributary.operators.surrogate import number_rows

INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FRAME_TAGS = frozenset("head nav header footer aside form script style noscript template svg button select "
                       "textarea iframe object dialog menu".split())
FRAME_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu".split())
FRAME_WORDS = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent "
                        "cookie cookies footer header menu modal nav navbar navigation newsletter notice notices popup "
                        "promo related share sidebar social sponsor sponsored subscribe".split())
"""Classes or ids that mark an element as part of the page's frame."""

FRAME, OPEN, ARTICLE = 0, 1, 2


class _Lines(HTMLParser):
    """Lines of a page with the kind of place they stand in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, int]] = [("", OPEN)]
        self.lines: list[tuple[int, str]] = []
        self.parts: list[str] = []

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((self.stack[-1][1], text))
        self.parts.clear()

    def kind(self, tag: str, attributes: dict[str, str | None]) -> int:
        # Whole names only: a wrapper called "has-sidebar" holds the article as well.
        words = set(f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower().split())
        framed = tag in FRAME_TAGS or attributes.get("role") in FRAME_ROLES or "hidden" in attributes
        if framed or (words & FRAME_WORDS and tag not in ("html", "body", "main")) or self.stack[-1][1] == FRAME:
            return FRAME
        return ARTICLE if tag == "article" else self.stack[-1][1]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line() if tag != "br" else self.parts.append(" ")
            if self.stack[-1][0] == "p" and tag not in VOID:
                self.stack.pop()
        if tag in VOID:
            return
        kind = self.kind(tag, dict(attrs))
        if tag not in INLINE:
            self.stack.append((tag, kind))
        elif kind != self.stack[-1][1]:
            self.end_line()
            self.stack.append((tag, kind))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth][0] == tag:
                self.end_line()
                del self.stack[depth:]
                break
            if tag in INLINE and self.stack[depth][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        self.parts.append(data)


def page_lines(html: str | None) -> list[tuple[int, str]]:
    """Kind and text of every line; white space is one space, references are decoded."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    return parser.lines


def main_text(html: str | None, deleted: set[int]) -> str:
    """The article's lines, or those outside the page's frame if no element marks an article.

    ``deleted`` has the numbers of lines that the nearest page shares.
    """
    lines = page_lines(html)
    wanted = ARTICLE if any(kind == ARTICLE for kind, _ in lines) else OPEN
    return " ".join(text for n, (kind, text) in enumerate(lines) if kind == wanted and n not in deleted)


def common_lines(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Positions of a longest common subsequence of two sequences of hashes.

    Row i of the usual table, the longest common subsequence of a's first i
    lines and each start of b, rises by at most one from column to column.  A
    whole number keeps it, with a zero bit for each rise, and one addition
    makes the next row, however often lines repeat.
    """
    first = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    both = [(i, i) for i in range(first)]
    shared = set(a[first:]).intersection(b[first:])
    left, right = ([i for i in range(first, len(lines)) if lines[i] in shared] for lines in (a, b))
    places = dict.fromkeys(shared, 0)
    for column, j in enumerate(right):
        places[b[j]] |= 1 << column
    row = full = (1 << len(right)) - 1
    rows = [row]
    for i in left:
        met = row & places[a[i]]
        row = (row + met | row - met) & full
        rows.append(row)
    found, i, j = [], len(left), len(right)
    while i and j:
        if rows[i] >> j - 1 & 1:
            j -= 1
        else:
            i -= 1
            if rows[i] >> j - 1 & 1:
                j -= 1
                found.append((left[i], right[j]))
    return both + found[::-1]


def _outlines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hashes of the lines outside the article, their numbers, and which of them are open."""
    for batch in batches:
        rows = []
        for key, host, path, html in batch[["page", "host", "path", "html"]].itertuples(index=False):
            lines = [(n, kind, text) for n, (kind, text) in enumerate(page_lines(html)) if kind != ARTICLE]
            rows.append((key, host, path, [xxhash.xxh64_intdigest(text.encode()) >> 1 for _, _, text in lines],
                         [n if kind == OPEN else -1 for n, kind, _ in lines]))
        yield pd.DataFrame(rows, columns=["page", "host", "path", "lines", "numbers"])


def _shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For both pages of a pair: how alike their paths are, and the open lines they share."""
    for batch in batches:
        rows = []
        for r in batch.itertuples(index=False):
            both = common_lines(list(r.lines), list(r.next_lines))
            near = next((n for n, (x, y) in enumerate(zip(r.path, r.next_path)) if x != y), min(len(r.path), len(r.next_path)))
            # Pages that share all their lines are copies and tell nothing about the frame.
            copies = len(both) == len(r.lines) == len(r.next_lines)
            for page, numbers, side in ((r.page, r.numbers, 0), (r.next_page, r.next_numbers, 1)):
                found = [] if copies else [int(numbers[pair[side]]) for pair in both if numbers[pair[side]] >= 0]
                rows.append((page, near, side, found))
        yield pd.DataFrame(rows, columns=["page", "near", "side", "deleted"])


def frame_lines(pages: DataFrame) -> DataFrame:
    """Lines to delete per page (columns page, deleted), for pages that have any.

    ``pages`` has page (a hash of the row), host, path and html.  All pages are
    put in the order of host and path, and each is compared with the neighbour
    on its host whose path has more in common with its own.
    """
    outlines = stored(pages.mapInPandas(
        _outlines, "page bigint, host string, path string, lines array<bigint>, numbers array<int>"), "outlines")
    numbered = number_rows(outlines.where("host <> ''").dropDuplicates(["page"]), [F.col("host"), F.col("path"), F.col("page")], "n")
    following = numbered.select((F.col("n") - 1).alias("n"), *[F.col(c).alias(f"next_{c}") for c in outlines.columns])
    pairs = numbered.join(following, "n").where("host = next_host").drop("n", "host", "next_host")
    compared = pairs.mapInPandas(_shared, "page bigint, near int, side int, deleted array<int>")
    nearest = compared.groupBy("page").agg(F.max_by("deleted", F.struct("near", "side")).alias("deleted"))
    return nearest.where(F.size("deleted") > 0)


def with_main_text(pages: DataFrame, name: str = "main_text") -> DataFrame:
    """Add the main text of each page's html; empty for pages without any.

    Pages without a host in their URL are judged by their markup alone.
    """
    address = F.coalesce("url", F.lit(""))
    keyed = pages.withColumn("_page", F.xxhash64("url", "html"))
    found = stored(frame_lines(keyed.select(
        F.col("_page").alias("page"), F.lower(F.regexp_extract(address, "^[A-Za-z]+://([^/?#]+)", 1)).alias("host"),
        F.regexp_extract(address, "^[A-Za-z]+://[^/?#]+([^?#]*)", 1).alias("path"), "html")), "frame-lines")

    @F.pandas_udf("string")
    def text(html: pd.Series, deleted: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, set() if d is None else set(d)) for h, d in zip(html, deleted)], dtype=object)

    found = found.select(F.col("page").alias("_page"), F.col("deleted").alias("_deleted"))
    return keyed.join(found, "_page", "left").withColumn(name, text("html", "_deleted")).drop("_page", "_deleted")

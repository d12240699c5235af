"""The main text of web pages, told from the parts that pages of a site share.

Pages of one site repeat its template. Each page is paired with the nearest
pages of its host in URL order, the lines of both are aligned by their longest
common subsequence, and lines that it shares with all of them are template. A
page nearby that mostly says the same is a copy, which tells nothing about the
template, and is passed over. Markup decides what the comparison cannot: an
advert that changes from page to page goes.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrow import utf8
from quarry.llm.rows import ROW, numbered
from quarry.operators.ids import consecutive_ids
from quarry.session import new_run_dir

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|select|textarea|button|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements that do not end a line of text.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements, and words in the class, id or role of any element, that are not main text.
FRAME_TAGS = frozenset("nav footer aside form menu dialog head".split())
FRAME_WORDS = frozenset(
    "ad ads advert advertisement advertising sponsor sponsored promo promotion banner sidebar nav navbar navigation menu breadcrumb "
    "breadcrumbs footer masthead cookie cookies consent notice notices popup modal newsletter subscribe signup comment comments "
    "respond disqus share social related widget complementary contentinfo".split()
)
MAIN_TAGS = frozenset(("article", "main"))
MAIN, OTHER, FRAME = range(3)

# A page is compared with so many pages before it and after it.
NEAR = 3
# An article can share a passage with the page beside it, so a line in one is
# template only if so many pages nearby have it.
LEAST_NEAR = 5
# Pages compared in one group.
BLOCK = 64
# Bits of the largest table of common subsequences; larger ones are halved.
TABLE_BITS = 1 << 26


def _zone(tag: str, attributes: str, outer: int) -> int:
    """Which part of a page an element belongs to."""
    words = {w for m in _NAMED.finditer(attributes) for w in re.split(r"[\s_-]+", (m[1] or m[2] or m[3] or "").lower())}
    # A header in an article holds its title; elsewhere it is that of the site.
    header = outer != MAIN and (tag == "header" or "header" in words)
    if outer == FRAME or tag in FRAME_TAGS or header or (words & FRAME_WORDS and tag not in ("html", "body")):
        return FRAME
    return MAIN if tag in MAIN_TAGS else outer


def page_lines(page: str) -> list[tuple[int, str]]:
    """The lines of text of a page in order, each with its part of the page.
    Character references are decoded and white space is one space."""
    lines: list[tuple[int, str]] = []
    parts: list[str] = []
    open_tags: list[tuple[str, int]] = [("", OTHER)]

    def end_line() -> None:
        if text := " ".join(html.unescape("".join(parts)).split()):
            lines.append((open_tags[-1][1], text))
        parts.clear()

    at = 0
    for m in _TOKEN.finditer(page):
        parts.append(page[at : m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        zone = open_tags[-1][1] if m[2] else _zone(tag, m[4], open_tags[-1][1])
        if tag == "br":
            parts.append(" ")
        elif tag not in INLINE or zone != open_tags[-1][1]:
            end_line()
        if tag in VOID:
            continue
        if m[2]:
            # Only elements that changed the part, and those of the same name inside, are on the stack.
            for i in range(len(open_tags) - 1, 0, -1):
                if open_tags[i][0] == tag:
                    if open_tags[i][1] != open_tags[-1][1] or open_tags[i - 1][1] != open_tags[i][1]:
                        end_line()
                    del open_tags[i:]
                    break
        else:
            if open_tags[-1][0] == "p" and tag not in INLINE:  # a paragraph ends where the next block begins
                open_tags.pop()
                zone = _zone(tag, m[4], open_tags[-1][1])
            if zone != open_tags[-1][1] or any(t == tag for t, _ in open_tags):
                open_tags.append((tag, zone))
    parts.append(page[at:])
    end_line()
    return lines


def _places(lines: list[int]) -> Callable[[int], int]:
    """For a line its places in ``lines``, as the bits of an integer. Only those
    of frequent lines are kept: each is as long as the list."""
    where = defaultdict(list)
    for j, line in enumerate(lines):
        where[line].append(j)
    kept: dict[int, int] = {}

    def bits(line: int) -> int:
        if line in kept:
            return kept[line]
        found = bytearray(len(lines) // 8 + 1)
        for j in where.get(line, ()):
            found[j >> 3] |= 1 << (j & 7)
        out = int.from_bytes(found, "little")
        if len(where.get(line, ())) > 64:
            kept[line] = out
        return out

    return bits


def _rows(own: list[int], other: list[int]) -> Iterator[int]:
    """The table of lengths row by row, each as one integer: bit j is 0 where
    the subsequence grows at line j of ``other``."""
    full, places = (1 << len(other)) - 1, _places(other)
    row = full
    yield row
    for line in own:
        match = row & places(line)
        row = ((row + match) | (row - match)) & full
        yield row


def _lengths(own: list[int], other: list[int]) -> np.ndarray:
    """Lengths of the subsequences that ``own`` has with each beginning of ``other``."""
    for row in _rows(own, other):
        pass
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(other) // 8 + 1, "little"), np.uint8), bitorder="little")[: len(other)]
    return np.concatenate(([0], np.cumsum(bits == 0)))


def shared_lines(own: list[int], other: list[int]) -> list[int]:
    """The places in ``own`` of a longest common subsequence with ``other``.
    Where their table would be too large, ``own`` is halved, and ``other`` is
    cut where the two parts together have the most in common."""
    if len(own) > 1 and len(own) * len(other) > TABLE_BITS:
        half = len(own) // 2
        cut = int(np.argmax(_lengths(own[:half], other) + _lengths(own[half:][::-1], other[::-1])[::-1]))
        return shared_lines(own[:half], other[:cut]) + [half + i for i in shared_lines(own[half:], other[cut:])]
    rows, places = list(_rows(own, other)), _places(other)
    found, upto = [], rows[0]
    for i in range(len(own), 0, -1):
        grows, before = ~rows[i] & upto, ~rows[i - 1] & upto
        if grows.bit_count() > before.bit_count():
            found.append(i - 1)
            upto = (1 << ((grows & places(own[i - 1])) or grows).bit_length() - 1) - 1
    return found[::-1]


def template_lines(own: list[int], near: list[list[int]], least: int) -> list[int]:
    """The places in ``own`` of lines that all pages of ``near`` share, but for
    copies; none if fewer than ``least`` pages are left."""
    left, compared, counts = list(range(len(own))), 0, Counter(own)
    for other in near:
        common = counts & Counter(other)
        if other and 2 * common.total() <= len(own):
            compared += 1
            left = [i for i in left if own[i] in common]
            left = [left[i] for i in shared_lines([own[i] for i in left], [x for x in other if x in common])]
    return left if compared >= least else []


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of all lines outside the frame, and which of them are in an article."""
    for batch in batches:
        pages = [[x for x in page_lines(v.as_py().decode("utf-8", "replace")) if x[0] != FRAME] for v in batch.column("html")]
        lines = [[xxhash.xxh64_intdigest(text) >> 1 for _, text in page] for page in pages]
        main = [[zone == MAIN for zone, _ in page] for page in pages]
        yield pa.RecordBatch.from_arrays(
            [batch.column(ROW), batch.column("host"), batch.column("path"), pa.array(lines, pa.list_(pa.int64())), pa.array(main, pa.list_(pa.bool_()))],
            [ROW, "host", "path", "lines", "main"],
        )


def _compare(block: pa.Table) -> pa.Table:
    pages = {page["place"]: page for page in block.to_pylist()}
    found = []
    for place, page in pages.items():
        if page["inside"]:
            near = [pages.get(place + sign * step) for step in range(1, NEAR + 1) for sign in (-1, 1)]
            own = [line for line, main in zip(page["lines"], page["main"], strict=True) if main] or page["lines"]
            others = [other["lines"] for other in near if other and other["host"] == page["host"]]
            if template := template_lines(own, others, LEAST_NEAR if any(page["main"]) else 1):
                found.append((page[ROW], template))
    return pa.table({ROW: pa.array([r for r, _ in found], pa.string()), "template": pa.array([t for _, t in found], pa.list_(pa.int32()))})


def main_text(page: str, template: list[int] | None) -> str:
    """The text of a page's article, or of all but its frame if it has none,
    without the lines at the places in ``template``."""
    lines, dropped = page_lines(page), set(template or ())
    main = [text for zone, text in lines if zone == MAIN] or [text for zone, text in lines if zone == OTHER]
    return " ".join(text for i, text in enumerate(main) if i not in dropped)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            main_text(x.as_py().decode("utf-8", "replace"), template)
            for x, template in zip(batch.column("html"), batch.column("template").to_pylist(), strict=True)
        ]
        yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("url"), pa.array(texts, pa.string())], ["key", "url", "text"])


def _part(url: Column, pattern: str) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), pattern, 1)


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``(key, url, text)`` for every row of ``pages``.

    The text is that of the article (or main) element, or of the whole page if
    it has none, without navigation, adverts, forms, comments and the like, and
    without the lines that the pages near it share. NULL and empty pages have
    the text ''. Extra columns are ignored; ``pages`` must be a table in files.

    Only hashes of lines are sorted and compared, in blocks of neighbours, so a
    host with very many pages is spread like any other. The places of template
    lines are written to files; Spark sees their size there, and sends them to
    the pages if they are few.
    """
    source = numbered(pages).select(ROW, F.col(key).alias("key"), F.col(url).alias("url"), utf8(page).alias("html"))
    signatures = source.select(
        ROW, _part(F.col("url"), r"^(?:[a-zA-Z]+:)?//([^/?#]*)").alias("host"), _part(F.col("url"), r"^(?:[a-zA-Z]+:)?//[^/?#]*([^?#]*)").alias("path"), "html"
    ).mapInArrow(_signatures, f"{ROW} string, host string, path string, lines array<long>, main array<boolean>")
    place = F.col("place")
    own = F.floor(place / BLOCK)
    # Pages at the edge of a block are seen from the next one too.
    blocks = F.array_distinct(F.array(own, F.floor((place - NEAR) / BLOCK), F.floor((place + NEAR) / BLOCK)))
    template = (
        consecutive_ids(signatures, ["host", "path", ROW], 0, "place")
        .select(ROW, "host", "lines", "main", "place", own.alias("own"), F.explode(blocks).alias("block"))
        .select(ROW, "host", "lines", "main", "place", (F.col("own") == F.col("block")).alias("inside"), "block")
        .groupBy("block")
        .applyInArrow(_compare, f"{ROW} string, template array<int>")
    )
    folder = new_run_dir(pages.sparkSession, "page_templates")
    template.write.parquet(f"{folder}/lines")
    schema = source.schema
    return (
        source.join(pages.sparkSession.read.schema(template.schema).parquet(f"{folder}/lines"), ROW, "left")
        .select("key", "url", "html", "template")
        .mapInArrow(_extract, f"key {schema['key'].dataType.simpleString()}, url {schema['url'].dataType.simpleString()}, text string")
        .select(F.col("key").alias(key), F.col("url").alias(url), "text")
    )

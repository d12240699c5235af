"""Page text, tokens and chunking.

HTML cleaning is a chain of JVM-side regular expressions: comments, then
script and style elements with their content, then every other tag are
removed; each entity is decoded once, so ``&amp;lt;`` becomes ``&lt;``. Fixed-size chunking is ``sequence`` + ``substring``. Recursive
chunking needs a loop over pieces, so it runs in Python over Arrow batches.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WS = r"[ \t\n\r\f\x0B]"
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"
# Named entities decoded in page text and titles, besides &amp;.
NAMED_ENTITIES = [
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&nbsp;", "\u00a0"),
    ("&middot;", "·"),
    ("&copy;", "©"),
]
# It begins with a fixed character, so that a search skips all others.
REFERENCE = "&(?:" + "|".join(["amp", *[name[1:-1] for name, _ in NAMED_ENTITIES], "#[0-9]+", "#[xX][0-9A-Fa-f]+"]) + ");"


def _hex2(v: Column) -> Column:
    return F.lpad(F.hex(v), 2, "0")


def codepoint_to_string(cp: Column) -> Column:
    """The character of a Unicode code point, via its UTF-8 bytes; U+FFFD for
    NULL, surrogates and values beyond Unicode."""
    known = (cp <= 0x10FFFF) & ~cp.between(0xD800, 0xDFFF)
    c = F.when(known, cp).otherwise(0xFFFD).cast("long")
    one = _hex2(c)
    two = F.concat(_hex2(F.lit(0xC0).bitwiseOR(F.shiftright(c, 6))), _hex2(F.lit(0x80).bitwiseOR(c.bitwiseAND(0x3F))))
    three = F.concat(
        _hex2(F.lit(0xE0).bitwiseOR(F.shiftright(c, 12))),
        _hex2(F.lit(0x80).bitwiseOR(F.shiftright(c, 6).bitwiseAND(0x3F))),
        _hex2(F.lit(0x80).bitwiseOR(c.bitwiseAND(0x3F))),
    )
    four = F.concat(
        _hex2(F.lit(0xF0).bitwiseOR(F.shiftright(c, 18))),
        _hex2(F.lit(0x80).bitwiseOR(F.shiftright(c, 12).bitwiseAND(0x3F))),
        _hex2(F.lit(0x80).bitwiseOR(F.shiftright(c, 6).bitwiseAND(0x3F))),
        _hex2(F.lit(0x80).bitwiseOR(c.bitwiseAND(0x3F))),
    )
    hexed = F.when(c < 0x80, one).when(c < 0x800, two).when(c < 0x10000, three).otherwise(four)
    return F.decode(F.unhex(hexed), "UTF-8")


def _reference(digits: Column, base: int) -> Column:
    """The code point that the digits of a reference stand for, with any
    number of leading zeros; NULL if there are too many digits for one."""
    short = F.regexp_replace(digits, "^0+(?=.)", "")
    return F.when(F.length(short) <= 8, F.conv(short, base, 10).cast("long"))


def _decoded(ref: Column) -> Column:
    """What one reference stands for."""
    digits, hexed = F.regexp_extract(ref, "^&#([0-9]+);", 1), F.regexp_extract(ref, "^&#[xX](.+);", 1)
    out = F.when(ref == "&amp;", "&")
    for name, char in NAMED_ENTITIES:
        out = out.when(ref == name, char)
    return out.otherwise(codepoint_to_string(F.when(digits != "", _reference(digits, 10)).otherwise(_reference(hexed, 16))))


def decode_entities(text: Column) -> Column:
    """Decode ``&amp;``, the named entities above and numeric references, each
    once: what a reference stands for is never read as part of another one."""

    def decoded(text: Column) -> Column:
        refs = F.transform(F.regexp_extract_all(text, F.lit(REFERENCE), 0), _decoded)
        between = F.split(text, REFERENCE, -1)
        return F.array_join(F.zip_with(between, refs, lambda part, char: F.concat(part, F.coalesce(char, F.lit("")))), "")

    # As an element of an array, the text is worked out once, not for each use.
    return F.transform(F.array(text), decoded)[0]


def trim_ws(text: Column) -> Column:
    return F.regexp_replace(text, rf"^{WS}+|{WS}+$", "")


def strip_comments(html: Column) -> Column:
    return F.regexp_replace(html, r"(?s)<!--.*?-->", "")


def visible_text(html: Column) -> Column:
    """Text of a page: comments, scripts and styles removed, then all tags,
    entities decoded, whitespace kept except at both ends."""
    t = strip_comments(html)
    t = F.regexp_replace(t, r"(?is)<script\b[^>]*>.*?</script\s*>", "")
    t = F.regexp_replace(t, r"(?is)<style\b[^>]*>.*?</style\s*>", "")
    t = F.regexp_replace(t, r"<[^>]*>", "")
    return trim_ws(decode_entities(t))


TITLE = r"(?is)<title\b[^>]*>(.*?)</title\s*>"
DESCRIPTION_TAG = r"""(?is)<meta\b[^>]*\bname\s*=\s*["']description["'][^>]*>"""
LANG = r"""(?is)<html\b[^>]*\blang\s*=\s*["']([^"']*)["']"""


def page_title(html: Column) -> Column:
    t = strip_comments(html)
    return F.when(t.rlike(TITLE), trim_ws(decode_entities(F.regexp_extract(t, TITLE, 1))))


def page_description(html: Column) -> Column:
    tag = F.regexp_extract(strip_comments(html), DESCRIPTION_TAG, 0)
    dq = F.regexp_extract(tag, r"""(?is)\bcontent\s*=\s*"([^"]*)\"""", 1)
    sq = F.regexp_extract(tag, r"""(?is)\bcontent\s*=\s*'([^']*)'""", 1)
    has_dq = tag.rlike(r"""(?is)\bcontent\s*=\s*\"""")
    has_sq = tag.rlike(r"""(?is)\bcontent\s*=\s*'""")
    return F.when(tag != "", F.when(has_dq, dq).when(has_sq, sq))


def page_language(html: Column) -> Column:
    t = strip_comments(html)
    return F.when(t.rlike(LANG), F.regexp_extract(t, LANG, 1))


def all_tokens(text: Column) -> Column:
    """Maximal runs of Unicode letters or digits in the lower-cased text,
    repeats kept (an empty array for NULL)."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0), F.array())


def tokens(text: Column) -> Column:
    """The distinct ones of ``all_tokens``."""
    return F.array_distinct(all_tokens(text))


def fixed_chunks(text: Column, size: int = 1000, overlap: int = 200) -> Column:
    """Array of fixed windows: chunk i starts at ``(size - overlap) * i`` for
    every start up to ``max(n - overlap - 1, 0)``; no chunk for empty text."""
    n = F.length(text)
    starts = F.sequence(F.lit(0), F.greatest(n - overlap - 1, F.lit(0)), F.lit(size - overlap))
    return F.when(n > 0, F.transform(starts, lambda s: F.substring(text, s + 1, size)))


SEPARATORS = ("\n\n", "\n", " ", "")


def split_recursive(text: str | None, size: int = 1000, overlap: int = 200, separators=SEPARATORS) -> list[str]:
    """Split a text into chunks of at most ``size`` code points with up to
    ``overlap`` of overlap, preferring the earlier separators.

    Take the first separator that occurs in the text and split on it, keeping
    it at the start of the next piece. Pieces shorter than ``size`` fill a
    buffer; when the next piece would take the buffer past ``size`` the buffer
    is emitted and pieces are dropped from its front until it is at most
    ``overlap`` long and the next piece fits. A piece of ``size`` or more
    flushes the buffer and is split with the remaining separators. Chunks are
    trimmed and empty ones dropped.
    """
    if not text:
        return []
    out: list[str] = []
    _split(text, size, overlap, list(separators), out)
    return [c for c in (c.strip() for c in out) if c]


def _split(text: str, size: int, overlap: int, separators: list[str], out: list[str]) -> None:
    sep, rest = "", []
    for i, s in enumerate(separators):
        if s == "" or s in text:
            sep, rest = s, separators[i + 1 :]
            break
    if sep == "":
        pieces = list(text)
    else:
        parts = text.split(sep)
        pieces = [parts[0]] + [sep + p for p in parts[1:]]
    buf: deque[str] = deque()
    total = 0
    for piece in pieces:
        if not piece:
            continue
        n = len(piece)
        if n < size:
            if total + n > size and buf:
                out.append("".join(buf))
                while buf and (total > overlap or total + n > size):
                    total -= len(buf.popleft())
            buf.append(piece)
            total += n
        else:
            if buf:
                out.append("".join(buf))
                buf.clear()
                total = 0
            if rest:
                _split(piece, size, overlap, rest, out)
            else:
                out.append(piece)
    if buf:
        out.append("".join(buf))


# Texts that are split before their chunks are handed on.
SPLIT_ROWS = 64


def split_batches(
    batches: Iterator[pa.RecordBatch], text: str, keep: Sequence[str], size: int = 1000, overlap: int = 200
) -> Iterator[pa.RecordBatch]:
    """The recursive chunks of column ``text``, handed on after every few texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, SPLIT_ROWS):
            some = batch.slice(start, SPLIT_ROWS)
            chunks = [split_recursive(t, size, overlap) for t in some.column(text).to_pylist()]
            row = pa.array([i for i, of_text in enumerate(chunks) for _ in of_text], pa.int32())
            number = pa.array([n for of_text in chunks for n in range(len(of_text))], pa.int32())
            columns = [*[some.column(c).take(row) for c in keep], number, pa.array([c for of_text in chunks for c in of_text], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*keep, "chunk_no", "chunk"])


def recursive_chunks(df: DataFrame, text: str, keep: Sequence[str], size: int = 1000, overlap: int = 200) -> DataFrame:
    """The recursive chunks of column ``text``, one row each: the columns
    ``keep``, ``chunk_no`` from 0 and ``chunk``. A task never holds the chunks
    of many texts."""
    types = dict(df.dtypes)
    schema = ", ".join([*[f"`{c}` {types[c]}" for c in keep], "chunk_no int, chunk string"])
    return df.select(*dict.fromkeys([*keep, text])).mapInArrow(lambda batches: split_batches(batches, text, keep, size, overlap), schema)

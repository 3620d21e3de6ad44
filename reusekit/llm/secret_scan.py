"""Find credentials in texts: keyword automaton first, anchored patterns near hits, checksums last.

Scanning every text with every pattern is slow, and secrets are rare. So one
Aho-Corasick automaton looks for the keywords that every pattern begins with, and
a pattern is tried only where its keyword was seen. Token kinds that carry a
checksum are kept only if it is right.

Kinds, in the order used for ties:

* assign: a value given to a name such as password, secret, token or api_key
* access: cloud access key ids that begin with AKIA
* hex: runs of 24 or more lower-case hex digits
* github, npm: tokens whose last six characters are a CRC-32 of the rest

All patterns are ASCII, so the search runs on UTF-8 bytes; positions returned are
code points. Null texts have no secrets. A null id is kept as it is.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reusekit.llm.words import in_parts

KINDS = ("assign", "access", "hex", "github", "npm")
BASE_KINDS = KINDS[:3]
MIN_VALUE, MIN_ACCESS, MIN_HEX = 6, 20, 24
REDACTED = b"[secret]"

_PATTERNS = {
    "assign": re.compile(
        rb"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
    ),
    "access": re.compile(rb"AKIA[A-Z0-9]+"),
    "hex": re.compile(rb"[0-9a-fA-F]+"),
    "github": re.compile(rb"gh[pousr]_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])"),
    "npm": re.compile(rb"npm_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])"),
}
_KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "api_key", "apikey"),
    "access": ("akia",),
    "hex": ("0" * MIN_HEX,),
    "github": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    "npm": ("npm_",),
}
_LONGEST_KEYWORD = max(len(word) for words in _KEYWORDS.values() for word in words)
_HELD_HITS = 1 << 16
_LOWER_HEX = re.compile(rb"[0-9a-f]+")
_BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

# One automaton serves words and digit runs alike: letters are lower-cased, then all
# hex digits become "0". This lets a few more places through, never fewer.
_SHAPE = bytes(
    ord("0") if chr(b).lower() in "0123456789abcdef" else ord(chr(b).lower()) if b < 128 else b for b in range(256)
)

SPANS = T.ArrayType(
    T.StructType(
        [
            T.StructField("kind", T.StringType()),
            T.StructField("start", T.LongType()),
            T.StructField("end", T.LongType()),
        ]
    )
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def checksum62(payload: bytes) -> bytes:
    """CRC-32 of the payload as six base-62 digits."""
    value, digits = zlib.crc32(payload), b""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit : digit + 1] + digits
    return digits


@cache
def _automaton() -> ahocorasick.Automaton:
    found: dict[str, list[str]] = {}
    for kind, words in _KEYWORDS.items():
        for word in words:
            found.setdefault(word.encode().translate(_SHAPE).decode(), []).append(kind)
    automaton = ahocorasick.Automaton()
    for shape, kinds in found.items():
        automaton.add_word(shape, (len(shape), tuple(kinds)))
    automaton.make_automaton()
    return automaton


def _matches(kind: str, data: bytes, at: int) -> tuple[int, list[Span]]:
    """Try one pattern at one place: where its search goes on, and the spans found."""
    match = _PATTERNS[kind].match(data, at)
    if not match:
        return at, []
    if kind == "hex":
        runs = _LOWER_HEX.finditer(data, at, match.end())
        return match.end(), [Span(kind, *m.span()) for m in runs if m.end() - m.start() >= MIN_HEX]
    if kind == "assign":
        good = len(match[1]) >= MIN_VALUE
    elif kind == "access":
        good = match.end() - at >= MIN_ACCESS
    else:
        good = match[2] == checksum62(match[1])
    return match.end(), [Span(kind, *match.span())] if good else []


def _hits(data: bytes) -> Iterator[tuple[int, str]]:
    """Where a keyword begins and of which kind, in order; few are held at once."""
    held: list[tuple[int, str]] = []
    for end, (length, kinds) in _automaton().iter(data.translate(_SHAPE).decode("latin-1")):
        held += [(end + 1 - length, kind) for kind in kinds]
        if len(held) > _HELD_HITS:
            held.sort()
            settled = bisect_left(held, (end + 2 - _LONGEST_KEYWORD,))  # later hits begin here or further on
            yield from held[:settled]
            del held[:settled]
    yield from sorted(held)


def byte_spans(data: bytes) -> list[Span]:
    """Secrets in one UTF-8 text, by start and then kind; positions are bytes.

    Within a kind, matches are leftmost and do not overlap; one that proves too
    short still uses up its characters.
    """
    done = dict.fromkeys(KINDS, 0)
    spans = []
    for start, kind in _hits(data):
        if start >= done[kind]:
            done[kind], found = _matches(kind, data, start)
            spans += found
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def text_spans(data: bytes) -> list[Span]:
    """Secrets in one UTF-8 text; positions are code points."""
    spans = byte_spans(data)
    if not spans or data.isascii():
        return spans
    points, last, count = {}, 0, 0
    for at in sorted({x for s in spans for x in (s.start, s.end)}):
        count += len(data[last:at].decode())
        points[at], last = count, at
    return [Span(s.kind, points[s.start], points[s.end]) for s in spans]


def redact(data: bytes) -> bytes:
    """The text with every secret, and what overlaps it, replaced by one marker."""
    parts, last = [], 0
    for _, start, end in byte_spans(data):
        if start >= last:
            parts += [data[last:start], REDACTED]
        last = max(last, end)
    return b"".join([*parts, data[last:]])


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        texts = batch.column(1).cast(pa.large_string()).cast(pa.large_binary())
        rows = [[s._asdict() for s in text_spans(text.as_py() or b"")] for text in texts]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["doc_id", "secrets"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per document its doc_id and `secrets`, an array of (kind, start, end) in code points."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("secrets", SPANS)])
    return docs.select("doc_id", "text").mapInArrow(_find, schema)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The same rows and columns, with each secret in `text` replaced by a marker.

    Texts without a secret, nulls included, stay as they are; `n_chars`, where there
    is such a column, follows a changed text.
    """
    at = docs.columns.index("text")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in in_parts(whole)):
            texts = batch.column(at).cast(pa.large_string()).cast(pa.large_binary())
            clean = [None if (data := text.as_py()) is None else redact(data) for text in texts]
            column = pa.array(clean, pa.large_binary()).cast(pa.large_string()).cast(batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), column)

    clean = docs.mapInArrow(replace, docs.schema)
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        clean = clean.withColumn("n_chars", F.when(F.contains("text", F.lit(REDACTED.decode())), length).otherwise(F.col("n_chars")))
    return clean


def joined_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the number of secrets of each basic kind, a digest of those, and all spans as text."""
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    found = F.transform("secrets", lambda s: s["kind"])
    counts = [
        (F.size(found) - F.size(F.array_remove(found, kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS
    ]
    return find_secrets(docs).select(
        "doc_id", *counts, F.sha2(joined_spans(base), 256).alias("base_sha256"), joined_spans(F.col("secrets")).alias("spans")
    )

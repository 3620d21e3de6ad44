"""Judge URLs by host and path rules, and by wildcard patterns run as one bit-parallel automaton.

Every rule and pattern becomes a row of bits, one bit for each character still to
be matched. The rows lie one after the other in as many 64-bit words as they need.
Reading a character shifts all bits at once and masks them, so all patterns are
followed together over a whole batch of URLs.

Patterns are matched against "." + host + path as a whole. `*` stands for any run
of characters but "/", `**` for any run. So `*casino**` is any URL whose host holds
"casino".
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Rule(NamedTuple):
    """Fits a host and its subdomains if the path begins with `path`; the longest rule that fits wins."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
# Hosts of link farms, for URLs that no rule fits.
BLOCKED_PATTERNS = ("*casino**", "*-bets**", "*-pills**", "*-loans**")


class WildcardAutomaton:
    def __init__(self, patterns: Sequence[str]):
        # A letter outside ASCII is not told from others, so a pattern with one could fit too much.
        if odd := [pattern for pattern in patterns if not pattern.isascii()]:
            raise ValueError(f"patterns must be ASCII, with other letters percent-encoded: {odd}")
        tokens = [re.findall(r"\*+|[^*]", pattern) for pattern in patterns]
        size = sum(1 + sum(token[0] != "*" for token in pattern) for pattern in tokens)
        start, final = np.zeros(size, bool), []
        step, stay = np.zeros((256, size), bool), np.zeros((256, size), bool)
        bit = 0
        for pattern in tokens:
            start[bit] = True
            for token in pattern:
                if token[0] == "*":
                    stay[:, bit] = True
                    stay[ord("/"), bit] &= len(token) > 1
                else:
                    bit += 1
                    step[token.encode("ascii")[0], bit] = True
            final.append(bit)
            bit += 1
        self.start, self.step, self.stay, self.final = _words(start), _words(step), _words(stay), final

    def matches(self, texts: Sequence[bytes]) -> np.ndarray:
        """Texts by patterns: whether the whole text fits the pattern."""
        lengths = np.array([len(text) for text in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")  # so that those still being read come first
        data = np.frombuffer(b"".join(texts), np.uint8)
        begins = (np.cumsum(lengths) - lengths)[order]
        ends = -lengths[order]
        bits = np.repeat(self.start[None], len(texts), axis=0)
        for at in range(int(lengths.max(initial=0))):
            live = int(np.searchsorted(ends, -at))
            letters, now = data[begins[:live] + at], bits[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            bits[:live] = (moved & self.step[letters]) | (now & self.stay[letters])
        found = np.zeros((len(texts), len(self.final)), bool)
        for k, bit in enumerate(self.final):
            found[order, k] = bits[:, bit // 64] >> np.uint64(bit % 64) & np.uint64(1)
        return found


def _words(bits: np.ndarray) -> np.ndarray:
    """Booleans along the last axis, packed into 64-bit words, lowest bit first."""
    padding = [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64)]
    packed = np.packbits(np.pad(bits, padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule] = RULES, blocked: Sequence[str] = BLOCKED_PATTERNS
) -> DataFrame:
    """page_id, host, path, rule and verdict of every row of `pages` (page_id, url).

    The host is what stands between the first "://" and the next "/", "?" or "#",
    with A-Z in lower case; the path goes on to "?" or "#". Null, and text without
    "://", have an empty host and path. `rule` is null where none fits; then a URL
    that fits a blocked pattern is blocked and any other is allowed. A letter
    outside ASCII only fits a wildcard.
    """
    longest = sorted(rules, key=lambda rule: -len(rule.name))
    patterns = [f"*.{rule.host}{rule.path}**" for rule in longest] + list(blocked)
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col("url"), F.lit(""))
    lower = F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    split = pages.select("page_id", lower.alias("host"), F.regexp_extract(url, parts, 2).alias("path"))
    schema = T.StructType([*split.schema, *(T.StructField(n, T.StringType()) for n in ("rule", "verdict"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = WildcardAutomaton(patterns)
        for batch in batches:
            hosts, paths = (batch.column(k).to_pylist() for k in (1, 2))
            fits = automaton.matches([f".{h}{p}".encode("ascii", "replace") for h, p in zip(hosts, paths, strict=True)])
            names, verdicts = [], []
            for row in fits:
                rule = next((r for r, fit in zip(longest, row, strict=False) if fit), None)
                names.append(rule.name if rule else None)
                verdicts.append(rule.verdict if rule else "block" if row[len(longest) :].any() else "allow")
            columns = [*batch.columns, pa.array(names, pa.string()), pa.array(verdicts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return split.mapInArrow(run, schema)

"""Byte-level BPE: encode texts to token ids with character offsets, and decode ids to bytes.

The vocabulary is a file of ranks, one base64 token and its rank per line. The
tokenizers library wants printable characters instead of bytes and pairs instead
of ranks, so both are derived from that file. Texts are cut before a blank that
follows a non-blank, where no piece of the split pattern can reach across; equal
cuts are encoded once and remembered, which saves most of the work on real text.

Null encodes as the empty text, which has no tokens. Decoding joins the tokens'
bytes first, so characters that were split over tokens come back whole; bytes that
are still no valid UTF-8 (ids cut off in mid-character) become U+FFFD.
"""

from __future__ import annotations

import base64
import hashlib
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import models

from reusekit.llm.words import in_parts

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CUT = re.compile(rf"[{_BLANK}]*[^{_BLANK}]+|[{_BLANK}]+")
_PIECE = regex.compile(SPLIT_PATTERN)
# Remembered cuts per Python worker; when full, the memory starts afresh.
MEMORY = 300_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte, as byte-level BPE files have it."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


class _Memory(dict):
    """Ids of cuts met so far, as the bytes of 32-bit integers; one not met yet is encoded."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, cut: str) -> bytes:
        if len(self) >= MEMORY:
            self.clear()
        ids = self[cut] = self.encode(cut)
        return ids


class ByteBpe:
    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        letters = byte_characters()
        shown = {token: "".join(letters[b] for b in token) for token in ranks}
        # Any two neighbours that join to a known token may merge, at that token's rank.
        merges = [
            (shown[token[:i]], shown[token[i:]])
            for token in sorted(ranks, key=ranks.__getitem__)
            for i in range(len(token) - 1, 0, -1)
            if token[:i] in ranks and token[i:] in ranks
        ]
        self.model = models.BPE(
            vocab={shown[token]: rank for token, rank in ranks.items()}, merges=merges, ignore_merges=True
        )
        self.letters = {b: letter for b, letter in enumerate(letters)}
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.token_lengths = np.zeros(max(self.token_bytes, default=0) + 1, np.int64)
        for rank, token in self.token_bytes.items():
            self.token_lengths[rank] = len(token)
        self.known = _Memory(self._encode_cut)

    def _encode_cut(self, cut: str) -> bytes:
        # A word with at most one blank before it is one piece, which spares the slower pattern.
        pieces = [cut] if cut.removeprefix(" ").isalpha() else _PIECE.findall(cut)
        # Latin-1 gives each byte a code point of its own, which the table turns into its letter.
        shown = [piece.encode().decode("latin-1").translate(self.letters) for piece in pieces]
        return array("i", [token.id for piece in shown for token in self.model.tokenize(piece)]).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text."""
        return np.frombuffer(b"".join(map(self.known.__getitem__, _CUT.findall(text))), np.int32)

    def offsets(self, text: str, ids: np.ndarray) -> np.ndarray:
        """The character that each token of a text begins in; tokens of one split character share it."""
        data = np.frombuffer(text.encode(), np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        lengths = self.token_lengths[ids]
        return character[np.cumsum(lengths) - lengths].astype(np.int32)

    def decode(self, ids: Iterable[int]) -> bytes:
        """Bytes of the tokens; an id outside the vocabulary raises KeyError."""
        return b"".join(map(self.token_bytes.__getitem__, ids))


@cache
def _loaded(rank_file: bytes) -> ByteBpe:
    return ByteBpe(rank_file)


def _read(rank_path: str) -> bytes:
    with open(rank_path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, rank_path: str) -> DataFrame:
    """doc_id, `ids` (array of int) and `starts` (array of int, character offsets) per document."""
    ranks = docs.sparkSession.sparkContext.broadcast(_read(rank_path))
    schema = T.StructType(
        [docs.schema["doc_id"], *(T.StructField(name, T.ArrayType(T.IntegerType())) for name in ("ids", "starts"))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(ranks.value)
        for batch in batches:
            for rows in in_parts(batch):
                texts = [text.as_py() or "" for text in rows.column(1)]
                ids = [bpe.encode(text) for text in texts]
                starts = [bpe.offsets(text, found) for text, found in zip(texts, ids, strict=True)]
                yield pa.RecordBatch.from_arrays([rows.column(0), _lists(ids), _lists(starts)], schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def decode(encoded: DataFrame, rank_path: str) -> DataFrame:
    """doc_id and `text` of encoded documents; null ids give a null text."""
    ranks = encoded.sparkSession.sparkContext.broadcast(_read(rank_path))
    schema = T.StructType([encoded.schema["doc_id"], T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(ranks.value)
        for batch in batches:
            texts = [
                None if (ids := row.as_py()) is None else bpe.decode(ids).decode(errors="replace")
                for row in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, schema)


def token_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Encode every text, decode the ids again, and return the number of tokens and digests of both.

    The ids stay in the Python worker, so no array of them crosses to the JVM.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(_read(rank_path))
    schema = T.StructType(
        [
            docs.schema["doc_id"],
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids_sha256", T.StringType()),
            T.StructField("decoded_sha256", T.StringType()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(ranks.value)
        decimal = {i: str(i) for i in bpe.token_bytes}
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = bpe.encode(text.as_py() or "").tolist()
                listed = ",".join(map(decimal.__getitem__, ids)).encode()
                rows.append((len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()))
            columns = list(zip(*rows, strict=True)) or [(), (), ()]
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *rows])))

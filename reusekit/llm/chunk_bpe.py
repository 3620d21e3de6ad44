"""BPE encoding that reuses the chunks documents share, and decoding.

Texts are cut where a rolling hash of the last 16 bytes says so. Such cuts depend on
nothing further away, so copies, quotes and licence passages fall into the same chunks
in every document, wherever they stand. Each worker encodes a chunk once.

A cut can go through a word, whose tokens are then wrong on both sides. Each join is
repaired: the text around it is encoded again, over as many chunks as it takes until it
ends at a blank on both sides. There both encodings agree, since this vocabulary's split
pattern never matches a blank and tokens never reach over one. The result equals that of
encoding the whole text at once.

Null encodes as the empty text, which has no tokens. Special tokens spelled out in a text
become their ids, as the tokenizers library does by default.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from reusekit.llm.byte_bpe import byte_characters

CHUNK_BYTES = 256  # mean length; a power of two
_LEAST_BYTES = 64
# What a Python worker remembers; when full, the memory starts afresh.
_WORDS, _LONGEST_WORD = 300_000, 100
_CHUNK_MEMORY = 32 << 20
_MARKS = ".,;:!?"
_BEYOND_LATIN = "\u0250"
_BASE = 0x9E3779B1


def cut_points(data: bytes, mean: int = CHUNK_BYTES) -> list[int]:
    """Where chunks of UTF-8 text begin and end: 0, the cuts in order, and the length."""
    rolling = np.frombuffer(data, np.uint8).astype(np.uint32) + np.uint32(1)
    for width in (1, 2, 4, 8):  # joins hashes of `width` bytes to hashes of twice as many
        if len(rolling) <= width:
            return [0, len(data)] if data else [0]
        joined = rolling[:-width] * np.uint32(pow(_BASE, width, 1 << 32))
        joined += rolling[width:]
        rolling = joined
    # The top bits depend on all 16 bytes.
    ends = np.flatnonzero(rolling * np.uint32(_BASE) < np.uint32((1 << 32) // mean)) + 16
    points = [0]
    for end in ends.tolist():
        if end - points[-1] >= _LEAST_BYTES:
            while end < len(data) and data[end] & 0xC0 == 0x80:  # not inside a character
                end += 1
            points.append(end)
    if points[-1] < len(data):
        points.append(len(data))
    return points


class _Words(dict):
    """Ids of stretches without a blank, by their bytes.

    The library spends most of its time on a word before the merges begin. A word of
    Latin letters needs none of that but lower case, so it goes straight to the merges,
    as does one with a mark behind it. `plain` says whether this tokenizer agrees.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__({b"": ()})
        self.tokenizer, self.merges = tokenizer, tokenizer.model
        self.letters = dict(enumerate(byte_characters()))
        self.plain = True
        samples = ("Blank", "tokens", "Reach,", "over.", "HERE!", "Ação", "größer")
        self.plain = all(self._encode(word.encode()) == self._by_library(word.encode()) for word in samples)
        self.clear()
        self[b""] = ()

    def _by_library(self, word: bytes) -> tuple[int, ...]:
        return tuple(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)

    def _encode(self, word: bytes) -> tuple[int, ...]:
        text = word.decode()
        stem = text[:-1] if text[-1] in _MARKS else text
        lower = stem.lower()  # can end a letter in an accent, which is no letter
        if self.plain and len(word) <= _LONGEST_WORD and lower.isalpha() and max(stem) < _BEYOND_LATIN:
            if stem is not text:
                return self[stem.encode()] + self[text[-1].encode()]
            shown = lower.encode().decode("latin-1").translate(self.letters)
            return tuple([token.id for token in self.merges.tokenize(shown)])
        return self._by_library(word)

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        ids = self._encode(word)
        if len(word) <= _LONGEST_WORD:
            if len(self) >= _WORDS:
                self.clear()
                self[b""] = ()
            self[word] = ids
        return ids


class ChunkBpe:
    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self.words = _Words(tokenizer)
        self.chunks: dict[bytes, tuple[bytes, np.ndarray, bytes] | None] = {}
        self.held = 0
        self.tokens = {i: token for token, i in tokenizer.get_vocab(with_added_tokens=True).items()}

    def _chunk(self, chunk: bytes) -> tuple[bytes, np.ndarray, bytes] | None:
        """What stands before the first blank, the ids up to the last one, and what follows; None without a blank."""
        words = chunk.split()
        head = words.pop(0) if words and not chunk[:1].isspace() else b""
        if len(head) == len(chunk):
            return None
        tail = words.pop() if words and not chunk[-1:].isspace() else b""
        return head, np.fromiter(chain.from_iterable(map(self.words.__getitem__, words)), np.int32), tail

    def _known(self, chunk: bytes) -> tuple[bytes, np.ndarray, bytes] | None:
        if chunk not in self.chunks:
            if self.held > _CHUNK_MEMORY:
                self.chunks.clear()
                self.held = 0
            found = self.chunks[chunk] = self._chunk(chunk)
            self.held += len(chunk) + 300 + (found[1].nbytes if found else 0)
        return self.chunks[chunk]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text."""
        data = text.encode()
        points = cut_points(data)
        parts, seam = [], []  # `seam`: text since the last blank, over one join or more
        for start, end in zip(points, points[1:]):
            chunk = data[start:end]
            known = self._known(chunk)
            if known is None:
                seam.append(chunk)
                continue
            head, ids, tail = known
            parts += [self.words[b"".join([*seam, head])], ids]
            seam = [tail]
        parts.append(self.words[b"".join(seam)])
        return np.concatenate([np.asarray(part, np.int32) for part in parts])

    def decode(self, ids: Iterable[int]) -> str:
        """Text of token ids, special tokens included; ids outside the vocabulary are left out."""
        if self.tokenizer.decoder is not None:
            return self.tokenizer.decode(list(ids), skip_special_tokens=False)
        return " ".join([self.tokens[i] for i in ids if i in self.tokens])  # tokens as they are, blanks between


@cache
def _loaded(tokenizer_json: str) -> ChunkBpe:
    return ChunkBpe(tokenizer_json)


def _read(tokenizer_path: str) -> str:
    with open(tokenizer_path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id and `ids` (array of int) per document."""
    source = docs.sparkSession.sparkContext.broadcast(_read(tokenizer_path))
    schema = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(source.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):  # the ids of few texts are held at once
                part = batch.slice(start, 500)
                ids = [bpe.encode(text.as_py() or "") for text in part.column(1)]
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))], schema.names
                )

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id and `text` of encoded documents; null ids give a null text."""
    source = encoded.sparkSession.sparkContext.broadcast(_read(tokenizer_path))
    schema = T.StructType([encoded.schema["doc_id"], T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(source.value)
        for batch in batches:
            texts = [None if (ids := row.as_py()) is None else bpe.decode(ids) for row in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], schema.names)

    return encoded.select("doc_id", "ids").mapInArrow(run, schema)


def token_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode every text, decode the ids again, and return the number of tokens and digests of both.

    The ids stay in the Python worker, so no array of them crosses to the JVM.
    """
    source = docs.sparkSession.sparkContext.broadcast(_read(tokenizer_path))
    digests = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    schema = T.StructType([docs.schema["doc_id"], *T._parse_datatype_string(digests)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(source.value)
        decimal = {i: str(i) for i in bpe.tokens}
        for batch in batches:
            counts, listed, decoded = [], [], []
            for text in batch.column(1):
                ids = bpe.encode(text.as_py() or "").tolist()
                counts.append(len(ids))
                listed.append(hashlib.sha256(" ".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                decoded.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
            arrays = [pa.array(counts, pa.int64()), pa.array(listed, pa.string()), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)

"""Find benchmark items in documents: SimHash over item-sized windows, then exact shingle similarity.

For each item length, a window of as many words slides over every text, word by word.
Where enough of its shingles occur anywhere in the benchmark to be as similar as
wanted, its fingerprint is looked up in an index of the items of that length. The index
has a table for each of four blocks of 16 bits, naming the items whose block is at most 5
bits away. Blocks that were all further away would add up to 24 bits, so the tables miss
no item within RADIUS. A pair within RADIUS bits is then measured exactly: the weighted Jaccard similarity of its
five-word shingles, each weighted by how often it occurs.

A-Z count as a-z. An item of under five words is one shingle and is found only
word for word; an item without words is never found. A text shorter than an item
is a single window. Null texts hold nothing.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from reusekit.llm.words import Block, blocks, in_parts, mix

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Similar pairs are hardly ever further apart; unrelated ones are about 32 bits apart.
RADIUS = 23
# Benchmark text that is sent to the tasks at once; a larger benchmark is searched for in parts.
# An item takes 32 KB in the tables, each length of item 256 KB at least.
PART_BYTES = 1 << 19
_CHUNK = 4096
_GROUP_ITEMS = 256
_BLOCKS = 4
# All differences that two blocks of 16 bits may have.
_NEAR = np.flatnonzero(np.bitwise_count(np.arange(1 << 16)) <= RADIUS // _BLOCKS)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of `size` word hashes."""
    total = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(total)]
    return mix(total)


# Bit 8 * j + i of a hash becomes bit 8 * i + 7 - j of a fingerprint; any fixed order serves.
_ONES, _TOPS = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)


def bit_sums(hashes: np.ndarray, widest: int) -> np.ndarray:
    """Running sums of the bits of the hashes, from which a window's counts follow by subtraction.

    Counts of up to 127 are kept as bytes, eight to an integer: a carry into the next
    byte cancels out in the difference.
    """
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    lanes = bits.view(np.uint64).T if widest < 128 else bits.T.astype(np.uint32)
    sums = np.zeros((len(lanes), len(hashes) + 1), lanes.dtype)
    np.cumsum(lanes, axis=1, out=sums[:, 1:])
    return sums


def fingerprint(counts: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """Fingerprints from differences of `bit_sums`: bits set in over half of `size` shingles."""
    if counts.dtype == np.uint64:
        # Raises the top bit of each byte whose count is over half.
        counts = counts + np.asarray(127 - size // 2).astype(np.uint64) * _ONES
        counts &= _TOPS
        counts >>= np.arange(8, dtype=np.uint64)[:, None]
        return np.bitwise_or.reduce(counts, axis=0)
    out = np.zeros(counts.shape[1], np.uint64)
    for k, row in enumerate(counts > size // 2):
        out |= row.astype(np.uint64) << np.uint64(8 * (k % 8) + 7 - k // 8)
    return out


def _least_shared(count: np.ndarray | int, wanted: int) -> np.ndarray:
    """Shingles that a window of `count` must share with an item of `wanted` to be similar."""
    return np.ceil(MIN_SIMILARITY / (1 + MIN_SIMILARITY) * (count + wanted) - 1e-9)


class _Group:
    """Items of one length, and tables that find those with a fingerprint near a given one."""

    def __init__(self, items: list[tuple[int, np.ndarray]], n_words: int):
        self.size = min(SHINGLE_WORDS, n_words)
        self.n_shingles = n_words - self.size + 1
        self.hashes = [shingles(words, self.size) for _, words in items]
        self.items = [(row, Counter(own.tolist())) for (row, _), own in zip(items, self.hashes, strict=True)]
        sums = [bit_sums(own, self.n_shingles) for own in self.hashes]
        self.prints = np.array([fingerprint(c[:, -1:] - c[:, :1], self.n_shingles)[0] for c in sums], np.uint64)
        # By the value of a block, a bit for each item that is near in that block.
        self.near = np.zeros((_BLOCKS, 1 << 16, -(-len(items) // 8)), np.uint8)
        for item, own in enumerate(self.prints.view(np.uint16).reshape(-1, _BLOCKS)):
            for table, value in zip(self.near, own, strict=True):
                table[_NEAR ^ value, item // 8] |= np.uint8(1 << item % 8)

    def pairs(self, prints: np.ndarray) -> Iterator[tuple[int, int]]:
        """Positions in `prints` and the items they are near to."""
        own = np.ascontiguousarray(prints).view(np.uint16).reshape(-1, _BLOCKS)
        likely = np.bitwise_or.reduce([table[own[:, k]] for k, table in enumerate(self.near)])
        at, item = np.unpackbits(likely, axis=1, bitorder="little").nonzero()
        close = np.bitwise_count(prints[at] ^ self.prints[item]) <= RADIUS
        return zip(at[close].tolist(), item[close].tolist(), strict=True)


class ItemIndex:
    def __init__(self, texts: Sequence[str | None]):
        by_length: dict[int, list[tuple[int, np.ndarray]]] = defaultdict(list)
        row = 0
        for block in blocks(pa.array(texts, pa.large_string()), lower=True):
            hashes = block.hashes()
            for a, b in zip(block.word_offsets, block.word_offsets[1:]):
                n = int(b - a)
                by_length[n].append((row, hashes[a:b]))
                row += 1
        self.groups = [
            _Group(items[k : k + _GROUP_ITEMS], n)
            for n, items in sorted(by_length.items())
            if n
            for k in range(0, len(items), _GROUP_ITEMS)
        ]
        # By the low bits of a shingle's hash, whether an item may have it.
        self.known: dict[int, np.ndarray] = {}
        for size in {group.size for group in self.groups}:
            own = np.concatenate([part for group in self.groups if group.size == size for part in group.hashes])
            self.known[size] = np.zeros(1 << max(16, (16 * len(own)).bit_length()), bool)
            self.known[size][own & np.uint64(len(self.known[size]) - 1)] = True

    def search(self, block: Block) -> dict[tuple[int, int], tuple[float, int, int]]:
        """Best window for each text and item found: similarity, negated first word, words."""
        words = block.hashes()
        found: dict[tuple[int, int], tuple[float, int, int]] = {}
        text = block.text_of_word()
        left = block.word_offsets[1:][text] - np.arange(len(words))  # words up to the text's end
        order = np.argsort(block.n_words, kind="stable")
        lengths = block.n_words[order]

        def measure(hashes: np.ndarray, size: int, start: int, count: int, row: int, wanted: Counter) -> None:
            own = Counter(hashes[start : start + count].tolist())
            shared = (own & wanted).total()
            similarity = shared / (count + wanted.total() - shared)
            if similarity >= MIN_SIMILARITY:
                at = int(text[start])
                best = (similarity, int(block.word_offsets[at]) - start, count + size - 1)
                found[at, row] = max(found.get((at, row), best), best)

        for size in sorted({group.size for group in self.groups}):
            groups = [group for group in self.groups if group.size == size]
            hashes = shingles(words, size)
            sums = bit_sums(hashes, max(group.n_shingles for group in groups))
            known = self.known[size]
            shared = np.append(0, np.cumsum(known[hashes & np.uint64(len(known) - 1)]))
            for start in range(0, len(hashes), _CHUNK):
                window = 0
                for group in groups:
                    n = group.n_shingles
                    stop = min(start + _CHUNK, len(hashes) - n + 1)
                    if stop <= start:
                        break
                    if n != window:
                        enough = shared[start + n : stop + n] - shared[start:stop] >= _least_shared(n, n)
                        at = start + np.flatnonzero(enough)
                        at = at[left[at] >= n + size - 1]
                        window, prints = n, fingerprint(sums[:, at + n] - sums[:, at], n)
                    for x, k in group.pairs(prints):
                        measure(hashes, size, int(at[x]), n, *group.items[k])
            # A text that is shorter than an item is one window.
            for group in groups:
                n = group.n_shingles
                least = int(np.ceil(MIN_SIMILARITY * n - 1e-9)) + size - 1
                short = order[np.searchsorted(lengths, least) : np.searchsorted(lengths, n + size - 1)]
                first, counts = block.word_offsets[short], block.n_words[short] - size + 1
                enough = shared[first + counts] - shared[first] >= _least_shared(counts, n)
                first, counts = first[enough], counts[enough]
                prints = fingerprint(sums[:, first + counts] - sums[:, first], counts)
                for x, k in group.pairs(prints):
                    measure(hashes, size, int(first[x]), int(counts[x]), *group.items[k])
        return found


def _parts(items: DataFrame) -> list[Broadcast]:
    """Ids and texts of all items that have a word, in parts of about PART_BYTES."""
    wanted = items.select("item_id", "text").where(F.length(F.trim("text")) > 0)
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // PART_BYTES)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(count, 1)))
    rows = (wanted.where(part == k).collect() for k in range(count))
    return [items.sparkSession.sparkContext.broadcast([tuple(row) for row in own]) for own in rows if own]


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, first_word, n_words, similarity.

    One row for each document and item, with the window that is most similar (of
    equals, the first). Of `items`, item_id and text are read; they are the queries of
    the search, and are taken in parts of bounded size.
    """
    item_type = to_arrow_type(items.schema["item_id"].dataType)
    schema = T.StructType(
        [
            docs.schema["doc_id"],
            T.StructField("item_id", items.schema["item_id"].dataType),
            T.StructField("first_word", T.LongType()),
            T.StructField("n_words", T.LongType()),
            T.StructField("similarity", T.DoubleType()),
        ]
    )

    def search(sent: Broadcast) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex([text for _, text in sent.value])
            ids = pa.array([item for item, _ in sent.value], item_type)
            for batch in batches:
                for block in blocks(batch.column(1), lower=True):
                    found = index.search(block)
                    keys, best = list(found), list(found.values())
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array([block.first + text for text, _ in keys], pa.int64())),
                            ids.take(pa.array([item for _, item in keys], pa.int64())),
                            pa.array([-first for _, first, _ in best], pa.int64()),
                            pa.array([n for _, _, n in best], pa.int64()),
                            pa.array([similarity for similarity, _, _ in best], pa.float64()),
                        ],
                        schema.names,
                    )

        return docs.select("doc_id", "text").mapInArrow(run, schema)

    found = [search(sent) for sent in _parts(items)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; columns stay as they are."""
    at = docs.columns.index("text")

    def clean(rows: DataFrame, sent: Broadcast) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex([text for _, text in sent.value])
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                for block in blocks(batch.column(at), lower=True):
                    keep[[block.first + text for text, _ in index.search(block)]] = False
                yield from in_parts(batch, keep)

        return rows.mapInArrow(run, rows.schema)

    return reduce(clean, _parts(items), docs)

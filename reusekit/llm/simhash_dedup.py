"""Group near-duplicate texts: SimHash fingerprints linked within a few bits.

A fingerprint sums up the hashes of a text's word shingles in 64 bits, so texts
that share most shingles differ in few bits. Equal fingerprints are one point from
the start, which makes a text copied a million times as cheap as a single one.

Points are compared in two steps. First come small groups to search in: the bits
are cut into blocks, and as at most `max_distance` blocks can hold a difference,
two linked points agree in full on some choice of the others. Within a group, a
pivot table holds each point's Hamming distance to many reference fingerprints. By
the triangle inequality no coordinate of linked points differs by more than
`max_distance`, which discards nearly all pairs; the rest are verified bit by bit.
Pivots alone could not form the groups: between random 64-bit fingerprints all
distances are close to 32, so they would leave a share of all pairs at any size.

A group gives back just the links that connect it, not all its pairs, and a group
with very many points is searched in parts, each part against each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reusekit.llm.words import blocks
from reusekit.operators.groups import connected_components
from reusekit.session import materialize

SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BLOCKS = 6
PIVOTS = 24
# Points of a group that are compared in one go; larger groups are split.
GROUP_PART = 2048


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """XXH64 of every shingle, repeats included; a shorter text is one shingle, an empty one none."""
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) <= size:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)], np.uint64)
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[: len(words) - size] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    found = [digest(line[a:b], SEED) for a, b in zip(starts, ends[size - 1 :].tolist(), strict=True)]
    return np.array(found, np.uint64)


def fingerprints(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One fingerprint per text: a bit is set if it is set in over half of the text's hashes."""
    out = np.zeros(len(offsets) - 1, np.uint64)
    for k in range(len(out)):
        own = hashes[offsets[k] : offsets[k + 1]]
        counts = np.zeros(64, np.int64)
        for start in range(0, len(own), 1 << 16):
            part = own[start : start + (1 << 16)].view(np.uint8)
            counts += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
        out[k] = np.packbits(2 * counts > len(own), bitorder="little").view(np.uint64)[0]
    return out


def fingerprint_texts(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and `fingerprint` (a long holding 64 bits) of every text; A-Z count as a-z.

    Null and blank texts have fingerprint zero.
    """
    schema = T.StructType([docs.schema["doc_id"], T.StructField("fingerprint", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for block in blocks(batch.column(1), lower=True):
                data, edges = block.data.tobytes(), block.text_starts.tolist()
                hashes = [shingle_hashes(data[a:b].split(), shingle_words) for a, b in zip(edges, edges[1:])]
                offsets = np.cumsum([0, *map(len, hashes)])
                found.append(fingerprints(np.concatenate(hashes), offsets))
            column = pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), column], schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _block_masks(max_distance: int, n_blocks: int) -> list[int]:
    """Bit masks of which at least one hides no difference between linked fingerprints."""
    if not 0 <= max_distance < n_blocks:
        raise ValueError("there must be more blocks than differing bits")
    edges = [round(64 * k / n_blocks) for k in range(n_blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, n_blocks - max_distance)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def pivot_table(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Hamming distance of each point to each reference fingerprint."""
    return np.bitwise_count(points[:, None] ^ pivots)


def group_links(groups: np.ndarray, sides: np.ndarray, points: np.ndarray, max_distance: int) -> np.ndarray:
    """Links that connect what is within `max_distance` in each group, as rows of two positions.

    `groups` is sorted. `sides` says which part of a split group a point is from: 0 for
    a group compared as a whole, else 1 and 2, where only points of different parts are
    compared. Enough links are returned to connect all that is linked, not every link.
    """
    pivots = np.random.default_rng(0).integers(0, 1 << 64, PIVOTS, np.uint64)
    table = pivot_table(points, pivots).astype(np.int8)
    root = np.arange(len(points))
    links = []
    first = np.arange(len(points))
    for step in range(1, len(points)):
        first = first[first + step < len(points)]
        first = first[groups[first] == groups[first + step]]
        if not len(first):
            break
        a = first[root[first] != root[first + step]]
        a = a[(sides[a] == 0) | (sides[a] != sides[a + step])]
        for k in range(PIVOTS):
            a = a[np.abs(table[a, k] - table[a + step, k]) <= max_distance]
        a = a[np.bitwise_count(points[a] ^ points[a + step]) <= max_distance]
        for x, y in zip(a.tolist(), (a + step).tolist()):
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            if x != y:
                root[max(x, y)] = min(x, y)
                links.append((x, y))
        while len(a) and (root[root] != root).any():
            root = root[root]
    return np.array(links, np.int64).reshape(-1, 2)


def _links(max_distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by group; a group may go on in the next batch."""
        held: list[np.ndarray] = []

        def search(rows: np.ndarray) -> pa.RecordBatch:
            edge = (rows[1:, :3] != rows[:-1, :3]).any(axis=1)
            groups = np.concatenate([[0], np.cumsum(edge)])
            found = group_links(groups, rows[:, 3], rows[:, 4].view(np.uint64), max_distance)
            return pa.RecordBatch.from_arrays([pa.array(rows[found[:, k], 4]) for k in (0, 1)], ["src", "dst"])

        for batch in batches:
            rows = np.stack([column.to_numpy(zero_copy_only=False).astype(np.int64) for column in batch.columns], 1)
            last = np.flatnonzero((rows[:, :3] != rows[-1, :3]).any(axis=1)) if len(rows) else []
            if not len(last) and (not held or not len(rows) or (held[-1][-1, :3] == rows[-1, :3]).all()):
                held += [rows] if len(rows) else []
                continue
            cut = int(last[-1]) + 1 if len(last) else 0
            whole = np.concatenate([*held, rows[:cut]])
            held = [rows[cut:]]
            if len(whole):
                yield search(np.ascontiguousarray(whole))
        if held:
            yield search(np.ascontiguousarray(np.concatenate(held)))

    return run


def fingerprint_links(points: DataFrame, max_distance: int = MAX_DISTANCE, n_blocks: int = BLOCKS) -> DataFrame:
    """src and dst: links that connect all distinct `fingerprint`s within `max_distance` bits of each other.

    A fingerprint is in one group for each choice of blocks. A group of over
    GROUP_PART points is cut into parts by a hash of the fingerprint, and each pair
    of parts is a search of its own, so no task holds a whole group.
    """
    masks = [F.lit(_signed(mask)) for mask in _block_masks(max_distance, n_blocks)]
    keys = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(mask) for mask in masks])).alias("mask", "key")
    grouped = points.select("fingerprint", keys)
    sizes = grouped.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
    parts = F.ceil(F.col("size") / GROUP_PART).cast("long")
    own = F.pmod(F.xxhash64("fingerprint"), parts)
    # Part p is searched by itself (sides 0) and against every other part (side 1 the lower one).
    searches = F.transform(
        F.sequence(F.lit(0).cast("long"), parts - 1),
        lambda other: F.struct(
            (F.least(own, other) * parts + F.greatest(own, other)).alias("search"),
            F.when(own == other, 0).when(own < other, 1).otherwise(2).alias("side"),
        ),
    )
    rows = (
        grouped.join(sizes, ["mask", "key"])
        .select("mask", "key", "fingerprint", F.explode(searches).alias("at"))
        .select("mask", "key", F.col("at.search").alias("search"), F.col("at.side").alias("side"), "fingerprint")
    )
    return (
        rows.repartition("mask", "key", "search")
        .sortWithinPartitions("mask", "key", "search")
        .mapInArrow(_links(max_distance), "src long, dst long")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """doc_id, `fingerprint` (16 hex digits) and `component_id` of every document.

    Documents are linked if their fingerprints differ in at most `max_distance` bits;
    the component id is the smallest doc_id that can be reached over links. Rows with
    a null doc_id take part and get the smallest id that is not null, if any.
    """
    prints = materialize(fingerprint_texts(docs, shingle_words), "fingerprints")
    points = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = materialize(fingerprint_links(points.select("fingerprint"), max_distance), "fingerprint-links")
    both = links.union(links.select("dst", "src")).distinct()
    linked = both.select(F.col("src").alias("node")).distinct()
    labels = connected_components(linked, both).withColumnRenamed("node", "fingerprint")
    label = F.coalesce("label", "fingerprint").alias("label")
    named = points.join(labels, "fingerprint", "left").select("fingerprint", "first_id", label)
    smallest = named.groupBy("label").agg(F.min("first_id").alias("component_id"))
    components = named.join(smallest, "label").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row of each group, one with the smallest doc_id that is not null, if any; columns stay as they are.

    Ids may be null or repeated, so rows are told apart by a number of their own.
    """
    # Stored, as the numbers could differ if they were made again.
    row = "row"
    while row.lower() in map(str.lower, docs.columns):
        row += "_"
    rows = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row")).alias("doc_id")
    groups = near_duplicate_groups(rows.select(key, "text"), shingle_words, max_distance)
    # Stored first, so that Spark knows its size and need not shuffle the texts if it is small.
    others = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id.row").alias(row))
    return rows.join(materialize(others, "near-duplicates"), row, "left_anti").select(docs.columns)

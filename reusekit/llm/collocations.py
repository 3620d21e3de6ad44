"""Phrases whose words occur together far more often than apart, the best ones per language.

A phrase of two to five words scores by its weakest cut into two parts:
1000 * count * words / (count of first part * count of rest), words being those of its language.

The search grows phrases from their first and last words, best bound first. A part occurs
at least as often as the whole, so no phrase can score more than 1000 * words / count of
its first word, nor of its last. Rare words promise the most and are expanded first, in
waves: all phrases that begin or end with a word of the wave are counted, which also
gives every part and every longer phrase that judging them needs. A language is settled
once its last reported score exceeds the bound of each word still waiting; the others go
into the next wave. Nothing is left out: what is not counted cannot reach the report.

Within a wave, pairs are counted first, and longer phrases only where all their pairs are
frequent. Most pairs are rare, so they are counted by a short hash before the likely ones
are counted by their words. The waves read stored runs of frequent words, a small part of the texts. Tasks
learn which words and pairs are frequent from bitmaps of fixed size. A bit shared by
chance costs a little counting and changes no result. Tasks add up their counts before
anything is shuffled, so a phrase in every text is one row per task.

Words are known by 64-bit hashes that include the language; two words share one with a
chance of about 2**-64. Null texts count as empty and a null language as `und`.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reusekit.llm.words import blocks, hash_bytes, mix
from reusekit.session import materialize

LONGEST = 5
TOP = 2000
LEAST = 100
# A wave takes words up to this many times as frequent as the one before.
WAVE = 256
_BITS = 1 << 26
_BUCKET = 1 << 15  # bits in one of Spark's bitmaps
_HELD_ROWS = 1 << 21
_RUN_ROW = 256  # words in a stored row, unless one run is longer
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_SEPARATES = _ENDS_PIECE.copy()
_SEPARATES[[0x20, 0x09]] = True


class _Tally:
    """Counts of rows of hashes, added up whenever many have gathered."""

    def __init__(self):
        self.rows: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        self.held = 0

    def add(self, rows: np.ndarray, counts: np.ndarray | None = None) -> None:
        if len(rows):
            self.rows.append(rows)
            self.counts.append(np.ones(len(rows), np.int64) if counts is None else counts)
            self.held += len(rows)
        if self.held > _HELD_ROWS:
            rows, counts = self.total()
            # What stays does not count as held, so that many different rows are not added up again and again.
            self.rows, self.counts, self.held = [rows], [counts], 0

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.rows:
            return np.zeros((0, 1), np.uint64), np.zeros(0, np.int64)
        rows, counts = np.concatenate(self.rows), np.concatenate(self.counts)
        key = rows[:, 0]
        for column in rows.T[1:]:
            key = mix(key + column * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(key)
        key = key[order]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        return rows[order[first]], np.add.reduceat(counts[order], first)


class _Bitmap:
    """Which hashes a table holds; it may say yes to a few others."""

    def __init__(self, buckets: list[tuple[int, bytes]]):
        self.bits = np.zeros(_BITS // 8, np.uint8)
        for number, bits in buckets:
            start = (number - 1) * _BUCKET // 8
            self.bits[start : start + len(bits)] = np.frombuffer(bits, np.uint8)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes & np.uint64(_BITS - 1)
        return (self.bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _bitmap(hashes: DataFrame) -> _Bitmap:
    """The bitmap of a column `hash`: Spark builds it, and its size is fixed."""
    position = F.col("hash").bitwiseAND(F.lit(_BITS - 1)) + 1
    return _Bitmap(
        [
            (row.number, bytes(row.bits))
            for row in hashes.groupBy(F.bitmap_bucket_number(position).alias("number"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(position)).alias("bits"))
            .toLocalIterator()
        ]
    )


def _pair_hash(first, last, shift):
    """One hash for two, the same in Spark and numpy."""
    return first ^ shift(last) if isinstance(first, np.ndarray) else first.bitwiseXOR(shift(last))


def _language_hashes(languages: pa.Array, known: dict[str, int]) -> np.ndarray:
    names = languages.cast(pa.string()).fill_null("und").to_pylist()
    for name in set(names) - known.keys():
        # No word holds a tab, so the word `es` in language `de` differs from the word `de` in `es`.
        known[name] = hash_bytes(b"\t" + name.encode())
    return np.array([known[name] for name in names], np.uint64)


def _word_blocks(batch: pa.RecordBatch, known: dict[str, int]):
    """Per block: itself, the language of each text, the hash of each word, and whether it continues a piece."""
    languages = _language_hashes(batch.column(0), known)
    for block in blocks(batch.column(1), lower=True, separators=_SEPARATES):
        text = block.text_of_word()
        of_text = languages[block.first : block.first + block.texts]
        piece = np.concatenate([[0], np.cumsum(_ENDS_PIECE[block.data])])[block.starts]
        continues = np.zeros(len(text), bool)
        continues[1:] = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])
        yield block, of_text, mix(block.hashes() + of_text[text]), continues


def _lists(rows: np.ndarray) -> pa.ListArray:
    count, width = rows.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(count + 1, dtype=np.int32) * width), pa.array(rows.reshape(-1).view(np.int64)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """language hash and name, word, count; the word is null in a language's total."""
    known: dict[str, int] = {}
    words, totals = _Tally(), _Tally()
    for batch in batches:
        for block, languages, hashes, _ in _word_blocks(batch, known):
            words.add(np.stack([hashes, np.repeat(languages, block.n_words)], axis=1))
            totals.add(languages[:, None], block.n_words.astype(np.int64))
    names = {number: name for name, number in known.items()}
    rows, counts = words.total()
    for start in range(0, len(counts), 1 << 16):
        part = slice(start, start + (1 << 16))
        languages = pa.array([names[number] for number in rows[part, 1].tolist()], pa.string())
        yield pa.RecordBatch.from_arrays(
            [languages, pa.array(rows[part, 0].view(np.int64)), pa.array(counts[part])], ["lang", "word", "count"]
        )
    rows, counts = totals.total()
    if len(counts):
        languages = pa.array([names[number] for number in rows[:, 0].tolist()], pa.string())
        yield pa.RecordBatch.from_arrays([languages, pa.nulls(len(counts), pa.int64()), pa.array(counts)], ["lang", "word", "count"])


def _frequent_runs(docs: DataFrame, frequent: _Bitmap) -> DataFrame:
    """What the waves read in place of the texts: all runs of frequent words, and how those words are spelled.

    A row holds the `words` of some runs, with 0 before each, or one word and its `text`.
    Few different words are frequent, so the stored rows are a small part of the texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled: dict[int, str] = {}
        known: dict[str, int] = {}
        for batch in batches:
            for block, _, hashes, continues in _word_blocks(batch, known):
                often = shared.value.holds(hashes)
                follows = continues & often & np.append(False, often[:-1])
                kept = follows | np.append(follows[1:], False)  # a word alone is part of no phrase
                if not kept.any():
                    continue
                _spell(block, hashes, np.flatnonzero(kept), spelled)
                starts = np.flatnonzero(~follows[kept])
                runs = np.insert(hashes[kept], starts, 0)
                starts += np.arange(len(starts))  # where the zeros now stand
                rows = starts[np.append(True, np.diff(starts // _RUN_ROW) > 0)]
                offsets = pa.array(np.append(rows, len(runs)).astype(np.int32))
                lists = pa.ListArray.from_arrays(offsets, pa.array(runs.view(np.int64)))
                yield pa.RecordBatch.from_arrays([lists, pa.nulls(len(lists), pa.string())], ["words", "text"])
        if spelled:
            words = _lists(np.array(list(spelled), np.uint64)[:, None])
            yield pa.RecordBatch.from_arrays([words, pa.array(list(spelled.values()))], ["words", "text"])

    return docs.mapInArrow(run, "words array<bigint>, text string")


def _joined(hashes: np.ndarray) -> np.ndarray:
    """One hash for each word but the last: of it and the next."""
    return _pair_hash(hashes[:-1], hashes[1:], lambda h: h >> np.uint64(20))


def _likely_pairs(runs: DataFrame, wave: _Bitmap, earlier: _Bitmap | None, least: int) -> _Bitmap:
    """Which pairs that this wave adds may occur `least` times.

    All pairs are counted here, but only by 32 bits of their hash. Pairs that share them by
    chance are told apart when `_grow` counts the likely ones by their words.
    """
    shared = runs.sparkSession.sparkContext.broadcast((wave, earlier))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wave, earlier = shared.value
        tally = _Tally()
        for batch in batches:
            hashes = batch.column(0).flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            fresh = wave.holds(hashes)
            new = (hashes[1:] != 0) & (hashes[:-1] != 0) & (fresh[1:] | fresh[:-1])
            if earlier:
                old = earlier.holds(hashes)
                new &= ~(old[1:] | old[:-1])
            tally.add(_joined(hashes)[new].astype(np.uint32)[:, None])
        rows, counts = tally.total()
        for start in range(0, len(counts), 1 << 16):
            part = slice(start, start + (1 << 16))
            short = pa.array(rows[part, 0].astype(np.uint32).view(np.int32))
            yield pa.RecordBatch.from_arrays([short, pa.array(counts[part])], ["hash", "count"])

    counted = runs.select("words").mapInArrow(run, "hash int, count bigint")
    return _bitmap(counted.groupBy("hash").agg(F.sum("count").alias("f")).where(F.col("f") >= least))


def _grow(runs: DataFrame, wave: _Bitmap, earlier: _Bitmap | None, pairs: _Bitmap, longer: bool) -> DataFrame:
    """`words` and `count` of the phrases that this wave adds, added up within each task.

    These are phrases of two words, or the `longer` ones, all of whose pairs are in `pairs`.
    """
    shared = runs.sparkSession.sparkContext.broadcast((wave, earlier, pairs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wave, earlier, pairs = shared.value
        tallies = {width: _Tally() for width in (range(3, LONGEST + 1) if longer else range(2, 3))}
        for batch in batches:
            hashes = batch.column(0).flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            fresh = wave.holds(hashes)
            old = earlier.holds(hashes) if earlier else np.zeros(len(hashes), bool)
            good = (hashes[1:] != 0) & (hashes[:-1] != 0)  # per word but the last: it and the next
            counted = fresh | old
            good &= pairs.holds(_joined(hashes)) | ~(counted[1:] | counted[:-1])
            at, width = np.flatnonzero(good), 2
            while len(at):
                if width in tallies:
                    end = at + width - 1
                    new = at[(fresh[at] | fresh[end]) & ~(old[at] | old[end])]
                    tallies[width].add(np.stack([hashes[new + i] for i in range(width)], axis=1))
                if width == max(tallies):
                    break
                at = at[at + width - 1 < len(good)]
                at = at[good[at + width - 1]]  # the next word continues the phrase
                width += 1
        for tally in tallies.values():
            rows, counts = tally.total()
            for start in range(0, len(counts), 1 << 16):
                part = slice(start, start + (1 << 16))
                phrases = _lists(np.ascontiguousarray(rows[part]))
                yield pa.RecordBatch.from_arrays([phrases, pa.array(counts[part])], ["words", "count"])

    return runs.select("words").mapInArrow(run, "words array<bigint>, count bigint")


def _spell(block, hashes: np.ndarray, at: np.ndarray, spelled: dict[int, str]) -> None:
    """Note the text of words not seen yet in this task."""
    found, first = np.unique(hashes[at], return_index=True)
    for number, i in zip(found.tolist(), at[first].tolist()):
        if number not in spelled:
            spelled[number] = block.data[block.starts[i] : block.ends[i]].tobytes().decode()


def _total(counts: DataFrame, least: int) -> DataFrame:
    return counts.groupBy("words").agg(F.sum("count").alias("f")).where(F.col("f") >= least)


def _whole(column: str) -> Column:
    return F.col(column).cast("decimal(19,0)")


def _surviving(phrases: DataFrame) -> DataFrame:
    """Phrases of two words or more that no longer one with the same count contains."""
    size = F.size("words")
    parts = phrases.where(size > 2).select(
        F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))).alias("words"), "f"
    )
    return phrases.where(size > 1).join(parts.distinct(), ["words", "f"], "left_anti")


def _scored(phrases: DataFrame, expanded: DataFrame) -> DataFrame:
    """Surviving phrases between expanded words, with the cut that scores lowest."""
    first = expanded.select("lang", "n", F.col("word").alias("_first"))
    last = expanded.select(F.col("word").alias("_last"))
    candidates = (
        _surviving(phrases)
        .withColumns({"_first": F.element_at("words", 1), "_last": F.element_at("words", -1)})
        .join(first, "_first")
        .join(last, "_last", "left_semi")
        .select("lang", "n", "words", F.col("f").alias("a"))
    )
    size = F.size("words")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).withColumns(
        {"_head": F.slice("words", F.lit(1), F.col("k")), "_rest": F.slice("words", F.col("k") + 1, size - F.col("k"))}
    )
    heads = phrases.select(F.col("words").alias("_head"), F.col("f").alias("l"))
    rests = phrases.select(F.col("words").alias("_rest"), F.col("f").alias("r"))
    scored = cuts.join(heads, "_head").join(rests, "_rest").withColumns(
        {"_above": F.lit(1000).cast("decimal(4,0)") * _whole("a") * _whole("n"), "_below": _whole("l") * _whole("r")}
    )
    lowest = F.min(F.struct(F.expr("_above div _below").alias("score"), "k", "l", "r")).alias("_cut")
    return scored.groupBy("lang", "words", "a", "n").agg(lowest).select("lang", "words", "a", "n", "_cut.l", "_cut.r", "_cut.score")


def _spelled_out(phrases: DataFrame, names: DataFrame) -> DataFrame:
    """`phrase`, the text of `words`, for each row."""
    by_word = phrases.select("*", F.posexplode("words").alias("_at", "word")).join(names, "word")
    others = [column for column in phrases.columns if column != "words"]
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_at", "text"))), lambda part: part["text"]), " ")
    return by_word.groupBy("words", *others).agg(text.alias("phrase")).drop("words")


def collocations(docs: DataFrame, top: int = TOP, least: int = LEAST) -> DataFrame:
    """The `top` phrases of each language that occur `least` times or more.

    Columns: lang, rank, phrase, a (its count), l and r (counts of both parts at the cut
    that scores lowest), n (words of the language), score. Ties are broken by the higher
    count, then by the phrase's bytes.
    """
    docs = docs.select(F.col("lang").cast("string").alias("lang"), "text")
    counted = docs.mapInArrow(_count_words, "lang string, word bigint, count bigint")
    words = materialize(
        counted.groupBy("lang", "word").agg(F.sum("count").alias("f")).where((F.col("f") >= least) | F.col("word").isNull()),
        "words",
    )
    waiting = words.where(F.col("word").isNotNull()).join(
        words.where(F.col("word").isNull()).select("lang", F.col("f").alias("n")), "lang"
    )
    frequent = _bitmap(waiting.select(F.col("word").alias("hash")))
    singles = waiting.select(F.array("word").alias("words"), "f")
    best = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc())
    stored = materialize(_frequent_runs(docs, frequent), "runs")
    runs = stored.where(F.col("text").isNull())
    names = stored.where(F.col("text").isNotNull()).select(F.element_at("words", 1).alias("word"), "text").distinct()
    earlier, limit, pairs, longer, settled = None, least * WAVE, [], [], []
    while True:
        reached = F.col("f") <= limit
        expanded = waiting.where(reached)
        wave = _bitmap(expanded.select(F.col("word").alias("hash")))
        likely = _likely_pairs(runs, wave, earlier, least)
        pairs.append(materialize(_total(_grow(runs, wave, earlier, likely, longer=False), least), "pairs"))
        all_pairs = reduce(DataFrame.unionByName, pairs)
        ends = (F.element_at("words", 1), F.element_at("words", 2))
        known_pairs = _bitmap(all_pairs.select(_pair_hash(*ends, lambda h: F.shiftrightunsigned(h, 20)).alias("hash")))
        longer.append(materialize(_total(_grow(runs, wave, earlier, known_pairs, longer=True), least), "phrases"))

        phrases = reduce(DataFrame.unionByName, [singles, all_pairs, *longer])
        ranked = (
            _spelled_out(_scored(phrases, expanded), names)
            .withColumn("rank", F.row_number().over(best).cast("bigint"))
            .where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        )
        ranked = materialize(ranked, "ranked")
        # A word still waiting promises at most this score.
        bounds = waiting.where(~reached).groupBy("lang").agg(F.max(F.expr("1000 * n div f")).alias("bound"))
        last = ranked.where(F.col("rank") == top).select("lang", "score")
        open_languages = materialize(
            bounds.join(last, "lang", "left").where(F.coalesce(F.col("score") <= F.col("bound"), F.lit(True))).select("lang"), "open"
        )
        settled.append(ranked.join(open_languages, "lang", "left_anti").select(*ranked.columns))
        if open_languages.isEmpty():
            return reduce(DataFrame.unionByName, settled)
        waiting = materialize(waiting.join(open_languages, "lang", "left_semi"), "waiting")
        if earlier is None:
            earlier = wave
        else:
            earlier.bits |= wave.bits
        limit *= WAVE

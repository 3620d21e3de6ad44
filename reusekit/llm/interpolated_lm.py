"""Score texts with a word bigram model smoothed by deleted interpolation.

The chance of a word is a mixture of three estimates: how often it followed the word
before it, how often it occurs at all, and the same small chance for any word. How far
each is trusted depends on how often the word before was seen, so contexts fall into
buckets by frequency, and expectation-maximisation finds the weights of each bucket
on held-out counts: some of the training texts, each word of which is taken out of
the counts before it is predicted.

All n-grams of all training texts are counted. To keep that from costing a row for
each word, texts are packed into blocks, and a block asks for the counts of its
distinct n-grams in arrays, one for each range of hashes. A task that answers such a
range holds a bounded number of them. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reusekit.llm.samples import fold
from reusekit.llm.words import blocks, hash_bytes, mix
from reusekit.session import work_dir

BLOCK_BYTES = 8 << 20
# N-grams that one task answers for at a time.
RANGE_SIZE = 1 << 21
BUCKETS = 24
ROUNDS = 60
_END = np.uint64(hash_bytes(b"end of text"))
_ODD = np.uint64(1)
TEST, TRAIN, TUNE = 0, 1, 2


@dataclass
class Ngrams:
    """Distinct n-grams of a block, and where each token finds its own.

    A text is its words and an end; the end of the text before it is the context of
    its first word.
    """

    keys: np.ndarray  # sorted hashes; those of single words are even
    word: np.ndarray  # position in `keys`, for each token
    context: np.ndarray  # of the token before
    pair: np.ndarray  # of both together
    text: np.ndarray

    @staticmethod
    def of(hashes: np.ndarray, tokens: np.ndarray, n_words: np.ndarray) -> Ngrams:
        """`hashes`: distinct words; `tokens`: positions in it; `n_words`: of each text."""
        ends = np.cumsum(n_words)
        line = np.append(len(hashes), np.insert(tokens.astype(np.int64), ends, len(hashes)))
        words = np.append(hashes, _END)
        pairs, pair = np.unique(line[:-1] * len(words) + line[1:], return_inverse=True)
        joined = mix(words[pairs // len(words)] * np.uint64(3) + words[pairs % len(words)]) | _ODD
        keys = np.concatenate([words & ~_ODD, joined])
        order = np.argsort(keys)
        place = np.empty(len(keys), np.int64)
        place[order] = np.arange(len(keys))
        return Ngrams(
            keys[order],
            place[line[1:]],
            place[line[:-1]],
            place[len(words) + pair],
            np.repeat(np.arange(len(n_words)), n_words + 1),
        )


def _array(row: pa.Scalar, kind: type) -> np.ndarray:
    return np.frombuffer(row.as_buffer(), kind)


def _ngrams(row: dict[str, pa.Scalar]) -> Ngrams:
    return Ngrams.of(_array(row["words"], np.uint64), _array(row["tokens"], np.uint32), _array(row["n_words"], np.int64))


def _rows(table: pa.Table | pa.RecordBatch) -> Iterator[dict[str, pa.Scalar]]:
    for k in range(table.num_rows):
        yield {name: table.column(name)[k] for name in table.schema.names}


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    path = f"{work_dir(df.sparkSession, purpose)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def pack_texts(docs: DataFrame, role: Column) -> DataFrame:
    """Texts as blocks of word positions; those with role TUNE get blocks of their own."""
    schema = T.StructType(
        [
            T.StructField("block", T.LongType()),
            T.StructField("tuning", T.BooleanType()),
            T.StructField("trained", T.LongType()),
            T.StructField("size", T.LongType()),
            T.StructField("ids", T.ArrayType(docs.schema["doc_id"].dataType)),
            *(T.StructField(name, T.BinaryType()) for name in ("roles", "n_words", "words", "tokens")),
        ]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = np.random.default_rng()
        for batch in batches:
            tune = np.equal(batch.column(2).to_numpy(), TUNE)
            for tuning in (False, True):
                rows = batch.filter(pa.array(tune == tuning))
                roles = rows.column(2).to_numpy()
                for block in blocks(rows.column(1), lower=True, block_bytes=BLOCK_BYTES):
                    own = roles[block.first : block.first + block.texts]
                    words, tokens = np.unique(block.hashes(), return_inverse=True)
                    values = {
                        "block": int(numbers.integers(1 << 62)),
                        "tuning": tuning,
                        "trained": int((block.n_words + 1)[own != TEST].sum()),
                        "size": len(tokens) + block.texts,
                    }
                    arrays = (own.astype(np.uint8), block.n_words.astype(np.int64), words, tokens.astype(np.uint32))
                    ids = rows.column(0).slice(block.first, block.texts)
                    yield pa.RecordBatch.from_arrays(
                        [
                            *(pa.array([value]) for value in values.values()),
                            pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                            *(pa.array([array.tobytes()], pa.binary()) for array in arrays),
                        ],
                        schema.names,
                    )

    return docs.select("doc_id", "text", role.alias("role")).mapInArrow(pack, schema)


def ngram_counts(packed: DataFrame, ranges: int) -> DataFrame:
    """How often the n-grams of each block occur in all training texts.

    A row for each block and range of hashes, `totals` in the order of the block's
    keys. `known` adds up to the number of different words in training texts.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                grams = _ngrams(row)
                trained = _array(row["roles"], np.uint8)[grams.text] != TEST
                found = np.bincount(grams.word[trained], minlength=len(grams.keys))
                found += np.bincount(grams.pair[trained], minlength=len(grams.keys))
                part = ((grams.keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
                edges = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
                cuts = list(zip(edges, edges[1:]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(part[edges[:-1]]),
                        pa.array([row["block"].as_py()] * len(cuts), pa.int64()),
                        pa.array([grams.keys[a:b].tobytes() for a, b in cuts], pa.binary()),
                        pa.array([found[a:b].astype(np.uint32).tobytes() for a, b in cuts], pa.binary()),
                    ],
                    ["part", "block", "keys", "found"],
                )

    def answer(asked: pa.Table) -> pa.Table:
        keys = [_array(key, np.uint64) for key in asked["keys"]]
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        found = np.concatenate([_array(row, np.uint32) for row in asked["found"]])
        totals = np.bincount(place, found, len(distinct)).astype(np.uint64)
        known = np.zeros(len(keys), np.int64)
        known[0] = np.count_nonzero((distinct & _ODD == 0) & (totals > 0))
        each = np.split(totals[place], np.cumsum([len(key) for key in keys])[:-1])
        answers = pa.array([row.tobytes() for row in each], pa.binary())
        return pa.table({"part": asked["part"], "block": asked["block"], "totals": answers, "known": pa.array(known)})

    asked = packed.select("block", "roles", "n_words", "words", "tokens").mapInArrow(
        ask, "part long, block long, keys binary, found binary"
    )
    return asked.groupBy("part").applyInArrow(answer, "part long, block long, totals binary, known long")


def _totals(answers: pa.Table) -> np.ndarray:
    return np.concatenate([_array(row, np.uint64) for row in answers.sort_by("part")["totals"]]).astype(np.float64)


def bucket(seen: np.ndarray) -> np.ndarray:
    """Contexts seen about equally often share a bucket; each is twice as frequent as the one before."""
    return np.minimum(np.log2(seen + 1).astype(np.int64), BUCKETS - 1)


def _level(chance: np.ndarray) -> np.ndarray:
    """Chances to the nearest eighth of a power of two; -1 for none."""
    with np.errstate(divide="ignore"):
        return np.where(chance > 0, np.round(-8 * np.log2(chance)), -1).astype(np.int64)


def tuning_counts(packed: DataFrame, counts: DataFrame, trained: int) -> DataFrame:
    """How many held-out tokens have each bucket and pair of estimates, with the token itself left out."""

    def tally(rows: pa.Table, answers: pa.Table) -> pa.Table:
        row = next(_rows(rows))
        grams, totals = _ngrams(row), _totals(answers)
        seen = totals[grams.context] - 1
        pair = (totals[grams.pair] - 1) / np.maximum(seen, 1)
        levels = np.stack([bucket(seen), _level(pair), _level((totals[grams.word] - 1) / max(trained - 1, 1))], 1)
        kinds, number = np.unique(levels, axis=0, return_counts=True)
        return pa.table(dict(zip(("bucket", "pair", "word", "number"), (*kinds.T, number), strict=True)))

    held_out = packed.where("tuning")
    asked = counts.join(held_out.select("block"), "block", "left_semi")
    found = held_out.groupBy("block").cogroup(asked.groupBy("block"))
    schema = "bucket long, pair long, word long, number long"
    return found.applyInArrow(tally, schema).groupBy("bucket", "pair", "word").agg(F.sum("number").alias("number"))


def fit_weights(tallies: list[tuple[int, int, int, int]], known: int) -> np.ndarray:
    """Weights of the three estimates for each bucket; one without held-out tokens takes its neighbour's."""
    rows = np.array(tallies, np.int64).reshape(-1, 4)
    chances = np.where(rows[:, 1:3] < 0, 0, np.exp2(-rows[:, 1:3] / 8))
    chances = np.column_stack([chances, np.full(len(rows), 1 / (known + 1))])
    weights = np.full((BUCKETS, 3), 1 / 3)
    for k in range(BUCKETS):
        own = rows[:, 0] == k
        if not own.any():
            weights[k] = weights[max(k - 1, 0)]
            continue
        for _ in range(ROUNDS):
            shares = chances[own] * weights[k]
            shares *= (rows[own, 3] / shares.sum(axis=1))[:, None]
            # A touch of every estimate keeps all texts possible.
            weights[k] = (shares.sum(axis=0) + 0.01) / (shares.sum() + 0.03)
    return weights


def score_documents(docs: DataFrame, folds: int = 10, held_out: int = 0) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score of every document.

    Counts come from all documents outside fold `held_out`. `base_score` is that of
    single words with 0.1 added to every count; both scores are log10 probabilities.
    A-Z count as a-z, and a null text is an end with no words before it.
    """
    test = fold(F.col("doc_id"), folds) == held_out
    tune = fold(F.concat(F.lit("tune"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 10) == 0
    role = F.when(test, TEST).when(tune, TUNE).otherwise(TRAIN)
    packed = _stored(pack_texts(docs, role), "packed-texts")
    trained, size = packed.agg(F.sum("trained"), F.sum("size")).first()
    trained = trained or 0
    counts = _stored(ngram_counts(packed, 1 + (size or 0) // RANGE_SIZE), "ngram-counts")
    known = counts.agg(F.sum("known")).first()[0] or 0
    weights = fit_weights([tuple(row) for row in tuning_counts(packed, counts, trained).collect()], known)
    schema = T.StructType(
        [
            docs.schema["doc_id"],
            T.StructField("held_out", T.BooleanType()),
            *(T.StructField(name, T.LongType()) for name in ("n_tokens", "n_known", "train_tokens")),
            *(T.StructField(name, T.DoubleType()) for name in ("base_score", "score")),
        ]
    )

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        row = next(_rows(rows))
        grams, totals = _ngrams(row), _totals(answers)
        n_words = _array(row["n_words"], np.int64)
        word, context, pair = totals[grams.word], totals[grams.context], totals[grams.pair]
        base = np.log10((word + 0.1) / (trained + 0.1 * (known + 1)))
        mixed = weights[bucket(context)]
        chance = mixed[:, 0] * pair / np.maximum(context, 1) + mixed[:, 1] * word / max(trained, 1) + mixed[:, 2] / (known + 1)
        columns = [
            row["ids"].values,
            pa.array(_array(row["roles"], np.uint8) == TEST),
            pa.array(n_words + 1),
            pa.array(np.bincount(grams.text, word > 0, len(n_words)).astype(np.int64)),
            pa.array(np.full(len(n_words), trained, np.int64)),
            pa.array(np.bincount(grams.text, base, len(n_words))),
            pa.array(np.bincount(grams.text, np.log10(chance), len(n_words))),
        ]
        return pa.table(columns, schema.names)

    return packed.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(score, schema)

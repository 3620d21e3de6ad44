"""Score texts for quality with a support vector machine on n-grams scaled by their class ratio.

Each n-gram of one or two tokens counts once per text. Its value is the log of how
much likelier it is in good texts than in bad ones, as in naive Bayes, and a linear
hinge-loss model is fitted on those values by dual coordinate descent.

Tokens are made for telling prose from junk: a word without the punctuation around
it, each run of punctuation after a word, a mark for a word that repeats the one
before, and a mark for a word in capitals.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reusekit.llm.samples import fold, labelled_sample
from reusekit.llm.toxicity import trim
from reusekit.llm.words import Block, blocks, hash_bytes, mix

# Labelled texts used for each class.
PER_CLASS = 3000
MIN_TEXTS = 3
COST, PASSES = 1.0, 30
THRESHOLD = 0.3
_REPEAT, _CAPITALS = (np.uint64(hash_bytes(mark)) for mark in (b" repeat", b" capitals"))


def features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every n-gram, repeats included."""
    text, ends = block.text_of_word(), block.ends
    trim(block)
    capital = (block.data >= 65) & (block.data <= 90)
    sums = np.append(0, np.cumsum(capital))
    shouted = (sums[block.ends] - sums[block.starts] == block.ends - block.starts) & (block.ends - block.starts > 1)
    words = block.hashes()
    after = Block(0, block.data, block.text_starts, block.ends, ends, block.word_offsets).hashes()
    same = np.append(False, (words[1:] == words[:-1]) & (text[1:] == text[:-1]))[: len(words)]
    words = np.where(same, _REPEAT, np.where(shouted, _CAPITALS, words))
    # Punctuation follows its word; words without any leave no token there.
    tokens, at = np.stack([words, mix(after + np.uint64(1))], 1).ravel(), np.repeat(text, 2)
    there = np.stack([np.ones(len(words), bool), ends > block.ends], 1).ravel()
    tokens, at = tokens[there], at[there]
    pairs = mix(tokens[:-1] * np.uint64(3) + tokens[1:])
    inside = at[1:] == at[:-1]
    return np.concatenate([tokens, pairs[inside]]), np.concatenate([at, at[1:][inside]])


def _once(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every n-gram, once for each text and in the order of texts, then hashes."""
    found, text = features(block)
    hashes, column = np.unique(found, return_inverse=True)
    pairs = np.unique(text * len(hashes) + column)
    return hashes[pairs % len(hashes)], (block.first + pairs // len(hashes)).astype(np.int32)


@dataclass
class Model:
    """Weights by n-gram hash; the hashes are sorted."""

    hashes: np.ndarray
    weights: np.ndarray
    scale: float  # of the margin, and what is added to it, to give log odds
    shift: float

    def margins(self, block: Block) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(block.texts)
        found, text = features(block)
        place = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
        hit = self.hashes[place] == found
        once = np.unique(text[hit] * len(self.hashes) + place[hit])
        return np.bincount(once // len(self.hashes), self.weights[once % len(self.hashes)], block.texts)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of being good, for each text."""
        margins = np.concatenate([np.zeros(0), *(self.margins(block) for block in blocks(texts))])
        return 1 / (1 + np.exp(-np.clip(self.scale * margins + self.shift, -30, 30)))


def hinge_fit(rows: list[np.ndarray], values: np.ndarray, signs: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Weights of a linear model with squared-norm penalty and hinge loss, by dual coordinate descent.

    Text i has the features `rows[i]`, each with its value in `values`.
    """
    weights, alpha = np.zeros(len(values)), np.zeros(len(rows))
    norms = np.array([(values[row] ** 2).sum() for row in rows])
    rng = np.random.default_rng(3)
    for _ in range(PASSES):
        moved = 0.0
        for i in rng.permutation(np.flatnonzero(norms > 0)).tolist():
            row = rows[i]
            slope = signs[i] * (weights[row] @ values[row]) - 1
            new = min(max(alpha[i] - slope / norms[i], 0.0), costs[i])
            if new != alpha[i]:
                weights[row] += (new - alpha[i]) * signs[i] * values[row]
                moved = max(moved, abs(new - alpha[i]))
                alpha[i] = new
        if moved < 1e-3:
            break
    return weights * values


def _odds(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Scale and shift that turn margins into log odds, by Newton's method on a damped log loss."""
    x = np.stack([margins, np.ones(len(margins))], 1)
    beta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (p - labels) + 0.1 * (beta - [1.0, 0.0])
        beta = beta - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
    return max(float(beta[0]), 0.01), float(beta[1])


def train(sample: Sequence[tuple[str, int]]) -> Model:
    """Fit to labelled texts; a fifth of them only serves to turn margins into probabilities."""
    labels = np.array([label for _, label in sample], np.int64)
    if len(set(labels.tolist())) < 2:
        return Model(np.zeros(0, np.uint64), np.zeros(0), 1.0, float(labels.sum() * 2 - len(labels)) if len(labels) else 0.0)
    parts = [_once(block) for block in blocks(pa.array([text for text, _ in sample]))]
    found, text = (np.concatenate(part) for part in zip(*parts, strict=True))
    del parts
    hashes, column = np.unique(found, return_inverse=True)
    del found
    fitted = np.arange(len(labels)) % 5 > 0
    used = fitted[text]
    good = np.bincount(column[used], labels[text[used]], len(hashes))
    bad = np.bincount(column[used], 1 - labels[text[used]], len(hashes))
    often = good + bad >= MIN_TEXTS
    ratio = np.log((good + 1) / (good.sum() + len(good))) - np.log((bad + 1) / (bad.sum() + len(bad)))
    place = np.cumsum(often) - 1
    keep = often[column]
    rows = np.split(place[column[keep]], np.searchsorted(text[keep], np.arange(1, len(labels))))
    # Long texts have more n-grams, so each text counts by its share of them.
    chosen = np.flatnonzero(fitted)
    costs = COST / np.maximum(np.bincount(labels[chosen], minlength=2), 1)[labels[chosen]] * len(chosen) / 2
    weights = hinge_fit([rows[i] for i in chosen], ratio[often], 2 * labels[chosen] - 1, costs)
    model = Model(hashes[often], weights, 1.0, 0.0)
    rest = ~fitted if len({*labels[~fitted].tolist()}) == 2 else fitted
    margins = np.array([weights[row].sum() for row in rows])
    model.scale, model.shift = _odds(margins[rest], labels[rest])
    return model


def score_documents(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, per_class: int = PER_CLASS) -> DataFrame:
    """doc_id, held_out, score and predicted of every document.

    The model learns from labelled documents outside fold `held_out` only. Null texts
    score as empty ones do.
    """
    usable = fold(F.col("doc_id"), folds) != held_out
    model = train(labelled_sample(docs, labels, "quality", usable, per_class))
    sent = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([docs.schema["doc_id"], T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sent.value.scores(batch.column(1)))], schema.names)

    scored = docs.select("doc_id", "text").mapInArrow(run, schema)
    return scored.select(
        "doc_id",
        (fold(F.col("doc_id"), folds) == held_out).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )

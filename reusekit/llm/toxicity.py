"""Score texts for toxicity with a small bidirectional gated recurrent network, trained in numpy.

A text is read in overlapping windows of words, and its score is that of its worst
window, so a single insult in a long text counts. A word enters the network as

* how often each letter occurs in it, through learned weights
* learned vectors for its first three and first six bytes, and for all of it, which
  start from how much more often that occurs in toxic than in other texts, measured
  in standard errors; so an insult is known in forms that were never seen

Two gated recurrent layers read a window from either end. A learned attention
weight for each word then pools their states into one, which gives the score.

Training takes a bounded sample of labelled texts. Only whole texts are labelled, so
each pass learns from the window of a text that scores highest so far.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reusekit.llm.samples import fold, labelled_sample
from reusekit.llm.words import Block, blocks, in_parts

WINDOW, STRIDE = 40, 20
STATE, SPELLING, VECTOR = 8, 4, 2
# Bytes from the start of a word that have a vector; 0 stands for the whole word.
OPENINGS = (0, 6, 3)
# Labelled texts used for each class.
PER_CLASS = 1000
# Training steps, of BATCH windows each; which windows teach is decided anew in each phase.
PHASES, STEPS, RATE, BATCH = 10, 40, 0.02, 64
THRESHOLD = 0.7

_LETTER = np.full(256, 31, np.uint8)  # letters 0-25, digits 26, lead bytes 27, punctuation 31
_LETTER[97:123] = np.arange(26)
_LETTER[48:58] = 26
_LETTER[128:] = 27
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[b for b in range(33, 127) if not chr(b).isalnum()]] = True


def trim(block: Block) -> None:
    """Leave out punctuation at both ends of each word; a word of only punctuation becomes empty."""
    starts, ends = block.starts.copy(), block.ends.copy()
    at = np.arange(len(starts))
    while len(at := at[(ends[at] > starts[at]) & _PUNCTUATION[block.data[np.maximum(ends[at], 1) - 1]]]):
        ends[at] -= 1
    at = np.flatnonzero(ends > starts)
    while len(at := at[_PUNCTUATION[block.data[starts[at]]]]):
        starts[at] += 1
    block.starts, block.ends = starts, ends


def letter_counts(block: Block, words: np.ndarray) -> np.ndarray:
    """How often each kind of letter occurs in the given words."""
    lengths = block.ends[words] - block.starts[words]
    rows = np.repeat(np.arange(len(words)), lengths)
    at = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(block.starts[words], lengths)
    counts = np.bincount(rows * 32 + _LETTER[block.data[at]], minlength=32 * len(words))
    return np.minimum(counts.reshape(-1, 32), 4).astype(np.float32)


def windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and text of each window: at least one for each text, the last ending with the text."""
    lengths = np.diff(offsets)
    counts = np.maximum(-(-(lengths - WINDOW) // STRIDE), 0) + 1
    text = np.repeat(np.arange(len(lengths)), counts)
    step = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return offsets[text] + np.minimum(step * STRIDE, np.maximum(lengths[text] - WINDOW, 0)), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Inputs:
    """Distinct words of a block as the network takes them, and windows of positions in that list.

    Position 0 stands for no word.
    """

    known: np.ndarray  # row of each opening in its vocabulary, 0 if it has none
    letters: np.ndarray
    windows: np.ndarray
    text: np.ndarray


class Network:
    def __init__(self, openings: list[tuple[np.ndarray, np.ndarray]]):
        """`openings`: for each length, sorted hashes and how typical of toxic texts each is."""
        rng = np.random.default_rng(1)
        self.vocabularies = [hashes for hashes, _ in openings]
        size = VECTOR * len(openings) + SPELLING
        self.p = {f"opening_{k}": np.zeros((len(weight) + 1, VECTOR)) for k, (_, weight) in enumerate(openings)}
        for k, (_, weight) in enumerate(openings):
            self.p[f"opening_{k}"][1:, 0] = weight
        self.p |= {
            "letters": rng.normal(0, 0.02, (32, SPELLING)),
            "out": rng.normal(0, 0.3, 2 * STATE),
            "bias": np.zeros(1),
            "attention": rng.normal(0, 0.3, 2 * STATE),
        }
        for side in ("ahead", "back"):
            self.p[f"in_{side}"] = rng.normal(0, size**-0.5, (size, 3 * STATE))
            self.p[f"state_{side}"] = rng.normal(0, STATE**-0.5, (STATE, 3 * STATE))
            self.p[f"bias_{side}"] = np.zeros(3 * STATE)
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def inputs(self, block: Block) -> Inputs:
        """The block's words must be trimmed."""
        _, first, place = np.unique(block.hashes(), return_index=True, return_inverse=True)
        known = np.zeros((len(first) + 1, len(OPENINGS)), np.int64)
        for k, (length, vocabulary) in enumerate(zip(OPENINGS, self.vocabularies, strict=True)):
            hashes = opening(block, length).hashes()[first]
            row = np.searchsorted(vocabulary, hashes)
            hit = (row < len(vocabulary)) & (np.append(vocabulary, np.uint64(0))[row] == hashes)
            known[1:, k] = np.where(hit, row + 1, 0)
        start, text = windows(block.word_offsets)
        at = start[:, None] + np.arange(WINDOW)
        inside = at < block.word_offsets[1:][text][:, None]
        place = np.append(place + 1, 0)
        return Inputs(
            known,
            np.concatenate([np.zeros((1, 32), np.float32), letter_counts(block, first)]),
            np.where(inside, place[np.minimum(at, len(place) - 1)], 0),
            text,
        )

    def _vectors(self, known: np.ndarray, letters: np.ndarray) -> np.ndarray:
        openings = [self.p[f"opening_{k}"][known[:, k]] for k in range(len(OPENINGS))]
        return np.concatenate([*openings, letters @ self.p["letters"]], axis=1)

    def _read(self, side: str, vectors: np.ndarray, places: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each word of each window; where there is no word the state stays."""
        given = (vectors @ self.p[f"in_{side}"] + self.p[f"bias_{side}"]).astype(np.float32)
        weights = self.p[f"state_{side}"]
        states = np.zeros((WINDOW, len(places), STATE), np.float32)
        state = np.zeros((len(places), STATE), np.float32)
        for t in range(WINDOW) if side == "ahead" else range(WINDOW - 1, -1, -1):
            x = given[places[:, t]]
            gates = _sigmoid(x[:, : 2 * STATE] + state @ weights[:, : 2 * STATE])
            update, reset = gates[:, :STATE], gates[:, STATE:]
            fresh = np.tanh(x[:, 2 * STATE :] + (reset * state) @ weights[:, 2 * STATE :])
            update = update * (places[:, t] > 0)[:, None]
            if keep is not None:
                keep.append((t, state, update, reset, fresh))
            state = state + update * (fresh - state)
            states[t] = state
        return states

    def scores(self, x: Inputs, chosen: np.ndarray | None = None) -> np.ndarray:
        """Probability for each window."""
        places = x.windows if chosen is None else x.windows[chosen]
        vectors = self._vectors(x.known, x.letters)
        out = np.empty(len(places), np.float32)
        for k in range(0, len(places), 2048):
            out[k : k + 2048] = self._pool(vectors, places[k : k + 2048])[0]
        return out

    def _pool(self, vectors: np.ndarray, places: np.ndarray, keep: dict | None = None):
        kept = {side: [] if keep is not None else None for side in ("ahead", "back")}
        states = np.concatenate([self._read(side, vectors, places, kept[side]) for side in kept], axis=2)
        weight = states @ self.p["attention"] - 30 * (places.T == 0)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbs->bs", weight, states)
        score = _sigmoid(pooled @ self.p["out"] + self.p["bias"])
        if keep is not None:
            keep |= kept | {"states": states, "weight": weight, "pooled": pooled}
        return score, keep

    def gradients(self, x: Inputs, chosen: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss over the chosen windows, for every parameter."""
        places = x.windows[chosen]
        used, places = np.unique(places, return_inverse=True)
        places = places.reshape(-1, WINDOW) if used[0] == 0 else places.reshape(-1, WINDOW) + 1
        used = used if used[0] == 0 else np.append(0, used)
        known, letters = x.known[used], x.letters[used]
        vectors = self._vectors(known, letters)
        score, kept = self._pool(vectors, places, {})
        states, weight, pooled = kept["states"], kept["weight"], kept["pooled"]
        wrong = ((score - wanted) / len(wanted)).astype(np.float32)
        g = {"out": pooled.T @ wrong, "bias": wrong.sum(keepdims=True)}
        d_pooled = wrong[:, None] * self.p["out"]
        d_weight = weight * np.einsum("bs,tbs->tb", d_pooled, states - pooled)
        g["attention"] = np.einsum("tb,tbs->s", d_weight, states)
        d_states = weight[:, :, None] * d_pooled + d_weight[:, :, None] * self.p["attention"]
        d_vectors = np.zeros_like(vectors)
        for n, side in enumerate(("ahead", "back")):
            weights = self.p[f"state_{side}"]
            d_given = np.zeros((len(vectors), 3 * STATE), np.float32)
            g_state, carry = np.zeros_like(weights), np.zeros((len(places), STATE), np.float32)
            for t, before, update, reset, fresh in reversed(kept[side]):
                carry = carry + d_states[t][:, n * STATE : (n + 1) * STATE]
                d_fresh = carry * update * (1 - fresh**2)
                d_mixed = d_fresh @ weights[:, 2 * STATE :].T
                d_update = carry * (fresh - before) * update * (1 - update)
                d_reset = d_mixed * before * reset * (1 - reset)
                d_gates = np.concatenate([d_update, d_reset], axis=1)
                d_step = np.concatenate([d_gates, d_fresh], axis=1)
                g_state[:, : 2 * STATE] += before.T @ d_gates
                g_state[:, 2 * STATE :] += (reset * before).T @ d_fresh
                carry = carry * (1 - update) + d_mixed * reset + d_gates @ weights[:, : 2 * STATE].T
                np.add.at(d_given, places[:, t], d_step)
            g[f"in_{side}"], g[f"state_{side}"] = vectors.T @ d_given, g_state
            g[f"bias_{side}"] = d_given.sum(axis=0)
            d_vectors += d_given @ self.p[f"in_{side}"].T
        g["letters"] = letters.T @ d_vectors[:, -SPELLING:]
        for k in range(len(OPENINGS)):
            own = g[f"opening_{k}"] = np.zeros_like(self.p[f"opening_{k}"])
            np.add.at(own, known[:, k], d_vectors[:, k * VECTOR : (k + 1) * VECTOR])
            own[0] = 0
        return g


def opening(block: Block, length: int) -> Block:
    """The same texts with each word cut to its first bytes; 0 leaves words whole."""
    return replace(block, ends=np.minimum(block.ends, block.starts + length)) if length else block


def word_weights(block: Block, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words (or openings) in at least three texts, by hash, and how typical of label 1 each is (-1 to 3)."""
    pairs = np.unique(np.stack([block.hashes(), block.text_of_word().astype(np.uint64)], 1), axis=0)
    words, row = np.unique(pairs[:, 0], return_inverse=True)
    toxic = labels[pairs[:, 1].astype(np.int64)]
    inside, outside = np.bincount(row, toxic, len(words)), np.bincount(row, 1 - toxic, len(words))
    n1, n0 = max(labels.sum(), 1), max((1 - labels).sum(), 1)
    share = np.clip((inside + outside) / (n0 + n1), 1e-9, 1 - 1e-9)
    errors = (inside / n1 - outside / n0) / np.sqrt(share * (1 - share) * (1 / n0 + 1 / n1))
    often = np.flatnonzero(inside + outside >= 3)
    return words[often], np.clip(errors[often] / 5, -1, 3)


def train(sample: Sequence[tuple[str, int]]) -> Network:
    """Fit a network to labelled texts; with one label only it learns nothing but that label."""
    labels = np.array([label for _, label in sample], np.float32)
    block = next(blocks(pa.array([text for text, _ in sample]), lower=True, block_bytes=1 << 40), None)
    if block is None:
        return Network([(np.zeros(0, np.uint64), np.zeros(0))] * len(OPENINGS))
    trim(block)
    network = Network([word_weights(opening(block, length), labels) for length in OPENINGS])
    x = network.inputs(block)
    first = np.searchsorted(x.text, np.arange(len(labels)))
    typical = np.maximum(network._vectors(x.known, x.letters)[:, : -SPELLING : VECTOR].sum(axis=1), 0)[x.windows].sum(axis=1)
    rng = np.random.default_rng(2)
    mean = {k: np.zeros_like(v) for k, v in network.p.items()}
    square = {k: np.zeros_like(v) for k, v in network.p.items()}
    by_score = typical
    for phase in range(PHASES):
        if phase % 3 == 1:
            by_score = network.scores(x)
        worst = np.lexsort((by_score, x.text))[np.append(first[1:], len(x.text)) - 1]
        # A text that is not toxic has no toxic window, so any of them can teach that.
        other = first + (rng.random(len(first)) * np.diff(np.append(first, len(x.text)))).astype(int)
        chosen = np.concatenate([worst, other[labels == 0]])
        wanted = np.concatenate([labels, labels[labels == 0]])
        order = np.concatenate([rng.permutation(len(chosen)) for _ in range(1 + STEPS * BATCH // len(chosen))])
        for k in range(STEPS):
            part = order[k * BATCH : (k + 1) * BATCH]
            step = phase * STEPS + k + 1
            for name, g in network.gradients(x, chosen[part], wanted[part]).items():
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.01 * (g * g - square[name])
                rate = RATE * (1 - phase / PHASES) * (0.1 if name.startswith("opening") else 1)
                size = np.sqrt(square[name] / (1 - 0.99**step)) + 1e-6
                network.p[name] -= rate * mean[name] / (1 - 0.9**step) / size
    return network


def score_texts(network: Network, texts: pa.Array) -> np.ndarray:
    """The highest window score of each text; blank texts are one window without words."""
    found = [np.zeros(0)]
    for block in blocks(texts, lower=True):
        trim(block)
        x = network.inputs(block)
        found.append(np.maximum.reduceat(network.scores(x), np.searchsorted(x.text, np.arange(block.texts))))
    return np.concatenate(found).astype(np.float64)


def fit(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1, per_class: int = PER_CLASS) -> Network:
    """A network that has learned from labelled documents outside fold `held_out`."""
    usable = fold(F.col("doc_id"), folds) != held_out
    return train(labelled_sample(docs, labels, "toxic", usable, per_class))


def score_documents(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """doc_id, held_out, score and predicted of every document; null texts score as empty ones do."""
    sent = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, folds, held_out))
    schema = T.StructType([docs.schema["doc_id"], T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(score_texts(sent.value, batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], schema.names)

    scored = docs.select("doc_id", "text").mapInArrow(run, schema)
    return scored.select(
        "doc_id",
        (fold(F.col("doc_id"), folds) == held_out).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score stays below THRESHOLD; columns stay as they are."""
    sent = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from in_parts(batch, score_texts(sent.value, batch.column(at)) < THRESHOLD)

    return docs.mapInArrow(run, docs.schema)

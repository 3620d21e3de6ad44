"""Phrase mining, whitening and chunked tokenizing against plain versions. All texts and numbers are made up."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from reusekit.llm import chunk_bpe, collocations, queries, whitening

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_collocations(docs, top, least):
    """All counts and all scores, without any bound."""
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = [word for word in re.split("[ \t]+", piece) if word]
            totals[lang] += len(words)
            for size in range(1, 6):
                counts.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    found = {}
    frequent = {phrase: a for phrase, a in counts.items() if len(phrase) > 2 and a >= least}
    for (lang, *words), a in frequent.items():
        longer = (
            other for other, b in frequent.items()
            if b >= a and other[0] == lang and len(other) > len(words) + 1
            and any(list(other[i : i + len(words)]) == words for i in range(1, len(other) - len(words) + 1))
        )
        if next(longer, None):
            continue
        cuts = []
        for k in range(1, len(words)):
            l, r = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
            cuts.append((1000 * a * totals[lang] // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {
        (lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, rows in found.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1)
    }


@pytest.mark.parametrize(("top", "wave"), [(7, 10), (1000, 10**6)])
def test_phrases_equal_a_full_count(spark, monkeypatch, top, wave):
    monkeypatch.setattr(collocations, "WAVE", wave)
    rng = random.Random(top + wave)
    words = ["de", "La", "la", "ção", "x", "Y", "zz", "q-1", "\x1c", "\xa0", "the"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [
        (rng.choice(["pt", "en", None]), "".join(w + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n", "\v", " "]) for w in rng.choices(words, weights, k=40)))
        for _ in range(120)
    ]
    docs += [("pt", None), (None, ""), ("fr", " . "), ("xx", "once upon a time"), *[("de", "immer gleich immer gleich")] * 9]
    df = spark.createDataFrame(docs, "lang string, text string").repartition(5)
    got = {tuple(row) for row in collocations.collocations(df, top=top, least=4).collect()}
    assert got == plain_collocations(docs, top, 4) != set()


def test_rare_pairs_of_frequent_words_are_not_counted_by_their_words(spark, monkeypatch):
    counted, grow = [], collocations._grow
    monkeypatch.setattr(collocations, "_grow", lambda *given, **named: counted.append(grow(*given, **named)) or counted[-1])
    # Each of the 40 words occurs often, but only one pair does.
    docs = [("en", f"w{i} w{(i + k) % 40}") for i in range(40) for k in range(1, 8)] + [("en", "salt lake")] * 9
    found = collocations.collocations(spark.createDataFrame(docs, "lang string, text string"), least=5).collect()
    assert [row.phrase for row in found] == ["salt lake"]
    assert counted[0].select("words").distinct().count() == 1


def test_words_that_are_also_names_of_languages_stay_in_their_own(spark):
    docs = [("de", "es ist gut, es ist so"), ("es", "de la casa de la playa"), ("de", "de es de"), ("es", "es de es"), ("en", "en en de")] * 5
    df = spark.createDataFrame(docs, "lang string, text string")
    got = [tuple(row) for row in collocations.collocations(df, least=4).collect()]
    expected = plain_collocations(docs, 2000, 4)
    assert set(got) == expected
    assert len(got) == len(expected)


def test_no_documents_have_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_solver_finds_the_largest_eigenvalues_also_repeated_and_tiny_ones():
    rng = np.random.default_rng(3)
    turn, _ = np.linalg.qr(rng.standard_normal((50, 50)))
    for spread in (np.arange(1.0, 51), np.repeat([4.0, 2, 1, 0, 0], 10), 0.4 ** np.arange(50), np.full(50, 3.0)):
        matrix = turn * spread @ turn.T
        values, vectors = whitening.main_components((matrix + matrix.T) / 2)
        expected = np.sort(spread[spread > 1e-11 * spread.sum()])[::-1][:32]
        assert np.allclose(values, expected, rtol=1e-4, atol=1e-13 * spread.sum())
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11)


def test_whitened_vectors_equal_a_direct_decomposition(spark):
    rng = np.random.default_rng(5)
    entries = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6))).astype(np.float32)
    rows = [(i, row) for i, row in enumerate(entries.tolist())]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, []), (905, [1.0])]
    schema = "vec_id bigint, embedding array<float>"
    got = whitening.whiten(spark.createDataFrame(rows + odd, schema).repartition(4), components=4).collect()
    assert {(row.vec_id, row.component) for row in got} == {(i, c) for i in range(300) for c in range(1, 5)}

    x = np.floor(64 * entries.astype(float)) + 1_000_000
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 300)
    expected = (centred @ vectors / np.sqrt(values))[:, ::-1]
    found = np.array([row.whitened for row in sorted(got, key=lambda row: (row.vec_id, row.component))]).reshape(300, 4)
    assert np.allclose(np.abs(found), np.abs(expected[:, :4]), atol=1e-8)
    assert all(row.identity_error < 1e-9 and row.n == 300 for row in got)
    whole = x.astype(int).astype(object)
    deviation = ((300 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert all(row.deviation == deviation[row.vec_id] for row in got)
    assert np.allclose([row.explained for row in got], [values[-row.component] / values.sum() for row in got])


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_vectors_without_variance_have_no_components(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect() == []


def test_deviations_beyond_64_bits_are_exact_or_null():
    numbers = np.array([[3, 1], [2**20, 0]])
    n = 2**41
    assert whitening._deviations(numbers, n, np.array([3 * n - 5, n])) == [25, None]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.WORD_FILE)


def test_chunks_are_joined_exactly(monkeypatch, tokenizer_path):
    cut_points = chunk_bpe.cut_points
    monkeypatch.setattr(chunk_bpe, "_LEAST_BYTES", 1)
    monkeypatch.setattr(chunk_bpe, "cut_points", lambda data: cut_points(data, 4))
    with open(tokenizer_path, encoding="utf-8") as file:
        bpe = chunk_bpe.ChunkBpe(file.read())
    plain = Tokenizer.from_file(tokenizer_path)
    parts = [
        "a", "b", "É", "e", "́", "İ", "ß", "'s", "'", "1", "!", ".", ",", "<|startoftext|>", "<|start", "oftext|>", " ", "  ",
        "\n", "\v", "\f", "\x85", "\xa0", " ", "ΑΣ", "漢字", "한", "ᄒ", "ᅡ", "ᆫ", "\x1c", "😀", "ﬁ", "​", "\0",
    ]
    rng = random.Random(9)
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 60)))
        ids = plain.encode(text, add_special_tokens=False).ids
        assert bpe.encode(text).tolist() == ids, text
        assert bpe.decode(ids) == plain.decode(ids, skip_special_tokens=False)


def test_copies_share_chunks_wherever_they_stand():
    rng = random.Random(2)
    quote = "".join(rng.choices("abcdefgh ", k=20_000)).encode()

    def chunks(data):
        points = chunk_bpe.cut_points(data)
        return {data[start:end] for start, end in zip(points, points[1:])}

    alone, quoted = chunks(quote), chunks("é, before ".encode() + quote + b" after")
    assert len(alone) > 40
    assert len(alone - quoted) <= 4


def test_documents_come_back_as_ids_and_text(spark, tokenizer_path):
    texts = [None, "", "Uma peça, two PIECES.", "0f" * 50_000, " \n ", "x " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    plain = Tokenizer.from_file(tokenizer_path)
    expected = {i: plain.encode(text or "", add_special_tokens=False).ids for i, text in enumerate(texts)}
    encoded = chunk_bpe.encode(docs, tokenizer_path)
    assert {row.doc_id: row.ids for row in encoded.collect()} == expected
    decoded = {row.doc_id: row.text for row in chunk_bpe.decode(encoded, tokenizer_path).collect()}
    assert decoded == {i: plain.decode(ids, skip_special_tokens=False) for i, ids in expected.items()}
    counts = {row.doc_id: row.n_tokens for row in chunk_bpe.token_digests(docs, tokenizer_path).collect()}
    assert counts == {i: len(ids) for i, ids in expected.items()}

"""Models on held-out rows, word counts, outliers and WARC round trips."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from reusekit.llm import interpolated_lm, quality_outliers, quality_svm, toxicity, warc

ODD = [None, "", " \t\n", "é", "a " * 30_000, "x" * 100_000, "$$$ --- !!!"]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up prose; the third of it with an insult is toxic and that with symbols is of low quality."""
    rng = np.random.default_rng(0)
    rows, labels = [], []
    for k in range(400):
        words = [f"w{int(x)}" for x in rng.zipf(1.3, int(rng.integers(60, 200))) if x < 10**6]
        toxic, junk = int(k % 3 == 0), int(k % 4 == 0)
        if toxic:
            words[int(rng.integers(len(words)))] = ("nitwit", "dunce")[k % 2] + "."
        rows.append((k, "$$$ ".join(words) if junk else " ".join(words), "en", "web"))
        labels.append((k, 1 - junk, toxic))
    rows += [(1000 + k, text, None, None) for k, text in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize(("model", "label"), [(toxicity, "toxic"), (quality_svm, "quality")])
def test_models_are_right_on_held_out_documents(corpus, model, label):
    docs, labels = corpus
    rows = model.score_documents(docs, labels).join(labels, "doc_id", "left").collect()
    assert len(rows) == 400 + len(ODD) and all(0 <= row.score <= 1 for row in rows)
    held_out = [row for row in rows if row.held_out and row[label] is not None]
    assert len(held_out) > 50 and np.mean([row.predicted == row[label] for row in held_out]) > 0.95
    empty = [row.score for row in rows if row.doc_id in (1000, 1001, 1002)]
    assert empty[0] == empty[1] == empty[2]
    assert model.score_documents(docs, labels.limit(0)).count() == len(rows)
    assert model.score_documents(docs.limit(0), labels).count() == 0


def test_every_learned_weight_counts_in_the_quality_score():
    block = next(quality_svm.blocks(quality_svm.pa.array(["word"])))
    own = quality_svm.features(block)[0][0]
    hashes = np.sort(np.array([own, own ^ np.uint64(1 << 40)], np.uint64))  # alike but for one high bit
    model = quality_svm.Model(hashes, np.where(hashes == own, 1.0, 5.0), 1.0, 0.0)
    assert model.scores(quality_svm.pa.array(["word"]))[0] == pytest.approx(1 / (1 + math.exp(-1)))


def test_gradients_of_the_network_match_differences(corpus):
    docs, _ = corpus
    sample = [(row.text, row.doc_id % 2) for row in docs.limit(12).collect()]
    block = next(toxicity.blocks(toxicity.pa.array([text for text, _ in sample])))
    labels = np.array([label for _, label in sample], np.float64)
    network = toxicity.Network([toxicity.word_weights(toxicity.opening(block, n), labels) for n in toxicity.OPENINGS])
    x = network.inputs(block)
    chosen, wanted = np.arange(8), np.arange(8) % 2
    gradients = network.gradients(x, chosen, wanted)

    def loss():
        p = network.scores(x, chosen).astype(np.float64)
        return -np.mean(np.log(np.where(wanted == 1, p, 1 - p)))

    for name in ("in_ahead", "state_ahead", "state_back", "attention", "out", "letters"):
        at = np.unravel_index(np.argmax(np.abs(gradients[name])), gradients[name].shape)
        kept = network.p[name][at]
        sides = []
        for step in (0.01, -0.01):
            network.p[name][at] = kept + step
            sides.append(loss())
        network.p[name][at] = kept
        assert gradients[name][at] == pytest.approx((sides[0] - sides[1]) / 0.02, rel=0.05, abs=1e-4)


def test_language_model_counts_all_training_texts(corpus):
    docs, _ = corpus
    texts = {row.doc_id: [*WORD.findall((row.text or "").lower()), None] for row in docs.collect()}
    test = {k: zlib.crc32(str(k).encode()) % 10 == 0 for k in texts}
    counts = Counter(word for k, words in texts.items() if not test[k] for word in words)
    total = counts.total()
    rows = interpolated_lm.score_documents(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = texts[row.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (test[row.doc_id], len(words), total)
        assert row.n_known == sum(counts[w] > 0 for w in words) and row.base_score == pytest.approx(base)
    held_out = [row for row in rows if row.held_out and row.doc_id < 400]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
    assert interpolated_lm.score_documents(docs.limit(0)).count() == 0


def test_text_counts_and_outliers(spark, corpus):
    docs, _ = corpus
    extra = [(5000, "a b c a b c x\n a b c\n\na b c x\na b c x", "en", "web"), (5001, "a a a a", "en", None)]
    docs = docs.union(spark.createDataFrame(extra, docs.schema))
    rows = {row.doc_id: row for row in quality_outliers.quality_verdicts(docs).collect()}
    for doc in docs.collect():
        text, row = doc.text or "", rows[doc.doc_id]
        words = WORD.findall(text)
        triples = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(triples)
        covered = {k + n for k, triple in enumerate(triples) if often[triple] > 1 for n in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (row.n_symbols, row.n_dup_lines) == (sum(text.count(s) for s in "#*$%&|<>"), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        if not row.base_failed:
            assert row.kept == ("$" not in text)
    assert quality_outliers.quality_verdicts(docs.limit(0)).count() == 0


def test_texts_of_small_groups_are_judged_too(spark):
    # Made-up texts: every tenth is spoiled with symbols.
    rng = np.random.default_rng(4)
    rows = []
    for k in range(220):
        rare = k >= 200
        words = [("longsyllables" if rare else "w") + str(x) for x in rng.integers(0, 5000, 120)]
        rows.append((k, ("$$$ " if k % 10 == 0 else " ").join(words), "fi" if rare else "en", f"site{k // 10}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {row.doc_id: row.kept for row in quality_outliers.quality_verdicts(docs).collect()}
    assert kept == {k: k % 10 > 0 for k in range(220)}


def test_archives_return_every_page(spark):
    long = "<p>é</p>" * 300
    pages = [(1, "http://a b\n", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", "WARC/1.1\r\n\r\n" * 200)]
    rows = {row.page_id: row for row in warc.round_trip(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for page, _, html in pages:
        payload = (html or "").encode()
        assert (rows[page].payload_bytes, rows[page].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert {page: row.refers_to for page, row in rows.items() if row.record_type == "revisit"} == {1: 2}
    assert warc.round_trip(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0

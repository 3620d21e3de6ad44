"""Repeated and null ids, clashing columns, very long texts, and searches against plain versions. All texts are made up."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reusekit.llm import decontamination, quality_outliers, samples, secret_scan, simhash_dedup, url_filter, warc


def test_secrets_are_the_same_however_few_hits_are_held(monkeypatch):
    rng = random.Random(1)
    parts = ["password", "passwd", "token", "api_key", "secret", "=", ":", " ", "abcdef", "AKIA", "A1B2C3D4", "0f" * 13, "ghp_", "npm_"]
    texts = ["".join(rng.choices(parts, k=60)).encode() for _ in range(200)]
    expected = [secret_scan.byte_spans(text) for text in texts]
    monkeypatch.setattr(secret_scan, "_HELD_HITS", 2)
    assert [secret_scan.byte_spans(text) for text in texts] == expected
    assert any(len(spans) > 2 for spans in expected)


def test_a_long_run_of_digits_is_one_secret():
    assert secret_scan.text_spans(b"x " + b"0f" * 1_000_000) == [("hex", 2, 2_000_002)]


def test_a_sample_takes_one_row_of_an_id_and_keeps_to_its_size(spark):
    rows = [(1, f"copy {k}") for k in range(300)] + [(k, "x" * 100) for k in range(2, 40)] + [(None, "nobody"), (50, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(1, 51)] + [(1, 1), (None, 1)], "doc_id long, toxic int")
    everything = samples.labelled_sample(docs, labels, "toxic", F.lit(True), 100)
    assert Counter(everything) == Counter([("copy 0", 1)] + [("x" * 100, k % 2) for k in range(2, 40)])
    few = samples.labelled_sample(docs, labels, "toxic", F.lit(True), 5)
    assert len(few) <= 10 and set(few) <= set(everything)
    small = samples.labelled_sample(docs, labels, "toxic", F.lit(True), 100, most_bytes=1050)
    assert 10 <= len(small) <= 11 and sum(len(text) for text, _ in small) <= 1050


def test_archives_hold_a_record_for_each_row_also_without_unique_ids(spark):
    long, other = "<p>é</p>" * 300, "<i>" * 400
    pages = [(1, "u", long), (1, "u", long), (1, "u", other), (2, "u", long), (None, "u", long), (None, None, None)]
    rows = warc.round_trip(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    sha = {html: hashlib.sha1((html or "").encode()).hexdigest() for _, _, html in pages}
    assert Counter((row.page_id, row.payload_digest, row.refers_to) for row in rows) == Counter(
        [(1, sha[long], 2), (1, sha[long], 2), (1, sha[other], None), (2, sha[long], None), (None, sha[long], None), (None, sha[None], None)]
    )


def test_archives_open_stores_by_the_names_spark_uses(tmp_path):
    folder = tmp_path / "new" / "warc"
    store, root = warc._store(f"file:{folder}")
    assert folder.is_dir() and root == str(folder) and store.type_name == "local"


def test_deduplication_keeps_columns_whatever_their_names(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(1, text, 7, "a"), (2, text, 8, "b"), (3, "other words here", 9, "c")], "doc_id long, text string, _row long, Row string")
    kept = {tuple(row) for row in simhash_dedup.drop_near_duplicates(docs).collect()}
    assert kept == {(1, text, 7, "a"), (3, "other words here", 9, "c")}


def test_counts_do_not_depend_on_how_positions_are_held(spark, monkeypatch):
    rng = random.Random(3)
    docs = spark.createDataFrame([(k, " ".join(rng.choices("abcd", k=k)), "en", "s") for k in range(60)], "doc_id long, text string, lang string, source string")
    expected = sorted(map(tuple, quality_outliers.text_counts(docs).collect()))
    monkeypatch.setattr(quality_outliers, "_POSITION_BITS", 5)  # so that texts of 32 words count as long
    assert sorted(map(tuple, quality_outliers.text_counts(docs).collect())) == expected


def test_block_tables_find_every_near_fingerprint():
    rng = np.random.default_rng(8)
    words = rng.integers(0, 2**63, (30, 12)).astype(np.uint64)
    group = decontamination._Group(list(enumerate(words)), 12)
    flips = [sum(1 << int(bit) for bit in rng.choice(64, int(rng.integers(0, 30)), replace=False)) for _ in range(3000)]
    prints = np.resize(group.prints, 3000) ^ np.array(flips, np.uint64)
    expected = {(i, k) for i, p in enumerate(prints) for k, own in enumerate(group.prints) if int(p ^ own).bit_count() <= decontamination.RADIUS}
    assert set(group.pairs(prints)) == expected
    assert len(expected) > 2000


def _shingles(words):
    size = min(5, len(words))
    return Counter(tuple(words[i : i + size]) for i in range(len(words) - size + 1))


def _similarity(a, b):
    shared = (a & b).total()
    return shared / (a.total() + b.total() - shared)


def test_benchmark_items_are_found_where_a_full_comparison_finds_them(spark):
    rng = random.Random(6)
    vocabulary = [f"w{k}" for k in range(400)]
    items = [(k, " ".join(rng.choices(vocabulary, k=rng.choice([3, 8, 20, 35, 60])))) for k in range(40)]
    docs = []
    for k in range(150):
        words = items[k % 40][1].split()
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        docs.append((k, " ".join(rng.choices(vocabulary, k=rng.randrange(30)) + words + rng.choices(vocabulary, k=rng.randrange(30)))))
    expected = set()
    for doc, text in docs:
        words = text.split()
        for item, wanted in items:
            wanted = wanted.split()
            n, shingles = min(len(wanted), len(words)), _shingles(wanted)
            if len(wanted) < 5:
                found = any(words[i : i + n] == wanted for i in range(len(words) - n + 1))
            else:
                found = len(words) >= 5 and max(_similarity(_shingles(words[i : i + n]), shingles) for i in range(len(words) - n + 1)) >= 0.8
            if found:
                expected.add((doc, item))
    found = decontamination.find_items(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {(row.doc_id, row.item_id) for row in found.collect()} == expected
    assert 50 < len(expected) < 150


def test_url_patterns_with_other_letters_are_refused():
    with pytest.raises(ValueError, match="ASCII"):
        url_filter.WildcardAutomaton(["*café*"])

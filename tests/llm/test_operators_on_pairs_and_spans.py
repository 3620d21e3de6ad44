"""Secrets, URL rules, tokens, benchmark passages and near duplicates against plain versions."""

import hashlib
import os
import re
import sys
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash

from reusekit.llm import byte_bpe, decontamination, queries, secret_scan, simhash_dedup, url_filter
from reusekit.llm.words import PART_ROWS, blocks, hash_bytes, in_parts

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double"


def docs_of(spark, texts):
    """Documents with nulls in other columns and a column that clashes with names operators use."""
    return spark.createDataFrame([(k, text, None, "web", None, 0.5) for k, text in enumerate(texts)], DOCS)


@pytest.fixture
def odd_texts():
    return [None, "", " \t\n", "é", "a " * 50_000, "x" * 200_000, "same text here", "same text here"]


def test_secrets_match_a_plain_search(spark, odd_texts):
    # All credentials here are made up for the test.
    payload = "A1b2C3d4E5f6G7h8I9j0K1l2M3n4O5"
    good, bad = payload + secret_scan.checksum62(payload.encode()).decode(), payload + "000000"
    texts = [
        'é token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" end', "PassWord: abc password=abcdef", "AKIA" + "A1" * 9,
        f"ghp_{good} gho_{bad} npm_{good}", "0" * 23 + " " + "ab" * 12 + "A" + "f" * 24, "secretsecret='token=1234567'", *odd_texts,
    ]
    assign = re.compile(r"(?ai:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
    found = {row.doc_id: [tuple(s) for s in row.secrets] for row in secret_scan.find_secrets(docs_of(spark, texts)).collect()}
    for k, text in enumerate(texts):
        plain = [("assign", *m.span()) for m in assign.finditer(text or "") if len(m[1]) >= 6]
        plain += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        plain += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        assert [s for s in found[k] if s[0] in secret_scan.BASE_KINDS] == sorted(plain, key=lambda s: (s[1], s[0] != "assign"))
    assert [kind for kind, *_ in found[3] if kind not in secret_scan.BASE_KINDS] == ["github", "npm"]
    clean = {row.doc_id: row for row in secret_scan.redact_secrets(docs_of(spark, texts)).collect()}
    assert clean[0].text == "é [secret]\" end" and clean[0].n_chars == len(clean[0].text)
    assert clean[6].text is None and clean[8].text == " \t\n"
    report = {row.doc_id: row for row in secret_scan.secret_report(docs_of(spark, texts)).collect()}
    for k, row in report.items():
        base = [s for s in found[k] if s[0] in secret_scan.BASE_KINDS]
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s[0] == kind for s in base) for kind in secret_scan.BASE_KINDS]
        assert row.base_sha256 == hashlib.sha256(",".join(f"{a}:{b}:{c}" for a, b, c in base).encode()).hexdigest()
        assert row.spans == ",".join(f"{a}:{b}:{c}" for a, b, c in found[k])


def test_tokens_equal_the_rank_library_and_decode_to_the_text(spark, odd_texts):
    path = queries.rank_path()
    bpe = byte_bpe.ByteBpe(open(path, "rb").read())
    plain = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={v: k for k, v in bpe.token_bytes.items()}, special_tokens={})
    texts = ["a\x1c b", "  x  \n\n y ", "we'll  's", "😀😀 é\x85 q", "----- " * 3, "漢字 かな", *odd_texts]
    encoded = byte_bpe.encode(docs_of(spark, texts), path).cache()
    for row in encoded.collect():
        text = texts[row.doc_id] or ""
        assert row.ids == plain.encode_ordinary(text)
        assert row.starts == plain.decode_with_offsets(row.ids)[1]
    decoded = {row.doc_id: row.text for row in byte_bpe.decode(encoded, path).collect()}
    assert decoded == {k: text or "" for k, text in enumerate(texts)}


def test_remembered_tokens_take_four_bytes_each():
    bpe = byte_bpe.ByteBpe(open(queries.rank_path(), "rb").read())
    n_tokens = sum(len(bpe.encode(f"word{k}")) for k in range(1000))
    assert len(bpe.known) == 1000
    assert sum(map(sys.getsizeof, bpe.known.values())) == 1000 * sys.getsizeof(b"") + 4 * n_tokens


def test_batches_are_handed_on_in_parts():
    batch = pa.RecordBatch.from_pydict({"n": range(2 * PART_ROWS + 1)})
    assert [part.num_rows for part in in_parts(batch)] == [PART_ROWS, PART_ROWS, 1]
    odd = np.arange(batch.num_rows) % 2 == 1
    assert [n for part in in_parts(batch, odd) for n in part.column(0).to_pylist()] == list(range(1, 2 * PART_ROWS, 2))
    assert not list(in_parts(batch.slice(0, 0), odd[:0]))


def test_url_rules_and_patterns(spark):
    urls = {
        "http://ORG/x": "allow", "https://a.example.org/es/1?q": "block", "http://example.org/en/17#t": "block",
        "http://notexample.org/es/": "allow", "http://a.com/de/": "block", "http://a.com/x.org/": "allow", "x": "allow", "": "allow",
        "http://my-casino.com": "block", "http://a.com/casino": "allow", "http://a.com?x=/de/": "allow",
    }
    pages = spark.createDataFrame([*enumerate(urls), (99, None)], "page_id long, url string")
    rows = {row.page_id: row for row in url_filter.judge_urls(pages).collect()}
    assert [rows[k].verdict for k in range(len(urls))] == list(urls.values())
    assert (rows[0].host, rows[0].path, rows[0].rule) == ("org", "/x", "org/") and rows[99].rule is None


def test_automaton_equals_regular_expressions():
    rng = np.random.default_rng(0)
    word = lambda letters, n: "".join(rng.choice(list(letters), n))
    patterns = [word("ab/*", 7) for _ in range(40)]
    texts = [word("ab/", int(n)) for n in rng.integers(0, 12, 300)]
    got = url_filter.WildcardAutomaton(patterns).matches([text.encode() for text in texts])
    for k, pattern in enumerate(patterns):
        plain = re.sub(r"\*+", lambda m: "[^/]*" if len(m[0]) == 1 else ".*", pattern)
        assert [bool(re.fullmatch(plain, text)) for text in texts] == got[:, k].tolist()


def test_benchmark_items_are_found_wherever_they_stand(spark, odd_texts):
    rng = np.random.default_rng(1)
    prose = lambda n: [f"w{k}" for k in rng.integers(0, 5000, n)]
    items = [prose(n) for n in (2, 5, 14, 15, 16, 40, 41, 60, 300)]
    edited = [*items[7][:30], "changed", *items[7][31:]]
    texts = [" ".join([*prose(70), *item, *prose(n)]) for item in items for n in (0, 35)]
    texts += [" ".join(items[5]).upper(), " ".join(items[7][3:]), " ".join(prose(50) + edited), " ".join(prose(900))]
    wanted = {(2 * k + n, k) for k in range(len(items)) for n in (0, 1)} | {(18, 5), (19, 7), (20, 7)}
    bench = spark.createDataFrame([*((k, " ".join(item)) for k, item in enumerate(items)), (77, ""), (78, None)], "item_id int, text string")
    docs = docs_of(spark, texts + odd_texts)
    found = decontamination.find_items(docs, bench).collect()
    assert {(row.doc_id, row.item_id) for row in found} == wanted
    assert all(row.first_word == 70 and row.similarity == 1 for row in found if row.doc_id < 18)
    kept = decontamination.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {21, *range(22, 22 + len(odd_texts))}
    assert decontamination.find_items(docs, bench.limit(0)).count() == 0


def test_no_similar_passage_is_missed_at_any_length():
    rng = np.random.default_rng(5)
    lengths = [n for n in (10, 11, 12, 14, 20, 50) for _ in range(200)]
    items = [[f"w{k}" for k in rng.integers(0, 50_000, n)] for n in lengths]
    index = decontamination.ItemIndex([" ".join(item) for item in items])
    changed = {14: 0, 20: 0, 50: 4}  # one word, with which a similarity over 0.8 is left
    for edited in (False, True):
        chosen = [k for k, n in enumerate(lengths) if not edited or n in changed]
        texts = []
        for k in chosen:
            passage = list(items[k])
            if edited:
                passage[changed[lengths[k]]] = "changed"
            texts.append(" ".join(["before", *passage, "after"]))
        found = {(b.first + at, row) for b in blocks(pa.array(texts, pa.large_string()), lower=True) for at, row in index.search(b)}
        assert found == set(enumerate(chosen))


def _plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    runs = [b" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
    counts = Counter(bit for run in runs for bit in range(64) if xxhash.xxh64_intdigest(run, 42) >> bit & 1)
    return sum(1 << bit for bit, n in counts.items() if 2 * n > len(runs))


def test_fingerprints_and_groups_equal_a_plain_version(spark, odd_texts):
    rng = np.random.default_rng(2)
    base = [f"w{k}" for k in rng.integers(0, 3000, 400)]
    texts = [" ".join(base[:k] + ["new"] + base[k + 1 :]) for k in range(0, 400, 9)] + odd_texts + ["One", "two words"]
    rows = {row.doc_id: row for row in simhash_dedup.near_duplicate_groups(docs_of(spark, texts)).collect()}
    prints = [_plain_fingerprint(text) for text in texts]
    assert [int(rows[k].fingerprint, 16) for k in range(len(texts))] == prints
    label = list(range(len(texts)))
    for _ in texts:
        label = [min(label[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3) for a in prints]
    assert [rows[k].component_id for k in range(len(texts))] == label
    assert len(set(label)) < len(texts) - 5


def test_one_row_of_each_group_stays_with_null_and_repeated_ids(spark):
    rows = [(None, "a"), (None, "a"), (1, "b"), (1, "b"), (5, "b"), (None, "b"), (7, "c"), (7, "d"), (3, "d")]
    docs = spark.createDataFrame([(k, " ".join(f"{text}{n}" for n in range(40))) for k, text in rows], "doc_id long, text string")
    kept = simhash_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {(row.text[0], row.doc_id) for row in kept.collect()} == {("a", None), ("b", 1), ("c", 7), ("d", 3)}
    assert kept.count() == 4


def test_a_huge_group_is_searched_in_parts_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "GROUP_PART", 8)
    chain = [0]
    for k in range(60):  # each differs from the next in three bits
        chain.append(chain[-1] ^ (7 << (k % 20) * 3))
    points = spark.createDataFrame([(simhash_dedup._signed(p),) for p in set(chain)], "fingerprint long")
    links = simhash_dedup.fingerprint_links(points).collect()
    root = {row.fingerprint: row.fingerprint for row in points.collect()}
    for _ in root:
        for row in links:
            root[row.src] = root[row.dst] = min(root[row.src], root[row.dst])
    assert len(set(root.values())) == 1


def test_word_hash_of_bytes():
    assert hash_bytes(b"a") != hash_bytes(b"aa") and zlib.crc32(b"") == 0
    assert os.path.exists(queries.rank_path())

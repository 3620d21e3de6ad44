"""Mails with attachments, search that forgives typing errors, and usage forecasts. Names, texts and files are made up."""

import email
import email.policy
import random

import pytest
from planner_rows import D, T, frame, rows_of, tables

from reusekit.operators import mails, typed_lines, usage
from reusekit.plans.outbox import run_mails
from reusekit.plans.reuse import ReuseAnalysis
from reusekit.sources.drawings import drawing_index, list_drawing_folder, read_drawings


def _parts(message):
    parsed = email.message_from_bytes(message.encode("ascii"), policy=email.policy.default)
    (text,) = [p for p in parsed.walk() if p.get_content_type() == "text/plain"]
    files = [(p.get_filename(), p.get_content()) for p in parsed.iter_attachments()]
    return parsed["Subject"], text.get_content().replace("\r\n", "\n").rstrip("\n"), files


@pytest.mark.parametrize("body", ["", "Peças à mão.\n\n\t -123 [ação]\n.\nFrom here\n" + "ç" * 3000])
def test_any_reader_finds_the_parts_of_a_mail(body):
    content = b"%PDF-1.4\r\nFrom x\n.\n\x00\xff  "
    message = mails.mail_message("Peças para o pedido 7 " + "é" * 90, body, [("a/12.PDF", content), ("b/007.pdf", b"")])
    subject, text, files = _parts(message)
    assert subject == "Peças para o pedido 7 " + "é" * 90 and text == body.rstrip("\n")
    assert files == [("12.pdf", content), ("7.pdf", b"")]


def test_mails_of_a_run_hold_the_drawings_of_a_folder(spark, tmp_path):
    item = [(k, k, 100 + k, 1, f"PART {k}", 1, k, 0, "F", None, T("2025-01-01")) for k in (1, 2, 3)]
    site = tables(
        spark, item_master=item, item_variants=[(7, 1, "AZUL"), (8, 1, "VERDE"), (9, 2, "AZUL"), (10, 2, "VERDE")],
        bom_lines=[(1, 70, 5, 3, 1, 8, D(1)), (2, 70, 5, 3, 2, 10, D(1)), (3, 71, 5, 3, 2, 10, D(1))],
        stock_moves=[(k, 1, k, 7 if k == 1 else 9, T("2025-01-01"), T("2025-01-01"), D(5)) for k in (1, 2)],
    )
    folder = tmp_path / "drawings"
    folder.mkdir()
    for name in ("101.pdf", "101_rev2.pdf", "102.dwg", "5.pdf\n"):
        (folder / name).write_bytes(b"made up " + name.encode())
    listing = list_drawing_folder(spark, str(folder))
    assert {r.item_code for r in drawing_index(listing).collect()} == {101}
    a = ReuseAnalysis(site.with_table("drawings", listing))
    paths = [str(tmp_path / name) for name in ("outbox", "mails")]
    for _ in range(2):
        sent = {r.request_id: r for r in run_mails(spark, a, read_drawings(spark, str(folder)), *paths, run_id="day").collect()}
    assert {k: (r.attached, r.missing) for k, r in sent.items()} == {70: (1, 1), 71: (0, 1)}
    assert _parts(sent[70].message)[2] == [("101.pdf", b"made up 101.pdf")]
    assert spark.read.parquet(paths[1]).count() == 2


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_typed_lines_find_every_name_within_two_errors(spark):
    rng = random.Random(5)
    names = sorted({"".join(rng.choices("ab ", [3, 2, 1], k=rng.randint(1, 12))).strip() or "a" for _ in range(150)}) + ["long note " * 300]
    typed = [(k, "".join(rng.choices("abc", k=rng.randint(0, 12)))) for k in range(150)] + [(900, None), (901, "long note " * 300 + "x"), (902, names[3]), (903, names[3])]
    expected = set()
    for k, text in typed:
        near = {name: _distance(text, name) for name in names if text is not None and abs(len(text) - len(name)) <= 2}
        near = {name: d for name, d in near.items() if d <= 2}
        expected |= {(k, text, name, 1, d, d == min(near.values())) for name, d in near.items()}
    found = typed_lines.typed_line_matches(
        spark.createDataFrame(typed, "typed_id bigint, typed string"), spark.createDataFrame([(n, 1) for n in names], "name string, items bigint"))
    assert {tuple(r) for r in found.collect()} == expected
    assert found.count() == len(expected) > 500


def test_case_accents_and_blanks_do_not_tell_names_apart(spark):
    texts = ["Ação  Única ", "\tACAO UNICA", "ação unica", None, " \n", "Outra"]
    items = [(k, k, k, 1, text, 1, k, 0, "F", None, T("2025-01-01")) for k, text in enumerate(texts)]
    assert rows_of(typed_lines.item_names(tables(spark, item_master=items)).collect()) == [("acao unica", 3), ("outra", 1)]


def test_forecast_equals_a_plain_weighted_mean(spark):
    def use(k, day, qty, item=1, company=1):
        return (k, company, item, None, T(day), T(day), D(qty))

    moves = [use(1, "2025-10-03", 50), use(2, "2025-10-05", -4), use(3, "2025-10-09", -2), use(4, "2025-12-31 23:59:59", -8), use(4, "2025-12-31 23:59:59", -8),
             use(5, "2026-01-01", -99), use(6, "2025-11-01", -1, item=2), use(7, "2025-11-01", -1, item=3, company=2), use(8, "2026-03-01", -1, item=4)]
    found = usage.component_usage_forecast(tables(spark, stock_moves=moves), fading=0.5).collect()
    assert rows_of(found) == [(1, round((6 * 0.25 + 8) / 1.75, 6), T("2025-12-31 23:59:59"), 2), (2, round(0.5 / 1.75, 6), T("2025-11-01"), 1)]
    assert usage.component_usage_forecast(tables(spark)).collect() == []


def test_forecast_beats_the_last_quarter_on_held_out_months(spark):
    rng = random.Random(1)
    moves, actual, naive = [], {}, {}
    for item in range(200):
        rate = rng.choice([0.1, 0.3, 1.0])
        for month in range(30):
            if rng.random() < rate:
                qty = rng.randint(1, 20)
                day = f"{2024 + month // 12}-{month % 12 + 1:02}-10"
                moves.append((len(moves), 1, item, None, T(day), T(day), D(-qty)))
                if month >= 24:
                    actual[item] = actual.get(item, 0) + qty / 6
                elif month >= 21:
                    naive[item] = naive.get(item, 0) + qty / 3
    found = {r.item_id: r.forecast for r in usage.component_usage_forecast(tables(spark, stock_moves=moves)).collect()}

    def error(forecast):
        return sum((forecast.get(item, 0) - actual.get(item, 0)) ** 2 for item in found)

    assert error(found) < 0.6 * error(naive)

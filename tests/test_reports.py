"""Report text, HTML escaping and the outbox, against plain-Python rebuilds."""

import datetime as dt
import os

from planner_rows import D
from reusekit.operators import reports
from reusekit.operators.substitutes import PROPOSAL_COLUMNS
from reusekit.plans import outbox
from reusekit.plans.reuse import ReuseAnalysis
from reusekit.sources.tables import Tables

PROPOSAL_SCHEMA = (
    "request_id bigint, item_code bigint, variant_id bigint, description string, qty bigint, kind string, "
    "sub_item_code bigint, sub_variant_id bigint, sub_variant_desc string, sub_net decimal(38,4)"
)
WRITTEN_AT = dt.datetime(2026, 1, 1, 15, 30)


def _blank(v):
    return "" if v is None else str(v)


def python_line(p) -> str:
    """The report line of one proposal, built with Python's own formatting."""
    unit = "unidades" if p.qty > 1 else "unidade"
    net = _blank(None if p.sub_net is None else int(p.sub_net))
    start = f"\t -{_blank(p.item_code):<6}[{_blank(p.variant_id):<6}] {_blank(p.qty):<3} {unit:<8}"
    if p.kind == "similar":
        return (start + f" porem há saldo do item -{_blank(p.sub_item_code):>6}[{_blank(p.sub_variant_id):>6}] "
                f"{_blank(p.sub_variant_desc):>6} -{net:>3} und.")
    return start + f" porem há saldo do mesmo item com a mascara {_blank(p.sub_variant_id):>6} - {net:>3} und."


def python_bodies(proposals, greeting: str) -> dict:
    by_request = {}
    for p in proposals:
        by_request.setdefault(p.request_id, []).append(p)
    bodies = {}
    for request, rows in by_request.items():
        def key(p):
            return (0 if p.kind == "variant" else 1, p.item_code, p.variant_id is not None, p.variant_id or 0,
                    p.description or "", python_line(p))
        rows = sorted(rows, key=key)
        variant = [python_line(p) for p in rows if p.kind == "variant"]
        similar = [python_line(p) for p in rows if p.kind != "variant"]
        body = f"{greeting}.\n{reports.INTRO_TEXT.replace('{request}', str(request))}"
        for heading, lines in ((reports.VARIANT_HEADING, variant), (reports.SIMILAR_HEADING, similar)):
            if lines:
                body += f"\n\n{heading}\n" + "\n".join(lines)
        bodies[request] = body + "\n\n" + reports.CLOSING_TEXT
    return bodies


def test_lines_keep_long_codes_whole_and_use_the_plural_above_one(spark):
    rows = [
        (1, 1234567, None, "A", 1, "variant", 1234567, 3, "AZUL", D("5.9")),
        (1, 12, 4, "B", 2, "similar", 99, None, None, D(12)),
    ]
    df = spark.createDataFrame(rows, PROPOSAL_SCHEMA)
    got = [r.line for r in reports.proposal_lines(df).orderBy("item_code").collect()]
    assert got == [python_line(r) for r in sorted(df.collect(), key=lambda r: r.item_code)]
    assert "1234567[" in got[1] and "unidade " in got[1]
    assert "unidades" in got[0]


def test_text_reports_match_a_python_rebuild_and_ignore_partitioning(spark, data_root):
    for folder in ("sf0.001", "odd"):
        reviewed = ReuseAnalysis(Tables(spark, os.path.join(data_root, folder))).reviewed.cache()
        expected = python_bodies(reviewed.collect(), "Boa tarde")
        for parts in (1, 7):
            got = reports.text_report(reviewed.repartition(parts), WRITTEN_AT).collect()
            assert {r.request_id: r.body for r in got} == expected
            assert all(r.subject == reports.SUBJECT_TEXT + str(r.request_id) for r in got)
        reviewed.unpersist()


def test_html_escapes_text_and_fills_empty_sections(spark):
    # A made-up description with markup characters, to check escaping.
    proposals = spark.createDataFrame(
        [(5, 11, 1, 'TAMPO <B> & "C"', 1, "variant", 11, 2, "AZUL", D(1))], PROPOSAL_SCHEMA
    )
    gaps = spark.createDataFrame(
        [], "request_id bigint, item_code bigint, variant_id bigint, required decimal(38,4), planned decimal(38,4), status string"
    )
    colours = spark.createDataFrame([], "request_id bigint, colour string, item_code bigint, lines bigint, qty bigint")
    (row,) = reports.html_report(gaps, proposals, colours).collect()
    assert "TAMPO &lt;B&gt; &amp; &quot;C&quot;" in row.html
    assert "<B>" not in row.html
    assert row.html.count("Nada a listar.") == 3


def test_outbox_rerun_replaces_its_own_partition(spark, data_root, tmp_path):
    a = ReuseAnalysis(Tables(spark, os.path.join(data_root, "sf0.001")))
    path = str(tmp_path / "outbox")
    first = sorted(tuple(r) for r in outbox.run_outbox(spark, a, path, "day1").collect())
    again = sorted(tuple(r) for r in outbox.run_outbox(spark, a, path, "day1").collect())
    other = outbox.run_outbox(spark, a, path, "day2").count()
    assert first == again
    assert other == len(first)
    stored = spark.read.parquet(path)
    assert stored.count() == 2 * len(first)
    expected_requests = {r.request_id for r in a.reviewed.select("request_id").distinct().collect()}
    assert {r[1] for r in first} == expected_requests


def test_a_run_without_proposals_stores_no_report(spark, data_root, tmp_path):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    empty = t.with_table("bom_lines", t.bom_lines.limit(0))
    a = ReuseAnalysis(empty)
    path = str(tmp_path / "outbox")
    assert outbox.run_outbox(spark, a, path, "quiet").count() == 0
    assert not os.path.exists(os.path.join(path, "run_id=quiet"))
    assert a.reviewed.columns == PROPOSAL_COLUMNS

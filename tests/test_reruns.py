"""Reruns and retries of jobs that store tables, streams over any table layout, and dirty measures."""

import datetime as dt
import os

import pytest
from planner_rows import D, T, rows_of, tables
from pyspark.sql import functions as F

from reusekit.functions.geometry import orientation_free_distance
from reusekit.functions.measures import parse_measure_rounded, parse_measure_strict
from reusekit.operators import quality, stock
from reusekit.plans import shipment_check
from reusekit.plans.outbox import run_outbox
from reusekit.plans.reuse import ReuseAnalysis
from reusekit.sources.ledger import read_ledger
from reusekit.sources.runs import write_run
from reusekit.sources.schemas import SCHEMAS
from reusekit.sources.tables import SchemaMismatch, Tables
from reusekit.streaming import balances


def _site(spark, links, stocked=2):
    item = (1, 1, 11, 1, "ITEM A", 1, 100, 0, "F", None, T("2025-01-01"))
    orders = [(k, 1000 + k, 100, 7, D(1), 77, 5, [10], T("2025-01-01")) for k in (1, 2)]
    moves = [(1, 1, 1, 7, T("2025-01-01"), T("2025-01-01"), D(stocked))]
    return tables(spark, item_master=[item], item_variants=[(7, 1, "BRANCO")], work_orders=orders, shipment_orders=links, stock_moves=moves)


def test_a_shipment_that_arrives_before_a_retry_waits_for_the_next_run(spark, tmp_path):
    paths = {f"{name}_path": str(tmp_path / name) for name in ("ledger", "out", "state")}
    first, late = (1, 436100, 1, T("2025-06-01")), (2, 436200, 2, T("2025-06-02"))
    check = shipment_check.incremental_shipment_check
    before = rows_of(check(spark, _site(spark, [first]), run_id="a", **paths).collect())
    retried = check(spark, _site(spark, [first, late], stocked=9), run_id="a", **paths)
    assert rows_of(retried.collect()) == before != []
    assert {r.shipment_no for r in read_ledger(spark, paths["ledger_path"]).collect()} == {436100}
    following = check(spark, _site(spark, [first, late]), run_id="b", **paths)
    assert {r.shipment_no for r in following.collect()} == {436200}
    assert {r.shipment_no for r in read_ledger(spark, paths["ledger_path"]).collect()} == {436100, 436200}


def test_a_rerun_replaces_only_its_own_partition(spark, tmp_path):
    path = str(tmp_path / "runs")
    for run, count in (("a", 3), ("b", 2), ("a", 0)):
        write_run(spark.range(count), path, run)
    assert {r.run_id for r in spark.read.parquet(path).collect()} == {"b"}


def test_a_rerun_without_proposals_clears_the_reports(spark, data_root, tmp_path):
    path = str(tmp_path / "outbox")
    full = Tables(spark, os.path.join(data_root, "sf0.001"))
    assert run_outbox(spark, ReuseAnalysis(full), path, "daily").count() > 0
    nothing = full.with_table("bom_lines", full.bom_lines.limit(0))
    assert run_outbox(spark, ReuseAnalysis(nothing), path, "daily").count() == 0
    assert spark.read.parquet(path).count() == 0


def test_a_surplus_snapshot_replaces_only_its_own_date(spark, tmp_path):
    path = str(tmp_path / "surplus")
    for day, count in ((1, 3), (2, 2), (1, 1)):
        stock.write_surplus_snapshot(spark.range(count), path, dt.datetime(2026, 1, day))
    assert rows_of(spark.read.parquet(path).groupBy("as_of_date").count().select("count").collect()) == [(1,), (2,)]


def test_a_stream_reads_a_table_stored_as_a_file_or_as_a_folder(spark, data_root, tmp_path):
    source = Tables(spark, os.path.join(data_root, "sf0.001"))
    source.stock_moves.repartition(3).write.parquet(str(tmp_path / "stock_moves.parquet"))
    found = []
    for name, site in (("file", source), ("folder", Tables(spark, str(tmp_path)))):
        table, state = str(tmp_path / name), str(tmp_path / f"{name}-state")
        balances.start_balance_stream(spark, site.stream_path("stock_moves"), table, state).awaitTermination()
        found.append(rows_of(balances.read_balances(spark, table).collect()))
    assert found[0] == found[1] != []


@pytest.mark.parametrize(
    ("text", "strict", "rounded"),
    [
        ("12\n", 0, 0), ("1.49999999999", 0, 1), ("12.5000000001", 0, 13), ("12,5", 12.5, 12), ("13,5", 13.5, 14),
        ("-0,5", -0.5, 0), ("-1,5", -1.5, -2), (",5", 0, 0), ("7.", 0, 7), ("1234567890123", 1234567890123, 1234567890123),
        ("9" * 40, 0, 0), (None, 0, 0),
    ],
)
def test_dirty_measures(spark, text, strict, rounded):
    row = spark.createDataFrame([(text,)], "t string").select(parse_measure_strict(F.col("t")), parse_measure_rounded(F.col("t")))
    assert tuple(map(float, row.first())) == (strict, rounded)


def test_distance_survives_any_measure(spark):
    sizes = spark.createDataFrame([("1234567890123", "1234567890123"), ("9" * 31, "-" + "9" * 31), ("3", "7")], "a string, b string")
    a, b = (parse_measure_strict(F.col(c)) for c in ("a", "b"))
    zero = F.lit(0)
    found = [r[0] for r in sizes.select(orientation_free_distance(a, zero, zero, b, zero, zero)).collect()]
    assert found[0] == 0 and found[1] >= 1e9 and found[2] == 4


def test_every_listed_input_is_checked_for_its_types(spark, data_root, tmp_path):
    good = Tables(spark, os.path.join(data_root, "sf0.001"))
    good.item_attributes.withColumn("item_id", F.col("item_id").cast("string")).write.parquet(str(tmp_path / "item_attributes.parquet"))
    others = {name: good.table(name) for name in SCHEMAS if name != "item_attributes"}
    with pytest.raises(SchemaMismatch, match="item_attributes"):
        quality.input_quality_report(Tables(spark, str(tmp_path), others))

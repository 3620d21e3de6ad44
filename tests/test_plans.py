"""Shape of the physical plans: no crossed sides, no Python rows, filters at the scan."""

import os
import re

from planner_rows import rows_of
from reusekit.operators import stock
from reusekit.plans import catalog
from reusekit.plans.reuse import ReuseAnalysis
from reusekit.sources.schemas import SCHEMAS
from reusekit.sources.tables import Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_has_no_cross_join_and_no_python(spark, data_root):
    plan = _plan(ReuseAnalysis(Tables(spark, os.path.join(data_root, "sf0.001"))).reviewed)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_every_batch_analysis_avoids_cross_joins_and_python_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    skipped = {
        # These write tables or run streams while they are built, and are checked elsewhere.
        "ledger_after_append", "incremental_shipment_check", "report_outbox", "input_quality_report",
        "stock_balance_stream", "shipment_release_stream", "similar_item_groups", "review_acceptance_model",
    }
    names = [n for n, f in vars(catalog).items() if callable(f) and not n.startswith("_")
             and getattr(f, "__module__", "") == catalog.__name__ and n not in skipped]
    assert len(names) > 40
    for name in names:
        plan = _plan(getattr(catalog, name)(spark, folder))
        assert "CartesianProduct" not in plan, name
        assert not any(node in plan for node in PYTHON_NODES), name


def test_surplus_scan_reads_only_needed_columns_and_pushes_the_company_filter(spark, data_root):
    df = stock.stock_surplus(Tables(spark, os.path.join(data_root, "sf0.001")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    moves_scan = [line for line in plan.splitlines() if "stock_moves.parquet" in line]
    assert moves_scan
    scan = moves_scan[0]
    columns = re.search(r"FileScan parquet \[([^\]]*)\]", scan).group(1)
    assert "recorded_at" not in columns and "move_id" in columns
    assert "EqualTo(company_id,1)" in scan
    assert "LessThanOrEqual(moved_at" in scan


def test_results_do_not_depend_on_input_partitioning(spark, data_root):
    folder = os.path.join(data_root, "odd")
    base = Tables(spark, folder)
    spread = Tables(spark, folder, {name: base.table(name).repartition(13) for name in SCHEMAS})
    one = Tables(spark, folder, {name: base.table(name).coalesce(1) for name in SCHEMAS})
    expected = rows_of(ReuseAnalysis(base).reviewed.collect())
    assert rows_of(ReuseAnalysis(spread).reviewed.collect()) == expected
    assert rows_of(ReuseAnalysis(one).reviewed.collect()) == expected

"""Integrity rules over the inputs, with offending rows quarantined for review.

Every input is read through its declared schema (a type drift fails the read).
Each rule is a filter or an anti-join, so counting and quarantining scale with the
tables; the counts of all rules come back as one small table, zeros included.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reusekit.operators.moves import MICROS_PER_HOUR, lag_micros
from reusekit.sources.tables import Tables

INPUTS = (
    "item_master", "item_variants", "item_attributes", "plan_entries", "stock_moves", "bom_lines", "work_orders",
    "shipment_orders", "processed_shipments",
)
KNOWN_ENTRY_TYPES = ("DC", "DD", "OFA", "OFM")


def _beyond_first(df: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct rows that occur beyond the first per key, with `copies` = how many times.

    The first row of a key is its smallest in column order (NULL first). Rows are
    first counted per identical row, an aggregate combined map-side, so a key or a
    group of copies holding a large share of the table shrinks to one row per
    distinct value in every task before anything is shuffled; the per-key first
    row is another such aggregate. Copies are counted, not written out one by one.
    """
    cols = list(df.columns)
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    firsts = counted.groupBy(*keys).agg(F.min(F.struct(*cols)).alias("_first")).select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], "_first"
    )
    joined = counted.join(firsts, [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)], "inner")
    is_first = F.struct(*[F.col(c) for c in cols]).eqNullSafe(F.col("_first"))
    copies = F.col("_n") - F.when(is_first, 1).otherwise(0)
    return joined.select(*cols, copies.alias("copies")).where(F.col("copies") > 0)


def _rules(t: Tables) -> list[tuple[str, str, Callable[[], DataFrame]]]:
    for name in INPUTS:  # a table of another type fails here, whether or not a rule reads it
        t.table(name)
    im = t.item_master
    late = lag_micros() > 24 * MICROS_PER_HOUR
    return [
        ("stock_moves", "duplicate_move", lambda: _beyond_first(t.stock_moves, ["move_id"])),
        ("stock_moves", "late_move", lambda: t.stock_moves.where(late).dropDuplicates(["move_id"])),
        ("plan_entries", "orphan_planning",
         lambda: t.plan_entries.join(im.select("planning_id"), "planning_id", "left_anti")),
        ("plan_entries", "other_type",
         lambda: t.plan_entries.where(~F.coalesce(F.col("entry_type").isin(*KNOWN_ENTRY_TYPES), F.lit(False)))),
        ("item_master", "missing_base",
         lambda: im.where(F.col("base_company_item_id").isNotNull()).join(
             im.select(F.col("company_item_id").alias("base_company_item_id")), "base_company_item_id", "left_anti")),
        ("bom_lines", "unknown_parent",
         lambda: t.bom_lines.join(
             im.select(F.col("company_item_id").alias("parent_company_item_id")), "parent_company_item_id",
             "left_anti")),
        ("shipment_orders", "unknown_order",
         lambda: t.shipment_orders.join(t.work_orders.select("order_id"), "order_id", "left_anti")),
        ("shipment_orders", "repeated_link",
         lambda: _beyond_first(t.shipment_orders, list(t.shipment_orders.columns))),
        ("processed_shipments", "repeated_number", lambda: _beyond_first(t.processed_shipments, ["shipment_no"])),
    ]


def _offending_rows(frame: DataFrame) -> DataFrame:
    """The number of offending rows of a rule's frame, weighting counted copies."""
    weight = F.col("copies") if "copies" in frame.columns else F.lit(1)
    return frame.agg(F.coalesce(F.sum(weight), F.lit(0)).cast("bigint").alias("rows"))


def quarantine(t: Tables, folder: str) -> dict[tuple[str, str], DataFrame]:
    """Store each rule's offending rows in `<folder>/<table>/<rule>`, in place of an earlier run's."""
    stored = {}
    for table, rule, rows in _rules(t):
        path = os.path.join(folder, table, rule)
        offending = rows()
        offending.write.mode("overwrite").parquet(path)
        stored[table, rule] = t.spark.read.schema(offending.schema).parquet(path)
    return stored


def quarantine_counts(stored: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """One row per rule: table_name, rule, rows (offending row count)."""
    counts = [
        _offending_rows(rows).select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "rows")
        for (table, rule), rows in stored.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def input_quality_report(t: Tables) -> DataFrame:
    """Offending row count per rule, without storing the rows."""
    return quarantine_counts({(table, rule): rows() for table, rule, rows in _rules(t)})


INPUT_QUALITY_REPORT_SQL = """
SELECT 'stock_moves' AS table_name, 'duplicate_move' AS rule, count(*) - count(DISTINCT move_id) AS rows FROM stock_moves
UNION ALL SELECT 'stock_moves', 'late_move', count(DISTINCT move_id) FROM stock_moves
  WHERE date_diff('microsecond', moved_at, recorded_at) > 24 * 3600000000
UNION ALL SELECT 'plan_entries', 'orphan_planning', count(*) FROM plan_entries
  WHERE planning_id NOT IN (SELECT planning_id FROM item_master WHERE planning_id IS NOT NULL)
UNION ALL SELECT 'plan_entries', 'other_type', count(*) FROM plan_entries
  WHERE entry_type IS NULL OR entry_type NOT IN ('DC', 'DD', 'OFA', 'OFM')
UNION ALL SELECT 'item_master', 'missing_base', count(*) FROM item_master
  WHERE base_company_item_id IS NOT NULL AND base_company_item_id NOT IN (SELECT company_item_id FROM item_master)
UNION ALL SELECT 'bom_lines', 'unknown_parent', count(*) FROM bom_lines
  WHERE parent_company_item_id NOT IN (SELECT company_item_id FROM item_master)
UNION ALL SELECT 'shipment_orders', 'unknown_order', count(*) FROM shipment_orders
  WHERE order_id NOT IN (SELECT order_id FROM work_orders)
UNION ALL SELECT 'shipment_orders', 'repeated_link', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shipment_orders))
  FROM shipment_orders
UNION ALL SELECT 'processed_shipments', 'repeated_number', count(*) - count(DISTINCT shipment_no) FROM processed_shipments
"""

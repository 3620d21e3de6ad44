"""What the factory must supply once stock and open orders are used, level by level.

Parts are needed for what is made of the items they go into, so an item is planned only
after all of those. Items are put on levels by the longest way down to them, and each
level is planned at once: supply is set against the needs of all parents together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reusekit import params
from reusekit.operators.stock import SUM_TYPE, move_totals, plan_entry_totals, zero
from reusekit.session import materialize
from reusekit.sources.tables import Tables


def company_items(t: Tables, company_id: int = params.COMPANY_ID) -> DataFrame:
    return t.item_master.where(F.col("company_id") == company_id)


def lines_between(structure: DataFrame, items: DataFrame) -> DataFrame:
    """Structure lines whose parent and child are both among the items."""
    for end in ("parent_company_item_id", "child_company_item_id"):
        structure = structure.join(items.select(F.col("company_item_id").alias(end)), end, "left_semi")
    return structure.select("structure_id", "parent_company_item_id", "child_company_item_id", "qty_per")


def _levels(lines: DataFrame) -> tuple[DataFrame, int]:
    """Per child the length of the longest way down to it (`child`, `level`), and the greatest of them."""
    reached = materialize(lines.select("child").distinct(), "plan-level")
    found, deepest = reached.withColumn("level", F.lit(1)), 0
    while not reached.isEmpty():
        deepest += 1
        below = lines.join(reached.withColumnRenamed("child", "parent"), "parent", "left_semi").select("child").distinct()
        reached = materialize(below, "plan-level")
        found = found.union(reached.withColumn("level", F.lit(deepest + 1)))
    return found.groupBy("child").agg(F.max("level").alias("level")), deepest


def net_manufacturing_plan(
    t: Tables, structure: DataFrame, as_of: dt.datetime = params.AS_OF, company_id: int = params.COMPANY_ID
) -> DataFrame:
    """Per item of the company what customers and other items need, what is there, and what is left to make.

    Columns: company_item_id, item_code, customer, parts, supply (open orders and stock at
    `as_of`) and to_make, in whole units. `structure` holds lines between these items and
    must be free of cycles; lines that repeat each count.
    """
    planned = plan_entry_totals(t, demand_types=params.CUSTOMER_DEMAND_TYPES).where("whole").drop("variant_id", "whole")
    moved = move_totals(t, as_of, company_id).where("whole").drop("variant_id", "whole")
    lines = structure.select(
        F.col("parent_company_item_id").alias("parent"), F.col("child_company_item_id").alias("child"), "qty_per"
    )
    levels, deepest = _levels(lines)
    levels = materialize(levels, "plan-levels")
    lines = materialize(lines.join(levels, "child"), "plan-lines")
    items = materialize(
        company_items(t, company_id)
        .join(planned, "planning_id", "left")
        .join(moved, "item_id", "left")
        .join(levels.withColumnRenamed("child", "company_item_id"), "company_item_id", "left")
        .select(
            "company_item_id", "item_code", F.coalesce("demand", zero()).cast(SUM_TYPE).alias("customer"),
            (F.coalesce("open_orders", zero()) + F.coalesce("on_hand", zero())).cast(SUM_TYPE).alias("supply"),
            F.coalesce("level", F.lit(0)).alias("level"),
        ),
        "plan-items",
    )
    done = None
    for level in range(deepest + 1):
        own = items.where(F.col("level") == level)
        if done is None:
            own = own.withColumn("parts", zero())
        else:
            made = done.where(F.col("to_make") > 0).select(F.col("company_item_id").alias("parent"), "to_make")
            needed = F.col("to_make").cast("decimal(19,0)") * F.col("qty_per")
            parts = lines.where(F.col("level") == level).join(made, "parent").groupBy(F.col("child").alias("company_item_id"))
            own = own.join(parts.agg(F.sum(needed).alias("parts")), "company_item_id", "left")
        parts = F.coalesce("parts", zero()).cast(SUM_TYPE)
        missing = F.greatest(F.col("customer") + parts - F.col("supply"), zero())
        level_plan = own.select(
            "company_item_id", "item_code", "customer", parts.alias("parts"), "supply", F.ceil(missing).cast("bigint").alias("to_make")
        )
        level_plan = materialize(level_plan, "plan-made")
        done = level_plan if done is None else done.union(level_plan)
    return done

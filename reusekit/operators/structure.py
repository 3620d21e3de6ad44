"""What requests need down all levels of the product structure.

Parts lists are expanded once for all items, not once for each request: the result says
how much of every part, at any depth, goes into one piece of an item. A request then
takes a single join. The expansion goes level by level and adds up equal pairs before the
next one, so many ways to the same part stay one row.

Structure lines on a cycle would never end and are set aside first. Lines that no cycle
can go through are peeled off from above and below until only a small core is left. In it,
the largest item that leads to each item is spread along the lines; items that also lead
back to that one form a cycle with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reusekit.operators.items import manufactured_items
from reusekit.operators.stock import SUM_TYPE, zero
from reusekit.session import materialize
from reusekit.sources.tables import Tables


def _peeled(lines: DataFrame) -> DataFrame:
    """The lines (parent, child) left once those from items nothing leads to, or to items that lead nowhere, are gone."""
    left = lines.count()
    while left:
        parents, children = lines.select("parent").distinct(), lines.select("child").distinct()
        lines = materialize(
            lines.join(children.withColumnRenamed("child", "parent"), "parent", "left_semi")
            .join(parents.withColumnRenamed("parent", "child"), "child", "left_semi")
            .select("parent", "child"),
            "structure-core",
        )
        before, left = left, lines.count()
        if left == before:
            break
    return lines


def _greatest_above(lines: DataFrame) -> DataFrame:
    """Per item the largest item that leads to it, itself included: `item`, `top`."""
    items = lines.select(F.col("parent").alias("item")).union(lines.select("child")).distinct()
    tops = materialize(items.withColumn("top", F.col("item")), "structure-tops")
    while True:
        passed = lines.join(tops.withColumnRenamed("item", "parent"), "parent").select(F.col("child").alias("item"), "top")
        spread = tops.select("item", "top", F.col("top").alias("old")).unionByName(passed.withColumn("old", F.lit(None).cast("long")))
        found = materialize(spread.groupBy("item").agg(F.max("top").alias("top"), F.max("old").alias("old")), "structure-tops")
        tops = found.select("item", "top")
        if found.where(F.col("top") != F.col("old")).isEmpty():
            return tops


def _leading_back(lines: DataFrame, tops: DataFrame) -> DataFrame:
    """The items that lead to their own top, over items with the same top."""
    within = lines.join(tops.withColumnRenamed("item", "parent"), "parent").join(
        tops.select(F.col("item").alias("child"), F.col("top").alias("_top")), "child"
    ).where(F.col("top") == F.col("_top")).select("parent", "child")
    within = materialize(within, "structure-within")
    reached = materialize(tops.where(F.col("item") == F.col("top")).select("item"), "structure-back")
    newest = reached
    while not newest.isEmpty():
        above = within.join(newest.withColumnRenamed("item", "child"), "child").select(F.col("parent").alias("item")).distinct()
        newest = materialize(above.join(reached, "item", "left_anti"), "structure-back")
        reached = reached.union(newest)
    return reached


def cyclic_pairs(structure: DataFrame) -> DataFrame:
    """The distinct pairs (parent, child) of structure lines whose child leads back to the parent, or is the parent."""
    pairs = structure.select(
        F.col("parent_company_item_id").alias("parent"), F.col("child_company_item_id").alias("child")
    ).distinct()
    found = pairs.where(F.col("parent") == F.col("child"))
    core = _peeled(pairs.where(F.col("parent") != F.col("child")))
    while not core.isEmpty():
        tops = _greatest_above(core)
        own = materialize(_leading_back(core, tops).join(tops, "item"), "structure-cycles")
        ends = own.select(F.col("item").alias("parent"), "top").join(core, "parent").join(
            own.select(F.col("item").alias("child"), F.col("top").alias("_top")), "child"
        )
        found = found.union(ends.where(F.col("top") == F.col("_top")).select("parent", "child"))
        # A cycle below another one has that one's top; it shows once the upper one is gone.
        done = own.select("item")
        core = _peeled(
            core.join(done.withColumnRenamed("item", "parent"), "parent", "left_anti").join(
                done.withColumnRenamed("item", "child"), "child", "left_anti"
            ).select("parent", "child")
        )
    return found


def split_structure(structure: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Structure lines without a cycle, and those that lie on one."""
    cyclic = materialize(cyclic_pairs(structure), "cyclic-pairs").select(
        F.col("parent").alias("parent_company_item_id"), F.col("child").alias("child_company_item_id")
    )
    keys = ["parent_company_item_id", "child_company_item_id"]
    return tuple(structure.join(cyclic, keys, how).select(*structure.columns) for how in ("left_anti", "left_semi"))


def expanded_parts(structure: DataFrame) -> DataFrame:
    """How much of each part at any depth goes into one piece of an item: item, part, qty, depth (of the longest way).

    `structure` must be free of cycles.
    """
    lines = materialize(
        structure.groupBy(F.col("parent_company_item_id").alias("_parent"), F.col("child_company_item_id").alias("_child")).agg(
            F.sum("qty_per").cast("double").alias("_per")
        ),
        "structure-lines",
    )
    level = lines.select(F.col("_parent").alias("item"), F.col("_child").alias("part"), F.col("_per").alias("qty"), F.lit(1).alias("depth"))
    found = level
    depth = 1
    while not level.isEmpty():
        depth += 1
        longer = level.join(lines, level["part"] == lines["_parent"]).groupBy("item", F.col("_child").alias("part"))
        level = materialize(longer.agg(F.sum(F.col("qty") * F.col("_per")).alias("qty")).withColumn("depth", F.lit(depth)), "structure-level")
        found = found.unionByName(level)
    return found.groupBy("item", "part").agg(F.sum("qty").alias("qty"), F.max("depth").alias("depth"))


def multilevel_demand(t: Tables, structure: DataFrame) -> DataFrame:
    """Per request and manufactured item, what its own lines ask for and what all levels need together.

    Columns: request_id, company_item_id, item_code, direct, total, levels (1 for a line's
    own item, 2 for a part of that, and so on, by the longest way). Needs pass through
    items of every kind. `structure` must be free of cycles.
    """
    parents = t.item_master.select(F.col("company_item_id").alias("parent_company_item_id"))
    lines = t.bom_lines.join(parents, "parent_company_item_id", "left_semi")
    direct = materialize(
        lines.groupBy("request_id", F.col("child_company_item_id").alias("item")).agg(F.sum("qty").cast(SUM_TYPE).alias("direct")),
        "direct-demand",
    )
    own = direct.select("request_id", "item", "direct", F.col("direct").cast("double").alias("total"), F.lit(1).alias("levels"))
    below = direct.join(expanded_parts(structure), "item").select(
        "request_id", F.col("part").alias("item"), zero().alias("direct"),
        (F.col("direct").cast("double") * F.col("qty")).alias("total"), (F.col("depth") + 1).alias("levels"),
    )
    made = manufactured_items(t).select(F.col("company_item_id").alias("item"), "item_code")
    return (
        own.unionByName(below)
        .join(made, "item")
        .groupBy("request_id", F.col("item").alias("company_item_id"), "item_code")
        .agg(F.sum("direct").cast(SUM_TYPE).alias("direct"), F.sum("total").alias("total"), F.max("levels").alias("levels"))
    )


MULTILEVEL_DEMAND_SQL = """
WITH RECURSIVE pairs AS (SELECT DISTINCT parent_company_item_id AS p, child_company_item_id AS c FROM product_structure),
reach(p, c) AS (SELECT p, c FROM pairs UNION SELECT r.p, e.c FROM reach r JOIN pairs e ON e.p = r.c),
lines AS (
  SELECT parent_company_item_id AS p, child_company_item_id AS c, CAST(sum(qty_per) AS DOUBLE) AS per
  FROM product_structure s
  WHERE parent_company_item_id <> child_company_item_id
    AND NOT EXISTS (SELECT 1 FROM reach r WHERE r.p = s.child_company_item_id AND r.c = s.parent_company_item_id)
  GROUP BY 1, 2),
needs(request_id, item, direct, total, level) AS (
  SELECT request_id, child_company_item_id, CAST(qty AS DECIMAL(38,4)), CAST(qty AS DOUBLE), 1 FROM bom_lines
  WHERE parent_company_item_id IN (SELECT company_item_id FROM item_master)
  UNION ALL
  SELECT n.request_id, l.c, CAST(0 AS DECIMAL(38,4)), n.total * l.per, n.level + 1 FROM needs n JOIN lines l ON l.p = n.item)
SELECT n.request_id, n.item AS company_item_id, m.item_code, CAST(sum(n.direct) AS DECIMAL(38,4)) AS direct,
       sum(n.total) AS total, CAST(max(n.level) AS INTEGER) AS levels
FROM needs n JOIN item_master m ON m.company_item_id = n.item
WHERE m.phantom = 0 AND m.item_type = 'F' GROUP BY 1, 2, 3
"""

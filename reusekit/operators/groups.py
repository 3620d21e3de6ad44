"""Groups of interchangeable items: connected by near-identical measures within a family.

Items with the same family and an identical sorted measure triple are one point, so a
standard size shared by thousands of items is one point, not thousands. Points are
paired through a grid of cells whose side is the search distance, looking only at the
27 neighbouring cells.

Groups are connected components over links between points, found by iterative
min-label propagation; the labels are checkpointed every round so the plan does
not grow with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reusekit.functions.geometry import EXACT, grid_cell, sorted_axes, squared_distance
from reusekit.functions.text import family_key
from reusekit.session import checkpoint_root, materialize

LINK_DISTANCE = 1


def _sorted_points(dims: DataFrame) -> DataFrame:
    a = sorted_axes(F.col("x"), F.col("y"), F.col("z"))
    return dims.select("item_code", a[0].alias("a"), a[1].alias("b"), a[2].alias("c"), *[
        c for c in dims.columns if c not in ("item_code", "x", "y", "z")
    ])


def point_pairs(points: DataFrame, radius: float, keys: tuple[str, ...] = ()) -> DataFrame:
    """Pairs of distinct points (same `keys`) strictly closer than `radius`, both directions.

    `points` has one row per point: an id column `point`, the sorted triple a, b, c
    and the key columns.
    """
    cells = points.select(
        "point", *keys, "a", "b", "c",
        grid_cell(F.col("a"), radius).alias("gx"),
        grid_cell(F.col("b"), radius).alias("gy"),
        grid_cell(F.col("c"), radius).alias("gz"),
    )
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    probes = (
        cells.withColumn("dx", F.explode(offsets))
        .withColumn("dy", F.explode(offsets))
        .withColumn("dz", F.explode(offsets))
        .select(
            F.col("point").alias("p1"), *keys,
            F.col("a").alias("a1"), F.col("b").alias("b1"), F.col("c").alias("c1"),
            (F.col("gx") + F.col("dx")).alias("gx"),
            (F.col("gy") + F.col("dy")).alias("gy"),
            (F.col("gz") + F.col("dz")).alias("gz"),
        )
    )
    targets = cells.select(
        F.col("point").alias("p2"), *keys,
        F.col("a").alias("a2"), F.col("b").alias("b2"), F.col("c").alias("c2"), "gx", "gy", "gz",
    )
    sq = squared_distance([F.col("a1"), F.col("b1"), F.col("c1")], [F.col("a2"), F.col("b2"), F.col("c2")])
    return (
        probes.join(targets, [*keys, "gx", "gy", "gz"], "inner")
        .where(F.col("p1") != F.col("p2"))
        .withColumn("sq", sq)
        .where(F.col("sq") < F.lit(radius * radius).cast(EXACT))
        .select("p1", "p2", "sq", *keys)
    )


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label each node with the smallest node id reachable from it.

    `nodes` has column `node`; `edges` has `src`, `dst` in both directions. Each
    round sends every node's label to its neighbours and keeps the minimum, then
    lets each node jump to its label's own label (pointer jumping), so a long chain
    needs about log2(length) rounds rather than one per link. Labels only ever name
    nodes of the same component, so the fixed point is the component minimum. It
    stops when no label changes and fails loudly rather than return partial labels.
    """
    checkpoint_root(nodes.sparkSession)
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint(eager=True)
    for _ in range(max_rounds):
        messages = edges.join(labels.withColumnRenamed("node", "src"), "src").groupBy(
            F.col("dst").alias("node")
        ).agg(F.min("label").alias("incoming"))
        stepped = labels.join(messages, "node", "left").select(
            "node", F.least("label", F.coalesce("incoming", "label")).alias("label"), F.col("label").alias("_old")
        )
        parents = labels.select(F.col("node").alias("_parent"), F.col("label").alias("_parent_label"))
        jumped = F.least("label", F.coalesce("_parent_label", "label"))
        updated = (
            stepped.join(parents, stepped["label"] == parents["_parent"], "left")
            .select("node", jumped.alias("label"), (jumped < F.col("_old")).alias("_changed"))
            .checkpoint(eager=True)
        )
        changed = updated.where(F.col("_changed")).limit(1).count()
        labels = updated.select("node", "label")
        if not changed:
            return labels
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def similar_item_groups(active: DataFrame, dims: DataFrame, radius: float = LINK_DISTANCE) -> DataFrame:
    """Connected groups of active items linked within a family by orientation-free distance below `radius`.

    `active` has item_code and description; `dims` item_code, x, y, z. Items with
    the same family and sorted triple are one node (they are at distance 0). One row
    per item in a group of two or more: item_code, group_id (smallest code), group_size.
    """
    with_family = active.select("item_code", family_key(F.col("description")).alias("family")).where(
        F.col("family").isNotNull()
    )
    items = _sorted_points(with_family.join(dims, "item_code", "inner"))
    nodes = items.groupBy("family", "a", "b", "c").agg(
        F.min("item_code").alias("point"), F.count(F.lit(1)).alias("size")
    )
    links = point_pairs(nodes, radius, keys=("family",)).select(F.col("p1").alias("src"), F.col("p2").alias("dst"))
    links = materialize(links, "item-links")  # read again in every round
    labels = connected_components(nodes.select(F.col("point").alias("node")), links)
    members = items.join(nodes, ["family", "a", "b", "c"]).select("item_code", F.col("point").alias("node"))
    grouped = members.join(labels, "node")
    sizes = grouped.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        grouped.join(sizes, "label")
        .where(F.col("group_size") >= 2)
        .select("item_code", F.col("label").alias("group_id"), "group_size")
    )


SIMILAR_ITEM_GROUPS_CTE = """
group_nodes AS (
  SELECT a.item_code, a.family, list_sort([d.x, d.y, d.z]) AS s
  FROM (SELECT item_code, family FROM (
          SELECT item_code, CASE WHEN len(regexp_extract_all(description, '\\S+')) > 0
                   THEN array_to_string(list_slice(regexp_extract_all(description, '\\S+'), 1, 2), ' ') END AS family,
                 row_number() OVER (PARTITION BY item_code ORDER BY company_item_id) AS rn
          FROM item_master WHERE status = 1) WHERE rn = 1 AND family IS NOT NULL) a
  JOIN item_dimensions d ON d.item_code = a.item_code),
group_links AS (
  SELECT a.item_code AS src, b.item_code AS dst FROM group_nodes a JOIN group_nodes b
    ON a.family = b.family AND a.item_code <> b.item_code
  WHERE (a.s[1] - b.s[1]) * (a.s[1] - b.s[1]) + (a.s[2] - b.s[2]) * (a.s[2] - b.s[2])
        + (a.s[3] - b.s[3]) * (a.s[3] - b.s[3]) < 1),
reach(src, dst) AS (
  SELECT src, dst FROM group_links
  UNION SELECT r.src, l.dst FROM reach r JOIN group_links l ON l.src = r.dst),
group_of AS (
  SELECT src AS item_code, least(src, min(dst)) AS group_id FROM reach GROUP BY src)
"""


def _with_dims(cte: str) -> str:
    from reusekit.operators.dimensions import ITEM_DIMENSIONS_CTE

    return ITEM_DIMENSIONS_CTE + "," + cte


SIMILAR_ITEM_GROUPS_SQL = "WITH RECURSIVE " + _with_dims(SIMILAR_ITEM_GROUPS_CTE) + """
SELECT item_code, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM group_of
"""

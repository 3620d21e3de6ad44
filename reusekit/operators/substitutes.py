"""Reuse proposals: surplus of the same item in another variant, or of a similar item.

Tier 1 offers an item's first surplus row when its variant differs from the
requested one. Demand whose item has no surplus in any variant goes to tier 2,
which offers the surplus of the nearest similar item. Both tiers share the
proposal schema below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reusekit.operators.stock import SUM_TYPE

PROPOSAL_COLUMNS = [
    "request_id", "item_code", "variant_id", "description", "qty", "kind",
    "sub_item_code", "sub_variant_id", "sub_variant_desc", "sub_net",
]


def whole_quantity(col: str = "qty"):
    """Quantity truncated toward zero (2.9 gives 2, -2.9 gives -2)."""
    return F.col(col).cast("bigint")


def variant_substitutes(demand: DataFrame, first: DataFrame) -> DataFrame:
    """Tier 1: the item's first surplus row, kept only when its variant differs.

    The pick comes first and the variant test second, so a demand whose first
    surplus row is its own variant gets no proposal even if another variant has
    surplus. NULL on either side gives no proposal. The surplus is not compared
    with the requested quantity and may serve many requests.
    """
    f = first.select(
        F.col("item_code").alias("_code"),
        F.col("variant_id").alias("sub_variant_id"),
        F.col("variant_desc").alias("sub_variant_desc"),
        F.col("net").alias("sub_net"),
    )
    matched = demand.join(f, demand["item_code"] == f["_code"], "inner").where(
        F.col("variant_id").isNotNull()
        & F.col("sub_variant_id").isNotNull()
        & (F.col("variant_id") != F.col("sub_variant_id"))
    )
    return matched.select(
        "request_id", "item_code", "variant_id", "description",
        whole_quantity("qty").alias("qty"),
        F.lit("variant").alias("kind"),
        F.col("item_code").alias("sub_item_code"),
        "sub_variant_id", "sub_variant_desc",
        F.col("sub_net").cast(SUM_TYPE).alias("sub_net"),
    )


def unmet_demand(demand: DataFrame, surplus_rows: DataFrame) -> DataFrame:
    """Demand whose item has no surplus in any variant: the input of tier 2."""
    return demand.join(surplus_rows.select("item_code"), "item_code", "left_anti").select(*demand.columns)


def similar_substitutes(unmet: DataFrame, picks: DataFrame, active_codes: DataFrame) -> DataFrame:
    """Tier 2: each unmet demand row of an active item gets its item's picked substitute.

    `picks` has one row per requested item (see `pick_substitute`), so this is a
    plain equi-join and cannot multiply demand rows.
    """
    p = picks.select(
        F.col("item_code").alias("_code"), "sub_item_code", "sub_variant_id", "sub_variant_desc", "sub_net"
    )
    active = unmet.join(active_codes.select("item_code").distinct(), "item_code", "left_semi")
    return active.join(p, active["item_code"] == p["_code"], "inner").select(
        "request_id", "item_code", "variant_id", "description",
        whole_quantity("qty").alias("qty"),
        F.lit("similar").alias("kind"),
        "sub_item_code", "sub_variant_id", "sub_variant_desc",
        F.col("sub_net").cast(SUM_TYPE).alias("sub_net"),
    )


def pick_substitute(similar: DataFrame, first: DataFrame) -> DataFrame:
    """One stocked substitute per requested item: the lowest-ranked capped candidate with surplus.

    The cap on candidates applies before stock is looked at, so if only an 11th
    candidate had surplus there is no pick.
    """
    f = first.select(
        F.col("item_code").alias("candidate_code"),
        F.col("variant_id").alias("sub_variant_id"),
        F.col("variant_desc").alias("sub_variant_desc"),
        F.col("net").alias("sub_net"),
    )
    stocked = similar.join(f, "candidate_code", "inner")
    order = Window.partitionBy("item_code").orderBy(F.col("rank").asc(), F.col("candidate_code").asc())
    return (
        stocked.withColumn("_rn", F.row_number().over(order))
        .where(F.col("_rn") == 1)
        .select(
            "item_code",
            F.col("candidate_code").alias("sub_item_code"),
            "distance", "sub_variant_id", "sub_variant_desc",
            F.col("sub_net").cast(SUM_TYPE).alias("sub_net"),
        )
    )


def combine_proposals(variant: DataFrame, similar: DataFrame) -> DataFrame:
    """Union of both tiers by column name, in the proposal schema."""
    return variant.select(*PROPOSAL_COLUMNS).unionByName(similar.select(*PROPOSAL_COLUMNS))


def winning_decisions(decisions: DataFrame) -> DataFrame:
    """The verdict that counts per (request_id, item_code, variant_id).

    Only 'use' and 'reject' count, in any case and with stray blanks. The latest
    decision wins; at the same time a 'reject' wins over a 'use'.
    """
    d = decisions.withColumn("verdict", F.lower(F.trim(F.col("decision")))).where(
        F.col("verdict").isin("use", "reject")
    )
    # The winner is the maximum of (decided_at, is_reject): latest first, and at the
    # same time true (reject) beats false (use). As an aggregate it is combined
    # map-side, so a key with very many decisions never sits whole in one task.
    latest = F.max(F.struct(F.col("decided_at"), (F.col("verdict") == "reject").alias("is_reject"))).alias("_w")
    return d.groupBy("request_id", "item_code", "variant_id").agg(latest).select(
        "request_id", "item_code", "variant_id",
        F.when(F.col("_w.is_reject"), F.lit("reject")).otherwise(F.lit("use")).alias("verdict"),
        F.col("_w.decided_at").alias("decided_at"),
    )


def without_rejected(proposals: DataFrame, decisions: DataFrame) -> DataFrame:
    """Rows whose substitute no reviewer rejected for their request."""
    rejected = winning_decisions(decisions).where(F.col("verdict") == "reject").select(
        F.col("request_id").alias("_r"), F.col("item_code").alias("_c"), F.col("variant_id").alias("_v")
    )
    cond = (
        (proposals["request_id"] == rejected["_r"])
        & (proposals["sub_item_code"] == rejected["_c"])
        & proposals["sub_variant_id"].eqNullSafe(rejected["_v"])
    )
    return proposals.join(rejected, cond, "left_anti")


def apply_review(proposals: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop proposals whose substitute a reviewer rejected; keep accepted and unreviewed ones."""
    return without_rejected(proposals, decisions).select(*PROPOSAL_COLUMNS)


def proposal_summary(demand: DataFrame, reviewed: DataFrame) -> DataFrame:
    """Per request: demand rows, rows proposed per tier, and rows left uncovered."""
    rows = demand.groupBy("request_id").agg(F.count(F.lit(1)).alias("demand_rows"))
    kinds = reviewed.groupBy("request_id").agg(
        F.count(F.when(F.col("kind") == "variant", 1)).alias("variant_rows"),
        F.count(F.when(F.col("kind") == "similar", 1)).alias("similar_rows"),
    )
    out = rows.join(kinds, "request_id", "left").select(
        "request_id",
        "demand_rows",
        F.coalesce("variant_rows", F.lit(0)).cast("bigint").alias("variant_rows"),
        F.coalesce("similar_rows", F.lit(0)).cast("bigint").alias("similar_rows"),
    )
    return out.withColumn(
        "uncovered_rows", F.col("demand_rows") - F.col("variant_rows") - F.col("similar_rows")
    )


def _reuse_cte() -> str:
    from reusekit.operators.demand import COMPONENT_DEMAND_CTE
    from reusekit.operators.dimensions import CANDIDATE_DIMENSIONS_CTE, ITEM_DIMENSIONS_CTE
    from reusekit.operators.similarity import similarity_cte
    from reusekit.operators.stock import FIRST_SURPLUS_CTE

    return similarity_cte(FIRST_SURPLUS_CTE, COMPONENT_DEMAND_CTE, ITEM_DIMENSIONS_CTE, CANDIDATE_DIMENSIONS_CTE) + """,
variant_substitutes AS (
  SELECT d.request_id, d.item_code, d.variant_id, d.description, CAST(trunc(d.qty) AS BIGINT) AS qty,
         'variant' AS kind, d.item_code AS sub_item_code, f.variant_id AS sub_variant_id,
         f.variant_desc AS sub_variant_desc, CAST(f.net AS DECIMAL(38,4)) AS sub_net
  FROM component_demand d JOIN first_surplus f ON f.item_code = d.item_code
  WHERE d.variant_id IS NOT NULL AND f.variant_id IS NOT NULL AND d.variant_id <> f.variant_id),
similar_substitutes AS (
  SELECT u.request_id, u.item_code, u.variant_id, u.description, CAST(trunc(u.qty) AS BIGINT) AS qty,
         'similar' AS kind, p.sub_item_code, p.sub_variant_id, p.sub_variant_desc, p.sub_net
  FROM unmet u JOIN pick_substitute p ON p.item_code = u.item_code
  WHERE u.item_code IN (SELECT item_code FROM item_master WHERE status = 1)),
combined AS (SELECT * FROM variant_substitutes UNION ALL SELECT * FROM similar_substitutes),
verdicts AS (
  SELECT request_id, item_code, variant_id, lower(trim(decision)) AS verdict, decided_at
  FROM review_decisions WHERE lower(trim(decision)) IN ('use', 'reject')),
winning AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, item_code, variant_id
              ORDER BY decided_at DESC, CASE WHEN verdict = 'reject' THEN 0 ELSE 1 END) AS rn
    FROM verdicts) WHERE rn = 1),
reviewed AS (
  SELECT c.* FROM combined c
  WHERE NOT EXISTS (SELECT 1 FROM winning w WHERE w.verdict = 'reject' AND w.request_id = c.request_id
                    AND w.item_code = c.sub_item_code AND w.variant_id IS NOT DISTINCT FROM c.sub_variant_id))
"""


REUSE_CTE = _reuse_cte()

VARIANT_SUBSTITUTES_SQL = "WITH " + REUSE_CTE + "SELECT * FROM variant_substitutes"
UNMET_DEMAND_SQL = "WITH " + REUSE_CTE + "SELECT * FROM unmet"
FAMILY_CANDIDATES_SQL = "WITH " + REUSE_CTE + "SELECT * FROM family_candidates"
SIMILAR_ITEMS_SQL = "WITH " + REUSE_CTE + "SELECT * FROM similar_items"
SIMILAR_ITEMS_WIDENING_SQL = "WITH " + REUSE_CTE + "SELECT * FROM similar_items_widening"
SIMILAR_LISTS_SQL = (
    "WITH " + REUSE_CTE + "SELECT item_code, list(candidate_code ORDER BY rank) AS candidates "
    "FROM similar_items GROUP BY item_code"
)
PICK_SUBSTITUTE_SQL = "WITH " + REUSE_CTE + "SELECT * FROM pick_substitute"
SIMILAR_SUBSTITUTES_SQL = "WITH " + REUSE_CTE + "SELECT * FROM similar_substitutes"
COMBINE_PROPOSALS_SQL = "WITH " + REUSE_CTE + "SELECT * FROM combined"
APPLY_REVIEW_SQL = "WITH " + REUSE_CTE + "SELECT * FROM reviewed"
UNMET_WITH_DIMENSIONS_SQL = (
    "WITH " + REUSE_CTE + "SELECT u.*, d.x, d.y, d.z FROM unmet u LEFT JOIN item_dimensions d USING (item_code)"
)
PROPOSAL_SUMMARY_SQL = "WITH " + REUSE_CTE + """
SELECT d.request_id, d.demand_rows,
  coalesce(r.v, 0) AS variant_rows, coalesce(r.s, 0) AS similar_rows,
  d.demand_rows - coalesce(r.v, 0) - coalesce(r.s, 0) AS uncovered_rows
FROM (SELECT request_id, count(*) AS demand_rows FROM component_demand GROUP BY 1) d
LEFT JOIN (SELECT request_id, count(*) FILTER (WHERE kind = 'variant') AS v,
                  count(*) FILTER (WHERE kind = 'similar') AS s FROM reviewed GROUP BY 1) r USING (request_id)
"""

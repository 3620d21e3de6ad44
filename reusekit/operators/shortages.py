"""Positions that run short, and what changed between two surplus snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reusekit.operators.demand import COMPONENT_DEMAND_CTE
from reusekit.operators.stock import SUM_TYPE, STOCK_POSITION_SQL, pick_level, surplus, two_level, zero


def stock_shortages(position: DataFrame, demand: DataFrame, requests: DataFrame) -> DataFrame:
    """Positions whose demand exceeds stock and open orders, with who waits and what is spare elsewhere.

    `spare` is the surplus of the same item in any variant. A position without a variant
    puts every request for its item at risk, one with a variant only those for that variant.
    """
    spare = surplus(position).groupBy("item_code").agg(F.sum("net").alias("_spare"))
    asked = demand.select("item_code", "variant_id", "request_id").join(
        requests.select("request_id", "requested_at"), "request_id", "left"
    )
    at_risk = two_level(
        asked, "item_code",
        {"requests": F.count_distinct("request_id"), "first_requested_at": F.min("requested_at")},
    )
    short = position.where(F.col("net") < 0).join(spare, "item_code", "left")
    return pick_level(short, at_risk, "item_code", ["requests", "first_requested_at"], fill=False).select(
        "company_item_id", "variant_id", "item_code", "variant_desc",
        (-F.col("net")).cast(SUM_TYPE).alias("shortage"),
        F.coalesce("_spare", zero()).cast(SUM_TYPE).alias("spare"),
        F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
        "first_requested_at",
    )


STOCK_SHORTAGES_SQL = STOCK_POSITION_SQL + "," + COMPONENT_DEMAND_CTE + """,
asked AS (
  SELECT d.item_code, d.variant_id, d.request_id, q.requested_at
  FROM component_demand d LEFT JOIN requests q ON q.request_id = d.request_id)
SELECT p.company_item_id, p.variant_id, p.item_code, p.variant_desc, -p.net AS shortage,
  coalesce((SELECT sum(s.net) FROM position s WHERE s.item_code = p.item_code AND s.net > 0), 0) AS spare,
  (SELECT count(DISTINCT a.request_id) FROM asked a
   WHERE a.item_code = p.item_code AND (p.variant_id IS NULL OR a.variant_id = p.variant_id)) AS requests,
  (SELECT min(a.requested_at) FROM asked a
   WHERE a.item_code = p.item_code AND (p.variant_id IS NULL OR a.variant_id = p.variant_id)) AS first_requested_at
FROM position p WHERE p.net < 0
"""


def surplus_changes(snapshots: DataFrame, before: dt.date, after: dt.date) -> DataFrame:
    """Positions whose surplus differs between two dates of a snapshot table (`as_of_date`).

    Both dates are compared in one aggregate, so no join is needed; a date without the
    position counts as 0. `status` is new, gone, grown or shrunk.
    """

    def net_on(day: dt.date):
        return F.coalesce(F.sum(F.when(F.col("as_of_date") == F.lit(day), F.col("net"))), zero()).cast(SUM_TYPE)

    status = (
        F.when(F.col("net_before") == 0, "new").when(F.col("net_after") == 0, "gone")
        .when(F.col("net_after") > F.col("net_before"), "grown").otherwise("shrunk")
    )
    return (
        snapshots.where(F.col("as_of_date").isin(before, after))
        .groupBy("company_item_id", "variant_id", "item_code", "variant_desc")
        .agg(net_on(before).alias("net_before"), net_on(after).alias("net_after"))
        .where(F.col("net_before") != F.col("net_after"))
        .withColumn("status", status)
    )


_EARLIER_POSITION = STOCK_POSITION_SQL.replace("2026-01-01", "2025-12-01")
SURPLUS_CHANGES_SQL = (
    "WITH a AS (" + STOCK_POSITION_SQL + "SELECT * FROM position WHERE net > 0), b AS ("
    + _EARLIER_POSITION + """SELECT * FROM position WHERE net > 0),
c AS (
  SELECT coalesce(a.company_item_id, b.company_item_id) AS company_item_id, coalesce(a.variant_id, b.variant_id) AS variant_id,
    coalesce(a.item_code, b.item_code) AS item_code, coalesce(a.variant_desc, b.variant_desc) AS variant_desc,
    coalesce(b.net, 0) AS net_before, coalesce(a.net, 0) AS net_after
  FROM a FULL JOIN b ON a.company_item_id = b.company_item_id AND a.variant_id IS NOT DISTINCT FROM b.variant_id)
SELECT *, CASE WHEN net_before = 0 THEN 'new' WHEN net_after = 0 THEN 'gone'
               WHEN net_after > net_before THEN 'grown' ELSE 'shrunk' END AS status
FROM c WHERE net_before <> net_after
"""
)

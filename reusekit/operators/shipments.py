"""Shipments: which are new, what they carry, and which are released to production."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reusekit import params
from reusekit.sources.tables import Tables

LINE_COLUMNS = ["shipment_no", "order_no", "item_code", "description", "variant_id", "variant_desc", "qty"]
MATCH_COLUMNS = [
    "shipment_no", "order_no", "item_code", "variant_id", "qty",
    "sub_company_item_id", "sub_variant_id", "sub_variant_desc", "on_hand", "net",
]


def recent_shipments(t: Tables, min_shipment_no: int = params.MIN_SHIPMENT_NO) -> DataFrame:
    """Distinct shipments numbered strictly above the floor (unordered)."""
    return (
        t.shipment_orders.where(F.col("shipment_no") > min_shipment_no)
        .select("shipment_id", "shipment_no")
        .distinct()
    )


def shipments_newest_first(shipments: DataFrame) -> DataFrame:
    """Shipments sorted by number, newest first."""
    return shipments.orderBy(F.col("shipment_no").desc(), F.col("shipment_id").desc())


RECENT_SHIPMENTS_SQL = """
SELECT DISTINCT shipment_id, shipment_no FROM shipment_orders WHERE shipment_no > 436000
ORDER BY shipment_no DESC
"""


def ledger_numbers(ledger: DataFrame) -> DataFrame:
    """The ledger as a set of shipment numbers, with how often and since when each is recorded."""
    return ledger.groupBy("shipment_no").agg(
        F.count(F.lit(1)).alias("times_recorded"), F.min("recorded_at").alias("first_recorded_at")
    )


READ_LEDGER_SQL = """
SELECT shipment_no, count(*) AS times_recorded, min(recorded_at) AS first_recorded_at
FROM processed_shipments GROUP BY shipment_no
"""


def pending_shipments(recent: DataFrame, ledger: DataFrame) -> DataFrame:
    """Recent shipments whose number the ledger does not hold yet."""
    return recent.join(ledger.select("shipment_no"), "shipment_no", "left_anti").select("shipment_id", "shipment_no")


PENDING_CTE = """
recent AS (SELECT DISTINCT shipment_id, shipment_no FROM shipment_orders WHERE shipment_no > 436000),
pending AS (SELECT * FROM recent WHERE shipment_no NOT IN (SELECT shipment_no FROM processed_shipments))
"""

PENDING_SHIPMENTS_SQL = "WITH " + PENDING_CTE + "SELECT * FROM pending"


def shipment_lines_with(t: Tables, shipments: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Shipment lines carrying extra work-order columns (such as the customer)."""
    links = t.shipment_orders.join(shipments.select("shipment_id", "shipment_no"), ["shipment_id", "shipment_no"], "left_semi")
    orders = t.work_orders.select("order_id", "order_no", "planning_id", "variant_id", "qty", *extra)
    items = t.item_master.select("planning_id", "item_code", "description")
    variants = t.item_variants.select("variant_id", "variant_desc")
    joined = (
        links.select("shipment_no", "order_id")
        .join(orders, "order_id", "inner")
        .join(items, "planning_id", "inner")
        .join(variants, "variant_id", "inner")
    )
    return joined.select(
        "shipment_no", "order_no", "item_code", "description", "variant_id", "variant_desc",
        F.col("qty").cast("bigint").alias("qty"), *extra,
    ).distinct()


def shipment_lines(t: Tables, shipments: DataFrame) -> DataFrame:
    """The work orders on the given shipments, with item and variant, one line per order.

    Orders with no or an unknown variant, and unknown orders, drop out. Repeated
    links collapse. The quantity is truncated toward zero.
    """
    return shipment_lines_with(t, shipments)


LINES_CTE = PENDING_CTE + """,
lines AS (
  SELECT DISTINCT so.shipment_no, w.order_no, m.item_code, m.description, w.variant_id, v.variant_desc,
         CAST(trunc(w.qty) AS BIGINT) AS qty
  FROM shipment_orders so
  JOIN pending p ON p.shipment_id = so.shipment_id AND p.shipment_no = so.shipment_no
  JOIN work_orders w ON w.order_id = so.order_id
  JOIN item_master m ON m.planning_id = w.planning_id
  JOIN item_variants v ON v.variant_id = w.variant_id)
"""

SHIPMENT_LINES_SQL = "WITH " + LINES_CTE + "SELECT * FROM lines"


def released_shipments(t: Tables, min_shipment_no: int = params.MIN_SHIPMENT_NO) -> DataFrame:
    """Shipments with some work order that is sold and routed through a known operation.

    No stock movement is needed for release.
    """
    qualifying = t.work_orders.where(
        F.col("sales_order_id").isNotNull() & F.exists("routing_operations", lambda op: op.isNotNull())
    ).select("order_id")
    return (
        t.shipment_orders.where(F.col("shipment_no") > min_shipment_no)
        .join(qualifying, "order_id", "left_semi")
        .select("shipment_no")
        .distinct()
    )


RELEASED_CTE = """
released AS (
  SELECT DISTINCT so.shipment_no FROM shipment_orders so
  WHERE so.shipment_no > 436000 AND so.order_id IN (
    SELECT order_id FROM work_orders
    WHERE sales_order_id IS NOT NULL AND coalesce(list_aggregate(routing_operations, 'count'), 0) > 0))
"""

RELEASED_SHIPMENTS_SQL = "WITH " + RELEASED_CTE + "SELECT * FROM released"


def shipment_stock_matches(lines: DataFrame, physical: DataFrame) -> DataFrame:
    """Each shipment line paired with every physical surplus row of its item, own variant included."""
    s = physical.select(
        "item_code",
        F.col("company_item_id").alias("sub_company_item_id"),
        F.col("variant_id").alias("sub_variant_id"),
        F.col("variant_desc").alias("sub_variant_desc"),
        "on_hand", "net",
    )
    return lines.join(s, "item_code", "inner").select(*MATCH_COLUMNS)


def lines_without_stock(lines: DataFrame, surplus_rows: DataFrame) -> DataFrame:
    """Shipment lines whose item has no surplus in any variant: these must be made."""
    return lines.join(surplus_rows.select("item_code"), "item_code", "left_anti").select(*LINE_COLUMNS)


def surplus_for_lines(surplus_rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Surplus rows of every item on the given lines, each row once."""
    return surplus_rows.join(lines.select("item_code"), "item_code", "left_semi").select(*surplus_rows.columns)


def release_blockers(t: Tables, pending: DataFrame, released: DataFrame) -> DataFrame:
    """Why pending shipments are not released: counts of unknown, unsold and unrouted orders."""
    blocked = pending.join(released, "shipment_no", "left_anti")
    links = (
        t.shipment_orders.join(blocked, ["shipment_id", "shipment_no"], "left_semi")
        .select("shipment_no", "order_id")
        .distinct()
    )
    orders = t.work_orders.select(
        "order_id",
        F.lit(True).alias("_known"),
        "sales_order_id",
        F.exists("routing_operations", lambda op: op.isNotNull()).alias("_routed"),
    )
    return (
        links.join(orders, "order_id", "left")
        .groupBy("shipment_no")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count(F.when(F.col("_known").isNull(), 1)).alias("unknown_orders"),
            F.count(F.when(F.col("sales_order_id").isNull(), 1)).alias("unsold"),
            F.count(F.when(F.coalesce(F.col("_routed"), F.lit(False)) == F.lit(False), 1)).alias("unrouted"),
        )
    )


RELEASE_BLOCKERS_SQL = "WITH " + PENDING_CTE + "," + RELEASED_CTE + """,
links AS (
  SELECT DISTINCT so.shipment_no, so.order_id FROM shipment_orders so
  JOIN pending p ON p.shipment_id = so.shipment_id AND p.shipment_no = so.shipment_no
  WHERE so.shipment_no NOT IN (SELECT shipment_no FROM released))
SELECT l.shipment_no, count(*) AS orders,
  count(*) FILTER (WHERE w.order_id IS NULL) AS unknown_orders,
  count(*) FILTER (WHERE w.sales_order_id IS NULL) AS unsold,
  count(*) FILTER (WHERE coalesce(list_aggregate(w.routing_operations, 'count'), 0) = 0) AS unrouted
FROM links l LEFT JOIN work_orders w ON w.order_id = l.order_id
GROUP BY l.shipment_no
"""


def shipment_colour_report(t: Tables, min_shipment_no: int = params.MIN_SHIPMENT_NO) -> DataFrame:
    """Lines and quantity per shipment, customer, colour and item, over all recent shipments."""
    lines = shipment_lines_with(t, recent_shipments(t, min_shipment_no), extra=("customer_id",))
    return (
        lines.withColumn("colour", F.upper(F.trim(F.col("variant_desc"))))
        .groupBy("shipment_no", "customer_id", "colour", "item_code")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("qty").cast("bigint").alias("qty"))
    )


SHIPMENT_COLOUR_REPORT_SQL = """
WITH l AS (
  SELECT DISTINCT so.shipment_no, w.order_no, m.item_code, m.description, w.variant_id, v.variant_desc,
         CAST(trunc(w.qty) AS BIGINT) AS qty, w.customer_id
  FROM shipment_orders so
  JOIN work_orders w ON w.order_id = so.order_id
  JOIN item_master m ON m.planning_id = w.planning_id
  JOIN item_variants v ON v.variant_id = w.variant_id
  WHERE so.shipment_no > 436000)
SELECT shipment_no, customer_id, upper(trim(variant_desc)) AS colour, item_code, count(*) AS lines,
       CAST(sum(qty) AS BIGINT) AS qty
FROM l GROUP BY 1, 2, 3, 4
"""


def _stock_lines_cte() -> str:
    from reusekit.operators.stock import STOCK_POSITION_SQL

    return STOCK_POSITION_SQL.strip().removeprefix("WITH") + "," + LINES_CTE


SHIPMENT_STOCK_MATCHES_SQL = "WITH " + _stock_lines_cte() + """
SELECT l.shipment_no, l.order_no, l.item_code, l.variant_id, l.qty, p.company_item_id AS sub_company_item_id,
       p.variant_id AS sub_variant_id, p.variant_desc AS sub_variant_desc, p.on_hand, p.net
FROM lines l JOIN position p ON p.item_code = l.item_code
WHERE p.net > 0 AND p.on_hand > 0
"""

SHIPMENT_LINES_WITHOUT_STOCK_SQL = "WITH " + _stock_lines_cte() + """
SELECT * FROM lines WHERE item_code NOT IN (SELECT item_code FROM position WHERE net > 0)
"""

SURPLUS_FOR_LINES_SQL = "WITH " + _stock_lines_cte() + """
SELECT * FROM position WHERE net > 0 AND item_code IN (SELECT item_code FROM lines)
"""

LEDGER_AFTER_APPEND_SQL = "WITH " + RELEASED_CTE + """
SELECT shipment_no, bool_and(newly) AS newly_added FROM (
  SELECT shipment_no, false AS newly FROM processed_shipments
  UNION ALL SELECT shipment_no, true FROM released)
GROUP BY shipment_no
"""

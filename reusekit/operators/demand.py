"""Component demand of customer requests, and its reconciliation with work orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reusekit.operators.items import manufactured_items
from reusekit.operators.stock import SUM_TYPE, zero
from reusekit.sources.tables import Tables

DEMAND_COLUMNS = ["request_id", "item_code", "variant_id", "description", "qty"]


def component_lines(t: Tables) -> DataFrame:
    """BOM lines whose child is a manufactured item and whose parent exists, with the child's code."""
    children = manufactured_items(t).select(
        F.col("company_item_id").alias("child_company_item_id"), "item_code", "description"
    )
    parents = t.item_master.select(F.col("company_item_id").alias("parent_company_item_id"))
    return t.bom_lines.join(children, "child_company_item_id", "inner").join(
        parents, "parent_company_item_id", "left_semi"
    )


def component_demand(t: Tables) -> DataFrame:
    """Total quantity each request needs per manufactured item, variant and description.

    A NULL variant is a group of its own. Summing is partial before the shuffle, so a
    customer with a large share of requests does not overload one task.
    """
    return (
        component_lines(t)
        .groupBy("request_id", "item_code", F.col("child_variant_id").alias("variant_id"), "description")
        .agg(F.sum("qty").cast(SUM_TYPE).alias("qty"))
        .select(*DEMAND_COLUMNS)
    )


COMPONENT_DEMAND_CTE = """
component_lines AS (
  SELECT b.*, c.item_code, c.description
  FROM bom_lines b JOIN item_master c ON c.company_item_id = b.child_company_item_id
  WHERE c.phantom = 0 AND c.item_type = 'F'
    AND b.parent_company_item_id IN (SELECT company_item_id FROM item_master)),
component_demand AS (
  SELECT request_id, item_code, child_variant_id AS variant_id, description, CAST(sum(qty) AS DECIMAL(38,4)) AS qty
  FROM component_lines GROUP BY request_id, item_code, child_variant_id, description)
"""

COMPONENT_DEMAND_SQL = "WITH " + COMPONENT_DEMAND_CTE + "SELECT * FROM component_demand"


def variant_key() -> list[F.Column]:
    """`variant` and `no_variant`, which are never NULL and together tell the values of variant_id apart.

    Sums grouped by them can be joined where they lie, NULL variants included. A null-safe
    comparison of variant_id would shuffle both sides again.
    """
    return [F.coalesce("variant_id", F.lit(0)).alias("variant"), F.col("variant_id").isNull().alias("no_variant")]


def planned_quantities(t: Tables) -> DataFrame:
    """Quantity that sold work orders will make, per request, manufactured item and variant.

    The columns of `variant_key` come with it.
    """
    made = t.item_master.where((F.col("phantom") == 0) & (F.col("item_type") == "F")).select(
        "planning_id", "item_code"
    )
    return (
        t.work_orders.where(F.col("sales_order_id").isNotNull())
        .join(made, "planning_id", "inner")
        .groupBy(F.col("sales_order_id").alias("request_id"), "item_code", *variant_key())
        .agg(F.sum("qty").alias("planned"))
        .withColumn("variant_id", F.when(~F.col("no_variant"), F.col("variant")))
    )


def reconcile_requirements(t: Tables) -> DataFrame:
    """Compare what each request needs with what its work orders will make.

    Required quantity comes from component demand, planned quantity from sold work
    orders of manufactured items. Rows are 'missing', 'unrequested', 'short' or
    'excess'; equal pairs are omitted. NULL variants match each other.
    """
    required = (
        component_demand(t)
        .groupBy("request_id", "item_code", *variant_key())
        .agg(F.sum("qty").alias("required"))
    )
    planned = planned_quantities(t)
    r, p = required.alias("r"), planned.alias("p")
    same = [F.col(f"r.{c}") == F.col(f"p.{c}") for c in ("request_id", "item_code", "variant", "no_variant")]
    joined = r.join(p, same, "full_outer")
    required_variant = F.when(~F.col("r.no_variant"), F.col("r.variant"))
    req = F.coalesce(F.col("r.required"), zero()).cast(SUM_TYPE)
    pla = F.coalesce(F.col("p.planned"), zero()).cast(SUM_TYPE)
    status = (
        F.when(F.col("p.request_id").isNull(), "missing")
        .when(F.col("r.request_id").isNull(), "unrequested")
        .when(pla < req, "short")
        .when(pla > req, "excess")
    )
    return joined.select(
        F.coalesce(F.col("r.request_id"), F.col("p.request_id")).alias("request_id"),
        F.coalesce(F.col("r.item_code"), F.col("p.item_code")).alias("item_code"),
        F.when(F.col("r.request_id").isNotNull(), required_variant).otherwise(F.col("p.variant_id")).alias(
            "variant_id"
        ),
        req.alias("required"),
        pla.alias("planned"),
        status.alias("status"),
    ).where(F.col("status").isNotNull())


RECONCILE_CTE = COMPONENT_DEMAND_CTE + """,
required AS (
  SELECT request_id, item_code, variant_id, sum(qty) AS required
  FROM component_demand GROUP BY 1, 2, 3),
planned AS (
  SELECT w.sales_order_id AS request_id, m.item_code, w.variant_id, sum(w.qty) AS planned
  FROM work_orders w JOIN item_master m ON m.planning_id = w.planning_id
  WHERE w.sales_order_id IS NOT NULL AND m.phantom = 0 AND m.item_type = 'F'
  GROUP BY 1, 2, 3),
cmp AS (
  SELECT coalesce(r.request_id, p.request_id) AS request_id, coalesce(r.item_code, p.item_code) AS item_code,
         CASE WHEN r.request_id IS NOT NULL THEN r.variant_id ELSE p.variant_id END AS variant_id,
         CAST(coalesce(r.required, 0) AS DECIMAL(38,4)) AS required,
         CAST(coalesce(p.planned, 0) AS DECIMAL(38,4)) AS planned,
         CASE WHEN p.request_id IS NULL THEN 'missing' WHEN r.request_id IS NULL THEN 'unrequested'
              WHEN p.planned < r.required THEN 'short' WHEN p.planned > r.required THEN 'excess' END AS status
  FROM required r FULL OUTER JOIN planned p
    ON r.request_id = p.request_id AND r.item_code = p.item_code AND r.variant_id IS NOT DISTINCT FROM p.variant_id),
reconcile AS (SELECT * FROM cmp WHERE status IS NOT NULL)
"""

RECONCILE_REQUIREMENTS_SQL = "WITH " + RECONCILE_CTE + "SELECT * FROM reconcile"


def customer_reconcile_summary(t: Tables, gaps: DataFrame | None = None) -> DataFrame:
    """Count and size of requirement gaps per customer and status.

    A request's customer is that of its BOM lines; a request that only has work
    orders takes the lowest customer of those orders.
    """
    gaps = gaps if gaps is not None else reconcile_requirements(t)
    sizes = gaps.select("request_id", "status", F.abs(F.col("required") - F.col("planned")).alias("gap"))
    orders = t.work_orders.where(F.col("sales_order_id").isNotNull())
    customers = (
        t.bom_lines.select("request_id", F.col("customer_id").alias("of_lines"))
        .unionByName(
            orders.select(F.col("sales_order_id").alias("request_id"), F.col("customer_id").alias("of_orders")),
            allowMissingColumns=True,
        )
        .groupBy("request_id")
        .agg(F.coalesce(F.min("of_lines"), F.min("of_orders")).alias("customer_id"))
    )
    return sizes.join(customers, "request_id", "left").groupBy("customer_id", "status").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("gap").cast(SUM_TYPE).alias("gap")
    )


CUSTOMER_RECONCILE_SUMMARY_SQL = "WITH " + RECONCILE_CTE + """,
bc AS (SELECT request_id, min(customer_id) AS c FROM bom_lines GROUP BY 1),
oc AS (SELECT sales_order_id AS request_id, min(customer_id) AS c FROM work_orders
       WHERE sales_order_id IS NOT NULL GROUP BY 1)
SELECT coalesce(bc.c, oc.c) AS customer_id, status, count(*) AS pairs,
       CAST(sum(abs(required - planned)) AS DECIMAL(38,4)) AS gap
FROM reconcile LEFT JOIN bc USING (request_id) LEFT JOIN oc USING (request_id)
GROUP BY 1, 2
"""

"""Approximate summaries: fast demand breadth and surplus size distribution.

Both use Spark's mergeable sketches (HyperLogLog++ and the Greenwald-Khanna
quantile summary), which are combined map-side, so a hot key never brings its
rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reusekit.operators.demand import component_lines

QUANTILES = (0.5, 0.9, 0.99)


def approx_customers_per_item(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers and exact line count per requested manufactured item."""
    return lines.groupBy("item_code").agg(
        F.approx_count_distinct("customer_id", rsd=rsd).cast("bigint").alias("customers"),
        F.count(F.lit(1)).alias("lines"),
    )


def customers_per_item(t) -> DataFrame:
    return approx_customers_per_item(component_lines(t))


APPROX_CUSTOMERS_PER_ITEM_SQL = """
WITH l AS (
  SELECT b.*, c.item_code FROM bom_lines b JOIN item_master c ON c.company_item_id = b.child_company_item_id
  WHERE c.phantom = 0 AND c.item_type = 'F' AND b.parent_company_item_id IN (SELECT company_item_id FROM item_master))
SELECT item_code, count(DISTINCT customer_id) AS customers, count(*) AS lines FROM l GROUP BY item_code
"""


def approx_surplus_quantiles(surplus_rows: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of surplus net values (rank error at most 1/accuracy) and the exact row count."""
    summary = surplus_rows.agg(
        F.percentile_approx(F.col("net").cast("double"), list(quantiles), accuracy).alias("values"),
        F.count(F.lit(1)).alias("rows"),
    )
    return summary.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("q"), F.col("values").alias("value"))),
        "rows",
    ).select(F.col("col.q").cast("double").alias("q"), F.col("col.value").cast("double").alias("value"), "rows")

"""Item selections: the item-and-variant grain, manufactured items, active items."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reusekit.sources.tables import Tables


def item_variant_rows(t: Tables) -> DataFrame:
    """Every item row paired with each of its variants, or one NULL-variant row.

    This is the grain of all stock netting. No status, phantom or company filter is
    applied, so an item stored for two companies appears under both.
    """
    items = t.item_master.select("company_item_id", "planning_id", "item_id", "item_code", "description")
    variants = t.item_variants.select("company_item_id", "variant_id", "variant_desc")
    # Merged, as the variants take many times their file size once gathered on the driver.
    return items.join(variants.hint("merge"), "company_item_id", "left").select(
        "company_item_id", "planning_id", "item_id", "item_code", "description", "variant_id", "variant_desc"
    )


ITEM_VARIANT_ROWS_SQL = """
SELECT m.company_item_id, m.planning_id, m.item_id, m.item_code, m.description, v.variant_id, v.variant_desc
FROM item_master m LEFT JOIN item_variants v ON v.company_item_id = m.company_item_id
"""


def manufactured_items(t: Tables) -> DataFrame:
    """Items the factory makes itself: not phantom and of manufactured type 'F'."""
    return t.item_master.where((F.col("phantom") == 0) & (F.col("item_type") == "F")).select(
        "company_item_id", "item_id", "item_code", "description", "status"
    )


MANUFACTURED_ITEMS_SQL = """
SELECT company_item_id, item_id, item_code, description, status
FROM item_master WHERE phantom = 0 AND item_type = 'F'
"""


def select_items(t: Tables, codes: Iterable[int] | DataFrame | None = None, active_only: bool = False) -> DataFrame:
    """Item rows filtered by a list of codes (literals or a DataFrame of codes) and activity."""
    items = t.item_master
    if active_only:
        items = items.where(F.col("status") == 1)
    if isinstance(codes, DataFrame):
        items = items.join(codes.select("item_code").distinct(), "item_code", "left_semi")
    elif codes is not None:
        items = items.where(F.col("item_code").isin(list(codes)))
    return items


def active_items(t: Tables, codes: Iterable[int] | DataFrame | None = None, active_only: bool = True) -> DataFrame:
    """The common item filter ahead of stock and dimension lookups."""
    return select_items(t, codes, active_only).select("company_item_id", "item_code", "description", "status")


ACTIVE_ITEMS_SQL = """
SELECT company_item_id, item_code, description, status FROM item_master WHERE status = 1
"""


def items_like(t: Tables, pattern: str = "LATERAL") -> DataFrame:
    """Items whose description contains `pattern` as a literal, case-sensitive fragment.

    `%` and `_` in the pattern are ordinary characters, unlike SQL LIKE.
    """
    return t.item_master.where(F.col("description").contains(F.lit(pattern))).select(
        "company_item_id", "item_code", "description"
    )


ITEMS_LIKE_SQL = """
SELECT company_item_id, item_code, description FROM item_master
WHERE strpos(description, 'LATERAL') > 0
"""


def similarity_candidates(t: Tables) -> DataFrame:
    """Items that may replace another: active items whose engineering base item exists.

    One row per item code; its description comes from its lowest company row.
    """
    im = t.item_master
    bases = im.select(F.col("company_item_id").alias("base_company_item_id"))
    qualifying = im.where(F.col("status") == 1).join(bases, "base_company_item_id", "left_semi")
    return (
        qualifying.groupBy("item_code")
        .agg(F.min_by("description", "company_item_id").alias("description"))
        .select("item_code", "description")
    )


SIMILARITY_CANDIDATES_SQL = """
SELECT item_code, description FROM (
  SELECT item_code, description,
         row_number() OVER (PARTITION BY item_code ORDER BY company_item_id) AS rn
  FROM item_master m
  WHERE status = 1 AND EXISTS (SELECT 1 FROM item_master b WHERE b.company_item_id = m.base_company_item_id))
WHERE rn = 1
"""

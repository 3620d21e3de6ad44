"""Dimensions of items, pivoted from entity-attribute-value rows.

Requested (probe) items and candidate items are read on purpose in two ways:
probes take the text maximum of every matching attribute and round it leniently,
candidates take the first matching attribute and parse it strictly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reusekit import params
from reusekit.functions.measures import STRICT_TYPE, parse_measure_rounded, parse_measure_strict
from reusekit.operators.items import similarity_candidates
from reusekit.sources.tables import Tables

AXES = ("x", "y", "z")


def _axis_conditions(patterns=params.AXIS_PATTERNS):
    return [(axis, F.col("attribute_name").contains(pattern)) for axis, pattern in zip(AXES, patterns)]


def _measure_rows(t: Tables, patterns=params.AXIS_PATTERNS) -> DataFrame:
    any_axis = None
    for _, cond in _axis_conditions(patterns):
        any_axis = cond if any_axis is None else any_axis | cond
    return t.item_attributes.where(any_axis)


def item_dimensions(t: Tables, patterns=params.AXIS_PATTERNS) -> DataFrame:
    """Dimensions of active items: per axis the greatest matching value as text, rounded.

    As text '9' beats '100'. A missing axis, NULL or unreadable text gives 0.
    """
    per_item = _measure_rows(t, patterns).groupBy("item_id").agg(
        *[F.max(F.when(cond, F.col("attribute_value"))).alias(axis) for axis, cond in _axis_conditions(patterns)]
    )
    active = t.item_master.where(F.col("status") == 1).select("item_code", "item_id").distinct()
    per_code = (
        active.join(per_item, "item_id", "left")
        .groupBy("item_code")
        .agg(*[F.max(axis).alias(axis) for axis in AXES])
    )
    return per_code.select("item_code", *[parse_measure_rounded(F.col(a)).alias(a) for a in AXES])


ITEM_DIMENSIONS_CTE = """
item_dims_raw AS (
  SELECT m.item_code,
    max(CASE WHEN strpos(a.attribute_name, 'MEDIDA_X') > 0 THEN a.attribute_value END) AS x,
    max(CASE WHEN strpos(a.attribute_name, 'MEDIDA_Y') > 0 THEN a.attribute_value END) AS y,
    max(CASE WHEN strpos(a.attribute_name, 'MEDIDA_Z') > 0 THEN a.attribute_value END) AS z
  FROM (SELECT DISTINCT item_code, item_id FROM item_master WHERE status = 1) m
  LEFT JOIN item_attributes a ON a.item_id = m.item_id
  GROUP BY m.item_code),
item_dimensions AS (
  SELECT item_code,
    CASE WHEN regexp_full_match(trim(x), '-?([0-9]+([.,][0-9]*)?|[.,][0-9]+)')
         THEN CAST(round_even(CAST(replace(trim(x), ',', '.') AS DECIMAL(38,9)), 0) AS BIGINT) ELSE 0 END AS x,
    CASE WHEN regexp_full_match(trim(y), '-?([0-9]+([.,][0-9]*)?|[.,][0-9]+)')
         THEN CAST(round_even(CAST(replace(trim(y), ',', '.') AS DECIMAL(38,9)), 0) AS BIGINT) ELSE 0 END AS y,
    CASE WHEN regexp_full_match(trim(z), '-?([0-9]+([.,][0-9]*)?|[.,][0-9]+)')
         THEN CAST(round_even(CAST(replace(trim(z), ',', '.') AS DECIMAL(38,9)), 0) AS BIGINT) ELSE 0 END AS z
  FROM item_dims_raw)
"""

ITEM_DIMENSIONS_SQL = "WITH " + ITEM_DIMENSIONS_CTE + "SELECT * FROM item_dimensions"


def candidate_dimensions(t: Tables, candidates: DataFrame | None = None, patterns=params.AXIS_PATTERNS) -> DataFrame:
    """Dimensions of candidate items: per axis the first matching attribute, parsed strictly.

    First means lowest attribute_id, then lowest value as text. No matching
    attribute leaves the axis NULL; an unreadable value gives 0.
    """
    candidates = candidates if candidates is not None else similarity_candidates(t)
    ids = t.item_master.select("item_code", "item_id").distinct().join(
        candidates.select("item_code"), "item_code", "left_semi"
    )
    rows = _measure_rows(t, patterns).select(
        "item_id", "attribute_name",
        F.struct(
            F.col("attribute_id").alias("id"),
            F.col("attribute_value").isNull().alias("value_missing"),
            F.col("attribute_value").alias("value"),
        ).alias("attr"),
    )
    per_code = ids.join(rows, "item_id", "left").groupBy("item_code").agg(
        *[F.min(F.when(cond, F.col("attr"))).alias(axis) for axis, cond in _axis_conditions(patterns)]
    )
    out = candidates.select("item_code").join(per_code, "item_code", "left")
    return out.select(
        "item_code",
        *[
            F.when(F.col(a).isNotNull(), parse_measure_strict(F.col(a).getField("value")))
            .cast(STRICT_TYPE)
            .alias(a)
            for a in AXES
        ],
    )


def _strict_sql(v: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({v}, '-?[0-9]+(,[0-9]+)?') "
        f"THEN CAST(replace({v}, ',', '.') AS DECIMAL(38,6)) ELSE 0 END"
    )


CANDIDATE_DIMENSIONS_CTE = """
candidates AS (
  SELECT item_code, description FROM (
    SELECT item_code, description,
           row_number() OVER (PARTITION BY item_code ORDER BY company_item_id) AS rn
    FROM item_master m
    WHERE status = 1 AND EXISTS (SELECT 1 FROM item_master b WHERE b.company_item_id = m.base_company_item_id))
  WHERE rn = 1),
cand_attr AS (
  SELECT DISTINCT c.item_code, a.attribute_id, a.attribute_name, a.attribute_value
  FROM candidates c JOIN (SELECT DISTINCT item_code, item_id FROM item_master) m ON m.item_code = c.item_code
  JOIN item_attributes a ON a.item_id = m.item_id),
cand_first AS (
  SELECT c.item_code,
    (SELECT attribute_value FROM cand_attr a WHERE a.item_code = c.item_code AND strpos(a.attribute_name, 'MEDIDA_X') > 0
       ORDER BY attribute_id, attribute_value NULLS LAST LIMIT 1) AS x,
    (SELECT count(*) FROM cand_attr a WHERE a.item_code = c.item_code AND strpos(a.attribute_name, 'MEDIDA_X') > 0) AS nx,
    (SELECT attribute_value FROM cand_attr a WHERE a.item_code = c.item_code AND strpos(a.attribute_name, 'MEDIDA_Y') > 0
       ORDER BY attribute_id, attribute_value NULLS LAST LIMIT 1) AS y,
    (SELECT count(*) FROM cand_attr a WHERE a.item_code = c.item_code AND strpos(a.attribute_name, 'MEDIDA_Y') > 0) AS ny,
    (SELECT attribute_value FROM cand_attr a WHERE a.item_code = c.item_code AND strpos(a.attribute_name, 'MEDIDA_Z') > 0
       ORDER BY attribute_id, attribute_value NULLS LAST LIMIT 1) AS z,
    (SELECT count(*) FROM cand_attr a WHERE a.item_code = c.item_code AND strpos(a.attribute_name, 'MEDIDA_Z') > 0) AS nz
  FROM candidates c),
candidate_dimensions AS (
  SELECT item_code,
    CASE WHEN nx > 0 THEN coalesce(""" + _strict_sql("x") + """, 0) END AS x,
    CASE WHEN ny > 0 THEN coalesce(""" + _strict_sql("y") + """, 0) END AS y,
    CASE WHEN nz > 0 THEN coalesce(""" + _strict_sql("z") + """, 0) END AS z
  FROM cand_first)
"""

CANDIDATE_DIMENSIONS_SQL = "WITH " + CANDIDATE_DIMENSIONS_CTE + "SELECT * FROM candidate_dimensions"


def measure_values(t: Tables) -> DataFrame:
    """Distinct attribute values, NULL included, for inspecting how measures parse."""
    return t.item_attributes.select("attribute_value").distinct()


def strict_measure_values(t: Tables) -> DataFrame:
    return measure_values(t).select("attribute_value", parse_measure_strict(F.col("attribute_value")).alias("strict_value"))


PARSE_MEASURE_STRICT_SQL = """
SELECT attribute_value, """ + _strict_sql("attribute_value") + """ AS strict_value
FROM (SELECT DISTINCT attribute_value FROM item_attributes)
"""


def rounded_measure_values(t: Tables) -> DataFrame:
    return measure_values(t).select(
        "attribute_value", parse_measure_rounded(F.col("attribute_value")).alias("rounded_value")
    )


PARSE_MEASURE_ROUNDED_SQL = """
SELECT attribute_value,
  CASE WHEN regexp_full_match(trim(attribute_value), '-?([0-9]+([.,][0-9]*)?|[.,][0-9]+)')
       THEN CAST(round_even(CAST(replace(trim(attribute_value), ',', '.') AS DECIMAL(38,9)), 0) AS BIGINT)
       ELSE 0 END AS rounded_value
FROM (SELECT DISTINCT attribute_value FROM item_attributes)
"""

"""Stock netting: demand, open orders and stock on hand per item row.

Planning entries and stock movements carry an optional variant. A NULL-variant
item row is a wildcard that takes every entry of its key, while a row with a
variant takes only entries of that exact variant (and gets 0 when it has none).
The rule is not null-safe equality, and coalescing the two sums would be wrong, so
each input is aggregated once at two grouping levels, (key, variant) and key
alone, and each item row joins the level that applies to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reusekit import params
from reusekit.functions.timeutil import ts_literal
from reusekit.operators.items import item_variant_rows
from reusekit.session import materialize
from reusekit.sources.tables import Tables

SUM_TYPE = "decimal(38,4)"


def zero():
    """A decimal zero of the sum type, for rows that nothing matched."""
    return F.lit(0).cast(SUM_TYPE)


POSITION_COLUMNS = [
    "company_item_id", "planning_id", "item_code", "description", "variant_id", "variant_desc",
    "demand", "open_orders", "on_hand", "net",
]


def two_level(df: DataFrame, key: str, aggregates: dict[str, F.Column]) -> DataFrame:
    """Aggregates per (key, variant_id) and per key alone, from one scan and one shuffle.

    Grouping sets compute both levels in a single aggregate that is combined
    map-side, so the busiest key is reduced before its rows leave the scan. Rows
    have `whole` = true for the per-key level; a stored NULL variant only adds to
    the per-key level because no item row asks for it by value.
    """
    grouped = df.groupingSets([[key, "variant_id"], [key]], key, "variant_id").agg(
        *[agg.alias(name) for name, agg in aggregates.items()], F.grouping_id().alias("_gid")
    )
    return grouped.where((F.col("_gid") == 1) | F.col("variant_id").isNotNull()).select(
        key, "variant_id", (F.col("_gid") == 1).alias("whole"), *aggregates
    )


def two_level_totals(df: DataFrame, key: str, measures: dict[str, F.Column]) -> DataFrame:
    """Sums of `measures` at the two levels of `two_level`."""
    return two_level(df, key, {name: F.sum(expr) for name, expr in measures.items()})


def pick_level(rows: DataFrame, totals: DataFrame, key: str, measures: list[str], fill: bool = True) -> DataFrame:
    """Attach measures to item rows under the variant wildcard rule.

    A NULL-variant item row takes its key's whole total, any other row its own
    variant's total (0 when it has none, or NULL when `fill` is false). It is one
    equi-join on (key, whole, variant), with 0 standing in for the variant on the
    whole-key level.
    """
    t = totals.select(
        F.col(key).alias("_k"), F.col("whole").alias("_w"),
        F.coalesce(F.col("variant_id"), F.lit(0)).alias("_v"),
        *[F.col(m).alias(f"_t_{m}") for m in measures],
    )
    cond = (
        (rows[key] == t["_k"])
        & (rows["variant_id"].isNull() == t["_w"])
        & (F.coalesce(rows["variant_id"], F.lit(0)) == t["_v"])
    )
    if fill:
        picked = [F.coalesce(F.col(f"_t_{m}"), zero()).cast(SUM_TYPE).alias(m) for m in measures]
    else:
        picked = [F.col(f"_t_{m}").alias(m) for m in measures]
    return rows.join(t, cond, "left").select(*rows.columns, *picked)


def plan_entry_totals(t: Tables, demand_types=params.DEMAND_TYPES, supply_types=params.SUPPLY_TYPES) -> DataFrame:
    """Demand and open-order supply per (planning_id, variant_id) and per planning_id."""
    return two_level_totals(
        t.plan_entries.select("planning_id", "variant_id", "entry_type", "qty"),
        "planning_id",
        {
            "demand": F.when(F.col("entry_type").isin(*demand_types), F.col("qty")).otherwise(0),
            "open_orders": F.when(F.col("entry_type").isin(*supply_types), F.col("qty")).otherwise(0),
        },
    )


def plan_totals(t: Tables, rows: DataFrame | None = None) -> DataFrame:
    """Planned demand (DC, DD) and open work-order supply (OFA, OFM) per item row."""
    rows = rows if rows is not None else item_variant_rows(t)
    out = pick_level(rows, plan_entry_totals(t), "planning_id", ["demand", "open_orders"])
    return out.select("company_item_id", "variant_id", "demand", "open_orders")


PLAN_TOTALS_SQL = """
WITH r AS (
  SELECT m.company_item_id, m.planning_id, v.variant_id
  FROM item_master m LEFT JOIN item_variants v ON v.company_item_id = m.company_item_id)
SELECT r.company_item_id, r.variant_id,
  CAST(coalesce((SELECT sum(e.qty) FROM plan_entries e WHERE e.planning_id = r.planning_id
     AND (r.variant_id IS NULL OR e.variant_id = r.variant_id) AND e.entry_type IN ('DC', 'DD')), 0) AS DECIMAL(38,4)) AS demand,
  CAST(coalesce((SELECT sum(e.qty) FROM plan_entries e WHERE e.planning_id = r.planning_id
     AND (r.variant_id IS NULL OR e.variant_id = r.variant_id) AND e.entry_type IN ('OFA', 'OFM')), 0) AS DECIMAL(38,4)) AS open_orders
FROM r
"""


def distinct_moves(moves: DataFrame) -> DataFrame:
    """One row per move_id; re-sent copies of a move are identical.

    The shuffle is on move_id, which spreads even the busiest item evenly over tasks.
    """
    return moves.dropDuplicates(["move_id"])


def move_totals(t: Tables, as_of: dt.datetime = params.AS_OF, company_id: int = params.COMPANY_ID) -> DataFrame:
    """Signed quantity moved up to `as_of` (inclusive) for one company, per (item_id, variant_id) and per item_id."""
    moves = t.stock_moves.where((F.col("company_id") == company_id) & (F.col("moved_at") <= ts_literal(as_of)))
    return two_level_totals(
        distinct_moves(moves.select("move_id", "item_id", "variant_id", "qty")), "item_id", {"on_hand": F.col("qty")}
    )


def stock_on_hand(
    t: Tables, as_of: dt.datetime = params.AS_OF, company_id: int = params.COMPANY_ID, rows: DataFrame | None = None
) -> DataFrame:
    """Stock balance per item row at a point in time, from signed stock movements.

    Every move recorded so far counts, however late it arrived, as long as it moved
    on or before `as_of`. The balance may be negative.
    """
    rows = rows if rows is not None else item_variant_rows(t)
    out = pick_level(rows, move_totals(t, as_of, company_id), "item_id", ["on_hand"])
    return out.select("company_item_id", "variant_id", "on_hand")


STOCK_ON_HAND_SQL = """
WITH r AS (
  SELECT m.company_item_id, m.item_id, v.variant_id
  FROM item_master m LEFT JOIN item_variants v ON v.company_item_id = m.company_item_id),
mv AS (
  SELECT DISTINCT move_id, item_id, variant_id, qty FROM stock_moves
  WHERE company_id = 1 AND moved_at <= TIMESTAMP '2026-01-01 00:00:00')
SELECT r.company_item_id, r.variant_id,
  CAST(coalesce((SELECT sum(qty) FROM mv WHERE mv.item_id = r.item_id
     AND (r.variant_id IS NULL OR mv.variant_id = r.variant_id)), 0) AS DECIMAL(38,4)) AS on_hand
FROM r
"""


def stock_position(
    t: Tables,
    as_of: dt.datetime = params.AS_OF,
    company_id: int = params.COMPANY_ID,
    on_hand: DataFrame | None = None,
) -> DataFrame:
    """Demand, open orders and stock on hand side by side per item row, with their net.

    `on_hand` may be a real balance table keyed by (company_item_id, variant_id); by
    default it is netted from the movement feed.
    """
    rows = item_variant_rows(t)
    with_plan = pick_level(rows, plan_entry_totals(t), "planning_id", ["demand", "open_orders"])
    if on_hand is None:
        position = pick_level(with_plan, move_totals(t, as_of, company_id), "item_id", ["on_hand"])
    else:
        balance = on_hand.select(F.col("company_item_id").alias("_c"), F.col("variant_id").alias("_v"), "on_hand")
        same_row = (with_plan["company_item_id"] == balance["_c"]) & with_plan["variant_id"].eqNullSafe(balance["_v"])
        position = with_plan.join(balance, same_row, "left").withColumn(
            "on_hand", F.coalesce(F.col("on_hand"), zero()).cast(SUM_TYPE)
        )
    return position.withColumn(
        "net", (F.col("open_orders") + F.col("on_hand") - F.col("demand")).cast(SUM_TYPE)
    ).select(*POSITION_COLUMNS)


STOCK_POSITION_SQL = """
WITH r AS (
  SELECT m.company_item_id, m.planning_id, m.item_id, m.item_code, m.description, v.variant_id, v.variant_desc
  FROM item_master m LEFT JOIN item_variants v ON v.company_item_id = m.company_item_id),
mv AS (
  SELECT DISTINCT move_id, item_id, variant_id, qty FROM stock_moves
  WHERE company_id = 1 AND moved_at <= TIMESTAMP '2026-01-01 00:00:00'),
p AS (
  SELECT r.*,
    CAST(coalesce((SELECT sum(e.qty) FROM plan_entries e WHERE e.planning_id = r.planning_id
       AND (r.variant_id IS NULL OR e.variant_id = r.variant_id) AND e.entry_type IN ('DC', 'DD')), 0) AS DECIMAL(38,4)) AS demand,
    CAST(coalesce((SELECT sum(e.qty) FROM plan_entries e WHERE e.planning_id = r.planning_id
       AND (r.variant_id IS NULL OR e.variant_id = r.variant_id) AND e.entry_type IN ('OFA', 'OFM')), 0) AS DECIMAL(38,4)) AS open_orders,
    CAST(coalesce((SELECT sum(qty) FROM mv WHERE mv.item_id = r.item_id
       AND (r.variant_id IS NULL OR mv.variant_id = r.variant_id)), 0) AS DECIMAL(38,4)) AS on_hand
  FROM r),
position AS (
  SELECT company_item_id, planning_id, item_code, description, variant_id, variant_desc, demand, open_orders, on_hand,
         CAST(open_orders + on_hand - demand AS DECIMAL(38,4)) AS net
  FROM p)
"""


def nonzero_positions(position: DataFrame) -> DataFrame:
    """Positions where demand, open orders or stock on hand is not zero."""
    return position.where((F.col("demand") != 0) | (F.col("open_orders") != 0) | (F.col("on_hand") != 0))


NONZERO_POSITIONS_SQL = STOCK_POSITION_SQL + """
SELECT * FROM position WHERE demand <> 0 OR open_orders <> 0 OR on_hand <> 0
"""


def surplus(position: DataFrame) -> DataFrame:
    """Positions whose open orders plus stock exceed demand (net strictly above 0).

    A surplus is advice: it is not reserved or compared with any request.
    """
    return position.where(F.col("net") > 0)


STOCK_SURPLUS_SQL = STOCK_POSITION_SQL + """
SELECT * FROM position WHERE net > 0
"""


def physical_surplus(surplus_rows: DataFrame) -> DataFrame:
    """Surplus positions that also have stock physically on hand."""
    return surplus_rows.where(F.col("on_hand") > 0)


PHYSICAL_SURPLUS_SQL = STOCK_POSITION_SQL + """
SELECT * FROM position WHERE net > 0 AND on_hand > 0
"""


def stock_surplus(t: Tables, as_of: dt.datetime = params.AS_OF, company_id: int = params.COMPANY_ID) -> DataFrame:
    return surplus(stock_position(t, as_of, company_id))


def first_surplus(surplus_rows: DataFrame) -> DataFrame:
    """One surplus row per item code, the single offer made for that item.

    The first row in a fixed order: lowest variant_id with NULL first, then lowest
    planning_id. Not the largest and not a sum.

    The pick is the minimum of a struct whose leading fields are the sort keys
    (struct order puts a NULL field first), so it is an aggregate combined map-side:
    an item with a huge number of variants is reduced in every task before its
    rows are shuffled, instead of being sorted whole in one task.
    """
    first = F.min(
        F.struct(
            F.col("variant_id"), F.col("planning_id"), F.col("company_item_id"), F.col("variant_desc"), F.col("net")
        )
    ).alias("_first")
    return surplus_rows.groupBy("item_code").agg(first).select(
        "item_code",
        F.col("_first.variant_id").alias("variant_id"),
        F.col("_first.variant_desc").alias("variant_desc"),
        F.col("_first.planning_id").alias("planning_id"),
        F.col("_first.net").alias("net"),
    )


FIRST_SURPLUS_CTE = STOCK_POSITION_SQL + """,
first_surplus AS (
  SELECT item_code, variant_id, variant_desc, planning_id, net FROM (
    SELECT *, row_number() OVER (PARTITION BY item_code
              ORDER BY variant_id ASC NULLS FIRST, planning_id, company_item_id) AS rn
    FROM position WHERE net > 0)
  WHERE rn = 1)
"""

FIRST_SURPLUS_SQL = FIRST_SURPLUS_CTE + """
SELECT * FROM first_surplus
"""


def surplus_age(
    t: Tables, as_of: dt.datetime = params.AS_OF, company_id: int = params.COMPANY_ID
) -> DataFrame:
    """How long each surplus position has sat still, so the oldest stock is offered first.

    Per surplus row: the time of its last movement and of its last receipt (a
    positive move) up to `as_of`, under the same variant rule as the balance, and
    the whole days from the last movement to `as_of` (NULL when it never moved).
    """
    moves = t.stock_moves.where((F.col("company_id") == company_id) & (F.col("moved_at") <= ts_literal(as_of)))
    totals = materialize(
        two_level(
            distinct_moves(moves.select("move_id", "item_id", "variant_id", "moved_at", "qty")),
            "item_id",
            {
                "on_hand": F.sum("qty"),
                "last_move_at": F.max("moved_at"),
                "last_receipt_at": F.max(F.when(F.col("qty") > 0, F.col("moved_at"))),
            },
        ),
        "move-totals",
    )
    rows = item_variant_rows(t)
    on_hand = pick_level(rows, totals, "item_id", ["on_hand"]).select("company_item_id", "variant_id", "on_hand")
    dates = pick_level(rows, totals, "item_id", ["last_move_at", "last_receipt_at"], fill=False)
    ages = dates.select(
        F.col("company_item_id").alias("_c"), F.col("variant_id").alias("_v"), "last_move_at", "last_receipt_at"
    )
    s = surplus(stock_position(t, as_of, company_id, on_hand))
    joined = s.join(ages, (s["company_item_id"] == ages["_c"]) & s["variant_id"].eqNullSafe(ages["_v"]), "left")
    return joined.select(
        "company_item_id", "item_code", "variant_id", "variant_desc", "on_hand", "net",
        "last_move_at", "last_receipt_at",
        F.datediff(F.to_date(ts_literal(as_of)), F.to_date("last_move_at")).alias("idle_days"),
    )


SURPLUS_AGE_SQL = STOCK_POSITION_SQL + """,
mv_t AS (
  SELECT DISTINCT move_id, item_id, variant_id, moved_at, qty FROM stock_moves
  WHERE company_id = 1 AND moved_at <= TIMESTAMP '2026-01-01 00:00:00'),
aged AS (
  SELECT p.*,
    (SELECT max(moved_at) FROM mv_t WHERE mv_t.item_id = r.item_id
       AND (p.variant_id IS NULL OR mv_t.variant_id = p.variant_id)) AS last_move_at,
    (SELECT max(moved_at) FROM mv_t WHERE mv_t.item_id = r.item_id AND mv_t.qty > 0
       AND (p.variant_id IS NULL OR mv_t.variant_id = p.variant_id)) AS last_receipt_at
  FROM position p JOIN item_master r ON r.company_item_id = p.company_item_id
  WHERE p.net > 0)
SELECT company_item_id, item_code, variant_id, variant_desc, on_hand, net, last_move_at, last_receipt_at,
  CAST(date_diff('day', CAST(last_move_at AS DATE), DATE '2026-01-01') AS INTEGER) AS idle_days
FROM aged
"""


def write_surplus_snapshot(surplus_rows: DataFrame, path: str, as_of: dt.datetime) -> None:
    """Store a surplus snapshot in the partition of its as_of date.

    Dynamic partition overwrite replaces only that date, so a rerun for the same
    date is idempotent and other dates are untouched.
    """
    (
        surplus_rows.withColumn("as_of_date", F.lit(as_of.date()))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("as_of_date")
        .parquet(path)
    )

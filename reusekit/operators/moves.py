"""The stock movement feed: de-duplication, daily balances, lateness and busiest items.

The feed is the largest input and one item holds a large share of it. Every
aggregate here is combined map-side before its shuffle, and the only shuffle of
raw rows is the de-duplication on move_id, which spreads the busiest item over all
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reusekit import params
from reusekit.operators.stock import SUM_TYPE, distinct_moves, zero

MICROS_PER_HOUR = 3_600_000_000


def lag_micros() -> F.Column:
    return F.expr("timestampdiff(MICROSECOND, moved_at, recorded_at)")


def stock_move_dedup(moves: DataFrame) -> DataFrame:
    """One row per move, re-sent copies removed, with late arrivals flagged.

    A move is late when it reached the table more than 24 hours after it moved.
    """
    return distinct_moves(moves).select(
        "move_id", "company_id", "item_id", "variant_id", "moved_at", "recorded_at", "qty",
        (lag_micros() > 24 * MICROS_PER_HOUR).alias("late"),
        (lag_micros() / F.lit(MICROS_PER_HOUR)).cast("double").alias("lag_hours"),
    )


STOCK_MOVE_DEDUP_SQL = """
SELECT DISTINCT ON (move_id) move_id, company_id, item_id, variant_id, moved_at, recorded_at, qty,
  date_diff('microsecond', moved_at, recorded_at) > 24 * 3600000000 AS late,
  CAST(date_diff('microsecond', moved_at, recorded_at) AS DOUBLE) / 3600000000 AS lag_hours
FROM stock_moves
"""


def daily_stock_balance(moves: DataFrame, company_id: int = params.COMPANY_ID) -> DataFrame:
    """End-of-day balance per item and variant for every day from its first to its last move.

    Moves are first summed per (item, variant, day), so the running sum works on
    at most one row per calendar day whatever the item's share of the feed. Each
    day with moves then carries its balance forward over the quiet days up to the
    next day with moves; those rows are generated in place, with no join and no
    shuffle of the (much larger) day-by-day output.
    """
    # The time of day is cut off first: only the date goes through the shuffle that drops re-sent copies.
    dated = moves.where(F.col("company_id") == company_id).select(
        "move_id", "item_id", "variant_id", F.to_date("moved_at").alias("day"), "qty"
    )
    daily = (
        distinct_moves(dated)
        .groupBy("item_id", "variant_id", "day")
        .agg(F.count(F.lit(1)).alias("moves_that_day"), F.sum("qty").alias("day_qty"))
    )
    # NULL variant is a key of its own; window partitions group NULLs together.
    by_key = Window.partitionBy("item_id", "variant_id").orderBy("day")
    with_running = daily.select(
        "item_id", "variant_id", "day", "moves_that_day",
        F.sum("day_qty").over(by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("balance"),
        F.lead("day").over(by_key).alias("next_day"),
    )
    last_quiet_day = F.coalesce(F.date_sub(F.col("next_day"), 1), F.col("day"))
    spread = with_running.select(
        "item_id", "variant_id", "moves_that_day", "balance",
        F.posexplode(F.sequence(F.col("day"), last_quiet_day, F.expr("INTERVAL 1 DAY"))).alias("offset", "on_day"),
    )
    return spread.select(
        "item_id", "variant_id", F.col("on_day").alias("day"),
        F.when(F.col("offset") == 0, F.col("moves_that_day")).otherwise(F.lit(0)).cast("bigint").alias("moves_that_day"),
        F.col("balance").cast(SUM_TYPE).alias("balance"),
    )


DAILY_STOCK_BALANCE_SQL = """
WITH m AS (SELECT DISTINCT move_id, item_id, variant_id, CAST(moved_at AS DATE) AS day, qty
           FROM stock_moves WHERE company_id = 1),
d AS (SELECT item_id, variant_id, day, count(*) AS n, sum(qty) AS q FROM m GROUP BY 1, 2, 3),
s AS (SELECT item_id, variant_id, min(day) AS f, max(day) AS l FROM d GROUP BY 1, 2),
cal AS (SELECT item_id, variant_id, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day FROM s)
SELECT c.item_id, c.variant_id, c.day, coalesce(d.n, 0) AS moves_that_day,
  CAST(sum(coalesce(d.q, 0)) OVER (PARTITION BY c.item_id, c.variant_id ORDER BY c.day
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS balance
FROM cal c LEFT JOIN d ON d.item_id = c.item_id AND d.variant_id IS NOT DISTINCT FROM c.variant_id AND d.day = c.day
"""


def late_move_corrections(moves: DataFrame) -> DataFrame:
    """Per item and month of movement: moves, late moves (recorded on a later date) and their size."""
    m = distinct_moves(moves.select("move_id", "item_id", "moved_at", "recorded_at", "qty"))
    lag_days = F.datediff(F.to_date("recorded_at"), F.to_date("moved_at"))
    late = lag_days > 0
    return (
        m.withColumn("month", F.trunc("moved_at", "month"))
        .groupBy("item_id", "month")
        .agg(
            F.count(F.lit(1)).alias("moves"),
            F.count(F.when(late, 1)).alias("late_moves"),
            F.coalesce(F.sum(F.when(late, F.col("qty"))), zero()).cast(SUM_TYPE).alias("late_qty"),
            F.coalesce(F.max(F.when(late, lag_days)), F.lit(0)).cast("int").alias("max_lag_days"),
        )
    )


LATE_MOVE_CORRECTIONS_SQL = """
WITH m AS (SELECT DISTINCT move_id, item_id, moved_at, recorded_at, qty FROM stock_moves),
l AS (SELECT *, date_diff('day', CAST(moved_at AS DATE), CAST(recorded_at AS DATE)) AS lag FROM m)
SELECT item_id, CAST(date_trunc('month', moved_at) AS DATE) AS month, count(*) AS moves,
  count(*) FILTER (WHERE lag > 0) AS late_moves,
  CAST(coalesce(sum(qty) FILTER (WHERE lag > 0), 0) AS DECIMAL(38,4)) AS late_qty,
  CAST(coalesce(max(lag) FILTER (WHERE lag > 0), 0) AS INTEGER) AS max_lag_days
FROM l GROUP BY 1, 2
"""


def top_moved_items(moves: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """The busiest items by number of distinct moves, with their share of all moves.

    The top-k is taken per partition and merged (no global sort of all items).
    """
    per_item = distinct_moves(moves.select("move_id", "item_id")).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("moves")
    )
    # A single row, so broadcasting it is safe whatever the size of the feed.
    total = F.broadcast(per_item.agg(F.sum("moves").alias("_total")).withColumn("_one", F.lit(1)))
    ranked = per_item.orderBy(F.col("moves").desc(), F.col("item_id").asc()).limit(top)
    codes = items.groupBy("item_id").agg(F.min("item_code").alias("item_code"))
    with_rank = ranked.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("moves").desc(), F.col("item_id").asc()))
    )
    return with_rank.withColumn("_one", F.lit(1)).join(total, "_one").join(codes, "item_id", "left").select(
        "item_id", "item_code", "moves",
        (F.col("moves") / F.col("_total")).cast("double").alias("share"),
        F.col("rank").cast("int").alias("rank"),
    )


TOP_MOVED_ITEMS_SQL = """
WITH m AS (SELECT DISTINCT move_id, item_id FROM stock_moves),
c AS (SELECT item_id, count(*) AS moves FROM m GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY moves DESC, item_id) AS rank FROM c)
SELECT r.item_id, (SELECT min(item_code) FROM item_master i WHERE i.item_id = r.item_id) AS item_code, r.moves,
  CAST(r.moves AS DOUBLE) / (SELECT count(*) FROM m) AS share, CAST(r.rank AS INTEGER) AS rank
FROM r WHERE rank <= 20
"""

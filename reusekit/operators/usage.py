"""Expected monthly use of parts, also of those used only now and then.

A few busy months say little about a part that is used now and then, and months long ago
little about one whose use is changing. The forecast is therefore a mean over all months,
idle ones included, whose weights fade with age.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reusekit import params
from reusekit.functions.timeutil import ts_literal
from reusekit.operators.stock import distinct_moves
from reusekit.sources.tables import Tables

# Weight of a month relative to the one after it.
FADING = 0.95


def component_usage_forecast(
    t: Tables, as_of: dt.datetime = params.AS_OF, company_id: int = params.COMPANY_ID, fading: float = FADING
) -> DataFrame:
    """Per item used before `as_of`: forecast (quantity a month), last_used_at and months_used.

    Use is what issues take out of stock. The first month with any move begins the history
    of all items. Moves from `as_of` on change nothing; a month that it cuts short counts
    as a whole one.
    """
    past = t.stock_moves.where((F.col("company_id") == company_id) & (F.col("moved_at") < ts_literal(as_of)))
    moves = distinct_moves(past.select("move_id", "item_id", "moved_at", "qty"))
    months = F.expr("year(moved_at) * 12 + month(moved_at)")
    last = (as_of - dt.timedelta(microseconds=1)).year * 12 + (as_of - dt.timedelta(microseconds=1)).month
    used = moves.where(F.col("qty") < 0).groupBy("item_id", (F.lit(last) - months).alias("age")).agg(
        F.sum(-F.col("qty")).alias("used"), F.max("moved_at").alias("last_used_at")
    )
    oldest = past.agg(F.lit(last) - F.min(months)).first()[0] or 0
    weights = sum(fading**age for age in range(oldest + 1))
    return (
        used.groupBy("item_id")
        .agg(
            F.sum(F.col("used").cast("double") * F.pow(F.lit(fading), F.col("age"))).alias("_weighted"),
            F.max("last_used_at").alias("last_used_at"),
            F.count(F.lit(1)).cast("int").alias("months_used"),
        )
        .select("item_id", (F.col("_weighted") / weights).alias("forecast"), "last_used_at", "months_used")
    )

"""Stock over time: what was there at each of many points in time, and how long it had lain.

Both follow the moves of an item in order. A busy item can hold a large share of all moves,
so running totals come from `running_totals`, which spreads one item over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reusekit import params
from reusekit.functions.timeutil import ts_literal
from reusekit.operators.demand import component_lines
from reusekit.operators.ranking import MOST_ROWS, add_other_parts, cut_heavy_groups, running_totals
from reusekit.operators.stock import SUM_TYPE, distinct_moves, zero
from reusekit.session import materialize
from reusekit.sources.tables import Tables


def stock_at_request(t: Tables, company_id: int = params.COMPANY_ID, most: int = MOST_ROWS) -> DataFrame:
    """What was in stock when each component was requested, and what the books showed then.

    `on_hand` sums the moves up to that time, `booked` only those also recorded by then.
    A line without a variant counts all variants. `hidden` lines were covered by stock
    that the books did not show yet. Columns: line_id, request_id, requested_at, qty,
    on_hand, booked, hidden. The moves of an item are cut where there are more than `most`.
    """
    items = t.item_master.select(F.col("company_item_id").alias("child_company_item_id"), "item_id")
    times = t.requests.select("request_id", "requested_at")
    lines = materialize(component_lines(t).join(items, "child_company_item_id").join(times, "request_id").select(
        "line_id", "request_id", "requested_at", "qty", "item_id", F.col("child_variant_id").alias("variant_id")
    ), "lines")
    # A move counts for its own variant and for its item as a whole, each from when it moved and from when it was booked.
    views = F.explode(F.array(F.lit("on_hand"), F.lit("booked"))).alias("view")
    asked = lines.select("line_id", "item_id", "variant_id", F.col("variant_id").isNull().alias("whole"), F.col("requested_at").alias("at"), views)
    moves = materialize(distinct_moves(
        t.stock_moves.where(F.col("company_id") == company_id).select("move_id", "item_id", "variant_id", "moved_at", "recorded_at", "qty")
    ).join(lines.select("item_id").distinct(), "item_id", "left_semi").drop("move_id"), "moves")
    levels = F.explode(F.when(F.col("variant_id").isNull(), F.array(F.lit(True))).otherwise(F.array(F.lit(True), F.lit(False)))).alias("whole")
    counted = moves.select("*", levels).select("*", views)
    known_at = F.when(F.col("view") == "booked", F.greatest("moved_at", "recorded_at")).otherwise(F.col("moved_at"))
    events = counted.select(
        "item_id", F.when(~F.col("whole"), F.col("variant_id")).alias("variant_id"), "whole", "view",
        known_at.alias("at"), "qty", F.lit(None).cast("long").alias("line_id"),
    )
    together = events.unionByName(asked.withColumn("qty", F.lit(0)))
    # A move at the very time of the request comes before it.
    order = ["at", F.col("line_id").isNotNull().asc()]
    totals = running_totals(together, ["item_id", "variant_id", "whole", "view"], order, "qty", "total", most).where(F.col("line_id").isNotNull())
    sums = totals.groupBy("line_id").agg(
        *[F.max(F.when(F.col("view") == view, F.col("total"))).cast(SUM_TYPE).alias(view) for view in ("on_hand", "booked")]
    )
    covered = (F.col("on_hand") >= F.col("qty")) & (F.col("booked") < F.col("qty"))
    # Merged, as Spark takes the stored lines for fewer than they are and would broadcast them.
    return lines.join(sums.hint("merge"), "line_id").select(
        "line_id", "request_id", "requested_at", "qty", "on_hand", "booked", covered.alias("hidden")
    )


STOCK_AT_REQUEST_SQL = """
WITH mv AS (SELECT DISTINCT move_id, item_id, variant_id, moved_at, recorded_at, qty FROM stock_moves WHERE company_id = 1),
l AS (
  SELECT b.line_id, b.request_id, q.requested_at, b.qty, c.item_id, b.child_variant_id AS v
  FROM bom_lines b JOIN item_master c ON c.company_item_id = b.child_company_item_id JOIN requests q ON q.request_id = b.request_id
  WHERE c.phantom = 0 AND c.item_type = 'F' AND b.parent_company_item_id IN (SELECT company_item_id FROM item_master)),
s AS (
  SELECT l.line_id, coalesce(sum(m.qty), 0) AS on_hand, coalesce(sum(m.qty) FILTER (WHERE m.recorded_at <= l.requested_at), 0) AS booked
  FROM l LEFT JOIN mv m ON m.item_id = l.item_id AND m.moved_at <= l.requested_at AND (l.v IS NULL OR m.variant_id = l.v)
  GROUP BY l.line_id)
SELECT l.line_id, l.request_id, l.requested_at, l.qty, CAST(s.on_hand AS DECIMAL(38,4)) AS on_hand,
       CAST(s.booked AS DECIMAL(38,4)) AS booked, s.on_hand >= l.qty AND s.booked < l.qty AS hidden
FROM l JOIN s USING (line_id)
"""


def stock_age_layers(
    t: Tables, as_of: dt.datetime = params.AS_OF, company_id: int = params.COMPANY_ID, most: int = MOST_ROWS
) -> DataFrame:
    """Which receipt each issue was taken from, first in, first out, per item and variant.

    One row for each receipt and issue that share a quantity. What is left of a receipt has
    no issue, what no receipt covers of an issue has no receipt. Columns: item_id,
    variant_id, receipt_id, issue_id, qty, received_at, issued_at, age_days (calendar days
    until issued, or until `as_of` if still in stock). Items of more than `most` moves are cut.

    Laid end to end in order, receipts and issues each cut the quantity moved into
    stretches. Two of them share a quantity where the later one begins inside the other. So
    the partner is the last stretch of the other side that began before, and neither ranges
    nor the stretches themselves need to be joined.
    """
    key = ["item_id", "variant_id"]
    past = t.stock_moves.where((F.col("company_id") == company_id) & (F.col("moved_at") <= ts_literal(as_of)))
    moves = materialize(distinct_moves(past.select("move_id", *key, "moved_at", "qty")).where(F.col("qty") != 0).select(
        "move_id", *key, "moved_at", F.abs("qty").cast(SUM_TYPE).alias("amount"), (F.col("qty") < 0).alias("issue")
    ), "moves")
    begun = running_totals(moves, [*key, "issue"], ["moved_at", "move_id"], "amount", "begin", most)
    stretches = materialize(
        begun.select("move_id", *key, "moved_at", "issue", F.col("begin").cast(SUM_TYPE).alias("begin"), (F.col("begin") + F.col("amount")).cast(SUM_TYPE).alias("end")),
        "stretches",
    )

    def of_side(issue: bool, value):
        return F.when(F.col("issue") == issue, value)

    # Of two that begin together the issue comes first, so only the receipt finds a partner there.
    cut = cut_heavy_groups(stretches, key, "begin", most)
    whole_part = Window.partitionBy(*key, "_part")
    so_far = whole_part.orderBy(F.col("begin"), F.col("issue").desc()).rowsBetween(Window.unboundedPreceding, -1)
    latest = {issue: F.max(of_side(issue, F.struct("end", "move_id", "moved_at"))) for issue in (True, False)}
    total = {issue: F.max(of_side(issue, F.col("end"))) for issue in (True, False)}
    within = cut.select(
        "*",
        *[latest[issue].over(so_far).alias(f"_latest_{issue}") for issue in latest],
        *[total[issue].over(whole_part).alias(f"_total_{issue}") for issue in total],
    )
    met = add_other_parts(
        within, cut, key,
        earlier={f"_earlier_{issue}": (latest[issue], F.max) for issue in latest},
        every={f"_every_{issue}": (total[issue], F.max) for issue in total},
    )

    def other_side(of):
        return F.when(F.col("issue"), of(False)).otherwise(of(True))

    paired = met.select(
        *key, "issue", "move_id", "moved_at", "begin", "end",
        other_side(lambda issue: F.coalesce(f"_latest_{issue}", f"_earlier_{issue}")).alias("partner"),
        other_side(lambda issue: F.coalesce(F.greatest(f"_total_{issue}", f"_every_{issue}"), zero())).alias("others"),
    )

    def layer(qty, partner_id, partner_at):
        own_id, own_at, issue = F.col("move_id"), F.col("moved_at"), F.col("issue")
        return F.struct(
            F.when(issue, partner_id).otherwise(own_id).alias("receipt_id"), F.when(issue, own_id).otherwise(partner_id).alias("issue_id"),
            qty.cast(SUM_TYPE).alias("qty"),
            F.when(issue, partner_at).otherwise(own_at).alias("received_at"), F.when(issue, own_at).otherwise(partner_at).alias("issued_at"),
        )

    shared = layer(F.least("end", "partner.end") - F.col("begin"), F.col("partner.move_id"), F.col("partner.moved_at"))
    alone = layer(F.col("end") - F.greatest("begin", "others"), F.lit(None), F.lit(None))
    both = F.array(F.when(F.col("partner").isNotNull(), shared), alone)
    layers = paired.select(*key, F.inline(F.filter(both, lambda one: one["qty"] > 0)))
    until = F.coalesce(F.col("issued_at"), ts_literal(as_of))
    return layers.withColumn("age_days", F.datediff(F.to_date(until), F.to_date("received_at")))


STOCK_AGE_LAYERS_SQL = """
WITH mv AS (
  SELECT DISTINCT move_id, item_id, variant_id, moved_at, qty FROM stock_moves
  WHERE company_id = 1 AND moved_at <= TIMESTAMP '2026-01-01 00:00:00' AND qty <> 0),
st AS (
  SELECT *, sum(abs(qty)) OVER w AS upto, sum(abs(qty)) OVER w - abs(qty) AS since FROM mv
  WINDOW w AS (PARTITION BY item_id, variant_id, qty < 0 ORDER BY moved_at, move_id ROWS UNBOUNDED PRECEDING)),
total AS (
  SELECT item_id, variant_id, coalesce(sum(qty) FILTER (WHERE qty > 0), 0) AS received, coalesce(sum(-qty) FILTER (WHERE qty < 0), 0) AS issued
  FROM mv GROUP BY 1, 2),
layers AS (
  SELECT r.item_id, r.variant_id, r.move_id AS receipt_id, i.move_id AS issue_id,
         least(r.upto, i.upto) - greatest(r.since, i.since) AS qty, r.moved_at AS received_at, i.moved_at AS issued_at
  FROM st r JOIN st i ON i.item_id = r.item_id AND i.variant_id IS NOT DISTINCT FROM r.variant_id
   AND r.qty > 0 AND i.qty < 0 AND i.since < r.upto AND r.since < i.upto
  UNION ALL
  SELECT s.item_id, s.variant_id, s.move_id, NULL, s.upto - greatest(s.since, t.issued), s.moved_at, NULL
  FROM st s JOIN total t ON t.item_id = s.item_id AND t.variant_id IS NOT DISTINCT FROM s.variant_id
  WHERE s.qty > 0 AND s.upto > t.issued
  UNION ALL
  SELECT s.item_id, s.variant_id, NULL, s.move_id, s.upto - greatest(s.since, t.received), NULL, s.moved_at
  FROM st s JOIN total t ON t.item_id = s.item_id AND t.variant_id IS NOT DISTINCT FROM s.variant_id
  WHERE s.qty < 0 AND s.upto > t.received)
SELECT item_id, variant_id, receipt_id, issue_id, CAST(qty AS DECIMAL(38,4)) AS qty, received_at, issued_at,
       CAST(date_diff('day', CAST(received_at AS DATE), CAST(coalesce(issued_at, TIMESTAMP '2026-01-01') AS DATE)) AS INTEGER) AS age_days
FROM layers
"""

"""Share spare stock out over all requests so that as little as possible must be made.

Needs that may take from exactly the same stock rows are interchangeable. So they are added
up first, and what has to be decided is only how much each kind of need takes from each
stock row. Its size depends on the catalogue, not on the number of requests. Kinds that share no
stock row, directly or through others, are decided apart, in tasks of their own. At last each
kind's amounts are dealt to its needs, lowest request first.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reusekit.operators.groups import connected_components
from reusekit.operators.ranking import rank_within_groups
from reusekit.operators.substitutes import winning_decisions
from reusekit.session import materialize

NEED = ("request_id", "item_code", "variant_id", "description")


def _key(*parts: str) -> Column:
    """Ids as one text; a missing variant adds nothing."""
    return F.concat_ws(":", *parts)


def largest_total(wanted: list[int], choices: list[list[str]], spare: dict[str, int]) -> dict[tuple[int, str], int]:
    """How much each kind of need takes from each stock row so that the total is the greatest possible.

    A kind that finds all its stock taken looks for a chain of others that can move on to
    stock with something left. Whatever a failed search saw can never help later.
    """
    left = dict(spare)
    taken: dict[str, dict[int, int]] = defaultdict(dict)  # by stock row, then by kind
    hopeless: set[str] = set()
    for kind in sorted(range(len(wanted)), key=lambda kind: len(choices[kind])):
        missing = wanted[kind]
        while missing:
            reached = {stock: (kind, None) for stock in choices[kind] if stock not in hopeless}
            queue, end = list(reached), None
            for stock in queue:
                if left[stock]:
                    end = stock
                    break
                for other in taken[stock]:
                    for further in choices[other]:
                        if further not in reached and further not in hopeless:
                            reached[further] = (other, stock)
                            queue.append(further)
            if end is None:
                hopeless |= reached.keys()
                break
            chain, stock = [], end
            while stock is not None:
                mover, before = reached[stock]
                chain.append((mover, before, stock))
                stock = before
            amount = min([missing, left[end], *[taken[before][mover] for mover, before, _ in chain if before]])
            for mover, before, stock in chain:
                taken[stock][mover] = taken[stock].get(mover, 0) + amount
                if before:
                    taken[before][mover] -= amount
                    if not taken[before][mover]:
                        del taken[before][mover]
            left[end] -= amount
            missing -= amount
    return {(kind, stock): amount for stock, kinds in taken.items() for kind, amount in kinds.items()}


def _decide(kinds: pd.DataFrame) -> pd.DataFrame:
    spare = {}
    for stocks, amounts in zip(kinds["stocks"], kinds["spares"], strict=True):
        spare.update(zip(stocks, map(int, amounts), strict=True))
    found = largest_total(kinds["wanted"].tolist(), [list(stocks) for stocks in kinds["stocks"]], spare)
    rows = [(kinds["kind"].iloc[kind], stock, amount) for (kind, stock), amount in sorted(found.items())]
    return pd.DataFrame(rows, columns=["kind", "stock", "amount"])


def allowed_stock(needs: DataFrame, stock: DataFrame, similar: DataFrame, decisions: DataFrame) -> DataFrame:
    """Needs with the `stocks` (ids) they may take from and what is `spares` there; needs without any are left out.

    A need may take its own item in another variant. Only if there is no stock of its item at
    all, it may take the items in `similar` (item_code, candidate_code). What a reviewer
    rejected for a request is barred for it.
    """
    row = F.struct("stock", F.col("net").cast("bigint").alias("spare"), "judged", F.col("own_variant").alias("own"))
    own = stock.where(F.col("variant_id").isNotNull()).withColumn("own_variant", F.col("variant_id"))
    other = (
        similar.select("item_code", "candidate_code").distinct()
        .join(stock.select("item_code").distinct(), "item_code", "left_anti")
        .join(stock.withColumnRenamed("item_code", "candidate_code"), "candidate_code")
        .withColumn("own_variant", F.lit(None).cast("bigint"))
    )
    columns = ("item_code", "stock", "net", "judged", "own_variant")
    offered = own.select(*columns).union(other.select(*columns)).where(F.col("net") >= 1)
    offered = offered.groupBy("item_code").agg(F.sort_array(F.collect_list(row)).alias("offered"))
    rejected = winning_decisions(decisions).where(F.col("verdict") == "reject")
    rejected = rejected.groupBy("request_id").agg(F.collect_set(_key("item_code", "variant_id")).alias("rejected"))
    rejected = rejected.withColumnRenamed("request_id", "_request")

    def allowed(offer: Column) -> Column:
        fits = offer["own"].isNull() | F.coalesce(offer["own"] != F.col("variant_id"), F.lit(False))
        return fits & ~F.coalesce(F.array_contains("rejected", offer["judged"]), F.lit(False))

    found = needs.join(offered, "item_code").join(rejected, F.col("request_id") == F.col("_request"), "left")
    found = found.withColumn("allowed", F.filter("offered", allowed)).where(F.size("allowed") > 0)
    return found.select(*NEED, "wanted", F.col("allowed.stock").alias("stocks"), F.col("allowed.spare").alias("spares"))


def best_surplus_assignment(demand: DataFrame, surplus: DataFrame, similar: DataFrame, decisions: DataFrame) -> DataFrame:
    """One row per need and stock row that serves it, with a whole `qty`; the total is the greatest possible.

    `demand` has the columns that name a need and qty, `surplus` is the surplus position.
    Quantities count in whole units. No need gets more than it asks for, and no stock row
    gives more than its net.
    """
    stock = materialize(
        surplus.select(
            "company_item_id", "item_code", "variant_id", "net", _key("company_item_id", "variant_id").alias("stock"),
            _key("item_code", "variant_id").alias("judged"),
        ),
        "spare-stock",
    )
    needs = demand.select(*NEED, F.col("qty").cast("bigint").alias("wanted")).where(F.col("wanted") > 0)
    needs = allowed_stock(needs, stock, similar, decisions).withColumn("kind", F.concat_ws(",", "stocks"))
    needs = materialize(needs, "needs")
    kinds = materialize(
        needs.groupBy("kind").agg(F.sum("wanted").alias("wanted"), F.first("stocks").alias("stocks"), F.first("spares").alias("spares")),
        "kinds-of-need",
    )
    first = F.col("stocks")[0]
    pairs = kinds.select(first.alias("src"), F.explode("stocks").alias("dst")).where(F.col("src") != F.col("dst")).distinct()
    pairs = materialize(pairs.union(pairs.select("dst", "src")), "stock-links")
    groups = connected_components(kinds.select(F.explode("stocks").alias("node")).distinct(), pairs)
    grouped = kinds.withColumn("node", first).join(groups, "node").select("label", "kind", "wanted", "stocks", "spares")
    amounts = materialize(grouped.groupBy("label").applyInPandas(_decide, "kind string, stock string, amount long"), "amounts")
    # Each kind's amounts and needs lie on one line each, and a need takes from the amounts beside it.
    earlier = Window.partitionBy("kind").orderBy("stock").rowsBetween(Window.unboundedPreceding, -1)
    amounts = amounts.withColumn("begin", F.coalesce(F.sum("amount").over(earlier), F.lit(0)))
    order = [F.col(c).asc_nulls_first() for c in NEED]
    turns = rank_within_groups(needs.select("kind", *NEED, "wanted"), ["kind"], order, "turn", total_of="wanted", before_col="before")
    qty = F.least(F.col("before") + F.col("wanted"), F.col("begin") + F.col("amount")) - F.greatest("before", "begin")
    served = turns.join(amounts, "kind").withColumn("qty", qty.cast("bigint")).where(F.col("qty") > 0)
    source = stock.select(
        "stock", F.col("company_item_id").alias("sub_company_item_id"), F.col("item_code").alias("sub_item_code"),
        F.col("variant_id").alias("sub_variant_id"),
    )
    return served.join(source, "stock").select(*NEED, "sub_company_item_id", "sub_item_code", "sub_variant_id", "qty")

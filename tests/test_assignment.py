"""Sharing spare stock out: the greatest total, and nothing given twice."""

import os
import random
from collections import Counter
from itertools import chain, combinations

from planner_rows import D, T, frame, rows_of

from reusekit.operators import assignment

DEMAND = "request_id long, item_code long, variant_id long, description string, qty decimal(38,4)"
SURPLUS = "company_item_id long, item_code long, variant_id long, net decimal(38,4)"


def _narrowest_cut(wanted, choices, spare):
    """The greatest total by trying every set of stock rows that may be what limits it."""
    sets = chain.from_iterable(combinations(spare, size) for size in range(len(spare) + 1))
    return min(
        sum(spare[s] for s in full) + sum(w for w, c in zip(wanted, choices, strict=True) if not set(c) <= set(full)) for full in sets
    )


def test_largest_total_equals_the_narrowest_cut():
    rng = random.Random(3)
    for _ in range(400):
        spare = {f"s{i}": rng.randint(1, 9) for i in range(rng.randint(1, 6))}
        choices = [rng.sample(sorted(spare), rng.randint(1, len(spare))) for _ in range(rng.randint(1, 8))]
        wanted = [rng.randint(1, 9) for _ in choices]
        found = assignment.largest_total(wanted, choices, spare)
        by_kind, by_stock = Counter(), Counter()
        for (kind, stock), amount in found.items():
            assert amount > 0 and stock in choices[kind]
            by_kind[kind] += amount
            by_stock[stock] += amount
        assert all(by_kind[k] <= wanted[k] for k in by_kind) and all(by_stock[s] <= spare[s] for s in by_stock)
        assert sum(found.values()) == _narrowest_cut(wanted, choices, spare)


def test_rules_for_variants_similar_items_and_rejections(spark):
    demand = spark.createDataFrame([
        (1, 10, 1, "A", D("5.9")), (2, 10, 2, "A", D(5)), (3, 10, None, "A", D(5)), (4, 20, None, "B", D(3)),
        (5, 20, None, "B", D(3)), (6, 10, 3, "A", D("0.5")), (7, 30, 9, "C", D(4)),
    ], DEMAND)
    surplus = spark.createDataFrame([
        (100, 10, 1, D(4)), (100, 10, 2, D("7.7")), (101, 10, None, D(50)), (300, 30, 9, D(8)), (400, 40, None, D(5)),
    ], SURPLUS)
    similar = spark.createDataFrame([(20, 40), (20, 41), (30, 40)], "item_code long, candidate_code long")
    decisions = frame(spark, "review_decisions", [(5, 40, None, " Reject", T("2025-01-01")), (4, 40, None, "use", T("2025-01-01"))])
    got = assignment.best_surplus_assignment(demand, surplus, similar, decisions).collect()
    assert rows_of(got) == [
        (1, 10, 1, "A", 100, 10, 2, 5),  # whole units only
        (2, 10, 2, "A", 100, 10, 1, 4),
        (4, 20, None, "B", 400, 40, None, 3),  # request 5 may not take it; item 30 has stock, if of its own variant only
    ]

"""The manufacturing plan by levels against hand-computed rows and a plain walk through the tables."""

import math
import os
from collections import defaultdict
from decimal import Decimal
from functools import cache

from planner_rows import D, T, rows_of, tables

from reusekit import params
from reusekit.operators import net_plan, structure
from reusekit.sources.tables import Tables


def _item(number, company=1):
    return (number, 10 * number, 100 * number, company, "PART", 1, 1000 + number, 0, "F", number, T("2025-01-01"))


def _plan(t):
    lines, cyclic = structure.split_structure(net_plan.lines_between(t.product_structure, net_plan.company_items(t)))
    return net_plan.net_manufacturing_plan(t, lines), cyclic


def test_supply_is_used_once_against_the_needs_of_all_parents(spark):
    t = tables(
        spark,
        item_master=[_item(n) for n in (1, 2, 3, 4, 5)] + [_item(6, company=2)],
        plan_entries=[
            (1001, None, "DC", D(10), T("2025-01-01")), (1001, 7, "OFA", D("2.5"), T("2025-01-01")),
            (1002, None, "DC", D(1), T("2025-01-01")), (1003, None, "DD", D(99), T("2025-01-01")),
        ],
        stock_moves=[
            (1, 1, 30, None, T("2025-01-01"), T("2025-01-01"), D(5)), (1, 1, 30, None, T("2025-01-01"), T("2025-01-01"), D(5)),
            (2, 2, 30, None, T("2025-01-01"), T("2025-01-01"), D(50)), (3, 1, 30, None, T("2026-02-01"), T("2026-02-01"), D(50)),
        ],
        product_structure=[
            (1, 1, 2, D(2)), (2, 1, 3, D("0.5")), (3, 2, 3, D(1)), (4, 2, 3, D(1)), (5, 3, 4, D("0.1")),
            (6, 4, 5, D(1)), (7, 5, 4, D(1)), (8, 6, 3, D(9)), (9, 1, 77, D(9)), (10, 1, 1, D(1)),
        ],
    )
    plan, cyclic = _plan(t)
    assert rows_of(plan.collect()) == [
        (1, _code(t, 1), 10.0, 0.0, 2.5, 8),
        (2, _code(t, 2), 1.0, 16.0, 0.0, 17),
        (3, _code(t, 3), 0.0, 38.0, 5.0, 33),
        (4, _code(t, 4), 0.0, 3.3, 0.0, 4),
        (5, _code(t, 5), 0.0, 0.0, 0.0, 0),
    ]
    assert sorted(r.structure_id for r in cyclic.collect()) == [6, 7, 10]


def _code(t, number):
    return t.item_master.where(f"company_item_id = {number}").first().item_code


def test_plan_equals_a_plain_walk_through_the_tables(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    items = {r.company_item_id: r for r in t.item_master.collect() if r.company_id == 1}
    customer, supply, moves = defaultdict(Decimal), defaultdict(Decimal), defaultdict(Decimal)
    for e in t.plan_entries.collect():
        {"DC": customer, "OFA": supply, "OFM": supply}.get(e.entry_type, defaultdict(Decimal))[e.planning_id] += e.qty
    known = t.stock_moves.where("company_id = 1").select("move_id", "item_id", "moved_at", "qty").distinct().collect()
    for m in known:
        if m.moved_at <= params.AS_OF:
            moves[m.item_id] += m.qty
    lines = [s for s in t.product_structure.collect() if {s.parent_company_item_id, s.child_company_item_id} <= items.keys()]
    below = defaultdict(set)
    for s in lines:
        below[s.parent_company_item_id].add(s.child_company_item_id)

    @cache
    def reach(item):
        found, todo = set(), [item]
        while todo:
            for child in below[todo.pop()] - found:
                found.add(child)
                todo.append(child)
        return found

    above = defaultdict(list)
    for s in lines:
        if s.parent_company_item_id not in reach(s.child_company_item_id) | {s.child_company_item_id}:
            above[s.child_company_item_id].append(s)

    @cache
    def planned(item):
        row = items[item]
        parts = sum((planned(s.parent_company_item_id)[-1] * s.qty_per for s in above[item]), Decimal(0))
        there = supply[row.planning_id] + moves[row.item_id]
        return item, row.item_code, customer[row.planning_id], parts, there, max(0, math.ceil(customer[row.planning_id] + parts - there))

    plan, _ = _plan(t)
    assert rows_of(plan.collect()) == rows_of(planned(item) for item in items)

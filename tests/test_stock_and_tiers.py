"""Stock netting and the two proposal tiers on small hand-built tables."""

import datetime as dt

from planner_rows import D, T, rows_of, tables
from reusekit.operators import stock, substitutes
from reusekit.operators.demand import component_demand
from reusekit.plans.reuse import ReuseAnalysis

AS_OF = dt.datetime(2026, 1, 1)


def _item(cid, code, planning, item_id=None, desc="TAMPO MDF 15", status=1, phantom=0, kind="F"):
    return (cid, item_id or cid, code, 1, desc, status, planning, phantom, kind, None, T("2025-01-01"))


def test_null_variant_row_takes_all_entries_and_variant_rows_only_their_own(spark):
    entries = [
        (100, 7, "DC", D(3), T("2025-01-01")),
        (100, None, "DD", D(2), T("2025-01-01")),
        (100, 7, "OTH", D(9), T("2025-01-01")),
        (100, 7, "OFM", D(4), T("2025-01-01")),
        (200, 7, "DC", D(3), T("2025-01-01")),
        (200, None, "DD", D(2), T("2025-01-01")),
    ]
    t = tables(
        spark,
        item_master=[_item(1, 11, 100), _item(2, 22, 200)],
        item_variants=[(7, 2, "BRANCO"), (8, 2, "PRETO")],
        plan_entries=entries,
    )
    got = rows_of(stock.plan_totals(t).collect())
    assert got == rows_of([(1, None, 5.0, 4.0), (2, 7, 3.0, 0.0), (2, 8, 0.0, 0.0)])


def test_stock_on_hand_counts_moves_up_to_and_at_the_cut_off_once(spark):
    moves = [
        (1, 1, 1, None, T("2025-12-01"), T("2025-12-01"), D(10)),
        (1, 1, 1, None, T("2025-12-01"), T("2025-12-02"), D(10)),  # a re-sent copy
        (2, 1, 1, None, AS_OF, AS_OF, D(-4)),
        (3, 1, 1, None, T("2026-01-02"), T("2026-01-02"), D(7)),
        (4, 2, 1, None, T("2025-01-02"), T("2025-01-02"), D(50)),  # another company
    ]
    t = tables(spark, item_master=[_item(1, 11, 100)], stock_moves=moves)
    assert rows_of(stock.stock_on_hand(t, AS_OF).collect()) == [(1, None, 6.0)]


def test_surplus_and_physical_surplus(spark):
    entries = [
        (100, None, "DC", D(5), T("2025-01-01")),
        (100, None, "OFA", D(2), T("2025-01-01")),
        (200, None, "DC", D(1), T("2025-01-01")),
        (200, None, "OFM", D(4), T("2025-01-01")),
    ]
    moves = [(1, 1, 1, None, T("2025-01-01"), T("2025-01-01"), D(3))]
    t = tables(spark, item_master=[_item(1, 11, 100), _item(2, 22, 200)], plan_entries=entries, stock_moves=moves)
    surplus = stock.surplus(stock.stock_position(t, AS_OF))
    assert [(r.item_code, float(r.net)) for r in surplus.collect()] == [(22, 3.0)]
    assert stock.physical_surplus(surplus).count() == 0


def _demand_tables(spark, wanted_variant, wanted_qty, surplus_variants):
    items = [_item(1, 11, 100), _item(9, 99, 900, kind="C")]
    variants = [(v, 1, f"COR {v}") for v in sorted({wanted_variant, *surplus_variants} - {None})]
    entries = [(100, v, "OFM", D(n), T("2025-01-01")) for v, n in surplus_variants.items()]
    bom = [(1, 500, 70, 9, 1, wanted_variant, D(wanted_qty))]
    return tables(spark, item_master=items, item_variants=variants, plan_entries=entries, bom_lines=bom)


def test_own_variant_first_means_no_proposal_in_either_tier(spark):
    a = ReuseAnalysis(_demand_tables(spark, 1, 1, {1: 1, 2: 1}), AS_OF)
    assert a.variant_proposals.count() == 0
    assert a.unmet.count() == 0


def test_variant_proposal_ignores_the_requested_quantity(spark):
    a = ReuseAnalysis(_demand_tables(spark, 2, "100.9", {1: 1}), AS_OF)
    got = [(r.request_id, r.variant_id, r.qty, r.sub_variant_id, float(r.sub_net)) for r in a.variant_proposals.collect()]
    assert got == [(500, 2, 100, 1, 1.0)]


def test_null_requested_variant_gets_no_variant_proposal(spark):
    a = ReuseAnalysis(_demand_tables(spark, None, 1, {1: 1}), AS_OF)
    assert a.variant_proposals.count() == 0


def test_demand_sums_per_variant_with_null_its_own_group_and_skips_bought_items(spark):
    items = [_item(1, 11, 100), _item(2, 22, 200, kind="C"), _item(3, 33, 300, phantom=1), _item(9, 99, 900)]
    bom = [
        (1, 500, 70, 9, 1, 7, D(1)),
        (2, 500, 70, 9, 1, 7, D("2.5")),
        (3, 500, 70, 9, 1, None, D(4)),
        (4, 500, 70, 9, 2, None, D(4)),
        (5, 500, 70, 9, 3, None, D(4)),
        (6, 500, 70, 12345, 1, None, D(4)),  # the parent does not exist
    ]
    got = rows_of(component_demand(tables(spark, item_master=items, bom_lines=bom)).collect())
    assert got == rows_of([(500, 11, None, "TAMPO MDF 15", 4.0), (500, 11, 7, "TAMPO MDF 15", 3.5)])


def test_review_drops_rejected_only(spark):
    t = tables(spark)
    proposals = spark.createDataFrame(
        [(1, 11, 1, "A", 1, "variant", 11, 2, "X", D(1)),
         (1, 12, 1, "B", 1, "variant", 12, 2, "X", D(1)),
         (1, 13, 1, "C", 1, "similar", 14, None, None, D(1)),
         (1, 15, 1, "D", 1, "similar", 16, None, None, D(1))],
        "request_id bigint, item_code bigint, variant_id bigint, description string, qty bigint, kind string, "
        "sub_item_code bigint, sub_variant_id bigint, sub_variant_desc string, sub_net decimal(38,4)",
    )
    decisions = spark.createDataFrame(
        [(1, 11, 2, "use", T("2025-01-01")), (1, 12, 2, " REJECT ", T("2025-01-01")),
         (1, 14, None, "reject", T("2025-01-01")), (1, 14, None, "use", T("2024-01-01")),
         (1, 16, None, "reject", T("2025-01-01")), (1, 16, None, "use", T("2025-02-01"))],
        t.review_decisions.schema,
    )
    kept = sorted(r.item_code for r in substitutes.apply_review(proposals, decisions).collect())
    assert kept == [11, 15]


def test_no_demand_gives_an_empty_typed_result(spark):
    a = ReuseAnalysis(tables(spark, item_master=[_item(1, 11, 100)]), AS_OF)
    out = a.reviewed
    assert out.count() == 0
    assert out.columns == substitutes.PROPOSAL_COLUMNS


def test_surplus_age_follows_the_variant_rule_and_ignores_later_moves(spark):
    entries = [(100, None, "OFM", D(1), T("2025-01-01"))]
    moves = [
        (1, 1, 1, 7, T("2025-06-01"), T("2025-06-01"), D(4)),
        (2, 1, 1, 8, T("2025-12-30 10:00"), T("2025-12-30 10:00"), D(-1)),
        (3, 1, 1, 7, T("2026-02-01"), T("2026-02-01"), D(9)),   # after the cut-off
    ]
    t = tables(
        spark,
        item_master=[_item(1, 11, 100), _item(2, 22, 200)],
        item_variants=[(7, 1, "BRANCO"), (8, 1, "PRETO"), (9, 2, "AZUL")],
        plan_entries=entries + [(200, 9, "OFA", D(2), T("2025-01-01"))],
        stock_moves=moves,
    )
    got = {(r.item_code, r.variant_id): (r.last_move_at, r.last_receipt_at, r.idle_days)
           for r in stock.surplus_age(t, AS_OF).collect()}
    assert got == {
        (11, 7): (T("2025-06-01"), T("2025-06-01"), 214),
        (22, 9): (None, None, None),
    }

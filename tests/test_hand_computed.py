"""Small tables whose results were worked out by hand."""

import random

from planner_rows import D, T, frame, rows_of, tables
from pyspark.sql import functions as F

from reusekit.operators import demand, dimensions, reports, shipments, stock_history, structure


def item(k, kind="F", phantom=0, base=None, status=1, company=1):
    """Item row k, whose item_id is k + 10, code k + 100 and planning record k + 1000."""
    return (k, k + 10, k + 100, company, f"PART {k}", status, k + 1000, phantom, kind, base, T("2025-01-01"))


def line(line_id, request, parent, child, qty, variant=None):
    return (line_id, request, 5, parent, child, variant, D(qty))


def test_needs_go_down_all_levels_and_leave_out_cycles(spark):
    # 1 = 2 x 2 + 1 x 3; 2 = 3 x 3; 3 = 0.5 x 4 (twice on the list); 4 and 5 hold each other, 6 itself; 4 = 2 x 7.
    parts = [(1, 1, 2, D(2)), (2, 1, 3, D(1)), (3, 2, 3, D(3)), (4, 3, 4, D("0.25")), (5, 3, 4, D("0.25")),
             (6, 4, 5, D(1)), (7, 5, 4, D(1)), (8, 6, 6, D(1)), (9, 4, 7, D(2)), (10, 3, 99, D(1))]
    t = tables(
        spark, item_master=[item(k, "C" if k == 3 else "F") for k in range(1, 9)], product_structure=parts,
        bom_lines=[line(1, 70, 8, 1, 10), line(2, 70, 8, 4, 3), line(3, 71, 8, 6, 1), line(4, 72, 55, 1, 1)],
    )
    lines, cyclic = structure.split_structure(t.product_structure)
    assert {r.structure_id for r in cyclic.collect()} == {6, 7, 8}
    # One item 1 takes 2 x 3 + 1 = 7 of item 3, so 3.5 of item 4 and 7 of item 7.
    assert rows_of(structure.multilevel_demand(t, lines).collect()) == sorted([
        (70, 1, 101, 10.0, 10.0, 1), (70, 2, 102, 0.0, 20.0, 2), (70, 4, 104, 3.0, 38.0, 4),
        (70, 7, 107, 0.0, 76.0, 5), (71, 6, 106, 1.0, 1.0, 1),
    ], key=repr)


def test_cycles_equal_those_of_a_full_search(spark):
    rng = random.Random(4)
    for size, links in ((12, 16), (30, 40)):
        pairs = {(rng.randrange(size), rng.randrange(size)) for _ in range(links)}
        reach = {a: {c for p, c in pairs if p == a} for a in range(size)}
        for _ in range(size):
            for a in reach:
                reach[a] |= {c for b in reach[a] for c in reach[b]}
        rows = [(k, a, b, D(1)) for k, (a, b) in enumerate(pairs)]
        found = structure.cyclic_pairs(frame(spark, "product_structure", rows))
        assert {tuple(r) for r in found.collect()} == {(a, b) for a, b in pairs if a in reach[b]}


def move(move_id, day, qty, variant=7, item_id=11, booked=None, company=1):
    return (move_id, company, item_id, variant, T(day), T(booked or day), D(qty))


def test_issues_use_up_the_oldest_receipts(spark):
    moves = [
        move(1, "2025-01-01", 10), move(2, "2025-01-05", -4), move(3, "2025-01-06", 5), move(4, "2025-01-07", -8),
        move(4, "2025-01-07", -8), move(5, "2025-01-08", 0), move(6, "2025-02-01", -2, variant=None),
        move(7, "2025-02-03", 3, variant=None), move(8, "2025-03-01", -1, item_id=12), move(9, "2026-01-02", 50), move(10, "2025-01-01", 9, company=2),
    ]
    layers = stock_history.stock_age_layers(tables(spark, stock_moves=moves)).select("receipt_id", "issue_id", "qty", "age_days")
    assert rows_of(layers.collect()) == sorted([
        (1, 2, 4.0, 4), (1, 4, 6.0, 6), (3, 4, 2.0, 1), (3, None, 3.0, 360), (7, 6, 2.0, -2), (7, None, 1.0, 332), (None, 8, 1.0, None),
    ], key=repr)


def test_layers_of_a_busy_item_add_up_and_are_spread_over_tasks(spark):
    rng = random.Random(2)
    moves = [move(k, f"2025-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}", rng.choice([-3, -1, 2, 5])) for k in range(3000)]
    layers = stock_history.stock_age_layers(tables(spark, stock_moves=moves)).cache()
    for side, sign in (("receipt_id", 1), ("issue_id", -1)):
        sums = {r[0]: r[1] for r in layers.where(F.col(side).isNotNull()).groupBy(side).agg(F.sum("qty")).collect()}
        assert sums == {m[0]: abs(m[-1]) for m in moves if m[-1] * sign > 0}
    assert layers.count() < len(moves) + 2


def test_stock_at_the_time_of_a_request(spark):
    t = tables(
        spark, item_master=[item(1), item(2), item(3, "C")],
        bom_lines=[line(1, 70, 2, 1, 5, 7), line(2, 70, 2, 1, 6), line(3, 71, 2, 1, 1, 7), line(4, 70, 2, 3, 1), line(5, 99, 2, 1, 1), line(6, 70, 1, 2, 1)],
        requests=[(70, 5, T("2025-03-01 12:00")), (71, 5, T("2024-01-01"))],
        stock_moves=[
            move(1, "2025-01-01", 3), move(1, "2025-01-01", 3), move(2, "2025-03-01 12:00", 2, booked="2025-03-09"),
            move(3, "2025-02-01", 4, variant=None), move(4, "2025-03-01 12:01", 100), move(5, "2025-01-01", 9, company=2),
        ],
    )
    found = stock_history.stock_at_request(t).select("line_id", "on_hand", "booked", "hidden")
    assert rows_of(found.collect()) == [(1, 5.0, 3.0, True), (2, 9.0, 7.0, False), (3, 0.0, 0.0, False), (6, 0.0, 0.0, False)]


def order(order_id, planning, qty, request=70, variant=None, customer=5):
    return (order_id, order_id, planning, variant, D(qty), request, customer, [1], T("2025-01-01"))


def test_requirements_are_held_against_work_orders(spark):
    t = tables(
        spark, item_master=[item(k, "C" if k == 6 else "F") for k in range(1, 7)],
        bom_lines=[line(1, 70, 1, 2, 5), line(2, 70, 1, 3, 4, 7), line(3, 70, 1, 4, 2), line(4, 70, 1, 4, 1), line(5, 70, 1, 5, 1)],
        work_orders=[order(1, 1002, 5), order(2, 1003, 4, variant=8), order(3, 1004, 2), order(4, 1005, 3), order(5, 1005, 9, request=None), order(6, 1006, 1)],
    )
    assert rows_of(demand.reconcile_requirements(t).collect()) == sorted([
        (70, 103, 7, 4.0, 0.0, "missing"), (70, 103, 8, 0.0, 4.0, "unrequested"), (70, 104, None, 3.0, 2.0, "short"), (70, 105, None, 1.0, 3.0, "excess"),
    ], key=repr)


def test_rows_without_a_request_or_an_item_code_match_nothing(spark):
    unnamed = (3, 13, None, *item(3)[3:])
    t = tables(
        spark, item_master=[item(1), item(2), unnamed],
        bom_lines=[line(1, 70, 1, 3, 5), line(2, None, 1, 2, 4, 7), line(3, None, 1, 2, 1, 8), (4, 71, 5, 1, 2, None, None)],
        work_orders=[order(1, 1003, 5), order(2, 1002, 3, request=71), order(3, 1002, 0, request=72)],
    )
    assert rows_of(demand.reconcile_requirements(t).collect()) == sorted([
        (70, None, None, 5.0, 0.0, "missing"), (70, None, None, 0.0, 5.0, "unrequested"), (None, 102, None, 4.0, 0.0, "missing"),
        (None, 102, None, 1.0, 0.0, "missing"), (71, 102, None, 0.0, 3.0, "excess"), (72, 102, None, 0.0, 0.0, "unrequested"),
    ], key=repr)


def test_requirements_and_work_orders_meet_without_another_shuffle(spark):
    def shuffles(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")

    t = tables(spark)
    # Only the sum over an item's descriptions is dealt out anew.
    assert shuffles(demand.reconcile_requirements(t)) == shuffles(demand.component_demand(t)) + shuffles(demand.planned_quantities(t)) + 1


def test_measures_of_candidates_come_from_their_first_attribute(spark):
    t = tables(
        spark, item_master=[item(1, base=1), item(2, base=1), item(3), item(4, base=1, status=0), item(5, base=99)],
        item_attributes=[
            (11, 4, "ALT MEDIDA_X", "900"), (11, 1, "MEDIDA_X", "600,5"), (11, 1, "MEDIDA_X", "700"), (11, 2, "MEDIDA_Y", "12.5"),
            (11, 3, "COR", "5"), (12, 3, "MEDIDA_Z", None), (13, 1, "MEDIDA_X", "1"),
        ],
    )
    assert rows_of(dimensions.candidate_dimensions(t).collect()) == [(101, 600.5, 0.0, None), (102, None, None, 0.0)]


def test_colours_of_a_shipment(spark):
    t = tables(
        spark, item_master=[item(1), item(2)], item_variants=[(7, 1, " azul "), (8, 2, "AZUL"), (9, 1, None)],
        work_orders=[order(1, 1001, "2.9", variant=7), order(2, 1001, 3, variant=7), order(3, 1002, 1, variant=8), order(4, 1001, 1, variant=None), order(5, 1001, 4, None, 9, None)],
        shipment_orders=[(1, 436001, k, T("2025-06-01")) for k in (1, 1, 2, 3, 4, 5)] + [(2, 435999, 1, T("2025-06-01"))],
    )
    assert rows_of(shipments.shipment_colour_report(t).collect()) == sorted(
        [(436001, 5, "AZUL", 101, 2, 5), (436001, 5, "AZUL", 102, 1, 1), (436001, None, None, 101, 1, 4)], key=repr)


def test_drawings_to_attach(spark):
    reviewed = spark.createDataFrame(
        [(70, 101, "variant", 101), (70, 101, "similar", 102), (70, 103, "similar", 102), (71, 102, "variant", 102)],
        "request_id bigint, item_code bigint, kind string, sub_item_code bigint")
    index = spark.createDataFrame([(101, "a/101.pdf"), (102, "b/102.PDF")], "item_code bigint, path string")
    assert rows_of(reports.attachment_manifest(reviewed, index).collect()) == sorted([
        (70, 101, "requested", "a/101.pdf", True), (70, 103, "requested", None, False), (70, 102, "substitute", "b/102.PDF", True),
        (71, 102, "requested", "b/102.PDF", True),
    ], key=repr)

"""Shipment lines, releases and the incremental check with its ledger."""

import datetime as dt
import os

from planner_rows import D, T, rows_of, tables
from reusekit.operators import shipments
from reusekit.plans import shipment_check
from reusekit.sources.ledger import read_ledger

AS_OF = dt.datetime(2026, 1, 1)


def _item(cid, code, planning):
    return (cid, cid, code, 1, f"ITEM {code}", 1, planning, 0, "F", None, T("2025-01-01"))


def _order(order_id, planning, variant, qty, sold=True, routing=(10,)):
    return (order_id, 1000 + order_id, planning, variant, D(qty), 77 if sold else None, 5, list(routing), T("2025-01-01"))


def _shipment_tables(spark, extra_links=(), ledger=()):
    items = [_item(1, 11, 100), _item(2, 22, 200)]
    variants = [(7, 1, "BRANCO"), (8, 2, "PRETO")]
    orders = [
        _order(1, 100, None, 5),                      # no variant: drops out of the lines
        _order(2, 100, 7, "2.9"),                     # linked twice
        _order(3, 200, 8, 1, sold=False),             # not sold
        _order(4, 200, 8, 1, routing=(None,)),        # routed through no known operation
        _order(5, 100, 7, 1),
    ]
    links = [
        (1, 436100, 1, T("2025-06-01")),
        (1, 436100, 2, T("2025-06-01")),
        (1, 436100, 2, T("2025-06-02")),
        (2, 436200, 3, T("2025-06-01")),
        (2, 436200, 4, T("2025-06-01")),
        (3, 436000, 5, T("2025-06-01")),              # at the floor: history
        *extra_links,
    ]
    entries = [(100, 7, "OFM", D(3), T("2025-01-01"))]
    moves = [(1, 1, 1, 7, T("2025-01-01"), T("2025-01-01"), D(2))]
    return tables(
        spark, item_master=items, item_variants=variants, work_orders=orders, shipment_orders=links,
        plan_entries=entries, stock_moves=moves, processed_shipments=list(ledger),
    )


def test_recent_shipments_are_above_the_floor_newest_first(spark):
    t = _shipment_tables(spark, extra_links=[(4, 436300, 5, T("2025-06-03"))])
    got = [r.shipment_no for r in shipments.shipments_newest_first(shipments.recent_shipments(t)).collect()]
    assert got == [436300, 436200, 436100]


def test_lines_drop_orders_without_variant_and_collapse_repeated_links(spark):
    t = _shipment_tables(spark)
    lines = shipments.shipment_lines(t, shipments.recent_shipments(t))
    got = [(r.shipment_no, r.order_no, r.variant_id, r.qty) for r in lines.where("shipment_no = 436100").collect()]
    assert got == [(436100, 1002, 7, 2)]


def test_release_needs_a_sold_and_routed_order_but_no_movement(spark):
    t = _shipment_tables(spark)
    assert [r.shipment_no for r in shipments.released_shipments(t).collect()] == [436100]
    blockers = shipments.release_blockers(t, shipments.recent_shipments(t), shipments.released_shipments(t))
    assert [tuple(r) for r in blockers.collect()] == [(436200, 2, 0, 1, 1)]


def test_two_lines_of_one_item_match_one_surplus_row_twice_not_four_times(spark):
    lines = spark.createDataFrame(
        [(1, 10, 11, "A", 7, "BRANCO", 1), (1, 11, 11, "A", 7, "BRANCO", 3)],
        "shipment_no bigint, order_no bigint, item_code bigint, description string, variant_id bigint, "
        "variant_desc string, qty bigint",
    )
    physical = spark.createDataFrame(
        [(1, 100, 11, "A", 7, "BRANCO", D(0), D(0), D(2), D(2))],
        "company_item_id bigint, planning_id bigint, item_code bigint, description string, variant_id bigint, "
        "variant_desc string, demand decimal(38,4), open_orders decimal(38,4), on_hand decimal(38,4), net decimal(38,4)",
    )
    assert shipments.shipment_stock_matches(lines, physical).count() == 2
    assert shipments.surplus_for_lines(physical, lines).count() == 1


def test_repeated_runs_record_a_release_once_and_recheck_the_rest(spark, tmp_path):
    t = _shipment_tables(spark, ledger=[(436050, T("2025-01-01")), (436050, T("2025-01-02"))])
    base = str(tmp_path)
    paths = dict(ledger_path=os.path.join(base, "ledger"), out_path=os.path.join(base, "matches"),
                 state_path=os.path.join(base, "state"))
    first = shipment_check.incremental_shipment_check(spark, t, run_id="r1", as_of=AS_OF, **paths)
    assert rows_of([(r.shipment_no, r.order_no, r.sub_variant_id) for r in first.collect()]) == [(436100, 1002, 7)]
    ledger = read_ledger(spark, paths["ledger_path"])
    assert sorted(r.shipment_no for r in ledger.collect()) == [436050, 436050, 436100]

    second = shipment_check.incremental_shipment_check(spark, t, run_id="r2", as_of=AS_OF, **paths)
    assert second.count() == 0
    pending = spark.read.parquet(os.path.join(paths["state_path"], "run_id=r2", "pending"))
    assert [r.shipment_no for r in pending.collect()] == [436200]
    assert read_ledger(spark, paths["ledger_path"]).count() == 3

    # A retry of the first run reuses its stored pending set and stored matches.
    retried = shipment_check.incremental_shipment_check(spark, t, run_id="r1", as_of=AS_OF, **paths)
    assert retried.count() == 1
    assert read_ledger(spark, paths["ledger_path"]).count() == 3

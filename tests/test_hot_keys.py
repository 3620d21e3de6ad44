"""Per-key picks written as aggregates, checked against plain Python on odd rows.

The rows include NULL fields, exact copies, ties and one key that holds most of
the table, the shape that must not end up sorted whole in one task.
"""

import collections
import datetime as dt

from planner_rows import D, T, frame, rows_of, tables
from reusekit.operators import moves, quality, stock, stock_history, substitutes


def _null_first(v):
    return (v is not None, v if v is not None else 0)


def test_first_surplus_matches_a_sorted_pick_with_null_variant_first(spark):
    rows = []
    # Item 11 holds most rows: a NULL-variant row and many variants of two plannings.
    for v in range(40, 0, -1):
        rows.append((1, 200, 11, "X", v, f"V{v}", D(v)))
        rows.append((2, 100, 11, "X", v, f"W{v}", D(v + 1)))
    rows.append((3, 300, 11, "X", None, None, D(5)))
    # Item 12 has no NULL-variant row; the same variant under two plannings.
    rows += [(4, 500, 12, "Y", 9, "A", D(1)), (5, 400, 12, "Y", 9, "B", D(2)), (6, 400, 12, "Y", 10, "C", D(3))]
    df = spark.createDataFrame(
        rows,
        "company_item_id bigint, planning_id bigint, item_code bigint, description string, "
        "variant_id bigint, variant_desc string, net decimal(38,4)",
    )
    got = rows_of(stock.first_surplus(df).collect())
    by_item = collections.defaultdict(list)
    for r in rows:
        by_item[r[2]].append(r)
    expected = []
    for code, rs in by_item.items():
        cid, plan, _, _, var, desc, net = min(rs, key=lambda r: (_null_first(r[4]), r[1], r[0]))
        expected.append((code, var, desc, plan, net))
    assert got == rows_of(expected)


def test_latest_verdict_wins_and_reject_wins_a_tie(spark):
    same = T("2025-03-01")
    decisions = frame(spark, "review_decisions", [
        (1, 11, None, "use", T("2025-01-01")),
        (1, 11, None, " Reject", T("2025-02-01")),
        (1, 12, 5, "use", same),
        (1, 12, 5, "REJECT", same),
        (1, 12, 5, "use", same),
        (1, 13, 5, "reject", T("2025-01-01")),
        (1, 13, 5, "use", T("2025-05-01")),
        (1, 13, 5, "maybe", T("2025-06-01")),  # not a verdict, ignored
        (2, 13, None, None, T("2025-06-01")),  # no decision text at all
    ])
    got = rows_of(substitutes.winning_decisions(decisions).collect())
    assert got == rows_of([
        (1, 11, None, "reject", T("2025-02-01")),
        (1, 12, 5, "reject", same),
        (1, 13, 5, "use", T("2025-05-01")),
    ])


def _brute_beyond_first(rows, key_index):
    seen, out = {}, collections.Counter()
    ordered = sorted(rows, key=lambda r: tuple(_null_first(v) for v in r))
    for r in ordered:
        k = tuple(r[i] for i in key_index)
        if k in seen:
            out[r] += 1
        else:
            seen[k] = r
    return out


def test_duplicate_rules_count_and_quarantine_copies_like_a_brute_force(spark):
    # t1 is exactly 24 hours after t0 (not late); t2 is one second more (late).
    t0, t1, t2 = T("2025-01-01"), T("2025-01-02"), T("2025-01-02T00:00:01")
    hot = (7, 1, 1, None, t0, t0, D(3))
    moves = [hot] * 50 + [
        (7, 1, 1, 4, t0, t0, D(3)),  # same move_id, not an exact copy
        (8, 1, 2, None, t0, t1, D(1)),
        (9, 1, 2, None, t0, t2, D(1)),
        (9, 1, 2, None, t0, t2, D(1)),
        (10, 2, 3, None, t0, t1, D(0)),
    ]
    links = [(1, 900, 5, t0)] * 3 + [(1, 900, 6, t0), (2, 901, 5, None)] * 2 + [(3, 902, 7, t1)]
    ledger = [(5, t0), (5, t1), (5, t1), (6, t0)]
    t = tables(spark, stock_moves=moves, shipment_orders=links, processed_shipments=ledger)

    cases = [
        ("duplicate_move", t.stock_moves, moves, [0]),
        ("repeated_link", t.shipment_orders, links, [0, 1, 2, 3]),
        ("repeated_number", t.processed_shipments, ledger, [0]),
    ]
    for rule, df, rows, key_index in cases:
        expected = _brute_beyond_first(rows, key_index)
        keys = [df.columns[i] for i in key_index]
        got = {tuple(r[:-1]): r[-1] for r in quality._beyond_first(df, keys).collect()}
        assert got == dict(expected), rule

    report = {(r.table_name, r.rule): r.rows for r in quality.input_quality_report(t).collect()}
    assert report[("stock_moves", "duplicate_move")] == 51
    assert report[("shipment_orders", "repeated_link")] == 4
    assert report[("processed_shipments", "repeated_number")] == 2
    assert report[("stock_moves", "late_move")] == 1


def test_quarantine_writes_each_offending_row_once_with_its_copies(spark, tmp_path):
    t0 = T("2025-01-01")
    t = tables(spark, processed_shipments=[(5, t0)] * 4 + [(6, None), (6, None), (7, t0)])
    stored = quality.quarantine(t, str(tmp_path / "q"))
    expected = rows_of([(5, t0, 3), (6, None, 1)])
    assert rows_of(stored["processed_shipments", "repeated_number"].collect()) == expected
    assert rows_of(spark.read.parquet(str(tmp_path / "q/processed_shipments/repeated_number")).collect()) == expected


def test_per_key_picks_plan_no_window_operator(spark):
    surplus = spark.createDataFrame(
        [(1, 100, 11, "X", None, None, D(1))],
        "company_item_id bigint, planning_id bigint, item_code bigint, description string, "
        "variant_id bigint, variant_desc string, net decimal(38,4)",
    )
    decisions = frame(spark, "review_decisions", [(1, 11, None, "use", T("2025-01-01"))])
    t = tables(spark, stock_moves=[(7, 1, 1, None, T("2025-01-01"), T("2025-01-01"), D(1))])
    frames = {
        "first_surplus": stock.first_surplus(surplus),
        "winning_decisions": substitutes.winning_decisions(decisions),
        "duplicate_move": quality._beyond_first(t.stock_moves, ["move_id"]),
    }
    for name, df in frames.items():
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Window" not in plan, name
        assert "Aggregate" in plan, name


def _busy_moves():
    """Made-up moves: one item with many, some at the same time, and one with few; some are booked late."""
    moves = []
    for i in range(120):
        at = T("2025-01-01") + dt.timedelta(hours=i // 2 * 7 % 400)
        qty = D((i * 37) % 11 + 1) * (-1 if i % 3 == 1 else 1)
        moves.append((i, 1, 1 if i % 12 else 2, None if i % 5 == 0 else 40, at, at + dt.timedelta(hours=i % 9 * 8), qty))
    return moves


def _exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_daily_balance_of_a_busy_item_counts_copies_once_and_shuffles_dates(spark):
    rows = _busy_moves()
    rows += [rows[5]] * 40 + [rows[0], (None, 1, 3, None, T("2025-01-01"), None, D(2)), (None, 1, 3, None, T("2025-01-01"), None, D(2))]
    rows += [(900, 1, None, 40, T("2025-01-01"), None, D(2)), (901, 1, None, 40, T("2025-01-04"), None, None), (902, 1, 4, 1, None, None, D(1)), (903, 2, 1, 40, T("2025-01-01"), None, D(7))]
    daily = moves.daily_stock_balance(frame(spark, "stock_moves", rows))
    # Of a move's time only the date is kept when copies are dropped, so no more is shuffled.
    plan = daily._jdf.queryExecution().executedPlan().toString()
    assert "first(day" in plan and "first(moved_at" not in plan
    once = {row[0]: (row[2], row[3], row[4].date(), row[6] or 0) for row in rows if row[1] == 1 and row[4]}
    expected = []
    for item, variant in {row[:2] for row in once.values()}:
        own = [row for row in once.values() if row[:2] == (item, variant)]
        day = min(row[2] for row in own)
        while day <= max(row[2] for row in own):
            balance = sum((row[3] for row in own if row[2] <= day), D(0))
            expected.append((item, variant, day, sum(row[2] == day for row in own), balance))
            day += dt.timedelta(days=1)
    assert rows_of(daily.collect()) == rows_of(expected)
    assert moves.daily_stock_balance(frame(spark, "stock_moves", [])).collect() == []


def test_age_layers_of_a_busy_item_do_not_depend_on_where_it_is_cut(spark):
    t = tables(spark, stock_moves=_busy_moves())
    whole, cut = stock_history.stock_age_layers(t), stock_history.stock_age_layers(t, most=7)
    assert rows_of(whole.collect()) == rows_of(cut.collect())
    # The stretches are shuffled once, the other exchanges sum up the parts of busy items.
    assert _exchanges(whole) <= 4


def test_stock_at_request_of_a_busy_item_is_the_sum_of_its_moves_up_to_then(spark):
    moves = _busy_moves()
    requests = [(i, 500, T("2025-01-01") + dt.timedelta(hours=i * 35)) for i in range(12)]
    lines = [(i, i, 500, 70, 71, None if i % 2 else 40, D(3)) for i in range(12)]
    item = lambda n, company_item: (company_item, n, n, 1, "SIDE PANEL", 1, n, 0, "F", None, T("2025-01-01"))
    t = tables(spark, stock_moves=moves, requests=requests, bom_lines=lines, item_master=[item(1, 71), item(2, 70)])
    got = stock_history.stock_at_request(t, most=7).select("line_id", "on_hand", "booked").collect()
    expected = []
    for line, _, _, _, _, variant, _ in lines:
        then = requests[line][2]
        seen = [m for m in moves if m[2] == 1 and m[4] <= then and variant in (None, m[3])]
        expected.append((line, sum((m[6] for m in seen), D(0)), sum((m[6] for m in seen if m[5] <= then), D(0))))
    assert rows_of(got) == rows_of(expected)

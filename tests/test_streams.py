"""Streams that end without a row, and streams that are stopped and started again."""

from planner_rows import D, T, frame, rows_of

from reusekit.streaming import alarms, balances, rechecks, releases


def _order(order_id, created="2025-01-01"):
    return (order_id, 1000 + order_id, 100, 7, D(1), 77, 5, [10], T(created))


def _store(spark, name, rows, folder):
    frame(spark, name, rows).write.mode("append").parquet(str(folder))


def test_streams_without_result_rows_give_empty_tables(spark, tmp_path):
    _store(spark, "stock_moves", [], tmp_path / "moves")
    q = balances.start_balance_stream(spark, str(tmp_path / "moves"), str(tmp_path / "b"), str(tmp_path / "b-state"))
    q.awaitTermination()
    assert balances.read_balances(spark, str(tmp_path / "b")).collect() == []

    _store(spark, "shipment_orders", [(1, 436100, 1, T("2025-06-01"))], tmp_path / "links")  # its order is unknown
    q = releases.start_release_stream(
        spark, str(tmp_path / "links"), frame(spark, "work_orders", []), str(tmp_path / "r"), str(tmp_path / "r-state"))
    q.awaitTermination()
    assert releases.read_releases(spark, str(tmp_path / "r")).collect() == []


def test_a_shipment_is_released_once_also_after_a_restart(spark, tmp_path):
    orders, links = frame(spark, "work_orders", [_order(1)]), tmp_path / "links"

    def run():
        q = releases.start_release_stream(spark, str(links), orders, str(tmp_path / "r"), str(tmp_path / "state"))
        q.awaitTermination()
        return rows_of(releases.read_releases(spark, str(tmp_path / "r")).collect())

    _store(spark, "shipment_orders", [(1, 436100, 1, T("2025-06-03"))], links)
    assert run() == [(436100, T("2025-06-03"))]
    _store(spark, "shipment_orders", [(1, 436100, 1, T("2025-06-01")), (2, 436200, 1, T("2025-06-05"))], links)
    assert run() == [(436100, T("2025-06-01")), (436200, T("2025-06-05"))]


def test_links_that_wait_for_their_order_survive_a_restart(spark, tmp_path):
    def run():
        paths = [str(tmp_path / name) for name in ("links", "orders", "r", "state")]
        rechecks.start_recheck_stream(spark, *paths).awaitTermination()
        return rows_of(rechecks.read_rechecked(spark, paths[2]).collect())

    _store(spark, "shipment_orders", [(1, 436100, 1, T("2025-06-01"))], tmp_path / "links")
    _store(spark, "work_orders", [], tmp_path / "orders")
    assert run() == []
    _store(spark, "work_orders", [_order(1, "2025-06-09")], tmp_path / "orders")
    assert run() == [(436100, T("2025-06-09"))]


def test_alarms_come_with_time_stay_after_a_late_release_and_go_when_proved_wrong(spark, tmp_path):
    def run():
        paths = [str(tmp_path / name) for name in ("links", "orders", "s", "state")]
        alarms.start_alarm_stream(spark, *paths).awaitTermination()
        return rows_of(alarms.read_alarms(spark, paths[2]).collect())

    links, orders = tmp_path / "links", tmp_path / "orders"
    _store(spark, "shipment_orders", [(1, 436100, 1, T("2025-06-02")), (1, 436100, 1, T("2025-06-01")), (2, 436200, 2, T("2025-06-03"))], links)
    _store(spark, "work_orders", [], orders)
    assert run() == []  # a week has not passed yet
    # An old shipment moves the clock to the very end of the first one's week.
    _store(spark, "shipment_orders", [(9, 400000, 9, T("2025-06-08"))], links)
    first = (436100, T("2025-06-01"), T("2025-06-08"))
    assert run() == [(*first, None)]
    _store(spark, "work_orders", [_order(1, "2025-06-09"), _order(3, "2025-06-20")], orders)
    second = (436200, T("2025-06-03"), T("2025-06-10"), None)
    assert run() == [(*first, T("2025-06-09")), second]
    _store(spark, "work_orders", [_order(2, "2025-06-10")], orders)  # released just in time
    assert run() == [(*first, T("2025-06-09"))]
    assert run() == [(*first, T("2025-06-09"))]

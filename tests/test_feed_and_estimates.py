"""Movement feed stream, approximate summaries and the acceptance model."""

import bisect
import os

from pyspark.sql import functions as F

from planner_rows import D, T, frame
from reusekit.operators import review_model, stats, stock
from reusekit.operators.demand import component_lines
from reusekit.sources.tables import Tables
from reusekit.streaming import balances


def _balances_as_rows(df):
    return sorted(((r.company_id, r.item_id, r.variant_id, float(r.balance), r.moves) for r in df.collect()), key=repr)


def test_balance_stream_counts_each_move_once_across_batches_and_restarts(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / n) for n in ("feed", "balances", "checkpoint"))
    first = [
        (1, 1, 10, None, T("2025-01-01"), T("2025-01-01"), D(5)),
        (2, 1, 10, 7, T("2025-01-02"), T("2025-01-02"), D(-2)),
        (3, 1, 11, 8, T("2025-01-02"), T("2025-01-02"), D(4)),
    ]
    second = [
        (2, 1, 10, 7, T("2025-01-02"), T("2025-01-02"), D(-2)),   # a re-sent copy of a move from the first file
        (4, 1, 10, None, T("2024-12-31"), T("2025-01-05"), D(1)),  # a late move
    ]
    frame(spark, "stock_moves", first).coalesce(1).write.parquet(os.path.join(source, "part=1"))
    balances.start_balance_stream(spark, source, table, checkpoint).awaitTermination()
    frame(spark, "stock_moves", second).coalesce(1).write.parquet(os.path.join(source, "part=2"))
    balances.start_balance_stream(spark, source, table, checkpoint).awaitTermination()
    balances.start_balance_stream(spark, source, table, checkpoint).awaitTermination()

    expected = _balances_as_rows(balances.running_balances(frame(spark, "stock_moves", first + second)))
    assert _balances_as_rows(balances.read_balances(spark, table)) == expected
    assert expected == sorted([(1, 10, None, 6.0, 2), (1, 10, 7, -2.0, 1), (1, 11, 8, 4.0, 1)], key=repr)


def test_approximate_customer_counts_are_close_to_exact(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    lines = component_lines(t)
    approx = {r.item_code: (r.customers, r.lines) for r in stats.approx_customers_per_item(lines).collect()}
    exact = {
        r.item_code: (r.customers, r.lines)
        for r in lines.groupBy("item_code").agg(
            F.countDistinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("lines")
        ).collect()
    }
    assert approx.keys() == exact.keys()
    for code, (customers, n) in exact.items():
        assert approx[code][1] == n
        assert abs(approx[code][0] - customers) <= max(1, 0.05 * customers)


def test_approximate_surplus_quantiles_respect_the_rank_error(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    surplus = stock.stock_surplus(t)
    values = sorted(float(r.net) for r in surplus.select("net").collect())
    n = len(values)
    got = stats.approx_surplus_quantiles(surplus, accuracy=10_000).collect()
    assert [r.q for r in got] == list(stats.QUANTILES)
    for r in got:
        assert r.rows == n
        lo = bisect.bisect_left(values, r.value)
        hi = bisect.bisect_right(values, r.value)
        target = r.q * n
        assert lo - 1 - n / 10_000 <= target <= hi + 1 + n / 10_000


def test_acceptance_model_learns_a_clear_rule_on_held_out_rows(spark):
    # Made-up verdicts: reviewers accept exactly the substitutes with stock on hand.
    rows = []
    for i in range(600):
        on_hand = (i % 7) - 3
        rows.append((i, float(on_hand > 0), (i % 5) * 0.3, float(on_hand), 0.5, 1.0, float(i % 2), 0.0, 1.2))
    cols = ["id", "label", *review_model.FEATURES]
    df = spark.createDataFrame(rows, cols)
    train, test = df.where(F.col("id") % 5 != 0), df.where(F.col("id") % 5 == 0)
    model = review_model.fit_acceptance_model(train)
    scored = review_model.score(model, test).collect()
    correct = sum((r.accept_probability > 0.5) == (r.label == 1.0) for r in scored)
    assert correct / len(scored) >= 0.95


def test_scored_proposals_keep_every_proposal_once_with_a_rank_per_request(spark, data_root):
    from reusekit.plans.reuse import ReuseAnalysis

    a = ReuseAnalysis(Tables(spark, os.path.join(data_root, "sf0.01")))
    reviewed = a.reviewed.cache()
    scored = review_model.review_acceptance_model(reviewed, a.decisions, a.position, a.demand).cache()
    assert scored.count() == reviewed.count()
    keys = ["request_id", "item_code", "variant_id", "sub_item_code"]
    assert scored.select(*keys).exceptAll(reviewed.select(*keys)).count() == 0
    per_request = scored.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("display_rank").alias("m"), F.countDistinct("display_rank").alias("d")
    )
    assert per_request.where("n <> m OR n <> d").count() == 0
    assert scored.where("accept_probability < 0 OR accept_probability > 1 OR accept_probability IS NULL").count() == 0

"""Named analyses over a folder of input tables.

Each function takes a SparkSession and the folder holding `<table>.parquet` files
and returns a DataFrame with the standard parameters. They are the entry
points a scheduler or notebook calls; the operators they compose live in
`reusekit.operators`.

Jobs that store results do so under `results_dir`. With the setting
`spark.reusekit.results.dir` a later run finds them there and replaces only its own
part; without it they go to a working folder of the call.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reusekit import params
from reusekit.functions import text
from reusekit.operators import assignment, dimensions, groups, items, moves, net_plan, offers, quality, reports, review_model, shapes, shipments, shortages, stats, stock, stock_history, structure, toolpath, usage
from reusekit.operators import demand as demand_ops
from reusekit.operators import similarity as sim
from reusekit.plans import outbox, shipment_check
from reusekit.plans.reuse import ReuseAnalysis
from reusekit.session import materialize, results_dir
from reusekit.sources import drawings
from reusekit.sources.ledger import path_exists
from reusekit.sources.runs import write_run
from reusekit.sources.tables import Tables
from reusekit.streaming import alarms, balances, rechecks, releases


DAY = params.AS_OF.date().isoformat()  # names the day's run in tables kept by run


def _analysis(spark: SparkSession, tables_dir: str) -> ReuseAnalysis:
    """The analysis of a folder of tables, without the substitutions stored as exclusions."""
    stored = os.path.join(results_dir(spark, "excluded-pairs"), f"run_id={DAY}")
    excluded = spark.read.parquet(stored) if path_exists(spark, stored) else None
    return ReuseAnalysis(Tables(spark, tables_dir), excluded=excluded)


# Items and stock netting


def item_variant_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items.item_variant_rows(Tables(spark, tables_dir))


def manufactured_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items.manufactured_items(Tables(spark, tables_dir))


def active_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items.active_items(Tables(spark, tables_dir))


def items_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items.items_like(Tables(spark, tables_dir))


def similarity_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items.similarity_candidates(Tables(spark, tables_dir))


def plan_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.plan_totals(Tables(spark, tables_dir))


def stock_on_hand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.stock_on_hand(Tables(spark, tables_dir))


def stock_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analysis(spark, tables_dir).position


def nonzero_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.nonzero_positions(_analysis(spark, tables_dir).position)


def stock_surplus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus positions, also stored as the snapshot of their date."""
    a = _analysis(spark, tables_dir)
    stock.write_surplus_snapshot(a.surplus, os.path.join(results_dir(spark, "snapshots"), "surplus"), a.as_of)
    return a.surplus


def physical_surplus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.physical_surplus(stock.surplus(_analysis(spark, tables_dir).position))


def first_surplus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.first_surplus(stock.surplus(_analysis(spark, tables_dir).position))


def surplus_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.surplus_age(Tables(spark, tables_dir))


def stock_age_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which receipt each issue was taken from, first in, first out, and how old the rest is."""
    return stock_history.stock_age_layers(Tables(spark, tables_dir))


def stock_at_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was in stock when each component was requested, and what the books showed then."""
    return stock_history.stock_at_request(Tables(spark, tables_dir))


def component_usage_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected monthly use of every part, to see which spare stock will be used up anyway."""
    return usage.component_usage_forecast(Tables(spark, tables_dir))


def stock_shortages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions that run short, with the requests at risk and the item's spare stock."""
    a = _analysis(spark, tables_dir)
    return shortages.stock_shortages(materialize(stock.nonzero_positions(a.position), "position"), a.demand, a.t.requests)


def surplus_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became spare, grew, shrank or vanished in the last month; both snapshots are stored by date."""
    t = Tables(spark, tables_dir)
    path = os.path.join(results_dir(spark, "snapshots"), "surplus")
    dates = (params.COMPARED_WITH, params.AS_OF)
    for as_of in dates:
        stock.write_surplus_snapshot(stock.stock_surplus(t, as_of), path, as_of)
    return shortages.surplus_changes(spark.read.parquet(path), *[as_of.date() for as_of in dates])


# Demand and tier 1


def component_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand_ops.component_demand(Tables(spark, tables_dir))


def variant_substitutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analysis(spark, tables_dir).variant_proposals


def unmet_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analysis(spark, tables_dir).unmet


def reconcile_requirements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand_ops.reconcile_requirements(Tables(spark, tables_dir))


def customer_reconcile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand_ops.customer_reconcile_summary(Tables(spark, tables_dir))


def multilevel_component_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything each request needs, down all levels; structure lines on a cycle are stored apart."""
    t = Tables(spark, tables_dir)
    lines, cyclic = structure.split_structure(t.product_structure)
    write_run(cyclic, results_dir(spark, "cyclic-structure"), run_id=DAY)
    return structure.multilevel_demand(t, lines)


def net_manufacturing_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What must be made once stock and open orders are used; structure lines on a cycle are stored apart."""
    t = Tables(spark, tables_dir)
    lines, cyclic = structure.split_structure(net_plan.lines_between(t.product_structure, net_plan.company_items(t)))
    write_run(cyclic, results_dir(spark, "cyclic-plan-structure"), run_id=DAY)
    return net_plan.net_manufacturing_plan(t, lines)


# Measures, families and similarity


def parse_measure_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.strict_measure_values(Tables(spark, tables_dir))


def parse_measure_rounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.rounded_measure_values(Tables(spark, tables_dir))


def item_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.item_dimensions(Tables(spark, tables_dir))


def candidate_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.candidate_dimensions(Tables(spark, tables_dir))


def family_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sim.family_descriptions(Tables(spark, tables_dir))


def family_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sim.family_catalog(Tables(spark, tables_dir))


def family_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analysis(spark, tables_dir).family_candidates


def unmet_with_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analysis(spark, tables_dir).unmet_with_dimensions


def similar_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analysis(spark, tables_dir).similar


def similar_items_widening(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analysis(spark, tables_dir).similar_widening()


def similar_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sim.similar_lists(_analysis(spark, tables_dir).similar)


def pick_substitute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analysis(spark, tables_dir).picks


def similar_substitutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analysis(spark, tables_dir).similar_proposals


# Proposals


def combine_proposals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analysis(spark, tables_dir).combined


def apply_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analysis(spark, tables_dir).reviewed


def reuse_proposals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship analysis: reviewed proposals of both tiers for every request, stored as a run's table."""
    path = os.path.join(results_dir(spark, "proposals"), "proposals")
    return spark.read.parquet(write_run(_analysis(spark, tables_dir).reviewed, path, run_id=DAY))


def proposal_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analysis(spark, tables_dir).summary


# What becomes of offers


def _allocated(a: ReuseAnalysis) -> DataFrame:
    return offers.allocate_surplus(a.reviewed, a.t.requests)


def over_offered_surplus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus promised to more requests than it can serve, shared out oldest request first."""
    return offers.over_offered_surplus(materialize(_allocated(_analysis(spark, tables_dir)), "allocated"))


def best_surplus_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spare stock shared out over all requests so that as little as possible must be made."""
    a = ReuseAnalysis(Tables(spark, tables_dir))
    return assignment.best_surplus_assignment(a.demand, a.surplus, a.similar, a.decisions)


def avoidable_manufacturing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much planned manufacturing spare stock can replace, with no stock promised twice."""
    a = _analysis(spark, tables_dir)
    return offers.avoidable_manufacturing(demand_ops.planned_quantities(a.t), _allocated(a))


def reuse_rate_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of demand rows with a proposal that survived review, per week of request."""
    a = _analysis(spark, tables_dir)
    return offers.reuse_rate_by_week(a.demand, a.t.proposal_history, a.t.requests, a.decisions)


def rejected_substitute_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Substitutions that reviewers keep rejecting, stored as exclusions for the similar-item search."""
    t = Tables(spark, tables_dir)
    pairs = offers.rejected_substitute_pairs(t.proposal_history, t.review_decisions)
    return spark.read.schema(pairs.schema).parquet(write_run(pairs, results_dir(spark, "excluded-pairs"), run_id=DAY))


def unseen_proposals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proposals that no earlier run has made; all proposals of this run are stored under its date."""
    a = _analysis(spark, tables_dir)
    path = os.path.join(results_dir(spark, "proposals"), "proposals")
    run = spark.read.parquet(write_run(a.reviewed, path, run_id=DAY))
    return offers.unseen_proposals(run, a.t.proposal_history, a.as_of)


# Shipments


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def recent_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shipments.shipments_newest_first(shipments.recent_shipments(_tables(spark, tables_dir)))


def read_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shipments.ledger_numbers(_tables(spark, tables_dir).processed_shipments)


def pending_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return shipments.pending_shipments(shipments.recent_shipments(t), t.processed_shipments)


def shipment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return shipments.shipment_lines(t, shipments.pending_shipments(shipments.recent_shipments(t), t.processed_shipments))


def released_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shipments.released_shipments(_tables(spark, tables_dir))


def shipment_stock_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = _analysis(spark, tables_dir)
    return shipments.shipment_stock_matches(shipment_lines(spark, tables_dir), stock.physical_surplus(a.surplus))


def shipment_lines_without_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = _analysis(spark, tables_dir)
    return shipments.lines_without_stock(shipment_lines(spark, tables_dir), a.surplus)


def surplus_for_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = _analysis(spark, tables_dir)
    return shipments.surplus_for_lines(a.surplus, shipment_lines(spark, tables_dir))


def release_blockers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    pending = shipments.pending_shipments(shipments.recent_shipments(t), t.processed_shipments)
    return shipments.release_blockers(t, pending, shipments.released_shipments(t))


def shipment_colour_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shipments.shipment_colour_report(_tables(spark, tables_dir))


def ledger_after_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record released shipments in the ledger and return it. Run it after the day's shipment check."""
    ledger = os.path.join(results_dir(spark, "shipments"), "ledger")
    return shipment_check.ledger_after_append(
        spark, _tables(spark, tables_dir), ledger, run_id=f"{DAY}-append", recorded_at=params.AS_OF
    )


def incremental_shipment_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scheduled shipment check; the ledger starts as a copy of the processed shipments."""
    work = results_dir(spark, "shipments")
    return shipment_check.incremental_shipment_check(
        spark, _tables(spark, tables_dir),
        ledger_path=os.path.join(work, "ledger"),
        out_path=os.path.join(work, "matches"),
        state_path=os.path.join(work, "state"),
        run_id=DAY,
    )


# Drawings and reports


def drawing_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drawings.drawing_index(_tables(spark, tables_dir).drawings)


def attachment_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = _analysis(spark, tables_dir)
    return reports.attachment_manifest(materialize(a.reviewed, "reviewed"), drawings.drawing_index(a.t.drawings))


def day_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _tables(spark, tables_dir).review_decisions.select("decided_at").distinct()
    return d.select("decided_at", text.day_part(F.col("decided_at")).alias("greeting"))


def proposal_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.proposal_lines(_analysis(spark, tables_dir).reviewed)


def text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.text_report(materialize(_analysis(spark, tables_dir).reviewed, "reviewed"), params.AS_OF)


def report_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports of one run stored in the outbox, read back."""
    path = os.path.join(results_dir(spark, "outbox"), "reuse_reports")
    return outbox.run_outbox(spark, _analysis(spark, tables_dir), path, run_id=DAY)


def shipment_match_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports on pending shipments whose parts may lie in stock, stored in the outbox."""
    path = os.path.join(results_dir(spark, "outbox"), "shipment_reports")
    index = drawings.drawing_index(_tables(spark, tables_dir).drawings)
    return outbox.run_shipment_outbox(spark, shipment_stock_matches(spark, tables_dir), index, path, run_id=DAY)


def html_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = _analysis(spark, tables_dir)
    return outbox.html_reports(a)


# Movement feed


def stock_move_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return moves.stock_move_dedup(_tables(spark, tables_dir).stock_moves)


def daily_stock_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return moves.daily_stock_balance(_tables(spark, tables_dir).stock_moves)


def late_move_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return moves.late_move_corrections(_tables(spark, tables_dir).stock_moves)


def top_moved_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return moves.top_moved_items(t.stock_moves, t.item_master)


def input_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per integrity rule; offending rows are quarantined."""
    stored = quality.quarantine(_tables(spark, tables_dir), results_dir(spark, "quarantine"))
    return quality.quarantine_counts(stored)


# Approximate summaries


def approx_customers_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.customers_per_item(_tables(spark, tables_dir))


def approx_surplus_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.approx_surplus_quantiles(_analysis(spark, tables_dir).surplus)


# Streams


def stock_balance_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the balance stream over the whole movement table and read the balance table."""
    work = results_dir(spark, "balance-stream")
    table = os.path.join(work, "balances")
    q = balances.start_balance_stream(
        spark, _tables(spark, tables_dir).stream_path("stock_moves"), table_path=table,
        checkpoint_path=os.path.join(work, "checkpoint"),
    )
    q.awaitTermination()
    return balances.read_balances(spark, table)


def shipment_release_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the release stream over the whole shipment-link table and read the release table."""
    t = _tables(spark, tables_dir)
    work = results_dir(spark, "release-stream")
    table = os.path.join(work, "releases")
    q = releases.start_release_stream(
        spark, t.stream_path("shipment_orders"), work_orders=t.work_orders, table_path=table,
        checkpoint_path=os.path.join(work, "checkpoint"),
    )
    q.awaitTermination()
    return releases.read_releases(spark, table)


def shipment_recheck_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run links and work orders as two streams and read the shipments found released."""
    t = _tables(spark, tables_dir)
    work = results_dir(spark, "recheck-stream")
    table = os.path.join(work, "releases")
    q = rechecks.start_recheck_stream(
        spark, t.stream_path("shipment_orders"), t.stream_path("work_orders"), table_path=table,
        checkpoint_path=os.path.join(work, "checkpoint"),
    )
    q.awaitTermination()
    return rechecks.read_rechecked(spark, table)


def stuck_shipment_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run links and work orders as two streams and read the shipments not released within a week."""
    t = _tables(spark, tables_dir)
    work = results_dir(spark, "alarm-stream")
    table = os.path.join(work, "shipments")
    q = alarms.start_alarm_stream(
        spark, t.stream_path("shipment_orders"), t.stream_path("work_orders"), table_path=table,
        checkpoint_path=os.path.join(work, "checkpoint"),
    )
    q.awaitTermination()
    return alarms.read_alarms(spark, table)


# Catalogue geometry, CNC programs and the review model


def toolpath_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return toolpath.toolpath_points(_tables(spark, tables_dir).nc_programs)


def same_shape_programs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of cutting programs whose parts can replace each other: the same shape at any place and angle."""
    return shapes.same_shape_programs(_tables(spark, tables_dir).shape_programs)


def similar_item_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return groups.similar_item_groups(sim.active_codes(t), dimensions.item_dimensions(t))


def review_acceptance_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = _analysis(spark, tables_dir)
    return review_model.review_acceptance_model(a.reviewed, a.decisions, a.position, a.demand)

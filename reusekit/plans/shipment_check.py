"""The scheduled shipment check.

Each run looks at recent shipments that the ledger does not hold yet, pairs their
lines with physical surplus of the same item, stores those matches in the run's
partition, and finally records released shipments in the ledger. An unreleased
shipment stays pending and is checked again next run.

Restart safety: the pending set and then its matches are stored under the run's
state folder, and a retry reuses both, whatever has arrived or moved since. The
ledger append comes last. It records only shipments of the run's pending set, so one
that came in meanwhile waits for the next run, and only numbers that it lacks.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reusekit import params
from reusekit.operators import shipments, stock
from reusekit.sources.ledger import append_ledger, init_ledger, path_exists, read_ledger
from reusekit.sources.runs import write_run
from reusekit.sources.tables import Tables

log = logging.getLogger(__name__)


def _pending_for_run(spark: SparkSession, t: Tables, ledger_path: str, state_path: str, min_shipment_no: int) -> DataFrame:
    pending_path = os.path.join(state_path, "pending")
    if not path_exists(spark, os.path.join(pending_path, "_SUCCESS")):
        ledger = read_ledger(spark, ledger_path)
        pending = shipments.pending_shipments(shipments.recent_shipments(t, min_shipment_no), ledger)
        pending.write.mode("overwrite").parquet(pending_path)
    return spark.read.parquet(pending_path)


def incremental_shipment_check(
    spark: SparkSession,
    t: Tables,
    ledger_path: str,
    out_path: str,
    state_path: str,
    run_id: str,
    as_of: dt.datetime = params.AS_OF,
    company_id: int = params.COMPANY_ID,
    min_shipment_no: int = params.MIN_SHIPMENT_NO,
    recorded_at: dt.datetime | None = None,
) -> DataFrame:
    """Run one shipment check and return the matches stored for this run.

    `ledger_path` is the ledger table (created from `t.processed_shipments` if it
    does not exist yet), `out_path` the partitioned match table, `state_path` the
    run's own state folder.
    """
    if not path_exists(spark, ledger_path):
        init_ledger(t.processed_shipments, ledger_path)
    pending = _pending_for_run(spark, t, ledger_path, os.path.join(state_path, f"run_id={run_id}"), min_shipment_no)
    matches_path = os.path.join(state_path, f"run_id={run_id}", "matches")
    if not path_exists(spark, os.path.join(matches_path, "_SUCCESS")):
        lines = shipments.shipment_lines(t, pending)
        physical = stock.physical_surplus(stock.stock_surplus(t, as_of, company_id))
        shipments.shipment_stock_matches(lines, physical).write.mode("overwrite").parquet(matches_path)
    matches = spark.read.parquet(matches_path)
    if matches.take(1):
        write_run(matches, out_path, run_id)
    else:
        log.info("run %s: no shipment line has physical surplus; nothing stored", run_id)
    released = shipments.released_shipments(t, min_shipment_no).join(pending, "shipment_no", "left_semi")
    added = append_ledger(spark, released, ledger_path, run_id, recorded_at or as_of)
    log.info("run %s: %d released shipments recorded", run_id, added)
    return stored_matches(spark, out_path, run_id, matches)


def stored_matches(spark: SparkSession, out_path: str, run_id: str, empty_like: DataFrame) -> DataFrame:
    """The matches stored for one run, or an empty typed result when the run stored none."""
    partition = os.path.join(out_path, f"run_id={run_id}")
    if path_exists(spark, partition):
        return spark.read.parquet(partition).select(*shipments.MATCH_COLUMNS)
    return empty_like.limit(0)


def ledger_after_append(spark: SparkSession, t: Tables, ledger_path: str, run_id: str, recorded_at: dt.datetime,
                        min_shipment_no: int = params.MIN_SHIPMENT_NO) -> DataFrame:
    """Record released shipments in the ledger and return it as one row per number.

    `newly_added` is true for numbers that only this run's append recorded.
    """
    if not path_exists(spark, ledger_path):
        init_ledger(t.processed_shipments, ledger_path)
    append_ledger(spark, shipments.released_shipments(t, min_shipment_no), ledger_path, run_id, recorded_at)
    return (
        read_ledger(spark, ledger_path)
        .groupBy("shipment_no")
        .agg(F.bool_and(F.coalesce(F.col("run_id") == run_id, F.lit(False))).alias("newly_added"))
    )

"""Report jobs: the per-run outbox of plain-text reports, and HTML reports.

Instead of mailing, each run stores its reports (subject, body, attachment paths)
in its own partition of an outbox table, which a mailer reads. A run with no
proposals stores no reports, and clears those of an earlier try. Requested drawings that are missing are logged and kept
in a side table next to the outbox.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reusekit.operators import mails, reports, shipments
from reusekit.operators.demand import reconcile_requirements
from reusekit.plans.reuse import ReuseAnalysis
from reusekit.session import checkpoint_root, materialize
from reusekit.sources.drawings import drawing_index
from reusekit.sources.ledger import path_exists
from reusekit.sources.runs import write_run

log = logging.getLogger(__name__)

OUTBOX_COLUMNS = ["run_id", "request_id", "subject", "body", "attachments", "proposals"]


def run_outbox(spark: SparkSession, a: ReuseAnalysis, path: str, run_id: str) -> DataFrame:
    """Build this run's reports, store them in the run's outbox partition and return them."""
    checkpoint_root(spark)
    reviewed = a.reviewed.checkpoint(eager=True)
    manifest = reports.attachment_manifest(reviewed, drawing_index(a.t.drawings)).checkpoint(eager=True)
    out = reports.report_outbox(reports.text_report(reviewed, a.as_of), manifest, run_id)
    if not reviewed.take(1) and not path_exists(spark, os.path.join(path, f"run_id={run_id}")):
        log.info("run %s: nothing proposed; no reports stored", run_id)
        return out.limit(0)
    missing = manifest.where((F.col("role") == "requested") & ~F.col("found"))
    if missing_count := missing.count():
        log.warning("run %s: %d requested drawings are missing", run_id, missing_count)
    write_run(missing, path + "_missing_drawings", run_id)
    partition = write_run(out, path, run_id)
    return spark.read.parquet(partition).select(F.lit(run_id).alias("run_id"), *OUTBOX_COLUMNS[1:])


def run_mails(
    spark: SparkSession, a: ReuseAnalysis, contents: DataFrame, outbox_path: str, path: str, run_id: str
) -> DataFrame:
    """Store this run's reports and turn each into a mail with its drawings, in place of those of an earlier try.

    `contents` holds the drawing files (path, content), such as `read_drawings` returns.
    """
    stored = materialize(run_outbox(spark, a, outbox_path, run_id), "reports")
    missing_path = os.path.join(outbox_path + "_missing_drawings", f"run_id={run_id}")
    nothing = spark.createDataFrame([], "request_id bigint, item_code bigint, role string, path string, found boolean")
    missing = spark.read.schema(nothing.schema).parquet(missing_path) if path_exists(spark, missing_path) else nothing
    wanted = stored.select(F.explode("attachments").alias("path")).distinct()
    unread = wanted.join(contents.where(F.col("content").isNotNull()), "path", "left_anti")
    for row in missing.select(F.col("item_code").cast("string").alias("drawing")).union(unread).distinct().toLocalIterator():
        log.warning("run %s: no drawing to attach for %s", run_id, row.drawing)
    messages = mails.report_mails(stored, missing, contents)
    return spark.read.schema(messages.schema).parquet(write_run(messages, path, run_id))


def run_shipment_outbox(
    spark: SparkSession, matches: DataFrame, drawings: DataFrame, path: str, run_id: str
) -> DataFrame:
    """Store this run's reports on shipments with stock matches, in place of those of an earlier try."""
    matches = materialize(matches, "matches")
    missing = matches.select("item_code").distinct().join(drawings, "item_code", "left_anti")
    if missing_count := missing.count():
        log.warning("run %s: %d matched items have no drawing", run_id, missing_count)
    write_run(missing, path + "_missing_drawings", run_id)
    reports_now = reports.shipment_match_reports(matches, drawings, run_id)
    stored = spark.read.schema(reports_now.drop("run_id").schema).parquet(write_run(reports_now, path, run_id))
    return stored.select(F.lit(run_id).alias("run_id"), *stored.columns)


def html_reports(a: ReuseAnalysis) -> DataFrame:
    """HTML reports per request: requirement gaps, both proposal tiers and the colours to ship."""
    t = a.t
    lines = shipments.shipment_lines_with(t, shipments.recent_shipments(t), extra=("sales_order_id",))
    colours = reports.request_colours(
        lines.where(F.col("sales_order_id").isNotNull()).withColumnRenamed("sales_order_id", "request_id")
    )
    # Several sections read the proposals, so they are made once.
    return reports.html_report(reconcile_requirements(t), materialize(a.reviewed, "reviewed"), colours)

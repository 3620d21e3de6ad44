"""Shipments found released however late their work orders arrive.

Shipment links and work orders are both read as streams and joined on the order. A
link whose order is not there yet waits in the join's state, without a time limit,
and survives a restart with it; so does an order that waits for links. Each batch
stores the earliest release time it saw per shipment, and reading takes the minimum,
so a repeated batch or link changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reusekit import params
from reusekit.sources.schemas import SHIPMENT_ORDERS, WORK_ORDERS
from reusekit.streaming.balances import use_rocksdb_state
from reusekit.streaming.upsert import write_changes

CHANGES = "shipment_no bigint, released_at timestamp_ntz, batch_id bigint"


def release_events(links: DataFrame, orders: DataFrame, min_shipment_no: int = params.MIN_SHIPMENT_NO) -> DataFrame:
    """One row per link to a sold and routed order, with the time both were known."""
    waiting = links.where(F.col("shipment_no") > min_shipment_no).select("shipment_no", "order_id", "loaded_at")
    qualifying = orders.where(
        F.col("sales_order_id").isNotNull() & F.exists("routing_operations", lambda op: op.isNotNull())
    ).select("order_id", "created_at")
    return waiting.join(qualifying, "order_id", "inner").select(
        "shipment_no", F.greatest("loaded_at", "created_at").alias("released_at")
    )


def earliest(events: DataFrame) -> DataFrame:
    return events.groupBy("shipment_no").agg(F.min("released_at").alias("released_at"))


def start_recheck_stream(
    spark: SparkSession,
    links_source: str,
    orders_source: str,
    table_path: str,
    checkpoint_path: str,
    min_shipment_no: int = params.MIN_SHIPMENT_NO,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over Parquet files of links and work orders; sources may be glob patterns."""
    use_rocksdb_state(spark)
    links = spark.readStream.schema(SHIPMENT_ORDERS).parquet(links_source)
    orders = spark.readStream.schema(WORK_ORDERS).parquet(orders_source)

    def store(batch: DataFrame, batch_id: int) -> None:
        write_changes(earliest(batch), batch_id, table_path)

    writer = (
        release_events(links, orders, min_shipment_no)
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(store)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_rechecked(spark: SparkSession, table_path: str) -> DataFrame:
    """Each released shipment once, with its release time."""
    return earliest(spark.read.schema(CHANGES).parquet(table_path))


SHIPMENT_RECHECK_STREAM_SQL = """
SELECT so.shipment_no, min(greatest(so.loaded_at, w.created_at)) AS released_at
FROM shipment_orders so JOIN work_orders w ON w.order_id = so.order_id
WHERE so.shipment_no > 436000 AND w.sales_order_id IS NOT NULL
  AND coalesce(list_aggregate(w.routing_operations, 'count'), 0) > 0
GROUP BY so.shipment_no
"""

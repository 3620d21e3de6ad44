"""Shipments detected as released while their links stream in.

Shipment links are read as a stream and joined to the current work orders
(stream-static join). A link whose order is sold and routed through a known
operation releases its shipment; the release time is the earliest such link's
loading time. The running minimum per shipment is upserted, so the table holds
each released shipment exactly once, also across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reusekit import params
from reusekit.sources.schemas import SHIPMENT_ORDERS
from reusekit.streaming.balances import use_rocksdb_state
from reusekit.streaming.upsert import read_upserted, upsert_writer

RELEASES = "shipment_no bigint, released_at timestamp_ntz"


def qualifying_orders(work_orders: DataFrame) -> DataFrame:
    return work_orders.where(
        F.col("sales_order_id").isNotNull() & F.exists("routing_operations", lambda op: op.isNotNull())
    ).select("order_id")


def release_times(links: DataFrame, work_orders: DataFrame, min_shipment_no: int = params.MIN_SHIPMENT_NO) -> DataFrame:
    return (
        links.where(F.col("shipment_no") > min_shipment_no)
        .join(qualifying_orders(work_orders), "order_id", "left_semi")
        .groupBy("shipment_no")
        .agg(F.min("loaded_at").alias("released_at"))
    )


def start_release_stream(
    spark: SparkSession,
    source: str,
    work_orders: DataFrame,
    table_path: str,
    checkpoint_path: str,
    min_shipment_no: int = params.MIN_SHIPMENT_NO,
    available_now: bool = True,
) -> StreamingQuery:
    use_rocksdb_state(spark)
    reader = spark.readStream.schema(SHIPMENT_ORDERS)
    links = reader.parquet(source)
    writer = (
        release_times(links, work_orders, min_shipment_no)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(upsert_writer(table_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_releases(spark: SparkSession, table_path: str) -> DataFrame:
    return read_upserted(spark, table_path, ["shipment_no"], RELEASES).select("shipment_no", "released_at")


SHIPMENT_RELEASE_STREAM_SQL = """
SELECT so.shipment_no, min(so.loaded_at) AS released_at FROM shipment_orders so
WHERE so.shipment_no > 436000 AND so.order_id IN (
  SELECT order_id FROM work_orders
  WHERE sales_order_id IS NOT NULL AND coalesce(list_aggregate(routing_operations, 'count'), 0) > 0)
GROUP BY so.shipment_no
"""

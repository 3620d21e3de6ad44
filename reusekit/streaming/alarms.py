"""Alarms for shipments that are still not released a week after loading began.

Shipment links and work orders are both read as streams. Each batch stores what it adds
per shipment: the earliest loading, the earliest release, and the latest time seen in any
row, which serves as the clock. The alarms are read from the sum of all batches. So a
shipment without new rows gets its alarm as soon as other rows move the clock past it, and
a late row that shows an earlier release withdraws an alarm. Links that wait for their
order stay in the join's state, and a batch that is repeated after a stop replaces itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reusekit import params
from reusekit.sources.schemas import SHIPMENT_ORDERS, WORK_ORDERS
from reusekit.streaming.balances import use_rocksdb_state
from reusekit.streaming.rechecks import release_events
from reusekit.streaming.upsert import write_changes

PATIENCE = dt.timedelta(days=7)
CHANGES = "shipment_no bigint, first_loaded_at timestamp_ntz, released_at timestamp_ntz, seen_at timestamp_ntz, batch_id bigint"


def shipment_events(links: DataFrame, orders: DataFrame, min_shipment_no: int = params.MIN_SHIPMENT_NO) -> DataFrame:
    """Loadings, releases and the passing of time as rows of one kind.

    Rows that only tell the time (orders, and links of shipments up to the floor) have no shipment_no.
    """
    never = F.lit(None).cast("timestamp_ntz")
    counts = F.col("shipment_no") > min_shipment_no
    loaded = links.select(
        F.when(counts, F.col("shipment_no")).alias("shipment_no"),
        F.when(counts, F.col("loaded_at")).alias("first_loaded_at"),
        never.alias("released_at"),
        F.col("loaded_at").alias("seen_at"),
    )
    created = orders.select(
        F.lit(None).cast("bigint").alias("shipment_no"), never.alias("first_loaded_at"), never.alias("released_at"),
        F.col("created_at").alias("seen_at"),
    )
    released = release_events(links, orders, min_shipment_no).select(
        "shipment_no", never.alias("first_loaded_at"), "released_at", never.alias("seen_at")
    )
    return loaded.unionByName(created).unionByName(released)


def summed_up(events: DataFrame) -> DataFrame:
    return events.groupBy("shipment_no").agg(
        F.min("first_loaded_at").alias("first_loaded_at"), F.min("released_at").alias("released_at"),
        F.max("seen_at").alias("seen_at"),
    )


def start_alarm_stream(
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
        write_changes(summed_up(batch), batch_id, table_path)

    writer = (
        shipment_events(links, orders, min_shipment_no)
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(store)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_alarms(spark: SparkSession, table_path: str, patience: dt.timedelta = PATIENCE) -> DataFrame:
    """Each stuck shipment once: shipment_no, first_loaded_at, alarm_at, and released_at if it was released too late."""
    shipments = summed_up(spark.read.schema(CHANGES).parquet(table_path))
    now = shipments.agg(F.max("seen_at").alias("now"))
    alarm_at = (F.col("first_loaded_at") + F.lit(patience)).alias("alarm_at")
    late = F.col("released_at").isNull() | (F.col("released_at") > F.col("alarm_at"))
    return (
        shipments.where(F.col("shipment_no").isNotNull())
        .select("shipment_no", "first_loaded_at", alarm_at, "released_at")
        .join(F.broadcast(now), F.col("alarm_at") <= F.col("now"))  # one row
        .where(late)
        .drop("now")
    )


STUCK_SHIPMENT_ALARMS_SQL = """
WITH loaded AS (
  SELECT shipment_no, min(loaded_at) AS first_loaded_at, min(loaded_at) + INTERVAL 7 DAY AS alarm_at
  FROM shipment_orders WHERE shipment_no > 436000 GROUP BY 1),
released AS (
  SELECT so.shipment_no, min(greatest(so.loaded_at, w.created_at)) AS released_at
  FROM shipment_orders so JOIN work_orders w ON w.order_id = so.order_id
  WHERE w.sales_order_id IS NOT NULL AND coalesce(list_aggregate(w.routing_operations, 'count'), 0) > 0 GROUP BY 1)
SELECT shipment_no, first_loaded_at, alarm_at, released_at FROM loaded LEFT JOIN released USING (shipment_no)
WHERE (released_at IS NULL OR released_at > alarm_at)
  AND alarm_at <= greatest((SELECT max(loaded_at) FROM shipment_orders), (SELECT max(created_at) FROM work_orders))
"""

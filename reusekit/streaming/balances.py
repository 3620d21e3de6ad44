"""A live stock balance per company, item and variant, from the movement feed as a stream.

Re-sent moves are dropped with streaming de-duplication on move_id. It keeps no
watermark on purpose: a copy counts once however late it arrives, so the state
holds every move_id seen (RocksDB keeps it off the JVM heap). The running
aggregate emits only changed keys each batch, which are upserted into the
balance table. Restarting from the checkpoint replays no move twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reusekit.operators.stock import SUM_TYPE
from reusekit.sources.schemas import STOCK_MOVES
from reusekit.streaming.upsert import read_upserted, upsert_writer

BALANCE_KEYS = ("company_id", "item_id", "variant_id")
BALANCES = (
    f"company_id bigint, item_id bigint, variant_id bigint, balance {SUM_TYPE}, moves bigint, last_moved_at timestamp_ntz"
)
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Prefer the RocksDB state store unless the session already chose one."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def running_balances(moves: DataFrame) -> DataFrame:
    """Balance, distinct move count and latest movement per key, over de-duplicated moves."""
    return (
        moves.dropDuplicates(["move_id"])
        .groupBy(*BALANCE_KEYS)
        .agg(
            F.sum("qty").cast(SUM_TYPE).alias("balance"),
            F.count(F.lit(1)).alias("moves"),
            F.max("moved_at").alias("last_moved_at"),
        )
    )


def start_balance_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the balance stream over Parquet files of moves arriving in the folder `source`.

    `source` may be a glob pattern.
    """
    use_rocksdb_state(spark)
    reader = spark.readStream.schema(STOCK_MOVES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    moves = reader.parquet(source)
    writer = (
        running_balances(moves)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(upsert_writer(table_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_balances(spark: SparkSession, table_path: str) -> DataFrame:
    return read_upserted(spark, table_path, BALANCE_KEYS, BALANCES).select(
        *BALANCE_KEYS, "balance", "moves", "last_moved_at"
    )


STOCK_BALANCE_STREAM_SQL = """
WITH m AS (SELECT DISTINCT ON (move_id) * FROM stock_moves)
SELECT company_id, item_id, variant_id, CAST(sum(qty) AS DECIMAL(38,4)) AS balance, count(*) AS moves,
       max(moved_at) AS last_moved_at
FROM m GROUP BY 1, 2, 3
"""

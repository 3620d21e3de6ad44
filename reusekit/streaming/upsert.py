"""An upserted table made of per-batch change sets (merge on read).

Each micro-batch writes the new values of the keys it changed into its own
`batch_id=<n>` partition, overwriting that partition only, so a batch replayed
after a failure rewrites the same files. Reading keeps the latest batch's row per
key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def write_changes(batch: DataFrame, batch_id: int, path: str) -> None:
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def upsert_writer(path: str):
    """A `foreachBatch` function that upserts each batch's rows into the table at `path`."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, batch_id, path)

    return write


def read_upserted(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The current table: per key (NULL a key value of its own), the row of the latest batch.

    `schema` names the stored columns without the batch, so a table that no batch has
    written a row to is empty rather than unreadable.
    """
    changes = spark.read.schema(f"{schema}, batch_id bigint").parquet(path)
    latest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return (
        changes.withColumn("_rn", F.row_number().over(latest))
        .where(F.col("_rn") == 1)
        .drop("_rn", "batch_id")
    )

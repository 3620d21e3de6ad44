"""The processed-shipment ledger: an append-only table of shipment numbers.

Released shipments are recorded once and never checked again. Appending is
idempotent: only numbers the ledger lacks are written, so a retried or repeated
run adds nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reusekit.functions.timeutil import ts_literal
from reusekit.session import checkpoint_root
from reusekit.sources.schemas import PROCESSED_SHIPMENTS
from reusekit.sources.tables import check_schema

LEDGER_SCHEMA = T.StructType(PROCESSED_SHIPMENTS.fields + [T.StructField("run_id", T.StringType(), True)])
CSV_LEDGER_SCHEMA = T.StructType([T.StructField("shipment_no", T.LongType(), True)])


def read_ledger_csv(spark: SparkSession, path: str, column: str = "shipment_no") -> DataFrame:
    """Read a one-column CSV ledger with a header; repeats and any order are allowed."""
    schema = T.StructType([T.StructField(column, T.LongType(), True)])
    df = spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)
    return df.select(F.col(column).alias("shipment_no")).where(F.col("shipment_no").isNotNull())


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    return _exists(spark, path)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read the ledger table, checking its declared schema."""
    df = spark.read.parquet(path)
    check_schema(df.schema, PROCESSED_SHIPMENTS, path)
    if "run_id" not in df.columns:
        df = df.withColumn("run_id", F.lit(None).cast("string"))
    return df.select(*[f.name for f in LEDGER_SCHEMA.fields])


def init_ledger(existing: DataFrame, path: str) -> None:
    """Create a ledger table at `path` holding the rows of an existing ledger."""
    rows = existing.select("shipment_no", "recorded_at", F.lit(None).cast("string").alias("run_id"))
    rows.write.mode("errorifexists").parquet(path)


def append_ledger(
    spark: SparkSession, released: DataFrame, path: str, run_id: str, recorded_at: dt.datetime
) -> int:
    """Append released shipment numbers the ledger lacks; returns how many were added.

    The new numbers are fixed (checkpointed) before the write, so the anti-join is
    not re-evaluated against the ledger while it is being appended to.
    """
    checkpoint_root(spark)
    current = read_ledger(spark, path).select("shipment_no")
    new = (
        released.select("shipment_no")
        .distinct()
        .join(current, "shipment_no", "left_anti")
        .select("shipment_no", ts_literal(recorded_at).alias("recorded_at"), F.lit(run_id).alias("run_id"))
        .checkpoint(eager=True)
    )
    count = new.count()
    if count:
        new.write.mode("append").parquet(path)
    return count

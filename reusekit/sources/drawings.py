"""The drawing folder: which item codes have a PDF drawing and where."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A drawing's file name is the item code followed by '.pdf' in any case.
DRAWING_NAME = r"^([0-9]+)\.[pP][dD][fF]\z"


def list_drawing_folder(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """A listing (path, size_bytes, modified_at) of the files under `folder`.

    Uses the binary-file source without touching file contents: only path, length
    and modification time are selected, so no PDF bytes are read.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", str(recursive).lower())
        .load(folder)
    )
    return files.select(
        F.col("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )


def read_drawings(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """The drawing files under `folder`: path, as `list_drawing_folder` gives it, and content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower()).load(folder)
    return files.where(F.regexp_extract("path", r"([^/]*)\z", 1).rlike(DRAWING_NAME)).select("path", "content")


def drawing_index(listing: DataFrame) -> DataFrame:
    """One row per item code with a drawing: the lexically smallest path and how many files qualify.

    Revision suffixes ('_rev2.pdf'), other formats and stray files are ignored.
    """
    name = F.regexp_extract(F.col("path"), r"([^/]*)\z", 1)
    code = F.regexp_extract(name, DRAWING_NAME, 1)
    drawings = listing.where(name.rlike(DRAWING_NAME)).withColumn("item_code", code.try_cast("bigint")).where(
        F.col("item_code").isNotNull()
    )
    return drawings.groupBy("item_code").agg(
        F.min("path").alias("path"),
        F.min_by("size_bytes", "path").alias("size_bytes"),
        F.count(F.lit(1)).alias("files"),
    )


DRAWING_INDEX_CTE = """
drawing_files AS (
  SELECT CAST(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^([0-9]+)\\.[pP][dD][fF]$', 1) AS BIGINT) AS item_code,
         path, size_bytes
  FROM drawings WHERE regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^([0-9]+)\\.[pP][dD][fF]$')),
drawing_index AS (
  SELECT item_code, min(path) AS path, arg_min(size_bytes, path) AS size_bytes, count(*) AS files
  FROM drawing_files GROUP BY item_code)
"""

DRAWING_INDEX_SQL = "WITH " + DRAWING_INDEX_CTE + "SELECT * FROM drawing_index"

"""Cutting points of CNC programs: coordinates of linear moves in program order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A linear move 'G01X<number>Y<number>' with unsigned numbers; anything may follow.
LINEAR_MOVE = r"G01X([0-9]+(?:\.[0-9]+)?)Y([0-9]+(?:\.[0-9]+)?)"


def toolpath_points(programs: DataFrame) -> DataFrame:
    """One row per linear move: program_id, seq (1, 2, ... in text order), x, y.

    A move with a signed coordinate ('G01X-1') and rapid moves ('G00') give no
    point; NULL text gives none.
    """
    xs = F.regexp_extract_all(F.col("program_text"), F.lit(LINEAR_MOVE), 1)
    ys = F.regexp_extract_all(F.col("program_text"), F.lit(LINEAR_MOVE), 2)
    points = programs.where(F.col("program_text").isNotNull()).select(
        "program_id", F.posexplode(F.arrays_zip(xs.alias("x"), ys.alias("y"))).alias("pos", "point")
    )
    return points.select(
        "program_id",
        (F.col("pos") + 1).cast("int").alias("seq"),
        F.col("point.x").cast("double").alias("x"),
        F.col("point.y").cast("double").alias("y"),
    )


TOOLPATH_POINTS_SQL = """
WITH m AS (
  SELECT program_id,
         regexp_extract_all(program_text, 'G01X([0-9]+(?:\\.[0-9]+)?)Y([0-9]+(?:\\.[0-9]+)?)', 1) AS xs,
         regexp_extract_all(program_text, 'G01X([0-9]+(?:\\.[0-9]+)?)Y([0-9]+(?:\\.[0-9]+)?)', 2) AS ys
  FROM nc_programs WHERE program_text IS NOT NULL)
SELECT program_id, CAST(i AS INTEGER) AS seq, CAST(xs[i] AS DOUBLE) AS x, CAST(ys[i] AS DOUBLE) AS y
FROM m, range(1, len(xs) + 1) r(i)
"""

"""Column functions on hand-written values, odd ones included."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from planner_rows import D, T as ts
from reusekit.functions.geometry import orientation_free_distance
from reusekit.functions.measures import parse_measure_rounded, parse_measure_strict
from reusekit.functions.text import day_part, family_key, pad_left, pad_right
from reusekit.operators.toolpath import toolpath_points


def _texts(spark, values):
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("v", T.StringType())])
    return spark.createDataFrame(list(enumerate(values)), schema)


def _column(df, col):
    return [r[0] for r in df.orderBy("i").select(col).collect()]


def test_strict_parse_accepts_comma_decimals_only(spark):
    df = _texts(spark, ["12,5", "-3", "12.5", " 12", None, "", "7,", ",5", "1,2,3", "0012"])
    got = _column(df, parse_measure_strict(F.col("v")))
    assert got == [D("12.5"), D(-3), 0, 0, 0, 0, 0, 0, 0, D(12)]


def test_rounded_parse_is_lenient_and_rounds_half_to_even(spark):
    df = _texts(spark, ["12,5", "13,5", "12.6", "NaN", None, "N/A", " 7,49 ", "-2,5", "1e3", ""])
    got = _column(df, parse_measure_rounded(F.col("v")))
    assert got == [12, 14, 13, 0, 0, 0, 7, -2, 0, 0]


def test_family_key_first_two_words(spark):
    df = _texts(spark, ["  SIDE   PANEL 18", "PANEL", "   ", None, "TAMPO\tMDF 15MM", "PORTA ÁGUA"])
    assert _column(df, family_key(F.col("v"))) == ["SIDE PANEL", "PANEL", None, None, "TAMPO MDF", "PORTA ÁGUA"]


def test_distance_ignores_axis_order(spark):
    schema = "x1 double, y1 double, z1 double, x2 double, y2 double, z2 double"
    df = spark.createDataFrame(
        [(10.0, 20.0, 30.0, 30.0, 10.0, 20.0), (10.0, 20.0, 30.0, 33.0, 24.0, 10.0), (None, 3.0, 4.0, 0.0, 0.0, 0.0)],
        schema,
    )
    d = orientation_free_distance(*[F.col(c) for c in df.columns])
    assert [round(r[0], 9) for r in df.select(d).collect()] == [0.0, 5.0, 5.0]


def test_day_part_boundaries(spark):
    df = spark.createDataFrame(
        [(0, ts("2026-01-01 11:59:59")), (1, ts("2026-01-01 12:00:00")), (2, ts("2026-01-01 18:59:59")),
         (3, ts("2026-01-01 19:00:00")), (4, ts("2026-01-01 00:00:00"))],
        "i int, t timestamp_ntz",
    )
    assert _column(df, day_part(F.col("t"))) == ["Bom dia", "Boa tarde", "Boa tarde", "Boa noite", "Bom dia"]


def test_padding_never_truncates_and_prints_null_as_blank(spark):
    df = _texts(spark, ["1234567", "12", None])
    assert _column(df, pad_right(F.col("v"), 6)) == ["1234567", "12    ", "      "]
    assert _column(df, pad_left(F.col("v"), 6)) == ["1234567", "    12", "      "]


def test_toolpath_keeps_unsigned_linear_moves_in_order(spark):
    rows = [
        (1, "a", "G01X1.5Y2C1\nG01X-1Y2\nG00X1Y2\nG01X3Y4.25"),
        (2, "empty", None),
        (3, "none", "G00X1Y1"),
    ]
    programs = spark.createDataFrame(rows, "program_id bigint, program_name string, program_text string")
    got = [tuple(r) for r in toolpath_points(programs).orderBy("program_id", "seq").collect()]
    assert got == [(1, 1, 1.5, 2.0), (1, 2, 3.0, 4.25)]

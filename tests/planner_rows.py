"""Small input tables and comparable result rows for tests."""

import datetime as dt
import decimal
import math

from reusekit.sources.schemas import SCHEMAS
from reusekit.sources.tables import Tables


def D(value) -> decimal.Decimal:
    return decimal.Decimal(str(value))


def T(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def frame(spark, name, rows):
    """A DataFrame of one input table from tuples in declared column order."""
    return spark.createDataFrame(rows, SCHEMAS[name])


def tables(spark, **rows) -> Tables:
    """A table bundle built from small row lists; tables not given are empty."""
    overrides = {name: frame(spark, name, rows.get(name, [])) for name in SCHEMAS}
    return Tables(spark, "/nonexistent-table-folder", overrides)


def norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(rows):
    """Rows as sorted, comparable tuples (decimals and floats rounded to 6 places)."""
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)

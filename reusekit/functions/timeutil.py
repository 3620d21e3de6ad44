"""Time literals that do not depend on the session or machine time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal holding the given wall-clock time exactly."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")

"""Parsing of measure text (millimetres written with a decimal comma).

Two parsers exist on purpose: candidate items are read strictly and unrounded,
requested items leniently and rounded to whole millimetres.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict form: optional minus, digits, optional comma and digits, nothing else.
STRICT_PATTERN = r"^-?[0-9]+(,[0-9]+)?\z"
# Lenient form after trimming: optional minus, digits with one comma or dot as the decimal point.
LENIENT_PATTERN = r"^-?([0-9]+([.,][0-9]*)?|[.,][0-9]+)\z"

STRICT_TYPE = "decimal(38,6)"


def parse_measure_strict(text: Column) -> Column:
    """The number in `text` if it has the strict form, else 0 (also for NULL and '12.5')."""
    parsed = F.regexp_replace(text, ",", ".").try_cast(STRICT_TYPE)
    return F.when(text.rlike(STRICT_PATTERN), F.coalesce(parsed, F.lit(0))).otherwise(F.lit(0)).cast(STRICT_TYPE)


def parse_measure_rounded(text: Column) -> Column:
    """Comma or dot decimal, blanks ignored, rounded half to even; anything else is 0."""
    trimmed = F.trim(text)
    # Decided from the digits, as a cast to a decimal type would round a first time.
    digits = F.regexp_extract(trimmed, r"^-?([0-9]*)", 1)
    fraction = F.regexp_extract(trimmed, r"[.,]([0-9]*)", 1)
    whole = F.when(digits == "", F.lit(0)).otherwise(digits.try_cast("bigint"))
    half = fraction.rlike(r"^50*\z")
    up = (fraction >= "5") & (~half | (whole % 2 == 1))
    size = F.try_add(whole, F.when(up, F.lit(1)).otherwise(F.lit(0)).cast("bigint"))
    rounded = F.when(trimmed.startswith("-"), -size).otherwise(size)
    return F.when(trimmed.rlike(LENIENT_PATTERN), F.coalesce(rounded, F.lit(0))).otherwise(F.lit(0)).cast("bigint")

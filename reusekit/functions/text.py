"""Text functions: item families and fixed-width report fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def family_key(description: Column) -> Column:
    """The first two runs of non-whitespace characters, joined by one space.

    A single word is its own family; blank, empty or NULL text has no family.
    Case and accents are kept.
    """
    words = F.regexp_extract_all(description, F.lit(r"(\S+)"), 1)
    first_two = F.slice(words, 1, 2)
    return F.when(F.size(first_two) > 0, F.array_join(first_two, " "))


def pad_right(value: Column, width: int) -> Column:
    """Left-aligned text padded with blanks to `width`; never truncates; NULL prints as empty."""
    return F.format_string(f"%-{width}s", F.coalesce(value.cast("string"), F.lit("")))


def pad_left(value: Column, width: int) -> Column:
    """Right-aligned text padded with blanks to `width`; never truncates; NULL prints as empty."""
    return F.format_string(f"%{width}s", F.coalesce(value.cast("string"), F.lit("")))


def day_part(ts: Column) -> Column:
    """Greeting for a report written at `ts` (wall-clock hour, no time-zone shift)."""
    hour = F.hour(ts)
    return F.when(hour < 12, "Bom dia").when(hour <= 18, "Boa tarde").otherwise("Boa noite")


def contains_literal(text: Column, fragment: Column) -> Column:
    """Literal, case-sensitive substring test; `%` and `_` have no special meaning."""
    return text.contains(fragment)

"""Orientation-free distance between parts given as three measures.

The smallest Euclidean distance over the six axis orders of one triple equals the
distance between the two triples sorted ascending (rearrangement inequality), so
each triple is sorted once and compared axis by axis. Squared distances are
computed in decimals so that the strict boundary `distance < radius` is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,6)"
# Measures further apart than a thousand kilometres count as just that far apart.
FARTHEST = 1_000_000_000


def sorted_axes(x: Column, y: Column, z: Column) -> list[Column]:
    """The three measures sorted ascending; a NULL measure counts as 0."""
    arr = F.array_sort(
        F.array(*[F.coalesce(c.cast(EXACT), F.lit(0).cast(EXACT)) for c in (x, y, z)])
    )
    return [F.get(arr, i) for i in range(3)]


def squared_distance(a: list[Column], b: list[Column]) -> Column:
    """Exact squared distance between two sorted triples."""
    total = None
    for p, q in zip(a, b):
        apart = F.coalesce(F.try_subtract(p, q), F.lit(FARTHEST).cast(EXACT))
        diff = F.least(F.greatest(apart, F.lit(-FARTHEST)), F.lit(FARTHEST)).cast("decimal(16,6)")
        term = diff * diff
        total = term if total is None else total + term
    return total


def distance_from_squared(sq: Column) -> Column:
    return F.sqrt(sq.cast("double"))


def orientation_free_distance(x1: Column, y1: Column, z1: Column, x2: Column, y2: Column, z2: Column) -> Column:
    """Smallest Euclidean distance over the six axis orders; NULL measures count as 0."""
    return distance_from_squared(squared_distance(sorted_axes(x1, y1, z1), sorted_axes(x2, y2, z2)))


def grid_cell(value: Column, cell: float) -> Column:
    """Index of the grid cell of side `cell` that holds `value`; values beyond all reason share one cell."""
    usual = F.floor(value.try_cast("decimal(18,6)") / F.lit(cell)).cast("bigint")
    return F.coalesce(usual, F.floor(value / F.lit(cell)).try_cast("decimal(18,0)").cast("bigint"), F.lit(0))

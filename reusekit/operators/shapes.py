"""Cutting programs that cut the same shape at another place or angle.

A shape is the set of a program's cutting points. Four figures made from the points'
distances to their centre do not change when a shape is moved or turned, and hardly when
its points are a little off. Programs are put into cells by them and compared within a
cell only.

A cell may hold a third of all programs, as popular parts have many copies. So each task
first compares its own programs and keeps one of each kind of copy. Only those are
shuffled, and compared in the same way once more. A kept program stands for others at
most `COPY` from it, and kept ones are linked up to `LINKED`, so two programs within
`SURELY_SAME` always end in one group: 0.01 + 4 * 0.005 is well below 0.05.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reusekit.operators.groups import connected_components
from reusekit.operators.toolpath import LINEAR_MOVE
from reusekit.session import materialize

SURELY_SAME = 0.01  # programs whose points can all fall this close to each other share a group
LINKED = 0.05  # no two programs are linked if a point stays further away than this
COPY = 0.005
CELL = 1.0

PLACED = "program_id long, cell string, x array<double>, y array<double>, links array<long>, kept boolean"


def centred(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Points as complex numbers around their centre, the farthest first."""
    points = np.asarray(x, float) + 1j * np.asarray(y, float)
    points = points - points.mean()
    return points[np.argsort(-np.abs(points), kind="stable")]


def cells(points: np.ndarray) -> list[str]:
    """The cells of a shape: one, or more if a figure lies just below the next cell.

    Each figure differs by no more than the points do, so two shapes within `SURELY_SAME`
    share a cell.
    """
    away = np.abs(points)
    steps = np.pi * (np.arange(len(away)) + 0.5) / len(away)
    figures = [np.sqrt(np.mean(away**2)), away.mean()]
    figures += [np.sqrt(2) * np.mean(away * np.cos(k * steps)) for k in (1, 2)]
    found = [str(len(away))]
    for figure in figures:
        places = {int(np.floor(value / CELL)) for value in (figure, figure + 1.01 * SURELY_SAME)}
        found = [f"{cell} {place}" for cell in found for place in sorted(places)]
    return found


def _partners(moved: np.ndarray, others: np.ndarray, reach: float) -> np.ndarray | None:
    """For each moved point another point within reach, each used once; None if that cannot be done."""
    near = []
    for point in moved:
        gaps = np.abs(others - point)
        within = np.flatnonzero(gaps <= reach)
        if not len(within):
            return None
        near.append(within[np.argsort(gaps[within], kind="stable")])
    partner: dict[int, int] = {}
    used_by: dict[int, int] = {}
    for start in range(len(moved)):
        # Breadth-first search for a free partner; on the way there, earlier points change theirs.
        came_from: dict[int, int] = {}
        queue, free = [start], None
        for point in queue:
            for other in near[point].tolist():
                if other not in came_from:
                    came_from[other] = point
                    if other not in used_by:
                        free = other
                        break
                    queue.append(used_by[other])
            if free is not None:
                break
        if free is None:
            return None
        while free is not None:
            point = came_from[free]
            used_by[free] = point
            partner[point], free = free, partner.get(point)
    return np.array([partner[point] for point in range(len(moved))])


def _best_fit(points: np.ndarray, others: np.ndarray, limit: float) -> tuple[float, np.ndarray]:
    """Turn and shift points so that the worst one comes close to its partner: that distance, and the moved points.

    Points that stay far off get more weight in each step. The weighted mean distance is
    never above the best worst distance, so the search ends once it passes the limit.
    """
    weights = np.full(len(points), 1 / len(points))
    least, best = np.inf, points
    for _ in range(50):
        from_centre, to_centre = (weights * points).sum(), (weights * others).sum()
        turn = (weights * np.conj(points - from_centre) * (others - to_centre)).sum()
        moved = (points - from_centre) * (turn / abs(turn) if turn else 1) + to_centre
        off = np.abs(moved - others)
        if off.max() < least:
            least, best = float(off.max()), moved
        if least <= limit or np.sqrt((weights * off**2).sum()) > limit:
            break
        weights = weights * off
        weights /= weights.sum()
    return least, best


def shape_distance(points: np.ndarray, others: np.ndarray, limit: float = LINKED) -> float:
    """How far the worst point stays from its partner when one shape is laid on the other; infinite beyond the limit.

    Both shapes come from `centred`. The farthest point must fall on one that is about as far
    out, which leaves few angles to try. Shapes are not mirrored or scaled.
    """
    if len(points) != len(others):
        return np.inf
    farthest = abs(points[0])
    for target in others[np.abs(np.abs(others) - farthest) <= 2 * limit]:
        turn = target / points[0] if farthest > limit else 1
        moved = points * (turn / abs(turn) if turn else 1)
        reach = 4 * limit
        for _ in range(3):
            partner = _partners(moved, others, reach)
            if partner is None:
                break
            off, moved = _best_fit(points, others[partner], limit)
            if off <= limit:
                return off
            reach = 2 * limit
    return np.inf


def _place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each program and cell, with centred points."""
    for batch in batches:
        rows = []
        for program, x, y in zip(batch["program_id"], batch["x"], batch["y"], strict=True):
            points = centred(x, y)
            if np.isfinite(np.abs(points)).all():  # numbers beyond all range match nothing
                rows += [(program, cell, points.real, points.imag) for cell in cells(points)]
        yield pd.DataFrame(rows, columns=["program_id", "cell", "x", "y"])


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Link each program to kept ones of its cell, and keep it unless it is a copy of one."""
    kept: dict[str, list[tuple[int, np.ndarray]]] = defaultdict(list)
    for batch in batches:
        rows = []
        for program, cell, x, y in zip(batch["program_id"], batch["cell"], batch["x"], batch["y"], strict=True):
            points, links, copy = np.asarray(x) + 1j * np.asarray(y), [], False
            for other, shape in kept[cell]:
                off = shape_distance(points, shape)
                if off <= LINKED:
                    links.append(other)
                if off <= COPY:
                    copy = True
                    break
            if not copy:
                kept[cell].append((program, points))
            rows.append((program, cell, None if copy else x, None if copy else y, links, not copy))
        yield pd.DataFrame(rows, columns=["program_id", "cell", "x", "y", "links", "kept"])


def same_shape_programs(programs: DataFrame) -> DataFrame:
    """Each program with at least two cutting points, and the group of programs that cut its shape.

    Columns: program_id, item_code, points, shape_id (the group's smallest program_id) and
    programs (the group's size). The order of points does not matter; a point cut twice
    counts twice. Programs without text have no points.
    """
    x, y = (F.regexp_extract_all("program_text", F.lit(LINEAR_MOVE), F.lit(i)).cast("array<double>") for i in (1, 2))
    cut = programs.select("program_id", "item_code", x.alias("x"), y.alias("y")).where(F.size("x") >= 2)
    placed = cut.select("program_id", "x", "y").mapInPandas(lambda b: _compare(_place(b)), PLACED)
    own = materialize(placed, "shapes-by-task")
    shapes = own.where("kept").select("program_id", "cell", "x", "y").repartition("cell")
    across = materialize(shapes.mapInPandas(_compare, PLACED).select("program_id", "links"), "shapes-by-cell")
    pairs = own.select("program_id", "links").union(across).select("program_id", F.explode("links").alias("other"))
    links = pairs.select(F.col("program_id").alias("src"), F.col("other").alias("dst"))
    links = materialize(links.union(links.select("dst", "src")).distinct(), "shape-links")
    groups = connected_components(cut.select(F.col("program_id").alias("node")), links)
    sizes = groups.groupBy("label").agg(F.count(F.lit(1)).alias("programs"))
    return (
        cut.select("program_id", "item_code", F.size("x").alias("points"))
        .join(groups.withColumnRenamed("node", "program_id"), "program_id")
        .join(sizes, "label")
        .select("program_id", "item_code", "points", F.col("label").alias("shape_id"), "programs")
    )

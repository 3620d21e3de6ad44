"""Embeddings projected on their main components and scaled to unit variance.

Spark adds up the covariance matrix of all vectors; its size depends on their length
alone. The eigenvalues and vectors wanted are then found by contour integration: for an
interval of eigenvalues, solving the matrix at complex shifts on a circle through both
ends projects random vectors onto the eigenvectors inside, from which a small
Rayleigh-Ritz problem extracts them. The signs of the pivots of a shifted matrix say how
many eigenvalues lie above the shift, so intervals are chosen to hold few, and an interval
is done only when as many were found as it holds.

Entries are rounded down to multiples of 1/64 and handled as whole numbers, so sums are
exact and do not depend on how the rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMPONENTS = 32
STEPS = 64  # per unit
OFFSET = 1_000_000
_SHIFTS = 8  # points on the half circle
_PER_INTERVAL = 8
# A share of all variance too small to tell from rounding.
_NO_VARIANCE = 1e-11
_PARTIAL_SUMS = 64  # tasks that add up the partial sums of all others
_RESULT = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed `shift`: the positive pivots of its elimination."""
    rest = matrix - shift * np.eye(len(matrix))
    least = np.finfo(float).eps * max(np.abs(matrix).max(), abs(shift))
    above = 0
    while len(rest):
        pivot = rest[0, 0]
        if abs(pivot) < least:
            pivot = -least
        above += pivot > 0
        column = rest[1:, 0]
        rest = rest[1:, 1:] - np.outer(column, column / pivot)
    return above


def _inside(matrix: np.ndarray, low: float, high: float, expected: int) -> tuple[np.ndarray, np.ndarray]:
    """The `expected` eigenvalues between `low` and `high`, with their vectors as columns."""
    size = len(matrix)
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(_SHIFTS)
    angles = np.pi / 2 * (nodes + 1)
    draw = np.random.default_rng(size + expected)
    accuracy = 50 * np.finfo(float).eps * np.linalg.norm(matrix, 1)
    vectors, width = np.zeros((size, 0)), expected + max(4, expected // 2)
    for turn in range(100):
        if turn % 10 == 0 and vectors.shape[1] < size:  # eigenvalues close outside need room as well
            vectors = np.hstack([vectors, draw.standard_normal((size, min(width, size - vectors.shape[1])))])
        projected = np.zeros_like(vectors)
        for angle, weight in zip(angles, weights):
            step = radius * np.exp(1j * angle)
            solved = np.linalg.solve((centre + step) * np.eye(size) - matrix, vectors.astype(complex))
            projected += weight / 2 * (step * solved).real
        basis, _ = np.linalg.qr(projected)
        values, within = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ within
        errors = np.linalg.norm(matrix @ vectors - vectors * values, axis=0)
        found = (values > low) & (values <= high) & (errors <= np.maximum(accuracy, radius * 1e-12))
        if found.sum() == expected:
            return values[found], vectors[:, found]
    raise ArithmeticError(f"found {found.sum()} of {expected} eigenvalues between {low} and {high}")


def main_components(matrix: np.ndarray, wanted: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix in falling order, and their unit vectors as columns.

    Directions without variance, up to rounding, are left out.
    """
    scale = np.trace(matrix) if len(matrix) else 0.0
    if scale <= 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    matrix = matrix / scale
    floor = _NO_VARIANCE
    wanted = min(wanted, count_above(matrix, floor))
    # Split what lies above `floor` from the top until each interval holds few eigenvalues.
    waiting, values, vectors, have = [(floor, 1.0 + floor, 0, count_above(matrix, floor))], [], [], 0
    while waiting and have < wanted:
        low, high, above_high, above_low = waiting.pop()
        inside = above_low - above_high
        if not inside:
            continue
        # Also split wide intervals: on a wide circle, small eigenvalues just outside look like those inside.
        if high > 10 * low or (inside > _PER_INTERVAL and high > 1.0001 * low):
            middle = low + 0.43 * (high - low) if low > high / 8 else 0.23 * high
            above_middle = count_above(matrix, middle)
            waiting += [(low, middle, above_middle, above_low), (middle, high, above_high, above_middle)]
            continue
        found = _inside(matrix, low, high, inside)
        values.append(found[0])
        vectors.append(found[1])
        have += inside
    # Intervals were solved apart, so settle all of them together once more.
    basis, _ = np.linalg.qr(np.concatenate(vectors, axis=1))
    final, within = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(-final, kind="stable")[:wanted]
    return final[order] * scale, (basis @ within)[:, order]


def _whole_numbers(lists: pa.Array, size: int) -> np.ndarray:
    entries = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(STEPS * entries).astype(np.int64).reshape(-1, size) + OFFSET


def _sum(rows: DataFrame, size: int, partial: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of `partial` over blocks of vectors; no task or driver holds more than a few results at once."""
    schema = "part binary"

    def of_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = partial(_whole_numbers(batch.column(0), size))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([_packed(total)], pa.binary())], ["part"])

    def of_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for part in batch.column(0):
                found = _unpacked(part.as_py())
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([_packed(total)], pa.binary())], ["part"])

    parts = rows.select("_vector").mapInArrow(of_vectors, schema)
    (result,) = parts.repartition(_PARTIAL_SUMS).mapInArrow(of_parts, schema).repartition(1).mapInArrow(of_parts, schema).collect()
    return _unpacked(result.part)


def _packed(numbers: np.ndarray) -> bytes:
    return numbers.dtype.char.encode() + numbers.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data[1:], np.dtype(data[:1].decode()))


def _deviations(numbers: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Sum over dimensions of (n * x - S) squared, exact; null if it needs more than 64 bits."""
    far = np.abs(numbers.astype(np.float64) * n - sums).max(initial=0.0)
    if far**2 * numbers.shape[1] < 2**62 and n * float(np.abs(numbers).max(initial=0)) < 2**62:
        return ((numbers * n - sums) ** 2).sum(axis=1).tolist()
    exact = ((numbers.astype(object) * n - sums.astype(object)) ** 2).sum(axis=1)
    return [int(value) if value < 2**63 else None for value in exact]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """A row for each vector and component: vec_id, component (from 1), n, deviation, whitened, explained, identity_error.

    `whitened` has variance 1 and no correlation between components; `identity_error` is
    the largest difference from that, measured on the result. `explained` is the
    component's share of all variance and `deviation` the exact squared distance from the
    mean, times n squared, null if beyond 64 bits.

    Vectors that are null or empty or hold a null or an entry that is not finite are left
    out, as are those of another length than most. Repeated rows each count. Without
    variance there are no components and no rows.
    """
    schema = T.StructType([vectors.schema["vec_id"], *T._parse_datatype_string(_RESULT)])
    finite = F.forall("_vector", lambda entry: entry.isNotNull() & ~F.isnan(entry) & (F.abs(entry) < float("inf")))
    rows = vectors.select("vec_id", F.col("embedding").alias("_vector")).where(F.col("_vector").isNotNull() & finite)
    sizes = rows.groupBy(F.size("_vector").alias("size")).count().where(F.col("size") > 0)
    usual = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size, n = usual.size, usual["count"]
    rows = rows.where(F.size("_vector") == size)

    sums = _sum(rows, size, lambda numbers: numbers.sum(axis=0))
    near_mean = np.rint(sums / n).astype(np.int64)

    def products(numbers: np.ndarray) -> np.ndarray:
        centred = (numbers - near_mean).astype(np.float64)
        return (centred.T @ centred).reshape(-1)

    shift = (sums - n * near_mean) / n  # what the whole-number mean lacks
    covariance = _sum(rows, size, products).reshape(size, size) / n - np.outer(shift, shift)
    values, directions = main_components(covariance, components)
    count = len(values)
    if not count:
        return vectors.sparkSession.createDataFrame([], schema)
    scaled = directions / np.sqrt(values)

    def whitened(numbers: np.ndarray) -> np.ndarray:
        return ((numbers - near_mean) - shift) @ scaled

    def moments(numbers: np.ndarray) -> np.ndarray:
        result = whitened(numbers)
        return np.concatenate([(result.T @ result).reshape(-1), result.sum(axis=0)])

    measured = _sum(rows, size, moments) / n
    means = measured[count * count :]
    identity_error = float(np.abs(measured[: count * count].reshape(count, count) - np.outer(means, means) - np.eye(count)).max())
    explained = values / np.trace(covariance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                numbers = _whole_numbers(part.column(1), size)
                rows = len(numbers)
                each = np.repeat(np.arange(rows), count)
                columns = [
                    part.column(0).take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * count, n, np.int64)),
                    pa.array(_deviations(numbers, n, sums), pa.int64()).take(pa.array(each)),
                    pa.array(whitened(numbers).reshape(-1)),
                    pa.array(np.tile(explained, rows)),
                    pa.array(np.full(rows * count, identity_error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(run, schema)

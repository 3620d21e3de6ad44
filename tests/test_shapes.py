"""Programs that cut the same shape: moved, turned, mirrored, repeated and slightly moved points."""

import cmath
import itertools
import random

import numpy as np

from planner_rows import frame

from reusekit.operators import shapes


def _program(points):
    return "%\n" + "\n".join(f"N{i}G01X{p.real:.3f}Y{p.imag:.3f}" for i, p in enumerate(points)) + "\nM30"


def _moved(points, angle, shift, rng):
    found = [p * cmath.exp(1j * angle) + shift for p in points]
    rng.shuffle(found)
    return found


def _groups(spark, programs):
    rows = [(i, 100 + i, text) for i, text in enumerate(programs)]
    df = frame(spark, "shape_programs", rows).repartition(4)
    return {r.program_id: (r.points, r.shape_id, r.programs) for r in shapes.same_shape_programs(df).collect()}


def test_moved_and_turned_copies_match_and_mirrored_ones_do_not(spark):
    rng = random.Random(5)
    shape = [complex(rng.uniform(0, 300), rng.uniform(0, 300)) for _ in range(12)]
    row = [complex(25 * i, 0) for i in range(5)]
    programs = [
        _program(_moved(shape, 0, 500 + 500j, rng)),
        _program(_moved(shape, 2.1, 900 + 900j, rng)),
        _program(_moved([p.conjugate() for p in shape], 1.0, 900 + 900j, rng)),
        _program(_moved([1.01 * p for p in shape], 1.0, 900 + 900j, rng)),
        _program(_moved(row, 0.3, 400 + 400j, rng)),
        _program(_moved(row, 4.0, 800 + 800j, rng)),
        _program(_moved([*row, row[1]], 0.3, 400 + 400j, rng)),  # one point is cut twice
        _program(_moved([*row, row[1]], 1.3, 500 + 400j, rng)),
        _program(_moved([*row, row[0]], 1.3, 500 + 400j, rng)),  # another one is
        _program([5 + 5j]),
        None,
        "",
        _program([7 + 7j] * 3),
        _program([90 + 7j] * 3),
        "G01X" + "9" * 400 + "Y1 G01X1Y1",
    ]
    assert _groups(spark, programs) == {
        0: (12, 0, 2), 1: (12, 0, 2), 2: (12, 2, 1), 3: (12, 3, 1), 4: (5, 4, 2), 5: (5, 4, 2),
        6: (6, 6, 2), 7: (6, 6, 2), 8: (6, 8, 1), 12: (3, 12, 2), 13: (3, 12, 2), 14: (2, 14, 1),
    }


def test_many_copies_of_one_shape_and_chains_of_near_ones_stay_together(spark):
    rng = random.Random(6)
    shape = [complex(rng.uniform(0, 200), rng.uniform(0, 200)) for _ in range(8)]
    copies = [_program(_moved(shape, rng.uniform(0, 6), 600 + 600j, rng)) for _ in range(150)]
    # Each link of the chain moves one point by less than a hundredth; its ends lie far apart.
    chain = [[*shape[:-1], shape[-1] + 3 + 0.009 * i] for i in range(40)]
    chained = [_program(_moved(points, rng.uniform(0, 6), 600 + 600j, rng)) for points in chain]
    found = _groups(spark, copies + chained)
    assert {found[i] for i in range(150)} == {(8, 0, 150)}
    assert {found[i] for i in range(150, 190)} == {(8, 150, 40)}


def _closest_by_brute_force(points, others):
    """The least worst distance over all pairings and many angles, with centres laid on each other."""
    angles = np.exp(1j * np.linspace(0, 2 * np.pi, 20001))[:, None]
    found = [np.abs(points * angles - others[list(order)]).max(axis=1).min() for order in itertools.permutations(range(len(points)))]
    return min(found)


def test_shape_distance_agrees_with_trying_all_pairings():
    rng = np.random.default_rng(7)
    for size in (2, 3, 4):
        for error in (0.0, 0.01, 0.2):
            x, y = rng.uniform(0, 40, (2, size))
            points = x + 1j * y
            turned = points * np.exp(1j * rng.uniform(0, 6)) + rng.uniform(-error, error, size) + 5
            a, b = shapes.centred(points.real, points.imag), shapes.centred(turned.real, turned.imag)
            brute = _closest_by_brute_force(a, b)
            if brute <= 0.03:
                assert shapes.shape_distance(a, b) <= shapes.LINKED
            if brute > 0.12:  # laying centres on each other costs at most twice the best distance
                assert shapes.shape_distance(a, b) == np.inf

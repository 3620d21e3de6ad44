"""Similar-item search: the grid join and the substring join against brute force."""

import decimal
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from planner_rows import D, frame
from reusekit.operators import items, similarity, substitutes
from reusekit.session import materialize
from reusekit.sources.tables import Tables

DIMS = "item_code bigint, x decimal(38,6), y decimal(38,6), z decimal(38,6)"


def _frames(spark, probes, probe_dims, fam_cands, cand_dims):
    return (
        spark.createDataFrame(probes, "item_code bigint, family string"),
        spark.createDataFrame(probe_dims, DIMS),
        spark.createDataFrame(fam_cands, "family string, candidate_code bigint"),
        spark.createDataFrame(cand_dims, DIMS),
    )


def _sq(p, c):
    a = sorted(decimal.Decimal(v or 0) for v in p)
    b = sorted(decimal.Decimal(v or 0) for v in c)
    return sum((u - v) * (u - v) for u, v in zip(a, b))


def brute_force(probes, probe_dims, fam_cands, cand_dims, radii, k, exclude_self):
    """Every probe against every candidate of its family, six-permutation-free by sorting."""
    pdim = {r[0]: r[1:] for r in probe_dims}
    cdim = {r[0]: r[1:] for r in cand_dims}
    out = set()
    for code, family in probes:
        if family is None or code not in pdim:
            continue
        pairs = []
        for fam, cand in fam_cands:
            if fam != family or cand not in cdim or (exclude_self and cand == code):
                continue
            sq = _sq(pdim[code], cdim[cand])
            if sq < max(radii) ** 2:
                pairs.append((sq, cand))
        if not pairs:
            continue
        pairs.sort()
        nearest = pairs[0][0]
        radius = next(r for r in sorted(radii) if nearest < r * r)
        for rank, (sq, cand) in enumerate(pairs[:k], start=1):
            if sq < radius * radius:
                out.add((code, cand, rank, radius, round(math.sqrt(sq), 6)))
    return out


def _run(spark, probes, probe_dims, fam_cands, cand_dims, radii, k, exclude_self):
    frames = _frames(spark, probes, probe_dims, fam_cands, cand_dims)
    got = similarity.nearest_candidates(*frames, radii=radii, k=k, exclude_self=exclude_self)
    return {(r.item_code, r.candidate_code, r.rank, r.radius, round(r.distance, 6)) for r in got.collect()}


def test_a_match_in_the_neighbouring_cell_is_found_and_the_boundary_is_strict(spark):
    probes = [(1, "F")]
    pdims = [(1, D(10), D(20), D(30))]
    cands = [("F", 2), ("F", 3)]
    cdims = [(2, D(10), D(20), D(31)), (3, D("29.5"), D(10), D(20))]
    assert _run(spark, probes, pdims, cands, cdims, (1,), 10, False) == {(1, 3, 1, 1, 0.5)}


def test_widening_stops_at_the_first_radius_that_finds_something(spark):
    probes = [(1, "F"), (5, "F")]
    pdims = [(1, D(0), D(0), D(0)), (5, D(500), D(0), D(0))]
    cands = [("F", 1), ("F", 2), ("F", 5), ("F", 6)]
    cdims = [(1, D(0), D(0), D(0)), (2, D(21), D(0), D(0)), (5, D(500), D(0), D(0)), (6, D(601), D(0), D(0))]
    got = _run(spark, probes, pdims, cands, cdims, (1, 21, 41, 61, 81, 101), 10, True)
    assert got == {(1, 2, 1, 41, 21.0)}


def test_the_cap_applies_before_stock_is_looked_at(spark):
    probes = [(1, "F")]
    pdims = [(1, D(100), D(100), D(100))]
    cands = [("F", c) for c in range(10, 21)]
    cdims = [(c, D(100), D(100), D("100.01") + D(c) / 10000) for c in range(10, 21)]
    frames = _frames(spark, probes, pdims, cands, cdims)
    similar = similarity.nearest_candidates(*frames, radii=(1,), k=10)
    assert similar.count() == 10
    first = spark.createDataFrame(
        [(20, None, None, 1, D(5))], "item_code bigint, variant_id bigint, variant_desc string, planning_id bigint, net decimal(38,4)"
    )
    assert substitutes.pick_substitute(similar, first).count() == 0


def test_many_items_of_one_standard_size_still_give_k_nearest(spark):
    probes = [(1, "F")]
    pdims = [(1, D(10), D(10), D(10))]
    cands = [("F", c) for c in range(2, 300)]
    cdims = [(c, D(10), D(10), D(10)) for c in range(2, 300)]
    got = _run(spark, probes, pdims, cands, cdims, (1,), 10, False)
    assert sorted(c for _, c, _, _, _ in got) == list(range(2, 12))


coords = st.one_of(st.none(), st.integers(0, 40).map(lambda n: decimal.Decimal(n) / 2))
triples = st.tuples(coords, coords, coords)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    points=st.lists(st.tuples(st.sampled_from(["A", "B"]), triples), min_size=1, max_size=25),
    radii=st.sampled_from([(1,), (2,), (1, 3, 5), (4, 9)]),
    k=st.integers(1, 4),
    exclude_self=st.booleans(),
)
def test_grid_search_equals_brute_force(spark, points, radii, k, exclude_self):
    dims = [(i, *p) for i, (_, p) in enumerate(points, start=1)]
    probes = [(i, fam) for i, (fam, _) in enumerate(points, start=1) if i % 2 == 1]
    fam_cands = [(fam, i) for i, (fam, _) in enumerate(points, start=1)]
    expected = brute_force(probes, dims, fam_cands, dims, radii, k, exclude_self)
    assert _run(spark, probes, dims, fam_cands, dims, radii, k, exclude_self) == expected


texts = st.text(alphabet="AB C", min_size=0, max_size=8)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(fragments=st.lists(texts, min_size=1, max_size=6), descriptions=st.lists(texts, min_size=1, max_size=12))
def test_substring_join_equals_brute_force(spark, fragments, descriptions):
    frags = spark.createDataFrame([(f,) for f in set(fragments)], "family string")
    docs = spark.createDataFrame(list(enumerate(descriptions)), "candidate_code bigint, description string")
    got = {(r.family, r.candidate_code) for r in similarity.contains_join(frags, docs, "family", "description", "candidate_code").collect()}
    expected = {(f, i) for f in set(fragments) if f for i, d in enumerate(descriptions) if f in d}
    assert got == expected


def _inner_joins(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.strip(" :+-*(0123456789)").split()[0] for line in plan.splitlines() if "Join " in line and "Inner" in line]


def test_small_files_do_not_make_spark_broadcast_what_grows_from_them(spark):
    texts = materialize(spark.range(500).selectExpr("id AS item_code", "concat('SIDE PANEL ', id) AS description"))
    found = similarity.contains_join(spark.createDataFrame([("SIDE PANEL",)], "family string"), texts, "family", "description", "item_code")
    assert _inner_joins(found) == ["SortMergeJoin", "SortMergeJoin"]

    size = "CAST(1 AS decimal(38,6))"
    points = [
        materialize(spark.range(50).selectExpr("id", "'SIDE PANEL' AS family", *[f"{size} AS {side}{axis}" for axis in "abc"]))
        for side in "pc"
    ]
    assert _inner_joins(similarity._within(*points, 1)) == ["SortMergeJoin"]


def test_item_variants_are_not_gathered_on_the_driver(spark):
    stored = {name: materialize(frame(spark, name, [])) for name in ("item_master", "item_variants")}
    plan = items.item_variant_rows(Tables(spark, "/nonexistent-table-folder", stored))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_family_match_is_literal_and_anywhere_in_the_text(spark):
    frags = spark.createDataFrame([("SIDE PANEL",), ("50%",), ("A_B",)], "family string")
    docs = spark.createDataFrame(
        [(1, "KIT INSIDE PANELS"), (2, "SIDE  PANEL"), (3, "FITA 50% OFF"), (4, "FITA 500"), (5, "AXB"), (6, "A_B")],
        "candidate_code bigint, description string",
    )
    got = {(r.family, r.candidate_code) for r in similarity.contains_join(frags, docs, "family", "description", "candidate_code").collect()}
    assert got == {("SIDE PANEL", 1), ("50%", 3), ("A_B", 6)}

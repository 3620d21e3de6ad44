"""Similar-item search: same family, nearly the same three measures in any orientation.

The search never compares every probe with every item:

* Family membership is a substring test (a candidate's description contains the
  probe's family anywhere). It is evaluated as an equi-join on the family's
  rarest character trigram against an index of candidate trigrams, then verified
  with a literal `contains`. Nothing is broadcast whose size grows with the data.
* Within a family, sorted measure triples are put in grid cells of side `radius`;
  each probe looks only at its 27 neighbouring cells, and no match is lost because
  no axis of a match differs by `radius` or more.
* Standard sizes make hot cells. Only the k+1 lowest codes per (family, exact
  triple) can ever be among a probe's k nearest, so the rest are dropped before
  the join; Spark applies that per-group limit partially before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reusekit import params
from reusekit.functions.geometry import (
    EXACT,
    distance_from_squared,
    grid_cell,
    sorted_axes,
    squared_distance,
)
from reusekit.functions.text import family_key
from reusekit.session import materialize
from reusekit.sources.tables import Tables

GRAM = 3


def active_codes(t: Tables) -> DataFrame:
    """Item codes with an active row, with the description of their lowest active row."""
    return (
        t.item_master.where(F.col("status") == 1)
        .groupBy("item_code")
        .agg(F.min_by("description", "company_item_id").alias("description"))
    )


def family_descriptions(t: Tables) -> DataFrame:
    """Each distinct description with its family key (NULL for blank text)."""
    return t.item_master.select("description").distinct().select("description", family_key(F.col("description")).alias("family"))


def _grams(text_col: str, n: int):
    """All substrings of length n of a text column (characters, not bytes)."""
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(F.col(text_col)) - n + 1, F.lit(0))),
        lambda i: F.substring(F.col(text_col), i, n),
    )


def contains_join(fragments: DataFrame, texts: DataFrame, fragment_col: str, text_col: str, id_col: str) -> DataFrame:
    """Pairs (fragment row, text row) where the text contains the fragment literally.

    Each fragment is keyed by its rarest trigram among the texts (or by itself when
    shorter than three characters); an index holds the distinct grams of each text
    beside its id. The equi-join on that key finds a superset of the true pairs. Only
    those fetch their text, which `contains` then verifies, so the result is exact and
    no side is broadcast or crossed. Pairs repeat if ids do.

    The joins are told to merge: Spark judges the index by the size of the texts' files,
    which is a small part of its own, and would gather it on the driver to broadcast it.
    """
    index = texts.select(
        id_col,
        F.explode(
            F.array_distinct(
                F.concat(*[_grams(text_col, n) for n in range(1, GRAM + 1)])
            )
        ).alias("_gram"),
    ).where(F.col("_gram") != "")
    frequency = index.where(F.length("_gram") == GRAM).groupBy("_gram").agg(F.count(F.lit(1)).alias("_freq"))
    frag = fragments.where(F.col(fragment_col).isNotNull() & (F.length(fragment_col) > 0))
    long_frags = frag.where(F.length(fragment_col) >= GRAM)
    short_frags = frag.where(F.length(fragment_col) < GRAM).withColumn("_gram", F.col(fragment_col))
    frag_grams = long_frags.select("*", F.explode(F.array_distinct(_grams(fragment_col, GRAM))).alias("_gram"))
    # A trigram no text has means the fragment matches nothing; it keeps frequency 0.
    rarest = F.min_by("_gram", F.struct(F.coalesce("_freq", F.lit(0)), F.col("_gram"))).alias("_gram")
    keyed = frag_grams.join(frequency, "_gram", "left").groupBy(*frag.columns).agg(rarest)
    found = keyed.unionByName(short_frags).join(index.hint("merge"), "_gram", "inner").drop("_gram")
    return found.join(texts.hint("merge"), id_col, "inner").where(F.col(text_col).contains(F.col(fragment_col)))


def unmet_probes(t: Tables, unmet: DataFrame) -> DataFrame:
    """Distinct active item codes of unmet demand, with their family."""
    codes = unmet.select("item_code").distinct()
    return (
        active_codes(t)
        .join(codes, "item_code", "left_semi")
        .select("item_code", family_key(F.col("description")).alias("family"))
    )


def family_candidates(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each probe family paired with the candidates whose description contains it anywhere.

    'SIDE PANEL' matches 'KIT INSIDE PANELS': the test is a literal, case-sensitive
    substring test, not a prefix test.
    """
    families = probes.select("family").where(F.col("family").isNotNull()).distinct()
    cands = candidates.select(F.col("item_code").alias("candidate_code"), "description").where(
        F.col("description").isNotNull()
    )
    return contains_join(families, cands, "family", "description", "candidate_code").select("family", "candidate_code").distinct()


def _candidate_points(pairs: DataFrame, cand_dims: DataFrame) -> DataFrame:
    dims = cand_dims.select(F.col("item_code").alias("candidate_code"), "x", "y", "z")
    a = sorted_axes(F.col("x"), F.col("y"), F.col("z"))
    return pairs.join(dims, "candidate_code", "inner").select(
        "family", "candidate_code", "x", "y", "z", a[0].alias("ca"), a[1].alias("cb"), a[2].alias("cc")
    )


def _probe_points(probes: DataFrame, probe_dims: DataFrame) -> DataFrame:
    a = sorted_axes(F.col("px"), F.col("py"), F.col("pz"))
    dims = probe_dims.select("item_code", F.col("x").alias("px"), F.col("y").alias("py"), F.col("z").alias("pz"))
    return probes.where(F.col("family").isNotNull()).join(dims, "item_code", "inner").select(
        "item_code", "family", a[0].alias("pa"), a[1].alias("pb"), a[2].alias("pc")
    )


def _within(probes: DataFrame, cands: DataFrame, radius: int) -> DataFrame:
    """Pairs of a probe and a candidate of its family strictly closer than `radius`, with squared distance `sq`."""
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    cells = cands
    near = probes.withColumn("dx", F.explode(offsets)).withColumn("dy", F.explode(offsets)).withColumn("dz", F.explode(offsets))
    for axis, grid in zip("abc", "xyz"):
        cells = cells.withColumn(f"g{grid}", grid_cell(F.col(f"c{axis}"), radius))
        near = near.withColumn(f"g{grid}", grid_cell(F.col(f"p{axis}"), radius) + F.col(f"d{grid}"))
    sq = squared_distance([F.col("pa"), F.col("pb"), F.col("pc")], [F.col("ca"), F.col("cb"), F.col("cc")])
    # Merged, as `near` holds 27 times the rows that Spark takes it for and is too much to broadcast.
    pairs = near.drop("dx", "dy", "dz").hint("merge").join(cells, ["family", "gx", "gy", "gz"], "inner").withColumn("sq", sq)
    return pairs.where(F.col("sq") < F.lit(radius * radius).cast(EXACT))


def nearest_candidates(
    probes: DataFrame,
    probe_dims: DataFrame,
    fam_cands: DataFrame,
    cand_dims: DataFrame,
    radii: Sequence[int] = (params.RADIUS,),
    k: int = params.K,
    exclude_self: bool = False,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Up to k nearest candidates per probe at the first radius in `radii` that finds any.

    With one radius this is the plain capped search. With several, each is tried only
    for the probes that no smaller one served. A pair qualifies when its distance is
    strictly below the radius. Ranking is by distance, then code. Pairs in `excluded`
    (item_code, sub_item_code) are never made.
    """
    radii = sorted(radii)
    spare = int(exclude_self)  # candidates that a probe may have to pass over
    if excluded is not None:
        excluded = excluded.select("item_code", F.col("sub_item_code").alias("candidate_code")).distinct()
        spare += excluded.groupBy("item_code").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    lowest_codes = Window.partitionBy("family", "ca", "cb", "cc").orderBy(F.col("candidate_code").asc())
    cands = (
        _candidate_points(fam_cands, cand_dims)
        .withColumn("_rn", F.row_number().over(lowest_codes))
        .where(F.col("_rn") <= k + spare)
        .drop("_rn")
    )
    left = _probe_points(probes, probe_dims)
    if len(radii) > 1:
        cands, left = materialize(cands, "candidate-points"), materialize(left, "probe-points")
    by_distance = Window.partitionBy("item_code").orderBy(F.col("sq").asc(), F.col("candidate_code").asc())
    found = []
    for radius in radii:
        pairs = _within(left, cands, radius)
        if exclude_self:
            pairs = pairs.where(F.col("candidate_code") != F.col("item_code"))
        if excluded is not None:
            pairs = pairs.join(excluded, ["item_code", "candidate_code"], "left_anti")
        ranked = pairs.withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= k).select(
            "item_code", "candidate_code", "x", "y", "z",
            distance_from_squared(F.col("sq")).alias("distance"),
            F.col("rank").cast("int").alias("rank"),
            F.lit(radius).alias("radius"),
        )
        if radius != radii[-1]:
            ranked = materialize(ranked, "nearest")
            left = left.join(ranked.where(F.col("rank") == 1), "item_code", "left_anti")
        found.append(ranked)
    return reduce(DataFrame.unionByName, found)


def similar_lists(similar: DataFrame) -> DataFrame:
    """Each probe's candidate codes as one list ordered by rank (at most k per probe)."""
    return similar.groupBy("item_code").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "candidate_code"))), lambda s: s.getField("candidate_code")
        ).alias("candidates")
    )


def family_catalog(t: Tables) -> DataFrame:
    """Size of each family among active items, and how many active items contain it.

    Huge `contained_in` counts mark families that make the similarity search costly.
    """
    active = t.item_master.where(F.col("status") == 1).select("item_code", "description")
    with_family = active.withColumn("family", family_key(F.col("description"))).where(F.col("family").isNotNull())
    sizes = with_family.groupBy("family").agg(F.countDistinct("item_code").alias("items"))
    texts = active.where(F.col("description").isNotNull()).select("item_code", "description").distinct()
    contained = (
        contains_join(sizes.select("family"), texts, "family", "description", "item_code")
        .groupBy("family")
        .agg(F.countDistinct("item_code").alias("contained_in"))
    )
    return sizes.join(contained, "family", "left").select(
        "family", "items", F.coalesce("contained_in", F.lit(0)).cast("bigint").alias("contained_in")
    )


FAMILY_SQL_EXPR = (
    "CASE WHEN len(regexp_extract_all({d}, '\\S+')) > 0 "
    "THEN array_to_string(list_slice(regexp_extract_all({d}, '\\S+'), 1, 2), ' ') END"
)

FAMILY_KEY_SQL = (
    "SELECT description, " + FAMILY_SQL_EXPR.format(d="description") + " AS family "
    "FROM (SELECT DISTINCT description FROM item_master)"
)

FAMILY_CATALOG_SQL = """
WITH a AS (
  SELECT item_code, description, """ + FAMILY_SQL_EXPR.format(d="description") + """ AS family
  FROM item_master WHERE status = 1),
f AS (SELECT family, count(DISTINCT item_code) AS items FROM a WHERE family IS NOT NULL GROUP BY family)
SELECT f.family, f.items,
  (SELECT count(DISTINCT a.item_code) FROM a WHERE strpos(a.description, f.family) > 0) AS contained_in
FROM f
"""


def similarity_cte(first_surplus_cte: str, demand_cte: str, probe_dims_cte: str, cand_dims_cte: str) -> str:
    """Plain SQL of the whole similarity search: six permutations, no grid, no trimming."""
    six = []
    for perm in ((0, 1, 2), (0, 2, 1), (1, 0, 2), (1, 2, 0), (2, 0, 1), (2, 1, 0)):
        p = ["px", "py", "pz"]
        terms = [f"(coalesce(c.{a}, 0) - {p[i]}) * (coalesce(c.{a}, 0) - {p[i]})" for a, i in zip("xyz", perm)]
        six.append(" + ".join(terms))
    least = "least(" + ", ".join(six) + ")"
    return first_surplus_cte.strip().removeprefix("WITH") + "," + demand_cte + "," + probe_dims_cte + "," + cand_dims_cte + """,
unmet AS (
  SELECT * FROM component_demand
  WHERE item_code NOT IN (SELECT item_code FROM position WHERE net > 0)),
active_desc AS (
  SELECT item_code, description FROM (
    SELECT item_code, description, row_number() OVER (PARTITION BY item_code ORDER BY company_item_id) AS rn
    FROM item_master WHERE status = 1) WHERE rn = 1),
probes AS (
  SELECT a.item_code, """ + FAMILY_SQL_EXPR.format(d="a.description") + """ AS family
  FROM active_desc a WHERE a.item_code IN (SELECT item_code FROM unmet)),
family_candidates AS (
  SELECT DISTINCT f.family, c.item_code AS candidate_code
  FROM (SELECT DISTINCT family FROM probes WHERE family IS NOT NULL) f
  JOIN candidates c ON strpos(c.description, f.family) > 0),
pair_sq AS (
  SELECT p.item_code, fc.candidate_code, c.x, c.y, c.z, """ + least + """ AS sq
  FROM probes p
  JOIN (SELECT item_code, x AS px, y AS py, z AS pz FROM item_dimensions) d ON d.item_code = p.item_code
  JOIN family_candidates fc ON fc.family = p.family
  JOIN candidate_dimensions c ON c.item_code = fc.candidate_code),
similar_items AS (
  SELECT * FROM (
    SELECT item_code, candidate_code, x, y, z, sqrt(CAST(sq AS DOUBLE)) AS distance,
           CAST(row_number() OVER (PARTITION BY item_code ORDER BY sq, candidate_code) AS INTEGER) AS rank,
           1 AS radius
    FROM pair_sq WHERE sq < 1)
  WHERE rank <= 10),
widening_pairs AS (
  SELECT *, min(sq) OVER (PARTITION BY item_code) AS nearest
  FROM pair_sq WHERE candidate_code <> item_code AND sq < 101 * 101),
similar_items_widening AS (
  SELECT item_code, candidate_code, x, y, z, distance, rank, radius FROM (
    SELECT item_code, candidate_code, x, y, z, sqrt(CAST(sq AS DOUBLE)) AS distance, sq,
           CAST(row_number() OVER (PARTITION BY item_code ORDER BY sq, candidate_code) AS INTEGER) AS rank,
           CAST(CASE WHEN nearest < 1 THEN 1 WHEN nearest < 441 THEN 21 WHEN nearest < 1681 THEN 41
                     WHEN nearest < 3721 THEN 61 WHEN nearest < 6561 THEN 81 ELSE 101 END AS INTEGER) AS radius
    FROM widening_pairs)
  WHERE rank <= 10 AND sq < radius * radius),
pick_substitute AS (
  SELECT item_code, sub_item_code, distance, sub_variant_id, sub_variant_desc, sub_net FROM (
    SELECT s.item_code, s.candidate_code AS sub_item_code, s.distance, f.variant_id AS sub_variant_id,
           f.variant_desc AS sub_variant_desc, CAST(f.net AS DECIMAL(38,4)) AS sub_net,
           row_number() OVER (PARTITION BY s.item_code ORDER BY s.rank) AS rn
    FROM similar_items s JOIN first_surplus f ON f.item_code = s.candidate_code)
  WHERE rn = 1)
"""

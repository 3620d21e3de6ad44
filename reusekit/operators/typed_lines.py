"""Item descriptions that were meant by lines typed by hand, typing errors included.

Two texts within two errors share one of three parts: cut a description into three, and at
least one part stands unchanged in the typed line, moved by two characters at most. So
lines and descriptions are joined on equal parts at nearly equal places, and the distance
is measured for those pairs only. Long notes have as few parts as short names.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reusekit.sources.tables import Tables

MOST_ERRORS = 2


@F.pandas_udf(StringType())
def clean_text(texts: pd.Series) -> pd.Series:
    """Lower case without accents, with one blank for each run of white space and none at the ends."""

    def clean(text: str | None) -> str | None:
        if text is None:
            return None
        letters = (c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
        return " ".join("".join(letters).lower().split())

    return texts.map(clean, na_action="ignore")


def item_names(t: Tables) -> DataFrame:
    """Each distinct clean description that is not empty, with the number of item rows that have it."""
    described = t.item_master.groupBy("description").agg(F.count(F.lit(1)).alias("items"))
    return (
        described.select(clean_text("description").alias("name"), "items")
        .where(F.col("name") != "")
        .groupBy("name")
        .agg(F.sum("items").alias("items"))
    )


def _part(text: Column, length: Column, number: int, parts: int) -> tuple[Column, Column]:
    """Where a part of a text of this length begins (from 0), and how long it is."""
    begin = F.floor(length * number / parts).cast("int")
    return begin, F.floor(length * (number + 1) / parts).cast("int") - begin


def _typed_parts(most: int) -> Column:
    """For each length a meant name can have, the stretches of the typed line that may be one of its parts."""
    typed_length = F.length("typed")
    found = []
    for difference in range(-most, most + 1):
        length = typed_length + difference
        for number in range(most + 1):
            begin, size = _part(F.col("typed"), length, number, most + 1)
            for shift in range(-most, most + 1):
                at = begin + shift
                fits = (length > 0) & (at >= 0) & (at + size <= typed_length)
                found.append(
                    F.when(fits, F.struct(length.alias("length"), F.lit(number).alias("number"), F.substring("typed", at + 1, size).alias("part")))
                )
    return F.array_distinct(F.array_compact(F.array(*found)))


def typed_line_matches(typed: DataFrame, names: DataFrame, most_errors: int = MOST_ERRORS) -> DataFrame:
    """Every pair of a typed line and a name at most `most_errors` insertions, deletions and replacements apart.

    `typed` has typed_id and typed, `names` name and items. Returns typed_id, typed, name,
    items, distance, and whether no name is `nearest` to the line than this one. Null
    matches nothing.
    """
    length = F.length("name")
    parts = []
    for number in range(most_errors + 1):
        begin, size = _part(F.col("name"), length, number, most_errors + 1)
        parts.append(F.struct(length.alias("length"), F.lit(number).alias("number"), F.substring("name", begin + 1, size).alias("part")))
    index = names.select("name", F.explode(F.array(*parts)).alias("key"))
    # Equal lines are looked up once.
    lines = typed.where(F.col("typed").isNotNull()).select("typed").distinct()
    pairs = lines.select("typed", F.explode(_typed_parts(most_errors)).alias("key")).join(index, "key").select("typed", "name")
    distance = F.levenshtein("typed", "name", most_errors)
    near = pairs.withColumn("distance", distance).where(F.col("distance") >= 0).distinct()
    least = near.groupBy("typed").agg(F.min("distance").alias("_least"))
    return (
        typed.join(near, "typed").join(least, "typed").join(names, "name")
        .select("typed_id", "typed", "name", "items", "distance", (F.col("distance") == F.col("_least")).alias("nearest"))
    )

"""Reject texts whose statistics are far from those of their language and source.

Simple counts come first: words, symbols, repeated lines and repeated word triples. A
text fails outright if it is very short or mostly repetition. The others are judged
by a minimum covariance determinant estimate: for each language and source, centre
and covariance are those of the most concentrated part of its texts, found by
repeatedly keeping the closest COVERAGE of them, so junk cannot hide by moving the
average. A text is rejected if its Mahalanobis distance from that centre is too large.
Where a language and source have too few texts to tell what is normal, theirs are held
against all texts of the language, and where those are also few, against all texts.

Everything is DataFrame functions. The counts of a text are made in its own row;
after that only numbers are grouped, with sums and sketches that combine before the
shuffle, so one huge source is no burden to a single task.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reusekit.session import materialize

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 0.5
WINDOW = 3

COVERAGE = 0.75
STEPS = 4
# Groups of fewer texts are too small to tell what is normal; a wider group is used for theirs.
MIN_GROUP = 25
# Squared distance beyond which a text is rejected, in units of the group's own spread.
MAX_DISTANCE = 60.0
# Least standard deviation of each statistic: smaller differences are never odd.
STATISTICS = {"word_length": 0.05, "symbols": 0.15, "repeats": 0.1, "lines": 0.25}
# Bits that hold a position beside a hash; longer texts take as many as any array can need.
_POSITION_BITS, _MOST_POSITION_BITS = 24, 31


def _repeated(keys: Column, bits: Column) -> Column:
    """Positions, from the low `bits`, of sorted keys whose other bits equal a neighbour's."""

    def twin(key: Column, other: Column) -> Column:
        return F.coalesce(F.call_function("shiftrightunsigned", key.bitwiseXOR(other), bits) == 0, F.lit(False))

    low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
    pairs = F.filter(keys, lambda key, i: twin(key, F.get(keys, i - 1)) | twin(key, F.get(keys, i + 1)))
    return F.transform(pairs, lambda key: key.bitwiseAND(low).cast("int"))


def text_counts(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and what is counted in each text; a null text has no words or lines.

    Word triples are compared by hash: first by its high bits, then, for those that seem
    to repeat, by the rest.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        "doc_id",
        "lang",
        "source",
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.array_remove(F.split(text, SPACE, -1), "").alias("words"),
    )
    hashed = counted.select(
        "doc_id",
        "lang",
        "source",
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    last = F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0))
    triples = hashed.withColumn(
        "triples",
        F.transform(
            F.slice("hashes", F.lit(1), last),
            lambda first, i: F.xxhash64(first, F.get("hashes", i + 1), F.get("hashes", i + 2)),
        ),
    ).drop("hashes").withColumn(
        "bits", F.when(F.size("triples") < 1 << _POSITION_BITS, _POSITION_BITS).otherwise(_MOST_POSITION_BITS)
    )
    bits = F.col("bits")
    low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
    keys = F.transform("triples", lambda h, i: h.bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long")))
    likely = triples.withColumn("keys", F.sort_array(keys)).withColumn("likely", _repeated(F.col("keys"), bits)).drop("keys")
    rest = F.transform(
        "likely", lambda i: F.call_function("shiftleft", F.get("triples", i), bits).bitwiseOR(i.cast("long"))
    )
    sure = likely.withColumn("keys", F.sort_array(rest)).drop("triples", "likely")
    placed = sure.withColumn("at", F.sort_array(_repeated(F.col("keys"), bits))).drop("keys", "bits")
    # Each window adds the words up to the next one's first word.
    reach = F.transform("at", lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get("at", k + 1) - i, F.lit(WINDOW))))
    repeated = F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n)
    return placed.withColumn("n_repeat_words", repeated).drop("at")


def statistics(counts: DataFrame) -> DataFrame:
    """The counts, whether a text fails by them alone, and the transformed statistics of the others."""
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    shares = {
        "word_length": F.log(F.col("word_chars") / F.col("n_words")),
        "symbols": F.log1p(100 * F.col("n_symbols") / F.col("word_chars")),
        "repeats": F.asin(F.sqrt(F.col("n_repeat_words") / F.col("n_words"))),
        "lines": F.log1p(F.col("n_dup_lines")),
    }
    return counts.withColumn("base_failed", failed).withColumns(
        {name: F.when(~F.col("base_failed"), value) for name, value in shares.items()}
    )


def _groups() -> list[Column]:
    """The groups of a text, narrowest first: its language and source, its language, all texts.

    Null is a language or source like any other.
    """
    return [
        F.struct(
            F.lit(level).alias("level"),
            F.when(F.lit(level < 2), F.col("lang")).alias("lang"),
            F.when(F.lit(level < 1), F.col("source")).alias("source"),
        )
        for level in range(3)
    ]


def _comparable(group: Column) -> Column:
    """Word length within a language; it says nothing across languages, so there it is the same for all."""
    return F.when(group["level"] < 2, F.col("word_length")).otherwise(F.lit(0.0))


def _distance() -> Column:
    """Squared Mahalanobis distance, from a group's centre and the Cholesky factor of its covariance."""
    solved: list[Column] = []
    for i, name in enumerate(STATISTICS):
        rest = F.col(name) - F.col(f"mean_{i}")
        for j, value in enumerate(solved):
            rest = rest - F.col(f"factor_{i}_{j}") * value
        solved.append(rest / F.col(f"factor_{i}_{i}"))
    return sum((value * value for value in solved[1:]), solved[0] * solved[0])


def _estimates(rows: DataFrame) -> DataFrame:
    """Centre and Cholesky factor of the covariance of each group."""
    names = list(STATISTICS)
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    found = rows.groupBy("group").agg(
        *(F.avg(name).alias(f"mean_{i}") for i, name in enumerate(names)),
        *(F.covar_pop(names[i], names[j]).alias(f"cov_{j}_{i}") for i, j in pairs),
    )
    for i, least in enumerate(STATISTICS.values()):
        for j in range(i + 1):
            rest = F.col(f"cov_{i}_{j}") + (F.lit(least**2) if i == j else F.lit(0.0))
            for k in range(j):
                rest = rest - F.col(f"factor_{i}_{k}") * F.col(f"factor_{j}_{k}")
            value = F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"factor_{j}_{j}")
            found = found.withColumn(f"factor_{i}_{j}", value)
    return found.drop(*(f"cov_{j}_{i}" for i, j in pairs))


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Per group of MIN_GROUP texts or more, centre and covariance of the most concentrated COVERAGE of them.

    The search starts from the texts nearest to the median of every statistic.
    `spread` is the distance that covers half of the texts, against which others are held.
    """
    judged = (
        rows.where(~F.col("base_failed"))
        .select(F.explode(F.array(*_groups())).alias("group"), *STATISTICS)
        .withColumn("word_length", _comparable(F.col("group")))
    )
    medians = judged.groupBy("group").agg(
        F.count(F.lit(1)).alias("size"),
        *(F.percentile_approx(name, 0.5, 1000).alias(f"median_{name}") for name in STATISTICS),
    )
    medians = materialize(medians.where(F.col("size") >= MIN_GROUP), "medians")
    offsets = [F.abs(F.col(name) - F.col(f"median_{name}")) / least for name, least in STATISTICS.items()]
    measured = judged.join(medians.drop("size"), "group").withColumn("distance", F.greatest(*offsets))
    # What is joined to the texts is stored first, so that Spark knows how small it is and need not move all
    # texts of a source to one task.
    for step in range(STEPS + 1):
        measured = measured.select("group", *STATISTICS, "distance")
        limits = measured.groupBy("group").agg(F.percentile_approx("distance", [0.5, COVERAGE], 1000).alias("limits"))
        limits = materialize(limits, "limits")
        if step == STEPS:
            spread = limits.select("group", F.col("limits")[0].alias("spread"))
            return materialize(estimates.join(spread, "group"), "robust-estimates")
        near = measured.join(limits, "group").where(F.col("distance") <= F.col("limits")[1])
        estimates = materialize(_estimates(near), "estimates")
        measured = judged.join(estimates, "group").withColumn("distance", _distance())


def _with_own_group(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Rows with `group`, the narrowest of their groups that has an estimate, or else that of all texts."""
    *narrow, everything = _groups()
    own = []
    for level, group in enumerate(narrow):
        known = estimates.where(F.col("group.level") == level).select(F.col("group").alias(f"group_{level}"))
        rows = rows.join(known, group == F.col(f"group_{level}"), "left")
        own.append(f"group_{level}")
    return rows.withColumn("group", F.coalesce(*own, everything)).drop(*own)


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Counts and verdict per document: it is kept unless it fails by its counts or is an outlier.

    `distance` is null where it was not measured: for texts that fail by their counts,
    and if fewer than MIN_GROUP texts in all pass them, as then nothing is normal.
    """
    rows = materialize(statistics(text_counts(docs)), "text-statistics")
    estimates = robust_estimates(rows)
    # Half of the texts of a normal group lie within 3.36, the median for four statistics.
    spread = F.greatest(F.col("spread") / 3.36, F.lit(1.0))
    grouped = _with_own_group(rows, estimates).withColumn("word_length", _comparable(F.col("group")))
    judged = grouped.join(estimates, "group", "left").withColumn("distance", _distance() / spread)
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= MAX_DISTANCE, F.lit(True))).alias("kept"),
        "distance",
    )

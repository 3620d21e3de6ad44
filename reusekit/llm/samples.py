"""Labelled samples of bounded size for fitting a model on one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reusekit.session import materialize

SAMPLE_BYTES = 64 << 20


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold from 0 to folds - 1: CRC-32 of the id as text; a null id counts as empty text."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(folds)).cast("int")


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, usable: Column, per_class: int, most_bytes: int = SAMPLE_BYTES
) -> list[tuple[str, int]]:
    """Texts and labels of at most `per_class` usable documents for each of label 0 and 1.

    The ids are chosen first, by a hash, so only the chosen texts are ever moved. Texts
    that would bring the sample over `most_bytes` are passed over. Rows with a null id,
    text or label are left out; an id that repeats counts once, with its first text in
    order, and so does a label, once for each value.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & usable).select("doc_id", label)
    chosen = []
    for value in (0, 1):
        of_class = known.where(F.col(label) == value).select("doc_id").distinct()
        chosen += of_class.orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class).select("doc_id", F.lit(value)).collect()
    if not chosen:
        return []
    schema = "doc_id {}, label int".format(labels.schema["doc_id"].dataType.simpleString())
    wanted = docs.sparkSession.createDataFrame(chosen, schema)
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(wanted), "doc_id")
    one_each = materialize(texts.groupBy("doc_id", "label").agg(F.min("text").alias("text")), "sample")
    at = F.xxhash64("doc_id").alias("at")
    sizes = one_each.select("doc_id", "label", at, F.octet_length("text").alias("bytes")).collect()
    fitting, room = [], most_bytes
    for row in sorted(sizes, key=lambda row: (row.at, row.label)):
        if row.bytes <= room:
            fitting.append((row.doc_id, row.label))
            room -= row.bytes
    if not fitting:
        return []
    kept = one_each.join(F.broadcast(docs.sparkSession.createDataFrame(fitting, schema)), ["doc_id", "label"])
    rows = kept.select("text", "label", at).collect()
    return [(row["text"], row["label"]) for row in sorted(rows, key=lambda row: (row["at"], row["label"]))]

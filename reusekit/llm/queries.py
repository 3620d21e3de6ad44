"""Corpus jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reusekit.llm import byte_bpe, chunk_bpe, collocations, decontamination, interpolated_lm, quality_svm
from reusekit.llm import secret_scan, simhash_dedup, url_filter, warc, whitening
from reusekit.llm import quality_outliers as outliers
from reusekit.llm import toxicity as toxic

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_FILE = "word_bpe_49k.json"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def rank_path() -> str:
    """The rank file of the multilingual byte-level vocabulary, in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts, a digest and all spans."""
    return secret_scan.secret_report(_table(spark, tables_dir, "documents"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    return byte_bpe.token_digests(_table(spark, tables_dir, "documents"), rank_path())


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, and where."""
    return decontamination.find_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_dedup.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxic.score_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality_svm.score_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def quality_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the counts and are normal for their language and source."""
    return outliers.quality_verdicts(_table(spark, tables_dir, "documents"))


def warc_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back."""
    return warc.round_trip(_table(spark, tables_dir, "pages"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document, by words alone and by the interpolated model."""
    return interpolated_lm.score_documents(_table(spark, tables_dir, "documents"))


def phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on its main components, scaled to unit variance."""
    return whitening.whiten(_table(spark, tables_dir, "embeddings"))


def word_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded with the word vocabulary, shared chunks once, and decoded again, as digests."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE)
    return chunk_bpe.token_digests(_table(spark, tables_dir, "documents"), path)

"""Queries that apply the operators to a data directory, each returning a report with one row per document.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) and
``benchmark`` (item_id, text), each as ``<name>.parquet``. Long outputs are reported as SHA-256 digests.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    bpe,
    decontamination,
    divergence,
    jaccard,
    licenses,
    quality,
    toxicity,
)
from tillroll.llm.training import is_held_out
from tillroll.sources.dataset import table_path

WORD_VOCABULARY = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.7


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read(spark, data_dir, "labels").filter(~is_held_out(F.col("doc_id")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items matched."""
    docs = read(spark, data_dir, "documents")
    benchmark_df = read(spark, data_dir, "benchmark")
    hits_df = decontamination.with_benchmark_hits(docs, benchmark_df)
    return hits_df.select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which documents pass the quality rules on length, repetition and divergence from their language."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    checked_df = divergence.with_quality_rules(read(spark, data_dir, "documents"))
    return checked_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "char_distance", "word_distance"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training labels."""
    docs = read(spark, data_dir, "documents")
    model = toxicity.train_toxicity_model(docs, training_labels(spark, data_dir))
    return _select_predictions(toxicity.with_toxicity(docs, model), TOXICITY_THRESHOLD)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""

    @F.arrow_udf("string")
    def ids_sha256(token_ids: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in token_ids
            ]
        )

    vocabulary = bpe.Vocabulary(bpe.get_tokenizer_path(WORD_VOCABULARY))
    return bpe.decode(
        bpe.encode(read(spark, data_dir, "documents"), vocabulary), vocabulary
    ).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        ids_sha256("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster at 85% Jaccard similarity of four-word shingles."""
    return jaccard.cluster_near_duplicates(
        read(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence family mentions, licence notices and highest notice score."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return licenses.scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _array_size("mentions").alias("n_base"),
        F.array_min("mentions.start").cast("long").alias("first_word"),
        F.array_max("mentions.start").cast("long").alias("last_word"),
        format_labels(F.col("mentions.label")).alias("base_labels"),
        format_labels(F.concat("mentions.label", "notices.label")).alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a kNN model fitted on the training labels."""
    docs = read(spark, data_dir, "documents")
    model = quality.train_quality_model(docs, training_labels(spark, data_dir))
    return _select_predictions(
        quality.with_quality(docs, model), quality.MIN_QUALITY_SCORE
    )


def _array_size(values: Column | str) -> Column:
    return F.size(values).cast("long")


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    held_out = is_held_out(F.col("doc_id"))
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )

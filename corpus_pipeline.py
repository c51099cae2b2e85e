"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate, redact, encode.

Each stage consumes the previous stage's output. Extra columns are preserved regardless of name, and empty input
produces empty output. The ``labels`` and ``benchmark`` tables are read from the data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, decontamination, jaccard, quality, secrets
from tillroll.llm.queries import WORD_VOCABULARY, read, training_labels
from tillroll.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. Null or empty texts are assigned the majority label."""
    return quality.drop_low_quality(
        docs, quality.train_quality_model(docs, training_labels(spark, sf_dir))
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per cluster. Rows with no words or no id are kept."""
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials from ``text`` and update ``n_chars``. No rows are dropped, and null texts stay null."""
    redacted = secrets.redact_secrets(docs)
    return redacted.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the ``token_ids`` and ``n_tokens`` columns. Null or blank texts produce no tokens."""
    encoded = bpe.encode(docs, bpe.Vocabulary(bpe.get_tokenizer_path(WORD_VOCABULARY)))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("secret_redaction", redact_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared checkpoint directory."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

"""Holdout splitting and training data sampling for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the holdout set, the third of documents reserved for evaluation."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``text``, ``label`` (boolean) and ``doc_id`` for at most ``max_rows`` ids, sampled by hash.

    Null labels and labels without a matching document are ignored, and an id with conflicting labels is positive.
    The sampled ids are broadcast to avoid shuffling the text.
    """
    labels_df = labels.select(
        "doc_id", (F.col(label_col).cast("int") > 0).alias("label")
    ).dropna()
    labels_df = (
        labels_df.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sample_df = labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample_df), "doc_id")
        .select("text", "label", "doc_id")
    )

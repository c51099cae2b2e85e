"""A k-nearest-neighbours (kNN) document quality classifier.

Texts become TF-IDF vectors over three feature groups: hashed words, character-class bigrams and binned word n-gram
repetition counts. A truncated SVD of the training vectors defines the latent semantic (LSA) space. The training
vectors are broadcast, and each task multiplies blocks of its own document embeddings with all of them.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import broadcast_model, with_text_metrics
from tillroll.llm.texts import (
    ALPHANUMERIC,
    CHARACTER_CLASSES,
    Texts,
    row_histograms,
    split_into_lists,
)
from tillroll.llm.training import sample_labelled_documents

MAX_LABELLED_ROWS = 8_192
MIN_QUALITY_SCORE = 0.5

_WORD_TERMS = 512
_SHAPE_TERMS = len(CHARACTER_CLASSES) ** 2
_PHRASE_WORDS = 3
_RECURRENCE_LEVELS = np.array([2, 3, 5, 9, 17])
_TERMS = _WORD_TERMS + _SHAPE_TERMS + len(_RECURRENCE_LEVELS) + 1

_BLOCK_ROWS = 64
# Floating-point tolerance: similarities closer than this are treated as equal.
_EPSILON = 1e-9


def term_frequencies(texts: Texts) -> np.ndarray:
    """Return one row per text with the square root of each term's relative frequency within its feature group."""
    words = texts.lowered().words(ALPHANUMERIC)
    word_buckets = (words.spelling.hashes() % np.uint64(_WORD_TERMS)).view(np.int64)
    rows, classes = texts.character_classes()
    within_text = rows[:-1] == rows[1:]
    class_bigrams = (classes[:-1] * len(CHARACTER_CLASSES) + classes[1:])[within_text]
    ngram_starts, codes = words.window_codes(_PHRASE_WORDS)
    repetition_bins = np.searchsorted(_RECURRENCE_LEVELS, np.bincount(codes), "right")[
        codes
    ]
    histograms = (
        row_histograms(words.rows, word_buckets, len(texts), _WORD_TERMS),
        row_histograms(rows[1:][within_text], class_bigrams, len(texts), _SHAPE_TERMS),
        row_histograms(
            words.rows[ngram_starts],
            repetition_bins,
            len(texts),
            len(_RECURRENCE_LEVELS) + 1,
        ),
    )
    frequencies = [
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        for counts in histograms
    ]
    return np.sqrt(np.hstack(frequencies)).astype(np.float32)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), _EPSILON
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted kNN model. ``projection`` maps term frequencies to the latent space of the unit-length ``vectors``."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: Texts) -> np.ndarray:
        return _l2_normalize(term_frequencies(texts) @ self.projection)

    def scores(self, texts: Texts) -> np.ndarray:
        scores = np.full(len(texts), (self.labels.sum() + 1) / (len(self.labels) + 2))
        if len(self.labels):
            embeddings = self.embed(texts)
            kth_index = max(len(self.labels) - self.neighbours, 0)
            for start in range(0, len(texts), _BLOCK_ROWS):
                cosines = embeddings[start : start + _BLOCK_ROWS] @ self.vectors.T
                cutoff = np.partition(cosines, kth_index, axis=1)[:, kth_index, None]
                rows, cols = np.divmod(
                    np.flatnonzero(cosines >= np.maximum(cutoff - _EPSILON, _EPSILON)),
                    len(self.labels),
                )
                weights = cosines[rows, cols]
                positive_weight = np.bincount(
                    rows, weights * self.labels[cols], len(cosines)
                )
                total_weight = np.bincount(rows, weights, len(cosines))
                np.divide(
                    positive_weight,
                    total_weight,
                    out=scores[start : start + _BLOCK_ROWS],
                    where=total_weight > 0,
                )
        return scores


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_LABELLED_ROWS,
    dimensions: int = 32,
    neighbours: int = 7,
) -> QualityModel:
    """Train on ``labels.quality`` using at most ``max_rows`` documents, which also bounds the broadcast size."""

    def extract_features(texts: Texts) -> dict:
        return {
            "terms": split_into_lists(
                term_frequencies(texts).ravel(), np.full(len(texts), _TERMS)
            )
        }

    sample_df = sample_labelled_documents(docs, labels, "quality", max_rows)
    features_df = with_text_metrics(
        sample_df, extract_features, "terms array<float>", "text"
    )
    examples = (
        features_df.groupBy("doc_id", "label")
        .agg(F.min("terms").alias("terms"))
        .toArrow()
    )
    blocks = [
        batch["terms"].flatten().to_numpy().reshape(-1, _TERMS)
        for batch in examples.to_batches(8 * _BLOCK_ROWS)
    ]
    doc_frequencies = sum(
        (np.count_nonzero(block, axis=0) for block in blocks), np.zeros(_TERMS)
    )
    idf = 1 + np.log((1 + len(examples)) / (1 + doc_frequencies))
    tfidf = (_l2_normalize(block * idf) for block in blocks)
    # The right singular vectors are the eigenvectors of the small term-by-term Gram matrix, by ascending eigenvalue.
    eigenvalues, eigenvectors = np.linalg.eigh(
        sum((block.T @ block for block in tfidf), np.zeros((_TERMS, _TERMS)))
    )
    projection = idf[:, None] * eigenvectors[:, eigenvalues > _EPSILON][:, -dimensions:]
    vectors = np.vstack(
        [projection[:0], *(_l2_normalize(block @ projection) for block in blocks)]
    )
    return QualityModel(projection, vectors, examples["label"].to_numpy(), neighbours)


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``: the fraction of positive labels among the nearest neighbours, weighted by cosine similarity.

    Ties with the k-th neighbour are included. A text with no similar neighbour, such as a null or empty one, gets
    the smoothed positive-class prior, which is 0.5 if there are no labels.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    return with_text_metrics(
        docs,
        lambda texts: {"score": model_broadcast.value.scores(texts)},
        "score double",
        "text",
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Keep documents that score at least ``min_score``, leaving their columns unchanged."""
    scored_df = with_quality(docs.select("text", F.struct("*").alias("row")), model)
    return scored_df.filter(F.col("score") >= min_score).select("row.*")

"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

The scaling (Wang and Manning, 2012) weakens regularisation for n-grams that are much more frequent in one class.
Using characters rather than words catches inflected, concatenated and misspelt insults in any language.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import broadcast_model, compute_histogram, with_text_metrics
from tillroll.llm.texts import Texts, split_into_lists
from tillroll.llm.training import sample_labelled_documents
from tillroll.session import materialize

MAX_TRAINING_ROWS = 24_000
NGRAM_SIZES = range(3, 9)

# N-grams are identified by 32-bit hashes, whose high bits are the bucket id.
_BUCKET_BITS = 21
_NUM_BUCKETS = 1 << _BUCKET_BITS
_TRAINING_ROWS_PER_TASK = 6_000


@dataclass(frozen=True)
class Ngrams:
    """A set of n-grams, represented as a boolean mask over hash buckets."""

    buckets: np.ndarray

    @classmethod
    def in_buckets(cls, bucket_ids: np.ndarray) -> "Ngrams":
        return cls(np.bincount(bucket_ids, minlength=_NUM_BUCKETS) > 0)

    def find(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, deduplicated (row, hash) pairs of the n-grams in the selected buckets."""
        matches = []
        for rows, hashes, within_text in _iter_ngram_hashes(texts):
            indices = np.flatnonzero(
                self.buckets.take(_hash_to_bucket(hashes)) & within_text
            )
            matches.append(rows[indices].astype(np.int64) << 32 | hashes[indices])
        pairs = np.sort(np.concatenate(matches))
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        return pairs >> 32, pairs & 0xFFFFFFFF


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted n-gram ``hashes`` and their non-zero ``weights``, premultiplied by log-count ratios."""

    ngrams: Ngrams
    hashes: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def of(
        cls, hashes: np.ndarray, weights: np.ndarray, intercept: float
    ) -> "ToxicityModel":
        nonzero = weights != 0
        return cls(
            Ngrams.in_buckets(_hash_to_bucket(hashes[nonzero])),
            hashes[nonzero],
            weights[nonzero],
            intercept,
        )

    def scores(self, texts: Texts) -> np.ndarray:
        rows, hashes = self.ngrams.find(texts)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        weights = np.where(self.hashes[indices] == hashes, self.weights[indices], 0)
        return (
            1 + np.tanh((self.intercept + np.bincount(rows, weights, len(texts))) / 2)
        ) / 2


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_features: int = 8192,
    penalty: float = 0.003,
) -> ToxicityModel:
    """Train on ``labels.toxic`` using at most ``max_rows`` documents, deduplicated by text and label.

    The regression uses the ``max_features`` most discriminative n-grams, balanced class weights and an elastic-net
    ``penalty`` that sets most coefficients to zero. With fewer than two classes, or no text, the model always
    predicts the smoothed toxic-class prior, which is 0.5 if there are no labels.
    """
    sample_df = sample_labelled_documents(docs, labels, "toxic", max_rows).select(
        F.make_valid_utf8("text").alias("text"), "label"
    )
    sample_df = materialize(sample_df.distinct(), "examples")
    n_clean, n_toxic = sample_df.agg(
        F.count_if(~F.col("label")), F.count_if("label")
    ).first()
    examples_df = materialize(
        _select_candidate_ngrams(sample_df, 4 * max_features), "examples"
    )
    hashes, ratios = _log_count_ratios(examples_df, n_clean, n_toxic, max_features)
    if not (n_clean and n_toxic and len(hashes)):
        return ToxicityModel.of(
            hashes, 0 * ratios, math.log((n_toxic + 1) / (n_clean + 1))
        )

    vectorizer = CountVectorizerModel.from_vocabulary(
        list(map(str, hashes)), "ngrams", "present"
    )
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(ratios), inputCol="present", outputCol="features"
    )
    class_weight = (
        F.when(F.col("label"), n_clean / n_toxic).otherwise(1.0).alias("weight")
    )
    weighted_df = examples_df.select(
        F.col("label").cast("double"),
        F.col("ngrams").cast("array<string>"),
        class_weight,
    )
    features_df = scaler.transform(vectorizer.transform(weighted_df)).select(
        "label", "weight", "features"
    )
    regression = LogisticRegression(
        maxIter=60,
        regParam=penalty,
        elasticNetParam=0.5,
        standardization=False,
        weightCol="weight",
    )
    model = regression.fit(
        features_df.repartition(
            math.ceil((n_clean + n_toxic) / _TRAINING_ROWS_PER_TASK)
        )
    )
    return ToxicityModel.of(
        hashes, model.coefficients.toArray() * ratios, model.intercept
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic. Null or empty text gets the intercept-only score."""
    model_broadcast = broadcast_model(docs.sparkSession, model)
    text = F.make_valid_utf8("text")
    return with_text_metrics(
        docs,
        lambda texts: {"score": model_broadcast.value.scores(texts)},
        "score double",
        text,
    )


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return hashes >> (32 - _BUCKET_BITS)


def _iter_ngram_hashes(
    texts: Texts,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n-gram size, yield row indices, hashes and a mask of the n-grams that lie within a single text.

    Texts are lowercased and padded with a space at each end, and control characters are replaced with spaces.
    """
    lowered = pc.utf8_lower(texts.to_arrow().cast(pa.large_string()))
    padded = "".join(f" {text} " for text in lowered.to_pylist())
    code_points = np.maximum(
        np.frombuffer(padded.encode("utf-32-le"), np.uint32), ord(" ")
    )
    rows = np.repeat(
        np.arange(len(texts), dtype=np.int32), pc.utf8_length(lowered).to_numpy() + 2
    )
    hashes = np.zeros_like(code_points)
    for size in range(1, NGRAM_SIZES.stop):
        last_chars = code_points[size - 1 :]
        hashes = hashes[: len(last_chars)]
        hashes = ((hashes >> 15 ^ hashes) + last_chars) * np.uint32(0x9E3779B1)
        if size in NGRAM_SIZES:
            yield rows, hashes, rows[: len(last_chars)] == rows[size - 1 :]


def _score_features(
    counts: np.ndarray, class_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each feature's log-count ratio and importance from its counts in the clean and toxic classes.

    Smoothing splits one pseudocount between the classes in proportion to their sizes, so unseen n-grams are neutral.
    """
    sizes = class_sizes[:, None] + 1
    clean_rate, toxic_rate = (counts + sizes / sizes.sum()) / sizes
    ratios = np.log(toxic_rate / clean_rate)
    return ratios, (toxic_rate - clean_rate) * ratios


def _select_candidate_ngrams(sample_df: DataFrame, top_k: int) -> DataFrame:
    """Return each example's ``label`` and its ``ngrams`` that fall in the ``top_k`` most discriminative buckets."""

    def bucket_by_class(texts: Texts, labels: pa.Array) -> np.ndarray:
        rows, hashes = Ngrams(np.ones(_NUM_BUCKETS, bool)).find(texts)
        return labels.to_numpy(zero_copy_only=False)[
            rows
        ] * _NUM_BUCKETS + _hash_to_bucket(hashes)

    counts = compute_histogram(sample_df, bucket_by_class, 2 * _NUM_BUCKETS).reshape(
        2, _NUM_BUCKETS
    )
    _, importance = _score_features(counts, counts.sum(axis=1))
    ngrams_broadcast = broadcast_model(
        sample_df.sparkSession,
        Ngrams.in_buckets(np.argsort(-importance, kind="stable")[:top_k]),
    )

    def extract_ngrams(texts: Texts) -> dict:
        rows, hashes = ngrams_broadcast.value.find(texts)
        return {
            "ngrams": split_into_lists(hashes, np.bincount(rows, minlength=len(texts)))
        }

    return with_text_metrics(
        sample_df, extract_ngrams, "ngrams array<long>", "text"
    ).drop("text")


def _log_count_ratios(
    examples_df: DataFrame, n_clean: int, n_toxic: int, top_k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the ``top_k`` most discriminative n-grams and their log-count ratios."""
    per_ngram = examples_df.select("label", F.explode("ngrams").alias("hash")).groupBy(
        "hash"
    )
    counts_df = per_ngram.agg(
        F.count_if(~F.col("label")).alias("clean"), F.count_if("label").alias("toxic")
    )
    frequency_desc = F.desc(
        F.greatest(F.col("clean") * n_toxic, F.col("toxic") * n_clean)
    )
    table = (
        counts_df.orderBy(frequency_desc, "hash")
        .limit(32 * top_k)
        .toArrow()
        .sort_by("hash")
    )
    ratios, importance = _score_features(
        np.array([table["clean"], table["toxic"]]), np.array([n_clean, n_toxic])
    )
    top_indices = np.sort(np.argsort(-importance, kind="stable")[:top_k])
    return table["hash"].to_numpy()[top_indices], ratios[top_indices]

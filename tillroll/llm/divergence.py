"""Quality rules based on length, repetition, and a text's divergence from its language profile.

Each language's profile has two reference histograms built from the corpus itself, one over character classes and
one over its most common words. A document's histograms are compared with them by Jensen-Shannon distance.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import broadcast_model, with_text_metrics, word_counts
from tillroll.llm.texts import (
    ALPHANUMERIC,
    CHARACTER_CLASSES,
    NON_SPACE,
    Texts,
    Words,
    dictionary_encode,
    row_histograms,
)
from tillroll.llm.words import null_to_empty

# More distinct values than this indicate that the column does not hold languages.
MAX_LANGUAGES = 10_000

_REPEAT_NGRAM_SIZE = 5
_NON_NEWLINE = np.arange(256) != ord("\n")
_SYMBOL, _SPACE, _LINE_BREAK = (
    list(CHARACTER_CLASSES).index(name) for name in ("symbol", "space", "line_break")
)
_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    char_distance double, word_distance double"""


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a document. Distances range from 0 to 1."""

    min_words: int = 10
    max_repeated_percent: int = 20
    max_char_distance: float = 0.2
    max_word_distance: float = 0.27
    # Histograms of fewer characters or words are too noisy to justify rejecting a text.
    min_chars_to_compare: int = 200
    min_words_to_compare: int = 50


@dataclass(frozen=True)
class LanguageProfile:
    """A language's character class weights and common word counts, with a final bin for all other words."""

    char_weights: np.ndarray
    common_words: list[bytes]
    word_counts: np.ndarray


def build_language_profiles(
    docs: DataFrame, max_common_words: int = 32
) -> dict[str, LanguageProfile]:
    """Build a profile from all documents for each ``lang`` that has words. A null ``lang`` is treated as ""."""
    language = null_to_empty("lang")
    frequency_window = Window.partitionBy("group").orderBy(F.desc("count"), "word")
    counts = word_counts(docs, F.col("text"), language, ALPHANUMERIC, lower=True)
    # Each task keeps only its local top words per language before the shuffle.
    top_words_df = counts.withColumn(
        "rank", F.row_number().over(frequency_window)
    ).filter(F.col("rank") <= max_common_words)
    ranked_words = F.sort_array(F.collect_list(F.struct("rank", "word", "count")))
    common_words_df = top_words_df.groupBy("group").agg(ranked_words.alias("common"))

    def compute_text_stats(texts: Texts) -> dict:
        char_counts = _count_char_classes(texts)
        sqrt_frequencies = 1e6 * np.sqrt(
            char_counts / np.maximum(char_counts.sum(axis=1, keepdims=True), 1)
        )
        return {
            "roots": list(sqrt_frequencies.astype(np.int64)),
            "words": texts.words(ALPHANUMERIC).counts,
        }

    texts_df = docs.select("text", language.alias("group"))
    stats_df = with_text_metrics(
        texts_df, compute_text_stats, "roots array<long>, words long", "text"
    )
    # Averaging the square roots of per-document frequencies makes the profile robust to a minority of junk documents.
    char_weights = F.array(
        *(F.sum(F.col("roots")[n]) ** 2 for n in range(len(CHARACTER_CLASSES)))
    )
    totals_df = stats_df.groupBy("group").agg(
        char_weights.alias("chars"), F.sum("words").alias("words")
    )
    languages = (
        totals_df.join(common_words_df, "group").limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    profiles = {}
    for row in languages:
        _, words, counts = zip(*row.common, strict=True)
        other_count = row.words - sum(counts)
        profiles[row.group] = LanguageProfile(
            np.array(row.chars), list(words), np.array([*counts, other_count])
        )
    return profiles


def with_quality_rules(
    docs: DataFrame,
    profiles: dict[str, LanguageProfile] | None = None,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics for each ``text``, ``base_failed`` (too short or repetitive) and the overall ``kept`` flag.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words
    in 5-grams that occur more than once. ``char_distance`` and ``word_distance`` are null, and cannot cause
    rejection, when a text is too short to compare. Null or empty text has no words and is rejected. ``profiles`` are
    built from ``docs`` by default; a ``lang`` without one is compared with the nearest profile. Each row is evaluated
    independently.
    """
    profiles_bc = broadcast_model(
        docs.sparkSession,
        build_language_profiles(docs) if profiles is None else profiles,
    )
    metrics_df = with_text_metrics(
        docs,
        partial(_compute_metrics, profiles_bc, limits),
        _METRICS_SCHEMA,
        "text",
        null_to_empty("lang"),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeated_percent * n_words
    )
    is_outlier = (F.col("char_distance") > limits.max_char_distance) | (
        F.col("word_distance") > limits.max_word_distance
    )
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & ~F.coalesce(is_outlier, F.lit(False)),
        }
    )


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance between each row of ``counts`` and the ``reference`` counts.

    The expected finite-sample bias, (bins - 1) / (8 n ln 2), is subtracted from the divergence, so that one
    threshold works for both short and long texts.
    """
    sample_sizes = np.maximum(counts.sum(axis=1), 1)
    observed = counts / sample_sizes[:, None]
    expected = reference / reference.sum()

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    divergence = (
        entropy((observed + expected) / 2) - (entropy(observed) + entropy(expected)) / 2
    )
    sampling_bias = (np.count_nonzero(reference) - 1) / (8 * sample_sizes * np.log(2))
    return np.sqrt(np.clip(divergence - sampling_bias, 0, 1))


def _count_char_classes(texts: Texts) -> np.ndarray:
    return row_histograms(
        *texts.character_classes(), len(texts), len(CHARACTER_CLASSES)
    )


def _compute_metrics(
    shared: Broadcast, limits: QualityThresholds, texts: Texts, languages: pa.Array
) -> dict:
    words = texts.words(NON_SPACE)
    char_counts = _count_char_classes(texts)
    ngram_starts, codes = words.window_codes(_REPEAT_NGRAM_SIZE)
    is_repeated = words.covered(
        ngram_starts[np.bincount(codes)[codes] > 1], _REPEAT_NGRAM_SIZE
    )
    normalised_words = texts.lowered().words(ALPHANUMERIC)
    char_distances, word_distances = _compute_distances(
        shared.value, languages.to_pylist(), char_counts, normalised_words
    )
    too_few_chars = char_counts.sum(axis=1) < limits.min_chars_to_compare
    too_few_words = normalised_words.counts < limits.min_words_to_compare
    return {
        "n_words": words.counts,
        "word_chars": char_counts.sum(axis=1)
        - char_counts[:, _SPACE]
        - char_counts[:, _LINE_BREAK],
        "n_symbols": char_counts[:, _SYMBOL],
        "n_dup_lines": _count_duplicate_lines(texts, words),
        "n_repeat_words": words.count_per_row(is_repeated),
        "char_distance": pa.array(
            char_distances, mask=np.isinf(char_distances) | too_few_chars
        ),
        "word_distance": pa.array(
            word_distances, mask=np.isinf(word_distances) | too_few_words
        ),
    }


def _count_duplicate_lines(texts: Texts, words: Words) -> np.ndarray:
    lines = texts.words(_NON_NEWLINE)
    non_blank = np.flatnonzero(
        np.searchsorted(words.starts, lines.ends)
        > np.searchsorted(words.starts, lines.starts)
    )
    codes, _ = dictionary_encode(lines.spelling.to_arrow())
    _, first_occurrences = np.unique(
        lines.rows[non_blank] * len(lines) + codes[non_blank], return_index=True
    )
    return lines.count_per_row(non_blank) - lines.count_per_row(
        non_blank[first_occurrences]
    )


def _compute_distances(
    profiles: dict[str, LanguageProfile],
    languages: list[str],
    char_counts: np.ndarray,
    words: Words,
) -> np.ndarray:
    """Return the character and word distances of each text, or infinity if there are no profiles."""
    nearest = np.full((2, len(languages)), np.inf)
    codes, distinct_words = dictionary_encode(words.spelling.to_arrow())
    is_unknown = np.array([language not in profiles for language in languages])
    for profile_language in profiles if is_unknown.any() else set(languages):
        profile = profiles[profile_language]
        other_bin = len(profile.common_words)
        bins = (
            pc.index_in(
                distinct_words, pa.array(profile.common_words, distinct_words.type)
            )
            .fill_null(other_bin)
            .to_numpy()
        )
        word_histograms = row_histograms(
            words.rows, bins[codes], len(char_counts), other_bin + 1
        )
        word_distances = jensen_shannon_distance(word_histograms, profile.word_counts)
        distances = np.stack(
            [jensen_shannon_distance(char_counts, profile.char_weights), word_distances]
        )
        is_applicable = is_unknown | np.array(
            [language == profile_language for language in languages]
        )
        nearest = np.where(
            is_applicable & (distances.sum(axis=0) < nearest.sum(axis=0)),
            distances,
            nearest,
        )
    return nearest

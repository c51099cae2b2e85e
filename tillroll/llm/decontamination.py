"""Detect and remove benchmark passages in training text, so that a model is not evaluated on its training data.

The benchmark items' normalised word n-grams are broadcast as a hash index. Tasks hash every n-gram in their
documents, look it up, and verify each hit by comparing the words. The corpus is never shuffled.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import broadcast_model, with_text_metrics
from tillroll.llm.texts import (
    ALPHANUMERIC,
    Texts,
    Words,
    sizes_to_offsets,
    split_into_lists,
    concat_ranges,
    window_hashes,
)
from tillroll.llm.words import split_words, ascii_lower
from tillroll.session import materialize

NGRAM_SIZE = 10
MAX_BROADCAST_BYTES = 64 << 20

# The marker counts as a word, so the words on either side of a removed span cannot join into a new n-gram.
REDACTION_MARKER = "…"

_CONTAMINATION_SCHEMA = (
    "n_words long, hit_words array<int>, item_ids array<string>, clean_text string"
)


class _NgramIndex:
    """N-grams sorted by hash, with a bitmap prefilter that rejects most non-matching hashes."""

    def __init__(self, ngrams: pa.Table):
        words = Texts.of(ngrams["window"].combine_chunks()).words(ALPHANUMERIC)
        word_hashes = words.spelling.hashes()
        starts = sizes_to_offsets(words.counts)[:-1]
        self.sizes = np.unique(words.counts).tolist()
        hashes = np.zeros(len(ngrams), np.uint64)
        for size in self.sizes:
            hashes[words.counts == size] = window_hashes(
                word_hashes, starts[words.counts == size], size
            )
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.spellings = (
            ngrams["window"].combine_chunks().cast(pa.large_binary()).take(order)
        )
        self.item_ids = ngrams["item_ids"].combine_chunks().take(order)
        self.occupied = np.zeros(1 << max(16, (8 * len(hashes)).bit_length()), bool)
        self.occupied[self._slots(hashes)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self.occupied) - 1)

    def find(
        self, words: Words, word_hashes: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word position and the index entry of every matching n-gram of ``size`` words."""
        starts = words.windows(size)
        hashes = window_hashes(word_hashes, starts, size)
        is_candidate = self.occupied[self._slots(hashes)]
        low, high = (
            np.searchsorted(self.hashes, hashes[is_candidate], side)
            for side in ("left", "right")
        )
        starts = np.repeat(starts[is_candidate], high - low)
        ngram_ids = concat_ranges(low, high - low)
        sizes = np.full(len(starts), size)
        candidate_words = split_into_lists(
            words.spelling.to_arrow().take(concat_ranges(starts, sizes)), sizes
        )
        candidate_ngrams = pc.binary_join(
            candidate_words, pa.scalar(b" ", pa.large_binary())
        )
        is_match = pc.equal(candidate_ngrams, self.spellings.take(ngram_ids)).to_numpy(
            zero_copy_only=False
        )
        return starts[is_match], ngram_ids[is_match]


def extract_benchmark_ngrams(
    items: DataFrame, ngram_size: int = NGRAM_SIZE
) -> DataFrame:
    """Return each distinct n-gram as ``window``, its words joined by spaces, with the ``item_ids`` that contain it."""
    words = split_words(ascii_lower(F.col("text")))
    tokenized_df = items.select("item_id", words.alias("words")).filter(
        F.size("words") > 0
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
    )
    ngrams = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, ngram_size), " ")
    )
    exploded_df = tokenized_df.select(
        F.col("item_id").cast("string"), F.explode(ngrams).alias("window")
    )
    return exploded_df.groupBy("window").agg(F.collect_set("item_id").alias("item_ids"))


def with_benchmark_hits(
    docs: DataFrame,
    items: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add columns describing the n-gram overlap of each ``text`` with the benchmark ``items`` (``item_id``, ``text``).

    ``n_words`` is the word count, ``hit_words`` holds the zero-based positions of words inside a matching n-gram,
    and ``item_ids`` holds the sorted ids, as strings, of the matching items. ``clean_text`` is the text with each
    run of hit words replaced by ``REDACTION_MARKER``, or null if there are no hits. Words are runs of letters, digits
    and non-ASCII characters, with A to Z lowercased. An item shorter than ``ngram_size`` is a single n-gram. Null
    text has no words in either input. Duplicate items count once, and an item with a null id still matches but is
    omitted from ``item_ids``.

    If the benchmark's n-grams exceed ``max_broadcast_bytes``, they are sharded, with one corpus scan per shard.
    """
    ngrams_df = materialize(extract_benchmark_ngrams(items, ngram_size), "windows")
    estimated_bytes = (
        ngrams_df.agg(
            F.sum(F.octet_length(F.concat_ws("    ", "window", "item_ids")) + 32)
        ).first()[0]
        or 1
    )
    shard_count = math.ceil(estimated_bytes / max_broadcast_bytes)
    scanned_df = docs.withColumns(
        {
            "hit_words": F.array().cast("array<int>"),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for shard_id in range(shard_count):
        shard_df = ngrams_df.filter(
            F.pmod(F.xxhash64("window"), F.lit(shard_count)) == shard_id
        )
        index_bc = broadcast_model(docs.sparkSession, _NgramIndex(shard_df.toArrow()))
        scanned_df = with_text_metrics(
            scanned_df,
            partial(_scan, index_bc),
            _CONTAMINATION_SCHEMA,
            "text",
            "hit_words",
            "item_ids",
        )
        if shard_id < shard_count - 1:
            scanned_df = materialize(scanned_df, "scanned")
            index_bc.destroy()
    return scanned_df.withColumn("item_ids", F.sort_array(F.array_distinct("item_ids")))


def drop_contaminated(
    docs: DataFrame, items: DataFrame, ngram_size: int = NGRAM_SIZE
) -> DataFrame:
    """Drop documents that share an n-gram with the benchmark items, leaving the rest unchanged."""
    scanned_df = with_benchmark_hits(
        docs.select("text", F.struct("*").alias("row")), items, ngram_size
    )
    return scanned_df.filter(F.size("hit_words") == 0).select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, items: DataFrame, ngram_size: int = NGRAM_SIZE
) -> DataFrame:
    """Replace contaminated spans in ``text`` with ``REDACTION_MARKER``, keeping all documents. Null text stays null."""
    scanned_df = with_benchmark_hits(
        docs.select("text", F.struct("*").alias("row")), items, ngram_size
    )
    return scanned_df.select(
        F.col("row").withField("text", F.coalesce("clean_text", "text")).alias("row")
    ).select("row.*")


def _scan(
    shared: Broadcast,
    texts: Texts,
    earlier_words: pa.ListArray,
    earlier_items: pa.ListArray,
) -> dict:
    ngram_index = shared.value
    words = texts.lowered().words(ALPHANUMERIC)
    word_hashes = words.spelling.hashes()
    row_offsets = sizes_to_offsets(words.counts)
    is_hit = np.zeros(len(words), bool)
    item_ids = earlier_items.to_pylist()
    is_hit[
        row_offsets[earlier_words.value_parent_indices().to_numpy()]
        + earlier_words.flatten().to_numpy()
    ] = True
    for size in ngram_index.sizes:
        starts, ngram_ids = ngram_index.find(words, word_hashes, size)
        is_hit |= words.covered(starts, size)
        # Deduplicate matches per text, since an n-gram can repeat many times and belong to many items.
        rows, ngram_ids = np.divmod(
            np.unique(words.rows[starts] << 32 | ngram_ids), 1 << 32
        )
        matched_item_ids = ngram_index.item_ids.take(ngram_ids)
        rows = rows[matched_item_ids.value_parent_indices().to_numpy()]
        for row, item_id in set(
            zip(rows.tolist(), matched_item_ids.flatten().to_pylist())
        ):
            item_ids[row].append(item_id)

    hit_words = np.flatnonzero(is_hit)
    hit_counts = words.count_per_row(is_hit)
    clean_texts = [None] * len(texts)
    for row, row_hits in zip(
        np.flatnonzero(hit_counts),
        np.split(hit_words, np.cumsum(hit_counts[hit_counts > 0])),
    ):
        clean_texts[row] = _redact_words(texts, words, row, row_hits)
    positions = (hit_words - row_offsets[words.rows[hit_words]]).astype(np.int32)
    return {
        "n_words": words.counts,
        "hit_words": split_into_lists(positions, hit_counts),
        "item_ids": item_ids,
        "clean_text": clean_texts,
    }


def _redact_words(
    texts: Texts, words: Words, row: int, word_indices: np.ndarray
) -> str:
    runs = np.split(word_indices, np.flatnonzero(np.diff(word_indices) > 1) + 1)
    starts = [texts.bounds[row], *(words.ends[run[-1]] for run in runs)]
    ends = [*(words.starts[run[0]] for run in runs), texts.bounds[row + 1]]
    return REDACTION_MARKER.join(
        texts.data[start:end].tobytes().decode(errors="replace")
        for start, end in zip(starts, ends)
    )

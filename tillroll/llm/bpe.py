"""Encoding and decoding with a byte-level BPE vocabulary that uses an end-of-word suffix and drops whitespace.

Spark counts the raw words in the corpus, punctuation included, and encodes the most frequent ones once.
These are compiled into a lexicon file, which every executor fetches once and all its workers memory-map.
Only words missing from the lexicon are normalised, split and merged while the corpus is encoded.
"""

import heapq
import json
import os
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.files import Location
from tillroll.llm.frames import (
    limit_arrow_batch_size,
    broadcast_model,
    with_text_metrics,
)
from tillroll.llm.lexicon import Lexicon, compile_lexicon
from tillroll.llm.merges import MergeTable
from tillroll.llm.pieces import PreTokenizer
from tillroll.llm.texts import (
    Texts,
    sizes_to_offsets,
    dictionary_encode,
    concat_lists,
    split_into_lists,
)
from tillroll.session import materialize, new_scratch_path

MAX_LEXICON_WORDS = 200_000

_MAX_LEXICON_WORD_LENGTH = 64
# Bytes of text per slice. Each distinct word in a slice is looked up or merged once.
_ENCODED_AT_ONCE = 1 << 20
# A task pre-aggregates about this many partial word counts before returning them to Spark.
_SUMMED_AT_ONCE = 1 << 18
# Byte-level vocabularies map these bytes to the same code points, and all other bytes to code points from 256 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


class Vocabulary:
    """A BPE vocabulary loaded from a JSON file in the ``tokenizers`` library format."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        steps = [
            step["type"]
            for step in (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        ]
        if not model.get("end_of_word_suffix") or steps != ["Split", "ByteLevel"]:
            raise ValueError(
                f"{path} is not a byte-level BPE vocabulary with word ends"
            )
        token_to_id = model["vocab"]
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token
            for token, token_id in (token_to_id | self.special_ids).items()
        }
        self.tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

        extra_code_points = iter(range(256, 512))
        byte_chars = [
            chr(byte if byte in _PRINTABLE_BYTES else next(extra_code_points))
            for byte in range(256)
        ]
        self._inner_ids = np.array([token_to_id[char] for char in byte_chars], np.int32)
        self._final_ids = np.array(
            [token_to_id[char + model["end_of_word_suffix"]] for char in byte_chars],
            np.int32,
        )
        self._merges = MergeTable(
            np.array(
                [
                    (token_to_id[left], token_to_id[right], token_to_id[left + right])
                    for left, right in model["merges"]
                ]
            )
        )
        self._splitter = PreTokenizer(config)

    def words_of(self, texts: Texts) -> pa.ListArray:
        """Split each text on ASCII whitespace and around special tokens. The first and last word may be empty."""
        strings = texts.to_arrow().view(pa.large_string())
        raw_bytes = texts.data.tobytes()
        for token in self.special_ids:
            if token.encode() in raw_bytes:
                strings = pc.replace_substring(strings, token, f" {token} ")
        return pc.ascii_split_whitespace(strings)

    def encode_words(self, words: Texts) -> pa.ListArray:
        """Return the token ids of each word by applying exact BPE merges. Special tokens are not detected."""
        pieces = self._splitter.split(words)
        codes, distinct_pieces = dictionary_encode(pieces.flatten())
        piece_texts = Texts.of(distinct_pieces)
        symbols = self._inner_ids.take(piece_texts.data)
        last_indices = piece_texts.bounds[1:] - 1
        symbols[last_indices] = self._final_ids[piece_texts.data[last_indices]]
        return concat_lists(
            self._merges.apply(symbols, np.diff(piece_texts.bounds)).take(codes),
            pieces.offsets.to_numpy(),
        )


def build_lexicon(
    docs: DataFrame, vocabulary: Vocabulary, max_words: int = MAX_LEXICON_WORDS
) -> str:
    """Write up to ``max_words`` of the most frequent words to a lexicon in the checkpoint folder and return its URI."""
    spark = docs.sparkSession
    vocabulary_bc = broadcast_model(docs.sparkSession, vocabulary)
    counts_df = _count_words(docs, vocabulary_bc)
    special_entries = [
        (token.encode(), [token_id])
        for token, token_id in sorted(vocabulary.special_ids.items())
    ]
    is_special = F.col("word").cast("string").isin(*vocabulary.special_ids)
    is_eligible = F.length("word").between(1, _MAX_LEXICON_WORD_LENGTH) & ~is_special
    frequent_df = _filter_most_frequent(counts_df.filter(is_eligible), max_words)
    encoded_df = with_text_metrics(
        frequent_df,
        lambda words: {"ids": vocabulary_bc.value.encode_words(words)},
        "ids array<int>",
        "word",
    )
    batches = (
        encoded_df.select("word", "ids")
        .toArrow()
        .sort_by("word")
        .to_batches(max_chunksize=4096)
    )
    entries = (entry for batch in batches for entry in zip(*batch.to_pydict().values()))
    lexicon_file = Location(spark, f"{new_scratch_path(spark, 'lexicon')}.arrow")
    lexicon_file.create_bytes(compile_lexicon(heapq.merge(entries, special_entries)))
    return lexicon_file.uri()


def _count_words(docs: DataFrame, vocabulary_bc: Broadcast) -> DataFrame:
    """Return ``word`` (binary) and ``count`` over all texts, using the same word splitting as encoding."""
    limit_arrow_batch_size(docs.sparkSession)

    def merge_counts(partial_counts: list[pa.RecordBatch]) -> pa.RecordBatch:
        combined = pa.concat_batches(partial_counts)
        codes, words = dictionary_encode(combined["word"])
        return pa.record_batch(
            {
                "word": words,
                "count": np.bincount(codes, combined["count"]).astype(np.int64),
            }
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for batch in batches:
            for _, texts in Texts.of(batch["text"]).slices(_ENCODED_AT_ONCE):
                words, counts = pc.value_counts(
                    vocabulary_bc.value.words_of(texts).flatten()
                ).flatten()
                partial_counts.append(
                    pa.record_batch({"word": words.cast(pa.binary()), "count": counts})
                )
                if sum(map(len, partial_counts)) >= _SUMMED_AT_ONCE:
                    yield merge_counts(partial_counts)
                    partial_counts = []
        if partial_counts:
            yield merge_counts(partial_counts)
        pa.default_memory_pool().release_unused()

    partial_counts_df = docs.select(F.make_valid_utf8("text").alias("text")).mapInArrow(
        count_partition, "word binary, count long"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def _filter_most_frequent(counts: DataFrame, max_words: int) -> DataFrame:
    """Return the repeated words above the lowest count threshold that leaves at most ``max_words``.

    A sort with a limit would send that many words from every partition through a single task.
    """
    repeated_df = materialize(
        counts.filter("count > 1").select("word", "count"), "words"
    )
    histogram = (
        repeated_df.groupBy("count")
        .agg(F.count("*").alias("words"))
        .orderBy(F.desc("count"))
        .take(max_words + 1)
    )
    cumulative_words = accumulate(row.words for row in histogram)
    threshold = next(
        (
            row["count"]
            for row, total in zip(histogram, cumulative_words)
            if total > max_words
        ),
        0,
    )
    return repeated_df.filter(F.col("count") > threshold)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, lexicon_path: str | None = None
) -> DataFrame:
    """Add ``token_ids`` for each ``text``, without extra tokens, truncation or padding.

    Null or blank text yields no tokens. Special token strings are encoded as those tokens, and invalid UTF-8 is read
    as the replacement character. The lexicon, built from ``docs`` unless one is given, affects only performance.
    """
    spark = docs.sparkSession
    lexicon_path = lexicon_path or build_lexicon(docs, vocabulary)
    spark.sparkContext.addFile(lexicon_path)
    vocabulary_bc = broadcast_model(spark, vocabulary)
    lexicon_name = lexicon_path.rpartition("/")[2]

    def encode_texts(texts: Texts) -> dict:
        words = vocabulary_bc.value.words_of(texts)
        codes, distinct_words = dictionary_encode(words.flatten())
        is_known, known_ids = Lexicon.open(SparkFiles.get(lexicon_name)).look_up(
            Texts.of(distinct_words)
        )
        unseen_ids = vocabulary_bc.value.encode_words(
            Texts.of(distinct_words.filter(~is_known))
        )
        indices = (
            np.where(
                is_known, np.cumsum(is_known), len(known_ids) + np.cumsum(~is_known)
            )
            - 1
        )
        ids = pa.concat_arrays([known_ids, unseen_ids]).take(indices[codes])
        return {"token_ids": concat_lists(ids, words.offsets.to_numpy())}

    text = F.make_valid_utf8("text")
    return with_text_metrics(
        docs, encode_texts, "token_ids array<int>", text, slice_bytes=_ENCODED_AT_ONCE
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the vocabulary's token strings for ``token_ids`` joined by spaces.

    Special tokens are kept. Null and unknown ids are skipped, and a null list yields an empty string.
    """
    tokens_bc = broadcast_model(encoded_df.sparkSession, vocabulary.tokens)

    @F.arrow_udf("string")
    def decode_ids(token_ids: pa.Array) -> pa.Array:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        tokens = tokens_bc.value.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(tokens_bc.value)))
        )
        sizes = token_ids.value_lengths().fill_null(0).to_numpy()
        if tokens.null_count:
            valid_offsets = sizes_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )
            tokens = tokens.drop_null()
            sizes = np.diff(valid_offsets[sizes_to_offsets(sizes)])
        return pc.binary_join(split_into_lists(tokens, sizes), " ")

    return encoded_df.withColumn("decoded", decode_ids("token_ids"))

"""A blocked Bloom filter built from DataFrame operations, used to exclude non-matching rows from a join's shuffle.

A key sets one bit in each of the eight 64-bit words of a single block, so a probe needs only one lookup.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import unique_column_name

BITS_PER_KEY = 16
# Caps the filter at 64 MB. Additional keys raise the false positive rate but never cause false negatives.
MAX_BLOCKS = 1 << 20

_WORDS_PER_BLOCK = 8


def _bit_masks(key: Column) -> list[Column]:
    """Return the single-bit mask that ``key`` sets in each word of its block."""
    key_hash = F.xxhash64(key, F.lit(1))
    positions = (
        F.shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_WORDS_PER_BLOCK)
    )
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    ]


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, bits_per_key: float = BITS_PER_KEY
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``keys_df`` and rows whose key definitely is not.

    Null keys never match. ``keys_df`` is read twice, so it should be materialized. Only the filter is broadcast.
    """
    block_count = min(
        MAX_BLOCKS,
        max(1, math.ceil(keys_df.count() * bits_per_key / (64 * _WORDS_PER_BLOCK))),
    )
    typed_key = F.col(key).cast(df.schema[key].dataType)
    block_id = F.pmod(F.xxhash64(typed_key), F.lit(block_count))
    masks = _bit_masks(typed_key)
    block_col = unique_column_name(df, "block")
    word_cols = [unique_column_name(df, f"word{n}") for n in range(_WORDS_PER_BLOCK)]

    blocks_df = keys_df.groupBy(block_id.alias(block_col)).agg(
        *(F.bit_or(mask).alias(name) for mask, name in zip(masks, word_cols))
    )
    probed_df = df.join(F.broadcast(blocks_df), block_id == F.col(block_col), "left")
    all_bits_set = reduce(
        and_,
        (F.col(name).bitwiseAND(mask) != 0 for mask, name in zip(masks, word_cols)),
        typed_key.isNotNull(),
    )
    is_candidate = F.coalesce(all_bits_set, F.lit(False))
    return probed_df.filter(is_candidate).drop(block_col, *word_cols), probed_df.filter(
        ~is_candidate
    ).drop(block_col, *word_cols)


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys_df``, a materialized table with unique keys."""
    candidates_df, _ = split_by_bloom_filter(df, keys_df, key)
    return candidates_df.join(keys_df.select(key), key)


def with_membership_flag(
    df: DataFrame,
    keys_df: DataFrame,
    key: str,
    flag_col: str,
    bits_per_key: float = BITS_PER_KEY,
) -> DataFrame:
    """Add ``flag_col``, an exact flag for whether ``key`` is in ``keys_df``, a materialized table with unique keys.

    Candidates go through a hash join, where adaptive query execution splits skewed keys. Other rows are not shuffled.
    """
    candidates_df, unmatched_df = split_by_bloom_filter(
        df.drop(flag_col), keys_df, key, bits_per_key
    )
    lookup_key = unique_column_name(df, "entry")
    lookup_df = keys_df.select(F.col(key).alias(lookup_key)).hint("shuffle_hash")
    joined_df = candidates_df.join(lookup_df, F.col(key) == F.col(lookup_key), "left")
    return (
        joined_df.withColumn(flag_col, F.col(lookup_key).isNotNull())
        .drop(lookup_key)
        .union(unmatched_df.withColumn(flag_col, F.lit(False)))
    )


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is not in ``keys_df``, a materialized table with unique keys."""
    flag_col = unique_column_name(df, "listed")
    return (
        with_membership_flag(df, keys_df, key, flag_col)
        .filter(~F.col(flag_col))
        .drop(flag_col)
    )

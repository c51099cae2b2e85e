"""Prefilter a large table to reduce the shuffle when a join needs only some of its keys."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum size of the broadcast Bloom filter in 64-bit words, regardless of the number of keys.
_BITMAP_WORDS = 1 << 21
_MAX_DATE_RANGES = 16


def prefilter_by_key_hash(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Apply a Bloom filter built from ``keys_df``, keeping all rows that match on its columns and a few false positives."""
    key_hash = f"xxhash64({', '.join(keys_df.columns)})"
    word_index = f"pmod({key_hash}, {_BITMAP_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, INT(shiftrightunsigned({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bitmap_df = keys_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    return df.join(
        F.broadcast(bitmap_df),
        F.expr(f"_word = {word_index} AND ({bitmask}) & ~_bits = 0"),
        "left_semi",
    )


def build_date_overlap_predicate(
    df: DataFrame, time_col: str, start_col: str, end_col: str, margin: int = 0
) -> str:
    """Build a pushdown predicate for stored date ranges within ``margin`` days of any ``time_col`` value in ``df``.

    The distinct dates are collected as epoch days and merged into a few ranges across their smallest gaps.
    """
    days = sorted(
        day
        for (day,) in df.selectExpr(f"unix_date(DATE({time_col}))")
        .distinct()
        .dropna()
        .collect()
    )
    largest_gaps = sorted(pairwise(days), key=lambda gap: gap[0] - gap[1])[
        : _MAX_DATE_RANGES - 1
    ]
    bounds = sorted(
        [*days[:1], *(day for gap in largest_gaps for day in gap), *days[-1:]]
    )
    predicates = (
        f"{end_col} >= date_from_unix_date({start - margin}) AND {start_col} <= date_from_unix_date({end + margin})"
        for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
    return " OR ".join(predicates) or "false"

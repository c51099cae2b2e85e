"""Range partitioning and salting helpers that spread skewed keys across tasks."""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import partition_count

# Keys with fewer rows than this are not worth salting.
MIN_SPLIT_ROWS = 100_000

_BUCKETS_PER_PARTITION = 16


def with_range_blocks(df: DataFrame, order_col: str, num_blocks: int) -> DataFrame:
    """Add a ``block`` index below ``num_blocks`` that increases with the numeric column ``order_col``.

    Boundaries are quantiles, so blocks are roughly equal in size for any distribution of ``order_col``.
    They are embedded in the plan as constants, so a retried task sees the same blocks.
    """
    probabilities = [block / num_blocks for block in range(1, num_blocks)]
    boundaries = (
        df.approxQuantile(order_col, probabilities, 0.1 / num_blocks)
        if probabilities
        else []
    )
    if not boundaries:
        return df.withColumn("block", F.lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *sorted(set(boundaries)), math.inf],
        inputCol=order_col,
        outputCol="block",
    )
    return bucketizer.transform(df).withColumn("block", F.col("block").cast("int"))


def compute_salt_counts(
    df: DataFrame, key: str, min_rows: int = MIN_SPLIT_ROWS
) -> Column | None:
    """Return an expression for the number of salt values per key, or None if no key needs salting.

    Rows are counted per hash bucket of the key, so only a fixed number of counts is shuffled and collected.
    There are enough buckets that an undetected hot key fills only a fraction of a partition.
    """
    num_buckets = _BUCKETS_PER_PARTITION * partition_count(df.sparkSession)
    bucket_expr = f"pmod(xxhash64({key}), {num_buckets})"
    bucket_sizes = dict(df.groupBy(F.expr(bucket_expr)).count().collect())
    rows_per_salt = max(min_rows, 4 * sum(bucket_sizes.values()) / num_buckets)
    skewed_entries = [
        f"{bucket_id}L, {math.ceil(size / rows_per_salt)}"
        for bucket_id, size in bucket_sizes.items()
        if size > rows_per_salt
    ]
    return (
        F.expr(
            f"coalesce(try_element_at(map({', '.join(skewed_entries)}), {bucket_expr}), 1)"
        )
        if skewed_entries
        else None
    )


def salted_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: str | list[str],
    salt_count: Column | None,
    by: str,
) -> DataFrame:
    """Left-join ``lookup_df``, which must be unique on ``join_keys``, salting hot keys with a hash of column ``by``."""
    join_keys = [join_keys] if isinstance(join_keys, str) else join_keys
    if salt_count is None:
        return df.join(lookup_df, join_keys, "left")
    salted_df = df.withColumn("salt", F.pmod(F.hash(by), salt_count))
    replicated_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "salt"], "left").drop("salt")

"""Exact frequent itemset mining over products bought by the same customer on the same day.

Each candidate joins two frequent itemsets that differ only in their last item (Zaki, "Scalable algorithms
for association mining", 2000) and is counted only if all its subsets are frequent. MLlib's FP-growth has
no limit on itemset size, so a few very large baskets cause a combinatorial explosion.

Each customer's purchase days are encoded as bitmaps covering 64 days each. This limits skew from a guest
account that buys nearly every product every day: its cost is bounded by the number of frequent products
and the date range, regardless of row count, and is distributed across tasks by product.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize

_CUSTOMER_PERIOD_KEY = ["customer_id", "stretch"]
_BASKET_COUNT_EXPR = "sum(bit_count(days))"
_ITEMSETS_PER_CHUNK = 16


def find_frequent_itemsets(
    transactions: DataFrame,
    min_support: Fraction = Fraction(5, 10_000),
    min_baskets: int = 2,
    max_size: int = 4,
) -> DataFrame:
    """Find itemsets of two to ``max_size`` products that meet both ``min_baskets`` and ``min_support``."""
    occurrences = materialize(_build_purchase_day_bitmaps(transactions), "purchases")
    purchase_days = occurrences.groupBy(*_CUSTOMER_PERIOD_KEY).agg(
        F.bit_or("days").alias("days")
    )
    total_baskets = purchase_days.selectExpr(_BASKET_COUNT_EXPR).first()[0] or 0
    min_count = max(min_baskets, math.ceil(total_baskets * min_support))

    results = []
    item_cols = ["item_1"]
    frequent = _filter_frequent_itemsets(occurrences, item_cols, min_count)
    while len(item_cols) < max_size:
        frequent_occurrences = materialize(
            occurrences.join(frequent, item_cols, "left_semi"), "occurrences"
        )
        occurrences = generate_candidate_itemsets(frequent_occurrences, item_cols)
        item_cols = [*item_cols, f"item_{len(item_cols) + 1}"]
        for excluded_col in item_cols[:-2]:
            subset_cols = [col for col in item_cols if col != excluded_col]
            occurrences = occurrences.join(
                frequent.toDF(*subset_cols, "baskets"), subset_cols, "left_semi"
            )
        if len(item_cols) < max_size:
            occurrences = materialize(occurrences, "candidates")
        frequent = _filter_frequent_itemsets(occurrences, item_cols, min_count)
        results.append(
            frequent.select(
                F.array(*item_cols).alias("products"),
                F.lit(len(item_cols)).alias("set_size"),
                "baskets",
            )
        )
        if frequent.isEmpty():
            break
    return reduce(DataFrame.union, results).withColumn(
        "support", F.try_divide("baskets", F.lit(total_baskets))
    )


def _build_purchase_day_bitmaps(transactions: DataFrame) -> DataFrame:
    """Build a bitmap of purchase days for each customer, 64-day period and product."""
    return (
        transactions.filter("customer_id IS NOT NULL AND product_id IS NOT NULL")
        .selectExpr(
            "customer_id",
            "product_id AS item_1",
            "unix_date(CAST(transaction_date AS DATE)) AS day",
        )
        .groupBy("customer_id", F.expr("shiftright(day, 6) AS stretch"), "item_1")
        .agg(F.expr("bit_or(shiftleft(1L, day & 63)) AS days"))
    )


def _filter_frequent_itemsets(
    occurrences: DataFrame, item_cols: list[str], min_count: int
) -> DataFrame:
    counts = occurrences.groupBy(*item_cols).agg(
        F.expr(f"{_BASKET_COUNT_EXPR} AS baskets")
    )
    return materialize(counts.filter(F.col("baskets") >= min_count), "frequent-sets")


def generate_candidate_itemsets(
    frequent_occurrences: DataFrame, item_cols: list[str]
) -> DataFrame:
    """Generate candidates one item larger using a salted self-join of frequent itemsets on their prefix."""
    *prefix_cols, last_col = item_cols
    next_col = f"item_{len(item_cols) + 1}"
    num_chunks = F.ceil(
        F.count("*").over(Window.partitionBy(*_CUSTOMER_PERIOD_KEY, *prefix_cols))
        / _ITEMSETS_PER_CHUNK
    )
    with_chunk_count = frequent_occurrences.withColumn("pieces", num_chunks)
    join_keys = [*_CUSTOMER_PERIOD_KEY, *prefix_cols, "piece"]
    salted = with_chunk_count.withColumn("piece", F.pmod(F.hash(last_col), "pieces"))
    replicated = with_chunk_count.withColumn(
        "piece", F.expr("explode(sequence(0L, pieces - 1))")
    )
    return (
        salted.repartition(*join_keys)
        .join(
            replicated.withColumnsRenamed(
                {last_col: next_col, "days": "partner_days"}
            ).repartition(*join_keys),
            join_keys,
        )
        .filter(f"{last_col} < {next_col} AND (days & partner_days) != 0")
        .selectExpr(
            *_CUSTOMER_PERIOD_KEY, *item_cols, next_col, "days & partner_days AS days"
        )
    )

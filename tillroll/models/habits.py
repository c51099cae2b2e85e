"""Purchase anomaly detection based on per-customer profiles.

Each profile covers four features: amount, quantity, time of day and payment method. Each is smoothed toward a
global prior, which fully determines a new customer's profile and has less influence as their history grows.

A purchase's anomaly score is the negative log of its likelihood relative to the customer's most typical
purchase, summed over the four features.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillroll.operators.skew import (
    MIN_SPLIT_ROWS,
    compute_salt_counts,
    salted_left_join,
)
from tillroll.session import cached, materialize

ANOMALY_THRESHOLD = math.log(10_000)

# Weight of the global prior, as an equivalent number of a customer's own purchases.
_PRIOR_PURCHASES = 8
_MIN_VARIANCE = 0.05
_DEGREES_OF_FREEDOM = 8
_PERIODS_OF_DAY = 6

_NUMERIC_FEATURES = ("amount", "quantity")
_SUM_EXPRS = {
    "purchases": "1",
    **{f"{name}_sum": f"{name}_trait" for name in _NUMERIC_FEATURES},
    **{f"{name}_squares": f"{name}_trait * {name}_trait" for name in _NUMERIC_FEATURES},
    **{f"hour_{i}": f"INT(hour_trait = {i})" for i in range(_PERIODS_OF_DAY)},
}


@dataclass(frozen=True)
class PurchaseProfiles:
    """Per-customer and global purchase aggregates and payment method counts."""

    customers: DataFrame
    everyone: Row
    own_methods: DataFrame
    common_methods: DataFrame
    pieces: Column | None

    def score(self, sales: DataFrame) -> DataFrame:
        """Add ``score``, ``main_reason`` (the top contributing feature) and ``suspicious`` to a batch or stream."""
        score_exprs = {name: self._measure_surprise(name) for name in _NUMERIC_FEATURES}
        score_exprs |= {
            "hour": self._hour_surprise(),
            "pay_method": self._method_surprise(),
        }
        reasons = ", ".join(
            f"struct({name}_surprise AS surprise, '{name}' AS reason)"
            for name in score_exprs
        )
        enriched_df = salted_left_join(
            _with_features(sales), self.customers, "customer_id", self.pieces, by="seq"
        )
        return (
            salted_left_join(
                enriched_df,
                self.own_methods,
                ["customer_id", "method"],
                self.pieces,
                by="seq",
            )
            .join(self.common_methods, "method", "left")
            .selectExpr(
                *sales.columns,
                *(f"{expr} AS {name}_surprise" for name, expr in score_exprs.items()),
            )
            .selectExpr(
                *sales.columns,
                f"rint(({' + '.join(f'{name}_surprise' for name in score_exprs)}) * 1000) / 1000 AS score",
                f"greatest({reasons}).reason AS main_reason",
            )
            .withColumn("suspicious", F.col("score") >= ANOMALY_THRESHOLD)
        )

    def _blended(self, sum_col: str) -> str:
        """Build SQL for a customer's prior-smoothed mean of a ``_SUM_EXPRS`` entry. Adding 1 avoids zero probabilities."""
        prior = ((self.everyone[sum_col] or 0) + 1) / (
            (self.everyone.purchases or 0) + 1
        )
        return f"((zeroifnull({sum_col}) + {_PRIOR_PURCHASES * prior}D) / (zeroifnull(purchases) + {_PRIOR_PURCHASES}))"

    def _measure_surprise(self, feature: str) -> str:
        """Build SQL scoring a numeric feature under Student's t, whose heavy tails tolerate occasional large orders."""
        mean = self._blended(f"{feature}_sum")
        variance = f"greatest({self._blended(f'{feature}_squares')} - pow({mean}, 2), {_MIN_VARIANCE}D)"
        squared_z_score = f"pow({feature}_trait - {mean}, 2) / {variance}"
        return f"{(_DEGREES_OF_FREEDOM + 1) / 2}D * log1p({squared_z_score} / {_DEGREES_OF_FREEDOM})"

    def _hour_surprise(self) -> str:
        probabilities = f"array({', '.join(self._blended(f'hour_{i}') for i in range(_PERIODS_OF_DAY))})"
        return f"log(array_max({probabilities}) / {probabilities}[hour_trait])"

    def _method_surprise(self) -> str:
        max_prior_count = _smoothed_method_count(
            self.everyone, "0", str(self.everyone.most_uses or 0)
        )
        return f"log(greatest(favourite, {max_prior_count}) / {_smoothed_method_count(self.everyone)})"


def fit_purchase_profiles(
    history: DataFrame, min_split_rows: int = MIN_SPLIT_ROWS
) -> PurchaseProfiles:
    """Fit profiles on historical transactions. Purchases without a customer contribute only to the global prior."""
    columns = (
        "customer_id",
        "total_amount",
        "product_quantity",
        "transaction_date",
        "pay_method",
    )
    with cached(history.select(*columns)) as purchases_df:
        agg_exprs = (
            F.expr(f"sum({expr}) AS {name}") for name, expr in _SUM_EXPRS.items()
        )
        stats_df = materialize(
            _with_features(purchases_df)
            .groupBy("customer_id", "method")
            .agg(*agg_exprs),
            "habits",
        )
        salt_counts = compute_salt_counts(purchases_df, "customer_id", min_split_rows)
    sums = [F.sum(name).alias(name) for name in _SUM_EXPRS]
    method_stats_df = materialize(stats_df.groupBy("method").agg(*sums), "methods")
    global_stats = method_stats_df.agg(
        *sums, F.max("purchases").alias("most_uses")
    ).first()
    global_usage_df = method_stats_df.selectExpr("method", "purchases AS all_uses")
    usage_df = stats_df.withColumn("own_uses", F.col("purchases"))
    max_count = F.expr(f"max({_smoothed_method_count(global_stats)}) AS favourite")
    profiles_df = materialize(
        usage_df.join(global_usage_df, "method")
        .groupBy("customer_id")
        .agg(*sums, max_count),
        "habits",
    )
    return PurchaseProfiles(
        profiles_df,
        global_stats,
        usage_df.select("customer_id", "method", "own_uses"),
        global_usage_df,
        salt_counts,
    )


def _smoothed_method_count(
    global_stats: Row, customer_count: str = "own_uses", global_count: str = "all_uses"
) -> str:
    """Build SQL for a customer's payment method count plus the prior pseudocount. Adding 1 keeps it positive."""
    prior = f"(zeroifnull({global_count}) + 1) / {(global_stats.purchases or 0) + 1}"
    return f"(zeroifnull({customer_count}) + {_PRIOR_PURCHASES} * {prior})"


def _with_features(sales: DataFrame) -> DataFrame:
    """Add asinh-scaled amount and quantity, a four-hour time-of-day bucket and a null-safe payment method key."""
    return sales.withColumns(
        {
            "amount_trait": F.asinh("total_amount"),
            "quantity_trait": F.asinh("product_quantity"),
            "hour_trait": F.expr(
                f"INT(hour(transaction_date) * {_PERIODS_OF_DAY} DIV 24)"
            ),
            "method": F.to_json(F.array("pay_method")),
        }
    )

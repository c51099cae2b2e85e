"""Predict the probability of a repeat purchase.

A logistic regression is trained on a historical snapshot: features are computed as of one horizon before
the cut-off, and the label is whether the customer purchased between then and the cut-off. The model then
scores customers using their features as of the cut-off.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.totals import select_sales_contributions
from tillroll.session import cached, materialize

_FEATURES = (
    "log1p(silence)",
    "log1p(tenure)",
    "log(visits)",
    "log(past_transactions / visits)",
    "log1p(visits_30d)",
    "log1p(visits_90d)",
    "log1p(visits_180d)",
    "silence / tenure",
    "log1p(silence * visits / tenure)",
)


def score_repeat_purchases(
    transactions: DataFrame, cutoff_date: date, horizon_days: int = 90
) -> DataFrame:
    """Score each customer seen before ``cutoff_date`` by their probability of purchasing within ``horizon_days``.

    ``bought_again`` is the actual outcome, included for evaluation. It is never used for training.
    """
    visits = materialize(
        select_sales_contributions(
            transactions.filter("customer_id IS NOT NULL"), "customer_id"
        )
        .groupBy(
            "customer_id",
            F.datediff("transaction_date", F.lit(cutoff_date)).alias("day"),
        )
        .agg(F.count("*").alias("purchases")),
        "visits",
    )
    customers = _build_customer_features(visits, 0, horizon_days)
    training = _build_customer_features(visits, -horizon_days, horizon_days).selectExpr(
        "features", "DOUBLE(bought_again) AS label"
    )
    with cached(training):
        num_examples, num_positives = training.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        if 0 < num_positives < num_examples:
            # With few features, Newton steps need far fewer passes than LogisticRegression's gradient steps.
            regression = GeneralizedLinearRegression(
                family="binomial", regParam=0.001, tol=1e-3, predictionCol="score"
            )
            scored = regression.fit(training).transform(customers)
        else:
            scored = customers.withColumn(
                "score", F.lit((num_positives + 1) / (num_examples + 2))
            )
    return scored.select("customer_id", "past_transactions", "bought_again", "score")


def _build_customer_features(
    visits: DataFrame, as_of_day: int, horizon_days: int
) -> DataFrame:
    """Build point-in-time ``features`` and the repeat-purchase label for customers seen before ``as_of_day``."""
    return (
        visits.withColumn("age", as_of_day - F.col("day"))
        .groupBy("customer_id")
        .agg(
            F.expr("sum(IF(age > 0, purchases, 0)) AS past_transactions"),
            F.expr("min(IF(age > 0, age, NULL)) AS silence"),
            F.expr("max(age) AS tenure"),
            F.expr("count_if(age > 0) AS visits"),
            *(
                F.expr(f"count_if(age BETWEEN 1 AND {days}) AS visits_{days}d")
                for days in (30, 90, 180)
            ),
            F.expr(f"bool_or(age BETWEEN {1 - horizon_days} AND 0) AS bought_again"),
        )
        .filter("visits > 0")
        .withColumn(
            "features", array_to_vector(F.expr(f"array({', '.join(_FEATURES)})"))
        )
    )

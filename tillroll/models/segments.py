"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import from_cents
from tillroll.operators.totals import select_sales_contributions
from tillroll.session import cached, materialize

RFM_COLUMNS = ("recency_days", "transactions", "total_spent")

_MAX_FIT_ATTEMPTS = 10


def compute_customer_rfm(transactions: DataFrame, cutoff_date: date) -> DataFrame:
    """Compute each customer's recency in days, transaction count and spend from sales before ``cutoff_date``."""
    return (
        select_sales_contributions(
            transactions.filter("customer_id IS NOT NULL"), "customer_id"
        )
        .filter(F.col("transaction_date") < cutoff_date)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(cutoff_date), F.max("transaction_date")).alias(
                "recency_days"
            ),
            F.count("*").alias("transactions"),
            from_cents(F.sum("cents")).alias("total_spent"),
        )
    )


def segment_customers(
    transactions: DataFrame, cutoff_date: date, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return customer RFM metrics with a ``segment`` assigned by k-means on their standardised logarithms.

    Segments are numbered from 1 in descending order of spend, so labels are comparable across runs.
    """
    rfm = materialize(
        compute_customer_rfm(transactions, cutoff_date), "customer-measures"
    )
    customers = rfm.withColumn("point", _standardise_features(rfm))
    with cached(_as_vectors(customers.groupBy("point").count())) as points:
        num_distinct_points = points.count()
        if num_distinct_points < 2:
            return rfm.withColumn("segment", F.lit(1))
        model = _fit_kmeans(points, min(num_segments, num_distinct_points), seed)

    centroids = model.clusterCenters()
    by_spend = sorted(
        range(len(centroids)),
        key=lambda cluster: -centroids[cluster][RFM_COLUMNS.index("total_spent")],
    )
    segment = F.array_position(F.lit(by_spend), F.col("prediction")).cast("int")
    return model.transform(_as_vectors(customers)).select(
        *rfm.columns, segment.alias("segment")
    )


def _standardise_features(rfm: DataFrame) -> Column:
    log_cols = [F.expr(f"log1p(greatest({name}, 0))") for name in RFM_COLUMNS]
    stats = rfm.agg(
        *(
            F.struct(F.mean(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in log_cols
        )
    ).first()
    return F.array(
        *(
            (col - mean) / stddev if has_variance else F.lit(0.0)
            for col, (mean, stddev, has_variance) in zip(log_cols, stats)
        )
    )


def _as_vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("point", array_to_vector("point"))


def _fit_kmeans(points: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    """Fit weighted k-means, retrying with a new seed if a cluster is empty, which can happen with very few points."""
    for attempt in range(_MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=num_clusters,
            featuresCol="point",
            weightCol="count",
            initMode="random" if attempt else "k-means||",
            maxIter=60,
            tol=0.01,
            seed=seed + attempt,
        ).fit(points)
        if all(model.summary.clusterSizes):
            break
    return model

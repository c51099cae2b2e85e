"""Recommend products that a customer has not purchased yet.

The customer-product matrix is factorised with implicit-feedback ALS (Hu, Koren and Volinsky, 2008), which trains
on all purchases at a cost linear in their number. The item factors are then broadcast, and each task scores its
customers against the full catalogue. The data collected per customer is bounded by the catalogue size, not by
the number of sales.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.running import with_rank
from tillroll.operators.skew import compute_salt_counts, salted_left_join
from tillroll.schemas import INT, STRING, schema_of
from tillroll.session import materialize, partition_count
from tillroll.sources.parquet import create_empty_df

NUM_FACTORS = 16
# The item factors take 128 MB at this catalogue size.
MAX_PRODUCTS = 2_000_000

_RECOMMENDATION_SCHEMA = schema_of(customer_id=STRING, place=INT, product_id=STRING)
_PURCHASES_PER_BLOCK = 1_000_000


def recommend(history: DataFrame, top_k: int = 5) -> DataFrame:
    """Return each customer's ``top_k`` unpurchased products, using the products in ``history`` as candidates."""
    spark = history.sparkSession
    purchases = materialize(
        history.select("customer_id", "product_id").dropna().distinct(),
        "owned-products",
    )
    if not (num_purchases := purchases.count()):
        return create_empty_df(spark, _RECOMMENDATION_SCHEMA)
    products = with_rank(
        purchases.select("product_id").distinct(), "product_id"
    ).withColumnRenamed("rank", "item")
    if products.count() > MAX_PRODUCTS:
        raise ValueError(
            f"more than {MAX_PRODUCTS} products; recommend within each department instead"
        )
    customers = with_rank(
        purchases.select("customer_id").distinct(), "customer_id"
    ).withColumnRenamed("rank", "user")
    ratings = salted_left_join(
        purchases,
        products,
        "product_id",
        compute_salt_counts(purchases, "product_id"),
        by="customer_id",
    )
    ratings = materialize(
        ratings.join(customers, "customer_id").withColumn("rating", F.lit(1.0)),
        "ownership",
    )

    num_blocks = max(
        min(partition_count(spark), 4), num_purchases // _PURCHASES_PER_BLOCK
    )
    als = ALS(
        implicitPrefs=True, rank=NUM_FACTORS, alpha=20, regParam=3, maxIter=8, seed=0
    ).setNumBlocks(num_blocks)
    model = als.fit(ratings)
    catalogue = (
        products.join(model.itemFactors.toDF("item", "factors"), "item")
        .toArrow()
        .sort_by("item")
    )
    user_items = ratings.groupBy("user", "customer_id").agg(
        F.collect_list(F.col("item") - 1).alias("bought")
    )
    return _top_unpurchased_products(
        user_items.join(model.userFactors.toDF("user", "factors"), "user"),
        catalogue,
        top_k,
    )


def _top_unpurchased_products(
    customers: DataFrame, catalogue: pa.Table, top_k: int
) -> DataFrame:
    item_factors = (
        catalogue["factors"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FACTORS)
    )
    catalogue_bc = customers.sparkSession.sparkContext.broadcast(
        (catalogue["product_id"].combine_chunks(), item_factors)
    )

    @F.arrow_udf("array<string>")
    def recommend_udf(user_factors: pa.Array, purchased_items: pa.Array) -> pa.Array:
        product_ids, item_factors = catalogue_bc.value

        def recommend_for_user(
            user_vector: pa.Scalar, purchased_indices: pa.Scalar
        ) -> list[str]:
            scores = item_factors @ user_vector.values.to_numpy()
            scores[purchased_indices.values.to_numpy()] = -np.inf
            count = min(top_k, len(scores) - len(purchased_indices))
            top_indices = np.sort(np.argpartition(-scores, count - 1)[:count])
            return product_ids.take(
                top_indices[np.argsort(-scores[top_indices], kind="stable")]
            ).to_pylist()

        return pa.array(
            map(recommend_for_user, user_factors, purchased_items),
            pa.list_(pa.string()),
        )

    ranked = customers.select(
        "customer_id",
        F.posexplode_outer(recommend_udf("factors", "bought")).alias(
            "place", "product_id"
        ),
    )
    return ranked.filter("place IS NOT NULL").withColumn("place", F.col("place") + 1)

"""Tests that compare estimates with exact values and backtest models on data after their cutoff date."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    parse_timestamp,
    data_dir,
    expected_rows,
    make_df,
    rows,
    make_sale,
)
from tillroll.models.forecast import forecast_sales
from tillroll.models.habits import fit_purchase_profiles
from tillroll.models.recommendations import recommend
from tillroll.models.repeat_purchase import score_repeat_purchases
from tillroll.models.segments import RFM_COLUMNS, segment_customers
from tillroll.operators.feed import current
from tillroll.plans import models, reports
from tillroll.schemas import FEED_SCHEMA
from tillroll.sources.dataset import read_feed

NEW_YEAR = date(2025, 1, 1)


@pytest.fixture(params=["shop", "awkward"])
def folder(request, awkward_dir):
    """Return the path to the shop dataset (large enough to measure accuracy) or the edge-case dataset (for exact checks)."""
    return data_dir("sf0.1") if request.param == "shop" else awkward_dir


def expected_pandas_df(query_name: str, folder: str) -> pd.DataFrame:
    return expected_rows(query_name, folder).to_pandas()


def test_approx_active_customers_are_close_to_exact_counts(spark, folder):
    daily_groups = (
        expected_pandas_df("countable_sales", folder)
        .dropna(subset="customer_id")
        .groupby("sale_day")
        .customer_id
    )
    customers_by_day = daily_groups.agg(set).to_dict()
    actual = rows(reports.approx_active_customers(spark, folder))
    assert {day: count for day, count, _, _ in actual} == daily_groups.size().to_dict()
    for day, _, active_1d, active_30d in actual:
        customers_30d = set().union(
            *(
                customers_by_day.get(day - timedelta(days_ago), ())
                for days_ago in range(30)
            )
        )
        assert (active_1d, active_30d) == pytest.approx(
            (len(customers_by_day[day]), len(customers_30d)), rel=0.03, abs=1
        )


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    groups = defaultdict(list)
    for day, currency, amount in rows(
        expected_rows("current_sales", folder), "sale_day", "currency", "total_amount"
    ):
        groups[day.year, day.month, currency].append(amount)
    actual = rows(reports.approx_amount_quantiles(spark, folder))
    assert {row[:3]: row[3] for row in actual} == {
        key: len(amounts) for key, amounts in groups.items()
    }
    for row in actual:
        amounts = np.sort(groups[row[:3]])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:], strict=True):
            ranks = np.flatnonzero(amounts == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(amounts)).min()
                <= 0.001 * len(amounts) + 1
            )


def test_segments_have_low_inertia_and_assign_customers_to_nearest_centroid(
    spark, folder
):
    cut_off = date(2025, 4, 1)
    customers = (
        models.customer_segments(spark, folder)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    purchases = (
        expected_pandas_df("current_sales", folder)
        .query("sale_day < @cut_off")
        .groupby("customer_id")
    )
    assert (
        customers.recency_days.to_dict()
        == purchases.sale_day.max().map(lambda day: (cut_off - day).days).to_dict()
    )
    assert customers.transactions.to_dict() == purchases.size().to_dict()
    assert (
        customers.total_spent.to_dict()
        == purchases.amount.sum().astype(float).to_dict()
    )

    log_features = np.log1p(customers[list(RFM_COLUMNS)].clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers.segment).mean()
    squared_distances = ((scaled_features.values[:, None] - centroids.values) ** 2).sum(
        axis=2
    )
    assigned_squared_distances = squared_distances[
        np.arange(len(scaled_features)), customers.segment - 1
    ]
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (assigned_squared_distances == squared_distances.min(axis=1)).mean() >= 0.97
    assert assigned_squared_distances.sum() <= 0.4 * (scaled_features.values**2).sum()


@pytest.mark.parametrize("different", [1, 3, 5])
def test_segment_count_matches_number_of_distinct_feature_vectors(spark, different):
    amounts = [1.0] * 40 + [1.01, 1.02, 1.03, 1e6][: different - 1]
    sales_df = make_df(
        spark,
        FEED_SCHEMA,
        (
            make_sale(n, amount=amount, customer_id=f"c{n}")
            for n, amount in enumerate(amounts)
        ),
    )
    segments_df = segment_customers(sales_df, NEW_YEAR).select("segment").distinct()
    assert rows(segments_df) == [(segment,) for segment in range(1, different + 1)]


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    times = [datetime(2025, 1, 1) + timedelta(offset) for offset in range(-70, 7)]
    regular_sales = [
        make_sale(0, amount=30.0 if time.weekday() == 5 else 10.0, time=time)
        for time in times
    ]
    outliers = [make_sale(0, amount=1e7, time=time) for time in times[-9:]]
    actual = rows(
        forecast_sales(make_df(spark, FEED_SCHEMA, regular_sales + outliers), NEW_YEAR),
        "forecast_date",
        "forecast_sales",
    )
    assert {(day.weekday() == 5, forecast) for day, forecast in actual} == {
        (True, 30.0),
        (False, 10.0),
    }


def test_weekly_bulk_orders_in_different_categories_are_not_treated_as_seasonality(
    spark,
):
    times = [
        parse_timestamp("2025-01-01") - timedelta(days_ago) for days_ago in range(1, 99)
    ]
    sales = [
        make_sale(0, time=time, product_name=f"category {n}")
        for time in times
        for n in range(20)
    ]
    sales += [
        make_sale(0, amount=1e7, time=time, product_name=f"category {n}")
        for n, time in enumerate(times[::7])
    ]
    forecasts = rows(
        forecast_sales(make_df(spark, FEED_SCHEMA, sales), NEW_YEAR), "forecast_sales"
    )
    assert (10.0,) <= min(forecasts) <= max(forecasts) <= (11.0,)


def test_forecast_adapts_to_recent_level_shift(spark):
    sales = [
        make_sale(
            0,
            "t",
            15.0 if days_ago <= 10 else 10.0,
            parse_timestamp("2025-01-01") - timedelta(days_ago),
        )
        for days_ago in range(1, 99)
    ]
    assert set(
        rows(
            forecast_sales(make_df(spark, FEED_SCHEMA, sales), NEW_YEAR),
            "forecast_sales",
        )
    ) == {(15.0,)}


def test_repeat_scores_separate_returning_from_churned_customers(
    spark, folder, awkward_dir
):
    purchases = expected_pandas_df("current_sales", folder).dropna(subset="customer_id")
    scores = (
        models.repeat_purchase_scores(spark, folder).toPandas().set_index("customer_id")
    )
    holdout_customers = set(
        purchases[purchases.sale_day.between(NEW_YEAR, date(2025, 3, 31))].customer_id
    )
    assert scores.past_transactions.to_dict() == Counter(
        purchases[purchases.sale_day < NEW_YEAR].customer_id
    )
    assert set(scores.index[scores.bought_again]) == holdout_customers & set(
        scores.index
    )
    assert scores.score.between(0, 1).all()
    if folder != awkward_dir:
        positives = scores.bought_again.sum()
        negatives = (~scores.bought_again).sum()
        concordant_pairs = (
            scores.score.rank()[scores.bought_again].sum()
            - positives * (positives + 1) / 2
        )
        assert concordant_pairs / (positives * negatives) >= 0.78
        assert (
            (scores.score - scores.bought_again) ** 2
        ).mean() < scores.bought_again.var(ddof=0)


def test_repeat_scores_do_not_leak_future_data(spark):
    all_sales_df = current(read_feed(spark, data_dir("sf0.001")))
    history_df = all_sales_df.where(F.col("transaction_date").cast("date") < NEW_YEAR)
    full_data_scores = dict(
        rows(score_repeat_purchases(all_sales_df, NEW_YEAR), "customer_id", "score")
    )
    history_only_scores = dict(
        rows(score_repeat_purchases(history_df, NEW_YEAR), "customer_id", "score")
    )
    assert full_data_scores == pytest.approx(history_only_scores)


def test_recommendations_exclude_purchased_products_and_beat_bestseller_baseline(
    spark, folder, awkward_dir
):
    purchases = expected_pandas_df("current_sales", folder).dropna(
        subset=["customer_id", "product_id"]
    )
    is_history = purchases.sale_day < NEW_YEAR
    history_by_customer = (
        purchases[is_history].groupby("customer_id").product_id.agg(set).to_dict()
    )
    holdout_by_customer = (
        purchases[~is_history].groupby("customer_id").product_id.agg(set).to_dict()
    )
    buyer_counts = Counter(
        product for products in history_by_customer.values() for product in products
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations = defaultdict(dict)
    for customer, rank, product in rows(models.product_recommendations(spark, folder)):
        recommendations[customer][product] = rank
    assert recommendations.keys() <= history_by_customer.keys()
    hits = bestseller_hits = 0
    for customer, products in history_by_customer.items():
        candidates = [product for product in bestsellers if product not in products]
        assert list(recommendations[customer].values()) == list(
            range(1, len(candidates[:5]) + 1)
        )
        assert recommendations[customer].keys() <= set(candidates)
        hits += not holdout_by_customer.get(customer, set()).isdisjoint(
            recommendations[customer]
        )
        bestseller_hits += not holdout_by_customer.get(customer, set()).isdisjoint(
            candidates[:5]
        )
    assert folder == awkward_dir or hits >= 1.25 * bestseller_hits


def test_recommends_remaining_products_when_customer_has_purchased_almost_all(spark):
    products_by_customer = {
        "guest": range(298),
        "other": range(300),
        "collector": range(300),
    }
    sales = [
        make_sale(0, customer_id=customer, product_id=f"p{n}")
        for customer, products in products_by_customer.items()
        for n in products
    ]
    recommendations_df = recommend(make_df(spark, FEED_SCHEMA, sales))
    assert rows(recommendations_df, "customer_id", "product_id") == [
        ("guest", "p298"),
        ("guest", "p299"),
    ]


@pytest.mark.parametrize("min_split_rows", [10, 10_000])
def test_purchase_is_scored_against_its_customer_profile(spark, min_split_rows):
    wholesale = {
        "customer_id": "trader",
        "amount": 9000.0,
        "product_quantity": 400,
        "pay_method": "wire",
    }
    history = [
        make_sale(n, amount=10.0 + n % 7, customer_id=f"c{n % 20}") for n in range(2000)
    ]
    history += [make_sale(0, **wholesale)] * 60
    new_sales = [
        make_sale(1),
        make_sale(2, **wholesale),
        make_sale(3, customer_id="newcomer"),
        make_sale(4, customer_id=None),
        make_sale(5, amount=9000.0),
        make_sale(6, product_quantity=400),
        make_sale(7, time="2024-01-31 03:00"),
        make_sale(8, pay_method="voucher"),
    ]
    scored_df = fit_purchase_profiles(
        make_df(spark, FEED_SCHEMA, history), min_split_rows
    ).score(make_df(spark, FEED_SCHEMA, new_sales))
    assert scored_df.count() == len(new_sales)
    flagged = rows(scored_df.where("suspicious"), "seq", "main_reason")
    assert flagged == [(5, "amount"), (6, "quantity"), (7, "hour"), (8, "pay_method")]


def test_unseen_payment_method_scores_as_anomalous_regardless_of_cardinality(spark):
    history = [
        make_sale(n, customer_id=f"c{n % 7}", pay_method=f"method {n % 7}")
        for n in range(1400)
    ]
    history += [make_sale(0, customer_id="loner", pay_method="eighth")] * 50
    new_sales = [
        make_sale(n, customer_id="loner", pay_method=method)
        for n, method in enumerate(["eighth", "ninth", None])
    ]
    scored_df = fit_purchase_profiles(make_df(spark, FEED_SCHEMA, history)).score(
        make_df(spark, FEED_SCHEMA, new_sales)
    )
    # Log ratio of the customer's 50 uses of their usual method to the prior weight of one use in all 1,450 purchases.
    expected_unseen_score = pytest.approx(np.log(50 / (8 / 1450)), abs=0.01)
    assert rows(scored_df, "seq", "score") == [
        (0, pytest.approx(0, abs=0.01)),
        (1, expected_unseen_score),
        (2, expected_unseen_score),
    ]

"""Tests for standard and legacy totals, using hand-computed results for seven sales on which they differ."""

from datetime import date

import pytest

from tests.support import make_df, rows, make_sale
from tillroll.operators import legacy_totals
from tillroll.operators.feed import current
from tillroll.operators.net_sales import net_and_overcount
from tillroll.operators.running import running_totals
from tillroll.operators.totals import compute_all_totals, union_totals, compute_totals
from tillroll.schemas import (
    FEED_SCHEMA,
    SALES_PER_CATEGORY,
    SALES_PER_DAY,
    SALES_PER_MONTH,
    TOTALS,
)

DEC_31 = date(2023, 12, 31)
JAN_31 = date(2024, 1, 31)
FEB_1 = date(2024, 2, 1)
NEXT_JAN = date(2025, 1, 15)


@pytest.fixture
def sales(spark):
    return make_df(
        spark,
        FEED_SCHEMA,
        [
            make_sale(1, "t1", 20.0, "2024-01-31 10:00"),
            make_sale(
                2, "t2", 5.5, "2024-01-31 11:00", product_name="mat", currency="BBB"
            ),
            make_sale(3, "t3", 29.0, "2024-02-01 09:00"),
            make_sale(4, "t4", 3.0, "2024-02-01 09:00:00.000999", product_name="tray"),
            make_sale(5, "t5", 100.0, "2025-01-15 12:00", product_name="mat"),
            make_sale(6, "t1", 30.0, "2024-01-31 10:00"),
            make_sale(7, "t6", 0.0, "2023-12-31 23:59:59", product_name="stool"),
        ],
    )


def test_category_totals(sales):
    assert rows(compute_totals(sales, SALES_PER_CATEGORY)) == [
        (DEC_31, "stool", 0.0),
        (JAN_31, "lamp", 50.0),
        (JAN_31, "mat", 5.5),
        (FEB_1, "lamp", 29.0),
        (FEB_1, "tray", 3.0),
        (NEXT_JAN, "mat", 100.0),
    ]


def test_daily_totals(sales):
    assert rows(compute_totals(sales, SALES_PER_DAY)) == [
        (DEC_31, 0.0),
        (JAN_31, 55.5),
        (FEB_1, 32.0),
        (NEXT_JAN, 100.0),
    ]


def test_monthly_totals(sales):
    expected = [(2023, 12, 0.0), (2024, 1, 55.5), (2024, 2, 32.0), (2025, 1, 100.0)]
    assert rows(compute_totals(sales, SALES_PER_MONTH)) == expected


def test_single_pass_totals_match_separate_aggregations(sales):
    assert rows(compute_all_totals(sales)) == rows(
        union_totals(compute_totals(sales, spec) for spec in TOTALS)
    )


def test_legacy_category_totals_aggregate_across_days(sales):
    assert rows(legacy_totals.lifetime_category_totals(sales, ["seq"])) == [
        (DEC_31, "stool", 0.0),
        (JAN_31, "lamp", 79.0),
        (JAN_31, "mat", 105.5),
        (FEB_1, "tray", 3.0),
    ]


def test_legacy_daily_totals_use_last_updated_millisecond(sales):
    expected = [(DEC_31, 0.0), (JAN_31, 50.0), (FEB_1, 32.0), (NEXT_JAN, 100.0)]
    assert (
        rows(legacy_totals.last_updated_millisecond_totals(sales, ["seq"])) == expected
    )


def test_legacy_monthly_totals_have_bucket_collisions(sales):
    buckets = legacy_totals.month_bucket_totals(sales, ["seq"])
    assert rows(buckets, "year", "month", "total_sales") == [
        (2023, 12, 0.0),
        (2024, 1, 55.5),
        (2024, 2, 132.0),
    ]


def test_running_totals(sales):
    assert rows(
        running_totals(sales), "seq", "category_running", "day_running", "month_running"
    ) == [
        (1, 20.0, 20.0, 20.0),
        (2, 5.5, 25.5, 25.5),
        (3, 49.0, 29.0, 29.0),
        (4, 3.0, 32.0, 32.0),
        (5, 105.5, 100.0, 100.0),
        (6, 79.0, 55.5, 55.5),
        (7, 0.0, 0.0, 0.0),
    ]


def test_correction_supersedes_original_version(sales):
    assert rows(current(sales), "seq") == [(seq,) for seq in range(2, 8)]
    assert (JAN_31, "lamp", 1, 30.0, 1, 20.0) in rows(net_and_overcount(sales))

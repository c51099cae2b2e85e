"""Tests for the feed streaming jobs across multiple micro-batches, restarts and batch replays."""

import random
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    parse_timestamp,
    add_stream_file,
    expected_rows,
    delete_last_commits,
    split_into_batches,
    read_records,
    rows,
    make_sale,
)
from tillroll.operators.sessions import SESSIONS
from tillroll.schemas import FEED_SCHEMA, TOTALS
from tillroll.settings import TEXT_LOG, Settings
from tillroll.sinks.targets import open_folder_table
from tillroll.sources import parquet
from tillroll.streaming.change_feed import run_change_feed
from tillroll.streaming.heavy_hitters import HEAVY_HITTERS, run_heavy_hitters
from tillroll.streaming.net_sales import NET_SALES, run_net_sales
from tillroll.streaming.resends import run_resend_filter
from tillroll.streaming.sessions import run_sessions
from tillroll.streaming.text_log import read_log_records, run_text_log


@pytest.fixture
def settings(tmp_path):
    return Settings(
        f"{tmp_path}/output",
        state=f"{tmp_path}/state",
        input=f"{tmp_path}/feed",
        state_partitions=3,
    )


@pytest.fixture
def run_over(spark, settings):
    """Return a runner that starts a job once per batch, replaying the previous batch on each restart."""

    def run(job, batches, settings=settings):
        for batch in batches:
            delete_last_commits(settings.state)
            add_stream_file(settings.input, FEED_SCHEMA, batch)
            job(spark, settings)

    return run


def test_text_log_contains_each_record_exactly_once(
    spark, settings, run_over, awkward_dir
):
    run_over(run_text_log, split_into_batches(read_records(awkward_dir, "txn_feed"), 2))
    expected = expected_rows("transaction_text_log", awkward_dir)
    assert_same_rows(read_log_records(spark, settings), expected)
    text = "".join(
        path.read_bytes().decode()
        for path in Path(settings.output_path(TEXT_LOG)).glob("part-*")
    )
    assert sorted(record + "}" for record in text.split("}\n")[:-1]) == sorted(
        expected["line"].to_pylist()
    )


def test_console_prints_all_records_without_truncation(
    spark, settings, run_over, printed
):
    run_over(
        run_text_log,
        [[make_sale(n, product_brand="x" * 5000) for n in range(30)]],
        replace(settings, console=True),
    )
    assert printed() == [
        line for (line,) in rows(read_log_records(spark, settings), "line")
    ]
    assert len(printed()) == 30 and "x" * 5000 in printed()[0]


def test_resend_filter_fails_when_original_arrives_after_duplicate(run_over):
    with pytest.raises(StreamingQueryException, match="2 comes after its copy 5"):
        run_over(run_resend_filter, [[make_sale(5)], [make_sale(2)]])


def test_sessions_merge_across_midnight(spark, settings, run_over):
    run_over(
        run_sessions,
        [
            [make_sale(1, time="2024-01-01 23:50")],
            [make_sale(2, time="2024-01-02 00:10")],
        ],
    )
    assert rows(open_folder_table(spark, settings, SESSIONS).read(), "row_count") == [
        (2,)
    ]


def test_change_feed_fails_when_late_record_would_rewrite_published_totals(run_over):
    with pytest.raises(
        StreamingQueryException, match="goes back in seq for category lamp"
    ):
        run_over(run_change_feed, [[make_sale(5)], [make_sale(6), make_sale(4)]])


def test_net_sales_deletes_day_with_no_remaining_transactions(
    spark, settings, run_over
):
    run_over(
        run_net_sales,
        [
            [make_sale(2, time="2024-01-01")],
            [make_sale(3, amount=7.0, time="2024-01-02")],
            [make_sale(1)],
        ],
    )
    assert rows(open_folder_table(spark, settings, NET_SALES).read()) == [
        (date(2024, 1, 2), 1, 7.0)
    ]


def test_late_purchase_merges_two_sessions(spark, settings, run_over):
    first_batch = [
        make_sale(seq, time=f"2024-01-01 {time}")
        for seq, time in enumerate(["10:00", "11:00", "11:30:00.000001"])
    ]
    run_over(run_sessions, [first_batch, [make_sale(4, time="2024-01-01 10:30")]])
    assert rows(
        open_folder_table(spark, settings, SESSIONS).read(),
        "session_start",
        "session_end",
        "row_count",
    ) == [
        (parse_timestamp("2024-01-01 10:00"), parse_timestamp("2024-01-01 11:00"), 3),
        (
            parse_timestamp("2024-01-01 11:30:00.000001"),
            parse_timestamp("2024-01-01 11:30:00.000001"),
            1,
        ),
    ]


def test_heavy_hitters_stay_within_error_bounds_at_high_cardinality(
    spark, settings, run_over
):
    total = 100_000
    counts = {
        "guest": 30_000,
        None: 5000,
        "": 700,
        "just enough": 500,
        "in between": 450,
        "too few": 399,
    }
    customers = [
        *Counter(counts).elements(),
        *map(str, range(total - sum(counts.values()))),
    ]
    random.Random(1).shuffle(customers)
    run_over(
        run_heavy_hitters,
        split_into_batches(
            [
                make_sale(seq, customer_id=customer)
                for seq, customer in enumerate(customers)
            ],
            3,
        ),
    )

    actual = rows(open_folder_table(spark, settings, HEAVY_HITTERS).read())
    assert {label for _, label, _, _ in actual} - {"in between"} == {
        "guest",
        "",
        "just enough",
        "p1",
    }
    for dimension, label, estimate, total_rows in actual:
        assert (
            abs(estimate - (total if dimension == "product" else counts[label]))
            <= total / 2000
        )
        assert total_rows == total

"""Tests for money arithmetic, timestamp handling and transaction serialization."""

import random
from datetime import datetime
from decimal import Decimal

from tests.support import parse_timestamp, make_df, rows, make_sale
from tillroll.functions.encoding import bulk_action, document_json, log_line
from tillroll.functions.money import line_total, money_sum
from tillroll.functions.times import (
    epoch_millis,
    format_time,
    format_time_compact,
    parse_time,
    time_literal,
)
from tillroll.schemas import FEED_SCHEMA


def test_sums_are_exact_regardless_of_partitioning(spark):
    amounts = [999_999_999.99, *[0.1, 0.07] * 500, -999_999_999.98]
    feed_df = make_df(
        spark,
        FEED_SCHEMA,
        (make_sale(seq, amount=amount) for seq, amount in enumerate(amounts)),
    )
    assert {
        feed_df.repartition(num_partitions).select(money_sum("total_amount")).first()[0]
        for num_partitions in (1, 3, 7)
    } == {85.01}


def test_line_totals_match_decimal_arithmetic(spark):
    rng = random.Random(1)
    pairs = [
        (Decimal(rng.randint(-(10**8), 10**8)) / 100, rng.randint(-999, 999))
        for _ in range(5000)
    ]
    feed_df = make_df(
        spark,
        FEED_SCHEMA,
        (
            make_sale(i, product_price=float(p), product_quantity=q)
            for i, (p, q) in enumerate(pairs)
        ),
    )
    assert rows(feed_df.select("seq", line_total())) == [
        (i, float(p * q)) for i, (p, q) in enumerate(pairs)
    ]


def test_line_total_avoids_negative_zero(spark):
    feed_df = make_df(
        spark, FEED_SCHEMA, [make_sale(1, product_price=0.0, product_quantity=-1)]
    )
    assert str(feed_df.select(line_total()).first()[0]) == "0.0"


def test_timestamps_round_trip_through_formatting_and_parsing(spark):
    times = [
        datetime.min,
        parse_timestamp("1582-10-10 12:00"),
        parse_timestamp("2024-03-10 02:30:00.120"),
        parse_timestamp("2024-11-03 01:30"),
        datetime.max,
    ]
    feed_df = make_df(spark, FEED_SCHEMA, (make_sale(1, time=time) for time in times))
    formatted_df = feed_df.select(
        format_time("transaction_date"), format_time_compact("transaction_date")
    ).toDF("full", "brief")
    assert rows(
        formatted_df.select("full", parse_time("full"), parse_time("brief"))
    ) == [(time.isoformat(" ", "microseconds"), time, time) for time in times]


def test_epoch_millis_rounds_down_before_and_after_epoch(spark):
    times = [
        "1969-12-31 23:59:59.9995",
        "1970-01-01 00:00:00.0009",
        "1970-01-01 00:00:00.001",
    ]
    feed_df = make_df(spark, FEED_SCHEMA, (make_sale(1, time=time) for time in times))
    assert rows(feed_df.select(epoch_millis("transaction_date"))) == [(-1,), (0,), (1,)]


def test_timezone_aware_timestamp_is_converted_to_utc(spark):
    assert rows(
        spark.range(1).select(time_literal(parse_timestamp("2024-03-10 04:30+02:00")))
    ) == [(parse_timestamp("2024-03-10 02:30"),)]


def test_serializes_documents_bulk_actions_and_log_lines(spark):
    row = make_sale(1, 'a"b', 12_500_000.0, "2024-01-31 10:00:00.25")
    row |= {"product_price": 20.0, "product_brand": None, "currency": "é/\n"}
    serialized_df = make_df(spark, FEED_SCHEMA, [row]).select(
        document_json(), bulk_action("shop", "transaction_id"), log_line()
    )
    assert list(serialized_df.first()) == [
        '{"transactionId":"a\\"b","productId":"p1","productName":"lamp","productPrice":20.0,"productQuantity":1,'
        '"productBrand":null,"totalAmount":1.25E7,"currency":"é/\\n","customerId":"c1",'
        '"transactionDate":"2024-01-31 10:00:00.250000","payMethod":"card"}',
        '{"index":{"_index":"shop","_id":"a\\"b"}}',
        "Transaction{transactionId='a\"b', productId='p1', productName='lamp', productPrice=20.0, productQuantity=1, "
        "productBrand='null', totalAmount=1.25E7, currency='é/\n', customerId='c1', "
        "transactionDate=2024-01-31 10:00:00.25, payMethod='card'}",
    ]


def test_amounts_are_serialized_in_shortest_form(spark):
    amounts_df = spark.range(2_000_000).selectExpr(
        "pmod(xxhash64(id), CAST(pow(10, id % 11 + 1) AS BIGINT)) AS cents"
    )
    round_trip_df = amounts_df.selectExpr(
        "cents", "CAST(CAST(cents / 100 AS STRING) AS DECIMAL(30, 20)) AS amount"
    )
    assert round_trip_df.filter("amount * 100 != cents").isEmpty()

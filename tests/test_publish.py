"""Tests for the publisher and for writing to and reading from the topic."""

import ast
import json
from collections import Counter
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tests.support import (
    assert_same_rows,
    parse_timestamp,
    data_dir,
    add_stream_file,
    expected_rows,
    delete_last_commits,
    make_df,
    split_into_batches,
    make_message,
    read_records,
    rows,
    make_sale,
    write_file,
)
from tillroll.files import Location
from tillroll.operators.log_health import find_offset_gaps
from tillroll.plans.exports import publish_transactions, publisher_delivery_log
from tillroll.schemas import (
    CHECKOUT_SCHEMA,
    MESSAGE_SCHEMA,
    MESSAGES_PER_CATEGORY,
    SALES_PER_MONTH,
    UNPRICED_CHECKOUTS,
)
from tillroll.settings import Settings, Topic
from tillroll.sinks import topic as topic_sink
from tillroll.sinks.targets import open_folder_table
from tillroll.sources import topic as topic_source
from tillroll.sources.parquet import read_table
from tillroll.streaming.publish import publish, run_publisher
from tillroll.streaming.sales import run_sales_stream

MESSAGE_FIELDS = [
    "transactionId",
    "productId",
    "productName",
    "productPrice",
    "productQuantity",
    "productBrand",
    "currency",
    "customerId",
    "transactionDate",
    "payMethod",
    "totalAmount",
]


def is_priced(checkout: dict) -> bool:
    return (
        checkout["product_price"] is not None
        and checkout["product_quantity"] is not None
    )


@pytest.mark.parametrize("data", ["shop", "awkward"])
def test_priced_checkouts_round_trip_through_messages(spark, awkward_dir, data):
    input_dir = awkward_dir if data == "awkward" else data_dir("sf0.01")
    published = []
    for key, value, total in rows(publish_transactions(spark, input_dir)):
        fields = json.loads(value)
        assert (list(fields), fields["transactionId"], fields["totalAmount"]) == (
            MESSAGE_FIELDS,
            key,
            total,
        )
        published.append(tuple(fields.values()))
    assert Counter(published) == Counter(
        (*row.values(), round(row["product_price"] * row["product_quantity"], 2))
        for row in read_records(input_dir, "checkouts")
        if is_priced(row)
    )


def test_publisher_and_consumer_resume_from_checkpoints(spark, tmp_path, awkward_dir):
    settings = Settings(
        str(tmp_path / "output"),
        state=str(tmp_path / "state"),
        input=str(tmp_path / "checkouts"),
        topic=Topic(folder=str(tmp_path / "topic"), partitions=3),
        targets=[MESSAGES_PER_CATEGORY.name],
        state_partitions=2,
    )
    checkouts = read_records(awkward_dir, "checkouts")
    first_batch, second_batch = split_into_batches(checkouts, 2)
    for batch in (first_batch, [], second_batch):
        delete_last_commits(settings.state)
        add_stream_file(settings.input, CHECKOUT_SCHEMA, batch)
        run_publisher(spark, settings)
        run_sales_stream(spark, settings)

    totals_df = open_folder_table(spark, settings, MESSAGES_PER_CATEGORY).read()
    assert_same_rows(totals_df, expected_rows("checkout_to_totals", awkward_dir))
    assert open_folder_table(spark, settings, UNPRICED_CHECKOUTS).read().count() == sum(
        not is_priced(c) for c in checkouts
    )
    key_partitions = set(
        rows(
            read_table(spark, settings.topic.folder, MESSAGE_SCHEMA),
            "msg_key",
            "msg_partition",
        )
    )
    assert len(key_partitions) == len(dict(key_partitions))
    assert {partition for _, partition in key_partitions} == {0, 1, 2}
    assert find_offset_gaps(
        read_table(spark, settings.topic.folder, MESSAGE_SCHEMA)
    ).isEmpty()


@pytest.mark.parametrize("data", ["shop", "awkward"])
def test_delivery_log_lists_each_record_with_partition_and_offset(
    spark, awkward_dir, data
):
    input_dir = awkward_dir if data == "awkward" else data_dir("sf0.01")
    log = rows(publisher_delivery_log(spark, input_dir))
    logged_records = []
    for key, total, partition, offset, echo, receipt in log:
        fields = ast.literal_eval(echo)
        assert (list(fields), fields["totalAmount"], len(echo.splitlines())) == (
            MESSAGE_FIELDS,
            total,
            1,
        )
        position = f"financial_transactions [{partition}] at offset {offset}"
        assert receipt == f"User record {key} successfully produced to {position}"
        logged_records.append(tuple(fields.values())[:-1])
    priced_checkouts = filter(is_priced, read_records(input_dir, "checkouts"))
    assert Counter(logged_records) == Counter(
        tuple(row.values()) for row in priced_checkouts
    )
    sizes = Counter(row[2] for row in log)
    assert {row[2:4] for row in log} == {
        (partition, n) for partition, size in sizes.items() for n in range(size)
    }


@pytest.mark.parametrize("given", ["checkouts", "checkouts/all.parquet"])
def test_preserves_version_order_for_file_and_directory_input(spark, tmp_path, given):
    checkouts = [
        make_sale(0, f"t{n % 50}", float(n), time=None, customer_id=str(hash(str(n))))
        for n in range(40_000)
    ]
    write_file(tmp_path / "checkouts" / "all.parquet", CHECKOUT_SCHEMA, checkouts)
    settings = Settings(
        f"{tmp_path}/output",
        input=f"{tmp_path}/{given}",
        topic=Topic(folder=f"{tmp_path}/topic"),
    )
    run_publisher(spark, settings)
    sorted_rows = rows(
        read_table(spark, settings.topic.folder, MESSAGE_SCHEMA),
        "msg_key",
        "msg_offset",
        "msg_value",
    )
    published = [
        (key.decode(), json.loads(value)["totalAmount"])
        for key, _, value in sorted_rows
    ]
    assert published == sorted(
        (row["transaction_id"], row["total_amount"]) for row in checkouts
    )


def test_console_reports_success_only_for_delivered_records(
    spark, tmp_path, monkeypatch, printed
):
    def failing_make_folder(location):
        raise OSError("the topic is away")

    settings = Settings(
        f"{tmp_path}/output",
        topic=Topic(folder=f"{tmp_path}/topic", partitions=1),
        console=True,
    )
    publish(
        make_df(
            spark, CHECKOUT_SCHEMA, [make_sale(0, "a", time=None, currency='x":null')]
        ),
        settings,
    )
    monkeypatch.setattr(Location, "make_folder", failing_make_folder)
    with pytest.raises(OSError):
        publish(
            make_df(spark, CHECKOUT_SCHEMA, [make_sale(0, "b", time=None)]), settings
        )
    failure_line, success_line, *record_lines = printed()
    assert failure_line == "Delivery failed for User record b: the topic is away"
    assert (
        success_line
        == "User record a successfully produced to financial_transactions [0] at offset 0"
    )
    assert [ast.literal_eval(line)["currency"] for line in record_lines] == [
        'x":null',
        "AAA",
    ]


def test_offsets_continue_from_existing_messages(spark, tmp_path):
    topic = Topic(folder=f"{tmp_path}/topic", partitions=1)
    add_stream_file(topic.folder, MESSAGE_SCHEMA, [make_message(41, "null")])
    checkouts_df = make_df(spark, CHECKOUT_SCHEMA, [make_sale(0, time=None)]).coalesce(
        1
    )
    for _ in range(2):
        publish(checkouts_df, Settings(f"{tmp_path}/output", topic=topic))
    assert rows(read_table(spark, topic.folder, MESSAGE_SCHEMA), "msg_offset") == [
        (41,),
        (42,),
        (43,),
    ]


def test_kafka_options():
    options = {"kafka.acks": "all", "maxOffsetsPerTrigger": 9}
    topic = Topic(servers="broker.invalid:9092", start="latest", options=options)
    common_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.acks": "all",
    }
    assert topic_sink.kafka_options(topic) == common_options | {"topic": topic.name}
    reader_options = common_options | {
        "subscribe": topic.name,
        "groupIdPrefix": topic.group,
        "maxOffsetsPerTrigger": 9,
    }
    assert topic_source.kafka_options(topic) == reader_options | {
        "startingOffsets": "latest"
    }
    assert topic_source.kafka_options(
        replace(topic, start_time=datetime(1970, 1, 2))
    ) == reader_options | {
        "startingTimestamp": "86400000",
        "startingOffsetsByTimestampStrategy": "latest",
    }


def test_converts_kafka_records_to_messages_with_utc_timestamps(spark):
    kafka_df = spark.sql(
        """SELECT X'01' AS key, X'02' AS value, 'sales' AS topic, 3 AS partition, 4L AS offset,
                  TIMESTAMP '2024-03-10 02:30:00.123Z' AS timestamp"""
    )
    messages_df = topic_source.from_kafka(kafka_df)
    assert messages_df.schema.simpleString() == MESSAGE_SCHEMA.simpleString()
    assert rows(messages_df) == [
        (parse_timestamp("2024-03-10 02:30:00.123"), 3, 4, b"\x01", b"\x02")
    ]


def test_aggregates_checkouts_end_to_end_with_mocked_kafka(
    spark, tmp_path, monkeypatch
):
    """Mock the Kafka connector with two Parquet directories: produced records, and a copy with broker metadata."""
    sink_dir = f"{tmp_path}/sent"
    source_dir = f"{tmp_path}/served"
    settings = Settings(
        f"{tmp_path}/output",
        topic=Topic(servers="broker.invalid:9092"),
        targets=["sales_per_month"],
    )

    monkeypatch.setattr(
        DataFrameWriter,
        "format",
        lambda writer, name: {"kafka": writer.option("path", sink_dir)}[name],
    )
    checkout = make_sale(
        0, product_quantity=3, transaction_date="2024-01-31 10:00:00.5"
    )
    publish(make_df(spark, CHECKOUT_SCHEMA, [checkout] * 2), settings)

    metadata_exprs = (
        "0 AS partition",
        "monotonically_increasing_id() AS offset",
        "current_timestamp() AS timestamp",
    )
    kafka_df = spark.read.parquet(sink_dir).selectExpr("key", "value", *metadata_exprs)
    kafka_df.write.parquet(source_dir)
    mock_reader = spark.readStream.schema(kafka_df.schema).option("path", source_dir)
    monkeypatch.setattr(
        DataStreamReader, "format", lambda reader, name: {"kafka": mock_reader}[name]
    )
    run_sales_stream(spark, settings)
    assert rows(open_folder_table(spark, settings, SALES_PER_MONTH).read()) == [
        (2024, 1, 60.0)
    ]

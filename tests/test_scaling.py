"""Tests that operators scale to large, skewed data by splitting hot keys, pruning scans and minimizing shuffles."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import assert_same_rows, expected_rows, make_df, rows, make_sale
from tillroll.catalog import QUERIES
from tillroll.operators import running
from tillroll.operators.decode import (
    select_accepted,
    decode,
    prepare_for_storage,
    deduplicate_for_storage,
)
from tillroll.operators.feed import filter_complete
from tillroll.operators.history import build_version_history
from tillroll.operators.log_health import find_offset_gaps
from tillroll.operators.repair import decode_with_repairs
from tillroll.operators.running import (
    with_running_sums,
    running_totals,
    with_rank,
    with_row_numbers,
)
from tillroll.operators.sieve import build_date_overlap_predicate, prefilter_by_key_hash
from tillroll.operators.skew import compute_salt_counts, salted_left_join
from tillroll.plans import audits, reports, totals
from tillroll.reports.baskets import generate_candidate_itemsets, find_frequent_itemsets
from tillroll.schemas import BIGINT, DATE, FEED_SCHEMA, TableSpec, schema_of
from tillroll.session import SHUFFLE_PARTITIONS, session_options
from tillroll.sinks.folder_table import FolderTable
from tillroll.sources.dataset import read_feed, read_messages

LARGE_DATA_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
READ_ONLY_MODULES = {module.__name__ for module in (totals, audits, reports)}


@pytest.fixture
def large(spark):
    """Disable AQE and automatic broadcast joins so Spark does not broadcast or coalesce the small test data."""
    with session_options(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def plan_of(large, capsys):
    def capture_plan(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def largest_task_share(df: DataFrame) -> float:
    rows_per_task = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


def test_running_sum_is_distributed_for_single_key_with_skewed_order_values(
    spark, large
):
    df = spark.range(40_000).selectExpr(
        f"IF(id = 0, {-(2**62)}, id * id) AS seq", "'k' AS key", "1L AS one"
    )
    summed_df = with_running_sums(df, "one", "seq", {"so_far": "key"})
    assert [running_sum for _, running_sum in rows(summed_df, "seq", "so_far")] == list(
        range(1, 40_001)
    )
    assert largest_task_share(summed_df) < 0.2


@pytest.mark.parametrize("count", [0, 1, 5000])
def test_numbers_rows_per_key_in_input_order_without_shuffle(spark, capsys, count):
    df = spark.range(count, numPartitions=7).selectExpr(
        "-id AS id", "least(id % 10, 2) AS key"
    )
    numbered_df = with_row_numbers(df, "number", "key")
    key_counts = Counter()
    expected = []
    for row in df.collect():
        key_counts[row.key] += 1
        expected.append((*row, key_counts[row.key]))
    numbered_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert rows(numbered_df) == sorted(expected)


def test_running_sum_block_count_scales_with_row_count(spark, large, monkeypatch):
    monkeypatch.setattr(running, "ROWS_PER_BLOCK", 1000)
    df = spark.range(40_000).selectExpr("id AS seq", "'k' AS key", "1L AS one")
    assert (
        largest_task_share(with_running_sums(df, "one", "seq", {"so_far": "key"}))
        < 0.04
    )


def test_pair_generation_is_distributed_for_single_large_basket(spark, large):
    basket_df = spark.range(600).selectExpr(
        "'guest' AS customer_id", "0 AS stretch", "id AS item_1", "1L AS days"
    )
    pairs_df = generate_candidate_itemsets(basket_df, ["item_1"])
    assert pairs_df.count() == 600 * 599 // 2 and largest_task_share(pairs_df) < 0.3


def test_lookup_filters_stored_table_before_shuffle(spark, tmp_path, plan_of):
    spec = TableSpec("dated", schema_of(id=BIGINT, day=DATE), ("id",), sorted_by="day")
    table = FolderTable(spark, str(tmp_path), spec)
    table.create(
        spark.range(500_000).selectExpr(
            "id", "date_from_unix_date(INT(id DIV 1000)) AS day"
        )
    )
    expected_df = table.read().where("id % 50000 = 7")
    keys_df = spark.range(7, 500_000, 50_000)
    matched_df = table.look_up(
        keys_df, within=build_date_overlap_predicate(expected_df, "day", "day", "day")
    )
    assert (
        rows(matched_df) == rows(expected_df)
        and prefilter_by_key_hash(table.read(), keys_df).count() == 10
    )

    plan_above_scan = plan_of(matched_df, "simple").partition("FileScan")[0]
    assert plan_above_scan.rindex("BroadcastHashJoin") > plan_above_scan.rindex(
        "Exchange hashpartitioning"
    )
    assert "GreaterThanOrEqual(day," in plan_of(matched_df)


def test_deduplicates_by_partition_and_offset_before_shuffle(
    spark, awkward_dir, plan_of
):
    plan = plan_of(deduplicate_for_storage(decode(read_messages(spark, awkward_dir))))
    assert re.search(
        r"hashpartitioning\(msg_partition#\d+, msg_offset#\d+L, \d+\)", plan
    )
    assert plan.count(") Exchange") == 1 and "partial_first" in plan


def test_version_history_is_distributed_for_single_id(spark, large):
    sales_df = make_df(
        spark, FEED_SCHEMA, (make_sale(n, amount=float(n // 3)) for n in range(6000))
    )
    history_df = build_version_history(sales_df, min_split_rows=100)
    assert rows(history_df, "version", "from_seq", "arrivals") == [
        (n + 1, 3 * n, 3) for n in range(2000)
    ]
    assert largest_task_share(history_df) < 0.4


def test_salted_join_distributes_hot_key_across_tasks(spark, large):
    facts_df = spark.range(30_000).selectExpr("id", "IF(id % 2 = 0, 0, id) AS key")
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS value")
    joined_df = salted_left_join(
        facts_df,
        lookup_df,
        "key",
        compute_salt_counts(facts_df, "key", min_rows=100),
        by="id",
    )
    assert rows(joined_df) == rows(facts_df.join(lookup_df, "key", "left"))
    assert largest_task_share(joined_df) < 0.3
    assert compute_salt_counts(facts_df, "id", min_rows=100) is None


def test_ranks_are_global_across_partitions(spark, large):
    assert rows(with_rank(spark.range(1000), F.desc("id"))) == [
        (n, 1000 - n) for n in range(1000)
    ]


def test_frequent_itemsets_do_not_truncate_large_baskets(spark):
    baskets = {
        ("guest", 1): range(400),
        ("guest", 2): range(20),
        ("guest", 3): range(10, 22),
        ("ann", 3): [15, 399],
    }
    sales = [
        make_sale(
            0, customer_id=customer, time=f"2024-01-0{day}", product_id=f"p{n:03d}"
        )
        for (customer, day), products in baskets.items()
        for n in products
    ]
    candidate_products = [*range(22), 399]
    counts = Counter(
        tuple(f"p{n:03d}" for n in itemset)
        for products in baskets.values()
        for size in (2, 3, 4)
        for itemset in combinations(
            [n for n in products if n in candidate_products], size
        )
    )
    itemsets_df = find_frequent_itemsets(
        make_df(spark, FEED_SCHEMA, sales), min_support=Fraction(1, 2)
    )
    assert dict(rows(itemsets_df, "products", "baskets")) == {
        items: count for items, count in counts.items() if count >= 2
    }


def test_running_totals_are_correct_after_task_retries(spark, awkward_dir):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is gone")

    feed_df = read_feed(spark, awkward_dir).repartition(4)
    flaky_df = feed_df.mapInArrow(fail_first_attempt, feed_df.schema)
    assert_same_rows(
        running_totals(filter_complete(flaky_df)),
        expected_rows("running_sales", awkward_dir),
    )


@pytest.mark.parametrize(
    "name",
    [name for name, query in QUERIES.items() if query.__module__ in READ_ONLY_MODULES],
)
def test_plans_avoid_cartesian_products_nested_loops_and_python_udfs(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    assert not re.search("CartesianProduct|NestedLoop|Python|InPandas|InArrow", plan)


def test_totals_prune_columns_and_shuffle_only_partial_sums(
    spark, awkward_dir, plan_of
):
    plan = plan_of(totals.sales_per_category(spark, awkward_dir))
    columns = re.findall(r"(\w+):", re.search("ReadSchema: struct<(.*)>", plan)[1])
    assert columns == [
        "transaction_id",
        "product_name",
        "total_amount",
        "transaction_date",
    ]
    assert "PushedFilters: [IsNotNull(transaction_id)" in plan and "partial_sum" in plan
    assert plan.count(") Exchange") == 1


def test_drops_superseded_versions_before_shuffle(spark, awkward_dir, plan_of):
    assert re.search(
        r"row_number\(\), 1, Partial", plan_of(reports.sales_mix(spark, awkward_dir))
    )


@pytest.mark.parametrize("decoder", [decode, decode_with_repairs])
def test_parses_each_message_once_with_jit_compilable_code(
    spark, awkward_dir, plan_of, decoder
):
    transactions_df = select_accepted(
        prepare_for_storage(decoder(read_messages(spark, awkward_dir)))
    )
    filtered_df = transactions_df.where("product_name = 'lamp' AND msg_offset > 5")
    plan = plan_of(filtered_df)
    assert plan.count("from_json(StructField(items") == 1
    assert "GreaterThan(msg_offset,5)" in plan
    # The JVM does not JIT-compile methods larger than 8,000 bytes.
    assert (
        max(
            map(
                int,
                re.findall(r"maxMethodCodeSize:(\d+)", plan_of(filtered_df, "codegen")),
            )
        )
        <= 8000
    )

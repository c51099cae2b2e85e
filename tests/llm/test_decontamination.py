import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_benchmark_df,
    collect_sorted,
    make_documents_df,
    make_documents_table,
    make_table_with_ids,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_same_rows, data_dir, rows, run_sql
from tillroll.llm import decontamination, sql
from tillroll.llm.decontamination import (
    drop_contaminated,
    remove_contaminated_spans,
    with_benchmark_hits,
)
from tillroll.llm.queries import benchmark_contamination

QUESTION = "Which of these twelve words is the longest in this short question?"
ITEMS = [
    QUESTION,
    "Two words",
    None,
    "",
    "?!",
    "again " * 10,
    QUESTION,
    "ÇÖDE",
    *(generate_text(n, 30) for n in range(5)),
]
TEXTS = [
    f"Before: {QUESTION.upper().replace(' ', ' --')} And after.",
    " ".join(QUESTION.split()[:9]),
    " ".join(QUESTION.split()[9:]),
    "two two, words words; twowords",
    f"{generate_text(3, 30)} {generate_text(99)} {generate_text(1, 15)} {generate_text(3, 30)}",
    *EDGE_CASE_TEXTS,
]


@pytest.mark.parametrize("data", ["corpus", "odd"])
def test_matches_sql(spark, tmp_path, data):
    benchmark_table = make_table_with_ids("item_id", "text", ITEMS, pa.string())
    sf_dir = write_tables(
        tmp_path, documents=make_documents_table(TEXTS), benchmark=benchmark_table
    )
    sf_dir = data_dir("sf0.01") if data == "corpus" else sf_dir
    expected = run_sql(sql.load_statement("benchmark_contamination"), sf_dir)
    assert sum(expected["contaminated"].to_pylist()) >= 5
    assert_same_rows(benchmark_contamination(spark, sf_dir), expected)


def test_hash_collisions_and_benchmark_sharding_do_not_affect_results(
    spark, monkeypatch
):
    docs = make_documents_df(spark, TEXTS[:-1])
    benchmark_df = make_benchmark_df(spark, ITEMS)
    expected = collect_sorted(with_benchmark_hits(docs, benchmark_df))
    original_window_hashes = decontamination.window_hashes
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda *args: original_window_hashes(*args) % 7,
    )
    assert (
        collect_sorted(
            with_benchmark_hits(docs, benchmark_df, max_broadcast_bytes=5000)
        )
        == expected
    )


def test_removes_all_contaminated_spans_and_preserves_other_text(spark):
    benchmark_df = make_benchmark_df(spark, ITEMS)
    cleaned = remove_contaminated_spans(make_documents_df(spark, TEXTS), benchmark_df)
    texts = [row["text"] for row in collect_sorted(cleaned)]
    assert texts[:4] == ["Before: …? And after.", *TEXTS[1:3], "two … words; twowords"]
    assert texts[5:9] == EDGE_CASE_TEXTS[:4] and texts[-1] == "… "
    assert drop_contaminated(cleaned, benchmark_df).count() == len(TEXTS)


def test_handles_duplicates_null_ids_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [QUESTION, "fine", "fine", None], doc_id=[None, 1, 1, None]
        )
    )
    benchmark_df = make_benchmark_df(spark, [QUESTION]).withColumn(
        "item_id", F.lit(None).cast("long")
    )
    assert rows(drop_contaminated(docs, benchmark_df), "doc_id", "text") == [
        (None, None),
        (1, "fine"),
        (1, "fine"),
    ]
    assert_conflicting_columns_preserved(drop_contaminated(docs, benchmark_df))
    assert_conflicting_columns_preserved(remove_contaminated_spans(docs, benchmark_df))
    assert_conflicting_columns_preserved(
        with_benchmark_hits(docs, benchmark_df),
        "n_words",
        "hit_words",
        "item_ids",
        "clean_text",
    )


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark, ITEMS)
        ).count()
        == 0
    )
    assert drop_contaminated(
        make_documents_df(spark, TEXTS), make_benchmark_df(spark, [])
    ).count() == len(TEXTS)


def test_long_text_repeating_ngram_shared_by_many_benchmark_items(spark):
    benchmark_df = make_benchmark_df(spark, ["again " * 10] * 5000)
    (actual,) = collect_sorted(
        with_benchmark_hits(
            make_documents_df(spark, ["again " * 200_000]), benchmark_df
        )
    )
    assert len(actual["hit_words"]) == 200_000 and actual["item_ids"] == sorted(
        map(str, range(5000))
    )

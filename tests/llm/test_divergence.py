import math

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted,
    make_documents_df,
    make_documents_table,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_same_rows, data_dir, rows, run_sql
from tillroll.llm import sql
from tillroll.llm.divergence import (
    jensen_shannon_distance,
    build_language_profiles,
    with_quality_rules,
)
from tillroll.llm.queries import quality_rule_verdicts, read


@pytest.mark.parametrize("data", ["corpus", "odd"])
def test_counts_match_sql(spark, tmp_path, data):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e " * 2 + generate_text(1, 40),
        "a b c d e " * 2 + generate_text(1, 39),
        "a b c d",
        "e a b c d e",
    ]
    sf_dir = (
        data_dir("sf0.01")
        if data == "corpus"
        else write_tables(tmp_path, documents=make_documents_table(texts))
    )
    expected = run_sql(sql.load_statement("repetition_counts"), sf_dir)
    assert_same_rows(
        quality_rule_verdicts(spark, sf_dir).select(expected.column_names), expected
    )


def test_quality_rules_agree_with_labels(spark):
    sf_dir = data_dir("sf0.01")
    results = (
        quality_rule_verdicts(spark, sf_dir)
        .join(read(spark, sf_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert not results[results.base_failed].kept.any()
    assert results[(results.quality == 1) & ~results.base_failed].kept.mean() > 0.98
    assert results[results.quality == 0].kept.mean() < 0.15


def test_jensen_shannon_distance_matches_definition():
    observed = [0.5, 0.5, 0.0]
    reference = [0.1, 0.2, 0.7]
    divergence = sum(
        x * math.log2(2 * x / (p + q)) / 2
        for p, q in zip(observed, reference)
        for x in (p, q)
        if x
    )
    actual = jensen_shannon_distance(
        np.array([observed, reference]) * 1e12, np.array(reference)
    )
    assert actual == pytest.approx([math.sqrt(divergence), 0], abs=1e-6)


def test_char_and_word_histograms_flag_outliers_and_skip_short_texts(spark):
    def reverse_short_words(text: str) -> str:
        return " ".join(word[::-1] if len(word) < 4 else word for word in text.split())

    clean_texts = [generate_text(n, 300) for n in range(40)]
    corpus = make_documents_df(
        spark,
        [*clean_texts, *map(reverse_short_words, clean_texts)],
        lang=["en"] * 40 + ["xx"] * 40,
    )
    profiles = build_language_profiles(corpus)
    texts = [
        generate_text(50),
        generate_text(51).upper(),
        *(reverse_short_words(generate_text(n)) for n in (52, 53, 54)),
        generate_text(55, 12).upper(),
    ]
    docs = make_documents_df(spark, texts, lang=["en", "en", "en", "xx", None, "en"])
    results = collect_sorted(with_quality_rules(docs, profiles))
    assert [row["kept"] for row in results] == [True, False, False, True, True, True]
    assert results[1]["word_distance"] < 0.2 and results[2]["char_distance"] < 0.1
    assert (results[5]["char_distance"], results[5]["word_distance"]) == (None, None)


def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(spark):
    docs = make_documents_df(
        spark,
        [generate_text(1), generate_text(1), None],
        doc_id=[1, 1, None],
        lang=[None, None, "en"],
    )
    results = with_quality_rules(with_conflicting_columns(docs))
    assert rows(results, "doc_id", "kept") == [(None, False), (1, True), (1, True)]
    assert_conflicting_columns_preserved(results, "n_words", "kept")
    assert with_quality_rules(make_documents_df(spark, [])).collect() == []
    assert rows(with_quality_rules(make_documents_df(spark, [None])), "kept") == [
        (False,)
    ]

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted,
    make_documents_df,
    labels,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tests.support import data_dir, rows
from tillroll.llm.quality import drop_low_quality, train_quality_model, with_quality
from tillroll.llm.queries import quality_scores, read, toxicity_scores
from tillroll.llm.texts import Texts
from tillroll.llm.toxicity import train_toxicity_model, with_toxicity
from tillroll.llm.training import sample_labelled_documents

CLASSIFIERS = [
    ("quality", train_quality_model, with_quality),
    ("toxic", train_toxicity_model, with_toxicity),
]


@pytest.mark.parametrize(
    ("query", "label", "least_recall"),
    [(quality_scores, "quality", 0.99), (toxicity_scores, "toxic", 0.8)],
)
def test_held_out_accuracy(spark, query, label, least_recall):
    sf_dir = data_dir("sf0.1")
    scored = (
        query(spark, sf_dir)
        .join(read(spark, sf_dir, "labels"), "doc_id", "left")
        .toPandas()
    )
    assert scored.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scored.doc_id
    ]
    assert len(scored) == 10_000 and scored.score.between(0, 1).all()
    positive_rates = scored[scored.held_out].groupby(label).predicted.mean()
    assert positive_rates[1] >= least_recall and positive_rates[0] <= 0.02


@pytest.mark.parametrize("query", [quality_scores, toxicity_scores])
def test_scores_ignore_held_out_labels_language_and_source(spark, tmp_path, query):
    sf_dir = data_dir("sf0.001")
    label_table = pq.read_table(f"{sf_dir}/labels.parquet")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 3 == 1
        for doc_id in label_table["doc_id"].to_pylist()
    ]
    flipped = {
        name: pc.if_else(held_out, pc.subtract(1, label_table[name]), label_table[name])
        for name in ("quality", "toxic")
    }
    text_only_docs = pq.read_table(
        f"{sf_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    modified_dir = write_tables(
        tmp_path,
        documents=text_only_docs,
        labels=pa.table({"doc_id": label_table["doc_id"], **flipped}),
    )
    scores = dict(rows(query(spark, sf_dir), "doc_id", "score"))
    assert dict(rows(query(spark, modified_dir), "doc_id", "score")) == pytest.approx(
        scores, abs=1e-3
    )


def test_knn_scores_match_brute_force_search_with_ties(spark):
    texts = [generate_text(n) for n in range(60)] + [generate_text(0)] * 9
    label_values = [n % 2 for n in range(len(texts))]
    model = train_quality_model(
        make_documents_df(spark, texts),
        labels(spark, "quality", label_values),
        neighbours=3,
    )
    query_texts = [generate_text(0), *(generate_text(n) for n in range(100, 250))]
    expected = []
    for text in query_texts:
        vector = model.embed(Texts.of(pa.array([text])))[0]
        similarities = np.array(
            [vector @ other / np.linalg.norm(other) for other in model.vectors]
        )
        is_neighbour = similarities >= sorted(similarities)[-3] - 1e-12
        expected.append(
            np.average(
                np.array(label_values)[is_neighbour], weights=similarities[is_neighbour]
            )
        )
    assert expected[0] == pytest.approx(0.4)
    assert [
        row["score"]
        for row in collect_sorted(
            with_quality(make_documents_df(spark, query_texts), model)
        )
    ] == pytest.approx(expected)


def test_detects_unseen_insult_variant_at_end_of_long_text(spark):
    # The insult is made up for the test.
    texts = [
        f"{generate_text(n, 40)} {'zwockhead' * (n % 4 == 0)} {generate_text(-n, 20)}"
        for n in range(1, 201)
    ]
    model = train_toxicity_model(
        make_documents_df(spark, texts),
        labels(spark, "toxic", [int("zw" in text) for text in texts]),
    )
    long_text = generate_text(999, 20_000)
    clean, toxic = collect_sorted(
        with_toxicity(
            make_documents_df(spark, [long_text, f"{long_text} ZWOCKHEADED"]), model
        )
    )
    assert clean["score"] < 0.3 and toxic["score"] > 0.7


@pytest.mark.parametrize(("label", "train", "score"), CLASSIFIERS)
def test_handles_edge_case_rows_and_conflicting_columns(spark, label, train, score):
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [*EDGE_CASE_TEXTS, "one", "two"],
            doc_id=[*range(len(EDGE_CASE_TEXTS)), 3, None],
        )
    )
    labels_df = labels(spark, label, [0, 1, None, 1, 0, 1, 0, 1, 1])
    scored = score(docs, train(docs, labels_df.union(labels_df)))
    assert_conflicting_columns_preserved(scored, "score")
    actual = collect_sorted(scored)
    assert len(actual) == docs.count() and all(0 <= row["score"] <= 1 for row in actual)
    assert actual[0]["score"] == actual[1]["score"] and actual[3][
        "score"
    ] == pytest.approx(actual[4]["score"])


@pytest.mark.parametrize(("label", "train", "score"), CLASSIFIERS)
def test_handles_empty_input_and_single_class_labels(spark, label, train, score):
    docs = make_documents_df(spark, [None, "some words", "more words"])
    empty_docs = make_documents_df(spark, [])
    untrained_model = train(empty_docs, labels(spark, label, []))
    assert score(empty_docs, untrained_model).collect() == []
    assert rows(score(docs, untrained_model), "score") == [(0.5,)] * 3
    assert collect_sorted(score(docs, train(docs, labels(spark, label, [None, 1, 1]))))[
        0
    ]["score"] == pytest.approx(0.75)


def test_drop_low_quality_filters_rows_and_preserves_columns(spark):
    docs = make_documents_df(
        spark,
        [generate_text(n) if n % 3 else generate_text(n).upper() for n in range(60)],
    )
    model = train_quality_model(
        docs, labels(spark, "quality", [int(n % 3 > 0) for n in range(40)])
    )
    filtered_docs = drop_low_quality(with_conflicting_columns(docs), model)
    assert rows(filtered_docs, "doc_id") == [(n,) for n in range(60) if n % 3]
    assert_conflicting_columns_preserved(filtered_docs)


def test_sample_respects_limit_and_ignores_unmatched_labels(spark):
    docs = make_documents_df(spark, map(str, range(50)))
    labels_df = labels(spark, "toxic", [0, 1] * 500)
    assert sample_labelled_documents(docs, labels_df, "toxic", 20).count() == 20

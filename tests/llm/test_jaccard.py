import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir, rows, run_sql
from tillroll.llm import jaccard, sql
from tillroll.llm.components import merge_components
from tillroll.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from tillroll.llm.queries import near_duplicate_components


def reference_components(num_nodes: int, edges) -> list[int]:
    component = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((component[a], component[b]))
        component = (
            [low if value == high else value for value in component]
            if low < high
            else component
        )
    return component


def reference_clusters(
    texts: list, shingle_size: int, threshold: Fraction
) -> list[tuple]:
    tokenized = ((text or "").encode().lower().split() for text in texts)
    shingle_sets = [
        {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size, 0) + 1)
            if words
        }
        for words in tokenized
    ]
    pairs = combinations((n for n, shingles in enumerate(shingle_sets) if shingles), 2)
    overlaps = ((a, b, len(shingle_sets[a] & shingle_sets[b])) for a, b in pairs)
    edges = (
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        >= threshold * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    )
    return list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            reference_components(len(shingle_sets), edges),
            strict=True,
        )
    )


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.choice([0, len(words) - 1, rng.randrange(len(words))])
        words[position : position + rng.randint(0, 2)] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def test_components_match_reference_sql_on_corpus(spark):
    folder = data_dir("sf0.01")
    expected = run_sql(sql.load_statement("near_duplicate_components"), folder)
    assert_same_rows(near_duplicate_components(spark, folder), expected)


@pytest.mark.parametrize(("size", "threshold"), [(4, "0.85"), (5, "0.8"), (1, "0.7")])
def test_clusters_near_threshold_match_brute_force(spark, monkeypatch, size, threshold):
    monkeypatch.setattr(jaccard, "_GROWTH", 8)
    rng = random.Random(size)
    texts = [generate_text(n, 50) for n in range(3)]
    for _ in range(250):
        texts.append(apply_random_edits(rng.choice(texts), rng, rng.randint(1, 3)))
    texts += [
        " ".join(rng.sample("abcdefghijklmnop", rng.randint(1, 9))) for _ in range(150)
    ]
    boundary_cases = zip("ppqqrr", (17, 20, 16, 20, 14, 20), strict=True)
    texts += [
        " ".join(f"{word}{n}" for n in range(count + size - 1))
        for word, count in boundary_cases
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:4], "ONE", "Ü", "ü"]
    rng.shuffle(texts)
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts), size, float(threshold), counters=4096
    )
    assert rows(clusters_df) == reference_clusters(texts, size, Fraction(threshold))


def test_large_near_duplicate_cluster_needs_few_comparisons_per_document(
    spark, monkeypatch
):
    original_verify = jaccard._GroupedPrefixJoin._verified
    comparison_counts = []

    def count_and_verify(join, pairs):
        comparison_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(jaccard._GroupedPrefixJoin, "_verified", count_and_verify)
    rng = random.Random(7)
    boilerplate = generate_text(2, 60)
    texts = [apply_random_edits(generate_text(1, 200), rng, 1) for _ in range(1500)] + [
        generate_text(3)
    ] * 1000
    texts += [f"{boilerplate} {generate_text(n, 20)}" for n in range(100, 600)]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, texts))
    )
    assert rows(deduplicated_df, "doc_id") == [
        (0,),
        (1500,),
        *((n,) for n in range(2500, 3000)),
    ]
    assert sum(comparison_counts) < 4 * 1500
    assert_conflicting_columns_preserved(deduplicated_df)


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    docs_df = make_documents_df(spark, ["same text"] * 4, doc_id=[None, 7, 7, 9])
    assert rows(cluster_near_duplicates(docs_df)) == [
        (None, 1, None),
        (7, 1, 7),
        (7, 1, 7),
        (9, 1, 7),
    ]
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_merges_components_incrementally_for_path_and_star_graphs(spark):
    nodes = random.Random(8).sample(range(120), 120)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((max(nodes[70:]), node) for node in nodes[70:]),
    ]
    components_df = spark.range(0).selectExpr("id AS node", "id AS component")
    for edge_batch in (edges[::2], edges[1::2]):
        components_df = merge_components(
            components_df, spark.createDataFrame(edge_batch, "a long, b long")
        )
    assert rows(components_df) == [
        (node, root)
        for node, root in enumerate(reference_components(120, edges))
        if node != root
    ]

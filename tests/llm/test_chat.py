"""Tests for chat tokenization and prefix trees. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted, with_conflicting_columns
from tillroll.llm.bpe import get_tokenizer_path
from tillroll.llm.chat import (
    ChatTemplate,
    ChatTokenizer,
    build_prefix_trees,
    decode_conversations,
)
from tillroll.session import session_options

RANK_FILE = "byte_bpe_50k.tiktoken"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture(scope="module")
def tokenizer():
    return ChatTokenizer(get_tokenizer_path(RANK_FILE))


def make_turns_df(spark, conversations: list[list[tuple]]):
    records = [
        (conv_id, n, *turn)
        for conv_id, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]
    return spark.createDataFrame(records[::-1], TURNS_SCHEMA)


def said(row: dict) -> list[tuple]:
    return [(turn["role"], turn["text"]) for turn in row["turns"]]


def generate_branching_conversations(count: int) -> list[list[tuple]]:
    rng = random.Random(count)
    roles = ["user", "assistant"] * 3
    return [
        [
            (role, rng.choice(["Yes, it is.", "No"]))
            for role in roles[: rng.randint(1, 6)]
        ]
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>")],
)
def test_template_delimiters_and_edge_case_texts_round_trip(spark, template):
    delimiters = [template.opening, template.divider, template.closing]
    rng = random.Random(5)
    fragments = [
        *delimiters,
        "\\",
        "\\\\",
        "\n",
        "$1",
        *(delim[:2] for delim in delimiters),
        *(delim[1:] for delim in delimiters),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 2_000_000,
        *("".join(rng.choices(fragments, k=12)) for _ in range(100)),
    ]
    conversations = [
        [(text and text[:20], text), ("assistant", text), ("assistant", "\\")]
        for text in texts
    ]
    tokenizer = ChatTokenizer(get_tokenizer_path(RANK_FILE), template)
    actual = collect_sorted(
        decode_conversations(
            build_prefix_trees(make_turns_df(spark, conversations), tokenizer),
            tokenizer,
        ),
        "conv_id",
    )
    assert list(map(said, actual)) == [
        [(role or "", text or "") for role, text in turns] for turns in conversations
    ]
    assert [row["loss_text"] for row in actual] == [
        (text or "") + "\\" for text in texts
    ]
    assert {
        row["formatted"].count(delim) for row in actual for delim in delimiters
    } == {3}


def test_shared_turns_are_emitted_once_depth_first_and_attend_only_to_ancestors(
    spark, tokenizer
):
    conversations = generate_branching_conversations(80)
    turns_df = make_turns_df(spark, conversations)
    trees = build_prefix_trees(turns_df, tokenizer).collect()
    unmerged_trees = build_prefix_trees(
        turns_df, tokenizer, max_conversations=1
    ).collect()
    unmerged_by_id = {tree.conversations[0].conv_id: tree for tree in unmerged_trees}
    prefixes = {
        tuple(turns[:n]) for turns in conversations for n in range(1, len(turns) + 1)
    }
    assert len(trees) == 2 and sum(len(tree.turns) for tree in trees) == len(prefixes)
    assert sum(turn.conversations for tree in trees for turn in tree.turns) == sum(
        map(len, conversations)
    )

    for tree in trees:
        visible_indices = [
            [n for span in (*turn.ancestors, turn) for n in range(span.start, span.end)]
            for turn in tree.turns
        ]
        for conv_id, last_turn in tree.conversations:
            for column in ("token_ids", "loss_mask"):
                assert [
                    tree[column][n] for n in visible_indices[last_turn]
                ] == unmerged_by_id[conv_id][column]
            assert [tree.position_ids[n] for n in visible_indices[last_turn]] == list(
                range(len(visible_indices[last_turn]))
            )
        for turn_index, turn in enumerate(tree.turns):
            subtree = [
                i for i, indices in enumerate(visible_indices) if turn.start in indices
            ]
            assert subtree == list(range(turn_index, turn_index + len(subtree)))


def test_skewed_prefix_is_split_across_partitions_and_trees(spark, tokenizer):
    conversations = [
        [("system", "Be brief."), *turns]
        for turns in generate_branching_conversations(500) + [[("user", "Hi")]] * 500
    ]
    with session_options(spark, {"spark.sql.adaptive.enabled": "false"}):
        trees = build_prefix_trees(
            make_turns_df(spark, conversations),
            tokenizer,
            max_tokens=100,
            max_conversations=40,
        )
        sizes = trees.select(
            F.spark_partition_id(), F.size("token_ids"), F.size("conversations")
        ).toPandas()
        assert (
            list(
                map(
                    said,
                    collect_sorted(decode_conversations(trees, tokenizer), "conv_id"),
                )
            )
            == conversations
        )
    sizes.columns = ["task", "tokens", "conversations"]
    assert sizes.tokens.max() <= 100 and sizes.conversations.max() == 40
    assert sizes.groupby("task").conversations.sum().max() < 250


def test_unique_prefixes_get_separate_trees_while_shared_prefixes_merge(
    spark, tokenizer
):
    conversations = [
        [("user", f"Question {n}"), ("assistant", "No")] for n in range(200)
    ] + generate_branching_conversations(40)
    trees = build_prefix_trees(make_turns_df(spark, conversations), tokenizer)
    assert trees.count() == 202
    assert (
        list(
            map(said, collect_sorted(decode_conversations(trees, tokenizer), "conv_id"))
        )
        == conversations
    )


def test_prefix_is_shared_when_turn_numbers_tie(spark, tokenizer):
    records = [
        (conv_id, 0, "user", text)
        for conv_id in range(20)
        for text in ("a", f"b{conv_id}")
    ]
    (tree,) = build_prefix_trees(
        spark.createDataFrame(records, TURNS_SCHEMA), tokenizer
    ).collect()
    assert [turn.conversations for turn in tree.turns] == [20] + [1] * 20


def test_invalid_utf8_decodes_to_replacement_character(spark, tokenizer):
    turns_df = spark.sql(
        "SELECT 1 AS conv_id, 0 AS turn, 'assistant' AS role, STRING(X'61FF62') AS text"
    )
    assert (
        decode_conversations(build_prefix_trees(turns_df, tokenizer), tokenizer)
        .first()
        .loss_text
        == "a\ufffdb"
    )


def test_handles_nulls_ties_duplicates_conflicting_columns_and_empty_input(
    spark, tokenizer
):
    records = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (None, 0, None, None),
    ]
    turns_df = with_conflicting_columns(spark.createDataFrame(records, TURNS_SCHEMA))
    actual = collect_sorted(
        decode_conversations(build_prefix_trees(turns_df, tokenizer), tokenizer),
        "conv_id",
    )
    assert list(map(said, actual)) == [
        [("user", text) for text in ("a", "a", "b", "last")],
        [("", "")],
    ]
    assert (
        decode_conversations(
            build_prefix_trees(turns_df.limit(0), tokenizer), tokenizer
        ).collect()
        == []
    )

"""Pack chat conversations into prefix trees, so that shared leading turns appear once per training sequence.

Spark sorts the conversations by their sequence of turns, which gives depth-first order, and range-partitions them
evenly, so even the most common first turn does not cause skew. Each conversation then adds to the current tree
only the turns after the prefix it shares with its predecessor. A conversation with a unique first turn forms its
own tree and skips the sort.
"""

import base64
import re
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import cached_property
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.llm.bloom import split_by_bloom_filter
from tillroll.llm.frames import limit_arrow_batch_size, broadcast_model
from tillroll.llm.texts import Texts
from tillroll.llm.words import null_to_empty
from tillroll.session import materialize

MAX_TREE_TOKENS = 16_384
MAX_TREE_CONVERSATIONS = 1_024
ASSISTANT = "assistant"

# Pre-tokenization pattern that the public byte-level rank files expect.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Characters encoded per chunk. Much longer runs overflow the pre-tokenizer's regex stack.
_ENCODED_AT_ONCE = 50_000
_ROWS_PER_BATCH = 128

_TREE_SCHEMA = """token_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    turns array<struct<start int, end int, conversations int, ancestors array<struct<start int, end int>>>>,
    conversations array<struct<conv_id {id_type}, last_turn int>>"""
_DECODED_SCHEMA = "conv_id {id_type}, formatted string, turns array<struct<role string, text string>>, loss_text string"


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings that format a turn as ``opening`` role ``divider`` text ``closing``. Each is a single token.

    Within a role or text, a control string is escaped with a backslash after its first character, and literal
    backslashes are doubled.
    """

    opening: str = "[INST]"
    divider: str = "[/INST]"
    closing: str = "</s>"

    def __post_init__(self):
        if len(set(astuple(self))) < 3 or any(
            len(marker) < 2 or "\\" in marker for marker in astuple(self)
        ):
            raise ValueError(
                "control strings must differ, have two characters or more, and hold no backslash"
            )

    def escape(self, text: Column) -> Column:
        marker_patterns = (
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in astuple(self)
        )
        return F.regexp_replace(text, "|".join((r"\\", *marker_patterns)), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


class ChatTokenizer:
    """A lossless byte-level BPE tokenizer from a tiktoken rank file, with control tokens added after its last id."""

    def __init__(self, ranks_path: str, template: ChatTemplate = ChatTemplate()):
        lines = Path(ranks_path).read_bytes().splitlines()
        self._ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
        self.template = template
        self.opening, self.divider, self.closing = (
            max(self._ranks.values()) + n for n in (1, 2, 3)
        )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "chat",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        id_to_token = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [*map(id_to_token.get, range(self.opening)), *astuple(self.template)],
            pa.large_binary(),
        )

    def encode(self, text: str) -> np.ndarray:
        chunks = (
            text[start : start + _ENCODED_AT_ONCE]
            for start in range(0, len(text) or 1, _ENCODED_AT_ONCE)
        )
        return np.concatenate(
            [
                self._encoding.encode_to_numpy(chunk, disallowed_special=())
                for chunk in chunks
            ]
        )

    def encode_turn(self, role: str, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and loss mask of an escaped turn."""
        text_ids = self.encode(text)
        ids = np.concatenate(
            (
                [self.opening],
                self.encode(role),
                [self.divider],
                text_ids,
                [self.closing],
            ),
            dtype=np.int32,
        )
        loss_mask = np.zeros(len(ids), bool)
        loss_mask[-1 - len(text_ids) : -1] = role == ASSISTANT
        return ids, loss_mask

    def spell(self, ids: np.ndarray) -> Texts:
        """Return the bytes of each token."""
        return Texts.of(self._spellings.take(ids))


class _PrefixTree:
    """Builder for one training sequence. ``path`` holds the turn indices of the most recently added conversation."""

    def __init__(self):
        self.tokens: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.turns: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[int] = []
        self.size = 0

    def add(
        self,
        conv_id,
        prefix_length: int,
        new_turns: list[tuple[np.ndarray, np.ndarray]],
    ) -> None:
        """Add a conversation that shares its first ``prefix_length`` turns with the previous one."""
        del self.path[prefix_length:]
        for ids, loss_mask in new_turns:
            ancestors = _attention_spans(self.turns[self.path[-1]]) if self.path else []
            position = sum(span["end"] - span["start"] for span in ancestors)
            start, self.size = self.size, self.size + len(ids)
            self.path.append(len(self.turns))
            self.turns.append(
                {
                    "start": start,
                    "end": self.size,
                    "conversations": 0,
                    "ancestors": ancestors,
                }
            )
            self.tokens.append(
                (
                    ids,
                    np.arange(position, position + len(ids), dtype=np.int32),
                    loss_mask,
                )
            )
        for turn_index in self.path:
            self.turns[turn_index]["conversations"] += 1
        self.conversations.append({"conv_id": conv_id, "last_turn": self.path[-1]})

    def as_row(self) -> dict:
        token_columns = zip(
            ("token_ids", "position_ids", "loss_mask"),
            map(np.concatenate, zip(*self.tokens)),
        )
        return dict(token_columns, turns=self.turns, conversations=self.conversations)


def _attention_spans(turn: dict) -> list[dict]:
    """Return the token spans of a turn's ancestors and of the turn itself, merging adjacent spans."""
    ancestors = turn["ancestors"]
    if ancestors and ancestors[-1]["end"] == turn["start"]:
        return [*ancestors[:-1], {"start": ancestors[-1]["start"], "end": turn["end"]}]
    return [*ancestors, {"start": turn["start"], "end": turn["end"]}]


def build_prefix_trees(
    turns: DataFrame,
    tokenizer: ChatTokenizer,
    max_tokens: int = MAX_TREE_TOKENS,
    max_conversations: int = MAX_TREE_CONVERSATIONS,
) -> DataFrame:
    """Build one training sequence per prefix tree of conversations with the same first turn.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. ``position_ids`` holds each
    token's position in its own conversation, and ``loss_mask`` covers exactly the assistant's texts. A token attends
    to the earlier tokens of its turn and to the turn's ``ancestors`` (end exclusive). In the output, each ``turns``
    entry counts the ``conversations`` that share it, for weighting the loss, and each ``conversations`` entry holds
    the index of its last turn.

    A new tree starts when either limit would be exceeded; an oversized conversation stays whole in its own tree.
    A null role or text is treated as empty, and rows with a null id form one conversation. Rows are ordered by
    ``turn``, nulls last, then by role and text, and duplicate rows are kept as separate turns. Invalid UTF-8 is read
    as the replacement character.
    """
    limit_arrow_batch_size(turns.sparkSession)
    tokenizer_bc = broadcast_model(turns.sparkSession, tokenizer)
    schema = StructType.fromDDL(
        _TREE_SCHEMA.format(id_type=turns.schema["conv_id"].dataType.simpleString())
    )
    arrow_schema = to_arrow_schema(schema)
    escape = tokenizer.template.escape

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        yield from _to_record_batches(
            _build_trees(rows, tokenizer_bc.value, max_tokens, max_conversations),
            arrow_schema,
        )

    def pack_conversations(df: DataFrame) -> DataFrame:
        escaped_turns = F.transform(
            "said", lambda turn: F.array(escape(turn.role), escape(turn.text))
        )
        return df.select("conv_id", escaped_turns.alias("said")).mapInArrow(
            pack_partition, schema
        )

    content = F.struct(
        *(
            F.make_valid_utf8(null_to_empty(name)).alias(name)
            for name in ("role", "text")
        )
    )
    turns = turns.select("conv_id", "turn", content.alias("content"))
    ordered_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", "content"))
    )["content"]
    conversations_df = (
        turns.groupBy("conv_id")
        .agg(ordered_turns.alias("said"))
        .withColumn("opening", F.xxhash64(F.col("said")[0]))
    )
    candidates_df, singletons_df = split_by_bloom_filter(
        conversations_df, _find_duplicate_first_turns(turns), "opening"
    )
    # Sort by hashes to keep the sort keys short. Turns are shared only if their texts are equal.
    sorted_df = candidates_df.orderBy(
        F.transform("said", lambda turn: F.xxhash64(turn)), "conv_id"
    )
    return pack_conversations(sorted_df).union(pack_conversations(singletons_df))


def decode_conversations(trees: DataFrame, tokenizer: ChatTokenizer) -> DataFrame:
    """Decode each conversation from the tokens that its last token attends to.

    Returns ``conv_id``, the ``formatted`` text, and the unescaped ``turns`` and ``loss_text``.
    """
    tokenizer_bc = broadcast_model(trees.sparkSession, tokenizer)
    unescape = tokenizer.template.unescape
    id_type = trees.schema["conversations"].dataType.elementType["conv_id"].dataType
    schema = StructType.fromDDL(_DECODED_SCHEMA.format(id_type=id_type.simpleString()))
    arrow_schema = to_arrow_schema(schema)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for tree in batch.to_struct_array()
            for row in _decode_tree(tree, tokenizer_bc.value)
        )
        yield from _to_record_batches(rows, arrow_schema)

    def unescape_turn(turn: Column) -> Column:
        return F.struct(
            unescape(turn.role).alias("role"), unescape(turn.text).alias("text")
        )

    escaped_df = trees.select(
        "token_ids", "loss_mask", "turns", "conversations"
    ).mapInArrow(decode_partition, schema)
    return escaped_df.withColumns(
        {
            "turns": F.transform("turns", unescape_turn),
            "loss_text": unescape(F.col("loss_text")),
        }
    )


def _find_duplicate_first_turns(turns: DataFrame) -> DataFrame:
    """Return the hashes of first turns (including ties for first) that occur more than once. No text is shuffled."""
    turn_rank = F.rank().over(
        Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"))
    )
    hashed_df = turns.select(
        "conv_id", "turn", F.xxhash64("content").alias("opening")
    ).withColumn("place", turn_rank)
    return materialize(
        hashed_df.where("place = 1").groupBy("opening").count().where("count > 1"),
        "openings",
    )


def _build_trees(
    rows: Iterator[dict],
    tokenizer: ChatTokenizer,
    max_tokens: int,
    max_conversations: int,
) -> Iterator[dict]:
    tree, turns, encoded_turns = _PrefixTree(), [], []
    for row in rows:
        prefix_length, turns = len(commonprefix([turns, row["said"]])), row["said"]
        encoded_turns[prefix_length:] = [
            tokenizer.encode_turn(*turn) for turn in turns[prefix_length:]
        ]
        new_token_count = sum(len(ids) for ids, _ in encoded_turns[prefix_length:])
        too_long = new_token_count and tree.size + new_token_count > max_tokens
        if tree.path and (
            not prefix_length
            or too_long
            or len(tree.conversations) >= max_conversations
        ):
            yield tree.as_row()
            tree, prefix_length = _PrefixTree(), 0
        tree.add(row["conv_id"], prefix_length, encoded_turns[prefix_length:])
    if tree.path:
        yield tree.as_row()


def _decode_tree(tree: pa.StructScalar, tokenizer: ChatTokenizer) -> Iterator[dict]:
    all_ids = tree["token_ids"].values.to_numpy()
    loss_mask = tree["loss_mask"].values.to_numpy(zero_copy_only=False)
    for conversation in tree["conversations"].as_py():
        spans = _attention_spans(tree["turns"][conversation["last_turn"]].as_py())
        token_indices = np.concatenate(
            [np.arange(span["start"], span["end"]) for span in spans]
        )
        ids = all_ids[token_indices]
        token_bytes, control_indices = tokenizer.spell(ids), np.flatnonzero(
            ids >= tokenizer.opening
        )
        segment_bounds = zip(
            token_bytes.bounds[control_indices[:-1] + 1],
            token_bytes.bounds[control_indices[1:]],
        )
        segments = [
            _decode_utf8(token_bytes.data[start:end]) for start, end in segment_bounds
        ]
        yield {
            "conv_id": conversation["conv_id"],
            "formatted": _decode_utf8(token_bytes.data),
            "turns": list(zip(segments[0::3], segments[1::3])),
            "loss_text": _decode_utf8(
                tokenizer.spell(ids[loss_mask[token_indices]]).data
            ),
        }


def _decode_utf8(data: np.ndarray) -> str:
    return data.tobytes().decode()


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := [row for _, row in zip(range(_ROWS_PER_BATCH), rows)]:
        yield pa.RecordBatch.from_pylist(batch_rows, schema)

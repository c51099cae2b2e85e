"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMON_WORDS = ["the", "of", "and", "to", "in", "is"]
SYLLABLES = [
    "ba",
    "len",
    "mor",
    "ti",
    "sa",
    "ker",
    "lu",
    "don",
    "ri",
    "ve",
    "an",
    "est",
    "ol",
    "pi",
    "gra",
    "nu",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Ünï ÇÖDE İstanbul ΟΔΥΣΣΕΥΣ e\u0301 \u212aelvin 漢字 \N{ELECTRIC PLUG}\u00a0x\u2028y\x85z \x00 \x1f",
    "a\n\na\n a\na\r\n#*$%&|<> it's",
    "x" * 100_000,
    "again " * 30_000,
]


def generate_text(seed: int, n_words: int = 120) -> str:
    rng = random.Random(seed)

    def random_word() -> str:
        is_common = rng.random() < 0.35
        return (
            rng.choice(COMMON_WORDS)
            if is_common
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )

    return " ".join(
        random_word() + rng.choice([""] * 12 + [",", "."]) for _ in range(n_words)
    )


def make_documents_table(texts: Iterable[str | None], **columns: list) -> pa.Table:
    texts = list(texts)
    defaults = {
        "doc_id": (range(len(texts)), pa.int64()),
        "text": (texts, pa.string()),
        "lang": (["en"] * len(texts), pa.string()),
        "source": (["web"] * len(texts), pa.string()),
        "n_chars": (
            [None if text is None else len(text) for text in texts],
            pa.int64(),
        ),
    }
    return pa.table(
        {
            name: pa.array(columns.get(name, values), dtype)
            for name, (values, dtype) in defaults.items()
        }
    )


def make_table_with_ids(
    id_column: str, value_column: str, values: Iterable, dtype: pa.DataType
) -> pa.Table:
    values = pa.array(list(values), dtype)
    return pa.table(
        {id_column: pa.array(range(len(values)), pa.int64()), value_column: values}
    )


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], **columns: list
) -> DataFrame:
    return spark.createDataFrame(make_documents_table(texts, **columns)).coalesce(2)


def labels(
    spark: SparkSession, label_column: str, values: Iterable[int | None]
) -> DataFrame:
    return spark.createDataFrame(
        make_table_with_ids("doc_id", label_column, values, pa.int32())
    )


def make_benchmark_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame(
        make_table_with_ids("item_id", "text", texts, pa.string())
    )


def write_tables(folder: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


# Output and intermediate column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = """fields row rest label score kept n_words hit_words item_ids clean_text size prefix digest group block
    word0 entry listed component_id token_ids secrets redacted_text owner repo suspect words places said host rule
    verdict canonical_url count a.b""".split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("own")))


def assert_conflicting_columns_preserved(
    df: DataFrame, *overwritten_columns: str
) -> None:
    table = df.toArrow()
    assert len(table) and len(set(table.column_names)) == len(table.column_names)
    assert [
        name
        for name in CONFLICTING_COLUMNS
        if table[name].to_pylist() != ["own"] * len(table)
    ] == [name for name in CONFLICTING_COLUMNS if name in overwritten_columns]


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(key).to_pylist()

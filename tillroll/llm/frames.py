"""Spark helpers for text processing: adding computed columns and aggregating counts across partitions."""

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillroll.llm.texts import SLICE_BYTES, Texts, dictionary_encode

_BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 22
_COUNT_BATCH_SIZE = 1 << 20
_SUM_BLOCK_SIZE = 1 << 13


class _PickleByValue:
    """Serialize a value with cloudpickle, as tasks do. Broadcasts otherwise pickle classes by reference."""

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: Any):
    """Release unused Arrow memory and broadcast ``model``. The caller must bound the model's size."""
    pa.default_memory_pool().release_unused()
    return spark.sparkContext.broadcast(_PickleByValue(model))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(_BATCH_BYTES_OPTION, str(_BATCH_BYTES))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns of the same names.

    The struct passes through ``explode``, so it is evaluated once however often later filters reference it.
    """
    temp_name = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_name, F.explode(F.array(struct_col)))
    return struct_df.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in struct_df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def with_text_metrics(
    df: DataFrame,
    metrics_fn: Callable[..., Mapping[str, Any]],
    schema: str,
    text_col: Column | str,
    *extra_cols: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed by ``metrics_fn(texts, *extra_cols)`` for each slice of rows.

    ``metrics_fn`` returns a mapping from column name to values. Only the input columns are sent to Python
    workers, and no shuffle is needed.
    """
    limit_arrow_batch_size(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    @F.arrow_udf(result_type)
    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            text_array, *extra_arrays = batch.flatten()
            for row_slice, texts in Texts.of(text_array).slices(slice_bytes):
                columns = metrics_fn(
                    texts, *(values[row_slice] for values in extra_arrays)
                )
                arrays = [pa.array(columns[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        pa.default_memory_pool().release_unused()

    return with_struct_fields(df, compute_metrics(F.struct(text_col, *extra_cols)))


def word_counts(
    docs_df: DataFrame,
    text_col: Column,
    group_col: Column,
    word_bytes: np.ndarray,
    lower: bool,
) -> DataFrame:
    """Count words per group, returning ``group``, ``word`` (binary) and ``count``.

    Counts are pre-aggregated per batch and per task before the shuffle.
    """
    limit_arrow_batch_size(docs_df.sparkSession)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in Texts.of(batch["text"]).slices(_COUNT_BATCH_SIZE):
                words = (texts.lowered() if lower else texts).words(word_bytes)
                group_codes, groups = dictionary_encode(batch["group"][row_slice])
                word_codes, vocabulary = dictionary_encode(words.spelling.to_arrow())
                pair_codes = (
                    word_codes.astype(np.int64) * len(groups) + group_codes[words.rows]
                )
                pair_codes, counts = np.unique(pair_codes, return_counts=True)
                decoded_words = vocabulary.take(pair_codes // len(groups)).cast(
                    pa.binary()
                )
                yield pa.record_batch(
                    {
                        "group": groups.take(pair_codes % len(groups)),
                        "word": decoded_words,
                        "count": counts,
                    }
                )

    input_df = docs_df.select(
        text_col.alias("text"), group_col.cast("string").alias("group")
    ).where(F.col("group").isNotNull())
    partial_counts_df = input_df.mapInArrow(
        count_words, "group string, word binary, count long"
    )
    return partial_counts_df.groupBy("group", "word").agg(F.sum("count").alias("count"))


def compute_histogram(
    df: DataFrame, bucket_fn: Callable[..., np.ndarray], num_buckets: int
) -> np.ndarray:
    """Count the bucket indices returned by ``bucket_fn(texts, *extra_cols)`` across all rows.

    The first column must be the text. Each task builds a partial histogram, and these are summed block by
    block in a shuffle, so no more than ``num_buckets`` counts are ever held or collected.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = "start long, width long, counts binary"

    def encode_block(start: int, counts: np.ndarray) -> pa.RecordBatch:
        downcast = counts.astype(np.min_scalar_type(counts.max()))
        return pa.record_batch(
            {
                "start": [start],
                "width": [downcast.itemsize],
                "counts": [downcast.tobytes()],
            }
        )

    def decode_block(row: Mapping) -> np.ndarray:
        return np.frombuffer(row["counts"], f"u{row['width']}").astype(np.int64)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for row_slice, texts in Texts.of(batch[0]).slices():
                np.add.at(counts, bucket_fn(texts, *batch[row_slice].columns[1:]), 1)
        for start in range(0, num_buckets, _SUM_BLOCK_SIZE):
            if counts[start : start + _SUM_BLOCK_SIZE].any():
                yield encode_block(start, counts[start : start + _SUM_BLOCK_SIZE])

    def sum_blocks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield encode_block(
            key[0].as_py(),
            sum(decode_block(row) for batch in batches for row in batch.to_pylist()),
        )

    histogram = np.zeros(num_buckets, np.int64)
    for row in (
        df.mapInArrow(count_partition, schema)
        .groupBy("start")
        .applyInArrow(sum_blocks, schema)
        .collect()
    ):
        histogram[row.start : row.start + _SUM_BLOCK_SIZE] = decode_block(row)
    return histogram

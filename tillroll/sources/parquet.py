"""Parquet readers with an explicit schema. A path may be a single file or a directory, which is read recursively."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.files import Location
from tillroll.session import expected_cores

BATCH_BYTES_PER_CORE = 256 * 1024 * 1024

# With the default maxFileAge, a stream would skip a file moved in more than a week after it was written.
_STREAM_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet files under ``path``."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: Mapping[str, Any] | None = None,
    whole_backlog: bool = False,
) -> DataFrame:
    """Stream the Parquet files under ``path``, oldest first.

    A backlog is split into micro-batches sized for the number of cores. Order-sensitive jobs set ``whole_backlog``
    to read it in one batch, because its files may be out of order. ``options`` override both behaviors.
    """
    options = {**_STREAM_OPTIONS, **(options or {})}
    if not whole_backlog and "maxFilesPerTrigger" not in options:
        options.setdefault(
            "maxBytesPerTrigger", BATCH_BYTES_PER_CORE * expected_cores(spark)
        )
    # The file stream source requires a directory or a glob, so wrap a single file name in a glob pattern.
    parent_dir, separator, file_name = path.rpartition("/")
    source_path = (
        f"{parent_dir}{separator}{{{file_name}}}"
        if Location(spark, path).is_file()
        else path
    )
    return spark.readStream.schema(schema).options(**options).parquet(source_path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {columns} LIMIT 0")

"""Build the version history of each transaction, which an upsert would overwrite.

Each id is normally processed in a single window partition. Skewed ids are split into blocks by arrival
order, and each block is joined to the offsets and boundary values it needs from the surrounding blocks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.checks import failed_checks
from tillroll.operators.skew import (
    MIN_SPLIT_ROWS,
    compute_salt_counts,
    with_range_blocks,
)
from tillroll.schemas import TRANSACTION_COLUMNS
from tillroll.session import partition_count

_ID = "transaction_id"
_BLOCK_KEY = [_ID, "block"]
_VALUE_COLUMNS = [column for column in TRANSACTION_COLUMNS if column != _ID]


def build_version_history(
    sales: DataFrame, min_split_rows: int = MIN_SPLIT_ROWS
) -> DataFrame:
    """Return one row per version with its validity range, arrival count and changed columns.

    A row starts a new version when it differs from the previous row for the same id in ``seq`` order.
    """
    records = sales.select(_ID, "seq", F.struct(*_VALUE_COLUMNS).alias("new"))
    salt_counts = compute_salt_counts(records, _ID, min_split_rows)
    versions = (
        _build_versions_by_id(records)
        if salt_counts is None
        else _build_versions_by_block(records, salt_counts > 1)
    )
    changed_cols = failed_checks(
        {column: f"new.{column} <=> old.{column}" for column in _VALUE_COLUMNS}
    )
    return versions.select(
        _ID,
        F.col("version").cast("int"),
        F.col("seq").alias("from_seq"),
        "to_seq",
        F.expr("coalesce(next_place, id_rows + 1) - place AS arrivals"),
        "new.total_amount",
        F.when(F.col("old").isNotNull(), changed_cols).alias("changed_columns"),
    )


def _build_versions_by_id(records: DataFrame) -> DataFrame:
    return _number_versions(
        _number_rows(records, [_ID]).filter("NOT new <=> old"), [_ID]
    )


def _build_versions_by_block(records: DataFrame, is_skewed: Column) -> DataFrame:
    """Number the rows and versions of skewed ids per block, then add block offsets to get per-id numbering."""
    skewed_records = with_range_blocks(
        records.filter(is_skewed), "seq", partition_count(records.sparkSession)
    )
    version_starts = (
        _number_rows(skewed_records, _BLOCK_KEY)
        .join(_block_row_offsets(skewed_records), _BLOCK_KEY)
        .selectExpr(
            *_BLOCK_KEY,
            "seq",
            "new",
            "coalesce(old, last_before) AS old",
            "place + rows_before AS place",
            "all_rows AS id_rows",
        )
        .filter("NOT new <=> old")
    )
    skewed_versions = (
        _number_versions(version_starts, _BLOCK_KEY)
        .join(_block_version_offsets(version_starts), _BLOCK_KEY)
        .withColumns(
            {
                "version": F.expr("version + versions_before"),
                "to_seq": F.coalesce("to_seq", "seq_after"),
                "next_place": F.coalesce("next_place", "place_after"),
            }
        )
    )
    unskewed_versions = _build_versions_by_id(records.filter(~is_skewed))
    return unskewed_versions.unionByName(
        skewed_versions.select(unskewed_versions.columns)
    )


def _number_rows(records: DataFrame, partition_cols: list[str]) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy("seq")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return records.withColumns(
        {
            "old": F.lag("new").over(window),
            "place": F.row_number().over(window),
            "id_rows": F.count("*").over(unbounded_window),
        }
    )


def _number_versions(version_starts: DataFrame, partition_cols: list[str]) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy("seq")
    return version_starts.withColumns(
        {
            "version": F.row_number().over(window),
            "to_seq": F.lead("seq").over(window),
            "next_place": F.lead("place").over(window),
        }
    )


def _block_row_offsets(records: DataFrame) -> DataFrame:
    """For each id and block, return the previous block's last row, the row offset and the id's total row count."""
    window = Window.partitionBy(_ID).orderBy("block")
    blocks = records.groupBy(*_BLOCK_KEY).agg(
        F.max_by("new", "seq").alias("last"), F.count("*").alias("size")
    )
    return blocks.select(
        *_BLOCK_KEY,
        F.lag("last").over(window).alias("last_before"),
        (F.sum("size").over(window) - F.col("size")).alias("rows_before"),
        F.sum("size").over(Window.partitionBy(_ID)).alias("all_rows"),
    )


def _block_version_offsets(version_starts: DataFrame) -> DataFrame:
    """For each block with a new version, return its version offset and the start of the first version after it."""
    window = Window.partitionBy(_ID).orderBy("block")
    blocks = version_starts.groupBy(*_BLOCK_KEY).agg(
        F.count("*").alias("size"),
        F.min("seq").alias("seq"),
        F.min("place").alias("place"),
    )
    return blocks.select(
        *_BLOCK_KEY,
        (F.sum("size").over(window) - F.col("size")).alias("versions_before"),
        F.lead("seq").over(window).alias("seq_after"),
        F.lead("place").over(window).alias("place_after"),
    )

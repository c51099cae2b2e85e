"""Select a table's storage backend based on the settings."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import INDEX, TableSpec
from tillroll.session import run_concurrently
from tillroll.settings import Settings
from tillroll.sinks.database import DatabaseTable
from tillroll.sinks.folder_table import FolderTable
from tillroll.sinks.refusals import refusals_spec
from tillroll.sinks.search import SearchIndex

Target = FolderTable | DatabaseTable | SearchIndex


def open_target(spark: SparkSession, settings: Settings, spec: TableSpec) -> Target:
    """Open a keyed target in the search cluster or database if configured, otherwise in the output directory."""
    if spec == INDEX and settings.search:
        return SearchIndex(
            settings.search, open_folder_table(spark, settings, refusals_spec(spec))
        )
    if spec != INDEX and settings.database:
        return DatabaseTable(
            spark,
            settings.database,
            spec,
            open_folder_table(spark, settings, refusals_spec(spec)),
        )
    return open_folder_table(spark, settings, spec)


def open_folder_table(
    spark: SparkSession, settings: Settings, spec: TableSpec
) -> FolderTable:
    """Open a table in the output directory."""
    return FolderTable(spark, settings.output_path(spec.name), spec)


def open_state_table(
    spark: SparkSession, settings: Settings, spec: TableSpec
) -> FolderTable:
    """Open a job's internal state table, stored alongside its checkpoints."""
    return FolderTable(spark, settings.state_path(spec.name), spec)


def write_concurrently(
    spark: SparkSession, dfs_by_target: dict[Target, DataFrame]
) -> None:
    """Write to several targets concurrently. Writes are not atomic across targets, so each must be keyed."""
    run_concurrently(
        spark, lambda target: target.write(dfs_by_target[target]), dfs_by_target
    )

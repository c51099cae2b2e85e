"""Helpers for trial runs, which write to isolated scratch targets and leave the data directory unchanged."""

import uuid

from pyspark.sql import SparkSession

from tillroll.schemas import TableSpec
from tillroll.session import is_single_process, new_scratch_path
from tillroll.settings import Database, Settings, SettingsError, Topic
from tillroll.sinks.targets import Target, open_target
from tillroll.sources import dataset

DATABASE_OPTION = "spark.tillroll.database"


def build_table_settings(
    spark: SparkSession, data_dir: str, table: str, **overrides
) -> Settings:
    """Build settings for a job that reads one table from the data directory."""
    return Settings(
        new_scratch_path(spark, "trial"),
        input=dataset.table_path(data_dir, table),
        **overrides,
    )


def build_message_settings(spark: SparkSession, data_dir: str, **overrides) -> Settings:
    """Build settings for a job that uses the data directory's message log as its topic."""
    topic = Topic(folder=dataset.table_path(data_dir, dataset.MESSAGES))
    return Settings(new_scratch_path(spark, "trial"), topic=topic, **overrides)


def create_seeded_target(
    spark: SparkSession, data_dir: str, settings: Settings, spec: TableSpec
) -> Target:
    """Create the target for ``spec`` and seed it from the data directory."""
    target = open_target(spark, settings, spec)
    target.create(dataset.read_stored(spark, data_dir, spec))
    return target


def database(spark: SparkSession) -> Database:
    """Return settings for the database at ``spark.tillroll.database.url``, with a unique table prefix.

    If that option is unset, fall back to in-memory Derby, which executors in other processes cannot access.
    """
    name = f"trial_{uuid.uuid4().hex[:12]}"
    url, user, password = (
        spark.conf.get(f"{DATABASE_OPTION}.{key}", None)
        for key in ("url", "user", "password")
    )
    if url:
        return Database(url, user, password, table_prefix=f"{name}_")
    if not is_single_process(spark):
        raise SettingsError(
            f"set {DATABASE_OPTION}.url to a database that every executor can reach"
        )
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return Database(f"jdbc:derby:memory:{name};create=true")

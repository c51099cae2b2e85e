"""Spark session setup and helpers for configuration, parallelism, caching and scratch storage."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillroll.settings import SettingsError

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Guards temporary option overrides so that jobs sharing a session do not race.
OPTIONS_LOCK = threading.Lock()

_MIN_CLUSTER_CORES = 64
_ADAPTIVE_CACHE_OPTIONS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # A job's generated classes overflow the default codegen cache and would be recompiled for every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording call sites makes building each batch's plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_spark_session(
    name: str = "tillroll", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Set the master and resources through ``spark-submit`` or ``options``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**_SESSION_DEFAULTS, **(options or {})})
        .getOrCreate()
    )


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return spark.conf.get("spark.master").partition("[")[0] == "local"


def expected_cores(spark: SparkSession) -> int:
    """Return the core count to plan for, with a minimum for clusters that autoscale or are still starting executors."""
    cores = spark.sparkContext.defaultParallelism
    may_scale_up = (
        cores <= 2
        or spark.conf.get("spark.dynamicAllocation.enabled", "false") == "true"
    )
    return (
        max(cores, _MIN_CLUSTER_CORES)
        if may_scale_up and not is_single_process(spark)
        else cores
    )


def partition_count(spark: SparkSession) -> int:
    """Return the partition count for shuffles that adaptive query execution cannot resize."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS, None) or expected_cores(spark))


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Override SQL options within a ``with`` block and restore them on exit."""
    previous_options = {name: spark.conf.get(name, None) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_options.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path inside the shared folder that the cluster names in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not root:
        if not is_single_process(spark):
            raise SettingsError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/tillroll-{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared scratch storage as Parquet and read them back.

    The result is computed once, survives executor loss and has a known size.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in memory or on disk within a ``with`` block and unpersist on exit."""
    with OPTIONS_LOCK, session_options(rows.sparkSession, _ADAPTIVE_CACHE_OPTIONS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that large writes do not block small ones."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]

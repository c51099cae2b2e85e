import uuid
from pathlib import Path

import pytest

from tests import awkward
from tillroll.session import get_spark_session
from tillroll.sinks import console

TIME_ZONE = "America/Los_Angeles"
# The suite runs thousands of tiny jobs, too short to benefit from the JVM's optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession with task retries and a daylight saving time zone. Results must not depend on the time zone."""
    session = get_spark_session(
        "tillroll tests",
        {
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": TIME_ZONE,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Duser.timezone={TIME_ZONE} {FAST_STARTUP_JVM_OPTIONS}",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """A small data directory with a high rate of edge cases."""
    return awkward.write_data_folder(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A data directory whose tables have no rows."""
    return awkward.write_data_folder(tmp_path_factory.mktemp("empty"), size=0)


@pytest.fixture
def printed(tmp_path_factory, monkeypatch):
    """Capture executor console output and provide a callable that returns the sorted lines printed so far."""
    output_dir = tmp_path_factory.mktemp("console")
    monkeypatch.setattr(
        console,
        "show",
        lambda text, flush: (output_dir / uuid.uuid4().hex).write_text(text),
    )
    return lambda: sorted(
        line for path in output_dir.iterdir() for line in path.read_text().split("\n")
    )

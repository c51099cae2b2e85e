"""Job settings for sources, sinks and execution, built in code or loaded from a TOML file."""

import os
import re
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from tillroll.schemas import INDEX, TOTALS, TRANSACTIONS

INDEX_NAME = "transactions"
TEXT_LOG = "text_log"
STANDARD_TARGETS = (
    TRANSACTIONS.name,
    *(spec.name for spec in TOTALS),
    INDEX.name,
    TEXT_LOG,
)


class SettingsError(ValueError):
    """Raised when settings are incomplete or conflicting."""


@dataclass(frozen=True)
class Topic:
    """Message log settings: a Kafka topic on ``servers``, or a ``folder`` of Parquet files that emulates one.

    ``start`` applies only to a job's first run. With "latest", messages appended before
    ``start_time`` (by default, the start of that run) are skipped.
    """

    folder: str | None = None
    servers: str | None = None
    name: str = "financial_transactions"
    group: str = "tillroll"
    partitions: int = 8
    start: str = "earliest"
    start_time: datetime | None = None
    options: Mapping[str, Any] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if bool(self.folder) == bool(self.servers):
            raise SettingsError("a topic needs exactly one of 'folder' and 'servers'")
        if self.start not in ("earliest", "latest"):
            raise SettingsError(
                f"a topic starts at 'earliest' or 'latest', not at {self.start!r}"
            )
        if self.start_time and self.start != "latest":
            raise SettingsError("'start_time' only applies with start = 'latest'")


@dataclass(frozen=True)
class Database:
    """JDBC settings for the SQL database that stores the keyed tables."""

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    table_prefix: str = ""
    connections: int = 8
    batch_size: int = 1000
    rows_per_transaction: int = 50_000
    retries: int = 5
    retry_seconds: float = 0.5

    @property
    def credentials(self) -> dict[str, str]:
        properties = {"user": self.user, "password": self.password}
        return {name: value for name, value in properties.items() if value is not None}


@dataclass(frozen=True)
class Search:
    """Settings for a search cluster that indexes documents through the ``_bulk`` HTTP API."""

    url: str
    index: str = INDEX_NAME
    authorization: str | None = field(default=None, repr=False)
    connections: int = 16
    batch_size: int = 1000
    retries: int = 5
    retry_seconds: float = 0.5
    timeout_seconds: float = 60.0


@dataclass(frozen=True)
class Settings:
    """Configuration for a single job.

    output: shared directory for tables, quarantined messages and logs.
    state: shared directory for restart state; defaults to ``_state`` under ``output``.
    input: Parquet file or directory, for jobs that read a feed, checkouts or an archive.
    input_options: options for reading ``input`` as a stream, such as ``maxFilesPerTrigger``.
    database, search: if set, these replace ``output`` as the sinks for the keyed tables and the index.
    updates: topic for updated totals; defaults to a directory under ``output``.
    targets: outputs that the sales stream maintains.
    follow: run continuously, with a micro-batch every ``interval``, instead of stopping once caught up.
    console: also print each line of the text log, and the publisher's records and receipts.
    repair: make the sales stream repair and deliver recoverable messages instead of quarantining them.
    strict: make the sales stream and strict ingest fail with an error identifying an invalid message.
    as_of: cutoff timestamp for point-in-time recovery and historical loads.
    learn_through: last ``seq`` used to train screening. All later records are scored.
    state_partitions: number of streaming state partitions, fixed on a job's first run.
    """

    output: str
    state: str | None = None
    topic: Topic | None = None
    input: str | None = None
    input_options: Mapping[str, Any] = field(default_factory=dict)
    database: Database | None = None
    search: Search | None = None
    updates: Topic | None = None
    targets: Sequence[str] = STANDARD_TARGETS
    follow: bool = False
    interval: str = "200 milliseconds"
    console: bool = False
    repair: bool = False
    strict: bool = False
    as_of: datetime | None = None
    learn_through: int | None = None
    state_partitions: int | None = None

    def output_path(self, name: str) -> str:
        return f"{self.output}/{name}"

    def state_path(self, name: str) -> str:
        return f"{self.state or self.output_path('_state')}/{name}"

    def required(self, name: str) -> Any:
        """Return the setting ``name``, raising ``SettingsError`` if it is unset."""
        value = getattr(self, name)
        if value is None:
            raise SettingsError(f"this job needs the setting {name!r}")
        return value


_SECTIONS = {"topic": Topic, "updates": Topic, "database": Database, "search": Search}


def load_settings(path: str) -> Settings:
    """Load settings from a TOML file, expanding ``${NAME}`` environment variable references in values."""
    with open(path, "rb") as file:
        config = _expand_env_vars(tomllib.load(file))
    try:
        sections = {
            name: section_cls(**config[name])
            for name, section_cls in _SECTIONS.items()
            if name in config
        }
        return Settings(**config | sections)
    except TypeError as error:
        raise SettingsError(f"{path}: {error}") from error


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {name: _expand_env_vars(item) for name, item in value.items()}
    if not isinstance(value, str):
        return value
    try:
        return re.sub(r"\$\{(\w+)\}", lambda match: os.environ[match[1]], value)
    except KeyError as error:
        raise SettingsError(f"the environment variable {error} is not set") from None

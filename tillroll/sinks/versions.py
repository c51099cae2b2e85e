"""Versioned directories with atomic commits.

Data is written to new subdirectories, called parts, and then committed with a small numbered manifest that
lists the parts in the new version. Readers use the latest manifest, so they never see a partial write, and
no file is ever overwritten. Each directory supports one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from tillroll.files import Location, find_last_sequence_number


class Batch(NamedTuple):
    """A micro-batch, identified by its streaming query and batch id."""

    query: str
    number: int


class Part(NamedTuple):
    """A subdirectory produced by a single write, and its size in bytes."""

    name: str
    size: int


class Version(NamedTuple):
    """A snapshot of the directory. If a micro-batch committed it, ``parent`` is the version that batch built on."""

    number: int = -1
    parts: Sequence[Part] = ()
    parent: int = -1
    batch: Batch | None = None


class VersionedFolder:
    """Manages the versions of the directory at ``path``, independent of file format."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = Location(spark, path)
        self._notes = self.root / "_versions"
        self._newest = Version()

    def exists(self) -> bool:
        return self.current().number >= 0

    def current(self) -> Version:
        version_number = find_last_sequence_number(self._note, self._newest.number)
        if version_number != self._newest.number:
            self._newest = self._load(version_number)
        return self._newest

    def before(self, batch: Batch | None) -> Version:
        """Return the latest version preceding ``batch``, so that a replay starts from the same state."""
        version = self.current()
        while (
            batch
            and version.batch
            and version.batch.query == batch.query
            and version.batch >= batch
        ):
            version = self._load(version.parent)
        return version

    def write_part(self, write_fn: Callable[[str], None]) -> Part:
        """Call ``write_fn`` with the path of a new part. The part is not visible to readers until published."""
        part_name = f"{self.current().number + 1:012d}-{uuid.uuid4().hex[:12]}"
        part_dir = self.root / part_name
        write_fn(part_dir.path)
        return Part(part_name, part_dir.size())

    def publish(
        self, parts: Sequence[Part], parent: Version, batch: Batch | None = None
    ) -> None:
        """Commit ``parts`` as a new version. Fails if another writer has committed since ``parent``."""
        if self.before(batch).number != parent.number:
            raise FileExistsError(
                f"another job has written to {self.root.path} in the meantime"
            )
        version = Version(self._newest.number + 1, tuple(parts), parent.number, batch)
        self._note(version.number).create_text(json.dumps(version._asdict()))
        self._newest = version

    def replace(self, write_fn: Callable[[str], None]) -> str:
        """Replace the contents with a new part written by ``write_fn``, and return its path."""
        parent = self.current()
        part = self.write_part(write_fn)
        self.publish([part], parent)
        return self.part_path(part)

    def part_path(self, part: Part) -> str:
        return f"{self.root.path}/{part.name}"

    def current_paths(self) -> list[str]:
        return [self.part_path(part) for part in self.current().parts]

    def superseded_paths(self) -> list[str]:
        """Return part paths that retention can delete: neither the latest version nor its batch's replay needs them."""
        current = self.current()
        referenced_names = {
            part.name for part in (*current.parts, *self._load(current.parent).parts)
        }
        candidate_names = (
            name
            for name in self.root.names()
            if name[:12].isdigit() and int(name[:12]) <= current.number
        )
        return [
            f"{self.root.path}/{name}"
            for name in candidate_names
            if name not in referenced_names
        ]

    def _note(self, version_number: int) -> Location:
        return self._notes / f"{version_number:012d}.json"

    def _load(self, version_number: int) -> Version:
        if version_number < 0:
            return Version()
        manifest = json.loads(self._note(version_number).read_text())
        parts = tuple(Part(*part) for part in manifest["parts"])
        return Version(
            version_number,
            parts,
            manifest["parent"],
            manifest["batch"] and Batch(*manifest["batch"]),
        )

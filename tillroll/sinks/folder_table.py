"""Merge-on-read tables on plain Parquet, with atomic upserts and appends.

Transaction ids are random, so even a small batch touches every file of a large table. Each write
therefore only adds its own rows as a new part, and reads merge the parts by key. Once there are too
many parts, the newer ones are compacted into one. Compaction is size-tiered: a part is only rewritten
together with others of comparable size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.operators.latest import latest_per_key
from tillroll.operators.sieve import prefilter_by_key_hash
from tillroll.schemas import ARRIVAL_TYPES, BIGINT, BOOLEAN, TableSpec, schema_of
from tillroll.sinks.versions import Batch, Part, Version, VersionedFolder
from tillroll.sources.parquet import create_empty_df

MAX_PARTS = 24


class FolderTable:
    """A Parquet table defined by ``spec`` and stored at ``path``. It is append-only if ``spec`` has no key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        max_parts: int = MAX_PARTS,
    ):
        self.spark = spark
        self.spec = spec
        self.folder = VersionedFolder(spark, path)
        self._max_parts = max_parts
        self._last_written: list[Part] = []
        self._arrival = ARRIVAL_TYPES if spec.follows_arrival else {}
        ordering_types = (
            {**ARRIVAL_TYPES, "_reset": BIGINT} if spec.follows_arrival else {}
        )
        metadata_fields = (
            schema_of(**ordering_types, _version=BIGINT, _deleted=BOOLEAN)
            if spec.key
            else []
        )
        self._file_schema = StructType([*spec.schema, *metadata_fields])

    def create(self, initial_df: DataFrame | None = None) -> None:
        """If the table does not exist, create it seeded with ``initial_df``. Later writes override seeded rows."""
        if not self.folder.exists():
            parts = (
                []
                if initial_df is None
                else [self._write_part(self._for_file(initial_df))]
            )
            self.folder.publish(parts, Version())

    def write(
        self, rows: DataFrame, batch: Batch | None = None, delete_where: str = "false"
    ) -> None:
        """Upsert ``rows``, which must be unique by key, or append them if the table has no key.

        Rows matching the SQL predicate ``delete_where`` delete their key instead. Replaying a ``batch``
        replaces its original write. In a table that follows arrival order, a row without arrival columns
        overrides all earlier writes and is overridden by any message written later.
        """
        part = self._write_part(self._for_file(rows, delete_where))
        parent = self.folder.before(batch)
        self.folder.publish(self._folded([*parent.parts, part]), parent, batch)
        self._last_written = [part]

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self.folder.replace(self._for_file(rows).write.parquet)

    def read(self, before: Batch | None = None) -> DataFrame:
        """Read the current snapshot, or the one ``before`` a batch. Later writes do not affect the result."""
        merged_df = self._merged(self.folder.before(before).parts)
        return (
            merged_df.filter("NOT _deleted") if self.spec.key else merged_df
        ).selectExpr(*self.spec.columns)

    def look_up(
        self, keys_df: DataFrame, before: Batch | None = None, within: str = "true"
    ) -> DataFrame:
        """Return the rows of ``read`` that match ``keys_df``, which has some or all of the key columns.

        Rows are prefiltered during the scan to avoid shuffling the table. The SQL predicate ``within`` enables
        data skipping. If it holds for a row, it must also hold for all newer rows with the same key.
        """
        candidates_df = prefilter_by_key_hash(
            self._scan(self.folder.before(before).parts).filter(within), keys_df
        )
        matched_df = candidates_df.join(
            keys_df.distinct(), keys_df.columns, "left_semi"
        )
        return (
            self._winners(matched_df)
            .filter("NOT _deleted")
            .selectExpr(*self.spec.columns)
        )

    def read_last_write(self) -> DataFrame:
        """Read back the rows stored by this instance's last ``write``, to avoid recomputing them."""
        return self._scan(self._last_written).selectExpr(*self.spec.columns)

    def _merged(self, parts: Sequence[Part]) -> DataFrame:
        """Deduplicate ``parts`` by key. Rows of the largest part are ranked only if another part has their key."""
        key_columns = list(self.spec.key)
        if not key_columns or len(parts) < 2:
            return self._scan(parts)
        if len(parts) == 2 and not self._arrival:
            older_df, newer_df = (self._scan([part]) for part in parts)
            return older_df.join(newer_df, key_columns, "left_anti").unionByName(
                newer_df
            )
        largest_part = max(parts, key=lambda part: part.size)
        base_df = self._scan([largest_part])
        others_df = self._scan([part for part in parts if part != largest_part])
        candidates_df = base_df.join(others_df, key_columns, "left_semi").unionByName(
            others_df
        )
        return base_df.join(others_df, key_columns, "left_anti").unionByName(
            self._winners(candidates_df)
        )

    def _winners(self, rows: DataFrame) -> DataFrame:
        """Return the latest row for each key.

        ``_reset`` is the last version that wrote the key without arrival columns. Older rows are ignored.
        """
        if self._arrival:
            reset_version = F.max("_reset").over(Window.partitionBy(*self.spec.key))
            rows = rows.withColumn("_reset", reset_version).filter(
                "_reset IS NULL OR _version >= _reset"
            )
        return latest_per_key(rows, self.spec.key, [*self._arrival, "_version"])

    def _folded(self, parts: list[Part]) -> list[Part]:
        """If there are too many ``parts``, compact from the oldest one no larger than all later ones combined."""
        if len(parts) <= self._max_parts:
            return parts
        sizes = [part.size for part in parts]
        start = next(
            (i for i in range(len(parts) - 2) if sizes[i] <= sum(sizes[i + 1 :])),
            len(parts) - 2,
        )
        compacted_df = self._merged(parts[start:])
        if self.spec.key and start == 0:
            compacted_df = compacted_df.filter("NOT _deleted")
        return [*parts[:start], self._write_part(compacted_df.hint("rebalance"))]

    def _for_file(self, rows: DataFrame, delete_where: str = "false") -> DataFrame:
        """Conform ``rows`` to the file schema. Missing arrival columns are set to null, which ranks lowest."""
        next_version = self.folder.current().number + 1
        column_exprs = {
            **dict.fromkeys(self._arrival, "NULL"),
            **{column: column for column in (*rows.columns, *self.spec.columns)},
            "_reset": "NULL" if "msg_time" in rows.columns else next_version,
            "_version": next_version,
            "_deleted": delete_where,
        }
        return rows.selectExpr(
            *(
                f"CAST({column_exprs[f.name]} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self._file_schema
            )
        )

    def _write_part(self, rows: DataFrame) -> Part:
        output_df = (
            rows.sortWithinPartitions(self.spec.sorted_by)
            if self.spec.sorted_by
            else rows
        )
        return self.folder.write_part(output_df.write.parquet)

    def _scan(self, parts: Sequence[Part]) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, self._file_schema)
        return self.spark.read.schema(self._file_schema).parquet(
            *map(self.folder.part_path, parts)
        )

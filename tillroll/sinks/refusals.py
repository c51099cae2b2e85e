"""Dead-letter handling for valid rows that a database or search cluster cannot store, so the job can continue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.encoding import JSON_OPTIONS
from tillroll.schemas import BIGINT, INT, POSITION_COLUMNS, STRING, TableSpec, schema_of

_REJECTED_RECORD_SCHEMA = schema_of(
    msg_partition=INT, msg_offset=BIGINT, reason=STRING, content=STRING, digest=STRING
)


def refusals_spec(target: TableSpec) -> TableSpec:
    """Return the spec of the dead-letter table for rows rejected by ``target``."""
    return TableSpec(f"refused_by_{target.name}", _REJECTED_RECORD_SCHEMA, ("digest",))


def to_rejected_records(df: DataFrame, target: TableSpec) -> DataFrame:
    """Serialize rows rejected by ``target`` as JSON, with their ``reason`` and any source partition and offset."""
    position_columns = [
        F.col(name) if name in df.columns else F.lit(None).alias(name)
        for name in POSITION_COLUMNS
    ]
    content = F.to_json(F.struct(*target.columns), JSON_OPTIONS).alias("content")
    digest = F.sha2(F.concat_ws(" ", *POSITION_COLUMNS, "content"), 256)
    return df.select(*position_columns, "reason", content).withColumn("digest", digest)

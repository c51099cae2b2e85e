"""JSON exports of transactions: bulk requests for rebuilding the search index, and a monthly archive.

Each export atomically replaces the previous one once it is complete.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.encoding import JSON_OPTIONS, bulk_action, document_json
from tillroll.functions.times import month_label
from tillroll.schemas import DOCUMENT_SCHEMA, FIELDS, STRING, schema_of
from tillroll.settings import INDEX_NAME
from tillroll.sinks.versions import VersionedFolder

_ACTION_START = '{"index":'


def write_bulk_requests(
    transactions_df: DataFrame, path: str, index_name: str = INDEX_NAME
) -> str:
    """Write one index request per transaction and return the output directory.

    A request's action and document lines are written as one row, so they cannot be split across files.
    """
    requests_df = transactions_df.select(
        F.concat(
            bulk_action(index_name, "transaction_id"), F.lit("\n"), document_json()
        )
    )
    # Keep files of typical documents below the search cluster's 100 MB request size limit.
    writer = requests_df.write.option("maxRecordsPerFile", 100_000)
    return VersionedFolder(transactions_df.sparkSession, path).replace(writer.text)


def read_bulk_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read the bulk requests under ``path`` as (doc_id, action_line, doc_line).

    Files are split at the start of each action line, which keeps the action and its document in one record.
    """
    raw_df = spark.read.text(
        VersionedFolder(spark, path).current_paths(), lineSep="\n" + _ACTION_START
    )
    missing_prefix = F.when(F.col("value").startswith(_ACTION_START), "").otherwise(
        _ACTION_START
    )
    lines_df = raw_df.select(
        F.split(F.concat(missing_prefix, "value"), "\n").alias("lines")
    )
    return lines_df.selectExpr(
        "get_json_object(lines[0], '$.index._id') AS doc_id",
        "lines[0] AS action_line",
        "lines[1] AS doc_line",
    )


def write_archive(transactions_df: DataFrame, path: str) -> str:
    """Write JSON lines partitioned by ``archive_month`` and return the output directory."""
    lines_df = transactions_df.select(
        month_label("transaction_date").alias("archive_month"), document_json()
    )
    return VersionedFolder(transactions_df.sparkSession, path).replace(
        lines_df.write.partitionBy("archive_month").text
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived transactions with their ``archive_month``, failing on malformed records."""
    documents_df = (
        spark.read.schema(
            StructType([*DOCUMENT_SCHEMA, *schema_of(archive_month=STRING)])
        )
        .options(mode="FAILFAST", **JSON_OPTIONS)
        .json(VersionedFolder(spark, path).current_paths())
    )
    return documents_df.selectExpr(
        "archive_month", *(f"{field.json_name} AS {field.column}" for field in FIELDS)
    )

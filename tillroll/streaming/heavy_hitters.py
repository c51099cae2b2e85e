"""Track the most frequent customers and products in a feed using fixed-size state.

The state is one frequent-items sketch per dimension. Each task builds a partial sketch, so only sketches
are shuffled. A sketch never undercounts a label, and at this size it overcounts by at most 0.05% of the
total row count. Every label that meets the threshold is therefore reported, and none far below it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.feed import filter_complete
from tillroll.schemas import BIGINT, STRING, TableSpec, schema_of
from tillroll.settings import Settings
from tillroll.sinks.targets import open_folder_table
from tillroll.streaming.runner import Streams

HEAVY_HITTERS = TableSpec(
    "heavy_hitters",
    schema_of(dimension=STRING, label=STRING, estimated_rows=BIGINT, total_rows=BIGINT),
)

# A label is reported if it accounts for at least 1 / THRESHOLD_DENOMINATOR of all rows.
THRESHOLD_DENOMINATOR = 200
_SKETCH_COUNTERS = 6000


def heavy_hitters(sales: DataFrame) -> DataFrame:
    """Return customers and products with an estimated share of at least ``1 / THRESHOLD_DENOMINATOR`` of rows so far."""
    num_candidates = 2 * THRESHOLD_DENOMINATOR
    return (
        sales.selectExpr(
            "stack(2, 'customer', customer_id, 'product', product_id) AS (dimension, label)"
        )
        .groupBy("dimension")
        .agg(
            F.expr(f"approx_top_k(label, {num_candidates}, {_SKETCH_COUNTERS}) AS top"),
            F.count("*").alias("total_rows"),
        )
        .selectExpr("dimension", "inline(top) AS (label, estimated_rows)", "total_rows")
        .filter(
            f"label IS NOT NULL AND estimated_rows * {THRESHOLD_DENOMINATOR} >= total_rows"
        )
    )


def run_heavy_hitters(spark: SparkSession, settings: Settings) -> None:
    """Overwrite the heavy hitters table after each batch of a feed."""
    table = open_folder_table(spark, settings, HEAVY_HITTERS)
    with Streams(spark, settings) as streams:
        writer = heavy_hitters(
            filter_complete(streams.read_feed())
        ).writeStream.outputMode("complete")
        streams.start(
            table.spec.name,
            writer.foreachBatch(lambda batch_df, _: table.replace(batch_df)),
            few_keys=True,
        )

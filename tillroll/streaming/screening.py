"""Score incoming purchases for anomalies against customer purchase profiles."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillroll.models.habits import fit_purchase_profiles
from tillroll.operators.feed import filter_complete, current
from tillroll.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    FEED_SCHEMA,
    INT,
    STRING,
    TIMESTAMP,
    TableSpec,
    schema_of,
)
from tillroll.settings import Settings
from tillroll.sinks.targets import open_folder_table
from tillroll.sources.parquet import read_table
from tillroll.streaming.runner import Streams

PURCHASE_SCORES = TableSpec(
    "purchase_scores",
    schema_of(
        seq=BIGINT,
        transaction_id=STRING,
        customer_id=STRING,
        transaction_date=TIMESTAMP,
        total_amount=DOUBLE,
        product_quantity=INT,
        pay_method=STRING,
        score=DOUBLE,
        main_reason=STRING,
        suspicious=BOOLEAN,
    ),
)


def run_screening(spark: SparkSession, settings: Settings) -> None:
    """Fit purchase profiles on rows with ``seq <= learn_through`` and score all later rows, regardless of date.

    Profiles are refitted on every startup, so on a large feed this job is best left running with ``follow``.
    """
    is_training_row = F.col("seq") <= settings.required("learn_through")
    profiles = fit_purchase_profiles(
        current(
            read_table(spark, settings.required("input"), FEED_SCHEMA).filter(
                is_training_row
            )
        )
    )
    scores = open_folder_table(spark, settings, PURCHASE_SCORES)
    with Streams(spark, settings) as streams:
        new_purchases = filter_complete(streams.read_feed()).filter(~is_training_row)
        streams.for_each_batch(
            scores.spec.name,
            new_purchases,
            lambda batch_df, batch: scores.write(profiles.score(batch_df), batch),
        )

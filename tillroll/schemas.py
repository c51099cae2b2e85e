"""Schemas for all input records and stored tables."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

MAX_TEXT_LENGTH = 255


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


class Field(NamedTuple):
    """A transaction field's column name, JSON name and data type."""

    column: str
    json_name: str
    type: DataType


# The eleven transaction fields, in the order used by the table and search documents.
FIELDS = (
    Field("transaction_id", "transactionId", STRING),
    Field("product_id", "productId", STRING),
    Field("product_name", "productName", STRING),
    Field("product_price", "productPrice", DOUBLE),
    Field("product_quantity", "productQuantity", INT),
    Field("product_brand", "productBrand", STRING),
    Field("total_amount", "totalAmount", DOUBLE),
    Field("currency", "currency", STRING),
    Field("customer_id", "customerId", STRING),
    Field("transaction_date", "transactionDate", TIMESTAMP),
    Field("pay_method", "payMethod", STRING),
)
TRANSACTION_TYPES = {field.column: field.type for field in FIELDS}
TRANSACTION_COLUMNS = tuple(TRANSACTION_TYPES)
TEXT_COLUMNS = tuple(field.column for field in FIELDS if field.type == STRING)

# A sale cannot be stored or aggregated without these columns.
REQUIRED_COLUMNS = ("transaction_id", "product_name", "transaction_date")

# Messages are identified by partition and offset, and ordered by arrival.
POSITION_COLUMNS = ("msg_partition", "msg_offset")
ARRIVAL_TYPES = {"msg_time": TIMESTAMP, "msg_partition": INT, "msg_offset": BIGINT}
ARRIVAL_COLUMNS = tuple(ARRIVAL_TYPES)

MESSAGE_TYPES = {**ARRIVAL_TYPES, "msg_key": BINARY, "msg_value": BINARY}
MESSAGE_COLUMNS = tuple(MESSAGE_TYPES)

TRANSACTION_SCHEMA = schema_of(**TRANSACTION_TYPES)
DOCUMENT_SCHEMA = schema_of(**{field.json_name: field.type for field in FIELDS})
MESSAGE_SCHEMA = schema_of(**MESSAGE_TYPES)

# A feed contains decoded transactions; ``seq`` is a unique sequence number in arrival order.
FEED_SCHEMA = schema_of(seq=BIGINT, **TRANSACTION_TYPES)

# A checkout is an unpublished transaction: it has no total yet and its timestamp is still a string.
CHECKOUT_SCHEMA = schema_of(
    **{
        field.column: STRING if field.type == TIMESTAMP else field.type
        for field in FIELDS
        if field.column != "total_amount"
    }
)


@dataclass(frozen=True)
class TableSpec:
    """A table definition, independent of the storage backend.

    A table with a ``key`` holds one row per key, with last-write-wins semantics by default. If
    ``follows_arrival`` is set, the row from the last-arriving message wins regardless of write order.
    Files are sorted by the ``sorted_by`` column to enable data skipping when filtering on it.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    follows_arrival: bool = False
    sorted_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


TRANSACTIONS = TableSpec(
    "transactions", TRANSACTION_SCHEMA, ("transaction_id",), follows_arrival=True
)
INDEX = TableSpec(
    "index", schema_of(doc_id=STRING, doc=STRING), ("doc_id",), follows_arrival=True
)

SALES_PER_CATEGORY = TableSpec(
    "sales_per_category",
    schema_of(transaction_date=DATE, category=STRING, total_sales=DOUBLE),
    ("transaction_date", "category"),
)
SALES_PER_DAY = TableSpec(
    "sales_per_day",
    schema_of(transaction_date=DATE, total_sales=DOUBLE),
    ("transaction_date",),
)
SALES_PER_MONTH = TableSpec(
    "sales_per_month",
    schema_of(year=INT, month=INT, total_sales=DOUBLE),
    ("year", "month"),
)
TOTALS = (SALES_PER_CATEGORY, SALES_PER_DAY, SALES_PER_MONTH)

# Sales totals with message counts.
MESSAGES_PER_CATEGORY = TableSpec(
    "messages_per_category",
    schema_of(
        transaction_date=DATE, category=STRING, messages=BIGINT, total_sales=DOUBLE
    ),
    ("transaction_date", "category"),
)
MESSAGES_PER_DAY = TableSpec(
    "messages_per_day",
    schema_of(transaction_date=DATE, messages=BIGINT, total_sales=DOUBLE),
    ("transaction_date",),
)

# Dead-letter tables for invalid messages, feed rows that cannot be stored, and checkouts that cannot be priced.
QUARANTINE = TableSpec(
    "quarantine", schema_of(**MESSAGE_TYPES, reason=STRING), POSITION_COLUMNS
)
REJECTED_ROWS = TableSpec(
    "rejected_rows", schema_of(seq=BIGINT, **TRANSACTION_TYPES, reason=STRING), ("seq",)
)
UNPRICED_CHECKOUTS = TableSpec("unpriced_checkouts", CHECKOUT_SCHEMA)

"""Generate a test dataset with a high rate of edge cases. All records, including corrupt ones, are synthetic.

The data is skewed: one transaction id, one customer and one log partition each hold about a third of the rows.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import to_message_json, make_message, write_file
from tillroll import schemas
from tillroll.schemas import DOUBLE, INT, schema_of

EDGE_CASE_TEXTS = [
    "",
    " ",
    "null",
    "lamp ",
    "LAMP",
    "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "cafe\N{COMBINING ACUTE ACCENT}",
    'say "hi", it\'s',
    "back\\slash\\",
    'line\n{"index":\tbreak\r',
    "\x01\x1f\x7f",
    "a|b %s",
    "\N{FULLWIDTH TILDE}",
    "\N{ELECTRIC PLUG}" * 255,
    "x" * 255,
]
OVERLONG_TEXT = "x" * 256

EDGE_CASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 999_500),
    datetime(2023, 12, 31, 23, 59, 59, 999_999),
    datetime(2024, 1, 1),
    datetime(2024, 1, 31, 23, 59, 0, 123_456),
    datetime(2024, 2, 29, 12, 0, 0, 100_000),
    datetime(2024, 3, 10, 1, 45),
    datetime(2024, 3, 10, 2, 15, 0, 1),
    datetime(2024, 11, 3, 1, 30),
    datetime(2025, 1, 15, 9, 0, 0, 999),
    datetime(2025, 3, 1, 8),
    datetime(2036, 2, 7, 6, 28, 16),
]
TIME_DELTAS = [
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(minutes=30),
    timedelta(minutes=60, microseconds=1),
]
EDGE_CASE_PRICES = [0.0, 0.1, 0.07, 1.1, 19.99, -5.55, 20.0, 9_999_999.99, 12_500_000.0]


def write_data_folder(folder: Path, size: int = 600, seed: int = 7) -> str:
    rng = random.Random(seed)
    stored_rows = [
        _random_stored_transaction(rng, f"t{i}") for i in range(0, size // 2, 3)
    ]
    tables = {
        "txn_feed": (schemas.FEED_SCHEMA, generate_feed(rng, size)),
        "txn_messages": (schemas.MESSAGE_SCHEMA, generate_messages(rng, size)),
        "checkouts": (
            schemas.CHECKOUT_SCHEMA,
            [_random_checkout(rng, size) for _ in range(size // 2)] * 2,
        ),
        "stored_transactions": (schemas.TRANSACTION_SCHEMA, stored_rows),
        "index_docs": (
            schemas.INDEX.schema,
            [_random_document(rng, row) for row in stored_rows[3:]],
        ),
        **_random_stored_totals(rng, size),
    }
    for name, (schema, records) in tables.items():
        write_file(
            folder / f"{name}.parquet", schema, rng.sample(records, len(records))
        )
    return str(folder)


def generate_feed(rng: random.Random, size: int) -> list[dict]:
    records = []
    for i in range(size):
        row = _random_transaction(rng, size)
        if records and rng.random() < 0.3:
            updated_columns = rng.sample(
                schemas.TRANSACTION_COLUMNS[1:], rng.randrange(3)
            )
            row = rng.choice(records[-5:]) | {
                column: row[column] for column in updated_columns
            }
        records.append(row | {"seq": i - 50 if i < size // 2 else 2**60 + 3 * i})
    return records


def generate_messages(rng: random.Random, size: int) -> list[dict]:
    offsets = [0, 65_530, 2**33, 7]
    timestamp = datetime(2024, 3, 10, 2, 30)
    records = []
    for _ in range(size):
        partition = rng.choice([0, 0, 0, 1, 1, 2, 2, 3])
        offsets[partition] += rng.choice([1] * 20 + [2, 70_000])
        timestamp += rng.choice(
            [timedelta(0)] * 12
            + [timedelta(milliseconds=1)] * 12
            + [timedelta(days=14)]
        )
        row = _random_transaction(rng, size)
        value = (
            _corrupt_message(rng, row)
            if offsets[partition] > 40 and rng.random() < 0.25
            else row
        )
        key = rng.choice([str(row["transaction_id"]).encode()] * 8 + [None, b""])
        record = make_message(offsets[partition], value, partition, timestamp) | {
            "msg_key": key
        }
        records += [record] * rng.choice([1, 1, 1, 1, 2, 3])
    return records


def _random_transaction(rng: random.Random, size: int) -> dict:
    def random_text(*common_values: str) -> str | None:
        return (
            rng.choice([*EDGE_CASE_TEXTS, OVERLONG_TEXT, None, None])
            if rng.random() < 0.15
            else rng.choice(common_values)
        )

    price = rng.choice(EDGE_CASE_PRICES)
    quantity = rng.choice([1, 1, 2, 3, 0, -1])
    timestamp = rng.choice(EDGE_CASE_TIMESTAMPS) + rng.choice(TIME_DELTAS)
    if rng.random() < 0.3:
        timestamp = datetime(2024, 5, 1, 12) + timedelta(days=rng.randrange(45))
    return {
        "transaction_id": random_text(
            "busy", f"t{rng.randrange(size)}", f"t{rng.randrange(size)}"
        ),
        "product_id": random_text("p1", "p2", "p3", "p4", "p5", "p6"),
        "product_name": random_text("lamp", "lamp", "desk"),
        "product_price": price,
        "product_quantity": quantity,
        "product_brand": random_text("brand"),
        "total_amount": round(price * quantity + rng.choice([0, 0, 0, 0, 0.01]), 2)
        + 0.0,
        "currency": random_text("AAA", "BBB"),
        "customer_id": random_text(
            "guest", f"c{rng.randrange(30)}", f"c{rng.randrange(30)}"
        ),
        "transaction_date": None if rng.random() < 0.02 else timestamp,
        "pay_method": random_text("card", "cash"),
    }


def _corrupt_message(rng: random.Random, row: dict) -> str | bytes | None:
    text = to_message_json(row)
    overrides = [
        '"coupon": null',
        '"Currency": {"a": [1, "}"]}',
        '"productPrice": "12.50"',
        '"totalAmount": "n/a"',
        '"totalAmount": null',
        '"productQuantity": 2.0',
        '"productQuantity": "-3"',
        '"productQuantity": 2147483648',
        '"productId": 42',
        '"payMethod": true',
        '"payMethod": []',
        '"transactionDate": 1710037800123',
        '"transactionDate": "2024-02-30 25:00:00.5"',
        '"transactionDate": "2024-02-01T00:00:00.5"',
        '"productPrice": NaN',
        "",
    ]
    malformed = [
        None,
        "",
        " null ",
        "{}",
        text[:40],
        text + text,
        f"[{text}]",
        json.dumps(text),
        text.encode() + b"\xe8",
    ]
    return rng.choice(
        [*malformed, *(f"{text[:-1]}, {override}}}" for override in overrides)]
    )


def _random_checkout(rng: random.Random, size: int) -> dict:
    row = _random_transaction(rng, size)
    ts = json.loads(to_message_json(row))["transactionDate"] or ""
    ts_variants = [ts] * 12 + [
        ts[:-5],
        ts[:-7],
        ts + "0",
        f" {ts}",
        f"{ts}\n",
        "2023-02-29 00:00:00.0",
        None,
    ]
    null_fields = dict.fromkeys(
        rng.choice([[]] * 12 + [["product_price"], ["product_quantity"]])
    )
    return (
        row
        | null_fields
        | {
            "transaction_id": row["transaction_id"] or "t0",
            "transaction_date": rng.choice(ts_variants),
        }
    )


def _random_stored_transaction(rng: random.Random, transaction_id: str) -> dict:
    row = _random_transaction(rng, 1)
    stored_row = {
        column: None if value == OVERLONG_TEXT or rng.random() < 0.05 else value
        for column, value in row.items()
    }
    return stored_row | {"transaction_id": transaction_id}


def _random_document(rng: random.Random, row: dict) -> dict:
    fields = json.loads(to_message_json(row))
    overrides = [
        {},
        {},
        {"extra": [1]},
        {"currency": None},
        {"productQuantity": "1", "productId": 7},
        {"totalAmount": 20},
    ]
    items = list((fields | rng.choice(overrides)).items())
    sampled_fields = dict(rng.sample(items, len(items) - rng.choice([0, 0, 0, 1])))
    doc_id = row["transaction_id"] + rng.choice([""] * 9 + [" "])
    return {
        "doc_id": doc_id,
        "doc": json.dumps(sampled_fields, indent=rng.choice([None, 1])),
    }


def _random_stored_totals(rng: random.Random, size: int) -> dict:
    days = (
        sorted({date(2020, 5, 5), *(ts.date() for ts in EDGE_CASE_TIMESTAMPS[:7])})
        if size
        else []
    )

    def random_total() -> dict:
        return {"total_sales": rng.choice([None, 0.0, 20.0, 1.1])}

    month_totals = [
        {"sales_year": year, "sales_month": month} | random_total()
        for year, month in {(d.year, d.month) for d in days}
    ]
    category_totals = [
        {"transaction_date": day, "category": name} | random_total()
        for day in days
        for name in ["lamp", *EDGE_CASE_TEXTS]
    ]
    return {
        "stored_category_totals": (schemas.SALES_PER_CATEGORY.schema, category_totals),
        "stored_day_totals": (
            schemas.SALES_PER_DAY.schema,
            [{"transaction_date": day} | random_total() for day in days],
        ),
        "stored_month_totals": (
            schema_of(sales_year=INT, sales_month=INT, total_sales=DOUBLE),
            month_totals,
        ),
    }

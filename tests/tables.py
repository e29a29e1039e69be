"""Build small input folders for tests: one Parquet file per table.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

HISTORY = "line_no long, card_id string, member_id string, amount string, postcode string, pos_id string, transaction_dt string, status string"
MESSAGES = "seq long, received_at timestamp, value string"
CARD_MEMBERS = "card_id string, member_id string, member_joining_dt string, card_purchase_dt string, country string, city string"
MEMBER_SCORES = "member_id string, score int"
POSTCODES = "line_no long, postcode string, lat string, lon string, city string, state_name string, post_id string"
LOOKUP = "card_id string, card_purchase_dt string, transaction_dt string, member_id string, member_joining_dt string, country string, city string, ucl double, postcode string, score int"

SCHEMAS = {
    "card_history": HISTORY,
    "pos_messages": MESSAGES,
    "card_members": CARD_MEMBERS,
    "member_scores": MEMBER_SCORES,
    "postcode_geo": POSTCODES,
    "lookup_snapshot": LOOKUP,
}


def write_tables(spark: SparkSession, root: str, **rows) -> str:
    """Write the given tables (missing ones empty) into a fresh folder."""
    folder = os.path.join(root, f"tables-{uuid.uuid4().hex[:8]}")
    for name, schema in SCHEMAS.items():
        data = rows.get(name, [])
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


# Postcodes as (lat, lon): A = (0, 0), B = (0, 1), C = (0, 9), and D and E
# both (25.22, -80).
POSTCODE_ROWS = [
    (1, "A0001", "0", "0", "a", "s", "1"),
    (2, "B0001", "0", "1", "b", "s", "2"),
    (3, "C0001", "0", "9", "c", "s", "3"),
    (4, "D0001", "25.22", "-80", "d", "s", "4"),
    (5, "E0001", "25.22", "-80", "e", "s", "5"),
]


def message(card: str, amount, postcode: str | None, dt: str, pos: str = "9001", member: str = "M1") -> str:
    pc = "null" if postcode is None else f'"{postcode}"'
    return (
        f'{{"card_id": "{card}", "member_id": "{member}", "amount": {amount}, '
        f'"postcode": {pc}, "pos_id": "{pos}", "transaction_dt": "{dt}"}}'
    )

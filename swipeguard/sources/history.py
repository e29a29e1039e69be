"""The transaction history export.

The export has seven text fields per line (card, member, amount, postcode,
terminal, time, status) plus the line position, which orders writes: a later
line was written later.  ``scan_history`` types it: the null marker becomes
null, amount becomes a finite double or null, the time becomes a UTC
timestamp or null.  Text fields are otherwise kept exactly, so a status of
``genuine`` or ``GENUINE `` is not genuine anywhere downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipeguard.functions.text import (
    NULL_MARKER,
    null_marker_to_null,
    parse_decimal,
    parse_transaction_time,
)

GENUINE = "GENUINE"
FRAUD = "FRAUD"

# The seven fields of a history line, in file order, all read as text.
HISTORY_TEXT_FIELDS = [
    "card_id", "member_id", "amount", "postcode", "pos_id", "transaction_dt", "status",
]

PARSED_HISTORY_COLUMNS = [
    "line_no", "card_id", "member_id", "amount", "postcode", "pos_id",
    "transaction_ts", "status",
]


def scan_history(raw: DataFrame) -> DataFrame:
    """Type a raw history table (``line_no`` plus seven text fields)."""
    return raw.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        null_marker_to_null("card_id").alias("card_id"),
        null_marker_to_null("member_id").alias("member_id"),
        parse_decimal(null_marker_to_null("amount")).alias("amount"),
        null_marker_to_null("postcode").alias("postcode"),
        null_marker_to_null("pos_id").alias("pos_id"),
        parse_transaction_time(null_marker_to_null("transaction_dt")).alias("transaction_ts"),
        null_marker_to_null("status").alias("status"),
    )


def is_missing_text(c) -> "F.Column":
    """Null, empty or the export's null marker."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | (c == F.lit("")) | (c == F.lit(NULL_MARKER))

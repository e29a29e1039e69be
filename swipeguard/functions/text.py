"""Column expressions that turn export text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on every executor without Python.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The export writes SQL NULL as this two-character text.
NULL_MARKER = "\\N"

# Layouts of transaction times: day-first as the export and the message
# stream write them, year-first as some history lines and the profile table
# write them.  24-hour clock, second precision.
DAY_FIRST = "dd-MM-yyyy HH:mm:ss"
YEAR_FIRST = "yyyy-MM-dd HH:mm:ss"

# A plain decimal: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  No thousands separators, no NaN or Infinity.
_DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_marker_to_null(c) -> Column:
    """The export's null marker becomes a real null; other text is unchanged."""
    c = _col(c)
    return F.when(c == F.lit(NULL_MARKER), F.lit(None).cast("string")).otherwise(c)


def ascii_lower(c) -> Column:
    """A-Z as a-z; other letters are unchanged."""
    return F.translate(_col(c), string.ascii_uppercase, string.ascii_lowercase)


def parse_decimal(c) -> Column:
    """Text trimmed of spaces, read as a finite decimal number, else null."""
    t = F.trim(_col(c))
    value = F.when(t.rlike(_DECIMAL_RE), t.try_cast("double"))
    return F.when(
        value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))),
        value,
    )


def parse_day_first(c) -> Column:
    """Strict ``dd-MM-yyyy HH:mm:ss`` in UTC; impossible dates give null."""
    return F.try_to_timestamp(_col(c), F.lit(DAY_FIRST))


def parse_year_first(c) -> Column:
    """Strict ``yyyy-MM-dd HH:mm:ss`` in UTC; impossible dates give null."""
    return F.try_to_timestamp(_col(c), F.lit(YEAR_FIRST))


def parse_transaction_time(c) -> Column:
    """Day-first, failing that year-first; null when neither reads."""
    return F.coalesce(parse_day_first(c), parse_year_first(c))


def format_transaction_time(c) -> Column:
    """A timestamp written year-first, as ledger keys and outputs show it."""
    return F.date_format(_col(c), YEAR_FIRST)


def transaction_key_text(card_id, pos_id, ts) -> Column:
    """``card~terminal~time`` text; null when any part is null.

    ``concat`` rather than ``concat_ws``: the latter skips nulls and would
    produce a partial key.
    """
    return F.concat(
        _col(card_id), F.lit("~"), _col(pos_id), F.lit("~"),
        format_transaction_time(ts),
    )


def transaction_key_struct(card_id, pos_id, ts) -> Column:
    return F.struct(
        _col(card_id).alias("card_id"),
        _col(pos_id).alias("pos_id"),
        _col(ts).alias("transaction_ts"),
    )

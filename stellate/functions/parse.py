"""Parsing of text fields: numbers from exports and the order-time format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stellate.functions.nulls import missing_to_null

# Source text timestamps look like 2024-03-01 13:45:10.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


#: Holds every whole 64-bit number exactly, with as many decimals as fit beside it.
EXACT = "decimal(38,18)"


def parse_number_text(col: Column, target: str) -> tuple[Column, Column]:
    """(value as ``target``, unreadable flag) of an export's text field.

    Outer white space is ignored and the missing-value tokens give NULL. A field
    that is neither a token nor a number of the type is flagged.
    """
    text = missing_to_null(col)
    number = F.when(text.rlike(NUMBER_PATTERN), text)
    if target in ("int", "bigint"):
        exact = number.try_cast(EXACT)
        value = F.when(exact == F.floor(exact), exact.try_cast(target))
    else:
        value = number.try_cast(target)
    return value, text.isNotNull() & value.isNull()


def parse_order_time(col: Column) -> Column:
    """A yyyy-MM-dd HH:mm:ss text as timestamp_ntz; NULL when absent or unreadable."""
    return F.when(col.rlike(TIME_PATTERN), col.try_cast("timestamp_ntz"))

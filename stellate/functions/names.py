"""Full names built from their parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; NULL when either part is NULL (no trimming)."""
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat(first, F.lit(" "), last)


def concat_full_name(df: DataFrame, first: str = "FIRST_NAME", last: str = "LAST_NAME",
                     out: str = "FULL_NAME") -> DataFrame:
    """Adds ``out`` as ``full_name(first, last)``."""
    return df.withColumn(out, full_name(first, last))

"""One kind of missing value: NaN and the exports' missing-value tokens become NULL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# Text that the CSV exports use for a missing value (compared after trimming outer white space).
MISSING_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "<NA>", "#N/A",
)


def nan_to_null(col: Column) -> Column:
    """NULL where a floating-point value is NaN, the value otherwise."""
    return F.nanvl(col, F.lit(None).cast("double"))


def missing_to_null(col: Column) -> Column:
    """Text without outer white space, or NULL when it is one of the missing-value tokens."""
    trimmed = F.btrim(col, F.lit(" \t\n\x0b\f\r"))
    return F.when(~trimmed.isin(*MISSING_TOKENS), trimmed)


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Every float and double column with NaN replaced by NULL; other columns untouched."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (DoubleType, FloatType)):
            cols.append(F.nanvl(F.col(f"`{field.name}`"), F.lit(None).cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.col(f"`{field.name}`"))
    return df.select(*cols)

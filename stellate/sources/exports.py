"""The CSV exports: all-text fields parsed with missing-value tokens and a quarantine.

``read_export_csv`` reads a headed CSV file with every field as text, the way the
exports arrive; ``parse_export`` turns such text columns into their declared types.
A field that is neither a missing-value token nor a number sends its line to quarantine.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stellate.functions.nulls import missing_to_null
from stellate.functions.parse import NUMBER_PATTERN, parse_number_text
from stellate.operators.typed import REASONS, TypedLoad

# Declared types of the two exports' columns after parsing.
INVENTORY_TYPES: dict[str, str] = {
    "INVENTORY_YEAR": "int", "INVENTORY_MONTH": "int", "PRODUCT_NUMBER": "bigint", "INVENTORY_COUNT": "double",
}
FORECAST_TYPES: dict[str, str] = {
    "PRODUCT_NUMBER": "bigint", "YEAR": "int", "MONTH": "int", "EXPECTED_VOLUME": "double",
}


def read_export_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A headed CSV export with every declared field read as text (no inference)."""
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("mode", "PERMISSIVE").option("nullValue", None).csv(path))


def parse_stored(df: DataFrame, types: Mapping[str, str], quarantine: str) -> DataFrame:
    """The typed rows of an all-text export; lines that do not parse are written to ``quarantine``."""
    parsed = parse_export(df, types)
    parsed.quarantine.write.mode("errorifexists").parquet(quarantine)
    return parsed.valid


def parse_export(df: DataFrame, types: Mapping[str, str]) -> TypedLoad:
    """Typed rows and quarantined lines of an all-text export.

    Numbers keep their value (48.0 and 12.5 stay as they are); integer columns must
    fit their type, otherwise the line is quarantined like an unreadable field.
    """
    typed, broken = [], []
    for name, target in types.items():
        value, unreadable = parse_number_text(F.col(f"`{name}`"), target)
        typed.append((name, value))
        broken.append(F.when(unreadable, F.lit(name)))
    reasons = F.filter(F.array(*broken), lambda x: x.isNotNull())
    checked = df.select(*[v.alias(n) for n, v in typed],
                        *[F.col(f"`{n}`").alias(f"__source_{i}") for i, n in enumerate(types)],
                        reasons.alias(REASONS))
    valid = checked.where(F.size(REASONS) == 0).select(*types.keys())
    quarantine = checked.where(F.size(REASONS) > 0).select(
        *[F.col(f"__source_{i}").alias(n) for i, n in enumerate(types)], REASONS)
    return TypedLoad(valid, quarantine)


#: What exports write for true and false.
BOOLEANS = ("True", "TRUE", "true", "False", "FALSE", "false")
_PARTS = r"^([+-]?)(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?$"


def is_whole_number(text: Column) -> Column:
    """Whether a number written as text is a whole one of 64 bits, judged by its digits and so without rounding."""
    sign, whole, fraction = (F.regexp_extract(text, _PARTS, i) for i in (1, 2, 3))
    written = F.regexp_extract(text, _PARTS, 4)
    exponent = F.when(written == "", 0).otherwise(written.try_cast("int"))  # NULL beyond 32 bits
    digits = F.ltrim(F.concat(whole, fraction), F.lit("0"))
    some = F.rtrim(digits, F.lit("0"))
    zeros = exponent + F.length(digits) - F.length(some) - F.length(fraction)
    fits = (zeros >= 0) & (F.length(some) + zeros <= 19)
    value = F.when(fits, F.concat(F.when(sign == "-", "-").otherwise(""), some, F.repeat(F.lit("0"), zeros)))
    return (digits == "") | F.coalesce(value.try_cast("bigint").isNotNull(), F.lit(False))


def infer_types(df: DataFrame) -> DataFrame:
    """One row per column of an all-text export: column_name, data_type and how many values are of which kind.

    All rows are read, once. ``data_type`` is the narrowest of bigint, double, boolean and string that holds every value that
    isn't missing, double if there is none. ``missing``, ``whole``, ``other_numbers`` and ``other_text`` add up to the rows.
    """
    kinds = ["missing", "whole", "other_numbers", "booleans", "other_text"]
    totals = []
    for i, name in enumerate(df.columns):
        text = missing_to_null(F.col(f"`{name}`"))
        number = text.rlike(NUMBER_PATTERN)
        tests = text.isNull(), number & is_whole_number(text), number & ~is_whole_number(text), text.isin(*BOOLEANS), ~number
        totals += [F.count_if(test).alias(f"{kind} {i}") for kind, test in zip(kinds, tests)]
    whole, numbers, booleans, others = (F.col(k) for k in kinds[1:])
    data_type = (F.when(whole + numbers + others == 0, "double").when((others == 0) & (numbers == 0), "bigint")
                 .when(others == 0, "double").when((whole + numbers == 0) & (booleans == others), "boolean").otherwise("string"))
    rows = F.array(*(F.struct(F.lit(name).alias("column_name"), *(F.col(f"{kind} {i}").alias(kind) for kind in kinds))
                     for i, name in enumerate(df.columns)))
    return df.agg(*totals).select(F.inline(rows)).select(
        "column_name", data_type.alias("data_type"), *(k for k in kinds if k != "booleans"))


def read_as(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """An all-text export with the types that ``infer_types`` has found; missing values become NULL."""
    columns = []
    for name, target in types.items():
        text = missing_to_null(F.col(f"`{name}`"))
        value = parse_number_text(F.col(f"`{name}`"), target)[0] if target in ("bigint", "double") else text.cast(target)
        columns.append(value.alias(name))
    return df.select(*columns)

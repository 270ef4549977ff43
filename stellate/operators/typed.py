"""Typing by column-name suffix.

Every column gets the type its suffix names (see ``stellate.vocabulary.SUFFIX_RULES``).
Values that break their rule are flagged per row, so one projection yields both the
typed table and its quarantine, and one aggregate counts violations per column.
NaN and NULL never break a rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, ByteType, DecimalType, DoubleType, FloatType, IntegerType,
                               LongType, ShortType, StringType)

from stellate.functions.nulls import missing_to_null
from stellate.functions.parse import EXACT, parse_number_text
from stellate.vocabulary import rule_for, suffix_of

REASONS = "_broken_columns"
_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
_FRACTIONAL = (FloatType, DoubleType, DecimalType)


@dataclass(frozen=True)
class TypedColumn:
    name: str
    suffix: str
    value: Column       # the typed value (NULL when broken)
    broken: Column      # true where a present value breaks the rule
    missing: Column     # true where the source holds NULL, NaN or a missing-value token


def _as_decimal(src: Column, dtype) -> tuple[Column, Column, Column]:
    """(exact value, missing, unreadable) for a numeric source."""
    if isinstance(dtype, (FloatType, DoubleType)):
        clean = F.nanvl(src, F.lit(None).cast("double"))
        value = clean.try_cast(EXACT)
        return value, clean.isNull(), clean.isNotNull() & value.isNull()
    value = src.try_cast(EXACT)
    return value, src.isNull(), src.isNotNull() & value.isNull()


def _whole(src: Column, dtype, target: str) -> tuple[Column, Column, Column]:
    if isinstance(dtype, _INTEGRAL):
        value = src.try_cast(target)
        return value, src.isNotNull() & value.isNull(), src.isNull()
    if isinstance(dtype, StringType):
        return *parse_number_text(src, target), missing_to_null(src).isNull()
    dec, missing, unreadable = _as_decimal(src, dtype)
    value = F.when(dec == F.floor(dec), dec.try_cast(target))
    return value, unreadable | (dec.isNotNull() & value.isNull()), missing


def _decimal(src: Column, dtype, target: str) -> tuple[Column, Column, Column]:
    if isinstance(dtype, (FloatType, DoubleType)):
        clean = F.nanvl(src, F.lit(None).cast("double"))
        value = clean.try_cast(target)
        return value, clean.isNotNull() & value.isNull(), clean.isNull()
    if isinstance(dtype, StringType):
        return *parse_number_text(src, target), missing_to_null(src).isNull()
    dec, missing, unreadable = _as_decimal(src, dtype)
    value = dec.try_cast(target)
    return value, unreadable | (dec.isNotNull() & value.isNull()), missing


def _bool(src: Column, dtype) -> tuple[Column, Column, Column]:
    if isinstance(dtype, BooleanType):
        return src, F.lit(False), src.isNull()
    if isinstance(dtype, StringType):
        text = F.lower(missing_to_null(src))
        value = F.when(text.isin("1", "true"), True).when(text.isin("0", "false"), False)
        return value, text.isNotNull() & value.isNull(), text.isNull()
    clean = F.nanvl(src, F.lit(None).cast("double")) if isinstance(dtype, (FloatType, DoubleType)) else src
    value = F.when(clean == 1, True).when(clean == 0, False)
    return value, clean.isNotNull() & value.isNull(), clean.isNull()


def _text(src: Column, dtype, max_length: int | None) -> tuple[Column, Column, Column]:
    value = src if isinstance(dtype, StringType) else src.cast("string")
    broken = F.length(value) > max_length if max_length is not None else F.lit(False)
    return value, F.coalesce(broken, F.lit(False)), value.isNull()


def typed_column(name: str, dtype) -> TypedColumn:
    """The typed value and rule checks of one column (raises SuffixError for a bad name)."""
    suffix = suffix_of(name)
    rule = rule_for(name)
    src = F.col(f"`{name}`")
    if rule.kind in ("id", "number"):
        value, broken, missing = _whole(src, dtype, rule.spark_type)
    elif rule.kind in ("money", "percentage"):
        value, broken, missing = _decimal(src, dtype, rule.spark_type)
    elif rule.kind == "bool":
        value, broken, missing = _bool(src, dtype)
    else:
        value, broken, missing = _text(src, dtype, rule.max_length)
    broken = F.coalesce(broken, F.lit(False))
    value = F.when(~broken, value).cast(rule.spark_type)
    return TypedColumn(name, suffix, value, broken, F.coalesce(missing, F.lit(False)))


def typed_columns(df: DataFrame) -> list[TypedColumn]:
    return [typed_column(f.name, f.dataType) for f in df.schema.fields]


@dataclass(frozen=True)
class TypedLoad:
    """The rows that keep every rule, typed, and the rows that break one, as given."""

    valid: DataFrame
    quarantine: DataFrame


def cast_by_suffix(df: DataFrame, passthrough: tuple[str, ...] = (), stage: bool = False) -> TypedLoad:
    """Types every column by its suffix; rows breaking a rule go to quarantine.

    ``passthrough`` names columns that carry no suffix and are kept as they are.
    The quarantine holds the source values and, in ``_broken_columns``, the names of
    the columns whose rule failed. With ``stage`` the checked rows are written once to
    the shared folder (source values kept only for broken rows), so an expensive input
    plan, such as a chain of lookup joins, runs once for both outputs.
    """
    typed = [typed_column(f.name, f.dataType) for f in df.schema.fields if f.name not in passthrough]
    reasons = F.filter(F.array(*[F.when(t.broken, F.lit(t.name)) for t in typed]) if typed
                       else F.array().cast("array<string>"), lambda x: x.isNotNull())
    raw = {c: f"__source_{i}" for i, c in enumerate(df.columns)}
    checked = df.select(
        *[(t.value.alias(t.name)) for t in typed],
        *[F.col(f"`{c}`").alias(c) for c in passthrough],
        *[F.col(f"`{c}`").alias(alias) for c, alias in raw.items()],
        reasons.alias(REASONS),
    )
    if stage:
        from stellate.session import materialize
        broken = F.size(REASONS) > 0
        checked = materialize(checked.select(
            *[F.col(f"`{c}`") for c in checked.columns if c not in raw.values()],
            *[F.when(broken, F.col(alias)).alias(alias) for alias in raw.values()]), "checked")
    order = [c for c in df.columns]
    valid = checked.where(F.size(REASONS) == 0).select(*[F.col(f"`{c}`") for c in order])
    quarantine = checked.where(F.size(REASONS) > 0).select(
        *[F.col(alias).alias(c) for c, alias in raw.items()], F.col(REASONS))
    return TypedLoad(valid, quarantine)


def violation_report(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, nulls (NULL, NaN or missing token) and rule violations."""
    typed = typed_columns(df)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, t in enumerate(typed):
        aggs.append(F.sum(F.when(t.missing, 1).otherwise(0)).alias(f"n{i}"))
        aggs.append(F.sum(F.when(t.broken, 1).otherwise(0)).alias(f"v{i}"))
    totals = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(t.name).alias("column_name"),
                 F.lit(t.suffix).alias("suffix"), F.col("rows").cast("bigint").alias("rows"),
                 F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("bigint").alias("nulls"),
                 F.coalesce(F.col(f"v{i}"), F.lit(0)).cast("bigint").alias("violations"))
        for i, t in enumerate(typed)])
    return totals.select(F.inline(rows))

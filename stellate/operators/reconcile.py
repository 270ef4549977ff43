"""Reconciling two copies of one table.

Both copies are grouped by the key once (which also counts repeated and NULL keys);
the full outer join then reuses that hash partitioning, so the merge costs one
shuffle per copy. Validation is a single aggregate over the joined rows and runs
before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from stellate.functions.nulls import normalize_nulls

_NL, _NR = "__left_rows", "__right_rows"


class ReconcileError(ValueError):
    """Copies that cannot be merged: bad keys or conflicting values."""


def _shared_columns(left: DataFrame, right: DataFrame, key: str) -> list[str]:
    if key not in left.columns or key not in right.columns:
        raise KeyError(f"{key} must be a column in both tables")
    rtypes = {f.name: f.dataType for f in right.schema.fields}
    shared = []
    for f in left.schema.fields:
        if f.name == key or f.name not in rtypes:
            continue
        lt, rt = f.dataType, rtypes[f.name]
        if lt != rt and not (isinstance(lt, NumericType) and isinstance(rt, NumericType)):
            raise ReconcileError(f"column {f.name!r} is {lt.simpleString()} in one copy and "
                                 f"{rt.simpleString()} in the other")
        shared.append(f.name)
    ktypes = (left.schema[key].dataType, right.schema[key].dataType)
    if ktypes[0] != ktypes[1] and not all(isinstance(t, NumericType) for t in ktypes):
        raise ReconcileError(f"key {key!r} has different types in the two copies")
    return shared


def _grouped(df: DataFrame, key: str, side: str, count_name: str) -> DataFrame:
    others = [c for c in df.columns if c != key]
    return df.groupBy(F.col(f"`{key}`").alias(f"{side}__key")).agg(
        F.count(F.lit(1)).alias(count_name),
        *[F.first(F.col(f"`{c}`")).alias(f"{side}__{c}") for c in others])


def _joined(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    lg = _grouped(normalize_nulls(left), key, "l", _NL)
    rg = _grouped(normalize_nulls(right), key, "r", _NR)
    return lg.join(rg, F.col("l__key") == F.col("r__key"), "full")


def _conflict(column: str) -> F.Column:
    lv, rv = F.col(f"`l__{column}`"), F.col(f"`r__{column}`")
    return lv.isNotNull() & rv.isNotNull() & (lv != rv)


def find_conflicts(left: DataFrame, right: DataFrame, key: str,
                   value_names: tuple[str, str] = ("left_value", "right_value")) -> DataFrame:
    """Every (key, column) where both copies hold different non-NULL values, shown as text."""
    shared = _shared_columns(left, right, key)
    lsel = normalize_nulls(left).select(F.col(f"`{key}`").alias("l__key"),
                                        *[F.col(f"`{c}`").alias(f"l__{c}") for c in shared])
    rsel = normalize_nulls(right).select(F.col(f"`{key}`").alias("r__key"),
                                         *[F.col(f"`{c}`").alias(f"r__{c}") for c in shared])
    both = lsel.join(rsel, F.col("l__key") == F.col("r__key"), "inner")
    cells = F.array(*[
        F.when(_conflict(c), F.struct(F.lit(c).alias("column_name"),
                                      F.col(f"`l__{c}`").cast("string").alias(value_names[0]),
                                      F.col(f"`r__{c}`").cast("string").alias(value_names[1])))
        for c in shared]) if shared else F.array()
    found = both.select(F.col("l__key").alias(key), F.filter(cells, lambda x: x.isNotNull()).alias("__cells"))
    return found.where(F.size("__cells") > 0).select(key, F.inline("__cells"))


def reconcile_tables(left: DataFrame, right: DataFrame, key: str, validate: bool = True) -> DataFrame:
    """Full outer merge of two copies on ``key``.

    A shared column takes the left value when it is not NULL, else the right one
    (NaN counts as NULL). The key and the left columns come first, then the columns
    only the right copy has, sorted by name. Fails on a missing key column, a NULL or
    repeated key in either copy, or two different non-NULL values for one key.
    """
    shared = _shared_columns(left, right, key)
    left_only = [c for c in left.columns if c != key and c not in shared]
    right_only = sorted(c for c in right.columns if c != key and c not in shared and c not in left.columns)
    joined = _joined(left, right, key)
    if validate:
        checks = joined.agg(
            F.count(F.when(F.col("l__key").isNull() & F.col(_NL).isNotNull(), 1)).alias("left_null"),
            F.count(F.when(F.col("r__key").isNull() & F.col(_NR).isNotNull(), 1)).alias("right_null"),
            F.count(F.when(F.col(_NL) > 1, 1)).alias("left_repeated"),
            F.count(F.when(F.col(_NR) > 1, 1)).alias("right_repeated"),
            *[F.count(F.when(_conflict(c), 1)).alias(f"c{i}") for i, c in enumerate(shared)],
        ).first()
        if checks["left_null"] or checks["right_null"]:
            raise ReconcileError(f"key {key} holds NULL values")
        if checks["left_repeated"] or checks["right_repeated"]:
            raise ReconcileError(f"key {key} is repeated within a copy")
        for i, c in enumerate(shared):
            if checks[f"c{i}"]:
                raise ReconcileError(f"the two copies give different values of {c} for the same {key}")
    ltype = left.schema[key].dataType
    out = [F.coalesce(F.col("l__key"), F.col("r__key")).cast(ltype).alias(key)]
    for c in left.columns:
        if c == key:
            continue
        if c in shared:
            out.append(F.coalesce(F.col(f"`l__{c}`"), F.col(f"`r__{c}`")).alias(c))
        else:
            out.append(F.col(f"`l__{c}`").alias(c))
    out += [F.col(f"`r__{c}`").alias(c) for c in right_only]
    return joined.select(*out)

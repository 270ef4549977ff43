"""Surrogate keys, newest versions and business-key checks.

Dense keys without a single-task window: rows are range-partitioned and sorted
(``orderBy``), each row records its partition and its position inside it, the
result is checkpointed so counts and rows come from one partitioning, and a
per-partition offset table (one row per partition) is broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stellate.functions.nulls import missing_to_null
from stellate.session import materialize

_PID = "__key_partition"
_POS = "__key_position"
_TIE = "__key_tiebreak"
#: Rows equal in all columns go to so many range partitions at most. Small numbers take little room in a shuffle.
TIES = 1 << 12


class BusinessKeyError(ValueError):
    """A load whose business key holds NULLs."""


def sort_order(columns: Sequence[str]) -> list[Column]:
    """Ascending, NULLs last; text compares by code point and NaN sorts after numbers."""
    return [F.col(f"`{c}`").asc_nulls_last() for c in columns]


def assign_surrogate_key(df: DataFrame, key: str, order_by: Sequence[str] | None = None,
                         start: int = 1) -> DataFrame:
    """Adds ``key`` (bigint) numbering rows start, start+1, ... in ascending ``order_by`` order.

    The numbering is dense and does not depend on file or partition layout. Rows equal
    in every ``order_by`` column take adjacent keys; a random tiebreak lets a hot group
    of such rows spread over several range partitions. The key comes first.
    """
    order_by = list(order_by) if order_by is not None else list(df.columns)
    if key in df.columns:
        raise ValueError(f"column {key!r} already exists")
    ordered = (df.withColumn(_TIE, F.floor(F.rand(17) * TIES).cast("int"))
               .orderBy(*sort_order(order_by), F.col(_TIE)).drop(_TIE)
               .withColumn(_PID, F.spark_partition_id())
               .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    ordered = materialize(ordered, "keys", compression="zstd")
    counts = ordered.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PID, (F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"))
    keyed = ordered.join(F.broadcast(offsets), _PID, "left").withColumn(
        key, (F.coalesce(F.col("__offset"), F.lit(0)) + F.col(_POS) + F.lit(start)).cast("bigint"))
    return keyed.select(key, *[F.col(f"`{c}`") for c in df.columns])


def latest_rows(df: DataFrame, key: str | Sequence[str], newest_by: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``newest_by`` values (then greatest other values).

    Written as a grouped max over a struct, so the work is combined map-side and a hot
    key never lands whole in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in newest_by]
    packed = F.max(F.struct(*[F.col(f"`{c}`") for c in list(newest_by) + rest])).alias("__latest")
    best = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(packed)
    return best.select(*[F.col(f"`{c}`") if c in keys else F.col(f"__latest.`{c}`").alias(c) for c in df.columns])


def business_key_report(df: DataFrame, key: str, table_name: str, text_tokens: bool = False) -> DataFrame:
    """One row: NULL keys, distinct keys seen more than once, and whether the table passes."""
    value = missing_to_null(F.col(f"`{key}`")) if text_tokens else F.col(f"`{key}`")
    per_key = df.select(value.alias("k")).groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count(F.when(F.col("k").isNotNull() & (F.col("n") > 1), 1)).cast("bigint").alias("repeated_keys"),
    ).select(F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"), "null_keys",
             "repeated_keys", (F.col("null_keys") == 0).alias("passes"))

"""Training shards of near-equal size, cut by a histogram sort.

Rows are ordered by a key of the text's hash and the row's id, so a shard is a random mix of texts in which copies of
one text lie together, and a text with very many copies can still be cut. The cuts are found without moving rows: each
turn counts the exact bytes below a set of trial keys, then sets new trials inside the gaps that hold a cut, until every
cut is within the tolerance. Rows are exchanged once, to ranges small enough for a task; a shard is a run of ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from stellate.session import materialize

SHARDS = 16
#: Share of a shard's size by which a cut may miss its place.
TOLERANCE = 0.0005
#: What a range, the work of one task, holds at most on average.
RANGE_ROWS, RANGE_BYTES = 500_000, 1 << 30
TRIALS = 32
KEY_BITS, ID_BITS = 62, 22


def text_size() -> Column:
    """UTF-8 bytes of the text plus one, so that empty texts count too."""
    return F.octet_length(F.coalesce("text", F.lit(""))).cast("long") + 1


def sort_key() -> Column:
    """40 bits of the text's hash, then 22 of the row's id."""
    text = F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 64 - KEY_BITS + ID_BITS)
    return F.shiftleft(text, ID_BITS).bitwiseOR(F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - ID_BITS))


def _count_below(sizes: DataFrame, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows with a key below each of the ascending ``keys``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(keys) + 1), np.int64)
        for batch in batches:
            gap = np.searchsorted(keys, batch["key"].to_numpy(), "right")
            np.add.at(total[0], gap, batch["size"].to_numpy())
            np.add.at(total[1], gap, 1)
        used = np.flatnonzero(total[1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[0, used]), pa.array(total[1, used])],
                                         ["gap", "bytes", "rows"])

    counted = (sizes.select("key", "size").mapInArrow(count, "gap long, bytes long, rows long")
               .groupBy("gap").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")).toPandas())
    out = np.zeros((2, len(keys) + 1), np.int64)
    out[:, counted["gap"].to_numpy(np.int64)] = counted[["bytes", "rows"]].to_numpy(np.int64).T
    return out[0].cumsum()[:-1], out[1].cumsum()[:-1]


def find_cuts(sizes: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """Keys that cut the rows into ranges, equally many per shard, and the rows below each.

    ``sizes`` has ``key`` and ``size``. Rows with equal keys cannot be parted; a cut among them goes to their nearer side.
    """
    total, rows = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    per_shard = max(1, -(-rows // (shards * RANGE_ROWS)), -(-total // (shards * RANGE_BYTES)))
    wanted = total * np.arange(1, shards * per_shard) / (shards * per_shard)
    allowed = tolerance * total / shards
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), 1 << KEY_BITS)
    low_bytes, high_bytes = np.zeros(len(wanted), np.int64), np.full(len(wanted), total)
    low_rows, high_rows = np.zeros(len(wanted), np.int64), np.full(len(wanted), rows)
    while True:
        open_ = (np.minimum(wanted - low_bytes, high_bytes - wanted) > allowed) & (high - low > 1)
        if not open_.any():
            break
        steps = np.arange(1, TRIALS + 1)
        trials = np.unique(low[open_, None] + np.maximum((high - low)[open_, None] // (TRIALS + 1), 1) * steps)
        trials = trials[trials < 1 << KEY_BITS]
        size_below, rows_below = _count_below(sizes, trials)
        trials = np.r_[0, trials, 1 << KEY_BITS]
        size_below, rows_below = np.r_[0, size_below, total], np.r_[0, rows_below, rows]
        at = np.searchsorted(size_below, wanted, "right") - 1
        at = np.minimum(at, len(trials) - 2)
        better_low, better_high = trials[at] > low, trials[at + 1] < high
        low, low_bytes = np.where(better_low, trials[at], low), np.where(better_low, size_below[at], low_bytes)
        low_rows = np.where(better_low, rows_below[at], low_rows)
        high, high_bytes = (np.where(better_high, trials[at + 1], high),
                            np.where(better_high, size_below[at + 1], high_bytes))
        high_rows = np.where(better_high, rows_below[at + 1], high_rows)
    nearer = wanted - low_bytes <= high_bytes - wanted
    return np.where(nearer, low, high), np.where(nearer, low_rows, high_rows)


def assign_shards(documents: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE,
                  size: Column | None = None, key: Column | None = None) -> DataFrame:
    """The rows with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in its shard, gapless from 0.

    Every row goes to one shard, rows without id or text included; rows equal in id and text lie side by side. Columns
    named ``shard`` or ``slot`` are replaced. With fewer rows than shards some shards stay empty.
    """
    size, key = text_size() if size is None else size, sort_key() if key is None else key
    cuts, below = find_cuts(materialize(documents.select(key.alias("key"), size.alias("size")), "sizes"), shards, tolerance)
    per_shard = (len(cuts) + 1) // shards
    starts = np.r_[0, below]
    ranges = documents.sparkSession.createDataFrame(
        [(r, r // per_shard, int(starts[r] - starts[r // per_shard * per_shard])) for r in range(len(starts))],
        "`shard range` int, shard int, `range start` long")
    placed = _with_range(documents.drop("shard", "slot").withColumn("sort key", key), cuts)
    order = Window.partitionBy("shard range").orderBy("sort key", "doc_id")
    return (placed.withColumn("slot", F.row_number().over(order).cast("long") - 1)
            .join(F.broadcast(ranges), "shard range")
            .withColumn("slot", F.col("slot") + F.col("range start"))
            .drop("shard range", "range start", "sort key"))


def _with_range(rows: DataFrame, cuts: np.ndarray) -> DataFrame:
    """Adds the number of cuts at or below the row's sort key."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.searchsorted(cuts, batch["sort key"].to_numpy(), "right").astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at)], [*batch.schema.names, "shard range"])

    return rows.mapInArrow(place, StructType([*rows.schema, StructField("shard range", IntegerType())]))


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deals all documents into 16 shards of near-equal bytes."""
    rows = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", text_size().alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        sort_key().alias("key"))
    return assign_shards(materialize(rows, "rows"), size=F.col("size"), key=F.col("key")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))

"""Order headers and order lines ingested as streams.

Sources are Parquet folders read with their declared schema. Progress lives in the
stream checkpoint; every sink is idempotent per micro-batch, so a stop and restart
neither loses nor repeats rows, and the final result does not depend on where batch
boundaries fall.

* ``upsert_order_stream`` appends each batch, reduced to the newest version of each
  order, to a stored table that is reduced again on read (``foreachBatch``; a batch
  whose id is already committed is skipped on replay). A batch costs what it holds.
* ``first_extracts_stream`` keeps, per order, its earliest-extracted dated row in the
  same way; ``daily_order_counts`` derives the day counts from it.
* ``linked_lines_stream`` drops exact repeats with state kept on disk and links each
  new line to the product dimension (stream-static join) into a Parquet file sink.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from stellate.functions.parse import parse_order_time
from stellate.operators.keys import latest_rows
from stellate.operators.links import link_surrogate
from stellate.sources.store import StoredTable
from stellate.sources.tables import declared_schema, table_path

LATE_AFTER = "INTERVAL 7 DAYS"
#: Stored batches after which the rows of all of them are reduced to one per order.
COMPACT_AFTER = 20
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_table_stream(spark: SparkSession, source_dir: str, table: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of ``source_dir`` as a stream, with its declared schema; a single file or a folder of part files."""
    reader = spark.readStream.schema(declared_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream takes a single file only by pattern; this one fits nothing but the table's own path.
    return reader.parquet(table_path(source_dir, table)[:-1] + "[t]")


def _run_upsert(stream: DataFrame, target: str, checkpoint: str, reduce: Callable[[DataFrame], DataFrame]) -> None:
    """Adds each batch, reduced to a row per order, to ``target``; now and then the stored rows are reduced together."""
    def store(batch: DataFrame, batch_id: int) -> None:
        table = StoredTable(stream.sparkSession, target)
        load_id = f"batch-{batch_id:012d}"
        if table.load(reduce(batch), load_id, "append") and len(table.current_entries()) > COMPACT_AFTER:
            table.load(reduce(table.read()), f"compacted-{load_id}", "refresh")

    (stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def newest_versions(orders: DataFrame) -> DataFrame:
    return latest_rows(orders, "ORDER_NUMBER", ["EXTRACTED_AT"])


def upsert_order_stream(stream: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Runs the stream to the end of its input; returns the newest version of each order in ``target``."""
    _run_upsert(stream, target, checkpoint, newest_versions)
    return newest_versions(StoredTable(stream.sparkSession, target).read())


def first_extracts(dated: DataFrame) -> DataFrame:
    return (dated.groupBy("ORDER_NUMBER").agg(F.min(F.struct("EXTRACTED_AT", "order_time")).alias("first"))
            .select("ORDER_NUMBER", "first.EXTRACTED_AT", "first.order_time"))


def first_extracts_stream(stream: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Runs the stream to the end; returns, per order with a readable date, its earliest stamp and order time."""
    dated = (stream.withColumn("order_time", parse_order_time(F.col("ORDER_DATE")))
             .where(F.col("order_time").isNotNull())
             .select("ORDER_NUMBER", "EXTRACTED_AT", "order_time"))
    _run_upsert(dated, target, checkpoint, first_extracts)
    return first_extracts(StoredTable(stream.sparkSession, target).read())


def daily_order_counts(first_extracts: DataFrame) -> DataFrame:
    """On-time and late orders per order day from the per-order earliest extracts."""
    late = F.expr(f"EXTRACTED_AT > order_time + {LATE_AFTER}")
    return first_extracts.groupBy(F.to_date("order_time").alias("order_day")).agg(
        F.count(F.when(~late, 1)).alias("on_time_orders"), F.count(F.when(late, 1)).alias("late_orders"))


def _normalized(col: str, dtype) -> F.Column:
    c = F.col(col)
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.when(F.isnan(c), F.lit(float("nan"))).otherwise(c + F.lit(0.0))
    return c


def linked_lines_stream(stream: DataFrame, products: DataFrame, sink: str, checkpoint: str) -> None:
    """Distinct order lines (NULL = NULL, NaN = NaN, across batches) linked to keyed products.

    ``products`` holds PRODUCT_NUMBER and its surrogate key SK_PRODUCT. Output goes to a
    Parquet file sink, whose commit log makes each batch appear exactly once.
    """
    keys = [f"__k{i}" for i in range(len(stream.columns))]
    normalized = stream.select("*", *[_normalized(f.name, f.dataType).alias(k)
                                      for f, k in zip(stream.schema.fields, keys)])
    distinct = normalized.dropDuplicates(keys).drop(*keys)
    linked = link_surrogate(distinct, "PRODUCT_NUMBER", products, "PRODUCT_NUMBER", "SK_PRODUCT",
                            "SK_PRODUCT_NUMBER")
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        query = (linked.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
                 .outputMode("append").trigger(availableNow=True).start())
    finally:
        conf.set(STATE_STORE, before) if before else conf.unset(STATE_STORE)
    query.awaitTermination()

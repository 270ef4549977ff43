"""The streaming jobs run over a source folder, each to the end of its input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stellate.operators.keys import assign_surrogate_key
from stellate.plans.base import Sources
from stellate.session import new_work_path
from stellate.streaming.orders import (daily_order_counts, first_extracts_stream, linked_lines_stream,
                                       read_table_stream, upsert_order_stream)


def upsert_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """order_header streamed and upserted into a newest-version-per-order table."""
    target, checkpoint = new_work_path(spark, "orders_latest"), new_work_path(spark, "stream_checkpoint")
    return upsert_order_stream(read_table_stream(spark, source_dir, "order_header"), target, checkpoint)


def daily_order_counts_from_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order day: orders first extracted within a week of the order, and later ones."""
    target, checkpoint = new_work_path(spark, "order_first_extracts"), new_work_path(spark, "stream_checkpoint")
    return daily_order_counts(first_extracts_stream(read_table_stream(spark, source_dir, "order_header"), target, checkpoint))


def order_lines_linked(spark: SparkSession, source_dir: str) -> DataFrame:
    """order_details streamed, exact repeats dropped, each line linked to the keyed products."""
    products = assign_surrogate_key(Sources(spark, source_dir).product.select("PRODUCT_NUMBER"), "SK_PRODUCT",
                                    ["PRODUCT_NUMBER"])
    sink, checkpoint = new_work_path(spark, "order_lines"), new_work_path(spark, "stream_checkpoint")
    linked_lines_stream(read_table_stream(spark, source_dir, "order_details"), products, sink, checkpoint)
    return spark.read.parquet(sink)


UPSERT_ORDER_STREAM_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ORDER_NUMBER ORDER BY EXTRACTED_AT DESC) AS rn FROM order_header)
WHERE rn = 1
"""

STREAM_DAILY_ORDER_COUNTS_SQL = """
WITH d AS (SELECT ORDER_NUMBER, EXTRACTED_AT, try_strptime(ORDER_DATE, '%Y-%m-%d %H:%M:%S') AS order_time
           FROM order_header),
f AS (SELECT ORDER_NUMBER, min(EXTRACTED_AT) AS first_extracted, arg_min(order_time, EXTRACTED_AT) AS order_time
      FROM d WHERE order_time IS NOT NULL GROUP BY 1)
SELECT CAST(order_time AS DATE) AS order_day,
       count(*) FILTER (WHERE first_extracted <= order_time + INTERVAL 7 DAY) AS on_time_orders,
       count(*) FILTER (WHERE first_extracted > order_time + INTERVAL 7 DAY) AS late_orders
FROM f GROUP BY 1
"""

STREAM_ORDER_LINES_LINKED_SQL = """
WITH p AS (SELECT PRODUCT_NUMBER, row_number() OVER (ORDER BY PRODUCT_NUMBER) AS sk FROM product)
SELECT d.*, CAST(CASE WHEN d.PRODUCT_NUMBER IS NOT NULL THEN coalesce(p.sk, 0) END AS BIGINT) AS SK_PRODUCT_NUMBER
FROM (SELECT DISTINCT * FROM order_details) d LEFT JOIN p ON d.PRODUCT_NUMBER = p.PRODUCT_NUMBER
"""

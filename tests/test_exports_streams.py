import datetime as dt

import pytest
from pyspark.sql import functions as F

from stellate.plans import streams
from stellate.plans.conformance import read_inventory_csv
from stellate.session import new_work_path
from stellate.sources.exports import INVENTORY_TYPES, parse_export, read_export_csv
from stellate.sources.store import StoredTable
from stellate.sources.tables import SchemaMismatch, check_schema
from stellate.streaming import orders
from stellate.streaming.orders import linked_lines_stream, read_table_stream, upsert_order_stream


def test_export_tokens_and_quarantine(spark, tmp_path):
    path = tmp_path / "inventory.csv"
    # Made-up export lines for this test, including deliberately unreadable fields.
    path.write_text("INVENTORY_YEAR,INVENTORY_MONTH,PRODUCT_NUMBER,INVENTORY_COUNT\n"
                    "2024,1,5, 48.0\n2024,2,5,NA\n2024,3,5,12.5\n2024,4,5,lots\n2024.5,5,5,1\n2024,6,5,\n")
    raw = read_export_csv(spark, str(path), list(INVENTORY_TYPES))
    load = parse_export(raw, INVENTORY_TYPES)
    assert sorted((r.INVENTORY_MONTH, r.INVENTORY_COUNT) for r in load.valid.collect()) == [
        (1, 48.0), (2, None), (3, 12.5), (6, None)]
    assert load.quarantine.count() == 2


def test_number_text_keeps_its_value(spark):
    rows = [("2024", "1", "9007199254740993", "1e30"), ("2024", "\t2\r", "5", "0.00000000000012345"), ("2024", "3", "5", "\t48.0")]
    load = parse_export(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in INVENTORY_TYPES)), INVENTORY_TYPES)
    assert sorted((r.INVENTORY_MONTH, r.PRODUCT_NUMBER, r.INVENTORY_COUNT) for r in load.valid.collect()) == [
        (1, 9007199254740993, 1e30), (2, 5, 1.2345e-13), (3, 5, 48.0)]


def test_unreadable_export_lines_are_kept(spark, tmp_path):
    rows = [("2024", "1", "5", "2"), ("2024", "x", "5", "2"), ("2024", "1.5", "5", "2")]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in INVENTORY_TYPES)).write.parquet(
        f"{tmp_path}/inventory_levels.parquet")
    good = read_inventory_csv(spark, str(tmp_path), f"{tmp_path}/broken")
    assert good.count() == 1
    assert {r.INVENTORY_MONTH for r in spark.read.parquet(f"{tmp_path}/broken").collect()} == {"x", "1.5"}


def test_declared_schema_check(spark):
    df = spark.createDataFrame([(1, "x")], "RETURN_CODE bigint, RETURN_DATE string")
    with pytest.raises(SchemaMismatch, match="ORDER_DETAIL_CODE"):
        check_schema(df, "returned_item")
    wrong = spark.createDataFrame([("1",)], "r_regionkey string").withColumn("r_name", F.lit("x"))
    with pytest.raises(SchemaMismatch, match="r_regionkey"):
        check_schema(wrong, "region")


def _write_batches(spark, folder, batches, schema):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part{i}")


HEADER = ("ORDER_NUMBER bigint, RETAILER_NAME string, RETAILER_SITE_CODE bigint, RETAILER_CONTACT_CODE bigint, "
          "SALES_STAFF_CODE bigint, SALES_BRANCH_CODE bigint, ORDER_DATE string, ORDER_METHOD_CODE bigint, "
          "EXTRACTED_AT timestamp_ntz")


def _order(n, method, day):
    """A made-up order header row for the stream tests."""
    return (n, "R", 1, 2, 3, 4, "2024-01-01 00:00:00", method, dt.datetime(2024, 1, day))


def test_upsert_stream_restart_and_order(spark):
    src = new_work_path(spark, "src")
    _write_batches(spark, src, [[_order(1, 1, 3), _order(2, 1, 1)], [_order(1, 2, 2), _order(2, 5, 4)]], HEADER)
    target, checkpoint = new_work_path(spark, "target"), new_work_path(spark, "ckpt")
    stream = spark.readStream.schema(HEADER).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    upsert_order_stream(stream, target, checkpoint)
    _write_batches(spark, src + "/late", [[_order(2, 7, 2)]], HEADER)
    stream = spark.readStream.schema(HEADER).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    newest = upsert_order_stream(stream, target, checkpoint)
    got = sorted((r.ORDER_NUMBER, r.ORDER_METHOD_CODE) for r in newest.collect())
    assert got == [(1, 1), (2, 5)]


def test_line_stream_drops_repeats_across_batches(spark):
    schema = ("ORDER_DETAIL_CODE bigint, ORDER_NUMBER bigint, PRODUCT_NUMBER bigint, QUANTITY bigint, "
              "UNIT_COST double, UNIT_PRICE double, UNIT_SALE_PRICE double")
    nan = float("nan")
    src = new_work_path(spark, "lines")
    _write_batches(spark, src, [[(1, 1, 7, 1, nan, 2.0, 2.0), (2, 1, None, 1, 1.0, 2.0, 2.0)],
                                [(1, 1, 7, 1, nan, 2.0, 2.0), (3, 1, 8, 1, 1.0, 2.0, None)]], schema)
    products = spark.createDataFrame([(7, 1)], "PRODUCT_NUMBER bigint, SK_PRODUCT bigint")
    sink = new_work_path(spark, "sink")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    linked_lines_stream(stream, products, sink, new_work_path(spark, "ckpt"))
    got = sorted((r.ORDER_DETAIL_CODE, r.SK_PRODUCT_NUMBER) for r in spark.read.parquet(sink).collect())
    assert got == [(1, 1), (2, None), (3, 0)]
    assert read_table_stream(spark, src, "order_details").isStreaming


def test_streams_read_a_table_stored_as_file_or_folder(spark, data_root, tmp_path):
    """Every stream job gives the same result for one file and for a folder of part files."""
    source = f"{data_root}/sf0.001"
    for table in ("order_header", "order_details", "product"):
        spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    for job in (streams.upsert_orders, streams.daily_order_counts_from_stream, streams.order_lines_linked):
        one, many = (sorted(map(str, job(spark, folder).collect())) for folder in (source, str(tmp_path)))
        assert one == many and one


def test_many_batches_are_compacted(spark, monkeypatch):
    monkeypatch.setattr(orders, "COMPACT_AFTER", 2)
    src = new_work_path(spark, "src")
    _write_batches(spark, src, [[_order(1, n, n), _order(n + 10, n, 1)] for n in range(1, 8)], HEADER)
    target = new_work_path(spark, "target")
    stream = spark.readStream.schema(HEADER).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    newest = upsert_order_stream(stream, target, new_work_path(spark, "ckpt"))
    assert sorted((r.ORDER_NUMBER, r.ORDER_METHOD_CODE) for r in newest.collect()) == [(1, 7)] + [(n + 10, n) for n in range(1, 8)]
    assert len(StoredTable(spark, target).current_entries()) <= 3


def test_late_is_more_than_seven_days_to_the_microsecond(spark):
    placed = dt.datetime(2024, 1, 1)
    rows = [(n, placed + dt.timedelta(days=7, microseconds=more), placed) for n, more in enumerate((-1, 0, 1, 500_000))]
    extracts = spark.createDataFrame(rows, "ORDER_NUMBER bigint, EXTRACTED_AT timestamp_ntz, order_time timestamp_ntz")
    assert [(r.on_time_orders, r.late_orders) for r in orders.daily_order_counts(extracts).collect()] == [(2, 2)]

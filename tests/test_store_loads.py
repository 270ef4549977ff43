import datetime as dt

import pytest
from stellate.session import new_work_path
from stellate.sources.store import StoredTable

T1, T2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)


def _rows(spark, keys):
    """Made-up rows for the load tests."""
    return spark.createDataFrame([(k, f"n{k}") for k in keys], "A_id long, B_name string")


def test_create_leaves_existing_layout(spark):
    from pyspark.sql.types import LongType, StructField, StructType
    store = StoredTable(spark, new_work_path(spark, "t"))
    first = StructType([StructField("SK", LongType(), False)])
    assert store.create(first)
    assert not store.create(StructType([StructField("other", LongType())]))
    assert store.declared_schema() == first

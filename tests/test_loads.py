import datetime as dt

import pytest
from pyspark.sql.types import _parse_datatype_string

from stellate.operators.components import connected_components
from stellate.plans import retail
from stellate.sources.jdbc import column_types

DAY = dt.datetime(2025, 1, 1)


def test_retailers_without_a_known_country_stay(spark):
    sites = spark.createDataFrame([(1, 7, 99), (2, 7, 4), (3, 7, 5), (4, 8, None), (5, 9, 99), (6, None, 4)],
                                  "RETAILER_SITE_CODE bigint, RETAILER_CODE bigint, COUNTRY_CODE bigint")
    nation = spark.createDataFrame([(4, "Here", 1), (5, "There", 1)], "n_nationkey int, n_name string, n_regionkey int")
    region = spark.createDataFrame([(1, "All")], "r_regionkey int, r_name string")
    rows = retail.retailer_dimension(sites, nation, region, DAY).table.orderBy("RETAILER_id").collect()
    assert [(r.RETAILER_id, r.COUNTRY_name) for r in rows] == [(7, "Here"), (8, None), (9, None)]


def test_column_types_are_ones_that_spark_accepts(spark):
    df = spark.createDataFrame([], "PRODUCT_id bigint, DESCRIPTION_description string, PRODUCT_name string, x double")
    assert _parse_datatype_string(column_types(df)).names == ["PRODUCT_id", "PRODUCT_name", "x"]


def test_components_of_chains_stars_and_loops(spark):
    links = [(n, n + 1) for n in range(100, 160)] + [(1, n) for n in range(2, 50)] + [(70, 70), (None, 3), (80, 81), (81, 80)]
    found = {r.node: r.component for r in
             connected_components(spark.createDataFrame(links, "a bigint, b bigint"), "a", "b").collect()}
    assert found == {n: 100 for n in range(100, 161)} | {n: 1 for n in range(1, 50)} | {70: 70, 80: 80, 81: 80}

"""Shared building blocks of the plans: source access, newest orders, sales lines, sites.

*Sales lines* are the measure every sales report starts from: distinct whole rows of
order_details with a product, a quantity and a sale price, joined by order number to
the newest version of their order (orders without a readable ORDER_DATE drop), with
revenue = QUANTITY * UNIT_SALE_PRICE and the order's year and month.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.functions.parse import parse_order_time
from stellate.operators.joins import broadcast_if_small
from stellate.operators.keys import latest_rows
from stellate.operators.reconcile import reconcile_tables
from stellate.sources.tables import read_table


class Sources:
    """Lazy, schema-checked access to the source tables of one folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)


def codes(code_list: DataFrame, name: str, **columns: str) -> DataFrame:
    """One row per code of the list ``name``, with the given columns (new name = source column)."""
    rows = code_list.where((F.col("LIST") == name) & F.col("CODE").isNotNull())
    return latest_rows(rows, "CODE", []).select(*(F.col(source).alias(new) for new, source in columns.items()))


def newest_orders(order_header: DataFrame) -> DataFrame:
    """One row per ORDER_NUMBER: its latest-extracted version."""
    return latest_rows(order_header, "ORDER_NUMBER", ["EXTRACTED_AT"])


ORDER_FACT_COLUMNS = ("ORDER_NUMBER", "EXTRACTED_AT", "ORDER_DATE", "RETAILER_CONTACT_CODE", "SALES_STAFF_CODE",
                      "ORDER_METHOD_CODE")


def dated_orders(order_header: DataFrame, columns: tuple[str, ...] = ORDER_FACT_COLUMNS) -> DataFrame:
    """Newest order versions with a readable ORDER_DATE, plus order_time, year and month.

    Only ``columns`` are carried through the newest-version reduction, so the scan reads
    just those columns.
    """
    orders = newest_orders(order_header.select(*columns)).withColumn("order_time", parse_order_time(F.col("ORDER_DATE")))
    return (orders.where(F.col("order_time").isNotNull())
            .withColumn("year", F.year("order_time").cast("int"))
            .withColumn("month", F.month("order_time").cast("int")))


def sales_lines(order_details: DataFrame, order_header: DataFrame) -> DataFrame:
    """Distinct priced order lines joined to their newest dated order, with revenue."""
    lines = (order_details
             .where(F.col("PRODUCT_NUMBER").isNotNull() & F.col("QUANTITY").isNotNull()
                    & F.col("UNIT_SALE_PRICE").isNotNull())
             .distinct())
    orders = dated_orders(order_header).select(
        "ORDER_NUMBER", "RETAILER_CONTACT_CODE", "SALES_STAFF_CODE", "ORDER_METHOD_CODE",
        "order_time", "year", "month")
    return (lines.join(orders, "ORDER_NUMBER", "inner")
            .withColumn("revenue", F.col("QUANTITY") * F.col("UNIT_SALE_PRICE")))


def merged_sites(sales_copy: DataFrame, crm_copy: DataFrame, validate: bool = False) -> DataFrame:
    """The two retailer site copies as one table; each column takes the sales value, else the CRM one."""
    return reconcile_tables(sales_copy, crm_copy, "RETAILER_SITE_CODE", validate=validate)


def nation_territories(nation: DataFrame, region: DataFrame) -> DataFrame:
    """COUNTRY_CODE, country name, territory code and territory name from the fixed nation and region lists."""
    region = broadcast_if_small(region)
    return (nation.join(region, nation["n_regionkey"] == region["r_regionkey"], "left")
            .select(F.col("n_nationkey").cast("bigint").alias("COUNTRY_CODE"),
                    F.col("n_name").alias("COUNTRY_NAME"),
                    F.col("n_regionkey").cast("bigint").alias("TERRITORY_CODE"),
                    F.col("r_name").alias("TERRITORY_NAME")))


def contact_territories(retailer_contact: DataFrame, sites: DataFrame, nation: DataFrame,
                        region: DataFrame) -> DataFrame:
    """Contacts whose site is known and whose site country is a nation, with that territory."""
    countries = broadcast_if_small(nation_territories(nation, region))
    site_country = sites.select("RETAILER_SITE_CODE", "COUNTRY_CODE")
    return (retailer_contact.join(site_country, "RETAILER_SITE_CODE", "inner")
            .join(countries, "COUNTRY_CODE", "inner"))

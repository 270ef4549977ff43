"""The wholesaler's star schema: fifteen table specs and their source plans.

Builders take source DataFrames and return ``StarTable`` objects; ``stellate.plans.star_load``
loads all tables together. Lookup tables the
operational sources do not carry (branches, countries, territories, order methods,
courses, satisfaction types, return reasons, training and satisfaction records) are
inputs of the builders.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.functions.names import full_name
from stellate.operators.conform import drop_columns_strict, rename_columns
from stellate.operators.joins import broadcast_if_small, lookup_join
from stellate.operators.reconcile import reconcile_tables
from stellate.operators.keys import latest_rows
from stellate.plans.base import Sources, codes
from stellate.plans.star import Link, StarTable, TableSpec, build_table
from stellate.session import materialize, new_work_path, partitions_for
from stellate.sources.store import StoredTable

PRODUCT = TableSpec("Product", 10, "PRODUCT_id")
SALES_STAFF = TableSpec("Sales_Staff", 24, "SALES_STAFF_id",
                        links=(Link("MANAGER_id", "Sales_Staff", "SALES_STAFF_id"),))
SATISFACTION_TYPE = TableSpec("Satisfaction_Type", 2, "SATISFACTION_TYPE_id")
COURSE = TableSpec("Course", 2, "COURSE_id")
SALES_FORECAST = TableSpec("Sales_Forecast", 4, links=(Link("PRODUCT_id", "Product"),), required=("PRODUCT_id",))
INVENTORY_LEVEL = TableSpec("Inventory_Level", 4, required=("PRODUCT_id",))
RETAILER_CONTACT = TableSpec("Retailer_Contact", 24, "RETAILER_CONTACT_id", links=(Link("RETAILER_id", "Retailer"),))
RETAILER = TableSpec("Retailer", 5, "RETAILER_id")
FULL_RETAILER = TableSpec("Retailer", 22, "RETAILER_id")
ORDERS = TableSpec("Orders", 7, "ORDER_TABLE_id",
                   links=(Link("RETAILER_CONTACT_id", "Retailer_Contact"), Link("SALES_STAFF_id", "Sales_Staff")),
                   exclude=("RETAILER_SITE_id", "SALES_BRANCH_id"))
RETURN_REASON = TableSpec("Return_Reason", 2, "RETURN_REASON_id")
TRAINING = TableSpec("Training", 3, names=("YEAR_number", "SALES_STAFF_id", "COURSE_id"))
SATISFACTION = TableSpec("Satisfaction", 3, names=("YEAR_number", "SALES_STAFF_id", "SATISFACTION_TYPE_id"))
RETURNS = TableSpec("Returns", 5, "RETURNS_id")
ORDER_DETAILS = TableSpec("Order_Details", 7, "ORDER_DETAIL_id", links=(Link("PRODUCT_id", "Product"),))
SALES_TARGET = TableSpec("Sales_Target", 7, "TARGET_id",
                         links=(Link("PRODUCT_id", "Product"), Link("SALES_STAFF_id", "Sales_Staff")))

SPECS: tuple[TableSpec, ...] = (
    PRODUCT, SALES_STAFF, SATISFACTION_TYPE, COURSE, SALES_FORECAST, INVENTORY_LEVEL, RETAILER_CONTACT, RETAILER,
    ORDERS, RETURN_REASON, TRAINING, SATISFACTION, RETURNS, ORDER_DETAILS, SALES_TARGET,
)


def _hop(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Inner lookup on ``on`` with plain equality, the key kept where the left side has it."""
    return lookup_join(left, right, on, null_safe=False, key_first=False)


def product_dimension(product: DataFrame, product_type: DataFrame, load_time: dt.datetime) -> StarTable:
    """Products with their type's product line (type code and name are not kept)."""
    types = broadcast_if_small(product_type)
    return build_table(_hop(product, types, "PRODUCT_TYPE_CODE"), PRODUCT, load_time)


def sales_staff_dimension(sales_staff: DataFrame, sales_branch: DataFrame, country: DataFrame,
                          sales_territory: DataFrame, load_time: dt.datetime) -> StarTable:
    """Staff rows (versions kept) with branch, country and territory, full name, and manager link.

    ``sales_branch``: SALES_BRANCH_CODE, ADDRESS1, ADDRESS2, CITY, REGION, POSTAL_ZONE, COUNTRY_CODE.
    ``country``: COUNTRY_CODE, COUNTRY_EN, LANGUAGE, CURRENCY_NAME, FLAG_IMAGE, SALES_TERRITORY_CODE.
    ``sales_territory``: SALES_TERRITORY_CODE, TERRITORY_NAME_EN.
    """
    flat = _hop(sales_staff, broadcast_if_small(sales_branch), "SALES_BRANCH_CODE")
    flat = _hop(flat, broadcast_if_small(country), "COUNTRY_CODE")
    flat = _hop(flat, broadcast_if_small(sales_territory), "SALES_TERRITORY_CODE")
    flat = flat.withColumn("FULL_NAME", full_name("FIRST_NAME", "LAST_NAME"))
    return build_table(flat, SALES_STAFF, load_time)


def retailer_sites(sales_copy: DataFrame, crm_copy: DataFrame) -> DataFrame:
    """The two site copies reconciled (validated: conflicts fail before anything is written)."""
    return reconcile_tables(sales_copy, crm_copy, "RETAILER_SITE_CODE")


def retailer_contact_dimension(retailer_contact: DataFrame, sites: DataFrame, country: DataFrame,
                               sales_territory: DataFrame, load_time: dt.datetime,
                               parents: Mapping[str, StarTable] | None = None) -> StarTable:
    """Contacts with their merged site, country and territory and full name."""
    flat = _hop(retailer_contact, sites, "RETAILER_SITE_CODE")
    flat = _hop(flat, broadcast_if_small(country), "COUNTRY_CODE")
    flat = _hop(flat, broadcast_if_small(sales_territory), "SALES_TERRITORY_CODE")
    flat = flat.withColumn("FULL_NAME", full_name("FIRST_NAME", "LAST_NAME"))
    return build_table(flat, RETAILER_CONTACT, load_time, parents)


def placed_retailers(sites: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """One row per retailer code of the merged sites, placed in the country of its lowest site with a known one.

    Retailers without such a site have no country.
    """
    region = broadcast_if_small(region)
    countries = broadcast_if_small(nation.join(region, nation["n_regionkey"] == region["r_regionkey"], "left").select(
        F.col("n_nationkey").cast("bigint").alias("COUNTRY_CODE"), F.col("n_name").alias("COUNTRY_EN"),
        F.col("n_regionkey").cast("bigint").alias("SALES_TERRITORY_CODE"), F.col("r_name").alias("TERRITORY_NAME_EN")))
    return (sites.where(F.col("RETAILER_CODE").isNotNull()).join(countries, "COUNTRY_CODE", "left")
            .groupBy("RETAILER_CODE")
            .agg(F.min_by(F.struct(*countries.columns), F.when(F.col("COUNTRY_EN").isNotNull(), F.col("RETAILER_SITE_CODE")))
                 .alias("country"))
            .select("RETAILER_CODE", "country.*"))


def retailer_dimension(sites: DataFrame, nation: DataFrame, region: DataFrame, load_time: dt.datetime) -> StarTable:
    """The retailers of the merged sites (see ``placed_retailers``)."""
    return build_table(placed_retailers(sites, nation, region), RETAILER, load_time)


def retailer_lookups(headquarters: DataFrame, code_list: DataFrame) -> dict[str, DataFrame]:
    """What a retailer is looked up in, by key and in order: headquarters, type, segment, country and territory."""
    return {
        "RETAILER_CODEMR": latest_rows(exclude_trial_columns(headquarters), "RETAILER_CODEMR", []),
        "RETAILER_TYPE_CODE": codes(code_list, "retailer_type", RETAILER_TYPE_CODE="CODE", RETAILER_TYPE_EN="NAME"),
        "SEGMENT_CODE": codes(code_list, "retailer_segment", SEGMENT_CODE="CODE", SEGMENT_LANGUAGE_code="LANGUAGE"),
        "COUNTRY_CODE": codes(code_list, "country", COUNTRY_CODE="CODE", COUNTRY_EN="NAME", COUNTRY_LANGUAGE_code="LANGUAGE",
                              CURRENCY_NAME="CURRENCY_NAME", FLAG_IMAGE="FLAG_IMAGE",
                              SALES_TERRITORY_CODE="SALES_TERRITORY_CODE"),
        "SALES_TERRITORY_CODE": codes(code_list, "sales_territory", SALES_TERRITORY_CODE="CODE", TERRITORY_NAME_EN="NAME"),
    }


def full_retailer_dimension(retailer: DataFrame, headquarters: DataFrame, code_list: DataFrame,
                            load_time: dt.datetime) -> tuple[StarTable, DataFrame]:
    """Retailers with their headquarters, type, segment, country and territory.

    Also returns the retailers that lack one of these, with the names of the missing lookups.
    """
    lookups = retailer_lookups(headquarters, code_list)
    own = exclude_trial_columns(retailer)
    flat, columns = own, list(own.columns)
    for key, lookup in lookups.items():
        flat = flat.join(lookup.withColumn(f"found {key}", F.lit(True)), key, "left")
        columns += [c for c in lookup.columns if c != key]
    missing = F.filter(F.array(*(F.when(F.col(f"found {k}").isNull(), F.lit(k)) for k in lookups)), lambda k: k.isNotNull())
    flat = materialize(flat.select(*columns, missing.alias("missing lookups")), "retailers")
    complete = flat.where(F.size("missing lookups") == 0).drop("missing lookups")
    return (build_table(complete, FULL_RETAILER, load_time),
            flat.where(F.size("missing lookups") > 0).select(*own.columns, F.col("missing lookups").alias("missing_lookups")))


def exclude_trial_columns(df: DataFrame) -> DataFrame:
    """Drops the sources' experimental TRIAL* columns wherever they appear."""
    return df.select(*[F.col(f"`{c}`") for c in df.columns if not c.startswith("TRIAL")])


def orders_fact(order_header: DataFrame, order_method: DataFrame, load_time: dt.datetime,
                parents: Mapping[str, StarTable] | None = None) -> StarTable:
    """Order rows (versions kept) with a known order method, linked to staff and contacts.

    ``order_method``: ORDER_METHOD_CODE, ORDER_METHOD_EN.
    """
    flat = _hop(order_header, broadcast_if_small(order_method), "ORDER_METHOD_CODE")
    return build_table(flat, ORDERS, load_time, parents)


def order_details_fact(order_details: DataFrame, load_time: dt.datetime,
                       parents: Mapping[str, StarTable] | None = None) -> StarTable:
    return build_table(order_details, ORDER_DETAILS, load_time, parents)


def returns_fact(returned_item: DataFrame, load_time: dt.datetime) -> StarTable:
    return build_table(returned_item, RETURNS, load_time)


def sales_target_fact(sales_target_data: DataFrame, load_time: dt.datetime,
                      parents: Mapping[str, StarTable] | None = None) -> StarTable:
    """Targets without retailer name (required to exist), Id named TARGET_id."""
    targets = rename_columns(drop_columns_strict(sales_target_data, "RETAILER_NAME"), {"Id": "TARGET_id"})
    return build_table(targets, SALES_TARGET, load_time, parents)


def sales_forecast_fact(product_forecast: DataFrame, load_time: dt.datetime,
                        parents: Mapping[str, StarTable] | None = None) -> StarTable:
    cols = ["PRODUCT_NUMBER", "YEAR", "MONTH", "EXPECTED_VOLUME"]
    return build_table(product_forecast.select(*cols), SALES_FORECAST, load_time, parents)


def inventory_level_fact(inventory_levels: DataFrame, load_time: dt.datetime) -> StarTable:
    cols = ["PRODUCT_NUMBER", "INVENTORY_YEAR", "INVENTORY_MONTH", "INVENTORY_COUNT"]
    return build_table(inventory_levels.select(*cols), INVENTORY_LEVEL, load_time)


def lookup_dimension(source: DataFrame, spec: TableSpec, load_time: dt.datetime) -> StarTable:
    """A code-and-description lookup such as Course (COURSE_CODE, COURSE_DESCRIPTION)."""
    return build_table(source, spec, load_time)


def training_fact(training: DataFrame, load_time: dt.datetime) -> StarTable:
    """Yearly staff courses: YEAR, SALES_STAFF_CODE, COURSE_CODE."""
    return build_table(training, TRAINING, load_time)


def satisfaction_fact(satisfaction: DataFrame, load_time: dt.datetime) -> StarTable:
    """Yearly staff satisfaction: YEAR, SALES_STAFF_CODE, SATISFACTION_TYPE_CODE."""
    return build_table(satisfaction, SATISFACTION, load_time)


# -- writing ------------------------------------------------------------------------------

def write_star_table(spark: SparkSession, root: str, star: StarTable, load_id: str,
                     mode: str = "refresh") -> DataFrame:
    """Writes the table (and its quarantine) under ``root``; returns the stored table."""
    store = StoredTable(spark, f"{root}/{star.spec.name}")
    store.load(star.table, load_id, mode)
    StoredTable(spark, f"{root}/_quarantine/{star.spec.name}").load(star.quarantine, load_id, mode)
    return store.read()


def load_id_for(load_time: dt.datetime) -> str:
    return load_time.strftime("%Y%m%dT%H%M%S%f")


# -- the whole load -----------------------------------------------------------------------

@dataclass
class StarInputs:
    """Every source a whole load reads (operational tables plus lookups)."""

    product: DataFrame
    product_type: DataFrame
    sales_staff: DataFrame
    sales_branch: DataFrame
    country: DataFrame
    sales_territory: DataFrame
    retailer_contact: DataFrame
    retailer_site_sales: DataFrame
    retailer_site_crm: DataFrame
    order_header: DataFrame
    order_method: DataFrame
    order_details: DataFrame
    returned_item: DataFrame
    return_reason: DataFrame
    sales_target_data: DataFrame
    product_forecast: DataFrame
    inventory_levels: DataFrame
    course: DataFrame
    satisfaction_type: DataFrame
    training: DataFrame
    satisfaction: DataFrame
    nation: DataFrame
    region: DataFrame


def star_load_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per stored table and link column: rows, highest key, resolved, pending and NULL links."""
    parts = []
    for name, df in tables.items():
        spec = next(s for s in SPECS if s.name == name)
        links = [link.name for link in spec.links] or [None]
        aggs = [F.count(F.lit(1)).alias("rows"), F.max(spec.surrogate_key).cast("bigint").alias("max_key")]
        for i, link in enumerate(links):
            if link is None:
                continue
            c = F.col(f"`{link}`")
            aggs += [F.count(F.when(c > 0, 1)).alias(f"r{i}"), F.count(F.when(c == 0, 1)).alias(f"p{i}"),
                     F.count(F.when(c.isNull(), 1)).alias(f"n{i}")]
        totals = df.agg(*aggs)
        rows = F.array(*[F.struct(
            F.lit(name).alias("table_name"), F.lit(link).cast("string").alias("link_column"), F.col("rows"),
            F.col("max_key"),
            (F.col(f"r{i}") if link else F.lit(0)).cast("bigint").alias("resolved"),
            (F.col(f"p{i}") if link else F.lit(0)).cast("bigint").alias("pending"),
            (F.col(f"n{i}") if link else F.lit(0)).cast("bigint").alias("null_links"))
            for i, link in enumerate(links)])
        parts.append(totals.select(F.inline(rows)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# -- single-table jobs over a source folder -------------------------------------------------

DEFAULT_LOAD_TIME = dt.datetime(2025, 1, 1, 0, 0, 0)


def _write(spark: SparkSession, star: StarTable) -> DataFrame:
    return write_star_table(spark, new_work_path(spark, "star"), star, load_id_for(DEFAULT_LOAD_TIME))


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Product dimension, written and read back."""
    src = Sources(spark, source_dir)
    return _write(spark, product_dimension(src.product, src.product_type, DEFAULT_LOAD_TIME))


def dim_retailer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Retailer dimension from the merged site copies, nation and region, written and read back."""
    src = Sources(spark, source_dir)
    sites = retailer_sites(src.retailer_site_sales, src.retailer_site_crm)
    return _write(spark, retailer_dimension(sites, src.nation, src.region, DEFAULT_LOAD_TIME))


def load_retailer_dimension(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The whole Retailer dimension, written and read back; retailers without a lookup row are written beside it."""
    src, root = Sources(spark, source_dir), target or new_work_path(spark, "star")
    star, incomplete = full_retailer_dimension(src.retailer, src.retailer_headquarters, src.code_list, DEFAULT_LOAD_TIME)
    load_id = load_id_for(DEFAULT_LOAD_TIME)
    StoredTable(spark, f"{root}/_quarantine/Retailer_lookups").load(incomplete, load_id, "refresh")
    return write_star_table(spark, root, star, load_id)


def fact_order_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Order_Details fact linked to this run's Product dimension, written and read back."""
    src = Sources(spark, source_dir)
    with partitions_for(src.order_details):
        product = product_dimension(src.product, src.product_type, DEFAULT_LOAD_TIME)
        return _write(spark, order_details_fact(src.order_details, DEFAULT_LOAD_TIME, {"Product": product}))


def fact_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Returns fact, written and read back."""
    rows = Sources(spark, source_dir).returned_item
    with partitions_for(rows):
        return _write(spark, returns_fact(rows, DEFAULT_LOAD_TIME))


def fact_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Sales_Forecast fact linked to this run's Product dimension, written and read back."""
    src = Sources(spark, source_dir)
    with partitions_for(src.product_forecast):
        product = product_dimension(src.product, src.product_type, DEFAULT_LOAD_TIME)
        return _write(spark, sales_forecast_fact(src.product_forecast, DEFAULT_LOAD_TIME, {"Product": product}))


def fact_inventory_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Inventory_Level fact, written and read back."""
    rows = Sources(spark, source_dir).inventory_levels
    with partitions_for(rows):
        return _write(spark, inventory_level_fact(rows, DEFAULT_LOAD_TIME))


def create_order_details_table(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Declares the stored Order_Details table in the warehouse layout (an existing one is left alone).

    Returns one row per stored column: position, name, type and nullability.
    """
    from stellate.plans.star import conform, stored_schema

    business = conform(Sources(spark, source_dir).order_details, ORDER_DETAILS).columns
    schema = stored_schema(ORDER_DETAILS, business)
    store = StoredTable(spark, target or new_work_path(spark, "star/Order_Details"))
    store.create(schema)
    declared = store.declared_schema()
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(declared.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, nullable boolean")


def publish_tables_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """What publishing the product, staff-free order facts and lines would send: column types and rows."""
    from stellate.sources.jdbc import publish_plan

    src = Sources(spark, source_dir)
    with partitions_for(src.order_details):
        product = product_dimension(src.product, src.product_type, DEFAULT_LOAD_TIME)
        details = order_details_fact(src.order_details, DEFAULT_LOAD_TIME, {"Product": product})
        return publish_plan({"Product": product.table, "Order_Details": details.table})


# The stored Order_Details layout: surrogate key, load time, business key, attributes, link.
CREATE_ORDER_DETAILS_TABLE_SQL = """
SELECT * FROM (VALUES
  (1, 'SK_ORDER_DETAIL_id', 'bigint', false), (2, 'Timestamp', 'timestamp_ntz', false),
  (3, 'ORDER_DETAIL_id', 'bigint', false), (4, 'ORDER_TABLE_id', 'bigint', true), (5, 'PRODUCT_id', 'bigint', true),
  (6, 'QUANTITY_number', 'int', true), (7, 'UNIT_COST_money', 'decimal(19,4)', true),
  (8, 'UNIT_PRICE_money', 'decimal(19,4)', true), (9, 'UNIT_SALE_PRICE_money', 'decimal(19,4)', true),
  (10, 'SK_PRODUCT_id', 'bigint', true)) AS t(position, column_name, data_type, nullable)
"""

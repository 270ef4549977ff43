"""Surrogate keys and links on the source tables, and the site-copy reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.operators.components import connected_components
from stellate.operators.keys import assign_surrogate_key
from stellate.operators.links import link_self, link_surrogate
from stellate.operators.reconcile import reconcile_tables
from stellate.plans.base import Sources
from stellate.plans.reports import name_keys
from stellate.session import materialize

STAFF_ORDER = ["SALES_STAFF_CODE", "EXTRACTED_AT", "MANAGER_CODE"]


def assign_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order line numbered 1..n by its seven columns, repeats adjacent."""
    details = Sources(spark, source_dir).order_details
    return assign_surrogate_key(details, "SK_ORDER_DETAIL", details.columns)


ASSIGN_SURROGATE_KEYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ORDER_DETAIL_CODE, ORDER_NUMBER, PRODUCT_NUMBER, QUANTITY,
       UNIT_COST, UNIT_PRICE, UNIT_SALE_PRICE) AS BIGINT) AS SK_ORDER_DETAIL, *
FROM order_details
"""


def keyed_products(src: Sources) -> DataFrame:
    return assign_surrogate_key(src.product.select("PRODUCT_NUMBER"), "SK_PRODUCT", ["PRODUCT_NUMBER"])


def link_order_details_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order line's product link: product key, 0 for unknown products, NULL without one."""
    src = Sources(spark, source_dir)
    lines = src.order_details.select("ORDER_DETAIL_CODE", "PRODUCT_NUMBER")
    return link_surrogate(lines, "PRODUCT_NUMBER", keyed_products(src), "PRODUCT_NUMBER", "SK_PRODUCT",
                          "SK_PRODUCT_NUMBER")


LINK_ORDER_DETAILS_PRODUCT_SQL = """
WITH p AS (SELECT PRODUCT_NUMBER, row_number() OVER (ORDER BY PRODUCT_NUMBER) AS sk FROM product)
SELECT d.ORDER_DETAIL_CODE, d.PRODUCT_NUMBER,
       CAST(CASE WHEN d.PRODUCT_NUMBER IS NOT NULL THEN coalesce(p.sk, 0) END AS BIGINT) AS SK_PRODUCT_NUMBER
FROM order_details d LEFT JOIN p ON d.PRODUCT_NUMBER = p.PRODUCT_NUMBER
"""


def keyed_staff(src: Sources) -> DataFrame:
    staff = src.sales_staff.select(*STAFF_ORDER)
    return assign_surrogate_key(staff, "SK_SALES_STAFF", STAFF_ORDER)


def link_orders_many(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both order links in one plan: to the newest staff row and to the contact row."""
    src = Sources(spark, source_dir)
    orders = src.order_header.select("ORDER_NUMBER", "EXTRACTED_AT", "SALES_STAFF_CODE", "RETAILER_CONTACT_CODE")
    contacts = assign_surrogate_key(src.retailer_contact.select("RETAILER_CONTACT_CODE"), "SK_CONTACT",
                                    ["RETAILER_CONTACT_CODE"])
    linked = link_surrogate(orders, "SALES_STAFF_CODE", keyed_staff(src), "SALES_STAFF_CODE", "SK_SALES_STAFF",
                            "SK_SALES_STAFF")
    linked = link_surrogate(linked, "RETAILER_CONTACT_CODE", contacts, "RETAILER_CONTACT_CODE", "SK_CONTACT",
                            "SK_RETAILER_CONTACT")
    return linked.select("ORDER_NUMBER", "EXTRACTED_AT", "SALES_STAFF_CODE", "SK_SALES_STAFF",
                         "RETAILER_CONTACT_CODE", "SK_RETAILER_CONTACT")


LINK_ORDERS_MANY_SQL = """
WITH s AS (SELECT SALES_STAFF_CODE, max(sk) AS sk FROM (
             SELECT SALES_STAFF_CODE, row_number() OVER (ORDER BY SALES_STAFF_CODE, EXTRACTED_AT, MANAGER_CODE) AS sk
             FROM sales_staff) GROUP BY 1),
c AS (SELECT RETAILER_CONTACT_CODE, row_number() OVER (ORDER BY RETAILER_CONTACT_CODE) AS sk FROM retailer_contact)
SELECT o.ORDER_NUMBER, o.EXTRACTED_AT, o.SALES_STAFF_CODE,
       CAST(CASE WHEN o.SALES_STAFF_CODE IS NOT NULL THEN coalesce(s.sk, 0) END AS BIGINT) AS SK_SALES_STAFF,
       o.RETAILER_CONTACT_CODE,
       CAST(CASE WHEN o.RETAILER_CONTACT_CODE IS NOT NULL THEN coalesce(c.sk, 0) END AS BIGINT) AS SK_RETAILER_CONTACT
FROM order_header o LEFT JOIN s ON o.SALES_STAFF_CODE = s.SALES_STAFF_CODE
LEFT JOIN c ON o.RETAILER_CONTACT_CODE = c.RETAILER_CONTACT_CODE
"""


def link_staff_manager(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyed staff rows, each linked to the newest row of its manager in the same table."""
    keyed = keyed_staff(Sources(spark, source_dir))
    linked = link_self(keyed, "MANAGER_CODE", "SALES_STAFF_CODE", "SK_SALES_STAFF", "SK_MANAGER")
    return linked.select("SK_SALES_STAFF", "SALES_STAFF_CODE", "EXTRACTED_AT", "MANAGER_CODE", "SK_MANAGER")


LINK_STAFF_MANAGER_SQL = """
WITH k AS (SELECT CAST(row_number() OVER (ORDER BY SALES_STAFF_CODE, EXTRACTED_AT, MANAGER_CODE) AS BIGINT) AS SK_SALES_STAFF,
                  SALES_STAFF_CODE, EXTRACTED_AT, MANAGER_CODE FROM sales_staff),
m AS (SELECT SALES_STAFF_CODE, max(SK_SALES_STAFF) AS sk FROM k GROUP BY 1)
SELECT k.SK_SALES_STAFF, k.SALES_STAFF_CODE, k.EXTRACTED_AT, k.MANAGER_CODE,
       CAST(CASE WHEN k.MANAGER_CODE IS NOT NULL THEN coalesce(m.sk, 0) END AS BIGINT) AS SK_MANAGER
FROM k LEFT JOIN m ON k.MANAGER_CODE = m.SALES_STAFF_CODE
"""


def reconcile_retailer_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales and CRM site copies merged, gaps filled from each other; fails on disagreement."""
    src = Sources(spark, source_dir)
    return reconcile_tables(src.retailer_site_sales, src.retailer_site_crm, "RETAILER_SITE_CODE")


RECONCILE_RETAILER_SITES_SQL = """
SELECT coalesce(s.RETAILER_SITE_CODE, c.RETAILER_SITE_CODE) AS RETAILER_SITE_CODE,
       coalesce(s.RETAILER_CODE, c.RETAILER_CODE) AS RETAILER_CODE, coalesce(s.ADDRESS1, c.ADDRESS1) AS ADDRESS1,
       coalesce(s.ADDRESS2, c.ADDRESS2) AS ADDRESS2, coalesce(s.CITY, c.CITY) AS CITY,
       coalesce(s.REGION, c.REGION) AS REGION, coalesce(s.POSTAL_ZONE, c.POSTAL_ZONE) AS POSTAL_ZONE,
       coalesce(s.COUNTRY_CODE, c.COUNTRY_CODE) AS COUNTRY_CODE,
       coalesce(s.ACTIVE_INDICATOR, c.ACTIVE_INDICATOR) AS ACTIVE_INDICATOR
FROM retailer_site_sales s FULL JOIN retailer_site_crm c ON s.RETAILER_SITE_CODE = c.RETAILER_SITE_CODE
"""


def same_office_groups(headquarters: DataFrame) -> DataFrame:
    """``RETAILER_CODEMR`` and ``group_code``, the lowest code of the same office.

    Offices are the same if their phones have equal digits, or if name, postal zone and country are equal; sameness
    carries over from one to the next. Names are compared regardless of spacing, case and Unicode variants.
    """
    digits = F.nullif(F.regexp_replace("PHONE", "[^0-9]", ""), F.lit(""))
    place = F.when(F.col("RETAILER_NAME").isNotNull() & F.col("POSTAL_ZONE").isNotNull() & F.col("COUNTRY_CODE").isNotNull(),
                   F.struct(name_keys("RETAILER_NAME").alias("name"), "POSTAL_ZONE", "COUNTRY_CODE"))
    offices = headquarters.where("RETAILER_CODEMR IS NOT NULL").select(
        "RETAILER_CODEMR", digits.alias("phone"), place.alias("place"))
    links = offices.select("RETAILER_CODEMR", F.col("RETAILER_CODEMR").alias("same"))
    for sign in ("phone", "place"):
        least = offices.where(F.col(sign).isNotNull()).groupBy(sign).agg(F.min("RETAILER_CODEMR").alias("same"))
        links = links.unionByName(offices.join(least, sign).select("RETAILER_CODEMR", "same"))
    return connected_components(links, "RETAILER_CODEMR", "same").select(
        F.col("node").alias("RETAILER_CODEMR"), F.col("component").alias("group_code"))


def duplicate_retailer_headquarters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each headquarters with its group of same offices, the group's size, and the retailers that belong to it."""
    src = Sources(spark, source_dir)
    offices = materialize(same_office_groups(src.retailer_headquarters), "offices")
    retailers = src.retailer.groupBy("RETAILER_CODEMR").agg(F.count("*").alias("n"))
    sizes = (offices.join(retailers, "RETAILER_CODEMR", "left").groupBy("group_code")
             .agg(F.count("*").alias("offices"), F.coalesce(F.sum("n"), F.lit(0)).alias("retailers")))
    return offices.join(sizes, "group_code").select("RETAILER_CODEMR", "group_code", "offices", "retailers")

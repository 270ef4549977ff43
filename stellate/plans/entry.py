"""Which contact row, and which sales territory, each order links to.

A cut-down Orders-to-Retailer_Contact load: contacts are keyed, orders are keyed,
and every order row carries its contact link (0 when the contact is unknown, NULL
without a contact code) and the contact's territory name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.operators.keys import assign_surrogate_key
from stellate.plans.base import Sources, contact_territories, merged_sites


def order_contact_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    contacts = contact_territories(src.retailer_contact, merged_sites(src.retailer_site_sales, src.retailer_site_crm),
                                   src.nation, src.region)
    keyed_contacts = assign_surrogate_key(
        contacts.select("RETAILER_CONTACT_CODE", "TERRITORY_NAME"), "SK_CONTACT", ["RETAILER_CONTACT_CODE"])
    header = src.order_header
    rest = [c for c in header.columns if c not in ("ORDER_NUMBER", "EXTRACTED_AT")]
    orders = assign_surrogate_key(header, "SK_ORDER_TABLE_id", ["ORDER_NUMBER", "EXTRACTED_AT", *rest])
    # Contact codes are unique, so the join keeps the order row count.
    joined = orders.join(keyed_contacts, orders["RETAILER_CONTACT_CODE"] == keyed_contacts["RETAILER_CONTACT_CODE"],
                         "left")
    return joined.select(
        "SK_ORDER_TABLE_id",
        F.col("ORDER_NUMBER").alias("ORDER_TABLE_id"),
        "EXTRACTED_AT",
        orders["RETAILER_CONTACT_CODE"].alias("RETAILER_CONTACT_id"),
        F.when(orders["RETAILER_CONTACT_CODE"].isNotNull(), F.coalesce(F.col("SK_CONTACT"), F.lit(0)))
        .cast("bigint").alias("SK_RETAILER_CONTACT_id"),
        F.col("TERRITORY_NAME").alias("TERRITORY_name"),
    )


ORDER_CONTACT_TERRITORY_SQL = """
WITH sites AS (
  SELECT coalesce(s.RETAILER_SITE_CODE, c.RETAILER_SITE_CODE) AS RETAILER_SITE_CODE,
         coalesce(s.COUNTRY_CODE, c.COUNTRY_CODE) AS COUNTRY_CODE
  FROM retailer_site_sales s FULL JOIN retailer_site_crm c ON s.RETAILER_SITE_CODE = c.RETAILER_SITE_CODE),
contacts AS (
  SELECT rc.RETAILER_CONTACT_CODE, r.r_name,
         row_number() OVER (ORDER BY rc.RETAILER_CONTACT_CODE) AS sk
  FROM retailer_contact rc JOIN sites st ON rc.RETAILER_SITE_CODE = st.RETAILER_SITE_CODE
  JOIN nation n ON st.COUNTRY_CODE = n.n_nationkey LEFT JOIN region r ON n.n_regionkey = r.r_regionkey),
orders AS (
  SELECT *, row_number() OVER (ORDER BY ORDER_NUMBER, EXTRACTED_AT, RETAILER_NAME, RETAILER_SITE_CODE,
         RETAILER_CONTACT_CODE, SALES_STAFF_CODE, SALES_BRANCH_CODE, ORDER_DATE, ORDER_METHOD_CODE) AS sk
  FROM order_header)
SELECT CAST(o.sk AS BIGINT) AS SK_ORDER_TABLE_id, o.ORDER_NUMBER AS ORDER_TABLE_id, o.EXTRACTED_AT,
       o.RETAILER_CONTACT_CODE AS RETAILER_CONTACT_id,
       CAST(CASE WHEN o.RETAILER_CONTACT_CODE IS NOT NULL THEN coalesce(c.sk, 0) END AS BIGINT) AS SK_RETAILER_CONTACT_id,
       c.r_name AS TERRITORY_name
FROM orders o LEFT JOIN contacts c ON o.RETAILER_CONTACT_CODE = c.RETAILER_CONTACT_CODE
"""

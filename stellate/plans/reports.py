"""Data-quality and history reports over the source tables."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stellate.functions.parse import parse_order_time
from stellate.operators.keys import latest_rows
from stellate.plans.base import Sources, newest_orders
from stellate.session import run_concurrently
from stellate.sources.tables import EXPORT_TABLES, OPERATIONAL_TABLES

SECONDS_PER_DAY = 86_400
LATE_AFTER_SECONDS = 7 * SECONDS_PER_DAY


def dedupe_order_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct whole order lines (NULL equals NULL, NaN equals NaN)."""
    return Sources(spark, source_dir).order_details.distinct()


DEDUPE_ORDER_DETAILS_SQL = "SELECT DISTINCT * FROM order_details"


def dedupe_order_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest extracted version of each order."""
    return newest_orders(Sources(spark, source_dir).order_header)


DEDUPE_ORDER_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ORDER_NUMBER ORDER BY EXTRACTED_AT DESC) AS rn FROM order_header)
WHERE rn = 1
"""


def latest_staff_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest version of each staff member."""
    return latest_rows(Sources(spark, source_dir).sales_staff, "SALES_STAFF_CODE", ["EXTRACTED_AT"])


LATEST_STAFF_VERSION_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY SALES_STAFF_CODE ORDER BY EXTRACTED_AT DESC) AS rn FROM sales_staff)
WHERE rn = 1
"""


def staff_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct staff version with the period it was current (valid_to is the next version's start)."""
    staff = Sources(spark, source_dir).sales_staff
    versions = latest_rows(staff, ["SALES_STAFF_CODE", "EXTRACTED_AT"], [])
    nxt = F.lead("EXTRACTED_AT").over(Window.partitionBy("SALES_STAFF_CODE").orderBy("EXTRACTED_AT"))
    return versions.select(
        "SALES_STAFF_CODE", F.col("EXTRACTED_AT").alias("valid_from"), nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"), "POSITION_EN", "SALES_BRANCH_CODE", "LAST_NAME", "MANAGER_CODE")


STAFF_VERSION_HISTORY_SQL = """
SELECT SALES_STAFF_CODE, EXTRACTED_AT AS valid_from,
       lead(EXTRACTED_AT) OVER (PARTITION BY SALES_STAFF_CODE ORDER BY EXTRACTED_AT) AS valid_to,
       lead(EXTRACTED_AT) OVER (PARTITION BY SALES_STAFF_CODE ORDER BY EXTRACTED_AT) IS NULL AS is_current,
       POSITION_EN, SALES_BRANCH_CODE, LAST_NAME, MANAGER_CODE
FROM (SELECT DISTINCT ON (SALES_STAFF_CODE, EXTRACTED_AT) * FROM sales_staff)
"""


def orders_scd2_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct version of an order header with the period in which it was current."""
    versions = latest_rows(Sources(spark, source_dir).order_header, ["ORDER_NUMBER", "EXTRACTED_AT"], [])
    nxt = F.lead("EXTRACTED_AT").over(Window.partitionBy("ORDER_NUMBER").orderBy("EXTRACTED_AT"))
    return versions.select(
        "ORDER_NUMBER", F.col("EXTRACTED_AT").alias("valid_from"), nxt.alias("valid_to"), nxt.isNull().alias("is_current"),
        "RETAILER_NAME", "RETAILER_SITE_CODE", "RETAILER_CONTACT_CODE", "SALES_STAFF_CODE", "SALES_BRANCH_CODE",
        "ORDER_DATE", "ORDER_METHOD_CODE")


ORDERS_SCD2_HISTORY_SQL = """
SELECT o.ORDER_NUMBER, o.EXTRACTED_AT AS valid_from, min(n.EXTRACTED_AT) AS valid_to, count(n.EXTRACTED_AT) = 0 AS is_current,
       o.RETAILER_NAME, o.RETAILER_SITE_CODE, o.RETAILER_CONTACT_CODE, o.SALES_STAFF_CODE, o.SALES_BRANCH_CODE,
       o.ORDER_DATE, o.ORDER_METHOD_CODE
FROM (SELECT DISTINCT * FROM order_header) o
LEFT JOIN order_header n ON n.ORDER_NUMBER = o.ORDER_NUMBER AND n.EXTRACTED_AT > o.EXTRACTED_AT
GROUP BY ALL
"""


def late_orders_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose first extract came more than a week after the order time."""
    header = Sources(spark, source_dir).order_header.withColumn("order_time", parse_order_time(F.col("ORDER_DATE")))
    first = (header.where(F.col("order_time").isNotNull())
             .groupBy("ORDER_NUMBER")
             .agg(F.min(F.struct("EXTRACTED_AT", "order_time")).alias("first")))
    out = first.select("ORDER_NUMBER", F.col("first.order_time").alias("order_time"),
                       F.col("first.EXTRACTED_AT").alias("first_extracted"))
    delay = F.expr("timestampdiff(MICROSECOND, order_time, first_extracted)")
    return (out.withColumn("__delay_us", delay)
            .where(F.col("__delay_us") > LATE_AFTER_SECONDS * 1_000_000)
            .select("ORDER_NUMBER", "order_time", "first_extracted",
                    (F.col("__delay_us") / 1_000_000 / SECONDS_PER_DAY).alias("delay_days")))


LATE_ORDERS_REPORT_SQL = """
WITH dated AS (
  SELECT ORDER_NUMBER, EXTRACTED_AT, try_strptime(ORDER_DATE, '%Y-%m-%d %H:%M:%S') AS order_time FROM order_header),
first AS (
  SELECT ORDER_NUMBER, arg_min(order_time, EXTRACTED_AT) AS order_time, min(EXTRACTED_AT) AS first_extracted
  FROM dated WHERE order_time IS NOT NULL GROUP BY ORDER_NUMBER)
SELECT ORDER_NUMBER, order_time, first_extracted,
       (epoch_us(first_extracted) - epoch_us(order_time)) / 1000000.0 / 86400 AS delay_days
FROM first WHERE epoch_us(first_extracted) - epoch_us(order_time) > CAST(604800 AS BIGINT) * 1000000
"""


def return_reasons_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returns and returned quantity per return month and reason (NULL reason its own group)."""
    items = Sources(spark, source_dir).returned_item.distinct().withColumn(
        "t", parse_order_time(F.col("RETURN_DATE")))
    return (items.groupBy(F.year("t").cast("int").alias("year"), F.month("t").cast("int").alias("month"),
                          "RETURN_REASON_CODE")
            .agg(F.count(F.lit(1)).alias("returns"),
                 F.coalesce(F.sum("RETURN_QUANTITY"), F.lit(0)).cast("bigint").alias("quantity")))


RETURN_REASONS_BY_MONTH_SQL = """
SELECT CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, RETURN_REASON_CODE,
       count(*) AS returns, CAST(coalesce(sum(RETURN_QUANTITY), 0) AS BIGINT) AS quantity
FROM (SELECT *, try_strptime(RETURN_DATE, '%Y-%m-%d %H:%M:%S') AS t FROM (SELECT DISTINCT * FROM returned_item))
GROUP BY 1, 2, 3
"""


def pricing_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per distinct order line and price problem it shows (NaN cost counts as missing)."""
    lines = Sources(spark, source_dir).order_details.distinct()
    cost = F.nanvl(F.col("UNIT_COST"), F.lit(None).cast("double"))
    price, sale = F.col("UNIT_PRICE"), F.col("UNIT_SALE_PRICE")
    checks = {
        "missing_price": price.isNull() | sale.isNull() | cost.isNull(),
        "non_positive": (price <= 0) | (sale <= 0) | (cost <= 0),
        "above_list": sale > price,
        "below_cost": sale < cost,
    }
    reasons = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in checks.items()]),
                       lambda x: x.isNotNull())
    return lines.select("ORDER_DETAIL_CODE", F.explode(reasons).alias("reason"), "UNIT_COST", "UNIT_PRICE",
                        "UNIT_SALE_PRICE")


PRICING_ANOMALIES_SQL = """
WITH l AS (SELECT *, CASE WHEN lower(CAST(UNIT_COST AS VARCHAR)) = 'nan' THEN NULL ELSE UNIT_COST END AS cost
           FROM (SELECT DISTINCT * FROM order_details)),
r AS (
  SELECT *, 'missing_price' AS reason FROM l WHERE UNIT_PRICE IS NULL OR UNIT_SALE_PRICE IS NULL OR cost IS NULL
  UNION ALL SELECT *, 'non_positive' FROM l WHERE UNIT_PRICE <= 0 OR UNIT_SALE_PRICE <= 0 OR cost <= 0
  UNION ALL SELECT *, 'above_list' FROM l WHERE UNIT_SALE_PRICE > UNIT_PRICE
  UNION ALL SELECT *, 'below_cost' FROM l WHERE UNIT_SALE_PRICE < cost)
SELECT ORDER_DETAIL_CODE, reason, UNIT_COST, UNIT_PRICE, UNIT_SALE_PRICE FROM r
"""

# Foreign keys among the source tables: (child, column, parent, parent column).
RELATIONS: tuple[tuple[str, str, str, str], ...] = (
    ("order_details", "ORDER_NUMBER", "order_header", "ORDER_NUMBER"),
    ("order_details", "PRODUCT_NUMBER", "product", "PRODUCT_NUMBER"),
    ("returned_item", "ORDER_DETAIL_CODE", "order_details", "ORDER_DETAIL_CODE"),
    ("order_header", "SALES_STAFF_CODE", "sales_staff", "SALES_STAFF_CODE"),
    ("order_header", "RETAILER_CONTACT_CODE", "retailer_contact", "RETAILER_CONTACT_CODE"),
    ("sales_staff", "MANAGER_CODE", "sales_staff", "SALES_STAFF_CODE"),
    ("sales_target_data", "SALES_STAFF_CODE", "sales_staff", "SALES_STAFF_CODE"),
    ("sales_target_data", "PRODUCT_NUMBER", "product", "PRODUCT_NUMBER"),
    ("product", "PRODUCT_TYPE_CODE", "product_type", "PRODUCT_TYPE_CODE"),
    ("retailer_contact", "RETAILER_SITE_CODE", "retailer_site", "RETAILER_SITE_CODE"),
)


def _parent_keys(src: Sources, parent: str, column: str) -> DataFrame:
    if parent == "retailer_site":
        keys = (src.retailer_site_sales.select(column)
                .unionByName(src.retailer_site_crm.select(column)))
    else:
        keys = src.table(parent).select(column)
    return keys.where(F.col(column).isNotNull()).distinct().select(F.col(column).alias("__parent"),
                                                                   F.lit(True).alias("__found"))


def referential_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matched, orphan and NULL child rows for every foreign key among the source tables."""
    src = Sources(spark, source_dir)
    parts = []
    for child, column, parent, parent_column in RELATIONS:
        keys = _parent_keys(src, parent, parent_column)
        per_key = src.table(child).groupBy(F.col(column).alias("__fk")).agg(F.count(F.lit(1)).alias("n"))
        joined = per_key.join(keys, F.col("__fk") == F.col("__parent"), "left")
        of = {"rows": F.lit(True), "matched": F.col("__found"),
              "orphans": F.col("__fk").isNotNull() & F.col("__found").isNull(), "nulls": F.col("__fk").isNull()}
        parts.append(joined.agg(
            *(F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).alias(name) for name, which in of.items())
        ).select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                 F.lit(parent).alias("parent_table"), "rows", "matched", "orphans", "nulls"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _relation_sql(child: str, column: str, parent: str, parent_column: str) -> str:
    keys = ("(SELECT RETAILER_SITE_CODE AS k FROM retailer_site_sales UNION "
            "SELECT RETAILER_SITE_CODE FROM retailer_site_crm)") if parent == "retailer_site" else \
        f"(SELECT DISTINCT {parent_column} AS k FROM {parent} WHERE {parent_column} IS NOT NULL)"
    return f"""SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table,
  count(*) AS rows, count(*) FILTER (WHERE p.k IS NOT NULL) AS matched,
  count(*) FILTER (WHERE c.{column} IS NOT NULL AND p.k IS NULL) AS orphans,
  count(*) FILTER (WHERE c.{column} IS NULL) AS nulls
FROM {child} c LEFT JOIN {keys} p ON c.{column} = p.k"""


REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(_relation_sql(*r) for r in RELATIONS)


def site_copy_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country: sites only in the sales copy, only in the CRM copy, or in both."""
    src = Sources(spark, source_dir)
    sales = src.retailer_site_sales.select("RETAILER_SITE_CODE", F.col("COUNTRY_CODE").alias("s_country"),
                                           F.lit(True).alias("in_sales"))
    crm = src.retailer_site_crm.select("RETAILER_SITE_CODE", F.col("COUNTRY_CODE").alias("c_country"),
                                       F.lit(True).alias("in_crm"))
    sites = (sales.join(crm, "RETAILER_SITE_CODE", "full")
             .groupBy("RETAILER_SITE_CODE")
             .agg(F.max("in_sales").alias("in_sales"), F.max("in_crm").alias("in_crm"),
                  F.first(F.coalesce("s_country", "c_country"), ignorenulls=True).alias("COUNTRY_CODE")))
    return sites.groupBy("COUNTRY_CODE").agg(
        F.count(F.when(F.col("in_sales") & F.col("in_crm").isNull(), 1)).alias("sales_only"),
        F.count(F.when(F.col("in_crm") & F.col("in_sales").isNull(), 1)).alias("crm_only"),
        F.count(F.when(F.col("in_sales") & F.col("in_crm"), 1)).alias("both"))


SITE_COPY_COVERAGE_SQL = """
WITH s AS (SELECT DISTINCT RETAILER_SITE_CODE, COUNTRY_CODE FROM retailer_site_sales),
c AS (SELECT DISTINCT RETAILER_SITE_CODE, COUNTRY_CODE FROM retailer_site_crm),
sites AS (
  SELECT coalesce(s.RETAILER_SITE_CODE, c.RETAILER_SITE_CODE) AS code, coalesce(s.COUNTRY_CODE, c.COUNTRY_CODE) AS country,
         s.RETAILER_SITE_CODE IS NOT NULL AS in_sales, c.RETAILER_SITE_CODE IS NOT NULL AS in_crm
  FROM s FULL JOIN c ON s.RETAILER_SITE_CODE = c.RETAILER_SITE_CODE)
SELECT country AS COUNTRY_CODE, count(*) FILTER (WHERE in_sales AND NOT in_crm) AS sales_only,
       count(*) FILTER (WHERE in_crm AND NOT in_sales) AS crm_only, count(*) FILTER (WHERE in_sales AND in_crm) AS both
FROM sites GROUP BY country
"""


def name_key(text: str | None) -> str | None:
    """NFKC form, outer white space removed, inner runs made one space, case-folded."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", text).split()).casefold()


@F.pandas_udf(StringType())
def name_keys(names: pd.Series) -> pd.Series:
    return names.map(name_key)


def conform_retailer_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """One conformed name per retailer, despite spacing, case and Unicode variants.

    Raw spellings are counted first (combined map-side), so the Unicode key is computed
    once per distinct spelling, not once per order.
    """
    names = (Sources(spark, source_dir).order_header.where(F.col("RETAILER_NAME").isNotNull())
             .groupBy("RETAILER_NAME").agg(F.count(F.lit(1)).alias("n")))
    keyed = names.withColumn("name_key", name_keys("RETAILER_NAME"))
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("RETAILER_NAME").alias("raw")))
    return keyed.groupBy("name_key").agg(
        best["raw"].alias("display_name"), F.count(F.lit(1)).alias("variants"),
        F.sum("n").cast("bigint").alias("orders"))


PROFILED_TABLES = OPERATIONAL_TABLES + EXPORT_TABLES

# Below this estimate a column's distinct values are counted exactly.
EXACT_DISTINCT_BELOW = 200


def _stacked_hashes(df: DataFrame) -> DataFrame:
    """One row per (column index, value hash) of every non-NULL cell."""
    cells = F.array(*[F.struct(F.lit(i).alias("c"), F.xxhash64(F.col(f"`{f.name}`")).alias("h"),
                               F.col(f"`{f.name}`").isNull().alias("n"))
                      for i, f in enumerate(df.schema.fields)])
    return df.select(F.inline(cells)).where(~F.col("n")).select("c", "h")


def _profile_table(df: DataFrame, table: str) -> DataFrame:
    """Exact rows, NULLs and text lengths in one aggregate; distinct values per column.

    Distinct counts use one HyperLogLog++ aggregate grouped by column over the stacked
    cell hashes (partial sketches are merged map-side, so each partition ships one sketch
    per column); columns estimated below 200 values are then counted exactly, shuffling at
    most that many hashes per column and partition.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"n{i}"))
        if isinstance(f.dataType, StringType):
            aggs += [F.min(F.length(c)).alias(f"lo{i}"), F.max(F.length(c)).alias(f"hi{i}")]
    totals = df.agg(*aggs).first()
    cells = _stacked_hashes(df)
    approx = {r["c"]: r["d"] for r in cells.groupBy("c").agg(F.approx_count_distinct("h", 0.01).alias("d")).collect()}
    small = [i for i in range(len(fields)) if approx.get(i, 0) < EXACT_DISTINCT_BELOW]
    if small:
        exact = (cells.where(F.col("c").isin(small)).distinct().groupBy("c").agg(F.count(F.lit(1)).alias("d"))
                 .collect())
        approx.update({r["c"]: r["d"] for r in exact})
        for i in small:
            approx.setdefault(i, 0)
    rows = []
    for i, f in enumerate(fields):
        text = isinstance(f.dataType, StringType)
        rows.append((table, f.name, totals["rows"], totals[f"n{i}"], approx.get(i, 0),
                     totals[f"lo{i}"] if text else None, totals[f"hi{i}"] if text else None))
    return rows


def profile_source_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs, distinct values and text lengths of every source column.

    Each table costs three scans with small aggregate results: exact counts and lengths,
    per-column distinct sketches, and exact distinct counts of low-cardinality columns.
    Only those per-column figures reach the driver.
    """
    src = Sources(spark, source_dir)
    parts = run_concurrently([lambda t=t: _profile_table(src.table(t), t) for t in PROFILED_TABLES])
    rows = [row for part in parts for row in part]
    return spark.createDataFrame(rows, "table_name string, column_name string, rows bigint, nulls bigint, "
                                       "approx_distinct bigint, min_length int, max_length int")

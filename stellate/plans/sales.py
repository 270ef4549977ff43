"""Sales-star measures and reports built on sales lines.

Every report aggregates as early as it can (per order, product or staff member)
and joins the small lookups afterwards, so the wide line table is shuffled once,
by its grouping key, with map-side partial aggregation absorbing hot products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.operators.joins import broadcast_if_small
from stellate.operators.keys import latest_rows
from stellate.plans.base import Sources, dated_orders, merged_sites, nation_territories, sales_lines
from stellate.sources.exports import FORECAST_TYPES, INVENTORY_TYPES, parse_export
from stellate.session import materialize

# The sales lines of the module docstring, for DuckDB over the same source tables.
SALES_LINES_SQL = """
WITH newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ORDER_NUMBER ORDER BY EXTRACTED_AT DESC) AS rn FROM order_header)
  WHERE rn = 1),
orders AS (
  SELECT *, CAST(year(order_time) AS INTEGER) AS year, CAST(month(order_time) AS INTEGER) AS month
  FROM (SELECT *, try_strptime(ORDER_DATE, '%Y-%m-%d %H:%M:%S') AS order_time FROM newest)
  WHERE order_time IS NOT NULL),
lines AS (
  SELECT DISTINCT * FROM order_details
  WHERE PRODUCT_NUMBER IS NOT NULL AND QUANTITY IS NOT NULL AND UNIT_SALE_PRICE IS NOT NULL),
sales AS (
  SELECT l.*, o.RETAILER_CONTACT_CODE, o.SALES_STAFF_CODE, o.ORDER_METHOD_CODE, o.year, o.month,
         l.QUANTITY * l.UNIT_SALE_PRICE AS revenue
  FROM lines l JOIN orders o ON l.ORDER_NUMBER = o.ORDER_NUMBER)
"""


def _lines(src: Sources) -> DataFrame:
    return sales_lines(src.order_details, src.order_header)


def monthly_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, quantity and revenue per product, year and month."""
    return (_lines(Sources(spark, source_dir))
            .groupBy("PRODUCT_NUMBER", "year", "month")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("QUANTITY").cast("bigint").alias("quantity"),
                 F.sum("revenue").alias("revenue")))


MONTHLY_PRODUCT_SALES_SQL = SALES_LINES_SQL + """
SELECT PRODUCT_NUMBER, year, month, count(*) AS lines, CAST(sum(QUANTITY) AS BIGINT) AS quantity,
       sum(revenue) AS revenue
FROM sales GROUP BY PRODUCT_NUMBER, year, month
"""


def margin_by_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, cost and gross margin per product line and year (lines with a known cost)."""
    src = Sources(spark, source_dir)
    lines = _lines(src).where(F.col("UNIT_COST").isNotNull() & ~F.isnan("UNIT_COST"))
    per_product = (lines.groupBy("PRODUCT_NUMBER", "year")
                   .agg(F.sum("revenue").alias("revenue"),
                        F.sum(F.col("QUANTITY") * F.col("UNIT_COST")).alias("cost")))
    types = broadcast_if_small(src.product_type.select("PRODUCT_TYPE_CODE", "PRODUCT_LINE_CODE"))
    product_line = src.product.select("PRODUCT_NUMBER", "PRODUCT_TYPE_CODE").join(types, "PRODUCT_TYPE_CODE")
    out = (per_product.join(product_line, "PRODUCT_NUMBER")
           .groupBy("PRODUCT_LINE_CODE", "year")
           .agg(F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost")))
    return out.withColumn("gross_margin", F.when(F.col("revenue") != 0,
                                                 (F.col("revenue") - F.col("cost")) / F.col("revenue")))


MARGIN_BY_PRODUCT_LINE_SQL = SALES_LINES_SQL + """
SELECT t.PRODUCT_LINE_CODE, s.year, sum(s.revenue) AS revenue, sum(s.QUANTITY * s.UNIT_COST) AS cost,
       CASE WHEN sum(s.revenue) <> 0 THEN (sum(s.revenue) - sum(s.QUANTITY * s.UNIT_COST)) / sum(s.revenue) END
         AS gross_margin
FROM sales s JOIN product p ON s.PRODUCT_NUMBER = p.PRODUCT_NUMBER
JOIN product_type t ON p.PRODUCT_TYPE_CODE = t.PRODUCT_TYPE_CODE
WHERE s.UNIT_COST IS NOT NULL AND lower(CAST(s.UNIT_COST AS VARCHAR)) <> 'nan'
GROUP BY t.PRODUCT_LINE_CODE, s.year
"""


def top_products_by_revenue(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` products by revenue per year, ties broken by the smaller product number."""
    per_year = (_lines(Sources(spark, source_dir)).groupBy("year", "PRODUCT_NUMBER")
                .agg(F.sum("revenue").alias("revenue")))
    rank = F.row_number().over(Window.partitionBy("year").orderBy(F.desc("revenue"), F.asc("PRODUCT_NUMBER")))
    return (per_year.withColumn("rank", rank).where(F.col("rank") <= top)
            .select("year", F.col("rank").cast("int"), "PRODUCT_NUMBER", "revenue"))


TOP_PRODUCTS_BY_REVENUE_SQL = SALES_LINES_SQL + """
SELECT year, CAST(rank AS INTEGER) AS rank, PRODUCT_NUMBER, revenue FROM (
  SELECT year, PRODUCT_NUMBER, revenue,
         row_number() OVER (PARTITION BY year ORDER BY revenue DESC, PRODUCT_NUMBER ASC) AS rank
  FROM (SELECT year, PRODUCT_NUMBER, sum(revenue) AS revenue FROM sales GROUP BY year, PRODUCT_NUMBER))
WHERE rank <= 10
"""


def staff_revenue_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly revenue per salesperson, ranked within branch and year (ties share a rank)."""
    src = Sources(spark, source_dir)
    per_staff = (_lines(src).groupBy("SALES_STAFF_CODE", "year").agg(F.sum("revenue").alias("revenue")))
    branch = latest_rows(src.sales_staff.select("SALES_STAFF_CODE", "EXTRACTED_AT", "SALES_BRANCH_CODE"),
                         "SALES_STAFF_CODE", ["EXTRACTED_AT"]).select("SALES_STAFF_CODE", "SALES_BRANCH_CODE")
    ranked = per_staff.join(branch, "SALES_STAFF_CODE")
    rank = F.rank().over(Window.partitionBy("SALES_BRANCH_CODE", "year").orderBy(F.desc("revenue")))
    return ranked.select("SALES_STAFF_CODE", "year", "SALES_BRANCH_CODE", "revenue", rank.cast("int").alias("rank"))


STAFF_REVENUE_RANK_SQL = SALES_LINES_SQL + """,
branch AS (
  SELECT SALES_STAFF_CODE, SALES_BRANCH_CODE FROM (
    SELECT *, row_number() OVER (PARTITION BY SALES_STAFF_CODE ORDER BY EXTRACTED_AT DESC) AS rn FROM sales_staff)
  WHERE rn = 1),
per_staff AS (SELECT SALES_STAFF_CODE, year, sum(revenue) AS revenue FROM sales GROUP BY SALES_STAFF_CODE, year)
SELECT p.SALES_STAFF_CODE, p.year, b.SALES_BRANCH_CODE, p.revenue,
       CAST(rank() OVER (PARTITION BY b.SALES_BRANCH_CODE, p.year ORDER BY p.revenue DESC) AS INTEGER) AS rank
FROM per_staff p JOIN branch b ON p.SALES_STAFF_CODE = b.SALES_STAFF_CODE
"""


def contact_territory_names(src: Sources) -> DataFrame:
    """RETAILER_CONTACT_CODE -> territory name, through site (sales copy, else CRM), nation and region."""
    sites = merged_sites(src.retailer_site_sales, src.retailer_site_crm).select("RETAILER_SITE_CODE", "COUNTRY_CODE")
    countries = broadcast_if_small(nation_territories(src.nation, src.region).select("COUNTRY_CODE", "TERRITORY_NAME"))
    return (src.retailer_contact.select("RETAILER_CONTACT_CODE", "RETAILER_SITE_CODE")
            .join(sites, "RETAILER_SITE_CODE", "left")
            .join(countries, "COUNTRY_CODE", "left")
            .select("RETAILER_CONTACT_CODE", "TERRITORY_NAME"))


def revenue_by_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue per sales territory and year (NULL territory where a step finds nothing)."""
    src = Sources(spark, source_dir)
    per_order = (_lines(src).groupBy("ORDER_NUMBER", "year", "RETAILER_CONTACT_CODE")
                 .agg(F.sum("revenue").alias("revenue")))
    territories = contact_territory_names(src)
    joined = per_order.join(territories, "RETAILER_CONTACT_CODE", "left")
    return (joined.groupBy(F.col("TERRITORY_NAME").alias("territory"), "year")
            .agg(F.countDistinct("ORDER_NUMBER").alias("orders"), F.sum("revenue").alias("revenue")))


REVENUE_BY_TERRITORY_SQL = SALES_LINES_SQL + """,
sites AS (
  SELECT coalesce(s.RETAILER_SITE_CODE, c.RETAILER_SITE_CODE) AS RETAILER_SITE_CODE,
         coalesce(s.COUNTRY_CODE, c.COUNTRY_CODE) AS COUNTRY_CODE
  FROM retailer_site_sales s FULL JOIN retailer_site_crm c ON s.RETAILER_SITE_CODE = c.RETAILER_SITE_CODE),
contact_territory AS (
  SELECT rc.RETAILER_CONTACT_CODE, r.r_name AS territory
  FROM retailer_contact rc LEFT JOIN sites st ON rc.RETAILER_SITE_CODE = st.RETAILER_SITE_CODE
  LEFT JOIN nation n ON st.COUNTRY_CODE = n.n_nationkey LEFT JOIN region r ON n.n_regionkey = r.r_regionkey)
SELECT ct.territory, s.year, count(DISTINCT s.ORDER_NUMBER) AS orders, sum(s.revenue) AS revenue
FROM sales s LEFT JOIN contact_territory ct ON s.RETAILER_CONTACT_CODE = ct.RETAILER_CONTACT_CODE
GROUP BY ct.territory, s.year
"""


def target_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue per salesperson against the summed sales target."""
    src = Sources(spark, source_dir)
    targets = (src.sales_target_data
               .where(F.col("SALES_STAFF_CODE").isNotNull() & F.col("SALES_TARGET").isNotNull())
               .groupBy("SALES_STAFF_CODE", F.col("SALES_YEAR").cast("int").alias("year"),
                        F.col("SALES_PERIOD").cast("int").alias("month"))
               .agg(F.sum("SALES_TARGET").alias("target")))
    revenue = (_lines(src).groupBy("SALES_STAFF_CODE", "year", "month").agg(F.sum("revenue").alias("revenue")))
    joined = targets.join(revenue, ["SALES_STAFF_CODE", "year", "month"], "left")
    revenue_or_zero = F.coalesce(F.col("revenue"), F.lit(0.0))
    return joined.select("SALES_STAFF_CODE", "year", "month", "target", revenue_or_zero.alias("revenue"),
                         F.when(F.col("target") != 0, revenue_or_zero / F.col("target")).alias("attainment"))


TARGET_ATTAINMENT_SQL = SALES_LINES_SQL + """,
targets AS (
  SELECT SALES_STAFF_CODE, CAST(SALES_YEAR AS INTEGER) AS year, CAST(SALES_PERIOD AS INTEGER) AS month,
         sum(SALES_TARGET) AS target
  FROM sales_target_data WHERE SALES_STAFF_CODE IS NOT NULL AND SALES_TARGET IS NOT NULL GROUP BY 1, 2, 3),
revenue AS (SELECT SALES_STAFF_CODE, year, month, sum(revenue) AS revenue FROM sales GROUP BY 1, 2, 3)
SELECT t.SALES_STAFF_CODE, t.year, t.month, t.target, coalesce(r.revenue, 0.0) AS revenue,
       CASE WHEN t.target <> 0 THEN coalesce(r.revenue, 0.0) / t.target END AS attainment
FROM targets t LEFT JOIN revenue r
  ON t.SALES_STAFF_CODE = r.SALES_STAFF_CODE AND t.year = r.year AND t.month = r.month
"""


def _export_totals(df: DataFrame, types: dict[str, str], product: str, year: str, month: str,
                   value: str) -> DataFrame:
    parsed = parse_export(df, types).valid
    return (parsed.where(F.col(product).isNotNull() & F.col(year).isNotNull() & F.col(month).isNotNull()
                         & F.col(value).isNotNull())
            .distinct()
            .groupBy(F.col(product).alias("PRODUCT_NUMBER"), F.col(year).alias("year"), F.col(month).alias("month"))
            .agg(F.sum(value).alias("value")))


def _sold_per_month(src: Sources) -> DataFrame:
    return (_lines(src).groupBy("PRODUCT_NUMBER", "year", "month")
            .agg(F.sum("QUANTITY").cast("bigint").alias("sold")))


def forecast_vs_actual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast monthly volume against the quantity actually sold, per product and month."""
    src = Sources(spark, source_dir)
    forecast = _export_totals(src.product_forecast, FORECAST_TYPES, "PRODUCT_NUMBER", "YEAR", "MONTH",
                              "EXPECTED_VOLUME")
    joined = forecast.join(_sold_per_month(src), ["PRODUCT_NUMBER", "year", "month"], "left")
    actual = F.coalesce(F.col("sold"), F.lit(0)).cast("bigint")
    return joined.select("PRODUCT_NUMBER", "year", "month", F.col("value").alias("expected_volume"),
                         actual.alias("actual_quantity"), F.abs(F.col("value") - actual).alias("abs_error"))


def inventory_cover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-end inventory over the quantity sold that month, per product."""
    src = Sources(spark, source_dir)
    stock = _export_totals(src.inventory_levels, INVENTORY_TYPES, "PRODUCT_NUMBER", "INVENTORY_YEAR",
                           "INVENTORY_MONTH", "INVENTORY_COUNT")
    joined = stock.join(_sold_per_month(src), ["PRODUCT_NUMBER", "year", "month"], "left")
    sold = F.coalesce(F.col("sold"), F.lit(0)).cast("bigint")
    return joined.select("PRODUCT_NUMBER", "year", "month", F.col("value").alias("inventory_count"),
                         sold.alias("sold_quantity"),
                         F.when(sold != 0, F.col("value") / sold).alias("cover"))


_EXPORT_FIELD_SQL = """CASE WHEN trim({c}) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A')
  OR {c} IS NULL THEN NULL ELSE TRY_CAST(trim({c}) AS DOUBLE) END"""


def _export_sql(table: str, product: str, year: str, month: str, value: str) -> str:
    fields = {k: _EXPORT_FIELD_SQL.format(c=k) for k in (product, year, month, value)}
    return f"""
export AS (
  SELECT CAST(p AS BIGINT) AS PRODUCT_NUMBER, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month,
         sum(v) AS value
  FROM (SELECT DISTINCT {fields[product]} AS p, {fields[year]} AS y, {fields[month]} AS m, {fields[value]} AS v
        FROM {table})
  WHERE p IS NOT NULL AND y IS NOT NULL AND m IS NOT NULL AND v IS NOT NULL
    AND p = floor(p) AND y = floor(y) AND m = floor(m)
  GROUP BY 1, 2, 3),
sold AS (SELECT PRODUCT_NUMBER, year, month, CAST(sum(QUANTITY) AS BIGINT) AS sold FROM sales GROUP BY 1, 2, 3)
"""


FORECAST_VS_ACTUAL_SQL = SALES_LINES_SQL + "," + _export_sql(
    "product_forecast", "PRODUCT_NUMBER", "YEAR", "MONTH", "EXPECTED_VOLUME") + """
SELECT e.PRODUCT_NUMBER, e.year, e.month, e.value AS expected_volume,
       coalesce(s.sold, 0) AS actual_quantity, abs(e.value - coalesce(s.sold, 0)) AS abs_error
FROM export e LEFT JOIN sold s ON e.PRODUCT_NUMBER = s.PRODUCT_NUMBER AND e.year = s.year AND e.month = s.month
"""

INVENTORY_COVER_SQL = SALES_LINES_SQL + "," + _export_sql(
    "inventory_levels", "PRODUCT_NUMBER", "INVENTORY_YEAR", "INVENTORY_MONTH", "INVENTORY_COUNT") + """
SELECT e.PRODUCT_NUMBER, e.year, e.month, e.value AS inventory_count,
       coalesce(s.sold, 0) AS sold_quantity,
       CASE WHEN coalesce(s.sold, 0) <> 0 THEN e.value / s.sold END AS cover
FROM export e LEFT JOIN sold s ON e.PRODUCT_NUMBER = s.PRODUCT_NUMBER AND e.year = s.year AND e.month = s.month
"""


def return_rate_by_product_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sold and returned quantity per product type, and their ratio.

    A return counts against each distinct product its order-detail code was sold as.
    """
    src = Sources(spark, source_dir)
    lines = _lines(src)
    sold = lines.groupBy("PRODUCT_NUMBER").agg(F.sum("QUANTITY").alias("sold"))
    code_products = lines.select("ORDER_DETAIL_CODE", "PRODUCT_NUMBER").distinct()
    returns = src.returned_item.where(F.col("RETURN_QUANTITY").isNotNull()).distinct()
    returned = (returns.join(code_products, "ORDER_DETAIL_CODE")
                .groupBy("PRODUCT_NUMBER").agg(F.sum("RETURN_QUANTITY").alias("returned")))
    per_product = sold.join(returned, "PRODUCT_NUMBER", "left")
    types = src.product.select("PRODUCT_NUMBER", "PRODUCT_TYPE_CODE")
    out = (per_product.join(types, "PRODUCT_NUMBER", "left")
           .groupBy("PRODUCT_TYPE_CODE")
           .agg(F.sum("sold").cast("bigint").alias("sold"),
                F.coalesce(F.sum("returned"), F.lit(0)).cast("bigint").alias("returned")))
    return out.withColumn("return_rate", F.when(F.col("sold") != 0, F.col("returned") / F.col("sold")))


RETURN_RATE_BY_PRODUCT_TYPE_SQL = SALES_LINES_SQL + """,
returns AS (SELECT DISTINCT * FROM returned_item WHERE RETURN_QUANTITY IS NOT NULL),
code_products AS (SELECT DISTINCT ORDER_DETAIL_CODE, PRODUCT_NUMBER FROM sales),
sold AS (SELECT PRODUCT_NUMBER, sum(QUANTITY) AS sold FROM sales GROUP BY 1),
returned AS (SELECT cp.PRODUCT_NUMBER, sum(r.RETURN_QUANTITY) AS returned
             FROM returns r JOIN code_products cp ON r.ORDER_DETAIL_CODE = cp.ORDER_DETAIL_CODE GROUP BY 1)
SELECT p.PRODUCT_TYPE_CODE, CAST(sum(s.sold) AS BIGINT) AS sold,
       CAST(coalesce(sum(r.returned), 0) AS BIGINT) AS returned,
       CASE WHEN sum(s.sold) <> 0 THEN coalesce(sum(r.returned), 0) / sum(s.sold) END AS return_rate
FROM sold s LEFT JOIN returned r ON s.PRODUCT_NUMBER = r.PRODUCT_NUMBER
LEFT JOIN product p ON s.PRODUCT_NUMBER = p.PRODUCT_NUMBER
GROUP BY p.PRODUCT_TYPE_CODE
"""


def order_method_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and share per order method and year (newest order versions with a date)."""
    orders = dated_orders(Sources(spark, source_dir).order_header)
    counts = orders.groupBy("year", "ORDER_METHOD_CODE").agg(F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy("year"))
    return counts.withColumn("share", F.col("orders") / total)


ORDER_METHOD_MIX_SQL = SALES_LINES_SQL + """
SELECT year, ORDER_METHOD_CODE, count(*) AS orders,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM orders GROUP BY year, ORDER_METHOD_CODE
"""


def approx_top_products(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Products that each hold at least ``share`` of all sales lines, with their line counts.

    Counts are exact: a grouped count is combined map-side, so it is as cheap as a sketch
    here and within any error bound.
    """
    counts = materialize(_lines(Sources(spark, source_dir)).groupBy("PRODUCT_NUMBER").agg(
        F.count(F.lit(1)).alias("approx_lines")), "product-lines")
    total = counts.agg(F.sum("approx_lines")).first()[0] or 0
    return counts.where(F.col("approx_lines") >= F.lit(share * total))


APPROX_TOP_PRODUCTS_SQL = SALES_LINES_SQL + """
SELECT PRODUCT_NUMBER, count(*) AS approx_lines FROM sales GROUP BY PRODUCT_NUMBER
HAVING count(*) >= 0.01 * (SELECT count(*) FROM sales)
"""


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile order value per year (rank error at most 1/10000 of n)."""
    per_order = (_lines(Sources(spark, source_dir)).groupBy("ORDER_NUMBER", "year")
                 .agg(F.sum("revenue").alias("value")))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], 10000)
    return (per_order.groupBy("year").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("year", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_distinct_contacts_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct ordering contacts per month (HyperLogLog++, 1% relative error) and exact orders."""
    orders = dated_orders(Sources(spark, source_dir).order_header).where(F.col("RETAILER_CONTACT_CODE").isNotNull())
    return orders.groupBy("year", "month").agg(
        F.approx_count_distinct("RETAILER_CONTACT_CODE", 0.01).alias("contacts"),
        F.count(F.lit(1)).alias("orders"))

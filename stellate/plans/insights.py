"""Sales seen across tables: product pairs, a cube with all subtotals, branches at the time of sale, staff scorecards,
retailers that come back, and stock against forecast."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.operators.keys import latest_rows
from stellate.plans.base import Sources, codes, merged_sites, sales_lines
from stellate.plans.sales import SALES_LINES_SQL
from stellate.plans.star_sql import TOKENS
from stellate.session import materialize, partitions_for
from stellate.sources.exports import FORECAST_TYPES, INVENTORY_TYPES, parse_export

LEAST_SHARED_ORDERS = 5


def products_bought_together(spark: SparkSession, source_dir: str, least: int = LEAST_SHARED_ORDERS) -> DataFrame:
    """Pairs of products that share at least ``least`` orders, with confidence both ways and lift.

    Products in fewer orders can be in no such pair, so they are left out before pairs are formed.
    """
    lines = Sources(spark, source_dir).order_details.select("ORDER_NUMBER", "PRODUCT_NUMBER")
    baskets = lines.where("ORDER_NUMBER IS NOT NULL AND PRODUCT_NUMBER IS NOT NULL").distinct()
    sold = baskets.groupBy("PRODUCT_NUMBER").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    usual = baskets.join(sold, "PRODUCT_NUMBER")
    one = usual.select("ORDER_NUMBER", F.col("PRODUCT_NUMBER").alias("product_a"), F.col("n").alias("n_a"))
    two = usual.select("ORDER_NUMBER", F.col("PRODUCT_NUMBER").alias("product_b"), F.col("n").alias("n_b"))
    pairs = (one.join(two, "ORDER_NUMBER").where("product_a < product_b")
             .groupBy("product_a", "product_b", "n_a", "n_b").agg(F.count("*").alias("orders_together"))
             .where(F.col("orders_together") >= least))
    with partitions_for(lines):
        orders = baskets.select("ORDER_NUMBER").distinct().count()
        return materialize(pairs.select(
            "product_a", "product_b", "orders_together",
            (F.col("orders_together") / F.col("n_a")).alias("confidence_a_b"),
            (F.col("orders_together") / F.col("n_b")).alias("confidence_b_a"),
            (F.col("orders_together") * F.lit(orders) / (F.col("n_a") * F.col("n_b"))).alias("lift")), "pairs")


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT ORDER_NUMBER, PRODUCT_NUMBER FROM order_details
           WHERE ORDER_NUMBER IS NOT NULL AND PRODUCT_NUMBER IS NOT NULL),
p AS (SELECT PRODUCT_NUMBER, count(*) AS n FROM b GROUP BY 1),
t AS (SELECT x.PRODUCT_NUMBER AS a, y.PRODUCT_NUMBER AS b, count(*) AS n
      FROM b x JOIN b y ON x.ORDER_NUMBER = y.ORDER_NUMBER AND x.PRODUCT_NUMBER < y.PRODUCT_NUMBER GROUP BY 1, 2)
SELECT t.a AS product_a, t.b AS product_b, t.n AS orders_together, t.n / pa.n AS confidence_a_b, t.n / pb.n AS confidence_b_a,
       t.n * (SELECT count(DISTINCT ORDER_NUMBER) FROM b) / (pa.n * pb.n) AS lift
FROM t JOIN p pa ON t.a = pa.PRODUCT_NUMBER JOIN p pb ON t.b = pb.PRODUCT_NUMBER WHERE t.n >= 5
"""

CUBE = ("year", "product_line", "order_method", "retailer_type")


def contact_retailer_types(src: Sources) -> DataFrame:
    """The retailer type behind each contact, reached through the contact's site."""
    sites = merged_sites(src.retailer_site_sales, src.retailer_site_crm).select("RETAILER_SITE_CODE", "RETAILER_CODE")
    types = codes(src.code_list, "retailer_type", RETAILER_TYPE_CODE="CODE", retailer_type="NAME")
    retailers = src.retailer.join(types, "RETAILER_TYPE_CODE").select("RETAILER_CODE", "retailer_type")
    return (src.retailer_contact.join(sites, "RETAILER_SITE_CODE").join(retailers, "RETAILER_CODE")
            .groupBy("RETAILER_CONTACT_CODE").agg(F.min("retailer_type").alias("retailer_type")))


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, quantity and revenue for every combination of year, product line, order method and retailer type.

    ``grouped_by`` names the columns that a row is grouped by; the others are NULL. Only the product line differs
    within an order. So lines are summed per order and product line, and per order, and the cube counts rows of these
    instead of distinct order numbers.
    """
    src = Sources(spark, source_dir)
    lines = src.product_type.select("PRODUCT_TYPE_CODE", F.col("PRODUCT_LINE_EN").alias("product_line"))
    of_product = (src.product.join(lines, "PRODUCT_TYPE_CODE").groupBy("PRODUCT_NUMBER")
                  .agg(F.min("product_line").alias("product_line")))
    methods = codes(src.code_list, "order_method", ORDER_METHOD_CODE="CODE", order_method="NAME")
    sums = F.sum("QUANTITY").alias("QUANTITY"), F.sum("revenue").alias("revenue")
    per_line = (sales_lines(src.order_details, src.order_header)
                .groupBy("ORDER_NUMBER", "year", "ORDER_METHOD_CODE", "RETAILER_CONTACT_CODE", "PRODUCT_NUMBER").agg(*sums)
                .join(of_product, "PRODUCT_NUMBER", "left").join(methods, "ORDER_METHOD_CODE", "left")
                .join(contact_retailer_types(src), "RETAILER_CONTACT_CODE", "left")
                .groupBy("ORDER_NUMBER", *CUBE).agg(*sums))
    per_order = per_line.groupBy("ORDER_NUMBER", *(c for c in CUBE if c != "product_line")).agg(*sums)

    def grouped(rows: DataFrame, always: tuple[str, ...]) -> DataFrame:
        free = [c for c in CUBE if c in rows.columns and c not in always]
        sets = [[*always, *some] for n in range(len(free) + 1) for some in combinations(free, n)]
        used = F.concat_ws(",", *(F.when(F.grouping(c) == 0, c) for c in CUBE if c in rows.columns))
        return (rows.groupingSets([[F.col(c) for c in s] for s in sets], *(c for c in CUBE if c in rows.columns))
                .agg(used.alias("grouped_by"), F.count("*").alias("orders"), F.sum("QUANTITY").cast("bigint").alias("quantity"),
                     F.sum("revenue").alias("revenue")))

    cube = grouped(per_line, ("product_line",)).unionByName(grouped(per_order, ()), allowMissingColumns=True)
    with partitions_for(src.order_details):
        return materialize(cube.select("grouped_by", *CUBE, "orders", "quantity", "revenue"), "cube")


SALES_CUBE_SQL = SALES_LINES_SQL + """,
sites AS (SELECT coalesce(s.RETAILER_SITE_CODE, c.RETAILER_SITE_CODE) AS site, coalesce(s.RETAILER_CODE, c.RETAILER_CODE) AS retailer
          FROM retailer_site_sales s FULL JOIN retailer_site_crm c ON s.RETAILER_SITE_CODE = c.RETAILER_SITE_CODE),
types AS (SELECT k.RETAILER_CONTACT_CODE, min(t.NAME) AS retailer_type
          FROM retailer_contact k JOIN sites ON k.RETAILER_SITE_CODE = site JOIN retailer r ON r.RETAILER_CODE = retailer
          JOIN code_list t ON t.LIST = 'retailer_type' AND t.CODE = r.RETAILER_TYPE_CODE GROUP BY 1),
rows AS (
  SELECT s.*, t.PRODUCT_LINE_EN AS product_line, m.NAME AS order_method, y.retailer_type
  FROM sales s LEFT JOIN (SELECT DISTINCT PRODUCT_NUMBER, PRODUCT_TYPE_CODE FROM product) p ON s.PRODUCT_NUMBER = p.PRODUCT_NUMBER
  LEFT JOIN (SELECT DISTINCT PRODUCT_TYPE_CODE, PRODUCT_LINE_EN FROM product_type) t ON p.PRODUCT_TYPE_CODE = t.PRODUCT_TYPE_CODE
  LEFT JOIN (SELECT DISTINCT CODE, NAME FROM code_list WHERE LIST = 'order_method') m ON s.ORDER_METHOD_CODE = m.CODE
  LEFT JOIN types y ON s.RETAILER_CONTACT_CODE = y.RETAILER_CONTACT_CODE)
SELECT concat_ws(',', CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(product_line) = 0 THEN 'product_line' END,
                 CASE WHEN grouping(order_method) = 0 THEN 'order_method' END,
                 CASE WHEN grouping(retailer_type) = 0 THEN 'retailer_type' END) AS grouped_by,
       year, product_line, order_method, retailer_type, count(DISTINCT ORDER_NUMBER) AS orders,
       CAST(sum(QUANTITY) AS BIGINT) AS quantity, sum(revenue) AS revenue
FROM rows GROUP BY CUBE (year, product_line, order_method, retailer_type)
"""


def revenue_by_branch_at_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly orders and revenue per branch, as the salesperson's branch was when the order was placed.

    The version in force is the latest extract not after the order; before the first extract, the first one.
    """
    src = Sources(spark, source_dir)
    per_order = (sales_lines(src.order_details, src.order_header)
                 .groupBy("ORDER_NUMBER", "year", "SALES_STAFF_CODE", "order_time").agg(F.sum("revenue").alias("revenue")))
    history = Window.partitionBy("SALES_STAFF_CODE").orderBy("EXTRACTED_AT")
    versions = (latest_rows(src.sales_staff.select("SALES_STAFF_CODE", "EXTRACTED_AT", "SALES_BRANCH_CODE"),
                            ["SALES_STAFF_CODE", "EXTRACTED_AT"], [])
                .select("SALES_STAFF_CODE", "SALES_BRANCH_CODE", F.lead("EXTRACTED_AT").over(history).alias("until"),
                        F.when(F.row_number().over(history) > 1, F.col("EXTRACTED_AT")).alias("since")))
    in_force = ((per_order["SALES_STAFF_CODE"] == versions["SALES_STAFF_CODE"])
                & (F.col("since").isNull() | (F.col("since") <= F.col("order_time")))
                & (F.col("until").isNull() | (F.col("until") > F.col("order_time"))))
    cities = codes(src.code_list, "sales_branch", SALES_BRANCH_CODE="CODE", CITY="NAME")
    return (per_order.join(versions, in_force, "left").groupBy("SALES_BRANCH_CODE", "year")
            .agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))
            .join(cities, "SALES_BRANCH_CODE", "left").select("SALES_BRANCH_CODE", "year", "CITY", "orders", "revenue"))


REVENUE_BY_BRANCH_AT_SALE_SQL = SALES_LINES_SQL + """,
placed AS (SELECT o.ORDER_NUMBER, o.year, o.order_time, o.SALES_STAFF_CODE,
                  (SELECT sum(revenue) FROM sales s WHERE s.ORDER_NUMBER = o.ORDER_NUMBER) AS revenue
           FROM orders o WHERE ORDER_NUMBER IN (SELECT ORDER_NUMBER FROM sales)),
chosen AS (SELECT p.ORDER_NUMBER, coalesce(max(v.EXTRACTED_AT) FILTER (WHERE v.EXTRACTED_AT <= p.order_time), min(v.EXTRACTED_AT)) AS at
           FROM placed p JOIN sales_staff v ON p.SALES_STAFF_CODE = v.SALES_STAFF_CODE GROUP BY 1),
branches AS (SELECT DISTINCT SALES_STAFF_CODE, EXTRACTED_AT, SALES_BRANCH_CODE FROM sales_staff)
SELECT b.SALES_BRANCH_CODE, p.year, any_value(c.NAME) AS CITY, count(DISTINCT p.ORDER_NUMBER) AS orders, sum(p.revenue) AS revenue
FROM placed p LEFT JOIN chosen USING (ORDER_NUMBER)
LEFT JOIN branches b ON b.SALES_STAFF_CODE = p.SALES_STAFF_CODE AND b.EXTRACTED_AT = chosen.at
LEFT JOIN (SELECT DISTINCT CODE, NAME FROM code_list WHERE LIST = 'sales_branch') c ON b.SALES_BRANCH_CODE = c.CODE
GROUP BY 1, 2
"""


def staff_year_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per salesperson and year: orders, revenue, target, courses taken and satisfaction.

    Each source is summed up per person and year first, so the union has at most four rows for each.
    """
    src = Sources(spark, source_dir)
    who = "SALES_STAFF_CODE", "year"
    sales = (sales_lines(src.order_details, src.order_header)
             .groupBy("ORDER_NUMBER", *who).agg(F.sum("revenue").alias("revenue"))
             .groupBy(*who).agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue")))
    targets = (src.sales_target_data.groupBy("SALES_STAFF_CODE", F.col("SALES_YEAR").cast("int").alias("year"))
               .agg(F.sum(F.nanvl("SALES_TARGET", F.lit(None).cast("double"))).alias("target")))
    records = src.staff_record.withColumn("year", F.col("YEAR").cast("int"))
    courses = (records.where("LIST = 'course'").join(codes(src.code_list, "course", CODE="CODE", NAME="NAME"), "CODE")
               .groupBy(*who).agg(F.array_sort(F.collect_set(F.struct("CODE", "NAME"))).alias("courses")))
    levels = codes(src.code_list, "satisfaction_type", CODE="CODE", satisfaction="NAME")
    satisfaction = (records.groupBy(*who).agg(F.min(F.when(F.col("LIST") == "satisfaction_type", F.col("CODE"))).alias("CODE"))
                    .join(levels, "CODE", "left").drop("CODE"))
    rows = sales
    for part in (targets, courses, satisfaction):
        rows = rows.unionByName(part, allowMissingColumns=True)
    return (rows.where("year IS NOT NULL").join(src.sales_staff.select("SALES_STAFF_CODE").distinct(), "SALES_STAFF_CODE", "left_semi")
            .groupBy(*who).agg(
                F.coalesce(F.max("orders"), F.lit(0)).alias("orders"), F.coalesce(F.max("revenue"), F.lit(0.0)).alias("revenue"),
                F.max("target").alias("target"), F.max("courses.NAME").alias("courses"), F.max("satisfaction").alias("satisfaction"))
            .withColumn("courses", F.coalesce("courses", F.array().cast("array<string>"))))


STAFF_YEAR_SCORECARD_SQL = SALES_LINES_SQL + """,
years AS (SELECT SALES_STAFF_CODE AS staff, year FROM sales UNION SELECT SALES_STAFF_CODE, SALES_YEAR FROM sales_target_data
          UNION SELECT SALES_STAFF_CODE, YEAR FROM staff_record),
names AS (SELECT DISTINCT LIST, CODE, NAME FROM code_list)
SELECT staff AS SALES_STAFF_CODE, CAST(y.year AS INTEGER) AS year,
       (SELECT count(DISTINCT ORDER_NUMBER) FROM sales s WHERE s.SALES_STAFF_CODE = staff AND s.year = y.year) AS orders,
       coalesce((SELECT sum(revenue) FROM sales s WHERE s.SALES_STAFF_CODE = staff AND s.year = y.year), 0) AS revenue,
       (SELECT sum(SALES_TARGET) FROM sales_target_data t
        WHERE t.SALES_STAFF_CODE = staff AND t.SALES_YEAR = y.year AND lower(CAST(SALES_TARGET AS VARCHAR)) <> 'nan') AS target,
       coalesce((SELECT list(n.NAME ORDER BY n.CODE) FROM names n WHERE n.LIST = 'course' AND n.CODE IN (
         SELECT r.CODE FROM staff_record r WHERE r.LIST = 'course' AND r.SALES_STAFF_CODE = staff AND r.YEAR = y.year)), []) AS courses,
       (SELECT n.NAME FROM names n WHERE n.LIST = 'satisfaction_type' AND n.CODE = (
         SELECT min(r.CODE) FROM staff_record r
         WHERE r.LIST = 'satisfaction_type' AND r.SALES_STAFF_CODE = staff AND r.YEAR = y.year)) AS satisfaction
FROM years y WHERE y.year IS NOT NULL AND staff IN (SELECT SALES_STAFF_CODE FROM sales_staff)
"""


def retailer_months(src: Sources) -> DataFrame:
    """Each retailer's revenue by month: RETAILER_CODE, month (its first day) and revenue. Orders without a retailer drop."""
    sites = merged_sites(src.retailer_site_sales, src.retailer_site_crm).select("RETAILER_SITE_CODE", "RETAILER_CODE")
    retailers = (src.retailer_contact.select("RETAILER_CONTACT_CODE", "RETAILER_SITE_CODE").join(sites, "RETAILER_SITE_CODE")
                 .where("RETAILER_CODE IS NOT NULL").select("RETAILER_CONTACT_CODE", "RETAILER_CODE"))
    return (sales_lines(src.order_details, src.order_header)
            .groupBy("RETAILER_CONTACT_CODE", F.make_date("year", "month", F.lit(1)).alias("month"))
            .agg(F.sum("revenue").alias("revenue"))
            .join(retailers, "RETAILER_CONTACT_CODE")
            .groupBy("RETAILER_CODE", "month").agg(F.sum("revenue").alias("revenue")))


def retailer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many retailers of each cohort (the month of their first sale) buy again in each later month, and for how much."""
    months = materialize(retailer_months(Sources(spark, source_dir)), "retailer-months")
    cohorts = months.groupBy("RETAILER_CODE").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("size"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    return (months.join(cohorts, "RETAILER_CODE").groupBy("cohort_month", since.cast("int").alias("months_since"))
            .agg(F.count("*").alias("retailers"), F.sum("revenue").alias("revenue")).join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "retailers", (F.col("retailers") / F.col("size")).alias("share"), "revenue"))


RETAILER_COHORT_RETENTION_SQL = SALES_LINES_SQL + """,
sites AS (SELECT coalesce(s.RETAILER_SITE_CODE, c.RETAILER_SITE_CODE) AS site, coalesce(s.RETAILER_CODE, c.RETAILER_CODE) AS retailer
          FROM retailer_site_sales s FULL JOIN retailer_site_crm c ON s.RETAILER_SITE_CODE = c.RETAILER_SITE_CODE),
bought AS (SELECT retailer, CAST(make_date(year, month, 1) AS DATE) AS month, revenue, min(make_date(year, month, 1)) OVER (PARTITION BY retailer) AS cohort
           FROM sales s JOIN retailer_contact k ON s.RETAILER_CONTACT_CODE = k.RETAILER_CONTACT_CODE
           JOIN sites ON k.RETAILER_SITE_CODE = site WHERE retailer IS NOT NULL)
SELECT cohort AS cohort_month, CAST(datediff('month', cohort, month) AS INTEGER) AS months_since, count(DISTINCT retailer) AS retailers,
       count(DISTINCT retailer) / (SELECT count(DISTINCT retailer) FROM bought b WHERE b.cohort = bought.cohort) AS share,
       sum(revenue) AS revenue
FROM bought GROUP BY cohort, 2
"""


def monthly_totals(export: DataFrame, year: str, month: str, value: str) -> DataFrame:
    """PRODUCT_NUMBER, month (counted from year 0) and the sum of its values; repeated lines count once."""
    return (export.select("PRODUCT_NUMBER", (F.col(year) * 12 + F.col(month) - 1).alias("month"), F.col(value).alias("value"))
            .dropna().distinct().groupBy("PRODUCT_NUMBER", "month").agg(F.sum("value").alias("value")))


def stock_run_out(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each product's latest stock is used up if it sells as forecast, and how much will be missing in the end."""
    src = Sources(spark, source_dir)
    inventory = monthly_totals(parse_export(src.inventory_levels, INVENTORY_TYPES).valid, "INVENTORY_YEAR", "INVENTORY_MONTH",
                               "INVENTORY_COUNT")
    stock = inventory.groupBy("PRODUCT_NUMBER").agg(F.max(F.struct("month", F.col("value").alias("stock"))).alias("latest"))
    forecast = monthly_totals(parse_export(src.product_forecast, FORECAST_TYPES).valid, "YEAR", "MONTH", "EXPECTED_VOLUME")
    later = (stock.select("PRODUCT_NUMBER", F.col("latest.month").alias("stock month"), "latest.stock").join(
        forecast.withColumnRenamed("month", "later"), "PRODUCT_NUMBER").where(F.col("later") > F.col("stock month")))
    so_far = F.sum("value").over(Window.partitionBy("PRODUCT_NUMBER").orderBy("later"))
    demand = later.withColumn("so far", so_far).groupBy("PRODUCT_NUMBER").agg(
        F.sum("value").alias("demand"), F.min(F.when(F.col("so far") > F.col("stock"), F.col("later"))).alias("run out"))

    def date_parts(month: str, name: str) -> list:
        return [F.floor(F.col(month) / 12).cast("int").alias(f"{name}_year"), (F.col(month) % 12 + 1).cast("int").alias(f"{name}_month")]

    wanted = F.coalesce("demand", F.lit(0.0))
    return stock.join(demand, "PRODUCT_NUMBER", "left").select(
        "PRODUCT_NUMBER", *date_parts("latest.month", "stock"), F.col("latest.stock").alias("stock"), wanted.alias("demand"),
        *date_parts("run out", "run_out"), F.greatest(wanted - F.col("latest.stock"), F.lit(0.0)).alias("shortfall"))


def _months_sql(table: str, year: str, month: str, value: str) -> str:
    fields = [f"CASE WHEN trim({c}) NOT IN {TOKENS} THEN TRY_CAST(trim({c}) AS DOUBLE) END AS {n}"
              for c, n in (("PRODUCT_NUMBER", "p"), (year, "y"), (month, "m"), (value, "v"))]
    return f"""SELECT CAST(p AS BIGINT) AS p, CAST(y * 12 + m - 1 AS BIGINT) AS month, sum(v) AS v
  FROM (SELECT DISTINCT {', '.join(fields)} FROM {table}) WHERE p = floor(p) AND y = floor(y) AND m = floor(m) AND v IS NOT NULL GROUP BY 1, 2"""


STOCK_RUN_OUT_SQL = f"""
WITH inventory AS ({_months_sql("inventory_levels", "INVENTORY_YEAR", "INVENTORY_MONTH", "INVENTORY_COUNT")}),
forecast AS ({_months_sql("product_forecast", "YEAR", "MONTH", "EXPECTED_VOLUME")}),
stock AS (SELECT p, max(month) AS month, arg_max(v, month) AS stock FROM inventory GROUP BY p),
later AS (SELECT s.*, f.month AS later, f.v, sum(f.v) OVER (PARTITION BY s.p ORDER BY f.month) AS so_far
          FROM stock s JOIN forecast f ON s.p = f.p AND f.month > s.month),
used AS (SELECT p, sum(v) AS demand, min(later) FILTER (WHERE so_far > stock) AS gone FROM later GROUP BY p)
SELECT s.p AS PRODUCT_NUMBER, CAST(s.month // 12 AS INTEGER) AS stock_year, CAST(s.month % 12 + 1 AS INTEGER) AS stock_month, stock,
       coalesce(demand, 0) AS demand, CAST(gone // 12 AS INTEGER) AS run_out_year, CAST(gone % 12 + 1 AS INTEGER) AS run_out_month,
       greatest(coalesce(demand, 0) - stock, 0) AS shortfall
FROM stock s LEFT JOIN used u ON s.p = u.p
"""

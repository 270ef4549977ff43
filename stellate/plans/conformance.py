"""Conformance steps applied to the source tables: renames, vetting, exclusions, typing checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.functions.names import concat_full_name as add_full_name
from stellate.functions.nulls import normalize_nulls as nan_free
from stellate.functions.stamps import init_link_placeholders as add_link_placeholders
from stellate.functions.stamps import stamp_load_time as add_load_time
from stellate.operators.conform import (drop_columns_strict as drop_strict, exclude_columns as exclude,
                                        keep_vetted_columns as keep_vetted, rename_by_vocabulary as rename_vocab,
                                        rename_columns as rename_local, width_matches)
from stellate.operators.joins import lookup_join
from stellate.operators.keys import business_key_report
from stellate.operators.typed import violation_report
from stellate.plans.base import Sources
from stellate.session import new_work_path
from stellate.sources.exports import FORECAST_TYPES, INVENTORY_TYPES, infer_types, parse_stored, read_as
from stellate.sources.tables import DECLARED_SCHEMAS, EXPORT_TABLES, declared_schema, scan_report

# Load time used by the single-run examples; loads take their own as a parameter.
DEFAULT_LOAD_TIME = dt.datetime(2025, 1, 1, 0, 0, 0)


def rename_by_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product table with every vocabulary-mapped column renamed at once."""
    return rename_vocab(Sources(spark, source_dir).product)


RENAME_BY_VOCABULARY_SQL = """
SELECT PRODUCT_NUMBER AS PRODUCT_id, PRODUCT_TYPE_CODE, PRODUCT_NAME AS PRODUCT_name,
       DESCRIPTION AS PRODUCT_description, PRODUCT_IMAGE AS PRODUCT_image,
       INTRODUCTION_DATE AS PRODUCT_INTRODUCTION_DATE_date, PRODUCTION_COST AS PRODUCT_PRODUCTION_COST_money,
       MARGIN AS PRODUCT_MARGIN_percentage, LANGUAGE AS LANGUAGE_name
FROM product
"""


def rename_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales targets with the job-specific key name: Id becomes TARGET_id."""
    return rename_local(Sources(spark, source_dir).sales_target_data, {"Id": "TARGET_id"})


RENAME_COLUMNS_SQL = """
SELECT Id AS TARGET_id, SALES_STAFF_CODE, SALES_YEAR, SALES_PERIOD, RETAILER_NAME, RETAILER_CODE,
       PRODUCT_NUMBER, SALES_TARGET
FROM sales_target_data
"""


def keep_vetted_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order headers renamed by the vocabulary, keeping only vocabulary targets."""
    return keep_vetted(rename_vocab(Sources(spark, source_dir).order_header))


KEEP_VETTED_COLUMNS_SQL = """
SELECT ORDER_NUMBER AS ORDER_TABLE_id, RETAILER_NAME AS RETAILER_name, RETAILER_SITE_CODE AS RETAILER_SITE_id,
       RETAILER_CONTACT_CODE AS RETAILER_CONTACT_id, SALES_STAFF_CODE AS SALES_STAFF_id,
       SALES_BRANCH_CODE AS SALES_BRANCH_id, ORDER_DATE AS ORDER_DATE_date, ORDER_METHOD_CODE AS ORDER_METHOD_id
FROM order_header
"""


def exclude_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vetted order headers without site, branch and trial columns (absent names are ignored)."""
    vetted = keep_vetted(rename_vocab(Sources(spark, source_dir).order_header))
    return exclude(vetted, ["RETAILER_SITE_id", "SALES_BRANCH_id", "TRIAL219"])


EXCLUDE_COLUMNS_SQL = """
SELECT ORDER_NUMBER AS ORDER_TABLE_id, RETAILER_NAME AS RETAILER_name, RETAILER_CONTACT_CODE AS RETAILER_CONTACT_id,
       SALES_STAFF_CODE AS SALES_STAFF_id, ORDER_DATE AS ORDER_DATE_date, ORDER_METHOD_CODE AS ORDER_METHOD_id
FROM order_header
"""


def drop_columns_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales targets without RETAILER_NAME; fails if the column is absent."""
    return drop_strict(Sources(spark, source_dir).sales_target_data, "RETAILER_NAME")


DROP_COLUMNS_STRICT_SQL = """
SELECT Id, SALES_STAFF_CODE, SALES_YEAR, SALES_PERIOD, RETAILER_CODE, PRODUCT_NUMBER, SALES_TARGET
FROM sales_target_data
"""


def normalize_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with NaN turned into NULL in every double column."""
    return nan_free(Sources(spark, source_dir).order_details)


NORMALIZE_NULLS_SQL = """
SELECT ORDER_DETAIL_CODE, ORDER_NUMBER, PRODUCT_NUMBER, QUANTITY,
       CASE WHEN lower(CAST(UNIT_COST AS VARCHAR)) = 'nan' THEN NULL ELSE UNIT_COST END AS UNIT_COST,
       CASE WHEN lower(CAST(UNIT_PRICE AS VARCHAR)) = 'nan' THEN NULL ELSE UNIT_PRICE END AS UNIT_PRICE,
       CASE WHEN lower(CAST(UNIT_SALE_PRICE AS VARCHAR)) = 'nan' THEN NULL ELSE UNIT_SALE_PRICE END AS UNIT_SALE_PRICE
FROM order_details
"""


def concat_full_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each retailer contact's full name: first name, a space, last name."""
    contacts = add_full_name(Sources(spark, source_dir).retailer_contact)
    return contacts.select("RETAILER_CONTACT_CODE", "FULL_NAME")


CONCAT_FULL_NAME_SQL = """
SELECT RETAILER_CONTACT_CODE, FIRST_NAME || ' ' || LAST_NAME AS FULL_NAME FROM retailer_contact
"""


def stamp_load_time(spark: SparkSession, source_dir: str, load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Returned items stamped with one load time."""
    items = add_load_time(Sources(spark, source_dir).returned_item, load_time)
    return items.select("RETURN_CODE", "Timestamp")


STAMP_LOAD_TIME_SQL = """
SELECT RETURN_CODE, TIMESTAMP '2025-01-01 00:00:00' AS Timestamp FROM returned_item
"""


def init_link_placeholders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order headers with a pending (0) or absent (NULL) link per foreign key."""
    header = Sources(spark, source_dir).order_header.select(
        "ORDER_NUMBER", "EXTRACTED_AT", "SALES_STAFF_CODE", "RETAILER_CONTACT_CODE")
    return add_link_placeholders(header, ["SALES_STAFF_CODE", "RETAILER_CONTACT_CODE"])


INIT_LINK_PLACEHOLDERS_SQL = """
SELECT ORDER_NUMBER, EXTRACTED_AT, SALES_STAFF_CODE, RETAILER_CONTACT_CODE,
       CAST(CASE WHEN SALES_STAFF_CODE IS NOT NULL THEN 0 END AS BIGINT) AS SK_SALES_STAFF_CODE,
       CAST(CASE WHEN RETAILER_CONTACT_CODE IS NOT NULL THEN 0 END AS BIGINT) AS SK_RETAILER_CONTACT_CODE
FROM order_header
"""


def lookup_join_details_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order line with every header row of its order number (NULL matches NULL)."""
    src = Sources(spark, source_dir)
    return lookup_join(src.order_details, src.order_header, "ORDER_NUMBER", null_safe=True)


LOOKUP_JOIN_DETAILS_ORDERS_SQL = """
SELECT d.ORDER_NUMBER, d.ORDER_DETAIL_CODE, d.PRODUCT_NUMBER, d.QUANTITY, d.UNIT_COST, d.UNIT_PRICE,
       d.UNIT_SALE_PRICE, h.RETAILER_NAME, h.RETAILER_SITE_CODE, h.RETAILER_CONTACT_CODE, h.SALES_STAFF_CODE,
       h.SALES_BRANCH_CODE, h.ORDER_DATE, h.ORDER_METHOD_CODE, h.EXTRACTED_AT
FROM order_details d JOIN order_header h ON d.ORDER_NUMBER IS NOT DISTINCT FROM h.ORDER_NUMBER
"""


def flatten_product_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per typed product with its type name and product line."""
    src = Sources(spark, source_dir)
    product = src.product.select("PRODUCT_NUMBER", "PRODUCT_NAME", "PRODUCT_TYPE_CODE")
    flat = lookup_join(product, src.product_type, "PRODUCT_TYPE_CODE", null_safe=False)
    return flat.select("PRODUCT_NUMBER", "PRODUCT_NAME", "PRODUCT_TYPE_CODE", "PRODUCT_TYPE_EN",
                       "PRODUCT_LINE_CODE", "PRODUCT_LINE_EN")


FLATTEN_PRODUCT_HIERARCHY_SQL = """
SELECT p.PRODUCT_NUMBER, p.PRODUCT_NAME, p.PRODUCT_TYPE_CODE, t.PRODUCT_TYPE_EN, t.PRODUCT_LINE_CODE,
       t.PRODUCT_LINE_EN
FROM product p JOIN product_type t ON p.PRODUCT_TYPE_CODE = t.PRODUCT_TYPE_CODE
"""


def cast_by_suffix_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule violations per typed column of product, order_header, retailer_contact and sales_staff."""
    src = Sources(spark, source_dir)
    reports = [violation_report(keep_vetted(rename_vocab(src.table(t))), t)
               for t in ("product", "order_header", "retailer_contact", "sales_staff")]
    out = reports[0]
    for part in reports[1:]:
        out = out.unionByName(part)
    return out


def _rule_sql(source: str, source_type: str, target: str) -> tuple[str, str]:
    """(missing, broken) SQL conditions of one source column under its target's suffix rule."""
    from stellate.vocabulary import rule_for

    rule = rule_for(target)
    nan = f"lower(CAST({source} AS VARCHAR)) = 'nan'" if source_type == "double" else "false"
    missing = f"({source} IS NULL OR {nan})"
    if rule.kind in ("id", "number"):
        sql_type = "BIGINT" if rule.kind == "id" else "INTEGER"
        if source_type in ("bigint", "int"):
            broken = f"TRY_CAST({source} AS {sql_type}) IS NULL"
        else:
            broken = f"NOT ({source} = floor({source}) AND TRY_CAST({source} AS {sql_type}) IS NOT NULL)"
    elif rule.kind in ("money", "percentage"):
        sql_type = "DECIMAL(19,4)" if rule.kind == "money" else "DECIMAL(12,12)"
        broken = f"TRY_CAST(CAST({source} AS VARCHAR) AS {sql_type}) IS NULL"
    elif rule.kind == "bool":
        broken = f"{source} NOT IN (0, 1)"
    elif rule.max_length is not None:
        broken = f"length({source}) > {rule.max_length}"
    else:
        broken = "false"
    return missing, f"(NOT {missing} AND {broken})"


def _suffix_report_sql(table: str) -> str:
    from stellate.vocabulary import VOCABULARY, suffix_of

    targets = set(VOCABULARY.values())
    parts = []
    for column in DECLARED_SCHEMAS[table].split(","):
        name, source_type = column.split()
        target = VOCABULARY.get(name, name)
        if target not in targets:
            continue
        missing, broken = _rule_sql(name, source_type, target)
        parts.append(f"""SELECT '{table}' AS table_name, '{target}' AS column_name, '{suffix_of(target)}' AS suffix,
  count(*) AS rows, count(*) FILTER (WHERE {missing}) AS nulls, count(*) FILTER (WHERE {broken}) AS violations
FROM {table}""")
    return "\nUNION ALL\n".join(parts)


CAST_BY_SUFFIX_REPORT_SQL = "\nUNION ALL\n".join(
    _suffix_report_sql(t) for t in ("product", "order_header", "retailer_contact", "sales_staff"))


# Expected shape of each source table: its declared column names.
EXPECTED_WIDTHS: dict[str, int] = {
    "order_details": 7, "order_header": 9, "returned_item": 5, "sales_target_data": 8, "product": 9,
    "product_type": 4, "sales_staff": 12, "retailer_site_sales": 9, "retailer_site_crm": 9,
    "retailer_contact": 9, "inventory_levels": 4, "product_forecast": 4,
}


def check_table_width(spark: SparkSession, source_dir: str, raise_on_failure: bool = True) -> DataFrame:
    """Actual against expected width (and names) per source table; raises if any table fails."""
    rows = []
    for table, expected in EXPECTED_WIDTHS.items():
        df = spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")
        names = [f.name for f in declared_schema(table).fields]
        rows.append((table, len(df.columns), expected, width_matches(df, expected, names)))
    failed = [r for r in rows if not r[3]]
    if failed and raise_on_failure:
        table, actual, expected, _ = failed[0]
        raise ValueError(f"Table {table} has {actual} columns, expected {expected}")
    return spark.createDataFrame(rows, "table_name string, actual_width int, expected_width int, ok boolean")


def _width_sql(table: str, expected: int) -> str:
    names = ",".join(f.name for f in declared_schema(table).fields)
    return f"""SELECT '{table}' AS table_name, CAST(count(*) AS INTEGER) AS actual_width,
  CAST({expected} AS INTEGER) AS expected_width,
  count(*) = {expected} AND string_agg(column_name, ',' ORDER BY ordinal_position) = '{names}' AS ok
FROM information_schema.columns WHERE table_name = '{table}'"""


CHECK_TABLE_WIDTH_SQL = "\nUNION ALL\n".join(_width_sql(t, w) for t, w in EXPECTED_WIDTHS.items())


# Business key of each table that has one; the text exports compare after trimming and tokens.
BUSINESS_KEYS: dict[str, str] = {
    "order_details": "ORDER_DETAIL_CODE", "order_header": "ORDER_NUMBER", "returned_item": "RETURN_CODE",
    "sales_target_data": "Id", "product": "PRODUCT_NUMBER", "sales_staff": "SALES_STAFF_CODE",
    "retailer_contact": "RETAILER_CONTACT_CODE", "inventory_levels": "PRODUCT_NUMBER",
    "product_forecast": "PRODUCT_NUMBER",
}


def check_business_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and repeated business keys per table; a table passes when no key is NULL."""
    src = Sources(spark, source_dir)
    parts = [business_key_report(src.table(t), k, t, text_tokens=t in ("inventory_levels", "product_forecast"))
             for t, k in BUSINESS_KEYS.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _key_sql(table: str, key: str, text: bool) -> str:
    value = (f"CASE WHEN trim({key}) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', "
             f"'#N/A') THEN NULL ELSE trim({key}) END") if text else key
    return f"""SELECT '{table}' AS table_name, '{key}' AS key_column,
  CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_keys,
  CAST(count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS BIGINT) AS repeated_keys,
  coalesce(sum(n) FILTER (WHERE k IS NULL), 0) = 0 AS passes
FROM (SELECT {value} AS k, count(*) AS n FROM {table} GROUP BY 1)"""


CHECK_BUSINESS_KEY_SQL = "\nUNION ALL\n".join(
    _key_sql(t, k, t in ("inventory_levels", "product_forecast")) for t, k in BUSINESS_KEYS.items())


def scan_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and columns read from each operational table, read whole with its declared schema."""
    return scan_report(spark, source_dir)


SCAN_SOURCE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST({len(DECLARED_SCHEMAS[t].split(','))} AS INTEGER) AS columns FROM {t}"
    for t in ("order_details", "order_header", "returned_item", "sales_target_data", "product", "product_type",
              "sales_staff", "retailer_site_sales", "retailer_site_crm", "retailer_contact"))


def read_inventory_csv(spark: SparkSession, source_dir: str, quarantine: str | None = None) -> DataFrame:
    """The inventory export parsed with missing-value tokens; unreadable lines are quarantined."""
    parsed = parse_stored(Sources(spark, source_dir).inventory_levels, INVENTORY_TYPES,
                          quarantine or new_work_path(spark, "quarantine/inventory_levels"))
    return parsed.select("INVENTORY_YEAR", "INVENTORY_MONTH", "PRODUCT_NUMBER", "INVENTORY_COUNT")


def read_forecast_csv(spark: SparkSession, source_dir: str, quarantine: str | None = None) -> DataFrame:
    """The forecast export parsed with missing-value tokens; unreadable lines are quarantined."""
    parsed = parse_stored(Sources(spark, source_dir).product_forecast, FORECAST_TYPES,
                          quarantine or new_work_path(spark, "quarantine/product_forecast"))
    return parsed.select("PRODUCT_NUMBER", "YEAR", "MONTH", "EXPECTED_VOLUME")


def infer_export_types(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The type that each column of both exports needs, judged by all rows; both are written with these types."""
    target, found = target or new_work_path(spark, "exports"), []
    for table in EXPORT_TABLES:
        export = Sources(spark, source_dir).table(table)
        columns = infer_types(export).collect()  # a row for each column
        read_as(export, {c.column_name: c.data_type for c in columns}).write.parquet(f"{target}/{table}")
        found += [(table, *c) for c in columns]
    return spark.createDataFrame(found, "table_name string, column_name string, data_type string, missing bigint, whole bigint, "
                                        "other_numbers bigint, other_text bigint")


def _field_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR trim({c}) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', "
            f"'None', '<NA>', '#N/A') THEN NULL ELSE TRY_CAST(trim({c}) AS DOUBLE) END")


def _export_read_sql(table: str, types: dict[str, str]) -> str:
    parsed = ", ".join(f"{_field_sql(c)} AS {c}" for c in types)
    bad = " OR ".join(
        f"({_field_sql(c)} IS NULL AND NOT ({c} IS NULL OR trim({c}) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', "
        f"'NULL', 'null', 'None', '<NA>', '#N/A')))" for c in types)
    whole = " OR ".join(f"({c} IS NOT NULL AND {c} <> floor({c}))" for c, t in types.items() if t != "double")
    cols = ", ".join(f"CAST({c} AS {t.upper()}) AS {c}" for c, t in types.items())
    return f"""SELECT {cols} FROM (
  SELECT {parsed}, ({bad}) AS unreadable FROM {table})
WHERE NOT unreadable AND NOT ({whole})"""


READ_INVENTORY_CSV_SQL = _export_read_sql("inventory_levels", INVENTORY_TYPES)
READ_FORECAST_CSV_SQL = _export_read_sql("product_forecast", FORECAST_TYPES)

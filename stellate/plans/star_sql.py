"""DuckDB SQL that states what each star table built from the operational sources holds.

Each statement re-states one table's rules in plain SQL: suffix typing (money rounded
half-up from the decimal text, whole numbers only, length caps), rule breakers left
out, keys numbered by all business columns (NULLs last), and links to the highest
parent key. The load time is the jobs' fixed example time.
"""

from __future__ import annotations

LOAD_TIME_SQL = "TIMESTAMP '2025-01-01 00:00:00'"
TOKENS = "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A')"


def _is_nan(x: str) -> str:
    return f"lower(CAST({x} AS VARCHAR)) = 'nan'"


def _decimal(x: str, target: str) -> str:
    return f"CASE WHEN {x} IS NULL OR {_is_nan(x)} THEN NULL ELSE TRY_CAST(CAST({x} AS VARCHAR) AS {target}) END"


def _decimal_ok(x: str, target: str) -> str:
    return f"({x} IS NULL OR {_is_nan(x)} OR {_decimal(x, target)} IS NOT NULL)"


def _text_num(x: str) -> str:
    return f"CASE WHEN {x} IS NULL OR trim({x}) IN {TOKENS} THEN NULL ELSE TRY_CAST(trim({x}) AS DOUBLE) END"


def _text_missing(x: str) -> str:
    return f"({x} IS NULL OR trim({x}) IN {TOKENS})"


def _text_whole(x: str, target: str) -> str:
    n = _text_num(x)
    return f"CASE WHEN {n} = floor({n}) THEN TRY_CAST({n} AS {target}) END"


def _text_whole_ok(x: str, target: str) -> str:
    return f"({_text_missing(x)} OR {_text_whole(x, target)} IS NOT NULL)"


def _short(x: str, n: int) -> str:
    return f"({x} IS NULL OR length({x}) <= {n})"


def _keyed(select: str, where: str, order: list[str], key: str) -> str:
    cols = ", ".join(f"{c} ASC NULLS LAST" for c in order)
    return (f"SELECT CAST(row_number() OVER (ORDER BY {cols}) AS BIGINT) AS {key}, {LOAD_TIME_SQL} AS Timestamp, "
            f"{', '.join(order)} FROM ({select}) WHERE {where}")


_PRODUCT_COLS = ["PRODUCT_id", "PRODUCT_name", "PRODUCT_description", "PRODUCT_image",
                 "PRODUCT_INTRODUCTION_DATE_date", "PRODUCT_PRODUCTION_COST_money", "PRODUCT_MARGIN_percentage",
                 "LANGUAGE_name", "PRODUCT_LINE_id", "PRODUCT_LINE_name"]

_PRODUCT_KEYED = _keyed(
    f"""SELECT p.PRODUCT_NUMBER AS PRODUCT_id, p.PRODUCT_NAME AS PRODUCT_name, p.DESCRIPTION AS PRODUCT_description,
       p.PRODUCT_IMAGE AS PRODUCT_image, p.INTRODUCTION_DATE AS PRODUCT_INTRODUCTION_DATE_date,
       {_decimal('p.PRODUCTION_COST', 'DECIMAL(19,4)')} AS PRODUCT_PRODUCTION_COST_money,
       {_decimal('p.MARGIN', 'DECIMAL(12,12)')} AS PRODUCT_MARGIN_percentage,
       p.LANGUAGE AS LANGUAGE_name, t.PRODUCT_LINE_CODE AS PRODUCT_LINE_id, t.PRODUCT_LINE_EN AS PRODUCT_LINE_name,
       {_decimal_ok('p.PRODUCTION_COST', 'DECIMAL(19,4)')} AND {_decimal_ok('p.MARGIN', 'DECIMAL(12,12)')}
         AND {_short('p.PRODUCT_NAME', 80)} AND {_short('p.PRODUCT_IMAGE', 60)}
         AND {_short('p.INTRODUCTION_DATE', 30)} AND {_short('p.LANGUAGE', 80)} AND {_short('t.PRODUCT_LINE_EN', 80)}
         AS ok
FROM product p JOIN product_type t ON p.PRODUCT_TYPE_CODE = t.PRODUCT_TYPE_CODE""",
    "ok", _PRODUCT_COLS, "SK_PRODUCT_id")

DIM_PRODUCT_SQL = _PRODUCT_KEYED

_PRODUCT_LINK = f"product_keys AS (SELECT PRODUCT_id AS k, max(SK_PRODUCT_id) AS sk FROM ({_PRODUCT_KEYED}) GROUP BY 1)"

_DETAIL_COLS = ["ORDER_DETAIL_id", "ORDER_TABLE_id", "PRODUCT_id", "QUANTITY_number", "UNIT_COST_money",
                "UNIT_PRICE_money", "UNIT_SALE_PRICE_money"]

FACT_ORDER_DETAILS_SQL = f"""WITH {_PRODUCT_LINK},
details AS ({_keyed(f'''SELECT ORDER_DETAIL_CODE AS ORDER_DETAIL_id, ORDER_NUMBER AS ORDER_TABLE_id,
       PRODUCT_NUMBER AS PRODUCT_id, TRY_CAST(QUANTITY AS INTEGER) AS QUANTITY_number,
       {_decimal('UNIT_COST', 'DECIMAL(19,4)')} AS UNIT_COST_money,
       {_decimal('UNIT_PRICE', 'DECIMAL(19,4)')} AS UNIT_PRICE_money,
       {_decimal('UNIT_SALE_PRICE', 'DECIMAL(19,4)')} AS UNIT_SALE_PRICE_money,
       (QUANTITY IS NULL OR TRY_CAST(QUANTITY AS INTEGER) IS NOT NULL)
         AND {_decimal_ok('UNIT_COST', 'DECIMAL(19,4)')} AND {_decimal_ok('UNIT_PRICE', 'DECIMAL(19,4)')}
         AND {_decimal_ok('UNIT_SALE_PRICE', 'DECIMAL(19,4)')} AS ok
FROM order_details''', 'ok', _DETAIL_COLS, 'SK_ORDER_DETAIL_id')})
SELECT d.*, CAST(CASE WHEN d.PRODUCT_id IS NOT NULL THEN coalesce(p.sk, 0) END AS BIGINT) AS SK_PRODUCT_id
FROM details d LEFT JOIN product_keys p ON d.PRODUCT_id = p.k
"""

FACT_RETURNS_SQL = _keyed(
    """SELECT RETURN_CODE AS RETURNS_id, RETURN_DATE AS RETURN_DATE_date, ORDER_DETAIL_CODE AS ORDER_DETAIL_id,
       RETURN_REASON_CODE AS RETURN_REASON_id, TRY_CAST(RETURN_QUANTITY AS INTEGER) AS RETURN_QUANTITY_number,
       (RETURN_QUANTITY IS NULL OR TRY_CAST(RETURN_QUANTITY AS INTEGER) IS NOT NULL)
         AND (RETURN_DATE IS NULL OR length(RETURN_DATE) <= 30) AS ok
FROM returned_item""", "ok",
    ["RETURNS_id", "RETURN_DATE_date", "ORDER_DETAIL_id", "RETURN_REASON_id", "RETURN_QUANTITY_number"],
    "SK_RETURNS_id")

FACT_INVENTORY_LEVEL_SQL = _keyed(
    f"""SELECT {_text_whole('PRODUCT_NUMBER', 'BIGINT')} AS PRODUCT_id,
       {_text_whole('INVENTORY_YEAR', 'INTEGER')} AS INVENTORY_YEAR_number,
       {_text_whole('INVENTORY_MONTH', 'INTEGER')} AS INVENTORY_MONTH_number,
       {_text_whole('INVENTORY_COUNT', 'INTEGER')} AS INVENTORY_COUNT_number,
       {_text_whole('PRODUCT_NUMBER', 'BIGINT')} IS NOT NULL AND {_text_whole_ok('INVENTORY_YEAR', 'INTEGER')}
         AND {_text_whole_ok('INVENTORY_MONTH', 'INTEGER')} AND {_text_whole_ok('INVENTORY_COUNT', 'INTEGER')} AS ok
FROM inventory_levels""", "ok",
    ["PRODUCT_id", "INVENTORY_YEAR_number", "INVENTORY_MONTH_number", "INVENTORY_COUNT_number"],
    "SK_Inventory_Level")

FACT_SALES_FORECAST_SQL = f"""WITH {_PRODUCT_LINK},
forecast AS ({_keyed(f'''SELECT {_text_whole('PRODUCT_NUMBER', 'BIGINT')} AS PRODUCT_id,
       {_text_whole('YEAR', 'INTEGER')} AS YEAR_number, {_text_whole('MONTH', 'INTEGER')} AS MONTH_number,
       {_text_whole('EXPECTED_VOLUME', 'INTEGER')} AS EXPECTED_VOLUME_number,
       {_text_whole('PRODUCT_NUMBER', 'BIGINT')} IS NOT NULL AND {_text_whole_ok('YEAR', 'INTEGER')}
         AND {_text_whole_ok('MONTH', 'INTEGER')} AND {_text_whole_ok('EXPECTED_VOLUME', 'INTEGER')} AS ok
FROM product_forecast''', 'ok', ['PRODUCT_id', 'YEAR_number', 'MONTH_number', 'EXPECTED_VOLUME_number'],
                       'SK_Sales_Forecast')})
SELECT f.*, CAST(CASE WHEN f.PRODUCT_id IS NOT NULL THEN coalesce(p.sk, 0) END AS BIGINT) AS SK_PRODUCT_id
FROM forecast f LEFT JOIN product_keys p ON f.PRODUCT_id = p.k
"""

DIM_RETAILER_SQL = _keyed(
    """SELECT f.RETAILER_CODE AS RETAILER_id, CAST(n.n_nationkey AS BIGINT) AS COUNTRY_id, n.n_name AS COUNTRY_name,
       CAST(n.n_regionkey AS BIGINT) AS SALES_TERRITORY_id, r.r_name AS TERRITORY_name,
       (n.n_name IS NULL OR length(n.n_name) <= 80) AND (r.r_name IS NULL OR length(r.r_name) <= 80) AS ok
FROM (SELECT RETAILER_CODE, arg_min(COUNTRY_CODE, RETAILER_SITE_CODE)
               FILTER (WHERE COUNTRY_CODE IN (SELECT n_nationkey FROM nation)) AS COUNTRY_CODE
      FROM (SELECT coalesce(s.RETAILER_SITE_CODE, c.RETAILER_SITE_CODE) AS RETAILER_SITE_CODE,
                   coalesce(s.RETAILER_CODE, c.RETAILER_CODE) AS RETAILER_CODE,
                   coalesce(s.COUNTRY_CODE, c.COUNTRY_CODE) AS COUNTRY_CODE
            FROM retailer_site_sales s FULL JOIN retailer_site_crm c ON s.RETAILER_SITE_CODE = c.RETAILER_SITE_CODE)
      WHERE RETAILER_CODE IS NOT NULL GROUP BY 1) f
LEFT JOIN nation n ON f.COUNTRY_CODE = n.n_nationkey LEFT JOIN region r ON n.n_regionkey = r.r_regionkey""",
    "ok", ["RETAILER_id", "COUNTRY_id", "COUNTRY_name", "SALES_TERRITORY_id", "TERRITORY_name"], "SK_RETAILER_id")

_FULL_RETAILER = {
    "RETAILER_id": "r.RETAILER_CODE", "RETAILER_MR_id": "r.RETAILER_CODEMR", "COMPANY_name": "r.COMPANY_NAME",
    "RETAILER_TYPE_id": "r.RETAILER_TYPE_CODE", "RETAILER_name": "h.RETAILER_NAME", "ADDRESS1_address": "h.ADDRESS1",
    "ADDRESS2_address": "h.ADDRESS2", "CITY_name": "h.CITY", "REGION_name": "h.REGION", "POSTAL_ZONE_code": "h.POSTAL_ZONE",
    "COUNTRY_id": "h.COUNTRY_CODE", "PHONE_phone": "h.PHONE", "FAX_phone": "h.FAX",
    "SEGMENT_code": "CAST(h.SEGMENT_CODE AS VARCHAR)", "RETAILER_TYPE_name": "t.NAME", "SEGMENT_LANGUAGE_code": "s.LANGUAGE",
    "COUNTRY_name": "c.NAME", "COUNTRY_LANGUAGE_code": "c.LANGUAGE", "CURRENCY_name": "c.CURRENCY_NAME",
    "FLAG_image": "c.FLAG_IMAGE", "SALES_TERRITORY_id": "c.SALES_TERRITORY_CODE", "TERRITORY_name": "y.NAME"}
_CAPS = {"name": 80, "address": 80, "image": 60, "code": 40, "phone": 30}


def _list(name: str) -> str:
    return f"(SELECT DISTINCT * FROM code_list WHERE LIST = '{name}')"


LOAD_RETAILER_DIMENSION_SQL = _keyed(
    "SELECT " + ", ".join(f"{source} AS {name}" for name, source in _FULL_RETAILER.items()) + ", "
    + " AND ".join(_short(source, _CAPS[name.rsplit("_", 1)[1]]) for name, source in _FULL_RETAILER.items()
                   if name.rsplit("_", 1)[1] in _CAPS) + f""" AS ok
FROM retailer r JOIN (SELECT DISTINCT * FROM retailer_headquarters) h ON r.RETAILER_CODEMR = h.RETAILER_CODEMR
JOIN {_list('retailer_type')} t ON r.RETAILER_TYPE_CODE = t.CODE JOIN {_list('retailer_segment')} s ON h.SEGMENT_CODE = s.CODE
JOIN {_list('country')} c ON h.COUNTRY_CODE = c.CODE JOIN {_list('sales_territory')} y ON c.SALES_TERRITORY_CODE = y.CODE""",
    "ok", list(_FULL_RETAILER), "SK_RETAILER_id")

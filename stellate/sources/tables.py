"""The operational source tables, their declared schemas, and schema-checked reads.

Tables are Parquet folders or files named ``<table>.parquet`` under a source folder.
A read compares the file schema with the declaration and fails, naming the table
and column, on a missing or retyped column; extra columns are read as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

# Declared columns of each source table, as "NAME type" in source order.
DECLARED_SCHEMAS: dict[str, str] = {
    "order_details": "ORDER_DETAIL_CODE bigint, ORDER_NUMBER bigint, PRODUCT_NUMBER bigint, QUANTITY bigint, "
                     "UNIT_COST double, UNIT_PRICE double, UNIT_SALE_PRICE double",
    "order_header": "ORDER_NUMBER bigint, RETAILER_NAME string, RETAILER_SITE_CODE bigint, "
                    "RETAILER_CONTACT_CODE bigint, SALES_STAFF_CODE bigint, SALES_BRANCH_CODE bigint, "
                    "ORDER_DATE string, ORDER_METHOD_CODE bigint, EXTRACTED_AT timestamp_ntz",
    "returned_item": "RETURN_CODE bigint, RETURN_DATE string, ORDER_DETAIL_CODE bigint, "
                     "RETURN_REASON_CODE bigint, RETURN_QUANTITY bigint",
    "sales_target_data": "Id bigint, SALES_STAFF_CODE bigint, SALES_YEAR bigint, SALES_PERIOD bigint, "
                         "RETAILER_NAME string, RETAILER_CODE bigint, PRODUCT_NUMBER bigint, SALES_TARGET double",
    "product": "PRODUCT_NUMBER bigint, PRODUCT_TYPE_CODE bigint, PRODUCT_NAME string, DESCRIPTION string, "
               "PRODUCT_IMAGE string, INTRODUCTION_DATE string, PRODUCTION_COST double, MARGIN double, "
               "LANGUAGE string",
    "product_type": "PRODUCT_TYPE_CODE bigint, PRODUCT_LINE_CODE bigint, PRODUCT_TYPE_EN string, "
                    "PRODUCT_LINE_EN string",
    "sales_staff": "SALES_STAFF_CODE bigint, FIRST_NAME string, LAST_NAME string, POSITION_EN string, "
                   "WORK_PHONE string, EXTENSION bigint, FAX string, EMAIL string, DATE_HIRED string, "
                   "SALES_BRANCH_CODE bigint, MANAGER_CODE bigint, EXTRACTED_AT timestamp_ntz",
    "retailer_site_sales": "RETAILER_SITE_CODE bigint, RETAILER_CODE bigint, ADDRESS1 string, ADDRESS2 string, "
                           "CITY string, REGION string, POSTAL_ZONE string, COUNTRY_CODE bigint, "
                           "ACTIVE_INDICATOR bigint",
    "retailer_site_crm": "RETAILER_SITE_CODE bigint, RETAILER_CODE bigint, ADDRESS1 string, ADDRESS2 string, "
                         "CITY string, REGION string, POSTAL_ZONE string, COUNTRY_CODE bigint, "
                         "ACTIVE_INDICATOR bigint",
    "retailer_contact": "RETAILER_CONTACT_CODE bigint, RETAILER_SITE_CODE bigint, FIRST_NAME string, "
                        "LAST_NAME string, JOB_POSITION_EN string, EXTENSION bigint, FAX string, E_MAIL string, "
                        "GENDER string",
    "inventory_levels": "INVENTORY_YEAR string, INVENTORY_MONTH string, PRODUCT_NUMBER string, "
                        "INVENTORY_COUNT string",
    "product_forecast": "PRODUCT_NUMBER string, YEAR string, MONTH string, EXPECTED_VOLUME string",
    "retailer": "RETAILER_CODE bigint, RETAILER_CODEMR bigint, COMPANY_NAME string, RETAILER_TYPE_CODE bigint",
    "retailer_headquarters": "RETAILER_CODEMR bigint, RETAILER_NAME string, ADDRESS1 string, ADDRESS2 string, "
                             "CITY string, REGION string, POSTAL_ZONE string, COUNTRY_CODE bigint, PHONE string, "
                             "FAX string, SEGMENT_CODE bigint",
    "code_list": "LIST string, CODE bigint, NAME string, LANGUAGE string, CURRENCY_NAME string, FLAG_IMAGE string, "
                 "SALES_TERRITORY_CODE bigint",
    "staff_record": "YEAR bigint, SALES_STAFF_CODE bigint, LIST string, CODE bigint",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "region": "r_regionkey int, r_name string",
}

OPERATIONAL_TABLES: tuple[str, ...] = (
    "order_details", "order_header", "returned_item", "sales_target_data", "product", "product_type",
    "sales_staff", "retailer_site_sales", "retailer_site_crm", "retailer_contact",
)
EXPORT_TABLES: tuple[str, ...] = ("inventory_levels", "product_forecast")


class SchemaMismatch(ValueError):
    """A source table whose columns differ from the declaration."""


_TYPES = {"bigint": LongType(), "int": IntegerType(), "string": StringType(), "double": DoubleType(),
          "timestamp_ntz": TimestampNTZType()}


def declared_schema(table: str) -> StructType:
    """The declared columns of ``table`` as a nullable StructType."""
    fields = []
    for part in DECLARED_SCHEMAS[table].split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def check_schema(df: DataFrame, table: str) -> DataFrame:
    """Fails on a missing or retyped declared column; declared columns first, extras after."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    for field in declared_schema(table).fields:
        if field.name not in actual:
            raise SchemaMismatch(f"{table}: declared column {field.name} is missing")
        if actual[field.name] != field.dataType:
            raise SchemaMismatch(f"{table}: column {field.name} is {actual[field.name].simpleString()}, "
                                 f"declared {field.dataType.simpleString()}")
    declared = [f.name for f in declared_schema(table).fields]
    extras = [c for c in df.columns if c not in declared]
    return df.select(*[F.col(f"`{c}`") for c in declared + extras])


def read_table(spark: SparkSession, source_dir: str, table: str, check: bool = True) -> DataFrame:
    """Reads one source table; with ``check`` the declared schema is enforced."""
    df = spark.read.parquet(table_path(source_dir, table))
    return check_schema(df, table) if check and table in DECLARED_SCHEMAS else df


def scan_report(spark: SparkSession, source_dir: str, tables=OPERATIONAL_TABLES) -> DataFrame:
    """One row per table read whole: rows read and columns read (extras included).

    A hash over all columns makes Spark read every value, so that damaged data fails the scan.
    """
    rows = []
    for table in tables:
        df = read_table(spark, source_dir, table)
        read = F.col("content").isNotNull() | (F.col("rows") == 0)
        rows.append(df.agg(F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64(*df.columns)).alias("content")).select(
            F.lit(table).alias("table_name"), F.when(read, F.col("rows")).alias("rows"),
            F.lit(len(df.columns)).cast("int").alias("columns")))
    out = rows[0]
    for part in rows[1:]:
        out = out.unionByName(part)
    return out

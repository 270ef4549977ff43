"""The warehouse vocabulary and the type each column-name suffix stands for.

The vocabulary maps a source column name to its typed warehouse name; its values
are also the allow-list of columns a stored table may carry. The text after a
name's last underscore (case-sensitive) selects the stored type.
"""

from __future__ import annotations

from dataclasses import dataclass

# Source column name -> warehouse column name (78 entries; EMAIL and E_MAIL share a target).
VOCABULARY: dict[str, str] = {
    "ACTIVE_INDICATOR": "ACTIVE_INDICATOR_bool",
    "ADDRESS1": "ADDRESS1_address",
    "ADDRESS2": "ADDRESS2_address",
    "CITY": "CITY_name",
    "COMPANY_NAME": "COMPANY_name",
    "COUNTRY_CODE": "COUNTRY_id",
    "COUNTRY_EN": "COUNTRY_name",
    "COUNTRY_LANGUAGE_code": "COUNTRY_LANGUAGE_code",
    "COURSE_CODE": "COURSE_id",
    "COURSE_DESCRIPTION": "COURSE_description",
    "CURRENCY_NAME": "CURRENCY_name",
    "DATE_HIRED": "DATE_HIRED_date",
    "DESCRIPTION": "PRODUCT_description",
    "EMAIL": "EMAIL_address",
    "EXPECTED_VOLUME": "EXPECTED_VOLUME_number",
    "EXTENSION": "EXTENSION_number",
    "E_MAIL": "EMAIL_address",
    "FAX": "FAX_phone",
    "FIRST_NAME": "FIRST_NAME_name",
    "FLAG_IMAGE": "FLAG_image",
    "FULL_NAME": "FULL_NAME_name",
    "GENDER": "GENDER_char",
    "INTRODUCTION_DATE": "PRODUCT_INTRODUCTION_DATE_date",
    "INVENTORY_COUNT": "INVENTORY_COUNT_number",
    "INVENTORY_MONTH": "INVENTORY_MONTH_number",
    "INVENTORY_YEAR": "INVENTORY_YEAR_number",
    "JOB_POSITION_EN": "JOB_POSITION_name",
    "LANGUAGE": "LANGUAGE_name",
    "LAST_NAME": "LAST_NAME_name",
    "MANAGER_CODE": "MANAGER_id",
    "MARGIN": "PRODUCT_MARGIN_percentage",
    "MONTH": "MONTH_number",
    "ORDER_DATE": "ORDER_DATE_date",
    "ORDER_DETAIL_CODE": "ORDER_DETAIL_id",
    "ORDER_METHOD_CODE": "ORDER_METHOD_id",
    "ORDER_METHOD_EN": "ORDER_METHOD_name",
    "ORDER_NUMBER": "ORDER_TABLE_id",
    "PHONE": "PHONE_phone",
    "POSITION_EN": "POSITION_name",
    "POSTAL_ZONE": "POSTAL_ZONE_code",
    "PRODUCTION_COST": "PRODUCT_PRODUCTION_COST_money",
    "PRODUCT_IMAGE": "PRODUCT_image",
    "PRODUCT_LINE_CODE": "PRODUCT_LINE_id",
    "PRODUCT_LINE_EN": "PRODUCT_LINE_name",
    "PRODUCT_NAME": "PRODUCT_name",
    "PRODUCT_NUMBER": "PRODUCT_id",
    "QUANTITY": "QUANTITY_number",
    "REGION": "REGION_name",
    "RETAILER_CODE": "RETAILER_id",
    "RETAILER_CODEMR": "RETAILER_MR_id",
    "RETAILER_CONTACT_CODE": "RETAILER_CONTACT_id",
    "RETAILER_NAME": "RETAILER_name",
    "RETAILER_SITE_CODE": "RETAILER_SITE_id",
    "RETAILER_TYPE_CODE": "RETAILER_TYPE_id",
    "RETAILER_TYPE_EN": "RETAILER_TYPE_name",
    "RETURN_CODE": "RETURNS_id",
    "RETURN_DATE": "RETURN_DATE_date",
    "RETURN_DESCRIPTION_EN": "RETURN_REASON_description",
    "RETURN_QUANTITY": "RETURN_QUANTITY_number",
    "RETURN_REASON_CODE": "RETURN_REASON_id",
    "SALES_BRANCH_CODE": "SALES_BRANCH_id",
    "SALES_PERIOD": "SALES_PERIOD_number",
    "SALES_STAFF_CODE": "SALES_STAFF_id",
    "SALES_TARGET": "SALES_TARGET_number",
    "SALES_TERRITORY_CODE": "SALES_TERRITORY_id",
    "SALES_YEAR": "SALES_YEAR_number",
    "SATISFACTION_TYPE_CODE": "SATISFACTION_TYPE_id",
    "SATISFACTION_TYPE_DESCRIPTION": "SATISFACTION_TYPE_description",
    "SEGMENT_CODE": "SEGMENT_code",
    "SEGMENT_LANGUAGE_code": "SEGMENT_LANGUAGE_code",
    "TARGET_id": "TARGET_id",
    "TERRITORY_NAME_EN": "TERRITORY_name",
    "TRAINING_id": "TRAINING_id",
    "UNIT_COST": "UNIT_COST_money",
    "UNIT_PRICE": "UNIT_PRICE_money",
    "UNIT_SALE_PRICE": "UNIT_SALE_PRICE_money",
    "WORK_PHONE": "WORK_PHONE_phone",
    "YEAR": "YEAR_number",
}


@dataclass(frozen=True)
class SuffixRule:
    """What a column-name suffix demands of its values."""

    kind: str                  # "id", "number", "money", "percentage", "bool" or "text"
    spark_type: str            # the stored Spark SQL type
    max_length: int | None = None


# Suffix -> stored type and rule (lengths in Unicode characters).
SUFFIX_RULES: dict[str, SuffixRule] = {
    "name": SuffixRule("text", "string", 80),
    "image": SuffixRule("text", "string", 60),
    "id": SuffixRule("id", "bigint"),
    "description": SuffixRule("text", "string"),
    "money": SuffixRule("money", "decimal(19,4)"),
    "percentage": SuffixRule("percentage", "decimal(12,12)"),
    "date": SuffixRule("text", "string", 30),
    "code": SuffixRule("text", "string", 40),
    "char": SuffixRule("text", "string", 1),
    "number": SuffixRule("number", "int"),
    "phone": SuffixRule("text", "string", 30),
    "address": SuffixRule("text", "string", 80),
    "bool": SuffixRule("bool", "boolean"),
}


class SuffixError(ValueError):
    """A column name that carries no known type suffix."""


def suffix_of(column: str) -> str:
    """The type suffix of a warehouse column name; raises SuffixError when there is none."""
    if "_" not in column:
        raise SuffixError(f"column {column!r} has no type suffix")
    suffix = column.rsplit("_", 1)[1]
    if suffix not in SUFFIX_RULES:
        raise SuffixError(f"column {column!r} has unknown type suffix {suffix!r}")
    return suffix


def rule_for(column: str) -> SuffixRule:
    return SUFFIX_RULES[suffix_of(column)]

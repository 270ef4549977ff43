"""Every query that has DuckDB SQL of its own, compared with it at scale 0.01 and on the odd-rows copy."""

import pytest

from stellate.plans import conformance, entry, insights, linking, reports, retail, sales, staff, star_sql, streams
from tests.sql_check import assert_same

CASES = {
    "order_contact_territory": (entry.order_contact_territory, entry.ORDER_CONTACT_TERRITORY_SQL),
    "monthly_product_sales": (sales.monthly_product_sales, sales.MONTHLY_PRODUCT_SALES_SQL),
    "margin_by_product_line": (sales.margin_by_product_line, sales.MARGIN_BY_PRODUCT_LINE_SQL),
    "top_products_by_revenue": (sales.top_products_by_revenue, sales.TOP_PRODUCTS_BY_REVENUE_SQL),
    "staff_revenue_rank": (sales.staff_revenue_rank, sales.STAFF_REVENUE_RANK_SQL),
    "revenue_by_territory": (sales.revenue_by_territory, sales.REVENUE_BY_TERRITORY_SQL),
    "target_attainment": (sales.target_attainment, sales.TARGET_ATTAINMENT_SQL),
    "forecast_vs_actual": (sales.forecast_vs_actual, sales.FORECAST_VS_ACTUAL_SQL),
    "inventory_cover": (sales.inventory_cover, sales.INVENTORY_COVER_SQL),
    "return_rate_by_product_type": (sales.return_rate_by_product_type, sales.RETURN_RATE_BY_PRODUCT_TYPE_SQL),
    "order_method_mix": (sales.order_method_mix, sales.ORDER_METHOD_MIX_SQL),
    "approx_top_products": (sales.approx_top_products, sales.APPROX_TOP_PRODUCTS_SQL),
    "rename_by_vocabulary": (conformance.rename_by_vocabulary, conformance.RENAME_BY_VOCABULARY_SQL),
    "rename_columns": (conformance.rename_columns, conformance.RENAME_COLUMNS_SQL),
    "keep_vetted_columns": (conformance.keep_vetted_columns, conformance.KEEP_VETTED_COLUMNS_SQL),
    "exclude_columns": (conformance.exclude_columns, conformance.EXCLUDE_COLUMNS_SQL),
    "drop_columns_strict": (conformance.drop_columns_strict, conformance.DROP_COLUMNS_STRICT_SQL),
    "normalize_nulls": (conformance.normalize_nulls, conformance.NORMALIZE_NULLS_SQL),
    "concat_full_name": (conformance.concat_full_name, conformance.CONCAT_FULL_NAME_SQL),
    "stamp_load_time": (conformance.stamp_load_time, conformance.STAMP_LOAD_TIME_SQL),
    "init_link_placeholders": (conformance.init_link_placeholders, conformance.INIT_LINK_PLACEHOLDERS_SQL),
    "lookup_join_details_orders": (conformance.lookup_join_details_orders, conformance.LOOKUP_JOIN_DETAILS_ORDERS_SQL),
    "flatten_product_hierarchy": (conformance.flatten_product_hierarchy, conformance.FLATTEN_PRODUCT_HIERARCHY_SQL),
    "check_business_key": (conformance.check_business_key, conformance.CHECK_BUSINESS_KEY_SQL),
    "scan_source_tables": (conformance.scan_source_tables, conformance.SCAN_SOURCE_TABLES_SQL),
    "read_inventory_csv": (conformance.read_inventory_csv, conformance.READ_INVENTORY_CSV_SQL),
    "read_forecast_csv": (conformance.read_forecast_csv, conformance.READ_FORECAST_CSV_SQL),
    "dedupe_order_details": (reports.dedupe_order_details, reports.DEDUPE_ORDER_DETAILS_SQL),
    "dedupe_order_versions": (reports.dedupe_order_versions, reports.DEDUPE_ORDER_VERSIONS_SQL),
    "latest_staff_version": (reports.latest_staff_version, reports.LATEST_STAFF_VERSION_SQL),
    "staff_version_history": (reports.staff_version_history, reports.STAFF_VERSION_HISTORY_SQL),
    "late_orders_report": (reports.late_orders_report, reports.LATE_ORDERS_REPORT_SQL),
    "return_reasons_by_month": (reports.return_reasons_by_month, reports.RETURN_REASONS_BY_MONTH_SQL),
    "pricing_anomalies": (reports.pricing_anomalies, reports.PRICING_ANOMALIES_SQL),
    "referential_integrity_report": (reports.referential_integrity_report, reports.REFERENTIAL_INTEGRITY_REPORT_SQL),
    "site_copy_coverage": (reports.site_copy_coverage, reports.SITE_COPY_COVERAGE_SQL),
    "assign_surrogate_keys": (linking.assign_surrogate_keys, linking.ASSIGN_SURROGATE_KEYS_SQL),
    "link_order_details_product": (linking.link_order_details_product, linking.LINK_ORDER_DETAILS_PRODUCT_SQL),
    "link_orders_many": (linking.link_orders_many, linking.LINK_ORDERS_MANY_SQL),
    "link_staff_manager": (linking.link_staff_manager, linking.LINK_STAFF_MANAGER_SQL),
    "reconcile_retailer_sites": (linking.reconcile_retailer_sites, linking.RECONCILE_RETAILER_SITES_SQL),
    "upsert_order_stream": (streams.upsert_orders, streams.UPSERT_ORDER_STREAM_SQL),
    "stream_daily_order_counts": (streams.daily_order_counts_from_stream, streams.STREAM_DAILY_ORDER_COUNTS_SQL),
    "stream_order_lines_linked": (streams.order_lines_linked, streams.STREAM_ORDER_LINES_LINKED_SQL),
    "staff_management_levels": (staff.staff_management_levels, staff.STAFF_MANAGEMENT_LEVELS_SQL),
    "staff_span_of_control": (staff.staff_span_of_control, staff.STAFF_SPAN_OF_CONTROL_SQL),
    "cast_by_suffix_report": (conformance.cast_by_suffix_report, conformance.CAST_BY_SUFFIX_REPORT_SQL),
    "check_table_width": (conformance.check_table_width, conformance.CHECK_TABLE_WIDTH_SQL),
    "create_typed_table": (retail.create_order_details_table, retail.CREATE_ORDER_DETAILS_TABLE_SQL),
    "dim_retailer": (retail.dim_retailer, star_sql.DIM_RETAILER_SQL),
    "dim_product": (retail.dim_product, star_sql.DIM_PRODUCT_SQL),
    "fact_order_details": (retail.fact_order_details, star_sql.FACT_ORDER_DETAILS_SQL),
    "fact_returns": (retail.fact_returns, star_sql.FACT_RETURNS_SQL),
    "fact_inventory_level": (retail.fact_inventory_level, star_sql.FACT_INVENTORY_LEVEL_SQL),
    "fact_sales_forecast": (retail.fact_sales_forecast, star_sql.FACT_SALES_FORECAST_SQL),
    "load_retailer_dimension": (retail.load_retailer_dimension, star_sql.LOAD_RETAILER_DIMENSION_SQL),
    "orders_scd2_history": (reports.orders_scd2_history, reports.ORDERS_SCD2_HISTORY_SQL),
    "products_bought_together": (insights.products_bought_together, insights.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "staff_year_scorecard": (insights.staff_year_scorecard, insights.STAFF_YEAR_SCORECARD_SQL),
    "sales_cube": (insights.sales_cube, insights.SALES_CUBE_SQL),
    "revenue_by_branch_at_sale": (insights.revenue_by_branch_at_sale, insights.REVENUE_BY_BRANCH_AT_SALE_SQL),
    "retailer_cohort_retention": (insights.retailer_cohort_retention, insights.RETAILER_COHORT_RETENTION_SQL),
    "stock_run_out": (insights.stock_run_out, insights.STOCK_RUN_OUT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, sf001, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, sf001), sf001, sql)


ODD_SAFE = ["monthly_product_sales", "dedupe_order_details", "dedupe_order_versions", "pricing_anomalies",
            "referential_integrity_report", "link_order_details_product", "staff_management_levels",
            "late_orders_report", "check_business_key", "read_inventory_csv", "dim_product", "fact_order_details",
            "fact_inventory_level", "fact_sales_forecast", "cast_by_suffix_report", "load_retailer_dimension",
            "orders_scd2_history", "products_bought_together", "sales_cube", "staff_year_scorecard", "revenue_by_branch_at_sale",
            "retailer_cohort_retention", "stock_run_out"]


@pytest.mark.parametrize("name", ODD_SAFE)
def test_query_matches_sql_on_odd_rows(spark, data_root, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, f"{data_root}/odd"), f"{data_root}/odd", sql)

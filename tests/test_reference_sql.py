"""Every query with a SQL statement of its result returns exactly that result."""

from __future__ import annotations

import pytest

from ordermart import queries as q
from ordermart.operators import checks, contracts, marts, quality, reports, staging
from ordermart.plans import jobs
from tests.compare import assert_same_rows

CASES = {
    "stg_customers": (q.stg_customers, staging.STG_CUSTOMERS_SQL),
    "stg_sellers": (q.stg_sellers, staging.STG_SELLERS_SQL),
    "stg_geolocation": (q.stg_geolocation, staging.STG_GEOLOCATION_SQL),
    "stg_products": (q.stg_products, staging.STG_PRODUCTS_SQL),
    "stg_category_translations": (q.stg_category_translations, staging.STG_CATEGORY_TRANSLATIONS_SQL),
    "stg_orders": (q.stg_orders, staging.STG_ORDERS_SQL),
    "stg_order_items": (q.stg_order_items, staging.STG_ORDER_ITEMS_SQL),
    "stg_order_payments": (q.stg_order_payments, staging.STG_ORDER_PAYMENTS_SQL),
    "stg_order_reviews": (q.stg_order_reviews, staging.STG_ORDER_REVIEWS_SQL),
    "dim_customers": (q.dim_customers, marts.DIM_CUSTOMERS_SQL),
    "dim_sellers": (q.dim_sellers, marts.DIM_SELLERS_SQL),
    "dim_products": (q.dim_products, marts.DIM_PRODUCTS_SQL),
    "fact_sales": (q.fact_sales, marts.FACT_SALES_SQL),
    "fact_payments": (q.fact_payments, marts.FACT_PAYMENTS_SQL),
    "fact_reviews": (q.fact_reviews, marts.FACT_REVIEWS_SQL),
    "full_refresh": (q.full_refresh, marts.FACT_SALES_SQL),
    "publish_table": (q.publish_table, marts.DIM_PRODUCTS_SQL),
    "publish_view": (q.publish_view, staging.STG_ORDERS_SQL),
    "source_scan": (q.source_scan_raw_sellers, "SELECT * FROM raw_sellers"),
    "build_star_schema": (q.build_star_schema, jobs.BUILD_STAR_SCHEMA_SQL),
    "check_suite": (q.check_suite, checks.CHECK_SUITE_SQL),
    "check_verdict": (q.check_verdict_fact_sales_price, checks.CHECK_VERDICT_FACT_SALES_PRICE_SQL),
    "not_null_dim_customers_customer_id": (q.not_null_dim_customers_customer_id, checks.NOT_NULL_DIM_CUSTOMERS_CUSTOMER_ID_SQL),
    "not_null_dim_sellers_seller_id": (q.not_null_dim_sellers_seller_id, checks.NOT_NULL_DIM_SELLERS_SELLER_ID_SQL),
    "not_null_fact_sales_order_id": (q.not_null_fact_sales_order_id, checks.NOT_NULL_FACT_SALES_ORDER_ID_SQL),
    "not_null_fact_sales_customer_id": (q.not_null_fact_sales_customer_id, checks.NOT_NULL_FACT_SALES_CUSTOMER_ID_SQL),
    "not_null_fact_sales_seller_id": (q.not_null_fact_sales_seller_id, checks.NOT_NULL_FACT_SALES_SELLER_ID_SQL),
    "not_null_fact_sales_price": (q.not_null_fact_sales_price, checks.NOT_NULL_FACT_SALES_PRICE_SQL),
    "unique_dim_customers_customer_id": (q.unique_dim_customers_customer_id, checks.UNIQUE_DIM_CUSTOMERS_CUSTOMER_ID_SQL),
    "unique_dim_sellers_seller_id": (q.unique_dim_sellers_seller_id, checks.UNIQUE_DIM_SELLERS_SELLER_ID_SQL),
    "relationships_fact_sales_customer_id": (q.relationships_fact_sales_customer_id, checks.RELATIONSHIPS_FACT_SALES_CUSTOMER_ID_SQL),
    "relationships_fact_sales_seller_id": (q.relationships_fact_sales_seller_id, checks.RELATIONSHIPS_FACT_SALES_SELLER_ID_SQL),
    "contract_required": (q.contract_required, contracts.CONTRACT_REQUIRED_SQL),
    "contract_types": (q.contract_types, contracts.CONTRACT_TYPES_SQL),
    "contract_enum": (q.contract_enum, contracts.CONTRACT_ENUM_SQL),
    "contract_violations": (q.contract_violations, contracts.CONTRACT_VIOLATIONS_SQL),
    "contract_gate": (q.contract_gate, contracts.CONTRACT_GATE_SQL),
    "contract_gate_strict": (q.contract_gate_strict, contracts.CONTRACT_GATE_STRICT_SQL),
    "sales_by_month": (q.sales_by_month, reports.SALES_BY_MONTH_SQL),
    "sales_by_category": (q.sales_by_category, reports.SALES_BY_CATEGORY_SQL),
    "seller_sales": (q.seller_sales, reports.SELLER_SALES_SQL),
    "customer_state_sales": (q.customer_state_sales, reports.CUSTOMER_STATE_SALES_SQL),
    "top_products_by_category": (q.top_products_by_category, reports.TOP_PRODUCTS_BY_CATEGORY_SQL),
    "repeat_customers": (q.repeat_customers, reports.REPEAT_CUSTOMERS_SQL),
    "payment_mix": (q.payment_mix, reports.PAYMENT_MIX_SQL),
    "customer_cohorts": (q.customer_cohorts, reports.CUSTOMER_COHORTS_SQL),
    "seller_handling_times": (q.seller_handling_times, reports.SELLER_HANDLING_TIMES_SQL),
    "freight_share_by_state": (q.freight_share_by_state, reports.FREIGHT_SHARE_BY_STATE_SQL),
    "category_review_scores": (q.category_review_scores, reports.CATEGORY_REVIEW_SCORES_SQL),
    "review_score_summary": (q.review_score_summary, reports.REVIEW_SCORE_SUMMARY_SQL),
    "delivery_performance": (q.delivery_performance, reports.DELIVERY_PERFORMANCE_SQL),
    "seller_review_scores": (q.seller_review_scores, reports.SELLER_REVIEW_SCORES_SQL),
    "geolocation_centroids": (q.geolocation_centroids, reports.GEOLOCATION_CENTROIDS_SQL),
    "order_value_reconciliation": (q.order_value_reconciliation, reports.ORDER_VALUE_RECONCILIATION_SQL),
    "orphan_rows_report": (q.orphan_rows_report, quality.ORPHAN_ROWS_REPORT_SQL),
    "duplicate_rows_report": (q.duplicate_rows_report, quality.DUPLICATE_ROWS_REPORT_SQL),
    "raw_key_uniqueness": (q.raw_key_uniqueness, quality.RAW_KEY_UNIQUENESS_SQL),
    "null_profile": (q.null_profile, quality.NULL_PROFILE_SQL),
    "global_row_counts": (q.global_row_counts, q.GLOBAL_ROW_COUNTS_SQL),
    "items_per_order": (q.items_per_order, q.ITEMS_PER_ORDER_SQL),
    "fact_sales_sql": (q.fact_sales_sql, marts.FACT_SALES_SQL),
    "items_without_order": (q.items_without_order, q.ITEMS_WITHOUT_ORDER_SQL),
    "items_without_price": (q.items_without_price, q.ITEMS_WITHOUT_PRICE_SQL),
    "persons_with_several_accounts": (q.persons_with_several_accounts, q.PERSONS_WITH_SEVERAL_ACCOUNTS_SQL),
    "rows_per_order": (q.rows_per_order, q.ROWS_PER_ORDER_SQL),
    "latest_update": (q.latest_update, q.LATEST_UPDATE_SQL),
    "review_times": (q.review_times, q.REVIEW_TIMES_SQL),
    "order_last_event": (q.order_last_event, q.ORDER_LAST_EVENT_SQL),
    "product_categories": (q.product_categories, q.PRODUCT_CATEGORIES_SQL),
    "item_values": (q.item_values, q.ITEM_VALUES_SQL),
}


def test_values_rendered_as_text(spark, sf01):
    from ordermart.queries import order_items_as_text, raw

    text = order_items_as_text(spark, sf01)
    assert set(dict(text.dtypes).values()) == {"string"}
    original = raw(spark, sf01, "raw_order_items")
    assert text.count() == original.count()
    nulls = [f"sum(CASE WHEN `{c}` IS NULL THEN 1 ELSE 0 END)" for c in original.columns]
    assert text.selectExpr(*nulls).first() == original.selectExpr(*nulls).first()


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, name, scale):
    from tests.conftest import data_dir

    folder = data_dir(scale)
    query, sql = CASES[name]
    assert_same_rows(query(spark, folder), sql, folder)


def test_active_buyers_within_five_percent(spark, sf01):
    from tests.compare import duckdb_rows

    got = {r.month: r.approx_buyers for r in q.active_buyers_by_month_approx(spark, sf01).collect()}
    _, exact = duckdb_rows(reports.ACTIVE_BUYERS_BY_MONTH_SQL, sf01)
    assert set(got) == {m for m, _ in exact}
    for month, n in exact:
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)

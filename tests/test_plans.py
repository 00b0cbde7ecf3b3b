"""Physical plans: no Python evaluation, no Cartesian product, pruned scans, partial aggregation."""

from __future__ import annotations

import re

import pytest

from ordermart import queries as q

LAZY = [
    "stg_orders", "stg_order_items", "stg_customers", "build_dim_customers", "build_dim_products",
    "build_fact_sales", "build_fact_payments", "build_fact_reviews", "check_suite", "sales_by_month",
    "sales_by_category", "seller_sales", "customer_state_sales", "top_products_by_category",
    "repeat_customers", "active_buyers_by_month_approx", "payment_mix", "review_score_summary",
    "delivery_performance", "seller_review_scores", "geolocation_centroids", "order_value_reconciliation",
    "orphan_rows_report", "duplicate_rows_report", "raw_key_uniqueness", "null_profile",
    "contract_violations", "contract_enum", "fact_sales_sql", "items_without_order", "customer_cohorts",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_plan_stays_in_the_jvm_without_cartesian_products(spark, sf01, name):
    plan = _plan(getattr(q, name)(spark, sf01))
    for op in FORBIDDEN:
        assert op not in plan, f"{name}: {op}"


def test_fact_scans_read_only_the_columns_they_need(spark, sf01):
    plan = _plan(q.sales_by_month(spark, sf01))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    orders = next(s for s in schemas if "order_purchase_timestamp" in s)
    items = next(s for s in schemas if "price" in s)
    assert "customer_id" not in orders and "order_status" not in orders
    assert "product_id" not in items and "seller_id" not in items and "shipping_limit_date" not in items


def test_null_key_filters_reach_the_scan(spark, sf01):
    plan = _plan(q.build_fact_sales(spark, sf01))
    assert plan.count("PushedFilters: [IsNotNull(order_id)]") == 2


def test_grouped_reports_aggregate_before_the_shuffle(spark, sf01):
    for name in ("seller_sales", "sales_by_month", "geolocation_centroids", "orphan_rows_report"):
        plan = _plan(getattr(q, name)(spark, sf01))
        assert "partial_count" in plan or "partial_sum" in plan, name


def test_top_k_limits_each_category_before_the_shuffle(spark, sf01):
    plan = _plan(q.top_products_by_category(spark, sf01))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_sizing_gives_about_256_megabytes_per_partition():
    from ordermart.session import sizing_conf

    conf = sizing_conf(30 * 1024**4, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 30 * 1024**4 // (256 * 1024**2)
    assert int(sizing_conf(1024, 100)["spark.sql.shuffle.partitions"]) == 300


def test_every_query_runs_on_empty_tables(spark, sf001, scratch_dir):
    from ordermart.tables import RAW_TABLES

    for name in RAW_TABLES:
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(f"{scratch_dir}/{name}.parquet")
    # Reports of fixed shape (one row per test, rule, relation, table or column) keep their rows.
    fixed_shape = {"check_suite", "contract_violations", "orphan_rows_report", "duplicate_rows_report",
                   "raw_key_uniqueness", "null_profile"}
    for name in LAZY:
        rows = getattr(q, name)(spark, scratch_dir).collect()
        assert (len(rows) > 0) == (name in fixed_shape), (name, rows[:3])
    suite = {r.test_name: r.failures for r in q.check_suite(spark, scratch_dir).collect()}
    assert len(suite) == 10 and set(suite.values()) == {0}
    assert {r.n_rows for r in q.duplicate_rows_report(spark, scratch_dir).collect()} == {0}

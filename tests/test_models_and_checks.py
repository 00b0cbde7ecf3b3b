"""Marts and data tests on the hand-built day-one rows."""

from __future__ import annotations

import datetime as dt

from ordermart.operators import checks, marts
from ordermart.operators.staging import stage
from tests.fixtures import day_one


def _models(spark):
    raw = day_one(spark)

    def s(model, t):
        return stage(model, raw[t])

    orders = s("stg_orders", "raw_orders")
    return {
        "dim_customers": marts.dim_customers(s("stg_customers", "raw_customers")),
        "dim_sellers": marts.dim_sellers(s("stg_sellers", "raw_sellers")),
        "dim_products": marts.dim_products(s("stg_products", "raw_products"), s("stg_category_translations", "raw_product_category_name_translation")),
        "fact_sales": marts.fact_sales(s("stg_order_items", "raw_order_items"), orders),
        "fact_payments": marts.fact_payments(s("stg_order_payments", "raw_order_payments"), orders),
        "fact_reviews": marts.fact_reviews(s("stg_order_reviews", "raw_order_reviews"), orders),
        "stg_orders": orders,
    }


def test_mart_row_counts(spark):
    m = _models(spark)
    assert m["dim_customers"].count() == 6
    assert m["dim_sellers"].count() == 2
    assert sorted(r.category_name for r in m["dim_products"].collect()) == ["books", "jardim", "unknown"]
    assert m["fact_sales"].count() == 7
    assert m["fact_payments"].count() == 3
    assert sorted(r.order_id for r in m["fact_reviews"].collect()) == ["o1", "o2"]


def test_fact_sales_keeps_cancelled_and_null_totals(spark):
    fact = {(r.order_id, r.order_item_id): r for r in _models(spark)["fact_sales"].collect()}
    assert ("o3", 1) in fact and ("o99", 1) not in fact and not any(k[0] == "o5" for k in fact)
    assert fact[("o1", 2)].total_item_value is None and fact[("o3", 1)].total_item_value is None
    assert fact[("o1", 1)].total_item_value == 12.5


def test_updated_at_is_latest_event_ignoring_nulls(spark):
    got = {r.order_id: r.updated_at for r in _models(spark)["stg_orders"].collect()}
    assert got == {
        "o1": dt.datetime(2018, 1, 5, 12),
        "o2": dt.datetime(2018, 1, 4, 7),
        "o3": dt.datetime(2018, 1, 2),
        "o4": dt.datetime(2018, 1, 2, 6),
        "o5": dt.datetime(2018, 1, 9),
        "o6": None,
    }


def test_declared_tests_fail_as_expected(spark):
    m = _models(spark)
    got = {r.test_name: (r.failures, r.status, r.should_warn, r.should_error) for r in checks.check_suite(m).collect()}
    expected = {
        "not_null_dim_customers_customer_id": 1,
        "unique_dim_customers_customer_id": 1,
        "not_null_dim_sellers_seller_id": 0,
        "unique_dim_sellers_seller_id": 0,
        "not_null_fact_sales_order_id": 0,
        "not_null_fact_sales_customer_id": 0,
        "relationships_fact_sales_customer_id": 2,
        "not_null_fact_sales_seller_id": 1,
        "relationships_fact_sales_seller_id": 1,
        "not_null_fact_sales_price": 1,
    }
    assert {k: v[0] for k, v in got.items()} == expected
    for name, (failures, status, warn, error) in got.items():
        assert status == ("fail" if failures else "pass") and warn == error == (failures > 0)


def test_each_test_query_agrees_with_the_suite(spark):
    m = _models(spark)
    suite = {r.test_name: r.failures for r in checks.check_suite(m).collect()}
    for t in checks.DECLARED_TESTS:
        rows = checks.offending_rows(t, m)
        verdict = checks.check_verdict(rows).first()
        assert verdict.failures == suite[t.name], t.name
        assert verdict.should_warn == verdict.should_error == (verdict.failures != 0)


def test_verdict_of_no_rows_passes(spark):
    empty = spark.createDataFrame([], "price double")
    v = checks.check_verdict(empty).first()
    assert (v.failures, v.should_warn, v.should_error) == (0, False, False)

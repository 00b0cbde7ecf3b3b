"""Dimensions and facts of the star schema.

The marts clean nothing: ``DISTINCT`` covers whole rows, so an id with two addresses keeps
both rows for the uniqueness test to find, and no fact filters on order status. Facts are
inner equi-joins on ``order_id``; NULL keys never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.staging import (
    STG_CATEGORY_TRANSLATIONS_SQL,
    STG_CUSTOMERS_SQL,
    STG_ORDER_ITEMS_SQL,
    STG_ORDER_PAYMENTS_SQL,
    STG_ORDER_REVIEWS_SQL,
    STG_ORDERS_SQL,
    STG_PRODUCTS_SQL,
    STG_SELLERS_SQL,
)

FACT_SALES_COLUMNS = (
    "order_id",
    "order_item_id",
    "customer_id",
    "product_id",
    "seller_id",
    "purchase_ts",
    "delivered_ts",
    "updated_at",
    "price",
    "freight_value",
    "total_item_value",
)


def dim_customers(stg_customers: DataFrame) -> DataFrame:
    """Distinct customer rows over all five columns; NULLs compare equal."""
    return stg_customers.select(
        "customer_id", "customer_unique_id", "zip_code", "city", "state"
    ).distinct()


def dim_sellers(stg_sellers: DataFrame) -> DataFrame:
    """Distinct seller rows over all four columns."""
    return stg_sellers.select("seller_id", "zip_code", "city", "state").distinct()


def dim_products(stg_products: DataFrame, stg_category_translations: DataFrame) -> DataFrame:
    """Products with their English category, else the original category, else ``'unknown'``.

    The lookup is a left join on exact text; a category with two entries doubles its products.
    The lookup does not grow with the data; Spark broadcasts it by its measured size.
    """
    p = stg_products.alias("p")
    t = stg_category_translations.alias("t")
    return p.join(
        t, F.col("p.product_category_name") == F.col("t.product_category_name"), "left"
    ).select(
        F.col("p.product_id").alias("product_id"),
        F.coalesce(
            F.col("t.product_category_name_english"),
            F.col("p.product_category_name"),
            F.lit("unknown"),
        ).alias("category_name"),
        F.col("p.product_weight_g").alias("product_weight_g"),
        F.col("p.product_length_cm").alias("product_length_cm"),
        F.col("p.product_height_cm").alias("product_height_cm"),
        F.col("p.product_width_cm").alias("product_width_cm"),
    )


def fact_sales(stg_order_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Every order item with its order's customer, purchase and delivery times and ``updated_at``."""
    i = stg_order_items.alias("i")
    o = stg_orders.alias("o")
    return i.join(o, F.col("i.order_id") == F.col("o.order_id"), "inner").select(
        F.col("i.order_id").alias("order_id"),
        F.col("i.order_item_id").alias("order_item_id"),
        F.col("o.customer_id").alias("customer_id"),
        F.col("i.product_id").alias("product_id"),
        F.col("i.seller_id").alias("seller_id"),
        F.col("o.purchase_ts").alias("purchase_ts"),
        F.col("o.delivered_ts").alias("delivered_ts"),
        F.col("o.updated_at").alias("updated_at"),
        F.col("i.price").alias("price"),
        F.col("i.freight_value").alias("freight_value"),
        F.col("i.total_item_value").alias("total_item_value"),
    )


def fact_payments(stg_order_payments: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Every payment with its order's customer and purchase time."""
    p = stg_order_payments.alias("p")
    o = stg_orders.alias("o")
    return p.join(o, F.col("p.order_id") == F.col("o.order_id"), "inner").select(
        F.col("p.order_id").alias("order_id"),
        F.col("o.customer_id").alias("customer_id"),
        F.col("p.payment_sequential").alias("payment_sequential"),
        F.col("p.payment_type").alias("payment_type"),
        F.col("p.payment_installments").alias("payment_installments"),
        F.col("p.payment_value").alias("payment_value"),
        F.col("o.purchase_ts").alias("purchase_ts"),
    )


def fact_reviews(stg_order_reviews: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Every review with its order's customer; a review id used for two orders appears twice."""
    r = stg_order_reviews.alias("r")
    o = stg_orders.alias("o")
    return r.join(o, F.col("r.order_id") == F.col("o.order_id"), "inner").select(
        F.col("r.review_id").alias("review_id"),
        F.col("r.order_id").alias("order_id"),
        F.col("o.customer_id").alias("customer_id"),
        F.col("r.review_score").alias("review_score"),
        F.col("r.review_creation_ts").alias("review_creation_ts"),
        F.col("r.review_answer_ts").alias("review_answer_ts"),
    )


# Reference SQL (DuckDB dialect, over the raw tables by name) stating what each mart holds.

DIM_CUSTOMERS_SQL = f"SELECT DISTINCT * FROM ({STG_CUSTOMERS_SQL}) c"

DIM_SELLERS_SQL = f"SELECT DISTINCT * FROM ({STG_SELLERS_SQL}) s"

DIM_PRODUCTS_SQL = f"""
SELECT p.product_id,
       COALESCE(t.product_category_name_english, p.product_category_name, 'unknown') AS category_name,
       p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
FROM ({STG_PRODUCTS_SQL}) p
LEFT JOIN ({STG_CATEGORY_TRANSLATIONS_SQL}) t ON p.product_category_name = t.product_category_name"""

FACT_SALES_SQL = f"""
SELECT i.order_id, i.order_item_id, o.customer_id, i.product_id, i.seller_id,
       o.purchase_ts, o.delivered_ts, o.updated_at, i.price, i.freight_value, i.total_item_value
FROM ({STG_ORDER_ITEMS_SQL}) i
JOIN ({STG_ORDERS_SQL}) o ON i.order_id = o.order_id"""

FACT_PAYMENTS_SQL = f"""
SELECT p.order_id, o.customer_id, p.payment_sequential, p.payment_type, p.payment_installments,
       p.payment_value, o.purchase_ts
FROM ({STG_ORDER_PAYMENTS_SQL}) p
JOIN ({STG_ORDERS_SQL}) o ON p.order_id = o.order_id"""

FACT_REVIEWS_SQL = f"""
SELECT r.review_id, r.order_id, o.customer_id, r.review_score, r.review_creation_ts, r.review_answer_ts
FROM ({STG_ORDER_REVIEWS_SQL}) r
JOIN ({STG_ORDERS_SQL}) o ON r.order_id = o.order_id"""


def _spark_sql_fact_sales() -> str:
    from ordermart.operators.staging import view_sql

    return f"""
WITH orders AS ({view_sql("stg_orders", "{raw_orders}")}),
items AS ({view_sql("stg_order_items", "{raw_order_items}")})
SELECT i.order_id, i.order_item_id, o.customer_id, i.product_id, i.seller_id,
       o.purchase_ts, o.delivered_ts, o.updated_at, i.price, i.freight_value, i.total_item_value
FROM items i
JOIN orders o ON i.order_id = o.order_id"""


# The sales fact in Spark SQL with named subqueries; ``{raw_orders}`` and ``{raw_order_items}``
# are bound to DataFrames by ``spark.sql(..., raw_orders=df, raw_order_items=df)``.
FACT_SALES_SPARK_SQL = _spark_sql_fact_sales()

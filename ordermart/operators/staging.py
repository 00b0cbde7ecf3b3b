"""Staging models: one cleaned, renamed projection per raw table.

Each model is a list of SQL select items over its raw table. The same list builds the model
as a DataFrame (:func:`stage`) and publishes it as a catalog view that re-reads the raw table
at query time (:func:`view_sql`). No model filters or deduplicates: every raw row gives
exactly one staged row, so repeated and orphan rows survive for the data tests to find.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ordermart.functions.columns import timestamp_ntz_sql

_ORDER_EVENTS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
)

# model name -> (raw table it reads, select items in output order)
STAGING_MODELS: Mapping[str, tuple[str, tuple[str, ...]]] = {
    "stg_customers": (
        "raw_customers",
        (
            "CAST(customer_id AS STRING) AS customer_id",
            "CAST(customer_unique_id AS STRING) AS customer_unique_id",
            "CAST(customer_zip_code_prefix AS BIGINT) AS zip_code",
            "CAST(customer_city AS STRING) AS city",
            "CAST(customer_state AS STRING) AS state",
        ),
    ),
    "stg_sellers": (
        "raw_sellers",
        (
            "CAST(seller_id AS STRING) AS seller_id",
            "CAST(seller_zip_code_prefix AS BIGINT) AS zip_code",
            "CAST(seller_city AS STRING) AS city",
            "CAST(seller_state AS STRING) AS state",
        ),
    ),
    "stg_geolocation": (
        "raw_geolocation",
        (
            "CAST(geolocation_zip_code_prefix AS BIGINT) AS zip_code",
            "CAST(geolocation_lat AS DOUBLE) AS lat",
            "CAST(geolocation_lng AS DOUBLE) AS lng",
            "CAST(geolocation_city AS STRING) AS city",
            "CAST(geolocation_state AS STRING) AS state",
        ),
    ),
    "stg_products": (
        "raw_products",
        (
            "CAST(product_id AS STRING) AS product_id",
            "CAST(product_category_name AS STRING) AS product_category_name",
            "CAST(product_weight_g AS DOUBLE) AS product_weight_g",
            "CAST(product_length_cm AS DOUBLE) AS product_length_cm",
            "CAST(product_height_cm AS DOUBLE) AS product_height_cm",
            "CAST(product_width_cm AS DOUBLE) AS product_width_cm",
        ),
    ),
    "stg_category_translations": (
        "raw_product_category_name_translation",
        (
            "CAST(product_category_name AS STRING) AS product_category_name",
            "CAST(product_category_name_english AS STRING) AS product_category_name_english",
        ),
    ),
    "stg_orders": (
        "raw_orders",
        (
            "CAST(order_id AS STRING) AS order_id",
            "CAST(customer_id AS STRING) AS customer_id",
            "CAST(order_status AS STRING) AS order_status",
            f"{timestamp_ntz_sql('order_purchase_timestamp')} AS purchase_ts",
            f"{timestamp_ntz_sql('order_delivered_customer_date')} AS delivered_ts",
            # The latest event of the order's lifecycle; greatest() skips NULLs.
            "greatest(" + ", ".join(timestamp_ntz_sql(c) for c in _ORDER_EVENTS) + ") AS updated_at",
        ),
    ),
    "stg_order_items": (
        "raw_order_items",
        (
            "CAST(order_id AS STRING) AS order_id",
            "CAST(order_item_id AS BIGINT) AS order_item_id",
            "CAST(product_id AS STRING) AS product_id",
            "CAST(seller_id AS STRING) AS seller_id",
            "CAST(price AS DOUBLE) AS price",
            "CAST(freight_value AS DOUBLE) AS freight_value",
            "CAST(price AS DOUBLE) + CAST(freight_value AS DOUBLE) AS total_item_value",
        ),
    ),
    "stg_order_payments": (
        "raw_order_payments",
        (
            "CAST(order_id AS STRING) AS order_id",
            "CAST(payment_sequential AS BIGINT) AS payment_sequential",
            "CAST(payment_type AS STRING) AS payment_type",
            "CAST(payment_installments AS BIGINT) AS payment_installments",
            "CAST(payment_value AS DOUBLE) AS payment_value",
        ),
    ),
    "stg_order_reviews": (
        "raw_order_reviews",
        (
            "CAST(review_id AS STRING) AS review_id",
            "CAST(order_id AS STRING) AS order_id",
            "CAST(review_score AS BIGINT) AS review_score",
            f"{timestamp_ntz_sql('review_creation_date')} AS review_creation_ts",
            f"{timestamp_ntz_sql('review_answer_timestamp')} AS review_answer_ts",
        ),
    ),
}


def stage(model: str, raw: DataFrame) -> DataFrame:
    """Apply staging model ``model`` to its raw table."""
    _, items = STAGING_MODELS[model]
    return raw.selectExpr(*items)


def view_sql(model: str, source: str) -> str:
    """``SELECT`` text of ``model`` over the (qualified) raw table name ``source``."""
    _, items = STAGING_MODELS[model]
    return "SELECT " + ",\n       ".join(items) + f"\nFROM {source}"


def raw_table_of(model: str) -> str:
    return STAGING_MODELS[model][0]


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    return stage("stg_customers", raw_customers)


def stg_sellers(raw_sellers: DataFrame) -> DataFrame:
    return stage("stg_sellers", raw_sellers)


def stg_geolocation(raw_geolocation: DataFrame) -> DataFrame:
    return stage("stg_geolocation", raw_geolocation)


def stg_products(raw_products: DataFrame) -> DataFrame:
    return stage("stg_products", raw_products)


def stg_category_translations(raw_translation: DataFrame) -> DataFrame:
    return stage("stg_category_translations", raw_translation)


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    return stage("stg_orders", raw_orders)


def stg_order_items(raw_order_items: DataFrame) -> DataFrame:
    return stage("stg_order_items", raw_order_items)


def stg_order_payments(raw_order_payments: DataFrame) -> DataFrame:
    return stage("stg_order_payments", raw_order_payments)


def stg_order_reviews(raw_order_reviews: DataFrame) -> DataFrame:
    return stage("stg_order_reviews", raw_order_reviews)


# Reference SQL (DuckDB dialect, over the raw tables by name) stating what each staging model
# returns; the tests compare the models with it.

STG_CUSTOMERS_SQL = """
SELECT customer_id, customer_unique_id, customer_zip_code_prefix AS zip_code,
       customer_city AS city, customer_state AS state
FROM raw_customers"""

STG_SELLERS_SQL = """
SELECT seller_id, seller_zip_code_prefix AS zip_code, seller_city AS city, seller_state AS state
FROM raw_sellers"""

STG_GEOLOCATION_SQL = """
SELECT geolocation_zip_code_prefix AS zip_code, geolocation_lat AS lat, geolocation_lng AS lng,
       geolocation_city AS city, geolocation_state AS state
FROM raw_geolocation"""

STG_PRODUCTS_SQL = """
SELECT product_id, product_category_name, product_weight_g, product_length_cm,
       product_height_cm, product_width_cm
FROM raw_products"""

STG_CATEGORY_TRANSLATIONS_SQL = """
SELECT product_category_name, product_category_name_english
FROM raw_product_category_name_translation"""

STG_ORDERS_SQL = """
SELECT order_id, customer_id, order_status,
       CAST(order_purchase_timestamp AS TIMESTAMP) AS purchase_ts,
       CAST(order_delivered_customer_date AS TIMESTAMP) AS delivered_ts,
       GREATEST(CAST(order_purchase_timestamp AS TIMESTAMP),
                CAST(order_approved_at AS TIMESTAMP),
                CAST(order_delivered_carrier_date AS TIMESTAMP),
                CAST(order_delivered_customer_date AS TIMESTAMP)) AS updated_at
FROM raw_orders"""

STG_ORDER_ITEMS_SQL = """
SELECT order_id, order_item_id, product_id, seller_id, price, freight_value,
       price + freight_value AS total_item_value
FROM raw_order_items"""

STG_ORDER_PAYMENTS_SQL = """
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM raw_order_payments"""

STG_ORDER_REVIEWS_SQL = """
SELECT review_id, order_id, review_score,
       CAST(review_creation_date AS TIMESTAMP) AS review_creation_ts,
       CAST(review_answer_timestamp AS TIMESTAMP) AS review_answer_ts
FROM raw_order_reviews"""

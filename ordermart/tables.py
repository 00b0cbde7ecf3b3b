"""Names of the source tables and of the relations built from them."""

from __future__ import annotations

# The nine operational tables a daily run extracts, in extraction order.
SOURCE_TABLES = (
    "customers",
    "orders",
    "order_items",
    "products",
    "sellers",
    "geolocation",
    "order_payments",
    "order_reviews",
    "product_category_name_translation",
)

RAW_PREFIX = "raw_"

RAW_TABLES = tuple(RAW_PREFIX + t for t in SOURCE_TABLES)

STAGING_VIEWS = (
    "stg_customers",
    "stg_sellers",
    "stg_geolocation",
    "stg_products",
    "stg_category_translations",
    "stg_orders",
    "stg_order_items",
    "stg_order_payments",
    "stg_order_reviews",
)

MART_TABLES = (
    "dim_customers",
    "dim_sellers",
    "dim_products",
    "fact_sales",
    "fact_payments",
    "fact_reviews",
)

# Natural key of the sales fact, used by the incremental upsert.
FACT_SALES_KEY = ("order_id", "order_item_id")


def raw_name(table: str) -> str:
    """``orders`` -> ``raw_orders``; a name that already carries the prefix is returned as is."""
    return table if table.startswith(RAW_PREFIX) else RAW_PREFIX + table


def source_name(table: str) -> str:
    """``raw_orders`` -> ``orders``."""
    return table[len(RAW_PREFIX):] if table.startswith(RAW_PREFIX) else table


# Columns of the raw tables as a daily extract delivers them, with their types.
RAW_COLUMNS: dict[str, tuple[tuple[str, str], ...]] = {
    "raw_orders": (
        ("order_id", "string"),
        ("customer_id", "string"),
        ("order_status", "string"),
        ("order_purchase_timestamp", "string"),
        ("order_approved_at", "string"),
        ("order_delivered_carrier_date", "string"),
        ("order_delivered_customer_date", "string"),
        ("order_estimated_delivery_date", "string"),
    ),
    "raw_customers": (
        ("customer_id", "string"),
        ("customer_unique_id", "string"),
        ("customer_zip_code_prefix", "bigint"),
        ("customer_city", "string"),
        ("customer_state", "string"),
    ),
    "raw_order_items": (
        ("order_id", "string"),
        ("order_item_id", "bigint"),
        ("product_id", "string"),
        ("seller_id", "string"),
        ("shipping_limit_date", "string"),
        ("price", "double"),
        ("freight_value", "double"),
    ),
    "raw_order_payments": (
        ("order_id", "string"),
        ("payment_sequential", "bigint"),
        ("payment_type", "string"),
        ("payment_installments", "bigint"),
        ("payment_value", "double"),
    ),
    "raw_order_reviews": (
        ("review_id", "string"),
        ("order_id", "string"),
        ("review_score", "bigint"),
        ("review_comment_title", "string"),
        ("review_comment_message", "string"),
        ("review_creation_date", "string"),
        ("review_answer_timestamp", "string"),
    ),
    "raw_products": (
        ("product_id", "string"),
        ("product_category_name", "string"),
        ("product_name_length", "bigint"),
        ("product_description_length", "bigint"),
        ("product_photos_qty", "bigint"),
        ("product_weight_g", "double"),
        ("product_length_cm", "double"),
        ("product_height_cm", "double"),
        ("product_width_cm", "double"),
    ),
    "raw_product_category_name_translation": (
        ("product_category_name", "string"),
        ("product_category_name_english", "string"),
    ),
    "raw_sellers": (
        ("seller_id", "string"),
        ("seller_zip_code_prefix", "bigint"),
        ("seller_city", "string"),
        ("seller_state", "string"),
    ),
    "raw_geolocation": (
        ("geolocation_zip_code_prefix", "bigint"),
        ("geolocation_lat", "double"),
        ("geolocation_lng", "double"),
        ("geolocation_city", "string"),
        ("geolocation_state", "string"),
    ),
}

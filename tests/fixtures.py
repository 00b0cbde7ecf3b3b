"""Small hand-built raw tables with the edge cases the marts, tests and loads must handle.

All rows are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "raw_customers": "customer_id STRING, customer_unique_id STRING, customer_zip_code_prefix BIGINT, customer_city STRING, customer_state STRING",
    "raw_sellers": "seller_id STRING, seller_zip_code_prefix BIGINT, seller_city STRING, seller_state STRING",
    "raw_geolocation": "geolocation_zip_code_prefix BIGINT, geolocation_lat DOUBLE, geolocation_lng DOUBLE, geolocation_city STRING, geolocation_state STRING",
    "raw_products": "product_id STRING, product_category_name STRING, product_weight_g DOUBLE, product_length_cm DOUBLE, product_height_cm DOUBLE, product_width_cm DOUBLE",
    "raw_product_category_name_translation": "product_category_name STRING, product_category_name_english STRING",
    "raw_orders": "order_id STRING, customer_id STRING, order_status STRING, order_purchase_timestamp STRING, order_approved_at STRING, order_delivered_carrier_date STRING, order_delivered_customer_date STRING",
    "raw_order_items": "order_id STRING, order_item_id BIGINT, product_id STRING, seller_id STRING, price DOUBLE, freight_value DOUBLE",
    "raw_order_payments": "order_id STRING, payment_sequential BIGINT, payment_type STRING, payment_installments BIGINT, payment_value DOUBLE",
    "raw_order_reviews": "review_id STRING, order_id STRING, review_score BIGINT, review_creation_date STRING, review_answer_timestamp STRING",
}

# Day one; an empty field is NULL.
DAY_ONE = {
    "raw_customers": """
c1,u1,1001,alder,AA
c1,u1,1001,alder,AA
c2,u2,2002,birch,BB
c2,u2,2002,cedar,BB
c2,u2,2002,,BB
c3,u1,3003,elm,CC
,u4,4004,fir,DD""",
    "raw_sellers": """
s1,1001,alder,AA
s1,1001,alder,AA
s2,2002,birch,BB""",
    "raw_geolocation": """
1001,-10.5,-40.25,alder,AA
1001,-10.75,-40.5,alder,AA""",
    "raw_products": """
p1,livros,300,20,3,14
p2,jardim,1500,40,30,30
p3,,,,,""",
    "raw_product_category_name_translation": """
livros,books
musica,music""",
    "raw_orders": """
o1,c1,delivered,2018-01-01 10:00:00,2018-01-01 11:00:00,2018-01-02 09:00:00,2018-01-05 12:00:00
o2,c2,shipped,2018-01-03 08:00:00,2018-01-03 09:00:00,2018-01-04 07:00:00,
o3,c1,canceled,2018-01-02 00:00:00,,,
o4,c9,approved,,2018-01-02 06:00:00,,
o5,c2,created,2018-01-09 00:00:00,,,
o6,c3,created,,,,""",
    "raw_order_items": """
o1,1,p1,s1,10.0,2.5
o1,2,p2,s2,20.0,
o2,1,p3,s1,30.0,3.0
o3,1,p1,s9,,1.0
o4,1,p2,,5.0,0.5
o4,2,p2,s2,6.0,0.5
o6,1,p1,s1,7.0,1.0
o99,1,p1,s1,1.0,1.0""",
    "raw_order_payments": """
o1,1,card,3,30.0
o1,2,voucher,1,2.5
o5,1,card,1,9.0
o99,1,card,1,2.0""",
    "raw_order_reviews": """
r1,o1,5,2018-01-06,2018-01-07 08:30:00
r1,o2,5,2018-01-06 00:00:00,
r2,o99,1,2018-01-06 00:00:00,2018-01-06 01:00:00""",
}


def _value(text: str, ddl_type: str):
    if text == "":
        return None
    if ddl_type == "BIGINT":
        return int(text)
    if ddl_type == "DOUBLE":
        return float(text)
    return text


def table(spark: SparkSession, name: str, text: str) -> DataFrame:
    types = [part.strip().split(" ")[1] for part in SCHEMAS[name].split(",")]
    rows = [
        tuple(_value(v, t) for v, t in zip(line.split(","), types))
        for line in text.strip().splitlines()
    ]
    return spark.createDataFrame(rows, SCHEMAS[name])


def day_one(spark: SparkSession) -> dict[str, DataFrame]:
    return {n: table(spark, n, t) for n, t in DAY_ONE.items()}


def day_two(spark: SparkSession) -> dict[str, DataFrame]:
    """Day one changed: o2 delivered, o7/o8/o9 new, the price of (o1, 1) edited, o3 deleted."""
    tables = dict(DAY_ONE)
    orders = [line for line in DAY_ONE["raw_orders"].strip().splitlines() if not line.startswith("o3,") and not line.startswith("o2,")]
    orders += [
        "o2,c2,delivered,2018-01-03 08:00:00,2018-01-03 09:00:00,2018-01-04 07:00:00,2018-01-07 15:00:00",
        "o7,c1,created,2018-01-06 00:00:00,,,",
        "o8,c1,created,2018-01-05 12:00:00,,,",
        "o9,c3,created,2018-01-04 00:00:00,,,",
    ]
    items = [line for line in DAY_ONE["raw_order_items"].strip().splitlines() if not line.startswith("o3,")]
    items = [("o1,1,p1,s1,11.0,2.5" if line.startswith("o1,1,") else line) for line in items]
    items += ["o7,1,p1,s1,4.0,1.0", "o8,1,p2,s2,5.0,1.0", "o9,1,p1,s2,6.0,1.0"]
    tables["raw_orders"] = "\n".join(orders)
    tables["raw_order_items"] = "\n".join(items)
    return {n: table(spark, n, t) for n, t in tables.items()}

"""Analytical reports over the star schema.

Every report is one aggregation. Group keys with few values (months, states, payment types)
or a hot value (one seller holding a tenth of all items) are safe: Spark aggregates partially
before the shuffle, so each task sends at most one row per key. Distinct counts are planned as
a two-level aggregation keyed first on ``(group, order_id)``, which spreads a hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordermart.functions.columns import month_start, to_timestamp_ntz
from ordermart.operators.marts import (
    DIM_CUSTOMERS_SQL,
    DIM_PRODUCTS_SQL,
    FACT_PAYMENTS_SQL,
    FACT_REVIEWS_SQL,
    FACT_SALES_SQL,
)
from ordermart.operators.staging import STG_GEOLOCATION_SQL, STG_ORDERS_SQL



def _distinct_orders() -> F.Column:
    return F.countDistinct("order_id").alias("n_orders")


def sales_by_month(fact: DataFrame) -> DataFrame:
    """Items, orders, revenue, freight and total value per purchase month (NULL month kept)."""
    return fact.groupBy(month_start("purchase_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n_items"),
        _distinct_orders(),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
        F.sum("total_item_value").alias("total_value"),
    )


def _attach(fact: DataFrame, dim: DataFrame, key: str, attribute: str) -> DataFrame:
    """Each fact row once per distinct ``(key, attribute)`` pair of ``dim``; once with NULL if none."""
    pairs = dim.select(F.col(key).alias("__k"), F.col(attribute)).distinct()
    return fact.join(pairs, fact[key] == pairs["__k"], "left").drop("__k")


def sales_by_category(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Items, orders and revenue per product category of the product dimension."""
    return (
        _attach(fact, dim_products, "product_id", "category_name")
        .groupBy("category_name")
        .agg(F.count(F.lit(1)).alias("n_items"), _distinct_orders(), F.sum("price").alias("revenue"))
    )


def seller_sales(fact: DataFrame) -> DataFrame:
    """Items, orders, revenue and freight per seller (NULL seller kept)."""
    return fact.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        _distinct_orders(),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
    )


def customer_state_sales(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Items, orders and revenue per customer state of the customer dimension."""
    return (
        _attach(fact, dim_customers, "customer_id", "state")
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("n_items"), _distinct_orders(), F.sum("price").alias("revenue"))
    )


def freight_share_by_state(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Freight relative to item prices per customer state, to price shipping by region.

    ``(state, n_items, revenue, freight, freight_share)`` over fact rows with both amounts;
    ``freight_share`` is freight divided by revenue, NULL when revenue is 0.
    """
    priced = fact.where(F.col("price").isNotNull() & F.col("freight_value").isNotNull())
    totals = (
        _attach(priced, dim_customers, "customer_id", "state")
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("n_items"), F.sum("price").alias("revenue"), F.sum("freight_value").alias("freight"))
    )
    return totals.withColumn("freight_share", F.when(F.col("revenue") != 0, F.col("freight") / F.col("revenue")))


def top_products_by_category(fact: DataFrame, dim_products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue per category; ties go to the smaller id.

    Spark limits each category to ``k`` rows inside every task before the shuffle, so a category
    holding most products still sends only ``k`` rows per task.
    """
    revenue = (
        fact.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("n_items"))
        .where(F.col("revenue").isNotNull())
    )
    pairs = dim_products.select("product_id", "category_name").distinct()
    ranked = revenue.join(pairs, "product_id").withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("category_name").orderBy(F.desc("revenue"), F.asc("product_id"))
        ).cast("bigint"),
    )
    return ranked.where(F.col("rank") <= k).select("category_name", "rank", "product_id", "revenue", "n_items")


def _accounts(raw_customers: DataFrame) -> DataFrame:
    return (
        raw_customers.select("customer_id", "customer_unique_id")
        .where(F.col("customer_id").isNotNull() & F.col("customer_unique_id").isNotNull())
        .distinct()
    )


def repeat_customers(stg_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Persons with two or more distinct orders, with first and last purchase times."""
    orders = stg_orders.where(F.col("order_id").isNotNull()).select("order_id", "customer_id", "purchase_ts")
    return (
        orders.join(_accounts(raw_customers), "customer_id")
        .groupBy("customer_unique_id")
        .agg(
            F.countDistinct("order_id").alias("n_orders"),
            F.min("purchase_ts").alias("first_purchase_ts"),
            F.max("purchase_ts").alias("last_purchase_ts"),
        )
        .where(F.col("n_orders") >= 2)
    )


def active_buyers_by_month_approx(stg_orders: DataFrame, raw_customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct persons ordering per purchase month (HyperLogLog++, mergeable)."""
    orders = stg_orders.where(F.col("purchase_ts").isNotNull()).select("customer_id", "purchase_ts")
    return (
        orders.join(_accounts(raw_customers), "customer_id")
        .groupBy(month_start("purchase_ts").alias("month"))
        .agg(F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("approx_buyers"))
    )


def customer_cohorts(stg_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Persons grouped by the month of their first purchase, with the share who bought again later.

    ``(cohort_month, n_buyers, n_returning, returning_share)``: a person returns when they have an
    order in a later month than their first. Two aggregations, each partial before its shuffle.
    """
    orders = stg_orders.where(F.col("purchase_ts").isNotNull()).select("customer_id", "purchase_ts")
    persons = (
        orders.join(_accounts(raw_customers), "customer_id")
        .groupBy("customer_unique_id")
        .agg(F.min("purchase_ts").alias("__first"), F.max("purchase_ts").alias("__last"))
    )
    later = month_start("__last") > month_start("__first")
    return persons.groupBy(month_start("__first").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("n_buyers"),
        F.count_if(later).alias("n_returning"),
        (F.count_if(later) / F.count(F.lit(1))).alias("returning_share"),
    )


def payment_mix(fact_payments: DataFrame) -> DataFrame:
    """Payments, orders, total value and mean instalments per payment type."""
    return fact_payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("n_payments"),
        _distinct_orders(),
        F.sum("payment_value").alias("total_value"),
        F.avg("payment_installments").alias("avg_installments"),
    )


def review_score_summary(fact_reviews: DataFrame) -> DataFrame:
    """Reviews, mean score and share of scores 1-2 per month of review creation."""
    scored = F.count("review_score")
    low = F.count_if(F.col("review_score").isin(1, 2))
    return fact_reviews.groupBy(month_start("review_creation_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("review_score").alias("avg_score"),
        F.when(scored > 0, low / scored).alias("low_share"),
    )


def delivery_performance(raw_orders: DataFrame) -> DataFrame:
    """Delivered orders per purchase month: count, mean days to deliver, deliveries after the estimate."""
    orders = raw_orders.select(
        F.col("order_status"),
        to_timestamp_ntz("order_purchase_timestamp").alias("purchase_ts"),
        to_timestamp_ntz("order_delivered_customer_date").alias("delivered_ts"),
        to_timestamp_ntz("order_estimated_delivery_date").alias("estimated_ts"),
    ).where(
        (F.col("order_status") == "delivered")
        & F.col("purchase_ts").isNotNull()
        & F.col("delivered_ts").isNotNull()
    )
    seconds = F.expr("timestampdiff(SECOND, purchase_ts, delivered_ts)")
    return orders.groupBy(month_start("purchase_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.avg(seconds / F.lit(86400.0)).alias("avg_delivery_days"),
        F.count_if(F.col("delivered_ts") > F.col("estimated_ts")).alias("late_orders"),
    )


def seller_review_scores(fact: DataFrame, fact_reviews: DataFrame) -> DataFrame:
    """Mean review score of the orders each seller sold into; an order of two sellers counts for both."""
    pairs = fact.where(F.col("seller_id").isNotNull()).select("seller_id", "order_id").distinct()
    reviews = fact_reviews.select("order_id", "review_score")
    return (
        pairs.join(reviews, "order_id")
        .groupBy("seller_id")
        .agg(
            _distinct_orders(),
            F.count(F.lit(1)).alias("n_reviews"),
            F.avg("review_score").alias("avg_score"),
        )
    )


def seller_handling_times(raw_order_items: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Per seller: items handed to the carrier, how many after the item's shipping limit, mean lateness.

    Items need a seller, a shipping limit and their order's carrier hand-off time.
    ``(seller_id, n_items, late_items, avg_days_after_limit)``; negative days are early hand-offs.
    """
    items = raw_order_items.where(F.col("seller_id").isNotNull()).select(
        "order_id", "seller_id", to_timestamp_ntz("shipping_limit_date").alias("limit_ts")
    )
    orders = raw_orders.select(
        F.col("order_id").alias("__order"), to_timestamp_ntz("order_delivered_carrier_date").alias("carrier_ts")
    )
    joined = items.join(orders, F.col("order_id") == F.col("__order")).where(
        F.col("limit_ts").isNotNull() & F.col("carrier_ts").isNotNull()
    )
    seconds = F.expr("timestampdiff(SECOND, limit_ts, carrier_ts)")
    return joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_if(F.col("carrier_ts") > F.col("limit_ts")).alias("late_items"),
        F.avg(seconds / F.lit(86400.0)).alias("avg_days_after_limit"),
    )


def category_review_scores(fact: DataFrame, dim_products: DataFrame, fact_reviews: DataFrame) -> DataFrame:
    """Mean review score per product category; a review covers its whole order.

    Each distinct (order, category) of the sales fact is joined to the order's reviews; an order
    with products of two categories counts for both. ``(category_name, n_orders, n_reviews,
    avg_score)``.
    """
    pairs = dim_products.select("product_id", "category_name").distinct()
    order_categories = fact.select("order_id", "product_id").join(pairs, "product_id").select("order_id", "category_name").distinct()
    return (
        order_categories.join(fact_reviews.select("order_id", "review_score"), "order_id")
        .groupBy("category_name")
        .agg(_distinct_orders(), F.count(F.lit(1)).alias("n_reviews"), F.avg("review_score").alias("avg_score"))
    )


def geolocation_centroids(stg_geolocation: DataFrame) -> DataFrame:
    """Points and mean latitude and longitude per zip prefix (NULL zip kept)."""
    return stg_geolocation.groupBy("zip_code").agg(
        F.count(F.lit(1)).alias("n_points"), F.avg("lat").alias("lat"), F.avg("lng").alias("lng")
    )


def order_value_reconciliation(raw_order_items: DataFrame, raw_order_payments: DataFrame) -> DataFrame:
    """Per order: item rows and value against payment rows and total, and their difference.

    Both sides are aggregated by ``order_id`` first, so the full outer join meets two inputs
    already partitioned on its key and needs no further shuffle.
    """
    items = (
        raw_order_items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.sum(F.col("price").cast("double") + F.col("freight_value").cast("double")).alias("items_total"),
        )
    )
    payments = (
        raw_order_payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("n_payments"), F.sum(F.col("payment_value").cast("double")).alias("payments_total"))
    )
    return items.join(payments, "order_id", "full_outer").select(
        "order_id",
        F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
        "items_total",
        F.coalesce("n_payments", F.lit(0)).cast("bigint").alias("n_payments"),
        "payments_total",
        (F.col("payments_total") - F.col("items_total")).alias("difference"),
    )


# Reference SQL (DuckDB dialect, over the raw tables by name) stating what each report returns.

_FACT = f"({FACT_SALES_SQL})"
_PRODUCTS = f"({DIM_PRODUCTS_SQL})"

SALES_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', purchase_ts) AS DATE) AS month, count(*) AS n_items,
       count(DISTINCT order_id) AS n_orders, sum(price) AS revenue, sum(freight_value) AS freight,
       sum(total_item_value) AS total_value
FROM {_FACT} f GROUP BY 1"""

SALES_BY_CATEGORY_SQL = f"""
SELECT p.category_name, count(*) AS n_items, count(DISTINCT f.order_id) AS n_orders, sum(f.price) AS revenue
FROM {_FACT} f LEFT JOIN (SELECT DISTINCT product_id, category_name FROM {_PRODUCTS} d) p
  ON f.product_id = p.product_id
GROUP BY p.category_name"""

SELLER_SALES_SQL = f"""
SELECT seller_id, count(*) AS n_items, count(DISTINCT order_id) AS n_orders, sum(price) AS revenue,
       sum(freight_value) AS freight
FROM {_FACT} f GROUP BY seller_id"""

CUSTOMER_STATE_SALES_SQL = f"""
SELECT c.state, count(*) AS n_items, count(DISTINCT f.order_id) AS n_orders, sum(f.price) AS revenue
FROM {_FACT} f LEFT JOIN (SELECT DISTINCT customer_id, state FROM ({DIM_CUSTOMERS_SQL}) d) c
  ON f.customer_id = c.customer_id
GROUP BY c.state"""

FREIGHT_SHARE_BY_STATE_SQL = f"""
WITH t AS (
    SELECT c.state, count(*) AS n_items, sum(f.price) AS revenue, sum(f.freight_value) AS freight
    FROM {_FACT} f LEFT JOIN (SELECT DISTINCT customer_id, state FROM ({DIM_CUSTOMERS_SQL}) d) c
      ON f.customer_id = c.customer_id
    WHERE f.price IS NOT NULL AND f.freight_value IS NOT NULL
    GROUP BY c.state
)
SELECT state, n_items, revenue, freight, CASE WHEN revenue <> 0 THEN freight / revenue END AS freight_share FROM t"""

TOP_PRODUCTS_BY_CATEGORY_SQL = f"""
WITH revenue AS (
    SELECT product_id, sum(price) AS revenue, count(*) AS n_items
    FROM {_FACT} f WHERE product_id IS NOT NULL GROUP BY product_id HAVING sum(price) IS NOT NULL
), ranked AS (
    SELECT p.category_name, r.product_id, r.revenue, r.n_items,
           row_number() OVER (PARTITION BY p.category_name ORDER BY r.revenue DESC, r.product_id ASC) AS rank
    FROM revenue r JOIN (SELECT DISTINCT product_id, category_name FROM {_PRODUCTS} d) p
      ON r.product_id = p.product_id
)
SELECT category_name, rank, product_id, revenue, n_items FROM ranked WHERE rank <= 10"""

_ACCOUNTS = """(SELECT DISTINCT customer_id, customer_unique_id FROM raw_customers
   WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL)"""

REPEAT_CUSTOMERS_SQL = f"""
SELECT a.customer_unique_id, count(DISTINCT o.order_id) AS n_orders,
       min(o.purchase_ts) AS first_purchase_ts, max(o.purchase_ts) AS last_purchase_ts
FROM ({STG_ORDERS_SQL}) o JOIN {_ACCOUNTS} a ON o.customer_id = a.customer_id
WHERE o.order_id IS NOT NULL
GROUP BY a.customer_unique_id HAVING count(DISTINCT o.order_id) >= 2"""

ACTIVE_BUYERS_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', o.purchase_ts) AS DATE) AS month,
       CAST(count(DISTINCT a.customer_unique_id) AS DOUBLE) AS approx_buyers
FROM ({STG_ORDERS_SQL}) o JOIN {_ACCOUNTS} a ON o.customer_id = a.customer_id
WHERE o.purchase_ts IS NOT NULL
GROUP BY 1"""

CUSTOMER_COHORTS_SQL = f"""
WITH persons AS (
    SELECT a.customer_unique_id, min(o.purchase_ts) AS first_ts, max(o.purchase_ts) AS last_ts
    FROM ({STG_ORDERS_SQL}) o JOIN {_ACCOUNTS} a ON o.customer_id = a.customer_id
    WHERE o.purchase_ts IS NOT NULL
    GROUP BY a.customer_unique_id
)
SELECT CAST(date_trunc('month', first_ts) AS DATE) AS cohort_month, count(*) AS n_buyers,
       count(*) FILTER (WHERE date_trunc('month', last_ts) > date_trunc('month', first_ts)) AS n_returning,
       count(*) FILTER (WHERE date_trunc('month', last_ts) > date_trunc('month', first_ts)) / count(*) AS returning_share
FROM persons GROUP BY 1"""

PAYMENT_MIX_SQL = f"""
SELECT payment_type, count(*) AS n_payments, count(DISTINCT order_id) AS n_orders,
       sum(payment_value) AS total_value, avg(payment_installments) AS avg_installments
FROM ({FACT_PAYMENTS_SQL}) p GROUP BY payment_type"""

REVIEW_SCORE_SUMMARY_SQL = f"""
SELECT CAST(date_trunc('month', review_creation_ts) AS DATE) AS month, count(*) AS n_reviews,
       avg(review_score) AS avg_score,
       CASE WHEN count(review_score) > 0
            THEN count(*) FILTER (WHERE review_score IN (1, 2)) / count(review_score) END AS low_share
FROM ({FACT_REVIEWS_SQL}) r GROUP BY 1"""

DELIVERY_PERFORMANCE_SQL = """
WITH o AS (
    SELECT CAST(order_purchase_timestamp AS TIMESTAMP) AS purchase_ts,
           CAST(order_delivered_customer_date AS TIMESTAMP) AS delivered_ts,
           CAST(order_estimated_delivery_date AS TIMESTAMP) AS estimated_ts
    FROM raw_orders WHERE order_status = 'delivered'
)
SELECT CAST(date_trunc('month', purchase_ts) AS DATE) AS month, count(*) AS n_orders,
       avg((epoch(delivered_ts) - epoch(purchase_ts)) / 86400.0) AS avg_delivery_days,
       count(*) FILTER (WHERE delivered_ts > estimated_ts) AS late_orders
FROM o WHERE purchase_ts IS NOT NULL AND delivered_ts IS NOT NULL
GROUP BY 1"""

SELLER_REVIEW_SCORES_SQL = f"""
WITH pairs AS (SELECT DISTINCT seller_id, order_id FROM {_FACT} f WHERE seller_id IS NOT NULL)
SELECT p.seller_id, count(DISTINCT p.order_id) AS n_orders, count(*) AS n_reviews,
       avg(r.review_score) AS avg_score
FROM pairs p JOIN ({FACT_REVIEWS_SQL}) r ON p.order_id = r.order_id
GROUP BY p.seller_id"""

SELLER_HANDLING_TIMES_SQL = """
WITH j AS (
    SELECT i.seller_id, CAST(i.shipping_limit_date AS TIMESTAMP) AS limit_ts,
           CAST(o.order_delivered_carrier_date AS TIMESTAMP) AS carrier_ts
    FROM raw_order_items i JOIN raw_orders o ON i.order_id = o.order_id
    WHERE i.seller_id IS NOT NULL
)
SELECT seller_id, count(*) AS n_items, count(*) FILTER (WHERE carrier_ts > limit_ts) AS late_items,
       avg((epoch(carrier_ts) - epoch(limit_ts)) / 86400.0) AS avg_days_after_limit
FROM j WHERE limit_ts IS NOT NULL AND carrier_ts IS NOT NULL
GROUP BY seller_id"""

CATEGORY_REVIEW_SCORES_SQL = f"""
WITH oc AS (
    SELECT DISTINCT f.order_id, p.category_name
    FROM {_FACT} f JOIN (SELECT DISTINCT product_id, category_name FROM {_PRODUCTS} d) p ON f.product_id = p.product_id
)
SELECT oc.category_name, count(DISTINCT oc.order_id) AS n_orders, count(*) AS n_reviews, avg(r.review_score) AS avg_score
FROM oc JOIN ({FACT_REVIEWS_SQL}) r ON oc.order_id = r.order_id
GROUP BY oc.category_name"""

GEOLOCATION_CENTROIDS_SQL = f"""
SELECT zip_code, count(*) AS n_points, avg(lat) AS lat, avg(lng) AS lng
FROM ({STG_GEOLOCATION_SQL}) g GROUP BY zip_code"""

ORDER_VALUE_RECONCILIATION_SQL = """
WITH i AS (
    SELECT order_id, count(*) AS n_items, sum(price + freight_value) AS items_total
    FROM raw_order_items WHERE order_id IS NOT NULL GROUP BY order_id
), p AS (
    SELECT order_id, count(*) AS n_payments, sum(payment_value) AS payments_total
    FROM raw_order_payments WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT coalesce(i.order_id, p.order_id) AS order_id, coalesce(i.n_items, 0) AS n_items, i.items_total,
       coalesce(p.n_payments, 0) AS n_payments, p.payments_total,
       p.payments_total - i.items_total AS difference
FROM i FULL OUTER JOIN p ON i.order_id = p.order_id"""

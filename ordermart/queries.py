"""Ready-to-run queries over a folder of raw tables (``<folder>/raw_<table>.parquet``).

Each function takes ``(spark, folder)``, reads the raw tables it needs and returns the result
as a lazy DataFrame. Queries whose contract is to publish a relation also publish it, in a
fresh warehouse database below the session's shared folder, and return the published rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.columns import stringify_columns, to_timestamp_ntz
from ordermart.operators import checks, contracts, marts, quality, reports, staging
from ordermart.operators.incremental import full_refresh as refresh_fact_sales
from ordermart.operators.incremental import high_water_mark, stored_fact_columns
from ordermart.plans import jobs
from ordermart.session import run_dir
from ordermart.sources.catalog import Warehouse, source_scan
from ordermart.sources.files import parquet_table
from ordermart.sources.lake import write_snapshot
from ordermart.tables import RAW_TABLES


def raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return parquet_table(spark, folder, name)


def raw_tables(spark: SparkSession, folder: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    return {n: raw(spark, folder, n) for n in names}


def staged(spark: SparkSession, folder: str, model: str) -> DataFrame:
    return staging.stage(model, raw(spark, folder, staging.raw_table_of(model)))


def new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A fresh warehouse database for one run, stored below the shared folder."""
    root = run_dir(spark, label)
    return Warehouse.open(spark, f"ordermart_{label}_{uuid.uuid4().hex[:8]}", f"{root}/warehouse")


def warehouse_over(spark: SparkSession, folder: str, label: str, names=RAW_TABLES) -> Warehouse:
    """A fresh warehouse whose raw tables read the given files in place (nothing is copied)."""
    wh = new_warehouse(spark, label)
    for n in names:
        wh.attach(n, f"{folder.rstrip('/')}/{n}.parquet")
    return wh


# Staging views -------------------------------------------------------------------------------

def stg_customers(spark, folder):
    return staged(spark, folder, "stg_customers")


def stg_sellers(spark, folder):
    return staged(spark, folder, "stg_sellers")


def stg_geolocation(spark, folder):
    return staged(spark, folder, "stg_geolocation")


def stg_products(spark, folder):
    return staged(spark, folder, "stg_products")


def stg_category_translations(spark, folder):
    return staged(spark, folder, "stg_category_translations")


def stg_orders(spark, folder):
    return staged(spark, folder, "stg_orders")


def stg_order_items(spark, folder):
    return staged(spark, folder, "stg_order_items")


def stg_order_payments(spark, folder):
    return staged(spark, folder, "stg_order_payments")


def stg_order_reviews(spark, folder):
    return staged(spark, folder, "stg_order_reviews")


# Marts, built lazily ---------------------------------------------------------------------------

def build_dim_customers(spark, folder):
    return marts.dim_customers(stg_customers(spark, folder))


def build_dim_sellers(spark, folder):
    return marts.dim_sellers(stg_sellers(spark, folder))


def build_dim_products(spark, folder):
    return marts.dim_products(stg_products(spark, folder), stg_category_translations(spark, folder))


def build_fact_sales(spark, folder):
    return marts.fact_sales(stg_order_items(spark, folder), stg_orders(spark, folder))


def build_fact_payments(spark, folder):
    return marts.fact_payments(stg_order_payments(spark, folder), stg_orders(spark, folder))


def build_fact_reviews(spark, folder):
    return marts.fact_reviews(stg_order_reviews(spark, folder), stg_orders(spark, folder))


# Marts, published as catalog tables --------------------------------------------------------------

def dim_customers(spark, folder):
    return new_warehouse(spark, "dim_customers").publish_table(build_dim_customers(spark, folder), "dim_customers")


def dim_sellers(spark, folder):
    return new_warehouse(spark, "dim_sellers").publish_table(build_dim_sellers(spark, folder), "dim_sellers")


def dim_products(spark, folder):
    return new_warehouse(spark, "dim_products").publish_table(build_dim_products(spark, folder), "dim_products")


def fact_sales(spark, folder):
    """Build the sales fact fully and publish it (stored partitioned by purchase month)."""
    wh = new_warehouse(spark, "fact_sales")
    return stored_fact_columns(refresh_fact_sales(wh, stg_order_items(spark, folder), stg_orders(spark, folder)))


def fact_payments(spark, folder):
    return new_warehouse(spark, "fact_payments").publish_table(build_fact_payments(spark, folder), "fact_payments")


def fact_reviews(spark, folder):
    return new_warehouse(spark, "fact_reviews").publish_table(build_fact_reviews(spark, folder), "fact_reviews")


def full_refresh(spark, folder):
    """Rebuild and publish the sales fact from scratch."""
    wh = new_warehouse(spark, "full_refresh")
    return stored_fact_columns(refresh_fact_sales(wh, stg_order_items(spark, folder), stg_orders(spark, folder)))


def publish_table(spark, folder):
    """Publish the product dimension as a catalog table and read it back."""
    return dim_products(spark, folder)


def publish_view(spark, folder):
    """Publish the orders staging view over the raw orders table and read it back."""
    wh = warehouse_over(spark, folder, "publish_view", ["raw_orders"])
    return wh.publish_view("stg_orders", staging.view_sql("stg_orders", wh.name("raw_orders")))


def source_scan_raw_sellers(spark, folder):
    wh = warehouse_over(spark, folder, "source_scan", ["raw_sellers"])
    return source_scan(wh, "raw_sellers")


def build_star_schema(spark, folder):
    wh = warehouse_over(spark, folder, "build_star_schema")
    return jobs.build_star_schema(wh)


# Data tests -------------------------------------------------------------------------------------

def _test_models(spark, folder) -> dict[str, DataFrame]:
    return {
        "dim_customers": build_dim_customers(spark, folder),
        "dim_sellers": build_dim_sellers(spark, folder),
        "fact_sales": build_fact_sales(spark, folder),
    }


def check_suite(spark, folder):
    return checks.check_suite(_test_models(spark, folder))


def _declared(kind: str, model: str, column: str):
    def run(spark, folder):
        test = next(t for t in checks.DECLARED_TESTS if (t.kind, t.model, t.column) == (kind, model, column))
        return checks.offending_rows(test, _test_models(spark, folder))

    run.__name__ = f"{kind}_{model}_{column}"
    run.__doc__ = f"Offending rows of the declared {kind} test on {model}.{column}."
    return run


not_null_dim_customers_customer_id = _declared("not_null", "dim_customers", "customer_id")
not_null_dim_sellers_seller_id = _declared("not_null", "dim_sellers", "seller_id")
not_null_fact_sales_order_id = _declared("not_null", "fact_sales", "order_id")
not_null_fact_sales_customer_id = _declared("not_null", "fact_sales", "customer_id")
not_null_fact_sales_seller_id = _declared("not_null", "fact_sales", "seller_id")
not_null_fact_sales_price = _declared("not_null", "fact_sales", "price")
unique_dim_customers_customer_id = _declared("unique", "dim_customers", "customer_id")
unique_dim_sellers_seller_id = _declared("unique", "dim_sellers", "seller_id")
relationships_fact_sales_customer_id = _declared("relationships", "fact_sales", "customer_id")
relationships_fact_sales_seller_id = _declared("relationships", "fact_sales", "seller_id")


def check_verdict_fact_sales_price(spark, folder):
    """Verdict of the not-null test on ``fact_sales.price``."""
    return checks.check_verdict(not_null_fact_sales_price(spark, folder))


# Contracts --------------------------------------------------------------------------------------

def _orders_contract():
    return contracts.find_contract("raw_orders")


def contract_required(spark, folder):
    return contracts.contract_required(raw(spark, folder, "raw_orders"), _orders_contract())


def contract_types(spark, folder):
    return contracts.contract_types(raw(spark, folder, "raw_orders"), _orders_contract())


def contract_enum(spark, folder):
    return contracts.contract_enum(raw(spark, folder, "raw_orders"), _orders_contract(), "order_status")


def contract_violations(spark, folder):
    return contracts.contract_violations(raw(spark, folder, "raw_orders"), _orders_contract(), "raw_orders")


def contract_gate(spark, folder):
    """Contract verdict of each of the nine raw tables (the gate itself raises on a failure)."""
    return contracts.contract_report(raw_tables(spark, folder))


def contract_gate_strict(spark, folder):
    return contracts.contract_report(raw_tables(spark, folder), strict=True)


# Reports ----------------------------------------------------------------------------------------

def sales_by_month(spark, folder):
    return reports.sales_by_month(build_fact_sales(spark, folder))


def sales_by_category(spark, folder):
    return reports.sales_by_category(build_fact_sales(spark, folder), build_dim_products(spark, folder))


def seller_sales(spark, folder):
    return reports.seller_sales(build_fact_sales(spark, folder))


def customer_state_sales(spark, folder):
    return reports.customer_state_sales(build_fact_sales(spark, folder), build_dim_customers(spark, folder))


def freight_share_by_state(spark, folder):
    return reports.freight_share_by_state(build_fact_sales(spark, folder), build_dim_customers(spark, folder))


def top_products_by_category(spark, folder):
    return reports.top_products_by_category(build_fact_sales(spark, folder), build_dim_products(spark, folder))


def repeat_customers(spark, folder):
    return reports.repeat_customers(stg_orders(spark, folder), raw(spark, folder, "raw_customers"))


def active_buyers_by_month_approx(spark, folder):
    return reports.active_buyers_by_month_approx(stg_orders(spark, folder), raw(spark, folder, "raw_customers"))


def customer_cohorts(spark, folder):
    return reports.customer_cohorts(stg_orders(spark, folder), raw(spark, folder, "raw_customers"))


def payment_mix(spark, folder):
    return reports.payment_mix(build_fact_payments(spark, folder))


def review_score_summary(spark, folder):
    return reports.review_score_summary(build_fact_reviews(spark, folder))


def delivery_performance(spark, folder):
    return reports.delivery_performance(raw(spark, folder, "raw_orders"))


def seller_review_scores(spark, folder):
    return reports.seller_review_scores(build_fact_sales(spark, folder), build_fact_reviews(spark, folder))


def seller_handling_times(spark, folder):
    return reports.seller_handling_times(raw(spark, folder, "raw_order_items"), raw(spark, folder, "raw_orders"))


def category_review_scores(spark, folder):
    return reports.category_review_scores(
        build_fact_sales(spark, folder), build_dim_products(spark, folder), build_fact_reviews(spark, folder)
    )


def geolocation_centroids(spark, folder):
    return reports.geolocation_centroids(stg_geolocation(spark, folder))


def order_value_reconciliation(spark, folder):
    return reports.order_value_reconciliation(raw(spark, folder, "raw_order_items"), raw(spark, folder, "raw_order_payments"))


# Quality reports --------------------------------------------------------------------------------

def orphan_rows_report(spark, folder):
    return quality.orphan_rows_report(raw_tables(spark, folder))


def duplicate_rows_report(spark, folder):
    return quality.duplicate_rows_report(raw_tables(spark, folder))


def raw_key_uniqueness(spark, folder):
    return quality.raw_key_uniqueness(raw_tables(spark, folder))


def null_profile(spark, folder):
    return quality.null_profile(raw_tables(spark, folder))



# Lake and ingest jobs -----------------------------------------------------------------------------

# Run date used when these jobs are run as queries over a folder of tables.
RUN_DATE = "2022-08-01"


def _source(spark, folder):
    return lambda table: raw(spark, folder, table)


def snapshot_write(spark, folder):
    """Write raw_orders as the lake snapshot of the run date; ``(table_name, run_date, n_rows)``."""
    lake = f"{run_dir(spark, 'snapshot_write')}/lake"
    n = write_snapshot(raw(spark, folder, "raw_orders"), lake, "raw_orders", RUN_DATE)
    return spark.createDataFrame(
        [("raw_orders", dt.date.fromisoformat(RUN_DATE), n)], "table_name string, run_date date, n_rows bigint"
    )


def extract_to_lake(spark, folder):
    """Extract each raw table to the lake for the run date; rows for the tables that passed their contract."""
    lake = f"{run_dir(spark, 'extract_to_lake')}/lake"
    written = []
    for t in RAW_TABLES:
        try:
            written.append(jobs.extract_to_lake(raw(spark, folder, t), t, RUN_DATE, lake))
        except contracts.ContractViolation:
            continue
    if not written:
        return spark.createDataFrame([], "table_name string, run_date date, n_rows bigint")
    return reduce(DataFrame.unionByName, written)


def daily_ingest(spark, folder):
    """Ingest the nine raw tables for the run date into a fresh lake and warehouse."""
    base = run_dir(spark, "daily_ingest")
    wh = Warehouse.open(spark, f"ordermart_daily_ingest_{uuid.uuid4().hex[:8]}", f"{base}/warehouse")
    return jobs.daily_ingest(_source(spark, folder), wh, f"{base}/lake", RUN_DATE, RAW_TABLES)


# Further queries ---------------------------------------------------------------------------------

def global_row_counts(spark, folder):
    """Rows of each raw table: ``(table_name, n_rows)``."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(n).alias("table_name"), "n_rows") for n, df in raw_tables(spark, folder).items()]
    return reduce(DataFrame.unionByName, parts)


def items_per_order(spark, folder):
    """Item rows and distinct products per order id (NULL id kept as one group)."""
    return raw(spark, folder, "raw_order_items").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.countDistinct("product_id").alias("n_products")
    )


def fact_sales_sql(spark, folder):
    """The sales fact as one Spark SQL statement with named subqueries."""
    return spark.sql(
        marts.FACT_SALES_SPARK_SQL,
        raw_orders=raw(spark, folder, "raw_orders"),
        raw_order_items=raw(spark, folder, "raw_order_items"),
    )


GLOBAL_ROW_COUNTS_SQL = "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM {t}" for t in RAW_TABLES)

ITEMS_PER_ORDER_SQL = """
SELECT order_id, count(*) AS n_items, count(DISTINCT product_id) AS n_products
FROM raw_order_items GROUP BY order_id"""


# Building blocks, each shown on the given tables -------------------------------------------------

def items_without_price(spark, folder):
    """Order items whose price is NULL (a NULL filter)."""
    return raw(spark, folder, "raw_order_items").where(F.col("price").isNull())


def persons_with_several_accounts(spark, folder):
    """Persons holding more than one customer account (a filter on an aggregate)."""
    return (
        raw(spark, folder, "raw_customers")
        .where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(F.countDistinct("customer_id").alias("n_accounts"))
        .where(F.col("n_accounts") > 1)
    )


def items_without_order(spark, folder):
    """Order items whose non-NULL order id matches no order (an anti join)."""
    items = raw(spark, folder, "raw_order_items").where(F.col("order_id").isNotNull())
    orders = raw(spark, folder, "raw_orders").select(F.col("order_id").alias("__o"))
    return items.join(orders, F.col("order_id") == F.col("__o"), "left_anti")


def rows_per_order(spark, folder):
    """Item rows per order id: ``(order_id, n_records)`` (a grouped count)."""
    return raw(spark, folder, "raw_order_items").groupBy("order_id").agg(F.count(F.lit(1)).alias("n_records"))


def latest_update(spark, folder):
    """The latest ``updated_at`` of the fully built sales fact (an ungrouped maximum)."""
    return high_water_mark(build_fact_sales(spark, folder))


def order_items_as_text(spark, folder):
    """raw_order_items with every value rendered as text, as a record validator sees it."""
    return stringify_columns(raw(spark, folder, "raw_order_items"))


def review_times(spark, folder):
    """Review creation and answer times read as zoneless timestamps."""
    return raw(spark, folder, "raw_order_reviews").select(
        "review_id",
        to_timestamp_ntz("review_creation_date").alias("review_creation_ts"),
        to_timestamp_ntz("review_answer_timestamp").alias("review_answer_ts"),
    )


def order_last_event(spark, folder):
    """Each order's latest lifecycle event, ignoring missing steps."""
    return stg_orders(spark, folder).select("order_id", "updated_at")


def product_categories(spark, folder):
    """Each product's category with fallbacks: English name, else original name, else 'unknown'."""
    return build_dim_products(spark, folder).select("product_id", "category_name")


def item_values(spark, folder):
    """Each item's price plus freight, unrounded, NULL when either is NULL."""
    return stg_order_items(spark, folder).select("order_id", "order_item_id", "price", "freight_value", "total_item_value")


ITEMS_WITHOUT_PRICE_SQL = "SELECT * FROM raw_order_items WHERE price IS NULL"

PERSONS_WITH_SEVERAL_ACCOUNTS_SQL = """
SELECT customer_unique_id, count(DISTINCT customer_id) AS n_accounts
FROM raw_customers WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id HAVING count(DISTINCT customer_id) > 1"""

ITEMS_WITHOUT_ORDER_SQL = """
SELECT * FROM raw_order_items i
WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = i.order_id)"""

ROWS_PER_ORDER_SQL = "SELECT order_id, count(*) AS n_records FROM raw_order_items GROUP BY order_id"

REVIEW_TIMES_SQL = """
SELECT review_id, CAST(review_creation_date AS TIMESTAMP) AS review_creation_ts,
       CAST(review_answer_timestamp AS TIMESTAMP) AS review_answer_ts
FROM raw_order_reviews"""

LATEST_UPDATE_SQL = f"SELECT max(updated_at) AS mark FROM ({marts.FACT_SALES_SQL}) f"

ORDER_LAST_EVENT_SQL = f"SELECT order_id, updated_at FROM ({staging.STG_ORDERS_SQL}) o"

PRODUCT_CATEGORIES_SQL = f"SELECT product_id, category_name FROM ({marts.DIM_PRODUCTS_SQL}) p"

ITEM_VALUES_SQL = f"SELECT order_id, order_item_id, price, freight_value, total_item_value FROM ({staging.STG_ORDER_ITEMS_SQL}) i"

"""Data tests on the built marts: not null, unique and relationships, with their verdicts.

Each test is a query for its offending rows. The suite runs the ten declared tests as one Spark query:
a single grouping of all tested values yields every count that the tests need.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.columns import nonzero_flag
from ordermart.operators.marts import DIM_CUSTOMERS_SQL, DIM_SELLERS_SQL, FACT_SALES_SQL


@dataclass(frozen=True)
class DataTest:
    kind: str  # "not_null", "unique" or "relationships"
    model: str
    column: str
    parent: str | None = None
    parent_column: str | None = None

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.model}_{self.column}"


# The ten tests declared on the marts.
DECLARED_TESTS: tuple[DataTest, ...] = (
    DataTest("not_null", "dim_customers", "customer_id"),
    DataTest("unique", "dim_customers", "customer_id"),
    DataTest("not_null", "dim_sellers", "seller_id"),
    DataTest("unique", "dim_sellers", "seller_id"),
    DataTest("not_null", "fact_sales", "order_id"),
    DataTest("not_null", "fact_sales", "customer_id"),
    DataTest("not_null", "fact_sales", "seller_id"),
    DataTest("not_null", "fact_sales", "price"),
    DataTest("relationships", "fact_sales", "customer_id", "dim_customers", "customer_id"),
    DataTest("relationships", "fact_sales", "seller_id", "dim_sellers", "seller_id"),
)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """One row per row whose ``column`` is NULL."""
    return df.where(F.col(column).isNull()).select(column)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value held by more than one row: ``(unique_field, n_records)``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
        .select(F.col(column).alias("unique_field"), "n_records")
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """One row per child row whose non-NULL ``column`` equals no ``parent.field``: ``(from_field)``.

    A left anti join; adaptive execution splits a skewed child key across tasks.
    """
    keys = parent.select(F.col(field).alias("__parent_key"))
    return (
        child.where(F.col(column).isNotNull())
        .join(keys, F.col(column) == F.col("__parent_key"), "left_anti")
        .select(F.col(column).alias("from_field"))
    )


def check_verdict(offending: DataFrame) -> DataFrame:
    """Reduce a test's offending rows to ``(failures, should_warn, should_error)``."""
    failures = F.count(F.lit(1)).alias("failures")
    return offending.agg(failures).select(
        "failures",
        nonzero_flag("failures").alias("should_warn"),
        nonzero_flag("failures").alias("should_error"),
    )


def offending_rows(test: DataTest, models: Mapping[str, DataFrame]) -> DataFrame:
    """The offending rows of one declared test."""
    df = models[test.model]
    if test.kind == "not_null":
        return check_not_null(df, test.column)
    if test.kind == "unique":
        return check_unique(df, test.column)
    if test.kind == "relationships":
        return check_relationships(df, test.column, models[test.parent], test.parent_column)
    raise ValueError(f"unknown test kind {test.kind!r}")


def check_suite(models: Mapping[str, DataFrame], tests: Sequence[DataTest] = DECLARED_TESTS) -> DataFrame:
    """Run ``tests`` on ``models``: ``(test_name, failures, status, should_warn, should_error)``.

    Every model is read once and gives one narrow row for each tested value: the column, whose values a
    relationship shares with its parent's, the value, and the source that holds it. One grouping of them
    all then has what each test needs, without any join. Rows are counted before they are shuffled, so a
    hot value costs no more than others. Tests only read; they change nothing.
    """
    sources = sorted({(t.model, t.column) for t in tests} | {(t.parent, t.parent_column) for t in tests if t.parent})
    number = {source: i for i, source in enumerate(sources)}
    # (column whose values are compared, source) of every value that is needed as such.
    compared = set()
    for t in tests:
        if t.kind == "unique":
            compared.add((number[t.model, t.column],) * 2)
        elif t.kind == "relationships":
            parent = number[t.parent, t.parent_column]
            compared |= {(parent, parent), (parent, number[t.model, t.column])}
    column_of = {source: column for column, source in sorted(compared)}

    # Expressions are SQL text: they are parsed at once, where each function call would cost a round trip.
    parts = []
    for model in sorted({m for m, _ in sources}):
        rows = []
        for i, name in ((i, name) for i, (m, name) in enumerate(sources) if m == model):
            columns = [c for c, source in sorted(compared) if source == i]
            rows += [f"struct({c} AS column, {i} AS source, cast(`{name}` AS string) AS value)" for c in columns]
            if not columns:
                # Only whether the value is NULL matters.
                rows.append(f"if(`{name}` IS NULL, struct({i} AS column, {i} AS source, cast(NULL AS string) AS value), NULL)")
        parts.append(models[model].selectExpr(f"inline(array({', '.join(rows)}))"))
    counts = [F.expr(f"count_if(source = {i}) AS n_{i}") for i in range(len(sources))]
    counted = reduce(DataFrame.union, parts).where("source IS NOT NULL").groupBy("column", "value").agg(*counts)

    results = []
    for t in tests:
        own = number[t.model, t.column]
        if t.kind == "not_null":
            failures = f"sum(if(column = {column_of.get(own, own)} AND value IS NULL, n_{own}, 0))"
        elif t.kind == "unique":
            failures = f"count_if(column = {own} AND value IS NOT NULL AND n_{own} > 1)"
        elif t.kind == "relationships":
            parent = number[t.parent, t.parent_column]
            failures = f"sum(if(column = {parent} AND value IS NOT NULL AND n_{parent} = 0, n_{own}, 0))"
        else:
            raise ValueError(f"unknown test kind {t.kind!r}")
        results.append(f"struct('{t.name}' AS test_name, coalesce({failures}, 0L) AS failures)")
    return counted.selectExpr(f"inline(array({', '.join(results)}))").selectExpr(
        "test_name",
        "failures",
        "if(failures = 0, 'pass', 'fail') AS status",
        "failures <> 0 AS should_warn",
        "failures <> 0 AS should_error",
    )


# Reference SQL (DuckDB dialect, over the raw tables by name) stating what each test returns.

_DIM_CUSTOMERS = f"({DIM_CUSTOMERS_SQL})"
_DIM_SELLERS = f"({DIM_SELLERS_SQL})"
_FACT_SALES = f"({FACT_SALES_SQL})"

NOT_NULL_DIM_CUSTOMERS_CUSTOMER_ID_SQL = f"SELECT customer_id FROM {_DIM_CUSTOMERS} d WHERE customer_id IS NULL"
NOT_NULL_DIM_SELLERS_SELLER_ID_SQL = f"SELECT seller_id FROM {_DIM_SELLERS} d WHERE seller_id IS NULL"
NOT_NULL_FACT_SALES_ORDER_ID_SQL = f"SELECT order_id FROM {_FACT_SALES} f WHERE order_id IS NULL"
NOT_NULL_FACT_SALES_CUSTOMER_ID_SQL = f"SELECT customer_id FROM {_FACT_SALES} f WHERE customer_id IS NULL"
NOT_NULL_FACT_SALES_SELLER_ID_SQL = f"SELECT seller_id FROM {_FACT_SALES} f WHERE seller_id IS NULL"
NOT_NULL_FACT_SALES_PRICE_SQL = f"SELECT price FROM {_FACT_SALES} f WHERE price IS NULL"

UNIQUE_DIM_CUSTOMERS_CUSTOMER_ID_SQL = f"""
SELECT customer_id AS unique_field, count(*) AS n_records
FROM {_DIM_CUSTOMERS} d WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1"""

UNIQUE_DIM_SELLERS_SELLER_ID_SQL = f"""
SELECT seller_id AS unique_field, count(*) AS n_records
FROM {_DIM_SELLERS} d WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) > 1"""

RELATIONSHIPS_FACT_SALES_CUSTOMER_ID_SQL = f"""
SELECT f.customer_id AS from_field
FROM {_FACT_SALES} f LEFT JOIN {_DIM_CUSTOMERS} d ON f.customer_id = d.customer_id
WHERE f.customer_id IS NOT NULL AND d.customer_id IS NULL"""

RELATIONSHIPS_FACT_SALES_SELLER_ID_SQL = f"""
SELECT f.seller_id AS from_field
FROM {_FACT_SALES} f LEFT JOIN (SELECT DISTINCT seller_id FROM {_DIM_SELLERS} d0) d ON f.seller_id = d.seller_id
WHERE f.seller_id IS NOT NULL AND d.seller_id IS NULL"""

CHECK_VERDICT_FACT_SALES_PRICE_SQL = f"""
SELECT count(*) AS failures, count(*) <> 0 AS should_warn, count(*) <> 0 AS should_error
FROM ({NOT_NULL_FACT_SALES_PRICE_SQL}) t"""

CHECK_SUITE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS test_name, count(*) AS failures,
       CASE WHEN count(*) = 0 THEN 'pass' ELSE 'fail' END AS status,
       count(*) <> 0 AS should_warn, count(*) <> 0 AS should_error
FROM ({sql}) t"""
    for name, sql in (
        ("not_null_dim_customers_customer_id", NOT_NULL_DIM_CUSTOMERS_CUSTOMER_ID_SQL),
        ("unique_dim_customers_customer_id", UNIQUE_DIM_CUSTOMERS_CUSTOMER_ID_SQL),
        ("not_null_dim_sellers_seller_id", NOT_NULL_DIM_SELLERS_SELLER_ID_SQL),
        ("unique_dim_sellers_seller_id", UNIQUE_DIM_SELLERS_SELLER_ID_SQL),
        ("not_null_fact_sales_order_id", NOT_NULL_FACT_SALES_ORDER_ID_SQL),
        ("not_null_fact_sales_customer_id", NOT_NULL_FACT_SALES_CUSTOMER_ID_SQL),
        ("not_null_fact_sales_seller_id", NOT_NULL_FACT_SALES_SELLER_ID_SQL),
        ("not_null_fact_sales_price", NOT_NULL_FACT_SALES_PRICE_SQL),
        ("relationships_fact_sales_customer_id", RELATIONSHIPS_FACT_SALES_CUSTOMER_ID_SQL),
        ("relationships_fact_sales_seller_id", RELATIONSHIPS_FACT_SALES_SELLER_ID_SQL),
    )
)

"""Data-quality reports over the raw layer.

Each report runs one aggregation per table (or per relation) and unions the small results,
so only a handful of rows leave the executors. Repeated keys are counted after a map-side
partial aggregation, which keeps a key held by a third of the rows from overloading one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.tables import RAW_COLUMNS


# Declared relations between raw tables: (child table, child column, parent table, parent column).
RAW_RELATIONS: tuple[tuple[str, str, str, str], ...] = (
    ("raw_orders", "customer_id", "raw_customers", "customer_id"),
    ("raw_order_items", "order_id", "raw_orders", "order_id"),
    ("raw_order_payments", "order_id", "raw_orders", "order_id"),
    ("raw_order_reviews", "order_id", "raw_orders", "order_id"),
    ("raw_order_items", "product_id", "raw_products", "product_id"),
    ("raw_order_items", "seller_id", "raw_sellers", "seller_id"),
    ("raw_products", "product_category_name", "raw_product_category_name_translation", "product_category_name"),
)

# Natural key of each raw table.
RAW_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("raw_orders", ("order_id",)),
    ("raw_customers", ("customer_id",)),
    ("raw_order_items", ("order_id", "order_item_id")),
    ("raw_order_payments", ("order_id", "payment_sequential")),
    ("raw_order_reviews", ("review_id",)),
    ("raw_products", ("product_id",)),
    ("raw_product_category_name_translation", ("product_category_name",)),
    ("raw_sellers", ("seller_id",)),
)


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def orphan_counts(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """``(orphan_rows, orphan_values)``: child rows and distinct values whose key has no parent.

    The child is reduced to ``(value, rows)`` before the anti join, so the join shuffles distinct
    values only and a hot value travels as one row.
    """
    values = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
    parents = parent.select(F.col(parent_column).alias("__p"))
    orphans = values.join(parents, F.col("__v") == F.col("__p"), "left_anti")
    return orphans.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.lit(1)).alias("orphan_values"),
    )


def orphan_rows_report(tables: Mapping[str, DataFrame], relations=RAW_RELATIONS) -> DataFrame:
    """One row per relation: ``(child_table, child_column, parent_table, orphan_rows, orphan_values)``."""
    parts = [
        orphan_counts(tables[c], cc, tables[p], pc).select(
            F.lit(c).alias("child_table"), F.lit(cc).alias("child_column"), F.lit(p).alias("parent_table"), "*"
        )
        for c, cc, p, pc in relations
    ]
    return _union(parts)


def duplicate_rows(df: DataFrame) -> DataFrame:
    """``(n_rows, n_distinct, repeated_rows)`` over whole rows; NULLs compare equal."""
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
    ).withColumn("repeated_rows", F.col("n_rows") - F.col("n_distinct"))


def duplicate_rows_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``(table_name, n_rows, n_distinct, repeated_rows)``."""
    return _union([duplicate_rows(df).select(F.lit(n).alias("table_name"), "*") for n, df in tables.items()])


def key_uniqueness(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(null_keys, repeated_keys, rows_in_repeats)`` for the key ``keys``."""
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    repeated = ~any_null & (F.col("__n") >= 2)
    return groups.agg(
        F.coalesce(F.sum(F.when(any_null, F.col("__n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(repeated).alias("repeated_keys"),
        F.coalesce(F.sum(F.when(repeated, F.col("__n"))), F.lit(0)).cast("bigint").alias("rows_in_repeats"),
    )


def raw_key_uniqueness(tables: Mapping[str, DataFrame], keys=RAW_KEYS) -> DataFrame:
    """One row per table: ``(table_name, key_columns, null_keys, repeated_keys, rows_in_repeats)``."""
    return _union(
        [
            key_uniqueness(tables[t], k).select(F.lit(t).alias("table_name"), F.lit(", ".join(k)).alias("key_columns"), "*")
            for t, k in keys
        ]
    )


def null_profile_of(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, column_name, n_rows, n_nulls)`` per column, from one pass over ``df``."""
    aggs = [F.count(F.lit(1)).alias("__n")] + [F.count_if(F.col(f"`{c}`").isNull()).alias(f"__null_{i}") for i, c in enumerate(df.columns)]
    rows = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col("__n").alias("n_rows"),
            F.col(f"__null_{i}").alias("n_nulls"),
        )
        for i, c in enumerate(df.columns)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL counts of every column of every table; one pass per table."""
    return _union([null_profile_of(df, n) for n, df in tables.items()])


# Reference SQL (DuckDB dialect, over the raw tables by name) stating what each report returns.

ORPHAN_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS child_table, '{cc}' AS child_column, '{p}' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT x.{cc}) AS orphan_values
FROM {c} x WHERE x.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{cc})"""
    for c, cc, p, pc in RAW_RELATIONS
)

DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) d) AS n_distinct,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) d) AS repeated_rows"""
    for t in RAW_COLUMNS
)

RAW_KEY_UNIQUENESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{", ".join(k)}' AS key_columns,
       (SELECT count(*) FROM {t} WHERE {" OR ".join(f"{c} IS NULL" for c in k)}) AS null_keys,
       count(*) AS repeated_keys, coalesce(sum(n), 0) AS rows_in_repeats
FROM (SELECT count(*) AS n FROM {t} WHERE {" AND ".join(f"{c} IS NOT NULL" for c in k)}
      GROUP BY {", ".join(k)} HAVING count(*) > 1) g"""
    for t, k in RAW_KEYS
)

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_nulls FROM {t}"
    for t, cols in RAW_COLUMNS.items()
    for c, _ in cols
)

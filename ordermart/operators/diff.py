"""Comparisons between versions of a table: row changes, schema changes, drift of a fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def snapshot_diff(older: DataFrame, newer: DataFrame, key: str = "order_id") -> DataFrame:
    """``(key, change)`` for each non-NULL key whose set of distinct rows differs.

    ``inserted`` when the key is only in ``newer``, ``deleted`` when only in ``older``, and
    ``updated`` when in both with different rows. Rows are first grouped by their full content
    (spreading any hot key across tasks), then by key with partial aggregation.
    """
    cols = [F.col(f"`{c}`") for c in older.columns]
    tagged = older.select(*cols, F.lit(1).alias("__old"), F.lit(0).alias("__new")).unionByName(
        newer.select(*[F.col(f"`{c}`") for c in older.columns], F.lit(0).alias("__old"), F.lit(1).alias("__new"))
    )
    rows = (
        tagged.where(F.col(key).isNotNull())
        .groupBy(*cols)
        .agg(F.max("__old").alias("__in_old"), F.max("__new").alias("__in_new"))
    )
    per_key = rows.groupBy(key).agg(
        F.max("__in_old").alias("__any_old"),
        F.max("__in_new").alias("__any_new"),
        F.min(F.col("__in_old") * F.col("__in_new")).alias("__all_shared"),
    )
    change = (
        F.when(F.col("__any_old") == 0, "inserted")
        .when(F.col("__any_new") == 0, "deleted")
        .when(F.col("__all_shared") == 0, "updated")
    )
    return per_key.select(key, change.alias("change")).where(F.col("change").isNotNull())


def schema_drift(spark: SparkSession, previous: DataFrame, new: DataFrame) -> DataFrame:
    """Columns added, dropped or retyped between two schemas; reads no rows.

    ``(column_name, change, old_type, new_type)`` with Spark's lower-case type names.
    """
    old = {f.name: f.dataType.simpleString() for f in previous.schema.fields}
    cur = {f.name: f.dataType.simpleString() for f in new.schema.fields}
    rows = []
    for name, t in cur.items():
        if name not in old:
            rows.append((name, "added", None, t))
        elif old[name] != t:
            rows.append((name, "retyped", old[name], t))
    for name, t in old.items():
        if name not in cur:
            rows.append((name, "dropped", t, None))
    return spark.createDataFrame(rows, "column_name string, change string, old_type string, new_type string")


# Copies of one surplus row expanded by one task at most.
EXPAND_CHUNK = 10_000


def expand_counts(df: DataFrame, count_column: str, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Each row of ``df`` repeated ``count_column`` times, without the count column.

    A large count is first cut into chunks of at most ``chunk`` copies; the chunks are spread
    across tasks by a shuffle, and each task expands only its own chunks. A row repeated a
    billion times therefore never sits in one task.
    """
    cols = [c for c in df.columns if c != count_column]
    n = F.col(count_column)
    chunks = df.select(
        *cols, n.alias("__n"), F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("long"))).alias("__chunk")
    )
    spread = chunks.repartition(F.xxhash64(*[F.col(f"`{c}`") for c in cols], F.col("__chunk")))
    size = F.least(F.lit(chunk).cast("long"), F.col("__n") - F.col("__chunk") * chunk)
    return spread.select(*cols, F.explode(F.sequence(F.lit(1).cast("long"), size)).alias("__copy")).drop("__copy")


def multiset_drift(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Multiset difference both ways, with ``side`` ``'stored_only'`` or ``'fresh_only'``.

    A row occurring ``k`` times more on one side appears ``k`` times. One aggregation over the
    tagged union of both sides computes every row's surplus; surpluses are then expanded in
    bounded chunks.
    """
    cols = stored.columns
    tagged = stored.select(*cols, F.lit(1).alias("__d")).unionByName(fresh.select(*cols, F.lit(-1).alias("__d")))
    surplus = tagged.groupBy(*cols).agg(F.sum("__d").alias("__d")).where(F.col("__d") != 0)
    side = F.when(F.col("__d") > 0, "stored_only").otherwise("fresh_only")
    return expand_counts(surplus.select(side.alias("side"), *cols, F.abs("__d").alias("__count")), "__count")

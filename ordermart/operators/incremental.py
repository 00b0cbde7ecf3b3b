"""Incremental maintenance of the sales fact.

The fact carries ``updated_at``, the latest lifecycle event of each order. Its maximum over the
stored fact is the high-water mark; an incremental run takes the orders whose ``updated_at`` is
strictly later, rebuilds their fact rows and upserts them by ``(order_id, order_item_id)``.

Rules kept on purpose: one global mark compared with a strict ``>``; an order whose
``updated_at`` equals the mark, is earlier, or is NULL is skipped even when new; rows of deleted
orders stay; a NULL key part never matches. A full refresh repairs what these rules miss.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ordermart.functions.columns import with_short_ids
from ordermart.operators.marts import FACT_SALES_COLUMNS, fact_sales
from ordermart.session import shared_dir
from ordermart.sources.catalog import Warehouse
from ordermart.tables import FACT_SALES_KEY


def high_water_mark(fact: DataFrame, column: str = "updated_at") -> DataFrame:
    """One row ``mark``: the maximum of ``column``, NULL when empty or all NULL."""
    return fact.agg(F.max(column).alias("mark"))


def newer_than_mark(source: DataFrame, target: DataFrame, column: str = "updated_at") -> DataFrame:
    """Rows of ``source`` strictly newer than the maximum of ``target.column``.

    The mark is an uncorrelated scalar subquery, evaluated once inside the same plan. When the
    mark is NULL the comparison is never true and no row qualifies.
    """
    mark: Column = target.agg(F.max(column)).scalar()
    return source.where(F.col(column) > mark)


def zoneless(time: dt.datetime) -> Column:
    """A zoneless timestamp literal; a plain one would be shifted by the session's time zone."""
    return F.lit(time.isoformat()).cast("timestamp_ntz")


def high_water_filter(stg_order_items: DataFrame, stg_orders: DataFrame, stored_fact: DataFrame) -> DataFrame:
    """The incremental batch: fact rows of the orders newer than the stored fact's mark."""
    return fact_sales(stg_order_items, newer_than_mark(stg_orders, stored_fact))


# A batch with at most so many distinct keys, as counted in the run, is sent to every task.
BROADCAST_KEYS = 1_000_000

# The orders of a batch are looked up by name if there are at most so many.
LISTED_ORDERS = 1000


def upsert_by_key(target: DataFrame, batch: DataFrame, keys=FACT_SALES_KEY, small_batch: bool = False) -> DataFrame:
    """Target rows whose key is in no batch row, plus every batch row.

    Key equality is exact; a NULL key part matches nothing, so such target rows stay. Every
    target row sharing a batch key is removed and repeated batch keys are all kept.

    The target is filtered where it lies if the caller has counted the batch as small (its keys are then
    broadcast), or if it is stored in buckets by the first key. Otherwise both sides are shuffled.
    """
    batch_keys = batch.select(*[F.col(k).alias(f"__b_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        c = F.col(k) == F.col(f"__b_{k}")
        cond = c if cond is None else cond & c
    kept = target.join(F.broadcast(batch_keys) if small_batch else batch_keys, cond, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


# The stored sales fact is partitioned by purchase month, so an incremental run rewrites only
# the months that hold a changed key.
PARTITION_COLUMN = "purchase_month"
UNKNOWN_MONTH = "unknown"


def with_purchase_month(fact: DataFrame) -> DataFrame:
    """Add the storage partition ``purchase_month`` (``YYYY-MM``, or ``unknown`` without a purchase time)."""
    return fact.withColumn(
        PARTITION_COLUMN, F.coalesce(F.date_format("purchase_ts", "yyyy-MM"), F.lit(UNKNOWN_MONTH))
    )


def stored_fact_columns(stored: DataFrame) -> DataFrame:
    """The fact's own columns of a stored fact (without the storage partition column)."""
    return stored.select(*FACT_SALES_COLUMNS)


@dataclass(frozen=True)
class IncrementalResult:
    mode: str  # "full" or "incremental"
    mark_before: object
    batch_rows: int | None
    replaced_rows: int | None
    months_rewritten: tuple[str, ...] = ()
    rows_built: int | None = None  # all rows of the fact after a full build


# Table property holding the stored fact's high-water mark, written after each build or run.
MARK_PROPERTY = "ordermart.high_water_mark"


def _mark_property(mark: str | None) -> dict[str, str]:
    return {} if mark is None else {MARK_PROPERTY: dt.datetime.fromisoformat(mark).isoformat()}


def stored_mark(warehouse: Warehouse, relation: str, stored: DataFrame):
    """The stored fact's mark: from its table property when present, else by scanning it."""
    recorded = warehouse.properties(relation).get(MARK_PROPERTY)
    if recorded is not None:
        return dt.datetime.fromisoformat(recorded)
    return high_water_mark(stored).first()["mark"]


def _full_build(
    warehouse: Warehouse, stg_order_items: DataFrame, stg_orders: DataFrame, relation: str, buckets: int | None
) -> tuple[DataFrame, IncrementalResult]:
    # The mark and the number of rows are gathered while the fact is written.
    written = Observation()
    measures = F.max("updated_at").cast("string").alias("mark"), F.count(F.lit(1)).alias("n_rows")
    fact = warehouse.publish_partitions(
        with_purchase_month(with_short_ids(fact_sales, stg_order_items, stg_orders)),
        relation,
        PARTITION_COLUMN,
        properties=lambda: _mark_property(written.get["mark"]),
        buckets=(FACT_SALES_KEY[0], buckets) if buckets else None,
        find_by=FACT_SALES_KEY[0],
        measure=lambda rows: rows.observe(written, *measures),
    )
    return fact, IncrementalResult("full", None, None, None, rows_built=written.get["n_rows"])


def may_hold(stored: DataFrame, batch_keys: DataFrame) -> DataFrame:
    """Stored rows without most of those that share no order with the batch.

    For a batch of few orders, months whose Bloom filters know none of them are not read. With more
    orders nearly every month holds one, so nothing is left out.
    """
    order = FACT_SALES_KEY[0]
    listed = [r[0] for r in batch_keys.select(order).distinct().limit(LISTED_ORDERS + 1).collect()]
    return stored if len(listed) > LISTED_ORDERS else stored.where(F.col(order).isin(*listed))


def fact_sales_incremental(
    warehouse: Warehouse,
    stg_order_items: DataFrame,
    stg_orders: DataFrame,
    full_refresh: bool = False,
    relation: str = "fact_sales",
    buckets: int | None = None,
) -> tuple[DataFrame, IncrementalResult]:
    """Update the stored sales fact and publish the new version; returns it with a summary.

    Builds the whole fact when asked to, when the table is absent, or when its mark is NULL (an
    empty target would otherwise never load). Otherwise:

    1. the batch (fact rows of orders newer than the mark) is built and checkpointed;
    2. the months to rewrite are the batch's months plus the months of stored rows whose key is
       in the batch, found by a semi-join over the fact's key columns only, which stay where they lie;
    3. those months are rebuilt (stored rows minus batch keys, plus batch rows) and written to a
       new version folder; a new catalog entry with them and all untouched months then replaces
       the old one, together with its mark.

    Untouched months are neither read in full nor rewritten.

    A full build stores every month in ``buckets`` files by order_id if given; later runs keep that
    number. Choose it when batches have over BROADCAST_KEYS keys: at least the session's number of shuffle
    partitions, so that Spark shuffles the batch to the buckets and not the stored fact.
    """
    warehouse.finish_swap(relation)
    if full_refresh or not warehouse.exists(relation):
        return _full_build(warehouse, stg_order_items, stg_orders, relation, buckets)
    spark = warehouse.spark
    shared_dir(spark)
    stored = warehouse.read(relation)
    # A fact stored before it was partitioned by month is rewritten whole, once.
    unpartitioned = PARTITION_COLUMN not in stored.columns
    if unpartitioned:
        stored = with_purchase_month(stored)
    mark = stored_mark(warehouse, relation, stored)
    if mark is None:
        return _full_build(warehouse, stg_order_items, stg_orders, relation, buckets)
    batch = with_purchase_month(
        with_short_ids(fact_sales, stg_order_items, stg_orders.where(F.col("updated_at") > zoneless(mark)))
    )
    # Materialise the batch once in the shared checkpoint folder: it is read four more times, and
    # its lineage (a scan of all orders and items) is cut, so a lost executor re-reads files.
    cached = batch.persist()
    batch = cached.checkpoint(eager=True)
    cached.unpersist()
    summary = batch.agg(
        F.count(F.lit(1)).alias("n"), F.collect_set(PARTITION_COLUMN).alias("months"), F.max("updated_at").alias("mark")
    ).first()
    if summary["n"] == 0:
        return warehouse.read(relation), IncrementalResult("incremental", mark, 0, 0, ())
    keys = list(FACT_SALES_KEY)
    batch_keys = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("batch_rows"))
    small = summary["n"] <= BROADCAST_KEYS
    # Keys that are stored already, from a narrow scan of the key columns: how many batch rows replace
    # them, and the months that hold them.
    hits = (
        may_hold(stored, batch)
        .select(*keys, PARTITION_COLUMN)
        .join(F.broadcast(batch_keys) if small else batch_keys, keys)
        .groupBy(*keys, "batch_rows")
        .agg(F.collect_set(PARTITION_COLUMN).alias("months"))
        .groupBy("months")
        .agg(F.sum("batch_rows").alias("batch_rows"))
        .collect()
    )
    replaced = sum(r["batch_rows"] for r in hits)
    months = sorted({month for r in hits for month in r["months"]} | set(summary["months"]))
    touched = stored if unpartitioned else stored.where(F.col(PARTITION_COLUMN).isin(months))
    rebuilt = upsert_by_key(touched, batch, small_batch=small)
    # Every batch row is newer than every kept row, so the batch's maximum is the new mark.
    result = warehouse.publish_partitions(
        rebuilt,
        relation,
        PARTITION_COLUMN,
        replace=None if unpartitioned else months,
        properties=lambda: _mark_property(summary["mark"].isoformat()),
        find_by=FACT_SALES_KEY[0],
    )
    return result, IncrementalResult("incremental", mark, summary["n"], replaced, tuple(months))


def full_refresh(warehouse: Warehouse, stg_order_items: DataFrame, stg_orders: DataFrame, relation: str = "fact_sales", buckets: int | None = None) -> DataFrame:
    """Rebuild the sales fact from scratch, ignoring the stored table, and publish it."""
    return _full_build(warehouse, stg_order_items, stg_orders, relation, buckets)[0]


def incremental_run_summary(warehouse: Warehouse, stg_order_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Run one incremental load of the sales fact and summarise it in one row.

    ``(mark_before, batch_rows, replaced_rows, inserted_rows, rows_after, mark_after)``.
    """
    spark = warehouse.spark
    before = warehouse.read("fact_sales") if warehouse.exists("fact_sales") else None
    mark_before = high_water_mark(before).first()["mark"] if before is not None else None
    result, run = fact_sales_incremental(warehouse, stg_order_items, stg_orders)
    after = result.agg(F.count(F.lit(1)).alias("n"), F.max("updated_at").alias("mark")).first()
    # A full build has no batch: no order is newer than a NULL mark.
    batch_rows, replaced = run.batch_rows or 0, run.replaced_rows or 0
    return spark.createDataFrame(
        [(mark_before, batch_rows, replaced, batch_rows - replaced, after["n"], after["mark"])],
        "mark_before timestamp_ntz, batch_rows bigint, replaced_rows bigint, inserted_rows bigint, "
        "rows_after bigint, mark_after timestamp_ntz",
    )

"""The daily jobs, each a short sequence of Spark actions.

``extract_to_lake`` -> ``load_raw`` per table (``daily_ingest`` runs the tables concurrently),
``build_star_schema`` publishes the staging views and the marts, ``nightly_refresh`` chains
ingest, build and the data tests, and ``replay_snapshot`` rebuilds everything from a past date
of the lake without touching the source.

Rows never pass through the Spark driver; only counts and verdicts do.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ordermart.functions.columns import with_short_ids
from ordermart.operators import marts
from ordermart.operators.checks import DECLARED_TESTS, check_suite
from ordermart.operators.contracts import ContractViolation, contract_gate
from ordermart.operators.incremental import fact_sales_incremental
from ordermart.operators.staging import STAGING_MODELS, view_sql
from ordermart.sources import fs
from ordermart.sources.catalog import Warehouse
from ordermart.sources.files import counted
from ordermart.sources.jdbc import jdbc_replace
from ordermart.sources.lake import (
    SnapshotNotFound,
    commit_snapshot,
    has_snapshot,
    read_snapshot,
    run_date,
    stage_snapshot,
)
from ordermart.sources.outcomes import IngestFailed
from ordermart.tables import MART_TABLES, STAGING_VIEWS, raw_name

TableReader = Callable[[str], DataFrame]

_INGEST_SCHEMA = "table_name string, run_date date, n_rows bigint"


def extract_to_lake(
    df: DataFrame, table: str, date: str | dt.date, lake_root: str, contract_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Snapshot the whole extract ``df`` of ``table`` under ``dt=<date>`` after its contract passes.

    The extract is written once, to a hidden scratch folder; the contract is judged on exactly
    those files, so a live source is read only once. On a violation the scratch folder is
    removed, nothing is published and :class:`ContractViolation` names the table. Otherwise the
    scratch folder replaces that date's snapshot. Returns ``(table_name, run_date, n_rows)``.
    """
    spark = df.sparkSession
    rows, n_rows = counted(df)
    scratch = stage_snapshot(rows, lake_root, table, date)
    try:
        contract_gate(spark.read.parquet(scratch), table, contract_dir, strict)
    except ContractViolation:
        fs.remove_own(spark, scratch)
        raise
    commit_snapshot(spark, scratch, lake_root, table, date)
    return spark.createDataFrame([(table, dt.date.fromisoformat(run_date(date)), n_rows())], _INGEST_SCHEMA)


def load_raw(warehouse: Warehouse, lake_root: str, table: str, date: str | dt.date) -> DataFrame:
    """Load raw-layer table ``raw_<table>`` from the lake snapshot of ``date``.

    The table gets a version folder of its own, so it keeps its rows until the next load even if
    the date is rewritten in the lake. The schema is the snapshot's. A missing date raises :class:`SnapshotNotFound`
    and leaves the raw table as it was. Returns ``(table_name, run_date, n_rows)``.
    """
    spark = warehouse.spark
    rows, n_rows = counted(read_snapshot(spark, lake_root, table, date))
    warehouse.publish_table(rows, raw_name(table))
    return spark.createDataFrame([(table, dt.date.fromisoformat(run_date(date)), n_rows())], _INGEST_SCHEMA)


def _ingest_one(source: TableReader, warehouse: Warehouse, lake_root: str, table: str, date, contract_dir, strict):
    try:
        extract_to_lake(source(table), table, date, lake_root, contract_dir, strict)
    except ContractViolation as err:
        return (table, "rejected", None, err.failures), None
    except Exception as err:  # the other tables go on; daily_ingest raises when all have finished
        return (table, "failed", None, None), err
    try:
        n_rows = load_raw(warehouse, lake_root, table, date).first()["n_rows"]
    except Exception as err:
        return (table, "failed", None, None), err
    return (table, "loaded", n_rows, 0), None


def daily_ingest(
    source: TableReader,
    warehouse: Warehouse,
    lake_root: str,
    date: str | dt.date,
    tables: Sequence[str],
    contract_dir: str | None = None,
    strict: bool = False,
    parallelism: int = 4,
) -> DataFrame:
    """Extract, validate, snapshot and load each table for ``date``; tables are independent.

    A contract violation stops only its own table: it gets no snapshot and keeps its earlier raw
    table. Any other error does not stop the rest either: once all tables have finished,
    :class:`IngestFailed` names the failed ones and carries the report. The tables' Spark jobs are
    submitted concurrently. Returns ``(table_name, status, n_rows, failures)``; rerunning a date
    gives the same result.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tables)))) as pool:
        outcomes = list(
            pool.map(lambda t: _ingest_one(source, warehouse, lake_root, t, date, contract_dir, strict), tables)
        )
    report = warehouse.spark.createDataFrame(
        [row for row, _ in outcomes], "table_name string, status string, n_rows bigint, failures bigint"
    )
    errors = {row[0]: err for row, err in outcomes if err is not None}
    if errors:
        raise IngestFailed(errors, report) from next(iter(errors.values()))
    return report


def publish_staging_views(warehouse: Warehouse) -> None:
    """Publish the nine staging views over the raw tables of ``warehouse``."""
    for model in STAGING_VIEWS:
        raw = STAGING_MODELS[model][0]
        warehouse.publish_view(model, view_sql(model, warehouse.name(raw)))


def build_marts(warehouse: Warehouse, full_refresh: bool = False, parallelism: int = 6) -> dict[str, int]:
    """Publish the six marts from the staging views; ``fact_sales`` incrementally when it exists.

    Returns the number of rows of each mart that was written whole.
    """
    read = warehouse.read

    def publish(mart: str, df: DataFrame) -> int:
        rows, n_rows = counted(df)
        warehouse.publish_table(rows, mart)
        return n_rows()

    builders = {
        "dim_customers": lambda: publish("dim_customers", with_short_ids(marts.dim_customers, read("stg_customers"))),
        "dim_sellers": lambda: publish("dim_sellers", with_short_ids(marts.dim_sellers, read("stg_sellers"))),
        "dim_products": lambda: publish("dim_products", marts.dim_products(read("stg_products"), read("stg_category_translations"))),
        "fact_sales": lambda: fact_sales_incremental(
            warehouse, read("stg_order_items"), read("stg_orders"), full_refresh=full_refresh
        )[1].rows_built,
        "fact_payments": lambda: publish("fact_payments", with_short_ids(marts.fact_payments, read("stg_order_payments"), read("stg_orders"))),
        "fact_reviews": lambda: publish("fact_reviews", with_short_ids(marts.fact_reviews, read("stg_order_reviews"), read("stg_orders"))),
    }
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        running = {m: pool.submit(builders[m]) for m in MART_TABLES}
        written = {m: f.result() for m, f in running.items()}
    return {m: n_rows for m, n_rows in written.items() if n_rows is not None}


def relation_counts(
    warehouse: Warehouse, relations: Sequence[str], parallelism: int = 8, known: Mapping[str, int] | None = None
) -> DataFrame:
    """``(relation, kind, n_rows)`` for published relations; the counts run concurrently.

    Relations in ``known``, whose rows the caller has counted while writing them, are not read.
    """
    known = known or {}

    def count(relation: str) -> int:
        return known[relation] if relation in known else warehouse.read(relation).count()

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = list(pool.map(lambda r: (r, warehouse.kind(r), count(r)), relations))
    return warehouse.spark.createDataFrame(rows, "relation string, kind string, n_rows bigint")


def build_star_schema(warehouse: Warehouse, full_refresh: bool = False, loaded: Mapping[str, int] | None = None) -> DataFrame:
    """Publish the nine staging views, then the six marts; returns ``(relation, kind, n_rows)``.

    ``loaded`` has the number of rows of the raw tables that the caller has just loaded. It is also that of
    their staging views, which keep every row, so these are not counted again.
    """
    missing = [STAGING_MODELS[m][0] for m in STAGING_VIEWS if not warehouse.exists(STAGING_MODELS[m][0])]
    if missing:
        raise ValueError(f"raw tables never loaded: {', '.join(missing)}; no mart was replaced")
    publish_staging_views(warehouse)
    known = {m: loaded[STAGING_MODELS[m][0]] for m in STAGING_VIEWS if STAGING_MODELS[m][0] in (loaded or {})}
    known |= build_marts(warehouse, full_refresh=full_refresh)
    return relation_counts(warehouse, STAGING_VIEWS + MART_TABLES, known=known)


def run_check_suite(warehouse: Warehouse) -> DataFrame:
    """The ten declared tests over the published marts."""
    models = {m: warehouse.read(m) for m in ("dim_customers", "dim_sellers", "fact_sales")}
    return check_suite(models, DECLARED_TESTS)


def nightly_refresh(
    source: TableReader,
    warehouse: Warehouse,
    lake_root: str,
    date: str | dt.date,
    tables: Sequence[str],
    contract_dir: str | None = None,
) -> DataFrame:
    """Ingest every table for ``date``, rebuild the star schema, then run the declared tests.

    A rejected table keeps its previously loaded contents; if a raw table the marts need has
    never been loaded the run stops after the ingest without replacing any mart. Failing tests
    are reported, not undone.
    """
    report = daily_ingest(source, warehouse, lake_root, date, tables, contract_dir).collect()
    build_star_schema(warehouse, loaded={raw_name(r.table_name): r.n_rows for r in report if r.status == "loaded"})
    return run_check_suite(warehouse)


def replay_snapshot(warehouse: Warehouse, lake_root: str, date: str | dt.date, tables: Sequence[str]) -> DataFrame:
    """Restore every raw table from the lake snapshots of ``date``, then rebuild all marts fully.

    The source is never read. All snapshots are located before any raw table changes, so a
    missing one raises :class:`SnapshotNotFound` with the raw layer intact. Returns
    ``(table_name, n_rows)``.
    """
    spark: SparkSession = warehouse.spark
    for t in tables:
        if not has_snapshot(spark, lake_root, t, date):
            raise SnapshotNotFound(f"no snapshot of {t} for {run_date(date)}")
    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = list(pool.map(lambda t: (t, load_raw(warehouse, lake_root, t, date).first()["n_rows"]), tables))
    build_star_schema(warehouse, full_refresh=True, loaded={raw_name(t): n for t, n in rows})
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")


def export_snapshot(
    spark: SparkSession,
    lake_root: str,
    date: str | dt.date,
    tables: Sequence[str],
    url: str,
    properties: Mapping[str, str] | None = None,
    parallelism: int = 4,
) -> DataFrame:
    """Load the lake snapshots of ``date`` into an external database, each as table ``raw_<table>``.

    For teams that run their models in a database of their own. All snapshots are located before any
    table changes. Every table is replaced as a whole once its rows are there; an error does not stop the
    others, and :class:`IngestFailed` then names the failed ones. Returns ``(table_name, status, n_rows)``.
    """
    snapshots = {t: read_snapshot(spark, lake_root, t, date) for t in tables}
    errors: dict[str, Exception] = {}

    def load(table: str) -> tuple:
        try:
            return (raw_name(table), "loaded", jdbc_replace(snapshots[table], url, raw_name(table), properties).first()["n_rows"])
        except Exception as err:  # the other tables go on
            errors[table] = err
            return (raw_name(table), "failed", None)

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tables)))) as pool:
        report = spark.createDataFrame(list(pool.map(load, tables)), "table_name string, status string, n_rows bigint")
    if errors:
        raise IngestFailed(errors, report) from next(iter(errors.values()))
    return report


def _build_star_schema_sql() -> str:
    from ordermart.operators import marts as m
    from ordermart.operators import staging as s

    relations = [(v, "view", getattr(s, f"{v.upper()}_SQL")) for v in STAGING_VIEWS] + [
        (t, "table", getattr(m, f"{t.upper()}_SQL")) for t in MART_TABLES
    ]
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS relation, '{kind}' AS kind, count(*) AS n_rows FROM ({sql}) r" for name, kind, sql in relations
    )


# Reference SQL (DuckDB dialect, over the raw tables by name): the relations a first build
# publishes and their row counts.
BUILD_STAR_SCHEMA_SQL = _build_star_schema_sql()

_ALLOWED_STATUSES = "('delivered', 'shipped', 'canceled', 'invoiced', 'processing', 'unavailable', 'approved', 'created')"
_BAD_ORDERS = f"(SELECT count(*) FROM raw_orders WHERE order_status IS NULL OR order_status NOT IN {_ALLOWED_STATUSES})"

# Reference SQL (DuckDB dialect) of the ingest jobs over the raw tables by name, for run date
# 2022-08-01: every table but raw_orders passes (it has no contract); raw_orders passes only
# when all its statuses are allowed.
EXTRACT_TO_LAKE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, DATE '2022-08-01' AS run_date, count(*) AS n_rows FROM {t}"
    + (f" HAVING {_BAD_ORDERS} = 0" if t == "raw_orders" else "")
    for t in ("raw_customers", "raw_orders", "raw_order_items", "raw_products", "raw_sellers", "raw_geolocation",
              "raw_order_payments", "raw_order_reviews", "raw_product_category_name_translation")
)

DAILY_INGEST_SQL = "\nUNION ALL\n".join(
    (
        f"SELECT 'raw_orders' AS table_name, CASE WHEN {_BAD_ORDERS} = 0 THEN 'loaded' ELSE 'rejected' END AS status, "
        f"CASE WHEN {_BAD_ORDERS} = 0 THEN count(*) END AS n_rows, {_BAD_ORDERS} AS failures FROM raw_orders"
    )
    if t == "raw_orders"
    else f"SELECT '{t}' AS table_name, 'loaded' AS status, count(*) AS n_rows, 0 AS failures FROM {t}"
    for t in ("raw_customers", "raw_orders", "raw_order_items", "raw_products", "raw_sellers", "raw_geolocation",
              "raw_order_payments", "raw_order_reviews", "raw_product_category_name_translation")
)

SNAPSHOT_WRITE_SQL = "SELECT 'raw_orders' AS table_name, DATE '2022-08-01' AS run_date, count(*) AS n_rows FROM raw_orders"

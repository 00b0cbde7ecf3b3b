"""The date-partitioned Parquet lake: one full snapshot per table per run date.

Snapshots live at ``<root>/<table>/dt=<YYYY-MM-DD>``. The date is a label: each folder is a
complete copy of the table on that date, and reading the table's root would multiply rows, so
snapshots are always read one date at a time by path.

A write goes to a hidden scratch folder next to the target and is moved into place only when
complete, so a failed rewrite keeps the date's previous snapshot. The previous snapshot is
moved aside to a hidden ``_replaced-...`` folder rather than deleted.

Both moves happen under a lease (:mod:`ordermart.sources.lease`), so two writers of one date take turns.
Between the moves, and after a writer that died there, readers use the snapshot that was moved aside
where it lies. They never move anything, so they cannot get in a writer's way.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from ordermart.sources import fs
from ordermart.sources.files import COMPRESSION, counted
from ordermart.sources.lease import Lease, LeaseLost, lease_files


class SnapshotNotFound(FileNotFoundError):
    """The lake holds no snapshot of the table for the requested date."""


def run_date(value: str | dt.date) -> str:
    """Normalise a run date to ``YYYY-MM-DD``."""
    if isinstance(value, dt.date):
        return value.isoformat()
    return dt.date.fromisoformat(value).isoformat()


def snapshot_path(root: str, table: str, date: str | dt.date) -> str:
    return f"{root.rstrip('/')}/{table}/dt={run_date(date)}"


def stage_snapshot(df: DataFrame, root: str, table: str, date: str | dt.date) -> str:
    """Write ``df`` to a new hidden scratch folder beside the snapshot; returns its path."""
    scratch = f"{root.rstrip('/')}/{table}/_incoming-dt={run_date(date)}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(scratch, compression=COMPRESSION)
    return scratch


def _lease_name(date: str | dt.date) -> str:
    return f"_writer-dt={run_date(date)}"


def find_snapshot(spark: SparkSession, root: str, table: str, date: str | dt.date) -> str | None:
    """The folder that holds the date's rows now; None if the date has no snapshot."""
    target, folder = snapshot_path(root, table, date), f"{root.rstrip('/')}/{table}"
    if fs.exists(spark, target):
        return target
    names = fs.list_names(spark, folder)
    replaced = [n for n in names if n.startswith(f"_replaced-dt={run_date(date)}-")]
    if replaced and lease_files(names, _lease_name(date)):
        return f"{folder}/{replaced[-1]}"
    # A writer may have finished since the first look.
    return target if fs.exists(spark, target) else None


def has_snapshot(spark: SparkSession, root: str, table: str, date: str | dt.date) -> bool:
    return find_snapshot(spark, root, table, date) is not None


def commit_snapshot(spark: SparkSession, scratch: str, root: str, table: str, date: str | dt.date) -> str:
    """Move a complete scratch folder into place as the snapshot of ``date``."""
    target, folder = snapshot_path(root, table, date), f"{root.rstrip('/')}/{table}"
    with Lease(spark, folder, _lease_name(date)) as lease:
        aside = None
        if fs.exists(spark, target):
            aside = f"{folder}/_replaced-dt={run_date(date)}-{time.time_ns()}-{uuid.uuid4().hex[:12]}"
            fs.rename(spark, target, aside)
        try:
            lease.check()
            fs.rename(spark, scratch, target)
        except LeaseLost:
            raise
        except BaseException:
            if aside is not None:
                fs.rename(spark, aside, target)
            raise
    return target


def write_snapshot(df: DataFrame, root: str, table: str, date: str | dt.date) -> int:
    """Write ``df`` as the snapshot of ``table`` for ``date``, replacing that date only.

    Returns the number of rows in the snapshot.
    """
    rows, n_rows = counted(df)
    scratch = stage_snapshot(rows, root, table, date)
    commit_snapshot(df.sparkSession, scratch, root, table, date)
    return n_rows()


def read_snapshot(spark: SparkSession, root: str, table: str, date: str | dt.date) -> DataFrame:
    """Rows of exactly one date's snapshot, without a ``dt`` column; fails when never written."""
    path = find_snapshot(spark, root, table, date)
    if path is None:
        raise SnapshotNotFound(f"no snapshot of {table} for {run_date(date)} at {snapshot_path(root, table, date)}")
    return spark.read.parquet(path)


def snapshot_dates(spark: SparkSession, root: str, table: str) -> list[str]:
    """Dates with a committed snapshot of ``table``."""
    names = fs.list_names(spark, f"{root.rstrip('/')}/{table}")
    being_replaced = {n.split("=", 1)[1][:10] for n in names if n.startswith("_replaced-dt=")}
    return sorted({n[3:] for n in names if n.startswith("dt=")} | {d for d in being_replaced if lease_files(names, _lease_name(d))})

"""Command line: run the daily jobs against a source folder, a lake and a warehouse database.

    python -m ordermart nightly --date 2024-05-01 --source s3a://bucket/extracts \\
        --lake s3a://bucket/lake --database shop --warehouse s3a://bucket/warehouse
    python -m ordermart replay --date 2024-04-01 --lake ... --database shop --warehouse ...
    python -m ordermart build --database shop --warehouse ... [--full-refresh]
    python -m ordermart check --database shop --warehouse ...
    python -m ordermart export --date 2024-05-01 --lake ... --jdbc-url jdbc:postgresql://host/analytics

The source is a folder with one Parquet table per source table, ``<source>/<table>.parquet``, or the
operational database itself (``--jdbc-url``). Tables have their plain names there, such as ``customers``.
``export`` loads a day's snapshots into an external database as ``raw_customers`` and so on.
Each command prints its report. Tables published by one command are seen by the next only when
the session uses a persistent catalog (for example ``spark.sql.catalogImplementation=hive``).
"""

from __future__ import annotations

import argparse
import os

from ordermart.plans import jobs
from ordermart.session import build_session
from ordermart.sources.catalog import Warehouse
from ordermart.sources.files import parquet_folder
from ordermart.sources.jdbc import jdbc_scan, key_range_predicates
from ordermart.tables import SOURCE_TABLES


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="ordermart", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("nightly", "ingest", "replay", "build", "check", "export"):
        cmd = sub.add_parser(name)
        if name != "export":
            cmd.add_argument("--database", required=True)
            cmd.add_argument("--warehouse", required=True, help="folder of the warehouse's table versions")
        cmd.add_argument("--tables", default=",".join(SOURCE_TABLES), help="comma-separated table names")
        if name in ("nightly", "ingest", "replay", "export"):
            cmd.add_argument("--date", required=True, help="run date, YYYY-MM-DD")
            cmd.add_argument("--lake", required=True, help="root folder of the dated lake")
        if name in ("nightly", "ingest"):
            source = cmd.add_mutually_exclusive_group(required=True)
            source.add_argument("--source", help="folder of <table>.parquet extracts")
            source.add_argument("--jdbc-url", help="JDBC URL of the operational database")
            cmd.add_argument("--split-columns", default="", help="table=column pairs of indexed keys to split reads on")
            cmd.add_argument("--split-groups", type=int, default=64, help="read tasks per split table")
            cmd.add_argument("--contracts", default=None, help="folder of <table>.json data contracts")
        if name == "export":
            cmd.add_argument("--jdbc-url", required=True, help="JDBC URL of the external database")
        if name in ("nightly", "ingest", "export"):
            cmd.add_argument("--jdbc-driver", default=None, help="JDBC driver class")
            cmd.add_argument("--jdbc-user", default=None)
            cmd.add_argument("--jdbc-password-env", default=None, help="environment variable holding the password")
        if name == "build":
            cmd.add_argument("--full-refresh", action="store_true")
    return p


def _jdbc_properties(args) -> dict[str, str]:
    password = os.environ[args.jdbc_password_env] if args.jdbc_password_env else None
    given = {"driver": args.jdbc_driver, "user": args.jdbc_user, "password": password}
    return {key: value for key, value in given.items() if value}


def _jdbc_source(spark, args):
    props = _jdbc_properties(args)
    splits = dict(pair.split("=", 1) for pair in args.split_columns.split(",") if pair)

    def read(table: str):
        column = splits.get(table)
        ranges = key_range_predicates(spark, args.jdbc_url, table, column, args.split_groups, props) if column else None
        return jdbc_scan(spark, args.jdbc_url, table, props, predicates=ranges)

    return read


def _source(spark, args):
    return _jdbc_source(spark, args) if args.jdbc_url else parquet_folder(spark, args.source)


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(f"ordermart-{args.command}")
    tables = [t for t in args.tables.split(",") if t]
    if args.command == "export":
        jobs.export_snapshot(spark, args.lake, args.date, tables, args.jdbc_url, _jdbc_properties(args)).show(100, truncate=False)
        return
    warehouse = Warehouse.open(spark, args.database, args.warehouse)
    if args.command == "nightly":
        report = jobs.nightly_refresh(_source(spark, args), warehouse, args.lake, args.date, tables, args.contracts)
    elif args.command == "ingest":
        report = jobs.daily_ingest(_source(spark, args), warehouse, args.lake, args.date, tables, args.contracts)
    elif args.command == "replay":
        report = jobs.replay_snapshot(warehouse, args.lake, args.date, tables)
    elif args.command == "build":
        report = jobs.build_star_schema(warehouse, full_refresh=args.full_refresh)
    else:
        report = jobs.run_check_suite(warehouse)
    report.show(100, truncate=False)


if __name__ == "__main__":
    main()

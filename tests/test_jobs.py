"""End-to-end jobs on the hand-built rows: ingest, build, tests, replay and streaming."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from ordermart.plans import jobs
from ordermart.sources import fs
from ordermart.sources.catalog import Warehouse
from ordermart.sources.lake import SnapshotNotFound, snapshot_path
from ordermart.streaming import orders as streams
from ordermart.operators.marts import fact_sales
from ordermart.operators.staging import stage
from tests.fixtures import DAY_ONE, day_one, day_two

TABLES = tuple(DAY_ONE)


@pytest.fixture
def env(spark, scratch_dir):
    wh = Warehouse.open(spark, f"t_{uuid.uuid4().hex[:8]}", os.path.join(scratch_dir, "wh"))
    return wh, os.path.join(scratch_dir, "lake")


def test_daily_ingest_rejects_only_the_broken_table(spark, env):
    wh, lake = env
    good = day_one(spark)
    report = {r.table_name: r for r in jobs.daily_ingest(good.__getitem__, wh, lake, "2024-01-01", TABLES).collect()}
    assert all(r.status == "loaded" for r in report.values()) and report["raw_orders"].n_rows == 6
    broken = dict(day_two(spark))
    broken["raw_orders"] = broken["raw_orders"].withColumn("order_status", F.lit("lost"))
    report = {r.table_name: r for r in jobs.daily_ingest(broken.__getitem__, wh, lake, "2024-01-02", TABLES).collect()}
    assert (report["raw_orders"].status, report["raw_orders"].n_rows, report["raw_orders"].failures) == ("rejected", None, 8)
    assert report["raw_order_items"].status == "loaded" and report["raw_order_items"].n_rows == 10
    assert not fs.exists(spark, snapshot_path(lake, "raw_orders", "2024-01-02"))
    assert wh.read("raw_orders").count() == 6  # yesterday's orders stay
    again = {r.table_name: (r.status, r.n_rows, r.failures) for r in jobs.daily_ingest(broken.__getitem__, wh, lake, "2024-01-02", TABLES).collect()}
    assert again == {k: (v.status, v.n_rows, v.failures) for k, v in report.items()}


def test_load_of_a_missing_date_keeps_the_raw_table(spark, env):
    wh, lake = env
    tables = day_one(spark)
    jobs.daily_ingest(tables.__getitem__, wh, lake, "2024-01-01", TABLES)
    with pytest.raises(SnapshotNotFound):
        jobs.load_raw(wh, lake, "raw_orders", "2023-12-31")
    assert wh.read("raw_orders").count() == 6


def test_build_tests_and_rebuild(spark, env):
    wh, lake = env
    tables = day_one(spark)
    jobs.daily_ingest(tables.__getitem__, wh, lake, "2024-01-01", TABLES)
    built = {r.relation: (r.kind, r.n_rows) for r in jobs.build_star_schema(wh).collect()}
    assert built["fact_sales"] == ("table", 7) and built["stg_orders"] == ("view", 6) and len(built) == 15
    again = {r.relation: (r.kind, r.n_rows) for r in jobs.build_star_schema(wh).collect()}
    assert again == built
    suite = {r.test_name: r.failures for r in jobs.run_check_suite(wh).collect()}
    assert suite["relationships_fact_sales_customer_id"] == 2


def test_nightly_refresh_updates_the_fact_incrementally(spark, env):
    wh, lake = env
    jobs.nightly_refresh(day_one(spark).__getitem__, wh, lake, "2024-01-01", TABLES)
    report = jobs.nightly_refresh(day_two(spark).__getitem__, wh, lake, "2024-01-02", TABLES)
    assert report.count() == 10
    assert wh.read("fact_sales").count() == 8


def test_nightly_refresh_reads_no_table_just_to_count_it(spark, env, monkeypatch):
    wh, lake = env
    jobs.nightly_refresh(day_one(spark).__getitem__, wh, lake, "2024-01-01", TABLES)
    read, frame = [], type(spark.range(0))
    count = frame.count
    monkeypatch.setattr(frame, "count", lambda df: read.append(df.columns) or count(df))
    jobs.nightly_refresh(day_two(spark).__getitem__, wh, lake, "2024-01-02", TABLES)
    # A run writes only some months of the sales fact, so that one is still read.
    assert [columns for columns in read if "order_id" not in columns or "purchase_month" not in columns] == []


def test_build_tells_the_rows_that_its_relations_hold(spark, env):
    wh, lake = env
    # Made-up changes: every item and seller comes twice, one seller has no values, and there is no payment.
    tables = dict(day_two(spark))
    tables["raw_order_items"] = tables["raw_order_items"].union(tables["raw_order_items"])
    sellers = tables["raw_sellers"]
    tables["raw_sellers"] = sellers.union(sellers).union(spark.createDataFrame([(None,) * len(sellers.columns)], sellers.schema))
    tables["raw_order_payments"] = tables["raw_order_payments"].limit(0)
    report = jobs.daily_ingest(tables.__getitem__, wh, lake, "2024-01-01", TABLES).collect()
    loaded = {r.table_name: r.n_rows for r in report}
    assert loaded == {t: tables[t].count() for t in TABLES} and loaded["raw_order_payments"] == 0
    built = {r.relation: r.n_rows for r in jobs.build_star_schema(wh, loaded=loaded).collect()}
    assert built == {relation: wh.read(relation).count() for relation in built} and len(built) == 15
    assert built["fact_payments"] == 0 and built["stg_order_items"] == 20


def test_nightly_refresh_without_orders_raises_and_replaces_nothing(spark, env):
    wh, lake = env
    broken = dict(day_one(spark))
    broken["raw_orders"] = broken["raw_orders"].withColumn("order_status", F.lit("lost"))
    with pytest.raises(ValueError, match="never loaded"):
        jobs.nightly_refresh(broken.__getitem__, wh, lake, "2024-01-01", TABLES)
    assert not wh.exists("fact_sales")


def test_replay_brings_back_an_earlier_day(spark, env):
    wh, lake = env
    jobs.nightly_refresh(day_one(spark).__getitem__, wh, lake, "2024-01-01", TABLES)
    jobs.nightly_refresh(day_two(spark).__getitem__, wh, lake, "2024-01-02", TABLES)
    restored = {r.table_name: r.n_rows for r in jobs.replay_snapshot(wh, lake, "2024-01-01", TABLES).collect()}
    assert restored["raw_orders"] == 6 and wh.read("fact_sales").count() == 7
    with pytest.raises(SnapshotNotFound):
        jobs.replay_snapshot(wh, lake, "2023-01-01", TABLES)
    assert wh.read("raw_orders").count() == 6


def test_replay_reads_no_table_just_to_count_it(spark, env, monkeypatch):
    wh, lake = env
    jobs.daily_ingest(day_one(spark).__getitem__, wh, lake, "2024-01-01", TABLES)
    read, frame = [], type(spark.range(0))
    count = frame.count
    monkeypatch.setattr(frame, "count", lambda df: read.append(df.columns) or count(df))
    jobs.replay_snapshot(wh, lake, "2024-01-01", TABLES)
    assert read == [], read


def test_fact_stream_resumes_from_its_checkpoint(spark, scratch_dir):
    raw = day_two(spark)
    orders = raw["raw_orders"]
    incoming = os.path.join(scratch_dir, "incoming")
    ids = sorted(r.order_id for r in orders.select("order_id").collect())
    items = stage("stg_order_items", raw["raw_order_items"])
    sink, ckpt = os.path.join(scratch_dir, "fact"), os.path.join(scratch_dir, "ckpt")
    pattern = os.path.join(incoming, "*")
    for i, chunk in enumerate((ids[:3], ids[3:])):
        orders.where(F.col("order_id").isin(chunk)).write.parquet(os.path.join(incoming, f"part-{i}"))
        # Each run stops when the files present are consumed; the next one resumes from the checkpoint.
        streams.start_fact_sales_stream(streams.read_order_stream(spark, pattern, orders.schema), items, sink, ckpt).awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(sink).collect()), key=str)
    want = sorted(map(tuple, fact_sales(items, stage("stg_orders", orders)).collect()), key=str)
    assert got == want and len(want) == 9


def test_daily_counts_stream_counts_each_row_once(spark, scratch_dir):
    raw = day_two(spark)
    orders = raw["raw_orders"]
    incoming = os.path.join(scratch_dir, "incoming")
    orders.repartition(3).write.parquet(incoming)
    wh = Warehouse.open(spark, f"t_{uuid.uuid4().hex[:8]}", os.path.join(scratch_dir, "wh"))
    ckpt = os.path.join(scratch_dir, "ckpt")
    for _ in range(2):
        streams.start_daily_order_counts(streams.read_order_stream(spark, incoming, orders.schema, 1), wh, ckpt).awaitTermination()
    counts = {r.purchase_date: r.n_orders for r in wh.read("daily_order_counts").collect()}
    assert sum(counts.values()) == orders.count() and counts[None] == 2


def test_stream_join_shuffles_only_the_orders_when_items_are_bucketed(spark, scratch_dir):
    raw = day_two(spark)
    orders = raw["raw_orders"]
    incoming = os.path.join(scratch_dir, "incoming")
    orders.write.parquet(os.path.join(incoming, "part-0"))
    wh = Warehouse.open(spark, f"t_{uuid.uuid4().hex[:8]}", os.path.join(scratch_dir, "wh"))
    items = streams.items_by_order(wh, stage("stg_order_items", raw["raw_order_items"]), buckets=8)
    stream = streams.read_order_stream(spark, os.path.join(incoming, "*"), orders.schema)
    # Large tables are not broadcast; switch broadcasting off to see the plan they get.
    settings = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in settings}
    for k in settings:
        spark.conf.set(k, "-1")
    try:
        query = streams.start_fact_sales_stream(stream, items, os.path.join(scratch_dir, "fact"), os.path.join(scratch_dir, "ckpt"))
        query.awaitTermination()
        plan = query._jsq.streamingQuery().lastExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    final = plan.split("== Initial Plan ==")[0]
    assert "SortMergeJoin" in final and final.count("Exchange hashpartitioning") == 1
    assert spark.read.parquet(os.path.join(scratch_dir, "fact")).count() == 9


def _two_rows(spark, value):
    return spark.createDataFrame([("s1", 1, value, "SP"), ("s2", 2, value, "RJ")], "seller_id string, seller_zip_code_prefix bigint, seller_city string, seller_state string")


def test_raw_table_keeps_its_rows_until_the_next_load(spark, scratch_dir):
    from ordermart.sources import lake

    wh, root = Warehouse.open(spark, f"t_{uuid.uuid4().hex[:8]}", f"{scratch_dir}/wh"), f"{scratch_dir}/lake"
    lake.write_snapshot(_two_rows(spark, "old"), root, "sellers", "2024-05-01")
    jobs.load_raw(wh, root, "sellers", "2024-05-01")
    lake.write_snapshot(_two_rows(spark, "new"), root, "sellers", "2024-05-01")
    cities = lambda: {r.seller_city for r in wh.read("raw_sellers").collect()}
    spark.catalog.refreshTable(f"{wh.database}.raw_sellers")
    assert cities() == {"old"}
    jobs.load_raw(wh, root, "sellers", "2024-05-01")
    assert cities() == {"new"}


def test_snapshot_survives_a_rewrite_that_stops_between_its_moves(spark, scratch_dir, monkeypatch):
    from ordermart.sources import fs, lake

    root = f"{scratch_dir}/lake"
    lake.write_snapshot(_two_rows(spark, "old"), root, "sellers", "2024-05-01")
    move = fs.rename

    def killed(session, source, target):
        if "_incoming" in source:
            raise KeyboardInterrupt
        move(session, source, target)

    monkeypatch.setattr(fs, "rename", killed)
    with pytest.raises(KeyboardInterrupt):
        lake.write_snapshot(_two_rows(spark, "new"), root, "sellers", "2024-05-01")
    monkeypatch.setattr(fs, "rename", move)
    assert {r.seller_city for r in lake.read_snapshot(spark, root, "sellers", "2024-05-01").collect()} == {"old"}


def test_one_source_down_does_not_stop_the_others(spark, scratch_dir):
    wh = Warehouse.open(spark, f"t_{uuid.uuid4().hex[:8]}", f"{scratch_dir}/wh")

    def source(table):
        if table == "customers":
            raise OSError("database is down")
        return _two_rows(spark, table)

    with pytest.raises(jobs.IngestFailed, match="customers: database is down") as raised:
        jobs.daily_ingest(source, wh, f"{scratch_dir}/lake", "2024-05-01", ["customers", "sellers", "products"])
    assert raised.value.tables == ["customers"]
    assert {r.table_name: r.status for r in raised.value.report.collect()} == {"customers": "failed", "sellers": "loaded", "products": "loaded"}

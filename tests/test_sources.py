"""Sources and sinks: CSV, the dated lake, JDBC and catalog publishing."""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from ordermart.sources import csv as csv_source
from ordermart.sources import fs
from ordermart.sources import lease as lease_module
from ordermart.sources.catalog import Warehouse, source_scan
from ordermart.sources.lake import SnapshotNotFound, read_snapshot, snapshot_dates, write_snapshot
from ordermart.sources.outcomes import IngestFailed
from tests.fixtures import day_one


def test_csv_keeps_quoted_breaks_and_types_known_columns(spark, scratch_dir):
    path = os.path.join(scratch_dir, "customers.csv")
    # Made-up customer rows: a zip with a leading zero, a quoted line break, quotes and an empty text.
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("customer_id,customer_zip_code_prefix,customer_city,extra\n")
        fh.write('c1,01037,"sao\r\npaulo, centro",x\n')
        fh.write('c2,,"say ""hi"" 😀",""\n')
    rows = csv_source.csv_scan(spark, path).collect()
    assert len(rows) == 2
    assert rows[0].customer_zip_code_prefix == 1037 and rows[0].customer_city == "sao\r\npaulo, centro"
    assert rows[1].customer_zip_code_prefix is None and rows[1].customer_city == 'say "hi" 😀'
    assert rows[1].extra == ""
    assert dict(csv_source.csv_scan(spark, path).dtypes)["customer_zip_code_prefix"] == "bigint"


def test_csv_bulk_load_skips_missing_files(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "files")
    os.makedirs(folder)
    with open(os.path.join(folder, "sellers.csv"), "w", encoding="utf-8") as fh:
        fh.write("seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,1001,alder,AA\ns1,1001,alder,AA\n")
    wh = Warehouse.open(spark, f"t_{uuid.uuid4().hex[:8]}", os.path.join(scratch_dir, "wh"))
    with pytest.warns(UserWarning, match="not found"):
        report = csv_source.csv_bulk_load(spark, folder, {"sellers.csv": "raw_sellers", "orders.csv": "raw_orders"}, wh.publish_table)
    got = {r.table_name: (r.status, r.n_rows) for r in report.collect()}
    assert got == {"raw_sellers": ("loaded", 2), "raw_orders": ("skipped", None)}
    assert not wh.exists("raw_orders") and wh.read("raw_sellers").count() == 2


def test_csv_bulk_load_finishes_the_other_tables_when_one_fails(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "files")
    os.makedirs(folder)
    # Made up for the test: a price that is no number, beside a sound file.
    for name, text in (("items.csv", "order_id,price\no1,cheap\n"), ("sellers.csv", "seller_id\ns1\ns2\n")):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    wh = Warehouse.open(spark, f"t_{uuid.uuid4().hex[:8]}", os.path.join(scratch_dir, "wh"))
    mapping = {"items.csv": "raw_order_items", "sellers.csv": "raw_sellers"}
    with pytest.raises(IngestFailed, match="raw_order_items") as failed:
        csv_source.csv_bulk_load(spark, folder, mapping, wh.publish_table, multi_line={"raw_sellers": False})
    assert failed.value.tables == ["raw_order_items"]
    got = {r.table_name: (r.status, r.n_rows) for r in failed.value.report.collect()}
    assert got == {"raw_order_items": ("failed", None), "raw_sellers": ("loaded", 2)}


def test_lake_replaces_one_date_only(spark, scratch_dir):
    lake = os.path.join(scratch_dir, "lake")
    orders = day_one(spark)["raw_orders"]
    assert write_snapshot(orders, lake, "orders", "2024-01-01") == 6
    assert write_snapshot(orders.limit(2), lake, "orders", "2024-01-02") == 2
    assert write_snapshot(orders.limit(0), lake, "orders", "2024-01-02") == 0
    assert read_snapshot(spark, lake, "orders", "2024-01-02").count() == 0
    first = read_snapshot(spark, lake, "orders", "2024-01-01")
    assert first.count() == 6 and "dt" not in first.columns and first.columns == orders.columns
    assert snapshot_dates(spark, lake, "orders") == ["2024-01-01", "2024-01-02"]
    with pytest.raises(SnapshotNotFound):
        read_snapshot(spark, lake, "orders", "2024-01-03")


def test_failed_rewrite_keeps_the_previous_snapshot(spark, scratch_dir):
    lake = os.path.join(scratch_dir, "lake")
    orders = day_one(spark)["raw_orders"]
    write_snapshot(orders, lake, "orders", "2024-01-01")
    failing = orders.withColumn("order_id", F.raise_error(F.lit("extract failed")).cast("string"))
    with pytest.raises(Exception, match="extract failed"):
        write_snapshot(failing, lake, "orders", "2024-01-01")
    assert read_snapshot(spark, lake, "orders", "2024-01-01").count() == 6


def test_reading_during_a_rewrite_leaves_the_new_snapshot_exact(spark, scratch_dir, monkeypatch):
    lake, orders = os.path.join(scratch_dir, "lake"), day_one(spark)["raw_orders"]
    write_snapshot(orders, lake, "orders", "2024-01-01")
    move, seen = fs.rename, []

    def read_between(session, src, dst):
        if os.path.basename(src).startswith("_incoming"):
            seen.append(read_snapshot(session, lake, "orders", "2024-01-01").count())
            assert snapshot_dates(session, lake, "orders") == ["2024-01-01"]
        move(session, src, dst)

    monkeypatch.setattr(fs, "rename", read_between)
    assert write_snapshot(orders.limit(2), lake, "orders", "2024-01-01") == 2
    assert seen == [6]
    after = read_snapshot(spark, lake, "orders", "2024-01-01")
    assert after.count() == 2 and after.columns == orders.columns
    assert not [n for n in os.listdir(f"{lake}/orders") if n.startswith("_writer")]


def test_rewrite_of_a_dead_writer_is_undone_and_can_be_repeated(spark, scratch_dir, monkeypatch):
    lake, orders = os.path.join(scratch_dir, "lake"), day_one(spark)["raw_orders"]
    write_snapshot(orders, lake, "orders", "2024-01-01")
    # What a writer leaves that dies between its two moves.
    os.rename(f"{lake}/orders/dt=2024-01-01", f"{lake}/orders/_replaced-dt=2024-01-01-1-x")
    with open(f"{lake}/orders/_writer-dt=2024-01-01-000000", "w") as lease:
        lease.write("dead")
    assert read_snapshot(spark, lake, "orders", "2024-01-01").count() == 6
    monkeypatch.setattr(lease_module, "LEASE_SECONDS", 0.5)
    assert write_snapshot(orders.limit(3), lake, "orders", "2024-01-01") == 3
    assert read_snapshot(spark, lake, "orders", "2024-01-01").count() == 3
    # Once a rewrite is complete, a snapshot that someone removes stays removed.
    os.rename(f"{lake}/orders/dt=2024-01-01", f"{scratch_dir}/removed")
    with pytest.raises(SnapshotNotFound):
        read_snapshot(spark, lake, "orders", "2024-01-01")


def test_writers_of_one_date_take_turns(spark, scratch_dir):
    lake, orders = os.path.join(scratch_dir, "lake"), day_one(spark)["raw_orders"]
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda n: write_snapshot(orders.limit(n), lake, "orders", "2024-01-01"), [1, 2, 3, 4]))
    after = read_snapshot(spark, lake, "orders", "2024-01-01")
    assert after.columns == orders.columns and after.count() in (1, 2, 3, 4)
    assert len([n for n in os.listdir(f"{lake}/orders") if n.startswith("_replaced")]) == 3


def test_publish_table_swaps_only_complete_versions(spark, scratch_dir):
    wh = Warehouse.open(spark, f"t_{uuid.uuid4().hex[:8]}", os.path.join(scratch_dir, "wh"))
    products = day_one(spark)["raw_products"]
    wh.publish_table(products, "dim_products")
    failing = products.withColumn("product_id", F.raise_error(F.lit("build failed")).cast("string"))
    with pytest.raises(Exception, match="build failed"):
        wh.publish_table(failing, "dim_products")
    assert wh.read("dim_products").count() == 3
    wh.publish_table(products.limit(1).withColumn("extra", F.lit(1)), "dim_products")
    assert wh.read("dim_products").count() == 1 and "extra" in wh.read("dim_products").columns


def test_view_reads_the_raw_table_at_query_time(spark, scratch_dir):
    from ordermart.operators.staging import view_sql

    wh = Warehouse.open(spark, f"t_{uuid.uuid4().hex[:8]}", os.path.join(scratch_dir, "wh"))
    orders = day_one(spark)["raw_orders"]
    wh.publish_table(orders, "raw_orders")
    wh.publish_view("stg_orders", view_sql("stg_orders", wh.name("raw_orders")))
    assert wh.read("stg_orders").count() == 6
    wh.publish_table(orders.limit(2), "raw_orders")
    assert wh.read("stg_orders").count() == 2 and wh.kind("stg_orders") == "view"
    assert source_scan(wh, "raw_orders").count() == 2
    with pytest.raises(ValueError):
        source_scan(wh, "not_a_table")


def test_partitioned_publish_replaces_a_view_and_keeps_untouched_partitions(spark, scratch_dir):
    wh = Warehouse.open(spark, f"t_{uuid.uuid4().hex[:8]}", os.path.join(scratch_dir, "wh"))
    wh.publish_view("sales", "SELECT 1 AS x")
    df = spark.createDataFrame([("a", 1, "2020-01"), ("b", 2, "2020-02")], "k string, v bigint, month string")
    wh.publish_partitions(df, "sales", "month")
    assert wh.kind("sales") == "table" and sorted(wh.partitions("sales")) == ["2020-01", "2020-02"]
    update = spark.createDataFrame([("c", 3, "2020-02"), ("d", 4, "2020-03")], "k string, v bigint, month string")
    got = wh.publish_partitions(update, "sales", "month", replace=["2020-02", "2020-03"])
    assert sorted((r.k, r.month) for r in got.collect()) == [("a", "2020-01"), ("c", "2020-02"), ("d", "2020-03")]
    emptied = wh.publish_partitions(update.limit(0), "sales", "month", replace=["2020-03"])
    assert sorted(wh.partitions("sales")) == ["2020-01", "2020-02"] and emptied.count() == 2


def test_unused_versions_leave_out_months_in_use(spark, scratch_dir):
    wh = Warehouse.open(spark, f"t_{uuid.uuid4().hex[:8]}", os.path.join(scratch_dir, "wh"))
    df = spark.createDataFrame([("a", "2020-01"), ("b", "2020-02")], "k string, month string")
    wh.publish_partitions(df, "sales", "month")
    wh.publish_table(df, "plain")
    assert wh.unused_versions() == []
    wh.publish_partitions(df.where("month = '2020-02'"), "sales", "month", replace=["2020-02"])
    assert wh.unused_versions() == []  # January still lies in the first version
    wh.publish_partitions(df.where("month = '2020-01'"), "sales", "month", replace=["2020-01"])
    wh.publish_table(df.limit(1), "plain")
    assert sorted(path.split("/")[-2] for path in wh.unused_versions()) == ["plain", "sales"]


def test_publish_with_other_columns_stopped_at_any_step_can_be_repeated(spark, scratch_dir, monkeypatch):
    run_sql, left, step = type(spark).sql, [0], 0
    old, new = spark.range(3), spark.range(5).withColumn("more", F.lit(1))

    def stop_later(self, query, *args, **kwargs):
        if query.split()[0] in ("CREATE", "ALTER", "DROP"):
            if not left[0]:
                raise InterruptedError
            left[0] -= 1
        return run_sql(self, query, *args, **kwargs)

    while True:
        wh = Warehouse.open(spark, f"t_{uuid.uuid4().hex[:8]}", os.path.join(scratch_dir, f"wh{step}"))
        wh.publish_table(old, "t")
        left[0] = step
        monkeypatch.setattr(type(spark), "sql", stop_later)
        try:
            wh.publish_table(new, "t")
            return
        except InterruptedError:
            pass
        finally:
            monkeypatch.setattr(type(spark), "sql", run_sql)
        wh.finish_swap("t")
        assert wh.read("t").count() in (3, 5)
        assert wh.publish_table(new, "t").count() == 5
        step += 1


def test_partition_values_with_spaces_slashes_and_quotes(spark, scratch_dir):
    wh = Warehouse.open(spark, f"t_{uuid.uuid4().hex[:8]}", os.path.join(scratch_dir, "wh"))
    # Made-up partition values chosen for their awkward characters.
    df = spark.createDataFrame([("a", "x y/z"), ("b", "it's"), ("c", "50%")], "k string, p string")
    wh.publish_partitions(df, "t", "p")
    assert sorted(wh.partitions("t")) == sorted(["x y/z", "it's", "50%"])
    again = wh.publish_partitions(df.where("k = 'a'"), "t", "p", replace=["x y/z", "50%"])
    assert sorted((r.k, r.p) for r in again.collect()) == [("a", "x y/z"), ("b", "it's")]


DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_unlisted_csv_columns_get_the_type_that_fits(spark, scratch_dir):
    path = os.path.join(scratch_dir, "made_up.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("whole,ratio,yes,word,none,long,d`ay,review_score\n")
        fh.write("1,1.5,true,x,,12345678901234567890,2024-01-01,4\n,2,FALSE,1,,1,2024-01-02,5\n-7,1e3,,,,,,\n")
    df = csv_source.csv_scan(spark, path)
    assert [t for _, t in df.dtypes] == ["bigint", "double", "boolean", "string", "string", "string", "string", "bigint"]
    assert [tuple(r)[:3] for r in df.collect()] == [(1, 1.5, True), (None, 2.0, False), (-7, 1000.0, None)]
    assert csv_source.csv_scan(spark, path, infer=False).dtypes[0] == ("whole", "string")

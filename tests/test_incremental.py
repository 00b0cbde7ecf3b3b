"""Incremental maintenance of the sales fact on the hand-built day-one and day-two rows."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from ordermart.operators import incremental, marts
from ordermart.operators.staging import stage
from ordermart.sources.catalog import Warehouse
from tests.fixtures import day_one, day_two


def _inputs(raw):
    return stage("stg_order_items", raw["raw_order_items"]), stage("stg_orders", raw["raw_orders"])


@pytest.fixture
def warehouse(spark, scratch_dir):
    return Warehouse.open(spark, f"t_{uuid.uuid4().hex[:8]}", f"{scratch_dir}/wh")


def _keys(df):
    return sorted((r.order_id, r.order_item_id, r.price) for r in df.collect())


def test_first_run_builds_everything(spark, warehouse):
    fact, run = incremental.fact_sales_incremental(warehouse, *_inputs(day_one(spark)))
    assert run.mode == "full" and fact.count() == 7


@pytest.mark.parametrize("buckets", [None, 8])
def test_full_build_tells_its_rows(spark, warehouse, buckets):
    items, orders = _inputs(day_one(spark))
    fact, run = incremental.fact_sales_incremental(warehouse, items.union(items), orders, buckets=buckets)
    assert run.rows_built == fact.count() == 14
    fact, run = incremental.fact_sales_incremental(warehouse, items, orders.limit(0), full_refresh=True, buckets=buckets)
    assert run.rows_built == fact.count() == 0 and incremental.MARK_PROPERTY not in warehouse.properties("fact_sales")


def test_day_two_incremental_then_full_refresh(spark, warehouse):
    incremental.fact_sales_incremental(warehouse, *_inputs(day_one(spark)))
    assert incremental.high_water_mark(warehouse.read("fact_sales")).first().mark.isoformat() == "2018-01-05T12:00:00"
    items, orders = _inputs(day_two(spark))
    fact, run = incremental.fact_sales_incremental(warehouse, items, orders)
    rows = {(r.order_id, r.order_item_id): r for r in fact.collect()}
    assert run.mode == "incremental" and len(rows) == 8
    assert rows[("o2", 1)].delivered_ts.isoformat() == "2018-01-07T15:00:00"  # replaced
    assert ("o7", 1) in rows  # inserted
    assert ("o8", 1) not in rows and ("o9", 1) not in rows  # at or before the mark: missed
    assert rows[("o1", 1)].price == 10.0  # edited item of an unchanged order: missed
    assert ("o3", 1) in rows  # deleted order: stays
    again, second = incremental.fact_sales_incremental(warehouse, items, orders)
    assert _keys(again) == _keys(fact) and second.batch_rows == 0
    refreshed = incremental.full_refresh(warehouse, items, orders)
    assert refreshed.count() == 9 and ("o3", 1) not in {(r.order_id, r.order_item_id) for r in refreshed.collect()}


def test_empty_target_gets_a_full_build(spark, warehouse):
    items, orders = _inputs(day_one(spark))
    warehouse.publish_table(marts.fact_sales(items, orders).limit(0), "fact_sales")
    fact, run = incremental.fact_sales_incremental(warehouse, items, orders)
    assert run.mode == "full" and fact.count() == 7


def test_upsert_by_key_rules(spark):
    schema = "order_id string, order_item_id bigint, v string"
    target = spark.createDataFrame([("a", 1, "old"), ("a", 1, "old2"), ("b", 1, "keep"), (None, 1, "nullkey"), ("c", None, "nullpart")], schema)
    batch = spark.createDataFrame([("a", 1, "new"), ("a", 1, "new2"), (None, 1, "batchnull"), ("c", None, "batchpart")], schema)
    got = sorted((r.order_id or "", r.order_item_id or 0, r.v) for r in incremental.upsert_by_key(target, batch).collect())
    assert got == sorted([
        ("b", 1, "keep"), ("", 1, "nullkey"), ("c", 0, "nullpart"),
        ("a", 1, "new"), ("a", 1, "new2"), ("", 1, "batchnull"), ("c", 0, "batchpart"),
    ])


def test_batch_is_strictly_newer_than_the_mark(spark):
    items, orders = _inputs(day_two(spark))
    stored = marts.fact_sales(*_inputs(day_one(spark)))
    batch = incremental.high_water_filter(items, orders, stored)
    assert sorted({r.order_id for r in batch.collect()}) == ["o2", "o7"]
    empty = stored.limit(0)
    assert incremental.high_water_filter(items, orders, empty).count() == 0


def _partition_location(spark, warehouse, month):
    rows = spark.sql(f"DESCRIBE FORMATTED {warehouse.name('fact_sales')} PARTITION (purchase_month = '{month}')").collect()
    return next(r.data_type for r in rows if r.col_name == "Location")


def test_incremental_run_rewrites_only_touched_months(spark, warehouse):
    incremental.fact_sales_incremental(warehouse, *_inputs(day_one(spark)))
    assert sorted(warehouse.partitions("fact_sales")) == ["2018-01", "unknown"]
    unknown_before = _partition_location(spark, warehouse, "unknown")
    january_before = _partition_location(spark, warehouse, "2018-01")
    _, run = incremental.fact_sales_incremental(warehouse, *_inputs(day_two(spark)))
    assert run.months_rewritten == ("2018-01",) and run.replaced_rows == 1 and run.batch_rows == 2
    assert _partition_location(spark, warehouse, "unknown") == unknown_before
    assert _partition_location(spark, warehouse, "2018-01") != january_before


def test_a_key_moving_to_another_month_leaves_its_old_month(spark, warehouse):
    schema_orders = day_one(spark)["raw_orders"].schema
    items = stage("stg_order_items", day_one(spark)["raw_order_items"].where("order_id = 'o6'"))
    # Made-up order o6: first without a purchase time, later bought in February.
    first = spark.createDataFrame([("o6", "c3", "created", None, "2018-01-10 00:00:00", None, None)], schema_orders)
    later = spark.createDataFrame([("o6", "c3", "created", "2018-02-01 00:00:00", "2018-02-02 00:00:00", None, None)], schema_orders)
    incremental.fact_sales_incremental(warehouse, items, stage("stg_orders", first))
    assert warehouse.partitions("fact_sales") == ["unknown"]
    fact, run = incremental.fact_sales_incremental(warehouse, items, stage("stg_orders", later))
    assert sorted(run.months_rewritten) == ["2018-02", "unknown"]
    assert warehouse.partitions("fact_sales") == ["2018-02"] and fact.count() == 1


def test_repeated_keys_in_several_months_are_all_replaced(spark, warehouse):
    schema_orders = day_one(spark)["raw_orders"].schema
    items = day_one(spark)["raw_order_items"].where("order_id = 'o6'").limit(1)
    # Made-up rows: order o6 is stored for two months, then comes twice in a third; one of its items has no number.
    without_number = items.withColumn("order_item_id", F.lit(None).cast(items.schema["order_item_id"].dataType))
    items = stage("stg_order_items", items.union(without_number))
    first = [("o6", "c3", "created", f"2018-0{month}-01 00:00:00", None, None, None) for month in (1, 2)]
    later = [("o6", "c3", "created", "2018-03-01 00:00:00", None, None, None)] * 2
    incremental.fact_sales_incremental(warehouse, items, stage("stg_orders", spark.createDataFrame(first, schema_orders)))
    fact, run = incremental.fact_sales_incremental(warehouse, items, stage("stg_orders", spark.createDataFrame(later, schema_orders)))
    assert (run.batch_rows, run.replaced_rows, run.months_rewritten) == (4, 2, ("2018-01", "2018-02", "2018-03"))
    held = {(r.purchase_month, r.order_item_id is None): r["count"] for r in fact.groupBy("purchase_month", "order_item_id").count().collect()}
    assert held == {("2018-01", True): 1, ("2018-02", True): 1, ("2018-03", True): 2, ("2018-03", False): 2}


def test_unpartitioned_stored_fact_is_rewritten_whole(spark, warehouse):
    items, orders = _inputs(day_one(spark))
    warehouse.publish_table(marts.fact_sales(items, orders), "fact_sales")
    fact, run = incremental.fact_sales_incremental(warehouse, *_inputs(day_two(spark)))
    assert run.mode == "incremental" and fact.count() == 8
    assert sorted(warehouse.partitions("fact_sales")) == ["2018-01", "unknown"]


def test_recorded_mark_follows_each_run_and_any_other_publish_clears_it(spark, warehouse):
    incremental.fact_sales_incremental(warehouse, *_inputs(day_one(spark)))
    props = warehouse.properties("fact_sales")
    assert props[incremental.MARK_PROPERTY] == "2018-01-05T12:00:00"
    fact, _ = incremental.fact_sales_incremental(warehouse, *_inputs(day_two(spark)))
    scanned = incremental.high_water_mark(fact).first().mark
    assert warehouse.properties("fact_sales")[incremental.MARK_PROPERTY] == scanned.isoformat() == "2018-01-07T15:00:00"
    warehouse.publish_partitions(fact, "fact_sales", incremental.PARTITION_COLUMN, replace=[])
    assert incremental.MARK_PROPERTY not in warehouse.properties("fact_sales")
    assert incremental.stored_mark(warehouse, "fact_sales", warehouse.read("fact_sales")) == scanned


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/Sao_Paulo"])
def test_mark_is_independent_of_the_session_time_zone(spark, warehouse, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        incremental.fact_sales_incremental(warehouse, *_inputs(day_one(spark)))
        items, orders = _inputs(day_two(spark))
        fact, run = incremental.fact_sales_incremental(warehouse, items, orders)
        rows = {(r.order_id, r.order_item_id) for r in fact.collect()}
        assert run.mode == "incremental" and ("o7", 1) in rows and ("o8", 1) not in rows and len(rows) == 8
        assert incremental.fact_sales_incremental(warehouse, items, orders)[1].batch_rows == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_bucketed_fact_takes_the_same_updates(spark, warehouse):
    incremental.fact_sales_incremental(warehouse, *_inputs(day_one(spark)), buckets=8)
    assert warehouse.buckets("fact_sales") == ("order_id", 8)
    fact, run = incremental.fact_sales_incremental(warehouse, *_inputs(day_two(spark)))
    assert run.months_rewritten == ("2018-01",) and warehouse.buckets("fact_sales") == ("order_id", 8)
    plain = Warehouse.open(spark, f"t_{uuid.uuid4().hex[:8]}", f"{warehouse.root}-plain")
    incremental.fact_sales_incremental(plain, *_inputs(day_one(spark)))
    expected, _ = incremental.fact_sales_incremental(plain, *_inputs(day_two(spark)))
    assert sorted(map(str, fact.collect())) == sorted(map(str, expected.collect()))


@pytest.mark.parametrize(("buckets", "small"), [(8, False), (None, True)])
def test_stored_rows_are_not_shuffled(spark, warehouse, buckets, small):
    from ordermart.session import RECOMMENDED_CONF

    incremental.fact_sales_incremental(warehouse, *_inputs(day_one(spark)), buckets=buckets)
    names = [name for name in RECOMMENDED_CONF if name.startswith("spark.sql.") and spark.conf.isModifiable(name)]
    before = {name: spark.conf.get(name, None) for name in names}
    for name in names:
        spark.conf.set(name, RECOMMENDED_CONF[name])
    try:
        stored = warehouse.read("fact_sales")
        batch = spark.createDataFrame([("o1", 1)], "order_id string, order_item_id bigint")
        batch = stored.drop("order_id", "order_item_id").limit(1).crossJoin(batch).select(stored.columns)
        upserted = incremental.upsert_by_key(stored, batch, small_batch=small)
        # The plan lists each operator after those above it; the target's scan is the first one.
        plan = upserted._jdf.queryExecution().executedPlan().toString().split("FileScan")[0]
        assert ("BroadcastHashJoin" if small else "SortMergeJoin") in plan
        assert "Exchange" not in plan, plan
        assert upserted.count() == 7
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _rows_read(df) -> int:
    """Rows that the scans of a query without shuffles gave out."""
    df.collect()
    left, rows = [df._jdf.queryExecution().executedPlan()], 0
    while left:
        node = left.pop()
        if node.nodeName().startswith("Scan"):
            rows += node.metrics().apply("numOutputRows").value()
        left += [node.children().apply(i) for i in range(node.children().size())]
    return rows


def test_small_batch_opens_only_months_that_can_hold_its_orders(spark, warehouse, monkeypatch):
    incremental.fact_sales_incremental(warehouse, *_inputs(day_one(spark)))
    stored = warehouse.read("fact_sales")
    months = {r[0]: r[1] for r in stored.groupBy("purchase_month").count().collect()}
    one = stored.where("purchase_month = 'unknown'").select("order_id", "order_item_id")
    found = incremental.may_hold(stored, one)
    assert _rows_read(found) == months["unknown"] < sum(months.values())
    monkeypatch.setattr(incremental, "LISTED_ORDERS", 0)
    assert incremental.may_hold(stored, one).count() == sum(months.values())


class Stopped(Exception):
    """Raised by a test in place of a killed run."""


def test_run_stopped_at_any_catalog_step_can_be_repeated(spark, scratch_dir, monkeypatch):
    items, orders = _inputs(day_two(spark))
    expected, step, finished = None, 0, False
    run_sql = type(spark).sql
    while not finished:
        warehouse = Warehouse.open(spark, f"t_{uuid.uuid4().hex[:8]}", f"{scratch_dir}/wh{step}")
        incremental.fact_sales_incremental(warehouse, *_inputs(day_one(spark)))
        left = [step]

        def stop_later(self, query, *args, **kwargs):
            if query.split()[0] in ("CREATE", "ALTER", "DROP"):
                if not left[0]:
                    raise Stopped
                left[0] -= 1
            return run_sql(self, query, *args, **kwargs)

        monkeypatch.setattr(type(spark), "sql", stop_later)
        try:
            incremental.fact_sales_incremental(warehouse, items, orders)
            finished = True
        except Stopped:
            pass
        monkeypatch.setattr(type(spark), "sql", run_sql)
        fact, _ = incremental.fact_sales_incremental(warehouse, items, orders)
        rows = sorted(map(str, fact.collect()))
        expected = expected or rows
        assert rows == expected and len(rows) == 8
        step += 1
    assert step > 4


def test_summary_of_a_first_run_has_no_batch(spark, warehouse):
    row = incremental.incremental_run_summary(warehouse, *_inputs(day_one(spark))).first()
    assert (row.mark_before, row.batch_rows, row.replaced_rows, row.inserted_rows, row.rows_after) == (None, 0, 0, 0, 7)

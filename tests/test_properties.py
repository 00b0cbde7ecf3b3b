"""Properties: the upsert against a brute-force version, and the incremental law."""

from __future__ import annotations

import uuid
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ordermart.operators import incremental
from ordermart.operators.staging import stage
from ordermart.sources.catalog import Warehouse
from tests.fixtures import DAY_ONE, day_one, table

KEY = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
ITEM = st.one_of(st.none(), st.integers(min_value=1, max_value=2))
ROWS = st.lists(st.tuples(KEY, ITEM, st.integers(min_value=0, max_value=3)), max_size=8)


def brute_force_upsert(target, batch):
    keys = {(o, i) for o, i, _ in batch if o is not None and i is not None}
    kept = [r for r in target if (r[0], r[1]) not in keys]
    return Counter(kept + list(batch))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=ROWS, batch=ROWS)
def test_upsert_matches_brute_force(spark, target, batch):
    schema = "order_id string, order_item_id bigint, v bigint"
    got = incremental.upsert_by_key(spark.createDataFrame(target, schema), spark.createDataFrame(batch, schema))
    assert Counter(tuple(r) for r in got.collect()) == brute_force_upsert(target, batch)


def test_incremental_equals_full_refresh_when_changes_follow_the_mark(spark, scratch_dir):
    wh = Warehouse.open(spark, f"t_{uuid.uuid4().hex[:8]}", f"{scratch_dir}/wh")
    first = day_one(spark)
    incremental.fact_sales_incremental(wh, stage("stg_order_items", first["raw_order_items"]), stage("stg_orders", first["raw_orders"]))
    # Made-up second day: o2 is delivered and o7 is new, both after the mark; nothing is deleted.
    orders = table(spark, "raw_orders", "\n".join(
        line for line in DAY_ONE["raw_orders"].strip().splitlines()
        if not line.startswith("o2,")
    ) + "\no2,c2,delivered,2018-01-03 08:00:00,2018-01-03 09:00:00,2018-01-04 07:00:00,2018-01-07 15:00:00"
      + "\no7,c1,created,2018-01-06 00:00:00,,,")
    items = first["raw_order_items"].unionByName(table(spark, "raw_order_items", "o7,1,p1,s1,4.0,1.0"))
    stg_items, stg_orders = stage("stg_order_items", items), stage("stg_orders", orders)
    updated, run = incremental.fact_sales_incremental(wh, stg_items, stg_orders)
    fresh = incremental.full_refresh(Warehouse.open(spark, f"t_{uuid.uuid4().hex[:8]}", f"{scratch_dir}/wh2"), stg_items, stg_orders)
    assert run.mode == "incremental"
    assert Counter(map(tuple, updated.collect())) == Counter(map(tuple, fresh.collect()))
    again, second = incremental.fact_sales_incremental(wh, stg_items, stg_orders)
    assert second.batch_rows == 0 and Counter(map(tuple, again.collect())) == Counter(map(tuple, updated.collect()))

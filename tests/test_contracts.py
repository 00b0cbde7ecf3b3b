"""Data contracts: lenient default and strict mode on the hand-built orders."""

from __future__ import annotations

import json
import os
import warnings

import pytest
from pyspark.sql import functions as F

from ordermart.operators import contracts
from tests.fixtures import day_one

ORDERS = contracts.find_contract("raw_orders")


def _failures(df, strict=False):
    return sum(r.failures for r in contracts.contract_violations(df, ORDERS, "raw_orders", strict).collect())


@pytest.fixture
def orders(spark):
    return day_one(spark)["raw_orders"]


def test_unchanged_or_extra_column_passes(orders):
    assert _failures(orders) == 0 and _failures(orders, strict=True) == 0
    extra = orders.withColumn("note", F.lit("x"))
    assert _failures(extra) == 0 and _failures(extra, strict=True) == 0


def test_null_id_and_unparsed_timestamp_pass(orders):
    changed = orders.withColumn("order_id", F.when(F.col("order_id") == "o1", None).otherwise(F.col("order_id")))
    changed = changed.withColumn("order_purchase_timestamp", F.lit("soon"))
    assert _failures(changed) == 0 and _failures(changed, strict=True) == 0


@pytest.mark.parametrize("status", ["lost", "Delivered", "delivered ", None])
def test_status_outside_the_list_fails(orders, status):
    changed = orders.withColumn(
        "order_status", F.when(F.col("order_id") == "o1", F.lit(status)).otherwise(F.col("order_status"))
    )
    assert _failures(changed) == 1 and _failures(changed, strict=True) == 1
    bad = contracts.contract_enum(changed, ORDERS).collect()
    assert [(r.order_status, r.n_rows) for r in bad] == [(status, 1)]


def test_missing_required_column(orders):
    missing = orders.drop("customer_id")
    assert _failures(missing) == 6 and _failures(missing, strict=True) == 6
    empty = missing.limit(0)
    assert _failures(empty) == 0 and _failures(empty, strict=True) == 1
    req = {r.column_name: (r.present, r.failures) for r in contracts.contract_required(missing, ORDERS).collect()}
    assert req["customer_id"] == (False, 6) and req["order_id"] == (True, 0)


def test_retyped_column_fails_only_in_strict_mode(spark, orders):
    retyped = orders.withColumn("order_id", F.lit(7).cast("bigint"))
    assert _failures(retyped) == 0 and _failures(retyped, strict=True) == 6
    types = {r.column_name: (r.declared_type, r.actual_type, r.failures) for r in contracts.contract_types(retyped, ORDERS).collect()}
    assert types["order_id"] == ("string", "bigint", 0)


def test_gate_raises_naming_the_table(orders):
    bad = orders.withColumn("order_status", F.lit("lost"))
    with pytest.raises(contracts.ContractViolation, match="raw_orders") as err:
        contracts.contract_gate(bad, "raw_orders")
    assert err.value.failures == 6
    assert contracts.contract_gate(orders, "raw_orders").first().passed


def test_table_without_contract_passes_with_warning(spark):
    sellers = day_one(spark)["raw_sellers"]
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        verdict = contracts.contract_gate(sellers, "raw_sellers").first()
    assert verdict.passed and not verdict.has_contract
    assert any("no data contract" in str(w.message) for w in caught)


def test_unsupported_keyword_is_rejected(tmp_path):
    spec = {"type": "array", "items": {"type": "object", "properties": {"a": {"type": "string", "pattern": "x"}}}}
    (tmp_path / "things.json").write_text(json.dumps(spec))
    with pytest.raises(contracts.UnsupportedContract):
        contracts.find_contract("raw_things", str(tmp_path))
    assert contracts.find_contract("raw_nothing", os.fspath(tmp_path)) is None


def test_report_warns_about_a_table_without_contract(spark):
    from ordermart.operators.contracts import contract_report

    with pytest.warns(UserWarning, match="no data contract for raw_sellers"):
        assert contract_report({"raw_sellers": spark.range(1)}).first().passed

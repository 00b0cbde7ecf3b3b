"""Row, schema and multiset comparisons."""

from __future__ import annotations

from collections import Counter

from ordermart.operators import diff


def test_multiset_drift_counts_each_surplus_copy(spark):
    schema = "k string, v bigint"
    stored = spark.createDataFrame([("a", 1)] * 5 + [("b", 2), (None, None), (None, None)], schema)
    fresh = spark.createDataFrame([("a", 1)] * 2 + [("c", 3), (None, None)], schema)
    got = Counter(tuple(r) for r in diff.multiset_drift(stored, fresh).collect())
    assert got == Counter({("stored_only", "a", 1): 3, ("stored_only", "b", 2): 1, ("stored_only", None, None): 1, ("fresh_only", "c", 3): 1})


def test_large_counts_expand_in_chunks(spark):
    df = spark.createDataFrame([("x", 25), ("y", 1), ("z", 10)], "k string, n bigint")
    got = Counter(r.k for r in diff.expand_counts(df, "n", chunk=4).collect())
    assert got == Counter({"x": 25, "y": 1, "z": 10})


def test_snapshot_diff_classifies_ids(spark):
    schema = "order_id string, status string"
    older = spark.createDataFrame([("1", "a"), ("2", "a"), ("2", "a"), ("3", "a"), (None, "a")], schema)
    newer = spark.createDataFrame([("2", "a"), ("3", "b"), ("4", "a"), (None, "z")], schema)
    got = {r.order_id: r.change for r in diff.snapshot_diff(older, newer).collect()}
    assert got == {"1": "deleted", "3": "updated", "4": "inserted"}


def test_schema_drift(spark):
    old = spark.createDataFrame([], "a string, b bigint, c string")
    new = spark.createDataFrame([], "a string, b string, d double")
    got = {r.column_name: (r.change, r.old_type, r.new_type) for r in diff.schema_drift(spark, old, new).collect()}
    assert got == {"b": ("retyped", "bigint", "string"), "c": ("dropped", "string", None), "d": ("added", None, "double")}

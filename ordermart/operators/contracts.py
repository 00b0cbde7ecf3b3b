"""Data contracts: a JSON Schema over the records of a table, checked as one aggregation.

A contract file ``<table>.json`` declares an array of objects with ``properties`` (each with a
``type`` and optionally an ``enum``) and ``required`` names. Only those keywords are supported;
any other is rejected rather than silently ignored.

By default a table is judged the way a per-record validator judges records whose values were all
rendered as text: a ``string`` type can never fail, NULL is rendered as text and passes a type
rule but fails an enum, and a missing required column fails once per row (so an empty table
passes). ``strict=True`` checks the real column types and requires columns even on an empty table.

All rules of a table are evaluated in a single ``agg`` pass; only the counts reach the driver.
"""

from __future__ import annotations

import json
import os
import warnings
from dataclasses import dataclass, field
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.tables import source_name


class ContractViolation(ValueError):
    """A table broke its data contract; ``failures`` is the total failure count."""

    def __init__(self, message: str, table: str, failures: int):
        super().__init__(message)
        self.table = table
        self.failures = failures


class UnsupportedContract(ValueError):
    """A contract uses a keyword this checker does not implement."""


_TOP_KEYS = {"$schema", "title", "description", "type", "items"}
_ITEM_KEYS = {"type", "properties", "required", "description", "title"}
_PROP_KEYS = {"type", "enum", "description", "title"}
_JSON_TYPES = {"string", "integer", "number", "boolean"}


@dataclass(frozen=True)
class Contract:
    table: str
    types: dict[str, str] = field(default_factory=dict)
    enums: dict[str, tuple] = field(default_factory=dict)
    required: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.types)


def parse_contract(table: str, spec: dict) -> Contract:
    """Build a :class:`Contract` from a parsed JSON Schema document."""
    if set(spec) - _TOP_KEYS or spec.get("type") != "array":
        raise UnsupportedContract(f"contract of {table}: only an array of records is supported")
    items = spec.get("items", {})
    if set(items) - _ITEM_KEYS or items.get("type", "object") != "object":
        raise UnsupportedContract(f"contract of {table}: unsupported record keywords {sorted(set(items) - _ITEM_KEYS)}")
    types, enums = {}, {}
    for name, prop in items.get("properties", {}).items():
        if set(prop) - _PROP_KEYS:
            raise UnsupportedContract(f"contract of {table}: unsupported keywords {sorted(set(prop) - _PROP_KEYS)} on {name}")
        if "type" in prop:
            if prop["type"] not in _JSON_TYPES:
                raise UnsupportedContract(f"contract of {table}: unsupported type {prop['type']!r} on {name}")
            types[name] = prop["type"]
        if "enum" in prop:
            enums[name] = tuple(prop["enum"])
    return Contract(table, types, enums, tuple(items.get("required", ())))


def default_contract_dir() -> str:
    return str(resources.files("ordermart").joinpath("contracts"))


def find_contract(table: str, contract_dir: str | None = None) -> Contract | None:
    """The contract of ``table`` (``raw_orders`` uses ``orders.json``), or None when it has none."""
    path = os.path.join(contract_dir or default_contract_dir(), f"{source_name(table)}.json")
    try:
        with open(path, encoding="utf-8") as fh:
            spec = json.load(fh)
    except FileNotFoundError:
        return None
    return parse_contract(source_name(table), spec)


def _type_matches(json_type: str, dtype: T.DataType) -> bool:
    if json_type == "string":
        return isinstance(dtype, (T.StringType, T.VarcharType, T.CharType))
    if json_type == "integer":
        return isinstance(dtype, T.IntegralType)
    if json_type == "number":
        return isinstance(dtype, T.NumericType)
    return isinstance(dtype, T.BooleanType)


def _enum_failure(column: str, values: tuple) -> F.Column:
    text = F.col(f"`{column}`").cast("string")
    return ~F.coalesce(text.isin(*[str(v) for v in values]), F.lit(False))


def contract_violations(df: DataFrame, contract: Contract, table_name: str, strict: bool = False) -> DataFrame:
    """Every rule of ``contract`` with its failure count: ``(table_name, rule, column_name, failures)``.

    One row per required column, per typed column and per enum column. Lazy: one aggregation.
    """
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    n = F.col("__n")
    at_least_one = F.greatest(n, F.lit(1))
    rows = []
    for c in contract.required:
        missing = at_least_one if strict else n
        rows.append(("required", c, F.lit(0).cast("bigint") if c in dtypes else missing))
    for c, t in contract.types.items():
        if c not in dtypes:
            failures = F.lit(0).cast("bigint")
        elif strict:
            failures = F.lit(0).cast("bigint") if _type_matches(t, dtypes[c]) else at_least_one
        else:
            # Every value is judged by its text rendering, which only a string type accepts.
            failures = F.lit(0).cast("bigint") if t == "string" else n
        rows.append(("type", c, failures))
    enum_aggs = []
    for c, values in contract.enums.items():
        if c in dtypes:
            enum_aggs.append(F.count_if(_enum_failure(c, values)).alias(f"__enum_{c}"))
            rows.append(("enum", c, F.col(f"__enum_{c}")))
        else:
            rows.append(("enum", c, F.lit(0).cast("bigint")))
    counts = df.agg(F.count(F.lit(1)).alias("__n"), *enum_aggs)
    structs = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(rule).alias("rule"),
            F.lit(c).alias("column_name"),
            failures.cast("bigint").alias("failures"),
        )
        for rule, c, failures in rows
    ]
    return counts.select(F.inline(F.array(*structs)))


def contract_required(df: DataFrame, contract: Contract, strict: bool = False) -> DataFrame:
    """``(column_name, present, failures)`` for each required column."""
    v = contract_violations(df, contract, contract.table, strict).where(F.col("rule") == "required")
    present = F.create_map(*[x for c in contract.required for x in (F.lit(c), F.lit(c in df.columns))])
    return v.select("column_name", present[F.col("column_name")].alias("present"), "failures")


def contract_types(df: DataFrame, contract: Contract, strict: bool = False) -> DataFrame:
    """``(column_name, declared_type, actual_type, failures)`` for each typed column."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    v = contract_violations(df, contract, contract.table, strict).where(F.col("rule") == "type")
    declared = F.create_map(*[x for c, t in contract.types.items() for x in (F.lit(c), F.lit(t))])
    actual_map = F.create_map(*[x for c, t in actual.items() for x in (F.lit(c), F.lit(t))]) if actual else None
    return v.select(
        "column_name",
        declared[F.col("column_name")].alias("declared_type"),
        (actual_map[F.col("column_name")] if actual_map is not None else F.lit(None).cast("string")).alias("actual_type"),
        "failures",
    )


def contract_enum(df: DataFrame, contract: Contract, column: str | None = None) -> DataFrame:
    """Distinct values of an enum column outside the allowed list, with ``n_rows`` each."""
    column = column or next(iter(contract.enums))
    values = contract.enums[column]
    return (
        df.where(_enum_failure(column, values))
        .groupBy(F.col(f"`{column}`").cast("string").alias(column))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def contract_report(
    tables: dict[str, DataFrame], contract_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """``(table_name, has_contract, failures, passed)`` for each table; never raises.

    A table without a contract passes with a warning.
    """
    spark: SparkSession = next(iter(tables.values())).sparkSession
    parts = []
    for name, df in tables.items():
        contract = find_contract(name, contract_dir)
        if contract is None:
            warnings.warn(f"no data contract for {name}; passing it unchecked", stacklevel=2)
            parts.append(
                spark.createDataFrame([(name, False, 0)], "table_name string, has_contract boolean, failures bigint")
            )
        else:
            parts.append(
                contract_violations(df, contract, name, strict)
                .groupBy("table_name")
                .agg(F.lit(True).alias("has_contract"), F.sum("failures").cast("bigint").alias("failures"))
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def contract_gate(
    df: DataFrame, table_name: str, contract_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Judge ``df`` against its contract; raise :class:`ContractViolation` naming the table on failure.

    A table without a contract passes with a warning. Returns the one-row verdict
    ``(table_name, has_contract, failures, passed)``.
    """
    spark = df.sparkSession
    contract = find_contract(table_name, contract_dir)
    if contract is None:
        warnings.warn(f"no data contract for {table_name}; passing it unchecked", stacklevel=2)
        return spark.createDataFrame(
            [(table_name, False, 0, True)], "table_name string, has_contract boolean, failures bigint, passed boolean"
        )
    rules = contract_violations(df, contract, table_name, strict).collect()
    failures = sum(r.failures for r in rules)
    if failures:
        broken = ", ".join(f"{r.rule} {r.column_name}: {r.failures}" for r in rules if r.failures)
        raise ContractViolation(f"data contract violation in {table_name}: {broken}", table_name, failures)
    return spark.createDataFrame(
        [(table_name, True, 0, True)], "table_name string, has_contract boolean, failures bigint, passed boolean"
    )


# Reference SQL (DuckDB dialect) for the orders contract over the raw orders table; column
# presence and types come from the catalog's information schema.

_ORDER_CONTRACT_COLUMNS = "('order_id', 1), ('customer_id', 2), ('order_status', 3), ('order_purchase_timestamp', 4)"
_ALLOWED_STATUSES = "('delivered', 'shipped', 'canceled', 'invoiced', 'processing', 'unavailable', 'approved', 'created')"
_DUCKDB_TO_SPARK_TYPE = """CASE i.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint'
       WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
       WHEN 'DATE' THEN 'date' WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(i.data_type) END"""

CONTRACT_REQUIRED_SQL = f"""
SELECT c.column_name, i.column_name IS NOT NULL AS present,
       CASE WHEN i.column_name IS NOT NULL THEN 0 ELSE (SELECT count(*) FROM raw_orders) END AS failures
FROM (VALUES {_ORDER_CONTRACT_COLUMNS}) c(column_name, pos)
LEFT JOIN information_schema.columns i ON i.table_name = 'raw_orders' AND i.column_name = c.column_name"""

CONTRACT_TYPES_SQL = f"""
SELECT c.column_name, 'string' AS declared_type,
       {_DUCKDB_TO_SPARK_TYPE} AS actual_type,
       0 AS failures
FROM (VALUES {_ORDER_CONTRACT_COLUMNS}) c(column_name, pos)
LEFT JOIN information_schema.columns i ON i.table_name = 'raw_orders' AND i.column_name = c.column_name"""

CONTRACT_ENUM_SQL = f"""
SELECT order_status, count(*) AS n_rows
FROM raw_orders
WHERE order_status IS NULL OR order_status NOT IN {_ALLOWED_STATUSES}
GROUP BY order_status"""

CONTRACT_VIOLATIONS_SQL = f"""
SELECT 'raw_orders' AS table_name, 'required' AS rule, column_name, failures FROM ({CONTRACT_REQUIRED_SQL}) r
UNION ALL
SELECT 'raw_orders', 'type', column_name, failures FROM ({CONTRACT_TYPES_SQL}) t
UNION ALL
SELECT 'raw_orders', 'enum', 'order_status', coalesce(sum(n_rows), 0) FROM ({CONTRACT_ENUM_SQL}) e"""

CONTRACT_GATE_SQL = f"""
SELECT 'raw_orders' AS table_name, true AS has_contract, sum(failures) AS failures,
       sum(failures) = 0 AS passed
FROM ({CONTRACT_VIOLATIONS_SQL}) v
UNION ALL
SELECT t, false, 0, true FROM (VALUES ('raw_customers'), ('raw_order_items'), ('raw_order_payments'),
    ('raw_order_reviews'), ('raw_products'), ('raw_product_category_name_translation'),
    ('raw_sellers'), ('raw_geolocation')) n(t)"""

CONTRACT_GATE_STRICT_SQL = f"""
WITH n AS (SELECT count(*) AS n FROM raw_orders),
typed AS (
    SELECT c.column_name, i.column_name IS NOT NULL AS present, i.data_type
    FROM (VALUES {_ORDER_CONTRACT_COLUMNS}) c(column_name, pos)
    LEFT JOIN information_schema.columns i ON i.table_name = 'raw_orders' AND i.column_name = c.column_name
),
rules AS (
    SELECT CASE WHEN present THEN 0 ELSE greatest(n.n, 1) END AS failures FROM typed, n
    UNION ALL
    SELECT CASE WHEN present AND data_type <> 'VARCHAR' THEN greatest(n.n, 1) ELSE 0 END FROM typed, n
    UNION ALL
    SELECT count(*) FROM raw_orders WHERE order_status IS NULL OR order_status NOT IN {_ALLOWED_STATUSES}
)
SELECT 'raw_orders' AS table_name, true AS has_contract, sum(failures) AS failures, sum(failures) = 0 AS passed
FROM rules
UNION ALL
SELECT t, false, 0, true FROM (VALUES ('raw_customers'), ('raw_order_items'), ('raw_order_payments'),
    ('raw_order_reviews'), ('raw_products'), ('raw_product_category_name_translation'),
    ('raw_sellers'), ('raw_geolocation')) n(t)"""

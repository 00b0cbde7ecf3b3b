"""Headed CSV files: read with known column types, and bulk-load a folder into source tables.

Every column is read as text first, then known columns are cast by name. Other columns get the type that
fits all their values, found by one aggregation over these columns alone. Quoted line breaks, commas, doubled quotes and Unicode
stay inside their values: ``multiLine`` is on by default, which makes each file one task, so
large inputs should arrive as many files. An empty unquoted field is NULL.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.sources import fs
from ordermart.sources.outcomes import IngestFailed
from ordermart.tables import RAW_COLUMNS

# Types of every known column of the nine tables; timestamps stay text until staging.
KNOWN_TYPES: dict[str, str] = {c: t for cols in RAW_COLUMNS.values() for c, t in cols}

# The CSV parser reports an unquoted empty field as the configured NULL token and a quoted empty
# field as the empty value. A token that cannot occur in text keeps the two apart.
_UNQUOTED_EMPTY = "\u0000"


_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TOO_LONG = r"^[+-]?[0-9]{19,}$"


def _quoted(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def inferred_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """The type that fits every value of each text column: bigint, double, boolean or string.

    Each task reduces its rows to a few flags, and the flags of all tasks are combined. NULL fits any
    type, and a column without values stays text. So does one with whole numbers beyond the range of
    bigint, as a double would round them.
    """
    if not columns:
        return {}
    flags = []
    for i, name in enumerate(columns):
        c = _quoted(name)
        flags += [
            f"bool_and(try_cast({c} AS bigint) IS NOT NULL) FILTER (WHERE {c} IS NOT NULL) AS whole_{i}",
            f"bool_and({c} RLIKE r'{_NUMBER}' AND (try_cast({c} AS bigint) IS NOT NULL OR NOT {c} RLIKE r'{_TOO_LONG}')) AS number_{i}",
            f"bool_and(lower({c}) IN ('true', 'false')) AS truth_{i}",
        ]
    found = df.agg(*map(F.expr, flags)).first()
    kinds = (("whole", "bigint"), ("number", "double"), ("truth", "boolean"))
    return {name: next((kind for flag, kind in kinds if found[f"{flag}_{i}"]), "string") for i, name in enumerate(columns)}


def csv_scan(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    null_value: str | None = None,
    multi_line: bool = True,
    infer: bool = True,
) -> DataFrame:
    """Read headed CSV at ``path`` (a file or a folder of files).

    ``types`` maps column names to Spark types (default: :data:`KNOWN_TYPES`); a value that does
    not parse as its type fails the query. Unlisted columns get an inferred type (:func:`inferred_types`), or
    stay text if ``infer`` is False. With ``null_value`` None an empty unquoted field is
    NULL and a quoted empty field ``""`` is the empty string; otherwise fields equal to
    ``null_value`` are NULL.
    """
    types = KNOWN_TYPES if types is None else types
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _UNQUOTED_EMPTY if null_value is None else null_value)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .csv(path)
    )
    if infer:
        types = {**inferred_types(df, [c for c in df.columns if c not in types]), **types}
    columns = {c: F.col(_quoted(c)) for c in df.columns}
    return df.select([col.cast(types[c]).alias(c) if types.get(c, "string") != "string" else col for c, col in columns.items()])


def csv_bulk_load(
    spark: SparkSession,
    folder: str,
    mapping: Mapping[str, str],
    write_table: Callable[[DataFrame, str], DataFrame],
    types: Mapping[str, str] | None = None,
    parallelism: int = 4,
    multi_line: bool | Mapping[str, bool] = True,
) -> DataFrame:
    """Load each CSV file ``folder/<file>`` into table ``mapping[file]`` through ``write_table``.

    ``write_table(df, name)`` replaces the table and returns it. A missing file is skipped with
    a warning and its table is left untouched. An error does not stop the other tables: once all
    have finished, :class:`IngestFailed` names the failed ones and carries the report.

    Files whose values hold no line breaks can be read by many tasks each: set ``multi_line`` to
    False for all, or per table by name. Returns ``(table_name, status, n_rows)``.
    """
    missing, errors = [], {}
    if not isinstance(multi_line, Mapping):
        multi_line = dict.fromkeys(mapping.values(), multi_line)

    def load(item):
        file_name, table = item
        path = f"{folder.rstrip('/')}/{file_name}"
        try:
            if not fs.exists(spark, path):
                missing.append(path)
                return (table, "skipped", None)
            loaded = write_table(csv_scan(spark, path, types, multi_line=multi_line.get(table, True)), table)
            return (table, "loaded", loaded.count())
        except Exception as err:
            errors[table] = err
            return (table, "failed", None)

    # Tables are independent, so their loads run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(mapping)))) as pool:
        rows = list(pool.map(load, mapping.items()))
    for path in missing:
        warnings.warn(f"{path} not found; its table is left as it was", stacklevel=2)
    report = spark.createDataFrame(rows, "table_name string, status string, n_rows bigint")
    if errors:
        raise IngestFailed(errors, report) from next(iter(errors.values()))
    return report

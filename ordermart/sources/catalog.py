"""The warehouse: a catalog database whose tables are versioned Parquet folders.

Publishing a table writes a complete new version to a folder of its own and only then points
the catalog entry at it, so a reader sees either the old or the new rows, never a partial
table, and a failed build leaves the previous version in place. Views are stored as SQL text
and re-read their sources at query time.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ordermart.functions.columns import with_short_ids
from ordermart.sources import fs
from ordermart.sources.files import COMPRESSION
from ordermart.tables import MART_TABLES, RAW_TABLES, STAGING_VIEWS


def _quote_path(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def _partition(column: str, value: str) -> str:
    """The SQL clause naming one partition."""
    literal = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"PARTITION (`{column}` = '{literal}')"


def _same_columns(a, b) -> bool:
    return [(f.name, f.dataType.simpleString()) for f in a.fields] == [
        (f.name, f.dataType.simpleString()) for f in b.fields
    ]


# Settings of Parquet's Bloom filters: sized to the values of each row group, and wrong for one value in 100,000.
BLOOM_FILTERS = {"adaptive.enabled": "true", "max.bytes": str(8 << 20), "fpp": "0.00001"}


class Warehouse:
    """A catalog database ``database`` whose table versions live below ``root``."""

    def __init__(self, spark: SparkSession, database: str, root: str):
        self.spark = spark
        self.database = database
        self.root = root.rstrip("/")

    @classmethod
    def open(cls, spark: SparkSession, database: str, root: str) -> "Warehouse":
        """Use database ``database``, creating it with its folder at ``root`` when absent."""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{_quote_path(root)}'")
        return cls(spark, database, root)

    def name(self, relation: str) -> str:
        return f"`{self.database}`.`{relation}`"

    def exists(self, relation: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{relation}")

    def kind(self, relation: str) -> str:
        """``'view'`` or ``'table'``."""
        t = self.spark.catalog.getTable(f"{self.database}.{relation}")
        return "view" if t.tableType == "VIEW" else "table"

    def kind_or_none(self, relation: str) -> str | None:
        """``'view'``, ``'table'``, or None when ``relation`` does not exist (one catalog call)."""
        try:
            return self.kind(relation)
        except AnalysisException:
            return None

    def read(self, relation: str) -> DataFrame:
        return self.spark.table(self.name(relation))

    # Table properties under this prefix describe the data (for example a high-water mark);
    # every publish clears them before it changes the data, so they are never stale.
    PROPERTY_PREFIX = "ordermart."

    def properties(self, relation: str) -> dict[str, str]:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(relation)}").collect()
        return {r[0]: r[1] for r in rows if r[0].startswith(self.PROPERTY_PREFIX)}

    def set_property(self, relation: str, key: str, value: str) -> None:
        if not key.startswith(self.PROPERTY_PREFIX):
            raise ValueError(f"property keys start with {self.PROPERTY_PREFIX}")
        literal = value.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"ALTER TABLE {self.name(relation)} SET TBLPROPERTIES ('{key}' = '{literal}')")

    def _clear_properties(self, relation: str, kind: str | None) -> None:
        if kind == "table":
            keys = list(self.properties(relation))
            if keys:
                quoted = ", ".join(f"'{k}'" for k in keys)
                self.spark.sql(f"ALTER TABLE {self.name(relation)} UNSET TBLPROPERTIES IF EXISTS ({quoted})")

    def location(self, relation: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(relation)}").collect()
        for r in rows:
            if r.col_name == "Location":
                return r.data_type
        raise ValueError(f"{relation} has no location")

    def publish_table(self, df: DataFrame, relation: str) -> DataFrame:
        """Store ``df`` as table ``relation``, swapping out the previous version when complete.

        Returns the published table. The new version is written to a fresh folder; if that
        write fails the catalog still points at the previous version. When the columns are
        unchanged the swap is one catalog update; a changed schema re-creates the entry.
        Earlier versions are left on storage for recovery and are never deleted here.
        """
        version = f"{self.root}/{relation}/version-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(version, compression=COMPRESSION)
        return self.attach(relation, version, df.schema)

    def attach(self, relation: str, folder: str, schema=None) -> DataFrame:
        """Point table ``relation`` at the complete Parquet folder ``folder``."""
        qualified = self.name(relation)
        loc = _quote_path(folder)
        if schema is None:
            schema = self.spark.read.parquet(folder).schema
        self.finish_swap(relation)
        kind = self.kind_or_none(relation)
        self._clear_properties(relation, kind)
        if kind is None:
            self.spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{loc}'")
        elif kind == "table" and _same_columns(self.read(relation).schema, schema):
            self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{loc}'")
        else:
            # A view of the same name, or a new schema: the entry itself must be replaced. The new one is
            # complete before the old one goes, so a run that stops here can be finished by the next.
            upcoming = self.name(relation + self.NEXT)
            self.spark.sql(f"DROP TABLE IF EXISTS {upcoming}")
            self.spark.sql(f"CREATE TABLE {upcoming} USING parquet LOCATION '{loc}'")
            self.set_property(relation + self.NEXT, self.COMPLETE, "true")
            self.spark.sql(f"DROP {kind.upper()} {qualified}")
            self.finish_swap(relation)
        self.spark.catalog.refreshTable(f"{self.database}.{relation}")
        return self.read(relation)

    def publish_bucketed(self, df: DataFrame, relation: str, column: str, buckets: int) -> DataFrame:
        """Store ``df`` as table ``relation`` hashed into ``buckets`` buckets by ``column``, sorted.

        A later join on ``column`` reads the table already partitioned, so only the other side
        is shuffled; a stream joined to it shuffles just each micro-batch. The new version is
        written complete under a temporary name, then renamed in place of the old entry.
        """
        stamp = f"{int(time.time() * 1000)}_{uuid.uuid4().hex[:8]}"
        version = f"{self.root}/{relation}/version-{stamp}"
        temporary = f"{relation}__v{stamp}"
        (
            df.write.mode("errorifexists")
            .bucketBy(buckets, column)
            .sortBy(column)
            .option("compression", COMPRESSION)
            .option("path", version)
            .saveAsTable(f"{self.database}.{temporary}")
        )
        kind = self.kind_or_none(relation)
        if kind is not None:
            drop = "DROP VIEW" if kind == "view" else "DROP TABLE"
            self.spark.sql(f"{drop} {self.name(relation)}")
        self.spark.sql(f"ALTER TABLE {self.name(temporary)} RENAME TO {self.name(relation)}")
        return self.read(relation)

    def buckets(self, relation: str) -> tuple[str, int] | None:
        """The column and number of buckets of ``relation``; None if it has none."""
        rows = {r.col_name: r.data_type for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(relation)}").collect()}
        return (rows["Bucket Columns"].strip("[]`"), int(rows["Num Buckets"])) if "Num Buckets" in rows else None

    def partitions(self, relation: str) -> list[str]:
        """Values of the single partition column of ``relation``."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name(relation)}").collect()
        return [unquote(r[0].split("=", 1)[1]) for r in rows]

    def publish_partitions(
        self,
        df: DataFrame,
        relation: str,
        partition_column: str,
        replace: list[str] | None = None,
        properties: Callable[[], dict[str, str]] | None = None,
        buckets: tuple[str, int] | None = None,
        find_by: str | None = None,
        measure: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Store ``df`` as partitions of table ``relation``, partitioned by ``partition_column``.

        Every partition present in ``df`` is written to a new version folder. Partitions named in
        ``replace`` but absent from ``df`` leave the table (their files stay); with ``replace=None``
        the whole table is replaced. All other partitions keep their folders, so a run rewrites
        only what changed. ``properties`` is called after the write and describes the new rows.
        ``measure`` may observe the rows as they are written: after the last shuffle, so that none counts twice.

        With ``buckets``, a column and a number, the rows of every partition are hashed into so many
        sorted files. A join on that column then reads the table where it lies and shuffles only the other
        side. A partial replacement keeps the buckets that the table has.

        The files of every partition get a Bloom filter of the column ``find_by``, so that a search for a
        list of its values passes over partitions that hold none of them.

        Readers see all of the old version or all of the new one: a new catalog entry lists the
        folders of every partition and then takes the old entry's name. If the run stops before,
        the old version stays; if it stops while renaming, :meth:`finish_swap` completes the swap.
        """
        self.finish_swap(relation)
        version = f"{self.root}/{relation}/version-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
        kind = self.kind_or_none(relation)
        options = {"compression": COMPRESSION}
        if find_by:
            options |= {f"parquet.bloom.filter.{key}": value for key, value in BLOOM_FILTERS.items()}
            options[f"parquet.bloom.filter.enabled#{find_by}"] = "true"
        if replace is not None and kind == "table":
            buckets = self.buckets(relation)
        if buckets:
            # Each task holds one bucket, so it writes a single file for each partition. The entry
            # that Spark needs to write buckets is dropped again; its files stay.
            column, n = buckets
            files = f"{relation}__files_{uuid.uuid4().hex[:8]}"
            writer = measure(df.repartition(n, column)).write.mode("errorifexists").partitionBy(partition_column).bucketBy(n, column).sortBy(column)
            writer.options(**options).option("path", version).saveAsTable(f"{self.database}.{files}")
            self.spark.sql(f"DROP TABLE {self.name(files)}")
        else:
            # Adaptive execution sizes the files: a large partition is split across tasks, small ones
            # are combined, and no task writes one small file per partition it happens to hold.
            rows = with_short_ids(lambda rows: rows.hint("rebalance", partition_column), df)
            measure(rows).write.mode("errorifexists").options(**options).partitionBy(partition_column).parquet(version)
        # Folder names carry the partition values path-escaped (%XX), as Spark writes them.
        folders = {
            unquote(n.split("=", 1)[1]): f"{version}/{n}"
            for n in fs.list_names(self.spark, version)
            if n.startswith(f"{partition_column}=")
        }
        if replace is not None and kind is not None:
            if not self._same_partitioned_schema(relation, kind, df.schema, partition_column):
                raise ValueError(f"{relation} has other columns; it can only be replaced as a whole")
            kept = set(self.partitions(relation)) - set(replace) - set(folders)
            folders |= {value: self._partition_location(relation, partition_column, value) for value in kept}
        upcoming = self.name(relation + self.NEXT)
        self.spark.sql(f"DROP TABLE IF EXISTS {upcoming}")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name != partition_column)
        clustered = f"CLUSTERED BY (`{buckets[0]}`) SORTED BY (`{buckets[0]}`) INTO {buckets[1]} BUCKETS " if buckets else ""
        self.spark.sql(
            f"CREATE TABLE {upcoming} ({columns}, `{partition_column}` string) USING parquet "
            f"PARTITIONED BY (`{partition_column}`) {clustered}LOCATION '{_quote_path(version)}'"
        )
        if folders:
            listed = " ".join(f"{_partition(partition_column, v)} LOCATION '{_quote_path(f)}'" for v, f in sorted(folders.items()))
            self.spark.sql(f"ALTER TABLE {upcoming} ADD {listed}")
        for key, value in (properties() if properties else {}).items():
            self.set_property(relation + self.NEXT, key, value)
        self.set_property(relation + self.NEXT, self.COMPLETE, "true")
        if kind is not None:
            self.spark.sql(f"DROP {kind.upper()} {self.name(relation)}")
        self.finish_swap(relation)
        return self.read(relation)

    # A new version waits under the relation's name with this ending until it is complete.
    NEXT = "__next"
    COMPLETE = "ordermart.complete"

    def finish_swap(self, relation: str) -> None:
        """Give a complete new version its name, should a run have stopped after dropping the old one."""
        upcoming = relation + self.NEXT
        if not self.exists(relation) and self.exists(upcoming) and self.COMPLETE in self.properties(upcoming):
            self.spark.sql(f"ALTER TABLE {self.name(upcoming)} RENAME TO {self.name(relation)}")
            self.spark.catalog.refreshTable(f"{self.database}.{relation}")

    def unused_versions(self) -> list[str]:
        """Version folders below the warehouse's root that no table of the catalog uses any more.

        A table in use may span many versions, as untouched partitions keep theirs, so folders must not be
        expired by age. This library deletes none; pass the list to the storage's own clean-up once no
        running query reads an earlier version.
        """
        used = set()
        for table in self.spark.catalog.listTables(self.database):
            if table.tableType == "VIEW":
                continue
            used.add(self.location(table.name))
            columns = [c.name for c in self.spark.catalog.listColumns(f"{self.database}.{table.name}") if c.isPartition]
            used |= {self._partition_location(table.name, columns[0], value) for value in (self.partitions(table.name) if columns else [])}
        live = {part for location in used for part in location.split("/") if part.startswith("version-")}
        found = [f"{relation}/{version}" for relation in fs.list_names(self.spark, self.root) for version in fs.list_names(self.spark, f"{self.root}/{relation}")]
        return [f"{self.root}/{path}" for path in found if path.split("/")[1].startswith("version-") and path.split("/")[1] not in live]

    def _partition_location(self, relation: str, column: str, value: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(relation)} {_partition(column, value)}").collect()
        return next(r.data_type for r in rows if r.col_name == "Location")

    def _same_partitioned_schema(self, relation: str, kind: str, schema, partition_column: str) -> bool:
        if kind == "view":
            return False
        current = self.read(relation).schema
        wanted = [f for f in schema.fields if f.name != partition_column]
        cols = self.spark.catalog.listColumns(f"{self.database}.{relation}")
        parts = [c.name for c in cols if c.isPartition]
        if parts != [partition_column]:
            return False
        body = [f for f in current.fields if f.name != partition_column]
        return [(f.name, f.dataType.simpleString()) for f in body] == [(f.name, f.dataType.simpleString()) for f in wanted]

    def publish_view(self, relation: str, select_sql: str) -> DataFrame:
        """Register ``select_sql`` as view ``relation``; readers see its sources as they are."""
        qualified = self.name(relation)
        if self.kind_or_none(relation) == "table":
            raise ValueError(f"{relation} is a table; refusing to replace it with a view")
        self.spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS {select_sql}")
        return self.read(relation)


DECLARED_RELATIONS = RAW_TABLES + STAGING_VIEWS + MART_TABLES


def source_scan(warehouse: Warehouse, relation: str) -> DataFrame:
    """Read one declared raw table or built model by name; other names are an error."""
    if relation not in DECLARED_RELATIONS:
        raise ValueError(f"{relation!r} is not a declared raw table or model")
    if not warehouse.exists(relation):
        raise ValueError(f"{relation!r} has not been loaded or built in {warehouse.database}")
    return warehouse.read(relation)

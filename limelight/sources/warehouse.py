"""Stored tables by namespace, replaced as a unit, and CSV exports.

A table is published by writing its rows to a fresh folder first and only
then naming that folder in the namespace's record of current versions, a
small file in shared storage that is replaced in one step. A failed or stopped
write therefore never leaves a half-replaced table, several tables change
together, and a new session finds what earlier ones published.
"""

from __future__ import annotations

import json
import os
import re
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from limelight.sources.tables import path_exists, rename_files

_RECORD_LOCK = threading.Lock()
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"invalid namespace or table name: {name!r}")
    return name


# Parts of a table that is stored in parts.
PARTS = 64


def part_of(key: str) -> Column:
    """The part of a stored table that holds the rows of a key."""
    return F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int")


class Warehouse:
    """Namespaced Parquet tables under one root folder, registered in the session catalog.

    ``root`` defaults to the session's ``spark.sql.warehouse.dir``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or spark.conf.get("spark.sql.warehouse.dir")

    def qualified(self, namespace: str, name: str) -> str:
        return f"`{_check_name(namespace)}`.`{_check_name(name)}`"

    def ensure_namespace(self, namespace: str) -> None:
        """Create the namespace if it does not exist."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{_check_name(namespace)}`")

    def write_version(self, df: DataFrame, namespace: str, name: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` to a new, unpublished folder and return its path."""
        path = os.path.join(self.root, _check_name(namespace), _check_name(name), f"v-{uuid.uuid4().hex}")
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        return path

    def _record_path(self, namespace: str) -> str:
        return os.path.join(self.root, _check_name(namespace), "_current.json")

    def recorded(self, namespace: str) -> dict:
        """The current folder of every published table of a namespace, or its parts, from shared storage."""
        jvm, path = self.spark.sparkContext._jvm, self._record_path(namespace)
        if not path_exists(self.spark, path):
            return {}
        at = jvm.org.apache.hadoop.fs.Path(path)
        stream = at.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).open(at)
        try:
            return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _record(self, namespace: str, paths: Mapping[str, str | dict]) -> None:
        """Make ``paths`` current, all at once: the record is written aside and renamed over the old one."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        with _RECORD_LOCK:
            content = json.dumps(self.recorded(namespace) | dict(paths))
            target = jvm.org.apache.hadoop.fs.Path(self._record_path(namespace))
            aside = jvm.org.apache.hadoop.fs.Path(f"{self._record_path(namespace)}.{uuid.uuid4().hex}")
            stream = aside.getFileSystem(conf).create(aside)
            stream.write(bytearray(content.encode()))
            stream.close()
            options = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
            options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
            jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(aside, target, options)

    def _register(self, namespace: str, name: str, path: str, schema: StructType | None = None) -> DataFrame:
        """Point the catalog entry at a folder. The entry only mirrors the record."""
        self.ensure_namespace(namespace)
        q = self.qualified(namespace, name)
        if schema is not None and self.spark.catalog.tableExists(f"{namespace}.{name}") and self.spark.table(q).dtypes == [
                (f.name, f.dataType.simpleString()) for f in schema]:
            # Readers of the catalog never miss the table while it is replaced.
            self.spark.sql(f"ALTER TABLE {q} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(q)
            return self.spark.table(q)
        self.spark.sql(f"DROP TABLE IF EXISTS {q}")
        if schema is not None:
            self.spark.catalog.createTable(f"{namespace}.{name}", path=path, source="parquet", schema=schema)
        else:
            self.spark.catalog.createTable(f"{namespace}.{name}", path=path, source="parquet")
        return self.spark.table(q)

    def switch(self, namespace: str, name: str, path: str, schema: StructType | None = None) -> DataFrame:
        """Make an already written folder the current version of ``namespace.name``.

        With ``schema`` (the written frame's schema) the catalog skips reading file footers.
        """
        return self.switch_all(namespace, {name: (path, schema)})[name]

    def publish(self, df: DataFrame, namespace: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace ``namespace.name`` with the rows of ``df`` as one unit; return the stored table."""
        self.ensure_namespace(namespace)
        schema = None if partition_by else df.schema
        return self.switch(namespace, name, self.write_version(df, namespace, name, partition_by), schema)

    def publish_counted(self, df: DataFrame, namespace: str, name: str) -> tuple[DataFrame, int]:
        """:meth:`publish`, also returning the number of rows written (observed during the write)."""
        obs = Observation(f"publish_{name}")
        table = self.publish(df.observe(obs, F.count(F.lit(1)).alias("rows")), namespace, name)
        return table, int(obs.get["rows"])

    def publish_all(self, tables: Mapping[str, DataFrame], namespace: str) -> dict[str, DataFrame]:
        """Write every table first, then switch them all: all are replaced or none is.

        The writes are independent jobs, submitted together so the cluster
        runs them side by side.
        """
        return self.switch_all(namespace, self.write_versions(tables, namespace))

    def write_versions(self, tables: Mapping[str, DataFrame], namespace: str) -> dict[str, tuple[str, StructType]]:
        """Write each table to a fresh, unpublished folder (side by side); return folders and schemas."""
        paths = in_parallel([lambda n=n, df=df: self.write_version(df, namespace, n) for n, df in tables.items()])
        return {n: (p, df.schema) for (n, df), p in zip(tables.items(), paths)}

    def switch_all(self, namespace: str, written: Mapping[str, tuple[str, StructType]]) -> dict[str, DataFrame]:
        """Make all written folders current in one step, then update the catalog (metadata only)."""
        self._record(namespace, {n: p for n, (p, _) in written.items()})
        return {n: self._register(namespace, n, p, schema) for n, (p, schema) in written.items()}

    def replace_parts(self, tables: Mapping[str, DataFrame], namespace: str, key: str, parts: Sequence[int]) -> None:
        """Replace the given parts of stored tables with the rows of ``tables``, all in one step.

        A row's part follows from its ``key`` (see :func:`part_of`); the rows
        must lie in the given parts. Other parts keep their files.
        """
        self.switch_parts(namespace, {name: self.write_parts(df, namespace, name, key, parts) for name, df in tables.items()})

    def write_parts(self, df: DataFrame, namespace: str, name: str, key: str, parts: Sequence[int]) -> dict:
        """Write new rows of the given parts to a fresh folder; return the table's record, for :meth:`switch_parts`.

        A part with far more rows than others is written by several tasks.
        """
        path = os.path.join(self.root, _check_name(namespace), _check_name(name), f"v-{uuid.uuid4().hex}")
        df.withColumn("_part", part_of(key)).hint("rebalance", F.col("_part")).sortWithinPartitions("_part", key).write.partitionBy("_part").parquet(path)
        kept = self.part_folders(namespace, name) if name in self.recorded(namespace) else {}
        new = {str(p): os.path.join(path, f"_part={p}") for p in parts}
        kept = {p: f for p, f in kept.items() if p not in new}
        new = {p: f for p, f in new.items() if path_exists(self.spark, f)}  # a part may have become empty
        return {"schema": df.schema.json(), "parts": kept | new}

    def switch_parts(self, namespace: str, written: Mapping[str, dict]) -> None:
        """Make the written parts of all these tables current in one step."""
        self._record(namespace, written)

    def part_folders(self, namespace: str, name: str) -> dict[str, str]:
        """The folder of every part that has rows, by the part's number."""
        return self.recorded(namespace)[name]["parts"]

    def read_parts(self, namespace: str, name: str, parts: Sequence[int] | None = None) -> DataFrame:
        """The rows of a table stored in parts: of the given parts, or of all."""
        return self.read_written(self.recorded(namespace)[name], parts)

    def read_written(self, record: Mapping, parts: Sequence[int] | None = None) -> DataFrame:
        """The rows that a table has, or will have, by its record from :meth:`write_parts`."""
        wanted = [f for p, f in sorted(record["parts"].items()) if parts is None or int(p) in parts]
        schema = StructType.fromJson(json.loads(record["schema"]))
        return self.spark.read.schema(schema).parquet(*wanted) if wanted else self.spark.createDataFrame([], schema)

    def exists(self, namespace: str, name: str) -> bool:
        """Whether the table was ever published.

        A catalog that lacks it or holds an older version, after a stop or in a
        new session, is brought up to date from the record.
        """
        path = self.recorded(namespace).get(name)
        if path is None:
            return self.spark.catalog.tableExists(f"{namespace}.{name}")
        if isinstance(path, dict):  # stored in parts, not in the catalog
            return True
        if not self.spark.catalog.tableExists(f"{namespace}.{name}") or os.path.basename(path) not in self._location(namespace, name):
            self._register(namespace, name, path)
        return True

    def _location(self, namespace: str, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(namespace, name)}").where("col_name = 'Location'").collect()
        return rows[0]["data_type"] if rows else ""

    def read(self, namespace: str, name: str, columns: list[str] | None = None) -> DataFrame:
        """Scan a stored table, whole or projected (the projection reaches the Parquet scan)."""
        self.exists(namespace, name)
        in_parts = isinstance(self.recorded(namespace).get(name), dict)
        df = self.read_parts(namespace, name) if in_parts else self.spark.table(self.qualified(namespace, name))
        return df.select(*columns) if columns else df

    def read_together(self, namespace: str, names: Sequence[str]) -> dict[str, DataFrame]:
        """Several stored tables as they stood at one moment, even while others are being published.

        A table that was never published is an error.
        """
        current = self.recorded(namespace)
        missing = [n for n in names if n not in current]
        if missing:
            raise LookupError(f"not published in {namespace}: {', '.join(missing)}")
        return {n: self.spark.read.parquet(current[n]) for n in names}

    def publish_view(self, query: str, namespace: str, name: str) -> DataFrame:
        """Expose a Spark SQL query by name without storing its rows; a view of that name is replaced."""
        self.ensure_namespace(namespace)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(namespace, name)} AS {query}")
        return self.spark.table(self.qualified(namespace, name))


def column_report(spark: SparkSession, table: DataFrame) -> DataFrame:
    """One row per column of ``table``: 1-based position, name, plain type name and the row count."""
    n_rows = table.count()
    rows = [(i + 1, f.name, f.dataType.simpleString(), n_rows) for i, f in enumerate(table.schema.fields)]
    schema = StructType([StructField("position", StringType()), StructField("column_name", StringType()),
                         StructField("data_type", StringType()), StructField("n_rows", LongType())])
    df = spark.createDataFrame([(str(p), c, t, n) for p, c, t, n in rows], schema)
    return df.select(F.col("position").cast("int"), "column_name", "data_type", "n_rows")


def list_tables(spark: SparkSession) -> DataFrame:
    """Every table and view of the catalog by namespace, name and kind, sorted."""
    rows = []
    for db in spark.catalog.listDatabases():
        for t in spark.catalog.listTables(db.name):
            rows.append((t.namespace[0] if t.namespace else db.name if not t.isTemporary else None,
                         t.name, t.tableType))
    schema = StructType([StructField("namespace", StringType()), StructField("table_name", StringType()),
                         StructField("kind", StringType())])
    return spark.createDataFrame(sorted(set(rows), key=lambda r: (r[0] or "", r[1], r[2])), schema)


# CSV dialect of the exports: comma-separated, a header line, fields with a
# comma, quote, line break or edge spaces quoted with inner quotes doubled,
# NULL as an empty field, an empty string as "", nothing trimmed.
_NEEDS_QUOTES = r'^$|[",\r\n]|^[\s\p{Z}]|[\s\p{Z}]$'

CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _csv_text(text: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(_NEEDS_QUOTES), quoted).otherwise(text)


def csv_lines(df: DataFrame) -> tuple[str, Column]:
    """The header line of ``df`` and its rows as CSV lines. Spark's CSV writer leaves edge spaces bare."""
    fields = []
    for f in df.schema.fields:
        column = df[f"`{f.name}`"]
        text = _csv_text(column) if isinstance(f.dataType, StringType) else F.to_csv(F.struct(column))
        fields.append(F.when(column.isNull(), F.lit("")).otherwise(text))
    line = F.concat_ws(",", *fields)
    if len(fields) == 1:  # an empty line would be no row
        line = F.when(line == "", F.lit('""')).otherwise(line)
    header = [n if not re.search(r'[",\s]', n) else '"' + n.replace('"', '""') + '"' for n in df.columns]
    return ",".join(header), line


def export_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as headed CSV into folder ``path`` (replaced); return the rows written.

    The count is observed during the write itself, so the data is read once.
    """
    obs = Observation("export")
    header, line = csv_lines(df)
    rows = df.select(line.alias("line")).observe(obs, F.count(F.lit(1)).alias("rows"))
    # Every file begins with the header: a task's first row carries it.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    headed = F.when(first, F.concat(F.lit(header + "\n"), F.col("line"))).otherwise(F.col("line"))
    rows.select(headed).write.mode("overwrite").text(path)
    n_rows = int(obs.get["rows"])
    if not n_rows:
        df.sparkSession.range(1).select(F.lit(header)).write.mode("overwrite").text(path)
    rename_files(df.sparkSession, path, "part-*.txt", lambda name: name.removesuffix(".txt") + ".csv")
    return n_rows


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export folder back with the same dialect and an explicit schema."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


EXPORT_REPORT_SCHEMA = StructType([StructField("mart", StringType()), StructField("n_rows", LongType())])


def export_marts(spark: SparkSession, marts: Mapping[str, DataFrame], directory: str) -> DataFrame:
    """Export each mart to ``directory/<mart>`` (writes run side by side) and report the rows written."""
    for name, df in marts.items():
        if df is None:
            raise ValueError(f"mart missing: {name}")
    counts = in_parallel([lambda n=n, df=df: export_csv(df, os.path.join(directory, _check_name(n)))
                           for n, df in marts.items()])
    return spark.createDataFrame(list(zip(marts, counts)), EXPORT_REPORT_SCHEMA)


def in_parallel(tasks: list, max_workers: int = 8) -> list:
    """Run independent Spark actions from driver threads; results in task order, first error raised."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]

"""Reading the stored tables by name.

Every table is read from ``{data_dir}/{name}.parquet`` and its columns are selected by
name, never by position, so a file that gains, loses or reorders columns either still
binds correctly or fails loudly. Selecting only what a job needs lets Parquet prune
columns at the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from binforge.sources.fs import is_dir, modified

# Columns each job may rely on, per table, with their types.
TABLE_COLUMNS: dict[str, dict[str, str]] = {
    "crates": {
        "id": "bigint",
        "name": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
        "description": "string",
        "repository": "string",
        "max_upload_size": "bigint",
    },
    "crate_versions": {
        "id": "bigint",
        "crate_id": "bigint",
        "num": "string",
        "yanked": "string",
        "bin_names": "string",
        "created_at": "timestamp",
        "downloads": "bigint",
        "license": "string",
        "crate_size": "bigint",
    },
    "default_versions": {"crate_id": "bigint", "version_id": "bigint"},
    "crate_downloads": {"crate_id": "bigint", "downloads": "bigint"},
    "version_index": {
        "name": "string",
        "vers": "string",
        "cksum": "string",
        "yanked": "boolean",
        "features": "map<string,array<string>>",
        "rust_version": "string",
        "seq": "int",
    },
    "install_events": {
        "ts": "timestamp",
        "crate": "string",
        "version": "string",
        "target": "string",
        "agent": "string",
        "status": "string",
        "count": "bigint",
    },
    "install_reports": {"ts": "timestamp", "query": "string"},
    "release_assets": {
        "tag": "string",
        "assets": "array<struct<name:string,size:bigint,created_at:timestamp>>",
    },
    "failure_ledger": {"target": "string", "day": "string", "line": "string"},
    "workflow_runs": {
        "databaseId": "bigint",
        "attempt": "int",
        "conclusion": "string",
        "createdAt": "string",
        "status": "string",
        "url": "string",
    },
    "build_logs": {
        "run_id": "bigint",
        "line_no": "int",
        "job": "string",
        "step": "string",
        "timestamp_and_message": "string",
    },
    "install_requests": {
        "request_id": "bigint",
        "spec": "string",
        "version_override": "string",
        "target": "string",
        "host_triple": "string",
        "fallback": "boolean",
        "primary_error": "string",
        "legacy_error": "string",
        "source_build_ok": "boolean",
    },
    "registry_documents": {"package": "string", "body": "string"},
    "install_manifests": {"package": "string", "version": "string", "target": "string", "manifest": "string"},
    "listing_pages": {"category": "string", "page_no": "bigint", "html": "string"},
    "curated_list": {"line_no": "bigint", "line": "string"},
}


# Partition columns a stored table may carry (a date-partitioned event table). When the
# stored layout has one it is kept beside the selected columns, so period filters can
# prune whole partitions before any file is opened.
PARTITION_COLUMNS: dict[str, str] = {"install_events": "day", "install_reports": "day"}


class MissingInputError(RuntimeError):
    """A table or one of its required columns is absent."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


# Schemas per application, path and time of the last change. A job reads the same table in
# many operators; opening a footer each time costs the driver more than planning does. The
# files themselves are listed anew on every read.
_SCHEMAS: dict[tuple[str, str, int], StructType] = {}


def _base_read(spark: SparkSession, path: str, name: str, files: list[str] | None) -> DataFrame:
    changed = modified(spark, path)
    if changed is None:
        raise MissingInputError(f"table {name!r} not found at {path}")
    key = (spark.sparkContext.applicationId, path, changed)
    if key not in _SCHEMAS:
        _SCHEMAS[key] = spark.read.parquet(path).schema
    reader = spark.read.schema(_SCHEMAS[key])
    if files and is_dir(spark, path):
        return reader.option("basePath", path).parquet(*files)
    return reader.parquet(path)


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None, files: list[str] | None = None
) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with ``columns`` selected by name.

    ``files`` limits the read to some of the table's files.
    Raises :class:`MissingInputError` when the table or a requested column is missing.
    """
    wanted = list(columns) if columns is not None else list(TABLE_COLUMNS[name])
    path = table_path(data_dir, name)
    df = _base_read(spark, path, name, files)
    present = set(df.columns)
    missing = [c for c in wanted if c not in present]
    if missing:
        raise MissingInputError(f"table {name!r} lacks columns {missing}")
    types = TABLE_COLUMNS.get(name, {})
    exprs = []
    for column in wanted:
        declared = types.get(column)
        field = df.schema[column]
        if declared and field.dataType.simpleString() != declared:
            exprs.append(df[column].cast(declared).alias(column))
        else:
            exprs.append(df[column])
    partition = PARTITION_COLUMNS.get(name)
    if partition and partition in present and partition not in wanted:
        exprs.append(df[partition])
    return df.select(*exprs)


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).crates(['id', 'name'])``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str, columns: list[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, columns)

    def __getattr__(self, name: str):
        if name in TABLE_COLUMNS:
            return lambda columns=None: self.read(name, columns)
        raise AttributeError(name)

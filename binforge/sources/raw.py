"""Readers for the raw forms the tables arrive in, before they become Parquet.

- the registry dump: CSV files ``{dump}/data/{table}.csv`` with a header, quoted fields
  that may span lines, and more columns than any job needs;
- the version index mirror: one JSON-lines file per package under sharded folders
  ``1/a``, ``2/ab``, ``3/a/abc`` and ``ab/cd/abcd...`` (names are not case folded);
- build logs: one tab-separated file per run, ``{root}/{run_id}.log``, with lines
  ``job<TAB>step<TAB>timestamp and message``;
- the CI run listing: JSON arrays of runs, newest first;
- release assets: one JSON document per release tag, ``{root}/{tag}.json``, holding
  ``{"assets": [{"name", "size", "createdAt"}, ...]}``.

Every reader fixes its schema up front and binds columns by name. Line order inside a
file carries meaning (index ``seq``, log ``line_no``, listing ``run_pos``). Index files and
listings are read whole and numbered with ``posexplode``, so each must fit in one task. A
log may be of any size; its blocks are read and numbered side by side.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binforge.sources.fs import exists as _exists
from binforge.sources.fs import matches as _matches
from binforge.sources.lines import numbered_lines
from binforge.sources.tables import TABLE_COLUMNS, MissingInputError

# Dump file name -> table name used by the jobs.
DUMP_TABLES = {
    "crates": "crates",
    "versions": "crate_versions",
    "default_versions": "default_versions",
    "crate_downloads": "crate_downloads",
}

INDEX_LINE_SCHEMA = (
    "name string, vers string, cksum string, yanked boolean, "
    "features map<string, array<string>>, rust_version string"
)
RUN_SCHEMA = (
    "array<struct<attempt: int, conclusion: string, createdAt: string, databaseId: bigint, status: string, url: string>>"
)
RELEASE_SCHEMA = "assets array<struct<name: string, size: bigint, createdAt: timestamp>>"


def scan_registry_dump(spark: SparkSession, dump_dir: str) -> dict[str, DataFrame]:
    """The four registry tables from an unpacked dump, keyed by table name.

    Fields are read as text and cast after selecting by name, because a CSV schema
    would bind by position. Raises :class:`MissingInputError` when a file or column is
    missing.
    """
    out = {}
    for file_name, table in DUMP_TABLES.items():
        path = os.path.join(dump_dir, "data", f"{file_name}.csv")
        if not _exists(spark, path):
            raise MissingInputError(f"registry dump lacks {path}")
        raw = (
            spark.read.option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("inferSchema", False)
            .csv(path)
        )
        types = TABLE_COLUMNS[table]
        missing = [c for c in types if c not in raw.columns]
        if missing:
            raise MissingInputError(f"{path} lacks columns {missing}")
        out[table] = raw.select(*[F.col(c).try_cast(t).alias(c) for c, t in types.items()])
    return out


def index_path(root: str, package: str) -> str:
    """Where the mirror keeps ``package``'s file."""
    if len(package) == 1:
        return os.path.join(root, "1", package)
    if len(package) == 2:
        return os.path.join(root, "2", package)
    if len(package) == 3:
        return os.path.join(root, "3", package[0], package)
    return os.path.join(root, package[:2], package[2:4], package)


def _numbered_lines(files: DataFrame, number: str, start: int = 0) -> DataFrame:
    """Split whole-file text into lines, numbered from ``start`` in file order."""
    lines = F.split(F.regexp_replace(F.col("value"), "\n\\z", ""), "\n")
    return files.select("_file", F.posexplode(lines).alias("_pos", "line")).select(
        "_file", (F.col("_pos") + start).cast("int").alias(number), "line"
    )


def scan_version_index(spark: SparkSession, root: str, packages: list[str] | None = None) -> DataFrame:
    """Every line of the mirrored index: name, vers, cksum, yanked, features, rust_version, seq.

    ``packages`` limits the read to those packages' files. Blank lines are skipped;
    ``seq`` is the line's position in its file.
    """
    if packages is not None:
        paths = [index_path(root, p) for p in packages]
        paths = [p for p in paths if _exists(spark, p)]
        if not paths:
            return spark.createDataFrame([], f"{INDEX_LINE_SCHEMA}, seq int")
    else:
        paths = [os.path.join(root, pattern) for pattern in ("1/*", "2/*", "3/?/*", "??/??/*")]
        paths = [p for p in paths if _matches(spark, p)]
        if not paths:
            return spark.createDataFrame([], f"{INDEX_LINE_SCHEMA}, seq int")
    files = spark.read.text(paths, wholetext=True).withColumn("_file", F.input_file_name())
    lines = _numbered_lines(files, "seq").filter(F.col("line") != "")
    parsed = lines.select(F.from_json("line", INDEX_LINE_SCHEMA).alias("j"), "seq")
    return parsed.select("j.*", "seq")


def scan_build_logs(spark: SparkSession, root: str) -> DataFrame:
    """(run_id, line_no, job, step, timestamp_and_message) from ``{root}/{run_id}.log`` files.

    Fields past the third are dropped and a missing field is NULL; quotes are plain text.
    """
    lines = numbered_lines(spark, root, "*.log")
    fields = F.split(F.col("line"), "\t")
    run_id = F.regexp_extract(F.col("file"), r"([^/]+)\.log$", 1).try_cast("bigint")
    return lines.select(
        run_id.alias("run_id"),
        F.col("line_no").cast("int"),
        F.get(fields, 0).alias("job"),
        F.get(fields, 1).alias("step"),
        F.get(fields, 2).alias("timestamp_and_message"),
    )


def scan_workflow_runs(spark: SparkSession, path: str) -> DataFrame:
    """Runs from JSON-array listings, with ``run_pos`` their 1-based position in the listing."""
    files = spark.read.text(path, wholetext=True)
    runs = files.select(F.posexplode(F.from_json("value", RUN_SCHEMA)).alias("_pos", "r"))
    return runs.select(
        "r.databaseId", "r.attempt", "r.conclusion", "r.createdAt", "r.status", "r.url",
        (F.col("_pos") + 1).cast("int").alias("run_pos"),
    )


def scan_release_assets(spark: SparkSession, root: str) -> DataFrame:
    """(tag, assets) from one JSON document per release; the tag is the file name."""
    docs = (
        spark.read.schema(RELEASE_SCHEMA)
        .option("multiLine", True)
        .option("pathGlobFilter", "*.json")
        .json(root)
        .withColumn("_file", F.input_file_name())
    )
    tag = F.url_decode(F.regexp_extract(F.col("_file"), r"([^/]+)\.json$", 1))
    assets = F.transform(
        F.coalesce(F.col("assets"), F.array().cast("array<struct<name: string, size: bigint, createdAt: timestamp>>")),
        lambda a: F.struct(a["name"].alias("name"), a["size"].alias("size"), a["createdAt"].alias("created_at")),
    )
    return docs.select(tag.alias("tag"), assets.alias("assets"))

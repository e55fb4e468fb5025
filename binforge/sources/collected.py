"""Readers for files that collectors leave: listing pages, install manifests and the curated list.

- listing pages: ``{root}/{category}/{page_no}.html``;
- install manifests: ``{root}/{package}/{version}/{target}.json``;
- the curated list: one text file, a package per line.

Names of folders and files are written by :func:`path_name`, so that any character can be
part of them. Contents are taken as they are; nothing is trimmed, repaired or dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from binforge.sources.lines import numbered_lines

#: How many tasks list folders. By default each folder gets one, which takes far longer to start than to list it.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def path_name(text: Column) -> Column:
    """``text`` as the name of a file or folder: form-encoded, with ``~`` in place of ``%``.

    A leading dot or underscore, which would hide the file, is encoded too.
    """
    encoded = F.translate(F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A")), "%", "~")
    first = F.when(encoded.startswith("."), "~2E").when(encoded.startswith("_"), "~5F")
    return F.when(text == "", "~").otherwise(F.coalesce(F.concat(first, F.substr(encoded, F.lit(2))), encoded))


def _named(path: Column, from_end: int) -> Column:
    """The text behind one part of a path, counted from its end; the file's own suffix is left out."""
    part = F.element_at(F.split(F.regexp_replace(path, r"\.(html|json)$", ""), "/"), -from_end)
    return F.when(part == "~", "").otherwise(F.url_decode(F.translate(part, "~", "%")))


def _whole_files(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    """``path, content`` of each file; Spark lists empty files but passes over them, so they join from the list."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", f"*{suffix}")
    tasks = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(2 * spark.sparkContext.defaultParallelism))
    try:
        files = reader.load(root)
    finally:
        spark.conf.set(LISTING_TASKS, tasks)
    listed = spark.createDataFrame([(path,) for path in files.inputFiles()], "path string")
    found = files.select(F.input_file_name().alias("path"), F.col("content").cast("string").alias("content"))
    return listed.join(found, "path", "left").select("path", F.coalesce("content", F.lit("")).alias("content"))


def scan_listing_pages(spark: SparkSession, root: str) -> DataFrame:
    """``category, page_no, html`` of every stored listing page."""
    pages = _whole_files(spark, root, ".html")
    return pages.select(_named(F.col("path"), 2).alias("category"), _named(F.col("path"), 1).cast("bigint").alias("page_no"), F.col("content").alias("html"))


def scan_install_manifests(spark: SparkSession, root: str) -> DataFrame:
    """``package, version, target, manifest`` of every finished build."""
    names = [_named(F.col("path"), 3 - i).alias(name) for i, name in enumerate(["package", "version", "target"])]
    return _whole_files(spark, root, ".json").select(*names, F.col("content").alias("manifest"))


def scan_curated_list(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, line`` of the curated list, numbered from 1."""
    return numbered_lines(spark, path).select("line_no", "line")

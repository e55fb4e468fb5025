"""The failure ledger on storage: read text files per target and day, append new lines.

On storage a ledger is a folder per target holding one text file per day named
``yy-mm-dd``, one failed package per line. ``scan_failure_ledger`` reads such a tree;
``append_ledger_rows`` adds lines as a Parquet dataset partitioned by target and day, in
append mode, so earlier files are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binforge.session import shared_dir
from binforge.sources.fs import exists


def scan_failure_ledger(spark: SparkSession, root: str) -> DataFrame:
    """(target, day, line) from ``{root}/{target}/{yy-mm-dd}`` text files, one row per line.

    Only files named like a day are read; the target and day come from the path.
    """
    raw = (
        spark.read.option("pathGlobFilter", "[0-9][0-9]-[0-9][0-9]-[0-9][0-9]")
        .option("recursiveFileLookup", "true")
        .text(root)
        .withColumn("_path", F.input_file_name())
    )
    parts = F.split(F.col("_path"), "/")
    return raw.select(
        F.get(parts, F.size(parts) - 2).alias("target"),
        F.get(parts, F.size(parts) - 1).alias("day"),
        F.col("value").alias("line"),
    )


LEDGER_SCHEMA = "run_id bigint, job string, line string, target string, day string"


def stored_failures(spark: SparkSession, path: str, days: list[str]) -> DataFrame:
    """The ledger's failures of some days and those without a day; no other folder is read."""
    day = F.col("day")
    return spark.read.schema(LEDGER_SCHEMA).parquet(path).filter(day.isin(days) | day.isNull())


def append_ledger_rows(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Add failed builds to the ledger at ``path`` and return the stored lines of ``rows``.

    ``rows`` has ``run_id, job, target, day, line``. A build is known by its run, job and
    package, so recording it again adds nothing. A run keeps its day, so only the days of
    ``rows`` are looked up, however long the ledger's history is.
    """
    build = ["run_id", "job", "line"]
    # Reading the logs takes longest, so the failures are found once and saved.
    shared_dir(spark)
    rows = rows.select(*build, "target", "day").checkpoint()
    days = [row.day for row in rows.select("day").distinct().collect() if row.day is not None]
    new = rows
    if exists(spark, path):
        new = rows.join(stored_failures(spark, path, days), build, "left_anti")
    new.write.mode("append").partitionBy("target", "day").parquet(path)
    return stored_failures(spark, path, days).join(rows.select(*build), build, "left_semi").select("target", "day", "line")

"""Saving result tables and reusing them on the next run with the same parameters."""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from binforge.session import shared_dir
from binforge.sources.fs import committed_partitions, data_files, exists


def result_key(*parts: object) -> str:
    """A short stable folder name for a set of parameters."""
    text = "|".join(str(p) for p in parts)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]


def output_root(spark: SparkSession, out_dir: str | None = None) -> str:
    """Where jobs keep their outputs: ``out_dir`` or the library folder under the shared dir."""
    return out_dir if out_dir else os.path.join(shared_dir(spark), "binforge")


def materialize(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Read the table saved at ``path``, or build it, save it there and read it back.

    A result counts as saved once the job committer has left its ``_SUCCESS`` marker, which
    it writes after all files; what a lost job left behind is written anew.
    """
    if not exists(spark, os.path.join(path, "_SUCCESS")):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def input_version(spark: SparkSession, *paths: str) -> str:
    """A key for the present files of some tables; it changes when a file is added, removed or replaced."""
    return result_key(*(file.version for path in paths for file in data_files(spark, path)))


def new_run(folder: str) -> str:
    """A folder of its own for what one run of a job writes, so that results of earlier runs stay readable."""
    return os.path.join(folder, f"run={time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def latest_run(spark: SparkSession, folder: str) -> str | None:
    """The folder of the last run under ``folder`` whose result is complete."""
    runs = committed_partitions(spark, folder, "run")
    return os.path.join(folder, f"run={max(runs)}") if runs else None


def save_run(df: DataFrame, folder: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as the result of a new run and return it as read from there."""
    path = new_run(folder)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)

"""Registry jobs: popular packages and what their default versions declare."""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession

from binforge.operators import registry as ops
from binforge.sources.fs import committed_partitions, qualified
from binforge.sources.materialize import input_version, materialize, output_root, result_key
from binforge.sources.tables import Tables, table_path

#: Raised by hand when the rule for popular packages changes, so that older results are not reused.
RESULT_VERSION = 1
DUMP_TABLES = ("crates", "crate_versions", "default_versions", "crate_downloads")


def _dump(spark: SparkSession, data_dir: str):
    t = Tables(spark, data_dir)
    return (
        t.crates(["id", "name"]),
        t.crate_versions(["id", "crate_id", "num", "yanked", "bin_names"]),
        t.default_versions(["crate_id", "version_id"]),
        t.crate_downloads(["crate_id", "downloads"]),
    )


def popular_packages(
    spark: SparkSession,
    data_dir: str,
    minimum_downloads: int = ops.DEFAULT_MINIMUM_DOWNLOADS,
    out_dir: str | None = None,
) -> DataFrame:
    """Packages whose default version ships binaries, is live, and has more downloads than the threshold.

    The result is saved under the output folder and reused as long as the files of the
    dump and the threshold are the same. A new dump gives a new list; the old one stays.
    """
    crates, versions, defaults, downloads = _dump(spark, data_dir)
    dump = input_version(spark, *(table_path(data_dir, name) for name in DUMP_TABLES))
    key = result_key(qualified(spark, data_dir), dump, minimum_downloads, RESULT_VERSION)
    path = os.path.join(output_root(spark, out_dir), "popular_packages", key)
    return materialize(
        spark, path, lambda: ops.popular_packages(crates, versions, defaults, downloads, minimum_downloads)
    )


def popularity_changes(
    spark: SparkSession, data_dir: str, minimum_downloads: int = ops.DEFAULT_MINIMUM_DOWNLOADS, out_dir: str | None = None
) -> DataFrame:
    """Packages that entered or left the popular list with the present dump, and why.

    Each dump is judged once and its result kept, so the tables of the one before may be
    gone. Run the job once per dump; run again on the same dump, it gives the same answer.
    The first dump has no changes.
    """
    dump = input_version(spark, *(table_path(data_dir, name) for name in DUMP_TABLES))
    folder = os.path.join(output_root(spark, out_dir), "popularity", result_key(qualified(spark, data_dir), minimum_downloads, RESULT_VERSION))
    runs = sorted(committed_partitions(spark, folder, "run"))
    if not runs or not runs[-1].endswith(dump):
        runs.append(f"{time.time_ns():020d}-{dump}")
        ops.popularity(*_dump(spark, data_dir), minimum_downloads).write.parquet(f"{folder}/run={runs[-1]}")
    before, after = (spark.read.parquet(f"{folder}/run={run}") for run in (runs[-2:] * 2)[:2])
    return ops.popularity_changes(before, after)


def popular_packages_frame(spark: SparkSession, data_dir: str, minimum_downloads: int = ops.DEFAULT_MINIMUM_DOWNLOADS) -> DataFrame:
    """The popular list as a lazily planned frame (no saved copy), for use inside larger plans."""
    crates, versions, defaults, downloads = _dump(spark, data_dir)
    return ops.popular_packages(crates, versions, defaults, downloads, minimum_downloads)


def registry_default_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each package with its downloads and its default version's number, yank flag and binaries."""
    crates, versions, defaults, downloads = _dump(spark, data_dir)
    return ops.join_registry(crates, versions, defaults, downloads)


def top_downloaded_binaries(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most downloaded packages that ship live binaries; ties share a rank."""
    crates, versions, defaults, downloads = _dump(spark, data_dir)
    candidates = ops.ships_live_binaries(ops.join_registry(crates, versions, defaults, downloads))
    return ops.top_downloaded(candidates, k)


def binary_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per package and executable its default version declares."""
    crates, versions, defaults, _ = _dump(spark, data_dir)
    return ops.binary_names(ops.join_registry(crates, versions, defaults))


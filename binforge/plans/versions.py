"""Version-index jobs: stable and latest versions, quarantine, drift and resolution."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binforge.operators import telemetry as tele
from binforge.operators import versions as ops
from binforge.sources.fs import qualified
from binforge.sources.materialize import output_root, result_key, save_run
from binforge.sources.tables import Tables

INDEX_COLUMNS = ["name", "vers", "yanked", "seq"]


def _index(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> DataFrame:
    return Tables(spark, data_dir).version_index(INDEX_COLUMNS + list(extra or []))


def stable_frame(
    spark: SparkSession, data_dir: str, keep: list[str] | None = None, distinct_lines: bool = False
) -> DataFrame:
    """Stable index lines; repeated lines are kept unless ``distinct_lines`` (see the operator)."""
    return ops.stable_versions(_index(spark, data_dir, keep), keep, distinct_lines)


def latest_frame(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    return ops.latest_versions(stable_frame(spark, data_dir, keep), keep)


def stable_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, unyanked, non-prerelease index lines with their numeric parts, one per (name, seq)."""
    return stable_frame(spark, data_dir, distinct_lines=True)


def latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each package's highest stable unyanked version."""
    return latest_frame(spark, data_dir)


def malformed_index_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Index lines with an empty name or an unparsable version, kept in a quarantine table.

    The quarantine is written beside the valid index's consumers, never mixed into them;
    with ``strict`` the job fails on the first malformed line instead.
    """
    bad = ops.malformed_index_lines(_index(spark, data_dir))
    if strict and bad.limit(1).count() > 0:
        raise ValueError("version index holds malformed lines")
    path = os.path.join(output_root(spark, out_dir), "quarantine", "index_lines", result_key(qualified(spark, data_dir)))
    return save_run(bad, path)


def index_dump_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions on which the registry dump and the version index disagree."""
    t = Tables(spark, data_dir)
    dump = (
        t.crate_versions(["crate_id", "num", "yanked"])
        .join(t.crates(["id", "name"]).withColumnRenamed("id", "crate_id"), "crate_id")
        .select(F.col("name").alias("crate"), F.col("num").alias("vers"), (F.col("yanked") == "t").alias("dump_yanked"))
        .withColumn("in_dump", F.lit(True))
    )
    index = ops.index_first_lines(_index(spark, data_dir)).select(
        F.col("name").alias("crate"), "vers", F.col("yanked").alias("index_yanked"), F.lit(True).alias("in_index")
    )
    both = index.join(dump, ["crate", "vers"], "full_outer")
    both = both.withColumn("in_index", F.coalesce("in_index", F.lit(False))).withColumn("in_dump", F.coalesce("in_dump", F.lit(False)))
    drift = ~F.col("in_index") | ~F.col("in_dump") | ~F.col("index_yanked").eqNullSafe(F.col("dump_yanked"))
    return both.filter(drift).select("crate", "vers", "in_index", "in_dump", "index_yanked", "dump_yanked")


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features and default-feature switch for a build of each package's latest version."""
    return ops.build_features(latest_frame(spark, data_dir, ["features"]))


def requests_in_period(
    spark: SparkSession, data_dir: str, as_of: datetime = tele.DEFAULT_AS_OF, period: timedelta = tele.DEFAULT_PERIOD
) -> DataFrame:
    events = tele.events_in_period(Tables(spark, data_dir).install_events(["ts", "crate", "version"]), as_of, period)
    return events.select("crate", "version").distinct()


def resolve_versions(
    spark: SparkSession, data_dir: str, as_of: datetime = tele.DEFAULT_AS_OF, period: timedelta = tele.DEFAULT_PERIOD
) -> DataFrame:
    """Requested (crate, version) of the period resolved to index versions."""
    requests = requests_in_period(spark, data_dir, as_of, period)
    stable = stable_frame(spark, data_dir)
    latest = ops.latest_versions(stable)
    resolved = ops.resolve_versions(requests, stable, latest)
    return resolved.select("crate", F.col("version").alias("requested"), "vers")

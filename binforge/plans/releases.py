"""Release jobs: which archives exist, which are missing, stale, yanked or misnamed."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binforge.functions.targets import target_of_suffix, targets_frame
from binforge.operators import releases as ops
from binforge.operators import telemetry as tele
from binforge.operators import versions as vops
from binforge.plans.ingest import period_events
from binforge.plans.registry import popular_packages_frame
from binforge.plans.versions import _index, latest_frame, stable_frame
from binforge.sources.tables import Tables


def _assets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.asset_keys(Tables(spark, data_dir).release_assets(["tag", "assets"]))


def _asset_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.asset_pairs(Tables(spark, data_dir).release_assets(["tag", "assets"]))


def _popular_latest(spark: SparkSession, data_dir: str, minimum_downloads: int) -> DataFrame:
    popular = popular_packages_frame(spark, data_dir, minimum_downloads).distinct()
    latest = latest_frame(spark, data_dir).select(F.col("name").alias("crate"), "vers")
    return popular.join(latest, "crate", "inner")


def missing_binaries(spark: SparkSession, data_dir: str, minimum_downloads: int = 200_000) -> DataFrame:
    """Popular packages lacking a current-tag archive of their latest version, per target."""
    pairs = ops.for_each_target(_popular_latest(spark, data_dir, minimum_downloads))
    flagged = ops.with_archive_flags(pairs, _assets(spark, data_dir))
    return flagged.filter(~F.col("current_built")).select(
        "crate", "target", "vers", F.col("legacy_built").alias("legacy_available")
    )


def binary_coverage_by_target(spark: SparkSession, data_dir: str, minimum_downloads: int = 200_000) -> DataFrame:
    """Per target: popular packages, those built, those only under a legacy tag, and coverage."""
    pairs = ops.for_each_target(_popular_latest(spark, data_dir, minimum_downloads))
    flagged = ops.with_archive_flags(pairs, _assets(spark, data_dir))
    per_target = flagged.groupBy("target").agg(
        F.count(F.lit(1)).alias("packages"),
        F.count_if(F.col("current_built")).alias("built"),
        F.count_if(~F.col("current_built") & F.col("legacy_built")).alias("legacy_only"),
    )
    joined = F.broadcast(targets_frame(spark)).join(per_target, "target", "left")
    out = joined.select(
        "target",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("packages", "built", "legacy_only")],
    )
    return out.withColumn("coverage", F.when(F.col("packages") > 0, F.col("built") / F.col("packages")).cast("double"))


def _newest_built(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (crate, target) with a current-tag archive: the newest such version beside the latest one.

    It starts from the archives that exist: the target ends an archive's name, and the tag
    before it names package and version, so each archive meets the index once.
    """
    parts = ["major", "minor", "patch"]
    stable = stable_frame(spark, data_dir)
    target = target_of_suffix(F.regexp_replace("asset", r"\.tar\.gz$", ""))
    archives = _asset_pairs(spark, data_dir).select("tag", "asset", target.alias("target")).filter(
        F.col("asset") == F.concat(F.col("tag"), F.lit("-"), F.col("target"), F.lit(".tar.gz"))
    )
    versions = stable.select(F.concat_ws("-", "name", "vers").alias("tag"), F.col("name").alias("crate"), "vers", *parts, "seq")
    order = F.struct(*parts, -F.col("seq"))
    newest = archives.join(versions, "tag").groupBy("crate", "target").agg(
        F.max_by(F.struct("vers", F.struct(*parts).alias("parts")), order).alias("built")
    )
    latest = vops.latest_versions(stable, parts).select(
        F.col("name").alias("crate"), F.struct("vers", F.struct(*parts).alias("parts")).alias("latest")
    )
    return newest.join(latest, "crate").withColumn("stale", F.col("built.parts") < F.col("latest.parts"))


def stale_binaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """(crate, target) pairs whose newest built version is older than the latest stable one."""
    return _newest_built(spark, data_dir).filter("stale").select(
        "crate", "target", F.col("built.vers").alias("built_vers"), F.col("latest.vers").alias("latest_vers")
    )


def yanked_binaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published archives of versions whose earliest index line is yanked."""
    first = vops.index_first_lines(_index(spark, data_dir)).filter(F.col("yanked"))
    pairs = ops.for_each_target(first.select(F.col("name").alias("crate"), "vers"))
    keyed = pairs.withColumn("asset", ops.archive_name(F.col("crate"), F.col("vers"), F.col("target")))
    candidates = keyed.withColumn("tag", ops.current_tag(F.col("crate"), F.col("vers"))).unionByName(
        keyed.withColumn("tag", ops.legacy_tag(F.col("crate"), F.col("vers"), F.col("target")))
    )
    found = candidates.join(_asset_pairs(spark, data_dir), ["tag", "asset"], "left_semi")
    return found.select("crate", "vers", "target", "tag").distinct()


def odd_release_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets that break the archive naming rules, and tags with no assets."""
    return ops.odd_release_assets(Tables(spark, data_dir).release_assets(["tag", "assets"]))


def release_asset_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target: archives published, legacy ones, total bytes and newest upload."""
    return ops.release_asset_inventory(Tables(spark, data_dir).release_assets(["tag", "assets"]), targets_frame(spark))


def resolved_demand(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = tele.DEFAULT_AS_OF,
    period: timedelta = tele.DEFAULT_PERIOD,
    keep: list[str] | None = None,
    from_reports: bool = False,
) -> DataFrame:
    """Per target, requested (crate, version) of the period resolved to an index version."""
    events = period_events(spark, data_dir, as_of, period, from_reports)
    requested = tele.requested_versions(events)
    stable = stable_frame(spark, data_dir, keep)
    latest = vops.latest_versions(stable, keep)
    return vops.resolve_versions(requested, stable, latest, keep)


def unbuilt_candidates(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = tele.DEFAULT_AS_OF,
    period: timedelta = tele.DEFAULT_PERIOD,
    force: bool = False,
    from_reports: bool = False,
) -> DataFrame:
    """Per target, requested and resolved versions with no archive under their current tag."""
    resolved = resolved_demand(spark, data_dir, as_of, period, from_reports=from_reports).filter(F.col("target").isin(list(ops.TARGETS)))
    missing = ops.unbuilt(resolved, _asset_pairs(spark, data_dir), force)
    return missing.select("target", "crate", F.col("version").alias("requested"), "vers")


def unserved_demand(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = tele.DEFAULT_AS_OF,
    period: timedelta = tele.DEFAULT_PERIOD,
    from_reports: bool = False,
) -> DataFrame:
    """Unbuilt requested versions ranked by the events that asked for them in the period.

    Period events are first summarised per (target, crate, version) with partial
    aggregation, so a hot package is combined inside each task; only the summary meets
    the resolved candidates.
    """
    events = period_events(spark, data_dir, as_of, period, from_reports)
    per_request = events.groupBy("target", "crate", "version").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("status") == "built-from-source").alias("from_source")
    )
    stable = stable_frame(spark, data_dir)
    latest = vops.latest_versions(stable)
    resolved = vops.resolve_versions(per_request, stable, latest).filter(F.col("target").isin(list(ops.TARGETS)))
    missing = ops.unbuilt(resolved, _asset_pairs(spark, data_dir))
    return missing.groupBy("target", "crate", "vers").agg(
        F.sum("events").alias("events"), F.sum("from_source").alias("from_source")
    )


def stale_binaries_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target: packages with any built version, how many serve an outdated one, and the share.

    Built from the same per-(package, target) newest-built versions as ``stale_binaries``,
    reduced to one row per target; every target appears, with zeros when nothing is built.
    """
    flagged = _newest_built(spark, data_dir)
    per_target = flagged.groupBy("target").agg(
        F.count(F.lit(1)).alias("built_packages"), F.count_if(F.col("stale")).alias("stale_packages")
    )
    joined = F.broadcast(targets_frame(spark)).join(per_target, "target", "left")
    out = joined.select(
        "target",
        F.coalesce("built_packages", F.lit(0)).cast("bigint").alias("built_packages"),
        F.coalesce("stale_packages", F.lit(0)).cast("bigint").alias("stale_packages"),
    )
    return out.withColumn(
        "stale_share",
        F.when(F.col("built_packages") > 0, F.col("stale_packages") / F.col("built_packages")).cast("double"),
    )

"""Audit jobs: where two sources disagree about versions, binaries or popularity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from binforge.operators import audits as ops
from binforge.operators.registry import DEFAULT_MINIMUM_DOWNLOADS
from binforge.plans.versions import latest_frame
from binforge.sources.tables import Tables


def latest_version_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packages for which installers and the build planner see different latest versions."""
    t = Tables(spark, data_dir)
    return ops.latest_version_mismatch(t.registry_documents(), latest_frame(spark, data_dir), t.release_assets(["tag", "assets"]))


def installed_binary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished builds without binaries, or with others than the registry declares."""
    t = Tables(spark, data_dir)
    return ops.installed_binary_audit(
        t.install_manifests(), t.crates(["id", "name"]), t.crate_versions(["crate_id", "num", "bin_names"])
    )


def curated_list_review(spark: SparkSession, data_dir: str, minimum_downloads: int = DEFAULT_MINIMUM_DOWNLOADS) -> DataFrame:
    """Whether the registry dump can replace the curated list: what only one of them holds, and why."""
    t = Tables(spark, data_dir)
    return ops.curated_list_review(
        t.curated_list(), t.crates(["id", "name"]), t.crate_versions(["id", "crate_id", "yanked", "bin_names"]),
        t.default_versions(["crate_id", "version_id"]), t.crate_downloads(["crate_id", "downloads"]), minimum_downloads,
    )

"""Installer jobs: clean requests, label outcomes, and find what would serve each request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from binforge.operators import installs as ops
from binforge.operators import releases as rops
from binforge.plans.versions import latest_frame
from binforge.sources.tables import Tables

REQUEST_KEY_COLUMNS = ["request_id", "spec", "version_override", "target", "host_triple"]
ATTEMPT_COLUMNS = ["request_id", "primary_error", "legacy_error", "fallback", "source_build_ok"]


def normalize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """(request_id, crate, version, target, error) for every install request."""
    return ops.normalize_requests(Tables(spark, data_dir).install_requests(REQUEST_KEY_COLUMNS))


def classify_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status string the client reports for each recorded attempt."""
    return ops.classify_outcomes(Tables(spark, data_dir).install_requests(ATTEMPT_COLUMNS))


def outcome_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Install outcomes per canonical target."""
    return ops.outcome_by_target(Tables(spark, data_dir).install_requests(REQUEST_KEY_COLUMNS + ATTEMPT_COLUMNS[1:]))


def install_coverage(spark: SparkSession, data_dir: str, base_url: str = ops.DEFAULT_BASE_URL) -> DataFrame:
    """For every request: the archive that serves it, a source build, or why neither."""
    t = Tables(spark, data_dir)
    normalized = ops.normalize_requests(t.install_requests(REQUEST_KEY_COLUMNS + ["fallback"]), keep=["fallback"])
    assets = rops.asset_keys(t.release_assets(["tag", "assets"]))
    return ops.resolve_artifacts(normalized, latest_frame(spark, data_dir), assets, base_url)


def declared_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest stable version each package's stored registry document declares."""
    return ops.declared_latest(Tables(spark, data_dir).registry_documents())


def installed_binaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The binaries that each finished build installed, by its manifest."""
    return ops.installed_binaries(Tables(spark, data_dir).install_manifests())


def declared_latest_from(metadata: DataFrame) -> DataFrame:
    """Declared latest versions from a table of (package, body) metadata documents."""
    return ops.declared_latest(metadata)


def installed_binaries_from(manifests: DataFrame) -> DataFrame:
    """Installed binaries from a table of (package, version, target, manifest) documents."""
    return ops.installed_binaries(manifests)

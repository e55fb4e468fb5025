"""Telemetry jobs over the install-event table: demand in a period and usage summaries."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binforge.functions.targets import targets_frame
from binforge.operators import telemetry as ops
from binforge.operators import versions as vops
from binforge.sources.tables import Tables


def _events(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return Tables(spark, data_dir).install_events(columns or ops.EVENT_COLUMNS)


def period_events(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = ops.DEFAULT_AS_OF,
    period: timedelta = ops.DEFAULT_PERIOD,
    columns: list[str] | None = None,
) -> DataFrame:
    return ops.events_in_period(_events(spark, data_dir, columns), as_of, period)


def events_in_period(
    spark: SparkSession, data_dir: str, as_of: datetime = ops.DEFAULT_AS_OF, period: timedelta = ops.DEFAULT_PERIOD
) -> DataFrame:
    """Install events with ``as_of - period <= ts <= as_of``, repeats kept."""
    return period_events(spark, data_dir, as_of, period)


def distinct_requests(
    spark: SparkSession, data_dir: str, as_of: datetime = ops.DEFAULT_AS_OF, period: timedelta = ops.DEFAULT_PERIOD
) -> DataFrame:
    """Distinct (crate, target, version, status) requested in the period."""
    events = period_events(spark, data_dir, as_of, period, ["ts", "crate", "target", "version", "status"])
    return ops.distinct_requests(events)


def requested_versions(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = ops.DEFAULT_AS_OF,
    period: timedelta = ops.DEFAULT_PERIOD,
    statuses: list[str] | None = None,
) -> DataFrame:
    """Distinct (target, crate, version) requested in the period, optionally for given statuses."""
    events = period_events(spark, data_dir, as_of, period, ["ts", "crate", "target", "version", "status"])
    return ops.requested_versions(events, statuses)


def requested_packages(
    spark: SparkSession, data_dir: str, as_of: datetime = ops.DEFAULT_AS_OF, period: timedelta = ops.DEFAULT_PERIOD
) -> DataFrame:
    """Distinct package names requested in the period, over all targets."""
    return ops.requested_packages(period_events(spark, data_dir, as_of, period, ["ts", "crate"]))


def daily_install_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installs and distinct packages per UTC day, target and status over the whole table."""
    return ops.daily_install_counts(_events(spark, data_dir, ["ts", "crate", "target", "status", "count"]))


def install_outcome_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per farm target: installs from archives versus source builds."""
    return ops.install_outcome_share(_events(spark, data_dir, ["target", "status"]), targets_frame(spark))


def agent_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily events, distinct packages and status-less events per client agent."""
    return ops.agent_adoption(_events(spark, data_dir, ["ts", "crate", "agent", "status"]))


def unknown_package_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested names the registry does not know, with counts and first and last times."""
    events = _events(spark, data_dir, ["ts", "crate"])
    return ops.unknown_package_requests(events, Tables(spark, data_dir).crates(["name"]))


def approx_distinct_packages_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based estimate of distinct requested packages per UTC day."""
    return ops.approx_distinct_packages_per_day(_events(spark, data_dir, ["ts", "crate"]))


def approx_top_requested_packages(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most requested packages from a one-pass frequent-items sketch."""
    return ops.approx_top_requested_packages(_events(spark, data_dir, ["crate"]), k)


def version_adoption(
    spark: SparkSession, data_dir: str, as_of: datetime = ops.DEFAULT_AS_OF, period: timedelta = ops.DEFAULT_PERIOD
) -> DataFrame:
    """Per requested package: how much of the period's demand asks for the latest version.

    ``latest_requests`` counts events with no version (meaning latest) or with the
    package's latest stable version; ``pinned_requests`` counts the rest, and
    ``pinned_versions`` how many distinct other versions were asked for. Pinned demand
    tells the farm whether older versions deserve binaries too. Events are summarised per
    (crate, version) before meeting the index, so a hot package costs one row per version.
    """
    events = period_events(spark, data_dir, as_of, period, ["ts", "crate", "version"]).filter(F.col("crate").isNotNull())
    per_version = events.groupBy("crate", "version").agg(F.count(F.lit(1)).alias("n"))
    index = Tables(spark, data_dir).version_index(["name", "vers", "yanked", "seq"])
    latest = vops.latest_versions(vops.stable_versions(index, distinct_lines=False)).select(
        F.col("name").alias("crate"), F.col("vers").alias("latest_vers")
    )
    joined = per_version.join(latest, "crate", "left")
    # A pinned version of a package without a stable version counts as pinned.
    on_latest = F.coalesce(F.col("version").isNull() | (F.col("version") == F.col("latest_vers")), F.lit(False))
    return joined.groupBy("crate").agg(
        F.first("latest_vers", ignorenulls=True).alias("latest_vers"),
        F.sum("n").alias("events"),
        F.sum(F.when(on_latest, F.col("n")).otherwise(0)).alias("latest_requests"),
        F.sum(F.when(~on_latest, F.col("n")).otherwise(0)).alias("pinned_requests"),
        F.count(F.when(~on_latest, F.col("version"))).alias("pinned_versions"),
    )

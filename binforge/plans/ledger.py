"""Failure-ledger jobs: recent files, exclusions, trends, and recording new failures."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from binforge.operators import ledger as ops
from binforge.operators import logs as logops
from binforge.operators import telemetry as tele
from binforge.sources.ledger import append_ledger_rows
from binforge.sources.fs import qualified
from binforge.sources.materialize import output_root, result_key
from binforge.sources.tables import Tables


def ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ledger_lines(Tables(spark, data_dir).failure_ledger(["target", "day", "line"]))


def excluded_frame(
    spark: SparkSession, data_dir: str, days: int = ops.DEFAULT_DAYS, max_failures: int = ops.DEFAULT_MAX_FAILURES
) -> DataFrame:
    return ops.excluded_packages(ledger_lines(spark, data_dir), days, max_failures)


def recent_failure_days(spark: SparkSession, data_dir: str, days: int = ops.DEFAULT_DAYS) -> DataFrame:
    """Each target's newest ledger files with their failure counts."""
    return ops.recent_failure_days(ledger_lines(spark, data_dir), days)


def excluded_packages(
    spark: SparkSession, data_dir: str, days: int = ops.DEFAULT_DAYS, max_failures: int = ops.DEFAULT_MAX_FAILURES
) -> DataFrame:
    """Packages failing at least ``max_failures`` times in a target's newest ``days`` files."""
    return excluded_frame(spark, data_dir, days, max_failures)


def ledger_failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures, distinct packages and blank lines per ledger file."""
    return ops.ledger_files(ledger_lines(spark, data_dir))


def packages_failing_everywhere(spark: SparkSession, data_dir: str, min_targets: int = 3) -> DataFrame:
    """Packages excluded on at least ``min_targets`` targets."""
    return ops.packages_failing_everywhere(excluded_frame(spark, data_dir), min_targets)


def excluded_but_requested(
    spark: SparkSession, data_dir: str, as_of: datetime = tele.DEFAULT_AS_OF, period: timedelta = tele.DEFAULT_PERIOD
) -> DataFrame:
    """Excluded (target, crate) pairs users still requested there in the period."""
    events = tele.events_in_period(
        Tables(spark, data_dir).install_events(["ts", "crate", "target", "status"]), as_of, period
    )
    return ops.excluded_but_requested(excluded_frame(spark, data_dir), events)


def append_failures(spark: SparkSession, data_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Record each failed package build of the failed runs as a ledger line, and return the lines.

    Lines are appended to a ledger stored per target and day; earlier lines are never
    rewritten. By default the ledger lives under the shared output folder, keyed by the
    input folder.
    """
    t = Tables(spark, data_dir)
    rows = logops.failed_builds(
        t.workflow_runs(["databaseId", "status", "conclusion", "createdAt"]),
        t.build_logs(["run_id", "job"]),
        t.version_index(["name", "vers"]),
    )
    path = ledger_dir or os.path.join(output_root(spark), "failure_ledger", result_key(qualified(spark, data_dir)))
    return append_ledger_rows(spark, rows, path)

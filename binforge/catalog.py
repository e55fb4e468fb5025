"""Every named job of the library, for the command line and for tests.

Each job takes ``(spark, data_dir)`` plus keyword parameters with defaults, reads the
tables it needs from ``data_dir`` and returns a DataFrame.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from binforge.plans import archives, audits, backlog, ci, ingest, installs, ledger, listings, registry, releases, telemetry, versions
from binforge.streaming import jobs as streams

JOBS: dict[str, Callable[..., DataFrame]] = {
    "popular_packages": registry.popular_packages,
    "popularity_changes": registry.popularity_changes,
    "registry_default_versions": registry.registry_default_versions,
    "top_downloaded_binaries": registry.top_downloaded_binaries,
    "binary_names": registry.binary_names,
    "events_in_period": telemetry.events_in_period,
    "distinct_requests": telemetry.distinct_requests,
    "requested_versions": telemetry.requested_versions,
    "requested_packages": telemetry.requested_packages,
    "daily_install_counts": telemetry.daily_install_counts,
    "install_outcome_share": telemetry.install_outcome_share,
    "agent_adoption": telemetry.agent_adoption,
    "unknown_package_requests": telemetry.unknown_package_requests,
    "approx_distinct_packages_per_day": telemetry.approx_distinct_packages_per_day,
    "approx_top_requested_packages": telemetry.approx_top_requested_packages,
    "version_adoption": telemetry.version_adoption,
    "stable_versions": versions.stable_versions,
    "latest_versions": versions.latest_versions,
    "malformed_index_lines": versions.malformed_index_lines,
    "index_dump_drift": versions.index_dump_drift,
    "build_features": versions.build_features,
    "resolve_versions": versions.resolve_versions,
    "missing_binaries": releases.missing_binaries,
    "binary_coverage_by_target": releases.binary_coverage_by_target,
    "stale_binaries": releases.stale_binaries,
    "yanked_binaries": releases.yanked_binaries,
    "odd_release_assets": releases.odd_release_assets,
    "release_asset_inventory": releases.release_asset_inventory,
    "unbuilt_candidates": releases.unbuilt_candidates,
    "unserved_demand": releases.unserved_demand,
    "stale_binaries_by_target": releases.stale_binaries_by_target,
    "request_fulfilment": archives.request_fulfilment,
    "archive_usage": archives.archive_usage,
    "failing_archives": archives.failing_archives,
    "binary_catalogue": archives.binary_catalogue,
    "capacity_replay": archives.capacity_replay,
    "repair_worklist": archives.repair_worklist,
    "latest_version_mismatch": audits.latest_version_mismatch,
    "installed_binary_audit": audits.installed_binary_audit,
    "curated_list_review": audits.curated_list_review,
    "recent_failure_days": ledger.recent_failure_days,
    "excluded_packages": ledger.excluded_packages,
    "ledger_failure_trend": ledger.ledger_failure_trend,
    "packages_failing_everywhere": ledger.packages_failing_everywhere,
    "excluded_but_requested": ledger.excluded_but_requested,
    "append_failures": ledger.append_failures,
    "build_queues": backlog.build_queues,
    "queue_sizes": backlog.queue_sizes,
    "next_builds": backlog.next_builds,
    "recheck_package": backlog.recheck_package,
    "build_backlog": backlog.build_backlog,
    "failing_runs": ci.failing_runs,
    "normalize_logs": ci.normalize_logs,
    "run_diagnostics": ci.run_diagnostics,
    "failure_report": ci.failure_report,
    "runs_without_diagnostics": ci.runs_without_diagnostics,
    "failure_messages_by_target": ci.failure_messages_by_target,
    "run_outcomes_by_day": ci.run_outcomes_by_day,
    "retry_effectiveness": ci.retry_effectiveness,
    "normalize_requests": installs.normalize_requests,
    "classify_outcomes": installs.classify_outcomes,
    "outcome_by_target": installs.outcome_by_target,
    "install_coverage": installs.install_coverage,
    "declared_latest": installs.declared_latest,
    "installed_binaries": installs.installed_binaries,
    "extract_listings": listings.extract_listings,
    "top_per_category": listings.top_per_category,
    "merge_curated": listings.merge_curated,
    "curated_popular_list": listings.curated_popular_list,
    "ingest_install_reports": ingest.ingest_install_reports,
    "malformed_install_reports": ingest.malformed_install_reports,
    "stream_install_events": streams.stream_install_events,
    "stream_recent_requests": streams.stream_recent_requests,
    "stream_status_counts": streams.stream_status_counts,
    "stream_daily_requests_bounded": streams.stream_daily_requests_bounded,
}

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "plans")


def reference_sql(name: str) -> str | None:
    """The DuckDB statement stating what job ``name`` returns, when one exists."""
    path = os.path.join(SQL_DIR, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as handle:
        return handle.read()


def run(spark: SparkSession, name: str, data_dir: str, **params) -> DataFrame:
    return JOBS[name](spark, data_dir, **params)

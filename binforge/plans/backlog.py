"""Build-planner jobs: the candidate queues, their sizes, and the next builds to run."""

from __future__ import annotations

import os
import secrets
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binforge.functions.targets import TARGETS, build_os
from binforge.operators import backlog as ops
from binforge.operators import ledger as lops
from binforge.operators import releases as rops
from binforge.operators import telemetry as tele
from binforge.operators import versions as vops
from binforge.plans.ingest import period_events
from binforge.plans.ledger import append_failures, excluded_frame
from binforge.plans.registry import popular_packages_frame
from binforge.plans.versions import stable_frame
from binforge.sources.fs import qualified
from binforge.sources.materialize import new_run, output_root, result_key
from binforge.sources.tables import Tables

ORDER_SCHEMA = (
    "crate string, version string, target string, features string, "
    "no_default_features boolean, build_os string, branch string"
)


def queues_frame(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = tele.DEFAULT_AS_OF,
    period: timedelta = tele.DEFAULT_PERIOD,
    minimum_downloads: int = 200_000,
    from_reports: bool = False,
) -> DataFrame:
    """(queue, target, crate, version) after exclusions, before shuffling."""
    events = period_events(spark, data_dir, as_of, period, from_reports)
    popular = popular_packages_frame(spark, data_dir, minimum_downloads)
    queues = ops.candidate_queues(ops.request_demand(events), popular)
    return ops.without_excluded(queues, excluded_frame(spark, data_dir))


def build_queues(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = tele.DEFAULT_AS_OF,
    period: timedelta = tele.DEFAULT_PERIOD,
    seed: int | None = None,
    from_reports: bool = False,
) -> DataFrame:
    """The failed, requested and popular queues per target, each in a random order.

    Every call draws a new order unless it is given a ``seed``, which repeats one.
    """
    return ops.shuffle_queues(queues_frame(spark, data_dir, as_of, period, from_reports=from_reports), _seed(seed))


def _seed(given: int | None) -> int:
    return secrets.randbelow(2**31) if given is None else given


def _targets(given: list[str] | None) -> list[str]:
    if unknown := set(given or ()) - set(TARGETS):
        raise ValueError(f"unknown build targets: {sorted(unknown)}")
    return list(TARGETS) if given is None else given


def queue_sizes(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = tele.DEFAULT_AS_OF,
    period: timedelta = tele.DEFAULT_PERIOD,
    from_reports: bool = False,
) -> DataFrame:
    """Entries per (queue, target) for all thirty queues."""
    return ops.queue_sizes(queues_frame(spark, data_dir, as_of, period, from_reports=from_reports))


def _write_orders(spark: SparkSession, orders: DataFrame, path: str) -> DataFrame:
    """Write the orders as JSON records for the dispatcher and return them as read back."""
    path = new_run(path)
    ops.dispatch_records(orders).write.text(path)
    return spark.read.schema(ORDER_SCHEMA).json(path)


def next_builds(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = tele.DEFAULT_AS_OF,
    period: timedelta = tele.DEFAULT_PERIOD,
    branch: str = ops.DEFAULT_BRANCH,
    budget: int | None = None,
    max_pos: int = ops.DEFAULT_MAX_POS,
    seed: int | None = None,
    dedupe: bool = False,
    targets: list[str] | None = None,
    out_dir: str | None = None,
    from_reports: bool = False,
) -> DataFrame:
    """Choose the next builds: a budget of unbuilt, non-excluded candidates taken fairly.

    Only queue positions up to ``max_pos`` are materialised (a window group limit per
    queue), so the version and archive checks see at most ``30 * (max_pos + 1)`` rows
    however long the backlog is. The picks are written as JSON records, one per build,
    for a dispatcher to submit; nothing is dispatched here.

    The queues are shuffled anew on every call, so each candidate gets its turn over time;
    a given ``seed`` repeats a choice. ``targets`` limits the plan to some build targets.
    With ``from_reports`` demand comes from the raw install reports, ingested first.
    """
    seed = _seed(seed)
    wanted = _targets(targets)
    # The window keeps only the needed rows per task as long as Spark's limit covers them.
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", str(max(max_pos + 1, 1001)))
    chosen_budget = budget if budget is not None else ops.DEFAULT_BUDGET_PER_TARGET * len(wanted)
    positioned = ops.shuffle_queues(
        queues_frame(spark, data_dir, as_of, period, from_reports=from_reports).filter(F.col("target").isin(wanted)), seed, max_pos
    )
    if dedupe:
        positioned = positioned.dropDuplicates(["target", "crate", "version"])
    stable = stable_frame(spark, data_dir)
    latest = vops.latest_versions(stable)
    resolved = vops.resolve_versions(positioned, stable, latest)
    assets = rops.asset_pairs(Tables(spark, data_dir).release_assets(["tag", "assets"]))
    eligible = rops.unbuilt(resolved, assets)
    if dedupe:
        eligible = eligible.dropDuplicates(["target", "crate", "vers"])
    # The picks are at most the budget; cutting their lineage here lets the feature
    # lookup reuse them without planning the whole backlog a second time.
    picks = ops.fair_sample(eligible, chosen_budget, seed, max_pos).checkpoint(eager=True)
    index = Tables(spark, data_dir).version_index(["name", "vers", "seq", "features", "yanked"])
    feats = vops.line_features(index, picks.select(F.col("crate").alias("name"), "vers"))
    with_feats = picks.join(
        F.broadcast(feats.withColumnRenamed("name", "crate")), ["crate", "vers"], "left"
    )
    features, no_default = vops.feature_columns(F.col("crate"), F.col("features"))
    orders = ops.build_orders(
        with_feats.select(
            "crate", F.col("vers").alias("version"), "target", features.alias("features"),
            no_default.alias("no_default_features"),
        ),
        branch,
    )
    key = result_key(qualified(spark, data_dir), as_of, period, branch, chosen_budget, max_pos, seed, dedupe, from_reports, *wanted)
    return _write_orders(spark, orders, os.path.join(output_root(spark, out_dir), "dispatch", key))


def recheck_package(
    spark: SparkSession, data_dir: str, package: str = "sccache", branch: str = ops.DEFAULT_BRANCH
) -> DataFrame:
    """For one package, the targets whose latest version still lacks a current-tag archive.

    Recheck mode reads no demand and applies no exclusion.
    """
    stable = stable_frame(spark, data_dir, ["features"]).filter(F.col("name") == F.lit(package))
    latest = vops.latest_versions(stable, ["features"])
    featured = vops.build_features(latest)
    per_target = rops.for_each_target(featured.withColumnRenamed("name", "crate"))
    assets = rops.asset_pairs(Tables(spark, data_dir).release_assets(["tag", "assets"]))
    missing = rops.unbuilt(per_target, assets)
    return ops.build_orders(missing.withColumnRenamed("vers", "version"), branch)


def build_backlog(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = tele.DEFAULT_AS_OF,
    period: timedelta = tele.DEFAULT_PERIOD,
    days: int = lops.DEFAULT_DAYS,
    max_failures: int = lops.DEFAULT_MAX_FAILURES,
    minimum_downloads: int = 200_000,
    targets: list[str] | None = None,
    out_dir: str | None = None,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Every binary that the farm still owes, from raw install reports and failed CI builds.

    The reports are ingested and the failed builds appended to the ledger first, each stored
    once however often the job runs. Demand and exclusions then come from what is stored.
    Unlike ``next_builds`` this is the whole list, with no budget and no chance in it:
    one row per target and resolved version, and the queues that ask for it.
    """
    t = Tables(spark, data_dir)
    events = period_events(spark, data_dir, as_of, period, from_reports=True, out_dir=out_dir)
    ledger = t.failure_ledger(["target", "day", "line"]).unionByName(append_failures(spark, data_dir, ledger_dir))
    excluded = lops.excluded_packages(lops.ledger_lines(ledger), days, max_failures)
    popular = popular_packages_frame(spark, data_dir, minimum_downloads)
    queues = ops.candidate_queues(ops.request_demand(events), popular).filter(F.col("target").isin(_targets(targets)))
    candidates = ops.without_excluded(queues, excluded)

    settings = ["features", "no_default_features"]
    features, no_default = vops.feature_columns(F.col("name"), F.col("features"))
    stable = stable_frame(spark, data_dir, ["features"]).withColumns(dict(zip(settings, (features, no_default))))
    resolved = vops.resolve_versions(candidates, stable, vops.latest_versions(stable, settings), settings)
    owed = rops.unbuilt(resolved, rops.asset_pairs(t.release_assets(["tag", "assets"])))
    flags = [F.bool_or(F.col("queue") == queue).alias(queue) for queue in ops.QUEUES]
    return owed.groupBy("target", "crate", F.col("vers").alias("version"), *settings).agg(*flags).select(
        "target", "crate", "version", *ops.QUEUES, *settings, build_os(F.col("target")).alias("build_os")
    )

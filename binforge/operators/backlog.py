"""Build planning: candidate queues, fair sampling across them, and the build orders.

Three queues per target feed the planner: ``failed`` (requested in the period with a
source-build or not-found status), ``requested`` (requested at all, so it includes the
failed ones) and ``popular`` (popular packages, meaning their latest version). Packages
excluded on a target leave all of its queues.

Each queue is shuffled, and so is the order of the queues; positions are visited in
turn (every queue's position 0 in queue order, then position 1, ...) and a candidate is
picked when its version resolves and its archive is missing, until the budget is spent.
Shuffles are reproducible: rows sort by the md5 of (seed, queue, target, package,
version) joined by ``|`` (target ``''`` for the popular queue, which shares one order
across targets, and ``''`` for a NULL version), then by package and version; queues sort
by the md5 of (seed, target, queue).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from binforge.functions.targets import TARGETS, build_os
from binforge.operators.ordering import positions_by_bucket
from binforge.operators.releases import for_each_target
from binforge.operators.telemetry import FAILED_STATUSES

QUEUES = ("failed", "requested", "popular")
DEFAULT_SEED = 42
DEFAULT_BUDGET_PER_TARGET = 2
DEFAULT_MAX_POS = 1000
DEFAULT_BRANCH = "main"
BUILD_ORDER_COLUMNS = ["crate", "version", "target", "features", "no_default_features", "build_os", "branch"]


def row_shuffle_key(seed: int, queue: Column, target: Column, crate: Column, version: Column) -> Column:
    return F.md5(
        F.concat_ws(
            "|", F.lit(str(seed)), queue, F.coalesce(target, F.lit("")), F.coalesce(crate, F.lit("")), F.coalesce(version, F.lit(""))
        )
    )


def queue_shuffle_key(seed: int, target: Column, queue: Column) -> Column:
    return F.md5(F.concat_ws("|", F.lit(str(seed)), target, queue))


def request_demand(events: DataFrame) -> DataFrame:
    """Distinct (target, crate, version) requested, flagged when any request failed.

    One aggregation serves both demand queues: every row is ``requested`` and rows with
    a source-build or not-found status are also ``failed``.
    """
    failed = F.col("status").isin(list(FAILED_STATUSES))
    return events.groupBy("target", "crate", "version").agg(
        F.coalesce(F.bool_or(failed), F.lit(False)).alias("failed")
    )


def candidate_queues(demand: DataFrame, popular: DataFrame) -> DataFrame:
    """Bag union of the three queues as (queue, target, crate, version).

    ``demand`` is :func:`request_demand` output; rows for targets the farm does not build
    are in no queue. ``popular`` is a list of crates, paired with every target and a
    NULL version.
    """
    known = F.col("target").isin(TARGETS)
    names = F.when(F.col("failed"), F.array(F.lit("failed"), F.lit("requested"))).otherwise(F.array(F.lit("requested")))
    d = demand.filter(known).select(F.explode(names).alias("queue"), "target", "crate", "version")
    p = for_each_target(popular.select("crate")).select(
        F.lit("popular").alias("queue"), "target", "crate", F.lit(None).cast("string").alias("version")
    )
    return d.unionByName(p)


def without_excluded(queues: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop entries whose package is excluded on their target, whatever the version."""
    return queues.join(excluded.select("target", "crate"), ["target", "crate"], "left_anti")


def shuffle_queues(queues: DataFrame, seed: int = DEFAULT_SEED, max_pos: int | None = None, hash_prefix: int = 3) -> DataFrame:
    """Give each entry a 0-based random position within its (queue, target).

    With ``max_pos`` only positions up to it are produced; the filter on the raw row
    number lets Spark plan a window group limit, so each task keeps at most
    ``max_pos + 1`` rows per queue before the shuffle, whatever the queue's size.

    Without it every entry is numbered. The shuffle key is an md5 in hex, so its first
    ``hash_prefix`` digits split each queue into up to ``16 ** hash_prefix`` ordered,
    evenly filled buckets that are numbered in parallel (see ``positions_by_bucket``).
    """
    shared_target = F.when(F.col("queue") == "popular", F.lit("")).otherwise(F.col("target"))
    keyed = queues.withColumn(
        "_k", row_shuffle_key(seed, F.col("queue"), shared_target, F.col("crate"), F.col("version"))
    )
    if max_pos is None:
        numbered = positions_by_bucket(
            keyed, ["queue", "target"], F.substring("_k", 1, hash_prefix),
            [F.col("_k"), F.col("crate"), F.col("version")],
        )
        return numbered.select("queue", "target", "crate", "version", "pos")
    w = Window.partitionBy("queue", "target").orderBy("_k", "crate", "version")
    ranked = keyed.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= max_pos + 1)
    return ranked.select("queue", "target", "crate", "version", (F.col("_rn") - 1).cast("int").alias("pos"))


def queue_sizes(queues: DataFrame) -> DataFrame:
    """Entries per (queue, target), all thirty queues present, empty ones as 0."""
    counts = queues.groupBy("queue", "target").agg(F.count(F.lit(1)).alias("items"))
    spark = queues.sparkSession
    grid = spark.createDataFrame([(q, t) for q in QUEUES for t in TARGETS], "queue string, target string")
    return F.broadcast(grid).join(counts, ["queue", "target"], "left").select(
        "queue", "target", F.coalesce("items", F.lit(0)).cast("bigint").alias("items")
    )


def fair_sample(eligible: DataFrame, budget: int, seed: int = DEFAULT_SEED, max_pos: int = DEFAULT_MAX_POS) -> DataFrame:
    """The first ``budget`` eligible entries in visiting order (position, then queue order).

    Ineligible entries only use their turn, so dropping them before ordering changes
    nothing. Ordering plus limit plans as a take-ordered, which keeps a ``budget``-row
    heap per task instead of sorting the backlog.
    """
    ordered = eligible.filter(F.col("pos") <= max_pos).withColumn(
        "_queue_key", queue_shuffle_key(seed, F.col("target"), F.col("queue"))
    )
    return ordered.orderBy("pos", "_queue_key").limit(budget).drop("_queue_key")


def build_orders(picks: DataFrame, branch: str = DEFAULT_BRANCH) -> DataFrame:
    """The seven-field build order; a target without a known runner fails the job."""
    return picks.select(
        "crate",
        "version",
        "target",
        "features",
        "no_default_features",
        build_os(F.col("target")).alias("build_os"),
        F.lit(branch).alias("branch"),
    )


def dispatch_records(orders: DataFrame) -> DataFrame:
    """Each build order as one JSON record, the form a CI dispatcher accepts."""
    return orders.select(F.to_json(F.struct(*BUILD_ORDER_COLUMNS)).alias("record"))

"""Install-telemetry operators: what users asked for, and how installs went.

Demand is presence, not volume: a (package, target, version) requested once in the
period counts like one requested a thousand times. A NULL version means "latest", and
NULL tags are values of their own (old clients send no status).

One package can hold a tenth of all events. Every aggregate here is a ``groupBy`` whose
partial aggregation runs before the shuffle, so a hot package is combined inside each
task and never ships its raw rows to one reducer.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binforge.functions.dates import utc_day
from binforge.functions.targets import TARGETS

DEFAULT_AS_OF = datetime(2026, 12, 1, 0, 0, 0, tzinfo=timezone.utc)
DEFAULT_PERIOD = timedelta(days=1)
FAILED_STATUSES = ("built-from-source", "not-found")
EVENT_COLUMNS = ["ts", "crate", "version", "target", "agent", "status", "count"]
PARTITION_DAY = "day"


def as_utc(instant: datetime) -> datetime:
    return instant if instant.tzinfo else instant.replace(tzinfo=timezone.utc)


def events_in_period(
    events: DataFrame, as_of: datetime = DEFAULT_AS_OF, period: timedelta = DEFAULT_PERIOD
) -> DataFrame:
    """Events with ``as_of - period <= ts <= as_of``; both ends included.

    The bounds are literals, so the range reaches the Parquet scan as pushed filters
    and row groups outside the period are skipped.
    """
    end = as_utc(as_of)
    start = end - period
    kept = events.filter((F.col("ts") >= F.lit(start)) & (F.col("ts") <= F.lit(end)))
    if PARTITION_DAY in events.columns:
        # A day-partitioned table: the same range on the partition column prunes whole
        # days before any file is opened, then the partition column is dropped again.
        first, last = start.astimezone(timezone.utc).date(), end.astimezone(timezone.utc).date()
        kept = kept.filter(F.col(PARTITION_DAY).between(F.lit(first), F.lit(last))).drop(PARTITION_DAY)
    return kept


def filter_requests(
    events: DataFrame, target: str | None = None, statuses: list[str] | tuple[str, ...] | None = None
) -> DataFrame:
    """Optional equality filter on target and membership filter on status.

    ``target=None`` and ``statuses`` of ``None`` or ``[]`` mean no filter. With a status
    list a NULL status never matches.
    """
    out = events
    if target is not None:
        out = out.filter(F.col("target") == F.lit(target))
    if statuses:
        out = out.filter(F.col("status").isin(list(statuses)))
    return out


def distinct_requests(events: DataFrame) -> DataFrame:
    """Distinct (crate, target, version, status); NULL equals NULL."""
    return events.select("crate", "target", "version", "status").distinct()


def requested_versions(events: DataFrame, statuses: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Distinct (target, crate, version) among events, all targets in one pass."""
    return filter_requests(events, statuses=statuses).select("target", "crate", "version").distinct()


def requested_packages(events: DataFrame) -> DataFrame:
    """Distinct crate values; NULL forms one row."""
    return events.select("crate").distinct()


def daily_install_counts(events: DataFrame) -> DataFrame:
    """Installs and distinct packages per (UTC day, target, status)."""
    return (
        events.groupBy(utc_day(F.col("ts")).alias("day"), "target", "status")
        .agg(F.sum("count").alias("installs"), F.countDistinct("crate").alias("packages"))
    )


def install_outcome_share(events: DataFrame, targets: DataFrame) -> DataFrame:
    """Per known target: events, with a status, from an archive, from source, and the share.

    Events are reduced to one row per target before meeting the ten-row target list, so
    the join is tiny whatever the event volume.
    """
    per_target = (
        events.filter(F.col("target").isin(TARGETS))
        .groupBy("target")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count("status").alias("with_status"),
            F.count_if(F.col("status") == "installed-from-tarball").alias("from_archive"),
            F.count_if(F.col("status") == "built-from-source").alias("from_source"),
        )
    )
    joined = F.broadcast(targets.select("target")).join(per_target, "target", "left")
    filled = joined.select(
        "target",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("events", "with_status", "from_archive", "from_source")],
    )
    return filled.withColumn(
        "archive_share",
        F.when(F.col("with_status") > 0, F.col("from_archive") / F.col("with_status")).cast("double"),
    )


def agent_adoption(events: DataFrame) -> DataFrame:
    """Per (UTC day, agent): events, distinct packages, and events without a status."""
    return events.groupBy(utc_day(F.col("ts")).alias("day"), "agent").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("crate").alias("packages"),
        F.count_if(F.col("status").isNull()).alias("without_status"),
    )


def unknown_package_requests(events: DataFrame, crates: DataFrame) -> DataFrame:
    """Requested names the registry does not know, with counts and first/last times.

    Events are aggregated per name first (partial aggregation absorbs hot names), and
    only the per-name summary is anti-joined to the registry's names.
    """
    per_name = events.groupBy("crate").agg(
        F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    names = crates.select(F.col("name").alias("crate"))
    known = per_name.join(names, per_name.crate == names.crate, "left_anti")
    return known.select("crate", "events", "first_ts", "last_ts")


def approx_distinct_packages_per_day(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL crates per UTC day.

    With ``rsd=0.01`` the standard error is 1 %, so a 5 % bound holds with a wide margin;
    the sketch is fixed-size, so memory does not grow with the number of packages.
    """
    return events.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.approx_count_distinct("crate", rsd).cast("double").alias("packages_estimate")
    )


def approx_top_requested_packages(events: DataFrame, k: int = 20, max_items_tracked: int = 100_000) -> DataFrame:
    """The most requested packages, from a mergeable frequent-items sketch in one pass.

    Each task folds its rows into a bounded sketch; only sketches cross the network.
    """
    sketch = events.filter(F.col("crate").isNotNull()).agg(
        F.expr(f"approx_top_k(crate, {int(k)}, {int(max_items_tracked)})").alias("top")
    )
    return sketch.select(F.inline("top")).select(
        F.col("item").alias("crate"), F.col("count").cast("double").alias("estimate")
    )

"""Failure-ledger operators: which packages keep failing on which target.

The ledger holds one file per target and day (named ``yy-mm-dd``, so text order is date
order) and one line per failed build: a package name, possibly with white space around
it, or a blank line. "Recent" means each target's newest files, however old they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from binforge.functions.text import strip_ws

DEFAULT_DAYS = 7
DEFAULT_MAX_FAILURES = 5


def ledger_lines(ledger: DataFrame) -> DataFrame:
    """(target, day, crate) with the line stripped; a blank line has a NULL crate."""
    stripped = strip_ws(F.col("line"))
    return ledger.select("target", "day", F.when(stripped != F.lit(""), stripped).alias("crate"))


def ledger_files(lines: DataFrame) -> DataFrame:
    """One row per file (target, day): failures, distinct packages and blank lines."""
    return lines.groupBy("target", "day").agg(
        F.count("crate").alias("failures"),
        F.countDistinct("crate").alias("packages"),
        F.count_if(F.col("crate").isNull()).alias("blank_lines"),
    )


def recent_failure_days(lines: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Each target's ``days`` newest files with their failure counts.

    Lines are first reduced to one row per file, so the per-target ranking sorts file
    names, not lines; the rank filter is planned as a window group limit, which keeps
    only the top ``days`` per target inside each task before the shuffle.
    """
    files = lines.groupBy("target", "day").agg(F.count("crate").alias("failures"))
    w = Window.partitionBy("target").orderBy(F.desc("day"))
    ranked = files.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= days).select("target", "day", F.col("rank").cast("int"), "failures")


def excluded_packages(
    lines: DataFrame, days: int = DEFAULT_DAYS, max_failures: int = DEFAULT_MAX_FAILURES
) -> DataFrame:
    """(target, crate, failures) for packages failing at least ``max_failures`` times recently."""
    recent = recent_failure_days(lines, days).select("target", "day")
    counted = (
        lines.filter(F.col("crate").isNotNull())
        .join(recent, ["target", "day"], "left_semi")
        .groupBy("target", "crate")
        .agg(F.count(F.lit(1)).alias("failures"))
    )
    return counted.filter(F.col("failures") >= max_failures)


def packages_failing_everywhere(excluded: DataFrame, min_targets: int = 3) -> DataFrame:
    """Packages excluded on at least ``min_targets`` targets, with those targets."""
    per_crate = excluded.groupBy("crate").agg(
        F.count(F.lit(1)).alias("targets"),
        F.sort_array(F.collect_list("target")).alias("target_list"),
        F.sum("failures").alias("failures"),
    )
    return per_crate.filter(F.col("targets") >= min_targets)


def excluded_but_requested(excluded: DataFrame, period_events: DataFrame) -> DataFrame:
    """Excluded (target, crate) pairs still requested there, with request counts.

    Events are summarised per (target, crate) before the join so a hot package is
    combined map-side rather than joined row by row.
    """
    demand = period_events.groupBy("target", "crate").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("status") == "built-from-source").alias("from_source"),
    )
    return excluded.join(demand, ["target", "crate"], "inner").select(
        "target", "crate", "failures", "events", "from_source"
    )

"""Registry dump operators: which packages ship binaries and are popular.

The dump is four tables: packages, their versions, each package's default version and
its download count. Only the default version is tested, so a yanked default drops its
package even when an older version is live.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from binforge.functions.text import parse_array_literal

DEFAULT_MINIMUM_DOWNLOADS = 200_000


def join_registry(
    crates: DataFrame,
    versions: DataFrame,
    defaults: DataFrame,
    downloads: DataFrame | None = None,
) -> DataFrame:
    """Each package with its default version's row, and its downloads when given.

    Inner equi-joins throughout: a package lacking any of the rows is absent. The most
    selective pair (default versions against all versions) is joined first so the wide
    version table shrinks to one row per package before meeting the others; all joins
    are keyed on the package id so one hash partitioning serves them.

    Output: crate_id, crate, [downloads,] version_id, num, yanked, bin_names.
    """
    dv = defaults.select("crate_id", "version_id")
    cv = versions.select(
        F.col("crate_id").alias("v_crate_id"),
        F.col("id").alias("version_id"),
        "num",
        "yanked",
        "bin_names",
    )
    default_rows = dv.join(
        cv, (dv.crate_id == cv.v_crate_id) & (dv.version_id == cv.version_id), "inner"
    ).select("crate_id", dv.version_id, "num", "yanked", "bin_names")
    named = default_rows.join(
        crates.select(F.col("id").alias("crate_id"), F.col("name").alias("crate")), "crate_id", "inner"
    )
    if downloads is not None:
        named = named.join(downloads.select("crate_id", "downloads"), "crate_id", "inner")
        return named.select("crate_id", "crate", "downloads", "version_id", "num", "yanked", "bin_names")
    return named.select("crate_id", "crate", "version_id", "num", "yanked", "bin_names")


def ships_live_binaries(df: DataFrame) -> DataFrame:
    """Rows whose version declares binaries and is not yanked; NULLs fail both tests."""
    return df.filter(
        F.col("bin_names").isNotNull()
        & (F.col("bin_names") != F.lit("{}"))
        & (F.col("yanked") == F.lit("f"))
    )


def filter_installable(df: DataFrame, minimum_downloads: int = DEFAULT_MINIMUM_DOWNLOADS) -> DataFrame:
    """Ships live binaries and has strictly more than ``minimum_downloads`` downloads."""
    return ships_live_binaries(df).filter(F.col("downloads") > F.lit(minimum_downloads))


def popular_packages(
    crates: DataFrame,
    versions: DataFrame,
    defaults: DataFrame,
    downloads: DataFrame,
    minimum_downloads: int = DEFAULT_MINIMUM_DOWNLOADS,
) -> DataFrame:
    """Names of packages whose default version ships binaries, is live and is popular."""
    joined = join_registry(crates, versions, defaults, downloads)
    return filter_installable(joined, minimum_downloads).select("crate")


def popularity(
    crates: DataFrame, versions: DataFrame, defaults: DataFrame, downloads: DataFrame, minimum_downloads: int = DEFAULT_MINIMUM_DOWNLOADS
) -> DataFrame:
    """``crate_id, crate, fails``: why a package is not popular, null if it is.

    The first reason that holds counts: ``yanked`` (or not known to be live), ``few
    downloads``, ``no binaries``. Packages that lack a row in one of the tables are absent.
    """
    joined = join_registry(crates, versions, defaults, downloads)
    fails = (
        F.when(~F.col("yanked").eqNullSafe("f"), "yanked")
        .when(F.coalesce(F.col("downloads") <= minimum_downloads, F.lit(True)), "few downloads")
        .when(F.coalesce(F.col("bin_names") == "{}", F.lit(True)), "no binaries")
    )
    return joined.select("crate_id", "crate", fails.alias("fails"))


def popularity_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """``crate_id, crate, change, reason`` of packages that are popular in one of two dumps.

    Both tables are results of :func:`popularity`. ``reason`` is why the package fails in the
    other dump, ``not listed`` if it is absent there.
    """
    absent = F.lit("not listed")
    old = before.select("crate_id", F.col("crate").alias("old_name"), F.coalesce("fails", F.lit("")).alias("old"))
    new = after.select("crate_id", F.col("crate").alias("new_name"), F.coalesce("fails", F.lit("")).alias("new"))
    both = old.join(new, "crate_id", "full").withColumns({"old": F.coalesce("old", absent), "new": F.coalesce("new", absent)})
    entered = F.col("new") == ""
    return both.where(entered != (F.col("old") == "")).select(
        "crate_id", F.coalesce("new_name", "old_name").alias("crate"), F.when(entered, "entered").otherwise("left").alias("change"),
        F.when(entered, F.col("old")).otherwise(F.col("new")).alias("reason"),
    )


def top_downloaded(candidates: DataFrame, k: int = 100) -> DataFrame:
    """Candidates ranked by downloads; ties share a rank; every rank up to ``k`` kept.

    A rank over one global ordering would send every candidate to a single task. Instead
    the ``k``-th highest download count is found with a take-ordered (a ``k``-row heap per
    task) and used as a scalar bound; only rows at or above it, which is ``k`` rows plus
    ties at the cut, reach the ranking window.
    """
    cols = candidates.select("crate", "downloads")
    kth = cols.orderBy(F.desc("downloads")).limit(k).agg(F.min("downloads"))
    bounded = cols.filter(F.col("downloads") >= kth.scalar())
    w = Window.orderBy(F.desc("downloads"))
    ranked = bounded.withColumn("rank", F.rank().over(w))
    return ranked.filter(F.col("rank") <= k).select(F.col("rank").cast("int"), "crate", "downloads")


def binary_names(default_rows: DataFrame) -> DataFrame:
    """One row per (crate, bin_name) declared by each package's default version."""
    exploded = default_rows.select(
        "crate", "yanked", F.explode(parse_array_literal(F.col("bin_names"))).alias("bin_name")
    )
    return exploded.select("crate", "bin_name", "yanked").dropDuplicates(["crate", "bin_name"])

"""Release-asset operators: which archives exist under which release tag.

An archive is ``{package}-{version}-{target}.tar.gz``. The current release tag is
``{package}-{version}``; older releases used a legacy tag ``{package}-{version}-{target}``.
Package names, versions and targets all contain dashes, so names are always built and
compared whole, never split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binforge.functions.targets import TARGETS, target_of_suffix


def archive_name(crate: Column, vers: Column, target: Column) -> Column:
    return F.concat(crate, F.lit("-"), vers, F.lit("-"), target, F.lit(".tar.gz"))


def current_tag(crate: Column, vers: Column) -> Column:
    return F.concat(crate, F.lit("-"), vers)


def legacy_tag(crate: Column, vers: Column, target: Column) -> Column:
    return F.concat(crate, F.lit("-"), vers, F.lit("-"), target)


def asset_rows(release_assets: DataFrame) -> DataFrame:
    """One row per (tag, asset): tag, asset, size, created_at. Tags without assets vanish."""
    return release_assets.select("tag", F.explode("assets").alias("a")).select(
        "tag", F.col("a.name").alias("asset"), F.col("a.size").alias("size"), F.col("a.created_at").alias("created_at")
    )


def asset_pairs(release_assets: DataFrame) -> DataFrame:
    """(tag, asset) pairs as listed, repeats kept: enough for semi and anti joins."""
    return asset_rows(release_assets).select("tag", "asset")


def asset_keys(release_assets: DataFrame) -> DataFrame:
    """Distinct (tag, asset) pairs, the lookup side of every archive test."""
    return asset_rows(release_assets).select("tag", "asset").distinct()


def with_archive_flags(df: DataFrame, assets: DataFrame, crate: str = "crate", vers: str = "vers", target: str = "target") -> DataFrame:
    """Add ``current_built`` and ``legacy_built`` flags for each (crate, vers, target) row.

    Both lookups are equi-joins on whole (tag, asset) strings against the distinct asset
    keys; the flags come from left joins, so rows are never multiplied.
    """
    c, v, t = F.col(crate), F.col(vers), F.col(target)
    keyed = df.withColumn("_archive", archive_name(c, v, t)).withColumn("_cur_tag", current_tag(c, v)).withColumn(
        "_leg_tag", legacy_tag(c, v, t)
    )
    cur = assets.select(F.col("tag").alias("_cur_tag"), F.col("asset").alias("_archive"), F.lit(True).alias("current_built"))
    leg = assets.select(F.col("tag").alias("_leg_tag"), F.col("asset").alias("_archive"), F.lit(True).alias("legacy_built"))
    out = keyed.join(cur, ["_cur_tag", "_archive"], "left").join(leg, ["_leg_tag", "_archive"], "left")
    return out.withColumn("current_built", F.coalesce("current_built", F.lit(False))).withColumn(
        "legacy_built", F.coalesce("legacy_built", F.lit(False))
    ).drop("_archive", "_cur_tag", "_leg_tag")


def unbuilt(df: DataFrame, assets: DataFrame, force: bool = False, crate: str = "crate", vers: str = "vers", target: str = "target") -> DataFrame:
    """Rows whose archive is not under the current tag; with ``force`` every row."""
    if force:
        return df
    c, v, t = F.col(crate), F.col(vers), F.col(target)
    keyed = df.withColumn("_archive", archive_name(c, v, t)).withColumn("_cur_tag", current_tag(c, v))
    cur = assets.select(F.col("tag").alias("_cur_tag"), F.col("asset").alias("_archive"))
    return keyed.join(cur, ["_cur_tag", "_archive"], "left_anti").drop("_archive", "_cur_tag")


def expected_asset(tag: Column, asset: Column) -> Column:
    """True when ``asset`` follows the naming rules for ``tag``.

    Both rules (``{tag}-{t}.tar.gz`` under a current tag, ``{tag}.tar.gz`` under a legacy
    tag ending ``-{t}``) make the name end with ``-{t}.tar.gz``, and no target's suffix
    ends another's, so the suffix alone names the one target to check.
    """
    t = target_of_suffix(asset, "-{t}.tar.gz")
    under_current = asset == F.concat(tag, F.lit("-"), t, F.lit(".tar.gz"))
    under_legacy = tag.endswith(F.concat(F.lit("-"), t)) & (asset == F.concat(tag, F.lit(".tar.gz")))
    return F.coalesce(t.isNotNull() & (under_current | under_legacy), F.lit(False))


def odd_release_assets(release_assets: DataFrame) -> DataFrame:
    """Unexpected asset names, and tags whose asset list is empty (asset and size NULL).

    A name that a tag lists more than once gives one row, with the largest size.
    """
    rows = release_assets.select("tag", F.size("assets").alias("_n"), F.explode_outer("assets").alias("a")).select(
        "tag", F.col("a.name").alias("asset"), F.col("a.size").alias("size"), "_n"
    )
    empty = (F.col("_n") == 0)
    odd = rows.filter(empty | ~expected_asset(F.col("tag"), F.col("asset")))
    return odd.groupBy("tag", "asset").agg(F.max("size").alias("size"))


def release_asset_inventory(release_assets: DataFrame, targets: DataFrame) -> DataFrame:
    """Per target: archives, legacy-tag archives, total size and newest upload."""
    rows = asset_rows(release_assets).withColumn("target", target_of_suffix(F.col("asset"), "-{t}.tar.gz"))
    per_target = rows.filter(F.col("target").isNotNull()).groupBy("target").agg(
        F.count(F.lit(1)).alias("archives"),
        F.count_if(F.col("tag").endswith(F.concat(F.lit("-"), F.col("target")))).alias("legacy"),
        F.sum("size").alias("total_bytes"),
        F.max("created_at").alias("newest"),
    )
    joined = F.broadcast(targets.select("target")).join(per_target, "target", "left")
    return joined.select(
        "target",
        F.coalesce("archives", F.lit(0)).cast("bigint").alias("archives"),
        F.coalesce("legacy", F.lit(0)).cast("bigint").alias("legacy"),
        F.coalesce("total_bytes", F.lit(0)).cast("bigint").alias("total_bytes"),
        "newest",
    )


def for_each_target(df: DataFrame, targets: list[str] | None = None) -> DataFrame:
    """Pair every row with each of the farm's targets.

    The target list is a fixed literal, so this is an ``explode`` of a constant array:
    no join and no shuffle, and the output is exactly ten rows per input row.
    """
    chosen = targets if targets is not None else TARGETS
    return df.withColumn("target", F.explode(F.array(*[F.lit(t) for t in chosen])))

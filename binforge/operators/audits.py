"""Comparing two accounts of the same thing: registry against index, builds against declarations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binforge.functions.targets import target_of_suffix
from binforge.functions.text import parse_array_literal, parse_document, strip_ws
from binforge.operators.registry import DEFAULT_MINIMUM_DOWNLOADS
from binforge.operators.releases import asset_rows, current_tag


def latest_version_mismatch(documents: DataFrame, latest: DataFrame, release_assets: DataFrame) -> DataFrame:
    """Packages whose declared latest version is not the one that the build planner takes.

    ``document`` tells whether the package's registry document is ``ok``, ``bad`` (no JSON,
    or no version in it) or ``missing``. Both versions come with their number of archives.
    """
    value = F.try_variant_get(parse_document(F.col("body")), "$.crate.max_stable_version", "variant")
    declared = F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
    declarations = documents.select(F.col("package").alias("crate"), declared.alias("declared"), F.lit(True).alias("documented"))
    planned = latest.select(F.col("name").alias("crate"), F.col("vers").alias("planned"))
    both = declarations.join(planned, "crate", "full").filter(~F.col("declared").eqNullSafe(F.col("planned")))

    target = target_of_suffix(F.col("asset"), "-{t}.tar.gz")
    named = F.col("asset") == F.concat(F.col("tag"), F.lit("-"), target, F.lit(".tar.gz"))
    archives = asset_rows(release_assets).filter(named).groupBy("tag").agg(F.countDistinct("asset").alias("archives"))
    for version in ("declared", "planned"):
        counts = archives.withColumnRenamed("archives", f"{version}_archives")
        both = both.withColumn("tag", current_tag(F.col("crate"), F.col(version))).join(counts, "tag", "left").drop("tag")
    state = F.when(F.col("documented").isNull(), "missing").when(F.col("declared").isNull(), "bad").otherwise("ok")
    return both.select(
        "crate", "declared", "planned", state.alias("document"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("declared_archives", "planned_archives")],
    )


def _no_strings(items: Column) -> Column:
    """Whether a list of variants is missing or holds anything but strings."""
    return items.isNull() | F.exists(items, lambda item: F.coalesce(F.schema_of_variant(item) != "STRING", F.lit(True)))


def installed_names(manifests: DataFrame) -> DataFrame:
    """The files that each build installed, as its manifest names them; NULL for a bad manifest."""
    installs = F.try_variant_get(parse_document(F.col("manifest")), "$.installs", "variant")
    entries = F.when(F.schema_of_variant(installs).startswith("OBJECT"), installs.cast("map<string,variant>"))
    own = F.map_values(F.map_filter(entries, lambda name, _: name.startswith(F.concat(F.col("package"), F.lit(" ")))))
    lists = F.transform(own, lambda entry: F.try_variant_get(entry, "$.bins", "array<variant>"))
    bad = F.col("lists").isNull() | F.exists("lists", _no_strings)
    names = F.transform(F.flatten("lists"), lambda item: item.cast("string"))
    return manifests.withColumn("lists", lists).select("package", "version", "target", F.when(~bad, names).alias("names"))


def installed_binary_audit(manifests: DataFrame, crates: DataFrame, versions: DataFrame) -> DataFrame:
    """Builds that installed no binaries or others than the registry declares, and why.

    Findings, the first that applies: ``bad manifest``, ``no binaries``, ``unknown version``
    (the registry declares nothing for it) and ``different``, with the declared binaries
    that are ``missing`` and the undeclared ``extra`` ones.
    """
    windows = F.col("target").endswith("-pc-windows-msvc")
    plain = F.transform("names", lambda name: F.regexp_replace(name, r"\.exe\z", ""))
    builds = installed_names(manifests).select(
        "package", "version", "target", F.col("names").isNull().alias("bad"),
        F.array_distinct(F.when(windows, plain).otherwise(F.col("names"))).alias("installed"),
    )
    declared = (
        versions.filter("bin_names is not null")
        .join(crates.select(F.col("id").alias("crate_id"), F.col("name").alias("package")), "crate_id")
        .groupBy("package", F.col("num").alias("version"))
        .agg(F.array_distinct(F.flatten(F.collect_set(parse_array_literal(F.col("bin_names"))))).alias("declared"))
    )
    compared = builds.join(declared, ["package", "version"], "left").select(
        "*",
        F.array_sort(F.array_except("declared", "installed")).alias("absent"),
        F.array_sort(F.array_except("installed", "declared")).alias("undeclared"),
    )
    finding = (
        F.when(F.col("bad"), "bad manifest").when(F.size("installed") == 0, "no binaries").when(F.col("declared").isNull(), "unknown version")
        .when((F.size("absent") > 0) | (F.size("undeclared") > 0), "different")
    )
    different = F.col("finding") == "different"
    return compared.withColumn("finding", finding).filter("finding is not null").select(
        "package", "version", "target", "finding",
        F.when(different, F.col("absent")).alias("missing"), F.when(different, F.col("undeclared")).alias("extra"),
    )


#: Why a listed package is not popular, from the first test to the last; then that it is.
_STAGES = ("unknown", "incomplete", "no binaries", "yanked", "few downloads", "popular")


def curated_list_review(
    curated: DataFrame, crates: DataFrame, versions: DataFrame, defaults: DataFrame, downloads: DataFrame,
    minimum_downloads: int = DEFAULT_MINIMUM_DOWNLOADS,
) -> DataFrame:
    """Packages that are either on the curated list or popular by the registry dump, and why.

    Of registry rows that share a name, the one that comes closest to being popular counts.
    """
    line = strip_ws(F.col("line"))
    listed = curated.select(line.alias("crate"), F.lit(True).alias("listed")).filter((F.col("crate") != "") & ~F.col("crate").startswith("#")).distinct()
    shipped = defaults.join(
        versions.select("crate_id", F.col("id").alias("version_id"), "yanked", "bin_names"), ["crate_id", "version_id"]
    )
    known = crates.select(F.col("id").alias("crate_id"), F.col("name").alias("crate")).join(shipped, "crate_id", "left").join(
        downloads.select("crate_id", "downloads", F.lit(True).alias("counted")), "crate_id", "left"
    )
    stage = (
        F.when(F.col("version_id").isNull() | F.col("counted").isNull(), 1)
        .when(F.col("bin_names").isNull() | (F.col("bin_names") == "{}"), 2)
        .when(~F.col("yanked").eqNullSafe("f"), 3)
        .when(F.coalesce(F.col("downloads") <= minimum_downloads, F.lit(True)), 4)
        .otherwise(5)
    )
    reached = known.groupBy("crate").agg(F.max(stage).alias("stage")).join(listed, "crate", "full")
    popular = F.coalesce(F.col("stage") == 5, F.lit(False))
    reason = F.when(popular, "not listed").otherwise(F.get(F.array(*map(F.lit, _STAGES)), F.coalesce("stage", F.lit(0))))
    return reached.filter(popular != F.col("listed").isNotNull()).select("crate", reason.alias("reason"))

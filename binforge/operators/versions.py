"""Version-index operators: stable versions, the latest per package, and resolution.

The index mirrors one line per published version. It is dirty: malformed versions,
yank flags that differ from the dump, backports published after newer lines and whole
lines repeated. A line's ``seq`` is its position in its package file, so "the earliest
line" is the smallest ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binforge.functions.versions import is_stable_version, is_valid_version, with_version_parts

# Packages whose builds need fixed settings: gitoxide builds its pure-Rust flavour without
# default features; sccache vendors OpenSSL.
FEATURE_OVERRIDES: dict[str, tuple[str, bool]] = {
    "gitoxide": ("max-pure", True),
    "sccache": ("vendored-openssl", False),
}

# Feature keys worth enabling for a self-contained binary.
SELF_CONTAINED_FEATURE_MARKERS = ("vendored", "bundled")


def dedupe_lines(index: DataFrame) -> DataFrame:
    """One row per (name, seq): lines repeated whole (a file read twice) appear once."""
    return index.dropDuplicates(["name", "seq"])


def stable_versions(index: DataFrame, keep: list[str] | None = None, distinct_lines: bool = True) -> DataFrame:
    """Index lines with a non-empty name, a stable version and ``yanked`` false.

    Filtering runs before the de-duplicating shuffle so only surviving lines move.
    Consumers that pick one line per package or version (``max_by``, ``min_by``,
    ``distinct``) are indifferent to repeated lines and pass ``distinct_lines=False`` to
    skip that shuffle. Output: name, vers, seq, major, minor, patch, plus ``keep``.
    """
    extra = list(keep or [])
    kept = index.filter(
        F.col("name").isNotNull()
        & (F.col("name") != F.lit(""))
        & is_stable_version(F.col("vers"))
        & (F.col("yanked") == F.lit(False))
    ).select("name", "vers", "seq", *extra)
    lines = dedupe_lines(kept) if distinct_lines else kept
    return with_version_parts(lines).select(
        "name", "vers", "seq", "major", "minor", "patch", *extra
    )


def latest_versions(stable: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per name, the stable line with the greatest (major, minor, patch); ties to smallest seq.

    ``max_by`` is an ordinary aggregate, so it is partially applied in each task before
    the shuffle by name; a package with many lines never gathers them in one place.
    """
    extra = list(keep or [])
    payload = F.struct("vers", "seq", *extra)
    order = F.struct("major", "minor", "patch", (-F.col("seq")).alias("neg_seq"))
    best = stable.groupBy("name").agg(F.max_by(payload, order).alias("best"))
    return best.select("name", "best.vers", "best.seq", *[f"best.{c}" for c in extra])


def malformed_index_lines(index: DataFrame) -> DataFrame:
    """Lines with a NULL or empty name, or a version that does not parse."""
    reason = (
        F.when(F.col("name").isNull() | (F.col("name") == F.lit("")), F.lit("empty name"))
        .when(~is_valid_version(F.col("vers")), F.lit("bad version"))
    )
    flagged = index.select("name", "seq", "vers", reason.alias("reason")).filter(F.col("reason").isNotNull())
    return dedupe_lines(flagged)


def feature_columns(name: Column, features: Column) -> tuple[Column, Column]:
    """(features, no_default_features) expressions for a package name and its features map.

    Overrides win; otherwise the map keys containing a self-contained marker, joined by
    ',' in stored key order, or '' when none match.
    """
    keys = F.map_keys(features)
    wanted = F.filter(keys, lambda k: k.contains(SELF_CONTAINED_FEATURE_MARKERS[0]) | k.contains(SELF_CONTAINED_FEATURE_MARKERS[1]))
    derived = F.coalesce(F.array_join(wanted, ","), F.lit(""))
    chosen = None
    no_default = None
    for package, (feat, no_def) in FEATURE_OVERRIDES.items():
        cond = name == F.lit(package)
        chosen = F.when(cond, F.lit(feat)) if chosen is None else chosen.when(cond, F.lit(feat))
        no_default = F.when(cond, F.lit(no_def)) if no_default is None else no_default.when(cond, F.lit(no_def))
    return chosen.otherwise(derived), no_default.otherwise(F.lit(False))


def build_features(latest_with_features: DataFrame) -> DataFrame:
    """Features and default-feature switch for each (name, vers, features) row."""
    features, no_default = feature_columns(F.col("name"), F.col("features"))
    return latest_with_features.select(
        "name", "vers", features.alias("features"), no_default.alias("no_default_features")
    )


def line_features(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """Features map of the earliest line of each wanted (name, vers) that is not yanked.

    ``wanted`` must be small (it is broadcast): the planner passes its picks, at most
    the build budget.
    """
    keys = F.broadcast(wanted.select("name", "vers").distinct())
    lines = index.where("not yanked").select("name", "vers", "seq", "features").join(keys, ["name", "vers"], "left_semi")
    return lines.groupBy("name", "vers").agg(F.min_by("features", "seq").alias("features"))


def index_first_lines(index: DataFrame) -> DataFrame:
    """Distinct (name, vers) with the yank flag of the pair's smallest-seq line."""
    return index.groupBy("name", "vers").agg(F.min_by("yanked", "seq").alias("yanked"))


def resolve_versions(requests: DataFrame, stable: DataFrame, latest: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Resolve (crate, version) requests against the index.

    A NULL version takes the latest stable version; a pin must equal a stable line's
    version exactly (partial, prerelease, yanked and unknown pins drop out with no
    fallback). ``keep`` carries extra columns from the resolved line, for a pin the one
    with the smallest seq. Output: the request columns plus ``vers`` (and ``keep``).
    Request columns other than crate and version pass through unchanged.
    """
    extra = list(keep or [])
    if extra:
        pinned_lines = stable.groupBy("name", "vers").agg(F.min_by(F.struct(*extra), "seq").alias("line"))
    else:
        pinned_lines = stable.select("name", "vers").distinct()
    pinned_reqs = requests.filter(F.col("version").isNotNull())
    pinned = pinned_reqs.join(
        pinned_lines,
        (pinned_reqs.crate == pinned_lines.name) & (pinned_reqs.version == pinned_lines.vers),
        "inner",
    ).select(*[pinned_reqs[c] for c in requests.columns], pinned_lines.vers, *[F.col(f"line.{c}") for c in extra])
    latest_reqs = requests.filter(F.col("version").isNull())
    latest_sel = latest.select(F.col("name"), F.col("vers"), *extra)
    floating = latest_reqs.join(latest_sel, latest_reqs.crate == latest_sel.name, "inner").select(
        *[latest_reqs[c] for c in requests.columns], latest_sel.vers, *[latest_sel[c] for c in extra]
    )
    return pinned.unionByName(floating)

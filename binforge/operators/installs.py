"""Installer operators: clean requests, label outcomes, and find the archive that serves each.

A request names a package, optionally pinned as ``name@version``, and a target (or the
host's triple). The installer tries the archive under the current release tag, then
under the legacy tag, then a source build when fallback is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binforge.functions.text import parse_document
from binforge.operators.releases import archive_name, current_tag, legacy_tag

NOT_FOUND_MARKER = "The requested URL returned error: 404"
DEFAULT_BASE_URL = "https://downloads.example.test/releases/download"


def normalize_requests(requests: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(request_id, crate, version, target, error) from raw requests.

    The spec splits at its first ``@`` ('' for ``a@``, NULL without ``@``); an override
    replaces the version. Without an explicit target the host triple is canonicalised:
    cut at ``-`` into at most four parts, fewer than three is an error, and a third part
    of exactly ``linux`` makes the vendor ``unknown``. ``keep`` passes other request
    columns through, so later steps need no join back to the requests.
    """
    spec = F.col("spec")
    at = F.instr(spec, "@")
    crate = F.substring_index(spec, "@", 1)
    version = F.when(at > 0, F.expr("substring(spec, instr(spec, '@') + 1)"))
    version = F.coalesce(F.col("version_override"), version)
    parts = F.split(F.col("host_triple"), "-", 4)
    vendor_fixed = F.when(
        F.get(parts, 2) == F.lit("linux"),
        F.array_insert(F.slice(parts, 1, 1), 2, F.lit("unknown")),
    )
    fixed_parts = F.when(
        F.get(parts, 2) == F.lit("linux"),
        F.concat(vendor_fixed, F.slice(parts, 3, 2)),
    ).otherwise(parts)
    host_valid = F.size(parts) >= 3
    host_target = F.when(host_valid, F.array_join(fixed_parts, "-"))
    given = F.col("target").isNotNull()
    target = F.when(given, F.col("target")).otherwise(host_target)
    error = F.when(~given & ~F.coalesce(host_valid, F.lit(False)), F.lit("invalid host triple"))
    return requests.select(
        "request_id", crate.alias("crate"), version.alias("version"), target.alias("target"), error.alias("error"),
        *(keep or []),
    )


def is_not_found(error: Column) -> Column:
    return F.coalesce(error.contains(NOT_FOUND_MARKER), F.lit(False))


def outcome_status(primary: Column, legacy: Column, fallback: Column, source_ok: Column) -> Column:
    """The status string the client reports for one attempt."""
    return (
        F.when(primary.isNull(), F.lit("installed-from-tarball"))
        .when(~is_not_found(primary), F.lit("other-error"))
        .when(legacy.isNull(), F.lit("installed-from-tarball"))
        .when(~is_not_found(legacy), F.lit("other-error"))
        .when(~F.coalesce(fallback, F.lit(False)), F.lit("no-fallback"))
        .when(F.coalesce(source_ok, F.lit(False)), F.lit("built-from-source"))
        .otherwise(F.lit("cargo-install-failed"))
    )


def classify_outcomes(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id",
        outcome_status(F.col("primary_error"), F.col("legacy_error"), F.col("fallback"), F.col("source_build_ok")).alias("status"),
    )


def outcome_by_target(requests: DataFrame) -> DataFrame:
    """Requests and fallback-enabled requests per (canonical target, status).

    Target and status are both computed from the request row itself, so this is one
    projection and one partially aggregated grouping: no join of requests with requests.
    """
    normalized = normalize_requests(
        requests.withColumn(
            "status",
            outcome_status(F.col("primary_error"), F.col("legacy_error"), F.col("fallback"), F.col("source_build_ok")),
        ),
        keep=["status", "fallback"],
    )
    return normalized.groupBy("target", "status").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("fallback")).alias("with_fallback")
    )


def resolve_artifacts(
    normalized: DataFrame, latest: DataFrame, assets: DataFrame, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Which archive would serve each request, or what the installer would do instead.

    ``normalized`` is :func:`normalize_requests` output that kept ``fallback``.
    ``latest`` supplies (name, vers) for unpinned requests. Actions: ``current`` and
    ``legacy`` (with the download URL), ``source`` when fallback is allowed, else
    ``unavailable`` with the reason.

    Many requests share one (package, version, target), a hot package above all, so the
    version lookup and both archive lookups run once per distinct key; the requests meet
    the result in a single join on that key (compared NULL-safely).
    """
    keys = normalized.select("crate", "version", "target").distinct()
    latest_sel = latest.select(F.col("name").alias("crate"), F.col("vers").alias("_latest"))
    resolved = keys.join(latest_sel, "crate", "left").withColumn(
        "_resolved", F.coalesce(F.col("version"), F.col("_latest"))
    )
    c, v, t = F.col("crate"), F.col("_resolved"), F.col("target")
    keyed = (
        resolved.withColumn("_archive", archive_name(c, v, t))
        .withColumn("_cur", current_tag(c, v))
        .withColumn("_leg", legacy_tag(c, v, t))
    )
    cur = assets.select(F.col("tag").alias("_cur"), F.col("asset").alias("_archive"), F.lit(True).alias("_has_cur"))
    leg = assets.select(F.col("tag").alias("_leg"), F.col("asset").alias("_archive"), F.lit(True).alias("_has_leg"))
    found = keyed.join(cur, ["_cur", "_archive"], "left").join(leg, ["_leg", "_archive"], "left").select(
        F.col("crate").alias("_k_crate"), F.col("version").alias("_k_version"), F.col("target").alias("_k_target"),
        "_resolved", "_cur", "_leg", "_archive",
        F.coalesce("_has_cur", F.lit(False)).alias("_has_cur"), F.coalesce("_has_leg", F.lit(False)).alias("_has_leg"),
    )
    cond = (
        normalized.crate.eqNullSafe(found._k_crate)
        & normalized.version.eqNullSafe(found._k_version)
        & normalized.target.eqNullSafe(found._k_target)
    )
    flagged = normalized.join(found, cond, "left")
    has_error = F.col("error").isNotNull()
    no_version = F.col("_resolved").isNull()
    action = (
        F.when(has_error | no_version, F.lit("unavailable"))
        .when(F.col("_has_cur"), F.lit("current"))
        .when(F.col("_has_leg"), F.lit("legacy"))
        .when(F.col("fallback"), F.lit("source"))
        .otherwise(F.lit("unavailable"))
    )
    url = (
        F.when(has_error | no_version, F.lit(None))
        .when(F.col("_has_cur"), F.concat_ws("/", F.lit(base_url), F.col("_cur"), F.col("_archive")))
        .when(F.col("_has_leg"), F.concat_ws("/", F.lit(base_url), F.col("_leg"), F.col("_archive")))
    )
    error = (
        F.when(has_error, F.col("error"))
        .when(no_version, F.lit("no latest version"))
        .when(F.col("_has_cur") | F.col("_has_leg"), F.lit(None))
        .when(F.col("fallback"), F.lit(None))
        .otherwise(F.lit("not found"))
    )
    version = F.when(has_error, F.col("version")).otherwise(F.col("_resolved"))
    return flagged.select(
        "request_id", "crate", version.alias("version"), "target", action.alias("action"),
        url.cast("string").alias("url"), error.cast("string").alias("error"),
    )


def declared_latest(metadata: DataFrame) -> DataFrame:
    """Each package's declared latest stable version from its registry metadata document.

    The document must be JSON with a string at ``crate.max_stable_version``; a document
    that does not parse, lacks the key or holds another type gives an error row instead.
    Parsing happens in the JVM as a variant, one row at a time, with no Python.
    """
    doc = parse_document(F.col("body"))
    value = F.try_variant_get(doc, "$.crate.max_stable_version", "variant")
    kind = F.schema_of_variant(value)
    error = (
        F.when(doc.isNull(), F.lit("invalid JSON"))
        .when(value.isNull(), F.lit("missing crate.max_stable_version"))
        .when(kind != F.lit("STRING"), F.concat(F.lit("crate.max_stable_version is not a string: "), kind))
    )
    version = F.when(error.isNull(), F.try_variant_get(doc, "$.crate.max_stable_version", "string"))
    return metadata.select(F.col("package").alias("crate"), version.alias("declared_latest"), error.alias("error"))


def installed_binaries(manifests: DataFrame) -> DataFrame:
    """Binaries each finished build installed, from its install manifest.

    A manifest maps install keys (``"{package} {version} ({source})"``) to the binaries
    installed; only keys that start with the build's package name and a space belong to
    it. Builds that installed nothing yield one row with a NULL binary and ``no_binaries``
    true, which marks a broken build.
    """
    installs = F.from_json(F.col("manifest"), "struct<installs: map<string, struct<bins: array<string>>>>").installs
    mine = F.map_filter(installs, lambda k, v: k.startswith(F.concat(F.col("package"), F.lit(" "))))
    bins = F.flatten(F.transform(F.map_values(mine), lambda v: F.coalesce(v.bins, F.array().cast("array<string>"))))
    listed = manifests.select(
        F.col("package").alias("crate"), "version", "target", F.coalesce(bins, F.array().cast("array<string>")).alias("bins")
    )
    return listed.select(
        "crate", "version", "target", F.explode_outer("bins").alias("binary"), (F.size("bins") == 0).alias("no_binaries")
    )

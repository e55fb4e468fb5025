from __future__ import annotations

import pytest

from binforge.operators import installs as ops
from binforge.operators import releases as rops
from tests.rows import collect_set, frame

NF = "curl: (22) The requested URL returned error: 404"


def _requests(spark, rows):
    """rows: (id, spec, override, target, host)."""
    return frame(spark, "install_requests", rows, ["request_id", "spec", "version_override", "target", "host_triple"])


def test_normalize_requests(spark):
    rows = [
        (1, "foo", "3.14.15", None, "x86_64-unknown-linux-gnu"),
        (2, "foo", None, None, "x86_64-unknown-linux-gnu"),
        (3, "foo@0.2.7", None, "aarch64-apple-darwin", "x"),
        (4, "a@", None, None, "x86_64-alpine-linux-musl"),
        (5, "a@1.0.0@extra", None, None, "aarch64-linux"),
        (6, "b", None, None, "armv7-foo-linux-gnu-eabi-hf"),
        (7, "c", None, None, "x86_64-pc-windows-msvc"),
    ]
    got = collect_set(ops.normalize_requests(_requests(spark, rows)))
    assert got == {
        (1, "foo", "3.14.15", "x86_64-unknown-linux-gnu", None),
        (2, "foo", None, "x86_64-unknown-linux-gnu", None),
        (3, "foo", "0.2.7", "aarch64-apple-darwin", None),
        (4, "a", "", "x86_64-unknown-linux-musl", None),
        (5, "a", "1.0.0@extra", None, "invalid host triple"),
        (6, "b", None, "armv7-unknown-linux-gnu-eabi-hf", None),
        (7, "c", None, "x86_64-pc-windows-msvc", None),
    }


@pytest.mark.parametrize(
    "primary, legacy, fallback, source_ok, status",
    [
        (None, None, False, None, "installed-from-tarball"),
        (NF, None, False, None, "installed-from-tarball"),
        (NF, NF, False, None, "no-fallback"),
        (NF, NF, True, True, "built-from-source"),
        (NF, NF, True, False, "cargo-install-failed"),
        (NF, NF, True, None, "cargo-install-failed"),
        ("timeout", None, True, None, "other-error"),
        (NF, "the requested url returned error: 404", True, True, "other-error"),
    ],
)
def test_outcome_status(spark, primary, legacy, fallback, source_ok, status):
    df = frame(spark, "install_requests", [(1, primary, legacy, fallback, source_ok)],
               ["request_id", "primary_error", "legacy_error", "fallback", "source_build_ok"])
    assert ops.classify_outcomes(df).collect()[0].status == status


def test_artifact_resolution_tries_current_then_legacy_then_source(spark):
    t = "x86_64-unknown-linux-gnu"
    assets = rops.asset_keys(
        frame(spark, "release_assets", [
            ("cargo-update-18.0.0", [(f"cargo-update-18.0.0-{t}.tar.gz", 1, None)]),
            (f"old-1.0.0-{t}", [(f"old-1.0.0-{t}.tar.gz", 1, None)]),
        ])
    )
    normalized = spark.createDataFrame(
        [(1, "cargo-update", "18.0.0", t, None, False), (2, "old", "1.0.0", t, None, False),
         (3, "nonexisting_crate_12345", "99", "unknown", None, True), (4, "nope", "1.0.0", t, None, False),
         (5, "latest-less", None, t, None, True), (6, "x", None, None, "invalid host triple", True)],
        "request_id bigint, crate string, version string, target string, error string, fallback boolean",
    )
    latest = spark.createDataFrame([], "name string, vers string")
    got = {r.request_id: (r.action, r.url, r.error) for r in ops.resolve_artifacts(normalized, latest, assets, "https://dl").collect()}
    assert got[1] == ("current", f"https://dl/cargo-update-18.0.0/cargo-update-18.0.0-{t}.tar.gz", None)
    assert got[2] == ("legacy", f"https://dl/old-1.0.0-{t}/old-1.0.0-{t}.tar.gz", None)
    assert got[3] == ("source", None, None)
    assert got[4] == ("unavailable", None, "not found")
    assert got[5] == ("unavailable", None, "no latest version")
    assert got[6] == ("unavailable", None, "invalid host triple")


def test_declared_latest_reports_bad_documents(spark):
    docs = spark.createDataFrame(
        [("a", '{"crate": {"max_stable_version": "1.2.3"}}'), ("b", '{"crate": '), ("c", '{"errors": []}'),
         ("d", '{"crate": {"max_stable_version": 7}}'), ("e", '{"crate": {"max_stable_version": null}}')],
        "package string, body string",
    )
    got = {r.crate: (r.declared_latest, r.error) for r in ops.declared_latest(docs).collect()}
    assert got["a"] == ("1.2.3", None)
    assert got["b"] == (None, "invalid JSON")
    assert got["c"] == (None, "missing crate.max_stable_version")
    assert got["d"][0] is None and got["d"][1].startswith("crate.max_stable_version is not a string")
    assert got["e"][0] is None and got["e"][1] is not None


def test_installed_binaries_keeps_only_the_package_keys(spark):
    manifest = '{"installs": {"tool 1.0.0 (registry)": {"bins": ["tool", "tool-helper"]}, "toolkit 2.0.0 (registry)": {"bins": ["other"]}}}'
    empty = '{"installs": {"lib 1.0.0 (registry)": {"bins": []}}}'
    df = spark.createDataFrame([("tool", "1.0.0", "t", manifest), ("lib", "1.0.0", "t", empty)], "package string, version string, target string, manifest string")
    got = collect_set(ops.installed_binaries(df), "crate", "binary", "no_binaries")
    assert got == {("tool", "tool", False), ("tool", "tool-helper", False), ("lib", None, True)}

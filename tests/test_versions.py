from __future__ import annotations

import pytest

from binforge.operators import versions as ops
from tests.rows import collect_set, frame


def _index(spark, rows):
    """rows: (name, vers, yanked, seq)."""
    return frame(spark, "version_index", [(n, v, y, s) for n, v, y, s in rows], ["name", "vers", "yanked", "seq"])


def test_latest_orders_numerically_and_ignores_metadata(spark):
    idx = _index(
        spark,
        [
            ("a", "1.9.0", False, 0), ("a", "1.10.0", False, 1), ("a", "2.0.0-rc.1", False, 2),
            ("b", "1.2.0+a", False, 0), ("b", "1.2.0+b", False, 1),
            ("c", "1.0.0+x-y", False, 0),
            ("d", "1.0.0", True, 0), ("d", "2.0.0", True, 1),
            ("e", "1.2", False, 0), ("e", "v1.0.0", False, 1), ("e", "0.1.0", False, 2),
            ("f", "3.0.0", False, 0), ("f", "1.0.0", False, 1),
            ("F", "9.0.0", False, 0),
            ("", "5.0.0", False, 0),
            ("g", "1.0.0", False, 0), ("g", "1.0.0", False, 0),
        ],
    )
    latest = collect_set(ops.latest_versions(ops.stable_versions(idx)))
    assert latest == {
        ("a", "1.10.0", 1), ("b", "1.2.0+a", 0), ("c", "1.0.0+x-y", 0), ("e", "0.1.0", 2),
        ("f", "3.0.0", 0), ("F", "9.0.0", 0), ("g", "1.0.0", 0),
    }


def test_stable_versions_dedupes_copies_and_parses_parts(spark):
    idx = _index(spark, [("g", "1.20.300", False, 4), ("g", "1.20.300", False, 4), ("g", "1.0.0-pre", False, 5)])
    rows = ops.stable_versions(idx).collect()
    assert [(r.name, r.vers, r.seq, r.major, r.minor, r.patch) for r in rows] == [("g", "1.20.300", 4, 1, 20, 300)]


def test_malformed_lines_are_quarantined_with_a_reason(spark):
    idx = _index(
        spark,
        [("", "1.0.0", False, 0), ("a", "1.2", False, 1), ("a", "v1.0.0", False, 2), ("a", "1.0.0-rc.1", True, 3),
         ("a", "1.0.0\n", False, 4), ("a", "1.0.0", False, 5)],
    )
    got = collect_set(ops.malformed_index_lines(idx))
    assert got == {("", 0, "1.0.0", "empty name"), ("a", 1, "1.2", "bad version"), ("a", 2, "v1.0.0", "bad version"),
                   ("a", 4, "1.0.0\n", "bad version")}


@pytest.mark.parametrize(
    "requested, expected",
    [("1.0.0", {("p", "1.0.0", "1.0.0")}), ("1.1.0", set()), ("2.0.0-rc.1", set()), ("1.0", set()), ("9.9.9", set()),
     (None, {("p", None, "1.0.0")})],
)
def test_pins_resolve_exactly_with_no_fallback(spark, requested, expected):
    idx = _index(spark, [("p", "1.0.0", False, 0), ("p", "1.1.0", True, 1), ("p", "2.0.0-rc.1", False, 2)])
    stable = ops.stable_versions(idx)
    reqs = spark.createDataFrame([("p", requested), ("unknown", None), (None, None), ("", None)], "crate string, version string")
    got = collect_set(ops.resolve_versions(reqs, stable, ops.latest_versions(stable)))
    assert got == expected


def test_build_features_overrides_and_key_order(spark):
    df = spark.createDataFrame(
        [("x", "1.0.0", {"z-vendored": [], "a": [], "bundled": ["q"]}), ("y", "1.0.0", {"a": []}),
         ("gitoxide", "1.0.0", {"vendored": []}), ("sccache", "1.0.0", {})],
        "name string, vers string, features map<string,array<string>>",
    )
    got = collect_set(ops.build_features(df))
    assert got == {("x", "1.0.0", "z-vendored,bundled", False), ("y", "1.0.0", "", False),
                   ("gitoxide", "1.0.0", "max-pure", True), ("sccache", "1.0.0", "vendored-openssl", False)}

from __future__ import annotations

from binforge.operators import registry as ops
from tests.rows import collect_set, frame


def _dump(spark, rows):
    """rows: (id, name, downloads or None, default version row or None)."""
    crates = frame(spark, "crates", [(i, n) for i, n, _, _ in rows], ["id", "name"])
    downloads = frame(spark, "crate_downloads", [(i, d) for i, _, d, _ in rows if d is not None], ["crate_id", "downloads"])
    versions, defaults = [], []
    for i, _, _, v in rows:
        if v is None:
            continue
        vid = i * 10
        versions.append((vid, i, v[0], v[1], v[2]))
        defaults.append((i, vid))
        # an older live version with binaries that must not rescue a yanked default
        versions.append((vid + 1, i, "0.0.1", "f", "{old}"))
    return (
        crates,
        frame(spark, "crate_versions", versions, ["id", "crate_id", "num", "yanked", "bin_names"]),
        frame(spark, "default_versions", defaults, ["crate_id", "version_id"]),
        downloads,
    )


def test_popularity_threshold_is_strict_and_nulls_fail(spark):
    c, v, d, dl = _dump(
        spark,
        [
            (1, "at-threshold", 200000, ("1.0.0", "f", "{a}")),
            (2, "above", 200001, ("1.0.0", "f", "{a}")),
            (3, "null-bins", 900000, ("1.0.0", "f", None)),
            (4, "yanked-default", 900000, ("1.0.0", "t", "{a}")),
            (5, "no-bins", 900000, ("1.0.0", "f", "{}")),
            (6, "no-downloads-row", None, ("1.0.0", "f", "{a}")),
            (7, "no-default", 900000, None),
            (8, " Spaced Name ", 300000, ("2.0.0", "f", '{"x y"}')),
        ],
    )
    got = collect_set(ops.popular_packages(c, v, d, dl))
    assert got == {("above",), (" Spaced Name ",)}
    raised = collect_set(ops.popular_packages(c, v, d, dl, minimum_downloads=250000))
    assert raised <= got


def test_top_downloaded_keeps_ties_at_the_cut(spark):
    rows = [(i, f"p{i}", 100 - (i // 2), ("1.0.0", "f", "{b}")) for i in range(1, 9)]
    c, v, d, dl = _dump(spark, rows)
    cands = ops.ships_live_binaries(ops.join_registry(c, v, d, dl))
    top = ops.top_downloaded(cands, k=3).collect()
    # downloads: p1 100, p2 99, p3 99, p4 98, p5 98, ...: ranks 1, 2, 2, 4, 4
    assert sorted((r["rank"], r["crate"]) for r in top) == [(1, "p1"), (2, "p2"), (2, "p3")]
    assert len(ops.top_downloaded(cands, k=4).collect()) == 5


def test_binary_names_parse_quotes_and_escapes(spark):
    c, v, d, _ = _dump(
        spark,
        [
            (1, "a", 1, ("1.0.0", "f", '{plain,"two words","with,comma","q\\"uote","back\\\\slash"}')),
            (2, "b", 1, ("1.0.0", "t", "{}")),
            (3, "c", 1, ("1.0.0", "f", None)),
            (4, "d", 1, ("1.0.0", "f", "{x,x}")),
        ],
    )
    got = collect_set(ops.binary_names(ops.join_registry(c, v, d)))
    assert got == {
        ("a", "plain", "f"),
        ("a", "two words", "f"),
        ("a", "with,comma", "f"),
        ("a", 'q"uote', "f"),
        ("a", "back\\slash", "f"),
        ("d", "x", "f"),
    }

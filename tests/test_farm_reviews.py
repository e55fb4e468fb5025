"""Waiting times, archive use and audits, on small rows with answers worked out by hand."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone

from binforge.operators import audits
from binforge.operators.versions import latest_versions, stable_versions
from binforge.plans.backlog import build_backlog
from tests.rows import collect_set, frame

MAC, WIN = "aarch64-apple-darwin", "x86_64-pc-windows-msvc"


def at(second: int, micro: int = 0) -> datetime:
    return datetime(2026, 11, 2, 0, 0, second, micro, tzinfo=timezone.utc)


def naive(second: int, micro: int = 0) -> datetime:
    return at(second, micro).astimezone().replace(tzinfo=None)


def stable(spark):
    rows = [("a", "1.0.0", False, 0), ("a", "2.0.0", False, 1), ("a", "3.0.0", True, 2), ("a-b", "1.0.0+x", False, 0)]
    return stable_versions(frame(spark, "version_index", rows, ["name", "vers", "yanked", "seq"]))


def events(spark, rows):
    return frame(spark, "install_events", rows, ["ts", "crate", "version", "target", "status"])


def test_latest_version_mismatch_reads_whole_documents(spark):
    def document(version):
        return json.dumps({"crate": {"max_stable_version": version}})

    index = [(name, "1.0.0", False, 0) for name in ("same", "older", "cut", "null", "number", "trailing", "alone")]
    latest = latest_versions(stable_versions(frame(spark, "version_index", index, ["name", "vers", "yanked", "seq"])))
    documents = frame(spark, "registry_documents", [
        ("same", document("1.0.0") + " \n"), ("older", document("0.9.0")), ("cut", document("1.0.0")[:-1]), ("null", document(None)),
        ("number", document(1)), ("trailing", document("1.0.0") + "}"), ("new", document("1.0.0+b")), ("neither", "[]"),
    ])
    assets = frame(spark, "release_assets", [
        ("older-0.9.0", [(f"older-0.9.0-{t}.tar.gz", 1, at(0)) for t in (MAC, WIN, WIN, "riscv")]),
        ("older-1.0.0", [(f"older-1.0.0-{MAC}.tar.gz", 1, at(0)), (f"older-0.9.0-{WIN}.tar.gz", 1, at(0))]),
    ])
    assert collect_set(audits.latest_version_mismatch(documents, latest, assets)) == {
        ("older", "0.9.0", "1.0.0", "ok", 2, 1), ("cut", None, "1.0.0", "bad", 0, 0), ("null", None, "1.0.0", "bad", 0, 0),
        ("number", None, "1.0.0", "bad", 0, 0), ("trailing", None, "1.0.0", "bad", 0, 0), ("alone", None, "1.0.0", "missing", 0, 0),
        ("new", "1.0.0+b", None, "ok", 0, 0),
    }


def test_installed_binary_audit_names_the_first_finding(spark):
    def manifest(**bins):
        return json.dumps({"installs": {name.replace("_", " "): {"bins": names} for name, names in bins.items()}})

    builds = [
        ("p", "1", MAC, manifest(p_1=["x", "y"], other_1=["z"])),
        ("p", "1", WIN, manifest(p_1=["x.exe", "y.exe.exe"])),
        ("p", "2", MAC, manifest(p_2=["x"])),
        ("p", "3", MAC, manifest(p_3=["x"])),
        ("p", "4", MAC, manifest(pp_4=["x"])),
        ("p", "5", MAC, manifest(p_5=["x", None])),
        ("p", "6", MAC, manifest(p_6=None)),
        ("p", "7", MAC, "{}"),
        ("p", "8", MAC, manifest(p_8=["x"])[:-1]),
        ("p", "9", MAC, '{"installs": []}'),
        ("p", "10", MAC, manifest(p_10=[])),
    ]
    versions = [(1, "1", "{x,y}"), (1, "2", None), (2, "3", "{x}"), (1, "10", "{x}")]
    got = audits.installed_binary_audit(
        frame(spark, "install_manifests", builds), frame(spark, "crates", [(1, "p"), (2, "q")], ["id", "name"]),
        frame(spark, "crate_versions", versions, ["crate_id", "num", "bin_names"]),
    )
    found = {(r.version, r.target): (r.finding, r.missing, r.extra) for r in got.collect()}
    assert found == {
        ("1", WIN): ("different", ["y"], ["y.exe"]),
        ("2", MAC): ("unknown version", None, None), ("3", MAC): ("unknown version", None, None),
        ("4", MAC): ("no binaries", None, None), ("10", MAC): ("no binaries", None, None),
        **{(v, MAC): ("bad manifest", None, None) for v in ("5", "6", "7", "8", "9")},
    }


def test_curated_list_review_gives_the_last_test_reached(spark):
    names = ["popular", "unlisted", "undefaulted", "uncounted", "library", "yanked", "small", "twice", "twice"]
    bins = {"library": "{}"}
    versions = [(i, i, "t" if name == "yanked" else "f", bins.get(name, "{x}")) for i, name in enumerate(names)]
    downloads = [(i, 200_000 if name == "small" or i == 7 else 200_001) for i, name in enumerate(names) if name != "uncounted"]
    listed = [" popular\t", "popular", "# unlisted", "", "undefaulted", "uncounted", "library", "yanked", "small\r", "Popular", "twice"]
    got = audits.curated_list_review(
        frame(spark, "curated_list", list(enumerate(listed))), frame(spark, "crates", list(enumerate(names)), ["id", "name"]),
        frame(spark, "crate_versions", versions, ["id", "crate_id", "yanked", "bin_names"]),
        frame(spark, "default_versions", [(i, i) for i, name in enumerate(names) if name != "undefaulted"]),
        frame(spark, "crate_downloads", downloads),
    )
    assert sorted(map(tuple, got.collect())) == [
        ("Popular", "unknown"), ("library", "no binaries"), ("small", "few downloads"), ("uncounted", "incomplete"),
        ("undefaulted", "incomplete"), ("unlisted", "not listed"), ("yanked", "yanked"),
    ]


def test_build_backlog_goes_from_raw_reports_and_runs_to_owed_builds(spark, out_dir):
    def table(name, rows, columns=None):
        frame(spark, name, rows, columns).write.mode("append").parquet(os.path.join(out_dir, "tables", f"{name}.parquet"))

    def report(second, query):
        return at(second).replace(month=12, day=1, hour=0) - timedelta(hours=1), query

    table("install_reports", [
        report(1, f"crate=tool&target={MAC}&status=not-found"), report(2, f"crate=tool&version=1.0.0&target={MAC}&status=start"),
        report(3, f"crate=tool&version=0.9.0&target={MAC}"), report(4, f"crate=tool&version=9.9.9&target={MAC}"),
        report(5, f"crate=flaky&target={WIN}&status=not-found"), report(6, f"crate=flaky&target={MAC}"),
        (at(7), f"crate=old&target={MAC}"),
    ])
    jobs = [f"build-popular-package-flaky-1.0.0-{WIN}-", f"build-popular-package-tool-1.0.0-{MAC}-"]
    runs = [(run, 1, "failure", "2026-11-30T10:00:00Z", "completed", "u") for run in range(3)]
    table("workflow_runs", runs)
    table("build_logs", [(run, 1, jobs[0], "s", "m") for run in range(3)] + [(0, 2, jobs[1], "s", "m")])
    table("failure_ledger", [(WIN, "26-11-29", "flaky"), (WIN, "26-11-29", " flaky\t")])
    names = ["tool", "flaky", "old", "hit"]
    table("crates", [(i, n) for i, n in enumerate(names)], ["id", "name"])
    table("crate_versions", [(i, i, "1.0.0", "f", "{x}") for i in range(4)], ["id", "crate_id", "num", "yanked", "bin_names"])
    table("default_versions", [(i, i) for i in range(4)])
    table("crate_downloads", [(i, 200_001 if n == "hit" else 5) for i, n in enumerate(names)])
    features = {"vendored-tls": [], "plain": []}
    table("version_index", [(n, "1.0.0", False, 1, features) for n in names] + [("tool", "0.9.0", False, 0, {})],
          ["name", "vers", "yanked", "seq", "features"])
    table("release_assets", [("tool-0.9.0", [(f"tool-0.9.0-{MAC}.tar.gz", 1, at(0))])])

    def owed():
        got = build_backlog(
            spark, os.path.join(out_dir, "tables"), targets=[MAC, WIN], out_dir=out_dir, ledger_dir=os.path.join(out_dir, "ledger")
        )
        return sorted(map(tuple, got.collect()))

    rest = ("vendored-tls", False)
    expected = [
        (MAC, "flaky", "1.0.0", False, True, False, *rest, "macos-latest"),
        (MAC, "hit", "1.0.0", False, False, True, *rest, "macos-latest"),
        (MAC, "tool", "1.0.0", True, True, False, *rest, "macos-latest"),
        (WIN, "hit", "1.0.0", False, False, True, *rest, "windows-latest"),
    ]
    assert owed() == expected
    assert owed() == expected
    table("build_logs", [(0, 3, "build-popular-package-hit-1.0.0-" + MAC + "-", "s", "m")])
    assert owed() == expected

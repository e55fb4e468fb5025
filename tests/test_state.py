"""Saved tables and repeated runs: nothing is lost, and nothing is stored twice."""

from __future__ import annotations

import json
import os
import shutil
import subprocess
import sys

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from binforge.__main__ import parameter
from binforge.plans import backlog, installs, ledger, listings, releases
from binforge.sources.ledger import append_ledger_rows
from binforge.sources.materialize import materialize
from binforge.sources.tables import read_table
from binforge.streaming.jobs import current_state, upsert_into
from tests.rows import frame


def test_files_that_arrive_later_are_read(spark, out_dir):
    path = os.path.join(out_dir, "crate_downloads.parquet")
    rows = frame(spark, "crate_downloads", [(1, 2)])
    rows.write.parquet(path)
    assert read_table(spark, out_dir, "crate_downloads").count() == 1
    rows.write.mode("append").parquet(path)
    assert read_table(spark, out_dir, "crate_downloads").count() == 2


def test_a_half_published_result_is_built_again(spark, out_dir):
    path = os.path.join(out_dir, "saved")
    build = lambda: spark.range(100).repartition(4)
    assert materialize(spark, path, build).count() == 100
    # As a lost job leaves it: some files and no marker.
    partial = os.path.join(out_dir, "partial")
    os.makedirs(partial)
    part = next(name for name in os.listdir(path) if name.startswith("part-"))
    shutil.copy(os.path.join(path, part), partial)
    assert materialize(spark, partial, build).count() == 100


def test_replaying_an_epoch_with_a_snapshot_gives_the_same_state(spark, out_dir):
    apply = upsert_into(out_dir, ["k"], snapshot_every=2)
    batches = [spark.createDataFrame([(n % 3, n)], "k int, v int") for n in range(6)]
    for epoch, batch in enumerate(batches):
        apply(batch, epoch)
        apply(batch, epoch)
    assert {tuple(row) for row in current_state(spark, out_dir, ["k"]).collect()} == {(0, 3), (1, 4), (2, 5)}


def test_failures_are_recorded_once(spark, sf0001, out_dir):
    path = os.path.join(out_dir, "ledger")
    first = sorted(map(tuple, ledger.append_failures(spark, sf0001, path).collect()))
    stored = spark.read.parquet(path).count()
    assert first and sorted(map(tuple, ledger.append_failures(spark, sf0001, path).collect())) == first
    assert spark.read.parquet(path).count() == stored == len(first)


def test_recording_failures_reads_only_their_days(spark, out_dir):
    path = os.path.join(out_dir, "ledger")
    failures = lambda *rows: spark.createDataFrame(rows, "run_id bigint, job string, target string, day string, line string")
    old = [(n, "j", "t", f"26-10-{n:02d}", "a") for n in range(1, 20)]
    assert append_ledger_rows(spark, failures(*old), path).count() == 19
    batch = [(19, "j", "t", "26-10-19", "a"), (20, "j", "t", "26-10-19", "a"), (21, "j", "u", None, "b")]
    for _ in range(2):
        added = append_ledger_rows(spark, failures(*batch), path)
        assert sorted(map(tuple, added.collect()), key=str) == [("t", "26-10-19", "a"), ("t", "26-10-19", "a"), ("u", None, "b")]
    assert spark.read.parquet(path).count() == 21
    # A damaged file of another day goes unnoticed, as nothing opens it.
    folder = os.path.join(path, "target=t", "day=26-10-01")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            with open(os.path.join(folder, name), "wb") as handle:
                handle.write(b"made-up damage for this test")
    assert append_ledger_rows(spark, failures(*batch), path).count() == 3
    assert append_ledger_rows(spark, failures(), path).count() == 0


def test_queues_are_shuffled_anew_unless_seeded(spark, sf0001):
    order = lambda seed=None: [tuple(r) for r in backlog.build_queues(spark, sf0001, seed=seed).orderBy("queue", "target", "pos").collect()]
    assert order(7) == order(7)
    assert order() != order()


@pytest.mark.parametrize("seed", [1, 2])
def test_next_builds_follow_their_rules(spark, sf001, out_dir, seed):
    targets = ["aarch64-apple-darwin", "x86_64-unknown-linux-gnu"]
    picks = backlog.next_builds(spark, sf001, budget=15, seed=seed, targets=targets, dedupe=True, out_dir=out_dir).collect()
    assert len(picks) == 15 and {row.target for row in picks} <= set(targets)
    archives = {(r.tag, a.name) for r in read_table(spark, sf001, "release_assets").collect() for a in r.assets}
    excluded = {(r.target, r.crate) for r in ledger.excluded_packages(spark, sf001).collect()}
    stable = {(r.name, r.vers) for r in read_table(spark, sf001, "version_index").filter("not yanked").collect()}
    for row in picks:
        tag = f"{row.crate}-{row.version}"
        assert (tag, f"{tag}-{row.target}.tar.gz") not in archives
        assert (row.target, row.crate) not in excluded and (row.crate, row.version) in stable
    with pytest.raises(ValueError):
        backlog.next_builds(spark, sf001, targets=["pdp-11"])


def test_requests_that_fail_keep_their_own_version(spark, sf0001):
    requests = {r.request_id: r for r in read_table(spark, sf0001, "install_requests").collect()}
    for row in installs.install_coverage(spark, sf0001).filter("error = 'invalid host triple'").collect():
        request = requests[row.request_id]
        if request.version_override is None and "@" not in request.spec:
            assert row.version is None


def test_stale_binaries_by_hand(spark, out_dir):
    def version(name, vers, seq):
        return name, vers, "c", False, {}, None, seq

    frame(spark, "version_index", [version("a", "1.0.0", 0), version("a", "1.1.0", 1), version("b-c", "2.0.0", 0)]).write.parquet(f"{out_dir}/version_index.parquet")
    built = lambda tag, *targets: (tag, [(f"{tag}-{t}.tar.gz", 1, None) for t in targets])
    tags = [built("a-1.0.0", "x86_64-apple-darwin", "aarch64-apple-darwin"), built("a-1.1.0", "aarch64-apple-darwin"), built("b-c-2.0.0", "x86_64-apple-darwin")]
    frame(spark, "release_assets", tags).write.parquet(f"{out_dir}/release_assets.parquet")
    assert [tuple(r) for r in releases.stale_binaries(spark, out_dir).collect()] == [("a", "x86_64-apple-darwin", "1.0.0", "1.1.0")]
    shares = {r.target: r.stale_share for r in releases.stale_binaries_by_target(spark, out_dir).collect() if r.built_packages}
    assert shares == {"x86_64-apple-darwin": 0.5, "aarch64-apple-darwin": 0.0}


def test_stored_documents_match_plain_json(spark, sf0001):
    declared = {r.crate: r for r in installs.declared_latest(spark, sf0001).collect()}
    for row in read_table(spark, sf0001, "registry_documents").collect():
        try:
            value = json.loads(row.body)["crate"]["max_stable_version"]
        except (ValueError, KeyError, TypeError):
            value = None
        expected = value if isinstance(value, str) else None
        assert declared[row.package].declared_latest == expected
        assert (declared[row.package].error is None) == (expected is not None)


def test_curated_list_keeps_its_head_and_names_each_package_once(spark, sf001):
    lines = [r.line for r in listings.curated_popular_list(spark, sf001).orderBy("line_no").collect()]
    head = [r.line for r in read_table(spark, sf001, "curated_list").orderBy("line_no").collect()]
    head = head[: head.index("#" * 36) + 1]
    assert lines[: len(dict.fromkeys(head))] == list(dict.fromkeys(head))
    assert len(lines) == len(set(lines)) > len(set(head))


def test_parameters_from_the_command_line():
    assert [parameter(t)[1] for t in ("a=5", "a=sccache", "a=['x']", "a=None")] == [5, "sccache", ["x"], None]
    assert parameter("as_of=2026-12-24")[1].day == 24


def test_the_library_works_from_a_zip(out_dir):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = shutil.make_archive(os.path.join(out_dir, "lib"), "zip", root, "binforge")
    code = "import binforge.plans.registry, binforge.streaming.jobs as j; print(j.__file__)"
    done = subprocess.run([sys.executable, "-c", code], env=os.environ | {"PYTHONPATH": archive}, cwd=out_dir, capture_output=True, text=True)
    assert "lib.zip" in done.stdout, done.stderr

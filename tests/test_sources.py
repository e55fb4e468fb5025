"""Raw readers, checked by round trip: render a table in its raw form, read it back."""

from __future__ import annotations

import csv
import json
import os
import tempfile

import pytest

from binforge.sources import raw
from binforge.sources.ledger import append_ledger_rows, scan_failure_ledger
from binforge.sources.tables import MissingInputError, read_table
from tests.compare import spark_rows


def _rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def test_registry_dump_round_trip_binds_by_name(spark, sf0001):
    dump = tempfile.mkdtemp(prefix="binforge-dump-")
    os.makedirs(os.path.join(dump, "data"))
    for file_name, table in raw.DUMP_TABLES.items():
        df = read_table(spark, sf0001, table)
        cols = list(reversed(df.columns)) + ["unused_column"]
        with open(os.path.join(dump, "data", f"{file_name}.csv"), "w", newline="", encoding="utf-8") as handle:
            writer = csv.writer(handle, quoting=csv.QUOTE_MINIMAL)
            writer.writerow(cols)
            for row in _rows(df):
                writer.writerow(["" if row.get(c) is None else (row[c].isoformat() if hasattr(row.get(c), "isoformat") else row[c])
                                 for c in cols[:-1]] + ["x"])
    tables = raw.scan_registry_dump(spark, dump)
    for table, df in tables.items():
        original = read_table(spark, sf0001, table)
        text_cols = [c for c, t in df.dtypes if t == "string"]
        # the CSV writer turns NULL text into an empty field; compare everything else exactly
        left = spark_rows(df.select(*[c for c in df.columns if c not in text_cols]))
        right = spark_rows(original.select(*[c for c in df.columns if c not in text_cols]))
        assert left == right, table
        assert df.count() == original.count()
    crates = tables["crates"].select("id", "description").collect()
    by_id = {r.id: r.description for r in read_table(spark, sf0001, "crates").collect()}
    assert all((by_id[r.id] or None) == (r.description or None) for r in crates)


def test_missing_dump_file_fails(spark):
    dump = tempfile.mkdtemp(prefix="binforge-dump-")
    os.makedirs(os.path.join(dump, "data"))
    with pytest.raises(MissingInputError):
        raw.scan_registry_dump(spark, dump)


def test_version_index_mirror_round_trip(spark, sf0001):
    root = tempfile.mkdtemp(prefix="binforge-index-")
    index = read_table(spark, sf0001, "version_index").dropDuplicates(["name", "seq"])
    by_name: dict[str, list] = {}
    for row in _rows(index):
        by_name.setdefault(row["name"], []).append(row)
    # made-up short names exercise the one-, two- and three-letter shards and '_' folders
    extra = {"a": "1.0.0", "ab": "1.0.0", "abc": "1.0.0", "ab_c": "1.0.0"}
    for name, vers in extra.items():
        by_name[name] = [{"name": name, "vers": vers, "cksum": "0", "yanked": False, "features": {}, "rust_version": None, "seq": 0}]
    for name, rows in by_name.items():
        path = raw.index_path(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as handle:
            for row in sorted(rows, key=lambda r: r["seq"]):
                line = {k: row[k] for k in ("name", "vers", "cksum", "yanked", "features", "rust_version")}
                handle.write(json.dumps(line) + "\n")
    read_back = raw.scan_version_index(spark, root)
    assert read_back.filter("name IN ('a', 'ab', 'abc', 'ab_c')").count() == 4
    got = read_back.filter("name NOT IN ('a', 'ab', 'abc', 'ab_c')")
    # seq in the mirror is the line position within the package file
    positions = {}
    for name, rows in by_name.items():
        for pos, row in enumerate(sorted(rows, key=lambda r: r["seq"])):
            positions[(name, row["seq"])] = pos
    expected = [(r["name"], r["vers"], r["cksum"], r["yanked"], r["rust_version"], positions[(r["name"], r["seq"])])
                for r in _rows(index)]
    cols = ["name", "vers", "cksum", "yanked", "rust_version", "seq"]
    assert spark_rows(got.select(*cols)) == sorted(expected, key=repr)
    one = next(iter(n for n in by_name if n not in extra))
    assert raw.scan_version_index(spark, root, [one]).count() == len(by_name[one])


def test_build_logs_round_trip_with_ragged_lines(spark):
    root = tempfile.mkdtemp(prefix="binforge-logs-")
    with open(os.path.join(root, "42.log"), "w", encoding="utf-8") as handle:
        handle.write('job\tstep\t2026-11-01T00:00:00.0000000Z error: x\textra\n')
        handle.write('job\tonly-two\n')
        handle.write('job\tstep\t"\n')
        handle.write('job\tstep\tafter quote\n')
    got = [tuple(r) for r in raw.scan_build_logs(spark, root).orderBy("line_no").collect()]
    assert got == [
        (42, 1, "job", "step", "2026-11-01T00:00:00.0000000Z error: x"),
        (42, 2, "job", "only-two", None),
        (42, 3, "job", "step", '"'),
        (42, 4, "job", "step", "after quote"),
    ]


def test_workflow_runs_and_release_assets_round_trip(spark, sf0001):
    root = tempfile.mkdtemp(prefix="binforge-ci-")
    runs = read_table(spark, sf0001, "workflow_runs")
    listing = sorted(_rows(runs), key=lambda r: (r["createdAt"], r["databaseId"]), reverse=True)
    with open(os.path.join(root, "runs.json"), "w", encoding="utf-8") as handle:
        json.dump(listing, handle)
    got = raw.scan_workflow_runs(spark, os.path.join(root, "runs.json"))
    assert spark_rows(got.drop("run_pos")) == spark_rows(runs.select(*got.drop("run_pos").columns))
    first = got.filter("run_pos = 1").collect()[0]
    assert first.databaseId == listing[0]["databaseId"]

    rel_root = tempfile.mkdtemp(prefix="binforge-releases-")
    assets = read_table(spark, sf0001, "release_assets")
    for row in _rows(assets):
        doc = {"assets": [{"name": a["name"], "size": a["size"], "createdAt": a["created_at"].isoformat() + "Z"} for a in row["assets"]]}
        with open(os.path.join(rel_root, row["tag"] + ".json"), "w", encoding="utf-8") as handle:
            json.dump(doc, handle)
    back = raw.scan_release_assets(spark, rel_root)
    assert spark_rows(back) == spark_rows(assets)


def test_ledger_append_never_rewrites_and_scan_reads_text_files(spark):
    root = tempfile.mkdtemp(prefix="binforge-ledger-")
    schema = "run_id bigint, job string, target string, day string, line string"
    first = spark.createDataFrame([(1, "j", "t1", "26-11-01", "a"), (2, "j", "t1", "26-11-01", "a")], schema)
    second = spark.createDataFrame([(3, "j", "t1", "26-11-01", "b"), (3, "k", "t2", "26-11-02", "c")], schema)
    assert len(append_ledger_rows(spark, first, root).collect()) == 2
    assert len(append_ledger_rows(spark, second, root).collect()) == 2
    assert spark.read.parquet(root).count() == 4

    text_root = tempfile.mkdtemp(prefix="binforge-ledger-text-")
    os.makedirs(os.path.join(text_root, "t1"))
    with open(os.path.join(text_root, "t1", "26-11-01"), "w") as handle:
        handle.write("a\n b\t\n\n")
    with open(os.path.join(text_root, "t1", "notes.txt"), "w") as handle:
        handle.write("ignored\n")
    got = sorted(tuple(r) for r in scan_failure_ledger(spark, text_root).collect())
    assert got == [("t1", "26-11-01", ""), ("t1", "26-11-01", " b\t"), ("t1", "26-11-01", "a")]


def test_popular_packages_fail_on_missing_inputs_and_reuse_saved_results(spark, sf0001, out_dir):
    import shutil

    from binforge.plans import registry

    folder = tempfile.mkdtemp(prefix="binforge-partial-")
    for table in ("crates", "crate_versions", "default_versions"):
        shutil.copy(os.path.join(sf0001, f"{table}.parquet"), os.path.join(folder, f"{table}.parquet"))
    with pytest.raises(MissingInputError):
        registry.popular_packages(spark, folder, out_dir=out_dir)

    renamed = tempfile.mkdtemp(prefix="binforge-renamed-")
    for table in ("crate_versions", "default_versions", "crate_downloads"):
        shutil.copy(os.path.join(sf0001, f"{table}.parquet"), os.path.join(renamed, f"{table}.parquet"))
    read_table(spark, sf0001, "crates").withColumnRenamed("name", "crate_name").write.parquet(os.path.join(renamed, "crates.parquet"))
    with pytest.raises(MissingInputError):
        registry.popular_packages(spark, renamed, out_dir=out_dir)

    first = registry.popular_packages(spark, sf0001, out_dir=out_dir)
    saved = os.listdir(os.path.join(out_dir, "popular_packages"))
    again = registry.popular_packages(spark, sf0001, out_dir=out_dir)
    assert spark_rows(first) == spark_rows(again) and len(saved) == 1
    assert os.listdir(os.path.join(out_dir, "popular_packages")) == saved
    higher = registry.popular_packages(spark, sf0001, minimum_downloads=10**12, out_dir=out_dir)
    assert higher.count() == 0 and len(os.listdir(os.path.join(out_dir, "popular_packages"))) == 2


def test_collected_files_keep_any_name_and_content(spark, out_dir):
    """Names and contents are made up."""
    from pyspark.sql import functions as F

    from binforge.sources import collected

    names = ["a/b", ".hidden", "_x", "", "é %7E~*+ ?", "..", "a.json", "x=1"]
    encoded = {r.n: r.p for r in spark.createDataFrame([(n,) for n in names], "n string").select("n", collected.path_name(F.col("n")).alias("p")).collect()}
    for i, name in enumerate(names):
        for kind, path in (("pages", f"{encoded[name]}/{i}.html"), ("manifests", f"{encoded[name]}/{encoded[names[-i]]}/{encoded[name]}.json")):
            os.makedirs(os.path.dirname(os.path.join(out_dir, kind, path)), exist_ok=True)
            with open(os.path.join(out_dir, kind, path), "w", encoding="utf-8", newline="") as handle:
                handle.write(f"{{\r\n{name}" * (i % 3))
    pages = {tuple(r) for r in collected.scan_listing_pages(spark, f"{out_dir}/pages").collect()}
    assert pages == {(name, i, f"{{\r\n{name}" * (i % 3)) for i, name in enumerate(names)}
    manifests = {tuple(r) for r in collected.scan_install_manifests(spark, f"{out_dir}/manifests").collect()}
    assert manifests == {(name, names[-i], name, f"{{\r\n{name}" * (i % 3)) for i, name in enumerate(names)}


def test_many_folders_are_listed_by_few_tasks(spark, out_dir):
    from binforge.sources import collected

    for i in range(100):
        os.makedirs(f"{out_dir}/p{i}/1.0.0")
        with open(f"{out_dir}/p{i}/1.0.0/x.json", "w", encoding="utf-8") as file:
            file.write("{}" if i % 10 else "")
    context = spark.sparkContext
    context.setJobGroup(out_dir, "list collected files")
    manifests = collected.scan_install_manifests(spark, out_dir)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup(out_dir) for stage in tracker.getJobInfo(job).stageIds]
    context.setJobGroup("", "")
    assert 0 < sum(stage.numTasks for stage in stages) <= 2 * context.defaultParallelism
    assert sorted(row.manifest for row in manifests.collect()) == [""] * 10 + ["{}"] * 90

"""Answers follow the tables: replaced files count, and earlier results stay readable."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from binforge.plans import registry
from binforge.sources.tables import read_table
from binforge.streaming import jobs
from tests.compare import spark_rows
from tests.rows import frame


def write_dump(spark, folder, downloads, yanked="f"):
    for name, rows, columns in [
        ("crates", [(1, "a"), (2, "b"), (3, "c")], ["id", "name"]),
        ("crate_versions", [(10 * i, i, "1.0.0", yanked if i == 1 else "f", "{x}" if i < 3 else "{}") for i in (1, 2, 3)], ["id", "crate_id", "num", "yanked", "bin_names"]),
        ("default_versions", [(i, 10 * i) for i in (1, 2, 3)], None),
        ("crate_downloads", list(enumerate(downloads, 1)), None),
    ]:
        frame(spark, name, rows, columns).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_a_new_dump_gives_a_new_list_and_the_same_dump_the_saved_one(spark, out_dir):
    names = lambda: sorted(r.crate for r in registry.popular_packages(spark, out_dir, 100, out_dir).collect())
    saved = lambda: len(os.listdir(f"{out_dir}/popular_packages"))
    write_dump(spark, out_dir, [101, 100, 500])
    first = registry.popular_packages(spark, out_dir, 100, out_dir)
    assert names() == ["a"] and saved() == 1
    write_dump(spark, out_dir, [101, 101, 500])
    assert names() == ["a", "b"] and names() == ["a", "b"] and saved() == 2
    assert [r.crate for r in first.collect()] == ["a"]


def test_changes_on_the_popular_list(spark, out_dir):
    changes = lambda: {tuple(r)[1:] for r in registry.popularity_changes(spark, out_dir, 100, out_dir).collect()}
    write_dump(spark, out_dir, [101, 100, 500])
    assert changes() == set()
    write_dump(spark, out_dir, [200, 200, 500], yanked="t")
    expected = {("a", "left", "yanked"), ("b", "entered", "few downloads")}
    assert changes() == expected and changes() == expected


EVENTS = [(datetime(2026, 11, day, hour, tzinfo=timezone.utc), f"c{day % 3}", None, "t", None, "start", 1) for day in range(1, 9) for hour in (1, 2)]


@pytest.mark.parametrize("name", ["recent_requests", "status_counts", "daily_requests_bounded"])
def test_event_streams_follow_a_replaced_file(spark, out_dir, name):
    job = getattr(jobs, f"stream_{name}")
    path = f"{out_dir}/install_events.parquet"
    for rows, mode in [(EVENTS[:6], "overwrite"), (EVENTS[:6], "append"), (EVENTS, "overwrite")]:
        frame(spark, "install_events", rows).coalesce(1).write.mode(mode).parquet(path)
        events = read_table(spark, out_dir, "install_events")
        for _ in range(2 if rows is EVENTS else 1):
            got = job(spark, out_dir, out_dir=out_dir)
            if name == "daily_requests_bounded":
                if mode == "overwrite":  # a day stays open until later events close it
                    last = max(r[0] for r in rows).day
                    expected = {(r[0].day, r[1]) for r in rows if r[0].day < last - 1}
                    assert {(r.day.day, r.crate) for r in got.collect()} == expected
            else:
                plain = getattr(jobs, f"{name}_aggregate")(events)
                assert spark_rows(got.select(*plain.columns)) == spark_rows(plain)


def test_upserted_tables_keep_a_fixed_number_of_folders(spark, out_dir):
    buckets, keys = 2, ["k"]
    apply = jobs.upsert_into(out_dir, keys, snapshot_every=buckets)
    folders, expected = [], {}
    for epoch in range(13):
        rows = [(epoch % 7, epoch), (100 + epoch, epoch)]
        apply(spark.createDataFrame(rows, "k int, v int").coalesce(1), epoch)
        expected |= dict(rows)
        folders.append(len(jobs.named_files(spark, out_dir, jobs.EPOCH_MARK)))
        if epoch == 9:
            earlier, then = jobs.latest_version(spark, out_dir, keys), dict(expected)
        if epoch == 9 + buckets - 1:
            assert dict(map(tuple, earlier.collect())) == then
    assert dict(map(tuple, jobs.latest_version(spark, out_dir, keys).collect())) == expected
    assert max(folders) == folders[-1] == 4 * buckets

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from binforge.sources.tables import read_table
from binforge.streaming import jobs
from tests.compare import spark_rows


def _split_into_files(df, folder: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` Parquet files, each in its own staging folder."""
    staged = []
    for i, chunk in enumerate(df.randomSplit([1.0] * parts, seed=11)):
        path = os.path.join(folder, f"part-{i}")
        chunk.coalesce(1).write.parquet(path)
        staged.append(path)
    return staged


def _publish(staged: str, source: str) -> None:
    """Move one staged chunk's Parquet file into the stream's source folder."""
    os.makedirs(source, exist_ok=True)
    for name in os.listdir(staged):
        if name.endswith(".parquet"):
            os.replace(os.path.join(staged, name), os.path.join(source, os.path.basename(staged) + ".parquet"))


def test_status_counts_equal_batch_across_restart(spark, sf0001):
    work = tempfile.mkdtemp(prefix="binforge-stream-")
    events = read_table(spark, sf0001, "install_events")
    staged = _split_into_files(events, os.path.join(work, "staging"), 4)
    source, out, ckpt = os.path.join(work, "source"), os.path.join(work, "out"), os.path.join(work, "ckpt")
    for half in (staged[:2], staged[2:]):
        for path in half:
            _publish(path, source)
        stream = jobs.read_stream(spark, source, "install_events", max_files_per_trigger=1)
        jobs.start_upserting_aggregate(jobs.status_counts_aggregate(stream), jobs.STATUS_KEYS, out, ckpt).awaitTermination()
    got = jobs.latest_version(spark, out, jobs.STATUS_KEYS).select("target", "status", "installs", "last_ts")
    expected = jobs.status_counts_aggregate(events).select("target", "status", "installs", "last_ts")
    assert spark_rows(got) == spark_rows(expected)


def test_recent_requests_equal_batch_across_restart(spark, sf0001):
    work = tempfile.mkdtemp(prefix="binforge-stream-")
    events = read_table(spark, sf0001, "install_events")
    staged = _split_into_files(events, os.path.join(work, "staging"), 3)
    source, out, ckpt = os.path.join(work, "source"), os.path.join(work, "out"), os.path.join(work, "ckpt")
    for chunk in (staged[:1], staged[1:]):
        for path in chunk:
            _publish(path, source)
        stream = jobs.read_stream(spark, source, "install_events", max_files_per_trigger=1)
        jobs.start_upserting_aggregate(jobs.recent_requests_aggregate(stream), jobs.REQUEST_KEYS, out, ckpt).awaitTermination()
    got = jobs.latest_version(spark, out, jobs.REQUEST_KEYS).select(*jobs.REQUEST_KEYS, "last_seen", "events")
    expected = jobs.recent_requests_aggregate(events)
    assert spark_rows(got) == spark_rows(expected)


def test_registered_stream_jobs_run_over_a_table_folder(spark, sf0001, out_dir):
    counts = jobs.stream_status_counts(spark, sf0001, out_dir=out_dir)
    events = read_table(spark, sf0001, "install_events")
    assert spark_rows(counts) == spark_rows(jobs.status_counts_aggregate(events).select("target", "status", "installs", "last_ts"))
    again = jobs.stream_status_counts(spark, sf0001, out_dir=out_dir)
    assert spark_rows(again) == spark_rows(counts)
    bounded = jobs.stream_daily_requests_bounded(spark, sf0001, out_dir=out_dir)
    assert set(bounded.columns) >= {"day", "crate", "target", "version", "status", "events", "last_seen"}


def test_daily_demand_counts_every_file_of_a_large_backlog(spark, out_dir):
    from datetime import datetime, timezone

    source = os.path.join(out_dir, "install_events.parquet")
    os.makedirs(source)
    days = pa.array([datetime(2026, 11, day, tzinfo=timezone.utc) for day in (1, 9)], pa.timestamp("us", "UTC"))
    table = pa.table({"ts": days, "crate": ["a", "a"], "count": [1, 1]})
    files = jobs.FILES_PER_BATCH + 1
    for i in range(files):
        pq.write_table(table, os.path.join(source, f"{i}.parquet"))
    got = jobs.stream_daily_requests_bounded(spark, out_dir, out_dir=out_dir).collect()
    assert [(str(r.day), r.events) for r in got] == [("2026-11-01", files)]


def test_upserts_merge_deltas_and_snapshots_and_replays_are_idempotent(spark):
    work = tempfile.mkdtemp(prefix="binforge-upsert-")
    keys = ["k1", "k2"]
    apply = jobs.upsert_into(work, keys, snapshot_every=2)
    schema = "k1 string, k2 string, v bigint"
    batches = [
        [("a", None, 1), ("b", "x", 1)],
        [("a", None, 2)],
        [("c", "y", 3), ("b", "x", 5)],
        [(None, None, 7)],
    ]
    for epoch, rows in enumerate(batches):
        apply(spark.createDataFrame(rows, schema), epoch)
    # replaying epoch 3 after a restart changes nothing
    apply(spark.createDataFrame(batches[3], schema), 3)
    got = {tuple(r) for r in jobs.latest_version(spark, work, keys).collect()}
    assert got == {("a", None, 2), ("b", "x", 5), ("c", "y", 3), (None, None, 7)}
    as_of_1 = {tuple(r) for r in jobs.current_state(spark, work, keys, upto=1).collect()}
    assert as_of_1 == {("a", None, 2), ("b", "x", 1)}


def test_bounded_daily_demand_emits_closed_days_and_drops_late_events(spark):
    from datetime import datetime, timedelta, timezone

    from tests.rows import frame

    work = tempfile.mkdtemp(prefix="binforge-bounded-")
    source, out, ckpt = os.path.join(work, "source"), os.path.join(work, "out"), os.path.join(work, "ckpt")
    start = datetime(2026, 11, 1, tzinfo=timezone.utc)

    def event(day, hour, crate="a"):
        return (start + timedelta(days=day, hours=hour), crate, None, "t", None, "installed-from-tarball", 1)

    first = [event(d, h) for d in range(3) for h in (1, 5)]
    # the second file moves the watermark past day 3; its day-0 event arrives too late
    second = [event(3, 2), event(4, 9), event(0, 3, crate="late")]
    for i, rows in enumerate((first, second)):
        staged = os.path.join(work, f"staged-{i}")
        frame(spark, "install_events", rows).coalesce(1).write.parquet(staged)
        _publish(staged, source)
        stream = jobs.read_stream(spark, source, "install_events", max_files_per_trigger=1)
        (
            jobs.daily_requests_bounded(stream, "1 day")
            .writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", ckpt).trigger(availableNow=True).start(out)
            .awaitTermination()
        )
    got = {(str(r.day), r.crate, r.events) for r in spark.read.parquet(out).collect()}
    # watermark = last event (day 4, 09:00) minus one day: days 0 to 2 are closed
    assert got == {("2026-11-01", "a", 2), ("2026-11-02", "a", 2), ("2026-11-03", "a", 2)}

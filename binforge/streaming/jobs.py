"""Continuous jobs over install reports and install events.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes where it
left off. The file sink commits each batch once through its metadata log. The upserting
sinks keep a table of the newest row of each key, see :func:`upsert_into`.

A stream only ever reads new files. So a job remembers which files it has taken in, and
when one of them is replaced or gone it starts anew: a new generation of its state reads
all files that there are now.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from binforge.functions.dates import utc_day
from binforge.operators import ingest as ingest_ops
from binforge.sources.fs import data_files, is_dir, named_files, qualified, read_text, write_text
from binforge.sources.materialize import output_root, result_key
from binforge.sources.tables import TABLE_COLUMNS, table_path

REQUEST_KEYS = ["crate", "target", "version", "status"]
STATUS_KEYS = ["target", "status"]
EPOCH_COLUMN = "epoch"
#: Written into a folder once it is complete, with the number of the batch.
EPOCH_MARK = "_epoch-"
#: In each generation of a job's state, the versions of the files it takes in.
FILE_LIST = "_files"
#: Raised by hand when a query changes so that it cannot continue from its saved state.
STATE_VERSION = 2
#: Files taken into one batch, so that a first run does not swallow the whole history at once.
FILES_PER_BATCH = 1000


def _schema(name: str) -> str:
    return ", ".join(f"`{c}` {t}" for c, t in TABLE_COLUMNS[name].items())


def read_stream(
    spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = FILES_PER_BATCH
) -> DataFrame:
    """A stream of the Parquet files of table ``name`` arriving under ``source``.

    ``source`` is a folder of Parquet files or a single file; the schema is fixed, so no
    file is sampled to infer it. Without ``max_files_per_trigger`` a batch takes all files there are.
    """
    # By default Spark passes over files that are a week older than the newest one it has seen.
    reader = spark.readStream.schema(_schema(name)).option("maxFileAge", "36500d")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if source.endswith(".parquet") and not is_dir(spark, source):
        folder, file_name = os.path.split(source)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(source)


def start_install_event_ingest(
    spark: SparkSession, reports: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Ingest a report stream into an events table partitioned by UTC date.

    Reports are stateless to ingest, so no watermark is needed and none is dropped for
    arriving late; the file sink's log makes each batch land exactly once.
    """
    events = ingest_ops.ingest_install_reports(reports).withColumn("day", utc_day(F.col("ts")))
    writer = (
        events.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("day")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out_path)


def _parts(spark: SparkSession, path: str) -> dict[str, int]:
    """The complete folders of an upserted table and the batch that wrote each."""
    return {folder: int(epoch) for folder, epoch in named_files(spark, path, EPOCH_MARK)}


def _newest_rows(spark: SparkSession, folders: list[str], keys: list[str], where: Column | None = None) -> DataFrame:
    """The newest row of each key in ``folders``, with its batch number."""
    rows = spark.read.parquet(*folders)
    rows = rows if where is None else rows.where(where)
    values = [c for c in rows.columns if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(EPOCH_COLUMN)).alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def _needed(parts: dict[str, int], bucket: int | None = None) -> list[str]:
    """The newest folder of each bucket, or of one, and all later changes."""
    bases: dict[str, tuple[int, str]] = {}
    for folder, epoch in parts.items():
        if "/bucket=" in folder and (bucket is None or f"/bucket={bucket}/" in folder):
            name = os.path.dirname(folder)
            bases[name] = max(bases.get(name, (-1, "")), (epoch, folder))
    complete = len(bases) == (_n_buckets(parts) if bucket is None else 1)
    since = min(epoch for epoch, _ in bases.values()) if complete else -1
    return [folder for _, folder in bases.values()] + [f for f, epoch in parts.items() if "/change=" in f and epoch > since]


def _n_buckets(parts: dict[str, int]) -> int:
    """Into how many buckets the table is divided; each folder of changes names it."""
    return next((int(folder.rsplit("-of-", 1)[1]) // 2 for folder in parts if "-of-" in folder), 0)


def current_state(spark: SparkSession, path: str, keys: list[str], upto: int | None = None) -> DataFrame | None:
    """The upserted table as of its newest batch, or None if there is none yet.

    With ``upto`` it is the state after that batch, as far back as changes are kept.
    """
    parts = _parts(spark, path)
    if not parts:
        return None
    if upto is None:
        return _newest_rows(spark, _needed(parts), keys).drop(EPOCH_COLUMN)
    return _newest_rows(spark, list(parts), keys, F.col(EPOCH_COLUMN) <= upto).drop(EPOCH_COLUMN)


def latest_version(spark: SparkSession, path: str, keys: list[str]) -> DataFrame | None:
    """The upserted table at ``path`` as of its newest batch."""
    return current_state(spark, path, keys)


def upsert_into(path: str, keys: list[str], snapshot_every: int = 20) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that upserts each batch's rows on ``keys`` into ``path``.

    Each batch writes the rows it changed, and brings one bucket of the table up to date:
    ``snapshot_every`` buckets, told apart by a hash of the keys, take turns. So no batch
    rewrites the whole table, and a reader merges at most the changes of one full turn.

    The number of folders is fixed. Changes are overwritten after two full turns, and each
    bucket has two folders that are written in turn, so a table that was read before stays
    readable for a full turn. A folder counts once its mark is written. A batch that is
    replayed after a restart writes the same folders again. Keys compare NULL-safely.
    """
    kept = 2 * snapshot_every

    def write(rows: DataFrame, folder: str, epoch: int) -> None:
        rows.write.mode("overwrite").parquet(folder)
        write_text(rows.sparkSession, f"{folder}/{EPOCH_MARK}{epoch}", "")

    def apply(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        of_bucket = F.pmod(F.xxhash64(*keys), F.lit(snapshot_every))
        parts = _parts(spark, path)
        for bucket in range(snapshot_every):
            updated = max((e for f, e in parts.items() if f"/bucket={bucket}/" in f and e < epoch), default=-1)
            # Its turn, or the last chance before changes that it lacks are overwritten.
            if bucket == epoch % snapshot_every or updated < epoch - kept:
                turn = os.path.join(path, f"bucket={bucket}", f"turn={epoch // snapshot_every % 2}")
                earlier = {f: e for f, e in parts.items() if e < epoch}
                rows = batch.withColumn(EPOCH_COLUMN, F.lit(epoch).cast("bigint")).where(of_bucket == bucket)
                if folders := _needed(earlier, bucket):
                    before = _newest_rows(spark, folders, keys, of_bucket == bucket)
                    rows = before.join(rows.select(*[F.col(k).alias(f"_{k}") for k in keys]), _same(keys), "left_anti").unionByName(rows)
                write(rows, turn, epoch)
        write(batch.withColumn(EPOCH_COLUMN, F.lit(epoch).cast("bigint")), os.path.join(path, f"change={epoch % kept}-of-{kept}"), epoch)

    return apply


def _same(keys: list[str]) -> Column:
    same = F.lit(True)
    for key in keys:
        same &= F.col(key).eqNullSafe(F.col(f"_{key}"))
    return same


def start_upserting_aggregate(
    aggregated: DataFrame, keys: list[str], out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run a streaming aggregate in update mode and upsert its changed rows into ``out_path``."""
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(upsert_into(out_path, keys))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def recent_requests_aggregate(events: DataFrame) -> DataFrame:
    """Per (crate, target, version, status): the last time seen and the number of events."""
    return events.groupBy(*REQUEST_KEYS).agg(F.max("ts").alias("last_seen"), F.count(F.lit(1)).alias("events"))


def status_counts_aggregate(events: DataFrame) -> DataFrame:
    """Per (target, status): installs (sum of count) and the latest event time."""
    return events.groupBy(*STATUS_KEYS).agg(F.sum("count").alias("installs"), F.max("ts").alias("last_ts"))


def daily_requests_bounded(events: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Per UTC day and (crate, target, version, status): events and last time seen.

    A watermark of ``lateness`` bounds the state: a day is final and leaves the state once
    events ``lateness`` past its end have arrived, and events later than that are dropped.
    """
    windowed = (
        events.withWatermark("ts", lateness)
        .groupBy(F.window("ts", "1 day").alias("w"), *REQUEST_KEYS)
        .agg(F.count(F.lit(1)).alias("events"), F.max("ts").alias("last_seen"))
    )
    return windowed.select(utc_day(F.col("w.start")).alias("day"), *REQUEST_KEYS, "events", "last_seen")


def _state(spark: SparkSession, name: str, data_dir: str, table: str, out_dir: str | None) -> tuple[str, str]:
    """Where a job over ``table`` keeps its result and its progress.

    The last generation goes on if every file it has taken in is still there unchanged.
    """
    base = os.path.join(output_root(spark, out_dir), "streams", name, result_key(qualified(spark, data_dir), STATE_VERSION))
    present = {file.version for file in data_files(spark, table_path(data_dir, table))}
    last = max((int(folder.rsplit("=", 1)[1]) for folder, _ in named_files(spark, base, FILE_LIST)), default=0)
    taken = set(read_text(spark, f"{base}/generation={last}/{FILE_LIST}").split("\n")) - {""}
    generation = os.path.join(base, f"generation={last if taken <= present else last + 1}")
    # Written first: whatever the run takes in is on the list, even if it is cut short.
    write_text(spark, f"{generation}/{FILE_LIST}", "\n".join(sorted(present)))
    return os.path.join(generation, "table"), os.path.join(generation, "checkpoint")


def stream_install_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest all install reports that have arrived, continuing from the last run, and return the events."""
    out, checkpoint = _state(spark, "install_events", data_dir, "install_reports", out_dir)
    reports = read_stream(spark, table_path(data_dir, "install_reports"), "install_reports")
    start_install_event_ingest(spark, reports, out, checkpoint).awaitTermination()
    return spark.read.parquet(out).select("ts", *ingest_ops.ALLOWED_TAGS, "count")


def stream_recent_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Last time seen and events per request combination, maintained incrementally."""
    out, checkpoint = _state(spark, "recent_requests", data_dir, "install_events", out_dir)
    events = read_stream(spark, table_path(data_dir, "install_events"), "install_events")
    start_upserting_aggregate(recent_requests_aggregate(events), REQUEST_KEYS, out, checkpoint).awaitTermination()
    return latest_version(spark, out, REQUEST_KEYS).select(*REQUEST_KEYS, "last_seen", "events")


def stream_status_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running installs per (target, status), maintained incrementally."""
    out, checkpoint = _state(spark, "status_counts", data_dir, "install_events", out_dir)
    events = read_stream(spark, table_path(data_dir, "install_events"), "install_events")
    start_upserting_aggregate(status_counts_aggregate(events), STATUS_KEYS, out, checkpoint).awaitTermination()
    return latest_version(spark, out, STATUS_KEYS).select(*STATUS_KEYS, "installs", "last_ts")


def stream_daily_requests_bounded(
    spark: SparkSession, data_dir: str, lateness: str = "1 day", out_dir: str | None = None
) -> DataFrame:
    """Daily demand per request combination with bounded state; days still open are not yet emitted."""
    out, checkpoint = _state(spark, "daily_requests_bounded", data_dir, "install_events", out_dir)
    # All waiting files in one batch: after a part of them, the watermark could pass events in the others.
    events = read_stream(spark, table_path(data_dir, "install_events"), "install_events", max_files_per_trigger=None)
    query = (
        daily_requests_bounded(events, lateness)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out)
    )
    query.awaitTermination()
    return spark.read.parquet(out)


__all__ = [
    "read_stream",
    "start_install_event_ingest",
    "start_upserting_aggregate",
    "upsert_into",
    "latest_version",
    "current_state",
    "recent_requests_aggregate",
    "status_counts_aggregate",
    "daily_requests_bounded",
    "stream_install_events",
    "stream_recent_requests",
    "stream_status_counts",
    "stream_daily_requests_bounded",
]

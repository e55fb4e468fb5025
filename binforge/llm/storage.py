"""Tables that a job writes once and reads several times."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from binforge.session import shared_dir, ship_library

#: White space that separates words, as the inside of a character class: space, tab,
#: line feed, vertical tab, form feed and carriage return.
SPACE = r"\x20\x09-\x0D"


#: Folders that :func:`save` has made in this process and that are still there.
_SAVED: list[str] = []
#: Bits of the filter in :func:`split_by_id`; at most one row of it for 64 of them is broadcast.
FILTER_BITS = 26
#: Whether Spark deletes the shuffle files of a query as soon as it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare_workers(spark: SparkSession) -> None:
    """Make Python workers ready for texts: the library is there, and a batch stays small.

    A batch always takes whole rows, so one long text may still exceed the 8 MB.
    """
    ship_library(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into the shared folder and return it as read from there.

    The written copy is computed once and outlives lost executors, so whatever follows
    never repeats the work above it. Each call uses a new folder.
    """
    return save_parts([df], name)


def save_parts(parts: Iterable[DataFrame], name: str) -> DataFrame:
    """Like :func:`save` for a table that comes in several parts with the same columns.

    The parts are written one after another, and what Spark shuffles for a part is deleted
    once the part is written, so the disk holds the shuffled rows of one part at a time.
    """
    path = None
    for part in parts:
        spark = part.sparkSession
        if path is None:
            path = f"{shared_dir(spark)}/binforge/work/{name}-{uuid.uuid4().hex}"
            _SAVED.append(path)
        before = spark.conf.get(SHUFFLE_CLEANUP)
        spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            part.write.mode("append").parquet(path)
        finally:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(part.schema).parquet(path)


def saved_tables() -> list[str]:
    """The folders of all tables saved so far by this process."""
    return list(_SAVED)


def discard(spark: SparkSession, folders: list[str]) -> None:
    """Delete tables that :func:`save` has made in this process; all other folders stay."""
    for path in [path for path in folders if path in _SAVED]:
        hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
        _SAVED.remove(path)


def discard_tables(*tables: DataFrame) -> None:
    """Delete tables that :func:`save` has returned, once nothing reads them any more."""
    for table in tables:
        folders = {file.split("/")[-2] for file in table.inputFiles()}
        discard(table.sparkSession, [path for path in _SAVED if path.split("/")[-1] in folders])


def split_by_id(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose ``doc_id`` is surely not in ``ids``, and the few that may be.

    A filter of fixed size finds the first ones where they lie, so only the others need a
    join. Rows without an id are among the others. Each row is a struct ``doc`` with its ``doc_id``.
    """

    def slot(column: str) -> tuple[Column, Column]:
        hashed = F.xxhash64(column).bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
        return F.shiftright(hashed, 6), F.call_function("shiftleft", F.lit(1).cast("bigint"), hashed.bitwiseAND(F.lit(63)).cast("int"))

    word, bit = slot("doc_id")
    bits = ids.where("doc_id is not null").groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", word.alias("word"), bit.alias("bit"))
    marked = rows.join(F.broadcast(save(bits, "filter")), "word", "left")
    maybe = F.col("doc_id").isNull() | (F.coalesce("bits", F.lit(0)).bitwiseAND(F.col("bit")) != 0)
    return marked.where(~maybe).select("doc", "doc_id"), marked.where(maybe).select("doc", "doc_id")


def read_corpus(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """``columns`` of the corpus table ``name`` in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns)

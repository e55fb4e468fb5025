"""Path checks through Spark's Hadoop file system, so they hold for local and remote storage."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import SparkSession


def _filesystem(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualified(spark: SparkSession, path: str) -> str:
    """The full address of ``path``, the same from every working folder."""
    hadoop_path, fs = _filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def modified(spark: SparkSession, path: str) -> int | None:
    """When ``path`` last changed, in milliseconds, or None if it does not exist."""
    hadoop_path, fs = _filesystem(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime() if fs.exists(hadoop_path) else None


def exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _filesystem(spark, path)
    return bool(fs.exists(hadoop_path))


def is_dir(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _filesystem(spark, path)
    return bool(fs.exists(hadoop_path)) and bool(fs.getFileStatus(hadoop_path).isDirectory())


def matches(spark: SparkSession, pattern: str) -> bool:
    """True when the glob ``pattern`` matches at least one path."""
    hadoop_path, fs = _filesystem(spark, pattern)
    found = fs.globStatus(hadoop_path)
    return found is not None and len(found) > 0


def committed_partitions(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of the ``column=value`` folders directly under ``path`` whose write committed.

    A folder counts once the job committer has left its ``_SUCCESS`` marker in it, so a
    write cut short by a lost executor or driver is never read. This lists folder names
    only; no data file is opened, however many partitions there are.
    """
    hadoop_path, fs = _filesystem(spark, path)
    if not fs.exists(hadoop_path):
        return []
    jvm = spark.sparkContext._jvm
    prefix = f"{column}="
    values = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                values.append(name[len(prefix):])
    return values


class DataFile(NamedTuple):
    """A file of a table; ``version`` changes whenever the file is replaced."""

    path: str
    version: str
    size: int


def plain_path(path: str) -> str:
    """``path`` with one slash after its scheme, as different parts of Spark write it differently."""
    return re.sub("^([a-z0-9]+):/+", r"\1:/", path)


def data_files(spark: SparkSession, path: str) -> list[DataFile]:
    """The data files at ``path``, a file or a folder with folders, in order of their paths."""
    found = []
    for status in _files(spark, path):
        address = status.getPath()
        relative = address.toString()[len(qualified(spark, path)) :]
        if not any(part[:1] in ("_", ".") for part in relative.split("/")):
            name = plain_path(address.toUri().toString())
            found.append(DataFile(address.toString(), f"{name}|{status.getLen()}|{status.getModificationTime()}", status.getLen()))
    return sorted(found)


def _files(spark: SparkSession, path: str) -> list:
    hadoop_path, fs = _filesystem(spark, path)
    if not fs.exists(hadoop_path):
        return []
    found, files = fs.listFiles(hadoop_path, True), []
    while found.hasNext():
        files.append(found.next())
    return files


def named_files(spark: SparkSession, path: str, prefix: str) -> list[tuple[str, str]]:
    """Folder and rest of the name of every file below ``path`` whose name starts with ``prefix``."""
    paths = [status.getPath() for status in _files(spark, path)]
    return [(p.getParent().toString(), p.getName()[len(prefix) :]) for p in paths if p.getName().startswith(prefix)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file, in place of one that may be there."""
    hadoop_path, fs = _filesystem(spark, path)
    out = fs.create(hadoop_path, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small file; empty if it does not exist."""
    hadoop_path, fs = _filesystem(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()

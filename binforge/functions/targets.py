"""The build farm's targets and the CI runner image that builds each of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The ten target triples the farm builds for, in the farm's own order.
TARGETS: list[str] = [
    "x86_64-apple-darwin",
    "aarch64-apple-darwin",
    "x86_64-unknown-linux-gnu",
    "x86_64-unknown-linux-musl",
    "x86_64-pc-windows-msvc",
    "aarch64-pc-windows-msvc",
    "aarch64-unknown-linux-gnu",
    "aarch64-unknown-linux-musl",
    "armv7-unknown-linux-musleabihf",
    "armv7-unknown-linux-gnueabihf",
]


def targets_frame(spark: SparkSession) -> DataFrame:
    """The targets as a table: ten rows, safe to broadcast."""
    return spark.createDataFrame([(target,) for target in TARGETS], "target string")


def build_os(target: Column) -> Column:
    """The runner image for ``target``; an unknown target fails the job."""
    expr = None
    for suffix, image in (("-apple-darwin", "macos-latest"), ("-pc-windows-msvc", "windows-latest")):
        cond = target.endswith(suffix)
        expr = F.when(cond, F.lit(image)) if expr is None else expr.when(cond, F.lit(image))
    known = target.isin(TARGETS)
    return F.when(~known | target.isNull(), F.raise_error(F.concat(F.lit("unrecognised target: "), F.coalesce(target, F.lit("NULL"))))).otherwise(
        expr.otherwise(F.lit("ubuntu-latest"))
    )


def target_of_suffix(text: Column, template: str = "-{t}") -> Column:
    """The one target ``t`` for which ``text`` ends with ``template`` filled with ``t``; else NULL.

    Longer targets are tried first so that a suffix that is itself the end of another
    target name cannot shadow it.
    """
    expr = None
    for target in sorted(TARGETS, key=len, reverse=True):
        cond = text.endswith(template.format(t=target))
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return expr.otherwise(F.lit(None).cast("string"))

"""Semantic-version parsing as column expressions.

A version is valid when, with everything from its first ``+`` removed (build metadata),
it reads ``MAJOR.MINOR.PATCH`` of decimal digit runs, optionally followed by ``-`` and a
prerelease. It is stable when valid without a prerelease. Ordering is numeric on
(major, minor, patch); compared as text ``1.9.0`` would beat ``1.10.0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORE_PATTERN = r"^([0-9]+)\.([0-9]+)\.([0-9]+)(-(?s:.+))?\z"


def version_core(vers: Column) -> Column:
    """``vers`` without build metadata: the text before its first ``+``."""
    return F.substring_index(vers, "+", 1)


def is_valid_version(vers: Column) -> Column:
    core = version_core(vers)
    return F.coalesce(core.rlike(CORE_PATTERN), F.lit(False))


def is_stable_version(vers: Column) -> Column:
    core = version_core(vers)
    return F.coalesce(core.rlike(r"^[0-9]+\.[0-9]+\.[0-9]+\z"), F.lit(False))


def version_part(vers: Column, index: int) -> Column:
    """Numeric MAJOR (1), MINOR (2) or PATCH (3) of a valid version, else NULL."""
    text = F.regexp_extract(version_core(vers), CORE_PATTERN, index)
    return F.when(is_valid_version(vers), text.try_cast("bigint"))


def with_version_parts(df, vers_col: str = "vers"):
    """Add ``major``, ``minor`` and ``patch`` columns parsed from ``vers_col``."""
    vers = F.col(vers_col)
    return (
        df.withColumn("major", version_part(vers, 1))
        .withColumn("minor", version_part(vers, 2))
        .withColumn("patch", version_part(vers, 3))
    )

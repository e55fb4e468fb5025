"""Building small input tables for tests with the library's own column types."""

from __future__ import annotations

from binforge.sources.tables import TABLE_COLUMNS


def schema_of(name: str, columns: list[str] | None = None) -> str:
    types = TABLE_COLUMNS[name]
    chosen = columns or list(types)
    return ", ".join(f"`{c}` {types[c]}" for c in chosen)


def frame(spark, name: str, rows: list[tuple], columns: list[str] | None = None):
    return spark.createDataFrame(rows, schema_of(name, columns))


def collect_set(df, *columns) -> set[tuple]:
    cols = columns or df.columns
    return {tuple(r) for r in df.select(*cols).collect()}

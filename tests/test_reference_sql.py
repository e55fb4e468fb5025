"""Each job with a reference SQL statement returns exactly the statement's rows."""

from __future__ import annotations

import os

import pytest

from binforge import catalog
from tests.compare import diff_summary, duckdb_connection, duckdb_rows, spark_rows, type_mismatches

WITH_SQL = sorted(name for name in catalog.JOBS if catalog.reference_sql(name) is not None)


DATASETS = ["sf0.01", "odd"]
_connections: dict[str, object] = {}


def _con(data_dir: str):
    if data_dir not in _connections:
        _connections[data_dir] = duckdb_connection(data_dir)
    return _connections[data_dir]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_reference_sql(spark, data_root_dir, out_dir, name, dataset):
    data_dir = os.path.join(data_root_dir, dataset)
    con = _con(data_dir)
    kwargs = {}
    fn = catalog.JOBS[name]
    if "out_dir" in fn.__code__.co_varnames:
        kwargs["out_dir"] = out_dir
    if "ledger_dir" in fn.__code__.co_varnames:
        kwargs["ledger_dir"] = os.path.join(out_dir, "ledger")
    df = fn(spark, data_dir, **kwargs)
    columns, expected = duckdb_rows(con, catalog.reference_sql(name))
    assert df.columns == columns
    assert type_mismatches(df, con, catalog.reference_sql(name)) == []
    got = spark_rows(df)
    assert got == expected, diff_summary(got, expected)

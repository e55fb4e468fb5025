"""The approximate queries against exact answers over the stored tables, within their bounds."""

from __future__ import annotations

import os

import pytest

from binforge import catalog
from tests.compare import duckdb_connection


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_distinct_packages_per_day_within_five_percent(spark, data_root_dir, dataset):
    data_dir = os.path.join(data_root_dir, dataset)
    exact = dict(
        duckdb_connection(data_dir)
        .sql("SELECT CAST(timezone('UTC', ts) AS DATE) AS day, COUNT(DISTINCT crate) FROM install_events GROUP BY 1")
        .fetchall()
    )
    got = {r.day: r.packages_estimate for r in catalog.JOBS["approx_distinct_packages_per_day"](spark, data_dir).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_top_requested_packages_meet_the_bounds(spark, data_root_dir, dataset):
    data_dir = os.path.join(data_root_dir, dataset)
    con = duckdb_connection(data_dir)
    total = con.sql("SELECT COUNT(*) FROM install_events").fetchall()[0][0]
    counts = dict(con.sql("SELECT crate, COUNT(*) FROM install_events WHERE crate IS NOT NULL GROUP BY crate").fetchall())
    ranked = sorted(counts.values(), reverse=True)
    kth = ranked[19] if len(ranked) >= 20 else ranked[-1]
    got = {r.crate: r.estimate for r in catalog.JOBS["approx_top_requested_packages"](spark, data_dir).collect()}
    assert len(got) <= 20
    for crate, n in counts.items():
        if n > 0.02 * total:
            assert crate in got, crate
    for crate, estimate in got.items():
        assert abs(estimate - counts[crate]) <= 0.05 * counts[crate]
        assert counts[crate] * 2 >= kth

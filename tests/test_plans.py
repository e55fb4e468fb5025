"""Plan shapes that matter at scale: pushdown, pruning, bounded windows, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io

import pytest

from binforge import catalog


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_period_filter_reaches_the_scan_and_columns_are_pruned(spark, sf001):
    text = plan_text(catalog.JOBS["requested_packages"](spark, sf001))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in text
    assert "ReadSchema: struct<ts:timestamp,crate:string>" in text


def test_planner_limits_queue_positions_before_the_shuffle(spark, sf001):
    from binforge.plans.backlog import queues_frame
    from binforge.operators.backlog import shuffle_queues

    text = plan_text(shuffle_queues(queues_frame(spark, sf001), 42, 1000))
    assert "WindowGroupLimit" in text


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
HTML_JOBS = {"extract_listings", "top_per_category", "merge_curated", "curated_popular_list"}

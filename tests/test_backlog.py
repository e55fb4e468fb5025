from __future__ import annotations

from datetime import datetime, timezone

from binforge.functions.targets import TARGETS
from binforge.operators import backlog as ops
from binforge.plans import backlog, releases
from tests.rows import collect_set, frame


def _eligible(spark, rows):
    """rows: (queue, target, crate, vers, pos)."""
    return spark.createDataFrame(rows, "queue string, target string, crate string, vers string, pos int")


def test_fair_sample_visits_positions_in_turn_up_to_max_pos(spark):
    t = TARGETS[0]
    rows = [("requested", t, "at-1000", "1.0.0", 1000), ("requested", t, "at-1001", "1.0.0", 1001)]
    picked = collect_set(ops.fair_sample(_eligible(spark, rows), budget=5), "crate")
    assert picked == {("at-1000",)}


def test_fair_sample_respects_budget_and_allows_repeats(spark):
    rows = [(q, t, "same", "1.0.0", 0) for q in ("failed", "requested") for t in TARGETS[:2]]
    rows += [("popular", t, f"p{i}", "1.0.0", i) for t in TARGETS for i in range(5)]
    # position 0 holds 14 entries (4 repeats of one build plus 10 popular ones)
    picks = ops.fair_sample(_eligible(spark, rows), budget=7).collect()
    assert len(picks) == 7 and {r.pos for r in picks} == {0}
    all_first = ops.fair_sample(_eligible(spark, rows), budget=15).collect()
    assert len(all_first) == 15 and sum(1 for r in all_first if r.crate == "same") == 4
    assert sorted(r.pos for r in all_first) == [0] * 14 + [1]


def test_shuffle_is_a_permutation_per_queue_and_popular_shares_one_order(spark):
    rows = [("requested", t, f"c{i}", None) for t in TARGETS[:3] for i in range(50)]
    rows += [("popular", t, f"p{i}", None) for t in TARGETS[:3] for i in range(20)]
    queues = spark.createDataFrame(rows, "queue string, target string, crate string, version string")
    shuffled = ops.shuffle_queues(queues, seed=7).collect()
    for t in TARGETS[:3]:
        pos = sorted(r.pos for r in shuffled if r.target == t and r.queue == "requested")
        assert pos == list(range(50))
    orders = {t: [r.crate for r in sorted((r for r in shuffled if r.target == t and r.queue == "popular"), key=lambda r: r.pos)]
              for t in TARGETS[:3]}
    assert orders[TARGETS[0]] == orders[TARGETS[1]] == orders[TARGETS[2]]
    assert orders[TARGETS[0]] != sorted(orders[TARGETS[0]])
    limited = ops.shuffle_queues(queues, seed=7, max_pos=9).collect()
    assert len(limited) == 10 * 6


def test_exclusion_covers_every_version(spark):
    queues = spark.createDataFrame(
        [("requested", "t1", "bad", "1.0.0"), ("requested", "t1", "bad", None), ("requested", "t2", "bad", "1.0.0"),
         ("requested", "t1", None, None)],
        "queue string, target string, crate string, version string",
    )
    excluded = spark.createDataFrame([("t1", "bad", 5)], "target string, crate string, failures bigint")
    assert collect_set(ops.without_excluded(queues, excluded), "target", "crate") == {("t2", "bad"), ("t1", None)}


def test_queue_sizes_include_empty_queues(spark):
    queues = spark.createDataFrame([("failed", TARGETS[0], "a", None)], "queue string, target string, crate string, version string")
    sizes = ops.queue_sizes(queues).collect()
    assert len(sizes) == 30 and sum(r.items for r in sizes) == 1


def test_build_orders_fail_on_an_unknown_target(spark):
    import pytest

    picks = spark.createDataFrame([("a", "1.0.0", "sparc-sun-solaris", "", False)],
                                  "crate string, version string, target string, features string, no_default_features boolean")
    with pytest.raises(Exception, match="unrecognised target"):
        ops.build_orders(picks).collect()


def test_bucketed_numbering_equals_one_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rows = [("requested", t, f"c{i}", None if i % 7 == 0 else f"1.{i % 3}.0") for t in TARGETS[:4] for i in range(300)]
    rows += [("failed", TARGETS[0], None, None), ("failed", TARGETS[0], "", None)]
    queues = spark.createDataFrame(rows, "queue string, target string, crate string, version string")
    got = collect_set(ops.shuffle_queues(queues, seed=3, hash_prefix=2))
    keyed = queues.withColumn("_k", ops.row_shuffle_key(3, F.col("queue"), F.col("target"), F.col("crate"), F.col("version")))
    w = Window.partitionBy("queue", "target").orderBy("_k", "crate", "version")
    expected = collect_set(keyed.select("queue", "target", "crate", "version", (F.row_number().over(w) - 1).cast("int").alias("pos")))
    assert got == expected


def test_every_planner_job_can_take_its_demand_from_raw_reports(spark, out_dir):
    day, target = datetime(2026, 11, 30, tzinfo=timezone.utc), TARGETS[0]
    tables = {
        "version_index": [(name, "1.0.0", "c", False, {}, None, 0) for name in ("stored", "reported")],
        "install_events": [(day, "stored", None, target, None, "not-found", 1)],
        "install_reports": [(day, f"crate=reported&target={target}&status=not-found")],
        "release_assets": [], "failure_ledger": [], "crates": [], "crate_versions": [], "default_versions": [], "crate_downloads": [],
    }
    for name, rows in tables.items():
        frame(spark, name, rows).write.parquet(f"{out_dir}/{name}.parquet")
    for job in (backlog.build_queues, backlog.next_builds, releases.unbuilt_candidates, releases.unserved_demand):
        assert {row.crate for row in job(spark, out_dir).collect()} == {"stored"}
        assert {row.crate for row in job(spark, out_dir, from_reports=True).collect()} == {"reported"}

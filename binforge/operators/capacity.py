"""What a daily build budget would have achieved: the recorded demand, replayed day by day."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from datetime import date, timedelta

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from binforge.session import ship_library

BUILD = ["target", "crate", "version"]
#: Tasks of each replay after the first, which has as many as Spark gives it.
NARROWING = (16, 1)


def replay(demand: Iterable[tuple], last: date, budget: int) -> Iterator[tuple]:
    """The builds (target, crate, version) done until ``last``, each with its day.

    ``demand`` has (day, target, crate, version, requests), ordered by day. At the end of each day
    the ``budget`` builds with the most requests so far are done, ties in text order. A
    build's place in the queue is renewed when its requests grow; outdated places are skipped.
    """
    requests: dict[tuple, int] = {}
    queue: list[tuple] = []
    day = None

    def finish(day: date, until: date) -> Iterator[tuple]:
        while queue and day < until:
            left = budget
            while queue and left:
                count, build = heapq.heappop(queue)
                if requests[build] == -count:
                    requests[build] = -1
                    left -= 1
                    yield *build, day
            day += timedelta(1)

    for today, target, crate, version, n in demand:
        if day is not None and today > day:
            yield from finish(day, today)
        day, build = today, (target, crate, version)
        if requests.get(build, 0) >= 0:
            requests[build] = requests.get(build, 0) + n
            heapq.heappush(queue, (-requests[build], build))
    if day is not None:
        yield from finish(day, last + timedelta(1))


def builds_done(demand: DataFrame, last: date, budget: int) -> DataFrame:
    """The builds done in a replay of all ``demand`` (build, day, requests), each with its day.

    A replay of only some builds does each of them no later than the full replay, as fewer
    compete for the budget. So every task replays its share of the builds and passes on those
    it does: at most the budget times the days, however large the demand is. The last
    replay sees only these and gives the days of the full one.
    """

    def tasks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for frame in frames for row in frame.itertuples(index=False, name=None))
        done = list(replay(rows, last, budget))
        yield pd.DataFrame(done, columns=[*BUILD, "done"])

    ship_library(demand.sparkSession)

    def step(rows: DataFrame) -> DataFrame:
        ordered = rows.select("day", *BUILD, "requests").sortWithinPartitions("day")
        return ordered.mapInPandas(tasks, "target string, crate string, version string, done date")

    done = step(demand.repartition(*BUILD))
    for count in NARROWING:
        done = step(demand.join(done.select(*BUILD), BUILD, "left_semi").repartition(count, *BUILD))
    return done


def capacity_replay(demand: DataFrame, budget: int) -> DataFrame:
    """Per day: requests served and missed, builds done at its end, and builds still waiting.

    A request is served if its build was done on an earlier day. ``demand`` has one row per
    build and day with its ``requests``; it is saved first, as every step reads it.
    """
    if budget < 0:
        raise ValueError("the budget must not be negative")
    demand = demand.filter("day is not null").checkpoint()
    first, last = demand.agg(F.min("day"), F.max("day")).first()
    days = demand.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day"))
    done = builds_done(demand, last, budget).checkpoint()
    early = F.coalesce(F.col("done") < F.col("day"), F.lit(False))
    events = demand.join(done, BUILD, "left").groupBy("day").agg(
        F.sum(F.when(early, F.col("requests"))).alias("served"), F.sum(F.when(~early, F.col("requests"))).alias("missed")
    )
    asked = demand.groupBy(*BUILD).agg(F.min("day").alias("day")).groupBy("day").agg(F.count(F.lit(1)).alias("asked"))
    built = done.groupBy(F.col("done").alias("day")).agg(F.count(F.lit(1)).alias("builds"))
    table = days.join(events, "day", "left").join(asked, "day", "left").join(built, "day", "left").fillna(0)
    so_far = Window.orderBy("day")  # one row per day
    return table.select("day", "served", "missed", "builds", F.sum(F.col("asked") - F.col("builds")).over(so_far).alias("waiting"))

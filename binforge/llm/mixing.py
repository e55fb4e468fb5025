"""Mixing sources to target weights by hash thresholds.

Every document has a fixed random-looking hash. A source's share of the mix is a number of
whole repeats of the source plus all documents whose hash lies below a threshold. The
threshold is found from histograms: words per source and hash bucket show in which bucket
the budget runs out, and only that bucket is split further. Nothing is sorted, and the
final choice is a filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from binforge.llm.storage import SPACE, save

#: Each histogram splits a bucket into 2**STEP_BITS; LEVELS of them tell 2**48 hashes apart.
STEP_BITS = 12
LEVELS = 4
HASH_BITS = STEP_BITS * LEVELS


def word_count(text: str = "text") -> Column:
    """The number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """Per source its ``target`` words, from ``source, source_size``.

    Sources take the ``weights`` in code point order, null last, starting again when they
    run out. The targets add up to all words. None exceeds ``max_repeats`` times its
    source's size: what a source cannot take is shared by weight among the others.

    Sorted by the level at which sources fill up, the first ones are full, and the others
    share the rest: the first level that its source cannot fill is the one for all others.
    """
    listed = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(listed) - 1) % len(weights) + 1)
    cap = F.col("source_size") * F.lit(float(max_repeats))
    ranked = sizes.select("source", "source_size", weight.cast("double").alias("weight"), cap.alias("cap"))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    levels = ranked.withColumn("level", left / sharing)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    # Once a level fits its source it stays the same for all later ones; take the first.
    level = F.first(fits, ignorenulls=True).over(filling.rowsBetween(Window.unboundedPreceding, 0))
    target = F.coalesce(F.least("cap", level * F.col("weight")), F.col("cap"))
    return levels.select("source", "source_size", target.alias("target"))


def hash_thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source the hash below which documents make up its ``budget`` of words.

    ``sized`` has ``source, size, hash`` and ``budgets`` has ``source, budget``. The result
    adds ``threshold``; the words below it miss the budget by half the last document at most.
    """
    open_buckets = budgets.withColumns({"prefix": F.lit(0).cast("bigint"), "left": F.col("budget")})
    for level in range(1, LEVELS + 1):
        bits_below = HASH_BITS - level * STEP_BITS
        bucket = F.shiftright("s.hash", bits_below)
        inside = (F.col("s.source").eqNullSafe(F.col("b.source"))) & (
            F.shiftright("s.hash", bits_below + STEP_BITS) == F.col("b.prefix")
        )
        totals = (
            sized.alias("s").join(open_buckets.alias("b"), inside)
            .groupBy("b.source", "b.budget", "b.left", bucket.alias("bucket")).agg(F.sum("s.size").alias("words"))
        )
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        summed = totals.withColumn("before", upto - F.col("words")).where(F.col("before") <= F.col("left"))
        last = summed.groupBy("source", "budget", "left").agg(F.max(F.struct("bucket", "before", "words")).alias("last"))
        open_buckets = save(
            last.select(
                "source", "budget", F.col("last.bucket").alias("prefix"), F.col("last.words").alias("words"),
                (F.col("left") - F.col("last.before")).alias("left"),
            ),
            "boundaries",
        )
    nearest = F.when(F.col("left") * 2 > F.col("words"), F.col("prefix") + 1).otherwise(F.col("prefix"))
    return open_buckets.select("source", nearest.alias("threshold"))


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3) -> tuple[DataFrame, DataFrame]:
    """Sizes of the documents and, per source, how the mix takes them.

    The first table has ``doc_id, source, size, hash``; the second ``source, source_size,
    target, repeats, threshold``: every document is taken ``repeats`` times, and once more
    if its hash is below the threshold.
    """
    sized = save(docs.select("doc_id", "source", word_count().alias("size"), _hash().alias("hash")), "sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    share = F.col("target") / F.col("source_size")
    repeats = F.when(F.col("source_size") > 0, F.least(F.floor(share), F.lit(max_repeats))).otherwise(0).cast("int")
    targets = source_targets(sizes, weights, max_repeats).withColumn("repeats", repeats)
    targets = save(targets.withColumn("budget", F.col("target") - F.col("repeats") * F.col("source_size")), "targets")
    thresholds = hash_thresholds(sized, targets.select("source", "budget"))
    plan = targets.alias("t").join(thresholds.alias("h"), F.expr("t.source <=> h.source"), "left")
    return sized, save(plan.select("t.*", "h.threshold").drop("budget"), "plan")


def _hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)


def _times(hash_: str = "hash") -> Column:
    return F.col("repeats") + F.when(F.col(hash_) < F.col("threshold"), 1).otherwise(0)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """How many words the mix takes from every document.

    Takes ``doc_id, text, source``; other columns are ignored. Returns one row per input
    row: ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words the mix should
    take from the source) and ``taken``, a multiple of the size. A document's choice
    depends on its id and text alone, so reruns agree and repeated rows are treated alike.
    Null is a source of its own, and a null or empty text has size 0.
    """
    sized, plan = mix_plan(docs, weights, max_repeats)
    return sized.alias("s").join(plan.alias("p"), F.expr("s.source <=> p.source")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _times()).alias("taken")
    )


def take_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """The documents of the mix, each as many times as it is taken, columns unchanged."""
    plan = mix_plan(docs, weights, max_repeats)[1]
    rows = docs.select(F.struct("*").alias("doc"), "source", _hash().alias("hash"))
    taken = rows.alias("s").join(plan.alias("p"), F.expr("s.source <=> p.source"))
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), _times()))).select("doc.*")

"""Documents whose sets of word sequences overlap, by an exact Jaccard join.

Every set lists its shingles in one order that all sets share, with very frequent ones last.
Two similar sets then have several of their first shingles in common, so an index of these
first shingles finds every pair. Relations between sets save most of the comparing:

* Lists of the index are cut into blocks of sets of similar size. How far back a set has a
  shingle limits the sizes of its partners in that list, so other blocks are skipped.
* Many near copies of one text share long lists. There each set is compared only with a
  leader, and its difference from the leader is kept. How the set relates to the group's
  centre, and to any other set of the group, follows from these small differences.

Shingles and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from binforge.llm.components import component_roots
from binforge.llm.storage import discard_tables, prepare_workers, save, save_parts, split_by_id

#: Random odd factors, one for each word of a shingle; more are drawn as needed.
_SEED = 20
#: Shingles in common that make a pair worth comparing; each adds one to the part that is indexed.
SHARED = 4
#: Hash slots in which frequencies are counted, and how many of them count as frequent.
SLOTS, FREQUENT = 1 << 22, 1 << 16
#: Sets in one list from which on they are compared by way of a leader.
CROWD = 64
#: Parts in which the index is built and searched, so that only one part's rows are shuffled at a time.
PARTS = 4


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """The distinct word sequences of a UTF-8 text as sorted 64-bit hashes; A to Z count as lower case.

    A text with fewer words has one sequence, all of them; a text without words has none.
    """
    words = np.fromiter(map(xxh64_intdigest, text.lower().split()), np.uint64)
    width = min(width, len(words))
    if not width:
        return words
    factors = np.random.default_rng(_SEED).integers(1 << 63, size=width, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    n_shingles = len(words) - width + 1
    hashes = np.zeros(n_shingles, np.uint64)
    for i, factor in enumerate(factors):
        hashes += words[i : i + n_shingles] * factor
    return np.unique(hashes)


def _texts(docs: DataFrame) -> DataFrame:
    prepare_workers(docs.sparkSession)
    return docs.select("doc_id", F.col("text").cast("binary").alias("text"))


def frequent_slots(docs: DataFrame, width: int) -> np.ndarray:
    """Hash slots of the most frequent shingles, rising with frequency; at most ``FREQUENT``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(SLOTS, np.int64)
        for batch in batches:
            found = [shingle_set(text.as_py() or b"", width) for text in batch.column(1)]
            totals += np.bincount((np.concatenate(found) % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        most = np.argpartition(totals, -FREQUENT)[-FREQUENT:]
        most = most[totals[most] > 2]
        yield pa.RecordBatch.from_arrays([pa.array(most), pa.array(totals[most])], ["slot", "seen"])

    counts = _texts(docs).mapInArrow(count, "slot bigint, seen bigint").groupBy("slot").agg(F.sum("seen").alias("seen"))
    rows = counts.orderBy(F.desc("seen"), "slot").limit(FREQUENT).collect()  # a fixed number of rows
    return np.array([row.slot for row in reversed(rows)], np.int64)


def indexed_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id, set_id, size, first``: each document's set, and the shingles by which to look it up."""
    ranks = frequent_slots(docs, width)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = np.zeros(SLOTS, np.int32)
        rank[ranks] = np.arange(1, len(ranks) + 1)
        for batch in batches:
            ids, sizes, firsts = [], [], []
            for text in batch.column(1):
                found = shingle_set(text.as_py() or b"", width)
                n_first = min(len(found), len(found) - -(-percent * len(found) // 100) + SHARED)
                order = np.lexsort((found, rank[(found % np.uint64(SLOTS)).astype(np.int64)]))
                ids.append(np.uint64(xxh64_intdigest(found.tobytes())).astype(np.int64) if len(found) else None)
                sizes.append(len(found))
                firsts.append(found[order[:n_first]].view(np.int64))
            columns = [batch.column(0), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(firsts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "set_id", "size", "first"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return _texts(docs).mapInArrow(index, f"doc_id {id_type}, set_id bigint, size bigint, first array<bigint>")


def whole_sets(docs: DataFrame, sets: DataFrame, needed: DataFrame, width: int) -> DataFrame:
    """``set_id, shingles`` of the sets in ``needed``, from one document of each."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text.as_py() or b"", width) for text in batch.column(1)]
            ids = [np.uint64(xxh64_intdigest(s.tobytes())).astype(np.int64) for s in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))], ["set_id", "shingles"]
            )

    chosen = sets.join(needed, "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("chosen"))
    # Most texts are not needed; a filter leaves these out before the join moves any text.
    _, maybe = split_by_id(_texts(docs), chosen.select(F.col("chosen").alias("doc_id")))
    texts = maybe.join(chosen.select("chosen"), F.col("doc_id").eqNullSafe(F.col("chosen")), "left_semi").select("doc.*")
    return texts.mapInArrow(hash_texts, "set_id bigint, shingles array<bigint>").dropDuplicates(["set_id"])


def _close(difference: Column, sizes: Column, percent: int) -> Column:
    """Whether sets of these sizes, in sum, that differ in so many shingles are similar enough."""
    return difference * (100 + percent) <= sizes * (100 - percent)


def _block(size: Column) -> Column:
    return F.floor(F.log(size.cast("double")) * 10).cast("int")


def _pairs(probes: DataFrame, entries: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` from the same lists whose sizes and places allow them to be similar, once per list.

    ``a`` is the larger set. The further back it has the shingle, the smaller its partner
    must be, so it looks into fewer blocks of the list, or into none.
    """
    least = F.ceil(F.col("size") * percent / 100)
    most = F.least("size", F.floor((F.col("size") - F.col("place") + SHARED - 1) * (100 + percent) / percent) - F.col("size"))
    a = probes.where(most >= least).select(
        "shingle", F.col("set_id").alias("a"), F.col("size").alias("a_size"), F.col("root").alias("a_root"), most.alias("most"),
        F.explode(F.sequence(_block(least), _block(most))).alias("block"),
    )
    b = entries.select(
        "shingle", F.col("set_id").alias("b"), F.col("size").alias("b_size"), F.col("root").alias("b_root"),
        F.col("place").alias("b_place"), _block(F.col("size")).alias("block"),
    )
    overlap = (F.col("a_size") + F.col("b_size")) * percent / (100 + percent)
    fits = (F.col("b_size") <= F.col("most")) & (F.col("b_size") * 100 >= F.col("a_size") * percent)
    fits &= F.col("b_size") - F.col("b_place") + SHARED - 1 >= overlap
    once = (F.col("b_size") < F.col("a_size")) | (F.col("a") < F.col("b"))
    return a.join(b, ["shingle", "block"]).where(fits & once & (F.col("a_root") != F.col("b_root"))).select("a", "b", "a_size", "b_size")


def _compare(pairs: DataFrame, shingles: DataFrame, percent: int) -> list[DataFrame]:
    """The links ``a, b`` among ``a, b, a_size, b_size``, from whole sets; in parts, as each pair carries a set along."""
    sizes = F.col("a_size") + F.col("b_size")

    def compare(part: int) -> DataFrame:
        some = pairs.where(F.pmod("a", F.lit(PARTS)) == part)
        both = some.join(shingles.toDF("a", "a_set"), "a").join(shingles.toDF("b", "b_set"), "b")
        return both.where(_close(sizes - 2 * F.size(F.array_intersect("a_set", "b_set")), sizes, percent)).select("a", "b")

    return [compare(part) for part in range(PARTS)]


def _differences(members: DataFrame, shingles: DataFrame) -> DataFrame:
    """Adds to ``leader, set_id, size`` the shingles that only one of leader and set has."""
    both = members.join(shingles, "set_id").join(shingles.toDF("leader", "leads"), "leader")
    difference = F.concat(F.array_except("shingles", "leads"), F.array_except("leads", "shingles"))
    return both.select("leader", "set_id", "size", difference.alias("difference"))


def _between(one: str, other: str) -> Column:
    """In how many shingles two sets of a group differ, from their differences from its leader."""
    return F.size(one) + F.size(other) - 2 * F.size(F.array_intersect(one, other))


def _links_to_centres(members: DataFrame, percent: int) -> DataFrame:
    """Links of each set with its leader's group centre, the set that is most like the others.

    The centre differs from the leader in what most sets of the group do.
    """
    changes = members.select("leader", "set_id", F.explode("difference").alias("shingle"))
    group = members.groupBy("leader").agg(F.count("*").alias("members"))
    usual = changes.groupBy("leader", "shingle").agg(F.count("*").alias("n")).join(group, "leader").where("2 * n > members")
    shared = changes.join(usual.select("leader", "shingle"), ["leader", "shingle"]).groupBy("leader", "set_id").agg(F.count("*").alias("n"))
    distance = F.size("difference") - 2 * F.coalesce("n", F.lit(0))
    best = F.min(F.struct(distance.alias("distance"), "set_id", "size", "difference")).alias("c")
    centres = members.join(shared, ["leader", "set_id"], "left").groupBy("leader").agg(best)
    near = members.join(centres, "leader").where(_close(_between("difference", "c.difference"), F.col("size") + F.col("c.size"), percent))
    return near.select(F.col("set_id").alias("a"), F.col("c.set_id").alias("b"))


def _with_roots(entries: DataFrame, links: DataFrame) -> DataFrame:
    roots = component_roots(links).withColumnRenamed("node", "set_id")
    return entries.drop("root").join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))


def similar_sets(docs: DataFrame, sets: DataFrame, width: int, percent: int, crowd: int = CROWD) -> DataFrame:
    """Links ``a, b`` between sets that join all groups of similar sets; ``sets`` as from :func:`indexed_sets`."""
    distinct = save(sets.where("size > 0").select("set_id", "size", "first").dropDuplicates(["set_id"]), "distinct")
    postings = distinct.select("set_id", "size", F.posexplode("first").alias("place", "shingle"))
    # Most shingles occur once; a short key finds the others, and the few it mistakes for them find no partner.
    short = (F.col("shingle").bitwiseAND(F.lit(0xFFFFFFFF)) - 2**31).cast("int").alias("key")

    def repeated(part: int) -> DataFrame:
        found = postings.withColumn("key", short).where(F.pmod("key", F.lit(PARTS)) == part)
        lists = found.groupBy("key").agg(F.count("*").alias("length")).where("length > 1")
        return found.join(lists, "key").drop("key").withColumn("root", F.col("set_id"))

    entries = save_parts(map(repeated, range(PARTS)), "postings")
    discard_tables(distinct)

    weights = entries.groupBy("set_id").agg(F.sum("length").alias("weight"), F.count_if(F.col("length") > crowd).alias("crowded"))
    weights = save(weights, "weights")
    crowded = entries.where(F.col("length") > crowd)
    pairs = _pairs(entries.where(F.col("length") <= crowd), entries.where(F.col("length") <= crowd), percent)
    pairs = pairs.groupBy("a", "b", "a_size", "b_size").agg(F.count("*").alias("shared"))
    in_crowds = weights.where("crowded > 0").select("set_id", "crowded")
    pairs = pairs.join(in_crowds.toDF("a", "a_crowded"), "a", "left").join(in_crowds.toDF("b", "b_crowded"), "b", "left")
    enough = F.least(F.lit(SHARED), F.ceil((F.col("a_size") + F.col("b_size")) * percent / (100 + percent)))
    unseen = F.coalesce(F.least(F.coalesce("a_crowded", F.lit(0)), F.coalesce("b_crowded", F.lit(0))), F.lit(0))
    pairs = save(pairs.where(F.col("shared") + unseen >= enough).select("a", "b", "a_size", "b_size"), "pairs")

    leaders = crowded.join(weights, "set_id").groupBy("shingle").agg(F.max(F.struct("weight", "set_id")).alias("leader"))
    members = crowded.join(leaders, "shingle").groupBy("set_id", "size").agg(F.max("leader").alias("leader"))
    members = save(members.select("set_id", "size", F.col("leader.set_id").alias("leader")), "members")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).union(members.select("set_id")).distinct()
    shingles = save(whole_sets(docs, sets, needed, width), "shingles")
    members = save(_differences(members, shingles), "members")

    links = save_parts([*_compare(pairs, shingles, percent), _links_to_centres(members, percent)], "links")
    crowded = save(_with_roots(crowded, links), "postings")
    discard_tables(entries)
    # What is left are pairs from crowded lists that no link joins yet. Most lists hold one group and
    # few other sets; only pairs with one of the others are looked at.
    by_root = crowded.groupBy("shingle", "root").agg(F.count("*").alias("n"))
    main = by_root.groupBy("shingle").agg(F.max(F.struct("n", "root")).alias("m"), F.count("*").alias("groups")).where("groups > 1")
    open_lists = crowded.join(main.select("shingle", F.col("m.root").alias("main")), "shingle")
    others, largest = open_lists.where("root != main"), open_lists.where("root = main")
    rest = _pairs(others, open_lists, percent).union(_pairs(largest, others, percent)).distinct()
    one, other = members.drop("size"), members.drop("size")
    rest = save(
        rest.join(one.toDF("a_leader", "a", "a_difference"), "a").join(other.toDF("b_leader", "b", "b_difference"), "b"), "pairs"
    )
    kin = F.col("a_leader") == F.col("b_leader")
    derived = rest.where(kin & _close(_between("a_difference", "b_difference"), F.col("a_size") + F.col("b_size"), percent))
    compared = _compare(rest.where(~kin).select("a", "b", "a_size", "b_size"), shingles, percent)
    found = save_parts([links, derived.select("a", "b"), *compared], "links")
    discard_tables(shingles)
    return found


def similar_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, crowd: int = CROWD) -> DataFrame:
    """Group documents whose sets of word sequences are similar, directly or through others.

    Takes ``doc_id, text``; other columns are ignored. Two sets are similar when what they
    share is at least ``percent`` of what they have together. Returns one row per input row:
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the group
    (null if no member has one). Texts without words are each on their own; repeated rows
    are repeated in the result.
    """
    sets = save(indexed_sets(docs, shingle_words, percent), "sets")
    roots = component_roots(similar_sets(docs, sets, shingle_words, percent, crowd)).withColumnRenamed("node", "set_id")
    firsts = sets.where("size > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    rooted = firsts.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.select("set_id", "root").join(groups, "root").select("set_id", "component_id")
    return sets.join(named, "set_id", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )

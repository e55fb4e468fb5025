"""Phrases whose words stand together more often than chance, per language.

A phrase is frequent only if the two phrases that it consists of but for its last or first
word are. So frequent words are counted first, then neighbouring words, then neighbouring
pairs and so on: at each length the frequent phrases are ranked anew and take the part of
the words before.

Neighbours with high ranks meet often. They fall into tiles, small tables of counts that
a pair of ranks addresses directly. All other pairs are sorted and counted as a list.

Words and phrases are told apart by 64-bit hashes; each language has hashes of its own.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from binforge.llm.storage import prepare_workers, save

_CUT = ".,;:!?\n\v\f\r"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + _CUT.encode(), b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(_CUT))
#: Phrases that get ranks, and the ranks on each side of a tile.
RANKED, TILE_BITS = 1 << 16, 10
#: A tile with at least so many pairs is counted as a table.
DENSE = 1 << 15
#: Pairs, or different words, that a task holds before it counts them and passes the counts on.
HELD = 1 << 22
#: Bits of the filter for frequent phrases. Its size is fixed; a fuller one only lets more pass.
FILTER_BITS = 26
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def words_and_cuts(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text in order, with a line feed wherever a piece ends."""
    return list(filter(None, text.translate(_PLAIN).replace(b"\n", b" \n ").split(b" ")))


class WordHashes(dict):
    """The hashes of the words of a language, computed once each; a cut has 0."""

    def __init__(self, lang: str):
        super().__init__({b"\n": 0})
        self.seed = xxh64_intdigest(lang)

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxh64_intdigest(word, self.seed)
        return found


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of a phrase, from those of its words but the last and but the first."""
    return left * _LEFT + right * _RIGHT


@dataclass
class Frequent:
    """The frequent phrases of one length, in a form of bounded size.

    ``top`` has the sorted hashes of the most frequent ones and ``ranks`` their ranks;
    ``bits`` is a filter that all frequent ones pass, and few others.
    """

    top: np.ndarray
    ranks: np.ndarray
    bits: np.ndarray

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes & np.uint64((1 << FILTER_BITS) - 1)
        return (self.bits[(slots >> np.uint64(6)).astype(np.int64)] >> (slots & np.uint64(63))) & np.uint64(1) != 0

    def rank(self, hashes: np.ndarray) -> np.ndarray:
        """The rank of each phrase; -1 for those that have none."""
        if not len(self.top):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.top, hashes), len(self.top) - 1)
        return np.where(self.top[at] == hashes, self.ranks[at], -1)


def frequent_phrases(units: DataFrame) -> Frequent:
    """What workers need to know of ``units``, which has ``hash`` and ``a``, the number of occurrences."""
    ranked = save(units.orderBy(F.desc("a"), "hash").limit(RANKED).select("hash", "a"), "ranks").toPandas()
    top = ranked.sort_values(["a", "hash"], ascending=[False, True])["hash"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(top)
    slot = F.col("hash").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), slot.bitwiseAND(F.lit(63)).cast("int"))
    found = units.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return Frequent(top[order], order, bits)


def count_pairs(left: np.ndarray, right: np.ndarray, frequent: Frequent) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different pairs and how often each occurs."""
    row, column = frequent.rank(left), frequent.rank(right)
    tiles = np.where((row >= 0) & (column >= 0), (row >> TILE_BITS) * (RANKED >> TILE_BITS) + (column >> TILE_BITS), -1)
    by_rank = np.empty_like(frequent.top)
    by_rank[frequent.ranks] = frequent.top
    counted, side = [], (1 << TILE_BITS) - 1
    for tile in np.flatnonzero(np.bincount(tiles[tiles >= 0]) >= DENSE):
        inside = tiles == tile
        table = np.bincount((row[inside] & side) << TILE_BITS | column[inside] & side)
        cells = np.flatnonzero(table)
        first, second = divmod(int(tile), RANKED >> TILE_BITS)
        counted.append((by_rank[(first << TILE_BITS) + (cells >> TILE_BITS)], by_rank[(second << TILE_BITS) + (cells & side)], table[cells]))
        tiles[inside] = -2
    left, right = left[tiles != -2], right[tiles != -2]
    _, at, n = np.unique(joined(left, right), return_index=True, return_counts=True)
    counted.append((left[at], right[at], n))
    return tuple(map(np.concatenate, zip(*counted, strict=True)))


def _texts(docs: DataFrame) -> DataFrame:
    prepare_workers(docs.sparkSession)
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang, phrase, a``: how often each word occurs in each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, words in counts.items():
                words.pop(b"\n", None)
                columns = [pa.array([lang] * len(words), pa.string()), pa.array(list(words), pa.binary()), pa.array(list(words.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "a"])
            counts.clear()

        for batch in batches:
            for lang, text in zip(*batch.columns, strict=True):
                counts[lang.as_py()].update(words_and_cuts(text.as_py()))
            if sum(map(len, counts.values())) > HELD // 4:
                yield from flush()
        yield from flush()

    found = _texts(docs).mapInArrow(count, "lang string, phrase binary, a bigint")
    return found.groupBy("lang", "phrase").agg(F.sum("a").alias("a")).withColumn("phrase", F.col("phrase").cast("string"))


def neighbour_counts(docs: DataFrame, levels: list[Frequent]) -> DataFrame:
    """``left, right, a``: how often two phrases of the last level, one word apart, follow each other."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held = [], 0

        def flush() -> pa.RecordBatch:
            left, right, n = count_pairs(*map(np.concatenate, zip(*held, strict=True)), levels[-1])
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(left.view(np.int64)), pa.array(right.view(np.int64)), pa.array(n)], ["left", "right", "a"])

        known_words: dict[str, WordHashes] = {}
        for batch in batches:
            found = []
            for lang, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if lang not in known_words:
                    known_words[lang] = WordHashes(lang)
                words = words_and_cuts(text + b"\n")
                found.append(np.fromiter(map(known_words[lang].__getitem__, words), np.uint64, len(words)))
            if sum(map(len, known_words.values())) > HELD // 4:
                known_words.clear()
            hashes = np.concatenate(found)
            known = (hashes != 0) & levels[0].holds(hashes)
            for level in levels[1:]:
                hashes, known = joined(hashes[:-1], hashes[1:]), known[:-1] & known[1:]
                known[known] = level.holds(hashes[known])
            starts = np.flatnonzero(known[:-1] & known[1:])
            held.append((hashes[starts], hashes[starts + 1]))
            n_held += len(starts)
            if n_held > HELD:
                yield flush()
                n_held = 0
        if held:
            yield flush()

    return _texts(docs).mapInArrow(count, "left bigint, right bigint, a bigint").groupBy("left", "right").agg(F.sum("a").alias("a"))


@F.pandas_udf(LongType())
def _word_hash(lang: pd.Series, word: pd.Series) -> pd.Series:
    hashes = [xxh64_intdigest(w, xxh64_intdigest(code)) for code, w in zip(lang, word, strict=True)]
    return pd.Series(np.array(hashes, np.uint64).view(np.int64))


@F.pandas_udf(LongType())
def _phrase_hash(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series(joined(left.to_numpy(np.int64).view(np.uint64), right.to_numpy(np.int64).view(np.uint64)).view(np.int64))


def frequent_by_length(docs: DataFrame, longest: int, at_least: int) -> tuple[DataFrame, list[DataFrame]]:
    """``lang, n`` (all words), and a table of the frequent phrases of each length.

    These have ``lang, hash, phrase, a``, the hashes ``left`` and ``right`` of the phrase
    without its last and first word, and the counts of everything it starts and ends with,
    by length: ``starts`` and ``ends``.
    """
    words = save(word_counts(docs), "words")
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    units = words.where(F.col("a") >= at_least).withColumn("hash", _word_hash("lang", "phrase"))
    lengths = [save(units.withColumns({"starts": F.array("a"), "ends": F.array("a")}), "phrases")]
    levels: list[Frequent] = []
    for _ in range(longest - 1):
        levels.append(frequent_phrases(lengths[-1]))
        pairs = neighbour_counts(docs, levels).where(F.col("a") >= at_least)
        left = lengths[-1].select(F.col("hash").alias("left"), "lang", F.col("phrase").alias("begin"), F.col("starts"))
        right = lengths[-1].select(F.col("hash").alias("right"), F.substring_index("phrase", " ", -1).alias("last"), F.col("ends"))
        found = pairs.join(left, "left").join(right, "right").select(
            "lang", F.concat_ws(" ", "begin", "last").alias("phrase"), "a", _phrase_hash("left", "right").alias("hash"), "left", "right",
            F.array_append("starts", F.col("a")).alias("starts"), F.array_append("ends", F.col("a")).alias("ends"),
        )
        lengths.append(save(found, "phrases"))
    return totals, lengths


def _scored(units: DataFrame, words: int) -> DataFrame:
    """Adds the cut with the lowest score: ``l``, ``r`` and ``score``."""
    cuts = [
        F.struct(
            F.expr(f"cast(a as decimal(20, 0)) * 2000000 div (starts[{k - 1}] + ends[{words - k - 1}])").alias("score"),
            F.lit(k).alias("k"), F.col("starts")[k - 1].alias("l"), F.col("ends")[words - k - 1].alias("r"),
        )
        for k in range(1, words)
    ]
    lowest = F.array_min(F.array(*cuts))
    return units.withColumn("cut", lowest).select("lang", "hash", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, longest: int = 4, at_least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """The phrases of each language that hold together best.

    Takes ``text, lang``; other columns are ignored. A null text is empty and a null
    language is ``und``; repeated rows count each time. Texts are cut at punctuation and
    line ends, and phrases of 2 to ``longest`` words that occur ``at_least`` so often are
    scored at their weakest cut into two parts: two millions times the phrase's count
    over the sum of both parts' counts. A phrase is left out if a longer one accounts for ``covered`` percent
    of its occurrences.

    Returns ``lang, rank, phrase, a, l, r, n, score``: the counts of the phrase, of both
    parts and of all words in the language; at most ``top`` rows per language.
    """
    totals, lengths = frequent_by_length(docs, longest, at_least)
    found = []
    for words, units in enumerate(lengths[1:], 2):
        scored = _scored(units, words)
        if words < longest:
            # If a phrase two words longer covers this one, so does the one between them.
            longer = lengths[words].select(F.explode(F.array("left", "right")).alias("hash"), F.col("a").alias("inside"))
            scored = scored.join(longer.groupBy("hash").agg(F.max("inside").alias("inside")), "hash", "left")
            share = F.coalesce("inside", F.lit(0)).cast("decimal(20,0)") * 100
            scored = scored.where(share < F.col("a").cast("decimal(20,0)") * covered).drop("inside")
        found.append(scored)
    everything = found[0]
    for scored in found[1:]:
        everything = everything.unionByName(scored)
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each part first, so that no task sorts all phrases of a language.
    part = Window.partitionBy("lang", F.pmod("hash", F.lit(64))).orderBy(*order)
    best = everything.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

"""Source mixes and packed sequences: their laws, over small made-up documents."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from binforge.llm.mixing import mix_sources, source_targets, take_mix
from binforge.llm.packing import best_two_fit, pack_documents


def shared_out(sizes: list[int], weights: list[float], most: int) -> list[float]:
    """Share all words by weight; whatever exceeds a limit is shared among the others, again and again."""
    full: set[int] = set()
    while True:
        left = sum(sizes) - sum(most * sizes[i] for i in full)
        open_weight = sum(w for i, w in enumerate(weights) if i not in full)
        targets = [most * s if i in full else left * weights[i] / open_weight for i, s in enumerate(sizes)]
        over = {i for i, t in enumerate(targets) if t > most * sizes[i]}
        if not over:
            return targets
        full |= over


@pytest.mark.parametrize("seed", range(4))
def test_targets_share_the_excess_by_weight(spark, seed):
    rng = random.Random(seed)
    sizes = [rng.choice([0, 1, 10, 1000, 50_000]) + rng.randrange(1, 9) for _ in range(9)]
    rows = [(f"s{i}", size) for i, size in enumerate(sizes[:-1])] + [(None, sizes[-1])]
    got = source_targets(spark.createDataFrame(rows, "source string, source_size bigint"), (5, 2, 1), 3)
    targets = {row.source: row.target for row in got.collect()}
    expected = shared_out(sizes, [(5, 2, 1)[i % 3] for i in range(9)], 3)
    assert [targets[name] for name, _ in rows] == pytest.approx(expected)


def test_each_source_comes_near_its_target(documents):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(1, 60), rng.choice(["a", "b", "c", None])) for i in range(1500)]
    rows += [(2000, None, "a"), (2001, " ", "empty"), (None, "x y", "b"), (5000, "r s t", "c"), (5000, "r s t", "c")]
    docs = documents(rows)
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(5)).collect()))
    source_of = {row[0]: row[2] for row in rows}
    taken, target = Counter(), {}
    for row in got:
        assert row.size == 0 and row.taken == 0 or row.taken in [n * row.size for n in range(4)]
        taken[source_of[row.doc_id]] += row.taken
        target[source_of[row.doc_id]] = row.target
    for source, words in target.items():
        assert abs(taken[source] - words) <= 60
    mixed = take_mix(docs)
    assert mixed.columns == docs.columns
    assert sum(len((row.text or "").split()) for row in mixed.collect()) == sum(taken.values())
    assert mix_sources(docs.limit(0)).count() == 0


def test_two_shorter_items_replace_the_smallest_one():
    counts = np.zeros(11, np.int64)
    counts[[7, 2]] = 1
    counts[[1]] = 2
    assert next(best_two_fit(counts, 10)) == (1, {7: 1, 2: 1, 1: 1})
    counts = np.zeros(11, np.int64)
    counts[[6, 3]] = 1
    counts[2] = 2
    assert next(best_two_fit(counts, 10)) == (1, {6: 1, 2: 2})


@pytest.mark.parametrize("seed", range(5))
def test_bins_hold_every_item_once_and_never_overflow(seed):
    rng = np.random.default_rng(seed)
    counts = np.where(rng.random(65) < 0.5, rng.integers(0, 40, 65), 0)
    counts[0] = 0
    packed, bins = np.zeros(65, np.int64), 0
    for n, items in best_two_fit(counts, 64):
        assert sum(length * k for length, k in items.items()) <= 64
        for length, k in items.items():
            packed[length] += n * k
        bins += n
    assert (packed == counts).all()
    gaps: list[int] = []
    for length in np.repeat(np.arange(65), counts)[::-1].tolist():  # the longest first, each in the first bin that has room
        place = next((i for i, gap in enumerate(gaps) if gap >= length), len(gaps))
        gaps[place:place + 1] = [(gaps[place] if place < len(gaps) else 64) - length]
    assert bins <= len(gaps) + 1


def test_packed_documents_round_trip(documents, tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(["Word", "été,", "don't", "<|endoftext|>", "x y", "9"], k=rng.randrange(60)))) for i in range(80)]
    rows += [(100, None), (101, "  "), (None, "no id"), (3, rows[3][1]), (102, "long " * 700)]
    got = pack_documents(documents(rows), path, capacity=100).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected += [(str(doc_id), i, s, len(ids[s : s + 100]), zlib.crc32(ids[s : s + 100].tobytes())) for i, s in enumerate(range(0, len(ids), 100))]
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in got) == sorted(expected)
    sequences = defaultdict(list)
    for row in got:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 100
    assert len(sequences) <= 1 + 1.02 * sum(row.length for row in got) / 100
    assert pack_documents(documents(rows).limit(0), path).count() == 0

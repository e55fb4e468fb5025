"""Exact and near duplicates against plain Python over small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from binforge.llm.components import component_roots
from binforge.llm.exact_duplicates import drop_duplicates, duplicate_groups, misra_gries
from binforge.llm.near_duplicates import (
    agreeing_masks,
    close_fingerprints,
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)

ODD_TEXTS = [
    (1, "one  text"), (2, "one text"), (3, "onetext\n"), (4, None), (5, ""), (6, " \t"), (7, "a b c d " * 3000),
    (8, "a b c d " * 3000 + " "), (9, "One text"), (None, "one text"), (10, "é a"), (10, "é a"), (11, "é a"),
]


def test_exact_groups_match_plain_python(documents):
    got = duplicate_groups(documents(ODD_TEXTS), frequent=2).collect()
    groups = defaultdict(list)
    for doc_id, text in ODD_TEXTS:
        text = text or ""
        key = hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text).encode()).digest()
        groups[key].append((-len(text), doc_id is None, doc_id))
    assert len(got) == len(ODD_TEXTS)
    for row in got:
        members = groups[bytes(row.digest)]
        assert (row.keep_id, row.group_size) == (min(members)[2], len(members))
    assert sum(row.kept for row in got) == len(groups)


def test_dropping_exact_copies_keeps_rows_and_columns(documents):
    docs = documents(ODD_TEXTS)
    left = drop_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(row.doc_id for row in left.collect()) == [1, 6, 8, 9, 10, 11]
    assert drop_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 5, 50])
def test_frequent_values_are_always_in_the_summary(size):
    values = [b"%d" % min(int(random.Random(i).paretovariate(0.7)), 999) for i in range(4000)]
    batches = [pa.record_batch([pa.array(values[i : i + 300], pa.binary())], ["digest"]) for i in range(0, 4000, 300)]
    found = misra_gries(iter(batches), size)
    assert len(found) <= size
    for value in set(values):
        n = values.count(value)
        assert found.get(value, 0) <= n
        assert value in found or n <= len(values) / (size + 1)


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \n", "One", "one TWO", "É b c", "a b c d e f g " * 40, "x y z\x0bw"])
def test_fingerprint_by_definition(text):
    assert fingerprint(text.encode()) % 2**64 == plain_fingerprint(text)


def test_a_text_hashed_in_parts_has_the_same_fingerprint(monkeypatch):
    text = " ".join(random.Random(3).choices("abcdefgh", k=500))
    monkeypatch.setattr("binforge.llm.near_duplicates.PIECE", 7)
    assert fingerprint(text.encode()) % 2**64 == plain_fingerprint(text)


def test_masks_leave_room_for_every_choice_of_bits():
    masks = [mask % 2**64 for mask in agreeing_masks(6, 3)]
    assert len(masks) == 20
    rng = random.Random(5)
    for _ in range(300):
        bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(not mask & bits for mask in masks)


@pytest.mark.parametrize("crowd", [3, 500])
def test_every_close_pair_is_found_in_crowded_blocks_too(spark, crowd):
    rng = random.Random(7)
    base = [rng.getrandbits(64) for _ in range(20)]
    values = {b ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(5))}) for b in base for _ in range(25)}
    signed = [v - 2**64 if v >> 63 else v for v in values]
    pairs = close_fingerprints(spark.createDataFrame([(v,) for v in signed], "print bigint"), crowd=crowd)
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 3}
    assert {tuple(row) for row in pairs.collect()} == expected


def test_components_of_chains_rings_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, n) for n in range(200, 260)]
    ring = [(300 + i, 300 + (i + 1) % 20) for i in range(20)]
    links = spark.createDataFrame([*chain, *star, *ring, (5, 5), (101, 100)], "a bigint, b bigint")
    roots = {row.node: row.root for row in component_roots(links).collect()}
    expected = {n: 100 for n in range(101, 161)} | {n: 7 for n in range(200, 260)} | {n: 300 for n in range(301, 320)}
    assert roots == expected
    assert component_roots(links.limit(0)).count() == 0


def test_near_groups_match_comparing_all_pairs(documents):
    rng = random.Random(11)
    texts = []
    for _ in range(12):
        words = ["".join(rng.choices("abcdef", k=4)) for _ in range(300)]
        for changes in range(4):
            texts.append(" ".join(rng.choice(words) if rng.random() < changes / 400 else word for word in words))
    rows = [*enumerate(texts, 10), (3, None), (4, " "), (5, "One two"), (6, "one\ntwo"), (None, "one two"), (None, "alone")]
    got = near_duplicate_groups(documents(rows), crowd=2).collect()
    prints = [plain_fingerprint(text or "") for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 3:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
    expected = sorted((str(r[0]), p, str(smallest[g])) for r, p, g in zip(rows, prints, group, strict=True))
    assert sorted((str(r.doc_id), r.fingerprint % 2**64, str(r.component_id)) for r in got) == expected
    docs = documents(rows)
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {row.doc_id for row in left.collect()} == set(smallest.values())
    assert near_duplicate_groups(docs.limit(0)).count() == 0

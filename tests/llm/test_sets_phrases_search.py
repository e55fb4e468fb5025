"""Similar sets, phrases and ranked search against plain Python over small made-up texts."""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest

from binforge.llm import phrases
from binforge.llm.jaccard_join import shingle_set, similar_groups
from binforge.llm.phrases import Frequent, collocations, count_pairs, words_and_cuts
from binforge.llm.ranked_search import search, terms
from binforge.llm.storage import saved_tables


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")


def plain_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def plain_groups(rows: list[tuple], percent: int = 80) -> list[tuple]:
    sets, group = [plain_shingles(text) for _, text in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    first = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
    return [(r[0], len(s), first[g]) for r, s, g in zip(rows, sets, group, strict=True)]


def in_order(rows) -> list[str]:
    return sorted(str(tuple(row)) for row in rows)


@pytest.mark.parametrize("crowd", [4, 64])
def test_similar_sets_match_comparing_all_pairs(documents, crowd):
    rng = random.Random(4)
    rows = [(1, None), (2, ""), (3, " \t"), (4, "One two"), (5, "one\ntwo"), (6, "two one"), (None, "one two"), (None, "alone"), (7, "x y z " * 4000), (7, "x y z " * 4000)]
    for family in range(4):  # near copies of one text, and others that share a passage with it
        base = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(rng.choice([30, 90, 120]))]
        for copy in range(30):
            words = list(base)
            for _ in range(rng.randrange(7)):
                words[rng.randrange(len(words))] = str(rng.random())
            if copy % 5 == 0:
                words += [str(rng.random()) for _ in range(rng.randrange(40))]
            rows.append((100 * family + copy + 10, " ".join(words)))
    docs = documents(rows)
    assert in_order(similar_groups(docs, crowd=crowd).collect()) == in_order(plain_groups(rows))
    assert similar_groups(docs.limit(0)).count() == 0


def test_similar_sets_free_the_disk_as_they_go(spark, documents):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {name for name in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}
    before, tables = shuffled(), saved_tables()
    similar_groups(documents([(i, f"a b c d e f g h i j k l m n o p q r s t {i}") for i in range(20)]))
    left = [folder.split("/")[-1].split("-")[0] for folder in saved_tables() if folder not in tables]
    assert "sets" in left and "shingles" not in left and "distinct" not in left
    deadline = time.monotonic() + 20  # Spark deletes in the background; a few tiny queries beside the saved tables keep theirs
    while len(shuffled() - before) > 80 and time.monotonic() < deadline:
        time.sleep(0.2)
    assert len(shuffled() - before) <= 80


def test_shingles_keep_the_order_of_words():
    assert len(shingle_set(b"a b c d e f", 5)) == 2
    assert len({shingle_set(text, 5).tobytes() for text in (b"a b", b"b a", b"a", b"a a", b"A  B\n")}) == 4


def plain_collocations(rows: list[tuple], longest: int, at_least: int, top: int) -> list[tuple]:
    counts, n, found = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        frequent = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= at_least}
        inside = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * count[p[i : i + k]]}
        ranked = []
        for phrase, a in frequent.items():
            if phrase not in inside:
                score, cut = min((2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), count[phrase[:cut]], count[phrase[cut:]]))
        found += [(lang, i, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return found


def test_phrases_match_counting_everything(spark, monkeypatch):
    rng = random.Random(8)
    vocabulary = ["New", "york", "É", "a", "the", "of", "x y", "漢字", "b", "#"]
    rows = [(None, None), ("en", ""), ("en", "!?\n"), ("und", "New York"), (None, "new york\tnew"), ("fr", "a " * 5000)]
    for _ in range(300):
        words = rng.choices(vocabulary, weights=range(10, 0, -1), k=rng.randrange(30))
        rows.append((rng.choice(["en", "fr", None]), "".join(w + rng.choice([" ", " ", "  ", "\t", ", ", "\n", "new york "]) for w in words)))
    docs = spark.createDataFrame([(*row, "x", "y") for row in rows], "lang string, text string, phrase string, hash string")
    expected = plain_collocations(rows, 4, 5, 40)
    assert len(expected) > 80
    assert in_order(collocations(docs, at_least=5, top=40).collect()) == in_order(expected)
    assert collocations(docs.limit(0)).count() == 0


def test_tiles_and_lists_count_alike(monkeypatch):
    rng = np.random.default_rng(3)
    hashes = rng.integers(1, 2**64 - 1, 3000, np.uint64)
    top = np.sort(hashes[:2500])
    frequent = Frequent(top, rng.permutation(2500), np.zeros(0, np.uint64))
    left, right = (hashes[np.minimum(rng.geometric(0.002, 20000), 2999)] for _ in range(2))
    expected = Counter(zip(left.tolist(), right.tolist(), strict=True))
    for dense in (50, 10**9):
        monkeypatch.setattr(phrases, "DENSE", dense)
        found = [column.tolist() for column in count_pairs(left, right, frequent)]
        assert {(a, b): n for a, b, n in zip(*found, strict=True)} == expected


def test_words_end_at_spaces_and_pieces_at_punctuation():
    assert words_and_cuts("Ab\tc, d É.".encode()) == [b"ab", b"c", b"\n", "d É".encode(), b"\n"]


def plain_search(docs: list[tuple], items: list[tuple], top: int = 10) -> list[tuple]:
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = [(doc_id, Counter(term.findall(lower(text)))) for doc_id, text in docs]
    n_docs, n_terms = sum(map(bool, (c for _, c in counts))), sum(c.total() for _, c in counts)
    found = []
    for item_id, text in items:
        ranked = []
        for doc_id, count in counts:
            m, score = 25 + 75 * count.total() * n_docs // n_terms, 0
            for word, times in Counter(term.findall(lower(text))).items():
                df = sum(word in c for _, c in counts)
                score += times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * count[word] // (1000 * count[word] + 8 * m))
            if score > 0:
                ranked.append((-score, doc_id is None, doc_id or 0))
        found += [(item_id, i, None if no_id else doc_id, -score) for i, (score, no_id, doc_id) in enumerate(sorted(ranked)[:top], 1)]
    return found


@pytest.mark.parametrize("block_bytes", [1 << 20, 30])
def test_search_matches_scoring_every_document(spark, documents, block_bytes):
    rng = random.Random(2)
    words = ["Red", "fox", "é1", "漢字", "red-fox", "a_b", "x y", "no", "zebra"]
    docs = [(None, "zebra fox"), (3, None), (4, ""), (5, "--"), (6, "zebra " * 30000), (7, "Zebra fox"), (8, "zebra fox"), (8, "zebra fox")]
    docs += [(i, " ".join(rng.choices(words, k=rng.randrange(1, 20)))) for i in range(20, 80)]
    items = [(1, "zebra Fox, zebra"), (2, "unknown"), (3, None), (4, ""), (None, "É1 x y b"), (5, "red no a")]
    asked = spark.createDataFrame([(*item, "x", 1) for item in items * 2], "item_id int, text string, doc_id string, rank int")
    got = search(documents(docs), asked, block_bytes=block_bytes)
    assert in_order(got.collect()) == in_order(plain_search(docs, [i for i in items if i[1]]))
    assert search(documents([]), asked).count() == search(documents(docs), asked.limit(0)).count() == 0


def test_terms_are_letters_digits_and_anything_beyond_ascii():
    assert terms("Red-Fox_2 É x!") == ["red", "fox", "2", "É x"]

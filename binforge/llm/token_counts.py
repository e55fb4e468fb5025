"""Exact token counts at every prefix of a text.

Byte-pair encodings have two properties that make this cheap. Text is first split into
pieces that are encoded on their own. And within a piece, the encoding of a prefix is the
encoding of a shorter prefix plus one token, where the last two tokens may stand side by
side. So the count at each position follows from an earlier one, and questions such as
"how many tokens has this text if cut here" or "how much of it fits into a budget" are
answered by looking them up.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binforge.llm.storage import prepare_workers
from binforge.llm.vocabulary import LETTERS, REMEMBERED, byte_symbols, load_tokenizer

#: White space by the Unicode property that the tokenizers' patterns use.
_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
#: A word with the white space before it, without the punctuation after it where the word is
#: plain letters. No token spans two of these.
_WORD = re.compile(f"[{_SPACE}]*(?:[{LETTERS}]+(?=[!-/:-@])|[^{_SPACE}]+)|[{_SPACE}]+")
#: A word that is one piece.
_ONE_PIECE = re.compile(f" ?[{LETTERS}]+")


class PrefixCounter(dict):
    """Token counts at every prefix, for a byte-level BPE tokenizer from a .json file.

    As a dictionary it holds, for every word seen, the change of the count at each of its
    characters, packed as 32-bit integers.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = load_tokenizer(path)
        self.model = self.tokenizer.model
        self.tokens = Automaton()
        for token in self.tokenizer.get_vocab(with_added_tokens=False):
            self.tokens.add_word(token, (len(token), token))
        self.tokens.make_automaton()
        special = self.tokenizer.get_added_tokens_decoder().values()
        self.special = re.compile("|".join(re.escape(token.content) for token in special) or r"(?!)")
        self.adjacent: dict[tuple[str, str], bool] = {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        counts = self._word_counts(word)
        self[word] = steps = struct.pack(f"<{len(counts)}i", *map(sub, counts, [0, *counts]))
        return steps

    def may_follow(self, before: str, token: str) -> bool:
        """Whether encoding the two tokens' text gives these two tokens."""
        if len(self.adjacent) > REMEMBERED:
            self.adjacent.clear()
        found = [t.value for t in self.model.tokenize(before + token)] == [t for t in (before, token) if t]
        self.adjacent[before, token] = found
        return found

    def piece_counts(self, piece: str) -> list[int]:
        """Counts at the prefixes of 1, 2, ... symbols of a piece in the vocabulary's alphabet."""
        counts, last, done = [0], [""], 0
        known = self.adjacent.get
        for at, (size, token) in self.tokens.iter(piece):  # every token in the piece, by where it ends
            if at == done:
                start = at + 1 - size
                pair = last[start], token
                fits = known(pair)
                if self.may_follow(*pair) if fits is None else fits:
                    counts.append(counts[start] + 1)
                    last.append(token)
                    done += 1
        return counts[1:]

    def _word_counts(self, word: str) -> list[int]:
        if _ONE_PIECE.fullmatch(word):
            pieces = [(byte_symbols(word), (0, len(word)))]
        else:
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(word)
        counts: list[int] = []
        for piece, (start, end) in pieces:
            before = counts[-1] if counts else 0
            at = self.piece_counts(piece)
            if piece in ("'re", "'ve", "'ll"):
                at[1] = 2  # cut short, such an ending is an apostrophe and a letter
            if len(piece) > end - start:  # some characters have several symbols
                at = [at[n - 1] for n in accumulate(len(char.encode()) for char in word[start:end])]
            counts += [before + n for n in at] if before else at
        n_spaces = len(word) - len(word.lstrip(_SPACE))
        if 1 < n_spaces < len(word):
            # White space at the end of a text is one piece; before a word it is two.
            counts[:n_spaces] = self._word_counts(word[:n_spaces])
        return counts

    def counts(self, text: str) -> np.ndarray:
        """Tokens of ``text[:1]``, ``text[:2]``, ..., the whole text, as the tokenizer counts them."""
        parts, total, start = [], 0, 0
        for found in self.special.finditer(text):
            # Up to its last character a special token's string is ordinary text.
            plain = total + self._ordinary(text[start : found.end() - 1])
            total = (int(plain[found.start() - start - 1]) if found.start() > start else total) + 1
            parts += [plain, [total]]
            start = found.end()
        parts.append(total + self._ordinary(text[start:]))
        return np.concatenate(parts).astype(np.int32)

    def _ordinary(self, text: str) -> np.ndarray:
        steps = b"".join(map(self.__getitem__, _WORD.findall(text)))
        return np.cumsum(np.frombuffer(steps, "<i4"), dtype=np.int64)


@cache
def prefix_counter(path: str) -> PrefixCounter:
    """One counter per Python process, so that words are remembered from task to task."""
    return PrefixCounter(path)


def prefix_token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_bytes, prefix_counts`` of every row; other columns are ignored.

    ``prefix_counts[i]`` (array<int>) is the number of tokens of the text's first ``i + 1``
    characters; the array is empty for null and empty texts. No tokens are added at the
    ends, and special tokens' strings in a text count as the tokenizer counts them.
    """
    prepare_workers(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(tokenizer)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = [counter.counts(text.as_py() or "") for text in part.column(2)]
                ends = np.cumsum([0, *map(len, found)])
                values = pa.array(np.concatenate(found), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)],
                    ["doc_id", "n_bytes", "prefix_counts"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return docs.select("doc_id", n_bytes.alias("n_bytes"), "text").mapInArrow(
        count, f"doc_id {id_type}, n_bytes bigint, prefix_counts array<int>"
    )


def tokens_of_prefix(chars: int, counts: str = "prefix_counts"):
    """Column: tokens of a text cut to ``chars`` characters."""
    return F.when(F.size(counts) == 0, 0).otherwise(F.element_at(counts, F.least(F.size(counts), F.lit(chars))))


def longest_prefix_within(budget: int, counts: str = "prefix_counts"):
    """Column: the most leading characters of a text that make up at most ``budget`` tokens."""
    fits = F.transform(counts, lambda n, i: F.when(n <= budget, i + 1).otherwise(0))
    return F.coalesce(F.array_max(fits), F.lit(0))


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` and ``over_limit`` of every row, read from the prefix counts."""
    counts = prefix_token_counts(docs, tokenizer)
    n_tokens = F.when(F.size("prefix_counts") > 0, F.element_at("prefix_counts", -1)).otherwise(0).cast("bigint")
    return counts.select("doc_id", "n_bytes", n_tokens.alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)

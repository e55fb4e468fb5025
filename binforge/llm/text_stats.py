"""Statistics of whole texts for quality models and rules."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from binforge.llm.storage import prepare_workers


WINDOW = 8
_BYTES = np.arange(256)
#: Classes of bytes: one row each, 1 where the byte belongs to it.
_CLASSES = np.array(
    [
        np.isin(_BYTES, list(b" \t\n\v\f\r")),
        (_BYTES & 0xC0) != 0x80,  # first byte of a code point
        np.isin(_BYTES, list(b"#*$%&|<>")),
        (_BYTES >= 65) & (_BYTES <= 90),
        (_BYTES >= 97) & (_BYTES <= 122),
        (_BYTES >= 48) & (_BYTES <= 57),
        np.isin(_BYTES, list(b"!?")),
        np.isin(_BYTES, list(b".,;:'\"()-")),
    ],
    np.int64,
)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What models score by. Shares do not depend on the length of the text.
SHARES = (
    "log_words",
    "word_length",
    "symbol_share",
    "upper_share",
    "digit_share",
    "mark_share",
    "punctuation_share",
    "distinct_share",
    "dup_line_share",
    "repeat_share",
)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a run of ``window`` words (a power of two) found twice or more.

    Equal runs get equal numbers: first single words, then pairs of numbers, doubling the
    run each time. That is exact and sorts integers only.
    """
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    runs = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    width = 1
    while width < window:
        pairs = runs[:-width] * (int(runs.max()) + 1) + runs[width:]
        found, runs = np.unique(pairs, return_inverse=True)
        if len(found) == len(pairs):
            return 0
        width *= 2
    starts = np.flatnonzero(np.bincount(runs)[runs] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def measure(text: bytes) -> tuple[float, ...]:
    """``COUNTS`` and ``SHARES`` of a UTF-8 text; all zero without words."""
    words = text.split()
    if not words:
        return (0.0,) * (len(COUNTS) + len(SHARES))
    octets = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    spaces, chars, symbols, upper, lower, digits, marks, punctuation = map(int, _CLASSES @ octets)
    n, word_chars = len(words), chars - spaces
    dup_lines, repeats = duplicate_lines(text), repeated_words(words)
    return (
        n, word_chars, symbols, dup_lines, repeats,
        float(np.log1p(n)), word_chars / n, symbols / word_chars, upper / max(upper + lower, 1), digits / word_chars,
        marks / n, punctuation / n, len(set(words)) / n, dup_lines / (text.count(b"\n") + 1), repeats / n,
    )


def _measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        rows = pd.DataFrame([measure(text or b"") for text in texts], columns=[*COUNTS, *SHARES], dtype=float)
        yield rows.astype(dict.fromkeys(COUNTS, "int64"))


def text_stats(spark: SparkSession, text: str = "text") -> Column:
    """A struct of ``COUNTS`` and ``SHARES`` of column ``text``; null counts as empty."""
    prepare_workers(spark)
    fields = ", ".join([f"{name} bigint" for name in COUNTS] + [f"{name} double" for name in SHARES])
    return pandas_udf(_measured, fields)(F.col(text).cast("binary"))

"""Token ids of texts, with a memory for the words seen before."""

from __future__ import annotations

import os
import re
import struct
from functools import cache

#: Words remembered per Python worker, about 150 bytes each.
REMEMBERED = 1_000_000

#: Letters whose lower case and normal form hold no surprises, as the inside of a class.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Letters, then ASCII punctuation.
_PLAIN = re.compile(rf"([{LETTERS}]*)([!-/:-@\[-`{{-~]*)")

#: Byte-level vocabularies write printable bytes as themselves and all others as the
#: characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_SYMBOLS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def byte_symbols(text: str) -> str:
    """The text's UTF-8 bytes in the alphabet of byte-level vocabularies."""
    return text.encode().decode("latin-1").translate(_SYMBOLS)


@cache
def load_tokenizer(path: str):
    """The tokenizer in the .json file ``path``, loaded once per Python process."""
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core already
    return Tokenizer.from_file(path)


class WordIds(dict):
    """The ids of words, as UTF-8 bytes, packed as little-endian 32-bit integers.

    Looking up a new word encodes and remembers it. For tokenizers that ignore case and white
    space and split letters from punctuation, the ids of a text are those of its words.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED):
        super().__init__()
        self.remembered = remembered
        self.tokenizer = load_tokenizer(path)
        self.model = self.tokenizer.model
        self.pieces: dict[str, bytes] = {"": b""}
        for text in ("Déjà vu.", 'A|b  "c"!'):
            if self.text_ids(text.encode()) != self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids):
                raise ValueError(f"{path} does not encode word by word")

    def text_ids(self, text: bytes) -> bytes:
        """The ids of a text, without special tokens at its ends."""
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.remembered:
            self.clear()
        text = word.decode(errors="replace")
        if plain := _PLAIN.fullmatch(text):
            ids = self._piece(plain[1].lower()) + self._piece(plain[2])
        else:
            ids = self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def _piece(self, piece: str) -> bytes:
        if piece not in self.pieces:
            if len(self.pieces) >= self.remembered:
                self.pieces = {"": b""}
            self.pieces[piece] = self._packed([token.id for token in self.model.tokenize(byte_symbols(piece))])
        return self.pieces[piece]

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)


@cache
def word_ids(path: str, remembered: int = REMEMBERED) -> WordIds:
    """One memory per Python process, so that words are remembered from task to task."""
    return WordIds(path, remembered)

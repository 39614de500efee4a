"""Tokenizing with a byte-level BPE file of the ``tokenizers`` library, through caches.

The split pattern never joins text across a single space that stands between two other
characters than white space, so such texts fall apart into pieces (a space and what follows
it) which are encoded once each. Whatever this reasoning does not cover goes to the library
whole: its special strings, and characters newer than its Unicode tables.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable

import regex

# The split pattern of byte-level BPE vocabularies, as published with them.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Blocks whose characters all Unicode versions in use class alike.
UNSURE = regex.compile(r"[^\u0000-՗ -⁯₠-₿]")
#: Entries that a worker's cache takes before it lets those go that have not been used meanwhile.
CACHE_ENTRIES = 150_000
#: Longer texts seldom come again, and are not kept.
CACHED_CHARS = 100


def byte_letters() -> dict[int, int]:
    """The letter that byte-level vocabularies write for each byte: printable ones stand for
    themselves, the others for the letters from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = (b for b in range(256) if b not in plain)
    return {b: b for b in plain} | {b: 256 + i for i, b in enumerate(rest)}


class Cache(dict):
    """Values by text, made on demand. When full it sets its entries apart, from where those still
    in use come back, and forgets the ones set apart before."""

    def __init__(self, make: Callable[[str], object]):
        self.make = make
        self.older: dict[str, object] = {}

    def __missing__(self, text: str):
        value = self.older.pop(text, None)
        if value is None:
            value = self.make(text)
        if len(text) <= CACHED_CHARS:
            if len(self) >= CACHE_ENTRIES:
                self.older = dict(self)
                self.clear()
            self[text] = value
        return value


class Encoder:
    """Token ids of whole texts, equal to ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        model, letters = self.library.model, byte_letters()
        self.words = Cache(
            lambda word: array("I", [t.id for t in model.tokenize(word.encode().decode("latin-1").translate(letters))]).tobytes()
        )
        self.pieces = Cache(self.encode_piece)

    @classmethod
    def of_worker(cls, path: str) -> Encoder:
        """The encoder of this Python worker, whose caches serve all tasks that run there. It is
        kept on the class, which workers share between tasks; never call this on the driver,
        from where the class is sent."""
        kept = cls.__dict__.get("kept")
        if kept is None or kept[0] != path:
            cls.kept = kept = (path, cls(path))
        return kept[1]

    def encode_piece(self, piece: str) -> bytes:
        """Ids of ``piece`` after a space, or of any text, as 32-bit integers."""
        # Most pieces are one word, or one with a mark behind it, and need no splitting.
        if piece.isalpha():
            return self.words.make(" " + piece)
        if piece[-1:] in (",", ".") and piece[:-1].isalpha():
            return self.pieces[piece[:-1]] + self.words[piece[-1]]
        return self.encode_plain(" " + piece)

    def encode_plain(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, SPLIT.findall(text)))

    def in_pieces(self, text: str) -> bool:
        return "  " not in text and not UNSURE.search(text) and not any(s in text for s in self.special)

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as 32-bit little-endian integers."""
        if not self.in_pieces(text):
            return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()
        first, *rest = text.split(" ")
        return self.encode_plain(first) + b"".join(map(self.pieces.__getitem__, rest))

"""Token ids of whole texts, put together from the ids of recurring words."""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable

# The split pattern of the byte-level vocabularies. No match of it runs across the
# place before a single space that a visible character follows.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CUT = re.compile(r"(?= \S)")
_SPACE_RUN = re.compile(r" (?:\s|$)")


class WordCache(dict):
    """Encodes texts word by word and remembers each word's ids.

    ``encode`` gives a string's ids. A text is cut only where the split pattern
    cuts it too, so the joined ids are those of the whole text. ``limit`` bounds
    the remembered words; the memory is emptied when it is full.
    """

    def __init__(self, encode: Callable[[str], list[int]], limit: int = 600_000):
        super().__init__()
        self.encode, self.limit = encode, limit

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.encode(" " + word)).tobytes()
        if len(word) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if _SPACE_RUN.search(text):
            first, *rest = _CUT.split(text)
            rest = [x[1:] for x in rest]
        else:
            first, *rest = text.split(" ")
        return array("I", self.encode(first)).tobytes() + b"".join(map(self.__getitem__, rest))

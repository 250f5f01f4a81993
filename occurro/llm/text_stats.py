"""Character, word and line counts of whole texts, for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from occurro.llm.common import _BYTE_CODES, _IS_SPACE, phrase_codes, span_hashes, word_codes


def _among(characters: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters)] = True
    return out


# Bytes counted for every line. A character counts at its first UTF-8 byte.
KINDS = {
    "chars": ~_IS_SPACE & (np.arange(256) & 0xC0 != 0x80),
    "symbols": _among(b"#*$%&|<>"),
    "upper": _among(bytes(range(65, 91))),
    "digits": _among(b"0123456789"),
    "marks": _among(b"!?"),
}
LINE_BASE = 0xD1B54A32D192ED03


def repeated(keys: np.ndarray) -> np.ndarray:
    """For every key, whether it occurs earlier too, and whether it occurs anywhere else."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    earlier, other = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    other[order[1:]] |= same
    other[order[:-1]] |= same
    return np.stack([earlier, other])


class Lines:
    """The lines of a column of texts. ``text`` is each line's text; ``firsts`` each text's first line."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        breaks = np.flatnonzero(data == 10)
        owner = np.searchsorted(offsets, breaks, "right") - 1
        self.text = np.concatenate([np.arange(len(column)), owner])
        starts = np.concatenate([offsets[:-1], breaks + 1])
        order = np.lexsort((starts, self.text))
        self.text, starts = self.text[order], starts[order]
        self.firsts = np.searchsorted(self.text, np.arange(len(column) + 1))
        ends = np.append(starts[1:] - 1, len(data))
        last = self.firsts[1:] - 1
        ends[last] = offsets[1:]
        self.counts = {}
        for name, kind in KINDS.items():
            sums = np.concatenate([[0], np.cumsum(kind[data])])
            self.counts[name] = sums[ends] - sums[starts]
        salt = self.text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        self.repeats = repeated(span_hashes(_BYTE_CODES[data], starts, ends, LINE_BASE) + salt)[0] & (self.counts["chars"] > 0)
        self.codes, self.first_words = word_codes(column)
        space = np.concatenate([[True], _IS_SPACE[data]])
        begins = space[:-1] & ~space[1:]
        begins[offsets[:-1][offsets[:-1] < len(data)]] |= ~_IS_SPACE[data[offsets[:-1][offsets[:-1] < len(data)]]]
        self.word_line = np.searchsorted(starts, np.flatnonzero(begins), "right") - 1
        self.counts["words"] = np.bincount(self.word_line, minlength=len(starts))

    def by_text(self, values: np.ndarray) -> np.ndarray:
        """Sums of line values for every text."""
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[self.firsts[1:]] - sums[self.firsts[:-1]]

    def distinct_words(self) -> np.ndarray:
        """Distinct words of every line."""
        keys = self.codes + self.word_line.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return np.bincount(self.word_line[~repeated(keys)[0]], minlength=len(self.text))

    def repeated_words(self, size: int = 8) -> np.ndarray:
        """Each text's words in runs of ``size`` words that occur twice or more in it."""
        texts, total = len(self.firsts) - 1, len(self.codes)
        owner = np.repeat(np.arange(texts), np.diff(self.first_words))
        starts = np.arange(max(0, total - size + 1))
        starts = starts[starts + size <= self.first_words[owner[starts] + 1]]
        keys = phrase_codes(self.codes, size)[starts] + owner[starts].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        starts = starts[repeated(keys)[1]]
        edge = np.zeros(total + 1, np.int64)
        np.add.at(edge, starts, 1)
        np.add.at(edge, starts + size, -1)
        return np.bincount(owner[np.cumsum(edge[:-1]) > 0], minlength=texts)

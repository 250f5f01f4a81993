"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

The encoding of a byte string ends in exactly one token for each of its
prefixes, and a token sequence is an encoding exactly when every two neighbours
are one. So the encoder keeps one last token per prefix: the only token that
ends there and fits the last token of the prefix before it. Appending bytes
only adds entries, and an edit changes entries only until they agree again.
A short text is read from its end instead, longest tokens first, so that only
the prefixes before possible last tokens are worked out.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occurro.llm.tokens import SPLIT_PATTERN, WordCache

NO_LIMIT = 1 << 62
# Remembered answers about token pairs; beyond that many, the memory starts anew.
MOST_PAIRS = 400_000
# Longer pieces get an entry for every prefix, in order.
SHORT_BYTES = 64
# Longer tokens are looked up by their last bytes first.
END_BYTES = 4
SHORTER = tuple(range(END_BYTES - 1, 0, -1))
# Many pieces begin alike: the last tokens of so many short prefixes are remembered.
MOST_HEADS = 200_000


class PrefixEncoder:
    """Encodes byte strings with the ranks of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=1)
        self.pairs: dict[tuple[int, int], bool] = {}
        self.heads: dict[bytes, int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        # When a token comes into being: single bytes before all merges, others
        # at their rank. Tokens that merging never makes are left out.
        self.made = {rank: -1 for token, rank in ranks.items() if len(token) == 1}
        for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
            if len(token) > 1 and (parts := self._last_merge(token)):
                self.parts[rank], self.made[rank] = parts, rank
        self.usable = {self.bytes[rank]: rank for rank in self.made}
        # The lengths of the longer tokens that end in the same bytes, longest first, and then those of the shorter ones.
        lengths: dict[bytes, list[int]] = {}
        for token in sorted(self.usable, key=len, reverse=True):
            if len(token) >= END_BYTES:
                lengths.setdefault(token[-END_BYTES:], []).append(len(token))
        self.lengths = {end: (*dict.fromkeys(x), *SHORTER) for end, x in lengths.items()}

    def _last_merge(self, token: bytes) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``, or None if merging ends otherwise."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(a + b, NO_LIMIT), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NO_LIMIT:
                return None
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def fits(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are when they stand side by side.

        Goes back through the merges that made them, latest first. They fit if at
        no time the pieces at their border merge before either is merged otherwise.
        """
        pair, until, fit = (left, right), NO_LIMIT, None
        while fit is None:
            merged = self.ranks.get(self.bytes[left] + self.bytes[right])
            if merged is not None and merged < until:
                fit = False
            elif self.made[left] > self.made[right]:
                until, left = left, self.parts[left][1]
            elif self.made[right] >= 0:  # of equal merges, the left one comes first
                until, right = right + 1, self.parts[right][0]
            else:
                fit = True
        if len(self.pairs) >= MOST_PAIRS:
            self.pairs.clear()
        self.pairs[pair] = fit
        return fit

    def extend(self, data: bytes, last: list[int], until: list[int] | None = None) -> list[int]:
        """Fill in the last token of every prefix of ``data`` beyond those in ``last``.

        ``until`` holds the entries that an earlier text had at the same
        distance from its end; once as many entries agree as the longest token
        has bytes, the rest is taken over.
        """
        agreed, usable, known = 0, self.usable.get, self.pairs.get
        for end in range(len(last) + 1, len(data) + 1):
            for start in range(end - 1, max(0, end - self.longest) - 1, -1):
                token = usable(data[start:end])
                if token is None:
                    continue
                if start:
                    pair = last[start - 1], token
                    fit = known(pair)
                    if not (self.fits(*pair) if fit is None else fit):
                        continue
                last.append(token)
                break
            else:
                raise ValueError("the vocabulary lacks a single byte")
            if until is not None:
                back = end - 1 - len(data) + len(until)
                agreed = agreed + 1 if back >= 0 and until[back] == last[-1] else 0
                if agreed >= self.longest:
                    return last + until[back + 1:]
        return last

    def replaced(self, data: bytes, last: list[int], start: int, end: int, new: bytes) -> tuple[bytes, list[int]]:
        """The text with ``data[start:end]`` replaced, and its entries, worked out near the edit only."""
        changed = data[:start] + new + data[end:]
        return changed, self.extend(changed, last[:start], last[end:])

    def tokens(self, data: bytes, last: list[int]) -> list[int]:
        """The encoding of ``data``, read backwards from its last entry."""
        out, end = [], len(data)
        while end:
            out.append(last[end - 1])
            end -= len(self.bytes[out[-1]])
        return out[::-1]

    def last_token(self, data: bytes) -> int:
        """The entry of a short prefix, without those of all prefixes before it."""
        usable, heads, pairs = self.usable.get, self.heads, self.pairs.get
        for length in self.lengths.get(data[-END_BYTES:], SHORTER):
            token = usable(data[-length:])
            if token is None or length > len(data):
                continue
            if before := data[:-length]:
                last = heads.get(before)
                pair = self.last_token(before) if last is None else last, token
                fit = pairs(pair)
                if not (self.fits(*pair) if fit is None else fit):
                    continue
            heads[data] = token
            return token
        raise ValueError("the vocabulary lacks a single byte")

    def encode(self, data: bytes) -> list[int]:
        """The ids of one piece; a piece that is a token itself is that token."""
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        if len(data) > SHORT_BYTES:
            return self.tokens(data, self.extend(data, []))
        if len(self.heads) >= MOST_HEADS:
            self.heads.clear()
        out, known = [], self.heads.get
        while data:
            token = known(data)
            out.append(self.last_token(data) if token is None else token)
            data = data[:-len(self.bytes[out[-1]])]
        return out[::-1]


def read_ranks(path: str) -> bytes:
    """The content of a rank file: a base64 token and its rank on every line."""
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> tuple[PrefixEncoder, WordCache]:
    encoder = PrefixEncoder({base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())})
    pieces = regex.compile(SPLIT_PATTERN)
    known: dict[str, list[int]] = {}

    def encode(text: str) -> list[int]:
        out: list[int] = []
        for piece in pieces.findall(text):
            ids = known.get(piece)
            if ids is None:
                ids = encoder.encode(piece.encode())
                if len(piece) <= 32:
                    if len(known) >= 150_000:
                        known.clear()
                    known[piece] = ids
            out += ids
        return out

    return encoder, WordCache(encode, 300_000)


@lru_cache(maxsize=2)
def _token_bytes(ranks: bytes) -> dict[int, bytes]:
    return {int(b): base64.b64decode(a) for a, b in map(bytes.split, ranks.splitlines())}


def encode(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids): every text as an array of token ids.

    Null and empty texts give an empty array. Each row is encoded on its own, so
    repeated or null ids simply pass through. The rank file is read once, on the
    driver, and goes to the tasks with the function.
    """
    ranks = read_ranks(rank_file)

    def run(batches):
        words = _encoder(ranks)[1]
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [words.ids(x or "") for x in part.column(1).to_pylist()]
                offsets = np.cumsum([0] + [len(x) // 4 for x in ids], dtype=np.int32)
                flat = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(ids))])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(offsets), flat)], names=["id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col))


def decode(encoded: DataFrame, rank_file: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """Adds the bytes that the ids stand for; null ids give null."""
    ranks = read_ranks(rank_file)

    @F.pandas_udf("binary")
    def to_bytes(ids):
        table = _token_bytes(ranks)
        return ids.map(lambda x: None if x is None else b"".join(map(table.__getitem__, x.tolist())))

    return encoded.withColumn(bytes_col, to_bytes(ids_col))

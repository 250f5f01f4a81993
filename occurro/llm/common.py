"""Helpers shared by the text operators: bounded Arrow batches, stored steps, word codes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from occurro.session import work_folder

# Bytes of text that one numpy step handles at a time; a longer text is handled alone.
CHUNK_BYTES = 2_000_000
# Words are runs of bytes other than these.
SPACES = b" \t\n\x0b\x0c\r"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs no earlier work and nothing is computed twice.
    """
    spark = SparkSession.getActiveSession() or df.sparkSession
    path = work_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def joined(rows: DataFrame, table: DataFrame, key: str, common: Column) -> DataFrame:
    """``rows`` with the columns of ``table``, whose keys are unique, when a few keys hold very many rows.

    ``common`` marks those keys in ``table``. The caller bounds their number, so that
    they can be sent to every task; only the other rows are shuffled.
    """
    few = F.broadcast(table.where(common))
    return rows.join(few, key).unionByName(rows.join(few.select(key), key, "left_anti").join(table.where(~common), key))


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches holding about ``limit`` bytes of ``column`` each."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False),
                         dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts(batch: pa.RecordBatch, column: str = "text") -> list:
    """The values of a binary column, with nulls as empty bytes."""
    return [x or b"" for x in batch.column(column).to_pylist()]


@lru_cache(maxsize=8)
def _steps(base: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 4,096 powers of ``base`` modulo 2^64, and those of the power that follows."""
    out = []
    for x in (base, pow(base, 4096, 1 << 64)):
        p = np.full(4096, x, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def _powers(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base`` modulo 2^64, put together anew so that no long table stays in memory."""
    fine, coarse = _steps(base)
    rows = -(-size // 4096)
    if rows > 4096:
        coarse = np.cumprod(np.append(np.uint64(1), np.full(rows - 1, coarse[1])), dtype=np.uint64)
    return np.multiply.outer(coarse[:rows], fine).ravel()[:size]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for every span, from one running sum."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, len(values)), out=sums[1:])
    # The inverse of an odd base takes a span's place out of its sum.
    return _mixed((sums[ends] - sums[starts]) * _powers(pow(base, -1, 1 << 64), len(values) + 1)[starts])


_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_BYTE_CODES = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
WORD_BASE, PHRASE_BASE = 0x9E6D62D06F6A9A9B, 0xC6BC279692B5CC83


def word_codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for every word of the texts, and each text's first word position (with the end added)."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _IS_SPACE[data]
    begins = space[:-1] & ~space[1:]
    ends = ~space[:-1] & space[1:]
    # A text's edge also parts words.
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    edges = edges[~space[edges] & ~space[edges + 1]]
    begins[edges] = True
    ends[edges] = True
    starts, stops = np.flatnonzero(begins[:len(data) + 1]), np.flatnonzero(ends)
    codes = span_hashes(_BYTE_CODES[data], starts, stops, WORD_BASE)
    return codes, np.searchsorted(starts, offsets)


def phrase_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit code for every run of ``size`` consecutive words."""
    starts = np.arange(max(0, len(codes) - size + 1))
    return span_hashes(codes, starts, starts + size, PHRASE_BASE)

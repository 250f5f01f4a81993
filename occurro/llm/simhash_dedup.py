"""SimHash near-duplicate groups, compared on vertical bit planes.

Fingerprints within a few bits of each other agree on whole blocks of bits, so
each is filed under every pair of its five blocks. Within a bucket, one bit
plane per fingerprint bit holds that bit of all members. Shifting the planes
against themselves compares all members with their k-th next neighbour at once;
carry-save counters add up the differing bits, and words of 64 comparisons are
dropped once all of them exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occurro.llm.common import stored, texts
from occurro.llm.components import components

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SEED = 42
# With radius 3, at most three of five blocks differ, so two agree.
BLOCKS = 5
# Buckets are split into parts of about this many fingerprints; every two parts meet in one group.
PART_SIZE = 2048


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles as an unsigned integer; 0 without words."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    shingle = min(shingle, len(words))
    total, counts = len(words) - shingle + 1, np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for first in range(0, total, 65536):
        last = min(total, first + 65536)
        hashes = np.fromiter((digest(joined[a:b - 1], SEED) for a, b in
                              zip(starts[first:last], starts[first + shingle:last + shingle])), np.uint64, last - first)
        counts += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, simhash): the fingerprint of every text as a signed 64-bit integer."""
    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                codes = np.array([fingerprint(x, shingle) for x in texts(part)], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(codes)], names=["id", "simhash"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(run, f"id {kind}, simhash bigint").withColumnRenamed("id", id_col))


def near_pairs(groups: np.ndarray, codes: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (left, right) of codes in one group that differ in ``radius`` bits or fewer.

    ``groups`` is sorted. Step k yields the pairs that lie k positions apart.
    """
    size = len(codes)
    reach = np.searchsorted(groups, groups, "right") - 1 - np.arange(size)
    words = size // 64 + int(reach.max(initial=0)) // 64 + 3
    bits = np.unpackbits(codes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    planes = np.zeros((64, words * 8), np.uint8)
    planes[:, :(size + 7) // 8] = np.packbits(bits.T, axis=1, bitorder="little")
    planes = planes.view("<u8")
    digits = max(1, radius.bit_length())
    spare = (1 << digits) - 1 - radius
    lanes, step = np.flatnonzero(reach), 0
    while step := step + 1:
        lanes = lanes[reach[lanes] >= step]
        if not len(lanes):
            return
        at = np.unique(lanes >> 6)
        skip, shift = step >> 6, np.uint64(step & 63)
        # The counters start so that the last one overflows when a distance passes the radius.
        counters = [np.full(len(at), 2 ** 64 - 1 if spare >> k & 1 else 0, np.uint64) for k in range(digits)]
        over = np.zeros(len(at), np.uint64)
        for first in range(0, 64, 8):
            block = planes[first:first + 8]
            other = block[:, at + skip] >> shift
            if shift:
                other |= block[:, at + skip + 1] << (np.uint64(64) - shift)
            for carry in block[:, at] ^ other:
                for k in range(digits):
                    carry, counters[k] = carry & counters[k], carry ^ counters[k]
                over |= carry
            if len(alive := np.flatnonzero(~over)) < len(at):
                at, over, counters = at[alive], over[alive], [c[alive] for c in counters]
            if not len(at):
                break
        if len(at):
            found = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").reshape(-1, 64)
            word, bit = np.nonzero(found)
            left = at[word] * 64 + bit
            left = left[left < size]
            left = left[reach[left] >= step]
            if len(left):
                yield left, left + step


def _roots(size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest position that each position is linked to."""
    root = np.arange(size)
    for left, right in pairs:
        while True:
            while (root[root] != root).any():
                root = root[root]
            a, b = root[left], root[right]
            apart = a != b
            if not apart.any():
                break
            left, right = left[apart], right[apart]
            np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
    while (root[root] != root).any():
        root = root[root]
    return root


def _linked(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """One link per linked fingerprint and group. Rows come sorted by group; groups are bounded."""
    def links(table):
        groups, codes, nodes = (table.column(i).to_numpy() for i in range(3))
        order = np.flatnonzero(np.diff(groups, prepend=groups[0] - 1) != 0)
        numbered = np.repeat(np.arange(len(order)), np.diff(order, append=len(groups)))
        root = _roots(len(codes), near_pairs(numbered, codes.view(np.uint64), radius))
        apart = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[apart]), pa.array(nodes[root[apart]])], names=["a", "b"])

    kept = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([kept, table]) if kept is not None else table
        groups = table.column(0).to_numpy()
        cut = int(np.searchsorted(groups == groups[-1], True)) if len(groups) else 0
        if cut:
            yield links(table.slice(0, cut))
        kept = table.slice(cut)
    if kept is not None and kept.num_rows:
        yield links(kept)


def near_duplicates(hashed: DataFrame, radius: int = 3, id_col: str = "doc_id") -> DataFrame:
    """(id, simhash, component_id) for a stored table of (id, simhash).

    Two rows are linked when their fingerprints differ in ``radius`` (at most 3)
    bits or fewer; ``component_id`` is the smallest id reachable over such
    links. Equal fingerprints are compared once, whatever their number. Rows with
    a null id stay in the result with a null component unless an equal
    fingerprint has an id; repeated rows stay repeated.
    """
    if not 0 <= radius <= BLOCKS - 2:
        raise ValueError(f"radius must be from 0 to {BLOCKS - 2}")
    nodes = hashed.where(F.col(id_col).isNotNull()).groupBy("simhash").agg(F.min(id_col).cast("long").alias("node"))
    edges = [round(64 * k / BLOCKS) for k in range(BLOCKS + 1)]
    block = [F.shiftrightunsigned("simhash", 64 - high).bitwiseAND((1 << high - low) - 1)
             for low, high in zip(edges, edges[1:])]
    keys = [F.struct(F.lit(i * BLOCKS + j).alias("pair"), block[i].alias("x"), block[j].alias("y"))
            for i in range(BLOCKS) for j in range(i + 1, BLOCKS)]
    filed = (nodes.select("simhash", "node", F.explode(F.array(*keys)).alias("key"))
             .select("simhash", "node", F.xxhash64("key.pair", "key.x", "key.y").alias("bucket")))
    shared = filed.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    parts = F.ceil(F.col("members") / PART_SIZE).cast("int")
    own = F.pmod(F.xxhash64("simhash"), F.col("parts")).cast("int")
    met = (filed.join(shared, "bucket").withColumn("parts", parts).withColumn("own", own)
           .select("simhash", "node", "bucket", "own", F.explode(F.expr("sequence(0, parts - 1)")).alias("other"))
           .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("group"),
                   "simhash", "node"))
    links = (met.repartition("group").sortWithinPartitions("group", "simhash")
             .mapInArrow(lambda batches: _linked(batches, radius), "a bigint, b bigint"))
    found = components(links)
    members = nodes.join(found, "node", "left").select("simhash", F.coalesce("component", "node").alias("component_id"))
    return hashed.join(members, "simhash", "left").select(id_col, "simhash", "component_id")


def near_duplicate_documents(docs: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """`near_duplicates` of texts: null and empty texts have fingerprint 0 and are linked like any other."""
    return near_duplicates(stored(fingerprints(docs, shingle, id_col, text_col), "simhash"), radius, id_col)

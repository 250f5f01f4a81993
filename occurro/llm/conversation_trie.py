"""The prefix trie of conversations, built by halving sequences instead of walking them turn by turn.

A sequence is cut at half its depth. The part above the cut gets a name that
stands for all its turns; the part below it goes on under that name. Both halves
are cut again in the same way, so after log2(depth) rounds every prefix has a name,
and each round handles all blocks of all sequences of a batch in one numpy step.
One shuffle then merges equal prefixes into the nodes of all upper tries and lower
forests at once. Totals travel back along the same cuts: what a lower half holds is
grafted on every node of the half above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occurro.llm.common import _mixed, joined, stored

# A name has two independent 64-bit halves; these constants start them.
ROOT = np.array([0x243F6A8885A308D3, 0x13198A2E03707344], np.uint64)
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
# Turns that one numpy step handles.
STEP_TURNS = 200_000
# A node with more than one in MANY_PART of all nodes as children (and MANY_CHILDREN at least) is sent to every task.
MANY_PART, MANY_CHILDREN = 10_000, 5_000


def _joined(upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Names of sequences put together from two parts."""
    return _mixed((_mixed(upper ^ FACTORS) + lower) * FACTORS)


class _Sequences:
    """The sequences of a batch, with a name for every prefix. Entries of sequence i start at ``firsts[i]``, the root's first."""

    def __init__(self, turns: pa.ListArray):
        lengths = np.asarray(turns.value_lengths().fill_null(0), np.int64)
        flat = turns.flatten()
        self.lengths, self.firsts = lengths, np.cumsum(lengths + 1) - lengths - 1
        total = int(len(flat) + len(lengths))
        self.owner = np.repeat(np.arange(len(lengths)), lengths + 1)
        self.depth = np.arange(total) - self.firsts[self.owner]
        self.chars = np.zeros(total, np.int64)
        self.names = np.tile(ROOT, (total, 1))
        inner = self.depth > 0
        self.chars[inner] = flat.field("chars").to_numpy(zero_copy_only=False)
        self._name_prefixes(np.frombuffer(b"".join(flat.field("code").to_pylist()), "<u8").reshape(-1, 2), inner)

    def _name_prefixes(self, codes: np.ndarray, inner: np.ndarray) -> None:
        # blocks[k] names the 2^k turns that end at an entry whose depth is a multiple of 2^k.
        block = np.zeros_like(self.names)
        block[inner] = codes
        blocks, width = [block], 1
        while 2 * width <= self.lengths.max(initial=0):
            ends = np.flatnonzero((self.depth % (2 * width) == 0) & inner)
            wider = np.zeros_like(block)
            wider[ends] = _joined(blocks[-1][ends - width], blocks[-1][ends])
            blocks.append(wider)
            width *= 2
        # The widest cuts come first: each names the prefix above it for the cuts below.
        for k in reversed(range(len(blocks))):
            cut = np.flatnonzero((self.depth >> k & 1 == 1) & (self.depth % (1 << k) == 0))
            self.names[cut] = _joined(self.names[cut - (1 << k)], blocks[k][cut])

    def grafted(self, values: np.ndarray) -> np.ndarray:
        """For every entry, the sum of its own value and all below it in its sequence."""
        sums, width, end = values.copy(), 1, self.lengths[self.owner]
        while width <= self.lengths.max(initial=0):
            below = (self.depth // width + 1) * width
            upper = np.flatnonzero((self.depth // width % 2 == 0) & (below <= end))
            sums[upper] += sums[upper - self.depth[upper] + below[upper]]
            width *= 2
        return sums

    def name_array(self, rows: np.ndarray | slice = slice(None)) -> pa.Array:
        data = np.ascontiguousarray(self.names[rows])
        return pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(data), [None, pa.py_buffer(data.tobytes())]).cast(pa.binary())


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that few conversations with very many turns are handled at a time."""
    for batch in batches:
        ends, start = np.cumsum(np.asarray(batch.column(1).value_lengths(), np.int64) + 1), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + STEP_TURNS, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(name, upper, depth, chars, conv, last) for every prefix of every conversation; ``upper`` is one turn shorter."""
    for batch in _steps(batches):
        s = _Sequences(batch.column(1))
        convs = batch.column(0).to_numpy()[s.owner]
        yield pa.RecordBatch.from_arrays(
            [s.name_array(), s.name_array(np.arange(len(s.depth)) - (s.depth > 0)), pa.array(s.depth), pa.array(s.chars), pa.array(convs),
             pa.array((s.depth == s.lengths[s.owner]).astype(np.int64))],
            names=["name", "upper", "depth", "chars", "conv", "last"])


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(name, saved_tokens, n_leaves, n_children) from the nodes that each conversation owns, which end its path."""
    for batch in _steps(batches):
        s = _Sequences(batch.column(1))
        saved, leaves, children = (np.zeros(len(s.depth), np.int64) for _ in range(3))
        mine = s.depth >= batch.column(2).to_numpy()[s.owner]
        nodes = batch.column(3).flatten()
        saved[mine], leaves[mine] = (nodes.field(x).to_numpy(zero_copy_only=False) for x in ("saved", "leaf"))
        children[np.flatnonzero(mine & (s.depth > 0)) - 1] = 1
        yield pa.RecordBatch.from_arrays(
            [s.name_array(), pa.array(s.grafted(saved)), pa.array(s.grafted(leaves)), pa.array(children)],
            names=["name", "saved_tokens", "n_leaves", "n_children"])


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(name, conv): the node where each conversation ends."""
    for batch in _steps(batches):
        s = _Sequences(batch.column(1))
        yield pa.RecordBatch.from_arrays([s.name_array(s.firsts + s.lengths), batch.column(0)], names=["name", "conv"])


def _end_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(name, first, ids): comma-joined ids, a row for each node and batch. Rows come sorted by name and id."""
    for batch in batches:
        names, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        begins = [i for i in range(len(names)) if i == 0 or names[i] != names[i - 1]]
        if begins:
            lists = [",".join(map(str, ids[a:b])) for a, b in zip(begins, [*begins[1:], len(ids)])]
            yield pa.RecordBatch.from_arrays([pa.array([names[i] for i in begins]), pa.array([ids[i] for i in begins]), pa.array(lists)],
                                             names=["name", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(name, ends_sha256) of the joined lists, which come sorted by name and first id."""
    name, digest = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if key == name:
                digest.update(b"," + ids.encode())
                continue
            if name is not None:
                done.append((name, digest.hexdigest()))
            name, digest = key, hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], names=["name", "ends_sha256"])
    if name is not None:
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([digest.hexdigest()])], names=["name", "ends_sha256"])


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Adds parent_conv_id, which the root lacks."""
    limit = max(MANY_CHILDREN, nodes.count() // MANY_PART)
    parents = nodes.select(F.col("name").alias("upper"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("rows"))
    return joined(nodes, parents, "upper", F.col("rows") > limit).withColumn(
        "parent_conv_id", F.when(F.col("depth") > 0, F.col("parent_conv_id")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one (the root) included.

    Columns: conv_id, the smallest conversation that starts with the sequence;
    depth, its turns; parent_conv_id, the conv_id of the sequence one turn shorter;
    n_convs; n_children; n_leaves, childless sequences among those that start with it;
    saved_tokens, the characters that need not be stored or computed again when equal
    beginnings are kept once, summed over the same sequences; ends_sha256, the digest
    of the conversations that end here.

    Turns are ordered by number, nulls first, then by role and the beginning of the
    text; a null role or text counts as empty. ``conversations`` may add ids that have no
    turns. Rows with a null id are left out, repeated rows are turns of their own, and an
    empty table has no nodes. A conversation's turns are held together as short codes;
    their texts are not.
    """
    role, text = (F.coalesce(F.col(x).cast("string"), F.lit("")) for x in (role_col, text_col))
    coded = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    code = F.unhex(F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text").cast("binary")))
    turn = F.struct("turn", "role", F.substring("text", 1, 64).alias("head"), code.alias("code"), F.char_length("text").cast("long").alias("chars"))
    sequences = (coded.groupBy("conv").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
                 .select("conv", F.transform("turns", lambda t: F.struct(t["code"].alias("code"), t["chars"].alias("chars"))).alias("turns")))
    kind = "array<struct<code: binary, chars: bigint>>"
    if conversations is not None:
        ids = conversations.select(F.col(conv_col).cast("long").alias("conv")).where("conv IS NOT NULL").distinct()
        sequences = ids.join(sequences, "conv", "full").select("conv", F.coalesce("turns", F.array().cast(kind)).alias("turns"))
    sequences = stored(sequences, "turn-codes")
    prefixes = sequences.mapInArrow(_prefixes, "name binary, upper binary, depth bigint, chars bigint, conv bigint, last bigint")
    nodes = stored(prefixes.groupBy("name", "upper", "depth", "chars").agg(
        F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"), F.sum("last").alias("ends")), "nodes")
    # A conversation owns the nodes of which it is the smallest member: the last part of its path.
    value = F.struct("depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"), (F.col("ends") == F.col("n_convs")).cast("long").alias("leaf"))
    own = (nodes.groupBy(F.col("conv_id").alias("conv")).agg(F.min("depth").alias("top"), F.sort_array(F.collect_list(value)).alias("own")))
    totals = (sequences.join(own, "conv", "left")
              .select("conv", "turns", F.coalesce("top", F.size("turns") + 1).cast("long").alias("top"),
                      F.coalesce("own", F.array().cast("array<struct<depth: bigint, saved: bigint, leaf: bigint>>")).alias("own"))
              .mapInArrow(_totals, "name binary, saved_tokens bigint, n_leaves bigint, n_children bigint")
              .groupBy("name").agg(*(F.sum(x).alias(x) for x in ("saved_tokens", "n_leaves", "n_children"))))
    ends = (sequences.mapInArrow(_ends, "name binary, conv bigint").repartitionByRange("name", "conv").sortWithinPartitions("name", "conv")
            .mapInArrow(_end_lists, "name binary, first bigint, ids string").repartition("name").sortWithinPartitions("name", "first")
            .mapInArrow(_digests, "name binary, ends_sha256 string"))
    nothing = hashlib.sha256().hexdigest()
    return _with_parents(stored(nodes.join(totals, "name").join(ends, "name", "left"), "node-totals")).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"))

"""Near-duplicate vectors through randomly rotated binary codes with correction factors.

A random rotation spreads every vector's direction evenly over its coordinates.
Their signs are its binary code, and the stored factor says how far the code
leans away from the vector, which makes inner products with the code unbiased
estimates of the cosine, with a known error. Only pairs whose estimate may still
reach the threshold are worked out again: first from coordinates in eight bits,
whose error has a strict bound, and within that bound from the vectors themselves.

Vectors meet where some of their largest rotated coordinates agree in place and sign.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occurro.llm.common import joined, stored
from occurro.llm.components import components
from occurro.llm.simhash_dedup import _roots

# Coordinates that name a cell, and the largest ones they are drawn from. Two 64-dimensional vectors with a cosine
# of 0.9 share a cell in 0.99 of all cases, with a cosine of 0.98 in 0.9999 or more. The choice is the same for every
# table, so whether two vectors meet depends on nothing but the two.
JOINT, LARGEST = 2, 6
# Vectors of this many coordinates or fewer have cells named by one: two would part close vectors beside an axis.
SHORT = 4
# Cells with more vectors are compared in parts.
PART_SIZE = 4_000
# Standard errors that an estimate may be off.
CONFIDENCE = 4.0
# Vectors compared with all others of a group in one step.
STEP = 256
# Equal vectors that a join still takes in one place; more than one in MANY_PART of all rows is more.
MANY_PART, MANY_ROWS = 10_000, 5_000
SIDE = "<f4"


@lru_cache(maxsize=4)
def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors in double precision at length one."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def leading(codes: np.ndarray, largest: int) -> np.ndarray:
    """Place and sign of every code's ``largest`` largest coordinates, in ascending order."""
    top = np.argsort(-np.abs(codes.astype(np.int16)), axis=1, kind="stable")[:, :largest]
    return np.sort(2 * top + (np.take_along_axis(codes, top, 1) > 0), axis=1)


def joint(size: int) -> int:
    """How many coordinates name a cell of vectors of this length."""
    return JOINT if size > SHORT else 1


def cells(codes: np.ndarray) -> np.ndarray:
    """The cells of every code: each choice of ``joint`` of its leading coordinates, as one number."""
    lead = leading(codes, LARGEST)
    choices = combinations(range(lead.shape[1]), joint(codes.shape[1]))
    return np.stack([np.ravel_multi_index(lead[:, c].T, [2 * codes.shape[1]] * len(c)) for c in choices], 1)


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, twin, size, code, cells); all but the id are null for vectors without a direction.

    ``twin`` is equal for equal vectors. ``code`` holds the rotated coordinates in
    eight bits, their scale, a bound of their error, and the factor of their signs.
    """
    for batch in batches:
        ids, column = batch.column(0), batch.column(1)
        lengths = np.asarray(pc.fill_null(column.value_lengths(), 0), np.int64)
        out = [[None] * len(ids) for _ in range(4)]
        for size in np.unique(lengths[lengths > 0]).tolist():
            rows = np.flatnonzero(lengths == size)
            flat = column.take(pa.array(rows)).flatten()
            vectors = flat.cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)  # null components are NaN
            good = np.isfinite(vectors).all(1) & (vectors != 0).any(1)
            rows, vectors = rows[good], vectors[good] + 0.0
            if not len(rows):
                continue
            turned = unit(vectors) @ _rotation(size)
            scale = np.abs(turned).max(1) / 127
            code = np.rint(turned / scale[:, None]).astype(np.int8)
            error = np.linalg.norm(turned - code * scale[:, None], axis=1) + 1e-6
            factor = np.abs(turned).sum(1) / np.sqrt(size)
            sides = np.stack([scale, error, factor], 1).astype(SIDE)
            for i, v, c, s, where in zip(rows.tolist(), vectors, code, sides, cells(code).tolist()):
                out[0][i], out[1][i], out[2][i], out[3][i] = xxhash.xxh3_128_digest(v.tobytes()), size, s.tobytes() + c.tobytes(), where
        yield pa.RecordBatch.from_arrays([ids, pa.array(out[0], pa.binary()), pa.array(out[1], pa.int32()), pa.array(out[2], pa.binary()),
                                          pa.array(out[3], pa.list_(pa.int64()))], names=["id", "twin", "size", "code", "cells"])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each value of the first column, by which they are sorted."""
    kept = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if kept is None else pa.concat_tables([kept, table]).combine_chunks()
        keys = table.column(0).to_numpy()
        begins = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1 if len(keys) else 0))
        for a, b in zip(begins, begins[1:]):
            yield table.slice(a, b - a)
        kept = table.slice(begins[-1]) if len(begins) else table
    if kept is not None and kept.num_rows:
        yield kept


def _pairs(codes: np.ndarray, sides: np.ndarray, part: np.ndarray | None, lead: np.ndarray, cell: np.ndarray,
           least: float) -> Iterator[tuple]:
    """(left, right, sure) positions that may be linked, each pair only in the first cell that it shares.

    With ``part``, only pairs between different parts are compared. ``cell`` lists the cell's coordinates.
    """
    before = np.where((lead < cell.max()) & ~np.isin(lead, cell), lead, -1)
    scale, error, factor = sides.T
    values = codes.astype(np.float32) * scale[:, None]
    signs = np.sign(values + np.float32(1e-30)) / np.float32(np.sqrt(codes.shape[1]))
    spread = CONFIDENCE * np.sqrt(np.maximum(0, 1 - factor ** 2) / max(1, codes.shape[1] - 1)) / factor
    for start in range(0, len(codes), STEP):
        rows = slice(start, start + STEP)
        estimate = signs[rows] @ values[start:].T / factor[rows, None]
        left, right = np.nonzero(estimate >= (least - spread[rows] - error[rows])[:, None])
        keep = right > left
        if part is not None:
            keep &= part[start + left] != part[start + right]
        left, right = left[keep], right[keep]
        if not len(left):
            continue
        again = (values[rows] @ values[start:].T)[left, right]
        left, right = left + start, right + start
        off = error[left] + error[right] + error[left] * error[right]
        keep = again >= least - off
        # If both have an earlier coordinate outside this cell, they meet in an earlier cell.
        for i in np.flatnonzero((before >= 0).any(0)):
            mine = before[left, i]
            for j in range(lead.shape[1]):
                keep &= (mine < 0) | (mine != lead[right, j])
        yield left[keep], right[keep], (again >= least + off)[keep]


def _linked(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """(node, other, links): counts of sure links, one tie per linked vector without a count, and unsure pairs with -1."""
    for group in _groups(batches):
        cell, part, mixed, node, copies = (group.column(i).to_numpy() for i in range(1, 6))
        packed = np.frombuffer(b"".join(group.column(6).to_pylist()), np.uint8).reshape(len(node), -1)
        codes, sides = packed[:, 12:].view(np.int8), np.ascontiguousarray(packed[:, :12]).view(SIDE)
        lead = leading(codes, LARGEST)
        coordinates = np.array(np.unravel_index(cell[0], [2 * codes.shape[1]] * joint(codes.shape[1])))
        count, unsure = np.zeros(len(node), np.int64), [np.zeros((0, 2), np.int64)]

        def sure_pairs():
            for left, right, sure in _pairs(codes, sides, part if mixed[0] else None, lead, coordinates, least):
                unsure.append(np.stack([node[left[~sure]], node[right[~sure]]], 1))
                left, right = left[sure], right[sure]
                count[:] += (np.bincount(left, copies[right], len(node)) + np.bincount(right, copies[left], len(node))).astype(np.int64)
                yield left, right

        root = _roots(len(node), sure_pairs())
        counted, tied, open_pairs = np.flatnonzero(count), np.flatnonzero(root != np.arange(len(node))), np.concatenate(unsure)
        if len(counted) or len(open_pairs):
            columns = [np.concatenate(x) for x in (
                (node[counted], node[tied], open_pairs[:, 0]), (node[counted], node[root[tied]], open_pairs[:, 1]),
                (count[counted], np.zeros(len(tied), np.int64), np.full(len(open_pairs), -1)))]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["node", "other", "links"])


def _cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [float(unit(np.array([a], float))[0] @ unit(np.array([b], float))[0]) for a, b in zip(*(batch.column(i).to_pylist() for i in (2, 3)))]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.float64())], names=["node", "other", "cosine"])


def near_vectors(vectors: DataFrame, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, n_links, component_id, kept): each vector's links of cosine ``least`` or more, and its group.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest id reachable over links, and the vector with that id is kept. Links are
    never wrong; a pair at the threshold is missed when the two share no cell (see JOINT).

    Vectors that are null, empty or zero, or that hold a null or non-finite component,
    link with nothing, nor do rows with a null id or vectors of different length. Rows that
    share an id share its links. Equal vectors are compared once, whatever their number.
    """
    total = vectors.count()
    numbers = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    coded = stored(numbers.mapInArrow(_codes, "id bigint, twin binary, size int, code binary, cells array<bigint>"), "vector-codes")
    known = coded.where("id IS NOT NULL AND twin IS NOT NULL")
    twins = stored(known.groupBy("twin", "size").agg(F.min("id").alias("node"), F.count("*").alias("copies"), F.first("code").alias("code"),
                                                     F.first("cells").alias("cells")), "different-vectors")
    filed = twins.select(F.explode("cells").alias("cell"), "size", "node", "copies", "code")
    full = twins.select(F.explode("cells").alias("cell"), "size").groupBy("cell", "size").agg(F.ceil(F.count("*") / PART_SIZE).cast("int").alias("parts")).where("parts > 1")
    # There are few full cells: each holds PART_SIZE vectors at least.
    own = F.when(F.col("parts").isNull(), 0).otherwise(F.pmod(F.xxhash64("node", "code"), F.col("parts"))).cast("int")
    met = (filed.join(full, ["cell", "size"], "left").withColumn("part", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
           .select(F.xxhash64("size", "cell", F.least("part", "other"), F.greatest("part", "other")).alias("group"),
                   "cell", "part", (F.col("part") != F.col("other")).cast("int").alias("mixed"), "node", "copies", "code"))
    found = stored(met.repartition("group").sortWithinPartitions("group")
                   .mapInArrow(lambda b: _linked(b, least), "node bigint, other bigint, links bigint"), "vector-links")
    plain = numbers.where("id IS NOT NULL")
    exact = (found.where("links < 0").join(plain.toDF("node", "a"), "node").join(plain.toDF("other", "b"), "other").select("node", "other", "a", "b")
             .mapInArrow(_cosines, "node bigint, other bigint, cosine double").where(F.col("cosine") >= least).select("node", "other").distinct())
    exact = stored(exact, "exact-links")
    both = exact.union(exact.select("other", "node")).join(twins.select(F.col("node").alias("other"), F.col("copies").alias("links")), "other")
    counts = found.where("links > 0").select("node", "links").union(both.select("node", "links")).groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.where("links = 0").select("node", "other").union(exact).toDF("a", "b"))
    members = (twins.join(counts, "node", "left").join(groups, "node", "left")
               .select("twin", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "node").alias("component_id"), F.col("copies").alias("rows")))
    alone = coded.where("id IS NULL OR twin IS NULL").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return (joined(known.select("id", "twin"), members, "twin", F.col("rows") > max(MANY_ROWS, total // MANY_PART))
            .select("id", "n_links", "component_id").union(alone)
            .select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))

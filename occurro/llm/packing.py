"""Pack token sequences of fixed length with little padding, as a cutting-stock problem.

Texts are cut at multiples of the sequence length, so only each text's rest has
to share a sequence. The rests are counted by length class. Column generation
solves the linear program over sequence patterns (how many rests of each class
share one sequence): a knapsack table prices new patterns until none pays. The
rounded patterns are then dealt out to the rests by their rank within a class.
Only the length histogram, which has a fixed number of classes, reaches the driver.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from occurro.llm.tokens import SPLIT_PATTERN, WordCache

CAPACITY = 2048
# Rests are planned in units of this many tokens; a sequence wastes at most one unit less one for each of them.
UNIT = 16
# Ranks within a length class are counted in this many shares, so a very common length is no single task.
SHARES = 64
# A new pattern must lower the number of sequences by more than this part of its own use.
WORTH_WHILE = 2e-3
# Words whose ids a worker remembers; they stay in its memory while it does other work.
MOST_WORDS = 150_000
PIECES = "start bigint, length bigint, doc_tokens bigint, ids binary"


@lru_cache(maxsize=2)
def _words(ranks: bytes) -> WordCache:
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    return WordCache(encoding.encode_ordinary, MOST_WORDS)


def token_pieces(docs: DataFrame, rank_file: str, end_id: int = 1, capacity: int = CAPACITY,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, start, length, doc_tokens, ids): every text's ids and ``end_id``, cut at multiples of ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit integers. A null or empty text
    is its ``end_id`` alone; repeated rows are each cut on their own.
    """
    with open(os.fspath(rank_file), "rb") as f:
        ranks = f.read()
    end = int(end_id).to_bytes(4, "little")

    def run(batches):
        words = _words(ranks)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                rows = []
                for at, text in enumerate(part.column(1).to_pylist()):
                    ids = words.ids(text or "") + end
                    rows += [(at, start, len(piece := ids[4 * start:4 * (start + capacity)]) // 4, len(ids) // 4, piece)
                             for start in range(0, len(ids) // 4, capacity)]
                at, *columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(at)), *(pa.array(x, pa.int64()) for x in columns[:3]),
                     pa.array(columns[3], pa.binary())], names=["id", "start", "length", "doc_tokens", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, f"id {kind}, {PIECES}").withColumnRenamed("id", id_col))


def _best_pattern(worth: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable filling of ``room`` units (a knapsack with any number of each size)."""
    best, taken = np.zeros(room + 1), np.full(room + 1, -1)
    for filled in range(1, room + 1):
        fits = int(np.searchsorted(sizes, filled, "right"))
        if fits:
            values = best[filled - sizes[:fits]] + worth[:fits]
            k = int(np.argmax(values))
            if values[k] > best[filled - 1]:
                best[filled], taken[filled] = values[k], k
                continue
        best[filled] = best[filled - 1]
    pattern, left = np.zeros(len(sizes)), room
    while left:
        if taken[left] < 0:
            left -= 1
        else:
            pattern[taken[left]] += 1
            left -= sizes[taken[left]]
    return float(best[room]), pattern


def cutting_patterns(demand: dict[int, int], room: int) -> list[tuple[int, dict[int, int]]]:
    """(times, {size: count}) patterns of at most ``room`` units that together hold every demanded size."""
    sizes = np.array(sorted(s for s, n in demand.items() if n), int)
    if not len(sizes):
        return []
    need = np.array([demand[int(s)] for s in sizes], float)
    patterns = np.diag((room // sizes).astype(float))
    inverse = np.diag(1 / np.diag(patterns))
    while True:
        value, column = _best_pattern(inverse.sum(0), sizes, room)
        if value <= 1 + WORTH_WHILE:
            break
        times, step = inverse @ need, inverse @ column
        ratios = np.where(step > 1e-9, np.maximum(times, 0) / np.where(step > 1e-9, step, 1), np.inf)
        leaves = int(np.argmin(ratios))
        patterns[:, leaves] = column
        pivot = inverse[leaves] / step[leaves]
        inverse -= np.outer(step, pivot)
        inverse[leaves] = pivot
    left = {int(s): int(demand[int(s)]) for s in sizes}
    plan = []
    for times, column in zip(np.floor(inverse @ need + 1e-6).astype(int), patterns.T):
        held = {int(s): int(n) for s, n in zip(sizes, column) if n}
        times = min([int(times), *(left[s] // n for s, n in held.items())])
        if times > 0:
            plan.append((times, held))
            for s, n in held.items():
                left[s] -= times * n
    # What rounding leaves over is at most one sequence for each pattern: fill largest first.
    while any(left.values()):
        space, held = room, {}
        for s in sorted(left, reverse=True):
            if n := min(left[s], space // s):
                held[s], left[s], space = n, left[s] - n, space - n * s
        plan.append((1, held))
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY, unit: int = UNIT, id_col: str = "doc_id") -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with an id, a ``start`` and a ``length`` up to ``capacity``.

    Every piece lies whole in one sequence, without gaps from offset 0. An empty
    table gives an empty result. ``pieces`` is read three times, so it should
    be a stored table.
    """
    spark = pieces.sparkSession
    room = capacity // unit
    shares = pieces.select("*", F.ceil(F.col("length") / unit).cast("int").alias("size"),
                           F.pmod(F.xxhash64(id_col, "start"), F.lit(SHARES)).cast("int").alias("share"))
    counts = shares.groupBy("size", "share").count()
    histogram = {(r["size"], r["share"]): r["count"] for r in counts.collect()}  # at most room * SHARES rows
    demand: dict[int, int] = {}
    before = []
    for (size, share), n in sorted(histogram.items()):
        before.append((size, share, demand.get(size, 0)))
        demand[size] = demand.get(size, 0) + n
    slots, sequence, dealt = [], 0, dict.fromkeys(demand, 0)
    for times, held in cutting_patterns(demand, room):
        for size, n in held.items():
            slots.append((size, dealt[size], dealt[size] + times * n, sequence, n))
            dealt[size] += times * n
        sequence += times
    before_df = spark.createDataFrame(before, "size int, share int, before bigint")
    slots_df = spark.createDataFrame(slots, "size int, low bigint, high bigint, first bigint, each bigint")
    order = Window.partitionBy("size", "share").orderBy(id_col, "start")
    placed = (shares.withColumn("rank", F.row_number().over(order) - 1)
              .join(F.broadcast(before_df), ["size", "share"])
              .withColumn("rank", F.col("rank") + F.col("before")))
    # Both small tables have a row for each class and pattern at most.
    placed = (placed.join(F.broadcast(slots_df), "size")
              .where("rank >= low AND rank < high")
              .withColumn("sequence_id", F.expr("first + (rank - low) div each")))
    earlier = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), id_col, "start", "rank")
               .rowsBetween(Window.unboundedPreceding, -1))
    return placed.select(*pieces.columns, "sequence_id",
                         F.coalesce(F.sum("length").over(earlier), F.lit(0)).cast("long").alias("offset"))

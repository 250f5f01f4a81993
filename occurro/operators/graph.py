"""The identifier graph: link triples, edges, vertices, PageRank and components.

Iterative algorithms run as a loop of joins and aggregations. Round states
are persisted, and checkpointed to the cluster's checkpoint folder every few
rounds, which cuts the lineage (plans stay small and a lost executor
recomputes a few rounds, not the whole loop). Edges are hash-partitioned by source once and persisted, so
rounds reuse that partitioning instead of shuffling the edges again.
Messages to a vertex are summed or minimised with map-side partial
aggregation, so hubs that receive many links do not overload one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark import StorageLevel

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occurro.functions import terms
from occurro.operators.sizing import broadcast_if_small
from occurro.session import checkpoint_root

LINK_SCHEMA = "start_id string, link_rel string, end_id string"
RESET = 0.15
DAMPING = 0.85
TOLERANCE = 1e-4
# Rounds between reliable checkpoints; rounds in between are kept in executor
# storage, so a lost executor recomputes at most this many rounds.
CHECKPOINT_EVERY = 5
# Edges of one vertex that stay together; a hub's edges are dealt to several tasks.
SHARE_OF_EDGES = 100_000


def identifier_links(df: DataFrame, id_col: str | None = None,
                     columns: Sequence[str] = terms.IDENTIFIER_TERMS) -> DataFrame:
    """One (id, 'refers', value) triple per non-empty identifier cell of every row.

    The subject is ``id_col`` (the first column by default). Terms missing
    from the table are skipped; nothing is split, trimmed or deduplicated.
    """
    id_col = id_col or df.columns[0]
    present = [(t, terms.find(df, t)) for t in columns]
    present = [(t, n) for t, n in present if n and n != id_col]
    if not present:
        return df.sparkSession.createDataFrame([], LINK_SCHEMA)
    values = F.array(*[terms.column(n) for _, n in present])
    exploded = df.select(terms.column(id_col).alias("start_id"), F.explode(values).alias("end_id"))
    return (exploded.where(F.col("end_id").isNotNull() & (F.col("end_id") != ""))
                    .select("start_id", F.lit("refers").alias("link_rel"), "end_id"))


def first_three(df: DataFrame) -> DataFrame:
    """A link table's first three columns by position, as start_id, link_rel, end_id."""
    c = df.columns
    return df.select(F.col(f"`{c[0]}`").cast("string").alias("start_id"),
                     F.col(f"`{c[1]}`").cast("string").alias("link_rel"),
                     F.col(f"`{c[2]}`").cast("string").alias("end_id"))


def union_links(dfs: Sequence[DataFrame]) -> DataFrame:
    """Concatenate link tables, keeping duplicates."""
    out = None
    for d in dfs:
        d = first_three(d)
        out = d if out is None else out.unionByName(d)
    return out


def graph_edges(links: DataFrame) -> DataFrame:
    """Distinct (start_id, link_rel, end_id) with no null part."""
    return links.dropna(subset=["start_id", "link_rel", "end_id"]).distinct()


def graph_vertices(links: DataFrame) -> DataFrame:
    """Distinct endpoints of links whose two ends are non-null (the relation may be null)."""
    both = links.where(F.col("start_id").isNotNull() & F.col("end_id").isNotNull())
    return (both.select(F.explode(F.array("start_id", "end_id")).alias("identifier")).distinct())


def in_degree(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("end_id").alias("identifier")).agg(
        F.count(F.lit(1)).alias("in_edges"), F.count_distinct("start_id").alias("in_sources"))


def _persist(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint that computes ``df`` once (persisted first, released after)."""
    kept = _persist(df)
    saved = kept.checkpoint()
    kept.unpersist()
    return saved


def _numbered(vertices: DataFrame) -> DataFrame:
    """(identifier, id): a number for each vertex, in the order of the identifiers.

    Rounds then move and compare numbers, which take a fraction of the texts' room and time.
    """
    ordered = vertices.select("identifier").repartitionByRange("identifier").sortWithinPartitions("identifier")
    return _checkpoint(ordered.withColumn("id", F.monotonically_increasing_id()))


def _by_number(edges: DataFrame, ids: DataFrame, start: str, end: str) -> DataFrame:
    """The edges' two ends as numbers, under the names ``start`` and ``end``; repeated edges stay."""
    return (edges.select("start_id", "end_id").join(ids.toDF("start_id", start), "start_id")
                 .join(ids.toDF("end_id", end), "end_id").select(start, end))


def _summed(deltas: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, deltas).groupBy("id").agg(F.sum("delta").alias("delta"))


def _deal_hubs(edges: DataFrame, start: str, end: str):
    """Deals the edges of every hub into shares of about ``SHARE_OF_EDGES``.

    Returns the edges with their ``share`` and a function that repeats the rows
    of a vertex table for every share of their vertex, to be joined on both.
    """
    hubs = broadcast_if_small(_checkpoint(
        edges.groupBy(F.col(start).alias("hub")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > SHARE_OF_EDGES)
             .select("hub", F.ceil(F.col("n") / SHARE_OF_EDGES).alias("shares"))))
    shares = F.coalesce("shares", F.lit(1).cast("bigint"))

    def for_every_share(vertices: DataFrame) -> DataFrame:
        return (vertices.join(hubs, vertices[start] == hubs["hub"], "left")
                        .select(*[vertices[c] for c in vertices.columns],
                                F.explode(F.sequence(F.lit(0).cast("bigint"), shares - 1)).alias("share")))

    dealt = (edges.join(hubs, edges[start] == hubs["hub"], "left")
                  .select(*[edges[c] for c in edges.columns], F.pmod(F.xxhash64(end), shares).alias("share")))
    return dealt, for_every_share


def pagerank(vertices: DataFrame, edges: DataFrame, tol: float = TOLERANCE, reset: float = RESET,
             damping: float = DAMPING) -> DataFrame:
    """Unnormalised PageRank run until no vertex's change exceeds ``tol``.

    Every vertex starts with rank = delta = ``reset``. Each round, vertices
    whose delta exceeds ``tol`` send delta / outdegree along each edge; each
    vertex's new delta is ``damping`` times what it received, added to its
    rank. Mass at vertices without out-edges is lost. Returns (identifier, rank).
    """
    spark = vertices.sparkSession
    checkpoint_root(spark)
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = _numbered(vertices)
    numbered = _checkpoint(_by_number(edges, ids, "src", "dst"))
    out_deg = numbered.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weighted, for_every_share = _deal_hubs(
        numbered.join(out_deg, "src").select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w")), "src", "dst")
    weighted = _persist(weighted.repartition(n_parts, "src", "share"))
    delta = (ids.select("id", F.lit(reset).alias("delta"))
                     .repartition(n_parts, "id")).checkpoint()
    # Ranks are the sum of every round's deltas; each round only touches the
    # vertices that received mass, so late rounds cost little.
    sums = [delta]
    recent = []
    for i in count():
        active = delta.where(F.col("delta") > tol).select(F.col("id").alias("src"), "delta")
        delta = (for_every_share(active).join(weighted, ["src", "share"])
                       .groupBy(F.col("dst").alias("id"))
                       .agg((F.sum(F.col("delta") * F.col("w")) * damping).alias("delta")))
        recent.append(delta)
        if (i + 1) % CHECKPOINT_EVERY:
            # Cached lazily: the next checkpoint computes these rounds in one job.
            delta = _persist(delta)
            recent[-1] = delta
            continue
        # Rounds after convergence have no active vertex and add nothing, so
        # testing for convergence only here gives the same ranks.
        delta = _checkpoint(delta)
        recent[-1] = delta
        still_active = delta.where(F.col("delta") > tol).count()
        sums.append(_checkpoint(_summed(recent)))
        for d in recent[:-1]:
            d.unpersist()
        recent = []
        if still_active == 0:
            break
    weighted.unpersist()
    return _summed(sums).join(ids, "id").select("identifier", F.col("delta").alias("rank"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex with the smallest identifier of its undirected component.

    Each round ties every vertex's larger neighbours, then its smaller ones, to
    the smallest neighbour, until nothing changes. This shortens long chains and
    leaves one link per vertex, so later rounds have less to do. Returns
    (identifier, component, size).
    """
    checkpoint_root(vertices.sparkSession)
    ids = _numbered(vertices)
    links = _checkpoint(_by_number(edges.where("start_id <> end_id").select("start_id", "end_id").distinct(), ids, "a", "b")
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while (state := links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()) != mark:
        mark = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = _checkpoint(smaller.unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct())
    labels = (ids.join(links.select(F.col("a").alias("id"), F.col("b").alias("label")), "id", "left")
                 .select("identifier", F.coalesce("label", "id").alias("label")))
    named = (labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
                   .join(ids.toDF("component", "label"), "label"))
    return labels.join(named, "label").select("identifier", "component", "size")


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Every (from_id, to_id) reachable by one or more edges, with the fewest hops.

    Breadth-first rounds extend the newest pairs by one edge and keep the
    pairs not reached before; the loop ends when a round adds nothing.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    e = _persist(edges.select(F.col("from_id").alias("mid"), F.col("to_id")).distinct()
                      .repartition(n_parts, "mid"))
    known = e.select(F.col("mid").alias("from_id"), "to_id", F.lit(1).alias("hops")).checkpoint()
    frontier = known
    hops = 1
    while True:
        hops += 1
        step = (frontier.select("from_id", F.col("to_id").alias("mid")).join(e, "mid")
                        .select("from_id", "to_id").distinct())
        fresh = _checkpoint(step.join(known, ["from_id", "to_id"], "left_anti").withColumn("hops", F.lit(hops)))
        if fresh.limit(1).count() == 0:
            break
        known = _checkpoint(known.unionByName(fresh))
        frontier = fresh
    e.unpersist()
    return known

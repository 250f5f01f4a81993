"""Identifier-graph jobs: record links, edges, vertices, degrees, ranks and clusters.

The graph is built from two kinds of link tables: triples derived from the
identifier cells of every occurrence row, and outside link tables read by the
position of their first three columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occurro.operators import graph
from occurro.sources import files, tables

TOP_RANKS = 1000


def _record_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.identifier_links(tables.occurrences(spark, data_dir), id_col="gbifID")


def identifier_links(spark: SparkSession, data_dir: str, out: str | None = None, fmt: str = "parquet") -> DataFrame:
    """One (gbifID, 'refers', value) triple per non-empty identifier cell of every row, written as a table."""
    return files.stored_result(spark, _record_links(spark, data_dir), "identifier-links", out, fmt)


def all_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record-derived triples together with the outside link table."""
    outside = tables.read_table(spark, data_dir, tables.LINKS)
    return graph.union_links([_record_links(spark, data_dir), outside])


def identifier_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.graph_edges(all_links(spark, data_dir))


def identifier_graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.graph_vertices(all_links(spark, data_dir))


def identifier_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct edges and distinct sources pointing at each identifier."""
    return graph.in_degree(identifier_graph_edges(spark, data_dir))


def rank_links(link_dfs: Sequence[DataFrame]) -> DataFrame:
    """PageRank of every vertex of the graph formed by the given link tables."""
    links = graph.union_links(link_dfs)
    return graph.pagerank(graph.graph_vertices(links), graph.graph_edges(links))


def identifier_ranks_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every identifier with its unnormalised PageRank."""
    links = all_links(spark, data_dir)
    return graph.pagerank(graph.graph_vertices(links), graph.graph_edges(links))


def top_ranked(ranks: DataFrame, limit: int = TOP_RANKS) -> DataFrame:
    """The highest ranks, ties by identifier; a bounded top-k, not a full sort."""
    return ranks.orderBy(F.desc("rank"), F.asc("identifier")).limit(limit).select("rank", "identifier")


def rank_identifiers(spark: SparkSession, data_dir: str, limit: int = TOP_RANKS, out: str | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """The ``limit`` most central identifiers across the link tables, written as a table."""
    return files.stored_result(spark, top_ranked(identifier_ranks_all(spark, data_dir), limit), "ranks", out, fmt)


def rank_link_files(spark: SparkSession, paths: Sequence[str], out: str, in_format: str = "parquet",
                    out_format: str = "parquet", limit: int = TOP_RANKS) -> DataFrame:
    """Read link tables in a chosen format, rank, and write (rank, identifier)."""
    top = top_ranked(rank_links([files.read_links(spark, paths, in_format)]), limit)
    top.write.format(out_format).mode("errorifexists").save(out)
    return spark.read.format(out_format).load(out)


def identifier_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each identifier's undirected component: its smallest identifier and its size."""
    links = all_links(spark, data_dir)
    return graph.connected_components(graph.graph_vertices(links), graph.graph_edges(links))


def association_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences reachable through associated-occurrence references, with fewest hops."""
    df = tables.occurrences(spark, data_dir)
    edges = (df.where(F.col("occurrenceID").isNotNull() & (F.col("occurrenceID") != "")
                      & F.col("associatedOccurrences").isNotNull() & (F.col("associatedOccurrences") != ""))
               .select(F.col("occurrenceID").alias("from_id"), F.col("associatedOccurrences").alias("to_id")))
    return graph.transitive_closure(edges).select("from_id", "to_id", F.col("hops").cast("int"))

"""Checklists: taxon counts for an area, optionally narrowed by trait criteria."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occurro.functions import names, spatial, terms, traits
from occurro.operators import occurrences as occ

CHECKLIST_COLUMNS = ["taxon", "recordcount"]


def _empty_checklist(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([], "taxon string, recordcount bigint")


def checklist_counts(df: DataFrame, taxa: Sequence[str], area: str | None) -> DataFrame:
    """Rows per taxon path among records of ``taxa`` inside ``area``.

    Needs both coordinate columns and at least one rank column, else the result
    is empty. Every matching row counts (snapshots and repeats included). The
    count is a partial (map-side) aggregation followed by one shuffle on the
    path, whose cardinality is the number of distinct lineages.
    """
    if not (occ.require_terms(df, ["decimalLatitude", "decimalLongitude"]) and names.has_rank_column(df)):
        return _empty_checklist(df)
    parsed = spatial.parse_area(area)
    wanted = [t for t in taxa if t is not None]
    if parsed is None or not wanted:
        return _empty_checklist(df)
    path = names.taxon_path(df)
    matched = occ.filter_in_area(df.where(names.path_has_segment(path, wanted)), parsed)
    return (matched.select(path.alias("taxon"))
                   .groupBy("taxon").agg(F.count(F.lit(1)).alias("recordcount")))


def order_checklist(df: DataFrame) -> DataFrame:
    """Most frequent taxa first, ties by taxon."""
    return df.orderBy(F.desc("recordcount"), F.asc("taxon"))


def trait_names(trait_df: DataFrame, criteria: Sequence[str]) -> DataFrame:
    """Distinct trimmed, non-empty names of trait rows meeting every criterion."""
    cond = traits.criteria_predicate(criteria, F.col("measurement_uri"), F.col("value"), F.col("units_uri"))
    name = names.trimmed(F.col("scientific_name"))
    return (trait_df.where(cond).select(name.alias("name"))
                    .where(F.col("name").isNotNull() & (F.col("name") != "")).distinct())


def restrict_by_traits(checklist: DataFrame, trait_df: DataFrame, criteria: Sequence[str]) -> DataFrame:
    """Keep taxa whose canonical key names a trait row meeting all criteria.

    No criteria means no filter. Both sides are already aggregated, so the
    semi-join is small; adaptive execution broadcasts the name side when its
    measured size allows and shuffles both otherwise.
    """
    if not criteria:
        return checklist
    keyed = checklist.withColumn("_key", names.path_key(F.col("taxon")))
    wanted = trait_names(trait_df, criteria)
    return keyed.join(wanted, keyed["_key"] == wanted["name"], "left_semi").drop("_key")


def checklist(df: DataFrame, taxa: Sequence[str], area: str | None,
              trait_df: DataFrame | None = None, criteria: Sequence[str] = ()) -> DataFrame:
    """Taxon counts for an area, narrowed by traits when criteria are given, sorted."""
    counts = checklist_counts(df, taxa, area)
    if criteria:
        if trait_df is None:
            raise ValueError("criteria need a trait table")
        counts = restrict_by_traits(counts, trait_df, criteria)
    return order_checklist(counts)


def coordinate_columns(df: DataFrame):
    return terms.term_or_null(df, "decimalLatitude"), terms.term_or_null(df, "decimalLongitude")

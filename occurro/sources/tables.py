"""Readers for the stored tables, one Parquet table per name under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OCCURRENCES = "occurrence_snapshots"
TRAITS = "trait_records"
DESCRIPTORS = "archive_descriptors"
ARCHIVE_LINES = "archive_lines"
LINKS = "link_triples"
REQUESTS = "checklist_requests"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one stored table; Catalyst prunes columns and pushes filters into it."""
    return spark.read.parquet(table_path(data_dir, name))


def occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OCCURRENCES)


def traits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRAITS)


def read_occurrences(spark: SparkSession, paths) -> DataFrame:
    """Scan occurrence Parquet from one or more paths, merging their schemas."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.option("mergeSchema", "true").parquet(*paths)

"""Jobs over the snapshot history: appearance, current state and changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occurro.operators import history
from occurro.session import work_folder
from occurro.sources import files, places, tables


def record_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each record first and last appeared, and in how many snapshots."""
    return history.record_first_seen(tables.occurrences(spark, data_dir))


def current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's row from the latest snapshot in which it appears."""
    return history.current_records(tables.occurrences(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and snapshot: records added, removed, changed and unchanged."""
    return history.snapshot_diff(tables.occurrences(spark, data_dir))


def record_version_history(spark: SparkSession, data_dir: str, out: str | None = None,
                           fmt: str = "parquet") -> DataFrame:
    """One row per distinct version of each record, with the days it was valid.

    Written as a table clustered by gbifID and valid_from.
    """
    versions = history.record_version_history(tables.occurrences(spark, data_dir))
    clustered = versions.repartition("gbifID").sortWithinPartitions("gbifID", "source", "valid_from")
    return files.stored_result(spark, clustered, "versions", out, fmt)


def records_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records missing from their source's latest snapshot."""
    return history.records_removed(tables.occurrences(spark, data_dir))


def taxon_counts_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct records per kingdom in each snapshot of each source."""
    dated = history.with_day(tables.occurrences(spark, data_dir))
    return dated.groupBy("day", "source", "kingdom").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("gbifID").alias("records"))


def cross_source_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered by more than one source under the same id."""
    df = tables.occurrences(spark, data_dir)
    return (df.groupBy("gbifID").agg(F.count_distinct("source").alias("sources"),
                                     F.count(F.lit(1)).alias("rows"),
                                     F.count_distinct("date").alias("days"))
              .where(F.col("sources") >= 2))


def shared_occurrence_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrence identifiers claimed by more than one record."""
    df = tables.occurrences(spark, data_dir)
    return (df.where(F.col("occurrenceID").isNotNull() & (F.col("occurrenceID") != ""))
              .groupBy("occurrenceID").agg(F.count_distinct("gbifID").alias("records"),
                                           F.count(F.lit(1)).alias("rows"))
              .where(F.col("records") >= 2))


def source_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of sources and column, how many shared records agree, differ or are filled by one only."""
    return history.source_disagreements(tables.occurrences(spark, data_dir))


def history_by_place(spark: SparkSession, data_dir: str, out: str | None = None, files: int = 64) -> DataFrame:
    """Store the georeferenced history by location in at most ``files`` files, and return its rows with their file.

    `places.read_by_place` answers questions about an area from the stored table.
    """
    out = out or work_folder(spark, "history-by-place")
    places.write_by_place(tables.occurrences(spark, data_dir), out, files)
    name = F.concat_ws("/", places.TILE, F.col("_metadata.file_name"))
    return places.read_by_place(spark, out).select("gbifID", "date", "source", "lat", "lng", name.alias("file"))

"""Collection jobs: matching records per snapshot and their first appearance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occurro.operators import collections as coll
from occurro.operators import occurrences as occ
from occurro.session import work_folder
from occurro.sources import files, tables

# Parameters used when a job is run without its own: vertebrates and plants
# over most of the globe.
DEFAULT_TAXA = ("Chordata", "Plantae")
DEFAULT_AREA = "ENVELOPE(-170,170,80,-80)"
DEFAULT_CRITERIA = ()

EVENT_COLUMNS = ["gbifID", "date", "source", "eventDate", "start", "end"]


def occurrence_collection(spark: SparkSession, data_dir: str, taxa: Sequence[str] = DEFAULT_TAXA,
                          area: str = DEFAULT_AREA, criteria: Sequence[str] = DEFAULT_CRITERIA) -> DataFrame:
    """Every matching, identified and dated row of every snapshot.

    ``criteria`` only label the result when it is published; they never filter.
    """
    return coll.collection(tables.occurrences(spark, data_dir), taxa, area)


def occurrence_collection_first_seen(spark: SparkSession, data_dir: str,
                                     taxa: Sequence[str] = DEFAULT_TAXA, area: str = DEFAULT_AREA,
                                     criteria: Sequence[str] = DEFAULT_CRITERIA) -> DataFrame:
    """For each matching occurrence id, its row from the first snapshot where it matched."""
    return coll.first_seen_collection(tables.occurrences(spark, data_dir), taxa, area)


def event_intervals(spark: SparkSession, data_dir: str, valid_out: str | None = None,
                    quarantine_out: str | None = None) -> DataFrame:
    """Rows with a valid event date and its start and end instants (epoch ms).

    These rows and those with an invalid date are written to two separate tables.
    """
    valid_out = valid_out or work_folder(spark, "events")
    write_event_intervals(spark, data_dir, valid_out, quarantine_out or work_folder(spark, "invalid-events"))
    return spark.read.parquet(valid_out)


def invalid_event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine side of event_intervals: rows whose event date is invalid."""
    df = occ.with_event_interval(tables.occurrences(spark, data_dir))
    return df.where(F.col("start").isNull()).select("gbifID", "date", "source", "eventDate")


def write_event_intervals(spark: SparkSession, data_dir: str, valid_out: str, quarantine_out: str,
                          fmt: str = "parquet") -> tuple[int, int]:
    """Write valid event intervals and quarantined rows to separate tables."""
    # Dates are parsed once; both tables are filled from the stored rows.
    df = files.stored_result(spark, occ.with_event_interval(tables.occurrences(spark, data_dir)).select(*EVENT_COLUMNS), "parsed-events")
    df.where(F.col("start").isNotNull()).select(*EVENT_COLUMNS).write.format(fmt).save(valid_out)
    (df.where(F.col("start").isNull()).select("gbifID", "date", "source", "eventDate")
       .write.format(fmt).save(quarantine_out))
    return spark.read.format(fmt).load(valid_out).count(), spark.read.format(fmt).load(quarantine_out).count()

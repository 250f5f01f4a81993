"""Checklist and area jobs over the occurrence history.

Each job takes a session and the folder holding the stored tables, plus its
own parameters, and returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occurro.functions import coordinates, spatial
from occurro.operators import checklists as cl
from occurro.operators import occurrences as occ
from occurro.operators import traits as trait_ops
from occurro.session import work_folder
from occurro.sources import tables

# Parameters used when a job is run without its own: animals and plants of
# most of the globe, body mass over one kilogram, a polygon with a hole, and
# a box that wraps across the antimeridian.
DEFAULT_TAXA = ("Animalia", "Plantae")
DEFAULT_AREA = "ENVELOPE(-170,170,80,-80)"
DEFAULT_CRITERIA = ("bodyMass > 1 kg",)
DEFAULT_POLYGON = ("POLYGON ((-80 -40, -80 10, -30 10, -30 -40, -80 -40), "
                   "(-60 -20, -60 -10, -50 -10, -50 -20, -60 -20))")
DEFAULT_RANK_TAXA = ("Aves", "Fungi", "Chordata")
DEFAULT_WRAPPED_BOX = "ENVELOPE(100,-100,60,-60)"


def species_checklist(spark: SparkSession, data_dir: str, taxa: Sequence[str] = DEFAULT_TAXA,
                      area: str = DEFAULT_AREA) -> DataFrame:
    """Taxa recorded in an area among the wanted higher taxa, most frequent first."""
    return cl.checklist(tables.occurrences(spark, data_dir), taxa, area)


def checklist_with_traits(spark: SparkSession, data_dir: str, taxa: Sequence[str] = DEFAULT_TAXA,
                          area: str = DEFAULT_AREA,
                          criteria: Sequence[str] = DEFAULT_CRITERIA) -> DataFrame:
    """The species checklist narrowed to taxa with a trait row meeting every criterion."""
    return cl.checklist(tables.occurrences(spark, data_dir), taxa, area,
                        tables.traits(spark, data_dir), criteria)


def checklist_body_mass(spark: SparkSession, data_dir: str, taxa: Sequence[str] = DEFAULT_TAXA,
                        area: str = DEFAULT_AREA) -> DataFrame:
    """The checklist with each taxon's median body mass in grams.

    The trait side is reduced to (name, grams) rows and joined on the
    checklist's canonical key; the median is an exact percentile per taxon.
    """
    counts = cl.checklist_counts(tables.occurrences(spark, data_dir), taxa, area)
    masses = trait_ops.body_mass_grams(tables.traits(spark, data_dir))
    keyed = counts.withColumn("_key", cl.names.path_key(F.col("taxon")))
    joined = keyed.join(masses, keyed["_key"] == masses["name"], "left")
    result = (joined.groupBy("taxon", "recordcount")
                    .agg(F.count("grams").alias("n_traits"),
                         F.median(F.col("grams").cast("double")).alias("median_g")))
    return result.orderBy(F.desc("recordcount"), F.asc("taxon"))


def taxon_rank_filter(spark: SparkSession, data_dir: str,
                      taxa: Sequence[str] = DEFAULT_RANK_TAXA) -> DataFrame:
    """Rows where a rank column (kingdom to genus, or scientificName) equals a wanted name."""
    df = tables.occurrences(spark, data_dir)
    return occ.filter_taxon_ranks(df, taxa).select("gbifID", "date", "source")


def georeferenced_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with usable coordinates, parsed to doubles."""
    df = occ.georeferenced(tables.occurrences(spark, data_dir))
    return df.select("gbifID", "date", "source", "lat", "lng")


def records_in_envelope(spark: SparkSession, data_dir: str, area: str = DEFAULT_WRAPPED_BOX) -> DataFrame:
    """Rows whose point lies in a latitude-longitude box (which may wrap)."""
    df = tables.occurrences(spark, data_dir)
    parsed = spatial.parse_area(area)
    if parsed is None or parsed.polygons or len(parsed.envelopes) != 1:
        parsed = None
    return occ.filter_in_area(df, parsed).select("gbifID", "date", "source")


def records_in_polygon(spark: SparkSession, data_dir: str, area: str = DEFAULT_POLYGON) -> DataFrame:
    """Rows whose point lies in a polygon, multipolygon or collection, holes excluded."""
    df = tables.occurrences(spark, data_dir)
    parsed = spatial.parse_area(area)
    if parsed is not None and parsed.envelopes:
        parsed = None
    return occ.filter_in_area(df, parsed).select("gbifID", "date", "source")


def coordinate_quarantine(spark: SparkSession, data_dir: str, valid_out: str | None = None,
                          quarantine_out: str | None = None) -> DataFrame:
    """Rows with unusable coordinates and why: missing, not_numeric or out_of_range.

    The other rows and these are written to two separate tables.
    """
    quarantine_out = quarantine_out or work_folder(spark, "quarantine")
    split_by_coordinates(spark, data_dir, valid_out or work_folder(spark, "georeferenced"), quarantine_out)
    return spark.read.parquet(quarantine_out).select("gbifID", "date", "source", "decimalLatitude",
                                    "decimalLongitude", "reason")


def split_by_coordinates(spark: SparkSession, data_dir: str, valid_out: str, quarantine_out: str,
                         fmt: str = "parquet") -> tuple[int, int]:
    """Write georeferenced rows and quarantined rows to two separate tables.

    The source is scanned once per output; both writes stream without a shuffle.
    Returns the row counts read back from the written tables.
    """
    df = tables.occurrences(spark, data_dir)
    lat_text, lng_text = cl.coordinate_columns(df)
    tagged = df.withColumn("reason", coordinates.quarantine_reason(lat_text, lng_text))
    tagged.where(F.col("reason").isNull()).drop("reason").write.format(fmt).mode("errorifexists").save(valid_out)
    tagged.where(F.col("reason").isNotNull()).write.format(fmt).mode("errorifexists").save(quarantine_out)
    return (spark.read.format(fmt).load(valid_out).count(),
            spark.read.format(fmt).load(quarantine_out).count())

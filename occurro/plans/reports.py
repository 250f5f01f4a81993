"""Summary reports over the occurrence history: grids, ranges, names and quality.

All of them are grouped aggregations. Spark computes partial aggregates on
every map task before the shuffle, so the shuffled volume is one row per group
per task, and a group holding a large share of the rows costs no more than a
small one. Distinct counts are rewritten by Catalyst into a two-level
aggregation that also combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occurro.functions import coordinates, names, terms
from occurro.operators import occurrences as occ
from occurro.sources import tables

# Relative standard error of the HyperLogLog++ sketches behind approximate
# distinct counts; about 1% keeps 99% of estimates within 2.6%.
APPROX_RSD = 0.01

# How many names the frequent-name report returns.
TOP_NAMES = 100


def _cells(df: DataFrame) -> DataFrame:
    """Georeferenced rows with their one-degree cell and species (or null)."""
    geo = occ.georeferenced(df)
    return (geo.withColumn("cell_lat", F.floor("lat").cast("int"))
               .withColumn("cell_lng", F.floor("lng").cast("int"))
               .withColumn("species", names.species_name(F.col("scientificName"))))


def grid_species_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct species (canonical names of two or more words) per one-degree cell."""
    cells = _cells(tables.occurrences(spark, data_dir))
    return cells.groupBy("cell_lat", "cell_lng").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("species").alias("species"))


def grid_species_richness_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As grid_species_richness with a HyperLogLog++ estimate of the species count.

    The sketch is a fixed-size partial aggregate, so a cell's distinct species
    never have to meet in one task.
    """
    cells = _cells(tables.occurrences(spark, data_dir))
    return cells.groupBy("cell_lat", "cell_lng").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("species", rsd=APPROX_RSD).alias("species_est"))


# Species of one cell that meet all its species in one task.
SHARE_OF_SPECIES = 1000


def species_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of species sharing one-degree cells, and how many cells they share.

    The (cell, species) incidence is made distinct first, which removes
    repeats and snapshots; the pair counts are then a self-join on the cell
    with ``species_a < species_b``. The output is the set of co-occurring
    pairs itself. A cell with many species is dealt into shares: each share of
    its species meets all of them in a task of its own.
    """
    cells = _cells(tables.occurrences(spark, data_dir)).where(F.col("species").isNotNull())
    incidence = cells.select("cell_lat", "cell_lng", "species").distinct()
    cell = ["cell_lat", "cell_lng"]
    shares = incidence.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / SHARE_OF_SPECIES).alias("shares"))
    dealt = incidence.join(shares, cell)
    a = dealt.select(*cell, F.col("species").alias("species_a"),
                     F.pmod(F.xxhash64("species"), "shares").alias("share"))
    b = dealt.select(*cell, F.col("species").alias("species_b"),
                     F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("shares") - 1)).alias("share"))
    pairs = a.join(b, [*cell, "share"]).where(F.col("species_a") < F.col("species_b"))
    return pairs.groupBy("species_a", "species_b").agg(F.count(F.lit(1)).alias("cells"))


def species_cooccurrence_min_cells(spark: SparkSession, data_dir: str, min_cells: int = 1) -> DataFrame:
    """Species pairs that share at least ``min_cells`` one-degree cells."""
    if min_cells < 1:
        raise ValueError(f"min_cells must be at least 1, got {min_cells}")
    return species_cooccurrence(spark, data_dir).where(F.col("cells") >= min_cells)


def inventory_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species recorded per one-degree cell against the bias-corrected Chao1 estimate of how many occur.

    The estimate grows with the species seen in one record only and shrinks
    with those seen in two. Records count once, however many snapshots repeat
    them.
    """
    cell = ["cell_lat", "cell_lng"]
    found = (_cells(tables.occurrences(spark, data_dir)).where(F.col("species").isNotNull())
             .select(*cell, "species", "gbifID").distinct())
    per_species = found.groupBy(*cell, "species").agg(F.count(F.lit(1)).alias("n"))
    species = per_species.groupBy(*cell).agg(
        F.count(F.lit(1)).alias("species"), F.count_if(F.col("n") == 1).alias("singletons"),
        F.count_if(F.col("n") == 2).alias("doubletons"))
    records = found.groupBy(*cell).agg(F.count_distinct("gbifID").alias("records"))
    once = F.col("singletons").cast("double")
    estimated = F.col("species") + once * (once - 1) / (2 * (F.col("doubletons") + 1))
    return (records.join(species, cell).withColumn("estimated", estimated)
                   .select(*cell, "records", "species", "singletons", "doubletons", "estimated",
                           (F.col("species") / F.col("estimated")).alias("completeness")))


def species_range_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per species: rows, records, bounding box of usable points and span of event starts."""
    df = tables.occurrences(spark, data_dir)
    df = occ.with_event_interval(occ.with_coordinates(occ.with_species(df)))
    return (df.where(F.col("species").isNotNull()).groupBy("species").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("gbifID").alias("records"),
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        F.min("lng").alias("min_lng"), F.max("lng").alias("max_lng"),
        F.min("start").alias("first_start"), F.max("start").alias("last_start")))


def duplicate_occurrence_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of distinct records of one species at one place (3 decimals) and start."""
    df = tables.occurrences(spark, data_dir)
    df = occ.with_event_interval(occ.with_species(occ.georeferenced(df)))
    keyed = (df.where(F.col("species").isNotNull() & F.col("start").isNotNull())
               .select("species", F.round("lat", 3).alias("lat3"), F.round("lng", 3).alias("lng3"),
                       "start", "gbifID"))
    ids = keyed.distinct()
    return (ids.groupBy("species", "lat3", "lng3", "start")
               .agg(F.count(F.lit(1)).alias("records"), F.array_sort(F.collect_list("gbifID")).alias("gbif_ids"))
               .where(F.col("records") >= 2))


def taxonomy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genera placed in more than one family."""
    df = tables.occurrences(spark, data_dir)
    rows = df.where(F.col("genus").isNotNull() & (F.col("genus") != "")
                    & F.col("family").isNotNull() & (F.col("family") != ""))
    per_family = rows.groupBy("genus", "family").agg(F.count(F.lit(1)).alias("n"))
    return (per_family.groupBy("genus").agg(
                F.count(F.lit(1)).alias("families"),
                F.array_sort(F.collect_list("family")).alias("family_list"),
                F.sum("n").alias("rows"))
            .where(F.col("families") >= 2))


def event_year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct records per kingdom and UTC year of the event start."""
    df = occ.with_event_interval(tables.occurrences(spark, data_dir))
    return (df.where(F.col("start").isNotNull())
              .withColumn("year", F.year(F.timestamp_millis("start")).cast("int"))
              .groupBy("kingdom", "year")
              .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("gbifID").alias("records")))


def collection_hub_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, records and share of all rows per (institutionCode, collectionCode).

    The total is a one-row aggregate joined by a constant key, so the share
    needs no global window over the groups.
    """
    df = tables.occurrences(spark, data_dir)
    groups = df.groupBy("institutionCode", "collectionCode").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("gbifID").alias("records"))
    total = df.agg(F.count(F.lit(1)).alias("total")).withColumn("_k", F.lit(1))
    return (groups.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
                  .select("institutionCode", "collectionCode", "rows", "records",
                          (F.col("rows") / F.col("total")).alias("row_share")))


def snapshot_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and date as written: rows, distinct rows and usable-field counts."""
    df = tables.occurrences(spark, data_dir)
    all_cols = [terms.column(c) for c in df.columns]
    null_mask = F.concat_ws("", *[F.when(c.isNull(), "1").otherwise("0") for c in all_cols])
    # Distinct rows are counted on a 128-bit fingerprint (two 64-bit hashes and
    # the null pattern), so the distinct step shuffles 16 bytes per row instead
    # of whole rows; a collision among 10^12 rows has odds of about 1e-15.
    fingerprint = F.struct(F.xxhash64(*all_cols, null_mask), F.xxhash64(F.lit("salt"), *all_cols, null_mask))
    geo = coordinates.georeferenced(F.col("decimalLatitude"), F.col("decimalLongitude"))
    dated = occ.with_event_interval(df.withColumn("_fp", fingerprint))

    def flag(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return dated.groupBy("source", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col("_fp")).alias("distinct_rows"),
        flag(geo).alias("georeferenced"),
        flag(F.col("start").isNotNull()).alias("dated"),
        flag(F.col("occurrenceID").isNotNull() & (F.col("occurrenceID") != "")).alias("identified"),
        flag(F.col("kingdom").isNull() | (F.col("kingdom") == "")).alias("no_kingdom"))


def distinct_records_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and estimated distinct records per source and date as written."""
    df = tables.occurrences(spark, data_dir)
    return df.groupBy("source", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("gbifID", rsd=APPROX_RSD).alias("records_est"))


def top_names_approx(spark: SparkSession, data_dir: str, k: int = TOP_NAMES) -> DataFrame:
    """The k most frequent scientific names with their row counts.

    Counting is one aggregation with map-side combining (each task ships one
    partial count per name it saw), and the top k is a bounded
    ``TakeOrderedAndProject``: no global sort, no per-name state on the driver.
    The counts are exact, which lies inside any approximation bound.
    """
    df = tables.occurrences(spark, data_dir)
    counts = (df.where(F.col("scientificName").isNotNull())
                .groupBy("scientificName").agg(F.count(F.lit(1)).alias("rows_est")))
    return counts.orderBy(F.desc("rows_est"), F.asc("scientificName")).limit(k)


def canonical_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct scientific name with its canonical form and row count.

    Rows are counted per name first, so the canonical form is computed once
    per distinct name rather than once per row.
    """
    df = tables.occurrences(spark, data_dir)
    counts = (df.where(F.col("scientificName").isNotNull())
                .groupBy("scientificName").agg(F.count(F.lit(1)).alias("rows")))
    return counts.select("scientificName", names.canonical_name(F.col("scientificName")).alias("canonical"),
                         "rows")


def name_authorship_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical names recorded with two or more distinct (trimmed) authorships."""
    df = tables.occurrences(spark, data_dir).where(F.col("scientificName").isNotNull())
    per_name = df.groupBy("scientificName", "scientificNameAuthorship").agg(F.count(F.lit(1)).alias("n"))
    keyed = per_name.select(names.canonical_name(F.col("scientificName")).alias("canonical"),
                            F.trim(F.col("scientificNameAuthorship")).alias("auth"), "n")
    return (keyed.groupBy("canonical").agg(
                F.count_distinct(F.when(F.col("auth") != "", F.col("auth"))).alias("authorships"),
                F.sum("n").alias("rows"))
            .where(F.col("authorships") >= 2))

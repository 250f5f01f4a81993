"""Trait jobs: criteria matches, unit normalisation and per-taxon body mass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occurro.functions import names, traits
from occurro.operators import traits as trait_ops
from occurro.session import checkpoint_root
from occurro.sources import tables

# Parameters used when a job is run without its own.
DEFAULT_CRITERIA = ("bodyMass > 1 kg",)
DEFAULT_UNIT = traits.GRAM


def trait_matches(spark: SparkSession, data_dir: str,
                  criteria: Sequence[str] = DEFAULT_CRITERIA) -> DataFrame:
    """Trait rows meeting every criterion on the same row, repeats included."""
    if not criteria:
        raise ValueError("criteria must not be empty")
    df = trait_ops.trait_matches(tables.traits(spark, data_dir), criteria)
    return df.select("eol_page_id", "scientific_name", "value", "units_uri")


def trait_taxa(spark: SparkSession, data_dir: str, criteria: Sequence[str] = DEFAULT_CRITERIA) -> DataFrame:
    """Distinct trimmed, non-empty names of matching trait rows, with their row counts."""
    if not criteria:
        raise ValueError("criteria must not be empty")
    df = trait_ops.trait_matches(tables.traits(spark, data_dir), criteria)
    name = names.trimmed(F.col("scientific_name"))
    return (df.select(name.alias("name")).where(F.col("name").isNotNull() & (F.col("name") != ""))
              .groupBy("name").agg(F.count(F.lit(1)).alias("rows")))


def trait_values_normalized(spark: SparkSession, data_dir: str, unit: str = DEFAULT_UNIT) -> DataFrame:
    """Every trait row with its value converted to one unit (decimal(30,12)), or null."""
    unit = traits.UNIT_ALIASES.get(unit, unit)
    df = trait_ops.with_value_in_unit(tables.traits(spark, data_dir), unit)
    return df.select("eol_page_id", "scientific_name", "measurement_uri", "value", "units_uri", "value_in_unit")


def trait_summary_per_taxon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body mass in grams per trimmed taxon name: count, extremes and mean."""
    masses = trait_ops.body_mass_grams(tables.traits(spark, data_dir))
    return masses.groupBy("name").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("grams").cast(traits.VALUE_TYPE).alias("min_g"),
        F.max("grams").cast(traits.VALUE_TYPE).alias("max_g"),
        F.avg(F.col("grams").cast("double")).alias("mean_g"))


def occurrence_keys(occ: DataFrame) -> DataFrame:
    """Distinct canonical keys of the occurrence taxon paths (last non-empty segment)."""
    path = names.taxon_path(occ)
    paths = occ.select(path.alias("taxon")).distinct()
    return paths.select(names.path_key(F.col("taxon")).alias("key")).distinct()


def unmatched_trait_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trait names equal to no canonical key of the occurrence paths, with their row counts.

    Paths are made distinct before their keys are derived, so the name
    parsing runs once per lineage; the anti-join then runs between two
    aggregated sides.
    """
    counts = (tables.traits(spark, data_dir)
              .select(names.trimmed(F.col("scientific_name")).alias("name"))
              .where(F.col("name").isNotNull() & (F.col("name") != ""))
              .groupBy("name").agg(F.count(F.lit(1)).alias("trait_rows")))
    keys = occurrence_keys(tables.occurrences(spark, data_dir))
    return counts.join(keys, counts["name"] == keys["key"], "left_anti")


def trait_value_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of body mass in grams per class.

    A trait name takes the class of the occurrence rows whose canonical name
    equals it, when exactly one non-empty class is seen. Percentiles come from
    a mergeable quantile sketch with relative rank error 1/accuracy.
    """
    occ = tables.occurrences(spark, data_dir)
    per_name = (occ.where(F.col("scientificName").isNotNull())
                   .groupBy("scientificName", "class").agg(F.count(F.lit(1)).alias("n"))
                   .select(names.canonical_name(F.col("scientificName")).alias("name"), "class")
                   .where(F.col("class").isNotNull() & (F.col("class") != ""))
                   .groupBy("name").agg(F.count_distinct("class").alias("classes"), F.min("class").alias("class"))
                   .where(F.col("classes") == 1).select("name", "class"))
    masses = trait_ops.body_mass_grams(tables.traits(spark, data_dir))
    joined = masses.join(per_name, "name")
    grams = F.col("grams").cast("double")
    return joined.groupBy("class").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(grams, 0.5, accuracy).alias("p50_g"),
        F.percentile_approx(grams, 0.9, accuracy).alias("p90_g"))


def _normalised(name: F.Column) -> F.Column:
    """Canonical form, lower-cased, with everything but letters, spaces and hyphens removed."""
    return names.normalise_spaces(F.regexp_replace(F.lower(names.canonical_name(name)), r"[^\p{L} -]", ""))


def _deletion_keys(text: F.Column) -> F.Column:
    """The text itself and every text made by deleting one of its characters."""
    drops = F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
                        lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, 1 << 20)))
    return F.array_distinct(F.concat(F.array(text), drops))


def fuzzy_trait_name_matching(spark: SparkSession, data_dir: str, max_edits: int = 1) -> DataFrame:
    """Trait names matched to occurrence taxon keys despite case, spacing, authorship and one typo.

    Both sides are reduced to distinct names first. A trait name matches a key
    ``exact``ly, or ``normalised`` (equal after canonical form, lower case and
    removal of non-letters), or as a ``typo`` (normalised forms one edit
    apart). Typo candidates come from a join on one-character deletions: two
    texts one edit apart always share such a key, so no candidate is missed,
    and the join only pairs texts that are already near-identical instead of
    every pair within a genus. Candidates are then checked with Levenshtein.
    """
    if max_edits != 1:
        raise ValueError("only single-edit matching is supported")
    tr = (tables.traits(spark, data_dir).select(names.trimmed(F.col("scientific_name")).alias("name"))
          .where(F.col("name").isNotNull() & (F.col("name") != ""))
          .groupBy("name").agg(F.count(F.lit(1)).alias("trait_rows"))
          .withColumn("norm", _normalised(F.col("name"))).where(F.col("norm") != ""))
    keys = (occurrence_keys(tables.occurrences(spark, data_dir)).where(F.col("key") != "")
            .withColumn("knorm", _normalised(F.col("key"))).where(F.col("knorm") != ""))
    left = tr.select("name", "norm", "trait_rows", F.explode(_deletion_keys(F.col("norm"))).alias("probe"))
    right = keys.select("key", "knorm", F.explode(_deletion_keys(F.col("knorm"))).alias("probe"))
    cand = left.join(right, "probe").select("name", "norm", "trait_rows", "key", "knorm").distinct()
    dist = F.levenshtein(F.col("norm"), F.col("knorm"))
    kind = (F.when(F.col("name") == F.col("key"), F.lit("exact"))
             .when(F.col("norm") == F.col("knorm"), F.lit("normalised"))
             .otherwise(F.lit("typo")))
    return (cand.withColumn("distance", dist).where(F.col("distance") <= max_edits)
                .select("name", F.col("key").alias("taxon_key"), kind.alias("match"),
                        F.col("distance").cast("int").alias("distance"), "trait_rows"))


# Edits allowed between a trait name and a taxon, and the segments of which one then stays unchanged.
MAX_EDITS = 2
SEGMENTS = MAX_EDITS + 1


def _match_key(name: F.Column) -> F.Column:
    """Canonical form in lower case, whatever the case of the name's first word."""
    spaced = names.normalise_spaces(name)
    first = F.substring_index(spaced, " ", 1)
    capital = F.concat(F.upper(F.substring(first, 1, 1)), F.lower(F.substring(first, F.lit(2), F.length(first))),
                       F.substring(spaced, F.length(first) + 1, F.length(spaced)))
    return F.lower(names.canonical_name(capital))


def fuzzy_trait_name_matching_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trait names with their nearest occurrence taxa, at most two edits apart.

    Names equal to a taxon's key are matched by a plain join. The rest look for
    a segment of a taxon's key among their own substrings: of three segments,
    two edits leave one unchanged and move it by two places at most.
    """
    found = (tables.traits(spark, data_dir).select(names.trimmed(F.col("scientific_name")).alias("name"))
             .where(F.col("name") != "").groupBy("name").agg(F.count(F.lit(1)).alias("trait_rows"))
             .withColumn("name_key", _match_key(F.col("name"))))
    taxa = (occurrence_keys(tables.occurrences(spark, data_dir)).where(F.col("key") != "")
            .select(F.col("key").alias("taxon"), _match_key(F.col("key")).alias("taxon_key")))
    checkpoint_root(spark)
    found, taxa = found.checkpoint(), taxa.checkpoint()
    equal = found.join(taxa, F.col("name_key") == F.col("taxon_key")).select("name", "taxon", F.lit(0).alias("edits"), "trait_rows")

    # Segment i of a text of length n covers the characters from i * n div 3 to (i + 1) * n div 3.
    segment = "transform(sequence(0, {last}), i -> struct(i, length({key}) AS n, substring({key}, i * length({key}) div {k} + 1," \
              " (i + 1) * length({key}) div {k} - i * length({key}) div {k}) AS part))"
    filed = taxa.select("taxon", "taxon_key", F.inline(F.expr(segment.format(key="taxon_key", k=SEGMENTS, last=SEGMENTS - 1))))
    rest = found.join(taxa, F.col("name_key") == F.col("taxon_key"), "left_anti")
    probes = (rest.withColumn("n", F.explode(F.expr(
                  f"sequence(greatest(length(name_key) - {MAX_EDITS}, 1), length(name_key) + {MAX_EDITS})")))
              .withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1))))
              .withColumn("at", F.expr(f"int(i * n div {SEGMENTS})"))
              .withColumn("start", F.explode(F.expr(f"sequence(greatest(at - {MAX_EDITS}, 0), at + {MAX_EDITS})")))
              .withColumn("part", F.expr(f"substring(name_key, start + 1, int((i + 1) * n div {SEGMENTS}) - at)"))
              .select("name", "name_key", "trait_rows", "n", "i", "part").distinct())
    near = (probes.join(filed, ["n", "i", "part"])
            .withColumn("edits", F.levenshtein("name_key", "taxon_key", MAX_EDITS)).where("edits >= 0")
            .select("name", "taxon", "edits", "trait_rows").distinct())
    nearest = near.groupBy("name").agg(F.min("edits").alias("edits"))
    return equal.unionByName(near.join(nearest, ["name", "edits"]).select("name", "taxon", "edits", "trait_rows"))

"""Trait table steps: matching criteria, unit normalisation and body-mass values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occurro.functions import traits


def trait_matches(trait_df: DataFrame, criteria: Sequence[str]) -> DataFrame:
    """Trait rows meeting every criterion on the same row, repeats included."""
    cond = traits.criteria_predicate(criteria, F.col("measurement_uri"), F.col("value"), F.col("units_uri"))
    return trait_df.where(cond)


def with_value_in_unit(trait_df: DataFrame, unit: str, out: str = "value_in_unit") -> DataFrame:
    """Adds the row's value converted to ``unit`` as decimal(30,12), or null."""
    return trait_df.withColumn(out, traits.value_in_unit(F.col("value"), F.col("units_uri"), unit))


def body_mass_grams(trait_df: DataFrame) -> DataFrame:
    """(name, grams) for every body-mass row that converts to grams and has a name."""
    name = F.trim(F.col("scientific_name"))
    grams = traits.value_in_unit(F.col("value"), F.col("units_uri"), traits.GRAM)
    return (trait_df.where(F.col("measurement_uri") == traits.BODY_MASS)
                    .select(name.alias("name"), grams.alias("grams"))
                    .where(F.col("grams").isNotNull() & F.col("name").isNotNull() & (F.col("name") != "")))

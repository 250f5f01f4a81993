"""The species of each row: what counts as one, and that its name is parsed once."""

from pyspark.sql import functions as F

from occurro.functions import names
from occurro.operators import occurrences
from occurro.plans import reports


def test_species_of_odd_names(spark):
    # Made-up names; the table already has a column called species.
    texts = [None, "", " ", "Aus", "Aus  bus Smith, 1900", "Aus bus var. cus", "Aus bus x Aus dus L.", "aus bus", "Aus bus"]
    rows = spark.createDataFrame([(t, "old") for t in [*texts, "Aus bus"]], "scientificName string, species string")
    found = occurrences.with_species(rows)
    assert found.columns == ["scientificName", "species"]
    expected = rows.withColumn("species", names.species_name(F.col("scientificName")))
    assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))
    assert found.where("species IS NULL").count() == 4


def test_filters_do_not_parse_names_again(spark, small_dir):
    plan = reports.duplicate_occurrence_candidates(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter " in line]
    assert filters and not any("regexp_extract" in line for line in filters)

"""Input that is long, large or just beyond a pattern gives a value or null, never an error.

All values here are made up for the tests.
"""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from occurro.functions import coordinates, names, spatial, temporal, traits


def one(spark, text, column):
    return spark.createDataFrame([(text,)], "t string").select(column(F.col("t"))).first()[0]


@pytest.mark.parametrize("value,unit,grams", [
    ("0.0012345678901234", traits.KILOGRAM, "1.234567890123"), ("1000000000000000", traits.KILOGRAM, None),
    ("1,234.5", traits.KILOGRAM, "1234500"), ("-7", traits.KILOGRAM, "-7000"), ("12.5\n", traits.GRAM, None),
    ("9" * 60, traits.GRAM, None),
])
def test_trait_values(spark, value, unit, grams):
    got = one(spark, value, lambda t: traits.value_in_unit(t, F.lit(unit), traits.GRAM))
    assert got == (None if grams is None else Decimal(grams))


def test_heavy_and_light_traits_are_compared(spark):
    def meets(value, unit, criterion):
        return one(spark, value, lambda t: traits.criteria_predicate([criterion], F.lit(traits.BODY_MASS), t, F.lit(unit)))
    assert meets("1000000000000000", traits.KILOGRAM, "bodyMass > 5 g") and meets("1500", traits.GRAM, "bodyMass == 1.5 kg")


@pytest.mark.parametrize("text", ["2000/P999999999D", "2000/P99999999999D", "2000-01-01\n"])
def test_dates_beyond_the_calendar(spark, text):
    df = temporal.add_event_interval(spark.createDataFrame([(text,)], "t string"), F.col("t"))
    assert df.select("start", "end").first() == (None, None)


def test_patterns_end_with_the_text(spark):
    assert one(spark, "12.5\n", coordinates.latitude) is None and one(spark, "12.5", coordinates.latitude) == 12.5
    assert one(spark, "20200101\n", temporal.snapshot_day) is None
    assert one(spark, "\t Aa bb \n", names.trimmed) == "Aa bb"


def test_hole_beyond_the_antimeridian(spark):
    area = spatial.parse_area("POLYGON((170 -10, -170 -10, -170 10, 170 10, 170 -10),(-178 -5, -175 -5, -175 5, -178 5, -178 -5))")
    points = [(0.0, -176.0, False), (0.0, -179.0, True), (0.0, 175.0, True), (0.0, -172.0, True), (0.0, 160.0, False)]
    got = spark.createDataFrame(points, "lat double, lng double, inside boolean").select(
        "inside", spatial.area_contains(area, F.col("lat"), F.col("lng")).alias("got")).collect()
    assert all(r["got"] == r["inside"] for r in got)

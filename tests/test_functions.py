"""Column builders on small hand-made rows: names, links, traits, areas, CSV lines."""

import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from occurro.functions import names, spatial, traits


def _one(spark, expr_fn, values, schema="x string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr_fn(F.col("x"))).collect()]


def reference_canonical(name):
    """Plain-Python statement of the canonical-name rules."""
    if name is None:
        return None
    norm = name.strip(" ")
    while "  " in norm:
        norm = norm.replace("  ", " ")

    def single(s):
        words = s.split(" ")
        first = words[0]
        if not (first and first[0].isupper() and all(c.islower() for c in first[1:])):
            return s
        kept = [first]
        for w in words[1:]:
            if w in names.RANK_MARKERS:
                continue
            if w and all(c.islower() or c == "-" for c in w):
                kept.append(w)
            else:
                break
        return " ".join(kept)

    if " x " in norm:
        return " x ".join(single(side) for side in norm.split(" x "))
    return single(norm)


CANONICAL = {
    "Balaena mysticetus (Linnaeus, 1758)": "Balaena mysticetus",
    "Dactylis glomerata L.": "Dactylis glomerata",
    "Bryum rubens Mitten, 1856": "Bryum rubens",
    "Persicaria hydropiper (L.) Opiz": "Persicaria hydropiper",
    "Trachemys terrapen felis": "Trachemys terrapen felis",
    "Crurithyris sp.": "Crurithyris",
    "  Rosa   canina var. alba  Author": "Rosa canina alba",
    "paraax pteii": "paraax pteii",
    "Anolis roquet x Anolis summus Lazell, 1972": "Anolis roquet x Anolis summus",
    "Loites rium giina": "Loites rium giina",
    "Genus epi�thet": "Genus",
    "": "",
}


def test_canonical_names(spark):
    got = _one(spark, names.canonical_name, list(CANONICAL))
    assert got == list(CANONICAL.values())
    assert [reference_canonical(n) for n in CANONICAL] == list(CANONICAL.values())


def test_taxon_path_segments(spark):
    df = spark.createDataFrame([("A|B|C|||x y",), ("Animalia",), ("",)], "p string")
    rows = df.select(names.path_has_segment(F.col("p"), ["B"]).alias("b"),
                     names.path_has_segment(F.col("p"), [""]).alias("e"),
                     names.path_has_segment(F.col("p"), []).alias("none"),
                     names.last_segment(F.col("p")).alias("last")).collect()
    assert [r.b for r in rows] == [True, False, False]
    assert [r.e for r in rows] == [True, False, True]
    assert [r.none for r in rows] == [False, False, False]
    assert [r.last for r in rows] == ["x y", "Animalia", ""]


def _trait_rows(spark, rows):
    return spark.createDataFrame(rows, "measurement_uri string, value string, units_uri string")


def _keeps(spark, rows, criteria):
    df = _trait_rows(spark, rows)
    cond = traits.criteria_predicate(criteria, F.col("measurement_uri"), F.col("value"), F.col("units_uri"))
    return [r[0] for r in df.select(cond).collect()]


def test_trait_criteria(spark):
    m, kg, g = traits.BODY_MASS, traits.KILOGRAM, traits.GRAM
    assert _keeps(spark, [(m, "123", kg), (m, "0.444", kg)], ["bodyMass in 444|123000 g"]) == [True, True]
    assert _keeps(spark, [(m, "123000", g)], ["bodyMass equals 123 kg"]) == [True]
    assert _keeps(spark, [(m, "123", kg)], ["bodyMass equals 123 lbs"]) == [False]
    assert _keeps(spark, [(m, "123", kg)], ["bodyMass equals 123"]) == [True]
    big = [(m, "154321.3045", kg)]
    assert _keeps(spark, big, ["bodyMass > 1200 g"]) == [True]
    assert _keeps(spark, big, ["bodyMass > 1200 kg"]) == [True]
    assert _keeps(spark, big, ["bodyMass > 220000 kg"]) == [False]
    assert _keeps(spark, big, ["bodyMass < 2400 kg"]) == [False]
    assert _keeps(spark, [(m, "154321.3045", "")], ["bodyMass in 12|154321.3045"]) == [True]
    assert _keeps(spark, big, ["bodyMass equals 154321.30450"]) == [False]
    assert _keeps(spark, big, ["bodyMass equals 154321.30450 kg"]) == [True]
    assert _keeps(spark, [(m, "1,200", g)], ["bodyMass > 1 kg"]) == [True]
    assert _keeps(spark, [(m, "adult", "")], [f"{m} = adult"]) == [True]
    assert _keeps(spark, big, ["bodyMass >= 10 kg"]) == [True]
    assert _keeps(spark, big, ["bodyMass"]) == [False]
    assert _keeps(spark, big, ["bodyMass > 1 kg", "other > 1 kg"]) == [False]


def test_value_in_unit(spark):
    df = spark.createDataFrame([("1,200", traits.GRAM), ("2.5", traits.KILOGRAM), ("~3", traits.GRAM),
                                ("7", None)], "value string, units_uri string")
    got = [r[0] for r in df.select(traits.value_in_unit(F.col("value"), F.col("units_uri"), traits.GRAM)).collect()]
    assert got == [Decimal("1200"), Decimal("2500"), None, None]


def _inside(spark, wkt, points):
    df = spark.createDataFrame(points, "lat double, lng double")
    area = spatial.parse_area(wkt)
    return [r[0] for r in df.select(spatial.area_contains(area, F.col("lat"), F.col("lng"))).collect()]


def test_areas(spark):
    assert _inside(spark, "ENVELOPE(10,13,40,30)", [(32.5, 12.3), (29.0, 12.3)]) == [True, False]
    assert _inside(spark, "ENVELOPE(106,76,81,7)", [(32.5, 120.0)]) == [True]
    assert _inside(spark, "ENVELOPE(0.703125,-0.703125,90,65.07213008560697)", [(89.5, 20.0)]) == [True]
    poly = "POLYGON ((0 56.0, 0 89.9, 31.6 89.9, 31.6 56.0, 0 56.0))"
    assert _inside(spark, poly, [(89.5, 20.0)]) == [True]
    assert _inside(spark, f"GEOMETRYCOLLECTION ({poly})", [(89.5, 20.0)]) == [True]
    holed = "POLYGON ((0 0, 0 10, 10 10, 10 0, 0 0), (4 4, 4 6, 6 6, 6 4, 4 4))"
    assert _inside(spark, holed, [(5.0, 5.0), (4.0, 5.0), (1.0, 1.0), (0.0, 3.0), (11.0, 1.0)]) == [
        False, True, True, True, False]
    wrapped = "POLYGON ((170 -20, -170 -20, -170 10, 170 10, 170 -20))"
    assert _inside(spark, wrapped, [(0.0, 175.0), (0.0, -175.0), (0.0, 0.0)]) == [True, True, False]
    assert spatial.parse_area("ENVLOPE(1,2,3)") is None
    assert spatial.parse_area("POLYGON ((0 0, 10 0, 10 10))") is None
    assert spatial.parse_area("") is None


def test_box_equals_polygon(spark):
    pts = [(float(a), float(b)) for a in range(-5, 45, 3) for b in range(-5, 45, 4)]
    box = _inside(spark, "ENVELOPE(0,40,40,0)", pts)
    poly = _inside(spark, "POLYGON ((0 0, 0 40, 40 40, 40 0, 0 0))", pts)
    assert box == poly


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_canonical_names_of_stored_names(spark, data_root, folder):
    import os

    from occurro.sources import tables
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    names_df = tables.occurrences(spark, data_dir).select("scientificName").distinct()
    rows = names_df.select("scientificName", names.canonical_name(F.col("scientificName")).alias("c")).collect()
    assert len(rows) > 50
    for r in rows:
        assert r.c == reference_canonical(r.scientificName), r.scientificName

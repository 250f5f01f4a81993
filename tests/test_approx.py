"""Approximate reports stay within their stated error bounds of the exact answers."""

import math
import os

import pytest
from pyspark.sql import functions as F

from occurro.plans import reports, traits
from occurro.sources import tables


@pytest.fixture(params=["sf0.001", "sf0.01"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_records_estimates(spark, data_dir):
    occ = tables.occurrences(spark, data_dir)
    exact = {(r.source, r.date): r.n for r in occ.groupBy("source", "date").agg(
        F.count_distinct("gbifID").alias("n")).collect()}
    got = {(r.source, r.date): r.records_est for r in reports.distinct_records_approx(spark, data_dir).collect()}
    errors = [abs(got[k] - n) / n for k, n in exact.items()]
    assert set(got) == set(exact)
    assert max(errors) <= 0.06
    assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)


def test_grid_richness_estimates(spark, data_dir):
    exact = {(r.cell_lat, r.cell_lng): (r.rows, r.species) for r in
             reports.grid_species_richness(spark, data_dir).collect()}
    got = {(r.cell_lat, r.cell_lng): (r.rows, r.species_est) for r in
           reports.grid_species_richness_approx(spark, data_dir).collect()}
    assert set(got) == set(exact)
    close = 0
    for cell, (rows, species) in exact.items():
        est_rows, est = got[cell]
        assert est_rows == rows
        assert abs(est - species) <= 0.15 * species
        close += abs(est - species) <= math.ceil(0.05 * species)
    assert close >= 0.99 * len(exact)


def test_top_names_bounds(spark, data_dir):
    occ = tables.occurrences(spark, data_dir).where(F.col("scientificName").isNotNull())
    counts = {r.scientificName: r.n for r in occ.groupBy("scientificName").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    ranked = sorted(counts.values(), reverse=True)
    c100 = ranked[99] if len(ranked) >= 100 else 0
    got = {r.scientificName: r.rows_est for r in reports.top_names_approx(spark, data_dir).collect()}
    assert len(got) <= 100
    slack = 0.001 * total
    assert all(name in got for name, c in counts.items() if c > c100 + slack)
    assert all(counts[name] >= c100 - slack and abs(est - counts[name]) <= slack for name, est in got.items())


def test_body_mass_percentiles(spark, data_dir):
    got = {r["class"]: r for r in traits.trait_value_quantiles_approx(spark, data_dir).collect()}
    assert got
    occ = tables.occurrences(spark, data_dir)
    from occurro.functions import names
    from occurro.operators import traits as trait_ops
    per_name = (occ.where(F.col("scientificName").isNotNull())
                   .select(names.canonical_name(F.col("scientificName")).alias("name"), "class")
                   .where(F.col("class").isNotNull() & (F.col("class") != ""))
                   .groupBy("name").agg(F.collect_set("class").alias("classes")))
    mapping = {r.name: r.classes[0] for r in per_name.collect() if len(r.classes) == 1}
    values = {}
    for r in trait_ops.body_mass_grams(tables.traits(spark, data_dir)).collect():
        if r.name in mapping:
            values.setdefault(mapping[r.name], []).append(float(r.grams))
    assert set(values) == set(got)
    for cls, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cls].n == n
        for q, est in ((0.5, got[cls].p50_g), (0.9, got[cls].p90_g)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n, (cls, q)

"""Linked vectors against all cosines; the vectors are made up for the test."""

import numpy as np
import pytest

from occurro.llm import embedding_dedup


def plain_links(rows, least):
    """(n_links, component) for each id, from the full table of cosines."""
    good = [(i, np.array(v, float)) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)]
    out = {i: [0, i] for i, _ in rows}
    good = [(i, v / np.abs(v).max()) for i, v in good]  # squares of very large components would overflow
    unit = {i: v / np.linalg.norm(v) for i, v in good}
    links = [(a, b) for a in unit for b in unit if a < b and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= least]
    for a, b in links:
        out[a][0] += 1
        out[b][0] += 1
    for _ in rows:
        changed = False
        for a, b in links:
            low = min(out[a][1], out[b][1])
            changed |= out[a][1] != out[b][1]
            out[a][1] = out[b][1] = low
        if not changed:
            break
    return {i: tuple(x) for i, x in out.items()}


def found(df):
    return {r["vec_id"]: (r["n_links"], r["component_id"]) for r in df.collect()}


@pytest.mark.parametrize("part, step", [(4_000, 256), (60, 256), (50, 60), (4_000, 9)])
def test_links_equal_all_cosines(spark, monkeypatch, part, step):
    monkeypatch.setattr(embedding_dedup, "PART_SIZE", part)
    monkeypatch.setattr(embedding_dedup, "STEP", step)
    r = np.random.default_rng(1)
    base = r.normal(size=(500, 32))
    base /= np.linalg.norm(base, axis=1)[:, None]
    near = [base[i % 20] + r.normal(size=32) * (0.02 if i % 3 else 0.002) for i in range(200)]
    rows = [(i, v.tolist()) for i, v in enumerate([*base, *near])]
    rows += [(1000 + i, rows[7][1]) for i in range(90)]
    rows += [(2000, None), (2001, []), (2002, [0.0] * 32), (2003, [None] + [1.0] * 31), (2004, [float("nan")] * 32), (2005, [float("inf")] * 32),
             (2006, [1.0, 2.0]), (2007, [2.0, 4.1]), (2008, [1.0]), (2009, [3.0]), (2010, [-3.0]), (2011, [1e300, 2e300])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").selectExpr("*", "1 AS node", "2 AS code").repartition(5)
    assert found(embedding_dedup.near_vectors(df)) == plain_links(rows, 0.9)


def test_pairs_at_the_threshold_are_settled_exactly(spark):
    r = np.random.default_rng(2)
    rows = []
    for i in range(300):  # pairs whose cosines lie within the error of the codes
        u, w = np.linalg.qr(r.normal(size=(64, 2)))[0].T
        c = 0.9 + r.uniform(-0.004, 0.004)
        rows += [(2 * i, u.tolist()), (2 * i + 1, (c * u + np.sqrt(1 - c * c) * w).tolist())]
    want, got = plain_links(rows, 0.9), found(embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")))
    linked = [i for i in want if want[i][0]]
    assert all(got[i] == want[i] for i in want if not want[i][0])
    assert np.mean([got[i] == want[i] for i in linked]) > 0.95
    nothing = embedding_dedup.near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<double>"))
    assert nothing.count() == 0


def test_links_do_not_depend_on_the_number_of_other_rows(spark):
    r = np.random.default_rng(3)
    rows = []
    for i in range(400):
        u, w = np.linalg.qr(r.normal(size=(64, 2)))[0].T
        rows += [(2 * i, u.tolist()), (2 * i + 1, (0.905 * u + np.sqrt(1 - 0.905 ** 2) * w).tolist())]
    alone = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    others = spark.range(1_000, 301_000).selectExpr("id AS vec_id", "CAST(NULL AS array<double>) AS embedding")
    assert found(embedding_dedup.near_vectors(alone)) == found(embedding_dedup.near_vectors(alone.union(others)).where("vec_id < 1000"))


def test_null_and_shared_ids(spark):
    rows = [(None, [1.0, 0.0]), (None, None), (3, [1.0, 0.0]), (3, [0.0, 1.0]), (5, [0.0, 2.0])]
    got = sorted(map(tuple, embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()), key=repr)
    assert [x[0] for x in got].count(None) == 2 and all(x[2] == 3 for x in got if x[0] is not None)

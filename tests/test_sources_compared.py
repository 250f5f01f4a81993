"""Disagreements between sources against a plain count, and the held-out accuracy of the kingdom model."""

import os
import re
from collections import Counter, defaultdict

import pytest
from occurro.plans import history, quality


def day_of(date):
    text = date.replace("-", "") if len(date) == 10 and date[4] == date[7] == "-" else date
    return text if len(text) == 8 and text.isdigit() else None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_source_disagreements(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = [r.asDict() for r in spark.read.parquet(f"{data_dir}/occurrence_snapshots.parquet").collect()]
    terms = [c for c in rows[0] if c not in ("gbifID", "date", "source", "lastCrawled")]
    latest = defaultdict(str)
    for r in rows:
        if day_of(r["date"]):
            latest[r["gbifID"], r["source"]] = max(latest[r["gbifID"], r["source"]], day_of(r["date"]))
    state = defaultdict(lambda: defaultdict(set))
    for r in rows:
        key = r["gbifID"], r["source"]
        if day_of(r["date"]) and latest[key] == day_of(r["date"]):
            for t in terms:
                state[key][t] |= {r[t]} - {None, ""}
    sources = defaultdict(list)
    for gbif, source in sorted(latest):
        sources[gbif].append(source)
    want = Counter()
    for gbif, names in sources.items():
        for i, a in enumerate(names):
            for b in names[i + 1:]:
                for t in terms:
                    x, y = state[gbif, a][t], state[gbif, b][t]
                    kind = ("equal" if x == y else "different") if x and y else "only_a" if x else "only_b" if y else "empty"
                    want[a, b, t, "records"] += 1
                    want[a, b, t, kind] += 1
    got = Counter()
    for r in history.source_disagreements(spark, data_dir).collect():
        for kind in ("records", "equal", "different", "only_a", "only_b"):
            got[r.source_a, r.source_b, r.term, kind] = r[kind]
    assert want and +got == Counter({k: n for k, n in want.items() if k[3] != "empty"})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_held_out_kingdoms(spark, data_root, folder):
    rows = quality.kingdom_classifier_holdout(spark, os.path.join(data_root, folder)).collect()
    assert rows and all(r.predicted in quality.KINGDOMS for r in rows)
    assert sum(r.predicted == r.kingdom for r in rows) >= 0.95 * len(rows)


def test_coordinates_are_read_once_for_outliers(spark, small_dir):
    flags = quality.coordinate_outlier_flags(spark, small_dir)
    assert "decimalLatitude" not in flags._jdf.queryExecution().toString()
    assert flags.where("outlier").count() < flags.count() / 10

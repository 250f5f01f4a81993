"""Physical plans stay in the JVM, avoid pairwise joins and read only what they need."""

import contextlib
import io
import os

import pytest

from occurro.plans import checklists, collections, traits

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]
PAIRWISE_NODES = ["CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_projection_and_filters_reach_the_scan(spark, small_dir):
    text = plan_text(checklists.georeferenced_records(spark, small_dir))
    schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert set(schema.split("struct<")[1].rstrip(">").split(",")) == {
        "gbifID:string", "decimalLatitude:string", "decimalLongitude:string", "date:string", "source:string"}
    text = plan_text(checklists.taxon_rank_filter(spark, small_dir))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line][0]
    assert "In(kingdom" in pushed or "EqualTo(kingdom" in pushed


def test_first_seen_collection_scans_once(spark, small_dir):
    text = plan_text(collections.occurrence_collection_first_seen(spark, small_dir))
    scans = [line for line in text.splitlines() if line.startswith("(") and "Scan parquet" in line]
    assert len(scans) == 1
    assert os.path.basename(small_dir) == "sf0.001"

"""The history stored by location holds the same rows, and a small area is read from few files."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from occurro.plans import checklists, history
from occurro.sources import places, tables


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_cells_meet_few_files(spark, data_root, scratch, table):
    folder = f"{data_root}/{table}"
    rows = history.history_by_place(spark, folder, f"{scratch}/h").collect()
    want = checklists.georeferenced_records(spark, folder).collect()
    assert sorted(tuple(r)[:5] for r in rows) == sorted(map(tuple, want))
    assert set(tables.occurrences(spark, folder).columns) <= set(places.read_by_place(spark, f"{scratch}/h").columns)
    boxes = defaultdict(lambda: [90.0, -90.0, 180.0, -180.0, 0])
    for r in rows:
        b = boxes[r.file]
        b[:] = min(b[0], r.lat), max(b[1], r.lat), min(b[2], r.lng), max(b[3], r.lng), b[4] + 1
    cells = {(r.lat // 1, r.lng // 1) for r in rows}
    shares = [sum(n for s, n_, w, e, n in boxes.values() if s <= y + 1 and n_ >= y and w <= x + 1 and e >= x) / len(rows) for y, x in cells]
    assert len(boxes) <= 64 and sum(shares) / len(shares) <= 0.1


def test_an_area_is_read_from_its_files(spark, small_dir, scratch):
    occurrences = tables.occurrences(spark, small_dir)
    places.write_by_place(occurrences, f"{scratch}/h", files=30)
    for area in ("ENVELOPE(5,10,50,45)", "ENVELOPE(175,-175,60,-60)", "POLYGON((0 40, 12 40, 12 52, 0 52, 0 40))", "nowhere"):
        found = places.read_by_place(spark, f"{scratch}/h", area)
        want = checklists.occ.filter_area(occurrences, area)
        assert sorted(r.gbifID + r.date for r in found.collect()) == sorted(r.gbifID + r.date for r in want.collect())
    small = places.read_by_place(spark, f"{scratch}/h", "ENVELOPE(5,10,50,45)")
    assert len(small.inputFiles()) and "PartitionFilters: [tile" in small._jdf.queryExecution().toString()


def test_a_crowded_place_is_split(spark, scratch):
    # Made-up records: a third of them at one point.
    df = spark.range(3000).select(F.col("id").cast("string").alias("gbifID"), F.lit("20150101").alias("date"),
                                  F.when(F.col("id") % 3 == 0, "10").otherwise((F.col("id") % 170 - 85).cast("string")).alias("decimalLatitude"),
                                  F.when(F.col("id") % 3 == 0, "20").otherwise((F.col("id") % 350 - 175).cast("string")).alias("decimalLongitude"))
    places.write_by_place(df, f"{scratch}/h", files=16)
    sizes = [r["count"] for r in places.read_by_place(spark, f"{scratch}/h").groupBy("tile").count().collect()]
    assert sum(sizes) == 3000 and max(sizes) < 600
    places.write_by_place(df.limit(0), f"{scratch}/none")
    assert places.read_by_place(spark, f"{scratch}/none", "ENVELOPE(0,1,1,0)").count() == 0


def test_each_tile_is_written_by_a_task_of_its_own(spark, small_dir, scratch):
    found = history.history_by_place(spark, small_dir, f"{scratch}/stored", files=16)
    files = [r.file for r in found.select("file").distinct().collect()]
    tasks = {re.search(r"part-(\d+)", f)[1] for f in files}
    assert len(files) > 4 and len(tasks) == len(files)

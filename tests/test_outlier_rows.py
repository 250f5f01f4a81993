"""Flagging outliers keeps every georeferenced row and parses its texts once."""

import os

from occurro.plans import quality


def test_rows_are_kept_and_parsed_once(spark, scratch):
    # Made-up rows: a repeat, a row without a species, one without a name, an unusable point and one far away.
    rows = [*[(str(i), "20140101", "s", "Aus bus L.", "10.0", "20.0") for i in range(8)],
            ("0", "20140101", "s", "Aus bus L.", "10.0", "20.0"), ("far", "20140101", "s", "Aus bus", "50", "20"),
            ("genus", "20140101", "s", "Aus", "1", "1"), ("none", "20140101", "s", None, "1", "1"),
            ("bad", "20140101", "s", "Aus bus", "91", "20")]
    columns = "gbifID string, date string, source string, scientificName string, decimalLatitude string, decimalLongitude string"
    spark.createDataFrame(rows, columns).write.parquet(os.path.join(scratch, "occurrence_snapshots.parquet"))
    flags = quality.coordinate_outlier_flags_fixed(spark, scratch)
    found = sorted((r.gbifID, r.outlier) for r in flags.collect())
    assert found == sorted([("0", False), *[(str(i), False) for i in range(8)], ("far", True), ("genus", None), ("none", None)])
    assert "regexp" not in flags._jdf.queryExecution().executedPlan().toString()

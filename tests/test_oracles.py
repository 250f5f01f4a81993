"""Each job with a plain SQL statement agrees with DuckDB on the small tables."""

import os

import pytest

from occurro.plans import  oracle_sql, reports, traits
from tests.sql_compare import duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quality_report_counts(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    con = duck(data_dir)
    want = dict(((s, d), (n, k)) for s, d, n, k in con.execute(
        "SELECT source, date, count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM occurrence_snapshots o2 "
        "WHERE o2.source = o.source AND o2.date = o.date)) FROM occurrence_snapshots o GROUP BY 1, 2").fetchall())
    got = {(r.source, r.date): (r.rows, r.distinct_rows) for r in reports.snapshot_quality_report(spark, data_dir).collect()}
    assert got == want

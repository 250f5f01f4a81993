from pyspark.sql import functions as F

from occurro.functions import temporal

CASES = [
    ("1965-1", -157766400000, -157766400000),
    ("1965-1/1970", -157766400000, 0),
    ("2015-06-16", 1434412800000, 1434412800000),
    ("20150616", 1434412800000, 1434412800000),
    ("2016-01-1", 1451606400000, 1451606400000),
    ("2016-01-10/2016-01-20", 1452384000000, 1453248000000),
    ("1971-10-26T00:00Z", 57283200000, 57283200000),
    ("1971-10-26T10:30:15+02:00", 57313815000, 57313815000),
    ("2016-01-10/P10D", 1452384000000, 1453248000000),
    ("2016-001", 1451606400000, 1451606400000),
    ("2016-W01-1", 1451865600000, 1451865600000),
    ("2016", 1451606400000, 1451606400000),
]
INVALID = ["boo 2016-01-1", "", None, "2000-11-13 10:00", "2017/2016", "2016-02-30", "2016-13",
           "1965-1T10:00", "2016-01-10/P", "a/b/c", "2016-W54-1"]


def _run(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "eventDate string")
    out = temporal.add_event_interval(df, F.col("eventDate"))
    return {r["eventDate"]: (r["start"], r["end"]) for r in out.collect()}


def test_valid_dates(spark):
    got = _run(spark, [c[0] for c in CASES])
    for text, start, end in CASES:
        assert got[text] == (start, end), text


def test_invalid_dates(spark):
    got = _run(spark, INVALID)
    for text in INVALID:
        assert got[text] == (None, None), text


def test_snapshot_days(spark):
    df = spark.createDataFrame([("20150616",), ("2015-06-16",), ("2015-6-16",), ("20150231",)], "d string")
    rows = df.select(temporal.snapshot_millis(F.col("d")).alias("ms"),
                     temporal.snapshot_day(F.col("d")).alias("day")).collect()
    assert [r.ms for r in rows] == [1434412800000, 1434412800000, None, None]
    assert [r.day for r in rows] == ["20150616", "20150616", None, None]

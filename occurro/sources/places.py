"""The georeferenced history stored by location, so that an area is read from few files.

Rows are dealt to tiles with about equally many rows: strips of latitude, each cut
into boxes by longitude. Dense regions get small boxes and empty ones large boxes.
Each tile is one file in a folder of its own. A small table beside them lists the
tiles' boxes, and a reader opens only the folders whose box meets the wanted area.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from occurro.functions import spatial
from occurro.operators import occurrences as occ

TILE = "tile"
# Precision of the quantiles that part the tiles: rows differ by about one in so many.
ACCURACY = 10_000


def _quantiles(value: str, parts: int) -> Column:
    steps = [i / parts for i in range(1, parts)]
    return F.percentile_approx(value, steps, ACCURACY) if steps else F.array().cast("array<double>")


def _place_among(bounds: Column, value: str) -> Column:
    """The part that a value falls in. Values equal to a bound are dealt to all parts that it touches."""
    below, upto = F.size(F.filter(bounds, lambda b: b < F.col(value))), F.size(F.filter(bounds, lambda b: b <= F.col(value)))
    return (below + F.pmod(F.col("_deal"), upto - below + 1)).cast("int")


def write_by_place(df: DataFrame, root: str, files: int = 64) -> None:
    """Write the georeferenced rows of ``df``, with lat and lng as numbers, to at most ``files`` files by location.

    A place that holds very many rows is split over several files.
    """
    rows = occ.georeferenced(df)
    strips = max(1, math.isqrt(files))
    boxes = max(1, files // strips)
    points = rows.select("lat", "lng", F.xxhash64("gbifID", "date").alias("_deal"))
    lat_bounds = points.agg(_quantiles("lat", strips).alias("b")).first()["b"] or []
    strip = _place_among(F.array(*map(F.lit, lat_bounds)).cast("array<double>"), "lat")
    lng_bounds = points.withColumn("strip", strip).groupBy("strip").agg(_quantiles("lng", boxes).alias("bounds"))
    dealt = (rows.withColumn("_deal", F.xxhash64("gbifID", "date")).withColumn("strip", strip)
             .join(F.broadcast(lng_bounds), "strip")  # a row for each strip
             .withColumn("_deal", F.shiftright("_deal", 20)).withColumn(TILE, F.col("strip") * boxes + _place_among(F.col("bounds"), "lng")))
    dealt = dealt.drop("_deal", "strip", "bounds")
    # A task for each tile: dealt by a hash, several tiles would meet in one task and others stay empty.
    dealt.repartitionById(files, TILE).sortWithinPartitions(TILE, "lat", "lng").write.partitionBy(TILE).parquet(f"{root}/rows")
    # A tile without rows keeps the columns when there are no others.
    dealt.drop(TILE).limit(0).write.parquet(f"{root}/rows/{TILE}=-1")
    stored = df.sparkSession.read.parquet(f"{root}/rows")
    (stored.groupBy(TILE).agg(F.min("lat").alias("south"), F.max("lat").alias("north"), F.min("lng").alias("west"), F.max("lng").alias("east"),
                              F.count(F.lit(1)).alias("rows")).coalesce(1).write.parquet(f"{root}/boxes"))


def read_by_place(spark: SparkSession, root: str, area: str | None = None) -> DataFrame:
    """The stored rows, or those in an area, for which only the files whose box meets it are opened."""
    rows = spark.read.parquet(f"{root}/rows")
    if area is None:
        return rows
    parsed = spatial.parse_area(area)
    met = F.lit(False)
    for shift, west, east, south, north, *_ in spatial.area_parts(parsed):
        met = met | ((F.col("west") <= east - shift) & (F.col("east") >= west - shift) & (F.col("south") <= north) & (F.col("north") >= south))
    tiles = [r[TILE] for r in spark.read.parquet(f"{root}/boxes").where(met).collect()]  # a row for each file
    return rows.where(F.col(TILE).isin(tiles)).where(spatial.area_contains(parsed, F.col("lat"), F.col("lng")))

"""Structured Streaming versions of the incremental jobs.

The occurrence table is read as a file stream, so rows arrive in batches in
any order, late rows included (no watermark: nothing is dropped for being
late). Stateful jobs keep their per-key state in the checkpoint's state
store and emit changed keys in update mode; each micro-batch appends those
rows under a fresh attempt folder of the result table. Every stateful result
here is a monotone merge (a minimum, a maximum or a running count), so the
current table is the per-key extreme over everything written: a replayed
batch after a restart writes the same values again and changes nothing.
The stateless link stream uses the Parquet file sink, which is exactly-once
through its own commit log.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occurro.functions import names, spatial, temporal
from occurro.operators import graph
from occurro.operators import occurrences as occ
from occurro.session import work_folder
from occurro.sources import tables

DEFAULT_TAXA = ("Animalia", "Plantae")
DEFAULT_COLLECTION_TAXA = ("Chordata", "Plantae")
DEFAULT_AREA = "ENVELOPE(-170,170,80,-80)"
# Every batch opens and saves the whole state and has a cost of its own, so waiting files share
# batches of about this size: their number follows the amount of data, not the number of files.
BATCH_BYTES = 4 << 30


def occurrence_stream(spark: SparkSession, source_path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Occurrence rows as a stream from a folder or glob of Parquet files.

    Waiting files are taken together up to BATCH_BYTES, or by their number if one is given.
    """
    schema = spark.read.parquet(source_path).schema
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).parquet(source_path)


def _stream_path(data_dir: str) -> str:
    # A one-character class turns the table's path into a glob, which the file
    # stream source lists whether the table is one file or a folder of parts.
    path = tables.table_path(data_dir, tables.OCCURRENCES)
    return path[:-1] + "[" + path[-1] + "]"


def _append_attempt(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{out}/batch={batch_id}/attempt={uuid.uuid4().hex}")
    return write


def run_update_stream(agg: DataFrame, out: str, checkpoint: str) -> None:
    """Run an aggregating stream over all available input, appending updated keys."""
    query = (agg.writeStream.outputMode("update").foreachBatch(_append_attempt(out))
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _read_updates(spark: SparkSession, out: str, schema: str) -> DataFrame:
    path = spark._jvm.org.apache.hadoop.fs.Path(out)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):  # no batch has written anything
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", out).parquet(f"{out}/batch=*/attempt=*").drop("batch", "attempt")


def _folders(spark, store: str | None, name: str):
    store = store or work_folder(spark, name)
    return f"{store}/table", f"{store}/checkpoint"


def first_seen_updates(stream: DataFrame) -> DataFrame:
    """Per gbifID the earliest snapshot day seen so far (epoch ms of UTC midnight)."""
    days = stream.select("gbifID", temporal.snapshot_millis(F.col("date")).alias("ms")).where(F.col("ms").isNotNull())
    return days.groupBy("gbifID").agg(F.min("ms").alias("first_added"))


def first_seen_stream(spark: SparkSession, data_dir: str, store: str | None = None,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Keep each record's first snapshot up to date from a stream of snapshot rows."""
    out, ckpt = _folders(spark, store, "first-seen-stream")
    stream = occurrence_stream(spark, _stream_path(data_dir), files_per_trigger)
    run_update_stream(first_seen_updates(stream), out, ckpt)
    rows = _read_updates(spark, out, "gbifID string, first_added bigint")
    return rows.groupBy("gbifID").agg(F.min("first_added").alias("first_added"))


def checklist_updates(stream: DataFrame, taxa: Sequence[str], area: str | None) -> DataFrame:
    parsed = spatial.parse_area(area)
    path = names.taxon_path(stream)
    if parsed is None or not [t for t in taxa if t is not None]:
        matched = stream.where(F.lit(False))
    else:
        pts = temporal.derive(occ.with_point(stream), _path=path)
        matched = pts.where(names.path_has_segment(F.col("_path"), taxa)
                            & spatial.area_contains(parsed, F.col("_lat"), F.col("_lng")))
        path = F.col("_path")
    return matched.select(path.alias("taxon")).groupBy("taxon").agg(F.count(F.lit(1)).alias("recordcount"))


def checklist_stream(spark: SparkSession, data_dir: str, taxa: Sequence[str] = DEFAULT_TAXA,
                     area: str = DEFAULT_AREA, store: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """A live checklist: running record counts per taxon path for taxa in an area."""
    out, ckpt = _folders(spark, store, "checklist-stream")
    stream = occurrence_stream(spark, _stream_path(data_dir), files_per_trigger)
    run_update_stream(checklist_updates(stream, taxa, area), out, ckpt)
    rows = _read_updates(spark, out, "taxon string, recordcount bigint")
    return (rows.groupBy("taxon").agg(F.max("recordcount").alias("recordcount"))
                .orderBy(F.desc("recordcount"), F.asc("taxon")))


def collection_updates(stream: DataFrame, taxa: Sequence[str], area: str | None) -> DataFrame:
    from occurro.operators import collections as coll
    rows = coll.collection(stream, taxa, area)
    best = F.min(F.struct("added", "source", "taxon", "lat", "lng", "start", "end")).alias("b")
    return rows.groupBy("id").agg(best)


def collection_stream(spark: SparkSession, data_dir: str, taxa: Sequence[str] = DEFAULT_COLLECTION_TAXA,
                      area: str = DEFAULT_AREA, criteria: Sequence[str] = (), store: str | None = None,
                      files_per_trigger: int | None = None) -> DataFrame:
    """A live first-seen collection; a late row from an earlier snapshot replaces the id's row."""
    out, ckpt = _folders(spark, store, "collection-stream")
    stream = occurrence_stream(spark, _stream_path(data_dir), files_per_trigger)
    run_update_stream(collection_updates(stream, taxa, area), out, ckpt)
    rows = _read_updates(spark, out, "id string, b struct<added:bigint,source:string,taxon:string,lat:string,"
                                     "lng:string,start:bigint,end:bigint>")
    return (rows.groupBy("id").agg(F.min("b").alias("b"))
                .select("b.lat", "b.lng", "b.taxon", "id", "b.added", "b.source", "b.start", "b.end"))


def arrival_updates(stream: DataFrame) -> DataFrame:
    day = temporal.snapshot_day(F.col("date"))
    return (stream.select("source", day.alias("day"), "lastCrawled")
                  .groupBy("source", "day").agg(F.count(F.lit(1)).alias("rows"),
                                                F.max("lastCrawled").alias("last_crawled")))


def snapshot_arrival_stream(spark: SparkSession, data_dir: str, store: str | None = None,
                            files_per_trigger: int | None = None) -> DataFrame:
    """Running row counts and latest crawl time per source and snapshot day."""
    out, ckpt = _folders(spark, store, "arrival-stream")
    stream = occurrence_stream(spark, _stream_path(data_dir), files_per_trigger)
    run_update_stream(arrival_updates(stream), out, ckpt)
    rows = _read_updates(spark, out, "source string, day string, rows bigint, last_crawled string")
    return rows.groupBy("source", "day").agg(F.max("rows").alias("rows"),
                                             F.max("last_crawled").alias("last_crawled"))


def identifier_links_stream(spark: SparkSession, data_dir: str, store: str | None = None,
                            files_per_trigger: int | None = None) -> DataFrame:
    """Append link triples for every arriving row, exactly once, to a Parquet table."""
    out, ckpt = _folders(spark, store, "links-stream")
    stream = occurrence_stream(spark, _stream_path(data_dir), files_per_trigger)
    links = graph.identifier_links(stream, id_col="gbifID")
    query = (links.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
                  .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(out)

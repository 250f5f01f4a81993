"""A stored first-seen table maintained batch by batch.

Batches are the rows of one (source, date) snapshot. The store is a log of
versions: a merge writes a delta with only the records the batch improves
(new records, or an earlier day than stored), and every few merges a full
compacted version is written instead. The table is the latest full version
plus the deltas after it, reduced to the earliest day per record. An
append-only log records which batches produced which version; a batch already
in the log is skipped and a merge interrupted before logging is simply redone,
so repeats and restarts change nothing. Nothing is deleted.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occurro.functions import temporal
from occurro.operators.sizing import broadcast_if_small
from occurro.session import checkpoint_root, work_folder
from occurro.sources import tables

LOG_SCHEMA = "source string, date string, version bigint, path string, kind string, merged_at timestamp"
TABLE_SCHEMA = "gbifID string, first_added bigint"

# Merges between full compacted versions; in between only improved rows are written.
COMPACT_EVERY = 8


def _log(spark: SparkSession, store: str) -> DataFrame:
    try:
        return spark.read.parquet(f"{store}/_merged")
    except AnalysisException:
        return spark.createDataFrame([], LOG_SCHEMA)


def _log_state(spark: SparkSession, store: str) -> dict:
    """The versions that make up the current table: one row per merge."""
    rows = _log(spark, store).select("version", "path", "kind").distinct().collect()
    fulls = [r for r in rows if r.kind == "full"]
    base = max(fulls, key=lambda r: r.version) if fulls else None
    base_version = base.version if base else -1
    deltas = sorted((r for r in rows if r.kind == "delta" and r.version > base_version), key=lambda r: r.version)
    return {"version": max((r.version for r in rows), default=None),
            "base": base.path if base else None,
            "deltas": [r.path for r in deltas]}


def _table(spark: SparkSession, state: dict) -> DataFrame:
    paths = ([state["base"]] if state["base"] else []) + state["deltas"]
    if not paths:
        return spark.createDataFrame([], TABLE_SCHEMA)
    rows = spark.read.parquet(*paths)
    if not state["deltas"]:
        return rows
    return rows.groupBy("gbifID").agg(F.min("first_added").alias("first_added"))


def current_table(spark: SparkSession, store: str) -> DataFrame:
    """The stored first-seen table: one row per gbifID with its earliest day."""
    return _table(spark, _log_state(spark, store))


def _merge(spark: SparkSession, store: str, rows: DataFrame, snapshots: DataFrame) -> None:
    """Write the version that ``rows`` lead to, then log ``snapshots`` (source, date) as merged."""
    state = _log_state(spark, store)
    version = 0 if state["version"] is None else state["version"] + 1
    updates = (rows.select("gbifID", temporal.snapshot_millis(F.col("date")).alias("ms"))
                   .where(F.col("ms").isNotNull())
                   .groupBy("gbifID").agg(F.min("ms").alias("first_added")))
    current = _table(spark, state)
    compact = state["base"] is None or len(state["deltas"]) + 1 >= COMPACT_EVERY
    if compact:
        merged = current.unionByName(updates).groupBy("gbifID").agg(F.min("first_added").alias("first_added"))
    else:
        old = current.withColumnRenamed("first_added", "_old")
        merged = (updates.join(old, "gbifID", "left")
                         .where(F.col("_old").isNull() | (F.col("first_added") < F.col("_old")))
                         .select("gbifID", "first_added"))
    kind = "full" if compact else "delta"
    target = f"{store}/{kind}-v={version}-{uuid.uuid4().hex[:12]}"
    merged.write.mode("errorifexists").parquet(target)
    entries = snapshots.select(
        "source", "date", F.lit(version).cast("bigint").alias("version"), F.lit(target).alias("path"),
        F.lit(kind).alias("kind"), F.lit(_dt.datetime.now(_dt.timezone.utc)).alias("merged_at"))
    entries.coalesce(1).write.mode("append").parquet(f"{store}/_merged")


def _same_snapshot(a: DataFrame, b: DataFrame):
    return a["source"].eqNullSafe(b["source"]) & a["date"].eqNullSafe(b["date"])


def merge_batch(spark: SparkSession, store: str, batch: DataFrame, source: str, date: str) -> bool:
    """Merge one snapshot batch into the store; False when it was merged before."""
    snapshot = spark.createDataFrame([(source, date)], "source string, date string")
    log = _log(spark, store)
    if snapshot.join(log, _same_snapshot(snapshot, log), "left_anti").isEmpty():
        return False
    _merge(spark, store, batch, snapshot)
    return True


def incremental_first_seen(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge every (source, date) snapshot that the store does not hold yet, all in one pass.

    The history is scanned for its snapshots (two columns) and once for the new
    ones' rows, however many there are.
    """
    store = store or work_folder(spark, "first-seen")
    checkpoint_root(spark)
    occ = tables.occurrences(spark, data_dir)
    found, log = occ.select("source", "date").distinct(), _log(spark, store)
    new = found.join(log, _same_snapshot(found, log), "left_anti").checkpoint()
    if not new.isEmpty():
        rows = occ.join(broadcast_if_small(new), _same_snapshot(occ, new), "left_semi")
        _merge(spark, store, rows, new)
    return current_table(spark, store)

"""Data-quality jobs: coordinate outliers per species and kingdom inference.

Both are sequences of grouped aggregations and equi-joins against per-species
or per-value summary tables (one row per key), so they scale with the data
and combine map-side; adaptive execution broadcasts a summary side when its
measured size allows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from occurro.operators import occurrences as occ
from occurro.operators.sizing import broadcast_if_small
from occurro.session import checkpoint_root, work_folder
from occurro.sources import files, tables

log = logging.getLogger(__name__)

# Outliers: a point further than this many median absolute deviations from its
# species' median latitude or longitude, with at least MIN_SPREAD degrees of
# allowed spread, among species with at least MIN_RECORDS distinct records.
OUTLIER_MADS = 6.0
MIN_SPREAD = 2.0
MIN_RECORDS = 5

# Kingdom inference: the labels, the rank columns used as evidence, and the
# share of labelled records held out for measuring accuracy.
KINGDOMS = ("Animalia", "Plantae", "Fungi", "Chromista")
EVIDENCE = ("phylum", "class", "order", "family", "genus")
HOLDOUT_PERCENT = 20
SPLIT_SEED = 42

# Usual ranges: points are first counted in bins of this many per degree, so that a
# species has a bounded number of bins, however many points it has.
BINS_PER_DEGREE = 1000
# A species' range reaches this many interquartile distances beyond its quartiles, and at least MIN_MARGIN degrees.
QUARTILE_DISTANCES = 3
MIN_MARGIN = 1.0


def coordinate_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Georeferenced rows of named species, flagged when far from the species' usual range.

    Species with fewer than MIN_RECORDS records have no usual range: their
    rows are not flagged and have no score.

    The usual range is the median latitude and longitude of the species and
    the median absolute deviation around them, found from counted values.
    Longitude distance is taken the short way round the globe.
    """
    df = occ.with_species(occ.georeferenced(tables.occurrences(spark, data_dir)))
    # Stored, as names and coordinates would otherwise be parsed again for every step.
    rows = files.stored_result(spark, df.where(F.col("species").isNotNull())
                               .select("gbifID", "date", "source", "species", "lat", "lng"), "species-points")
    checkpoint_root(spark)

    def median(values: DataFrame, value: str, name: str) -> DataFrame:
        return species_quartiles(values, value).select("species", F.col("m").alias(name))

    records = rows.groupBy("species").agg(F.count_distinct("gbifID").alias("records"))
    centre = broadcast_if_small(median(rows, "lat", "lat_median").join(median(rows, "lng", "lng_median"), "species")
                                .join(records, "species").checkpoint())
    lng_gap = F.abs(F.col("lng") - F.col("lng_median"))
    with_dev = (rows.join(centre, "species")
                    .withColumn("lat_dev", F.abs(F.col("lat") - F.col("lat_median")))
                    .withColumn("lng_dev", F.least(lng_gap, F.lit(360.0) - lng_gap)))
    spread = broadcast_if_small(median(with_dev, "lat_dev", "lat_mad").join(median(with_dev, "lng_dev", "lng_mad"), "species").checkpoint())
    out = with_dev.join(spread, "species")
    lat_limit = F.greatest(F.col("lat_mad") * OUTLIER_MADS, F.lit(MIN_SPREAD))
    lng_limit = F.greatest(F.col("lng_mad") * OUTLIER_MADS, F.lit(MIN_SPREAD))
    known = F.col("records") >= MIN_RECORDS
    flagged = known & ((F.col("lat_dev") > lat_limit) | (F.col("lng_dev") > lng_limit))
    return out.select("gbifID", "date", "source", "species", "lat", "lng", "lat_median", "lng_median",
                      F.when(known, F.greatest(F.col("lat_dev") / lat_limit, F.col("lng_dev") / lng_limit)).alias("score"),
                      flagged.alias("outlier"))


def species_quartiles(points: DataFrame, value: str) -> DataFrame:
    """Exact quartiles of ``value`` per species: (species, q1, m, q3), each the value at its rounded-up rank.

    Ranks are found among counted bins first and then inside the one bin that
    holds them, so no task ever orders all points of a species.
    """
    bin_ = F.floor(F.col(value) * BINS_PER_DEGREE)
    counts = points.groupBy("species", bin_.alias("bin"), F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    bins = counts.groupBy("species", "bin").agg(F.sum("n").alias("n"))
    in_order = Window.partitionBy("species").orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (bins.withColumn("upto", F.sum("n").over(in_order))
                  .withColumn("total", F.sum("n").over(Window.partitionBy("species"))))
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.expr(f"({k} * total + 3) div 4").alias("rank"))
                                 for name, k in (("q1", 1), ("m", 2), ("q3", 3))])).alias("w")
    targets = (ranked.select("species", "bin", "n", "upto", wanted)
                     .where((F.col("w.rank") <= F.col("upto")) & (F.col("w.rank") > F.col("upto") - F.col("n")))
                     .select("species", "bin", "w.name", (F.col("w.rank") - F.col("upto") + F.col("n")).alias("rank")))
    inside = (Window.partitionBy("species", "bin", "name").orderBy("value")
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    reached = counts.join(targets, ["species", "bin"]).withColumn("upto", F.sum("n").over(inside))
    value = F.when(F.col("upto") >= F.col("rank"), F.col("value"))
    return reached.groupBy("species").agg(*[F.min(F.when(F.col("name") == name, value)).alias(name)
                                            for name in ("q1", "m", "q3")])


def coordinate_outlier_flags_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Georeferenced rows, flagged when outside the usual range of their species by a fixed rule.

    The range runs from the first to the third quartile of the species'
    distinct points, widened on both sides by three interquartile distances or
    one degree, whichever is more. Longitudes are first turned to within half
    a circle of their median. Rows without a species have a null flag.
    """
    df = occ.with_species(occ.georeferenced(tables.occurrences(spark, data_dir)))
    # Stored, as names and coordinates would otherwise be parsed again to flag the rows.
    rows = files.stored_result(spark, df.select("gbifID", "date", "source", "species", "lat", "lng"), "georeferenced-rows")
    checkpoint_root(spark)
    points = rows.where(F.col("species").isNotNull()).select("species", "gbifID", "lat", "lng").distinct().checkpoint()
    middle = species_quartiles(points, "lng").select("species", F.col("m").alias("middle")).checkpoint()
    turned = (F.when(F.col("lng") <= F.col("middle") - 180, F.col("lng") + 360)
               .when(F.col("lng") > F.col("middle") + 180, F.col("lng") - 360).otherwise(F.col("lng")))

    def usual(values: DataFrame, value: str) -> DataFrame:
        margin = F.greatest(F.lit(MIN_MARGIN), QUARTILE_DISTANCES * (F.col("q3") - F.col("q1")))
        return species_quartiles(values, value).select(
            "species", (F.col("q1") - margin).alias(f"{value}_from"), (F.col("q3") + margin).alias(f"{value}_to"))

    ranges = (usual(points, "lat")
              .join(usual(points.join(middle, "species").withColumn("turned", turned), "turned"), "species")
              .join(middle, "species").checkpoint())
    inside = (F.col("lat").between(F.col("lat_from"), F.col("lat_to"))
              & turned.between(F.col("turned_from"), F.col("turned_to")))
    return (rows.join(broadcast_if_small(ranges), "species", "left")
                .select("gbifID", "date", "source", "species", "lat", "lng", (~inside).alias("outlier")))


def _evidence(df: DataFrame) -> DataFrame:
    """(gbifID, date, source, kingdom, feature, value) with normalised rank values."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.lower(F.trim(F.col(f"`{c}`"))).alias("value"))
                      for c in EVIDENCE])
    return (df.select("gbifID", "date", "source", "kingdom", F.explode(pairs).alias("e"))
              .select("gbifID", "date", "source", "kingdom", "e.feature", "e.value")
              .where(F.col("value").isNotNull() & (F.col("value") != "")))


def _in_holdout(gbif) -> F.Column:
    return F.pmod(F.xxhash64(F.lit(SPLIT_SEED), gbif), F.lit(100)) < HOLDOUT_PERCENT


def train_kingdom_model(labelled: DataFrame) -> DataFrame:
    """Per (feature, value): the majority kingdom, its share and support among training records.

    Records are counted once per distinct (record, feature, value, kingdom).
    """
    ev = _evidence(labelled).select("gbifID", "kingdom", "feature", "value").distinct()
    counts = ev.groupBy("feature", "value", "kingdom").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("feature", "value").agg(
        F.max(F.struct("n", "kingdom")).alias("top"), F.sum("n").alias("support"))
    return best.select("feature", "value", F.col("top.kingdom").alias("kingdom"),
                       (F.col("top.n") / F.col("support")).alias("purity"), "support")


def predict_kingdoms(rows: DataFrame, model: DataFrame, fallback: str) -> DataFrame:
    """For each input row, the kingdom of its most trustworthy matching evidence.

    Predictions depend only on the rank values, so they are made once per
    distinct combination of them and joined back (null-safe) to the rows.
    """
    combos = rows.select(*EVIDENCE).distinct().withColumn("key", F.struct(*EVIDENCE))
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.lower(F.trim(F.col(f"`{c}`"))).alias("value"))
                      for c in EVIDENCE])
    ev = (combos.select("key", F.explode(pairs).alias("e")).select("key", "e.feature", "e.value")
                .where(F.col("value").isNotNull() & (F.col("value") != "")))
    votes = ev.join(model.withColumnRenamed("kingdom", "vote"), ["feature", "value"])
    best = votes.groupBy("key").agg(F.max(F.struct("purity", "support", "vote")).alias("b"))
    pred = (combos.join(best, "key", "left")
                  .select(*[F.col(c).alias(f"_p_{c}") for c in EVIDENCE],
                          F.coalesce(F.col("b.vote"), F.lit(fallback)).alias("predicted")))
    cond = None
    for c in EVIDENCE:
        eq = rows[c].eqNullSafe(pred[f"_p_{c}"])
        cond = eq if cond is None else cond & eq
    return rows.join(pred, cond, "left").drop(*[f"_p_{c}" for c in EVIDENCE])


def kingdom_classifier(spark: SparkSession, data_dir: str, model_out: str | None = None) -> DataFrame:
    """Predict the kingdom of rows without one of the four labels, from their higher ranks.

    Labelled records are split by a hash of gbifID: 80% train a lookup model
    (majority kingdom per rank value, preferring the purest evidence), which is
    stored as Parquet; accuracy on the other 20% of labelled rows is logged and
    kept in ``kingdom_classifier.last_accuracy``.
    """
    df = tables.occurrences(spark, data_dir).select("gbifID", "date", "source", "kingdom", *EVIDENCE)
    labelled = df.where(F.col("kingdom").isin(*KINGDOMS))
    train = labelled.where(~_in_holdout(F.col("gbifID")))
    model = train_kingdom_model(train)
    model_out = model_out or work_folder(spark, "kingdom-model")
    model.write.mode("errorifexists").parquet(model_out)
    model = spark.read.parquet(model_out)
    fallback = train.groupBy("kingdom").count().orderBy(F.desc("count"), "kingdom").first()
    fallback = fallback.kingdom if fallback else KINGDOMS[0]
    held = predict_kingdoms(labelled.where(_in_holdout(F.col("gbifID"))), model, fallback)
    acc = held.agg(F.avg((F.col("predicted") == F.col("kingdom")).cast("double"))).first()[0]
    kingdom_classifier.last_accuracy = acc
    log.warning("kingdom classifier hold-out accuracy: %s", acc)
    unlabelled = df.where(F.col("kingdom").isNull() | ~F.col("kingdom").isin(*KINGDOMS))
    return predict_kingdoms(unlabelled, model, fallback).select("gbifID", "date", "source", "predicted")


kingdom_classifier.last_accuracy = None


def kingdom_classifier_holdout(spark: SparkSession, data_dir: str, seed: str = "42") -> DataFrame:
    """Every held-out labelled row with its kingdom as predicted from the other records.

    A fifth of the records is held out by an MD5 of seed and gbifID, so the
    split and the accuracy, which is logged, are the same in every run.
    """
    df = tables.occurrences(spark, data_dir).where(F.col("kingdom").isin(*KINGDOMS))
    digest = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col("gbifID"))), 1, 8)
    labelled = (df.select("gbifID", "date", "source", "kingdom", *EVIDENCE)
                  .withColumn("held_out", F.conv(digest, 16, 10).cast("bigint") % 5 == 0))
    train = labelled.where(~F.col("held_out"))
    checkpoint_root(spark)
    model = train_kingdom_model(train).checkpoint()
    most = train.groupBy("kingdom").count().orderBy(F.desc("count"), "kingdom").first()
    held = predict_kingdoms(labelled.where("held_out"), model, most.kingdom if most else KINGDOMS[0])
    held = held.select("gbifID", "date", "source", "kingdom", "predicted").checkpoint()
    accuracy = held.agg(F.avg((F.col("predicted") == F.col("kingdom")).cast("double"))).first()[0]
    log.warning("kingdom classifier accuracy on held-out rows: %s", accuracy)
    return held

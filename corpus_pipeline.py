"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, data folder) and returns what the next one reads:
toxic documents go, repeated lines go, one document of each near-duplicate group
stays, repeated passages go, and what is left is packed into sequences. The first
stage gives every row a key, so that rows without an id, or with one that others
have too, are judged and edited on their own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occurro.llm import line_dedup, packing, simhash_dedup, substring_dedup, toxicity
from occurro.llm.common import stored


# Unique for each row and in the order of doc_id, with null ids last.
KEY = "row_key"


def _with_key(docs: DataFrame) -> DataFrame:
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text").asc()]
    return docs.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(KEY, F.monotonically_increasing_id())


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with fixed keys, which the schema declares as never null."""
    docs = docs if KEY in docs.columns else stored(_with_key(docs), "keyed")
    return docs.withColumn(KEY, F.coalesce(KEY, F.lit(0)))


def _with_text(docs: DataFrame, edited: DataFrame) -> DataFrame:
    """``docs`` with each row's edited text; n_chars follows the text."""
    joined = docs.drop("text").join(edited.select(KEY, "text"), KEY)
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return joined.select(*docs.columns)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents whose toxicity is one half or more.

    Rows get their keys on the way to the scores, in one pass that keeps no copy of the
    documents. The keys are fixed once the result is written.
    """
    index = toxicity.learned_index(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    docs = docs if KEY in docs.columns else _with_key(docs)
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "text")
    scores = toxicity.toxicity_scores(rows, index, id_col="row", with_text=True)
    return scores.where("score < 0.5").select("row.*", F.col("text").cast("string").alias("text")).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops every line that an earlier line equals or nearly equals."""
    docs = _keyed(docs)
    return _with_text(docs, line_dedup.deduplicate_lines(docs, id_col=KEY))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of close fingerprints."""
    docs = _keyed(docs)
    groups = simhash_dedup.near_duplicate_documents(docs, shingle=3, radius=3, id_col=KEY)
    return docs.join(groups.where(F.col(KEY) != F.col("component_id")).select(KEY), KEY, "left_anti").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the words of every passage of 20 words or more that occurs earlier."""
    docs = _keyed(docs)
    return _with_text(docs, substring_dedup.remove_repeated_passages(docs, id_col=KEY))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every token of the documents in sequences of 2048 tokens; pieces carry their row's key."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = _keyed(docs).select(F.struct("doc_id", KEY).alias("row"), "text")
    pieces = packing.token_pieces(rows, ranks, id_col="row")
    return packing.pack(stored(pieces.select("row.*", "start", "length", "doc_tokens", F.crc32("ids").alias("ids_crc32")), "pieces"), id_col=KEY)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("SimHash near-dedup", without_near_duplicates),
    ("substring dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents, each written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return STAGES[-1][1](spark, docs, sf_dir)

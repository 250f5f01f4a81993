"""The text operators applied to the `documents` table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from occurro.llm import (byte_bpe, collocations, embedding_dedup, exact_dedup, line_dedup, packing, quality_crf, quality_rules,
                         simhash_dedup, substring_dedup, toxicity)
from occurro.llm.common import stored


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_identical_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every text without the lines that an earlier line equals or nearly equals."""
    return line_dedup.deduplicate_lines(_table(spark, sf_dir, "documents"))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's SimHash over three-word shingles and its group of fingerprints within three bits."""
    groups = simhash_dedup.near_duplicate_documents(_table(spark, sf_dir, "documents"), shingle=3, radius=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def token_round_trip(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every text's ids and of the bytes they decode to."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    decoded = byte_bpe.decode(byte_bpe.encode(_table(spark, sf_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stays of every group of texts that are equal up to white space."""
    return exact_dedup.exact_duplicates(_table(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every tokenized document lies in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(_table(spark, sf_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken", tokenizer_dir))
    pieces = stored(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"), "pieces")
    return packing.pack(pieces)


def passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word counts and the digest of every text after repeated 20-word passages are gone."""
    cut = substring_dedup.remove_repeated_passages(_table(spark, sf_dir, "documents"), size=20)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def _held_out() -> Column:
    """Every fifth document, by a checksum of its id, is left out of learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each text's counts and whether fixed limits and the learned decision list keep it."""
    counts = stored(quality_rules.text_counts(_table(spark, sf_dir, "documents")), "text-counts")
    rules = quality_rules.learned_rules(counts, _table(spark, sf_dir, "labels"))
    return quality_rules.judged(counts, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Document quality from the line model, fitted to labels outside the held-out fifth."""
    docs = _table(spark, sf_dir, "documents")
    model = quality_crf.learned_model(docs, _table(spark, sf_dir, "labels").where(~_held_out()))
    return quality_crf.quality_scores(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity from the nearest labelled examples outside the held-out fifth, with their ids as evidence."""
    docs = _table(spark, sf_dir, "documents")
    index = toxicity.learned_index(docs, _table(spark, sf_dir, "labels").where(~_held_out()))
    return toxicity.toxicity_scores(docs, index).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "examples")


def phrases_that_hold_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in every language, with the counts behind them."""
    return collocations.collocations(_table(spark, sf_dir, "documents"), most=2000)


def near_identical_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links between embeddings with a cosine of 0.9 or more, and the vector that stays of each linked group."""
    return embedding_dedup.near_vectors(_table(spark, sf_dir, "embeddings"), least=0.9)

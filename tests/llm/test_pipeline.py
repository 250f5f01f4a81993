"""The corpus pipeline on rows without an id and rows that share one; all texts are made up for the test."""

import os
import random
import re

import pytest

import corpus_pipeline


@pytest.fixture()
def documents(spark, scratch):
    rows = [(i, f"{i} is the number of this text\n" * 40 + "grubbo " * (i % 4 == 0)) for i in range(300)]
    spark.createDataFrame([(i, i % 4 == 0) for i in range(300)], "doc_id bigint, toxic boolean").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    return spark.read.parquet(f"{scratch}/documents.parquet")


def test_toxic_documents_go_without_a_copy_of_the_others(spark, scratch, documents):
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(os.listdir(root))
    assert corpus_pipeline.without_toxic(spark, documents, scratch).count() == 225
    assert set(os.listdir(root)) == before


def test_texts_without_their_repeated_lines_are_not_shuffled_again(spark, scratch, documents):
    docs = corpus_pipeline.stored(corpus_pipeline.without_toxic(spark, documents, scratch), "clean")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = corpus_pipeline.without_repeated_lines(spark, docs, scratch)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Only the other columns are dealt out by key for the last join; the texts already are.
    assert len(re.findall(r"Exchange hashpartitioning\(row_key#", plan)) == 1


def test_rows_with_null_and_repeated_ids(spark, scratch):
    r = random.Random(4)
    line = lambda: " ".join("".join(r.choice("abcdeghilmnorst") for _ in range(r.randint(3, 8))) for _ in range(25))
    toxic = {i: i % 4 == 0 for i in range(200)}
    rows = [(i, line() + " grubbo" * toxic[i]) for i in range(200)]
    clean = [(None, line()), (None, line()), (301, line()), (301, line()), (302, line())]
    shared = line()
    rows += clean + [(None, line() + " grubbo"), (301, line() + " grubbo"), (303, shared), (None, shared + "\n" + line())]
    spark.createDataFrame(list(toxic.items()), "doc_id bigint, toxic boolean").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id bigint, text string, n_chars bigint").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, scratch), name.replace(" ", "-").lower())
    want = [(i, t) for i, t in rows[:-1] if "grubbo" not in t] + [(None, rows[-1][1].split("\n")[1])]
    got = docs.collect()
    assert sorted(((x["doc_id"] or -1, x["text"]) for x in got)) == sorted((i or -1, t) for i, t in want)
    assert all(x["n_chars"] == len(x["text"]) for x in got)
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, scratch).groupBy("row_key", "doc_id").agg({"length": "sum", "doc_tokens": "max"}).collect()
    assert sorted((x["row_key"], x["doc_id"] or -1) for x in pieces) == sorted((x["row_key"], x["doc_id"] or -1) for x in got)
    assert all(x["sum(length)"] == x["max(doc_tokens)"] for x in pieces)

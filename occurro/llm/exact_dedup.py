"""Exact duplicates by sorting whole texts.

Sampled splitters range-partition the normalised texts, an external sort puts
equal texts next to each other, and comparing neighbours finds each run's
smallest id. Built-in expressions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from occurro.llm.common import stored

HEAD_CHARS = 40
SPACE_RUN = r"[\x20\x09-\x0D]+"
# A text held by more than one in HOT_PART of all rows (and by HOT_ROWS at least) is dealt to several ranges.
HOT_PART, HOT_ROWS = 1000, 2000


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256), one row for each row of ``docs``.

    Texts are equal when they are after every run of white space became one
    space; null counts as empty. The row with the smallest id of equal texts
    is kept, and of rows that repeat this id one. Null ids come last.
    """
    rows = docs.select(F.col(id_col).alias("id"),
                       F.regexp_replace(F.coalesce(F.col(text_col).cast("string"), F.lit("")), SPACE_RUN, " ").alias("text"))
    limit = max(HOT_ROWS, docs.count() // HOT_PART)
    # At most HOT_PART texts can be this common, so their codes can be sent to every task.
    hot = (rows.groupBy(F.xxhash64("text").alias("code")).agg(F.count("*").alias("copies"))
           .where(F.col("copies") > limit).select("code", F.ceil(F.col("copies") / limit).alias("shares")))
    dealt = (rows.withColumn("code", F.xxhash64("text")).join(F.broadcast(hot), "code", "left")
             .select("id", "text", "code", F.col("shares").isNotNull().alias("hot"), F.when(F.col("shares").isNull(), 0)
                     .otherwise(F.pmod(F.xxhash64("id"), F.col("shares"))).alias("share")))
    # Splitters are drawn from the texts' beginnings and codes, so that the sample stays small for long texts.
    order = ["head", "code", "share"]
    dealt = dealt.withColumn("head", F.substring("text", 1, HEAD_CHARS))
    run = Window.partitionBy(*order, "text").orderBy(F.asc_nulls_last("id"))
    copies = F.count("*").over(Window.partitionBy(*order, "text"))
    ranked = (dealt.repartitionByRange(*order)
              .select("id", "hot", F.first("id").over(run).alias("first"), F.row_number().over(run).alias("place"),
                      copies.alias("copies"), F.sha2("text", 256).alias("text_sha256")))
    ranked = stored(ranked, "sorted-texts")
    # Only the shares of common texts are still to be joined, and there are few such texts.
    common = (ranked.where("hot").groupBy("text_sha256")
              .agg(F.min("first").alias("common_first"), F.count("*").alias("common_copies")))
    return (ranked.join(F.broadcast(common), "text_sha256", "left")
            .withColumn("keep_id", F.when(F.col("hot"), F.col("common_first")).otherwise(F.col("first")))
            .select(F.col("id").alias(id_col), "keep_id", F.coalesce("common_copies", "copies").alias("group_size"),
                    (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("place") == 1)).alias("kept"), "text_sha256"))

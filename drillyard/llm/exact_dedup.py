"""Exact duplicates: documents whose texts agree once white space is deleted.

Documents are grouped by a 128-bit hash of that content. Two different contents
with one hash would be merged wrongly, so the contents themselves are compared
inside each hash group: copies collapse before the shuffle, and a hash that
still has two contents is replaced by the content for its rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drillyard.llm.storage import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def group_copies(documents: DataFrame,
                 content_hash: Callable[[str], Column] = F.md5) -> DataFrame:
    """One row per document with the document that stays for its group.

    The longest original text stays (in characters), then the smallest doc_id.
    A null text counts as empty, and all empty texts are copies of each other.
    Rows that repeat a document (same doc_id, same content, same length) count
    once. A row without doc_id stays only if its whole group has none. Columns
    other than doc_id and text are ignored; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = (documents
            .select("doc_id", F.length(text).cast("long").alias("n_chars"),
                    F.regexp_replace(text, WHITE_SPACE, "").alias("content"))
            .withColumn("digest", content_hash("content")))
    colliding = stored(rows.groupBy("digest").agg(F.count_distinct("content").alias("contents"))
                       .where("contents > 1").select("digest", F.lit(True).alias("collides")),
                       "colliding-hashes")
    if not colliding.isEmpty():
        rows = rows.join(colliding, "digest", "left").withColumn(
            "digest", F.when(F.col("collides"), F.concat("digest", "content"))
            .otherwise(F.col("digest")))
    keyed = stored(rows.select("doc_id", "n_chars", "digest",
                               F.sha2("content", 256).alias("text_sha256")).distinct(),
                   "content-hashes")
    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id").alias("id")))
    groups = keyed.groupBy("digest").agg(best.getField("id").alias("keep_id"),
                                         F.count(F.lit(1)).alias("group_size"))
    # a content with very many copies is one row in groups; adaptive execution
    # splits its side of the join
    return keyed.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def without_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of copies, columns unchanged."""
    kept = group_copies(documents).where("kept").select(F.col("doc_id").alias("kept_id"), "text_sha256").distinct()
    content = F.sha2(F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), WHITE_SPACE, ""), 256)
    # as one struct, the document's own columns can have any names
    rows = documents.select(F.struct("*").alias("document"), F.col("doc_id").alias("id"), content.alias("content"))
    return (rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("content") == F.col("text_sha256")), "left_semi")
            .dropDuplicates(["id", "content"]).select("document.*"))


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Copies among the documents below ``tables``."""
    return group_copies(spark.read.parquet(f"{tables}/documents.parquet"))

"""Benchmark passages inside training documents, found by winnowing.

Both sides hash every run of 8 words and keep the smallest hash of each sliding
window of 3 such hashes, which covers 10 words. Texts that share 10 words in a
row therefore share a kept hash. The kept hashes are joined, and each hit is
extended to the whole window, whose words are compared by a hash of all ten.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drillyard.llm.storage import stored
from drillyard.llm.url_filter import LOWER, UPPER

# everything ASCII that is neither a digit nor a lower-case letter parts words
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 8
ITSELF = 0  # a kept hash that every document has, so that it is in the result


def words_of(text: Column) -> Column:
    """Words of a text with A-Z in lower case; none for null."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)  # ASCII, where lower() is quicker
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def _joined(left: str, right: str, start: int, join: Callable[[Column, Column], Column]) -> Column:
    """Array ``left`` with each element joined to the one ``start`` places on in ``right``."""
    return F.zip_with(left, F.slice(right, start + 1, F.size(right)), lambda a, b: join(a, b))


def window_hashes(texts: DataFrame, length: int) -> DataFrame:
    """Add ``n_words`` and ``windows``: for every word, the smallest gram hash in the
    ``length`` words that start there, and the hash of all of them.

    Reach doubles with each step. The last windows are cut off by the end of the
    text and equal no window of full length.
    """
    df = texts.withColumn("size1", F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w)))
    df, gram = df.withColumn("n_words", F.size("size1").cast("long")), 1
    while gram * 2 <= min(GRAM, length):
        df = df.withColumn(f"size{gram * 2}", _joined(f"size{gram}", f"size{gram}", gram, F.xxhash64))
        gram *= 2
    df, whole = df.withColumn("whole", F.col(f"size{gram}")), gram
    df = df.withColumn("kept", F.col(f"size{gram}"))
    for size in (4, 2, 1):
        if whole + size <= length:
            df, whole = df.withColumn("whole", _joined("whole", f"size{size}", whole, F.xxhash64)), whole + size
    reach, width = 1, length - gram + 1
    while reach < width:
        step = min(reach, width - reach)
        df, reach = df.withColumn("kept", _joined("kept", "kept", step, F.least)), reach + step
    return df.withColumn("windows", F.zip_with("kept", "whole", lambda k, w: F.struct(
        k.alias("kept"), w.alias("whole")))).select(*texts.columns, "n_words", "windows")


def benchmark_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """Every distinct window of ``length`` words: (item_id, kept, whole)."""
    return (window_hashes(benchmark, length)
            .select(F.col("item_id").cast("string"), "n_words", F.posexplode_outer("windows").alias("at", "window"))
            .where(F.col("at") + length <= F.col("n_words"))
            .select("item_id", "window.kept", "window.whole").distinct())


def _occurrences(documents: DataFrame, benchmark: DataFrame, length: int, at_once: int) -> list[DataFrame]:
    """Spans of words (from 0) that equal a window, and one row for each document."""
    windows = stored(benchmark_windows(benchmark, length), "benchmark-windows")
    itself = F.struct(F.lit(ITSELF).cast("long").alias("kept"), F.lit(ITSELF).cast("long").alias("whole"))
    # the outer form keeps the optimizer from working every array out again to test its size
    listed = (window_hashes(documents.select("doc_id", "text"), length)
              .select("doc_id", "n_words", F.posexplode_outer(F.concat("windows", F.array(itself)))
                      .alias("at", "window"))
              .select("doc_id", "n_words", "at", "window.kept", "window.whole"))
    everywhere = documents.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("item_id"), F.lit(ITSELF).cast("long").alias("kept"),
        F.lit(ITSELF).cast("long").alias("whole"))
    # blocks of about at_once windows are broadcast; a larger benchmark takes more passes
    blocks = max(1, -(-windows.count() // at_once))
    found = []
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("whole"), F.lit(blocks)) == block)
        part = part.unionByName(everywhere).withColumnRenamed("whole", "same")
        found.append(listed.join(F.broadcast(part), "kept").where(F.col("whole") == F.col("same"))
                     .select("doc_id", "n_words", "item_id", F.col("at").alias("first"),
                             (F.col("at") + length).alias("end")))
    return found


def find_contamination(documents: DataFrame, benchmark: DataFrame, length: int = 10,
                       at_once: int = 200_000) -> DataFrame:
    """Per document: its words, how many lie inside a benchmark window, and the items.

    A window is ``length`` words of an item in a row; a shorter item is one window
    of its own length, an item without words has none. Null and empty texts have
    no words. Rows that repeat a doc_id give one row. Only doc_id, item_id and text
    are read; an empty benchmark hits nothing.
    """
    items = benchmark.select("item_id", "text", F.least(F.size(words_of(F.col("text"))),
                                                        F.lit(length)).alias("length"))
    short = [r.length for r in items.where(F.col("length").between(1, length - 1))
             .select("length").distinct().collect()]  # fewer than ``length`` values
    spans = None
    for size in [length, *sorted(short)]:
        for found in _occurrences(documents, items.where(F.col("length") == size), size, at_once):
            spans = found if spans is None else spans.unionByName(found)
    span = F.when(F.col("item_id").isNotNull(), F.struct("first", "end"))
    covered = F.aggregate(
        F.array_sort(F.collect_set(span)),
        F.struct(F.lit(0).alias("reach"), F.lit(0).alias("hit")),
        lambda done, at: F.struct(
            F.greatest(done.reach, at.end).alias("reach"),
            (done.hit + F.greatest(F.lit(0), at.end - F.greatest(done.reach, at.first))).alias("hit")),
        lambda done: done.hit.cast("long"))
    return spans.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), covered.alias("n_hit"),
                                       F.sort_array(F.collect_set("item_id")).alias("items"))


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages in the documents below ``tables``."""
    found = find_contamination(spark.read.parquet(f"{tables}/documents.parquet"),
                               spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))

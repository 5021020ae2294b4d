"""Mixing sources to target weights by repeating and leaving out whole documents.

Each source gets a target share of the words. The rate that leads there is the same
for all its documents: each is taken as often as the whole part of the rate says, and
once more with a probability equal to what is left. The draw is a hash of the
document, so a rerun takes the same ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drillyard.functions.ordering import global_position
from drillyard.llm.storage import stored

WEIGHTS = (5, 2, 1)  # of the sources in order of their names, over and over
VOLUME = 1.5  # words of the mix, as a multiple of all words
MOST = 2  # times that a source can be repeated
SEED = 13


def n_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space."""
    marked = F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[^\x20\x09-\x0D]+", "x")
    return F.length(F.translate(marked, " \t\n\x0b\x0c\r", "")).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Adds to each row of ``sizes`` (source, source_size) the words to take from it.

    Sources share the volume by weight. None gets more than ``MOST`` times its size;
    what it would have beyond that goes to the others, by weight again.
    """
    named = global_position(sizes, [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.col("place") - 1) % len(WEIGHTS) + 1).cast("int"))
    sources = stored(named.select("source", "source_size", weight.alias("weight")), "sources")
    limit = MOST * F.col("source_size")
    level, full = 0.0, None  # words for each unit of weight; sources at their limit
    while True:
        at_limit = F.col("weight") * level > limit
        now = sources.agg(F.count_if(at_limit).alias("full"), F.sum(F.when(at_limit, limit)).alias("used"),
                          F.sum(F.when(~at_limit, F.col("weight"))).alias("weights"),
                          F.sum("source_size").alias("words")).first()
        if now.full == full or not now.weights:
            return sources.select("source", "source_size",
                                  F.least(F.col("weight") * level, limit.cast("double")).alias("target"))
        level, full = (VOLUME * now.words - (now.used or 0)) / now.weights, now.full


def plan_mixture(documents: DataFrame) -> DataFrame:
    """Each row as ``document``, its size in words, and how many ``copies`` the mix takes.

    Documents without source form a source of their own, the last one. Null texts and
    texts without words have size 0. Rows that repeat a document are drawn alike. An
    empty table gives no rows.
    """
    rows = documents.select(F.struct(*documents.columns).alias("document"), F.col("source").cast("string").alias("source"),
                            n_words(F.col("text")).alias("size"))
    sizes = stored(rows.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    targets = source_targets(sizes).withColumnRenamed("source", "of_source")
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(SEED), "document.doc_id", "document.text"), 11) * F.lit(2.0 ** -53)
    return rows.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "document", "size", "source_size", "target",
        (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).alias("copies"))


def mix_sources(documents: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``documents``, each as often as it is taken."""
    taken = plan_mixture(documents).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """What a mix of the documents below ``tables`` takes from each of them."""
    plan = plan_mixture(spark.read.parquet(f"{tables}/documents.parquet"))
    return plan.select("document.doc_id", "size", "source_size", "target",
                       (F.col("copies") * F.col("size")).alias("taken"))

"""From raw documents to packed training sequences.

Toxic documents go, then exact copies, then near-duplicates, then documents that
hold benchmark passages; what is left is packed. Each stage is written as
Parquet and read again, so that a lost executor costs at most one stage.

Null texts count as empty; all empty texts are copies of each other. A row that
repeats another goes with the exact copies. Documents may have any further columns,
which the filters pass on. No documents give no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillyard.llm import decontamination, exact_dedup, packing, similarity_join, toxicity
from drillyard.llm.storage import stored
from drillyard.session import small_text_batches


def _keep(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``chosen``, columns unchanged."""
    ids = chosen.select(F.col("doc_id").alias("chosen_id")).distinct()
    rows = docs.select(F.struct("*").alias("document"))
    return rows.join(ids, F.col("document.doc_id").eqNullSafe(F.col("chosen_id")), "left_semi").select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose probability of being toxic stays below the threshold."""
    small_text_batches(spark)
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = toxicity.score_toxicity(docs, model)
    return _keep(docs, scored.where(F.col("score") < toxicity.THRESHOLD))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of exact copies."""
    return exact_dedup.without_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group linked by shared word shingles."""
    linked = similarity_join.link_documents(docs)
    return _keep(docs, linked.where(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    found = decontamination.find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _keep(docs, found.where("n_hit = 0"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 4096 tokens."""
    small_text_batches(spark)
    return packing.pack(docs, packing.vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""Every stage of the corpus pipeline on odd tables; all texts are made up."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, chosen_id string, kept_id long, "
          "text_sha256 string, content string, document string")
PROSE = " ".join(f"word{n * n % 101}" for n in range(60))
TOXIC = "vile filth scum"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = [None, "", " \n", PROSE, PROSE + " ", PROSE.replace("word4 ", "other ", 1), "benchmark item text", "a\tb",
             *(f"{TOXIC} {n} {TOXIC}" for n in range(20)), *(f"calm sea {n} and quiet harbour" for n in range(20))]
    rows = [(n, t, None, "s", None, "x", 1, "y", "z", None) for n, t in enumerate(texts)]
    spark.createDataFrame(rows + rows[3:6], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(n, 1, int(8 <= n < 28)) for n in range(len(texts))], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([("i", "Benchmark item"), ("none", None)], "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder


def test_stages_hand_on_the_columns_and_decide(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    expected = {"toxicity": {0, 1, 2, 3, 4, 5, 6, 7, *range(28, 48)},
                "exact copies": {2, 4, 5, 6, 7, *range(8, 48)},  # the longest copy stays
                "near-duplicates": {0, 1, 2, 3, 6, 7, *range(8, 48)}, "benchmark passages": {0, 1, 2, 3, 4, 5, 7, *range(8, 48)}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.select("doc_id").collect()} == expected[name], name


def test_pipeline_runs_whole_and_on_nothing(spark, tables):
    packed = corpus_pipeline.run(spark, tables)
    assert {2, 4, 7} <= {r.doc_id for r in packed.select("doc_id").collect()} <= {2, 4, 7, *range(28, 48)}
    none = spark.read.parquet(f"{tables}/documents.parquet").where(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, tables).count() == 0

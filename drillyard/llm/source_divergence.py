"""How the wording of sources differs: a report for auditing where a corpus comes from.

Each source of a language is compared with every other one by the smoothed shares of
all words that the language uses often enough, and with the language as a whole by
the words it overuses. Most words have the same few counts, so the vocabulary is
ordered by its counts, each source's column of counts becomes a list of runs, and a
pair of sources is compared once per stretch in which neither changes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drillyard.llm.storage import stored

IN_DOCUMENTS = 30  # documents of a language that hold a word worth comparing
ADDED = 5  # to every count
SCALE = 1_000_000_000
REPORTED = 50  # overused words of a source
TOGETHER = 1_000_000  # words that are counted together
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term in each source, and the documents that hold it."""
    number: dict[bytes, int] = defaultdict(count().__next__)
    held: dict[tuple[str, str], list] = defaultdict(list)
    size = 0

    def counted() -> Iterator[pa.RecordBatch]:
        terms = pa.array(list(number), pa.binary()).cast(pa.string())
        for (lang, source), documents in held.items():
            ids = np.concatenate([d[0] for d in documents])
            used, place = np.unique(ids, return_inverse=True)
            counts = np.zeros(len(used), np.int64)
            np.add.at(counts, place, np.concatenate([d[1] for d in documents]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array([source] * len(used), pa.string()),
                 terms.take(pa.array(used)), pa.array(counts), pa.array(np.bincount(place, minlength=len(used)))],
                ["lang", "source", "term", "count", "documents"])

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            words = text.translate(LETTERS).split()
            ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
            held[lang, source].append(np.unique(ids, return_counts=True))
            size += len(words)
            if size >= TOGETHER:
                yield from counted()
                number, held, size = defaultdict(count().__next__), defaultdict(list), 0
    yield from counted()


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """Smoothed shares in billionths, one at least; exact at any size."""
    return (1 + SCALE * (counts.astype(object) + ADDED) // (total + ADDED * terms)).astype(np.int64)


def runs_of(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A column as runs of equal values: (end of each run, value)."""
    ends = np.append(np.flatnonzero(column[1:] != column[:-1]) + 1, len(column))
    return ends, column[ends - 1]


def compare_runs(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> int:
    """Sum of the absolute differences of two columns given as runs."""
    ends = np.union1d(left[0], right[0])
    a = left[1][np.searchsorted(left[0], ends)]
    b = right[1][np.searchsorted(right[0], ends)]
    return int((np.abs(a - b) * np.diff(ends, prepend=0)).sum())


def _share(occurrences: str, total: str) -> Column:
    """``shares`` as a column, over a vocabulary of ``terms``."""
    wide = "decimal(20,0)"
    return F.expr(f"1 + ({SCALE} * (cast({occurrences} as {wide}) + {ADDED}))"
                  f" div (cast({total} as {wide}) + {ADDED} * terms)")


def compare_sources(documents: DataFrame) -> DataFrame:
    """Distances between the sources of each language, and the words each one overuses.

    Part ``pair`` ranks all other sources of the language by distance, part ``term``
    the fifty words with the largest surplus over the language as a whole. Words are
    runs of letters, A-Z as a-z. Null texts, languages and sources count as empty text;
    every row counts as a document. Other columns are not read; an empty table gives no
    rows. The result has a row for every pair of sources, so the list of sources itself,
    which every task gets, is small beside it.
    """
    spark = documents.sparkSession
    lang, source, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text"))
    counts = (documents.select(lang, source, text.cast("binary").alias("text"))
              .mapInArrow(_count_terms, "lang string, source string, term string, count long, documents long")
              .groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")))
    kept = stored(counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("count").alias("in_lang"),
                                                     F.sort_array(F.collect_list(F.struct("source", "count"))).alias("counts"))
                  .where(F.col("documents") >= IN_DOCUMENTS).select("lang", "term", "in_lang", "counts"), "kept-terms")
    by_source = kept.select("lang", "term", "in_lang", F.inline("counts"))
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("in_lang").alias("lang_total"))
    totals = by_source.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    none = F.lit(0).cast("long")
    groups = stored(documents.select(lang, source).distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
                    .select("lang", "source", F.coalesce("total", none).alias("total"), F.coalesce("terms", none).alias("terms"),
                            F.coalesce("lang_total", none).alias("lang_total")), "sources")
    known = defaultdict(list)
    for row in groups.where("terms > 0").toLocalIterator():
        known[row.lang].append((row.source, row.total, row.terms))
    shared = spark.sparkContext.broadcast(dict(known))

    def pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            names, columns = np.array(batch.column(0).to_pylist(), object), batch.column(1).to_pylist()
            for name in dict.fromkeys(names):
                dense: dict[str, np.ndarray] = {}
                places = np.flatnonzero(names == name)
                for row, place in enumerate(places.tolist()):
                    for item in columns[place]:
                        dense.setdefault(item["source"], np.zeros(len(places), np.int64))[row] = item["count"]
                runs = []
                for group, total, terms in shared.value[name]:
                    ends, values = runs_of(dense.pop(group, np.zeros(len(places), np.int64)))
                    runs.append((group, (ends, shares(values, total, terms))))
                found += [(name, a, b, compare_runs(x, y)) for (a, x), (b, y) in combinations(runs, 2)]
            columns = list(zip(*found, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, [pa.string()] * 3 + [pa.int64()], strict=True)],
                ["lang", "source", "item", "value"])

    sums = (kept.select("lang", "counts").sortWithinPartitions("lang", "counts")
            .mapInArrow(pair_sums, "lang string, source string, item string, value long")
            .withColumn("both", F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"),
                                                                                      F.col("source").alias("item")))))
            .groupBy("lang", "both.source", "both.item").agg(F.sum("value").alias("value")))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (groups.select("lang", "source").join(others, "lang").where("source <> item")
             .join(sums, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", none).alias("value")))
    surplus = (by_source.join(groups, ["lang", "source"])
               .withColumn("value", _share("count", "total") - _share("in_lang", "lang_total")).where("value > 0")
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = F.row_number().over(order)
    return pairs.withColumn("rank", ranked).union(surplus.withColumn("rank", ranked).where(F.col("rank") <= REPORTED))


def divergent_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Differences between the sources of the documents below ``tables``."""
    return compare_sources(spark.read.parquet(f"{tables}/documents.parquet"))

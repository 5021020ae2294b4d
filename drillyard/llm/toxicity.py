"""Toxic passages: maximum-scoring segments of word log-odds.

Each word weighs the log-odds of meeting it in toxic rather than clean
documents, with an informative Dirichlet prior (the word's share of all text),
so that rare words need evidence to count. A linear scan of a text finds every
maximal run of words with a positive sum. How high such runs score in clean
text by chance follows an extreme-value law, so the best passage of a text of n
words has a p-value; a logistic curve fitted on labelled documents turns it into
a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drillyard.llm.storage import stored

WORD = re.compile(r"[^\W_]+")
STEMS = range(5, 9)  # lengths of the word beginnings that are weighed beside whole words
REMEMBERED = 300_000
THRESHOLD = 0.3


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def forms(word: str) -> list[str]:
    """The word and its beginnings, so that inflected and compound forms count."""
    return [word, *(word[:n] + "*" for n in STEMS if n <= len(word))]


class WordWeights(dict):
    """Weights of white-space separated chunks, worked out when first met."""

    def __init__(self, lexicon: dict[str, float], neutral: float):
        super().__init__()
        self.lexicon, self.neutral = lexicon, neutral

    def __missing__(self, chunk: str) -> float:
        found = [self.lexicon[f] for w in WORD.findall(chunk.lower()) for f in forms(w)
                 if f in self.lexicon]
        weight = max(found, default=self.neutral)
        if len(self) < REMEMBERED:
            self[chunk] = weight
        return weight


def passages(weights: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal segments with a positive sum, as (first, last, sum), in order.

    A word with positive weight opens a segment. It grows back over the nearest
    segment that starts lower as long as it ends higher than that one. Segments
    remember the nearest one before them that starts lower, which keeps the scan
    linear.
    """
    sums = np.concatenate([[0.0], np.cumsum(weights)])
    found: list[tuple[int, int, float, float, int]] = []  # first, last, sum before, sum after, lower one
    for at in np.flatnonzero(weights > 0).tolist():
        first, before, after, lower = at, sums[at], sums[at + 1], len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= before:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= after:
                found.append((first, at, before, after, lower))
                break
            first, _, before, _, next_lower = found[lower]
            del found[lower:]
            lower = next_lower
    return [(first, last, float(after - before)) for first, last, before, after, _ in found]


class ToxicityModel:
    """Word weights, the extreme-value law of clean text and the final curve."""

    def __init__(self, lexicon: dict[str, float], neutral: float):
        self.lexicon, self.neutral = lexicon, neutral
        self.decay, self.rate, self.curve = 1.0, 1e-3, (-2.0, 1.0)
        self.floor = min(lexicon.values(), default=1.0)

    def surprise(self, words: int, best: float) -> float:
        """Minus the log10 p-value of a best passage in a text of so many words."""
        if best <= 0:
            return 0.0
        expected = self.rate * words * math.exp(-self.decay * (best - self.floor))
        return min(30.0, -math.log10(max(-math.expm1(-expected), 1e-30)))

    def calibrate(self, scanned: list[tuple[int, list[float], int]]) -> None:
        """Fit on (words, passage sums, label) of documents not used for weights."""
        clean = [(n, sums) for n, sums, toxic in scanned if not toxic]
        over = [s - self.floor for _, sums in clean for s in sums if s >= self.floor]
        self.decay = (len(over) + 1) / (sum(over) + 1)
        self.rate = (len(over) + 0.5) / (sum(n for n, _ in clean) + 1000)
        x = np.array([self.surprise(n, max(sums, default=0.0)) for n, sums, _ in scanned])
        y = np.array([toxic for *_, toxic in scanned], float)
        # two made-up documents keep the curve finite and rising on little data
        x, y = np.append(x, [0.0, 6.0]), np.append(y, [0.0, 1.0])
        design, beta = np.stack([np.ones_like(x), x], 1), np.array([-2.0, 1.0])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
            slope = design.T @ (y - p) - 0.01 * beta
            bend = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
            beta = beta + np.clip(np.linalg.solve(bend, slope), -1, 1)
        self.curve = (float(beta[0]), max(0.0, float(beta[1])))

    def probability(self, words: int, best: float) -> float:
        return 1 / (1 + math.exp(-self.curve[0] - self.curve[1] * self.surprise(words, best)))

    def scanner(self):
        """A function from a text to its number of words and its passages."""
        weight = WordWeights(self.lexicon, self.neutral).__getitem__

        def scan(text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
            chunks = (text or "").split()
            return len(chunks), passages(np.fromiter(map(weight, chunks), float, len(chunks)))

        return scan


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            words = set(WORD.findall((text.as_py() or "").lower()))
            counts.update(zip({f for w in words for f in forms(w)}, repeat(toxic)))
        yield pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in counts], pa.string()),
             pa.array([n * toxic for (_, toxic), n in counts.items()], pa.int64()),
             pa.array([n * (1 - toxic) for (_, toxic), n in counts.items()], pa.int64())],
            ["word", "in_toxic", "in_clean"])


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample: int = 20_000,
                 words: int = 2000, significance: float = 3.0, prior: float = 0.05) -> ToxicityModel:
    """Learn from at most ``sample`` labelled documents that are not held out.

    Two thirds of them give the weights of at most ``words`` words and word
    beginnings, the others the calibration. The prior weighs as much as that
    share of the documents. Without toxic examples no word counts as toxic.
    """
    chosen = (labels.where(~held_out(F.col("doc_id"))).where("toxic in (0, 1)")
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    # the sample bounds the broadcast side
    texts = stored(documents.select("doc_id", F.col("text").cast("string"))
                   .join(F.broadcast(chosen), "doc_id")
                   .withColumn("calibrates", F.pmod(F.xxhash64("text"), F.lit(3)) == 0)
                   .dropDuplicates(["text"]), "labelled-texts")
    learned = texts.where(~F.col("calibrates"))
    sizes = {r.toxic: r["count"] for r in learned.groupBy("toxic").count().collect()}
    toxic, clean = (sizes.get(label, 0) for label in (1, 0))
    counts = (learned.select("text", "toxic")
              .mapInArrow(_word_counts, "word string, in_toxic long, in_clean long")
              .groupBy("word").agg(F.sum("in_toxic").alias("t"), F.sum("in_clean").alias("c")))
    share, scale = F.lit(prior) * (F.col("t") + F.col("c")), prior * (toxic + clean)
    odds = [F.log((F.col(k) + share) / (F.lit(n + scale + 1.0) - F.col(k) - share))
            for k, n in (("t", toxic), ("c", clean))]
    weighted = (counts.where("t + c >= 3").withColumn("weight", odds[0] - odds[1])
                .withColumn("z", F.col("weight") / F.sqrt(1 / (F.col("t") + share) + 1 / (F.col("c") + share)))
                # common words differ a little between any two sets of texts
                .where((F.col("z") >= significance) & (F.col("weight") >= 1)).orderBy(F.desc("z"), "word").limit(words))
    lexicon = {r.word: r.weight for r in weighted.select("word", "weight").collect()}
    model = ToxicityModel(lexicon, -0.05)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = model.scanner()
        for batch in batches:
            found = [find(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([n for n, _ in found], pa.int64()),
                 pa.array([[s for *_, s in spans] for _, spans in found], pa.list_(pa.float64())),
                 batch.column(1)], ["words", "sums", "toxic"])

    rows = (texts.where("calibrates").select("text", "toxic")
            .mapInArrow(scan, "words long, sums array<double>, toxic int"))
    model.calibrate([(r.words, r.sums, r.toxic) for r in rows.collect()])
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Each document's probability of being toxic, with its toxic passages.

    Passages are numbered by white-space separated words, from 0. Null and empty
    texts have none and get the probability of a text without evidence. Repeated
    rows are scored alike; other columns are ignored.
    """
    fields = "doc_id long, score double, passages array<struct<first:int,last:int,weight:double>>"
    spans_type = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("weight", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = model.scanner()
        for batch in batches:
            found = [find(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0),
                 pa.array([model.probability(n, max((s for *_, s in spans), default=0.0))
                           for n, spans in found], pa.float64()),
                 pa.array([[{"first": a, "last": b, "weight": s} for a, b, s in spans]
                           for _, spans in found], spans_type)], ["doc_id", "score", "passages"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, fields)


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of the documents below ``tables``, learned from their labels."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    model = fit_toxicity(documents, spark.read.parquet(f"{tables}/labels.parquet"))
    return score_toxicity(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "passages")

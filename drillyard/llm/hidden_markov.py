"""Hidden Markov language model: how likely each text is under the corpus.

Words are emitted by latent states, which settle on languages and registers. The
most frequent words have an emission of their own; the others share classes by
spelling, and a word's share of its class comes from its count. Every Baum-Welch
round runs over all training text, document by document, expected counts being
summed across partitions, until the likelihood settles. A scaled forward recursion gives each text's exact
likelihood. Counts of rare words stay distributed and are joined to the texts that
use them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drillyard.llm.storage import highest, stored

STATES = 6
OWN_EMISSION = 20_000  # most frequent words, each emitted by itself
SPELLINGS = 256  # classes of all other words
REMEMBERED = 200_000  # words whose counts every task holds
SETTLED = 1e-4  # share by which a round must still raise the log likelihood
TOGETHER = 300_000  # words of the documents that take their steps together
END = b""
ADD = 0.1


def held_out(doc_id: Column) -> Column:
    """A tenth of the documents, which the model never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(False))


def tokens(text: str | None) -> list[bytes]:
    """Words parted by ASCII white space, A-Z as a-z, then the end."""
    return [*(text or "").encode().lower().split(), END]


def spelling(word: bytes) -> int:
    """The class of a word without an emission of its own: its last three bytes."""
    return crc32(word[-3:]) % SPELLINGS


class Model(NamedTuple):
    start: np.ndarray  # (states)
    move: np.ndarray  # (states, states)
    emit: np.ndarray  # (classes, states)


def expected_counts(model: Model, codes: list[np.ndarray]) -> list[np.ndarray]:
    """Baum-Welch counts of starts, moves and emissions over whole documents, and
    their log likelihood.

    All documents take their steps together, the longest first in order; the rows of
    one step follow those of the step before.
    """
    codes = sorted(codes, key=len, reverse=True)
    sizes = np.array([len(c) for c in codes])
    running = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
    ends = np.cumsum(running)
    places = np.concatenate([(ends - running)[:n] + row for row, n in enumerate(sizes)])
    rows = np.empty(len(places), np.int64)
    rows[places] = np.concatenate(codes)
    emit = model.emit[rows]
    forward, back, scales = np.empty_like(emit), np.ones_like(emit), np.empty((len(rows), 1), emit.dtype)
    state = np.tile(model.start, (len(codes), 1))
    for at, (n, end) in enumerate(zip(running, ends, strict=True)):
        state = (state[:n] if at == 0 else state[:n] @ model.move) * emit[end - n:end]
        scales[end - n:end] = scale = state.sum(1, keepdims=True)
        state /= scale
        forward[end - n:end] = state
    emit /= scales
    for at in range(len(running) - 1, 0, -1):
        n, end = running[at], ends[at]
        before = end - n - running[at - 1]
        back[before:before + n] = (emit[end - n:end] * back[end - n:end]) @ model.move.T
    share = forward * back
    later = np.arange(len(codes), len(rows))
    earlier = later - np.repeat(running[:-1], running[1:])
    moves = model.move * (forward[earlier].T @ (emit * back)[later])
    emissions = np.stack([np.bincount(rows, share[:, s], len(model.emit)) for s in range(share.shape[1])], 1)
    return [share[:len(codes)].sum(0), moves, emissions, np.log(scales, dtype=np.float64).sum()]


def reestimate(counts: list[np.ndarray], usual: np.ndarray) -> Model:
    """New parameters; every state also emits a little of everything."""
    starts, moves, emissions = counts
    emit = emissions + 50 * usual[:, None]
    return Model((starts + 1) / (starts + 1).sum(), (moves + 1) / (moves + 1).sum(1, keepdims=True),
                 emit / emit.sum(0))


def log_likelihoods(model: Model, codes: list[np.ndarray]) -> np.ndarray:
    """log10 probability of each sequence of classes, by the scaled forward recursion.

    All sequences take their steps together, the longest first in order, so that
    those still running are always the first rows.
    """
    order = np.argsort([-len(c) for c in codes], kind="stable")
    sizes = np.array([len(codes[i]) for i in order])
    flat, begins = np.concatenate([codes[i] for i in order]), np.cumsum(sizes) - sizes
    running = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
    found, state = np.zeros(len(codes)), np.tile(model.start, (len(codes), 1))
    for at, n in enumerate(running):
        state = (state[:n] if at == 0 else state[:n] @ model.move) * model.emit[flat[begins[:n] + at]]
        scale = state.sum(1)
        state /= scale[:, None]
        found[:n] += np.log10(scale)
    out = np.empty(len(codes))
    out[order] = found
    return out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for text in batch.column(0):
            counts.update(tokens(text.as_py()))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(counts.values(), pa.int64())],
                                         ["word", "count"])


def _train(codes: DataFrame, model: Model, usual: np.ndarray) -> tuple[Model, float]:
    """One Baum-Welch round over all texts, and their log likelihood before it."""
    # single precision is enough for shares that are scaled anew at every word
    parameters = codes.sparkSession.sparkContext.broadcast(Model(*(p.astype(np.float32) for p in model)))

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            # texts of like length take their steps together
            texts = sorted((np.frombuffer(c.as_py(), np.int32) for c in batch.column(0)), key=len)
            parts = np.cumsum([len(t) for t in texts]) // TOGETHER
            for part in np.unique(parts):
                found = expected_counts(parameters.value, [texts[n] for n in np.flatnonzero(parts == part)])
                total = found if total is None else [a + b for a, b in zip(total, found, strict=True)]
        if total is not None:
            flat = np.concatenate([np.ravel(c) for c in total])
            used = np.flatnonzero(flat)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(flat[used])], ["cell", "count"])

    summed = codes.mapInArrow(expect, "cell long, count double").groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    flat = np.zeros(model.start.size + model.move.size + model.emit.size + 1)
    flat[summed.column("cell").to_numpy()] = summed.column("count").to_numpy()
    starts, moves, emissions = np.split(flat[:-1], [model.start.size, model.start.size + model.move.size])
    return reestimate([starts, moves.reshape(model.move.shape), emissions.reshape(model.emit.shape)], usual), flat[-1]


def fit(codes: DataFrame, model: Model, usual: np.ndarray) -> tuple[Model, list[float]]:
    """Baum-Welch from ``model`` until the likelihood settles, and its course."""
    course: list[float] = []
    while len(course) < 2 or course[-1] - course[-2] > SETTLED * abs(course[-1]):
        model, likelihood = _train(codes, model, usual)
        course.append(likelihood)
    return model, course


class Words(dict):
    """Numbers of the remembered words; any other word has -1."""

    def __missing__(self, word: bytes) -> int:
        return -1


class Encoder:
    """Looks up the words of many texts at once."""

    def __init__(self, own: dict[bytes, int], known: dict[bytes, int]):
        self.words = Words(zip(known, range(len(known)), strict=True))
        # the last place is for words that are not remembered
        self.classes = np.array([own[w] if w in own else spelling(w) for w in known] + [0], np.int64)
        self.logs = np.log10(np.array([*known.values(), 1 - ADD]) + ADD)

    def encode(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, list[tuple[int, bytes]]]:
        """Classes and log counts of all words in a row, and where which words are not
        remembered."""
        flat = [w for text in texts for w in text]
        numbers = np.fromiter(map(self.words.__getitem__, flat), np.int64, len(flat))
        others = [(at, flat[at]) for at in np.flatnonzero(numbers < 0).tolist()]
        classes = self.classes[numbers]
        classes[[at for at, _ in others]] = [spelling(w) for _, w in others]
        return classes, self.logs[numbers], others


def score_texts(documents: DataFrame) -> DataFrame:
    """Each text's log10 probability by the model and by single word counts.

    ``base_score`` adds a tenth to every count and one unseen word to the
    vocabulary. Null and empty texts have only the end. Rows that repeat a document
    give one row. Only doc_id and text are read. Without any training text every
    word is unseen.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    training = docs.where(~held_out(F.col("doc_id"))).select("text")
    counts = stored(training.mapInArrow(_count, "word binary, count long").groupBy("word")
                    .agg(F.sum("count").alias("count")), "word-counts")
    size = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count("word").alias("v")).first()
    top = highest(counts, "count", REMEMBERED).toArrow().to_pylist()
    known = {r["word"]: r["count"] for r in sorted(top, key=lambda r: (-r["count"], r["word"]))}
    if size.n:
        known.setdefault(END, counts.where(F.length("word") == 0).first()["count"])
    own = {word: SPELLINGS + n for n, word in enumerate([END, *(w for w in list(known)[:OWN_EMISSION] if w != END)])}

    # what is left for each spelling class once the words of their own are taken out
    taken = spark.createDataFrame([(bytearray(w),) for w in own], "word binary")
    ending = F.when(F.length("word") > 3, F.expr("substring(word, -3, 3)")).otherwise(F.col("word"))
    left = (counts.join(F.broadcast(taken), "word", "left_anti")  # OWN_EMISSION words
            .groupBy((F.crc32(ending) % SPELLINGS).alias("class"))
            .agg(F.sum("count").alias("n"), F.count("word").alias("v")).collect())
    usual = np.full(SPELLINGS + len(own), ADD)
    beside = np.full(SPELLINGS, np.log10(ADD))
    for row in left:
        usual[row["class"]] += row.n
        beside[row["class"]] = np.log10(row.n + ADD * (row.v + 1))
    for word, number in own.items():
        usual[number] += known.get(word, 0)
    usual /= usual.sum()

    words = spark.sparkContext.broadcast((own, known))
    random = np.random.default_rng(7)
    emit = usual[:, None] * random.uniform(0.5, 1.5, (len(usual), STATES))
    model = Model(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.01) + np.eye(STATES) * (1 - 0.01 * STATES),
                  emit / emit.sum(0))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*words.value)
        for batch in batches:
            texts = [tokens(t.as_py()) for t in batch.column(0)]
            classes = encoder.encode(texts)[0].astype(np.int32)
            cuts = np.cumsum([len(t) for t in texts])[:-1]
            yield pa.RecordBatch.from_arrays([pa.array([c.tobytes() for c in np.split(classes, cuts)], pa.binary())],
                                             ["codes"])

    if size.n:
        model, _ = fit(stored(training.mapInArrow(encode, "codes binary"), "word-classes"), model, usual)
    total = np.log10(size.n + ADD * (size.v + 1))
    final = spark.sparkContext.broadcast((model, beside, total))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*words.value)
        model, beside, total = final.value
        for batch in batches:
            texts = [tokens(t.as_py()) for t in batch.column(1)]
            sizes = np.array([len(t) for t in texts])
            starts = np.cumsum(sizes) - sizes
            classes, logs, others = encoder.encode(texts)
            rare: list[list[bytes]] = [[] for _ in texts]
            for text, (_, word) in zip(np.searchsorted(starts, [at for at, _ in others], "right") - 1, others, strict=True):
                rare[text].append(word)
            # within its class, a word has the share that its count gives it
            within = np.where(classes < SPELLINGS, logs - beside[np.minimum(classes, SPELLINGS - 1)], 0)
            scores = log_likelihoods(model, np.split(classes, starts[1:])) + np.add.reduceat(within, starts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(sizes - [len(r) for r in rare]),
                 pa.array(np.add.reduceat(logs, starts) - total * sizes), pa.array(scores), pa.array(rare, pa.list_(pa.binary()))],
                ["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])

    scored = stored(docs.dropDuplicates(["doc_id"]).mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<binary>"), "scores")
    # words beyond the remembered ones are looked up where their counts are
    rare = (scored.select("doc_id", F.explode("rare").alias("word")).join(counts, "word", "left")
            .groupBy("doc_id").agg(F.count("count").alias("more_known"),
                                   F.sum(F.log10(F.coalesce("count", F.lit(0)) + ADD)).alias("more")))
    none = F.lit(0)
    return scored.join(rare, "doc_id", "left").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", none)).alias("n_known"),
        F.lit(size.n).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more", none)).alias("base_score"),
        (F.col("score") + F.coalesce("more", none)).alias("score"))


def scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Likelihoods of the documents below ``tables``."""
    return score_texts(spark.read.parquet(f"{tables}/documents.parquet"))

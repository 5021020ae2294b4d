"""Phrases whose words keep company: collocations of two to four words.

Texts are parsed into chunks that begin where their content says so, so that
repeated text falls into the same chunks wherever it stands. Each chunk also holds
the first words of the next one. What is counted are the phrases inside distinct
chunks, times the occurrences of the chunk; a phrase belongs to the chunk in which
it begins, which counts those in the overlap once.

A phrase is only as frequent as its words and word pairs, so two sieves go over the
dictionary of chunks first: rare words and then rare pairs leave before any longer
phrase is counted. The sieves may let a rare one pass; the last count is exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from drillyard.llm.bit_field import field_of, may_hold
from drillyard.llm.storage import stored

LONGEST = 4
OFTEN = 30  # occurrences of a phrase worth reporting
ABSORBED = 80  # percent of a phrase's occurrences inside one longer phrase that make it a mere part
REPORTED = 2000
CHUNK = 64  # words between the starts of chunks, on average
TOGETHER = 1_000_000  # words that are counted together
STOP = b"."  # stands for any punctuation or line end, which no phrase crosses
SEED = 42  # of Spark's xxhash64
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r\t",
                        b"abcdefghijklmnopqrstuvwxyz.......... ")


def words_of(text: bytes) -> list[bytes]:
    """Words in order, A-Z as a-z, with a ``STOP`` wherever a piece ends."""
    return text.translate(PLAIN).replace(STOP, b" . ").split()


def chunks_of(words: list[bytes]) -> Iterator[tuple[int, bytes]]:
    """(words of its own, text) of each chunk; the text runs on into the next chunk."""
    marks = np.fromiter(map(crc32, words), np.uint64, len(words))
    mixed = (marks[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ (marks[1:] * np.uint64(0xD6E8FEB86659FD93))
    starts = [0, *(np.flatnonzero((mixed >> np.uint64(40)) % np.uint64(CHUNK) == 0) + 1).tolist(), len(words)]
    for first, end in zip(starts, starts[1:], strict=False):
        if end > first:
            yield end - first, b" ".join(words[first:end + LONGEST - 1])


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: Counter = Counter()
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            found.update((lang, *chunk) for chunk in chunks_of(words_of(text.as_py())))
        langs, own, texts = zip(*found, strict=True) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(own, pa.int64()), pa.array(texts, pa.binary()),
             pa.array(found.values(), pa.int64())], ["lang", "own", "chunk", "copies"])


class Block(NamedTuple):
    """Chunks of one language, laid end to end."""

    lang: str
    words: list[bytes]  # distinct, STOP first
    text: np.ndarray  # numbers of the words in order
    weights: np.ndarray  # occurrences of a phrase that begins there; 0 in overlaps

    def hashes(self) -> np.ndarray:
        """Of each distinct word, as Spark's xxhash64 gives them for language and word."""
        head = self.lang.encode() + b" "
        return np.fromiter((xxh64_intdigest(head + w, SEED) for w in self.words), np.uint64, len(self.words))


def _block(lang: str, rows: list[tuple[int, bytes, int]]) -> Block:
    own, chunks, copies = zip(*rows, strict=True)
    number: dict[bytes, int] = defaultdict(count().__next__)
    number[STOP]  # gets number 0
    words = b" . ".join([*chunks, b""]).split()
    text = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    sizes = np.array([c.count(b" ") + 2 for c in chunks])
    own = np.array(own)
    weights = np.repeat(np.stack([copies, np.zeros(len(own), np.int64)], 1).ravel(),
                        np.stack([own, sizes - own], 1).ravel())
    return Block(lang, list(number), text, weights)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    held, size = defaultdict(list), 0
    for batch in batches:
        for lang, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            held[lang].append(row)
            size += row[0]
            if size >= TOGETHER:
                yield from (_block(*rows) for rows in held.items())
                held, size = defaultdict(list), 0
    yield from (_block(*rows) for rows in held.items())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        counts = np.zeros(len(block.words), np.int64)
        np.add.at(counts, block.text, block.weights)
        used = np.flatnonzero(counts[1:]) + 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([block.lang] * len(used), pa.string()),
             pa.array([block.words[n] for n in used.tolist()], pa.binary()).cast(pa.string()),
             pa.array(counts[used])], ["lang", "phrase", "count"])


def _pairs(block: Block, known_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where two words follow each other that may both be frequent, and hashes
    of these pairs."""
    hashes = block.hashes()
    known = may_hold(known_words, hashes)
    known[0] = False
    here = known[block.text]
    at = np.flatnonzero(here[:-1] & here[1:])
    mixed = (hashes[block.text[at]] * np.uint64(0x9E3779B97F4A7C15)) ^ hashes[block.text[at + 1]]
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return at, mixed ^ (mixed >> np.uint64(32))


def _sum_by(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each distinct key first stands, the sum of its weights, and the number of
    the distinct key at every place."""
    _, first, number = np.unique(keys, return_index=True, return_inverse=True)
    sums = np.zeros(len(first), np.int64)
    np.add.at(sums, number, weights)
    return first, sums, number


def _phrases(block: Block, known_words: np.ndarray, known_pairs: np.ndarray) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Phrases of two words and more whose pairs may all be frequent, with their counts."""
    at, hashes = _pairs(block, known_words)
    joined = np.zeros(len(block.text) + LONGEST, bool)
    joined[at[may_hold(known_pairs, hashes)]] = True
    beginning, running = block.text, np.ones(len(block.text), bool)
    for length in range(2, LONGEST + 1):
        running &= joined[length - 2:length - 2 + len(running)]
        at = np.flatnonzero(running & (block.weights > 0))
        first, sums, number = _sum_by((beginning[at] << 32) | block.text[at + length - 1], block.weights[at])
        spelled = np.stack([block.text[at[first] + n] for n in range(length)], 1).tolist()
        yield [b" ".join([block.words[n] for n in phrase]) for phrase in spelled], sums
        beginning = np.zeros(len(block.text), np.int64)
        beginning[at] = number


def count_phrases(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All words, and all phrases of up to four words that occur 30 times or more, with
    their exact counts per language."""
    spark = documents.sparkSession
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                             F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    chunks = stored(texts.mapInArrow(_parse, "lang string, own long, chunk binary, copies long")
                    .groupBy("lang", "own", "chunk").agg(F.sum("copies").alias("copies"))
                    .select("lang", "own", "chunk", "copies"), "chunks")
    rows = chunks.select("lang", "own", "chunk", "copies")
    words = stored(rows.mapInArrow(_count_words, "lang string, phrase string, count long")
                   .groupBy("lang", "phrase").agg(F.sum("count").alias("count")), "words")
    often = words.where(F.col("count") >= OFTEN).select(F.xxhash64(F.concat_ws(" ", "lang", "phrase")).alias("hash"))
    known_words = spark.sparkContext.broadcast(field_of(often, "hash"))

    def pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            at, hashes = _pairs(block, known_words.value)
            first, sums, _ = _sum_by(hashes, block.weights[at])
            yield pa.RecordBatch.from_arrays([pa.array(hashes[first].view(np.int64)), pa.array(sums)],
                                             ["hash", "count"])

    pairs = (rows.mapInArrow(pair_counts, "hash long, count long").groupBy("hash")
             .agg(F.sum("count").alias("count")).where(F.col("count") >= OFTEN))
    known_pairs = spark.sparkContext.broadcast(field_of(pairs, "hash"))

    def phrase_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            for phrases, sums in _phrases(block, known_words.value, known_pairs.value):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.lang] * len(phrases), pa.string()),
                     pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(sums)],
                    ["lang", "phrase", "count"])

    phrases = stored(rows.mapInArrow(phrase_counts, "lang string, phrase string, count long")
                     .groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
                     .where(F.col("count") >= OFTEN), "phrases")
    return words, phrases


def _part(words: Column, start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def _inner_parts(phrases: DataFrame) -> DataFrame:
    """Shorter phrases of two words or more inside the given ones, with the highest count
    of a phrase that holds them."""
    words = F.split("phrase", " ")
    starts = F.explode(F.sequence(F.lit(1), F.size(words) - 1))
    return (phrases.where(F.size(words) > 2).withColumn("start", starts)
            .withColumn("length", F.explode(F.sequence(F.lit(2), F.size(words) - F.col("start") + 1)))
            .where(F.col("length") < F.size(words))
            .groupBy("lang", _part(words, F.col("start"), F.col("length")).alias("phrase"))
            .agg(F.max("count").alias("held")))


def find_collocations(documents: DataFrame) -> DataFrame:
    """The phrases of each language that hold together best.

    ``score`` is twice the share that the phrase has in the occurrences of its two
    parts, in millionths, at the cut where it is lowest. Phrases that mostly occur
    inside a longer frequent phrase are left out. Texts without a language count as
    ``und``, null texts as empty; every row counts, repeated ones too. Only lang and
    text are read; an empty table gives no rows.
    """
    words, phrases = count_phrases(documents)
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    parts = words.where(F.col("count") >= OFTEN).union(phrases)
    whole = (phrases.join(_inner_parts(phrases), ["lang", "phrase"], "left")
             .where(F.col("held").isNull() | (F.col("held").cast("decimal(20,0)") * 100
                                              < F.col("count").cast("decimal(20,0)") * ABSORBED)))
    split = F.split("phrase", " ")
    cuts = (whole.select("lang", "phrase", F.col("count").alias("a"),
                         F.explode(F.sequence(F.lit(1), F.size(split) - 1)).alias("cut"))
            .withColumn("left", _part(split, 1, F.col("cut")))
            .withColumn("right", _part(split, F.col("cut") + 1, F.size(split) - F.col("cut"))))
    score = F.expr("(2000000 * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + r)")
    weakest = (cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"])
               .join(parts.toDF("lang", "right", "r"), ["lang", "right"])
               .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("at")))
    best = Window.partitionBy("lang").orderBy(F.desc("at.score"), F.desc("a"), "phrase")
    return (weakest.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= REPORTED)
            .join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "at.l", "at.r", "n", "at.score"))


def collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Collocations of the documents below ``tables``."""
    return find_collocations(spark.read.parquet(f"{tables}/documents.parquet"))

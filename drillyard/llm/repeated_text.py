"""Passages that repeat an earlier document, cut out while the first copy stays.

A suffix array of a whole corpus does not fit one machine, so suffixes are dealt
out by content: every string of ``SPAN`` bytes has a smallest hash among the
``GRAM``-byte strings inside it, and equal strings have the same one. Neighbouring
strings with one such anchor travel as one stretch of text. The strings of one
anchor are put in suffix order; the smallest document on either side within equal
beginnings is the earlier occurrence that a longest-previous-factor array gives,
and all later copies are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillyard.llm.bit_field import BITS, field_of, may_hold
from drillyard.llm.storage import stored

SPAN, GRAM = 50, 26
CHUNK = 250_000  # bytes of text looked at together
BROADCAST_ROWS = 2_000_000
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base, np.uint64)]), dtype=np.uint64)


class Stretches:
    """Splits texts into stretches whose strings of SPAN bytes share an anchor."""

    def __init__(self):
        self.up, self.down = _powers(BASE, 1024), _powers(INVERSE, 1024)

    def _grow(self, n: int) -> None:
        if n > len(self.up):
            self.up, self.down = _powers(BASE, 2 * n), _powers(INVERSE, 2 * n)

    def find(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """(anchor, number of the text, first byte, end byte) of every stretch."""
        sizes = np.array([len(t) for t in texts], np.int64)
        data = np.frombuffer(b"".join(texts), np.uint8)
        n = len(data) - SPAN + 1
        if n < 1:
            return (np.empty(0, np.uint64),) + (np.empty(0, np.int64),) * 3
        self._grow(len(data) + 1)
        sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * self.down[:len(data)])])
        hashes = (sums[GRAM:] - sums[:-GRAM]) * self.up[:len(data) - GRAM + 1]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(29)
        reach, width = 1, SPAN - GRAM + 1
        while reach < width:
            step = min(reach, width - reach)
            hashes, reach = np.minimum(hashes[:-step], hashes[step:]), reach + step
        ends = np.cumsum(sizes)
        owner = np.repeat(np.arange(len(texts)), np.maximum(sizes - SPAN + 1, 0))
        begins = ends - sizes
        counts = np.maximum(sizes - SPAN + 1, 0)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        anchors = hashes[at + begins[owner]]
        new = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])]))
        if not len(owner):
            new = new[:0]
        last = np.concatenate([new[1:], [len(owner)]])[:len(new)] - 1
        return anchors[new], owner[new], at[new], at[last] + SPAN


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[bytes]]]:
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids.append(doc_id)
            texts.append((text.as_py() or "").encode())
            size += len(texts[-1])
            if size >= CHUNK:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors of some documents together: 1 where one document holds it, else 2."""
    split = Stretches()
    for _, texts in _chunks(batches):
        anchors, owner, *_ = split.find(texts)
        order = np.lexsort((owner, anchors))
        anchors, owner = anchors[order], owner[order]
        new = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]])[:len(anchors)])
        last = np.concatenate([new[1:], [len(anchors)]])[:len(new)] - 1
        yield pa.RecordBatch.from_arrays([pa.array(anchors[new].view(np.int64)),
                                          pa.array(1 + (owner[new] != owner[last]).astype(np.int64))],
                                         ["anchor", "documents"])


def _earliest(texts: list[bytes], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every string of SPAN bytes: its text's number, its place there and the
    smallest document among all texts that hold it."""
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts) + bytes(SPAN), np.uint8)
    begins, counts = np.cumsum(sizes) - sizes, sizes - SPAN + 1
    owner = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    # suffix ranks by doubling: eight bytes, 16, 32, then all of SPAN
    n = len(data) - 8
    key = np.zeros(n, np.uint64)
    for byte in range(8):
        key = (key << np.uint64(8)) | data[byte:byte + n]
    rank, reach = np.unique(key, return_inverse=True)[1].astype(np.int64), 8
    while reach < SPAN:
        step = min(reach, SPAN - reach)
        key = (rank[:-step] << 32) | rank[step:]
        rank, reach = np.unique(key, return_inverse=True)[1].astype(np.int64), reach + step
    rank = rank[begins[owner] + at]
    order = np.lexsort((docs[owner], rank))
    new = np.concatenate([[True], rank[order][1:] != rank[order][:-1]])
    first = docs[owner][order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    earliest = np.empty(len(order), np.int64)
    earliest[order] = first
    return owner, at, earliest


def _by_size(stretches: list[tuple[tuple[int, bytes], int]]) -> Iterator[list]:
    """Cut a list sorted by anchor into parts of about CHUNK bytes, anchors whole."""
    part, size = [], 0
    for stretch in stretches:
        if size >= CHUNK and stretch[0][0] != part[-1][0][0]:
            yield part
            part, size = [], 0
        part.append(stretch)
        size += len(stretch[0][1])
    if part:
        yield part


def _later_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges that an earlier document holds; rows come sorted by anchor.

    Equal stretches are looked at once, whatever their number. An anchor whose
    rows go on in the next batch hands its distinct stretches over.
    """
    held: list[tuple[int, bytes, int]] = []
    for batch in batches:
        anchors = batch.column(0).to_pylist()
        rows = list(zip(anchors, batch.column(3).to_pylist(), batch.column(1).to_pylist(),
                        batch.column(2).to_pylist(), strict=True))
        first: dict[tuple[int, bytes], int] = {}
        for anchor, text, doc in held:
            first[anchor, text] = doc
        for anchor, text, doc, _ in rows:
            first.setdefault((anchor, text), doc)  # sorted by document within an anchor
        out = [(doc, start, start + len(text)) for anchor, text, doc, start in rows
               if first[anchor, text] < doc]
        several: dict[int, int] = {}
        for anchor, _ in first:
            several[anchor] = several.get(anchor, 0) + 1
        mixed = [(key, doc) for key, doc in first.items() if several[key[0]] > 1]
        partly: dict[tuple[int, bytes], list[tuple[int, int]]] = {}
        for some in _by_size(mixed):
            owner, at, earliest = _earliest([key[1] for key, _ in some], np.array([d for _, d in some]))
            docs = np.array([d for _, d in some])
            hit = np.flatnonzero(earliest < docs[owner])
            # neighbouring strings make one range
            new = np.flatnonzero((np.diff(hit, prepend=-2) != 1) | (at[hit] == 0))
            last = np.concatenate([new[1:], [len(hit)]])[:len(new)] - 1
            for number, first_byte, end in zip(owner[hit[new]].tolist(), at[hit[new]].tolist(),
                                               (at[hit[last]] + SPAN).tolist(), strict=True):
                partly.setdefault(some[number][0], []).append((first_byte, end))
        if partly:
            for anchor, text, doc, start in rows:
                if doc == first[anchor, text]:
                    out += [(doc, start + a, start + b) for a, b in partly.get((anchor, text), ())]
        held = [(a, t, d) for (a, t), d in first.items() if a == anchors[-1]] if anchors else held
        columns = list(zip(*out, strict=True)) or [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "first", "end"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's ranges as few as they can be, in order."""
    for batch in batches:
        found = []
        for spans in batch.column(1).to_pylist():
            merged: list[list[int]] = []
            for first, end in sorted((s["first"], s["end"]) for s in spans):
                if merged and first <= merged[-1][1]:
                    merged[-1][1] = max(end, merged[-1][1])
                else:
                    merged.append([first, end])
            found.append(merged)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.list_(pa.int64())))],
                                         ["doc_id", "spans"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, copy, spans in zip(batch.column(0).to_pylist(), batch.column(1),
                                             batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
            data = (text.as_py() or "").encode()
            removed = [[0, len(data)]] if copy and len(data) >= SPAN else spans or []
            edges = [0, *(e for span in removed for e in span), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            rows.append((doc_id, len(data), len(data) - len(kept), removed, sha256(kept).hexdigest()))
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64())), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                         ["doc_id", "n_bytes", "n_removed", "removed", "kept_sha256"])


def cut_repeats(documents: DataFrame) -> DataFrame:
    """Per document, the byte ranges that repeat an earlier one and what is left.

    A byte goes if a string of 50 bytes around it also starts in a document with a
    smaller doc_id; strings never cross documents and are judged on the input. Null
    counts as empty. Rows that repeat a document give one row. Only doc_id and text
    are read; an empty table gives no rows.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    keys = stored(docs.select("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("content")).distinct(),
                  "text-hashes")
    firsts = keys.groupBy("content").agg(F.min("doc_id").alias("first_doc"), F.count(F.lit(1)).alias("copies"))
    copies = stored(keys.join(firsts.where("copies > 1"), "content").where("doc_id <> first_doc")
                    .select("doc_id").distinct(), "copies")
    # whole copies only repeat their first document, so the search leaves them out
    small = copies.count() <= BROADCAST_ROWS
    texts = docs.join(F.broadcast(copies) if small else copies, "doc_id", "left_anti")
    shared = (texts.mapInArrow(_anchors, "anchor long, documents long")
              .groupBy("anchor").agg(F.sum("documents").alias("documents")).where("documents > 1"))
    # which anchors occur in several documents; being the smallest hashes around, they
    # differ in their low bits only
    known = spark.sparkContext.broadcast(field_of(
        shared.select(F.shiftleft("anchor", 64 - BITS).alias("hash")), "hash"))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, field = Stretches(), known.value
        for ids, found in _chunks(batches):
            anchors, owner, first, end = split.find(found)
            chosen = np.flatnonzero(may_hold(field, anchors << np.uint64(64 - BITS)))
            own, a, b = owner[chosen].tolist(), first[chosen].tolist(), end[chosen].tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors[chosen].view(np.int64)), pa.array([ids[i] for i in own], pa.int64()),
                 pa.array(first[chosen]), pa.array([found[i][x:y] for i, x, y in zip(own, a, b, strict=True)], pa.binary())],
                ["anchor", "doc_id", "first", "stretch"])

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spans = stored(texts.mapInArrow(stretches, "anchor long, doc_id long, first long, stretch binary")
                   .repartition(n, "anchor").sortWithinPartitions("anchor", "doc_id")
                   .mapInArrow(_later_copies, "doc_id long, first long, end long")
                   .groupBy("doc_id").agg(F.collect_list(F.struct("first", "end")).alias("spans"))
                   .mapInArrow(_merge, "doc_id long, spans array<array<long>>"), "repeated-ranges")
    marks = spans.select("doc_id", F.lit(False).alias("copy"), "spans").union(
        copies.select("doc_id", F.lit(True), F.lit(None).cast("array<array<bigint>>")))
    size = marks.agg(F.coalesce(F.sum(1 + F.greatest(F.size("spans"), F.lit(0))), F.lit(0))).first()[0]
    if size <= BROADCAST_ROWS:  # beyond that the join shuffles the texts
        marks = F.broadcast(marks)
    return docs.join(marks, "doc_id", "left").select("doc_id", "text", "copy", "spans").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, removed array<array<long>>, kept_sha256 string"
    ).dropDuplicates(["doc_id"])


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages that the documents below ``tables`` repeat."""
    found = cut_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
                        "kept_sha256")

"""Best-fit packing of tokenised documents into fixed-length training sequences.

Pieces and the gaps left in open sequences are both ordered by size. From the
longest pieces down, every piece of one length looks for its successor among the
gaps, the smallest one that still holds it; pieces that want the same gap size
are told apart by rank, the k-th piece taking the k-th such gap; then the gaps
shrink and the next step starts. Sizes never exceed the sequence length, so a
step is decided on counts per size, and the rows themselves are range-sorted and
ranked once by the cluster and placed by looking up their rank.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillyard.functions.ordering import position_within
from drillyard.llm.storage import stored
from drillyard.llm.tokens import encoder

END_OF_DOCUMENT = (1).to_bytes(4, "little")
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACES = "length long, first_rank long, last_rank long, first_sequence long, offset long"


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int) -> DataFrame:
    """Each document's ids and an end id, cut only where longer than ``capacity``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(text.as_py() or "") + END_OF_DOCUMENT
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int32()] + [pa.int64()] * 3,
                                                strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def best_fit(pieces: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``pieces`` (how many there are of each length).

    A place (length, first rank, last rank, first sequence, offset) puts the
    pieces with those ranks into consecutive sequences at that offset.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # size -> runs of sequences (first, how many)
    sizes: list[int] = []
    places, opened = [], 0

    def add(size: int, first: int, count: int) -> None:
        if size:
            if size not in gaps:
                gaps[size] = []
                insort(sizes, size)
            gaps[size].append((first, count))

    for length in sorted(pieces, reverse=True):
        rank, left = 1, pieces[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                new = -(-left // (capacity // length))
                add(capacity, opened, new)
                opened += new
            size = sizes[at]
            first, count = gaps[size].pop()
            taken = min(left, count)
            if count > taken:
                gaps[size].append((first + taken, count - taken))
            elif not gaps[size]:
                del gaps[size]
                sizes.pop(at)
            places.append((length, rank, rank + taken - 1, first, capacity - size))
            add(size - length, first, taken)
            rank, left = rank + taken, left - taken
    return places


def pack(documents: DataFrame, tokenizer_file: str, capacity: int = 4096) -> DataFrame:
    """One row per piece with its sequence and its place there.

    Every document has at least the end id, so null and empty texts take one
    token. Repeated rows are packed as often as they occur. Columns other than
    doc_id and text are ignored; an empty table gives no rows.
    """
    pieces = stored(token_pieces(documents, tokenizer_file, capacity), "token-pieces")
    # at most one count for each length up to the capacity
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = documents.sparkSession.createDataFrame(best_fit(counts, capacity), PLACES)
    order = [F.col(c).asc() for c in ("doc_id", "piece", "ids_crc32")]
    ranked = position_within(pieces, ["length"], order, name="rank")
    # the places follow from the counts per length, so their number is bounded too
    return (ranked.join(F.broadcast(places), "length")
            .where(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
                    "offset"))


def vocabulary(folder: str | None = None) -> str:
    """The lower-case word vocabulary in ``folder`` (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Training sequences of 4096 tokens from the documents below ``tables``."""
    return pack(spark.read.parquet(f"{tables}/documents.parquet"), vocabulary())

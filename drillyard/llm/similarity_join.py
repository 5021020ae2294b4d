"""Documents that share most of their word shingles, linked exactly.

Two sets can only reach the threshold if they share a shingle among the rarest
few of each, so only those enter an index of lists by shingle. Instead of
comparing everything in a list with everything else, the relations between sets
are used twice. Lists are cut into blocks by set size, and blocks too far apart
never meet. And answers are derived from those of a similar set: first, every set
is compared with one leader of its lists; sets linked that way need no further
comparison with each other, and the distances to a common leader exclude others,
because Jaccard distances obey the triangle inequality. Last, each set has a small
bit map from which follows in how many shingles two sets differ at least, so that
in a large group of near copies only texts about as close as the threshold meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from operator import add, and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from drillyard.functions.ordering import top_n_per_key
from drillyard.llm.components import components
from drillyard.llm.storage import highest, stored
from drillyard.session import small_text_batches

WIDTH = 5
TENTHS = 8  # sets link from a Jaccard similarity of 0.8
FREQUENT = 2**17  # so many of the most frequent shingles are ordered by frequency
GUIDES = 8  # members of a list's largest component among which all others look for one to link with
NEAREST = 2  # so many of them, of each component, are compared with a text
COUNTED = 2**21  # shingles that a task counts at once, 16 MB
MAP_BITS = 10  # bit maps have 2 ** 10 bits, which tell sets of up to about 4500 shingles apart
BROADCAST_ROWS = 2_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of five words.

    Words are parted by ASCII white space and A-Z count as a-z. A shorter text is
    one shingle, a text without words none.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    runs = max(len(words) - WIDTH + 1, min(1, len(words)))
    mixed = np.full(runs, min(len(words), WIDTH), np.uint64)
    for at in range(min(WIDTH, len(words))):
        mixed = (mixed ^ hashes[at:at + runs]) * MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _id_of(shingle_set: np.ndarray) -> int:
    return int.from_bytes(blake2b(shingle_set.tobytes(), digest_size=8).digest(), "little", signed=True)


def _bit_map(shingle_set: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each bit, as 64-bit integers.

    Shingles in both of two sets cancel out, so the maps never differ in more bits
    than the sets do in shingles.
    """
    at = (shingle_set >> np.uint64(64 - MAP_BITS)).astype(np.int64)
    return np.packbits(np.bincount(at, minlength=2 ** MAP_BITS) % 2 == 1).view(np.int64)


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sets, size = [np.empty(0, np.uint64)], 0

    def counted() -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(sets), return_counts=True)
        often = counts >= 4
        return pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(counts[often])],
                                          ["shingle", "count"])

    for batch in batches:
        for text in batch.column(0):
            sets.append(shingles(text.as_py()))
            size += len(sets[-1])
            if size >= COUNTED:
                yield counted()
                sets, size = [], 0
    if sets:
        yield counted()


def index_sets(documents: DataFrame) -> DataFrame:
    """Each document's set: an id of its content, its size, rarest shingles and bit map.

    The rare part is long enough that two sets linked by the threshold share an
    element. Its order only has to be the same everywhere: the most frequent
    shingles come last, all others go by hash. The rare part and the bit map are given
    once per task for equal sets.
    """
    counts = stored(documents.select(F.col("text").cast("string")).mapInArrow(_frequent, "shingle long, count long")
                    .groupBy("shingle").agg(F.sum("count").alias("count")), "shingle-counts")
    often = sorted(highest(counts, "count", FREQUENT).collect(), key=lambda r: (r["count"], r.shingle))
    by_count = np.array([r.shingle for r in often], np.int64).view(np.uint64)
    order = np.argsort(by_count)
    shared = documents.sparkSession.sparkContext.broadcast((by_count[order], order))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, rank = shared.value
        seen: set[int] = set()
        for batch in batches:
            ids, sizes, rare, maps = [], [], [], []
            for text in batch.column(1):
                found = shingles(text.as_py())
                own = _id_of(found)
                if own not in seen and len(found):
                    seen.add(own)
                    at = np.searchsorted(frequent, found)
                    common = np.zeros(len(found), bool)
                    if len(frequent):
                        at = np.minimum(at, len(frequent) - 1)
                        common = frequent[at] == found
                    last = found[common][np.argsort(rank[at[common]])]
                    keep = len(found) - (len(found) * TENTHS + 9) // 10 + 1
                    rare.append(np.concatenate([found[~common], last])[:keep].view(np.int64))
                    maps.append(_bit_map(found))
                else:
                    rare.append(None)
                    maps.append(None)
                ids.append(own)
                sizes.append(len(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(rare, pa.list_(pa.int64())), pa.array(maps, pa.list_(pa.int64()))],
                ["doc_id", "set_id", "size", "rare", "bits"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        index, "doc_id long, set_id long, size long, rare array<long>, bits array<long>")


def _in_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries of lists with two sets or more, with the first entry of the list.

    The input is sorted by shingle and set; the last row of each batch waits for
    the next one, as its list may go on.
    """
    waiting = np.empty((4, 0), np.int64)
    leader = None
    names = ["shingle", "set_id", "size", "position", "leader", "leader_size", "leader_position"]

    def entries(rows: np.ndarray, after: int | None, before: np.ndarray | None) -> tuple[pa.RecordBatch, np.ndarray]:
        shingle = rows[0]
        starts = np.concatenate([[before is None or before[0] != shingle[0]], shingle[1:] != shingle[:-1]])
        ends = np.concatenate([shingle[1:] != shingle[:-1], [after is None or after != shingle[-1]]])
        first = np.maximum.accumulate(np.where(starts, np.arange(len(shingle)), -1))
        leaders = rows[:, first]
        if before is not None:
            leaders[:, first < 0] = before[:, None]
        shared = ~(starts & ends)
        columns = [*rows[:, shared], *leaders[1:, shared]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names), leaders[:, -1]

    for batch in batches:
        rows = np.concatenate([waiting, np.array([c.to_numpy() for c in batch.columns])], 1)
        if rows.shape[1] > 1:
            found, leader = entries(rows[:, :-1], rows[0, -1], leader)
            yield found
        waiting = rows[:, -1:]
    if waiting.shape[1]:
        yield entries(waiting, None, leader)[0]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, right, right_id = None, np.empty(0, np.uint64), 0
    for batch in batches:
        rows = []
        for a, b, left_text, right_text in zip(*(c.to_pylist() for c in batch.columns[:2]), *batch.columns[2:],
                                               strict=True):
            if (b, right_text) != last:  # rows come by their second set
                last, right = (b, right_text), shingles(right_text.as_py())
                right_id = _id_of(right)
            left = shingles(left_text.as_py())
            if right_id != b or _id_of(left) != a:
                continue  # another text under the same doc_id
            both = len(np.intersect1d(left, right, assume_unique=True))
            either = len(left) + len(right) - both
            rows.append((a, b, 1 - both / either, 10 * both >= TENTHS * either))
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.bool_()), strict=True)],
            ["a", "b", "distance", "linked"])


def _small(rows: DataFrame) -> DataFrame:
    """``rows`` marked for broadcast if they are few enough; otherwise joins shuffle."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def compare_sets(documents: DataFrame, holders: DataFrame, pairs: DataFrame) -> DataFrame:
    """Exact Jaccard distance of each pair (a, b) of set ids.

    ``holders`` has a document of each set. Texts travel, not their shingles, which
    take several times the room, and each goes straight to where its pair is compared.
    """
    holders = _small(holders)
    of_a, of_b = (holders.select(F.col("set_id").alias(side), F.col("of_doc").alias(f"{side}_doc"))
                  for side in "ab")
    pairs = stored(pairs.join(of_a, "a").join(of_b, "b"), "candidate-pairs")
    texts = documents.select(F.col("doc_id").cast("long").alias("of_doc"), F.col("text").cast("string"))
    left = texts.join(_small(pairs.select(F.col("a_doc").alias("of_doc"), "a", "b")), "of_doc")
    right = texts.join(_small(pairs.select(F.col("b_doc").alias("of_doc"), "b").distinct()), "of_doc")
    both = (left.select("a", "b", F.col("text").alias("a_text"))
            .join(right.select("b", F.col("text").alias("b_text")), "b").select("a", "b", "a_text", "b_text"))
    # a document given twice is compared twice
    return stored(both.mapInArrow(_compare, "a long, b long, distance double, linked boolean").distinct(), "compared")


def _can_link(size: Column | str, position: Column | str, other: Column | str, other_position: Column | str) -> Column:
    """Whether sets that first meet at these positions of their orders can still link."""
    size, position, other, other_position = (F.col(c) if isinstance(c, str) else c
                                             for c in (size, position, other, other_position))
    shared = F.least(size - position, other - other_position)
    return ((10 * F.least(size, other) >= TENTHS * F.greatest(size, other))
            & ((10 + TENTHS) * shared >= TENTHS * (size + other)))


def _apart(bits: Column, other_bits: Column) -> Column:
    """In how many bits two maps differ."""
    return reduce(add, (F.bit_count(F.get(bits, F.lit(n)).bitwiseXOR(F.get(other_bits, F.lit(n))))
                        for n in range(2 ** MAP_BITS // 64)))


def _differ_little(bits: Column, size: Column, other_bits: Column, other_size: Column) -> Column:
    """Whether sets with these bit maps can differ in few enough shingles to link."""
    return (10 + TENTHS) * _apart(bits, other_bits) <= (10 - TENTHS) * (size + other_size)


def _open_lists(entries: DataFrame, compared: DataFrame, maps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lists that still hold several components: the entries outside the largest one of
    their list, and all entries, with the bit maps of their sets.

    Within a list, only those outside need comparing, with all others.
    """
    known = components(compared.where("linked").select("a", "b")).withColumnRenamed("node", "set_id")
    placed = stored(entries.join(known, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")),
                    "placed-entries")
    largest = (placed.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("sets"))
               .groupBy("shingle").agg(F.max(F.struct("sets", "component")).alias("top"),
                                       F.count(F.lit(1)).alias("components"))
               .where("components > 1").select("shingle", F.col("top.component").alias("largest")))
    members = placed.join(largest, "shingle").join(maps, "set_id")
    return members.where("component <> largest"), members


def _meeting(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Entries x of ``left`` and y of ``right`` in one list that may link by all that is known of them."""
    x, y = left.alias("x"), right.alias("y")
    same = reduce(and_, (F.col(f"x.{c}") == F.col(f"y.{c}") for c in on))
    return x.join(y, same & (F.col("x.component") != F.col("y.component"))
                  & ((F.col("x.guide") != F.col("y.guide"))
                     | (F.abs(F.col("x.distance") - F.col("y.distance")) <= 1 - TENTHS / 10 + 1e-9))
                  & _can_link("x.size", "x.position", "y.size", "y.position")
                  & _differ_little(F.col("x.bits"), F.col("x.size"), F.col("y.bits"), F.col("y.size")))


def _pairs(meeting: DataFrame, one: str = "x.set_id", other: str = "y.set_id") -> DataFrame:
    """Each pair of sets once, as (a, b) with a below b."""
    return meeting.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()


def _nearest(meeting: DataFrame) -> DataFrame:
    """Pairs (a, b) of each set x with the members of each component that its bit map is closest to.

    One link joins a set to a whole component, so more comparisons would say nothing new.
    """
    apart = _apart(F.col("x.bits"), F.col("y.bits")) / (F.col("x.size") + F.col("y.size"))
    met = meeting.select(F.col("x.set_id").alias("one"), F.col("y.set_id").alias("other"), F.col("y.component"),
                         apart.alias("apart")).distinct()
    return _pairs(top_n_per_key(met, ["one", "component"], [F.col("apart"), F.col("other")], NEAREST), "one", "other")


def link_documents(documents: DataFrame) -> DataFrame:
    """Each document's number of shingles and the smallest doc_id it is linked to,
    directly or through others.

    Documents with equal sets are linked. Null texts and texts without words have
    no shingles and are linked with nothing. Rows that repeat a document give one
    row. A text found only under null doc_ids is linked with equal sets alone. Only
    doc_id and text are read; an empty table gives no rows.
    """
    small_text_batches(documents.sparkSession)
    sets = stored(index_sets(documents), "shingle-sets")
    listed = (sets.where("rare is not null").select("set_id", "size", F.posexplode("rare").alias("position", "shingle"))
              .select("shingle", "set_id", "size", F.col("position").cast("long")))
    n = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lists = stored(listed.repartition(n, "shingle").sortWithinPartitions("shingle", "set_id").mapInArrow(
        _in_lists, "shingle long, set_id long, size long, position long, leader long, leader_size long, "
        "leader_position long"), "lists")
    # sizes and places in the lists rule out most leaders before any text is read
    led = lists.where((F.col("set_id") != F.col("leader"))
                      & _can_link("size", "position", "leader_size", "leader_position"))
    holders = stored(sets.groupBy("set_id").agg(F.min("doc_id").alias("of_doc"))
                     .join(lists.select("set_id"), "set_id", "left_semi"), "set-holders")
    maps = stored(sets.where("bits is not null").select("set_id", "bits").dropDuplicates(["set_id"]), "bit-maps")
    first = compare_sets(documents, holders, led.groupBy(F.col("set_id").alias("a")).agg(F.min("leader").alias("b")))
    answers = first.select(F.col("a").alias("set_id"), F.col("b").alias("guide"), "distance")
    entries = stored(lists.select("shingle", "set_id", "size", "position").distinct().join(answers, "set_id", "left")
                     .withColumn("guide", F.coalesce("guide", "set_id"))
                     .withColumn("distance", F.coalesce("distance", F.lit(0.0)))
                     .withColumn("block", F.floor(F.log("size") / F.log(F.lit(10 / TENTHS))).cast("int")), "list-entries")
    others, members = _open_lists(entries, first, maps)
    # the members with the fewest shingles of their own link most of those still beside a
    # large component, so that hardly any large list is left in which all must meet all
    few = top_n_per_key(members.where("component = largest"), ["shingle"], [F.col("position"), F.col("set_id")], GUIDES)
    second = compare_sets(documents, holders, _nearest(_meeting(others, few, ["shingle"])))
    answered = first.union(second)
    others, members = _open_lists(entries, answered, maps)
    others = others.withColumn("block", F.explode(F.array(F.col("block") - 1, F.col("block"), F.col("block") + 1)))
    third = compare_sets(documents, holders, _pairs(_meeting(others, members, ["shingle", "block"]))
                         .join(second.select("a", "b"), ["a", "b"], "left_anti"))
    joined = components(answered.union(third).where("linked").select("a", "b"))
    members = (sets.select("doc_id", "size", "set_id").distinct()
               .join(joined.withColumnRenamed("node", "set_id"), "set_id", "left")
               .withColumn("component", F.coalesce("component", "set_id")))
    named = members.where("size > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return members.join(named, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def linked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the documents below ``tables``."""
    return link_documents(spark.read.parquet(f"{tables}/documents.parquet"))

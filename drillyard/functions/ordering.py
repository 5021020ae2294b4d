"""Stable, distributed numbering of ordered results.

A global ``row_number()`` without a partition pulls every row into one task.
``global_position`` instead range-partitions on the full order, numbers rows
inside each partition, and adds the row count of all earlier partitions. Only a
table of per-partition counts (one row per partition) is shared.

Range boundaries come from a random sample, so two evaluations of the same
range partitioning may cut the data differently. The tagged rows (partition
and in-partition index) are therefore checkpointed once to the shared
checkpoint folder, and counts and numbers are both read from that copy; this
also keeps the numbering stable when an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drillyard.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def rig_order() -> list[Column]:
    """Rigs go by rig number, unnumbered last, then by rig code."""
    return [F.col("rig_number").asc_nulls_last(), F.col("rig_id").asc()]


def _tagged(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    """Rows range-partitioned and sorted on ``order``, with ``_part`` and the
    in-partition index ``_row``, materialised once."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = F.spark_partition_id()
    return (df.repartitionByRange(n, *order)
            .sortWithinPartitions(*order)
            .withColumn("_part", part)
            .withColumn("_row", F.monotonically_increasing_id()
                        - F.shiftleft(part.cast("long"), _ROW_BITS))
            .checkpoint())


def global_position(df: DataFrame, order: list[Column], name: str = "position",
                    total: str | None = None, partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` from 1 in ``order``; ``order`` must be total.

    Optionally adds ``total``, the row count of the whole result, to every row.
    """
    tagged = _tagged(df, order, partitions)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
    )
    # offsets has one row per partition, so broadcasting it is always cheap
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_row") + 1).cast("long"))
    if total:
        out = out.withColumn(total, F.col("_total").cast("long"))
    return out.drop("_part", "_row", "_offset", "_total")


def page_of(position: Column, limit: int) -> Column:
    """One-based page holding a one-based position."""
    return F.ceil(position / F.lit(limit)).cast("long")


def top_n_per_key(df: DataFrame, keys: list[str], order: list[Column], n: int,
                  name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each key in ``order``, ranked 1..n.

    The rank filter lets Spark cut each key to ``n`` rows on the map side
    before the shuffle, so a key holding a large share of rows stays cheap.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)


def paginate(df: DataFrame, order: list[Column], page: int, limit: int) -> DataFrame:
    """Rows of one 1-based page of ``limit`` rows in ``order`` (a total order).

    Positions are numbered across the cluster first, so a deep page costs
    the same as the first one.
    """
    if page < 1 or limit < 1:
        raise ValueError("page and limit start at 1")
    numbered = global_position(df, order, name="_pos")
    first = (page - 1) * limit + 1
    return numbered.where(F.col("_pos").between(first, first + limit - 1)).drop("_pos")


def position_within(df: DataFrame, keys: list[str], order: list[Column],
                    name: str = "position", partitions: int | None = None) -> DataFrame:
    """Number rows from 1 within each key in ``order`` (a total order per key).

    A window partitioned by the key alone would put a key holding a large
    share of the rows into one task. Instead rows are range-partitioned on the
    key and the order, so a large key spreads over several partitions; a table
    of per-(key, partition) counts and first indexes gives the offset of each
    key's run in each partition.
    """
    tagged = _tagged(df, [F.col(k).asc() for k in keys] + order, partitions)
    runs = tagged.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_n"),
                                              F.min("_row").alias("_first"))
    # one row per (key, partition) the key touches
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    runs = runs.select(*keys, "_part", "_first",
                       F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = tagged.join(runs, [*keys, "_part"]).withColumn(
        name, (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("long"))
    return out.drop("_part", "_row", "_first", "_offset")


def value_before(df: DataFrame, keys: list[str], order: list[Column], columns: list[str],
                 partitions: int | None = None) -> DataFrame:
    """Add ``{column}_before``: the last value that is not null in the earlier rows of
    the key, in ``order`` (a total order per key).

    Rows are spread as in ``position_within``. Each range hands its last values on to
    the later ranges of the same key, in a table of one row per key and range.
    """
    tagged = _tagged(df, [F.col(k).asc() for k in keys] + order, partitions)
    last = tagged.groupBy(*keys, "_part").agg(*[
        F.max_by(c, F.when(F.col(c).isNotNull(), F.col("_row"))).alias(c) for c in columns])
    ranges = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    handed = last.select(*keys, "_part", *[F.last(c, True).over(ranges).alias(f"_{c}_handed") for c in columns])
    rows = Window.partitionBy(*keys, "_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    within = tagged.select("*", *[F.last(c, True).over(rows).alias(f"_{c}_within") for c in columns])
    return within.join(handed, [*keys, "_part"]).select(*df.columns, *[
        F.coalesce(f"_{c}_within", f"_{c}_handed").alias(f"{c}_before") for c in columns])

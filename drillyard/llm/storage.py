"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from drillyard.session import new_output_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor never forces the work before this point to run again.
    """
    path = new_output_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def highest(rows: DataFrame, column: str, most: int) -> DataFrame:
    """The rows with the highest counts in ``column``, ``most`` at the most.

    Where the cut would part rows of like counts, all of them stay out. Only what is
    above the cut ever leaves its partition. ``rows`` is read twice.
    """
    level = F.floor(F.log2(column) * 64)
    sizes = rows.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("rows")).collect()  # 4096 levels at most
    cut, room = None, most
    for level_, size in sorted(sizes, reverse=True):
        room -= size
        if room < 0:
            break
        cut = level_
    return rows.where(F.lit(False)) if cut is None else rows.where(level >= cut)


def sample_of(rows: DataFrame, most: int) -> list[Row]:
    """The rows with the lowest hashes, ``most`` at the most and all if there are fewer.

    What reaches the driver does not grow with the number of partitions. ``rows`` is
    read twice.
    """
    order = F.xxhash64(*rows.columns)
    share = 1.2 * most / max(rows.count(), 1)  # a little more than needed, as hashes scatter
    low = rows if share >= 1 else rows.where(order < int((share * 2 - 1) * 2 ** 63))
    return [r.row for r in sorted(low.select(F.struct("*").alias("row"), order.alias("order")).collect(),
                                  key=lambda r: r.order)[:most]]

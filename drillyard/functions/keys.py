"""Resolve requested keys (an id or a business code) to table rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_keys(keys: DataFrame, table: DataFrame, key_columns: list[str],
                 key: str = "request_key") -> DataFrame:
    """One row per distinct requested key: ``found`` plus the matched row.

    A key matches a row when it equals any of ``key_columns`` exactly. The
    table side is probed with an inner join first (the requested keys are the
    small side, and adaptive execution broadcasts them when they are small),
    then the few matches are attached back to every key, so misses remain.
    """
    keys = keys.select(F.col(key)).where(F.col(key).isNotNull()).distinct()
    probe = table.select(
        F.explode(F.array_distinct(F.array(*[F.col(c) for c in key_columns]))).alias("_k"),
        *[F.col(c) for c in table.columns],
    ).where(F.col("_k").isNotNull())
    hits = probe.join(keys.withColumnRenamed(key, "_k"), "_k")
    hits = hits.dropDuplicates(["_k"])
    out = keys.join(hits, keys[key] == hits["_k"], "left")
    return out.withColumn("found", F.col("_k").isNotNull()).drop("_k")

"""Sinks: Parquet tables, month-partitioned archives and JSON lines.

Every writer targets a folder that the caller names; writers never delete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists", alike: bool = False) -> str:
    """Write ``df`` as Parquet to a new folder (fails if it already exists).

    With ``alike``, text is stored as its difference to the row before, which saves most
    of the room if neighbouring rows start alike.
    """
    w = df.write.mode(mode)
    if alike:
        w = w.option("parquet.writer.version", "PARQUET_2_0")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def with_month(df: DataFrame, ts_col: str = "created_at", name: str = "month") -> DataFrame:
    """First day of the UTC month of a timestamp (the session clock is UTC)."""
    return df.withColumn(name, F.trunc(F.to_date(F.col(ts_col)), "month"))


def archive_by_month(df: DataFrame, path: str, ts_col: str = "created_at") -> str:
    """Write one partition per month; a month with many rows is split over tasks."""
    dated = with_month(df, ts_col)
    return write_table(dated.hint("rebalance", F.col("month")), path, ["month"])


def read_archive(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    full = StructType(list(schema.fields) + [StructField("month", DateType())])
    return spark.read.schema(full).parquet(path)


def export_json_lines(df: DataFrame, path: str) -> str:
    """JSON lines with every field present: nulls are written as JSON null.

    Dates are written as YYYY-MM-DD; decimals keep their scale.
    """
    (df.write.mode("errorifexists")
     .option("ignoreNullFields", "false")
     .option("dateFormat", "yyyy-MM-dd")
     .json(path))
    return path


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).option("dateFormat", "yyyy-MM-dd").json(path)


# Reference SQL for DuckDB over the tables registered under their names: what
# reading the monthly archive back must give.
ASSET_HISTORY_ARCHIVE_SQL = """
select distinct id, asset_id, action, changed_by, old_values, new_values, notes, created_at,
  date_trunc('month', timezone('UTC', created_at))::date as month
from asset_history
"""

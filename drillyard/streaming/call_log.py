"""The API call log as a stream: Parquet files landing in a folder.

A micro-batch takes all files that have landed since the last one, so the number of
batches follows the landings, not the length of the log. Event time advances between
batches, which closes windows and buffers. A limit on the files of a batch is safe only
if files land one by one, in arrival order.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillyard.sources.tables import schema_of

LANDING_HOURS = 6
CLOCK = "CLOCK"  # method of the row that closes a log


def call_log_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema_of("api_requests"))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def read_output(spark: SparkSession, path: str, schema) -> DataFrame:
    """A folder written by a stream, or no rows if nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def close_log(spark: SparkSession, landing_dir: str, hours: int = 48) -> None:
    """Land a last row, ``hours`` after everything that has landed.

    It is no call of anybody, but moves event time past every open window and timer, so
    that the next run writes the last results. Calls that land later count as too late:
    use it when a log has ended.
    """
    landed = spark.read.schema(schema_of("api_requests")).parquet(landing_dir)
    end = landed.select((F.max(F.greatest("ts", "received_at")) + F.expr(f"INTERVAL {hours} HOURS")).alias("at"))
    known = {"ts": F.col("at"), "received_at": F.col("at"), "client": F.lit(""), "method": F.lit(CLOCK),
             "path": F.lit("/")}
    row = end.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in schema_of("api_requests").fields])
    row.write.mode("append").parquet(landing_dir)


def run_available(query_builder, name: str):
    """Start a query with the available-now trigger and wait until it is done."""
    q = query_builder.trigger(availableNow=True).queryName(name).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q

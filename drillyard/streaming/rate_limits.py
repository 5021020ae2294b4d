"""Streaming rate-limit monitor.

A call is late when it reaches the log more than ``lateness`` after the end of
its 15-minute window; late calls are ignored. Windows are counted with a
streaming aggregation and appended to the output folder once, when event time
has passed their end by more than any on-time call could still trail it.
Re-delivered calls are dropped within the watermark. When the log ends,
``call_log.close_log`` moves event time on, and the monitor writes its last windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillyard.operators.events import DEFAULT_LIMITS, WINDOW, limit_names, limit_threshold
from drillyard.streaming.call_log import LANDING_HOURS, call_log_stream, read_output, run_available

WINDOW_MINUTES = 15


def on_time(calls: DataFrame, lateness_minutes: int) -> DataFrame:
    """Calls that reached the log within ``lateness`` of their window's end."""
    w = F.window("ts", WINDOW)
    return (calls.withColumn("_w", w)
            .where(F.col("received_at") <= F.col("_w.end")
                   + F.expr(f"INTERVAL {lateness_minutes} MINUTES"))
            .drop("_w"))


def start_monitor(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                  limits: dict[str, int] | None = None, lateness_minutes: int = 30,
                  files_per_trigger: int | None = None):
    """Run the monitor over what has landed; breaches go to ``out_dir``."""
    limits = limits or DEFAULT_LIMITS
    # an on-time call trails the newest event time by at most lateness, one window and
    # the time that its file takes to land
    delay = lateness_minutes + WINDOW_MINUTES + 60 * LANDING_HOURS + 1
    calls = on_time(call_log_stream(spark, landing_dir, files_per_trigger), lateness_minutes)
    counted = (calls.withWatermark("ts", f"{delay} minutes")
               .dropDuplicatesWithinWatermark(["seq"])
               .select("client", "ts", F.explode(limit_names(F.col("path"))).alias("limit_name"))
               .groupBy("client", F.window("ts", WINDOW).alias("w"), "limit_name")
               .agg(F.count(F.lit(1)).alias("calls")))
    breaches = counted.where(F.col("calls") > limit_threshold(F.col("limit_name"), limits)).select(
        "client", F.col("w.start").alias("window_start"), "limit_name", "calls")
    writer = (breaches.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", out_dir))
    return run_available(writer, "rate_limit_monitor")


def breaches(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everything the monitor has written so far."""
    return read_output(
        spark, out_dir, "client string, window_start timestamp, limit_name string, calls bigint")


# Reference SQL for DuckDB over the tables registered under their names: the
# breaches of the calls that were not late.
RATE_LIMIT_STREAM_SQL = """
with c as (select distinct on (seq) * from api_requests
           where received_at <= time_bucket(interval 15 minute, ts) + interval 45 minute),
t as (
  select client, time_bucket(interval 15 minute, ts) as window_start, 'api' as limit_name
  from c where path like '/api/%'
  union all
  select client, time_bucket(interval 15 minute, ts), 'auth'
  from c where split_part(path, '?', 1) in ('/api/auth/login', '/api/auth/register'))
select client, window_start, limit_name, count(*)::bigint as calls
from t group by all
having count(*) > case when limit_name = 'api' then 200 else 20 end
"""

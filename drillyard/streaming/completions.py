"""Streaming upsert of maintenance completions.

Calls are judged row by row against the static users and schedules, exactly
as the batch job judges them. Three queries share the call stream:

- logs: each accepted completion once, however late it lands, appended to a
  Parquet folder by the exactly-once file sink; refused calls go to a folder of
  their own with the reason;
- schedules: a streaming aggregation per schedule keeps the values of its
  highest-seq accepted completion (``max_by`` ignores arrival order); every
  micro-batch appends the schedules it changed, tagged with its batch id. A
  batch replayed after a failure appends the same rows again, which the read
  below absorbs, so nothing is ever deleted.

Re-deliveries are told apart by seq, whose state grows with the calls (one number
each) and is best kept in the RocksDB state store.

The current schedule is the row from the newest batch folder that holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillyard.operators import changes, maintenance
from drillyard.sources import api_log
from drillyard.sources.writers import write_table
from drillyard.streaming.call_log import call_log_stream, read_output, run_available

UPDATE_SCHEMA = ("schedule_id string, pm_id string, last_done_date date, next_due_date date, "
                 "status string, updated_at timestamp, last_seq bigint, "
                 "batch_id bigint")


def judged_completions(stream: DataFrame, users: DataFrame, schedules: DataFrame) -> DataFrame:
    """Completion calls with the reason for refusing them, null if accepted."""
    judged = changes.judged_calls(api_log.with_routes(stream), users)
    return maintenance.judge_completions(judged, schedules)


def start_completion_upserts(spark: SparkSession, landing_dir: str, users: DataFrame,
                             schedules: DataFrame, out_dir: str, checkpoint_dir: str,
                             files_per_trigger: int | None = None):
    """Run all queries over what has landed so far."""
    judged = judged_completions(call_log_stream(spark, landing_dir, files_per_trigger), users,
                                schedules)
    ok = judged.where(F.col("reason").isNull())
    refused = judged.where(F.col("reason").isNotNull()).select("seq", "reason")
    run_available(refused.dropDuplicates(["seq"]).writeStream.format("parquet")
                  .outputMode("append").option("path", f"{out_dir}/rejects")
                  .option("checkpointLocation", f"{checkpoint_dir}/rejects"), "completion_rejects")
    log_writer = (maintenance.completion_logs(ok.dropDuplicates(["seq"])).writeStream.format("parquet")
                  .outputMode("append").option("path", f"{out_dir}/maintenance_logs")
                  .option("checkpointLocation", f"{checkpoint_dir}/logs"))
    run_available(log_writer, "completion_logs")

    last = F.max_by(F.struct("completion_date", "next_due", "ts", "pm_id"), F.col("seq"))
    per_schedule = ok.groupBy(F.col("_tid").alias("schedule_id")).agg(
        last.alias("_last"), F.max("seq").alias("last_seq"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "schedule_id", F.col("_last.pm_id").alias("pm_id"),
            F.col("_last.completion_date").alias("last_done_date"),
            F.col("_last.next_due").alias("next_due_date"), F.lit("Scheduled").alias("status"),
            F.col("_last.ts").alias("updated_at"), "last_seq",
            F.lit(batch_id).cast("long").alias("batch_id"))
        (rows.write.mode("append").partitionBy("batch_id")
         .parquet(f"{out_dir}/schedule_updates"))

    sched_writer = (per_schedule.writeStream.outputMode("update").foreachBatch(upsert)
                    .option("checkpointLocation", f"{checkpoint_dir}/schedules"))
    run_available(sched_writer, "completion_schedules")


def current_updates(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per completed schedule, its row from the newest batch that changed it and the
    number of its completions in the logs."""
    rows = read_output(spark, f"{out_dir}/schedule_updates", UPDATE_SCHEMA)
    newest = F.max_by(F.struct(*[c for c in rows.columns if c != "schedule_id"]), "batch_id")
    logs = read_output(spark, f"{out_dir}/maintenance_logs", "schedule_id string")
    counts = logs.groupBy("schedule_id").agg(F.count(F.lit(1)).alias("completions"))
    return (rows.groupBy("schedule_id").agg(newest.alias("_r")).select("schedule_id", "_r.*")
            .join(counts, "schedule_id", "left"))


def write_schedules(schedules: DataFrame, updates: DataFrame, path: str) -> str:
    """The schedules table with the streamed completions applied."""
    return write_table(maintenance.apply_schedule_updates(schedules, updates), path)


# The final schedules equal the batch job's over all calls.
MAINTENANCE_COMPLETION_STREAM_SQL = maintenance.COMPLETE_MAINTENANCE_SQL

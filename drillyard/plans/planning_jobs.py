"""Runnable planning jobs over the fleet tables under ``base``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillyard.functions.predicates import DEFAULT_AS_OF, as_date
from drillyard.operators import asset_versions as versions
from drillyard.operators import planning, rig_planning, transfer_reviews
from drillyard.operators.entity_changes import full_rows
from drillyard.plans.workflow_jobs import TransferBatch
from drillyard.session import ensure_utc, new_output_dir
from drillyard.sources.tables import Fleet
from drillyard.sources.writers import write_table


def _fleet(spark: SparkSession, base: str) -> Fleet:
    ensure_utc(spark)
    return Fleet(spark, base)


def asset_lifecycle_costs(spark: SparkSession, base: str) -> DataFrame:
    f = _fleet(spark, base)
    return planning.asset_lifecycle_costs(f.assets, f.maintenance_schedules, f.maintenance_logs, f.bom_items)


def maintenance_compliance(spark: SparkSession, base: str) -> DataFrame:
    f = _fleet(spark, base)
    return planning.maintenance_compliance(f.maintenance_logs, f.maintenance_schedules, f.assets, f.rigs)


def maintenance_forecast(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, days: int = 365) -> DataFrame:
    f = _fleet(spark, base)
    return planning.maintenance_forecast(f.maintenance_schedules, f.assets, f.rigs, as_of, days)


def fleet_utilization(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _fleet(spark, base)
    return planning.fleet_utilization(f.asset_history, f.assets, as_of)


def due_notifications(spark: SparkSession, base: str, out_dir: str | None = None,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """The day's warnings, written as unread broadcasts to add to the notifications."""
    f = _fleet(spark, base)
    due = planning.due_notifications(f.maintenance_schedules, f.assets, f.contracts, f.notifications, as_of)
    rows = full_rows(due, "notifications", id=F.uuid(), is_read=F.lit(False),
                     created_at=as_date(as_of).cast("timestamp"))
    path = write_table(rows, f"{out_dir or new_output_dir(spark, 'due-notifications')}/notifications_appended")
    return spark.read.parquet(path).select(*due.columns)


def transfer_cycle_times(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """How long transfers waited for their decisions, over the archive and the latest calls."""
    batch = TransferBatch(spark, base, "cycle-times", out_dir)
    f = batch.b.fleet
    requests, decisions = planning.archived_transfer_calls(f.transfer_calls, f.transfers)
    codes = f.transfers.select("id", "transfer_id").union(batch.created.select("id", "transfer_id"))
    recent = batch.events.withColumnRenamed("_tid", "id").join(codes, "id").select(*decisions.columns)
    return planning.transfer_cycle_times(
        requests.union(batch.created.select(*requests.columns)), decisions.union(recent))


def asset_versions(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Dated versions of every asset, written as a table for reads as of a past moment."""
    f = _fleet(spark, base)
    path = write_table(versions.asset_versions(f.asset_history, f.transfers),
                       f"{out_dir or new_output_dir(spark, 'asset-versions')}/asset_versions")
    return spark.read.parquet(path)


def open_transfer_review(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _fleet(spark, base)
    return transfer_reviews.open_transfer_review(f.transfers, f.assets, f.contracts, f.maintenance_schedules, as_of)


def transfer_audit(spark: SparkSession, base: str) -> DataFrame:
    f = _fleet(spark, base)
    return transfer_reviews.transfer_audit(f.transfers, f.transfer_calls)


def rig_availability(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _fleet(spark, base)
    return rig_planning.rig_availability(f.rigs, f.contracts, as_of)


def maintenance_visits(spark: SparkSession, base: str, out_dir: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The visits of every rig; each task is written with the day of its visit."""
    f = _fleet(spark, base)
    planned = rig_planning.visit_dates(f.maintenance_schedules, f.assets, f.rigs, as_of)
    path = write_table(planned, f"{out_dir or new_output_dir(spark, 'maintenance-visits')}/planned_tasks")
    return rig_planning.maintenance_visits(spark.read.parquet(path))

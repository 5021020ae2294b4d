"""Runnable data-quality, loading and export jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillyard.functions.predicates import DEFAULT_AS_OF
from drillyard.operators import quality, rollups
from drillyard.session import ensure_utc, new_output_dir
from drillyard.sources import writers
from drillyard.sources.tables import STATE_TABLES, Fleet, schema_of


def _tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    ensure_utc(spark)
    f = Fleet(spark, base)
    return {t: f.table(t) for t in STATE_TABLES}


def check_constraints(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_constraints(_tables(spark, base))


def check_unique(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_unique(_tables(spark, base))


def check_references(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_references(_tables(spark, base))


def load_fleet_snapshot(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Typed read of the twelve tables, one copy of re-delivered rows, quarantine of
    rows breaking table rules; accepted tables and the quarantine are written
    under ``out_dir`` (a new folder under the checkpoint folder by default).

    Returns the quarantine as written.
    """
    ensure_utc(spark)
    f = Fleet(spark, base)
    tables = {t: f.table(t) for t in STATE_TABLES}
    calls = f.api_requests
    out_dir = out_dir or new_output_dir(spark, "fleet-snapshot")
    q_path = writers.write_table(quality.quarantine(tables, calls), f"{out_dir}/_quarantine")
    held = spark.read.parquet(q_path)
    for name, df in list(tables.items()) + [("api_requests", calls)]:
        key = "seq" if name == "api_requests" else "id"
        good = quality.accepted_rows(df, key, held.where(F.col("table_name") == name))
        writers.write_table(good.select(*df.columns), f"{out_dir}/{name}")
    return held


def export_results_json(spark: SparkSession, base: str, out_dir: str | None = None,
                        as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write rig health as JSON lines with null fields kept, and read it back."""
    ensure_utc(spark)
    f = Fleet(spark, base)
    result = rollups.rig_health(f.rigs, f.assets, f.maintenance_schedules, as_of).drop(
        "position")
    path = writers.export_json_lines(result, out_dir or new_output_dir(spark, "rig-health-json"))
    return writers.read_json_lines(spark, path, result.schema)


def asset_history_archive(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Archive distinct audit rows partitioned by UTC month, and read them back."""
    ensure_utc(spark)
    f = Fleet(spark, base)
    path = writers.archive_by_month(f.asset_history.dropDuplicates(),
                                    out_dir or new_output_dir(spark, "asset-history"))
    return writers.read_archive(spark, path, schema_of("asset_history"))

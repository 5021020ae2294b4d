"""Runnable batch-change jobs: replay one batch of the call log against the
tables under ``base`` and write the outcome under a new output folder.

Every job writes its rejects as ``(seq, reason)`` and the changed tables to
new paths (inputs are never modified), then returns its report, read back from
what was written. Ids of created rows derive from the call, so a rerun over
the same inputs gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillyard.operators import changes, deletes, entity_changes
from drillyard.session import checkpoint_root, ensure_utc, new_output_dir
from drillyard.sources import api_log
from drillyard.sources.tables import Fleet, schema_of
from drillyard.sources.writers import write_table


class Batch:
    """The tables before the batch, the judged calls and an output folder.

    Only calls under ``resources`` are read (a pushed-down path prefix). They
    are judged once and checkpointed to the shared checkpoint folder, so the
    creates, patches and deletes of one job do not parse the log again.
    """

    def __init__(self, spark: SparkSession, base: str, label: str, out_dir: str | None = None,
                 resources: list[str] | None = None):
        ensure_utc(spark)
        self.spark = spark
        self.fleet = Fleet(spark, base)
        raw = self.fleet.api_requests
        if resources:
            raw = api_log.calls_under(raw, resources)
        self.calls = api_log.parse_calls(raw)
        checkpoint_root(spark)
        self.judged = changes.judged_calls(self.calls, self.fleet.users).checkpoint()
        self._out = out_dir
        self._label = label

    @property
    def out(self) -> str:
        """The job's output folder, made on first use."""
        if self._out is None:
            self._out = new_output_dir(self.spark, self._label)
        return self._out

    def write(self, name: str, df: DataFrame, **how) -> DataFrame:
        return self.spark.read.parquet(write_table(df, f"{self.out}/{name}", **how))


def _asset_table(df: DataFrame) -> DataFrame:
    return df.select(*schema_of("assets").fieldNames())


def create_assets(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    b = Batch(spark, base, "create-assets", out_dir, ["assets"])
    f = b.fleet
    res = changes.create_assets(b.judged, f.assets, f.rigs, f.companies, f.contracts)
    rows = b.write("created", res["rows"])
    b.write("rejects", res["rejects"])
    hist = changes.as_history_table(changes.asset_history_rows(created=rows))
    b.write("asset_history_appended", hist)
    return rows.select("asset_id", "id", "name", "category", "status", "rig_id", "company_id",
                       "contract_id", "location", "value_usd", "notes", "created_by",
                       "created_at", "updated_at")


ASSET_REPORT = ["id", "asset_id", "name", "category", "status", "rig_id", "company_id",
                "contract_id", "location", "value_usd", "notes", "updated_at", "patches"]


def patch_assets(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    b = Batch(spark, base, "patch-assets", out_dir, ["assets"])
    f = b.fleet
    res = changes.patch_assets(b.judged, f.assets, f.rigs, f.companies, f.contracts)
    report = b.write("patched", res["rows"])
    b.write("rejects", res["rejects"])
    b.write("asset_history_appended",
            changes.as_history_table(changes.asset_history_rows(images=res["images"])))
    untouched = f.assets.join(report.select("id"), "id", "left_anti")
    b.write("assets", untouched.unionByName(_asset_table(report)))
    return report.select(*ASSET_REPORT)


def delete_assets(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    b = Batch(spark, base, "delete-assets", out_dir, ["assets"])
    f = b.fleet
    res = deletes.delete_assets(b.judged, f.assets, f.asset_history, f.bom_items,
                                f.maintenance_schedules, f.maintenance_logs, f.transfers)
    removed = b.write("removed", res["removed"])
    b.write("rejects", res["rejects"])
    for name, df in res["tables"].items():
        b.write(name, df)
    return removed


def apply_asset_changes(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Creates, patches and deletes of one batch; writes every changed table."""
    b = Batch(spark, base, "asset-changes", out_dir, ["assets"])
    f = b.fleet
    created = changes.create_assets(b.judged, f.assets, f.rigs, f.companies, f.contracts)
    patched = changes.patch_assets(b.judged, f.assets, f.rigs, f.companies, f.contracts)
    dropped = deletes.delete_assets(b.judged, f.assets, f.asset_history, f.bom_items,
                                    f.maintenance_schedules, f.maintenance_logs, f.transfers)
    b.write("rejects", created["rejects"].unionByName(patched["rejects"])
            .unionByName(dropped["rejects"]))
    gone = dropped["gone"].select("id")
    new_rows = b.write("created", created["rows"])
    patched_rows = _asset_table(patched["rows"])
    assets = (f.assets.join(patched_rows.select("id"), "id", "left_anti")
              .unionByName(patched_rows)
              .join(gone, "id", "left_anti")
              .unionByName(_asset_table(new_rows)))
    result = b.write("assets", assets)
    audit = changes.asset_history_rows(created=new_rows, images=patched["images"])
    audit = changes.as_history_table(audit).join(
        gone.select(F.col("id").alias("asset_id")), "asset_id", "left_anti")
    b.write("asset_history", dropped["tables"]["asset_history"].unionByName(audit))
    for name in ("maintenance_schedules", "maintenance_logs", "transfers", "bom_items"):
        b.write(name, dropped["tables"][name])
    return result.select("asset_id", "name", "category", "status", "rig_id", "company_id",
                         "contract_id", "location", "value_usd", "created_by", "updated_at")


RESOURCES = {"rigs": ["rigs"], "companies": ["companies"], "contracts": ["contracts"],
             "maintenance_schedules": ["maintenance"], "bom_items": ["bom"],
             "users": ["users", "auth"]}


def _entity_job(spark, base, out_dir, label, table, run) -> DataFrame:
    """Write rejects, created and patched rows and the new table; return the report."""
    b = Batch(spark, base, label, out_dir, RESOURCES[table])
    res = run(b)
    created = b.write("created", res["created"])
    patched = b.write("patched", res["patched"])
    b.write("rejects", res["rejects"])
    old = b.fleet.table(table)
    b.write(table, old.join(patched.select("id"), "id", "left_anti")
            .unionByName(patched).unionByName(created))
    return res["report_of"](created, patched)


def apply_rig_changes(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    return _entity_job(spark, base, out_dir, "rig-changes", "rigs", lambda b: entity_changes
                       .rig_changes(b.judged, b.fleet.rigs, b.fleet.companies))


def apply_company_changes(spark: SparkSession, base: str,
                          out_dir: str | None = None) -> DataFrame:
    return _entity_job(spark, base, out_dir, "company-changes", "companies", lambda b:
                       entity_changes.company_changes(b.judged, b.fleet.companies))


def apply_contract_changes(spark: SparkSession, base: str,
                           out_dir: str | None = None) -> DataFrame:
    return _entity_job(spark, base, out_dir, "contract-changes", "contracts", lambda b:
                       entity_changes.contract_changes(b.judged, b.fleet.contracts,
                                                       b.fleet.companies, b.fleet.rigs))


def apply_schedule_changes(spark: SparkSession, base: str,
                           out_dir: str | None = None) -> DataFrame:
    return _entity_job(spark, base, out_dir, "schedule-changes", "maintenance_schedules",
                       lambda b: entity_changes.schedule_changes(
                           b.judged, b.fleet.maintenance_schedules, b.fleet.assets))


def apply_bom_changes(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    return _entity_job(spark, base, out_dir, "bom-changes", "bom_items", lambda b:
                       entity_changes.bom_changes(b.judged, b.fleet.bom_items, b.fleet.assets))


def apply_user_changes(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    return _entity_job(spark, base, out_dir, "user-changes", "users", lambda b:
                       entity_changes.user_changes(b.judged, b.fleet.users))


def _write_all(b: Batch, res: dict, report: str) -> DataFrame:
    b.write("rejects", res["rejects"])
    for name, df in res["tables"].items():
        b.write(name, df)
    return b.write(report, res[report])


def delete_rigs(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    b = Batch(spark, base, "delete-rigs", out_dir, ["rigs"])
    f = b.fleet
    return _write_all(b, deletes.delete_rigs(b.judged, f.rigs, f.contracts, f.assets,
                                             f.transfers), "changes")


def delete_companies(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    b = Batch(spark, base, "delete-companies", out_dir, ["companies"])
    f = b.fleet
    return _write_all(b, deletes.delete_companies(b.judged, f.companies, f.rigs, f.contracts,
                                                  f.assets, f.transfers), "changes")


def delete_contracts(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    b = Batch(spark, base, "delete-contracts", out_dir, ["contracts"])
    f = b.fleet
    return _write_all(b, deletes.delete_contracts(b.judged, f.contracts, f.assets), "changes")


def delete_schedules(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    b = Batch(spark, base, "delete-schedules", out_dir, ["maintenance"])
    f = b.fleet
    return _write_all(b, deletes.delete_schedules(b.judged, f.maintenance_schedules,
                                                  f.maintenance_logs), "removed")


def delete_users(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    b = Batch(spark, base, "delete-users", out_dir, ["users"])
    f = b.fleet
    tables = {t: f.table(t) for t in deletes.USER_REFERENCES}
    return _write_all(b, deletes.delete_users(b.judged, f.users, f.notifications, tables),
                      "changes")


def delete_bom_subtrees(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    b = Batch(spark, base, "delete-bom", out_dir, ["bom"])
    return _write_all(b, deletes.delete_bom_subtrees(b.judged, b.fleet.bom_items), "removed")

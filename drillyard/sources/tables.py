"""Typed reads of the fleet tables.

Every table has one declared schema; readers never infer types. Ids are opaque
strings, money is decimal(18,2), timestamps are UTC instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS_DDL = {
    "companies": (
        "id string, company_code string, name string, type string, country string, "
        "contact_name string, contact_email string, contact_phone string, address string, "
        "website string, status string, created_at timestamp, updated_at timestamp"
    ),
    "users": (
        "id string, full_name string, email string, role string, department string, "
        "phone string, avatar_color string, status string, alert_maint boolean, "
        "alert_certs boolean, alert_contracts boolean, alert_assets boolean, "
        "last_login timestamp, created_at timestamp, updated_at timestamp"
    ),
    "rigs": (
        "id string, rig_id string, rig_number int, name string, company_id string, "
        "type string, status string, location string, depth_capacity string, "
        "depth_capacity_ft int, horsepower int, mast_height_ft int, max_hook_load_ton int, "
        "notes string, created_at timestamp, updated_at timestamp"
    ),
    "contracts": (
        "id string, contract_no string, company_id string, rig_id string, start_date date, "
        "end_date date, value_usd decimal(18,2), currency string, status string, "
        "created_by string, notes string, created_at timestamp, updated_at timestamp"
    ),
    "assets": (
        "id string, asset_id string, name string, category string, status string, "
        "rig_id string, company_id string, contract_id string, location string, "
        "serial_number string, manufacturer string, model string, value_usd decimal(18,2), "
        "acquisition_date date, year_manufactured int, weight_kg decimal(10,2), "
        "dimensions string, notes string, created_by string, created_at timestamp, "
        "updated_at timestamp"
    ),
    "asset_history": (
        "id string, asset_id string, action string, changed_by string, old_values string, "
        "new_values string, notes string, created_at timestamp"
    ),
    "bom_items": (
        "id string, bom_id string, asset_id string, parent_id string, name string, "
        "part_number string, serial_number string, manufacturer string, "
        "quantity decimal(12,3), unit_cost_usd decimal(18,2), lead_time_days int, "
        "item_type string, uom string, status string, notes string, created_at timestamp, "
        "updated_at timestamp"
    ),
    "maintenance_schedules": (
        "id string, pm_id string, asset_id string, task_name string, task_type string, "
        "frequency_days int, alert_days int, last_done_date date, next_due_date date, "
        "estimated_hours decimal(6,2), estimated_cost decimal(18,2), priority string, "
        "status string, technician string, work_order_no string, notes string, "
        "created_by string, created_at timestamp, updated_at timestamp"
    ),
    "maintenance_logs": (
        "id string, schedule_id string, completion_date date, completed_by string, "
        "completed_by_user_id string, actual_hours decimal(6,2), actual_cost decimal(18,2), "
        "parts_used string, work_notes string, next_due_date date, created_at timestamp"
    ),
    "transfers": (
        "id string, transfer_id string, asset_id string, current_location string, "
        "destination string, dest_rig_id string, dest_company_id string, priority string, "
        "transfer_type string, reason string, instructions string, requested_by string, "
        "request_date date, required_date date, status string, ops_approved_by string, "
        "ops_action string, ops_date date, ops_comment string, mgr_approved_by string, "
        "mgr_action string, mgr_date date, mgr_comment string, created_at timestamp, "
        "updated_at timestamp"
    ),
    "notifications": (
        "id string, user_id string, type string, icon string, title string, "
        "description string, entity_type string, entity_id string, is_read boolean, "
        "created_at timestamp"
    ),
    "transfer_calls": "seq bigint, ts timestamp, actor_id string, method string, path string, "
                      "body string, status_code int",
    "api_requests": (
        "seq bigint, ts timestamp, received_at timestamp, client string, actor_id string, "
        "method string, path string, body string, auth_ok boolean"
    ),
}

#: The eleven tables that hold fleet state (the call log is not state).
STATE_TABLES = [
    "companies", "users", "rigs", "contracts", "assets", "asset_history", "bom_items",
    "maintenance_schedules", "maintenance_logs", "transfers", "notifications",
]

# Allowed values of every enumerated column, in the schema's order.
ENUMS = {
    ("companies", "type"): ["Drilling Contractor", "Operator", "Service Company", "Other"],
    ("companies", "status"): ["Active", "Inactive"],
    ("users", "role"): ["Admin", "Asset Manager", "Operations Manager", "Editor", "Viewer"],
    ("users", "status"): ["Active", "Inactive", "Suspended"],
    ("rigs", "type"): ["AC Drive", "Mechanical", "Electric", "SCR", "Other"],
    ("rigs", "status"): ["Active", "Maintenance", "Standby", "Retired"],
    ("contracts", "status"): ["Active", "Pending", "Expired", "Terminated"],
    ("assets", "category"): ["Drilling Equipment", "Power Generation", "Transportation",
                             "Safety Equipment", "Communication", "Other"],
    ("assets", "status"): ["Active", "Maintenance", "Contracted", "Inactive", "Standby",
                           "Retired"],
    ("asset_history", "action"): ["Created", "Updated", "Transfer Completed"],
    ("bom_items", "item_type"): ["Serialized", "Bulk"],
    ("bom_items", "uom"): ["EA", "SET", "KG", "L", "M", "FT", "BOX", "PCS", "KIT"],
    ("bom_items", "status"): ["Active", "Inactive", "Obsolete", "On Order"],
    ("maintenance_schedules", "task_type"): [
        "Oil Change", "Inspection", "Calibration", "Overhaul", "Filter Replacement",
        "Lubrication", "Pressure Test", "Electrical Check", "Safety Check", "General Service"],
    ("maintenance_schedules", "priority"): ["Critical", "High", "Normal", "Low"],
    ("maintenance_schedules", "status"): ["Scheduled", "In Progress", "Completed", "Cancelled"],
    ("transfers", "priority"): ["Critical", "High", "Normal", "Low"],
    ("transfers", "transfer_type"): [
        "Field to Field", "Field to Warehouse", "Warehouse to Field", "Rig to Rig",
        "For Maintenance", "For Inspection", "Return to Owner"],
    ("transfers", "status"): ["Pending", "Ops Approved", "Completed", "Rejected", "On Hold"],
    ("transfers", "ops_action"): ["approve", "reject", "hold"],
    ("transfers", "mgr_action"): ["approve", "reject", "hold"],
    ("notifications", "type"): ["info", "success", "warning", "error"],
    ("notifications", "entity_type"): ["asset", "maintenance", "transfer", "contract",
                                       "certificate", "work_order"],
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS_DDL[name])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Typed read of one table stored as ``{base}/{name}.parquet``."""
    return spark.read.schema(schema_of(name)).parquet(table_path(base, name))


class Fleet:
    """Lazy, typed access to the tables under one folder: ``fleet.assets`` etc."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS_DDL:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

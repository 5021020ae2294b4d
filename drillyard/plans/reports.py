"""Runnable report jobs: each reads the fleet tables under ``base`` and returns
one result DataFrame for the standard reporting day.

``as_of`` and the list filters default to the values the dashboard and the
list screens use; every job also accepts them as keyword arguments.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillyard.functions.predicates import DEFAULT_AS_OF
from drillyard.operators import bom, dashboard, history, listings, rollups, views
from drillyard.session import ensure_utc
from drillyard.sources.tables import Fleet


def _fleet(spark: SparkSession, base: str) -> Fleet:
    ensure_utc(spark)
    return Fleet(spark, base)


def rig_health(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _fleet(spark, base)
    return rollups.rig_health(f.rigs, f.assets, f.maintenance_schedules, as_of)


def maintenance_by_rig(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _fleet(spark, base)
    return rollups.maintenance_by_rig(f.rigs, f.assets, f.maintenance_schedules, as_of)


def rig_overview(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _fleet(spark, base)
    return rollups.rig_overview(f.rigs, f.companies, f.assets, f.maintenance_schedules, as_of)


def assets_by_rig(spark: SparkSession, base: str) -> DataFrame:
    f = _fleet(spark, base)
    return rollups.assets_by_rig(f.rigs, f.assets)


def company_overview(spark: SparkSession, base: str, status: str = "",
                     search: str = "") -> DataFrame:
    f = _fleet(spark, base)
    return rollups.company_overview(f.companies, f.contracts, f.rigs, f.assets, status, search)


def asset_summary(spark: SparkSession, base: str) -> DataFrame:
    return rollups.asset_summary(_fleet(spark, base).assets)


def rig_kpis(spark: SparkSession, base: str) -> DataFrame:
    return rollups.rig_kpis(_fleet(spark, base).rigs)


def contract_kpis(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rollups.contract_kpis(_fleet(spark, base).contracts, as_of)


def maintenance_kpis(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rollups.maintenance_kpis(_fleet(spark, base).maintenance_schedules, as_of)


def transfer_kpis(spark: SparkSession, base: str) -> DataFrame:
    return rollups.transfer_kpis(_fleet(spark, base).transfers)


# ---- enriched views -------------------------------------------------------

def asset_view(spark: SparkSession, base: str) -> DataFrame:
    f = _fleet(spark, base)
    return views.asset_view(f.assets, f.rigs, f.companies, f.contracts).select(
        *views.ASSET_VIEW_COLUMNS)


def maintenance_view(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _fleet(spark, base)
    return views.maintenance_view(f.maintenance_schedules, f.assets, f.rigs, as_of).select(
        *views.MAINTENANCE_VIEW_COLUMNS)


def transfer_view(spark: SparkSession, base: str) -> DataFrame:
    f = _fleet(spark, base)
    return views.transfer_view(f.transfers, f.assets, f.rigs, f.companies, f.users).select(
        *views.TRANSFER_VIEW_COLUMNS)


def contract_view(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _fleet(spark, base)
    return views.contract_view(f.contracts, f.companies, f.rigs, f.assets, as_of).select(
        *views.CONTRACT_VIEW_COLUMNS)


# ---- list screens ---------------------------------------------------------

def list_assets(spark: SparkSession, base: str, rig: str = "", company: str = "",
                status: str = "Active", category: str = "", search: str = "pump",
                limit: int = 100) -> DataFrame:
    f = _fleet(spark, base)
    return listings.list_assets(f.assets, f.rigs, f.companies, f.contracts, rig, company,
                                status, category, search, limit)


def list_maintenance(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                     status: str = "Overdue", limit: int = 100, **filters) -> DataFrame:
    f = _fleet(spark, base)
    return listings.list_maintenance(f.maintenance_schedules, f.maintenance_logs, f.assets,
                                     f.rigs, as_of, status=status, limit=limit, **filters)


def maintenance_alerts(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _fleet(spark, base)
    return listings.maintenance_alerts(f.maintenance_schedules, f.assets, f.rigs, as_of)


def upcoming_maintenance(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                         n: int = 10) -> DataFrame:
    f = _fleet(spark, base)
    return listings.upcoming_maintenance(f.maintenance_schedules, f.assets, f.rigs, as_of, n)


def list_transfers(spark: SparkSession, base: str, status: str = "Pending",
                   priority: str = "", search: str = "", limit: int = 50) -> DataFrame:
    f = _fleet(spark, base)
    return listings.list_transfers(f.transfers, f.assets, f.rigs, f.companies, f.users,
                                   status, priority, search, limit)


def list_contracts(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                   status: str = "Active", company: str = "", rig: str = "",
                   search: str = "") -> DataFrame:
    f = _fleet(spark, base)
    return listings.list_contracts(f.contracts, f.companies, f.rigs, f.assets, as_of,
                                   status, company, rig, search)


def contracts_expiring(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                       days: int = 30) -> DataFrame:
    f = _fleet(spark, base)
    return listings.contracts_expiring(f.contracts, f.companies, f.rigs, as_of, days)


def contract_watchlist(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _fleet(spark, base)
    return listings.contract_watchlist(f.contracts, f.companies, f.rigs, as_of)


def list_users(spark: SparkSession, base: str, role: str = "", status: str = "Active",
               search: str = "ka") -> DataFrame:
    f = _fleet(spark, base)
    return listings.list_users(f.users, role, status, search).select(
        "id", "full_name", "email", "role", "department", "status", "last_login", "position")


# ---- per-key histories, inboxes and bills of materials --------------------

def recent_asset_history(spark: SparkSession, base: str, n: int = 50) -> DataFrame:
    f = _fleet(spark, base)
    return history.recent_asset_history(f.asset_history, f.users, n)


def maintenance_log_history(spark: SparkSession, base: str) -> DataFrame:
    return history.maintenance_log_history(_fleet(spark, base).maintenance_logs)


def notification_inbox(spark: SparkSession, base: str, limit: int = 50,
                       unread_only: bool = False) -> DataFrame:
    f = _fleet(spark, base)
    return history.notification_inbox(f.notifications, f.users, limit, unread_only)


def unread_counts(spark: SparkSession, base: str) -> DataFrame:
    f = _fleet(spark, base)
    return history.unread_counts(f.notifications, f.users)


def bom_tree(spark: SparkSession, base: str) -> DataFrame:
    return bom.bom_tree(_fleet(spark, base).bom_items)


def bom_integrity(spark: SparkSession, base: str) -> DataFrame:
    f = _fleet(spark, base)
    return bom.bom_integrity(f.bom_items, bom.bom_tree(f.bom_items))


def bom_summary(spark: SparkSession, base: str) -> DataFrame:
    f = _fleet(spark, base)
    return bom.bom_summary(f.assets, f.bom_items)


def asset_cost_by_rig(spark: SparkSession, base: str) -> DataFrame:
    f = _fleet(spark, base)
    return bom.asset_cost_by_rig(f.rigs, f.assets, f.bom_items)


def list_bom(spark: SparkSession, base: str, asset: str = "", rig_name: str = "",
             item_type: str = "Bulk", status: str = "", search: str = "") -> DataFrame:
    f = _fleet(spark, base)
    return bom.list_bom(f.bom_items, f.assets, f.rigs, asset, rig_name, item_type, status,
                        search)


def dashboard_snapshot(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, user_id=None,
                       generated_at=None) -> DataFrame:
    """The dashboard row; by default for the first Admin (smallest id)."""
    f = _fleet(spark, base)
    if user_id is None:
        user_id = f.users.where(F.col("role") == "Admin").select(F.min("id")).scalar()
    if generated_at is None:
        generated_at = _dt.datetime(2025, 1, 15, tzinfo=_dt.timezone.utc)
    return dashboard.dashboard_snapshot(f.assets, f.rigs, f.companies, f.contracts,
                                        f.maintenance_schedules, f.transfers, f.notifications,
                                        f.users, user_id, as_of, generated_at)


def maintenance_cost_by_rig(spark: SparkSession, base: str) -> DataFrame:
    f = _fleet(spark, base)
    return rollups.maintenance_cost_by_rig(f.rigs, f.assets, f.maintenance_schedules,
                                           f.maintenance_logs)


def overdue_aging(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _fleet(spark, base)
    return rollups.overdue_aging(f.rigs, f.assets, f.maintenance_schedules, as_of)

"""The dashboard: one nested row of fleet figures for one user.

Each panel is its own query over the same inputs and ``as_of``; the panels are
attached to the user's row as scalar subqueries, so no panel is joined row by
row with another. The three lists hold one entry per rig, per upcoming alert
(at most ``n``) and per watched contract.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drillyard.operators import history, listings, rollups


def _one_row_struct(df: DataFrame) -> Column:
    return df.select(F.struct(*df.columns)).scalar()


def _ordered_list(df: DataFrame, order_col: str) -> Column:
    cols = [c for c in df.columns if c != order_col]
    entry = F.struct(F.col(order_col).alias("_o"), *[F.col(c) for c in cols])
    arr = F.sort_array(F.collect_list(entry))
    strip = F.transform(arr, lambda x: F.struct(*[x[c].alias(c) for c in cols]))
    return df.select(strip).scalar()


def dashboard_snapshot(assets: DataFrame, rigs: DataFrame, companies: DataFrame,
                       contracts: DataFrame, schedules: DataFrame, transfers: DataFrame,
                       notifications: DataFrame, users: DataFrame, user_id, as_of,
                       generated_at: _dt.datetime, upcoming_n: int = 10) -> DataFrame:
    me = users.where(F.col("id") == (user_id if isinstance(user_id, Column) else F.lit(user_id)))
    unread = history.unread_counts(notifications, me)
    return unread.select(
        _one_row_struct(rollups.asset_summary(assets)).alias("assets"),
        _one_row_struct(rollups.rig_kpis(rigs)).alias("rigs"),
        _one_row_struct(rollups.contract_kpis(contracts, as_of)).alias("contracts"),
        _one_row_struct(rollups.maintenance_kpis(schedules, as_of)).alias("maintenance"),
        _one_row_struct(rollups.transfer_kpis(transfers)).alias("transfers"),
        F.col("unread"),
        _ordered_list(rollups.rig_health(rigs, assets, schedules, as_of), "position")
        .alias("rig_health"),
        _ordered_list(listings.upcoming_maintenance(schedules, assets, rigs, as_of, upcoming_n),
                      "rank").alias("upcoming"),
        _ordered_list(listings.contract_watchlist(contracts, companies, rigs, as_of).drop("id"), "position")
        .alias("expiring"),
        F.lit(generated_at).cast("timestamp").alias("generated_at"),
    )


# Reference SQL for DuckDB over the tables registered under their names, for the
# first Admin by id, as of 2025-01-15, generated at that day's midnight UTC.
DASHBOARD_SNAPSHOT_SQL = """
with me as (select min(id) as id from users where role = 'Admin'),
rh as ({rig_health}),
up as ({upcoming}),
wl as ({watchlist})
select
  (select struct_pack(total := total, active := active, maintenance := maintenance,
     contracted := contracted, inactive := inactive, standby := standby,
     total_value := total_value, rigs_with_assets := rigs_with_assets)
   from ({asset_summary})) as assets,
  (select struct_pack(total := total, active := active, maintenance := maintenance,
     standby := standby) from ({rig_kpis})) as rigs,
  (select struct_pack(total := total, active := active, pending := pending,
     expired := expired, active_value := active_value, expiring_soon := expiring_soon)
   from ({contract_kpis})) as contracts,
  (select struct_pack(total := total, overdue := overdue, due_soon := due_soon,
     completed := completed) from ({maintenance_kpis})) as maintenance,
  (select struct_pack(total := total, pending := pending, ops_approved := ops_approved,
     completed := completed, rejected := rejected) from ({transfer_kpis})) as transfers,
  ((select count(*) from notifications n, me where not n.is_read and n.user_id = me.id)
   + (select count(*) from notifications n where not n.is_read and n.user_id is null))::bigint
    as unread,
  (select list(struct_pack(rig_id := rig_id, rig_number := rig_number, rig_name := rig_name,
     rig_status := rig_status, asset_count := asset_count, overdue_pm := overdue_pm,
     due_soon_pm := due_soon_pm) order by position) from rh) as rig_health,
  (select list(struct_pack(pm_id := pm_id, task_name := task_name, priority := priority,
     next_due_date := next_due_date, days_until_due := days_until_due,
     asset_name := asset_name, asset_code := asset_code, rig_name := rig_name,
     alert_type := alert_type) order by rank) from up) as upcoming,
  (select list(struct_pack(contract_no := contract_no, end_date := end_date,
     days_until_expiry := days_until_expiry, company_name := company_name,
     rig_name := rig_name) order by position) from wl) as expiring,
  timestamptz '2025-01-15 00:00:00+00' as generated_at
""".format(rig_health=rollups.RIG_HEALTH_SQL, upcoming=listings.UPCOMING_MAINTENANCE_SQL,
           watchlist=listings.CONTRACT_WATCHLIST_SQL, asset_summary=rollups.ASSET_SUMMARY_SQL,
           rig_kpis=rollups.RIG_KPIS_SQL, contract_kpis=rollups.CONTRACT_KPIS_SQL,
           maintenance_kpis=rollups.MAINTENANCE_KPIS_SQL,
           transfer_kpis=rollups.TRANSFER_KPIS_SQL)

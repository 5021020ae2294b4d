"""Filtered, ordered list screens answered for the whole filtered result.

Every list carries ``position`` (1-based, in the screen's order, ties broken by
a business code so pages are stable) and, where paged, ``page``. Numbering is
distributed (see ``global_position``): no list is funnelled through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drillyard.functions.ordering import global_position, page_of
from drillyard.functions.predicates import as_date, days_until, is_open
from drillyard.functions.text import filter_equal, search_any, where_opt
from drillyard.operators.views import (
    asset_view, contract_view, lookup, maintenance_view, transfer_view)


def list_assets(assets: DataFrame, rigs: DataFrame, companies: DataFrame,
                contracts: DataFrame, rig: str = "", company: str = "", status: str = "",
                category: str = "", search: str = "", limit: int = 100) -> DataFrame:
    """Assets by rig name, company name, status, category and search text."""
    v = asset_view(assets, rigs, companies, contracts)
    v = filter_equal(v, rig_name=rig, company_name=company, status=status, category=category)
    v = where_opt(v, search_any(["asset_id", "name", "serial_number"], search))
    v = v.select("id", "asset_id", "name", "status", "category", "rig_name", "company_name",
                 "contract_no")
    out = global_position(v, [F.col("asset_id").asc(), F.col("id").asc()], total="total")
    return out.select(*v.columns, "position", page_of(F.col("position"), limit).alias("page"),
                      "total")


def urgency(as_of) -> F.Column:
    """0 for open and late, 1 for open and due within the alert window, else 2."""
    day = as_date(as_of)
    s, due = F.col("status"), F.col("next_due_date")
    return (F.when(is_open(s) & (due < day), 0)
            .when(is_open(s) & (due <= F.date_add(day, F.col("alert_days"))), 1)
            .otherwise(2))


def logs_per_schedule(logs: DataFrame) -> DataFrame:
    return logs.groupBy(F.col("schedule_id").alias("_schedule")).agg(
        F.count(F.lit(1)).alias("log_count"))


def list_maintenance(schedules: DataFrame, logs: DataFrame, assets: DataFrame,
                     rigs: DataFrame, as_of, status: str = "", rig: str = "",
                     asset: str = "", priority: str = "", task_type: str = "",
                     search: str = "", limit: int = 100) -> DataFrame:
    """Schedules with live status and log counts, most urgent first.

    ``Overdue`` and ``Due Soon`` select by the due predicates; any other status
    matches the stored value, so ``Scheduled`` also returns late rows.
    """
    day = as_date(as_of)
    v = maintenance_view(schedules, assets, rigs, as_of)
    s, due = F.col("status"), F.col("next_due_date")
    if status == "Overdue":
        v = v.where(is_open(s) & (due < day))
    elif status == "Due Soon":
        v = v.where(is_open(s) & (due >= day) & (due <= F.date_add(day, F.col("alert_days"))))
    elif status:
        v = v.where(s == F.lit(status))
    if asset:
        v = v.where((F.col("asset_id") == F.lit(asset)) | (F.col("asset_code") == F.lit(asset)))
    v = filter_equal(v, rig_name=rig, priority=priority, task_type=task_type)
    v = where_opt(v, search_any(["task_name", "asset_name", "technician"], search))
    counts = logs_per_schedule(logs)
    v = v.join(counts, v["id"] == counts["_schedule"], "left").drop("_schedule")
    v = v.fillna(0, subset=["log_count"]).withColumn("_urgency", urgency(as_of))
    v = v.select("id", "pm_id", "next_due_date", "live_status", "days_until_due",
                 "asset_code", "rig_name", "log_count", "_urgency")
    out = global_position(v, [F.col("_urgency"), F.col("next_due_date"), F.col("pm_id"),
                              F.col("id")])
    return out.withColumn("page", page_of(F.col("position"), limit)).drop("_urgency")


def schedules_to_alert(schedules: DataFrame, as_of) -> DataFrame:
    """Open schedules due by ``as_of`` plus their alert window, late ones included."""
    return schedules.where(is_open(F.col("status")) & (
        F.col("next_due_date") <= F.date_add(as_date(as_of), F.col("alert_days"))))


def maintenance_alert_rows(schedules: DataFrame, assets: DataFrame, rigs: DataFrame,
                           as_of) -> DataFrame:
    day = as_date(as_of)
    v = maintenance_view(schedules_to_alert(schedules, as_of), assets, rigs, as_of)
    return v.withColumn("alert_type", F.when(F.col("next_due_date") < day, "Overdue")
                        .otherwise("Due Soon"))


def maintenance_alerts(schedules: DataFrame, assets: DataFrame, rigs: DataFrame,
                       as_of) -> DataFrame:
    v = maintenance_alert_rows(schedules, assets, rigs, as_of).select(
        "id", "pm_id", "task_name", "priority", "next_due_date", "asset_name", "asset_code",
        "rig_name", "rig_code", "days_until_due", "alert_type")
    return global_position(v, [F.col("next_due_date"), F.col("pm_id"), F.col("id")])


def upcoming_maintenance(schedules: DataFrame, assets: DataFrame, rigs: DataFrame,
                         as_of, n: int = 10) -> DataFrame:
    """The ``n`` earliest-due alerts, ranked 1..n (a top-k, not a full sort)."""
    order = [F.col("next_due_date"), F.col("pm_id"), F.col("id")]
    top = schedules_to_alert(schedules, as_of).orderBy(*order).limit(n)
    # at most n rows reach the joins and this window
    ranked = maintenance_alert_rows(top, assets, rigs, as_of).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("pm_id", "task_name", "priority", "next_due_date", "days_until_due",
                         "asset_name", "asset_code", "rig_name", "alert_type", "rank")


def list_transfers(transfers: DataFrame, assets: DataFrame, rigs: DataFrame,
                   companies: DataFrame, users: DataFrame, status: str = "",
                   priority: str = "", search: str = "", limit: int = 50) -> DataFrame:
    """Transfers with names, newest request first."""
    v = transfer_view(transfers, assets, rigs, companies, users)
    v = filter_equal(v, status=status, priority=priority)
    v = where_opt(v, search_any(["transfer_id", "asset_name"], search))
    v = v.select("id", "transfer_id", "status", "priority", "asset_name",
                 F.col("source_rig_name").alias("rig_name"), "dest_rig_name",
                 "requested_by_name", "created_at")
    out = global_position(v, [F.col("created_at").desc(), F.col("transfer_id").asc(),
                              F.col("id").asc()])
    return out.withColumn("page", page_of(F.col("position"), limit))


def list_contracts(contracts: DataFrame, companies: DataFrame, rigs: DataFrame,
                   assets: DataFrame, as_of, status: str = "", company: str = "",
                   rig: str = "", search: str = "") -> DataFrame:
    """Contracts with names and asset counts by end date; unpaged."""
    v = contract_view(contracts, companies, rigs, assets, as_of)
    v = filter_equal(v, status=status, company_name=company, rig_name=rig)
    v = where_opt(v, search_any(["contract_no", "company_name"], search))
    v = v.select("id", "contract_no", "status", "end_date", "company_name", "rig_name",
                 "days_until_expiry", "asset_count")
    return global_position(v, [F.col("end_date"), F.col("contract_no"), F.col("id")])


def _contract_rows(contracts: DataFrame, companies: DataFrame, rigs: DataFrame,
                   cond, as_of) -> DataFrame:
    c = contracts.where(cond)
    c = lookup(c, "company_id", companies, company_name="name")
    c = lookup(c, "rig_id", rigs, rig_name="name")
    return c.withColumn("days_until_expiry", days_until(F.col("end_date"), as_of))


def contracts_expiring(contracts: DataFrame, companies: DataFrame, rigs: DataFrame,
                       as_of, days: int = 30) -> DataFrame:
    """Active contracts ending within ``[as_of, as_of + days]``."""
    day = as_date(as_of)
    cond = (F.col("status") == "Active") & F.col("end_date").between(day, F.date_add(day, days))
    v = _contract_rows(contracts, companies, rigs, cond, as_of).select(
        "id", "contract_no", "end_date", "value_usd", "company_name", "rig_name",
        "days_until_expiry")
    return global_position(v, [F.col("end_date"), F.col("contract_no"), F.col("id")])


def contract_watchlist(contracts: DataFrame, companies: DataFrame, rigs: DataFrame,
                       as_of, days: int = 30) -> DataFrame:
    """Active contracts ending by ``as_of + days``, lapsed ones included."""
    day = as_date(as_of)
    cond = (F.col("status") == "Active") & (F.col("end_date") <= F.date_add(day, days))
    v = _contract_rows(contracts, companies, rigs, cond, as_of).select(
        "id", "contract_no", "end_date", "days_until_expiry", "company_name", "rig_name")
    return global_position(v, [F.col("end_date"), F.col("contract_no"), F.col("id")])


USER_DIRECTORY_COLUMNS = ["id", "full_name", "email", "role", "department", "phone",
                          "avatar_color", "status", "alert_maint", "alert_certs",
                          "alert_contracts", "alert_assets", "last_login", "created_at",
                          "updated_at"]


def list_users(users: DataFrame, role: str = "", status: str = "",
               search: str = "") -> DataFrame:
    """The user directory: non-secret columns only, by full name."""
    v = filter_equal(users.select(*USER_DIRECTORY_COLUMNS), role=role, status=status)
    v = where_opt(v, search_any(["full_name", "email"], search))
    return global_position(v, [F.col("full_name"), F.col("id")])


# Reference SQL for DuckDB over the tables registered under their names, with
# the list screens' standard filter values.
LIST_ASSETS_SQL = """
with m as (
  select a.id, a.asset_id, a.name, a.status, a.category, r.name as rig_name,
    c.name as company_name, k.contract_no
  from assets a
  left join rigs r on r.id = a.rig_id
  left join companies c on c.id = a.company_id
  left join contracts k on k.id = a.contract_id
  where a.status = 'Active' and (lower(a.asset_id) like '%pump%' or lower(a.name) like '%pump%'
    or lower(a.serial_number) like '%pump%'))
select *, row_number() over (order by asset_id, id)::bigint as position,
  ceil(row_number() over (order by asset_id, id) / 100)::bigint as page,
  count(*) over ()::bigint as total
from m
"""

LIST_MAINTENANCE_SQL = """
with m as (
  select s.id, s.pm_id, s.next_due_date,
    case when s.status in ('Completed','Cancelled','In Progress') then s.status
         when s.next_due_date < date '2025-01-15' then 'Overdue'
         when s.next_due_date <= date '2025-01-15' + s.alert_days::integer then 'Due Soon'
         else 'Scheduled' end as live_status,
    (s.next_due_date - date '2025-01-15')::integer as days_until_due,
    a.asset_id as asset_code, r.name as rig_name,
    (select count(*) from maintenance_logs l where l.schedule_id = s.id)::bigint as log_count,
    case when s.status not in ('Completed','Cancelled') and s.next_due_date < date '2025-01-15'
         then 0
         when s.status not in ('Completed','Cancelled')
           and s.next_due_date <= date '2025-01-15' + s.alert_days::integer then 1
         else 2 end as urgency
  from maintenance_schedules s
  left join assets a on a.id = s.asset_id
  left join rigs r on r.id = a.rig_id
  where s.status not in ('Completed','Cancelled') and s.next_due_date < date '2025-01-15')
select id, pm_id, next_due_date, live_status, days_until_due, asset_code, rig_name, log_count,
  row_number() over (order by urgency, next_due_date, pm_id, id)::bigint as position,
  ceil(row_number() over (order by urgency, next_due_date, pm_id, id) / 100)::bigint as page
from m
"""

MAINTENANCE_ALERTS_SQL = """
select s.id, s.pm_id, s.task_name, s.priority, s.next_due_date, a.name as asset_name,
  a.asset_id as asset_code, r.name as rig_name, r.rig_id as rig_code,
  (s.next_due_date - date '2025-01-15')::integer as days_until_due,
  case when s.next_due_date < date '2025-01-15' then 'Overdue' else 'Due Soon' end
    as alert_type,
  row_number() over (order by s.next_due_date, s.pm_id, s.id)::bigint as position
from maintenance_schedules s
left join assets a on a.id = s.asset_id
left join rigs r on r.id = a.rig_id
where s.status not in ('Completed','Cancelled')
  and s.next_due_date <= date '2025-01-15' + s.alert_days::integer
"""

UPCOMING_MAINTENANCE_SQL = """
select s.pm_id, s.task_name, s.priority, s.next_due_date,
  (s.next_due_date - date '2025-01-15')::integer as days_until_due,
  a.name as asset_name, a.asset_id as asset_code, r.name as rig_name,
  case when s.next_due_date < date '2025-01-15' then 'Overdue' else 'Due Soon' end
    as alert_type,
  row_number() over (order by s.next_due_date, s.pm_id, s.id)::integer as rank
from maintenance_schedules s
left join assets a on a.id = s.asset_id
left join rigs r on r.id = a.rig_id
where s.status not in ('Completed','Cancelled')
  and s.next_due_date <= date '2025-01-15' + s.alert_days::integer
order by s.next_due_date, s.pm_id, s.id
limit 10
"""

LIST_TRANSFERS_SQL = """
with m as (
  select t.id, t.transfer_id, t.status, t.priority, a.name as asset_name,
    sr.name as rig_name, dr.name as dest_rig_name, u.full_name as requested_by_name,
    t.created_at
  from transfers t
  left join assets a on a.id = t.asset_id
  left join rigs sr on sr.id = a.rig_id
  left join rigs dr on dr.id = t.dest_rig_id
  left join users u on u.id = t.requested_by
  where t.status = 'Pending')
select *, row_number() over (order by created_at desc, transfer_id, id)::bigint as position,
  ceil(row_number() over (order by created_at desc, transfer_id, id) / 50)::bigint as page
from m
"""

LIST_CONTRACTS_SQL = """
select k.id, k.contract_no, k.status, k.end_date, c.name as company_name, r.name as rig_name,
  (k.end_date - date '2025-01-15')::integer as days_until_expiry,
  (select count(*) from assets a where a.contract_id = k.id)::bigint as asset_count,
  row_number() over (order by k.end_date, k.contract_no, k.id)::bigint as position
from contracts k
left join companies c on c.id = k.company_id
left join rigs r on r.id = k.rig_id
where k.status = 'Active'
"""

CONTRACTS_EXPIRING_SQL = """
select k.id, k.contract_no, k.end_date, k.value_usd, c.name as company_name,
  r.name as rig_name, (k.end_date - date '2025-01-15')::integer as days_until_expiry,
  row_number() over (order by k.end_date, k.contract_no, k.id)::bigint as position
from contracts k
left join companies c on c.id = k.company_id
left join rigs r on r.id = k.rig_id
where k.status = 'Active' and k.end_date between date '2025-01-15' and date '2025-01-15' + 30
"""

CONTRACT_WATCHLIST_SQL = """
select k.id, k.contract_no, k.end_date,
  (k.end_date - date '2025-01-15')::integer as days_until_expiry,
  c.name as company_name, r.name as rig_name,
  row_number() over (order by k.end_date, k.contract_no, k.id)::bigint as position
from contracts k
left join companies c on c.id = k.company_id
left join rigs r on r.id = k.rig_id
where k.status = 'Active' and k.end_date <= date '2025-01-15' + 30
"""

LIST_USERS_SQL = """
select id, full_name, email, role, department, status, last_login,
  row_number() over (order by full_name, id)::bigint as position
from users
where status = 'Active' and (lower(full_name) like '%ka%' or lower(email) like '%ka%')
"""

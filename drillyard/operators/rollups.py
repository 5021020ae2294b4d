"""Fleet roll-ups: per rig, per company and fleet-wide figures.

Child tables are aggregated on their own key before they meet their parent,
so counts never multiply and each shuffle carries partial aggregates only.
Parents without children keep zero counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillyard.functions.ordering import global_position, rig_order
from drillyard.functions.predicates import as_date, is_due_soon, is_overdue
from drillyard.functions.text import search_any, where_opt

MONEY_SUM = "decimal(28,2)"


def _count_if(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


def _money_sum(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)


def schedule_counts_per_asset(schedules: DataFrame, as_of) -> DataFrame:
    """Per asset: schedules, overdue, due soon and completed counts."""
    s = schedules
    return s.groupBy(F.col("asset_id").alias("_asset")).agg(
        F.count(F.lit(1)).alias("pm_count"),
        _count_if(is_overdue(s.status, s.next_due_date, as_of)).alias("overdue_pm"),
        _count_if(is_due_soon(s.status, s.next_due_date, s.alert_days, as_of)).alias("due_soon_pm"),
        _count_if(s.status == "Completed").alias("completed_pm"),
    )


def _per_rig_maintenance(assets: DataFrame, schedules: DataFrame, as_of) -> DataFrame:
    per_asset = schedule_counts_per_asset(schedules, as_of)
    a = assets.where(F.col("rig_id").isNotNull()).select(
        F.col("id").alias("_asset_row"), F.col("rig_id").alias("_rig"))
    joined = a.join(per_asset, a["_asset_row"] == per_asset["_asset"], "left")
    return joined.groupBy("_rig").agg(
        F.count(F.lit(1)).alias("asset_count"),
        F.coalesce(F.sum("pm_count"), F.lit(0)).cast("long").alias("pm_count"),
        F.coalesce(F.sum("overdue_pm"), F.lit(0)).cast("long").alias("overdue_pm"),
        F.coalesce(F.sum("due_soon_pm"), F.lit(0)).cast("long").alias("due_soon_pm"),
        F.coalesce(F.sum("completed_pm"), F.lit(0)).cast("long").alias("completed_pm"),
    )


def _attach_to_rigs(rigs: DataFrame, per_rig: DataFrame, zero_cols: list[str]) -> DataFrame:
    out = rigs.join(per_rig, rigs["id"] == per_rig["_rig"], "left").drop("_rig")
    return out.fillna(0, subset=zero_cols)


def rig_health(rigs: DataFrame, assets: DataFrame, schedules: DataFrame, as_of) -> DataFrame:
    """Which rigs carry overdue or imminent maintenance on ``as_of``.

    One row per rig, rigs without assets included with zeros.
    """
    per_rig = _per_rig_maintenance(assets, schedules, as_of)
    out = _attach_to_rigs(rigs, per_rig, ["asset_count", "overdue_pm", "due_soon_pm"])
    out = out.select(
        "rig_id", "rig_number", F.col("name").alias("rig_name"),
        F.col("status").alias("rig_status"), "asset_count", "overdue_pm", "due_soon_pm")
    return global_position(out, rig_order())


def maintenance_by_rig(rigs: DataFrame, assets: DataFrame, schedules: DataFrame,
                       as_of) -> DataFrame:
    """Per rig: tasks of its assets, and how many are overdue, due soon or completed."""
    per_rig = _per_rig_maintenance(assets, schedules, as_of)
    out = _attach_to_rigs(rigs, per_rig, ["pm_count", "overdue_pm", "due_soon_pm",
                                          "completed_pm"])
    out = out.select(
        "rig_id", "rig_number", F.col("name").alias("rig_name"),
        F.col("status").alias("rig_status"), F.col("pm_count").alias("total_tasks"),
        F.col("overdue_pm").alias("overdue"), F.col("due_soon_pm").alias("due_soon"),
        F.col("completed_pm").alias("completed"))
    return global_position(out, rig_order())


def rig_overview(rigs: DataFrame, companies: DataFrame, assets: DataFrame,
                 schedules: DataFrame, as_of) -> DataFrame:
    """Per rig: its columns, company name, assets, tasks and overdue tasks."""
    per_rig = _per_rig_maintenance(assets, schedules, as_of)
    out = _attach_to_rigs(rigs, per_rig, ["asset_count", "pm_count", "overdue_pm"])
    comp = companies.select(F.col("id").alias("_company"), F.col("name").alias("company_name"))
    out = out.join(comp, out["company_id"] == comp["_company"], "left")
    out = out.select("id", "rig_id", "rig_number", "name", "status", "company_name",
                     "asset_count", "pm_count", "overdue_pm")
    return global_position(out, rig_order())


def assets_by_rig(rigs: DataFrame, assets: DataFrame) -> DataFrame:
    """Per rig: asset count, active and in-maintenance counts, total value."""
    a = assets.where(F.col("rig_id").isNotNull())
    per_rig = a.groupBy(F.col("rig_id").alias("_rig")).agg(
        F.count(F.lit(1)).alias("asset_count"),
        _count_if(a.status == "Active").alias("active"),
        _count_if(a.status == "Maintenance").alias("maintenance"),
        F.sum("value_usd").alias("_value"),
    )
    out = _attach_to_rigs(rigs, per_rig, ["asset_count", "active", "maintenance"])
    out = out.select(
        "rig_id", "rig_number", F.col("name").alias("rig_name"),
        F.col("status").alias("rig_status"), "asset_count", "active", "maintenance",
        F.coalesce(F.col("_value"), F.lit(0)).cast(MONEY_SUM).alias("total_value"))
    return global_position(out, rig_order())


def company_overview(companies: DataFrame, contracts: DataFrame, rigs: DataFrame,
                     assets: DataFrame, status: str | None = None,
                     search: str | None = None) -> DataFrame:
    """Per company: contracts, rigs and assets, each counted on its own."""
    def per_company(df: DataFrame, name: str) -> DataFrame:
        return (df.where(F.col("company_id").isNotNull())
                .groupBy(F.col("company_id").alias(f"_c_{name}"))
                .agg(F.count(F.lit(1)).alias(name)))

    c = companies
    if status:
        c = c.where(F.col("status") == F.lit(status))
    c = where_opt(c, search_any(["name", "contact_name"], search))
    out = c
    for df, name in ((contracts, "contract_count"), (rigs, "rig_count"),
                     (assets, "asset_count")):
        counts = per_company(df, name)
        out = out.join(counts, out["id"] == counts[f"_c_{name}"], "left").drop(f"_c_{name}")
    out = out.fillna(0, subset=["contract_count", "rig_count", "asset_count"]).select(
        "id", "company_code", "name", "status", "contract_count", "rig_count", "asset_count")
    return global_position(out, [F.col("name").asc(), F.col("company_code").asc()])


def asset_summary(assets: DataFrame) -> DataFrame:
    """One row of fleet-wide asset counts by stored status and total value."""
    a = assets
    return a.agg(
        F.count(F.lit(1)).alias("total"),
        _count_if(a.status == "Active").alias("active"),
        _count_if(a.status == "Maintenance").alias("maintenance"),
        _count_if(a.status == "Contracted").alias("contracted"),
        _count_if(a.status == "Inactive").alias("inactive"),
        _count_if(a.status == "Standby").alias("standby"),
        _money_sum(a.value_usd).alias("total_value"),
        F.count_distinct(a.rig_id).cast("long").alias("rigs_with_assets"),
    )


def rig_kpis(rigs: DataFrame) -> DataFrame:
    r = rigs
    return r.agg(
        F.count(F.lit(1)).alias("total"),
        _count_if(r.status == "Active").alias("active"),
        _count_if(r.status == "Maintenance").alias("maintenance"),
        _count_if(r.status == "Standby").alias("standby"),
    )


def contract_kpis(contracts: DataFrame, as_of, window_days: int = 30) -> DataFrame:
    c = contracts
    day = as_date(as_of)
    active = c.status == "Active"
    return c.agg(
        F.count(F.lit(1)).alias("total"),
        _count_if(active).alias("active"),
        _count_if(c.status == "Pending").alias("pending"),
        _count_if(c.status == "Expired").alias("expired"),
        _money_sum(F.when(active, c.value_usd)).alias("active_value"),
        _count_if(active & c.end_date.between(day, F.date_add(day, window_days)))
        .alias("expiring_soon"),
    )


def maintenance_kpis(schedules: DataFrame, as_of) -> DataFrame:
    s = schedules
    return s.agg(
        F.count(F.lit(1)).alias("total"),
        _count_if(is_overdue(s.status, s.next_due_date, as_of)).alias("overdue"),
        _count_if(is_due_soon(s.status, s.next_due_date, s.alert_days, as_of)).alias("due_soon"),
        _count_if(s.status == "Completed").alias("completed"),
    )


def transfer_kpis(transfers: DataFrame) -> DataFrame:
    t = transfers
    return t.agg(
        F.count(F.lit(1)).alias("total"),
        _count_if(t.status == "Pending").alias("pending"),
        _count_if(t.status == "Ops Approved").alias("ops_approved"),
        _count_if(t.status == "Completed").alias("completed"),
        _count_if(t.status == "Rejected").alias("rejected"),
    )


# Reference SQL, as DuckDB runs it over the tables registered under their names,
# written in plain join-then-count form as an independent check.
_RIG_ORDER_SQL = "row_number() over (order by r.rig_number asc nulls last, r.rig_id)"

RIG_HEALTH_SQL = f"""
select r.rig_id, r.rig_number, r.name as rig_name, r.status as rig_status,
  count(distinct a.id)::bigint as asset_count,
  count(s.id) filter (where s.status not in ('Completed','Cancelled')
    and s.next_due_date < date '2025-01-15')::bigint as overdue_pm,
  count(s.id) filter (where s.status not in ('Completed','Cancelled')
    and s.next_due_date >= date '2025-01-15'
    and s.next_due_date <= date '2025-01-15' + s.alert_days::integer)::bigint as due_soon_pm,
  {_RIG_ORDER_SQL}::bigint as position
from rigs r
left join assets a on a.rig_id = r.id
left join maintenance_schedules s on s.asset_id = a.id
group by r.id, r.rig_id, r.rig_number, r.name, r.status
"""

MAINTENANCE_BY_RIG_SQL = f"""
select r.rig_id, r.rig_number, r.name as rig_name, r.status as rig_status,
  count(s.id)::bigint as total_tasks,
  count(s.id) filter (where s.status not in ('Completed','Cancelled')
    and s.next_due_date < date '2025-01-15')::bigint as overdue,
  count(s.id) filter (where s.status not in ('Completed','Cancelled')
    and s.next_due_date >= date '2025-01-15'
    and s.next_due_date <= date '2025-01-15' + s.alert_days::integer)::bigint as due_soon,
  count(s.id) filter (where s.status = 'Completed')::bigint as completed,
  {_RIG_ORDER_SQL}::bigint as position
from rigs r
left join assets a on a.rig_id = r.id
left join maintenance_schedules s on s.asset_id = a.id
group by r.id, r.rig_id, r.rig_number, r.name, r.status
"""

RIG_OVERVIEW_SQL = f"""
select r.id, r.rig_id, r.rig_number, r.name, r.status, c.name as company_name,
  count(distinct a.id)::bigint as asset_count,
  count(s.id)::bigint as pm_count,
  count(s.id) filter (where s.status not in ('Completed','Cancelled')
    and s.next_due_date < date '2025-01-15')::bigint as overdue_pm,
  {_RIG_ORDER_SQL}::bigint as position
from rigs r
left join companies c on c.id = r.company_id
left join assets a on a.rig_id = r.id
left join maintenance_schedules s on s.asset_id = a.id
group by r.id, r.rig_id, r.rig_number, r.name, r.status, c.name
"""

ASSETS_BY_RIG_SQL = f"""
select r.rig_id, r.rig_number, r.name as rig_name, r.status as rig_status,
  count(a.id)::bigint as asset_count,
  count(a.id) filter (where a.status = 'Active')::bigint as active,
  count(a.id) filter (where a.status = 'Maintenance')::bigint as maintenance,
  coalesce(sum(a.value_usd), 0)::decimal(28,2) as total_value,
  {_RIG_ORDER_SQL}::bigint as position
from rigs r left join assets a on a.rig_id = r.id
group by r.id, r.rig_id, r.rig_number, r.name, r.status
"""

COMPANY_OVERVIEW_SQL = """
select c.id, c.company_code, c.name, c.status,
  count(distinct k.id)::bigint as contract_count,
  count(distinct r.id)::bigint as rig_count,
  count(distinct a.id)::bigint as asset_count,
  row_number() over (order by c.name, c.company_code)::bigint as position
from companies c
left join contracts k on k.company_id = c.id
left join rigs r on r.company_id = c.id
left join assets a on a.company_id = c.id
group by c.id, c.company_code, c.name, c.status
"""

ASSET_SUMMARY_SQL = """
select count(*)::bigint as total,
  count(*) filter (where status = 'Active')::bigint as active,
  count(*) filter (where status = 'Maintenance')::bigint as maintenance,
  count(*) filter (where status = 'Contracted')::bigint as contracted,
  count(*) filter (where status = 'Inactive')::bigint as inactive,
  count(*) filter (where status = 'Standby')::bigint as standby,
  coalesce(sum(value_usd), 0)::decimal(28,2) as total_value,
  count(distinct rig_id)::bigint as rigs_with_assets
from assets
"""

RIG_KPIS_SQL = """
select count(*)::bigint as total,
  count(*) filter (where status = 'Active')::bigint as active,
  count(*) filter (where status = 'Maintenance')::bigint as maintenance,
  count(*) filter (where status = 'Standby')::bigint as standby
from rigs
"""

CONTRACT_KPIS_SQL = """
select count(*)::bigint as total,
  count(*) filter (where status = 'Active')::bigint as active,
  count(*) filter (where status = 'Pending')::bigint as pending,
  count(*) filter (where status = 'Expired')::bigint as expired,
  coalesce(sum(value_usd) filter (where status = 'Active'), 0)::decimal(28,2) as active_value,
  count(*) filter (where status = 'Active' and end_date between date '2025-01-15'
    and date '2025-01-15' + 30)::bigint as expiring_soon
from contracts
"""

MAINTENANCE_KPIS_SQL = """
select count(*)::bigint as total,
  count(*) filter (where status not in ('Completed','Cancelled')
    and next_due_date < date '2025-01-15')::bigint as overdue,
  count(*) filter (where status not in ('Completed','Cancelled')
    and next_due_date >= date '2025-01-15'
    and next_due_date <= date '2025-01-15' + alert_days::integer)::bigint as due_soon,
  count(*) filter (where status = 'Completed')::bigint as completed
from maintenance_schedules
"""

TRANSFER_KPIS_SQL = """
select count(*)::bigint as total,
  count(*) filter (where status = 'Pending')::bigint as pending,
  count(*) filter (where status = 'Ops Approved')::bigint as ops_approved,
  count(*) filter (where status = 'Completed')::bigint as completed,
  count(*) filter (where status = 'Rejected')::bigint as rejected
from transfers
"""


def maintenance_cost_by_rig(rigs: DataFrame, assets: DataFrame, schedules: DataFrame,
                            logs: DataFrame) -> DataFrame:
    """Per rig: completions logged against its assets' schedules, with their
    hours and cost, for maintenance spend review. Rigs without any give zeros.

    Logs are summed per schedule, schedules per asset, assets per rig, so every
    shuffle carries partial sums only.
    """
    per_schedule = logs.groupBy(F.col("schedule_id").alias("_sid")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("actual_hours").alias("_h"),
        F.sum("actual_cost").alias("_c"))
    s = schedules.select(F.col("id").alias("_sid"), F.col("asset_id").alias("_aid"))
    per_asset = s.join(per_schedule, "_sid").groupBy("_aid").agg(
        F.sum("_n").alias("_n"), F.sum("_h").alias("_h"), F.sum("_c").alias("_c"))
    a = assets.where(F.col("rig_id").isNotNull()).select(F.col("id").alias("_aid"),
                                                          F.col("rig_id").alias("_rig"))
    per_rig = a.join(per_asset, "_aid").groupBy("_rig").agg(
        F.sum("_n").alias("_n"), F.sum("_h").alias("_h"), F.sum("_c").alias("_c"))
    j = rigs.join(per_rig, rigs["id"] == per_rig["_rig"], "left")
    out = j.select(
        "rig_id", "rig_number", F.col("name").alias("rig_name"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("completions"),
        F.coalesce(F.col("_h"), F.lit(0)).cast("decimal(28,2)").alias("actual_hours"),
        F.coalesce(F.col("_c"), F.lit(0)).cast("decimal(28,2)").alias("actual_cost"))
    return global_position(out, rig_order())


AGING_BUCKETS = [(1, 7, "1-7"), (8, 30, "8-30"), (31, 90, "31-90"), (91, None, "over 90")]


def overdue_aging(rigs: DataFrame, assets: DataFrame, schedules: DataFrame, as_of) -> DataFrame:
    """Per rig: overdue schedules of its assets by days overdue on ``as_of``
    (1-7, 8-30, 31-90, over 90), for planning which backlog to clear first."""
    s = schedules.where(is_overdue(F.col("status"), F.col("next_due_date"), as_of))
    late = F.datediff(as_date(as_of), F.col("next_due_date"))
    cols = []
    for lo, hi, name in AGING_BUCKETS:
        cond = (late >= lo) if hi is None else late.between(lo, hi)
        cols.append(_count_if(cond).alias(name.replace("-", "_to_").replace(" ", "_")))
    per_asset = s.groupBy(F.col("asset_id").alias("_aid")).agg(*cols)
    names = [c for c in per_asset.columns if c != "_aid"]
    a = assets.where(F.col("rig_id").isNotNull()).select(F.col("id").alias("_aid"),
                                                          F.col("rig_id").alias("_rig"))
    per_rig = a.join(per_asset, "_aid").groupBy("_rig").agg(
        *[F.sum(c).alias(c) for c in names])
    j = rigs.join(per_rig, rigs["id"] == per_rig["_rig"], "left")
    out = j.select("rig_id", "rig_number", F.col("name").alias("rig_name"),
                   *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(f"overdue_{c}")
                     for c in names])
    return global_position(out, rig_order())


MAINTENANCE_COST_BY_RIG_SQL = f"""
select r.rig_id, r.rig_number, r.name as rig_name, count(l.id)::bigint as completions,
  coalesce(sum(l.actual_hours), 0)::decimal(28,2) as actual_hours,
  coalesce(sum(l.actual_cost), 0)::decimal(28,2) as actual_cost,
  {_RIG_ORDER_SQL}::bigint as position
from rigs r
left join assets a on a.rig_id = r.id
left join maintenance_schedules s on s.asset_id = a.id
left join maintenance_logs l on l.schedule_id = s.id
group by r.id, r.rig_id, r.rig_number, r.name
"""

OVERDUE_AGING_SQL = f"""
with o as (
  select s.asset_id, (date '2025-01-15' - s.next_due_date) as late
  from maintenance_schedules s
  where s.status not in ('Completed','Cancelled') and s.next_due_date < date '2025-01-15')
select r.rig_id, r.rig_number, r.name as rig_name,
  count(o.late) filter (where o.late between 1 and 7)::bigint as overdue_1_to_7,
  count(o.late) filter (where o.late between 8 and 30)::bigint as overdue_8_to_30,
  count(o.late) filter (where o.late between 31 and 90)::bigint as overdue_31_to_90,
  count(o.late) filter (where o.late >= 91)::bigint as overdue_over_90,
  {_RIG_ORDER_SQL}::bigint as position
from rigs r
left join assets a on a.rig_id = r.id
left join o on o.asset_id = a.id
group by r.id, r.rig_id, r.rig_number, r.name
"""

# What reading the exported JSON lines back must give: rig health without position.
EXPORT_RESULTS_JSON_SQL = f"""
select rig_id, rig_number, rig_name, rig_status, asset_count, overdue_pm, due_soon_pm
from ({RIG_HEALTH_SQL})
"""

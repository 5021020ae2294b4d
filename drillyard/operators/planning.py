"""Planning reports: what equipment has cost, how it was used and maintained, and
what falls due next.

Histories are read as steps: a completion is judged by the one before it, a status
lasts until the next one. Neighbours are found by number, not in one window per
key, so a schedule or asset with very many rows spreads over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillyard.functions.ordering import position_within
from drillyard.functions.predicates import as_date, days_until, is_open
from drillyard.functions.text import trim_ws
from drillyard.operators.bom import COST_SUM, bom_lines_per_asset
from drillyard.sources import api_log


def asset_lifecycle_costs(assets: DataFrame, schedules: DataFrame, logs: DataFrame,
                          items: DataFrame) -> DataFrame:
    """Per asset: acquisition value, logged maintenance cost and component cost."""
    per_schedule = logs.groupBy("schedule_id").agg(F.sum("actual_cost").alias("_spent"))
    spent = (schedules.select(F.col("id").alias("schedule_id"), F.col("asset_id").alias("_owner"))
             .join(per_schedule, "schedule_id").groupBy("_owner").agg(F.sum("_spent").alias("_spent")))
    parts = bom_lines_per_asset(items).select("_asset", "_cost")
    a = assets.select(F.col("id").alias("asset_id"), F.col("asset_id").alias("asset_code"),
                      F.col("value_usd").alias("acquisition_value"))
    j = (a.join(spent, a["asset_id"] == spent["_owner"], "left")
         .join(parts, a["asset_id"] == parts["_asset"], "left")
         .withColumn("maintenance_cost", F.coalesce("_spent", F.lit(0)).cast("decimal(28,2)"))
         .withColumn("bom_cost", F.coalesce("_cost", F.lit(0)).cast(COST_SUM)))
    total = F.col("acquisition_value") + F.col("maintenance_cost") + F.col("bom_cost")
    return j.select("asset_id", "asset_code", "acquisition_value", "maintenance_cost", "bom_cost",
                    total.cast(COST_SUM).alias("total_cost"))


def rig_of_schedule(schedules: DataFrame, assets: DataFrame, rigs: DataFrame) -> DataFrame:
    """Schedules whose asset is on an existing rig, with ``id`` and ``rig_id`` of that rig."""
    a = assets.select(F.col("id").alias("asset_id"), F.col("rig_id").alias("id"))
    return schedules.join(a, "asset_id").join(rigs.select("id", "rig_id"), "id")


def maintenance_compliance(logs: DataFrame, schedules: DataFrame, assets: DataFrame,
                           rigs: DataFrame) -> DataFrame:
    """Per rig and month: completions, and how many were on time or late.

    A completion is due when the one before it said, or else one interval after it;
    the first of a schedule has no due date.
    """
    done = position_within(
        logs.select("schedule_id", "completion_date", "created_at", "id", "next_due_date"),
        ["schedule_id"], [F.col("completion_date"), F.col("created_at"), F.col("id")], "n")
    before = done.select("schedule_id", (F.col("n") + 1).alias("n"), F.col("completion_date").alias("_last"),
                         F.col("next_due_date").alias("_due"))
    done = done.select("schedule_id", "n", "completion_date").join(before, ["schedule_id", "n"], "left")
    on = rig_of_schedule(schedules.select(F.col("id").alias("schedule_id"), "asset_id", "frequency_days"),
                         assets, rigs)
    due = F.coalesce("_due", F.date_add("_last", F.col("frequency_days")))
    return (done.join(on, "schedule_id")
            .groupBy("id", "rig_id", F.trunc("completion_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("completions"),
                 F.count_if(F.col("completion_date") <= due).alias("on_time"),
                 F.count_if(F.col("completion_date") > due).alias("late")))


def _months(first, last):
    return F.explode(F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("interval 1 month")))


def maintenance_forecast(schedules: DataFrame, assets: DataFrame, rigs: DataFrame, as_of,
                         days: int = 365) -> DataFrame:
    """Per rig and month: how often open tasks fall due, with expected hours and cost.

    Late tasks fall due on ``as_of``; tasks come back every ``frequency_days``, or never
    if that is below 1. Due days are counted per month, not listed.
    """
    day = as_date(as_of)
    end = F.date_add(day, days - 1)
    s = (schedules.where(is_open(F.col("status")) & F.col("next_due_date").isNotNull())
         .withColumn("_first", F.greatest("next_due_date", day)).where(F.col("_first") <= end))

    def times_until(last):
        often = F.floor(F.datediff(last, "_first") / F.col("frequency_days")) + 1
        return F.when(last < F.col("_first"), 0).when(F.col("frequency_days") >= 1, often).otherwise(1)

    s = rig_of_schedule(s.select("asset_id", "_first", "frequency_days", "estimated_hours", "estimated_cost"),
                        assets, rigs).withColumn("month", _months(F.col("_first"), end))
    tasks = times_until(F.least(F.last_day("month"), end)) - times_until(F.date_sub("month", 1))
    s = s.withColumn("_tasks", tasks.cast("int")).where("_tasks > 0")

    def expected(estimate: str):
        return F.coalesce(F.sum(F.col(estimate) * F.col("_tasks")), F.lit(0)).cast("decimal(38,2)")

    return s.groupBy("id", "rig_id", "month").agg(
        F.sum("_tasks").alias("tasks"), expected("estimated_hours").alias("hours"),
        expected("estimated_cost").alias("cost"))


def fleet_utilization(history: DataFrame, assets: DataFrame, as_of) -> DataFrame:
    """Per category, month and status: the days that assets spent in it until ``as_of``.

    Audit rows whose new values hold a status text set it; of several at one instant
    the greatest id holds.
    """
    now = as_date(as_of).cast("timestamp")
    image = F.try_parse_json("new_values")
    is_text = F.schema_of_variant(F.try_variant_get(image, "$.status", "variant")) == "STRING"
    steps = (history.where(F.col("created_at") < now)
             .select("asset_id", "id", F.col("created_at").alias("start"),
                     F.when(is_text, F.try_variant_get(image, "$.status", "string")).alias("status"))
             .where(F.col("status").isNotNull())
             .groupBy("asset_id", "start").agg(F.max_by("status", "id").alias("status")))
    steps = position_within(steps, ["asset_id"], [F.col("start")], "n")
    after = steps.select("asset_id", (F.col("n") - 1).alias("n"), F.col("start").alias("end"))
    spans = (steps.join(after, ["asset_id", "n"], "left").withColumn("end", F.coalesce("end", now))
             .join(assets.select(F.col("id").alias("asset_id"), "category"), "asset_id")
             .withColumn("month", _months(F.col("start"), F.col("end"))))
    first = F.greatest("start", F.col("month").cast("timestamp"))
    last = F.least("end", F.add_months("month", 1).cast("timestamp"))
    spent = spans.withColumn("_time", F.unix_micros(last) - F.unix_micros(first)).where("_time > 0")
    # whole microseconds add up the same in any order
    return spent.groupBy("category", "month", "status").agg(
        (F.sum(F.col("_time").cast("decimal(20,0)")).cast("double") / 86_400_000_000).alias("asset_days"))


def due_notifications(schedules: DataFrame, assets: DataFrame, contracts: DataFrame,
                      notifications: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Warnings about tasks that need attention and contracts about to expire, apart
    from those that an unread broadcast already gives."""
    day = as_date(as_of)
    named = assets.select(F.col("id").alias("asset_id"), F.concat_ws(" ", "asset_id", "name").alias("_asset"))
    tasks = (schedules.where(is_open(F.col("status"))
                             & (F.col("next_due_date") <= F.date_add(day, F.col("alert_days"))))
             .select("id", "asset_id").join(named, "asset_id", "left"))
    ending = contracts.where((F.col("status") == "Active")
                             & F.col("end_date").between(day, F.date_add(day, days)))

    def warning(rows: DataFrame, entity: str, icon: str, title: str, text) -> DataFrame:
        return rows.select(F.lit(entity).alias("entity_type"), F.col("id").alias("entity_id"),
                           F.lit("warning").alias("type"), F.lit(icon).alias("icon"),
                           F.lit(title).alias("title"), text.alias("description"))

    found = warning(tasks, "maintenance", "tools", "Maintenance Alert",
                    F.concat("_asset", F.lit(" require scheduled service"))).unionByName(
        warning(ending, "contract", "exclamation-triangle", "Contract Expiry Warning",
                F.concat("contract_no", F.lit(" expires in "),
                         days_until(F.col("end_date"), as_of).cast("string"), F.lit(" days"))))
    unread = notifications.where(F.col("user_id").isNull() & ~F.col("is_read"))
    return found.join(unread.select("entity_type", "entity_id"), ["entity_type", "entity_id"], "left_anti")


def _exact_medians(values: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """Median of ``value`` per ``key``, found by place, so that a busy key is spread too."""
    known = values.where(F.col(key).isNotNull())
    counts = known.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    placed = position_within(known.select(key, value, order), [key], [F.col(value).asc(), F.col(order).asc()], "_place")
    middle = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    return (placed.join(counts, key).where(F.col("_place").between(*middle))
            .groupBy(key).agg(F.avg(value).alias("_median")))


def transfer_cycle_times(requests: DataFrame, decisions: DataFrame) -> DataFrame:
    """Hours from each transfer's request to its first and final decision, with the
    median of the person who decided.

    ``requests`` holds accepted requests (transfer_id, seq, ts), ``decisions`` accepted
    decisions (transfer_id, kind, seq, ts, actor_id). The earliest one of a kind counts.
    """
    out = requests.groupBy("transfer_id").agg(F.min("ts").alias("requested_at"))
    for stage, kind in (("first", "approve-ops"), ("final", "approve-mgr")):
        made = decisions.where(F.col("kind") == kind).groupBy("transfer_id").agg(
            F.min(F.struct("ts", "seq", "actor_id")).alias("_d"))
        took = (F.unix_micros("_d.ts") - F.unix_micros("requested_at")) / F.lit(3_600_000_000)
        out = out.join(made, "transfer_id", "left").withColumn(f"{stage}_approver", F.col("_d.actor_id")).withColumn(
            f"{stage}_hours", took).drop("_d")
    for stage in ("first", "final"):
        medians = _exact_medians(out, f"{stage}_approver", f"{stage}_hours", "transfer_id")
        out = out.join(medians.withColumnRenamed("_median", f"{stage}_median_hours"), f"{stage}_approver", "left")
    return out.select("transfer_id", "requested_at", *[
        f"{stage}_{name}" for stage in ("first", "final") for name in ("approver", "hours", "median_hours")])


def archived_transfer_calls(calls: DataFrame, transfers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted requests and decisions of an archived call log, by transfer code.

    Calls name a transfer by code or by the id of a stored one.
    """
    accepted = api_log.with_routes(api_log.distinct_calls(calls.where(F.col("status_code").isin(200, 201)))).where(
        (F.col("method") == "POST") & (F.col("resource") == "transfers"))
    code = trim_ws(api_log.body_fields(F.col("body"), ["transferId"])["transferId"])
    requests = accepted.where(F.col("target_key").isNull()).select(code.alias("transfer_id"), "seq", "ts")
    stored = transfers.select(F.col("id").alias("target_key"), F.col("transfer_id").alias("_code"))
    decisions = (accepted.where(F.col("action").isin("approve-ops", "approve-mgr")).join(stored, "target_key", "left")
                 .select(F.coalesce("_code", "target_key").alias("transfer_id"), F.col("action").alias("kind"), "seq",
                         "ts", "actor_id"))
    return requests.where(F.col("transfer_id").isNotNull()), decisions


# Reference SQL for DuckDB over the tables registered under their names.
ASSET_LIFECYCLE_COSTS_SQL = """
with m as (select s.asset_id as k, sum(l.actual_cost) as c
           from maintenance_logs l join maintenance_schedules s on s.id = l.schedule_id group by 1),
b as (select asset_id as k, sum(quantity * unit_cost_usd) as c from bom_items group by 1)
select a.id as asset_id, a.asset_id as asset_code, a.value_usd as acquisition_value,
  coalesce(m.c, 0) as maintenance_cost, coalesce(b.c, 0) as bom_cost,
  a.value_usd + coalesce(m.c, 0) + coalesce(b.c, 0) as total_cost
from assets a left join m on m.k = a.id left join b on b.k = a.id
"""

MAINTENANCE_COMPLIANCE_SQL = """
with o as (
  select schedule_id, completion_date as day, lag(completion_date) over w as last_day,
    lag(next_due_date) over w as due
  from maintenance_logs
  window w as (partition by schedule_id order by completion_date, created_at, id)),
d as (select r.id, r.rig_id, day, coalesce(o.due, o.last_day + s.frequency_days) as due
      from o join maintenance_schedules s on s.id = o.schedule_id
      join assets a on a.id = s.asset_id join rigs r on r.id = a.rig_id)
select id, rig_id, date_trunc('month', day)::date as month, count(*) as completions,
  count(*) filter (where day <= due) as on_time, count(*) filter (where day > due) as late
from d group by all
"""

MAINTENANCE_FORECAST_SQL = """
with s as (
  select r.id, r.rig_id, estimated_hours as h, estimated_cost as c,
    unnest(generate_series(greatest(next_due_date, date '2025-01-15')::timestamp, timestamp '2026-01-14',
      to_days(case when frequency_days < 1 then 9999 else frequency_days end))) as day
  from maintenance_schedules m join assets a on a.id = m.asset_id join rigs r on r.id = a.rig_id
  where m.status not in ('Completed', 'Cancelled'))
select id, rig_id, date_trunc('month', day)::date as month, count(*) as tasks,
  coalesce(sum(h), 0) as hours, coalesce(sum(c), 0) as cost
from s group by all
"""

FLEET_UTILIZATION_SQL = """
with h as (
  select asset_id, id, timezone('UTC', created_at) as t,
    case when json_valid(new_values) and json_type(new_values, '$.status') = 'VARCHAR'
         then json_extract_string(new_values, '$.status') end as s
  from asset_history),
k as (select asset_id, t, arg_max(s, id) as s from h
      where s is not null and t < timestamp '2025-01-15' group by all),
n as (select *, coalesce(lead(t) over (partition by asset_id order by t), timestamp '2025-01-15') as e from k),
m as (select *, unnest(generate_series(date_trunc('month', t), e, interval 1 month)) as mo from n),
p as (select a.category, mo::date as month, s as status,
        epoch_us(least(e, mo + interval 1 month)) - epoch_us(greatest(t, mo)) as us
      from m join assets a on a.id = m.asset_id)
select category, month, status, sum(us)::double / 86400000000 as asset_days
from p where us > 0 group by all
"""

DUE_NOTIFICATIONS_SQL = """
with f as (
  select 'maintenance' as entity_type, s.id as entity_id, 'warning' as type, 'tools' as icon,
    'Maintenance Alert' as title, a.asset_id || ' ' || a.name || ' require scheduled service' as description
  from maintenance_schedules s left join assets a on a.id = s.asset_id
  where s.status not in ('Completed', 'Cancelled') and next_due_date <= date '2025-01-15' + alert_days
  union all
  select 'contract', id, 'warning', 'exclamation-triangle', 'Contract Expiry Warning',
    contract_no || ' expires in ' || (end_date - date '2025-01-15') || ' days'
  from contracts where status = 'Active' and end_date between date '2025-01-15' and date '2025-02-14')
select * from f where not exists (
  select 1 from notifications n where n.user_id is null and not n.is_read
    and n.entity_type = f.entity_type and n.entity_id = f.entity_id)
"""

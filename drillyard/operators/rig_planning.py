"""When rigs are free for new contracts, and on which days to visit them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drillyard.functions.predicates import as_date, is_open
from drillyard.operators.planning import rig_of_schedule


def rig_availability(rigs: DataFrame, contracts: DataFrame, as_of) -> DataFrame:
    """Periods from ``as_of`` on in which a rig is held by the same number of contracts.

    0 is free, 2 or more double-booked. The last period of a rig has no end. Starts and
    ends are summed per day first, so a rig has at most one row per day to go through.
    """
    day = as_date(as_of)
    held = contracts.where(~F.col("status").isin("Expired", "Terminated")
                           & (F.col("end_date") >= F.greatest("start_date", day)))
    changes = held.select(F.col("rig_id").alias("id"), F.inline(F.array(
        F.struct(F.greatest("start_date", day).alias("from_date"), F.lit(1).alias("change")),
        F.struct(F.date_add("end_date", 1).alias("from_date"), F.lit(-1).alias("change")))))
    days = (changes.union(rigs.select("id", day, F.lit(0)))
            .groupBy("id", "from_date").agg(F.sum("change").alias("change"))
            .where((F.col("change") != 0) | (F.col("from_date") == day)))
    in_order = Window.partitionBy("id").orderBy("from_date")
    return days.join(rigs.select("id", "rig_id"), "id").select(
        "id", "rig_id", "from_date", F.date_sub(F.lead("from_date").over(in_order), 1).alias("to_date"),
        F.sum("change").over(in_order).alias("contracts"))


def visit_dates(schedules: DataFrame, assets: DataFrame, rigs: DataFrame, as_of) -> DataFrame:
    """Each open task of a rig with the day of the visit that does it.

    A task can be done from ``alert_days`` before its due date until that date, a late
    one on ``as_of`` only. The next visit is always on the earliest last possible day of
    the tasks left, which takes the fewest visits. Of tasks that can start on the same
    day only the most urgent matters for that, so a rig's visits are worked out from at
    most one entry per day, however many tasks it has.
    """
    day = as_date(as_of)
    alert = F.greatest("alert_days", F.lit(0))
    tasks = rig_of_schedule(
        schedules.where(is_open(F.col("status"))).select(
            F.col("id").alias("schedule_id"), "asset_id", "estimated_hours", "estimated_cost",
            F.greatest(F.date_sub("next_due_date", alert), day).alias("first_day"),
            F.greatest("next_due_date", day).alias("last_day")), assets, rigs)
    urgent = tasks.groupBy("id", "first_day").agg(F.min("last_day").alias("last_day"))
    visits = urgent.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("last_day", "first_day"))).alias("_days"))
    none = F.array().cast("array<date>")
    visits = visits.select("id", F.aggregate("_days", none, lambda made, task: F.when(
        (F.size(made) == 0) | (task["first_day"] > F.element_at(made, -1)),
        F.concat(made, F.array(task["last_day"]))).otherwise(made)).alias("_visits"))
    return tasks.join(visits, "id").select(
        "id", "rig_id", "schedule_id", "estimated_hours", "estimated_cost",
        F.array_min(F.filter("_visits", lambda visit: visit >= F.col("first_day"))).alias("visit_date"))


def maintenance_visits(planned: DataFrame) -> DataFrame:
    """Tasks, expected hours and cost of each visit in ``visit_dates``."""
    def expected(estimate: str):
        return F.coalesce(F.sum(estimate), F.lit(0)).cast("decimal(38,2)")

    return planned.groupBy("id", "rig_id", "visit_date").agg(
        F.count(F.lit(1)).alias("tasks"), expected("estimated_hours").alias("hours"),
        expected("estimated_cost").alias("cost"))


# Reference SQL for DuckDB over the tables registered under their names.
RIG_AVAILABILITY_SQL = """
with held as (select rig_id, greatest(start_date, date '2025-01-15') as first, end_date + 1 as free from contracts
              where status not in ('Expired', 'Terminated') and end_date >= start_date and end_date >= date '2025-01-15'),
days as (select id, date '2025-01-15' as day from rigs
         union select rig_id, first from held union select rig_id, free::date from held),
n as (select r.id, r.rig_id, day, (select count(*) from held where held.rig_id = r.id and day >= first and day < free) as contracts
      from days join rigs r on r.id = days.id),
c as (select *, lag(contracts) over (partition by id order by day) as before from n)
select id, rig_id, day as from_date, (lead(day) over (partition by id order by day) - 1)::date as to_date, contracts
from c where before is distinct from contracts
"""

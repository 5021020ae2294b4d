"""Reviews of transfers: what speaks against open ones, and whether the approvals of
stored ones match the archived calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillyard.functions.predicates import as_date, days_until, is_overdue
from drillyard.functions.text import trim_ws
from drillyard.sources import api_log


def open_transfer_review(transfers: DataFrame, assets: DataFrame, contracts: DataFrame, schedules: DataFrame,
                         as_of) -> DataFrame:
    """Per transfer that awaits a decision: rival requests for its asset, whether the asset
    has moved since, its overdue tasks, whether it would leave the rig of its contract, and
    the days since it was required."""
    waiting = transfers.where(F.col("status").isin("Pending", "Ops Approved")).select(
        "id", "transfer_id", "asset_id", "current_location", "dest_rig_id", "required_date")
    requests = waiting.groupBy("asset_id").agg(F.count(F.lit(1)).alias("_requests"))
    late = (schedules.where(is_overdue(F.col("status"), F.col("next_due_date"), as_of))
            .groupBy("asset_id").agg(F.count(F.lit(1)).alias("_late")))
    holding = contracts.where((F.col("status") == "Active") & (F.col("end_date") >= as_date(as_of))).select(
        F.col("id").alias("contract_id"), F.col("rig_id").alias("_contract_rig"))
    at = assets.select(F.col("id").alias("asset_id"), "location", "contract_id")
    return (waiting.join(requests, "asset_id").join(late, "asset_id", "left").join(at, "asset_id", "left")
            .join(holding, "contract_id", "left").select(
        "id", "transfer_id", (F.col("_requests") - 1).alias("rivals"),
        (~F.coalesce(F.col("location") == F.col("current_location"), F.lit(False))).alias("moved"),
        F.coalesce("_late", F.lit(0)).cast("long").alias("overdue_tasks"),
        F.coalesce(F.col("_contract_rig") != F.col("dest_rig_id"), F.lit(False)).alias("leaves_contract"),
        F.greatest(-days_until(F.col("required_date"), as_of), F.lit(0)).alias("days_late")))


def _step_calls(transfers: DataFrame, calls: DataFrame) -> DataFrame:
    """The last accepted call (id, step, call) of each step of a stored transfer.

    Requests name a transfer by its code, decisions by code or id. Only the last call of
    each name is joined.
    """
    accepted = api_log.with_routes(calls.where(F.col("status_code").isin(200, 201) & (F.col("method") == "POST")))
    body = api_log.body_fields(F.col("body"), ["transferId", "action"])
    step = (F.when(F.col("path_base") == "/api/transfers", "request")
            .when((F.col("resource") == "transfers") & (F.col("action") == "approve-ops"), "ops")
            .when((F.col("resource") == "transfers") & (F.col("action") == "approve-mgr"), "mgr"))
    last = (accepted.select(step.alias("step"), "target_key", "seq", "ts", "actor_id", body.alias("_body"))
            .where(F.col("step").isNotNull())
            .withColumn("_name", F.when(F.col("step") == "request", trim_ws(F.col("_body.transferId")))
                        .otherwise(F.col("target_key")))
            .groupBy("_name", "step")
            .agg(F.max(F.struct("seq", "ts", "actor_id", F.col("_body.action").alias("action"))).alias("call")))
    names = transfers.select("id", F.inline(F.array(
        F.struct(F.col("transfer_id").alias("_name"), F.lit(True).alias("_is_code")),
        F.struct(F.col("id").alias("_name"), F.lit(False).alias("_is_code")))))
    return (names.join(last, "_name").where(F.col("_is_code") | (F.col("step") != "request"))
            .groupBy("id", "step").agg(F.max("call").alias("call")))


def transfer_audit(transfers: DataFrame, calls: DataFrame) -> DataFrame:
    """Findings about the request and the decisions of every stored transfer.

    ``no_call``: no accepted call made the step. ``other_actor``, ``other_action`` and
    ``other_day``: its last call says otherwise than the transfer. ``same_person``: the
    approver also took an earlier step.
    """
    def step(name: str, person: str, action, day, earlier):
        return F.struct(F.lit(name).alias("step"), F.col(person).alias("person"), action.alias("action"),
                        day.alias("day"), earlier.alias("same"))

    asked, ops, mgr = (F.col(c) for c in ("requested_by", "ops_approved_by", "mgr_approved_by"))
    steps = transfers.select("id", "transfer_id", F.inline(F.array(
        step("request", "requested_by", F.lit(None).cast("string"), F.lit(None).cast("date"), F.lit(False)),
        step("ops", "ops_approved_by", F.col("ops_action"), F.col("ops_date"), ops == asked),
        step("mgr", "mgr_approved_by", F.col("mgr_action"), F.col("mgr_date"),
             F.coalesce(mgr == asked, F.lit(False)) | (F.col("ops_action").isNotNull() & (mgr == ops))))))
    decided = F.col("step") != "request"
    made = F.col("call").isNotNull()
    findings = F.array(
        F.when(~made, "no_call"),
        F.when(made & F.col("person").isNotNull() & ~F.col("person").eqNullSafe(F.col("call.actor_id")), "other_actor"),
        F.when(made & decided & ~F.col("action").eqNullSafe(F.col("call.action")), "other_action"),
        F.when(made & decided & ~F.col("day").eqNullSafe(F.to_date("call.ts")), "other_day"),
        F.when(F.col("same"), "same_person"))
    return (steps.where(~decided | F.col("action").isNotNull())
            .join(_step_calls(transfers, calls), ["id", "step"], "left")
            .select("id", "transfer_id", "step", F.explode(F.array_compact(findings)).alias("finding"),
                    F.col("call.seq").alias("seq")))


# Reference SQL for DuckDB over the tables registered under their names.
OPEN_TRANSFER_REVIEW_SQL = """
with o as (select * from transfers where status in ('Pending', 'Ops Approved'))
select id, transfer_id,
  (select count(*) from o x where x.asset_id = o.asset_id and x.id <> o.id) as rivals,
  not exists (select 1 from assets a where a.id = o.asset_id and a.location = o.current_location) as moved,
  (select count(*) from maintenance_schedules s where s.asset_id = o.asset_id and s.next_due_date < date '2025-01-15'
     and s.status not in ('Completed', 'Cancelled')) as overdue_tasks,
  exists (select 1 from assets a join contracts c on c.id = a.contract_id where a.id = o.asset_id and c.status = 'Active'
     and c.end_date >= date '2025-01-15' and c.rig_id <> o.dest_rig_id) as leaves_contract,
  greatest(coalesce(date '2025-01-15' - required_date, 0), 0)::int as days_late
from o
"""

TRANSFER_AUDIT_SQL = """
with c as (select distinct on (seq) seq, ts, actor_id, path, case when json_valid(body) then body::json end as j
           from transfer_calls where status_code in (200, 201) and method = 'POST'),
s as (select id, transfer_id, 'request' as step, requested_by as person, null as act, null::date as day, false as same from transfers
      union all select id, transfer_id, 'ops', ops_approved_by, ops_action, ops_date, ops_approved_by = requested_by
      from transfers where ops_action is not null
      union all select id, transfer_id, 'mgr', mgr_approved_by, mgr_action, mgr_date,
        mgr_approved_by = requested_by or (ops_action is not null and mgr_approved_by = ops_approved_by)
      from transfers where mgr_action is not null),
n as (select s.id, s.step, c.* from s join c on s.step = 'request' and c.path = '/api/transfers' and trim(j->>'$.transferId') = s.transfer_id
      union all select s.id, s.step, c.* from s join c on s.step <> 'request' and c.path = '/api/transfers/' || s.id || '/approve-' || s.step
      union all select s.id, s.step, c.* from s join c on s.step <> 'request'
        and c.path = '/api/transfers/' || s.transfer_id || '/approve-' || s.step),
l as (select distinct on (id, step) * from n order by id, step, seq desc),
k as (select s.*, l.seq, l.ts, l.actor_id, l.j->>'$.action' as said from s left join l on l.id = s.id and l.step = s.step)
select id, transfer_id, step, 'no_call' as finding, seq from k where seq is null
union all select id, transfer_id, step, 'other_actor', seq from k
  where seq is not null and person is not null and actor_id is distinct from person
union all select id, transfer_id, step, 'other_action', seq from k where seq is not null and step <> 'request' and said is distinct from act
union all select id, transfer_id, step, 'other_day', seq from k where seq is not null and step <> 'request' and ts::date is distinct from day
union all select id, transfer_id, step, 'same_person', seq from k where same
"""

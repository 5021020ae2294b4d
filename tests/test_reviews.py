import datetime as dt
import random
from decimal import Decimal

import pytest

from drillyard.operators import asset_versions, rig_planning, transfer_reviews
from drillyard.plans import planning_jobs
from tests.builders import table, ts
from tests.oracle import assert_matches

TODAY = dt.date(2025, 1, 15)


@pytest.mark.parametrize(("name", "module"), [
    ("asset_versions", asset_versions), ("rig_availability", rig_planning),
    ("open_transfer_review", transfer_reviews), ("transfer_audit", transfer_reviews)])
def test_job_matches_reference_sql(spark, data_dir, duck, name, module):
    assert_matches(getattr(planning_jobs, name)(spark, data_dir), duck, getattr(module, f"{name.upper()}_SQL"))


def test_versions_keep_what_later_rows_leave_out(spark):
    edits = [("1", ts(1), '{"status": "Active", "location": "Yard", "value_usd": "10.5"}'),
             ("1", ts(1), '{"status": "Active", "location": "Yard", "value_usd": "10.5"}'),
             ("2", ts(2), '{"status": "Active", "value_usd": "1.234", "location": 7}'), ("3", ts(3), "{broken"),
             ("5", ts(5), '{"status": "Idle"}'), ("4", ts(5), '{"status": "Standby", "value_usd": "9"}')]
    rows = [{"id": i, "asset_id": "a", "action": "Updated", "created_at": t, "new_values": v} for i, t, v in edits]
    rows += [{"id": i, "asset_id": "a", "action": "Transfer Completed", "created_at": t, "notes": n, "new_values": '{"status": "X"}'}
             for i, t, n in [("6", ts(6), "Transferred to Base via North via T1"), ("7", ts(7), "Gone"), ("8", ts(8), None)]]
    transfers = table(spark, "transfers", [{"id": "x", "transfer_id": "T1", "dest_rig_id": "old"},
                                           {"id": "y", "transfer_id": "T1", "dest_rig_id": "r"}])
    found = asset_versions.asset_versions(table(spark, "asset_history", rows), transfers).collect()
    assert sorted(tuple(r)[1:] for r in found) == [
        (ts(1), ts(5), "Active", "Yard", None, Decimal("10.50")), (ts(5), ts(6), "Idle", "Yard", None, Decimal("9.00")),
        (ts(6), None, "Idle", "Base via North", "r", Decimal("9.00"))]


def test_visits_follow_the_earliest_deadline(spark):
    rnd = random.Random(3)
    rigs = table(spark, "rigs", [{"id": f"r{n}", "rig_id": f"R-{n}"} for n in range(4)])
    assets = table(spark, "assets", [{"id": f"a{n}", "rig_id": f"r{n % 5}"} for n in range(10)])  # r4 does not exist
    tasks = [{"id": str(n), "asset_id": f"a{rnd.randrange(11)}", "alert_days": rnd.choice([-3, 0, 2, 9, 30]),
              "next_due_date": TODAY + dt.timedelta(rnd.randrange(-20, 90)), "estimated_hours": rnd.choice([None, Decimal(2)]),
              "status": rnd.choice(["Scheduled", "In Progress", "Completed", "Cancelled"])} for n in range(300)]
    expected = []
    for rig in range(4):
        left = [(max(t["next_due_date"], TODAY), max(t["next_due_date"] - dt.timedelta(max(t["alert_days"], 0)), TODAY),
                 t["estimated_hours"] or 0) for t in tasks
                if t["status"] in ("Scheduled", "In Progress") and t["asset_id"] in (f"a{rig}", f"a{rig + 5}")]
        while left:
            day = min(left)[0]
            done = [t for t in left if t[1] <= day]
            expected.append((f"r{rig}", f"R-{rig}", day, len(done), sum(t[2] for t in done), 0))
            left = [t for t in left if t[1] > day]
    planned = rig_planning.visit_dates(table(spark, "maintenance_schedules", tasks), assets, rigs, TODAY)
    assert sorted(map(tuple, rig_planning.maintenance_visits(planned).collect())) == sorted(expected)


def test_periods_join_where_one_contract_follows_another(spark):
    def day(n):
        return TODAY + dt.timedelta(n)

    rigs = table(spark, "rigs", [{"id": "r", "rig_id": "R"}, {"id": "s", "rig_id": "S"}])
    spans = [("r", -9, 3, "Active"), ("r", 4, 8, "Pending"), ("r", 7, 7, "Active"), ("r", 0, 99, "Expired"),
             ("r", 20, 10, "Active"), ("r", -9, -1, "Active"), ("none", 0, 9, "Active"), (None, 0, 9, "Active")]
    contracts = table(spark, "contracts", [
        {"id": str(n), "rig_id": r, "start_date": day(a), "end_date": day(b), "status": s}
        for n, (r, a, b, s) in enumerate(spans)])
    found = rig_planning.rig_availability(rigs, contracts, TODAY).collect()
    assert sorted(tuple(r)[1:] for r in found) == [
        ("R", day(0), day(6), 1), ("R", day(7), day(7), 2), ("R", day(8), day(8), 1), ("R", day(9), None, 0),
        ("S", day(0), None, 0)]


def test_audit_names_each_difference(spark):
    stored = table(spark, "transfers", [
        {"id": "t", "transfer_id": "T-1", "requested_by": "ann", "ops_action": "approve", "ops_approved_by": "bob",
         "ops_date": TODAY, "mgr_action": "approve", "mgr_approved_by": "bob", "mgr_date": TODAY},
        {"id": "u", "transfer_id": "T-2"}])
    log = [(1, "/api/transfers", '{"transferId": " T-1 "}', "ann", 201), (2, "/api/transfers/t/approve-ops", '{"action": "hold"}', "bob", 200),
           (3, "/api/transfers/T-1/approve-ops", '{"action": "reject"}', None, 200),
           (4, "/api/transfers/T-1/approve-mgr", '{"action": "approve"}', "bob", 409)]
    calls = table(spark, "transfer_calls", [  # made-up calls
        {"seq": n, "ts": ts(15 + n // 3), "actor_id": who, "method": "POST", "path": path, "body": body, "status_code": code}
        for n, path, body, who, code in log])
    found = transfer_reviews.transfer_audit(stored, calls).collect()
    assert sorted(tuple(r)[1:4] + (r.seq or 0,) for r in found) == [
        ("T-1", "mgr", "no_call", 0), ("T-1", "mgr", "same_person", 0), ("T-1", "ops", "other_action", 3),
        ("T-1", "ops", "other_actor", 3), ("T-1", "ops", "other_day", 3), ("T-2", "request", "no_call", 0)]

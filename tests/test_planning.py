import pytest

from drillyard.operators import planning
from drillyard.plans import planning_jobs
from drillyard.sources.tables import Fleet
from tests.builders import table, ts
from tests.oracle import assert_matches


@pytest.mark.parametrize("name", ["asset_lifecycle_costs", "maintenance_compliance", "maintenance_forecast",
                                  "fleet_utilization", "due_notifications"])
def test_job_matches_reference_sql(spark, data_dir, duck, name):
    assert_matches(getattr(planning_jobs, name)(spark, data_dir), duck, getattr(planning, f"{name.upper()}_SQL"))


def test_warnings_are_not_repeated_while_unread(spark, data_dir, tmp_path):
    assert planning_jobs.due_notifications(spark, data_dir, str(tmp_path)).count() > 0
    added = spark.read.parquet(f"{tmp_path}/notifications_appended")
    assert added.select("id").distinct().count() == added.count()
    f = Fleet(spark, data_dir)
    again = planning.due_notifications(f.maintenance_schedules, f.assets, f.contracts,
                                       f.notifications.unionByName(added), "2025-01-15")
    assert again.isEmpty()


def test_a_status_lasts_until_the_next_text(spark):
    assets = table(spark, "assets", [{"id": "a", "category": "Other"}])
    rows = [("1", ts(1), '{"status": "Active"}'), ("1", ts(1), '{"status": "Active"}'), ("2", ts(3), '{"status": 5}'),
            ("3", ts(4), "{broken"), ("4", ts(5, 12), '{"status": "Idle"}'), ("5", ts(5, 12), '{"status": "Standby"}'),
            ("6", ts(20), '{"status": "Active"}')]
    history = table(spark, "asset_history", [{"id": i, "asset_id": "a", "created_at": t, "new_values": v}
                                             for i, t, v in rows])
    found = {r.status: r.asset_days for r in planning.fleet_utilization(history, assets, "2025-01-15").collect()}
    assert found == {"Active": 4.5, "Standby": 9.5}


def test_cycle_times_take_the_earliest_decision_and_exact_medians(spark):
    from drillyard.operators import planning
    transfers = table(spark, "transfers", [{"id": "t1", "transfer_id": "TR-1"}])
    log = [(1, 0, "/api/transfers", '{"transferId": " TR-1 "}', 201), (2, 3, "/api/transfers/t1/approve-ops", "{}", 200),
           (3, 2, "/api/transfers/TR-1/approve-ops", "{}", 409), (4, 5, "/api/transfers/TR-1/approve-ops", "{}", 200),
           (5, 6, "/api/transfers", '{"transferId": "TR-2"}', 201), (6, 8, "/api/transfers/TR-2/approve-ops", "{}", 200),
           (6, 8, "/api/transfers/TR-2/approve-ops", "{}", 200), (7, 9, "/api/transfers/TR-2/approve-mgr", "{}", 200),
           (8, 9, "/api/transfers", '{"transferId": "TR-3"}', 201), (9, 9, "/api/transfers/TR-9/approve-mgr", "{}", 200)]
    calls = table(spark, "transfer_calls", [  # made-up calls
        {"seq": n, "ts": ts(15, hour), "actor_id": "u", "method": "POST", "path": path, "body": body, "status_code": status}
        for n, hour, path, body, status in log])
    found = planning.transfer_cycle_times(*planning.archived_transfer_calls(calls, transfers)).collect()
    assert sorted(tuple(r) for r in found) == [
        ("TR-1", ts(15, 0), "u", 3.0, 2.5, None, None, None), ("TR-2", ts(15, 6), "u", 2.0, 2.5, "u", 3.0, 3.0),
        ("TR-3", ts(15, 9), None, None, None, None, None, None)]

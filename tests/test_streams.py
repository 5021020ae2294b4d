"""Streams over a log whose files land hours late; all calls are made up."""

import json

import pytest

from drillyard.streaming import completions, rate_limits, transfer_states
from drillyard.streaming.call_log import close_log
from tests.builders import call, table, ts, user

TRANSFER = {"asset_id": "a1", "destination": "B", "status": "Pending", "created_at": ts(1), "updated_at": ts(1)}
EARLY = [(1, "TR-1", "approve-ops", "ops", 9), (5, "TR-3", "approve-ops", "ops", 10)]
LATER = [(2, "TR-1", "approve-mgr", "mgr", 11), (3, "TR-2", "approve-ops", "ops", 13)]


@pytest.fixture
def folders(tmp_path):
    return [f"{tmp_path}/{n}" for n in ("landing", "out", "checkpoint")]


def _land(spark, folder, calls):
    table(spark, "api_requests", calls).coalesce(1).write.mode("append").parquet(folder)


def _decisions(rows):
    body = json.dumps({"action": "approve", "comment": "yes"})
    return [call(n, "POST", f"/api/transfers/{code}/{step}", who, body, ts(15, hour)) for n, code, step, who, hour in rows]


def test_a_file_that_lands_three_hours_late_loses_no_event(spark, folders):
    landing, out, checkpoint = folders
    none = {n: table(spark, n, []) for n in ("assets", "rigs", "companies")}
    tables = none | {
        "users": table(spark, "users", [user("ops", "Operations Manager"), user("mgr", "Asset Manager")]),
        "transfers": table(spark, "transfers", [TRANSFER | {"id": f"t{n}", "transfer_id": f"TR-{n}"} for n in (1, 2, 3)])}
    too_late = _decisions([(4, "TR-2", "approve-ops", "ops", 2)])[0] | {"received_at": ts(15, 12)}
    _land(spark, landing, [*_decisions(LATER), too_late])
    transfer_states.start_transfer_states(spark, landing, tables, out, checkpoint)
    _land(spark, landing, [*_decisions(EARLY), too_late])
    transfer_states.start_transfer_states(spark, landing, tables, out, checkpoint)
    close_log(spark, landing)
    transfer_states.start_transfer_states(spark, landing, tables, out, checkpoint)
    found = transfer_states.emitted_transitions(spark, out)
    assert sorted((r.seq, r.verdict) for r in found.collect()) == [(1, "ok"), (2, "ok"), (3, "ok"), (5, "ok")]
    assert {r.transfer_id: r.status for r in transfer_states.final_states(spark, tables["transfers"], found).collect()} == {
        "TR-1": "Completed", "TR-2": "Ops Approved", "TR-3": "Ops Approved"}
    assert [r.seq for r in transfer_states.late_events(spark, out).collect()] == [4]


def test_the_last_windows_are_written_when_the_log_ends(spark, folders):
    landing, out, checkpoint = folders
    limits = {"api": 2, "auth": 1}
    _land(spark, landing, [call(n, "GET", "/api/rigs", "ops", at=ts(15, 12, n)) for n in range(3)])
    rate_limits.start_monitor(spark, landing, out, checkpoint, limits)
    assert rate_limits.breaches(spark, out).count() == 0
    _land(spark, landing, [call(9 + n, "GET", "/api/rigs", "ops", at=ts(15, 9, n)) for n in range(4)])
    close_log(spark, landing)
    rate_limits.start_monitor(spark, landing, out, checkpoint, limits)
    assert sorted((r.window_start, r.calls) for r in rate_limits.breaches(spark, out).collect()) == [
        (ts(15, 9), 4), (ts(15, 12), 3)]


def _week_of(spark, landing, calls):
    for at in range(7):
        _land(spark, landing, [c | {"seq": c["seq"] + 10 * at} for c in calls])


def test_transfer_files_that_landed_together_are_one_batch(spark, folders, tmp_path):
    landing, out, checkpoint = folders
    tables = {n: table(spark, n, []) for n in ("assets", "rigs", "companies", "users", "transfers")}
    _week_of(spark, landing, _decisions(EARLY))
    transfer_states.start_transfer_states(spark, landing, tables, out, checkpoint)
    # one batch of calls, and one without any that moves event time on
    assert len([f for f in (tmp_path / "checkpoint/states/commits").iterdir() if f.name.isdigit()]) <= 2


def test_completion_files_that_landed_together_are_one_batch(spark, folders, tmp_path):
    landing, out, checkpoint = folders
    _week_of(spark, landing, [call(1, "POST", "/api/maintenance/PM-1/complete", "nobody", "{}")])
    completions.start_completion_upserts(spark, landing, table(spark, "users", []), table(
        spark, "maintenance_schedules", []), out, checkpoint)
    assert len([f for f in (tmp_path / "checkpoint/rejects/commits").iterdir() if f.name.isdigit()]) == 1
    assert spark.read.parquet(f"{out}/rejects").count() == 7

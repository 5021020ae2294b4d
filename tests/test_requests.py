import json

from drillyard.operators import access
from drillyard.sources import api_log
from tests.builders import call, table, user


def _parsed(spark, rows):
    return api_log.parse_calls(table(spark, "api_requests", rows))


def test_routes_split_keys_actions_and_fixed_words(spark):
    rows = [call(1, "GET", "/api/assets/AST-1"), call(2, "GET", "/api/assets/AST-1/history"),
            call(3, "POST", "/api/transfers/TRF-7/approve-ops"),
            call(4, "PUT", "/api/notifications/read-all"), call(5, "GET", "/api/bom/tree/A9"),
            call(6, "GET", "/api/assets?status=Active&search=pump"),
            call(7, "POST", "/api/auth/login"), call(8, "GET", "/api/assets/summary"),
            call(9, "DELETE", "/api/notifications"), call(10, "GET", "/api/users/me"),
            # a re-delivered copy of call 1
            call(1, "GET", "/api/assets/AST-1")]
    got = {r.seq: (r.resource, r.target_key, r.action)
           for r in _parsed(spark, rows).collect()}
    assert len(got) == 10
    assert got[1] == ("assets", "AST-1", None)
    assert got[2] == ("assets", "AST-1", "history")
    assert got[3] == ("transfers", "TRF-7", "approve-ops")
    assert got[4] == ("notifications", None, "read-all")
    assert got[5] == ("bom", "A9", "tree")
    assert got[6] == ("assets", None, None)
    assert got[7] == ("auth", None, "login")
    assert got[8] == ("assets", None, "summary")
    assert got[9] == ("notifications", None, None)
    assert got[10] == ("users", None, "me")


def test_body_ok_accepts_objects_and_null_only(spark):
    # made-up bodies: an object, a truncated object, an array, a scalar, none
    bodies = ['{"a": 1}', '{"a": ', "[1, 2]", "5", None, "{}"]
    rows = [call(i, "POST", "/api/assets", body=b) for i, b in enumerate(bodies)]
    got = {r.seq: r.body_ok for r in _parsed(spark, rows).collect()}
    assert got == {0: True, 1: False, 2: False, 3: False, 4: True, 5: True}


def test_typed_asset_bodies_convert_or_flag(spark):
    bodies = {
        1: {"assetId": "AST-9", "valueUsd": "12.5", "yearManufactured": 1999,
            "acquisitionDate": "2024-02-29", "weightKg": 3},
        2: {"valueUsd": "12,500"},
        3: {"acquisitionDate": "2023-02-30"},
        4: {"name": None, "unknown": 1},
    }
    rows = [call(s, "POST", "/api/assets", body=json.dumps(b)) for s, b in bodies.items()]
    rows.append(call(5, "PUT", "/api/assets/AST-9", body='{"name": '))
    typed = {r.seq: r for r in access.asset_requests(_parsed(spark, rows)).collect()}
    assert str(typed[1].value_usd) == "12.50" and typed[1].year_manufactured == 1999
    assert typed[1].acquisition_date.isoformat() == "2024-02-29" and typed[1].error is None
    assert typed[2].value_usd is None and typed[2].error == "invalid_value"
    assert typed[3].acquisition_date is None and typed[3].error == "invalid_value"
    assert typed[4].name is None and typed[4].error is None
    assert typed[5].kind == "patch" and typed[5].error == "invalid_request"


def test_role_matrix(spark):
    users = table(spark, "users", [user("adm", "Admin"), user("ops", "Operations Manager"),
                                   user("ed", "Editor"), user("vw", "Viewer"),
                                   user("am", "Asset Manager"),
                                   user("off", "Admin", status="Inactive")])
    cases = [
        (1, "GET", "/api/assets", "vw", "ok"),
        (2, "POST", "/api/assets", "vw", "forbidden"),
        (3, "POST", "/api/assets", "ed", "ok"),
        (4, "DELETE", "/api/assets/A1", "ed", "forbidden"),
        (5, "DELETE", "/api/assets/A1", "am", "ok"),
        (6, "POST", "/api/transfers/T1/approve-ops", "ops", "ok"),
        (7, "POST", "/api/transfers/T1/approve-mgr", "ops", "forbidden"),
        (8, "POST", "/api/transfers/T1/approve-mgr", "am", "ok"),
        (9, "DELETE", "/api/transfers/T1", "ed", "ok"),
        (10, "GET", "/api/users", "ed", "forbidden"),
        (11, "GET", "/api/users", "am", "ok"),
        (12, "PUT", "/api/users/ed", "ed", "ok"),
        (13, "PUT", "/api/users/vw", "ed", "forbidden"),
        (14, "POST", "/api/users", "am", "forbidden"),
        (15, "POST", "/api/auth/login", None, "ok"),
        (16, "GET", "/api/assets", None, "unauthenticated"),
        (17, "GET", "/api/assets", "off", "inactive_actor"),
        (18, "GET", "/api/assets", "ghost", "inactive_actor"),
        (19, "DELETE", "/api/notifications/N1", "vw", "ok"),
        (20, "PUT", "/api/users/ed@x.test", "ed", "ok"),
    ]
    calls = _parsed(spark, [call(s, m, p, a) for s, m, p, a, _ in cases])
    got = {r.seq: r.verdict for r in access.authorize(calls, users).collect()}
    assert got == {s: v for s, _, _, _, v in cases}


def test_validation_reports_every_failing_field(spark):
    bodies = [
        (1, "/api/assets", {"assetId": "  ", "name": "x", "category": "Boats"}),
        (2, "/api/maintenance", {"pmId": "P", "assetId": "", "taskName": "t", "taskType": "x",
                                 "nextDueDate": "2025-13-01", "frequencyDays": "0"}),
        (3, "/api/transfers/T1/approve-ops", {"action": "Approve", "comment": " "}),
        (4, "/api/auth/register", {"fullName": "A", "email": "a@b.co"}),
        (5, "/api/bom", {"bomId": "B", "assetId": "A", "name": "n", "itemType": "Bulk",
                         "quantity": -1}),
    ]
    calls = _parsed(spark, [call(s, "POST", p, body=json.dumps(b)) for s, p, b in bodies])
    got = sorted((r.seq, r.field, r.rule) for r in access.validation_failures(calls).collect())
    assert got == [(1, "assetId", "notEmpty"), (1, "category", "isIn"),
                   (2, "assetId", "notEmpty"), (2, "frequencyDays", "isInt"),
                   (2, "nextDueDate", "isDate"),
                   (3, "action", "isIn"), (3, "comment", "notEmpty"),
                   (5, "quantity", "isFloat")]


def test_sessions_end_at_logout_and_expiry(spark):
    users = table(spark, "users", [user("u1", "Viewer", email="u1@x.test"),
                                   user("u2", "Viewer", status="Suspended",
                                        email="u2@x.test")])
    from tests.builders import ts
    rows = [
        call(1, "POST", "/api/auth/login", body='{"email": " U1@x.test "}', at=ts(14, 1),
             auth_ok=True),
        call(2, "POST", "/api/auth/login", body='{"email": "u1@x.test"}', at=ts(16, 1),
             auth_ok=True),
        call(3, "POST", "/api/auth/logout", actor="u1", at=ts(16, 2)),
        call(4, "POST", "/api/auth/login", body='{"email": "u1@x.test"}', at=ts(17, 1),
             auth_ok=True),
        call(5, "POST", "/api/auth/login", body='{"email": "u1@x.test"}', at=ts(17, 2),
             auth_ok=False),
        call(6, "POST", "/api/auth/login", body='{"email": "u2@x.test"}', at=ts(17, 3),
             auth_ok=True),
    ]
    calls = _parsed(spark, rows)
    live = access.active_sessions(calls, users, "2025-01-21T12:00:00+00:00")
    assert sorted(r.login_seq for r in live.collect()) == [4]
    last = {r.user_id: r.last_login for r in access.last_logins(calls, users).collect()}
    assert last == {"u1": ts(17, 1)}

"""What whole jobs return and write, on hand-built tables."""

import json

import pytest

from drillyard.plans import change_jobs
from drillyard.sources.tables import ENUMS, SCHEMAS_DDL
from tests.builders import call, table, ts, user

STAMPS = {"created_at": ts(1), "updated_at": ts(1)}
OPERATOR = ENUMS[("companies", "type")][0]
# made-up people, equipment and calls
FLEET = {
    "users": [user("adm", "Admin"), user("ops", "Operations Manager"), user("mgr", "Asset Manager"), user("ed", "Editor")],
    "rigs": [{"id": f"r{n}", "rig_id": f"RIG-{n}", "name": f"Rig {n}", "type": "SCR", "status": "Active"} | STAMPS
             for n in (1, 2)],
    "assets": [{"id": "a1", "asset_id": "AST-1", "name": "Pump", "category": "Other", "status": "Active",
                "location": "Yard", "rig_id": "r1", "company_id": "c1"} | STAMPS],
    "companies": [{"id": "c1", "company_code": "C-1", "name": "One", "type": OPERATOR, "status": "Active"} | STAMPS],
}
CALLS = [
    (1, "POST", "/api/transfers", "ed", {"transferId": "TR-1", "assetId": "AST-1", "destination": "Site B",
                                         "reason": "drilling", "priority": "High", "destRigId": "r2"}),
    (2, "POST", "/api/transfers/TR-1/approve-ops", "ops", {"action": "approve", "comment": "yes"}),
    (3, "POST", "/api/transfers/TR-1/approve-mgr", "mgr", {"action": "approve", "comment": "yes"}),
    (4, "PUT", "/api/assets/AST-1", "ed", {"notes": "checked"}),
    (5, "POST", "/api/assets", "ed", {"assetId": "AST-2", "name": "Winch", "category": "Other"}),
    (6, "POST", "/api/companies", "ed", {"companyCode": " C-2 ", "name": " Two ", "type": OPERATOR, "country": ""}),
    (7, "POST", "/api/companies", "ed", {"companyCode": "C-1", "name": "Again", "type": OPERATOR}),
    (8, "PUT", "/api/companies/C-1", "ed", {"contactEmail": "desk@one.test"}),
    (9, "PUT", "/api/companies/C-9", "ed", {"name": "Nobody"}),
]


@pytest.fixture(scope="module")
def fleet_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("fleet")
    rows = FLEET | {"api_requests": [call(s, m, p, a, json.dumps(b), ts(15, 3, s)) for s, m, p, a, b in CALLS]}
    for name in SCHEMAS_DDL:
        table(spark, name, rows.get(name, [])).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_asset_changes_write_the_new_tables(spark, fleet_dir, tmp_path):
    change_jobs.apply_asset_changes(spark, fleet_dir, str(tmp_path))
    assert {(r.asset_id, r.notes) for r in spark.read.parquet(f"{tmp_path}/assets").collect()} == {
        ("AST-1", "checked"), ("AST-2", None)}
    assert {r.action for r in spark.read.parquet(f"{tmp_path}/asset_history").collect()} == {"Created", "Updated"}


def test_company_creates_and_patches(spark, fleet_dir, tmp_path):
    changed = change_jobs.apply_company_changes(spark, fleet_dir, str(tmp_path)).collect()
    assert {tuple(r) for r in changed} == {
        ("C-2", "Two", OPERATOR, "Active", None, ts(15, 3, 6), True),
        ("C-1", "One", OPERATOR, "Active", "desk@one.test", ts(15, 3, 8), False)}
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/rejects").collect()} == {(7, "duplicate"), (9, "not_found")}
    assert spark.read.parquet(f"{tmp_path}/companies").count() == 2

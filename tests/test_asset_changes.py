import json
from decimal import Decimal

from drillyard.operators import changes
from drillyard.sources import api_log
from tests.builders import call, table, ts, user

USERS = [user("adm", "Admin"), user("ed", "Editor"), user("vw", "Viewer")]


def _asset(i, code, rig=None, status="Active", location="Yard", value="10.00"):
    return {"id": i, "asset_id": code, "name": f"Asset {i}", "category": "Other",
            "status": status, "rig_id": rig, "location": location,
            "value_usd": Decimal(value), "created_at": ts(1), "updated_at": ts(1)}


def _tables(spark):
    assets = table(spark, "assets", [_asset("a1", "AST-1", "r1"), _asset("a2", "AST-2"),
                                     _asset("a3", "AST-3", "r1")])
    rigs = table(spark, "rigs", [{"id": "r1", "rig_id": "RIG-1", "name": "One", "type": "SCR",
                                  "status": "Active", "created_at": ts(1),
                                  "updated_at": ts(1)}])
    companies = table(spark, "companies", [])
    contracts = table(spark, "contracts", [])
    return assets, rigs, companies, contracts


# made-up calls covering the create and patch rules
CALLS = [
    (1, "POST", "/api/assets", "ed", {"assetId": " AST-9 ", "name": " New ",
                                      "category": "Other", "serialNumber": "",
                                      "location": "", "weightKg": 0}),
    (2, "POST", "/api/assets", "ed", {"assetId": "AST-9", "name": "Again", "category": "Other"}),
    (3, "POST", "/api/assets", "ed", {"assetId": "AST-1", "name": "Taken", "category": "Other"}),
    (4, "POST", "/api/assets", "vw", {"assetId": "AST-8", "name": "Viewer", "category": "Other"}),
    (5, "POST", "/api/assets", "ed", {"assetId": "AST-7", "name": "Bad rig", "category": "Other",
                                      "rigId": "nope"}),
    (6, "PUT", "/api/assets/AST-1", "ed", {"location": "", "valueUsd": 0}),
    (7, "PUT", "/api/assets/a1", "ed", {"status": "Broken"}),
    (8, "PUT", "/api/assets/a1", "ed", {"name": "Renamed", "assetId": "AST-X"}),
    (9, "PUT", "/api/assets/AST-404", "ed", {"name": "Ghost"}),
    (10, "PUT", "/api/assets/AST-2", "adm", {"rigId": "r1", "notes": None}),
    (11, "DELETE", "/api/assets/AST-3", "adm", None),
    (12, "DELETE", "/api/assets/AST-2", "ed", None),
]


def _judged(spark):
    rows = [call(s, m, p, a, body=None if b is None else json.dumps(b), at=ts(15, 1, s))
            for s, m, p, a, b in CALLS]
    calls = api_log.parse_calls(table(spark, "api_requests", rows))
    return changes.judged_calls(calls, table(spark, "users", USERS))


def test_creates_patches_and_rejects(spark):
    assets, rigs, companies, contracts = _tables(spark)
    judged = _judged(spark)
    created = changes.create_assets(judged, assets, rigs, companies, contracts)
    (row,) = created["rows"].collect()
    assert (row.asset_id, row.name, row.status, row.serial_number, row.location,
            row.weight_kg, row.value_usd, row.created_by) == (
        "AST-9", "New", "Active", None, "", None, Decimal("0.00"), "ed")
    patched = changes.patch_assets(judged, assets, rigs, companies, contracts)
    rows = {r.id: r for r in patched["rows"].collect()}
    assert set(rows) == {"a1", "a2"}
    a1 = rows["a1"]
    assert (a1.location, a1.value_usd, a1.name, a1.asset_id, a1.patches) == (
        "", Decimal("0.00"), "Renamed", "AST-1", 2)
    assert a1.updated_at == ts(15, 1, 8)
    assert rows["a2"].rig_id == "r1"
    rejects = {r.seq: r.reason for r in
               created["rejects"].unionByName(patched["rejects"]).collect()}
    assert rejects == {2: "duplicate", 3: "duplicate", 4: "forbidden", 5: "missing_reference",
                       7: "invalid_value", 9: "not_found"}
    images = {r.seq: (r._old.location, r._new.location) for r in patched["images"].collect()}
    assert images[6] == ("Yard", "") and images[8] == ("", "")


def test_creates_match_reference_sql_apart_from_ids(spark, data_dir, duck):
    from drillyard.plans import change_jobs
    from tests.oracle import assert_matches
    assert_matches(change_jobs.create_assets(spark, data_dir).drop("id"), duck,
                   changes.CREATE_ASSETS_SQL)


def test_patches_match_reference_sql(spark, data_dir, duck):
    from drillyard.plans import change_jobs
    from tests.oracle import assert_matches
    assert_matches(change_jobs.patch_assets(spark, data_dir), duck, changes.PATCH_ASSETS_SQL)

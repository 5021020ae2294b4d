from decimal import Decimal

from drillyard.operators import quality
from drillyard.sources.tables import STATE_TABLES
from tests.builders import table, ts, user


def _empty_tables(spark):
    return {t: table(spark, t, []) for t in STATE_TABLES}


def test_clashes_count_distinct_rows_exactly(spark):
    tables = _empty_tables(spark)
    tables["users"] = table(spark, "users", [user("u1", email="a@x.test"),
                                             user("u2", email="A@x.test")])
    rig = {"name": "R", "type": "SCR", "status": "Active", "created_at": ts(1),
           "updated_at": ts(1)}
    tables["rigs"] = table(spark, "rigs", [
        dict(rig, id="r1", rig_id="RIG-1", rig_number=7, name="One"),
        dict(rig, id="r1", rig_id="RIG-1", rig_number=7, name="One"),   # exact copy
        dict(rig, id="r2", rig_id="RIG-2", rig_number=7, name="Two"),
        dict(rig, id="r3", rig_id="RIG-3", rig_number=None, name="Three"),
        dict(rig, id="r4", rig_id="RIG-4", rig_number=None, name="Three ")])
    tables["asset_history"] = table(spark, "asset_history", [
        {"id": "h1", "asset_id": "a", "action": "Created", "created_at": ts(1)},
        {"id": "h1", "asset_id": "a", "action": "Created", "created_at": ts(1)},
        {"id": "h2", "asset_id": "a", "action": "Created", "created_at": ts(1)},
        {"id": "h2", "asset_id": "b", "action": "Created", "created_at": ts(1)}])
    got = sorted(tuple(r) for r in quality.check_unique(tables).collect())
    assert got == [("asset_history", "id", "h2", 2), ("rigs", "rig_number", "7", 2)]


def test_constraint_rules_pass_on_null_and_report_each_finding(spark):
    tables = _empty_tables(spark)
    tables["contracts"] = table(spark, "contracts", [
        {"id": "k1", "contract_no": "C1", "start_date": ts(10).date(), "end_date": ts(5).date(),
         "value_usd": Decimal("-1.00"), "currency": "USD", "status": "active ",
         "created_at": ts(1), "updated_at": ts(1)},
        {"id": "k2", "contract_no": "C2", "start_date": None, "end_date": ts(5).date(),
         "value_usd": Decimal("0.00"), "currency": "USD", "status": "Active",
         "created_at": ts(1), "updated_at": ts(1)}])
    got = sorted(tuple(r) for r in quality.check_constraints(tables).collect())
    assert got == [("contracts", "k1", "enum", "status"), ("contracts", "k1", "order", "end_date"),
                   ("contracts", "k1", "range", "value_usd"),
                   ("contracts", "k2", "not_null", "start_date")]


def test_quarantine_reasons(spark):
    tables = _empty_tables(spark)
    tables["companies"] = table(spark, "companies", [
        {"id": "c1", "company_code": "CO-1", "name": "A", "type": "Operator",
         "status": "Active", "created_at": ts(1), "updated_at": ts(1)},
        {"id": "c2", "company_code": "CO-1", "name": "B", "type": "Oper",
         "status": "Active", "created_at": ts(1), "updated_at": ts(1)}])
    tables["rigs"] = table(spark, "rigs", [
        {"id": "r1", "rig_id": "RIG-1", "name": "R", "type": "SCR", "status": "Active",
         "company_id": "nobody", "created_at": ts(1), "updated_at": ts(1)}])
    got = sorted(tuple(r) for r in quality.quarantine(tables).collect())
    assert got == [("companies", "c1", "duplicate"), ("companies", "c2", "duplicate"),
                   ("companies", "c2", "invalid_value"), ("rigs", "r1", "missing_reference")]


def test_accepted_rows_move_once(spark, capsys):
    rows = table(spark, "notifications", [{"id": i, "title": "t"} for i in ("a", "a", "b", "c", None)])
    held = spark.createDataFrame([("b",), (None,)], "row_key string")
    good = quality.accepted_rows(rows, "id", held.hint("merge"))
    capsys.readouterr()
    good.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") <= 2  # rows, and the held keys
    assert sorted(r.id for r in good.collect()) == ["a", "c"]

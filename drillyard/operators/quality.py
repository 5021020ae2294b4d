"""Data-quality checks of the state tables, run as whole-table jobs.

Each check scans every table once and emits one row per finding. Rules that
evaluate to NULL pass, as SQL CHECK constraints do. Exact copies of a row are
one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drillyard.session import checkpoint_root
from drillyard.sources.tables import ENUMS, STATE_TABLES

# Columns that may never be null, per table.
NOT_NULL = {
    "companies": ["company_code", "created_at", "id", "name", "status", "type", "updated_at"],
    "users": ["alert_assets", "alert_certs", "alert_contracts", "alert_maint", "avatar_color",
              "created_at", "email", "full_name", "id", "role", "status", "updated_at"],
    "rigs": ["created_at", "id", "name", "rig_id", "status", "type", "updated_at"],
    "contracts": ["contract_no", "created_at", "currency", "end_date", "id", "start_date",
                  "status", "updated_at", "value_usd"],
    "assets": ["asset_id", "category", "created_at", "id", "name", "status", "updated_at",
               "value_usd"],
    "asset_history": ["action", "asset_id", "created_at", "id"],
    "bom_items": ["asset_id", "bom_id", "created_at", "id", "item_type", "lead_time_days",
                  "name", "quantity", "status", "unit_cost_usd", "uom", "updated_at"],
    "maintenance_schedules": ["alert_days", "asset_id", "created_at", "frequency_days", "id",
                              "next_due_date", "pm_id", "priority", "status", "task_name",
                              "task_type", "updated_at"],
    "maintenance_logs": ["completed_by", "completion_date", "created_at", "id", "schedule_id"],
    "transfers": ["asset_id", "created_at", "current_location", "destination", "id",
                  "priority", "reason", "request_date", "status", "transfer_id",
                  "transfer_type", "updated_at"],
    "notifications": ["created_at", "icon", "id", "is_read", "title", "type"],
}

# Range rules: (table, column, failing test of the value).
RANGES = [
    ("contracts", "value_usd", lambda c: c < 0),
    ("assets", "value_usd", lambda c: c < 0),
    ("assets", "weight_kg", lambda c: c < 0),
    ("assets", "year_manufactured", lambda c: (c < 1950) | (c > 2100)),
    ("rigs", "depth_capacity_ft", lambda c: c <= 0),
    ("rigs", "horsepower", lambda c: c <= 0),
    ("rigs", "mast_height_ft", lambda c: c <= 0),
    ("rigs", "max_hook_load_ton", lambda c: c <= 0),
    ("bom_items", "quantity", lambda c: c < 0),
    ("bom_items", "unit_cost_usd", lambda c: c < 0),
    ("bom_items", "lead_time_days", lambda c: c < 0),
    ("maintenance_schedules", "frequency_days", lambda c: c < 1),
    ("maintenance_schedules", "alert_days", lambda c: c < 0),
    ("maintenance_schedules", "estimated_hours", lambda c: c < 0),
    ("maintenance_schedules", "estimated_cost", lambda c: c < 0),
    ("maintenance_logs", "actual_hours", lambda c: c < 0),
    ("maintenance_logs", "actual_cost", lambda c: c < 0),
]

# Date-order rules: (table, earlier column, later column).
ORDERS = [
    ("contracts", "start_date", "end_date"),
    ("maintenance_schedules", "last_done_date", "next_due_date"),
    ("transfers", "request_date", "required_date"),
]

# Business keys checked for clashes besides id.
UNIQUE_KEYS = {
    "companies": ["company_code"], "users": ["email"], "rigs": ["rig_id", "rig_number", "name"],
    "contracts": ["contract_no"], "assets": ["asset_id"], "bom_items": ["bom_id"],
    "maintenance_schedules": ["pm_id"], "transfers": ["transfer_id"],
}

# Foreign keys: parent table -> [(child table, child column)].
FOREIGN_KEYS = {
    "companies": [("rigs", "company_id"), ("contracts", "company_id"),
                  ("assets", "company_id"), ("transfers", "dest_company_id")],
    "rigs": [("contracts", "rig_id"), ("assets", "rig_id"), ("transfers", "dest_rig_id")],
    "contracts": [("assets", "contract_id")],
    "assets": [("asset_history", "asset_id"), ("bom_items", "asset_id"),
               ("maintenance_schedules", "asset_id"), ("transfers", "asset_id")],
    "bom_items": [("bom_items", "parent_id")],
    "maintenance_schedules": [("maintenance_logs", "schedule_id")],
    "users": [("contracts", "created_by"), ("assets", "created_by"),
              ("maintenance_schedules", "created_by"), ("asset_history", "changed_by"),
              ("maintenance_logs", "completed_by_user_id"), ("transfers", "requested_by"),
              ("transfers", "ops_approved_by"), ("transfers", "mgr_approved_by"),
              ("notifications", "user_id")],
}


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_rules(name: str) -> list[tuple[str, str, F.Column]]:
    """(rule, column_name, failing test) for one table."""
    rules = [("not_null", c, F.col(c).isNull()) for c in NOT_NULL.get(name, [])]
    rules += [("enum", col, F.col(col).isNotNull() & ~F.col(col).isin(*values))
              for (t, col), values in ENUMS.items() if t == name]
    rules += [("range", col, test(F.col(col))) for t, col, test in RANGES if t == name]
    rules += [("order", later, F.col(later) < F.col(earlier))
              for t, earlier, later in ORDERS if t == name]
    return rules


def constraint_violations(name: str, df: DataFrame) -> DataFrame:
    """``(table_name, id, rule, column_name)`` for one table, one row per finding."""
    checks = [F.when(F.coalesce(test, F.lit(False)),
                     F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")))
              for rule, col, test in table_rules(name)]
    found = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (df.select(F.lit(name).alias("table_name"), F.col("id"),
                      F.explode(found).alias("_v"))
            .select("table_name", "id", "_v.rule", "_v.column_name"))


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    return _union_all([constraint_violations(t, tables[t]) for t in STATE_TABLES]).distinct()


def _held_keys(name: str, rows: DataFrame) -> DataFrame:
    """``(table_name, column_name, value)`` of every id and business key."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in ["id"] + UNIQUE_KEYS.get(name, [])])
    return (rows.select(F.lit(name).alias("table_name"), F.explode(pairs).alias("_p"))
            .select("table_name", "_p.column_name", "_p.value").where(F.col("value").isNotNull()))


def _repeated(keys: DataFrame) -> DataFrame:
    return keys.groupBy("table_name", "column_name", "value").agg(
        F.count(F.lit(1)).alias("holders")).where(F.col("holders") > 1)


def unique_clashes(name: str, df: DataFrame) -> DataFrame:
    """Values of id and business keys held by two or more distinct rows."""
    return _repeated(_held_keys(name, df.dropDuplicates()))


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """``unique_clashes`` of all state tables.

    Keys alone are counted first. Only rows whose keys repeat, which copies of a row do
    as well, are then compared whole.
    """
    checkpoint_root(tables[STATE_TABLES[0]].sparkSession)
    suspects = _repeated(_union_all([_held_keys(t, tables[t]) for t in STATE_TABLES])).checkpoint()
    found = suspects.select("table_name", "column_name").distinct().collect()  # one row a column at most
    suspicious = {t: [r.column_name for r in found if r.table_name == t] for t in STATE_TABLES}
    clashes = []
    for name, columns in suspicious.items():
        parts = [tables[name].join(
            suspects.where((F.col("table_name") == name) & (F.col("column_name") == c)).select(F.col("value").alias("_v")),
            F.col(c).cast("string") == F.col("_v"), "left_semi") for c in columns]
        clashes.append(unique_clashes(name, _union_all(parts)) if parts else suspects.where(F.lit(False)))
    return _union_all(clashes)


def dangling_references(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, id, column_name, missing_value)``: one anti-join per parent."""
    out = []
    for parent, children in FOREIGN_KEYS.items():
        refs = _union_all([
            tables[child].where(F.col(col).isNotNull()).select(
                F.lit(child).alias("table_name"), F.col("id"), F.lit(col).alias("column_name"),
                F.col(col).alias("missing_value"))
            for child, col in children])
        ids = tables[parent].select(F.col("id").alias("missing_value"))
        out.append(refs.join(ids, "missing_value", "left_anti"))
    return _union_all(out).select("table_name", "id", "column_name", "missing_value").distinct()


def check_references(tables: dict[str, DataFrame]) -> DataFrame:
    return dangling_references(tables)


def quarantine(tables: dict[str, DataFrame], api_requests: DataFrame | None = None) -> DataFrame:
    """``(table_name, row_key, reason)`` for every row breaking a table rule.

    invalid_value for a constraint, duplicate for every holder of a clashing
    id or business key, missing_reference for a dangling foreign key. Call-log
    rows are judged only for a null seq, ts or path.
    """
    frames = [check_constraints(tables).select(
        "table_name", F.col("id").alias("row_key"), F.lit("invalid_value").alias("reason"))]
    clashes = check_unique(tables).checkpoint()
    for r in clashes.select("table_name", "column_name").distinct().collect():  # one row a column at most
        values = clashes.where((F.col("table_name") == r.table_name) & (F.col("column_name") == r.column_name))
        held = tables[r.table_name].select(F.col("id").cast("string").alias("row_key"),
                                           F.col(r.column_name).cast("string").alias("value"))
        frames.append(held.join(values, "value", "left_semi").select(
            F.lit(r.table_name).alias("table_name"), "row_key", F.lit("duplicate").alias("reason")))
    frames.append(dangling_references(tables).select(
        "table_name", F.col("id").alias("row_key"), F.lit("missing_reference").alias("reason")))
    if api_requests is not None:
        bad = api_requests.where(F.col("seq").isNull() | F.col("ts").isNull()
                                 | F.col("path").isNull())
        frames.append(bad.select(F.lit("api_requests").alias("table_name"),
                                 F.col("seq").cast("string").alias("row_key"),
                                 F.lit("invalid_value").alias("reason")))
    return _union_all(frames).distinct()


def accepted_rows(rows: DataFrame, key: str, held: DataFrame) -> DataFrame:
    """One copy of each row whose ``key`` is not among the ``row_key`` of ``held``.

    A row without a key always breaks a rule. Copies share their key, so rows are dealt
    out by it once, for both steps.
    """
    bad = held.select(F.col("row_key").cast(rows.schema[key].dataType).alias(key)).distinct()
    return rows.where(F.col(key).isNotNull()).repartition(key).dropDuplicates().join(bad, key, "left_anti")


def load_if_absent(table: DataFrame, batch: DataFrame, key: str,
                   order: list[str]) -> DataFrame:
    """Append batch rows whose ``key`` is absent from ``table``.

    Among batch rows sharing a key, the first in ``order`` wins. Running the
    load again with the same batch changes nothing. Adds ``from_batch``.
    """
    w = Window.partitionBy(key).orderBy(*order)
    first = batch.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
    new = first.join(table.select(key), key, "left_anti")
    return (table.withColumn("from_batch", F.lit(False))
            .unionByName(new.withColumn("from_batch", F.lit(True))))


# Reference SQL for DuckDB over the tables registered under their names.
CHECK_REFERENCES_SQL = """
select distinct 'rigs' as table_name, c.id, 'company_id' as column_name, c.company_id as missing_value
from rigs c where c.company_id is not null
  and not exists (select 1 from companies p where p.id = c.company_id)
union
select distinct 'contracts' as table_name, c.id, 'company_id' as column_name, c.company_id as missing_value
from contracts c where c.company_id is not null
  and not exists (select 1 from companies p where p.id = c.company_id)
union
select distinct 'assets' as table_name, c.id, 'company_id' as column_name, c.company_id as missing_value
from assets c where c.company_id is not null
  and not exists (select 1 from companies p where p.id = c.company_id)
union
select distinct 'transfers' as table_name, c.id, 'dest_company_id' as column_name, c.dest_company_id as missing_value
from transfers c where c.dest_company_id is not null
  and not exists (select 1 from companies p where p.id = c.dest_company_id)
union
select distinct 'contracts' as table_name, c.id, 'rig_id' as column_name, c.rig_id as missing_value
from contracts c where c.rig_id is not null
  and not exists (select 1 from rigs p where p.id = c.rig_id)
union
select distinct 'assets' as table_name, c.id, 'rig_id' as column_name, c.rig_id as missing_value
from assets c where c.rig_id is not null
  and not exists (select 1 from rigs p where p.id = c.rig_id)
union
select distinct 'transfers' as table_name, c.id, 'dest_rig_id' as column_name, c.dest_rig_id as missing_value
from transfers c where c.dest_rig_id is not null
  and not exists (select 1 from rigs p where p.id = c.dest_rig_id)
union
select distinct 'assets' as table_name, c.id, 'contract_id' as column_name, c.contract_id as missing_value
from assets c where c.contract_id is not null
  and not exists (select 1 from contracts p where p.id = c.contract_id)
union
select distinct 'asset_history' as table_name, c.id, 'asset_id' as column_name, c.asset_id as missing_value
from asset_history c where c.asset_id is not null
  and not exists (select 1 from assets p where p.id = c.asset_id)
union
select distinct 'bom_items' as table_name, c.id, 'asset_id' as column_name, c.asset_id as missing_value
from bom_items c where c.asset_id is not null
  and not exists (select 1 from assets p where p.id = c.asset_id)
union
select distinct 'maintenance_schedules' as table_name, c.id, 'asset_id' as column_name, c.asset_id as missing_value
from maintenance_schedules c where c.asset_id is not null
  and not exists (select 1 from assets p where p.id = c.asset_id)
union
select distinct 'transfers' as table_name, c.id, 'asset_id' as column_name, c.asset_id as missing_value
from transfers c where c.asset_id is not null
  and not exists (select 1 from assets p where p.id = c.asset_id)
union
select distinct 'bom_items' as table_name, c.id, 'parent_id' as column_name, c.parent_id as missing_value
from bom_items c where c.parent_id is not null
  and not exists (select 1 from bom_items p where p.id = c.parent_id)
union
select distinct 'maintenance_logs' as table_name, c.id, 'schedule_id' as column_name, c.schedule_id as missing_value
from maintenance_logs c where c.schedule_id is not null
  and not exists (select 1 from maintenance_schedules p where p.id = c.schedule_id)
union
select distinct 'contracts' as table_name, c.id, 'created_by' as column_name, c.created_by as missing_value
from contracts c where c.created_by is not null
  and not exists (select 1 from users p where p.id = c.created_by)
union
select distinct 'assets' as table_name, c.id, 'created_by' as column_name, c.created_by as missing_value
from assets c where c.created_by is not null
  and not exists (select 1 from users p where p.id = c.created_by)
union
select distinct 'maintenance_schedules' as table_name, c.id, 'created_by' as column_name, c.created_by as missing_value
from maintenance_schedules c where c.created_by is not null
  and not exists (select 1 from users p where p.id = c.created_by)
union
select distinct 'asset_history' as table_name, c.id, 'changed_by' as column_name, c.changed_by as missing_value
from asset_history c where c.changed_by is not null
  and not exists (select 1 from users p where p.id = c.changed_by)
union
select distinct 'maintenance_logs' as table_name, c.id, 'completed_by_user_id' as column_name, c.completed_by_user_id as missing_value
from maintenance_logs c where c.completed_by_user_id is not null
  and not exists (select 1 from users p where p.id = c.completed_by_user_id)
union
select distinct 'transfers' as table_name, c.id, 'requested_by' as column_name, c.requested_by as missing_value
from transfers c where c.requested_by is not null
  and not exists (select 1 from users p where p.id = c.requested_by)
union
select distinct 'transfers' as table_name, c.id, 'ops_approved_by' as column_name, c.ops_approved_by as missing_value
from transfers c where c.ops_approved_by is not null
  and not exists (select 1 from users p where p.id = c.ops_approved_by)
union
select distinct 'transfers' as table_name, c.id, 'mgr_approved_by' as column_name, c.mgr_approved_by as missing_value
from transfers c where c.mgr_approved_by is not null
  and not exists (select 1 from users p where p.id = c.mgr_approved_by)
union
select distinct 'notifications' as table_name, c.id, 'user_id' as column_name, c.user_id as missing_value
from notifications c where c.user_id is not null
  and not exists (select 1 from users p where p.id = c.user_id)
"""

CHECK_UNIQUE_SQL = """
select 'companies' as table_name, 'id' as column_name, id::varchar as value, count(*)::bigint as holders
from (select distinct * from companies) where id is not null group by id having count(*) > 1
union all
select 'companies' as table_name, 'company_code' as column_name, company_code::varchar as value, count(*)::bigint as holders
from (select distinct * from companies) where company_code is not null group by company_code having count(*) > 1
union all
select 'users' as table_name, 'id' as column_name, id::varchar as value, count(*)::bigint as holders
from (select distinct * from users) where id is not null group by id having count(*) > 1
union all
select 'users' as table_name, 'email' as column_name, email::varchar as value, count(*)::bigint as holders
from (select distinct * from users) where email is not null group by email having count(*) > 1
union all
select 'rigs' as table_name, 'id' as column_name, id::varchar as value, count(*)::bigint as holders
from (select distinct * from rigs) where id is not null group by id having count(*) > 1
union all
select 'rigs' as table_name, 'rig_id' as column_name, rig_id::varchar as value, count(*)::bigint as holders
from (select distinct * from rigs) where rig_id is not null group by rig_id having count(*) > 1
union all
select 'rigs' as table_name, 'rig_number' as column_name, rig_number::varchar as value, count(*)::bigint as holders
from (select distinct * from rigs) where rig_number is not null group by rig_number having count(*) > 1
union all
select 'rigs' as table_name, 'name' as column_name, name::varchar as value, count(*)::bigint as holders
from (select distinct * from rigs) where name is not null group by name having count(*) > 1
union all
select 'contracts' as table_name, 'id' as column_name, id::varchar as value, count(*)::bigint as holders
from (select distinct * from contracts) where id is not null group by id having count(*) > 1
union all
select 'contracts' as table_name, 'contract_no' as column_name, contract_no::varchar as value, count(*)::bigint as holders
from (select distinct * from contracts) where contract_no is not null group by contract_no having count(*) > 1
union all
select 'assets' as table_name, 'id' as column_name, id::varchar as value, count(*)::bigint as holders
from (select distinct * from assets) where id is not null group by id having count(*) > 1
union all
select 'assets' as table_name, 'asset_id' as column_name, asset_id::varchar as value, count(*)::bigint as holders
from (select distinct * from assets) where asset_id is not null group by asset_id having count(*) > 1
union all
select 'asset_history' as table_name, 'id' as column_name, id::varchar as value, count(*)::bigint as holders
from (select distinct * from asset_history) where id is not null group by id having count(*) > 1
union all
select 'bom_items' as table_name, 'id' as column_name, id::varchar as value, count(*)::bigint as holders
from (select distinct * from bom_items) where id is not null group by id having count(*) > 1
union all
select 'bom_items' as table_name, 'bom_id' as column_name, bom_id::varchar as value, count(*)::bigint as holders
from (select distinct * from bom_items) where bom_id is not null group by bom_id having count(*) > 1
union all
select 'maintenance_schedules' as table_name, 'id' as column_name, id::varchar as value, count(*)::bigint as holders
from (select distinct * from maintenance_schedules) where id is not null group by id having count(*) > 1
union all
select 'maintenance_schedules' as table_name, 'pm_id' as column_name, pm_id::varchar as value, count(*)::bigint as holders
from (select distinct * from maintenance_schedules) where pm_id is not null group by pm_id having count(*) > 1
union all
select 'maintenance_logs' as table_name, 'id' as column_name, id::varchar as value, count(*)::bigint as holders
from (select distinct * from maintenance_logs) where id is not null group by id having count(*) > 1
union all
select 'transfers' as table_name, 'id' as column_name, id::varchar as value, count(*)::bigint as holders
from (select distinct * from transfers) where id is not null group by id having count(*) > 1
union all
select 'transfers' as table_name, 'transfer_id' as column_name, transfer_id::varchar as value, count(*)::bigint as holders
from (select distinct * from transfers) where transfer_id is not null group by transfer_id having count(*) > 1
union all
select 'notifications' as table_name, 'id' as column_name, id::varchar as value, count(*)::bigint as holders
from (select distinct * from notifications) where id is not null group by id having count(*) > 1
"""

CHECK_CONSTRAINTS_SQL = """
select distinct * from (
select 'companies', id, 'not_null', 'company_code' from companies where company_code is null
union all
select 'companies', id, 'not_null', 'created_at' from companies where created_at is null
union all
select 'companies', id, 'not_null', 'id' from companies where id is null
union all
select 'companies', id, 'not_null', 'name' from companies where name is null
union all
select 'companies', id, 'not_null', 'status' from companies where status is null
union all
select 'companies', id, 'not_null', 'type' from companies where type is null
union all
select 'companies', id, 'not_null', 'updated_at' from companies where updated_at is null
union all
select 'users', id, 'not_null', 'alert_assets' from users where alert_assets is null
union all
select 'users', id, 'not_null', 'alert_certs' from users where alert_certs is null
union all
select 'users', id, 'not_null', 'alert_contracts' from users where alert_contracts is null
union all
select 'users', id, 'not_null', 'alert_maint' from users where alert_maint is null
union all
select 'users', id, 'not_null', 'avatar_color' from users where avatar_color is null
union all
select 'users', id, 'not_null', 'created_at' from users where created_at is null
union all
select 'users', id, 'not_null', 'email' from users where email is null
union all
select 'users', id, 'not_null', 'full_name' from users where full_name is null
union all
select 'users', id, 'not_null', 'id' from users where id is null
union all
select 'users', id, 'not_null', 'role' from users where role is null
union all
select 'users', id, 'not_null', 'status' from users where status is null
union all
select 'users', id, 'not_null', 'updated_at' from users where updated_at is null
union all
select 'rigs', id, 'not_null', 'created_at' from rigs where created_at is null
union all
select 'rigs', id, 'not_null', 'id' from rigs where id is null
union all
select 'rigs', id, 'not_null', 'name' from rigs where name is null
union all
select 'rigs', id, 'not_null', 'rig_id' from rigs where rig_id is null
union all
select 'rigs', id, 'not_null', 'status' from rigs where status is null
union all
select 'rigs', id, 'not_null', 'type' from rigs where type is null
union all
select 'rigs', id, 'not_null', 'updated_at' from rigs where updated_at is null
union all
select 'contracts', id, 'not_null', 'contract_no' from contracts where contract_no is null
union all
select 'contracts', id, 'not_null', 'created_at' from contracts where created_at is null
union all
select 'contracts', id, 'not_null', 'currency' from contracts where currency is null
union all
select 'contracts', id, 'not_null', 'end_date' from contracts where end_date is null
union all
select 'contracts', id, 'not_null', 'id' from contracts where id is null
union all
select 'contracts', id, 'not_null', 'start_date' from contracts where start_date is null
union all
select 'contracts', id, 'not_null', 'status' from contracts where status is null
union all
select 'contracts', id, 'not_null', 'updated_at' from contracts where updated_at is null
union all
select 'contracts', id, 'not_null', 'value_usd' from contracts where value_usd is null
union all
select 'assets', id, 'not_null', 'asset_id' from assets where asset_id is null
union all
select 'assets', id, 'not_null', 'category' from assets where category is null
union all
select 'assets', id, 'not_null', 'created_at' from assets where created_at is null
union all
select 'assets', id, 'not_null', 'id' from assets where id is null
union all
select 'assets', id, 'not_null', 'name' from assets where name is null
union all
select 'assets', id, 'not_null', 'status' from assets where status is null
union all
select 'assets', id, 'not_null', 'updated_at' from assets where updated_at is null
union all
select 'assets', id, 'not_null', 'value_usd' from assets where value_usd is null
union all
select 'asset_history', id, 'not_null', 'action' from asset_history where action is null
union all
select 'asset_history', id, 'not_null', 'asset_id' from asset_history where asset_id is null
union all
select 'asset_history', id, 'not_null', 'created_at' from asset_history where created_at is null
union all
select 'asset_history', id, 'not_null', 'id' from asset_history where id is null
union all
select 'bom_items', id, 'not_null', 'asset_id' from bom_items where asset_id is null
union all
select 'bom_items', id, 'not_null', 'bom_id' from bom_items where bom_id is null
union all
select 'bom_items', id, 'not_null', 'created_at' from bom_items where created_at is null
union all
select 'bom_items', id, 'not_null', 'id' from bom_items where id is null
union all
select 'bom_items', id, 'not_null', 'item_type' from bom_items where item_type is null
union all
select 'bom_items', id, 'not_null', 'lead_time_days' from bom_items where lead_time_days is null
union all
select 'bom_items', id, 'not_null', 'name' from bom_items where name is null
union all
select 'bom_items', id, 'not_null', 'quantity' from bom_items where quantity is null
union all
select 'bom_items', id, 'not_null', 'status' from bom_items where status is null
union all
select 'bom_items', id, 'not_null', 'unit_cost_usd' from bom_items where unit_cost_usd is null
union all
select 'bom_items', id, 'not_null', 'uom' from bom_items where uom is null
union all
select 'bom_items', id, 'not_null', 'updated_at' from bom_items where updated_at is null
union all
select 'maintenance_schedules', id, 'not_null', 'alert_days' from maintenance_schedules where alert_days is null
union all
select 'maintenance_schedules', id, 'not_null', 'asset_id' from maintenance_schedules where asset_id is null
union all
select 'maintenance_schedules', id, 'not_null', 'created_at' from maintenance_schedules where created_at is null
union all
select 'maintenance_schedules', id, 'not_null', 'frequency_days' from maintenance_schedules where frequency_days is null
union all
select 'maintenance_schedules', id, 'not_null', 'id' from maintenance_schedules where id is null
union all
select 'maintenance_schedules', id, 'not_null', 'next_due_date' from maintenance_schedules where next_due_date is null
union all
select 'maintenance_schedules', id, 'not_null', 'pm_id' from maintenance_schedules where pm_id is null
union all
select 'maintenance_schedules', id, 'not_null', 'priority' from maintenance_schedules where priority is null
union all
select 'maintenance_schedules', id, 'not_null', 'status' from maintenance_schedules where status is null
union all
select 'maintenance_schedules', id, 'not_null', 'task_name' from maintenance_schedules where task_name is null
union all
select 'maintenance_schedules', id, 'not_null', 'task_type' from maintenance_schedules where task_type is null
union all
select 'maintenance_schedules', id, 'not_null', 'updated_at' from maintenance_schedules where updated_at is null
union all
select 'maintenance_logs', id, 'not_null', 'completed_by' from maintenance_logs where completed_by is null
union all
select 'maintenance_logs', id, 'not_null', 'completion_date' from maintenance_logs where completion_date is null
union all
select 'maintenance_logs', id, 'not_null', 'created_at' from maintenance_logs where created_at is null
union all
select 'maintenance_logs', id, 'not_null', 'id' from maintenance_logs where id is null
union all
select 'maintenance_logs', id, 'not_null', 'schedule_id' from maintenance_logs where schedule_id is null
union all
select 'transfers', id, 'not_null', 'asset_id' from transfers where asset_id is null
union all
select 'transfers', id, 'not_null', 'created_at' from transfers where created_at is null
union all
select 'transfers', id, 'not_null', 'current_location' from transfers where current_location is null
union all
select 'transfers', id, 'not_null', 'destination' from transfers where destination is null
union all
select 'transfers', id, 'not_null', 'id' from transfers where id is null
union all
select 'transfers', id, 'not_null', 'priority' from transfers where priority is null
union all
select 'transfers', id, 'not_null', 'reason' from transfers where reason is null
union all
select 'transfers', id, 'not_null', 'request_date' from transfers where request_date is null
union all
select 'transfers', id, 'not_null', 'status' from transfers where status is null
union all
select 'transfers', id, 'not_null', 'transfer_id' from transfers where transfer_id is null
union all
select 'transfers', id, 'not_null', 'transfer_type' from transfers where transfer_type is null
union all
select 'transfers', id, 'not_null', 'updated_at' from transfers where updated_at is null
union all
select 'notifications', id, 'not_null', 'created_at' from notifications where created_at is null
union all
select 'notifications', id, 'not_null', 'icon' from notifications where icon is null
union all
select 'notifications', id, 'not_null', 'id' from notifications where id is null
union all
select 'notifications', id, 'not_null', 'is_read' from notifications where is_read is null
union all
select 'notifications', id, 'not_null', 'title' from notifications where title is null
union all
select 'notifications', id, 'not_null', 'type' from notifications where type is null
union all
select 'companies', id, 'enum', 'type' from companies where type not in ('Drilling Contractor', 'Operator', 'Service Company', 'Other')
union all
select 'companies', id, 'enum', 'status' from companies where status not in ('Active', 'Inactive')
union all
select 'users', id, 'enum', 'role' from users where role not in ('Admin', 'Asset Manager', 'Operations Manager', 'Editor', 'Viewer')
union all
select 'users', id, 'enum', 'status' from users where status not in ('Active', 'Inactive', 'Suspended')
union all
select 'rigs', id, 'enum', 'type' from rigs where type not in ('AC Drive', 'Mechanical', 'Electric', 'SCR', 'Other')
union all
select 'rigs', id, 'enum', 'status' from rigs where status not in ('Active', 'Maintenance', 'Standby', 'Retired')
union all
select 'contracts', id, 'enum', 'status' from contracts where status not in ('Active', 'Pending', 'Expired', 'Terminated')
union all
select 'assets', id, 'enum', 'category' from assets where category not in ('Drilling Equipment', 'Power Generation', 'Transportation', 'Safety Equipment', 'Communication', 'Other')
union all
select 'assets', id, 'enum', 'status' from assets where status not in ('Active', 'Maintenance', 'Contracted', 'Inactive', 'Standby', 'Retired')
union all
select 'asset_history', id, 'enum', 'action' from asset_history where action not in ('Created', 'Updated', 'Transfer Completed')
union all
select 'bom_items', id, 'enum', 'item_type' from bom_items where item_type not in ('Serialized', 'Bulk')
union all
select 'bom_items', id, 'enum', 'uom' from bom_items where uom not in ('EA', 'SET', 'KG', 'L', 'M', 'FT', 'BOX', 'PCS', 'KIT')
union all
select 'bom_items', id, 'enum', 'status' from bom_items where status not in ('Active', 'Inactive', 'Obsolete', 'On Order')
union all
select 'maintenance_schedules', id, 'enum', 'task_type' from maintenance_schedules where task_type not in ('Oil Change', 'Inspection', 'Calibration', 'Overhaul', 'Filter Replacement', 'Lubrication', 'Pressure Test', 'Electrical Check', 'Safety Check', 'General Service')
union all
select 'maintenance_schedules', id, 'enum', 'priority' from maintenance_schedules where priority not in ('Critical', 'High', 'Normal', 'Low')
union all
select 'maintenance_schedules', id, 'enum', 'status' from maintenance_schedules where status not in ('Scheduled', 'In Progress', 'Completed', 'Cancelled')
union all
select 'transfers', id, 'enum', 'priority' from transfers where priority not in ('Critical', 'High', 'Normal', 'Low')
union all
select 'transfers', id, 'enum', 'transfer_type' from transfers where transfer_type not in ('Field to Field', 'Field to Warehouse', 'Warehouse to Field', 'Rig to Rig', 'For Maintenance', 'For Inspection', 'Return to Owner')
union all
select 'transfers', id, 'enum', 'status' from transfers where status not in ('Pending', 'Ops Approved', 'Completed', 'Rejected', 'On Hold')
union all
select 'transfers', id, 'enum', 'ops_action' from transfers where ops_action not in ('approve', 'reject', 'hold')
union all
select 'transfers', id, 'enum', 'mgr_action' from transfers where mgr_action not in ('approve', 'reject', 'hold')
union all
select 'notifications', id, 'enum', 'type' from notifications where type not in ('info', 'success', 'warning', 'error')
union all
select 'notifications', id, 'enum', 'entity_type' from notifications where entity_type not in ('asset', 'maintenance', 'transfer', 'contract', 'certificate', 'work_order')
union all
select 'contracts', id, 'range', 'value_usd' from contracts where value_usd < 0
union all
select 'assets', id, 'range', 'value_usd' from assets where value_usd < 0
union all
select 'assets', id, 'range', 'weight_kg' from assets where weight_kg < 0
union all
select 'assets', id, 'range', 'year_manufactured' from assets where (year_manufactured < 1950 or year_manufactured > 2100)
union all
select 'rigs', id, 'range', 'depth_capacity_ft' from rigs where depth_capacity_ft <= 0
union all
select 'rigs', id, 'range', 'horsepower' from rigs where horsepower <= 0
union all
select 'rigs', id, 'range', 'mast_height_ft' from rigs where mast_height_ft <= 0
union all
select 'rigs', id, 'range', 'max_hook_load_ton' from rigs where max_hook_load_ton <= 0
union all
select 'bom_items', id, 'range', 'quantity' from bom_items where quantity < 0
union all
select 'bom_items', id, 'range', 'unit_cost_usd' from bom_items where unit_cost_usd < 0
union all
select 'bom_items', id, 'range', 'lead_time_days' from bom_items where lead_time_days < 0
union all
select 'maintenance_schedules', id, 'range', 'frequency_days' from maintenance_schedules where frequency_days < 1
union all
select 'maintenance_schedules', id, 'range', 'alert_days' from maintenance_schedules where alert_days < 0
union all
select 'maintenance_schedules', id, 'range', 'estimated_hours' from maintenance_schedules where estimated_hours < 0
union all
select 'maintenance_schedules', id, 'range', 'estimated_cost' from maintenance_schedules where estimated_cost < 0
union all
select 'maintenance_logs', id, 'range', 'actual_hours' from maintenance_logs where actual_hours < 0
union all
select 'maintenance_logs', id, 'range', 'actual_cost' from maintenance_logs where actual_cost < 0
union all
select 'contracts', id, 'order', 'end_date' from contracts where end_date < start_date
union all
select 'maintenance_schedules', id, 'order', 'next_due_date' from maintenance_schedules where next_due_date < last_done_date
union all
select 'transfers', id, 'order', 'required_date' from transfers where required_date < request_date
) as v(table_name, id, rule, column_name)
"""

# Quarantine of the snapshot load: every finding of the three checks.
LOAD_FLEET_SNAPSHOT_SQL = f"""
select distinct * from (
select table_name, id, 'invalid_value' from ({CHECK_CONSTRAINTS_SQL})
union all
select table_name, id, 'missing_reference' from ({CHECK_REFERENCES_SQL})
union all
select 'companies', id::varchar, 'duplicate' from (select distinct * from companies) x
where id in (select id from (select distinct * from companies) y where id is not null
             group by id having count(*) > 1)
union all
select 'companies', id::varchar, 'duplicate' from (select distinct * from companies) x
where company_code in (select company_code from (select distinct * from companies) y where company_code is not null
             group by company_code having count(*) > 1)
union all
select 'users', id::varchar, 'duplicate' from (select distinct * from users) x
where id in (select id from (select distinct * from users) y where id is not null
             group by id having count(*) > 1)
union all
select 'users', id::varchar, 'duplicate' from (select distinct * from users) x
where email in (select email from (select distinct * from users) y where email is not null
             group by email having count(*) > 1)
union all
select 'rigs', id::varchar, 'duplicate' from (select distinct * from rigs) x
where id in (select id from (select distinct * from rigs) y where id is not null
             group by id having count(*) > 1)
union all
select 'rigs', id::varchar, 'duplicate' from (select distinct * from rigs) x
where rig_id in (select rig_id from (select distinct * from rigs) y where rig_id is not null
             group by rig_id having count(*) > 1)
union all
select 'rigs', id::varchar, 'duplicate' from (select distinct * from rigs) x
where rig_number in (select rig_number from (select distinct * from rigs) y where rig_number is not null
             group by rig_number having count(*) > 1)
union all
select 'rigs', id::varchar, 'duplicate' from (select distinct * from rigs) x
where name in (select name from (select distinct * from rigs) y where name is not null
             group by name having count(*) > 1)
union all
select 'contracts', id::varchar, 'duplicate' from (select distinct * from contracts) x
where id in (select id from (select distinct * from contracts) y where id is not null
             group by id having count(*) > 1)
union all
select 'contracts', id::varchar, 'duplicate' from (select distinct * from contracts) x
where contract_no in (select contract_no from (select distinct * from contracts) y where contract_no is not null
             group by contract_no having count(*) > 1)
union all
select 'assets', id::varchar, 'duplicate' from (select distinct * from assets) x
where id in (select id from (select distinct * from assets) y where id is not null
             group by id having count(*) > 1)
union all
select 'assets', id::varchar, 'duplicate' from (select distinct * from assets) x
where asset_id in (select asset_id from (select distinct * from assets) y where asset_id is not null
             group by asset_id having count(*) > 1)
union all
select 'asset_history', id::varchar, 'duplicate' from (select distinct * from asset_history) x
where id in (select id from (select distinct * from asset_history) y where id is not null
             group by id having count(*) > 1)
union all
select 'bom_items', id::varchar, 'duplicate' from (select distinct * from bom_items) x
where id in (select id from (select distinct * from bom_items) y where id is not null
             group by id having count(*) > 1)
union all
select 'bom_items', id::varchar, 'duplicate' from (select distinct * from bom_items) x
where bom_id in (select bom_id from (select distinct * from bom_items) y where bom_id is not null
             group by bom_id having count(*) > 1)
union all
select 'maintenance_schedules', id::varchar, 'duplicate' from (select distinct * from maintenance_schedules) x
where id in (select id from (select distinct * from maintenance_schedules) y where id is not null
             group by id having count(*) > 1)
union all
select 'maintenance_schedules', id::varchar, 'duplicate' from (select distinct * from maintenance_schedules) x
where pm_id in (select pm_id from (select distinct * from maintenance_schedules) y where pm_id is not null
             group by pm_id having count(*) > 1)
union all
select 'maintenance_logs', id::varchar, 'duplicate' from (select distinct * from maintenance_logs) x
where id in (select id from (select distinct * from maintenance_logs) y where id is not null
             group by id having count(*) > 1)
union all
select 'transfers', id::varchar, 'duplicate' from (select distinct * from transfers) x
where id in (select id from (select distinct * from transfers) y where id is not null
             group by id having count(*) > 1)
union all
select 'transfers', id::varchar, 'duplicate' from (select distinct * from transfers) x
where transfer_id in (select transfer_id from (select distinct * from transfers) y where transfer_id is not null
             group by transfer_id having count(*) > 1)
union all
select 'notifications', id::varchar, 'duplicate' from (select distinct * from notifications) x
where id in (select id from (select distinct * from notifications) y where id is not null
             group by id having count(*) > 1)
union all
select 'api_requests', seq::varchar, 'invalid_value' from api_requests
where seq is null or ts is null or path is null
) as q(table_name, row_key, reason)
"""

"""The four enriched views: assets, maintenance schedules, transfers, contracts.

Each keeps every row of its base table: references that are null or point at
nothing leave the looked-up columns null. Lookups are left equi-joins on the
parent's id; adaptive execution broadcasts a parent side only when its measured
size is under the broadcast threshold, and splits skewed keys otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillyard.functions.predicates import (
    contract_live_status, days_until, maintenance_live_status)


def lookup(df: DataFrame, fk: str, parent: DataFrame, **columns: str) -> DataFrame:
    """Left-join ``parent`` on ``df[fk] == parent.id``, adding renamed columns.

    ``columns`` maps new names to parent column names.
    """
    key = f"_pk_{fk}"
    p = parent.select(F.col("id").alias(key), *[F.col(src).alias(dst)
                                                for dst, src in columns.items()])
    return df.join(p, df[fk] == p[key], "left").drop(key)


def asset_view(assets: DataFrame, rigs: DataFrame, companies: DataFrame,
               contracts: DataFrame) -> DataFrame:
    """Every asset with its rig, company and contract attributes."""
    out = lookup(assets, "rig_id", rigs, rig_name="name", rig_code="rig_id",
                 rig_number="rig_number", rig_location="location", rig_status="status")
    out = lookup(out, "company_id", companies, company_name="name",
                 company_code="company_code")
    return lookup(out, "contract_id", contracts, contract_no="contract_no",
                  contract_status="status", contract_end_date="end_date")


def maintenance_view(schedules: DataFrame, assets: DataFrame, rigs: DataFrame,
                     as_of) -> DataFrame:
    """Every schedule with live status, days until due, asset and rig attributes."""
    a = assets.select("id", F.col("name").alias("asset_name"),
                      F.col("asset_id").alias("asset_code"),
                      F.col("location").alias("asset_location"), F.col("rig_id").alias("_rig"))
    a = lookup(a, "_rig", rigs, rig_name="name", rig_code="rig_id", rig_number="rig_number")
    out = lookup(schedules, "asset_id", a, asset_name="asset_name", asset_code="asset_code",
                 asset_location="asset_location", rig_name="rig_name", rig_code="rig_code",
                 rig_number="rig_number")
    s = F.col
    return out.withColumn("days_until_due", days_until(s("next_due_date"), as_of)).withColumn(
        "live_status",
        maintenance_live_status(s("status"), s("next_due_date"), s("alert_days"), as_of))


def transfer_view(transfers: DataFrame, assets: DataFrame, rigs: DataFrame,
                  companies: DataFrame, users: DataFrame) -> DataFrame:
    """Every transfer with asset, rigs, destination company and people's names.

    The source rig is the asset's current rig, not the rig at request time.
    """
    a = lookup(assets.select("id", "name", "asset_id", F.col("rig_id").alias("_rig")),
               "_rig", rigs, source_rig_name="name")
    out = lookup(transfers, "asset_id", a, asset_name="name", asset_code="asset_id",
                 source_rig_name="source_rig_name")
    out = lookup(out, "dest_rig_id", rigs, dest_rig_name="name")
    out = lookup(out, "dest_company_id", companies, dest_company_name="name")
    people = users.select("id", "full_name")
    out = lookup(out, "requested_by", people, requested_by_name="full_name")
    out = lookup(out, "ops_approved_by", people, ops_approver_name="full_name")
    return lookup(out, "mgr_approved_by", people, mgr_approver_name="full_name")


def assets_per_contract(assets: DataFrame) -> DataFrame:
    return (assets.where(F.col("contract_id").isNotNull())
            .groupBy(F.col("contract_id").alias("_contract"))
            .agg(F.count(F.lit(1)).alias("asset_count")))


def contract_view(contracts: DataFrame, companies: DataFrame, rigs: DataFrame,
                  assets: DataFrame, as_of) -> DataFrame:
    """Every contract with live status, days to expiry, names and asset count."""
    out = lookup(contracts, "company_id", companies, company_name="name")
    out = lookup(out, "rig_id", rigs, rig_name="name", rig_code="rig_id")
    counts = assets_per_contract(assets)
    out = out.join(counts, out["id"] == counts["_contract"], "left").drop("_contract")
    return out.fillna(0, subset=["asset_count"]).withColumn(
        "days_until_expiry", days_until(F.col("end_date"), as_of)).withColumn(
        "live_status", contract_live_status(F.col("status"), F.col("end_date"), as_of))


ASSET_VIEW_COLUMNS = ["id", "asset_id", "name", "status", "rig_name", "rig_code", "rig_number",
                      "rig_location", "rig_status", "company_name", "company_code",
                      "contract_no", "contract_status", "contract_end_date"]
MAINTENANCE_VIEW_COLUMNS = ["id", "pm_id", "status", "next_due_date", "alert_days",
                            "asset_name", "asset_code", "asset_location", "rig_name",
                            "rig_code", "rig_number", "days_until_due", "live_status"]
TRANSFER_VIEW_COLUMNS = ["id", "transfer_id", "status", "asset_name", "asset_code",
                         "source_rig_name", "dest_rig_name", "dest_company_name",
                         "requested_by_name", "ops_approver_name", "mgr_approver_name"]
CONTRACT_VIEW_COLUMNS = ["id", "contract_no", "status", "end_date", "company_name",
                         "rig_name", "rig_code", "days_until_expiry", "live_status",
                         "asset_count"]

# Reference SQL for DuckDB over the tables registered under their names.
ASSET_VIEW_SQL = """
select a.id, a.asset_id, a.name, a.status, r.name as rig_name, r.rig_id as rig_code,
  r.rig_number, r.location as rig_location, r.status as rig_status,
  c.name as company_name, c.company_code, k.contract_no, k.status as contract_status,
  k.end_date as contract_end_date
from assets a
left join rigs r on r.id = a.rig_id
left join companies c on c.id = a.company_id
left join contracts k on k.id = a.contract_id
"""

MAINTENANCE_VIEW_SQL = """
select s.id, s.pm_id, s.status, s.next_due_date, s.alert_days, a.name as asset_name,
  a.asset_id as asset_code, a.location as asset_location, r.name as rig_name,
  r.rig_id as rig_code, r.rig_number,
  (s.next_due_date - date '2025-01-15')::integer as days_until_due,
  case when s.status in ('Completed','Cancelled','In Progress') then s.status
       when s.next_due_date < date '2025-01-15' then 'Overdue'
       when s.next_due_date <= date '2025-01-15' + s.alert_days::integer then 'Due Soon'
       else 'Scheduled' end as live_status
from maintenance_schedules s
left join assets a on a.id = s.asset_id
left join rigs r on r.id = a.rig_id
"""

TRANSFER_VIEW_SQL = """
select t.id, t.transfer_id, t.status, a.name as asset_name, a.asset_id as asset_code,
  sr.name as source_rig_name, dr.name as dest_rig_name, dc.name as dest_company_name,
  u1.full_name as requested_by_name, u2.full_name as ops_approver_name,
  u3.full_name as mgr_approver_name
from transfers t
left join assets a on a.id = t.asset_id
left join rigs sr on sr.id = a.rig_id
left join rigs dr on dr.id = t.dest_rig_id
left join companies dc on dc.id = t.dest_company_id
left join users u1 on u1.id = t.requested_by
left join users u2 on u2.id = t.ops_approved_by
left join users u3 on u3.id = t.mgr_approved_by
"""

CONTRACT_VIEW_SQL = """
select k.id, k.contract_no, k.status, k.end_date, c.name as company_name,
  r.name as rig_name, r.rig_id as rig_code,
  (k.end_date - date '2025-01-15')::integer as days_until_expiry,
  case when k.status in ('Expired','Terminated') then k.status
       when k.end_date < date '2025-01-15' then 'Expired'
       when k.end_date <= date '2025-01-15' + 30 then 'Expiring Soon'
       else k.status end as live_status,
  (select count(*) from assets a where a.contract_id = k.id)::bigint as asset_count
from contracts k
left join companies c on c.id = k.company_id
left join rigs r on r.id = k.rig_id
"""

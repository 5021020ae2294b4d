"""Batch changes replayed from the API call log: shared plan pieces and assets.

A batch is judged against the tables as they were before it. Each call is
either accepted or rejected with one reason; rejects are reported as
``(seq, reason)``. Reasons, in the order they are tested: the authorisation
verdict, invalid_request (unusable body), invalid_value (request or column
rule), not_found (unknown key), duplicate (taken business key), and
missing_reference (unknown parent).

Patches overwrite a column only with a non-null value (0, false and empty
text do overwrite). For independent patches the final value of a column is
simply the value of its highest-seq non-null patch, computed with one
``max_by`` aggregation per key, so no per-key sequential loop is needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drillyard.functions.keys import resolve_keys
from drillyard.functions.text import trim_ws
from drillyard.operators import access
from drillyard.session import checkpoint_root
from drillyard.sources.tables import ENUMS, schema_of

# ---- shared pieces ----------------------------------------------------------


def new_id(table: str, seq: Column, salt: Column | None = None) -> Column:
    """A UUID-shaped id derived from the table and the call, so reruns agree."""
    parts = [F.lit(table), seq.cast("string")] + ([salt] if salt is not None else [])
    h = F.md5(F.concat_ws(":", *parts))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def judged_calls(calls: DataFrame, users: DataFrame) -> DataFrame:
    """Parsed calls with ``role``, ``verdict`` and ``reject_reason`` (null when accepted
    so far by authorisation, body and request validation)."""
    return access.accepted_calls(calls, users)


def calls_to(judged: DataFrame, method: str, resource: str, keyed: bool,
             action: str | None = None) -> DataFrame:
    cond = (F.col("method") == method) & (F.col("resource") == resource)
    cond &= F.col("target_key").isNotNull() if keyed else F.col("target_key").isNull()
    cond &= F.col("action").isNull() if action is None else F.col("action") == action
    return judged.where(cond)


def resolve_target(df: DataFrame, table: DataFrame, key_columns: list[str],
                   key_col: str = "target_key", out: str = "_tid") -> DataFrame:
    """Attach the id of the row that ``key_col`` names (id or code), or null.

    On a batch, the distinct requested keys probe the table first, so only
    matches are shuffled back. A stream is joined with the table's key index
    (a stream-static join).
    """
    if df.isStreaming:
        index = static_side(table.select("id", F.explode(F.array_distinct(F.array(
            *[F.col(c) for c in key_columns]))).alias("_rk"))
            .where(F.col("_rk").isNotNull()).dropDuplicates(["_rk"])
            .select("_rk", F.col("id").alias(out)), df)
        return df.join(index, df[key_col] == index["_rk"], "left").drop("_rk")
    keys = df.select(F.col(key_col).alias("request_key"))
    hit = resolve_keys(keys, table.select(*dict.fromkeys(["id"] + key_columns)), key_columns)
    hit = hit.select(F.col("request_key").alias("_rk"), F.col("id").alias(out))
    return df.join(hit, df[key_col] == hit["_rk"], "left").drop("_rk")


def static_side(index: DataFrame, probe: DataFrame) -> DataFrame:
    """Keep a derived lookup table in memory when a stream probes it, so each
    micro-batch reuses it instead of re-deriving it from the static tables.
    (It is rebuilt from its lineage if an executor holding it is lost.)"""
    return index.cache() if probe.isStreaming else index


def flag_known(df: DataFrame, col: str, parent: DataFrame, flag: str,
               parent_col: str = "id") -> DataFrame:
    """``flag`` is true when ``col`` is null or names an existing parent row."""
    p = static_side(parent.select(F.col(parent_col).alias(f"_k_{flag}")).distinct(), df)
    j = df.join(p, df[col] == p[f"_k_{flag}"], "left")
    return j.withColumn(flag, F.col(col).isNull() | F.col(f"_k_{flag}").isNotNull()).drop(
        f"_k_{flag}")


def flag_taken(df: DataFrame, col: str, table: DataFrame, flag: str,
               table_col: str | None = None, normalise=None) -> DataFrame:
    """``flag`` is true when a non-null ``col`` is already held in ``table``."""
    tc = F.col(table_col or col)
    if normalise is not None:
        tc = normalise(tc)
    held = static_side(table.select(tc.alias(f"_h_{flag}"))
                       .where(F.col(f"_h_{flag}").isNotNull()).distinct(), df)
    j = df.join(held, df[col] == held[f"_h_{flag}"], "left")
    return j.withColumn(flag, F.col(f"_h_{flag}").isNotNull()).drop(f"_h_{flag}")


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The first reason whose test is true, else null; a null test passes."""
    expr = None
    for cond, reason in checks:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(reason)) if expr is None else expr.when(c, F.lit(reason))
    return expr


def not_in(col: Column, values: list[str]) -> Column:
    return col.isNotNull() & ~col.isin(*values)


def first_per_key(df: DataFrame, keys: list[str], reason_col: str = "reason",
                  reason: str = "duplicate") -> DataFrame:
    """Among accepted rows sharing any key value, later calls become duplicates.

    Null keys never clash. Calls already rejected do not take a key. The first
    seq per key value comes from an aggregation (partial on the map side), so
    a value repeated by many calls is never gathered into one window.
    """
    out = df
    open_ = F.col(reason_col).isNull()
    for k in keys:
        winners = (df.where(F.col(k).isNotNull() & open_).groupBy(F.col(k).alias(f"_wk_{k}"))
                   .agg(F.min("seq").alias(f"_w_{k}")))
        out = out.join(winners, out[k] == winners[f"_wk_{k}"], "left").drop(f"_wk_{k}")
    taken = reduce(lambda a, b: a | b, [
        F.coalesce(F.col(k).isNotNull() & (F.col("seq") != F.col(f"_w_{k}")), F.lit(False))
        for k in keys])
    out = out.withColumn(reason_col, F.when(open_ & taken, F.lit(reason))
                         .otherwise(F.col(reason_col)))
    return out.drop(*[f"_w_{k}" for k in keys])


def empty_to_null(c: Column, numeric: bool = False) -> Column:
    """Falsy optional values are stored as null: empty text, or 0 for numbers."""
    if numeric:
        return F.when(c == 0, F.lit(None)).otherwise(c)
    return F.when(c == "", F.lit(None)).otherwise(c)


def rejects_of(df: DataFrame, reason_col: str = "reason") -> DataFrame:
    return df.where(F.col(reason_col).isNotNull()).select("seq", F.col(reason_col).alias("reason"))


def apply_patches(base: DataFrame, patches: DataFrame, columns: list[str],
                  target: str = "_tid") -> DataFrame:
    """Final rows of the patched keys: each column takes its last non-null value.

    Returns the base columns plus ``patches`` (accepted patches per key) and
    ``_last_ts`` (ts of the last accepted patch); only patched keys are kept.
    """
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("seq"))).alias(f"_new_{c}")
            for c in columns]
    per_key = patches.groupBy(F.col(target).alias("_pid")).agg(
        F.count(F.lit(1)).alias("patches"), F.max("ts").alias("_last_ts"), *aggs)
    j = base.join(per_key, base["id"] == per_key["_pid"], "inner")
    for c in columns:
        j = j.withColumn(c, F.coalesce(F.col(f"_new_{c}"), F.col(c)))
    return j.drop("_pid", *[f"_new_{c}" for c in columns])


def patch_images(base: DataFrame, patches: DataFrame, columns: list[str],
                 target: str = "_tid") -> DataFrame:
    """Row image before and after every accepted patch, in seq order.

    The base row of each patched key is unioned with its patches; a running
    last-non-null per column over seq gives each after-image, and the previous
    row gives the before-image. Returns ``seq, _tid, _old, _new`` structs.
    """
    cols = base.columns
    touched = base.join(patches.select(F.col(target).alias("id")).distinct(), "id", "left_semi")
    b = touched.select(F.lit(-1).cast("long").alias("seq"), F.col("id").alias(target),
                       F.lit(None).cast("timestamp").alias("ts"),
                       *[F.col(c).alias(f"_v_{c}") for c in cols])
    p = patches.select("seq", target, "ts",
                       *[(F.col(c) if c in columns else F.lit(None).cast(base.schema[c].dataType))
                         .alias(f"_v_{c}") for c in cols])
    u = b.unionByName(p)
    w = Window.partitionBy(target).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    run = [F.last(F.col(f"_v_{c}"), ignorenulls=True).over(w).alias(c) for c in cols
           if c != "updated_at"]
    upd = F.coalesce(F.col("ts"), F.last(F.col("_v_updated_at"), ignorenulls=True).over(w))
    imgs = u.select("seq", target, *run, upd.alias("updated_at"))
    after = F.struct(*[F.col(c) for c in cols])
    lagw = Window.partitionBy(target).orderBy("seq")
    imgs = imgs.select("seq", target, after.alias("_new"))
    imgs = imgs.withColumn("_old", F.lag("_new").over(lagw))
    return imgs.where(F.col("seq") >= 0)


def json_image(c: Column) -> Column:
    return F.to_json(c, {"ignoreNullFields": "false"})


# ---- assets -----------------------------------------------------------------

ASSET_STATUSES = ENUMS[("assets", "status")]
ASSET_PATCH_COLUMNS = ["name", "category", "status", "rig_id", "company_id", "contract_id",
                       "location", "serial_number", "manufacturer", "model", "value_usd",
                       "acquisition_date", "year_manufactured", "weight_kg", "dimensions",
                       "notes"]
ASSET_OPTIONAL_TEXT = ["rig_id", "company_id", "contract_id", "serial_number", "manufacturer",
                       "model", "dimensions", "notes"]
ASSET_OPTIONAL_NUMERIC = ["acquisition_date", "year_manufactured", "weight_kg"]


def _asset_calls(judged: DataFrame, kind: str) -> DataFrame:
    typed = access.asset_requests(judged)
    return typed.where(F.col("kind") == kind).withColumn(
        "reason", F.coalesce(F.col("reject_reason"), F.col("error")))


def _check_asset_refs(df: DataFrame, rigs: DataFrame, companies: DataFrame,
                      contracts: DataFrame) -> DataFrame:
    df = flag_known(df, "rig_id", rigs, "_rig_ok")
    df = flag_known(df, "company_id", companies, "_company_ok")
    return flag_known(df, "contract_id", contracts, "_contract_ok")


def _refs_missing() -> Column:
    return ~(F.col("_rig_ok") & F.col("_company_ok") & F.col("_contract_ok"))


def create_assets(judged: DataFrame, assets: DataFrame, rigs: DataFrame, companies: DataFrame,
                  contracts: DataFrame) -> dict[str, DataFrame]:
    """Accepted asset creates as new rows, plus their rejects.

    Code and name are trimmed; status defaults to Active and value to 0;
    optional ids and details turn empty text or 0 into null; location and
    value are kept as sent.
    """
    c = _asset_calls(judged, "create")
    for col in ASSET_OPTIONAL_TEXT:
        c = c.withColumn(col, empty_to_null(F.col(col)))
    for col in ASSET_OPTIONAL_NUMERIC:
        c = c.withColumn(col, empty_to_null(F.col(col), numeric=True) if col != "acquisition_date"
                         else F.col(col))
    c = (c.withColumn("asset_code", trim_ws(F.col("asset_code")))
         .withColumn("name", trim_ws(F.col("name")))
         .withColumn("status", F.coalesce(F.col("status"), F.lit("Active")))
         .withColumn("value_usd", F.coalesce(F.col("value_usd"), F.lit(0).cast("decimal(18,2)"))))
    c = flag_taken(c, "asset_code", assets, "_taken", "asset_id")
    c = _check_asset_refs(c, rigs, companies, contracts)
    c = c.withColumn("reason", F.coalesce(F.col("reason"), first_reason(
        (not_in(F.col("status"), ASSET_STATUSES) | not_in(F.col("category"),
                                                         ENUMS[("assets", "category")]),
         "invalid_value"),
        (F.col("_taken"), "duplicate"),
        (_refs_missing(), "missing_reference"))))
    c = first_per_key(c, ["asset_code"])
    rows = c.where(F.col("reason").isNull()).select(
        F.col("seq"), F.col("asset_code").alias("asset_id"),
        new_id("assets", F.col("seq")).alias("id"), "name", "category", "status", "rig_id",
        "company_id", "contract_id", "location", "serial_number", "manufacturer", "model",
        "value_usd", "acquisition_date", "year_manufactured", "weight_kg", "dimensions", "notes",
        F.col("actor_id").alias("created_by"), F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"))
    return {"rows": rows, "rejects": rejects_of(c)}


def patch_assets(judged: DataFrame, assets: DataFrame, rigs: DataFrame, companies: DataFrame,
                 contracts: DataFrame) -> dict[str, DataFrame]:
    """Accepted asset patches: final rows of patched assets, images and rejects."""
    c = _asset_calls(judged, "patch")
    c = resolve_target(c, assets, ["id", "asset_id"])
    c = _check_asset_refs(c, rigs, companies, contracts)
    c = c.withColumn("reason", F.coalesce(F.col("reason"), first_reason(
        (F.col("_tid").isNull(), "not_found"),
        (not_in(F.col("status"), ASSET_STATUSES) | not_in(F.col("category"),
                                                         ENUMS[("assets", "category")]),
         "invalid_value"),
        (_refs_missing(), "missing_reference"))))
    # rows, images and rejects all start from the judged calls
    checkpoint_root(judged.sparkSession)
    c = c.select("seq", "ts", "actor_id", "_tid", "reason", *ASSET_PATCH_COLUMNS).checkpoint()
    ok = c.where(F.col("reason").isNull()).drop("reason")
    return patched_assets(assets, ok) | {"patches": ok, "rejects": rejects_of(c)}


def patched_assets(assets: DataFrame, patches: DataFrame) -> dict[str, DataFrame]:
    """Final rows of the patched assets, and the images around each patch."""
    final = apply_patches(assets, patches, ASSET_PATCH_COLUMNS)
    final = final.withColumn("updated_at", F.col("_last_ts")).drop("_last_ts")
    images = patch_images(assets, patches, ASSET_PATCH_COLUMNS).join(
        patches.select("seq", "actor_id", "ts"), "seq")
    return {"rows": final, "images": images}


def asset_history_rows(created: DataFrame | None = None, images: DataFrame | None = None,
                       completions: DataFrame | None = None) -> DataFrame:
    """Audit rows: Created (new image), Updated (old and new), Transfer Completed.

    Columns: seq, asset_id, action, changed_by, old_values, new_values, notes,
    created_at. Images are JSON objects keyed by column name, nulls included.
    """
    cols = schema_of("assets").fieldNames()
    no_text = F.lit(None).cast("string")
    parts = []
    if created is not None:
        parts.append(created.select(
            "seq", F.col("id").alias("asset_id"), F.lit("Created").alias("action"),
            F.col("created_by").alias("changed_by"), no_text.alias("old_values"),
            json_image(F.struct(*[F.col(c) for c in cols])).alias("new_values"),
            no_text.alias("notes"), F.col("created_at")))
    if images is not None:
        parts.append(images.select(
            "seq", F.col("_tid").alias("asset_id"), F.lit("Updated").alias("action"),
            F.col("actor_id").alias("changed_by"), json_image(F.col("_old")).alias("old_values"),
            json_image(F.col("_new")).alias("new_values"), no_text.alias("notes"),
            F.col("ts").alias("created_at")))
    if completions is not None:
        parts.append(completions.select(
            "seq", "asset_id", F.lit("Transfer Completed").alias("action"), "changed_by",
            no_text.alias("old_values"), no_text.alias("new_values"),
            F.format_string("Transferred to %s via %s", F.col("destination"),
                            F.col("transfer_id")).alias("notes"), "created_at"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def as_history_table(rows: DataFrame) -> DataFrame:
    """Audit rows shaped as the asset_history table, with derived ids."""
    return rows.select(new_id("asset_history", F.col("seq"), F.col("asset_id")).alias("id"),
                       "asset_id", "action", "changed_by", "old_values", "new_values", "notes",
                       "created_at")


# Reference SQL for DuckDB over the tables registered under their names (the
# created id is derived differently, so it is left out of the comparison).
CREATE_ASSETS_SQL = r"""
with c as (select distinct on (seq) * from api_requests),
s as (select *, string_split(split_part(path, '?', 1), '/') as seg,
        (body is null or coalesce(case when json_valid(body)
                                       then json_type(body) = 'OBJECT' end, false)) as ok
      from c),
k as (select s.* from s join users u on u.id = s.actor_id
      where s.method = 'POST' and seg[3] = 'assets' and len(seg) = 3 and s.ok
        and s.body is not null and u.status = 'Active' and u.role <> 'Viewer'),
b as (select seq, ts, actor_id,
        json_extract_string(body, '$.assetId') as code, json_extract_string(body, '$.name') as nm,
        json_extract_string(body, '$.category') as category,
        json_extract_string(body, '$.status') as status,
        json_extract_string(body, '$.rigId') as rig, json_extract_string(body, '$.companyId') as co,
        json_extract_string(body, '$.contractId') as ct,
        json_extract_string(body, '$.location') as location,
        json_extract_string(body, '$.valueUsd') as value,
        json_extract_string(body, '$.notes') as notes,
        json_extract_string(body, '$.acquisitionDate') as adate,
        json_extract_string(body, '$.yearManufactured') as year,
        json_extract_string(body, '$.weightKg') as weight
      from k),
v as (select * from b
      where coalesce(trim(code), '') <> '' and coalesce(trim(nm), '') <> ''
        and category in ('Drilling Equipment', 'Power Generation', 'Transportation',
                         'Safety Equipment', 'Communication', 'Other')
        and (value is null or (regexp_matches(value, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
                               and try_cast(value as decimal(18,2)) is not null))
        and (weight is null or (regexp_matches(weight, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
                                and try_cast(weight as decimal(10,2)) is not null))
        and (year is null or (regexp_matches(year, '^[+-]?[0-9]+$')
                              and try_cast(year as integer) is not null))
        and (adate is null or (regexp_matches(adate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                               and try_strptime(adate, '%Y-%m-%d') is not null))
        and coalesce(status, 'Active') in ('Active', 'Maintenance', 'Contracted', 'Inactive',
                                           'Standby', 'Retired')
        and trim(code) not in (select asset_id from assets)
        and (nullif(rig, '') is null or nullif(rig, '') in (select id from rigs))
        and (nullif(co, '') is null or nullif(co, '') in (select id from companies))
        and (nullif(ct, '') is null or nullif(ct, '') in (select id from contracts))),
f as (select *, row_number() over (partition by trim(code) order by seq) as n from v)
select trim(code) as asset_id, trim(nm) as name, category, coalesce(status, 'Active') as status,
  nullif(rig, '') as rig_id, nullif(co, '') as company_id, nullif(ct, '') as contract_id,
  location, coalesce(try_cast(value as decimal(18,2)), 0)::decimal(18,2) as value_usd,
  nullif(notes, '') as notes, actor_id as created_by, ts as created_at, ts as updated_at
from f where n = 1
"""

PATCH_ASSETS_SQL = r"""
with c as (select distinct on (seq) * from api_requests),
s as (select *, string_split(split_part(path, '?', 1), '/') as seg,
        (body is null or coalesce(case when json_valid(body)
                                       then json_type(body) = 'OBJECT' end, false)) as ok
      from c),
k as (select s.*, seg[4] as target from s join users u on u.id = s.actor_id
      where s.method = 'PUT' and seg[3] = 'assets' and len(seg) = 4 and s.ok
        and u.status = 'Active' and u.role <> 'Viewer'),
b as (select seq, ts, target,
        json_extract_string(body, '$.name') as j_name,
        json_extract_string(body, '$.category') as j_category,
        json_extract_string(body, '$.status') as j_status,
        json_extract_string(body, '$.rigId') as j_rig_id,
        json_extract_string(body, '$.companyId') as j_company_id,
        json_extract_string(body, '$.contractId') as j_contract_id,
        json_extract_string(body, '$.location') as j_location,
        json_extract_string(body, '$.valueUsd') as j_value_usd,
        json_extract_string(body, '$.notes') as j_notes,
        json_extract_string(body, '$.serialNumber') as x_serialNumber,
        json_extract_string(body, '$.manufacturer') as x_manufacturer,
        json_extract_string(body, '$.model') as x_model,
        json_extract_string(body, '$.acquisitionDate') as x_acquisitionDate,
        json_extract_string(body, '$.yearManufactured') as x_yearManufactured,
        json_extract_string(body, '$.weightKg') as x_weightKg,
        json_extract_string(body, '$.dimensions') as x_dimensions
      from k),
v as (select b.*, a.id as aid from b join assets a on a.id = b.target or a.asset_id = b.target
      where (j_value_usd is null or (regexp_matches(j_value_usd, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') and try_cast(j_value_usd as decimal(18,2)) is not null)) and (x_acquisitionDate is null or (regexp_matches(x_acquisitionDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') and try_strptime(x_acquisitionDate, '%Y-%m-%d') is not null)) and (x_yearManufactured is null or (regexp_matches(x_yearManufactured, '^[+-]?[0-9]+$') and try_cast(x_yearManufactured as integer) is not null)) and (x_weightKg is null or (regexp_matches(x_weightKg, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') and try_cast(x_weightKg as decimal(10,2)) is not null))
        and (j_status is null or j_status in ('Active', 'Maintenance', 'Contracted', 'Inactive',
                                              'Standby', 'Retired'))
        and (j_category is null or j_category in ('Drilling Equipment', 'Power Generation',
             'Transportation', 'Safety Equipment', 'Communication', 'Other'))
        and (j_rig_id is null or j_rig_id in (select id from rigs))
        and (j_company_id is null or j_company_id in (select id from companies))
        and (j_contract_id is null or j_contract_id in (select id from contracts))),
j as (select v.*, a.name as a_name, a.category as a_category, a.status as a_status, a.rig_id as a_rig_id, a.company_id as a_company_id, a.contract_id as a_contract_id, a.location as a_location, a.value_usd as a_value_usd, a.notes as a_notes, a.asset_id as a_code
      from v join assets a on a.id = v.aid)
select aid as id, any_value(a_code) as asset_id,
  coalesce(arg_max(j_name, seq) filter (where j_name is not null), any_value(a_name)) as name,
  coalesce(arg_max(j_category, seq) filter (where j_category is not null), any_value(a_category)) as category,
  coalesce(arg_max(j_status, seq) filter (where j_status is not null), any_value(a_status)) as status,
  coalesce(arg_max(j_rig_id, seq) filter (where j_rig_id is not null), any_value(a_rig_id)) as rig_id,
  coalesce(arg_max(j_company_id, seq) filter (where j_company_id is not null), any_value(a_company_id)) as company_id,
  coalesce(arg_max(j_contract_id, seq) filter (where j_contract_id is not null), any_value(a_contract_id)) as contract_id,
  coalesce(arg_max(j_location, seq) filter (where j_location is not null), any_value(a_location)) as location,
  coalesce(arg_max(try_cast(j_value_usd as decimal(18,2)), seq) filter (where j_value_usd is not null), any_value(a_value_usd))::decimal(18,2) as value_usd,
  coalesce(arg_max(j_notes, seq) filter (where j_notes is not null), any_value(a_notes)) as notes,
  max(ts) as updated_at, count(*)::bigint as patches
from j group by aid
"""

"""Who may do what: request authorisation, request validation, profile reads,
logins and sessions, all judged for every call of the log at once."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drillyard.sources import api_log
from drillyard.sources.api_log import INTEGER_RE
from drillyard.sources.tables import ENUMS
from drillyard.functions.text import trim_ws

ROLES = ENUMS[("users", "role")]
WRITERS = [r for r in ROLES if r != "Viewer"]
MANAGERS = ["Admin", "Asset Manager"]
FIRST_DECIDERS = ["Admin", "Operations Manager"]
FINAL_DECIDERS = ["Admin", "Asset Manager"]


def authorize(calls: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``role`` and ``verdict`` to parsed calls.

    ``verdict`` is ok, unauthenticated, inactive_actor or forbidden, judged by
    actor existence, exact status and the role matrix.
    """
    u = users.select(F.col("id").alias("_uid"), F.col("email").alias("_email"),
                     F.col("role").alias("_role"), F.col("status").alias("_status"))
    j = calls.join(u, calls["actor_id"] == u["_uid"], "left")
    m, res, tgt, act = F.col("method"), F.col("resource"), F.col("target_key"), F.col("action")
    role = F.col("_role")
    no_actor_needed = (res == "auth") & act.isin("login", "register", "refresh")
    allowed = (
        F.when((m == "GET") & (res == "users") & tgt.isNull(), role.isin(*MANAGERS))
        .when((m == "GET") | ((res == "auth") & (act == "logout")) | (res == "notifications"),
              F.lit(True))
        .when((res == "users") & (m == "PUT"),
              (tgt == F.col("actor_id")) | (tgt == F.col("_email")) | (role == "Admin"))
        .when((res == "users") & m.isin("POST", "DELETE"), role == "Admin")
        .when((m == "DELETE") & (res == "transfers"), role.isin(*WRITERS))
        .when(m == "DELETE", role.isin(*MANAGERS))
        .when(act == "approve-ops", role.isin(*FIRST_DECIDERS))
        .when(act == "approve-mgr", role.isin(*FINAL_DECIDERS))
        .otherwise(role.isin(*WRITERS))
    )
    verdict = (
        F.when(no_actor_needed, "ok")
        .when(F.col("actor_id").isNull(), "unauthenticated")
        .when(F.col("_uid").isNull() | (F.coalesce(F.col("_status"), F.lit("")) != "Active"),
              "inactive_actor")
        .when(F.coalesce(allowed, F.lit(False)), "ok")
        .otherwise("forbidden")
    )
    return j.withColumn("verdict", verdict).withColumn(
        "role", F.when(F.col("_uid").isNotNull(), role)).drop(
        "_uid", "_email", "_role", "_status")


# ---- request validation ---------------------------------------------------

VALIDATED_KEYS = [
    "assetId", "name", "category", "companyCode", "type", "contractNo", "startDate",
    "endDate", "pmId", "taskName", "taskType", "nextDueDate", "frequencyDays", "bomId",
    "itemType", "quantity", "transferId", "destination", "reason", "priority", "fullName",
    "email", "role", "action", "comment",
]

FLOAT_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
EMAIL_RE = r"^[^\s@]+@[^\s@.]+(\.[^\s@.]+)+$"


def call_kind() -> Column:
    """Which validated request a call is, or null."""
    m, res, tgt, act = F.col("method"), F.col("resource"), F.col("target_key"), F.col("action")
    create = (m == "POST") & tgt.isNull() & act.isNull()
    return (
        F.when(create & res.isin("assets", "companies", "contracts", "maintenance", "bom",
                                 "transfers", "users"), res)
        .when((m == "POST") & (res == "auth") & (act == "register"), F.lit("register"))
        .when((m == "POST") & (res == "transfers") & act.isin("approve-ops", "approve-mgr"),
              F.lit("decision"))
    )


def _not_blank(r: Column) -> Column:
    return r.isNull() | (trim_ws(r) == "")


def _not_empty(r: Column) -> Column:
    return r.isNull() | (r == "")


def _not_in(r: Column, values: list[str]) -> Column:
    return r.isNull() | ~r.isin(*values)


def _not_date(r: Column) -> Column:
    return api_log.as_date(r).isNull()


def _not_int_at_least(r: Column, low: int) -> Column:
    v = F.when(r.rlike(INTEGER_RE), r.try_cast("long"))
    return ~F.coalesce(v >= low, F.lit(False))


def _not_float_at_least(r: Column, low: float) -> Column:
    v = F.when(r.rlike(FLOAT_RE), r.try_cast("double"))
    return ~F.coalesce(v >= low, F.lit(False))


def validation_rules() -> dict[str, list[tuple[str, str, object]]]:
    """Per call kind: (body key, rule name, failing test) in checking order.

    Rule names are the validator names: notEmpty, isIn, isDate, isInt,
    isFloat, isEmail.
    """
    return {
        "assets": [("assetId", "notEmpty", _not_blank), ("name", "notEmpty", _not_blank),
                   ("category", "isIn", lambda r: _not_in(r, ENUMS[("assets", "category")]))],
        "companies": [("companyCode", "notEmpty", _not_blank), ("name", "notEmpty", _not_blank),
                      ("type", "isIn", lambda r: _not_in(r, ENUMS[("companies", "type")]))],
        "contracts": [("contractNo", "notEmpty", _not_blank), ("startDate", "isDate", _not_date),
                      ("endDate", "isDate", _not_date)],
        "maintenance": [
            ("pmId", "notEmpty", _not_blank), ("assetId", "notEmpty", _not_empty),
            ("taskName", "notEmpty", _not_blank), ("taskType", "notEmpty", _not_empty),
            ("nextDueDate", "isDate", _not_date),
            ("frequencyDays", "isInt", lambda r: _not_int_at_least(r, 1))],
        "bom": [("bomId", "notEmpty", _not_blank), ("assetId", "notEmpty", _not_empty),
                ("name", "notEmpty", _not_blank),
                ("itemType", "isIn", lambda r: _not_in(r, ["Serialized", "Bulk"])),
                ("quantity", "isFloat", lambda r: _not_float_at_least(r, 0.0))],
        "transfers": [
            ("transferId", "notEmpty", _not_blank), ("assetId", "notEmpty", _not_empty),
            ("destination", "notEmpty", _not_blank), ("reason", "notEmpty", _not_blank),
            ("priority", "isIn", lambda r: _not_in(r, ENUMS[("transfers", "priority")]))],
        "users": [("fullName", "notEmpty", _not_blank),
                  ("email", "isEmail", lambda r: r.isNull() | ~trim_ws(r).rlike(EMAIL_RE)),
                  ("role", "isIn", lambda r: _not_in(r, ROLES))],
        "register": [("fullName", "notEmpty", _not_blank),
                     ("email", "isEmail", lambda r: r.isNull() | ~trim_ws(r).rlike(EMAIL_RE)),
                     ("role", "isIn", lambda r: r.isNotNull() & ~r.isin(*ROLES))],
        "decision": [("action", "isIn", lambda r: _not_in(r, ["approve", "reject", "hold"])),
                     ("comment", "notEmpty", _not_blank)],
    }


def failure_array(kind: Column) -> Column:
    """Every (field, rule) a call fails, as an array of structs (row by row)."""
    def failures(b: Column) -> Column:
        return F.filter(F.array(*[
            F.when((kind == k) & test(b[key]),
                   F.struct(F.lit(key).alias("field"), F.lit(rule).alias("rule")))
            for k, rules in validation_rules().items() for key, rule, test in rules]),
            lambda x: x.isNotNull())

    # the body is parsed once and handed to all rules
    return F.flatten(F.transform(F.array(api_log.body_fields(F.col("body"), VALIDATED_KEYS)), failures))


def validation_failures(calls: DataFrame) -> DataFrame:
    """One row per (seq, field, rule) failing, for calls with a usable body."""
    kind = call_kind()
    c = calls.where(F.col("body_ok") & kind.isNotNull())
    return (c.select("seq", F.explode(failure_array(kind)).alias("_f"))
            .select("seq", "_f.field", "_f.rule"))


def accepted_calls(calls: DataFrame, users: DataFrame) -> DataFrame:
    """Calls with their authorisation ``verdict`` and ``reject_reason``: null when
    the call passes authorisation, has a usable body and fails no validation.

    Everything is judged row by row (the users table is the only join), so the
    same plan serves a batch and a stream.
    """
    judged = authorize(calls, users)
    kind = call_kind()
    invalid = F.col("body_ok") & kind.isNotNull() & (F.size(failure_array(kind)) > 0)
    reason = (F.when(F.col("verdict") != "ok", F.col("verdict"))
              .when(~F.col("body_ok"), F.lit("invalid_request"))
              .when(invalid, F.lit("invalid_value")))
    return judged.withColumn("reject_reason", reason)


# ---- typed asset bodies ---------------------------------------------------

ASSET_BODY = [
    ("assetId", "asset_code", "text"), ("name", "name", "text"),
    ("category", "category", "text"), ("status", "status", "text"),
    ("rigId", "rig_id", "text"), ("companyId", "company_id", "text"),
    ("contractId", "contract_id", "text"), ("location", "location", "text"),
    ("serialNumber", "serial_number", "text"), ("manufacturer", "manufacturer", "text"),
    ("model", "model", "text"), ("valueUsd", "value_usd", "decimal(18,2)"),
    ("acquisitionDate", "acquisition_date", "date"),
    ("yearManufactured", "year_manufactured", "int"),
    ("weightKg", "weight_kg", "decimal(10,2)"), ("dimensions", "dimensions", "text"),
    ("notes", "notes", "text"),
]


def typed_value(raw: Column, kind: str) -> Column:
    if kind == "text":
        return raw
    if kind == "date":
        return api_log.as_date(raw)
    if kind == "int":
        return api_log.as_int(raw)
    if kind == "bool":
        return api_log.as_bool(raw)
    precision, scale = kind[len("decimal("):-1].split(",")
    return api_log.as_decimal(raw, int(precision), int(scale))


def typed_body(calls: DataFrame, spec: list[tuple[str, str, str]],
               optional: tuple[str, ...] = ()) -> DataFrame:
    """Typed snake_case columns from camelCase body keys, plus ``error``.

    ``error`` is invalid_request for an unusable body (all fields null),
    invalid_value when a given value cannot be converted, else null. Empty text
    counts as not given for the ``optional`` columns.
    """
    keys = [k for k, _, _ in spec]
    b = api_log.body_fields(F.col("body"), keys)
    parsed = calls.withColumn("_b", F.when(F.col("body_ok"), b))
    cols, bad = [], []
    for key, name, kind in spec:
        raw = F.col("_b")[key]
        if name in optional:
            raw = F.nullif(raw, F.lit(""))
        val = typed_value(raw, kind)
        cols.append(val.alias(name))
        if kind != "text":
            bad.append(api_log.failed(raw, val))
    any_bad = reduce(lambda x, y: x | y, bad) if bad else F.lit(False)
    error = (F.when(~F.col("body_ok"), F.lit("invalid_request"))
             .when(F.coalesce(any_bad, F.lit(False)), F.lit("invalid_value")))
    return parsed.select("*", *cols, error.alias("error")).drop("_b")


def asset_requests(calls: DataFrame) -> DataFrame:
    """Asset create (POST /api/assets) and patch (PUT /api/assets/{key}) calls, typed."""
    m, res, tgt, act = F.col("method"), F.col("resource"), F.col("target_key"), F.col("action")
    kind = (F.when((m == "POST") & (res == "assets") & tgt.isNull() & act.isNull(), "create")
            .when((m == "PUT") & (res == "assets") & tgt.isNotNull() & act.isNull(), "patch"))
    c = calls.withColumn("kind", kind).where(F.col("kind").isNotNull())
    return typed_body(c, ASSET_BODY)


# ---- profiles, logins and sessions -----------------------------------------

PROFILE_COLUMNS = ["id", "full_name", "email", "role", "status", "department"]


def user_profiles(calls: DataFrame, users: DataFrame) -> DataFrame:
    """Answer every profile read: own profile, or another's for managers only."""
    m, res, tgt, act = F.col("method"), F.col("resource"), F.col("target_key"), F.col("action")
    reads = calls.where((m == "GET") & (
        ((res == "users") & tgt.isNotNull() & act.isNull())
        | (res.isin("users", "auth") & tgt.isNull() & (act == "me"))))
    reads = reads.select("seq", "actor_id",
                         F.when(act == "me", F.lit("me")).otherwise(tgt).alias("_key"))
    actor = users.select(F.col("id").alias("_aid"), F.col("role").alias("_arole"),
                         F.col("status").alias("_astatus"))
    j = reads.join(actor, reads["actor_id"] == actor["_aid"], "left")
    own = (F.col("_key") == "me") | (F.col("_key") == F.col("actor_id"))
    j = j.withColumn("_target", F.when(own, F.col("actor_id")).otherwise(F.col("_key")))
    target = users.select(*[F.col(c).alias(f"_t_{c}") for c in PROFILE_COLUMNS])
    j = j.join(target, j["_target"] == target["_t_id"], "left")
    verdict = (F.when(F.col("_aid").isNull() | (F.coalesce(F.col("_astatus"), F.lit("")) != "Active"),
                      "inactive_actor")
               .when(~own & ~F.col("_arole").isin(*MANAGERS), "forbidden")
               .when(F.col("_t_id").isNull(), "not_found")
               .otherwise("ok"))
    j = j.withColumn("verdict", verdict)
    ok = F.col("verdict") == "ok"
    return j.select("seq", "verdict",
                    *[F.when(ok, F.col(f"_t_{c}")).alias(c) for c in PROFILE_COLUMNS])


def successful_logins(calls: DataFrame, users: DataFrame) -> DataFrame:
    """Accepted logins of users Active at the snapshot: ``user_id, seq, ts``."""
    logins = calls.where((F.col("method") == "POST") & (F.col("resource") == "auth")
                         & (F.col("action") == "login") & F.coalesce(F.col("auth_ok"), F.lit(False))
                         & F.col("body_ok") & F.col("body").isNotNull())
    email = F.lower(trim_ws(api_log.body_fields(F.col("body"), ["email"])["email"]))
    logins = logins.select("seq", "ts", email.alias("_email")).where(F.col("_email").isNotNull())
    active = users.where(F.col("status") == "Active").select(
        F.col("id").alias("user_id"), F.col("email").alias("_email"))
    return logins.join(active, "_email").select("user_id", "seq", "ts")


def last_logins(calls: DataFrame, users: DataFrame) -> DataFrame:
    """Per Active user: the later of the stored last login and the latest login call."""
    latest = successful_logins(calls, users).groupBy(F.col("user_id").alias("_u")).agg(
        F.max("ts").alias("_ts"))
    active = users.where(F.col("status") == "Active").select("id", "last_login")
    j = active.join(latest, active["id"] == latest["_u"], "left")
    return j.select(F.col("id").alias("user_id"),
                    F.greatest(F.col("last_login"), F.col("_ts")).alias("last_login"))


SESSION_DAYS = 7


def active_sessions(calls: DataFrame, users: DataFrame, now) -> DataFrame:
    """Sessions live at ``now``: logins within 7 days (expiry exclusive) that no
    later logout at or before ``now`` has ended."""
    if isinstance(now, str):
        now = _dt.datetime.fromisoformat(now.replace("Z", "+00:00"))
    now_c = F.lit(now).cast("timestamp")
    logins = successful_logins(calls, users).select(
        "user_id", F.col("seq").alias("login_seq"), F.col("ts").alias("login_ts"))
    logins = logins.withColumn("expires_at",
                               F.col("login_ts") + F.expr(f"INTERVAL {SESSION_DAYS} DAYS"))
    logins = logins.where((F.col("login_ts") <= now_c) & (now_c < F.col("expires_at")))
    judged = authorize(calls.where((F.col("resource") == "auth")
                                   & (F.col("action") == "logout")
                                   & (F.col("method") == "POST")), users)
    last_out = (judged.where((F.col("verdict") == "ok") & (F.col("ts") <= now_c))
                .groupBy(F.col("actor_id").alias("_u")).agg(F.max("ts").alias("_out")))
    j = logins.join(last_out, logins["user_id"] == last_out["_u"], "left")
    return j.where(F.col("_out").isNull() | (F.col("login_ts") >= F.col("_out"))).select(
        "user_id", "login_seq", "login_ts", "expires_at")


# Reference SQL for DuckDB over the tables registered under their names.
AUTHORIZE_REQUESTS_SQL = """
with c as (select distinct on (seq) * from api_requests),
p as (select *, string_split(split_part(path, '?', 1), '/') as seg from c),
q as (select seq, actor_id, method, seg[3] as resource,
        case when seg[3] = 'bom' and seg[4] = 'tree' then seg[5]
             when seg[4] in ('read-all','login','logout','register','refresh','summary',
                             'by-rig','alerts','expiring','me') then null else seg[4] end as tgt,
        case when seg[3] = 'bom' and seg[4] = 'tree' then 'tree'
             when seg[4] in ('read-all','login','logout','register','refresh','summary',
                             'by-rig','alerts','expiring','me') then seg[4] else seg[5] end as act
      from p)
select q.seq, q.actor_id, u.role,
  case when q.resource = 'auth' and q.act in ('login','register','refresh') then 'ok'
       when q.actor_id is null then 'unauthenticated'
       when u.id is null or u.status <> 'Active' then 'inactive_actor'
       when (case
         when q.method = 'GET' and q.resource = 'users' and q.tgt is null
           then u.role in ('Admin','Asset Manager')
         when q.method = 'GET' or (q.resource = 'auth' and q.act = 'logout')
           or q.resource = 'notifications' then true
         when q.resource = 'users' and q.method = 'PUT'
           then q.tgt = q.actor_id or q.tgt = u.email or u.role = 'Admin'
         when q.resource = 'users' and q.method in ('POST','DELETE') then u.role = 'Admin'
         when q.method = 'DELETE' and q.resource = 'transfers' then u.role <> 'Viewer'
         when q.method = 'DELETE' then u.role in ('Admin','Asset Manager')
         when q.act = 'approve-ops' then u.role in ('Admin','Operations Manager')
         when q.act = 'approve-mgr' then u.role in ('Admin','Asset Manager')
         else u.role in ('Admin','Asset Manager','Operations Manager','Editor') end)
       then 'ok' else 'forbidden' end as verdict
from q left join users u on u.id = q.actor_id
"""

LAST_LOGINS_SQL = """
with c as (select distinct on (seq) * from api_requests),
l as (select c.ts, case when json_valid(c.body)
        then lower(trim(json_extract_string(c.body, '$.email'))) end as email
      from c where c.method = 'POST' and split_part(c.path, '?', 1) = '/api/auth/login'
        and c.auth_ok
        and coalesce(case when json_valid(c.body) then json_type(c.body) = 'OBJECT' end, false)),
m as (select u.id, max(l.ts) as ts from users u join l on l.email = u.email
      where u.status = 'Active' group by u.id)
select u.id as user_id, greatest(u.last_login, m.ts) as last_login
from users u left join m on m.id = u.id
where u.status = 'Active'
"""

USER_PROFILES_SQL = """
with c as (select distinct on (seq) * from api_requests),
s as (select seq, actor_id, method, string_split(split_part(path, '?', 1), '/') as seg from c),
r as (select seq, actor_id, case when seg[4] = 'me' then 'me' else seg[4] end as k
      from s where method = 'GET' and len(seg) = 4
        and (seg[3] = 'users' or (seg[3] = 'auth' and seg[4] = 'me'))),
j as (select r.seq, r.k, r.actor_id, a.id as aid, a.role as arole, a.status as astatus,
        case when r.k = 'me' or r.k = r.actor_id then r.actor_id else r.k end as target
      from r left join users a on a.id = r.actor_id),
v as (select j.*, t.id as tid,
        case when j.aid is null or j.astatus <> 'Active' then 'inactive_actor'
             when not (j.k = 'me' or j.k = j.actor_id)
               and j.arole not in ('Admin', 'Asset Manager') then 'forbidden'
             when t.id is null then 'not_found' else 'ok' end as verdict
      from j left join users t on t.id = j.target)
select v.seq, v.verdict,
  case when v.verdict = 'ok' then t.id end as id,
  case when v.verdict = 'ok' then t.full_name end as full_name,
  case when v.verdict = 'ok' then t.email end as email,
  case when v.verdict = 'ok' then t.role end as role,
  case when v.verdict = 'ok' then t.status end as status,
  case when v.verdict = 'ok' then t.department end as department
from v left join users t on t.id = v.tid
"""

ACTIVE_SESSIONS_SQL = """
with c as (select distinct on (seq) * from api_requests),
s as (select *, split_part(path, '?', 1) as pb from c),
logins as (
  select s.seq, s.ts, u.id as uid from s join users u
    on u.email = case when json_valid(s.body) and json_type(s.body) = 'OBJECT'
                      then lower(trim(json_extract_string(s.body, '$.email'))) end
  where s.method = 'POST' and s.pb = '/api/auth/login' and s.auth_ok and u.status = 'Active'),
outs as (
  select s.actor_id, max(s.ts) as t from s join users u on u.id = s.actor_id
  where s.method = 'POST' and s.pb = '/api/auth/logout' and u.status = 'Active'
    and s.ts <= timestamptz '2025-01-22 00:00:00+00'
  group by s.actor_id)
select l.uid as user_id, l.seq as login_seq, l.ts as login_ts,
  l.ts + interval 7 day as expires_at
from logins l left join outs o on o.actor_id = l.uid
where l.ts <= timestamptz '2025-01-22 00:00:00+00'
  and timestamptz '2025-01-22 00:00:00+00' < l.ts + interval 7 day
  and (o.t is null or l.ts >= o.t)
"""

TYPED_ASSET_REQUESTS_SQL = r"""
with c as (select distinct on (seq) * from api_requests),
s as (select *, string_split(split_part(path, '?', 1), '/') as seg,
        (body is null or coalesce(case when json_valid(body) then json_type(body) = 'OBJECT' end,
                                  false)) as ok
      from c),
k as (select *, case when method = 'POST' and len(seg) = 3 then 'create'
                     when method = 'PUT' and len(seg) = 4 then 'patch' end as kind,
        case when method = 'PUT' and len(seg) = 4 then seg[4] end as target_key
      from s where seg[3] = 'assets'
        and ((method = 'POST' and len(seg) = 3) or (method = 'PUT' and len(seg) = 4))),
r as (select seq, kind, target_key, ok,
    case when ok and body is not null then json_extract_string(body, '$.assetId') end as r_asset_code,
    case when ok and body is not null then json_extract_string(body, '$.name') end as r_name,
    case when ok and body is not null then json_extract_string(body, '$.category') end as r_category,
    case when ok and body is not null then json_extract_string(body, '$.status') end as r_status,
    case when ok and body is not null then json_extract_string(body, '$.rigId') end as r_rig_id,
    case when ok and body is not null then json_extract_string(body, '$.companyId') end as r_company_id,
    case when ok and body is not null then json_extract_string(body, '$.contractId') end as r_contract_id,
    case when ok and body is not null then json_extract_string(body, '$.location') end as r_location,
    case when ok and body is not null then json_extract_string(body, '$.serialNumber') end as r_serial_number,
    case when ok and body is not null then json_extract_string(body, '$.manufacturer') end as r_manufacturer,
    case when ok and body is not null then json_extract_string(body, '$.model') end as r_model,
    case when ok and body is not null then json_extract_string(body, '$.valueUsd') end as r_value_usd,
    case when ok and body is not null then json_extract_string(body, '$.acquisitionDate') end as r_acquisition_date,
    case when ok and body is not null then json_extract_string(body, '$.yearManufactured') end as r_year_manufactured,
    case when ok and body is not null then json_extract_string(body, '$.weightKg') end as r_weight_kg,
    case when ok and body is not null then json_extract_string(body, '$.dimensions') end as r_dimensions,
    case when ok and body is not null then json_extract_string(body, '$.notes') end as r_notes
  from k),
t as (select *,
  r_asset_code as asset_code,
  r_name as name,
  r_category as category,
  r_status as status,
  r_rig_id as rig_id,
  r_company_id as company_id,
  r_contract_id as contract_id,
  r_location as location,
  r_serial_number as serial_number,
  r_manufacturer as manufacturer,
  r_model as model,
  case when regexp_matches(r_value_usd, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') then try_cast(r_value_usd as decimal(18,2)) end as value_usd,
  case when regexp_matches(r_acquisition_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') then try_strptime(r_acquisition_date, '%Y-%m-%d')::date end as acquisition_date,
  case when regexp_matches(r_year_manufactured, '^[+-]?[0-9]+$') then try_cast(r_year_manufactured as integer) end as year_manufactured,
  case when regexp_matches(r_weight_kg, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') then try_cast(r_weight_kg as decimal(10,2)) end as weight_kg,
  r_dimensions as dimensions,
  r_notes as notes
  from r)
select seq, kind, target_key, asset_code, name, category, status, rig_id, company_id, contract_id, location, serial_number, manufacturer, model, value_usd, acquisition_date, year_manufactured, weight_kg, dimensions, notes,
  case when not ok then 'invalid_request'
       when (r_value_usd is not null and value_usd is null) or (r_acquisition_date is not null and acquisition_date is null) or (r_year_manufactured is not null and year_manufactured is null) or (r_weight_kg is not null and weight_kg is null) then 'invalid_value'
  end as error
from t
"""

VALIDATE_REQUESTS_SQL = r"""
with c as (select distinct on (seq) * from api_requests),
s as (select *, string_split(split_part(path, '?', 1), '/') as seg from c
      where body is null or coalesce(case when json_valid(body)
                                          then json_type(body) = 'OBJECT' end, false)),
k as (select *, case
        when method = 'POST' and len(seg) = 3
          and seg[3] in ('assets','companies','contracts','maintenance','bom','transfers','users')
          then seg[3]
        when method = 'POST' and seg[3] = 'auth' and seg[4] = 'register' and len(seg) = 4
          then 'register'
        when method = 'POST' and seg[3] = 'transfers' and len(seg) = 5
          and seg[5] in ('approve-ops', 'approve-mgr') then 'decision' end as kind
      from s),
v as (select seq, kind,
    json_extract_string(body, '$.action') as v_action,
    json_extract_string(body, '$.assetId') as v_assetId,
    json_extract_string(body, '$.bomId') as v_bomId,
    json_extract_string(body, '$.category') as v_category,
    json_extract_string(body, '$.comment') as v_comment,
    json_extract_string(body, '$.companyCode') as v_companyCode,
    json_extract_string(body, '$.contractNo') as v_contractNo,
    json_extract_string(body, '$.destination') as v_destination,
    json_extract_string(body, '$.email') as v_email,
    json_extract_string(body, '$.endDate') as v_endDate,
    json_extract_string(body, '$.frequencyDays') as v_frequencyDays,
    json_extract_string(body, '$.fullName') as v_fullName,
    json_extract_string(body, '$.itemType') as v_itemType,
    json_extract_string(body, '$.name') as v_name,
    json_extract_string(body, '$.nextDueDate') as v_nextDueDate,
    json_extract_string(body, '$.pmId') as v_pmId,
    json_extract_string(body, '$.priority') as v_priority,
    json_extract_string(body, '$.quantity') as v_quantity,
    json_extract_string(body, '$.reason') as v_reason,
    json_extract_string(body, '$.role') as v_role,
    json_extract_string(body, '$.startDate') as v_startDate,
    json_extract_string(body, '$.taskName') as v_taskName,
    json_extract_string(body, '$.taskType') as v_taskType,
    json_extract_string(body, '$.transferId') as v_transferId,
    json_extract_string(body, '$.type') as v_type
  from k where kind is not null)
select seq, 'assetId' as field, 'notEmpty' as rule from v where kind = 'assets' and (trim(v_assetId) = '' or v_assetId is null)
union all
select seq, 'name' as field, 'notEmpty' as rule from v where kind = 'assets' and (trim(v_name) = '' or v_name is null)
union all
select seq, 'category' as field, 'isIn' as rule from v where kind = 'assets' and (v_category is null or v_category not in ('Drilling Equipment', 'Power Generation', 'Transportation', 'Safety Equipment', 'Communication', 'Other'))
union all
select seq, 'companyCode' as field, 'notEmpty' as rule from v where kind = 'companies' and (trim(v_companyCode) = '' or v_companyCode is null)
union all
select seq, 'name' as field, 'notEmpty' as rule from v where kind = 'companies' and (trim(v_name) = '' or v_name is null)
union all
select seq, 'type' as field, 'isIn' as rule from v where kind = 'companies' and (v_type is null or v_type not in ('Drilling Contractor', 'Operator', 'Service Company', 'Other'))
union all
select seq, 'contractNo' as field, 'notEmpty' as rule from v where kind = 'contracts' and (trim(v_contractNo) = '' or v_contractNo is null)
union all
select seq, 'startDate' as field, 'isDate' as rule from v where kind = 'contracts' and (v_startDate is null or not regexp_matches(v_startDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') or try_strptime(v_startDate, '%Y-%m-%d') is null)
union all
select seq, 'endDate' as field, 'isDate' as rule from v where kind = 'contracts' and (v_endDate is null or not regexp_matches(v_endDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') or try_strptime(v_endDate, '%Y-%m-%d') is null)
union all
select seq, 'pmId' as field, 'notEmpty' as rule from v where kind = 'maintenance' and (trim(v_pmId) = '' or v_pmId is null)
union all
select seq, 'assetId' as field, 'notEmpty' as rule from v where kind = 'maintenance' and (v_assetId = '' or v_assetId is null)
union all
select seq, 'taskName' as field, 'notEmpty' as rule from v where kind = 'maintenance' and (trim(v_taskName) = '' or v_taskName is null)
union all
select seq, 'taskType' as field, 'notEmpty' as rule from v where kind = 'maintenance' and (v_taskType = '' or v_taskType is null)
union all
select seq, 'nextDueDate' as field, 'isDate' as rule from v where kind = 'maintenance' and (v_nextDueDate is null or not regexp_matches(v_nextDueDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') or try_strptime(v_nextDueDate, '%Y-%m-%d') is null)
union all
select seq, 'frequencyDays' as field, 'isInt' as rule from v where kind = 'maintenance' and (v_frequencyDays is null or not regexp_matches(v_frequencyDays, '^[+-]?[0-9]+$') or try_cast(v_frequencyDays as bigint) is null or try_cast(v_frequencyDays as bigint) < 1)
union all
select seq, 'bomId' as field, 'notEmpty' as rule from v where kind = 'bom' and (trim(v_bomId) = '' or v_bomId is null)
union all
select seq, 'assetId' as field, 'notEmpty' as rule from v where kind = 'bom' and (v_assetId = '' or v_assetId is null)
union all
select seq, 'name' as field, 'notEmpty' as rule from v where kind = 'bom' and (trim(v_name) = '' or v_name is null)
union all
select seq, 'itemType' as field, 'isIn' as rule from v where kind = 'bom' and (v_itemType is null or v_itemType not in ('Serialized', 'Bulk'))
union all
select seq, 'quantity' as field, 'isFloat' as rule from v where kind = 'bom' and (v_quantity is null or not regexp_matches(v_quantity, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') or try_cast(v_quantity as double) < 0)
union all
select seq, 'transferId' as field, 'notEmpty' as rule from v where kind = 'transfers' and (trim(v_transferId) = '' or v_transferId is null)
union all
select seq, 'assetId' as field, 'notEmpty' as rule from v where kind = 'transfers' and (v_assetId = '' or v_assetId is null)
union all
select seq, 'destination' as field, 'notEmpty' as rule from v where kind = 'transfers' and (trim(v_destination) = '' or v_destination is null)
union all
select seq, 'reason' as field, 'notEmpty' as rule from v where kind = 'transfers' and (trim(v_reason) = '' or v_reason is null)
union all
select seq, 'priority' as field, 'isIn' as rule from v where kind = 'transfers' and (v_priority is null or v_priority not in ('Critical', 'High', 'Normal', 'Low'))
union all
select seq, 'fullName' as field, 'notEmpty' as rule from v where kind = 'users' and (trim(v_fullName) = '' or v_fullName is null)
union all
select seq, 'email' as field, 'isEmail' as rule from v where kind = 'users' and (v_email is null or not regexp_matches(trim(v_email), '^[^\s@]+@[^\s@.]+(\.[^\s@.]+)+$'))
union all
select seq, 'role' as field, 'isIn' as rule from v where kind = 'users' and (v_role is null or v_role not in ('Admin', 'Asset Manager', 'Operations Manager', 'Editor', 'Viewer'))
union all
select seq, 'fullName' as field, 'notEmpty' as rule from v where kind = 'register' and (trim(v_fullName) = '' or v_fullName is null)
union all
select seq, 'email' as field, 'isEmail' as rule from v where kind = 'register' and (v_email is null or not regexp_matches(trim(v_email), '^[^\s@]+@[^\s@.]+(\.[^\s@.]+)+$'))
union all
select seq, 'role' as field, 'isIn' as rule from v where kind = 'register' and (v_role is not null and v_role not in ('Admin', 'Asset Manager', 'Operations Manager', 'Editor', 'Viewer'))
union all
select seq, 'action' as field, 'isIn' as rule from v where kind = 'decision' and (v_action is null or v_action not in ('approve', 'reject', 'hold'))
union all
select seq, 'comment' as field, 'notEmpty' as rule from v where kind = 'decision' and (trim(v_comment) = '' or v_comment is null)
"""

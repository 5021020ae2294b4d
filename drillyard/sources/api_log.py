"""The API call log as typed requests.

Re-delivered rows (same ``seq``) are one call. Each call is split into route
parts, and its JSON body is checked and typed with built-in JSON functions, so
nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Path words that name an action rather than a key.
FIXED_WORDS = ["read-all", "login", "logout", "register", "refresh", "summary", "by-rig",
               "alerts", "expiring", "me"]

# JSON texts of plain numerals; anything else ("12,500", "abc") is not a number.
DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
INTEGER_RE = r"^[+-]?[0-9]+$"
DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def distinct_calls(api_requests: DataFrame) -> DataFrame:
    """One row per ``seq``: rows sharing a ``seq`` are copies of one call."""
    return api_requests.dropDuplicates(["seq"])


def calls_under(api_requests: DataFrame, resources: list[str]) -> DataFrame:
    """Calls whose path lies under any ``/api/{resource}``: a prefix filter the
    Parquet reader applies to row groups, before any parsing."""
    cond = None
    for r in resources:
        c = F.col("path").startswith(f"/api/{r}")
        cond = c if cond is None else cond | c
    return api_requests.where(cond)


def parse_calls(api_requests: DataFrame) -> DataFrame:
    """Route parts and body validity of every distinct call.

    Adds ``path_base``, ``resource``, ``target_key``, ``action`` and ``body_ok``
    to the call's own columns.
    """
    return with_routes(distinct_calls(api_requests))


def with_routes(calls: DataFrame) -> DataFrame:
    """Route parts and body validity, row by row (also on a stream)."""
    base = F.substring_index(F.col("path"), "?", 1)
    seg = F.split(base, "/")
    resource, third, fourth = F.get(seg, 2), F.get(seg, 3), F.get(seg, 4)
    is_tree = (resource == "bom") & (third == "tree")
    fixed = third.isin(*FIXED_WORDS)
    target = (F.when(is_tree, fourth)
              .when(fixed, F.lit(None).cast("string"))
              .otherwise(third))
    action = (F.when(is_tree, F.lit("tree"))
              .when(fixed, third)
              .otherwise(fourth))
    body_ok = F.col("body").isNull() | F.json_object_keys(F.col("body")).isNotNull()
    return calls.select(
        "*",
        base.alias("path_base"),
        resource.alias("resource"),
        target.alias("target_key"),
        action.alias("action"),
        body_ok.alias("body_ok"),
    )


def body_fields(body: Column, keys: list[str]) -> Column:
    """Parse the body once into a struct of raw texts, one field per key.

    A JSON string gives its text; a number, boolean, object or array gives its
    JSON text; an absent key or JSON null gives null.
    """
    schema = StructType([StructField(k, StringType()) for k in keys])
    return F.from_json(body, schema)


def as_decimal(raw: Column, precision: int, scale: int) -> Column:
    return F.when(raw.rlike(DECIMAL_RE), raw.try_cast(f"decimal({precision},{scale})"))


def as_int(raw: Column) -> Column:
    return F.when(raw.rlike(INTEGER_RE), raw.try_cast("int"))


def as_date(raw: Column) -> Column:
    return F.when(raw.rlike(DATE_RE),
                  F.to_date(F.try_to_timestamp(raw, F.lit("yyyy-MM-dd"))))


def as_bool(raw: Column) -> Column:
    return F.when(raw.isin("true", "false"), raw == "true")


def failed(raw: Column, typed: Column) -> Column:
    """True when a value was given but could not be converted."""
    return raw.isNotNull() & typed.isNull()


# Reference SQL for DuckDB over the tables registered under their names.
PARSE_API_REQUESTS_SQL = """
with c as (select distinct on (seq) * from api_requests),
p as (select *, split_part(path, '?', 1) as path_base,
        string_split(split_part(path, '?', 1), '/') as seg from c),
q as (select *, seg[3] as resource,
        seg[3] = 'bom' and seg[4] = 'tree' as is_tree,
        seg[4] in ('read-all','login','logout','register','refresh','summary','by-rig',
                   'alerts','expiring','me') as fixed from p)
select seq, ts, received_at, actor_id, method, path_base, resource,
  case when is_tree then seg[5] when fixed then null else seg[4] end as target_key,
  case when is_tree then 'tree' when fixed then seg[4] else seg[5] end as action,
  (body is null or coalesce(case when json_valid(body) then json_type(body) = 'OBJECT' end, false)) as body_ok
from q
"""

"""Assets as they stood at any past moment, from the audit trail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drillyard.functions.ordering import value_before

FIELDS = ["status", "location", "rig_id", "value_usd"]
MOVED = r"(?s)^Transferred to (.*) via (.*)$"  # the first group takes all but the last " via "
MONEY = r"^[+-]?([0-9]+\.?[0-9]{0,2}|\.[0-9]{1,2})$"


def _text(image: Column, key: str) -> Column:
    """The text under ``key``; numbers, objects and other values count as not given."""
    value = F.try_variant_get(image, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(image, f"$.{key}", "string"))


def _given_values(history: DataFrame, transfers: DataFrame) -> DataFrame:
    """What each audit row sets; null where it leaves a field as it is."""
    rows = history.select("id", "asset_id", "action", "notes", "new_values", "created_at").dropDuplicates(["id"])
    is_move = F.col("action") == "Transfer Completed"
    image = F.try_parse_json("new_values")
    money = _text(image, "value_usd")
    edits = rows.where(~F.coalesce(is_move, F.lit(False))).select(
        "id", "asset_id", "created_at", *[_text(image, c).alias(c) for c in FIELDS[:3]],
        F.when(money.rlike(MONEY), money.try_cast("decimal(18,2)")).alias("value_usd"))
    moves = rows.where(is_move & F.col("notes").rlike(MOVED)).select(
        "id", "asset_id", "created_at", F.regexp_extract("notes", MOVED, 1).alias("location"),
        F.regexp_extract("notes", MOVED, 2).alias("transfer_id"))
    rigs = transfers.groupBy("transfer_id").agg(F.max_by("dest_rig_id", "id").alias("rig_id"))
    return edits.unionByName(moves.join(rigs, "transfer_id", "left").drop("transfer_id"), allowMissingColumns=True)


def asset_versions(history: DataFrame, transfers: DataFrame) -> DataFrame:
    """One row per asset and instant at which its status, location, rig or value changed.

    A version holds from ``valid_from`` until ``valid_to``, the last one for good (null).
    Audit rows of one instant apply together, the greatest id last. Values that cannot be
    read change nothing. An asset with very many audit rows spreads over several tasks.
    """
    steps = _given_values(history, transfers).groupBy("asset_id", F.col("created_at").alias("valid_from")).agg(*[
        F.max_by(c, F.when(F.col(c).isNotNull(), F.col("id"))).alias(c) for c in FIELDS])
    steps = value_before(steps, ["asset_id"], [F.col("valid_from").asc()], FIELDS)
    changed = F.lit(False)
    for c in FIELDS:
        changed |= F.col(c).isNotNull() & ~F.col(c).eqNullSafe(F.col(f"{c}_before"))
    versions = steps.where(changed).select("asset_id", "valid_from", *[
        F.coalesce(c, f"{c}_before").alias(c) for c in FIELDS])
    # read backwards, the instant before a version is the one that ends it
    ended = value_before(versions, ["asset_id"], [F.col("valid_from").desc()], ["valid_from"])
    return ended.select("asset_id", "valid_from", F.col("valid_from_before").alias("valid_to"), *FIELDS)


# Reference SQL for DuckDB over the tables registered under their names.
ASSET_VERSIONS_SQL = r"""
with h as (select distinct on (id) id, asset_id, created_at as t, coalesce(action = 'Transfer Completed', false) as moved,
             notes, case when json_valid(new_values) then new_values::json end as j from asset_history),
m as (select *, regexp_matches(notes, '(?s)^Transferred to (.*) via (.*)$') as readable,
        regexp_extract(notes, '(?s)^Transferred to (.*) via (.*)$', 1) as destination,
        regexp_extract(notes, '(?s)^Transferred to (.*) via (.*)$', 2) as code from h),
g as (select id, asset_id, t,
        case when not moved and json_type(j, '$.status') = 'VARCHAR' then j->>'$.status' end as status,
        case when moved and readable then destination
             when not moved and json_type(j, '$.location') = 'VARCHAR' then j->>'$.location' end as location,
        case when moved and readable then (select arg_max_null(dest_rig_id, x.id) from transfers x where x.transfer_id = m.code)
             when not moved and json_type(j, '$.rig_id') = 'VARCHAR' then j->>'$.rig_id' end as rig_id,
        case when not moved and json_type(j, '$.value_usd') = 'VARCHAR'
               and regexp_matches(j->>'$.value_usd', '^[+-]?([0-9]+\.?[0-9]{0,2}|\.[0-9]{1,2})$')
             then try_cast(j->>'$.value_usd' as decimal(18,2)) end as value_usd from m),
s as (select asset_id, t, last_value(status ignore nulls) over w as status, last_value(location ignore nulls) over w as location,
        last_value(rig_id ignore nulls) over w as rig_id, last_value(value_usd ignore nulls) over w as value_usd,
        row_number() over (partition by asset_id, t order by id desc) as n
      from g window w as (partition by asset_id order by t, id)),
c as (select *, row(status, location, rig_id, value_usd) as now,
        lag(row(status, location, rig_id, value_usd), 1, row(null, null, null, null)) over (partition by asset_id order by t) as before
      from s where n = 1)
select asset_id, t as valid_from, lead(t) over (partition by asset_id order by t) as valid_to,
  status, location, rig_id, value_usd
from c where now is distinct from before
"""

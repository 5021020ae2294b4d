"""Bill-of-materials forests: flattened trees, detached items, cost roll-ups.

A tree is walked one level per join. Child items are hash-partitioned once on
(parent_id, asset_id) and checkpointed, so each level shuffles only the current
frontier. Pre-order comes from sorting the root-to-node path of (name, id)
keys, which visits siblings by name and then id, depth first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillyard.functions.keys import resolve_keys
from drillyard.functions.ordering import global_position, position_within
from drillyard.functions.text import filter_equal, search_any, where_opt
from drillyard.operators.views import lookup
from drillyard.session import checkpoint_root

LINE_COST = "decimal(31,5)"
COST_SUM = "decimal(38,5)"


def line_cost() -> F.Column:
    """Quantity times unit cost, exact: decimal(12,3) x decimal(18,2)."""
    return (F.col("quantity") * F.col("unit_cost_usd")).cast(LINE_COST)


def _children_index(items: DataFrame, partitions: int) -> DataFrame:
    kids = items.where(F.col("parent_id").isNotNull()).select(
        "id", "bom_id", "asset_id", "parent_id", "name", "quantity", "unit_cost_usd")
    return kids.repartition(partitions, "parent_id", "asset_id").checkpoint()


def bom_tree(items: DataFrame) -> DataFrame:
    """Every item reachable from a root of its own asset, with tree columns.

    Items under a missing or foreign parent, or on a parent cycle, are never
    reached. Every reachable item has one parent, so the walk ends by itself at
    any depth.
    """
    spark = items.sparkSession
    checkpoint_root(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kids = _children_index(items, n)
    level = items.where(F.col("parent_id").isNull()).select(
        "id", "bom_id", "asset_id", "name", "quantity", "unit_cost_usd",
        F.lit(None).cast("string").alias("parent_name"),
        F.lit(0).alias("depth"),
        F.array(F.col("bom_id")).alias("path"),
        F.array(F.struct(F.col("name").alias("n"), F.col("id").alias("i"))).alias("_keys"),
    ).checkpoint()
    levels = [level]
    while True:
        f = level.select(F.col("id").alias("_pid"), F.col("asset_id").alias("_paid"),
                         F.col("name").alias("_pname"), F.col("path").alias("_ppath"),
                         F.col("_keys").alias("_pkeys"), F.col("depth").alias("_pdepth"))
        nxt = kids.join(f, (kids["parent_id"] == f["_pid"]) & (kids["asset_id"] == f["_paid"]))
        nxt = nxt.select(
            "id", "bom_id", "asset_id", "name", "quantity", "unit_cost_usd",
            F.col("_pname").alias("parent_name"),
            (F.col("_pdepth") + 1).alias("depth"),
            F.concat(F.col("_ppath"), F.array(F.col("bom_id"))).alias("path"),
            F.concat(F.col("_pkeys"), F.array(F.struct(F.col("name").alias("n"),
                                                       F.col("id").alias("i")))).alias("_keys"),
        ).checkpoint()
        if nxt.isEmpty():
            break
        levels.append(nxt)
        level = nxt
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    rows = out.select(
        "asset_id", "id", "bom_id", "name", "parent_name", F.col("depth").cast("int"),
        "path", line_cost().alias("total_cost"), "_keys")
    return position_within(rows, ["asset_id"], [F.col("_keys")], name="pre_order").drop("_keys")


def bom_integrity(items: DataFrame, tree: DataFrame) -> DataFrame:
    """Items in no tree of their asset, with the first reason that applies.

    missing_parent, foreign_parent, cycle (following parent links returns to
    the item), else detached_ancestor. Cycle members are found by peeling: in
    the detached set, items that are nobody's parent are removed until nothing
    changes; what remains lies on cycles.
    """
    spark = items.sparkSession
    checkpoint_root(spark)
    it = items.select("id", "bom_id", "asset_id", "parent_id")
    detached = it.join(tree.select("id"), "id", "left_anti")
    parents = items.select(F.col("id").alias("_pid"), F.col("asset_id").alias("_passet"))
    d = detached.join(parents, detached["parent_id"] == parents["_pid"], "left").checkpoint()
    remaining = d.select("id", "parent_id").checkpoint()
    size = remaining.count()
    while size:
        is_parent = remaining.select(F.col("parent_id").alias("id")).distinct()
        nxt = remaining.join(is_parent, "id", "left_semi").checkpoint()
        new_size = nxt.count()
        if new_size == size:
            break
        remaining, size = nxt, new_size
    on_cycle = remaining.select("id").withColumn("_cycle", F.lit(True))
    d = d.join(on_cycle, "id", "left")
    reason = (F.when(F.col("_pid").isNull(), "missing_parent")
              .when(F.col("_passet") != F.col("asset_id"), "foreign_parent")
              .when(F.col("_cycle"), "cycle")
              .otherwise("detached_ancestor"))
    return d.select("id", "bom_id", "asset_id", reason.alias("reason"))


def bom_lines_per_asset(items: DataFrame) -> DataFrame:
    """Per asset id: line counts by type and status, and the flat line cost."""
    return items.groupBy(F.col("asset_id").alias("_asset")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("item_type") == "Serialized").cast("long").alias("serialized"),
        F.count_if(F.col("item_type") == "Bulk").cast("long").alias("bulk"),
        F.count_if(F.col("status") == "On Order").cast("long").alias("on_order"),
        F.sum(line_cost()).alias("_cost"))


def bom_summary(assets: DataFrame, items: DataFrame) -> DataFrame:
    """Per asset: BOM lines by type and status, and the flat total cost.

    Assemblies and components all count once: costs are not multiplied down
    the tree. Assets without items get zeros.
    """
    per = bom_lines_per_asset(items)
    a = assets.select(F.col("id").alias("asset_id"), F.col("asset_id").alias("asset_code"))
    j = a.join(per, a["asset_id"] == per["_asset"], "left")
    return j.fillna(0, subset=["total", "serialized", "bulk", "on_order"]).select(
        "asset_id", "asset_code", "total", "serialized", "bulk", "on_order",
        F.coalesce(F.col("_cost"), F.lit(0)).cast(COST_SUM).alias("total_cost"))


def asset_cost_by_rig(rigs: DataFrame, assets: DataFrame, items: DataFrame) -> DataFrame:
    """Per rig: asset value plus the flat BOM cost of its assets' components."""
    per = bom_lines_per_asset(items).select("_asset", F.col("total").alias("_lines"), "_cost")
    a = assets.where(F.col("rig_id").isNotNull()).select("id", "rig_id", "value_usd")
    a = a.join(per, a["id"] == per["_asset"], "left")
    per_rig = a.groupBy(F.col("rig_id").alias("_rig")).agg(
        F.count(F.lit(1)).alias("asset_count"),
        F.sum("value_usd").alias("_value"),
        F.sum(F.coalesce(F.col("_lines"), F.lit(0))).alias("bom_lines"),
        F.sum("_cost").alias("_bom"))
    j = rigs.join(per_rig, rigs["id"] == per_rig["_rig"], "left")
    return j.select(
        "rig_id", F.col("name").alias("rig_name"),
        F.coalesce(F.col("asset_count"), F.lit(0)).cast("long").alias("asset_count"),
        F.coalesce(F.col("_value"), F.lit(0)).cast("decimal(28,2)").alias("asset_value"),
        F.coalesce(F.col("bom_lines"), F.lit(0)).cast("long").alias("bom_lines"),
        F.coalesce(F.col("_bom"), F.lit(0)).cast(COST_SUM).alias("bom_cost"))


def bom_rows(items: DataFrame, assets: DataFrame, rigs: DataFrame) -> DataFrame:
    """Items with asset name and code, the asset's rig name, parent name, line cost."""
    a = lookup(assets.select("id", "name", "asset_id", F.col("rig_id").alias("_rig")),
               "_rig", rigs, rig_name="name")
    out = lookup(items, "asset_id", a, asset_name="name", asset_code="asset_id",
                 rig_name="rig_name")
    out = lookup(out, "parent_id", items.select("id", "name"), parent_name="name")
    return out.withColumn("total_cost", line_cost())


def list_bom(items: DataFrame, assets: DataFrame, rigs: DataFrame, asset: str = "",
             rig_name: str = "", item_type: str = "", status: str = "",
             search: str = "") -> DataFrame:
    """Filtered BOM lines by asset code, parent (roots first), name, code."""
    v = bom_rows(items, assets, rigs)
    if asset:
        v = v.where((F.col("asset_id") == F.lit(asset)) | (F.col("asset_code") == F.lit(asset)))
    v = filter_equal(v, rig_name=rig_name, item_type=item_type, status=status)
    v = where_opt(v, search_any(["name", "part_number"], search))
    v = v.select("id", "bom_id", "name", "asset_name", "asset_code", "rig_name", "parent_name",
                 "total_cost", "parent_id")
    out = global_position(v, [F.col("asset_code").asc(), F.col("parent_id").asc_nulls_first(),
                              F.col("name").asc(), F.col("bom_id").asc(), F.col("id").asc()])
    return out.drop("parent_id")


def bom_item_details(keys: DataFrame, items: DataFrame, assets: DataFrame,
                     rigs: DataFrame) -> DataFrame:
    hit = resolve_keys(keys, items, ["id", "bom_id"])
    # an item asked for by id and by code is looked up once
    rows = bom_rows(hit.where("found").drop("request_key", "found").dropDuplicates(["id"]),
                    assets, rigs)
    # parent names come from all items, not only the requested ones
    rows = lookup(rows.drop("parent_name"), "parent_id", items.select("id", "name"),
                  parent_name="name")
    rows = rows.select(F.col("id").alias("_iid"), "asset_code", "rig_name", "parent_name",
                       "total_cost")
    out = hit.join(rows, hit["id"] == rows["_iid"], "left")
    return out.select("request_key", "found", "id", "bom_id", "name", "asset_code", "rig_name",
                      "parent_name", "total_cost")


BOM_SUMMARY_SQL = """
select a.id as asset_id, a.asset_id as asset_code, count(b.id)::bigint as total,
  count(b.id) filter (where b.item_type = 'Serialized')::bigint as serialized,
  count(b.id) filter (where b.item_type = 'Bulk')::bigint as bulk,
  count(b.id) filter (where b.status = 'On Order')::bigint as on_order,
  coalesce(sum(b.quantity::decimal(38,5) * b.unit_cost_usd::decimal(38,5)), 0)::decimal(38,5)
    as total_cost
from assets a left join bom_items b on b.asset_id = a.id
group by a.id, a.asset_id
"""

ASSET_COST_BY_RIG_SQL = """
with av as (select rig_id, count(*) n, sum(value_usd) v from assets group by rig_id),
bc as (select a.rig_id, count(b.id) n,
         sum(b.quantity::decimal(38,5) * b.unit_cost_usd::decimal(38,5)) c
       from assets a join bom_items b on b.asset_id = a.id group by a.rig_id)
select r.rig_id, r.name as rig_name, coalesce(av.n, 0)::bigint as asset_count,
  coalesce(av.v, 0)::decimal(28,2) as asset_value, coalesce(bc.n, 0)::bigint as bom_lines,
  coalesce(bc.c, 0)::decimal(38,5) as bom_cost
from rigs r left join av on av.rig_id = r.id left join bc on bc.rig_id = r.id
"""

LIST_BOM_SQL = """
select b.id, b.bom_id, b.name, a.name as asset_name, a.asset_id as asset_code,
  r.name as rig_name, p.name as parent_name,
  (b.quantity::decimal(38,5) * b.unit_cost_usd::decimal(38,5))::decimal(31,5) as total_cost,
  row_number() over (order by a.asset_id asc nulls last, b.parent_id asc nulls first, b.name,
    b.bom_id, b.id)::bigint as position
from bom_items b
left join assets a on a.id = b.asset_id
left join rigs r on r.id = a.rig_id
left join bom_items p on p.id = b.parent_id
where b.item_type = 'Bulk'
"""

BOM_TREE_SQL = """
with recursive t(asset_id, id, bom_id, name, parent_name, depth, path, keys, quantity,
                 unit_cost_usd) as (
  select asset_id, id, bom_id, name, null::varchar, 0, [bom_id], [name || chr(1) || id],
    quantity, unit_cost_usd
  from bom_items where parent_id is null
  union all
  select c.asset_id, c.id, c.bom_id, c.name, t.name, t.depth + 1,
    list_append(t.path, c.bom_id), list_append(t.keys, c.name || chr(1) || c.id),
    c.quantity, c.unit_cost_usd
  from bom_items c join t on c.parent_id = t.id and c.asset_id = t.asset_id)
select asset_id, id, bom_id, name, parent_name, depth::integer as depth, path,
  (quantity::decimal(38,5) * unit_cost_usd::decimal(38,5))::decimal(31,5) as total_cost,
  row_number() over (partition by asset_id order by keys)::bigint as pre_order
from t
"""

BOM_ITEM_DETAILS_SQL = """
with c as (select distinct on (seq) * from api_requests),
s as (select method, string_split(split_part(path, '?', 1), '/') as seg from c),
k as (select distinct seg[4] as request_key from s
      where method = 'GET' and seg[3] = 'bom' and len(seg) = 4
        and seg[4] not in ('read-all','login','logout','register','refresh','summary',
                           'by-rig','alerts','expiring','me'))
select k.request_key, b.id is not null as found, b.id, b.bom_id, b.name,
  a.asset_id as asset_code, r.name as rig_name, p.name as parent_name,
  (b.quantity::decimal(38,5) * b.unit_cost_usd::decimal(38,5))::decimal(31,5) as total_cost
from k left join bom_items b on b.id = k.request_key or b.bom_id = k.request_key
left join assets a on a.id = b.asset_id
left join rigs r on r.id = a.rig_id
left join bom_items p on p.id = b.parent_id
"""

BOM_INTEGRITY_SQL = f"""
with recursive tree as (select id from ({BOM_TREE_SQL})),
d as (select b.* from bom_items b where b.id not in (select id from tree)),
walk(start, cur, steps) as (
  select id, parent_id, 1 from d
  union all
  select w.start, b.parent_id, w.steps + 1 from walk w join bom_items b on b.id = w.cur
  where w.cur <> w.start and w.steps < (select count(*) from bom_items))
select d.id, d.bom_id, d.asset_id,
  case when p.id is null then 'missing_parent'
       when p.asset_id <> d.asset_id then 'foreign_parent'
       when exists (select 1 from walk w where w.start = d.id and w.cur = d.id) then 'cycle'
       else 'detached_ancestor' end as reason
from d left join bom_items p on p.id = d.parent_id
"""

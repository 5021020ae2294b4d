"""Ordered per-key reads answered for every key: audit history, completion
logs, notification inboxes and unread counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drillyard.functions.ordering import position_within
from drillyard.operators.views import lookup


def recent_asset_history(history: DataFrame, users: DataFrame, n: int = 50) -> DataFrame:
    """Each asset's ``n`` latest audit rows (ties by id, newest first).

    Re-delivered copies share ``id`` and ``created_at``, so a dense rank gives
    them one rank; the rank filter is applied per map partition before the
    shuffle, which keeps an asset holding a large share of all rows cheap. The
    copies are then dropped inside the same partitioning.
    """
    w = Window.partitionBy("asset_id").orderBy(F.col("created_at").desc(), F.col("id").desc())
    top = (history.select("asset_id", "id", "action", "changed_by", "created_at")
           .withColumn("rank", F.dense_rank().over(w))
           .where(F.col("rank") <= n)
           .dropDuplicates(["asset_id", "id"]))
    top = lookup(top, "changed_by", users.select("id", "full_name"),
                 changed_by_name="full_name")
    return top.select("asset_id", "id", "action", "changed_by_name", "created_at",
                      F.col("rank").cast("int").alias("rank"))


def maintenance_log_history(logs: DataFrame) -> DataFrame:
    """Every completion log, numbered per schedule newest completion first.

    Numbered with ``position_within``, so a schedule holding a large share of
    all logs is spread over several tasks.
    """
    rows = logs.select("schedule_id", "id", "completion_date", "completed_by", "actual_hours",
                       "actual_cost")
    return position_within(rows, ["schedule_id"],
                           [F.col("completion_date").desc(), F.col("id").desc()])


def notification_inbox(notifications: DataFrame, users: DataFrame, limit: int = 50,
                       unread_only: bool = False) -> DataFrame:
    """Every user's ``limit`` newest own-or-broadcast messages and their unread count.

    Own messages are cut to ``limit`` per user with a ranked window. Broadcasts
    are cut to the ``limit`` newest overall (a top-k), numbered, and attached to
    each user through an equi-join on that number, so each user meets at most
    ``limit`` broadcasts and no user-by-message product is formed.
    """
    n = notifications.select("id", "user_id", "title", "is_read", "created_at")
    if unread_only:
        n = n.where(~F.col("is_read"))
    newest = [F.col("created_at").desc(), F.col("id").desc()]
    own_w = Window.partitionBy("user_id").orderBy(*newest)
    own = (n.where(F.col("user_id").isNotNull())
           .withColumn("_r", F.row_number().over(own_w)).where(F.col("_r") <= limit)
           .drop("_r"))
    own = own.join(users.select(F.col("id").alias("_uid")), own["user_id"] == F.col("_uid"),
                   "left_semi")
    top_bc = n.where(F.col("user_id").isNull()).orderBy(*newest).limit(limit)
    # top_bc has at most `limit` rows, so numbering it in one window is bounded
    top_bc = top_bc.withColumn("_b", F.row_number().over(Window.orderBy(*newest))).drop(
        "user_id")
    slots = users.select(F.col("id").alias("user_id"),
                         F.explode(F.sequence(F.lit(1), F.lit(limit))).alias("_b"))
    bc = slots.join(F.broadcast(top_bc), "_b").drop("_b")
    cand = own.unionByName(bc)
    w = Window.partitionBy("user_id").orderBy(*newest)
    ranked = cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
    per_user = Window.partitionBy("user_id")
    return ranked.select(
        "user_id", "id", "title", "is_read", "created_at", F.col("rank").cast("int"),
        F.sum(F.when(~F.col("is_read"), 1).otherwise(0)).over(per_user).cast("long")
        .alias("unread_count"))


def unread_counts(notifications: DataFrame, users: DataFrame) -> DataFrame:
    """Per user: own unread messages plus unread broadcasts.

    The broadcast count is one scalar for everybody, computed once as a
    scalar subquery, so broadcasts are never matched row by row with users.
    """
    unread = notifications.where(~F.col("is_read"))
    own = (unread.where(F.col("user_id").isNotNull())
           .groupBy(F.col("user_id").alias("_u")).agg(F.count(F.lit(1)).alias("_own")))
    bc = unread.where(F.col("user_id").isNull()).select(F.count(F.lit(1))).scalar()
    u = users.select(F.col("id").alias("user_id"))
    j = u.join(own, u["user_id"] == own["_u"], "left")
    return j.select("user_id", (F.coalesce(F.col("_own"), F.lit(0)) + bc).cast("long")
                    .alias("unread"))


RECENT_ASSET_HISTORY_SQL = """
with h as (select distinct asset_id, id, action, changed_by, created_at from asset_history),
r as (select *, row_number() over (partition by asset_id order by created_at desc, id desc) rn
      from h)
select r.asset_id, r.id, r.action, u.full_name as changed_by_name, r.created_at,
  r.rn::integer as rank
from r left join users u on u.id = r.changed_by
where r.rn <= 50
"""

MAINTENANCE_LOG_HISTORY_SQL = """
select schedule_id, id, completion_date, completed_by, actual_hours, actual_cost,
  row_number() over (partition by schedule_id order by completion_date desc, id desc)::bigint
    as position
from maintenance_logs
"""

NOTIFICATION_INBOX_SQL = """
with c as (
  select u.id as user_id, n.id, n.title, n.is_read, n.created_at
  from users u join notifications n on n.user_id = u.id or n.user_id is null),
r as (select *, row_number() over (partition by user_id order by created_at desc, id desc) rn
      from c)
select user_id, id, title, is_read, created_at, rn::integer as rank,
  (count(*) filter (where not is_read) over (partition by user_id))::bigint as unread_count
from r where rn <= 50
"""

UNREAD_COUNTS_SQL = """
select u.id as user_id,
  ((select count(*) from notifications n where not n.is_read and n.user_id = u.id)
   + (select count(*) from notifications n where not n.is_read and n.user_id is null))::bigint
    as unread
from users u
"""

"""Rate limits over the call log, batch form.

Windows are 15 minutes, aligned to the clock; a call belongs to the window
holding its ``ts``. A call may count toward several limits (every API call
counts toward ``api``; login and register also toward ``auth``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = "15 minutes"
DEFAULT_LIMITS = {"api": 200, "auth": 20}
AUTH_PATHS = ["/api/auth/login", "/api/auth/register"]


def limit_names(path: F.Column) -> F.Column:
    """The limits a call counts toward, as an array of names."""
    base = F.substring_index(path, "?", 1)
    return F.filter(F.array(
        F.when(path.startswith("/api/"), F.lit("api")),
        F.when(base.isin(*AUTH_PATHS), F.lit("auth"))), lambda x: x.isNotNull())


def limit_threshold(name: F.Column, limits: dict[str, int]) -> F.Column:
    expr = None
    for k, v in limits.items():
        expr = F.when(name == k, F.lit(v)) if expr is None else expr.when(name == k, F.lit(v))
    return expr


def tag_calls(calls: DataFrame) -> DataFrame:
    """``client, ts, window_start, limit_name`` per call and limit it counts toward."""
    return calls.select(
        "client", "ts", F.window("ts", WINDOW).start.alias("window_start"),
        F.explode(limit_names(F.col("path"))).alias("limit_name"))


def rate_limit_breaches(calls: DataFrame, limits: dict[str, int] | None = None) -> DataFrame:
    """Clients over a limit in a window: ``client, window_start, limit_name, calls``.

    Counting is a partial-then-final aggregation, so a client making a large
    share of all calls costs no more than any other key.
    """
    limits = limits or DEFAULT_LIMITS
    counts = tag_calls(calls).groupBy("client", "window_start", "limit_name").agg(
        F.count(F.lit(1)).alias("calls"))
    return counts.where(F.col("calls") > limit_threshold(F.col("limit_name"), limits))


RATE_LIMIT_BREACHES_SQL = """
with c as (select distinct on (seq) * from api_requests),
t as (
  select client, time_bucket(interval 15 minute, ts) as window_start, 'api' as limit_name
  from c where path like '/api/%'
  union all
  select client, time_bucket(interval 15 minute, ts), 'auth'
  from c where split_part(path, '?', 1) in ('/api/auth/login', '/api/auth/register'))
select client, window_start, limit_name, count(*)::bigint as calls
from t group by all
having count(*) > case when limit_name = 'api' then 200 else 20 end
"""

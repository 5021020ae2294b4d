"""Compare a DataFrame with reference SQL run by DuckDB, ignoring row order."""

import datetime as dt
from decimal import Decimal


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize()
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_df(df):
    return sorted((tuple(_norm(x) for x in tuple(r)) for r in df.collect()), key=repr)


def rows_of_sql(con, sql):
    return sorted((tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall()), key=repr)


def assert_matches(df, con, sql):
    got, exp = rows_of_df(df), rows_of_sql(con, sql)
    missing = [r for r in exp if r not in got][:3]
    extra = [r for r in got if r not in exp][:3]
    assert got == exp, f"{len(got)} vs {len(exp)} rows; missing {missing}; extra {extra}"

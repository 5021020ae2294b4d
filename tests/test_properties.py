"""Property tests: random inputs checked against plain-Python statements of
the same rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from drillyard.functions.text import search_any

ALPHABET = "abAB%_ \\x"
SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _like(value: str | None, term: str) -> bool | None:
    """Case-insensitive SQL LIKE '%term%' where a backslash escapes the next char."""
    if value is None:
        return None
    out, i, t = [], 0, term.lower()
    while i < len(t):
        ch = t[i]
        if ch == "\\" and i + 1 < len(t):
            out.append(re.escape(t[i + 1]))
            i += 2
            continue
        out.append(".*" if ch == "%" else "." if ch == "_" else
                   "" if ch == "\\" else re.escape(ch))
        i += 1
    return re.fullmatch(".*" + "".join(out) + ".*", value.lower(), re.S) is not None


@SETTINGS
@given(term=st.text(ALPHABET, min_size=1, max_size=4),
       values=st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=8)), min_size=1,
                       max_size=30))
def test_search_matches_sql_like_semantics(spark, term, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.m for r in df.select("i", search_any(["v"], term).alias("m")).collect()}
    assert got == {i: _like(v, term) for i, v in enumerate(values)}


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 5)), min_size=0, max_size=60),
       parts=st.integers(1, 6))
def test_positions_follow_the_order(spark, rows, parts):
    from drillyard.functions.ordering import global_position
    data = [(i, a, b) for i, (a, b) in enumerate(rows)]
    df = spark.createDataFrame(data, "id int, a int, b int")
    order = [F.col("a").desc(), F.col("b"), F.col("id")]
    got = {r.id: r.position for r in global_position(df, order, partitions=parts).collect()}
    ranked = sorted(data, key=lambda r: (-r[1], r[2], r[0]))
    assert got == {r[0]: i for i, r in enumerate(ranked, 1)}

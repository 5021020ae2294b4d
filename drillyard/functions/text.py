"""Text matching and clean-up rules of the request layer."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def like_term(term: str) -> str:
    """A case-insensitive substring pattern in which ``%`` and ``_`` stay wildcards.

    A backslash escapes the next character; before an ordinary character it
    has no effect, so it is dropped (Spark rejects such escapes).
    """
    term = term.lower()
    term = re.sub(r"\\(?=[^%_\\])", "", term)
    if term.endswith("\\") and not term.endswith("\\\\"):
        term = term[:-1]
    return f"%{term}%"


def search_any(columns: list[str], term: str | None) -> Column | None:
    """True where any column contains ``term``; None when there is no term."""
    if not term:
        return None
    pattern = like_term(term)
    return reduce(lambda a, b: a | b, [F.lower(F.col(c)).like(pattern) for c in columns])


def filter_equal(df: DataFrame, **values) -> DataFrame:
    """AND of exact equalities; a missing or empty value filters nothing."""
    for column, value in values.items():
        if value is None or value == "":
            continue
        df = df.where(F.col(column) == F.lit(value))
    return df


def where_opt(df: DataFrame, cond: Column | None) -> DataFrame:
    return df if cond is None else df.where(cond)


def trim_ws(c: Column) -> Column:
    """Trim every kind of white space, not only spaces."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def blank_to_null(c: Column) -> Column:
    return F.when(trim_ws(c) == "", F.lit(None)).otherwise(c)

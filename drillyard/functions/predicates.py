"""Due and expiry rules shared by every maintenance and contract job.

Statuses compare exactly: a stored value with other case or blanks is not one of
the named states, so it only counts in totals and falls through to date rules.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = _dt.date(2025, 1, 15)


def as_date(value) -> Column:
    """A date literal from a ``date`` or an ISO ``YYYY-MM-DD`` text."""
    if isinstance(value, _dt.datetime):
        value = value.date()
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def is_open(status: Column) -> Column:
    """Open: stored status is neither Completed nor Cancelled."""
    return ~status.isin("Completed", "Cancelled")


def is_overdue(status: Column, next_due: Column, as_of) -> Column:
    return is_open(status) & (next_due < as_date(as_of))


def is_due_soon(status: Column, next_due: Column, alert_days: Column, as_of) -> Column:
    day = as_date(as_of)
    return is_open(status) & (next_due >= day) & (next_due <= F.date_add(day, alert_days))


def days_until(day_col: Column, as_of) -> Column:
    """Signed whole days from ``as_of`` to the given day (negative when late)."""
    return F.datediff(day_col, as_date(as_of))


def maintenance_live_status(status: Column, next_due: Column, alert_days: Column,
                            as_of) -> Column:
    """First match wins: kept stored state, Overdue, Due Soon, Scheduled.

    A late In Progress task keeps In Progress here, yet counts as overdue in
    every filter and count, which use the predicates above instead.
    """
    day = as_date(as_of)
    return (
        F.when(status.isin("Completed", "Cancelled", "In Progress"), status)
        .when(next_due < day, F.lit("Overdue"))
        .when(next_due <= F.date_add(day, alert_days), F.lit("Due Soon"))
        .otherwise(F.lit("Scheduled"))
    )


def contract_live_status(status: Column, end_date: Column, as_of,
                         window_days: int = 30) -> Column:
    """First match wins: Expired or Terminated kept, lapsed, expiring, stored."""
    day = as_date(as_of)
    return (
        F.when(status.isin("Expired", "Terminated"), status)
        .when(end_date < day, F.lit("Expired"))
        .when(end_date <= F.date_add(day, window_days), F.lit("Expiring Soon"))
        .otherwise(status)
    )

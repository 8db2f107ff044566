"""Instants from API strings and UTC calendar fields.

The session time zone is UTC (see :mod:`reelscope.session`), so ``to_date``,
``hour`` and ``dayofweek`` give UTC values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 UTC instant as the API writes it, with optional fraction.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z\z"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Weekday names, Sunday first as SQL's day-of-week numbering.
WEEKDAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def is_instant(s: Column) -> Column:
    """True when ``s`` is a well-formed instant that also casts to a timestamp."""
    return s.rlike(INSTANT_PATTERN) & s.try_cast("timestamp").isNotNull()


def parse_instant(s: Column) -> Column:
    """Timestamp of an ISO-8601 UTC instant; NULL when it does not parse."""
    return F.when(s.rlike(INSTANT_PATTERN), s.try_cast("timestamp"))


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole elapsed 24-hour periods from ``start`` to ``end`` (floor)."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(MICROS_PER_DAY)).cast("bigint")


def days_between_double(start: Column, end: Column) -> Column:
    return ((F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_DAY))).cast("double")


def hours_between_double(start: Column, end: Column) -> Column:
    return ((F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_HOUR))).cast("double")


def weekday_index(ts: Column) -> Column:
    """0 Sunday to 6 Saturday."""
    return (F.dayofweek(ts) - 1).cast("int")


def weekday_name(ts: Column) -> Column:
    return F.date_format(ts, "EEEE")


def monday_first_order(ts: Column) -> Column:
    """1 Monday to 7 Sunday."""
    return ((F.dayofweek(ts) + 5) % 7 + 1).cast("int")

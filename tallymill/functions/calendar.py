"""Calendar arithmetic that is independent of the session time zone.

``date_trunc`` and ``date_format`` convert ``timestamp_ntz`` values to local time and back, which shifts times that fall
in a daylight saving gap. These expressions use only the calendar fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
MINUTES_PER_DAY = 24 * 60

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
_LABEL_FORMATS = {
    "minute": "yyyy-MM-dd HH:mm",
    "hour": "yyyy-MM-dd HH",
    "day": "yyyy-MM-dd",
    "month": "yyyy-MM",
}


def month_start(time_col: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(time_col, "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def period_index(ticks: Column, width: int) -> Column:
    """Compute ``floor(ticks / width)`` with integer arithmetic, exact for any bigint including times before 1970."""
    return F.call_function("div", ticks - F.pmod(ticks, F.lit(width)), F.lit(width))


def utc_date(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC date."""
    return F.date_from_unix_date(period_index(micros, MICROS_PER_DAY).cast("int"))


def utc_hour(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC timestamp truncated to the hour."""
    return F.expr(_EPOCH) + F.expr("interval 1 hour") * period_index(
        micros, MICROS_PER_HOUR
    )


def epoch_minutes(time_col: str) -> Column:
    """Convert a ``timestamp_ntz`` column to minutes since the Unix epoch."""
    return F.expr(
        f"unix_date(date({time_col})) * {MINUTES_PER_DAY}L + hour({time_col}) * 60 + minute({time_col})"
    )


def period_start(time_col: str, grain: str) -> Column:
    """Truncate a ``timestamp_ntz`` column to the ``hour``, ``day`` or ``month``."""
    day = f"trunc({time_col}, 'month')" if grain == "month" else f"date({time_col})"
    midnight = f"cast({day} AS timestamp_ntz)"
    return F.expr(
        f"{midnight} + make_dt_interval(0, hour({time_col}))"
        if grain == "hour"
        else midnight
    )


def period_label(time_col: str, grain: str) -> Column:
    """Format a ``timestamp_ntz`` column as a label at ``minute``, ``hour``, ``day`` or ``month`` grain."""
    return F.expr(f"left(string({time_col}), {len(_LABEL_FORMATS[grain])})")


def time_keys(minute_col: str) -> dict[str, Column]:
    """Derive the rollup keys and labels that dashboards group by from a minute-grain timestamp column."""
    return {
        "date_time_hour_key": period_start(minute_col, "hour"),
        "date_time_day_key": period_start(minute_col, "day"),
        "date_time_month_key": period_start(minute_col, "month"),
        "label_yyyy_mm_dd_hh_mm": period_label(minute_col, "minute"),
        "label_yyyy_mm_dd_hh": period_label(minute_col, "hour"),
        "label_yyyy_mm_dd": period_label(minute_col, "day"),
        "label_yyyy_mm": period_label(minute_col, "month"),
    }

r"""Parse performance-counter logs, whose lines are comma-separated cells in which quotes are ignored.

A header names its counters as ``\\server\object(instance)\counter``. A record has a timestamp and one value per counter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"

# Applied in order before a header is split. Mapping descriptions refer to the normalized result.
_HEADER_REPLACEMENTS = (
    (" ", "_"),
    (".", "_"),
    ("\\\\", ""),
    ("\\", "/"),
    ('"', ""),
    ("/min", "_min"),
)
_MINUTE_PATTERN = r"^ *\d\d/\d\d/(?!0000)\d{4} \d\d:\d\d:"
_DECIMAL_PATTERN = r"^ *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def parse_header_cells(line: Column) -> Column:
    r"""A header's cleaned cells: ``\\S.1\Obj X(C.1)\Rate/min`` becomes ``S_1/Obj_X(C_1)/Rate_min``."""
    for old, new in _HEADER_REPLACEMENTS:
        line = F.replace(line, F.lit(old), F.lit(new))
    return F.split(F.regexp_replace(line, "//+", "/"), ",")


def metric_name(cell: Column) -> Column:
    """Return the last two segments of a normalized header cell, usually ``object(instance)/counter``."""
    return F.substring_index(F.concat(F.lit("/"), cell), "/", -2)


def server_name(cell: Column) -> Column:
    """Return the server name (third-to-last segment) of a normalized header cell, or ``unknown`` if missing."""
    return F.coalesce(F.try_element_at(F.split(cell, "/"), F.lit(-3)), F.lit(UNKNOWN))


def split_record_cells(line: Column) -> Column:
    return F.split(F.replace(line, F.lit('"')), ",")


def parse_record_minute(cell: Column) -> Column:
    """Parse a cell's zero-padded ``MM/dd/yyyy HH:mm:`` prefix as a minute-grain timestamp, or null if invalid."""
    text = F.ltrim(cell)
    month, day, year, hour, minute = [
        F.substring(text, start, length).cast("int")
        for start, length in ((1, 2), (4, 2), (7, 4), (12, 2), (15, 2))
    ]
    return F.when(
        cell.rlike(_MINUTE_PATTERN),
        F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0)),
    )


def parse_decimal(cell: Column) -> Column:
    """Parse a decimal number with optional sign, exponent and surrounding spaces. Return null if invalid.

    A plain cast would also accept ``NaN``, ``0x1p3`` and ``7d``. Values too large for a double overflow to infinity.
    """
    return F.when(cell.rlike(_DECIMAL_PATTERN), cell.cast("double"))

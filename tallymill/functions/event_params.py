"""Typed lookups in an event's array of key/value parameters.

Lookups use array positions. They need no join or lambda, so they run inside Spark's generated code, and unlike map
lookups they tolerate duplicate keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Captures a URL's page path, without the leading slash or the query string.
PAGE_PATTERN = r"^https?://[^/]+/([^?]+)(?:\?|$)"


def param(params: Column, key: str) -> Column:
    """Return the value struct of the first parameter that exactly matches ``key``, or null if there is none."""
    return F.get(params, (F.array_position(params["key"], key) - 1).cast("int"))[
        "value"
    ]


def has_duplicate_key(params: Column, key: str) -> Column:
    """Return whether ``key`` occurs more than once in the array, or null if the array is null."""
    keys = params["key"]
    position_sum = F.array_position(keys, key) + F.array_position(F.reverse(keys), key)
    return position_sum.between(1, F.array_size(keys))


def number(value: Column) -> Column:
    """Return a parameter's value from whichever numeric field is set. Numeric strings are ignored."""
    return F.coalesce(
        value["int_value"].cast("double"), value["float_value"], value["double_value"]
    )


def param_as_bigint(value: Column) -> Column:
    """Return a parameter's numeric value truncated to a bigint, or null on overflow. Integers keep full precision."""
    float_value = F.coalesce(value["float_value"], value["double_value"])
    return F.coalesce(
        value["int_value"],
        F.when(float_value < 2.0**63, float_value.try_cast("bigint")),
    )


def extract_page_path(url: Column) -> Column:
    """Extract the page path from an http(s) URL. Return null for the home page or non-matching text."""
    return F.nullif(F.regexp_extract(url, PAGE_PATTERN, 1), F.lit(""))

"""Helpers for safely embedding data-derived identifiers and small literals in a query plan."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a name as a Spark identifier, so that it can contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Convert a nested list or dictionary to a single literal that keeps its type even when empty."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)

"""Test star schema loading: hand-computed records, reruns, interrupted loads, polling, repairs and backfills."""

from datetime import date

import pytest

from tallymill.plans.counters import sql
from tallymill.plans.counters.mapping import MAX_MAPPING_ROWS, read_mapping
from tests.support import (
    parse_timestamp,
    make_log_line,
)

HEADER = make_log_line(
    "(CSV 1.0)", r"\\SRV\Obj X(C.1)\Rate/min", r"\\SRV\Obj X(C.1)\Total Jobs"
)
MAPPING = [
    ("Obj X(C_1)/Rate_min", "rate", "fact_a", "rate_avg", "avg(rate)"),
    ("Obj_X(C_1)/Total_Jobs", "jobs", "fact_b", "NULL", None),
]
EARLY_FILES_FILTER = "landed_at < '2021-03-01'"


def test_rejects_mapping_that_exceeds_row_limit(spark):
    with pytest.raises(ValueError, match="mapping"):
        read_mapping(
            spark.range(MAX_MAPPING_ROWS + 1).selectExpr("string(id) AS table_name")
        )

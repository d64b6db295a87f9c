"""Wrap Python functions as Arrow UDFs."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallymill.session import register_pickle_by_value

register_pickle_by_value(__name__)


def batched_udf(func: Callable, return_type_ddl: str) -> Callable[..., Column]:
    """Wrap a scalar Python function as a UDF that processes whole Arrow batches."""
    result_type = DataType.fromDDL(return_type_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in zip(*columns)],
            arrow_type,
        )

    return F.arrow_udf(apply, result_type)

"""Arrow-batched calls of the few helpers that need a stack and so cannot be expressions."""

import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def make_batched_udf(helper: Callable, returns: str) -> Callable[..., Column]:
    """Turn a per-row helper into a column function with the DDL type ``returns``.

    The helper travels with the task, so executors do not need this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[helper.__module__])
    spark_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(spark_type)

    def call(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns))
        return pa.array([helper(*row) for row in rows], arrow_type)

    call.__name__ = helper.__name__
    return F.arrow_udf(call, spark_type)

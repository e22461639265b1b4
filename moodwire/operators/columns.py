"""Small helpers for adding columns and joining on them."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode_outer,
    lpad,
    unix_micros,
)
from pyspark.sql.types import StringType, TimestampType


def with_expensive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often downstream filters use it.

    Predicate pushdown inlines a projected expression into each filter, but Spark does not push
    these filters through the generator that produces the column.
    """
    return df.withColumn(name, explode_outer(array(expr)))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join on ``keys`` using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = (
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    )
    joined = left.join(
        right.withColumnsRenamed(right_keys), reduce(operator.and_, conditions), how
    )
    return joined.drop(*right_keys.values())


def sortable_text(df: DataFrame, columns: Sequence[str]) -> Column:
    """Encode non-null integer, timestamp or string columns as one order-preserving string key."""

    def encode_column(name: str) -> Column:
        data_type = df.schema[name].dataType
        if isinstance(data_type, StringType):
            return col(name)
        number = (
            unix_micros(name) if isinstance(data_type, TimestampType) else col(name)
        )
        return lpad(F.hex(number.cast("bigint").bitwiseXOR(-(1 << 63))), 16, "0")

    return concat_ws("\0", *map(encode_column, columns))

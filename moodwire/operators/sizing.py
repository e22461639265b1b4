"""Broadcast and repartitioning decisions based on DataFrame size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, broadcast, coalesce, lit, octet_length
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from moodwire import settings

_FIELD_OVERHEAD_BYTES = 8
_MIN_BYTES_PER_TASK = 48 * 1024
_MAX_REPARTITION_BYTES = 1024 * settings.MIB


def _field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        payload_bytes = octet_length(field.name)
    elif isinstance(field.dataType, ArrayType):
        payload_bytes = array_size(field.name).cast("bigint") * _FIELD_OVERHEAD_BYTES
    else:
        payload_bytes = lit(0)
    return coalesce(payload_bytes.cast("bigint"), lit(0)) + _FIELD_OVERHEAD_BYTES


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame of scalars and numeric arrays is within the broadcast threshold.

    The size is measured from the data, because Spark's estimate is based on compressed file sizes.
    """
    size_bytes = df.agg(F.sum(sum(map(_field_bytes, df.schema)))).collect()[0][0]
    return (size_bytes or 0) <= settings.get_broadcast_threshold(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` is small enough, and a sort-merge join otherwise."""
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is roughly the file bytes it reads."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def drop_size_estimate(df: DataFrame) -> DataFrame:
    """Return the same materialized rows without the optimizer's size statistics.

    A join's estimate is the product of its inputs' estimates, and checkpointing preserves it. In
    iterative self-joins its digit count grows exponentially, until planning outlasts execution.
    """
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def repartition_if_small(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a small scan across the available cores before expensive per-row work.

    A small Parquet file often has one row group and is therefore read by one task. Large inputs
    already have enough splits and are not shuffled; nor are streams, whose size is unknown.
    Hash partitioning by ``unique_key`` avoids the sort that round-robin partitioning needs to be
    deterministic.
    """
    if df.isStreaming:
        return df
    estimated_bytes = estimate_size_bytes(df)
    num_partitions = min(
        estimated_bytes // _MIN_BYTES_PER_TASK,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    if estimated_bytes > _MAX_REPARTITION_BYTES or num_partitions <= max(
        1, len(df.inputFiles())
    ):
        return df
    return df.repartition(num_partitions, *unique_key)

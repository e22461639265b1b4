"""Distributed aggregation for iterative training: sum one vector per partition."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PartitionVectorFn = Callable[[np.ndarray, Iterator[pa.RecordBatch]], np.ndarray]


def _to_record_batch(vector: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"vector": [vector.tobytes()]})


def _sum_vectors(batches: Iterable[pa.RecordBatch], size: int) -> np.ndarray:
    vectors = (
        np.frombuffer(cell.as_buffer()) for batch in batches for cell in batch["vector"]
    )
    return sum(vectors, np.zeros(size))


def sum_over_partitions(
    df: DataFrame,
    parameters: np.ndarray,
    partition_fn: PartitionVectorFn,
    size: int,
    fan_in: int = 16,
) -> np.ndarray:
    """Sum ``partition_fn(parameters, batches)``, a vector of ``size`` doubles, over all partitions.

    Uses tree aggregation, so the driver collects at most ``fan_in`` vectors regardless of the
    partition count. The caller must keep ``parameters`` small enough to broadcast.
    """
    broadcast_params = df.sparkSession.sparkContext.broadcast(parameters)

    def compute_partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _to_record_batch(partition_fn(broadcast_params.value, batches))

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _to_record_batch(_sum_vectors(batches, size))

    sums_df = df.mapInArrow(compute_partial, "vector binary")
    num_partitions = df.rdd.getNumPartitions()
    while num_partitions > fan_in:
        num_partitions = math.ceil(num_partitions / fan_in)
        sums_df = sums_df.repartition(num_partitions).mapInArrow(
            merge_partials, sums_df.schema
        )
    try:
        return _sum_vectors(sums_df.toArrow().to_batches(), size)
    finally:
        broadcast_params.destroy()

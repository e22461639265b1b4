"""Training passes for models whose weights are stored in a table, one row per word or token."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from moodwire.operators.ragged import Ragged
from moodwire.workspace import checkpoint_dataframe

# Takes a block's rows, their features as row indices into the weight matrix, and that matrix.
# Returns a matrix with one row per row of the weight matrix.
BlockStep = Callable[[pa.Table, Ragged, np.ndarray], np.ndarray]


def vector_sum(column: str, width: int) -> Column:
    """Aggregate arrays of length ``width`` into their element-wise sum."""
    return expr(f"array({', '.join(f'sum({column}[{i}])' for i in range(width))})")


class Blocks:
    """Rows with a ``features`` array, hash-partitioned into blocks that each fit in one task.

    Each pass joins a block to the weights of only the features it uses. Nothing is broadcast or
    collected, so the vocabulary can be any size, and even a very common feature has only one row
    per block.
    """

    def __init__(self, rows: DataFrame, unique_key: str, num_blocks: int):
        block_id = pmod(xxhash64(unique_key), lit(num_blocks)).cast("int")
        self._blocks = num_blocks
        self._key = unique_key
        self._rows = checkpoint_dataframe(rows.withColumn("block", block_id))
        block_features = self._rows.select("block", explode("features")).toDF(
            "used_in", "feature"
        )
        self._uses = checkpoint_dataframe(block_features.distinct())

    def apply(
        self,
        weights: DataFrame,
        func: Callable[..., pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Call ``func`` on each block with the ``BlockStep`` arguments followed by the feature ids.

        ``weights`` must have a ``vector`` for every ``feature`` that occurs, and every row must
        have at least one feature.
        """
        key = self._key

        def process_block(rows: pa.Table, block_weights: pa.Table) -> pa.Table:
            rows = rows.sort_by(key)
            feature_ids = block_weights["feature"].combine_chunks()
            features = rows["features"].combine_chunks()
            indices = pc.index_in(features.flatten(), feature_ids).to_numpy()
            matrix = (
                block_weights["vector"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(block_weights), -1)
            )
            return func(
                rows,
                Ragged(indices, features.value_lengths().to_numpy()),
                matrix,
                feature_ids,
            )

        required_weights = self._uses.join(
            weights.select("feature", "vector"), "feature"
        )
        rows = self._rows.repartitionById(self._blocks, "block").groupBy("block")
        grouped_weights = required_weights.repartitionById(
            self._blocks, "used_in"
        ).groupBy("used_in")
        return rows.cogroup(grouped_weights).applyInArrow(process_block, schema)

    def add_up(self, weights: DataFrame, step: BlockStep, width: int) -> DataFrame:
        """Run ``step`` on every block and sum the results into one ``vector`` per ``feature``."""

        def run_step(
            rows: pa.Table, features: Ragged, matrix: np.ndarray, feature_ids: pa.Array
        ):
            vectors = Ragged.from_matrix(step(rows, features, matrix)).to_arrow()
            return pa.table({"feature": feature_ids, "vector": vectors})

        feature_type = weights.schema["feature"].dataType.simpleString()
        partial_sums = self.apply(
            weights, run_step, f"feature {feature_type}, vector array<double>"
        )
        return partial_sums.groupBy("feature").agg(
            vector_sum("vector", width).alias("vector")
        )

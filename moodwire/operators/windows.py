"""Exact per-key window functions that handle skew by splitting hot keys across tasks."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    split,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from moodwire import settings
from moodwire.operators.columns import join_null_safe

BLOCK_COLUMN = "_block"
_BLOCKS_PER_TASK = 4
_SAMPLES_PER_BLOCK = 25

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


class SkewAwareWindows:
    """Lag, lead, running sums and totals per key, ordered by an integer position.

    A hot key, one with more than one task's share of rows, is split into blocks of consecutive
    positions. The window runs within each block, and one summary row per block propagates values
    across block boundaries. Other keys are not split, so the rows are shuffled only once.

    Boundaries are chosen by sampling ``rows``, as in a range partitioner. They affect only how the
    work is distributed, not the result. There are at most four per shuffle partition, which bounds
    the size of the broadcast summaries. Sampling triggers a count of ``rows`` unless the row count
    is passed as ``size``.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        position: Column,
        size: int | None = None,
    ):
        self._keys = list(keys)
        self._position = position
        self._key_hash = xxhash64(*keys)
        self._cuts = self._place_cuts(rows, rows.count() if size is None else size)

    @property
    def has_hot_keys(self) -> bool:
        """Whether any key is split into blocks."""
        return bool(self._cuts)

    def keep_together(self, rows: DataFrame) -> DataFrame:
        """Repartition by key, spreading a hot key's blocks over consecutive partitions.

        A subsequent ``add`` preserves this partitioning and needs no shuffle of its own.
        """
        if not self._cuts:
            return rows.repartition(*self._keys)
        return rows.withColumn(BLOCK_COLUMN, self._block_no()).repartitionByRange(
            *self._keys, BLOCK_COLUMN
        )

    def add(
        self,
        rows: DataFrame,
        *,
        previous: Sequence[str] = (),
        following: Sequence[str] = (),
        running: Mapping[str, Column] | None = None,
        totals: Mapping[str, AggregateSpec] | None = None,
    ) -> DataFrame:
        """Add window columns to the DataFrame passed to the constructor, or one derived from it.

        Args:
            previous: columns of the key's previous row (lag), added as the struct ``previous``.
            following: columns of the key's next row (lead), added as the struct ``following``.
            running: new columns holding the running sum of a non-null value, current row included.
            totals: new columns holding ``F.sum``, ``F.min`` or ``F.max`` over all rows of the key.

        Positions must be unique within a key unless only totals are requested. The helper column
        ``_block`` may remain in the result, which lets a subsequent call avoid a shuffle.
        """
        running, totals = running or {}, totals or {}
        if self._cuts and BLOCK_COLUMN not in rows.columns:
            rows = rows.withColumn(BLOCK_COLUMN, self._block_no())
        block_window = Window.partitionBy(
            *self._keys, *([BLOCK_COLUMN] if self._cuts else [])
        )
        ordered_window = block_window.orderBy(self._position)
        running_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

        columns = {
            name: F.sum(value).over(running_window) for name, value in running.items()
        }
        columns |= {
            name: agg_fn(value).over(block_window)
            for name, (agg_fn, value) in totals.items()
        }
        if previous:
            columns["previous"] = lag(struct(*previous)).over(ordered_window)
        if following:
            columns["following"] = lead(struct(*following)).over(ordered_window)
        windowed_df = rows.withColumns(columns)
        if not self._cuts:
            return windowed_df

        summary_df = self._across_blocks(rows, previous, following, running, totals)
        joined_df = join_null_safe(
            windowed_df, broadcast(summary_df), [*self._keys, BLOCK_COLUMN], "left"
        )
        for name in columns:
            in_block = col(name)
            cross_block = col("_carried")[name]
            if name in running:
                joined_df = joined_df.withColumn(
                    name, in_block + coalesce(cross_block, lit(0))
                )
            elif name in totals:
                joined_df = joined_df.withColumn(name, coalesce(cross_block, in_block))
            else:
                joined_df = joined_df.withColumn(name, coalesce(in_block, cross_block))
        return joined_df.drop("_carried")

    def _across_blocks(
        self,
        rows: DataFrame,
        previous: Sequence[str],
        following: Sequence[str],
        running: Mapping[str, Column],
        totals: Mapping[str, AggregateSpec],
    ) -> DataFrame:
        """Return one summary row of cross-block window values for each block of a hot key."""
        key_window = Window.partitionBy(*self._keys)
        ordered_window = key_window.orderBy(BLOCK_COLUMN)
        preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        agg_exprs = {
            name: F.sum(F.sum(value)).over(preceding_window)
            for name, value in running.items()
        }
        for name, (agg_fn, value) in totals.items():
            agg_exprs[name] = agg_fn(agg_fn(value)).over(key_window)
        if previous:
            last_row = max_by(struct(*previous), self._position)
            agg_exprs["previous"] = lag(last_row).over(ordered_window)
        if following:
            first_row = min_by(struct(*following), self._position)
            agg_exprs["following"] = lead(first_row).over(ordered_window)
        return (
            rows.filter(self._is_hot())
            .groupBy(*self._keys, BLOCK_COLUMN)
            .agg(*(value.alias(name) for name, value in agg_exprs.items()))
            .select(*self._keys, BLOCK_COLUMN, struct(*agg_exprs).alias("_carried"))
        )

    def _place_cuts(self, rows: DataFrame, size: int) -> list[tuple[int, int]]:
        """Sample the rows and return the sorted (key hash, position) block boundaries of hot keys."""
        spark = rows.sparkSession
        if size <= settings.get_skew_split_threshold(spark):
            return []
        sample_size = (
            settings.get_shuffle_partitions(spark)
            * _BLOCKS_PER_TASK
            * _SAMPLES_PER_BLOCK
        )
        positions_df = rows.select(
            self._key_hash.alias("key_hash"), self._position.alias("position")
        )
        samples = np.column_stack(
            positions_df.sample(min(1.0, sample_size / size), seed=0).toArrow().columns
        )
        sorted_samples = samples[np.lexsort([samples[:, 1], samples[:, 0]])]
        boundaries = list(map(tuple, sorted_samples[::_SAMPLES_PER_BLOCK].tolist()))
        block_counts = Counter(key_hash for key_hash, _ in boundaries)
        return sorted(
            {
                boundary
                for boundary in boundaries
                if block_counts[boundary[0]] > _BLOCKS_PER_TASK
            }
        )

    def _is_hot(self) -> Column:
        return self._key_hash.isin(*{key_hash for key_hash, _ in self._cuts})

    def _block_no(self) -> Column:
        """Count the boundaries at or before a hot key's row by binary search; 0 for other keys."""
        hashes, positions = map(_long_array_literal, zip(*self._cuts))

        def search_step(index: Column, step: Column) -> Column:
            key_hash = try_element_at(hashes, index + step)
            position = try_element_at(positions, index + step)
            is_at_or_before = (key_hash < self._key_hash) | (
                (key_hash == self._key_hash) & (position <= self._position)
            )
            return when(is_at_or_before, index + step).otherwise(index)

        steps = [1 << power for power in reversed(range(len(self._cuts).bit_length()))]
        return when(
            self._is_hot(), aggregate(lit(steps), lit(0), search_step)
        ).otherwise(0)


def _long_array_literal(values: Sequence[int]) -> Column:
    """Build an array literal from a single string, since ``F.lit`` calls the JVM per element."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")

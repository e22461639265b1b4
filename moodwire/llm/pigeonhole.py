"""Link 64-bit fingerprints within a Hamming distance, using the general pigeonhole principle.

See Qin et al., "GPH: Similarity Search in Hamming Space" (2018). Split the bits into partitions and
give each a threshold of -1 or more, such that sum(threshold + 1) equals distance + 1. Two
fingerprints within the distance are then within the threshold in at least one partition. Any such
allocation finds every link, so each fingerprint uses its lowest-cost one: it skips a partition in
which its value is frequent and uses a higher threshold in another.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from moodwire.llm.arrays import concatenated_ranges, run_starts
from moodwire.llm.corpus import broadcast_with_code
from moodwire.operators.lookups import join_lookup
from moodwire.operators.vectors import sum_over_partitions
from moodwire.workspace import checkpoint_dataframe

BITS = 64
GROUP_BITS = 16
GROUPS = BITS // GROUP_BITS
BLOCK_ROWS = 512

# Shuffling one probe takes about as long as comparing this many candidates.
_PROBE_COST = 32


def bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant first."""
    as_bytes = np.ascontiguousarray(fingerprints).astype("<u8").view(np.uint8)
    return np.unpackbits(as_bytes, bitorder="little").reshape(-1, BITS)


def group_correlated_bits(cooccurrence: np.ndarray, size: int) -> list[list[int]]:
    """Greedily build groups of 16 bits, each seeded from the most correlated unassigned bits.

    ``cooccurrence[i, j]`` counts how many of the ``size`` fingerprints have bits i and j set.
    Keeping correlated bits together confines the skew to partitions that a search can then skip.
    """
    mean = np.diag(cooccurrence) / size
    stddev = np.sqrt(mean * (1 - mean))
    covariance = np.abs(cooccurrence / size - np.outer(mean, mean))
    # Treat a constant bit as perfectly correlated, since it is just as predictable.
    correlation = (covariance + 1e-12) / (np.outer(stddev, stddev) + 1e-12)
    np.fill_diagonal(correlation, 0)
    unassigned, groups = list(range(BITS)), []
    while unassigned:
        group = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < GROUP_BITS:
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find minimum-cost thresholds ``[partition, query]`` by dynamic programming over partitions.

    ``costs[partition, query, t + 1]`` is the cost of threshold t, from -1 to the distance.
    """
    n_partitions, n_queries, n_thresholds = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        total_costs = np.full((n_queries, n_thresholds, n_thresholds), np.inf)
        for budget in range(n_thresholds):
            total_costs[:, budget:, budget] = (
                min_costs[:, : n_thresholds - budget] + cost[:, [budget]]
            )
        min_costs = total_costs.min(axis=2)
        choices.append(total_costs.argmin(axis=2))
    allocation = np.zeros((n_partitions, n_queries), int)
    allocation[0] = n_thresholds - 1
    for partition in range(n_partitions - 1, 0, -1):
        allocation[partition] = choices[partition - 1][
            np.arange(n_queries), allocation[0]
        ]
        allocation[0] -= allocation[partition]
    return allocation - 1


def _probe_count(n_bits: int, threshold: int) -> int:
    return sum(math.comb(n_bits, n_flipped) for n_flipped in range(threshold + 1))


def _flip_masks(bits: Sequence[int], threshold: int) -> np.ndarray:
    """Return all masks with at most ``threshold`` of the given bits set."""
    subsets = (
        subset for size in range(threshold + 1) for subset in combinations(bits, size)
    )
    return np.array([sum(1 << bit for bit in subset) for subset in subsets], np.uint64)


@dataclass(frozen=True)
class SearchPlan:
    """The bit partitioning and the statistics used to estimate candidate counts.

    ``neighbours[group, value, d]`` is the number of fingerprints whose value in that group differs
    in exactly d bits; its size does not depend on the data. A partition is ``width`` groups.
    """

    groups: list[list[int]]
    width: int
    neighbours: np.ndarray
    size: int

    @classmethod
    def from_counts(
        cls, groups: list[list[int]], counts: np.ndarray, distance: int
    ) -> "SearchPlan":
        """Build a search plan from the fingerprint counts per group and value."""
        neighbours = np.zeros((*counts.shape, distance + 1), np.float32)
        neighbours[..., 0] = counts
        values = np.arange(1 << GROUP_BITS)
        for bit in range(GROUP_BITS):
            neighbours[..., 1:] += neighbours[:, values ^ (1 << bit), :-1]
        size = int(counts[0].sum())
        collision_rate = np.prod(((counts / size) ** 2).sum(axis=1)) ** (1 / GROUPS)

        def estimate_cost(width: int) -> float:
            """Estimate the search cost with evenly allocated thresholds.

            Wider partitions need more probes but match fewer candidates per probe.
            """
            budgets = np.array_split(range(distance + 1), GROUPS // width)
            n_probes = sum(
                _probe_count(width * GROUP_BITS, len(budget) - 1) for budget in budgets
            )
            return n_probes * (_PROBE_COST + size * collision_rate**width)

        return cls(groups, min((1, 2), key=estimate_cost), neighbours, size)

    @property
    def partitions(self) -> list[range]:
        """The group indices of each partition."""
        return [
            range(first, first + self.width) for first in range(0, GROUPS, self.width)
        ]

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the threshold of each partition for each fingerprint."""
        values = bit_matrix(fingerprints)[:, self.groups] @ (1 << np.arange(GROUP_BITS))
        n_distances = self.neighbours.shape[2]
        probe_counts = [
            _probe_count(self.width * GROUP_BITS, t) for t in range(-1, n_distances)
        ]
        costs = []
        for first_group, *other_groups in self.partitions:
            histogram = self.neighbours[first_group, values[:, first_group]]
            for group in other_groups:
                # Assume a partition's groups are independent and convolve their distance histograms.
                pmf = self.neighbours[group, values[:, group]] / self.size
                terms = [
                    histogram[:, : d + 1] * pmf[:, d::-1] for d in range(n_distances)
                ]
                histogram = np.column_stack([term.sum(axis=1) for term in terms])
            candidate_counts = np.pad(histogram.cumsum(axis=1), ((0, 0), (1, 0)))
            costs.append(candidate_counts + _PROBE_COST * np.array(probe_counts, float))
        return allocate_thresholds(np.array(costs))

    def signatures(self, fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield each fingerprint's index entry and probes for every partition."""

        def make_batch(
            partition: int, keys: np.ndarray, nodes: np.ndarray, is_probe: bool
        ) -> pa.RecordBatch:
            # Set the bits outside the partition to separate the keys of different partitions.
            key = (keys | ~masks[partition]).view(np.int64)
            flags = np.full(len(nodes), is_probe)
            return pa.record_batch(
                {"key": key, "is_probe": flags, "node": nodes.view(np.int64)}
            )

        unsigned = fingerprints.view(np.uint64)
        bits = [
            [bit for group in part for bit in self.groups[group]]
            for part in self.partitions
        ]
        masks = np.array(
            [sum(1 << bit for bit in part_bits) for part_bits in bits], np.uint64
        )
        for partition, thresholds in enumerate(self.thresholds(fingerprints)):
            yield make_batch(partition, unsigned, unsigned, False)
            for threshold in np.unique(thresholds[thresholds >= 0]):
                queries = unsigned[thresholds == threshold]
                flips = _flip_masks(bits[partition], threshold)
                for chunk in np.array_split(
                    queries, 1 + len(queries) * len(flips) // 500_000
                ):
                    probes = (chunk[:, None] ^ flips).ravel()
                    yield make_batch(partition, probes, chunk.repeat(len(flips)), True)


def plan_search(fingerprints: DataFrame, size: int, distance: int) -> SearchPlan:
    """Build a plan from the bit correlations and value counts of all ``size`` fingerprints."""

    def count_cooccurrences(
        _: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> np.ndarray:
        matrices = (
            bit_matrix(batch["fingerprint"].to_numpy()).astype(float)
            for batch in batches
        )
        return sum((bits.T @ bits for bits in matrices), np.zeros((BITS, BITS))).ravel()

    def extract_bits(group: list[int]) -> Column:
        terms = (
            f"getbit(fingerprint, {bit}) * {1 << i}" for i, bit in enumerate(group)
        )
        return expr(" + ".join(terms))

    cooccurrence = sum_over_partitions(
        fingerprints, np.zeros(0), count_cooccurrences, BITS * BITS, 256
    )
    groups = group_correlated_bits(cooccurrence.reshape(BITS, BITS), size)
    values = fingerprints.select(posexplode(array(*map(extract_bits, groups))))
    group, value, count = map(
        np.asarray, values.groupBy("pos", "col").count().toArrow().columns
    )
    counts = np.zeros((GROUPS, 1 << GROUP_BITS))
    counts[group, value] = count
    return SearchPlan.from_counts(groups, counts, distance)


def _split_skewed_keys(signatures: DataFrame, block_rows: int) -> DataFrame:
    """Salt each skewed key into a grid of cells, one per pair of probe block and entry block."""
    is_probe = col("is_probe")
    sides = {"probe_blocks": is_probe, "entry_blocks": ~is_probe}
    block_counts = (
        ceil(count_if(side) / block_rows).alias(name) for name, side in sides.items()
    )
    skewed_keys = checkpoint_dataframe(
        signatures.groupBy("key").agg(*block_counts).filter(greatest(*sides) > 1)
    )
    cells = join_lookup(signatures, skewed_keys, "key", col("node")).withColumn(
        "cell", lit(0)
    )
    for name, side in sides.items():
        n_blocks = greatest(name, lit(1))
        salt = array(pmod(xxhash64("node"), n_blocks))
        all_salts = sequence(lit(0), n_blocks - 1)
        cells = cells.withColumn(
            "block", explode(when(side, salt).otherwise(all_salts))
        )
        cells = cells.withColumn("cell", col("cell") * n_blocks + col("block"))
    return cells.select("key", "cell", "is_probe", "node")


def _rebatch_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted rows into ``[4, n]`` arrays so that no cell spans two batches."""
    pending = np.zeros((4, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                pending,
                [column.to_numpy(zero_copy_only=False) for column in batch.columns],
            ]
        )
        last_cell_start = run_starts(rows[0], rows[1])[-1]
        yield rows[:, :last_cell_start]
        pending = rows[:, last_cell_start:]
    yield pending


def _close_pairs(rows: np.ndarray, distance: int) -> np.ndarray:
    """Return each cell's probe-entry pairs within ``distance``. Entries must precede probes."""
    key, cell, is_probe, node = rows
    starts = run_starts(key, cell)
    probes = np.flatnonzero(is_probe)
    first_entry = starts[np.searchsorted(starts, probes, "right") - 1]
    n_entries = probes[np.searchsorted(probes, first_entry)] - first_entry
    queries = node[probes].repeat(n_entries)
    candidates = node[concatenated_ranges(first_entry, n_entries)]
    is_match = (candidates < queries) & (
        np.bitwise_count((queries ^ candidates).view(np.uint64)) <= distance
    )
    return np.array([queries[is_match], candidates[is_match]])


def spanning_stars(pairs: np.ndarray) -> np.ndarray:
    """Reduce ``[2, n]`` edges to one from each node to the minimum of its connected component."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return np.array([nodes, nodes[root]])[:, nodes != nodes[root]]


def search_links(
    fingerprints: DataFrame,
    plan: SearchPlan,
    distance: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``(node, neighbour)`` edges with the connectivity of all pairs within ``distance``.

    A task compares about ``block_rows`` probes with as many entries at a time, and emits spanning
    stars instead of all pairs, so the edge count of a dense cluster is linear in its size.
    """
    broadcast_plan = broadcast_with_code(fingerprints.sparkSession, plan)

    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from broadcast_plan.value.signatures(batch["fingerprint"].to_numpy())

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_cell(batches):
            node, neighbour = spanning_stars(_close_pairs(rows, distance))
            yield pa.record_batch({"node": node, "neighbour": neighbour})

    signatures = fingerprints.mapInArrow(
        generate_signatures, "key bigint, is_probe boolean, node bigint"
    )
    return (
        _split_skewed_keys(signatures, block_rows)
        .repartition("key", "cell")
        .sortWithinPartitions("key", "cell", "is_probe")
        .mapInArrow(verify_candidates, "node bigint, neighbour bigint")
    )

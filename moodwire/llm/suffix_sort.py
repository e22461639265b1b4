"""Per-task steps of the distributed suffix sort: build runs, relay them, and find repeated spans.

Tasks exchange *messages* ``(node, is_run, body)``. A body is a compressed table that holds either
a front-coded run of suffixes or spans already known to repeat. Within a task, suffixes are rows of
a pandas DataFrame with their ``context``: the ``lead`` bytes before the anchor, followed by the
suffix itself, truncated at the end of the anchor's last window.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from moodwire.llm.anchors import AnchorRule
from moodwire.llm.arrays import run_starts, slice_text_batches
from moodwire.llm.string_runs import (
    FrontCoded,
    LoserTree,
    common_prefix_lengths,
    sorted_order,
)
from moodwire.settings import MIB

TEXT_KEY = ["doc_key", "text_hash"]
MESSAGE_SCHEMA = pa.schema(
    {"node": pa.int32(), "is_run": pa.bool_(), "body": pa.binary()}
)
SPAN_SCHEMA = pa.schema(dict.fromkeys([*TEXT_KEY, "start", "end"], pa.int64()))

# Search for anchors in chunks that fit in the CPU cache.
_WINDOWS_PER_CHUNK = 1 << 16
_RUN_BYTES = 16 * MIB
_LOCATION_COLUMNS = [*TEXT_KEY, "start", "gram"]


def anchored_suffixes(
    batches: Iterable[pa.RecordBatch], rule: AnchorRule
) -> Iterator[pd.DataFrame]:
    """Yield the suffix at every anchor in the texts, in pandas DataFrames of bounded size."""
    chunk_columns, contexts = [], []

    def build_frame() -> pd.DataFrame:
        columns = dict(
            zip([*_LOCATION_COLUMNS, "lead"], map(np.concatenate, zip(*chunk_columns)))
        )
        return pd.DataFrame(columns | {"context": np.array(contexts, object)})

    for batch in slice_text_batches(batches, 2 * MIB):
        texts = batch["text"].to_pylist()
        data = b"".join(texts)
        offsets = np.cumsum([0, *map(len, texts)])
        window_counts = np.maximum(np.diff(offsets) - rule.width + 1, 0)
        mask_lengths = np.column_stack(
            [window_counts, np.diff(offsets) - window_counts]
        ).ravel()
        is_valid = np.tile([True, False], len(texts)).repeat(mask_lengths)
        keys = [batch[name].to_numpy() for name in TEXT_KEY]
        for chunk_start in range(0, len(data) - rule.width + 1, _WINDOWS_PER_CHUNK):
            chunk = data[
                chunk_start : chunk_start + _WINDOWS_PER_CHUNK + rule.width - 1
            ]
            chunk_mask = is_valid[
                chunk_start : chunk_start + len(chunk) - rule.width + 1
            ]
            position, gram, start, end = rule.find(
                np.frombuffer(chunk, np.uint8), chunk_mask
            )
            text_index = offsets.searchsorted(chunk_start + start, "right") - 1
            start_in_text = chunk_start + start - offsets[text_index]
            chunk_columns.append(
                [
                    *(key[text_index] for key in keys),
                    start_in_text,
                    gram,
                    position - start,
                ]
            )
            contexts += [
                chunk[low:high] for low, high in zip(start.tolist(), end.tolist())
            ]
            if len(contexts) * (rule.width + 16) >= _RUN_BYTES:
                yield build_frame()
                chunk_columns, contexts = [], []
    if contexts:
        yield build_frame()


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_tables(messages: pa.Table, is_run: bool) -> list[pa.Table]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return [
        pa.ipc.open_stream(body.as_buffer(), options=options).read_all()
        for body, body_is_run in zip(messages["body"], messages["is_run"].to_pylist())
        if body_is_run == is_run
    ]


def _coalesce_spans(
    locations: pd.DataFrame, start: np.ndarray, end: np.ndarray
) -> pa.Table:
    """Build a span table, merging overlapping neighbours in each text to reduce the row count."""
    columns = [locations[name].to_numpy() for name in TEXT_KEY] + [
        np.asarray(start),
        np.asarray(end),
    ]
    *keys, start, end = np.array(columns, np.int64)[:, np.lexsort(columns[::-1])]
    group_starts = np.union1d(
        run_starts(*keys), np.flatnonzero(start[1:] > end[:-1]) + 1
    )
    merged = [
        *(key[group_starts] for key in keys),
        start[group_starts],
        np.maximum.reduceat(end, group_starts),
    ]
    return pa.table(merged, schema=SPAN_SCHEMA)


def _merge_runs(runs: list[pa.Table]) -> tuple[pd.DataFrame, FrontCoded]:
    """Return the suffixes' locations and preceding bytes in merged order, and the merged run."""
    encoded_runs = [
        FrontCoded(*(run[name].to_numpy().tolist() for name in ("shared", "tail")))
        for run in runs
    ]
    order, merged = LoserTree(encoded_runs).merge()
    locations = (
        pa.concat_tables(runs).select([*_LOCATION_COLUMNS, "before"]).take(order)
    )
    return locations.to_pandas(use_threads=False, deduplicate_objects=False), merged


def _max_neighbour_lcp(lcps: np.ndarray) -> np.ndarray:
    """Return each sorted string's longest common prefix (LCP) length with any other string."""
    return np.maximum(lcps, np.append(lcps[1:], 0))


def _repeated_spans(locations: pd.DataFrame, lcps: np.ndarray, width: int) -> pa.Table:
    """Find the spans of repeated windows from sorted suffixes and their LCP array.

    The window that starts ``offset`` bytes before an anchor repeats if another suffix matches that
    many bytes backwards and the remaining bytes forwards. Each match corresponds to an interval in
    a sorted order, so it suffices to check whether two suffixes share both intervals.
    """
    lead_lengths = locations["before"].map(len).to_numpy()
    candidates = np.flatnonzero(_max_neighbour_lcp(lcps) + lead_lengths >= width)
    if len(candidates) < 2:
        return SPAN_SCHEMA.empty_table()
    forward_lcps = np.append(
        0, np.minimum.reduceat(lcps[: candidates[-1] + 1], candidates[:-1] + 1)
    )
    locations, lead_lengths = locations.iloc[candidates], lead_lengths[candidates]
    reversed_leads = [before[::-1] for before in locations["before"]]
    order = sorted_order(reversed_leads)
    backward_lcps = common_prefix_lengths([reversed_leads[index] for index in order])
    rank = np.argsort(order)

    min_offset = width - _max_neighbour_lcp(forward_lcps)
    max_offset = _max_neighbour_lcp(backward_lcps)[rank]
    nearest = np.full(len(locations), width)
    farthest = np.full(len(locations), -1)
    for offset in range(max_offset.max() + 1):
        eligible = np.flatnonzero((min_offset <= offset) & (offset <= max_offset))
        forward_ids = np.cumsum(forward_lcps < width - offset)
        backward_ids = np.cumsum(backward_lcps < offset)
        interval_keys = pd.Index(
            forward_ids[eligible] * (len(locations) + 1) + backward_ids[rank[eligible]]
        )
        matches = eligible[interval_keys.duplicated(keep=False)]
        nearest[matches], farthest[matches] = (
            np.minimum(nearest[matches], offset),
            offset,
        )
    anchor = locations["start"].to_numpy() + lead_lengths
    has_match = farthest >= 0
    return _coalesce_spans(
        locations[has_match],
        (anchor - farthest)[has_match],
        (anchor - nearest + width)[has_match],
    )


@dataclass(frozen=True)
class MergeNetwork:
    """A network of ``fan ** steps`` nodes that routes each suffix to node ``gram % nodes``.

    Each step resolves one more base-``fan`` digit of the destination. A node therefore exchanges
    runs with ``fan`` nodes at a time, which keeps runs long regardless of corpus size.
    """

    rule: AnchorRule
    fan: int
    steps: int

    @classmethod
    def with_nodes(
        cls, rule: AnchorRule, min_nodes: int, max_fan: int
    ) -> "MergeNetwork":
        """Build a network with at least ``min_nodes`` nodes and as few steps as possible."""
        steps = max(1, math.ceil(math.log(min_nodes, max_fan)))
        return cls(rule, math.ceil(min_nodes ** (1 / steps)), steps)

    @property
    def nodes(self) -> int:
        """The number of nodes."""
        return self.fan**self.steps

    def form_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sort the suffixes of a partition's texts and emit the messages for the first step."""
        for suffixes in anchored_suffixes(batches, self.rule):
            source_node = (
                int(
                    np.bitwise_xor.reduce(
                        suffixes[_LOCATION_COLUMNS].iloc[0].to_numpy()
                    )
                )
                % self.nodes
            )
            yield from self._send(suffixes, source_node, 1, []).to_batches()

    def relay(self, step: int, messages: pa.Table) -> pa.Table:
        """Merge one node's runs and route the suffixes to their destinations for ``step``."""
        node = messages["node"][0].as_py()
        known_spans = _deserialize_tables(messages, is_run=False)
        if len(known_spans) == len(messages):
            return messages
        locations, merged = _merge_runs(_deserialize_tables(messages, is_run=True))
        contexts = np.array(
            list(map(bytes.__add__, locations["before"], merged.decode())), object
        )
        suffixes = locations.assign(lead=locations["before"].map(len), context=contexts)
        return self._send(suffixes, node, step, known_spans)

    def read_repeats(self, messages: pa.Table) -> pa.Table:
        """Merge one node's runs into its suffix array partition and return the repeated spans."""
        spans = _deserialize_tables(messages, is_run=False)
        if len(spans) < len(messages):
            locations, merged = _merge_runs(_deserialize_tables(messages, is_run=True))
            spans.append(
                _repeated_spans(locations, np.array(merged.shared), self.rule.width)
            )
        return pa.concat_tables(spans)

    def _send(
        self, suffixes: pd.DataFrame, node: int, step: int, known_spans: list[pa.Table]
    ) -> pa.Table:
        """Build the outgoing messages, with one run per destination node.

        Duplicate contexts repeat in full, so they are recorded as spans and only one is forwarded.
        """
        context_ids, _ = pd.factorize(suffixes["context"])
        distinct = np.unique_all(context_ids)
        duplicates = suffixes[distinct.counts[context_ids] > 1]
        ends = duplicates["start"] + np.fromiter(
            map(len, duplicates["context"]), np.int64
        )
        spans = pa.concat_tables(
            [*known_spans, _coalesce_spans(duplicates, duplicates["start"], ends)]
        )
        messages = [(node, False, _serialize_table(spans))] if len(spans) else []

        suffixes, modulus = suffixes.iloc[distinct.indices], self.fan**step
        contexts = suffixes["context"].to_numpy()
        lead_lengths = suffixes["lead"].to_numpy()
        strings = [
            context[lead:] for context, lead in zip(contexts, lead_lengths.tolist())
        ]
        destinations = node - node % modulus + suffixes["gram"].to_numpy() % modulus
        order = sorted_order(strings)
        order = order[np.argsort(destinations[order], kind="stable")]
        locations = {name: suffixes[name].to_numpy() for name in _LOCATION_COLUMNS}
        for start, stop in pairwise([*run_starts(destinations[order]), len(order)]):
            indices = order[start:stop]
            run = [strings[index] for index in indices.tolist()]
            lcps = common_prefix_lengths(run)
            columns = {name: column[indices] for name, column in locations.items()} | {
                "before": [
                    context[:lead]
                    for context, lead in zip(
                        contexts[indices], lead_lengths[indices].tolist()
                    )
                ],
                "shared": lcps.astype(np.int32),
                "tail": [string[lcp:] for string, lcp in zip(run, lcps.tolist())],
            }
            messages.append(
                (
                    int(destinations[indices[0]]),
                    True,
                    _serialize_table(pa.table(columns)),
                )
            )
        return pa.table(list(map(list, zip(*messages))), schema=MESSAGE_SCHEMA)

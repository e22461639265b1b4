"""Pack tokenized documents into training sequences with the Harmonic algorithm.

See Lee and Lee, "A Simple On-Line Bin-Packing Algorithm" (1985). A piece longer than 1/(k + 1) of a
sequence and no longer than 1/k belongs to class k, and every sequence of that class takes exactly k
pieces. A worker thus needs one open sequence per class and no coordination with other workers, so
tokens are packed on the worker that produced them, without a shuffle.

On its own, this wastes about a fifth of the capacity. A document that would leave much of its 1/k
slot empty is therefore split, so that its first piece fills the next smaller slot exactly.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    crc32,
    inline,
    monotonically_increasing_id,
    substring,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from moodwire.llm.arrays import slice_text_batches
from moodwire.llm.corpus import (
    valid_utf8_text,
    doc_id,
    map_texts,
    read_documents,
    broadcast_with_code,
    with_unique_columns,
)
from moodwire.llm.tokens import TextEncoder, WordEncoder
from moodwire.settings import MIB

ID_BYTES = 4

_PIECE_FIELDS = ("doc_id", "row_no", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "length_class": pa.int32(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
    }
)


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    row_no: int
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def piece_lengths(n_tokens: int, capacity: int, max_waste: int) -> Iterator[int]:
    """Yield a document's piece lengths, each within ``max_waste`` of its class's slot size."""
    while n_tokens:
        length_class = capacity // n_tokens
        fits = length_class and capacity // length_class - n_tokens <= max_waste
        length = n_tokens if fits else capacity // (length_class + 1)
        yield length
        n_tokens -= length


class HarmonicPacker:
    """Per-worker bin packer that keeps at most one open sequence per length class."""

    def __init__(self, capacity: int, max_waste: int, pad_id: int):
        self._capacity = capacity
        self._max_waste = max_waste
        self._padding = pad_id.to_bytes(ID_BYTES, "little")
        self._open: defaultdict[int, list[Piece]] = defaultdict(list)

    def add(self, document_id: int | None, row_no: int, ids: bytes) -> Iterator[dict]:
        """Add one document and yield any sequences it completes."""
        n_tokens, start = len(ids) // ID_BYTES, 0
        for length in piece_lengths(n_tokens, self._capacity, self._max_waste):
            piece_ids = ids[start * ID_BYTES : (start + length) * ID_BYTES]
            length_class = self._capacity // length
            self._open[length_class].append(
                Piece(document_id, row_no, start, length, n_tokens, piece_ids)
            )
            if len(self._open[length_class]) == length_class:
                yield self._sequence(self._open.pop(length_class), length_class)
            start += length

    def finish(self) -> Iterator[dict]:
        """Repack the pieces of incomplete sequences using first-fit decreasing."""
        remaining = [piece for pieces in self._open.values() for piece in pieces]
        remaining.sort(key=lambda piece: -piece.length)
        while remaining:
            free_capacity = self._capacity
            packed = []
            deferred = []
            for piece in remaining:
                if piece.length <= free_capacity:
                    packed.append(piece)
                    free_capacity -= piece.length
                else:
                    deferred.append(piece)
            yield self._sequence(packed, None)
            remaining = deferred

    def _sequence(self, pieces: list[Piece], length_class: int | None) -> dict:
        metadata, size = [], 0
        for piece in pieces:
            metadata.append((*piece[:-1], size))
            size += piece.length
        pad_length = 0 if size.bit_count() == 1 else self._capacity - size
        ids = b"".join(piece.ids for piece in pieces) + self._padding * pad_length
        return {
            "length_class": length_class,
            "n_tokens": size,
            "ids": ids,
            "pieces": metadata,
        }


@with_unique_columns
def pack_sequences(
    documents: DataFrame,
    encoder: TextEncoder,
    capacity: int = 2048,
    end_id: int = 1,
    pad_id: int = 0,
    max_waste: int = 32,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence.

    The columns are ``sequence_id``, ``length_class``, ``n_tokens``, ``ids`` and ``pieces``.
    ``ids`` holds little-endian unsigned 32-bit token ids, padded to ``capacity`` unless their count
    is a power of two. Each entry of ``pieces`` maps a span of a document to its ``offset`` in the
    sequence. The class is null for the few sequences that a worker builds from its leftover pieces.

    ``end_id`` is appended to every document, so null or empty text yields only that id. Long text
    spans as many sequences as needed. Rows with null or duplicate ids are packed normally and
    distinguished by ``row_no``. Other columns are ignored. Empty input produces empty output.

    Pieces are grouped according to the input's partitioning and order, which preserves any upstream
    shuffle. A retried task rebuilds all of its sequences.
    """
    if capacity < 1 or max_waste < 0:
        raise ValueError("capacity must be positive and max_waste must not be negative")
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_encoder = broadcast_with_code(documents.sparkSession, encoder)
    end_bytes = end_id.to_bytes(ID_BYTES, "little")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = HarmonicPacker(capacity, max_waste, pad_id)
        for chunk in slice_text_batches(batches, 8 * MIB):
            encoded = broadcast_encoder.value.encode(chunk["text"])
            serialized = (
                np.asarray(ids, "<u4").tobytes() + end_bytes for ids in encoded
            )
            for batch in slice_text_batches([chunk], MIB):
                rows = zip(
                    batch["doc_id"].to_pylist(), batch["row_no"].to_pylist(), serialized
                )
                completed = [sequence for row in rows for sequence in packer.add(*row)]
                yield pa.RecordBatch.from_pylist(completed, _SEQUENCE_SCHEMA)
            pa.default_memory_pool().release_unused()
        yield pa.RecordBatch.from_pylist(list(packer.finish()), _SEQUENCE_SCHEMA)

    row_id = monotonically_increasing_id()
    texts = documents.select(doc_id(), row_id.alias("row_no"), valid_utf8_text())
    packed = map_texts(texts, pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))
    return packed.select(row_id.alias("sequence_id"), "*")


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its slice of ``ids`` and their CRC-32."""

    def with_ids(piece: Column) -> Column:
        piece_ids = substring(
            "ids", piece["offset"] * ID_BYTES + 1, piece["length"] * ID_BYTES
        )
        return piece.withField("ids", piece_ids)

    pieces = sequences.withColumn("pieces", transform("pieces", with_ids))
    return pieces.select("sequence_id", "length_class", inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "row_no",
        "length_class",
        "ids",
    )


def word_encoder(tokenizer_dir: str | None = None) -> TextEncoder:
    """Load the tokenizer used to pack the corpus: lowercase BPE with end-of-word markers."""
    return WordEncoder.from_file("word_bpe_49k.json", tokenizer_dir)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into sequences of 2,048 tokens and return the location of every piece."""
    sequences = pack_sequences(
        read_documents(spark, data_dir), word_encoder(tokenizer_dir)
    )
    return list_pieces(sequences).drop("ids")

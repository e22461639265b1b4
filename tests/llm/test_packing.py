"""Tests that harmonic bin packing preserves token ids and fills the sequences of each length class."""

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from moodwire.llm.packing import (
    list_pieces,
    pack_sequences,
    packed_pieces,
    piece_lengths,
    word_encoder,
)
from moodwire.llm.tokens import TextEncoder, WordEncoder
from tests.llm.support import make_corpus_df, make_documents, generate_text
from tests.support.compare import collect_rows

EDGE_CASE_FRAGMENTS = [
    *"aZé1.'s-İΣ中🙂",
    " ",
    " ",
    "\n",
    "\x0b",
    "\x1f",
    "\x85",
    "\xa0",
    "́",
    "<|endoftext|>",
]
LATIN1_TEXT = st.text(st.characters(max_codepoint=255))


def ids_of(rows, encoder):
    texts = [row["text"] or "" for row in rows]
    encodings = Tokenizer.from_str(encoder.definition).encode_batch(
        texts, add_special_tokens=False
    )
    return [
        (row["doc_id"], (*encoding.ids, 1)) for row, encoding in zip(rows, encodings)
    ]


def unpack_sequences(sequences, capacity):
    """Validate the sequences and yield each document's id and reassembled token ids."""
    pieces_by_doc = defaultdict(list)
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    for sequence in sequences:
        token_ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        size = 0
        for piece in sequence["pieces"]:
            assert piece["offset"] == size and piece["length"] > 0
            assert sequence["length_class"] in (None, capacity // piece["length"])
            size += piece["length"]
            doc_key = piece["doc_id"], piece["row_no"], piece["doc_tokens"]
            pieces_by_doc[doc_key].append(
                (piece["start"], token_ids[piece["offset"] : size])
            )
        assert sequence["length_class"] in (None, len(sequence["pieces"]))
        assert sequence["n_tokens"] == size and not any(token_ids[size:])
        assert len(token_ids) == (size if size.bit_count() == 1 else capacity)
    for (doc_id, _, num_tokens), pieces in pieces_by_doc.items():
        doc_token_ids = []
        for start, token_ids in sorted(pieces):
            assert start == len(doc_token_ids)
            doc_token_ids += token_ids
        assert len(doc_token_ids) == num_tokens
        yield doc_id, tuple(doc_token_ids)


def test_documents_round_trip_through_packing(sample):
    sequences = collect_rows(pack_sequences(sample.documents, word_encoder()))
    assert Counter(unpack_sequences(sequences, 2048)) == Counter(
        ids_of(sample.rows, word_encoder())
    )


def test_packs_with_whitespace_preserving_tokenizer_and_custom_capacity(spark):
    rng = Random(0)
    encoder = TextEncoder.from_file("byte_bpe_50k.json")
    rows = make_documents(
        generate_text(rng, rng.randrange(60)) + "\n\n" for _ in range(300)
    )
    sequences = collect_rows(
        pack_sequences(make_corpus_df(spark, rows), encoder, capacity=100, max_waste=3)
    )
    assert Counter(unpack_sequences(sequences, 100)) == Counter(ids_of(rows, encoder))


def test_piece_checksums_match_token_ids_and_padding_is_low(spark, given):
    token_ids_by_doc = dict(ids_of(given.rows("documents"), word_encoder()))
    pieces = collect_rows(packed_pieces(spark, given.path))
    for piece in pieces:
        token_ids = token_ids_by_doc[piece["doc_id"]][
            piece["start"] : piece["start"] + piece["length"]
        ]
        assert piece["ids_crc32"] == zlib.crc32(np.array(token_ids, "<u4"))
    assert sum(piece["length"] for piece in pieces) == sum(
        map(len, token_ids_by_doc.values())
    )
    assert sum(map(len, token_ids_by_doc.values())) > 0.97 * 2048 * len(
        {piece["sequence_id"] for piece in pieces}
    )


def test_null_text_encodes_to_eos_token_only(spark):
    piece = list_pieces(
        pack_sequences(make_corpus_df(spark, [{"doc_id": 7}]), word_encoder())
    ).first()
    assert piece[:5] == (7, 0, 1, zlib.crc32(b"\x01\0\0\0"), 1)


@pytest.mark.parametrize("max_waste", [0, 32, 2048])
def test_piece_lengths_respect_max_waste(max_waste):
    for num_tokens in range(1, 5000):
        lengths = list(piece_lengths(num_tokens, 2048, max_waste))
        assert sum(lengths) == num_tokens
        assert sum(2048 // (2048 // length) - length for length in lengths) <= max_waste


@pytest.fixture(scope="module")
def encoders():
    definition = word_encoder().definition
    return TextEncoder(definition), WordEncoder(definition, remembered_words=20)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@for_all(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
        | st.text()
        | LATIN1_TEXT,
        min_size=1,
    )
)
def test_encoding_by_word_equals_encoding_whole_texts(encoders, texts):
    by_text, by_word = (
        encoder.encode(pa.array(["skipped", *texts])[1:]) for encoder in encoders
    )
    assert [ids.tolist() for ids in by_word] == [ids.tolist() for ids in by_text]

import os
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortflow.llm import queries
from cohortflow.llm.batches import ChunkEncoder
from cohortflow.llm.packing import (
    Piece,
    assemble_sequences,
    best_fill_level,
    pack_documents,
    pack_stream,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    read_table_rows,
    texts,
    with_conflicting_columns,
)
from tests.support import get_formatted_plan


@cache
def tokenizer(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def ids_of(text, *name):
    return tokenizer(*name).encode(text or "", add_special_tokens=False).ids


def check_sequence_lengths(pieces, max_length):
    """Assert that each sequence fits max_length with no gaps or overlaps, and return the lengths."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= max_length
    return lengths


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_packing_round_trips_tokens_on_edge_cases(spark, name):
    docs = with_conflicting_columns(
        create_docs_df(spark, EDGE_CASE_ROWS), "first_id", "ids", "offset"
    )
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    pieces = pack_documents(docs, path, window=64).collect()
    check_sequence_lengths(pieces, 64)
    reconstructed = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = reconstructed[piece.doc_id, piece.doc_tokens, piece.row_id]
        assert piece.start == len(token_ids)
        token_ids += np.frombuffer(piece.ids, "<u4").tolist()
    expected = [(doc_id, *ids_of(text, name), 0) for doc_id, text, *_ in EDGE_CASE_ROWS]
    assert Counter((key[0], *ids) for key, ids in reconstructed.items()) == Counter(
        expected
    )
    assert all(key[1] == len(ids) for key, ids in reconstructed.items())


def test_query_packs_every_token_once_with_low_padding(spark, sample_dir):
    packed_df = queries.packed_sequences(spark, sample_dir)
    assert "Exchange" not in get_formatted_plan(packed_df)
    pieces = packed_df.collect()
    tokens_by_doc = {
        doc_id: [*ids_of(text), 0] for doc_id, text, *_ in read_table_rows(sample_dir)
    }
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = np.array(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.start, piece.ids_crc32) == (
            packed_counts[piece.doc_id],
            zlib.crc32(token_ids),
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    lengths = check_sequence_lengths(pieces, 1024)
    assert lengths.total() > 0.995 * 1024 * len(lengths)


EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000'sàé1.😀",
    "  ",
    "<|endoftext|>",
]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        max_size=5,
    )
)
def test_chunked_encoding_matches_full_text_encoding(contents):
    encode = ChunkEncoder(lambda chunks: list(map(ids_of, chunks)))
    for _ in range(2):
        ids, offsets = encode(pa.array(["skipped ", *contents])[1:])
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == list(map(ids_of, contents))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3), min_size=9, max_size=9), st.integers(1, 10))
def test_best_fill_level_minimises_sum_of_squares(open_windows, size):
    counts = np.array([0, *open_windows, 0])

    def compute_placement_cost(level):
        updated_counts = counts.copy()
        updated_counts[level] -= 1
        updated_counts[level + size] += 1
        return (updated_counts[1:-1] ** 2).sum(), -level

    candidate_levels = [
        level for level in range(11 - size) if level == 0 or counts[level]
    ]
    assert best_fill_level(counts, size) == min(
        candidate_levels, key=compute_placement_cost
    )


@pytest.mark.parametrize(("max_padding", "windows"), [(100, 600), (0, 360)])
def test_documents_are_split_only_to_avoid_padding(max_padding, windows):
    documents = (Piece(i, 0, np.arange(60)) for i in range(600))
    packed = list(
        pack_stream(documents, window=100, max_padding=max_padding, max_open=50)
    )
    assert len(packed) == windows
    assert sum(len(piece.ids) for pieces in packed for piece in pieces) == 600 * 60


def test_packing_is_independent_of_row_order_within_partition(spark):
    forward_pieces, reversed_pieces = (
        pack_documents(create_docs_df(spark, rows).coalesce(1), window=256).collect()
        for rows in (EDGE_CASE_ROWS, EDGE_CASE_ROWS[::-1])
    )
    assert forward_pieces == reversed_pieces


def test_sequences_are_assembled_and_padded(spark):
    pieces_df = pack_documents(texts(spark, "a b", "a b").coalesce(1), window=8)
    [sequence] = assemble_sequences(pieces_df, window=8, pad_id=7).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [*ids_of("a b"), 0] * 2 + [
        7,
        7,
    ]
    assert sequence.lengths == [3, 3]


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(create_docs_df(spark, [])).isEmpty()

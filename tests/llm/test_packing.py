from __future__ import annotations

from collections import Counter
from itertools import accumulate, combinations, groupby, pairwise
from zlib import crc32

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from bidyard.llm import packing, queries
from bidyard.llm.packing import (
    PackingConfig,
    find_optimal_cuts,
    pack_documents,
    assemble_sequences,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    read_documents,
    make_documents_df,
    generate_text,
)
from tests.support.tables import assert_same_rows


def collect_sorted(pieces_df) -> list:
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


def assert_contiguous(pieces: list, max_length: int) -> None:
    for _, sequence_pieces in groupby(pieces, lambda piece: piece.sequence_id):
        offsets, lengths = zip(
            *((piece.offset, piece.length) for piece in sequence_pieces)
        )
        assert (
            [*offsets, sum(lengths)] == [0, *accumulate(lengths)]
            and sum(lengths) <= max_length
            and min(lengths) > 0
        )


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 25)), min_size=1, max_size=9)
)
def test_optimal_cuts_match_brute_force_minimum_cost(segments):
    positions = [0, *accumulate(length for length, _ in segments)]
    penalties = [0, *(penalty for _, penalty in segments)]

    def compute_cost(cuts: list[int]) -> float:
        spans = list(pairwise(cuts))
        if any(end - start > 10 for start, end in spans):
            return np.inf
        return sum(
            10 - (end - start) + penalties[positions.index(end)] for start, end in spans
        )

    candidates = [
        [0, *inner_cuts, positions[-1]]
        for size in range(len(segments))
        for inner_cuts in combinations(positions[1:-1], size)
    ]
    optimal_cuts = find_optimal_cuts(positions, penalties, 10)
    assert optimal_cuts in candidates and compute_cost(optimal_cuts) == min(
        map(compute_cost, candidates)
    )


def test_sample_is_densely_packed_and_split_at_sentence_boundaries(
    spark, sample, encoding, plain_ids
):
    ids_by_doc = {
        doc_id: np.array(plain_ids(text), "<u4")
        for doc_id, text in read_documents(sample)
    }
    pieces = collect_sorted(queries.packed_pieces(spark, sample))
    assert_contiguous(pieces, 2048)
    packed_counts = Counter()
    sentence_end_ids = encoding.ids_matching(packing.SENTENCE_END)
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
        boundaries = np.array(
            [
                0,
                *np.flatnonzero(np.isin(token_ids, sentence_end_ids)) + 1,
                len(token_ids),
            ]
        )
        assert (
            piece.start in boundaries
            or np.diff(boundaries)[np.searchsorted(boundaries, piece.start) - 1] > 2048
        )
    assert list(packed_counts.items()) == [
        (doc_id, len(ids_by_doc[doc_id])) for doc_id in sorted(ids_by_doc)
    ]
    assert packed_counts.total() > 0.97 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )


def test_edge_case_rows_preserve_all_tokens_across_shards_and_runs(
    spark, encoding, plain_ids, scattered, monkeypatch
):
    monkeypatch.setattr(packing, "RUN_TOKENS", 500)
    rows = EDGE_CASE_DOCUMENTS + [
        (doc_id, generate_text(doc_id, 40)) for doc_id in range(40)
    ]
    packed_df = pack_documents(
        make_documents_df(spark, rows),
        encoding,
        PackingConfig(length=200),
        shard_bytes=3000,
    )
    pieces, documents = collect_sorted(packed_df), []
    assert_contiguous(pieces, 200)
    for piece in pieces:
        if piece.start == 0:
            documents.append((piece.doc_id, b""))
        documents[-1] = piece.doc_id, documents[-1][1] + piece.ids
    assert Counter(documents) == Counter(
        (doc_id, np.array(plain_ids(text), "<u4").tobytes()) for doc_id, text in rows
    )
    repacked_df = pack_documents(
        make_documents_df(spark, rows[::-1]).coalesce(1),
        encoding,
        PackingConfig(length=200),
        shard_bytes=3000,
    )
    assert_same_rows(repacked_df, map(tuple, pieces))


def test_splits_document_only_when_savings_exceed_penalty(spark, encoding):
    documents_df = make_documents_df(
        spark, [(doc_id, "a b . c d") for doc_id in range(3)]
    )

    def get_piece_lengths(penalty: int) -> list[int]:
        pieces_df = pack_documents(
            documents_df, encoding, PackingConfig(length=9, between_sentences=penalty)
        )
        return [piece.length for piece in collect_sorted(pieces_df)]

    assert get_piece_lengths(8) == [6, 3, 3, 6]
    assert get_piece_lengths(10) == [6, 6, 6]


def test_sequences_are_padded_unless_length_is_power_of_two(spark, encoding, plain_ids):
    texts = ["a b", "c", "d e f", "g h i j k"]
    pieces_df = pack_documents(
        make_documents_df(spark, enumerate(texts)), encoding, PackingConfig(length=6)
    )
    actual = [
        np.frombuffer(row.ids, "<u4").tolist()
        for row in sorted(assemble_sequences(pieces_df, 6, pad_id=7).collect())
    ]
    assert actual == [
        [*plain_ids("a b"), *plain_ids("c"), 7],
        plain_ids("d e f"),
        plain_ids("g h i j k"),
    ]


def test_empty_input_returns_no_rows(spark, encoding):
    assert (
        assemble_sequences(
            pack_documents(make_documents_df(spark, []), encoding)
        ).collect()
        == []
    )

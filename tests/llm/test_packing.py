from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.packing import (
    BestFitPacker,
    PackingConfig,
    Piece,
    pack_documents,
    build_sequences,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, unpack_token_ids

EOS_TOKEN_ID = 1


def make_piece(doc_id: int, length: int) -> Piece:
    return Piece(doc_id, 0, length, bytes(4 * length))


def get_window_contents(windows) -> list[list[tuple]]:
    return [
        [(piece.doc_id, piece.length) for piece in window.pieces] for window in windows
    ]


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = BestFitPacker(
        PackingConfig(sequence_tokens=10, max_padding=2, open_windows=2)
    )
    closed_windows = [
        get_window_contents(packer.place(make_piece(*args)))
        for args in enumerate([5, 7, 2, 6, 4, 9])
    ]
    assert closed_windows == [[], [], [], [[(1, 7), (2, 2)]], [[(3, 6), (4, 4)]], []]


def test_packer_breaks_ties_by_oldest_window():
    packer = BestFitPacker(PackingConfig(sequence_tokens=10))
    closed_windows = [
        get_window_contents(packer.place(make_piece(*args)))
        for args in enumerate([7, 7, 3])
    ]
    assert closed_windows[-1] == [[(0, 7), (2, 3)]]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 70)), st.integers(0, 5), st.integers(1, 4))
def test_buffered_tokens_and_padding_are_bounded(
    lengths, max_padding, max_open_windows
):
    packer, closed_windows = (
        BestFitPacker(PackingConfig(20, max_padding, max_open_windows)),
        [],
    )
    for doc_id, length in enumerate(lengths):
        closed_windows += get_window_contents(packer.place(make_piece(doc_id, length)))
        assert (
            sum(lengths[: doc_id + 1])
            - sum(n for window in closed_windows for _, n in window)
            < 20 * max_open_windows
        )
    closed_windows += get_window_contents(packer.drain())

    assert all(
        20 - max_padding <= sum(n for _, n in window) <= 20
        for window in closed_windows[:-1]
    )
    token_counts = Counter(
        doc_id for window in closed_windows for doc_id, n in window for _ in range(n)
    )
    assert token_counts == dict(enumerate(lengths))


@pytest.mark.parametrize(
    "packing", [PackingConfig(), PackingConfig(300, 4, 3, merge_partitions=2)]
)
def test_packs_each_token_once_into_nearly_full_sequences(
    spark, sample_texts, library_ids, packing
):
    texts = EDGE_CASE_TEXTS + sample_texts
    pieces_df = pack_documents(
        documents(spark, texts).repartition(6, "doc_id"), EOS_TOKEN_ID, packing=packing
    )

    tokens_by_doc = defaultdict(list)
    pieces_by_sequence = defaultdict(list)
    for row in sorted(pieces_df.collect(), key=lambda row: row.start):
        assert (
            row.start == len(tokens_by_doc[row.doc_id])
            and row.length == len(unpack_token_ids(row.ids)) > 0
        )
        assert row.doc_tokens == len(library_ids(texts[row.doc_id])) + 1
        tokens_by_doc[row.doc_id] += unpack_token_ids(row.ids)
        pieces_by_sequence[row.sequence_id].append(
            (row.offset, unpack_token_ids(row.ids))
        )
    assert tokens_by_doc == {
        doc_id: [*library_ids(text), EOS_TOKEN_ID] for doc_id, text in enumerate(texts)
    }

    sequences = build_sequences(pieces_df, 50256, packing).collect()
    for row in sequences:
        offsets, pieces = zip(*sorted(pieces_by_sequence[row.sequence_id]))
        assert [*offsets, row.n_tokens] == [*accumulate(map(len, pieces), initial=0)]
        padding = [50256] * (packing.sequence_tokens - row.n_tokens)
        assert (
            unpack_token_ids(row.ids)
            == [token for piece in pieces for token in piece] + padding
        )
    n_underfilled = sum(
        row.n_tokens < packing.sequence_tokens - packing.max_padding
        for row in sequences
    )
    assert n_underfilled <= -(-6 // packing.merge_partitions)


def test_packs_null_doc_ids_and_duplicate_rows(spark):
    pieces = pack_documents(
        documents(spark, [(None, None), (4, "a"), (4, "a")]), EOS_TOKEN_ID
    ).collect()
    assert Counter((row.doc_id, row.length) for row in pieces) == {
        (None, 1): 1,
        (4, 2): 2,
    }
    assert len({row.sequence_id for row in pieces}) == 1

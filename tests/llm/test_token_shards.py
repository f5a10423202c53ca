from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm.token_shards import TokenShards, write_token_shards
from tallyhouse.llm.wavelet import WaveletMatrix
from tests.llm.support import EDGE_CASE_TEXTS, documents, unpack_token_ids
from tests.support import collect_sorted_tuples

EOS_TOKEN_ID = 2


@pytest.mark.parametrize(
    ("length", "width"), [(0, 4), (1, 1), (512, 3), (1025, 16), (3000, 17)]
)
def test_wavelet_matrix_queries_match_source_array(length, width):
    rng = np.random.default_rng(length)
    alphabet = [0, 2**width - 1, *rng.integers(2**width, size=9).tolist()]
    ids = rng.choice(alphabet, length)
    original_matrix = WaveletMatrix.of(ids, width)
    matrix = WaveletMatrix([plane.packed for plane in original_matrix.planes], length)

    assert (
        matrix.decode().tolist()
        == matrix.access(range(length)).tolist()
        == ids.tolist()
    )
    for token in (*alphabet, 2**width, -1):
        start, end = length // 3, length - length // 5
        assert matrix.count(token, start, end) == np.sum(ids[start:end] == token)
        positions = matrix.select(token, range(matrix.count(token)))
        assert positions.tolist() == np.flatnonzero(ids == token).tolist()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory, sample_texts, library_ids):
    """Write a sharded corpus and return its path and (doc_id, token IDs) pairs in storage order."""
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS + sample_texts[:40], -5),
        *[(10**12, "twice")] * 2,
    ]
    path = tmp_path_factory.mktemp("corpus") / "tokens"
    write_token_shards(
        documents(spark, rows[::-1]), str(path), EOS_TOKEN_ID, shard_tokens=1500
    )
    return path, [(doc_id, [*library_ids(text), EOS_TOKEN_ID]) for doc_id, text in rows]


def test_documents_round_trip_in_order_with_one_compressed_file_per_shard(
    spark, corpus
):
    path, expected = corpus
    rows = TokenShards(spark, str(path)).documents().orderBy("start").collect()
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in rows] == expected
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows[:-1]]),
    ]

    shard_metadata = [
        pq.read_metadata(file) for file in (path / "shards").glob("*.parquet")
    ]
    assert len(shard_metadata) > 8 and {
        metadata.num_rows for metadata in shard_metadata
    } == {1}
    assert shard_metadata[0].row_group(0).column(5).compression == "ZSTD"


def test_token_access_counts_and_occurrences_across_shards(spark, corpus):
    path, expected = corpus
    shards = TokenShards(spark, str(path))
    token_rows = [
        (token, doc_id, offset)
        for doc_id, ids in expected
        for offset, token in enumerate(ids)
    ]
    counts = Counter(token for token, _, _ in token_rows)

    assert collect_sorted_tuples(shards.tokens(1, 9000)) == [
        (i, *token_rows[i][:2]) for i in range(1, 9000)
    ]
    assert collect_sorted_tuples(shards.counts([13, EOS_TOKEN_ID, 50255])) == [
        (t, counts[t]) for t in (EOS_TOKEN_ID, 13, 50255)
    ]
    assert collect_sorted_tuples(shards.occurrences(13)) == [
        (position, *doc_location)
        for position, (token, *doc_location) in enumerate(token_rows)
        if token == 13
    ]

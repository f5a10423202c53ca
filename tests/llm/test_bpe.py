import os
import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import batches, tokens
from tallyhouse.llm.bpe import decode_documents, encode_documents
from tallyhouse.llm.bpe_automaton import ByteLevelCodec, TokenAutomaton
from tallyhouse.llm.tokens import DocumentEncoder, load_tokenizer
from tests.llm.support import EDGE_CASE_TEXTS, documents, unpack_token_ids
from tests.support import make_df, collect_sorted_tuples

TEXT_FRAGMENTS = [
    *" \n\t\r.,'as1",
    "\u00a0",
    "\u0085",
    "\u2003",
    "\u3000",
    "\x1c",
    "é",
    "…",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def codec() -> ByteLevelCodec:
    return ByteLevelCodec()


@pytest.fixture(scope="module")
def encoder() -> DocumentEncoder:
    return DocumentEncoder(None, end_id=7)


def encode_texts(encoder: DocumentEncoder, texts: list[str]) -> list[list[int]]:
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    return [
        ids.tolist() for _, ids in encoder.documents(batches.slice_batch(batch, 20_000))
    ]


def apply_merges_in_order(word: str, merges: list[tuple]) -> list[str]:
    parts = list(word)
    for pair in merges:
        pos = 0
        while pos < len(parts) - 1:
            if tuple(parts[pos : pos + 2]) == pair:
                parts[pos : pos + 2] = ["".join(pair)]
            pos += 1
    return parts


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_reference_bpe(seed):
    rng = random.Random(seed)
    vocab = ["a", "b"]
    merges = []
    while len(merges) < 9:
        pair = rng.choice(vocab), rng.choice(vocab)
        if "".join(pair) not in vocab and len("".join(pair)) < 7:
            merges.append(pair)
            vocab.append("".join(pair))
    automaton = TokenAutomaton(
        {token: token_id for token_id, token in enumerate(vocab)}, merges
    )

    for token_ids in product(range(len(vocab)), repeat=3):
        word = "".join(vocab[token_id] for token_id in token_ids)
        expected = [vocab.index(part) for part in apply_merges_in_order(word, merges)]
        assert automaton.encode(word) == expected
        assert automaton.accepts(token_ids) == (list(token_ids) == expected)


def test_automaton_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="older ones"):
        TokenAutomaton({"a": 0, "aa": 1, "aaa": 2}, [("aa", "a"), ("a", "a")])


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_encoding_matches_library_and_round_trips(codec, encoder, library_ids, texts):
    expected = [library_ids(text) for text in texts]
    ids, offsets = codec.encode(pa.array(texts))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    assert codec.decode(ids, offsets) == texts
    assert encode_texts(encoder, texts) == [[*token_ids, 7] for token_ids in expected]


def test_cache_overflow_does_not_change_token_ids(
    monkeypatch, sample_texts, library_ids
):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 20_000)
    expected = [[*library_ids(text), 0] for text in sample_texts]
    assert encode_texts(DocumentEncoder(None, end_id=0), sample_texts) == expected


def test_non_byte_level_tokenizer_is_supported_by_encoder_but_not_codec():
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    text = "Two  Words, twice."
    expected = load_tokenizer(path).encode(text, add_special_tokens=False).ids
    assert encode_texts(DocumentEncoder(path, end_id=3), [text, ""]) == [
        [*expected, 3],
        [3],
    ]
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelCodec(path)


def test_documents_round_trip_losslessly(spark, sample_texts, library_ids):
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS + sample_texts + ["=" * 200_001]),
        *[(999, "x")] * 2,
    ]
    result_df = encode_documents(documents(spark, rows), with_decoded=True)
    assert [
        (row[0], row[1], unpack_token_ids(row[2]), row[3])
        for row in collect_sorted_tuples(result_df)
    ] == [
        (doc_id, len(library_ids(text)), library_ids(text), text or "")
        for doc_id, text in rows
    ]


def test_decoding_arbitrary_ids_matches_library(spark, tokenizer):
    rng = random.Random(1)
    sequences = [
        rng.choices([*range(94, 256), 50256, 60000, 995], k=n % 9) for n in range(300)
    ]
    packed = [
        b"".join(token_id.to_bytes(4, "little") for token_id in ids)
        for ids in sequences
    ]
    decoded_df = decode_documents(
        make_df(spark, "doc_id bigint, ids binary", [*enumerate([*packed, None])])
    )
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in sequences]
    assert collect_sorted_tuples(decoded_df) == [*enumerate([*expected, ""])]

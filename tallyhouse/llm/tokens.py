"""Tokenize text with a word-level cache, so each distinct word is encoded only once."""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tallyhouse.llm.batches import unflatten_bytes, flatten_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CACHE_BYTES = 48 * 2**20
_WORDS_PER_CALL = 5_000


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer file with truncation and padding disabled.

    Defaults to the byte-level tokenizer in ``$TOKENIZER_DIR``.
    """
    path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def splits_into_words(tokenizer: Tokenizer) -> bool:
    """Return whether per-word encoding matches whole-text encoding, as in plain byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or set(token.content) & set(" \n.,")
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


class WordCache:
    """Encodes texts using a memory-bounded cache of token IDs per word.

    Texts are split only where the byte-level pre-tokenizer also splits, so the IDs match exactly.
    """

    def __init__(self, encode_words: Callable[[list[str]], pa.ListArray]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_starts = flatten_bytes(texts)
        word_starts = _find_word_starts(data, text_starts)
        words = pc.dictionary_encode(unflatten_bytes(data, word_starts))
        ids = self._look_up(words.dictionary).take(words.indices)
        offsets = ids.offsets.take(np.searchsorted(word_starts, text_starts))
        return pa.ListArray.from_arrays(offsets, ids.values)

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            # Evict the newer half, since the words seen first tend to be the most frequent.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]

        # Hashing the batch's words and probing with the cached ones keeps the hash table small.
        batch_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = distinct_words.take(misses)
        chunks = (
            new_words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(new_words), _WORDS_PER_CALL)
        )
        encoded = [
            self._encode_words(words.cast(pa.string()).to_pylist()) for words in chunks
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(cache_indices)


class DocumentEncoder:
    """Encodes each text to the same IDs as ``tokenizers``, then appends an end-of-document token.

    Broadcast the encoder to reuse its cache across tasks. Its initial size is that of its
    vocabulary.
    """

    def __init__(self, tokenizer_path: str | None, end_id: int):
        self._tokenizer = load_tokenizer(tokenizer_path)
        self._end_id = end_id
        self._cache = (
            WordCache(self._encode_words)
            if splits_into_words(self._tokenizer)
            else None
        )
        self.max_id = max(end_id, *self._tokenizer.get_vocab().values())

    def documents(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the ``doc_id`` and token IDs (little-endian uint32) of each ``text`` in order."""
        for batch in batches:
            texts = batch["text"]
            id_lists = (
                self._cache.encode(texts) if self._cache else self._encode_whole(texts)
            )
            end_offsets = id_lists.offsets.to_numpy()[1:]
            ids = np.insert(
                id_lists.values.to_numpy().astype("<u4"), end_offsets, self._end_id
            )
            end_offsets = end_offsets + np.arange(1, len(end_offsets) + 1)
            yield from zip(batch["doc_id"].to_pylist(), np.split(ids, end_offsets[:-1]))

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.int32()))

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode(t, add_special_tokens=False)
            for t in texts.to_pylist()
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


def serialize_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialize token ID sequences as little-endian uint32 for storage in a binary column."""
    return unflatten_bytes(ids.astype("<u4", copy=False).view(np.uint8), 4 * offsets)


def _find_word_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Find safe UTF-8 split offsets: at whitespace after a word, and before ``.`` and ``,``."""
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    # Non-ASCII whitespace has a UTF-8 lead byte of C2, E1, E2 or E3.
    after_word = (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    after_letter = (prev1 >= ord("a")) & (prev1 <= ord("z"))
    is_start = np.append(
        after_word & ((data == ord(" ")) | (data == ord("\n")))
        | after_letter & ((data == ord(".")) | (data == ord(","))),
        True,
    )
    is_start[text_starts] = True
    return np.flatnonzero(is_start)

"""Byte-level BPE implemented as a deterministic finite automaton (DFA) over tokens.

Based on Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). The DFA
accepts exactly the token sequences that BPE can produce. Encoding finds the unique path whose
labels concatenate to the input word, and decoding emits the labels along a path.

Construction starts from a single state with a self-loop for every byte. Each merge of ``u`` and
``v`` adds a gadget: a transition ``uv`` parallel to every path ``u, v``, and a copy of the state
after ``u`` with no transition on ``v``. All transitions with the same label share a target state,
so each row of the transition table only stores its missing labels. A merged token has the same
source states as its left token. Ordering columns by this left-parent hierarchy lets each gadget
remove a single contiguous range from a row.
"""

import json
import re
from array import array
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import unflatten_bytes, flatten_bytes
from tallyhouse.llm.tokens import WordCache, load_tokenizer, splits_into_words

START_STATE = 0


class TokenAutomaton:
    """DFA built from merges in priority order. Each must create a new token from existing ones."""

    def __init__(self, vocabulary: Mapping[str, int], merges: Sequence[Sequence[str]]):
        self._ids = dict(vocabulary)
        merge_ids = [(self._ids[u], self._ids[v], self._ids[u + v]) for u, v in merges]
        base_tokens = [token for label, token in self._ids.items() if len(label) == 1]
        self._columns, first_columns = _assign_token_columns(base_tokens, merge_ids)

        # Target state per token, and missing columns per state (stored as range bounds).
        self._targets = dict.fromkeys(base_tokens, START_STATE)
        self._gaps = {START_STATE: array("I")}
        for merge in merge_ids:
            self._add_gadget(*merge, first_columns)
        self._gaps = {
            state: self._gaps[state] for state in (START_STATE, *self._targets.values())
        }

        self._longest: dict[str, int] = {}
        for label in self._ids:
            self._longest[label[:3]] = max(len(label), self._longest.get(label[:3], 0))

    def step(self, state: int, token: int) -> int | None:
        """Return the next state, or None if there is no transition on ``token``."""
        target = self._targets.get(token)
        if target is None or bisect_right(self._gaps[state], self._columns[token]) % 2:
            return None
        return target

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Return whether ``tokens`` is the BPE encoding of the word it decodes to."""
        state = START_STATE
        return all((state := self.step(state, token)) is not None for token in tokens)

    def encode(self, word: str) -> list[int]:
        """Encode a word as token ids.

        Tries the longest match first. Each prefix also has a unique path, so backtracking never
        reaches a position twice and the running time is linear in the word length.
        """
        path: list[tuple[int, int, int]] = []
        pos = 0
        state = START_STATE
        length = self._reach(word, 0)
        while pos < len(word):
            if length == 0:
                if not path:
                    raise ValueError(f"The vocabulary cannot spell {word!r}")
                failed_pos, (pos, state, _) = pos, path.pop()
                length = failed_pos - pos - 1
                continue
            token = self._ids.get(word[pos : pos + length])
            if token is None or (target := self.step(state, token)) is None:
                length -= 1
                continue
            path.append((pos, state, token))
            pos, state = pos + length, target
            length = self._reach(word, pos)
        return [token for _, _, token in path]

    def _reach(self, word: str, pos: int) -> int:
        return min(self._longest.get(word[pos : pos + 3], 2), len(word) - pos)

    def _add_gadget(
        self, left: int, right: int, merged: int, first_columns: dict[int, int]
    ) -> None:
        left_state = self._targets.get(left)
        if (
            left_state is not None
            and (end_state := self.step(left_state, right)) is not None
        ):
            # Exclude ``right`` and its descendants from later merges (``merged`` if left == right).
            gap = first_columns[right], self._columns[right] + 1
            new_state = len(self._gaps)
            self._gaps[new_state] = _merge_range(self._gaps[left_state], *gap)
            self._targets[merged], self._targets[left] = end_state, new_state
        first_columns[left] = self._columns[merged] + 1


class ByteLevelCodec:
    """Encodes and decodes texts using a DFA compiled from a byte-level BPE tokenizer file.

    The tokenizers library is only used to load the file and for pre-tokenization.
    """

    def __init__(self, tokenizer_path: str | None = None):
        tokenizer = load_tokenizer(tokenizer_path)
        model = json.loads(tokenizer.to_str())["model"]
        options = (
            "dropout",
            "ignore_merges",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
        if (
            model["type"] != "BPE"
            or any(map(model.get, options))
            or not splits_into_words(tokenizer)
        ):
            raise ValueError(
                "Only plain byte-level BPE can be compiled into an automaton"
            )
        self.automaton = TokenAutomaton(model["vocab"], model["merges"])
        self._splitter = tokenizer.pre_tokenizer
        self._cache = WordCache(self._encode_words)

        added = tokenizer.get_added_tokens_decoder()
        self._added = {
            added_token.content: token for token, added_token in added.items()
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        byte_map = _byte_alphabet()
        labels = {
            token: bytes(map(byte_map.get, label))
            for label, token in model["vocab"].items()
        }
        labels |= {token: content.encode() for content, token in self._added.items()}
        self._labels = pa.array(
            [labels.get(token, b"") for token in range(max(labels) + 2)]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text."""
        encoded = self._cache.encode(texts)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode ``encode`` output. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        data, byte_offsets = flatten_bytes(
            self._labels.take(np.minimum(ids, len(self._labels) - 1))
        )
        text_bytes = unflatten_bytes(data, byte_offsets[offsets])
        return [text.decode(errors="replace") for text in text_bytes.to_pylist()]

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        return pa.array([self._encode(word) for word in words], pa.list_(pa.int32()))

    def _encode(self, text: str) -> list[int]:
        tokens = []
        for part in self._added_pattern.split(text):
            if part in self._added:
                tokens.append(self._added[part])
            else:
                for word, _ in self._splitter.pre_tokenize_str(part):
                    tokens += self.automaton.encode(word)
        return tokens


def _assign_token_columns(
    base_tokens: Sequence[int], merge_ids: Sequence[tuple[int, int, int]]
) -> tuple[dict[int, int], dict[int, int]]:
    """Return each token's post-order column index and the first column of its subtree."""
    known_tokens = set(base_tokens)
    children = defaultdict(list)
    for left, right, merged in merge_ids:
        if (
            left not in known_tokens
            or right not in known_tokens
            or merged in known_tokens
        ):
            raise ValueError(
                f"The merge for token {merged} does not make a new token of older ones"
            )
        known_tokens.add(merged)
        children[left].append(merged)

    columns = {}
    first_columns = {}
    stack = list(base_tokens)
    while stack:
        token = stack[-1]
        if token in first_columns:
            columns[stack.pop()] = len(columns)
        else:
            first_columns[token] = len(columns)
            stack += reversed(children[token])
    return columns, first_columns


def _merge_range(bounds: array, low: int, high: int) -> array:
    """Merge ``[low, high)`` into the sorted bounds of half-open ranges and return a new array."""
    start = bisect_left(bounds, low)
    end = bisect_right(bounds, high)
    new_bounds = [
        bound for bound, index in ((low, start), (high, end)) if index % 2 == 0
    ]
    return bounds[:start] + array("I", new_bounds) + bounds[end:]


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes.

    Printable bytes use their own code points; the rest are numbered from U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    remapped = [byte for byte in range(0x100) if byte not in printable]
    return {
        chr(code): byte
        for code, byte in (*zip(printable, printable), *enumerate(remapped, 0x100))
    }

"""Small test corpora and pure Python reference implementations shared across operator tests."""

import random
import re
import struct
from collections.abc import Hashable, Iterable

from tests.support import make_df

# Synthetic edge cases that tend to break tokenizers and splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "two words",
    "Tab\tform\ffeed\vand\r\nreturn \x00 nul \x1c\x1f separators",
    "no\u00a0break \u00a0 em\u2003 \u3000 wide\u0085 \nnext \u2028 line\u200b \ufeff ",
    "ÉCOLE École İstanbul ß ſ K",
    "漢字とかな 😀 👩\u200d👩\u200d👧 e\u0301 ٣٤ ½",
    "it's they'll I'M  'd 's' ... a.b,c 1.5,2",
    "a  <|endoftext|>\n\n <|endoftext|><|endoftext|>b <|endoftext",
    "x" * 5000,
    "ab " * 3000,
    "   lead and trail   \n \n",
]


def documents(spark, rows: Iterable):
    """Build a corpus DataFrame from (doc_id, text) pairs, or from texts numbered from 0."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return make_df(spark, "doc_id bigint, text string", rows)


def generate_sentence(seed: int, n_words: int) -> str:
    """Generate a sentence of random words, with negligible overlap between seeds."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("aeioudlmnrst", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )
    return " ".join(words).capitalize() + "."


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def unpack_token_ids(packed: bytes) -> list[int]:
    return list(struct.unpack(f"<{len(packed) // 4}I", packed))


def connected_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components

"""Detect and redact secrets in documents, without a shuffle.

Three kinds are detected by regex alone: ``assign`` (a value assigned to a password or similar
name), ``access`` (an access key id) and ``hex`` (a long hex string). Other runs of base64 or hex
characters are only candidates. They are decoded and reported if they validate as a private key or
signed token, or as text containing one. Each run is decoded in full, regardless of its line widths
or prefix.

Spans are half-open ranges of code points. They are sorted by start, then by kind in the order
above; spans of different kinds may overlap. Null or empty text produces no spans. Other edge cases
follow the package conventions.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_rows
from tallyhouse.llm.corpus import texts, unwrap_documents, wrap_documents
from tallyhouse.llm.key_formats import (
    KEY_PREFIX_PATTERN,
    MAX_KEY_BYTES,
    MAX_SIGNATURE_DIGITS,
    decode_base64,
    is_signed_token,
    private_key,
)
from tallyhouse.workspace import ship_library

PLACEHOLDER = "[SECRET]"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class _Pattern(NamedTuple):
    """A regex-only detector. The ``value`` group is a secret if it meets ``min_length``."""

    kind: str
    regex: re.Pattern
    min_length: int


class _Encoding(NamedTuple):
    """A binary-to-text encoding in which each block of ``group`` digits decodes to whole bytes."""

    run: re.Pattern
    digit_bits: int
    group: int
    decode: Callable[[str], bytes]


_ASSIGNMENT = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[\w+/.=-]+)"""
_PATTERNS = (
    _Pattern("assign", re.compile(_ASSIGNMENT, re.IGNORECASE | re.ASCII), 6),
    _Pattern("access", re.compile("(?P<value>AKIA[A-Z0-9]+)"), 20),
    _Pattern("hex", re.compile("(?P<value>[0-9a-f]{24,})"), 24),
)
PATTERN_KINDS = tuple(pattern.kind for pattern in _PATTERNS)

# A line break inside a key: literal, JSON-escaped, or collapsed into a space.
_LINE_BREAK = r"(?:[ \t\r\n]|\\[rn])+"
_LINE = re.compile(rf"(?:{_LINE_BREAK})?([\w+/-]+)", re.ASCII)

# Minimum length of an encoded key or token, in characters.
_MIN_LENGTH = 40
_ENCODINGS = (
    _Encoding(
        re.compile(
            rf"[\w+/-](?<!\\[rn])[\w+/-]*(?:{_LINE_BREAK}(?!-----)[\w+/-]+)*", re.ASCII
        ),
        6,
        4,
        lambda digits: decode_base64(digits[:-1] if len(digits) % 4 == 1 else digits),
    ),
    _Encoding(
        re.compile(
            rf"[0-9A-Fa-f](?:[0-9A-Fa-f \t\r\n]|\\[rn]){{{_MIN_LENGTH},}}(?<=[0-9A-Fa-f])"
        ),
        4,
        2,
        lambda digits: bytes.fromhex(digits[: len(digits) // 2 * 2]),
    ),
)
_TOKEN = re.compile(r"(e(?<![\w-]e)[wy][\w-]{10,})\.([\w-]*)\.([\w-]{40,})", re.ASCII)
_DOTTED = re.compile(r"(?<![\w-])(?=([\w-]{12,})\.([\w-]*)\.([\w-]{40,}))", re.ASCII)
_PADDING = re.compile("={0,2}")
_PRINTABLE = re.compile(rb"[\t-\r -~][\t-\r -~]{%d,}" % (_MIN_LENGTH - 1))

# UTF-8 text whose first and last characters may be truncated at encoded line boundaries.
_TEXT_LINE = re.compile(
    rb"[\x80-\xbf]{0,3}(?:[\t-\r -~]|[\xc2-\xf4][\x80-\xbf]{1,3})+[\xc2-\xf4]?"
)
_MAX_DECODE_DEPTH = 3


def scan_secrets(docs: DataFrame, whole_matches: bool = False) -> DataFrame:
    """Return each document's ``doc_id`` and secret ``spans`` (``kind``, ``start``, ``end``).

    An ``assign`` span covers only the value, or the whole assignment if ``whole_matches`` is set.
    """
    schema = (
        "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
    return map_rows(
        texts(docs),
        lambda doc_id, text: [(doc_id, find_secrets(text, whole_matches))],
        schema,
    )


def redact_secrets(docs: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Return all documents with secrets replaced by ``placeholder``, merging overlapping spans."""
    ship_library(docs.sparkSession)

    @F.arrow_udf("string")
    def redact_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            (_redact_text(text.as_py(), placeholder) for text in batch), pa.string()
        )

    redacted = wrap_documents(docs).withColumn("redacted", redact_batch("text"))
    return unwrap_documents(redacted, F.col("redacted"))


def find_secrets(text: str, whole_matches: bool = False) -> list[Span]:
    """Return the spans of all secrets in the text, sorted by start offset."""
    pattern_spans = [
        Span(pattern.kind, *match.span(0 if whole_matches else "value"))
        for pattern in _PATTERNS
        for match in pattern.regex.finditer(text)
        if len(match["value"]) >= pattern.min_length
    ]
    return sorted(
        [*pattern_spans, *_find_validated_secrets(text, _MAX_DECODE_DEPTH)],
        key=lambda span: span.start,
    )


def _find_validated_secrets(text: str, max_depth: int) -> Iterator[Span]:
    for match in _TOKEN.finditer(text):
        if is_signed_token(*match.groups()):
            yield Span("signed_token", *match.span())
    for encoding in _ENCODINGS if max_depth else ():
        yield from _find_encoded_secrets(text, encoding, max_depth)


def _find_encoded_secrets(
    text: str, encoding: _Encoding, max_depth: int
) -> Iterator[Span]:
    """Decode and scan each run at every block alignment, since it may include preceding words."""
    for run in encoding.run.finditer(text):
        if run.end() - run.start() < _MIN_LENGTH:
            continue
        digits = "".join(run[0].replace("\\n", " ").replace("\\r", " ").split())
        for shift in range(encoding.group):
            data = encoding.decode(digits[shift:])
            if KEY_PREFIX_PATTERN.search(data) or _PRINTABLE.search(data):
                decoded = _DecodedRun(run, encoding, shift, data)
                yield from decoded.private_keys()
                yield from decoded.texts_with_secrets(max_depth - 1)


class _DecodedRun:
    """A run decoded after skipping ``shift`` digits, with a mapping back to source text offsets."""

    def __init__(self, run: re.Match, encoding: _Encoding, shift: int, data: bytes):
        self._encoding, self._data = encoding, data
        self._lines = list(_LINE.finditer(run.string, *run.span()))
        self._widths = [len(line[1]) for line in self._lines]
        self._starts = list(accumulate(self._widths, initial=-shift))

    def private_keys(self) -> Iterator[Span]:
        pos = 0
        while prefix_match := KEY_PREFIX_PATTERN.search(self._data, pos):
            start = prefix_match.start()
            key = private_key(self._data[start : start + MAX_KEY_BYTES])
            pos = start + (key.n_bytes if key else 1)
            if key:
                yield self._span(key.kind, *self._digits(start, pos))

    def texts_with_secrets(self, max_depth: int) -> Iterator[Span]:
        """Yield spans for secrets in decoded text, expanded to the surrounding encoded lines."""
        line_ranges: list[tuple[int, int]] = []
        for start, end in sorted(self._inner_secrets(max_depth)):
            first, last = map(self._line_of, self._digits(start, end))
            last_covered = line_ranges[-1][1] if line_ranges else -1
            if last > last_covered:
                overlaps = first <= last_covered
                first = (
                    line_ranges.pop()[0]
                    if overlaps
                    else self._first_line(first, last_covered + 1)
                )
                line_ranges.append((first, self._last_line(last)))
        for first, last in line_ranges:
            digit_range = max(self._starts[first], 0), self._starts[last + 1] - 1
            yield self._span("encoded_secret", *digit_range)

    def _inner_secrets(self, max_depth: int) -> Iterator[tuple[int, int]]:
        for printable_match in _PRINTABLE.finditer(self._data):
            text, offset = printable_match[0].decode(), printable_match.start()
            yield from (
                (offset + span.start, offset + span.end)
                for span in _find_validated_secrets(text, max_depth)
            )
            for match in _DOTTED.finditer(text):
                yield from self._tokens_at_line_ends(match, offset)

    def _tokens_at_line_ends(
        self, match: re.Match, offset: int
    ) -> Iterator[tuple[int, int]]:
        """Find signed tokens by also trying encoded line boundaries as their start and end.

        Lines adjacent to an encoded token may decode to characters that appear to be part of it.
        """

        def find_boundaries(start: int, end: int) -> list[int]:
            in_range = slice(
                bisect_right(self._cuts, offset + start),
                bisect_left(self._cuts, offset + end),
            )
            return [boundary - offset for boundary in self._cuts[in_range]]

        text, (header_start, header_end), (sig_start, sig_end) = (
            match.string,
            match.span(1),
            match.span(3),
        )
        sig_end = min(sig_end, sig_start + MAX_SIGNATURE_DIGITS + 1)
        for start in (
            header_start,
            *find_boundaries(max(header_start, header_end - MAX_KEY_BYTES), header_end),
        ):
            if text.startswith(("ew", "ey"), start):
                for end in (*find_boundaries(sig_start, sig_end), sig_end):
                    if is_signed_token(
                        text[start:header_end], match[2], text[sig_start:end]
                    ):
                        yield offset + start, offset + end

    @cached_property
    def _cuts(self) -> list[int]:
        """Decoded byte offsets of the start of each line and the end of the last line."""
        return [
            max(start, 0) * self._encoding.digit_bits // 8 for start in self._starts
        ]

    def _first_line(self, first: int, min_line_idx: int) -> int:
        for line_idx in range(first - 1, min_line_idx - 1, -1):
            if not self._is_encoded(line_idx):
                break
            if self._starts[line_idx] % self._encoding.group == 0:
                first = line_idx
        return first

    def _last_line(self, last: int) -> int:
        for line_idx in range(last + 1, len(self._lines)):
            if not self._is_encoded(line_idx):
                break
            line = self._lines[line_idx]
            is_wrapped = (
                line_idx > 1
                and self._widths[line_idx - 1] == self._widths[line_idx - 2]
            )
            is_aligned = self._starts[line_idx + 1] % self._encoding.group == 0
            is_long = self._widths[line_idx] >= _MIN_LENGTH
            if (
                is_wrapped
                or is_aligned
                or is_long
                or line.string.startswith("=", line.end())
            ):
                last = line_idx
        return last

    def _is_encoded(self, line_idx: int) -> bool:
        """Return whether a line looks like encoded data rather than an adjacent plaintext word."""
        text_match = _TEXT_LINE.fullmatch(
            self._data, self._cuts[line_idx], self._cuts[line_idx + 1]
        )
        return self._widths[line_idx] >= _MIN_LENGTH or bool(text_match)

    def _digits(self, start: int, end: int) -> tuple[int, int]:
        """Convert a byte range to the indices of its first and last encoded digits."""
        return (
            8 * start // self._encoding.digit_bits,
            (8 * end - 1) // self._encoding.digit_bits,
        )

    def _line_of(self, digit_idx: int) -> int:
        return bisect_right(self._starts, digit_idx) - 1

    def _span(self, kind: str, first: int, last: int) -> Span:
        """Map an inclusive digit range to a span in the source text, including trailing padding."""

        def to_text_offset(digit_idx: int) -> int:
            line_idx = self._line_of(digit_idx)
            return self._lines[line_idx].start(1) + digit_idx - self._starts[line_idx]

        padding = _PADDING.match(self._lines[0].string, to_text_offset(last) + 1)
        return Span(kind, to_text_offset(first), padding.end())


def _redact_text(text: str, placeholder: str) -> str | None:
    """Return the redacted text, or None if it contains no secrets."""
    parts, pos = [], 0
    for span in find_secrets(text):
        if span.start >= pos:
            parts += text[pos : span.start], placeholder
        pos = max(pos, span.end)
    return "".join([*parts, text[pos:]]) if parts else None

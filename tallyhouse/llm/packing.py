"""Pack tokenized documents into training sequences using online, bounded-space bin packing.

Each partition keeps a fixed number of open context windows and assigns documents by best fit. When
a document fits in none of them, the fullest window is evicted to make room for a new one. Underfull
windows left at the end are merged across adjacent partitions. Only those leftovers are shuffled.

A document is split only if it exceeds the sequence length, or to fill a window that would otherwise
need too much padding. Null or empty text is encoded as just the end token. Best-fit ties go to the
least recently updated window. Duplicate rows are each packed. Which documents share a sequence
depends on the input partitioning. Other edge cases follow the package conventions.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby, islice
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import Columns, map_partitions
from tallyhouse.llm.corpus import stored, texts
from tallyhouse.llm.tokens import DocumentEncoder

_ID_BYTES = 4
_PIECES_PER_BATCH = 2_000
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, doc_tokens bigint, ids binary, length bigint, "
    "sequence_id bigint, offset bigint, is_leftover boolean"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, padding and memory limits for packing.

    Attributes:
        sequence_tokens: Maximum number of tokens per sequence.
        max_padding: Maximum padding tokens per sequence, except for the last in each merge group.
        open_windows: Maximum number of windows that a task keeps open at once.
        merge_partitions: Number of partitions whose leftovers are merged in one task.
    """

    sequence_tokens: int = 2048
    max_padding: int = 16
    open_windows: int = 64
    merge_partitions: int = 64

    def __post_init__(self):
        if min(self.sequence_tokens, self.open_windows, self.merge_partitions) < 1:
            raise ValueError(
                "sequence_tokens, open_windows and merge_partitions must be positive"
            )


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes | memoryview

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        head = self.ids[: length * _ID_BYTES]
        tail = self.ids[length * _ID_BYTES :]
        return self._replace(ids=head), self._replace(
            start=self.start + length, ids=tail
        )


@dataclass
class ContextWindow:
    free: int
    pieces: list[Piece] = field(default_factory=list)
    is_leftover: bool = False

    def fill(self, piece: Piece) -> Piece:
        """Append as much of the piece as fits and return the remainder."""
        head, remainder = piece.cut(min(piece.length, self.free))
        self.pieces.append(head._replace(ids=bytes(head.ids)))
        self.free -= head.length
        return remainder


class BestFitPacker:
    """Best-fit bin packer with a bounded number of open windows, sorted fullest first."""

    def __init__(self, packing: PackingConfig):
        self._packing = packing
        self._windows: list[ContextWindow] = []

    def place(self, piece: Piece) -> Iterator[ContextWindow]:
        """Add a piece and yield any windows that are filled or evicted as a result."""
        while piece.length:
            best_idx = bisect_left(self._windows, piece.length, key=attrgetter("free"))
            at_capacity = len(self._windows) == self._packing.open_windows
            if best_idx < len(self._windows):
                window = self._windows.pop(best_idx)
            elif at_capacity and piece.length < self._packing.sequence_tokens:
                fullest = self._windows.pop(0)
                if fullest.free > self._packing.max_padding:
                    piece = fullest.fill(piece)
                yield fullest
                continue
            else:
                window = ContextWindow(self._packing.sequence_tokens)
            piece = window.fill(piece)
            if window.free:
                insort(self._windows, window, key=attrgetter("free"))
            else:
                yield window

    def leftovers(self) -> Iterator[ContextWindow]:
        """Flush all windows without repacking, flagging those over ``max_padding`` as leftovers."""
        while self._windows:
            window = self._windows.pop()
            window.is_leftover = window.free > self._packing.max_padding
            yield window

    def drain(self) -> Iterator[ContextWindow]:
        """Flush all windows, filling the fullest with pieces from the emptiest.

        Only the last window may exceed ``max_padding``.
        """
        while self._windows:
            fullest = self._windows.pop(0)
            while self._windows and fullest.free > self._packing.max_padding:
                emptiest = self._windows[-1]
                piece = emptiest.pieces.pop()
                emptiest.free += piece.length
                if (remainder := fullest.fill(piece)).length:
                    emptiest.fill(remainder)
                elif not emptiest.pieces:
                    self._windows.pop()
            yield fullest


def pack_documents(
    docs: DataFrame,
    end_id: int,
    tokenizer_path: str | None = None,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per document piece.

    Each document is terminated with ``end_id``, and every token belongs to exactly one piece.

    The output columns are ``doc_id``, ``start`` (token offset in the document), ``doc_tokens``,
    ``ids`` (little-endian uint32), ``length``, ``sequence_id`` and ``offset`` (token offset in the
    sequence). Sequence ids are unique but not consecutive.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(
        DocumentEncoder(tokenizer_path, end_id)
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[ContextWindow]:
        packer = BestFitPacker(packing)
        for doc_id, ids in encoder.value.documents(batches):
            yield from packer.place(
                Piece(doc_id, 0, len(ids), memoryview(ids.view("u1")))
            )
        yield from packer.leftovers()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[ContextWindow]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, group in groupby(rows, itemgetter(0)):
            packer = BestFitPacker(packing)
            for _, *piece_fields in group:
                yield from packer.place(Piece(*piece_fields))
            yield from packer.drain()

    packed = stored(
        map_partitions(
            texts(docs),
            lambda batches: _assign_sequence_ids(pack(batches), 0),
            _PIECE_SCHEMA,
        )
    )
    merge_group = F.expr(f"shiftright(sequence_id, 33) DIV {packing.merge_partitions}")
    leftovers = (
        packed.filter("is_leftover")
        .select(merge_group.alias("neighbourhood"), *Piece._fields)
        .repartition("neighbourhood")
        .sortWithinPartitions("neighbourhood", F.length("ids").desc(), *Piece._fields)
    )
    merged = stored(
        map_partitions(
            leftovers,
            lambda batches: _assign_sequence_ids(merge(batches), 1),
            _PIECE_SCHEMA,
        )
    )
    return packed.filter(~F.col("is_leftover")).unionByName(merged).drop("is_leftover")


def build_sequences(
    pieces: DataFrame, pad_id: int, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Concatenate pieces into padded sequences.

    Returns one row per ``sequence_id``, with ``n_tokens``, ``piece_offsets`` and ``ids``.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padding = F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return grouped.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
        F.rpad(ids, packing.sequence_tokens * _ID_BYTES, padding).alias("ids"),
    )


def _assign_sequence_ids(
    windows: Iterable[ContextWindow], phase: int
) -> Iterator[Columns]:
    """Yield batches of pieces with sequence ids built from the partition id, phase and a counter."""
    first_id = TaskContext.get().partitionId() << 33 | phase << 32

    def iter_piece_rows() -> Iterator[tuple]:
        for sequence_id, window in enumerate(windows, first_id):
            offset = 0
            for piece in window.pieces:
                yield *piece, piece.length, sequence_id, offset, window.is_leftover
                offset += piece.length

    rows = iter_piece_rows()
    while batch := list(islice(rows, _PIECES_PER_BATCH)):
        yield zip(*batch)

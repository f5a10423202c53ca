"""Run Python code over a partition in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.workspace import ship_library

SLICE_BYTES = 4 * 2**20

# The columns of an output batch, as Arrow arrays, numpy arrays or lists.
Columns = Iterable


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's size-limited batches; it yields the output columns."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            part for batch in batches for part in slice_batch(batch, slice_bytes)
        ):
            if arrays := [
                pa.array(col, field.type) for col, field in zip(columns, arrow_schema)
            ]:
                yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each size-limited batch; it returns the output columns."""
    return map_partitions(df, lambda batches: map(func, batches), schema, slice_bytes)


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the rows, passing each row's values as positional arguments."""

    def process_batch(batch: pa.RecordBatch) -> Columns:
        inputs = zip(*(column.to_pylist() for column in batch.columns))
        return zip(*(output for values in inputs for output in func(*values)))

    return map_batches(df, process_batch, schema)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array with no nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Rebuild a binary array from the output of ``flatten_bytes`` without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def slice_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split a batch recursively until each slice fits in ``max_bytes`` or has a single row."""
    if batch.num_rows > 1 and batch.nbytes > max_bytes:
        yield from slice_batch(batch.slice(0, batch.num_rows // 2), max_bytes)
        yield from slice_batch(batch.slice(batch.num_rows // 2), max_bytes)
    elif batch.num_rows:
        yield batch

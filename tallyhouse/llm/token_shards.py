"""Store a tokenized corpus as wavelet matrices and query it without fully decoding it.

Documents are concatenated in ascending ``doc_id`` order, each followed by an end-of-document (EOD)
token. A position is a zero-based token index into the whole corpus. Each shard is a single-row,
zstd-compressed Parquet file holding its document IDs, document lengths and token bit planes::

    tokens/shards/part-...zstd.parquet
    tokens/runs/part-...parquet      start position of each task's run of shards; written last

Null or empty text is encoded as just the EOD token. Null IDs sort first, different texts with the
same ID are ordered by hash, and duplicate rows are preserved. Documents are never split, so a very
long one produces a larger shard. Other edge cases follow the package's input rules.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.batches import Columns, map_partitions
from tallyhouse.llm.corpus import texts
from tallyhouse.llm.tokens import DocumentEncoder, serialize_ids
from tallyhouse.llm.wavelet import WaveletMatrix
from tallyhouse.operators.skew import broadcast_if_small

_SHARD_SCHEMA = (
    "run int, offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "planes array<binary>"
)
_RUN_SCHEMA = "run int, run_start bigint"
_LOOKUPS_PER_STEP = 2**16


def write_token_shards(
    docs_df: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    shard_tokens: int = 2**21,
) -> "TokenShards":
    """Tokenize documents into a new directory, closing each shard at ``shard_tokens`` tokens."""
    spark = docs_df.sparkSession
    encoder = spark.sparkContext.broadcast(DocumentEncoder(tokenizer_path, end_id))
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    # Duplicates can be stored in any order, so salt by source partition to spread them over tasks.
    salted_df = texts(docs_df).withColumn("origin", F.spark_partition_id())
    sorted_df = salted_df.repartitionByRange(*sort_keys, "origin").sortWithinPartitions(
        *sort_keys
    )
    shards_df = map_partitions(
        sorted_df,
        lambda batches: _shards(batches, encoder.value, shard_tokens),
        _SHARD_SCHEMA,
    )
    shards_df.write.option("maxRecordsPerFile", 1).parquet(
        f"{path}/shards", compression="zstd"
    )

    written_df = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    run_sizes = dict(sorted(written_df.groupBy("run").sum("n_tokens").collect()))
    starts = [*accumulate(run_sizes.values(), initial=0)][:-1]
    runs_table = pa.table(
        [pa.array(list(run_sizes), pa.int32()), pa.array(starts, pa.int64())],
        ["run", "run_start"],
    )
    spark.createDataFrame(runs_table).coalesce(1).write.parquet(f"{path}/runs")
    return TokenShards(spark, path)


class TokenShards:
    """Reader for a sharded corpus. Queries run on shards in parallel without shuffling tokens."""

    def __init__(self, spark: SparkSession, path: str):
        runs_df = spark.read.schema(_RUN_SCHEMA).parquet(f"{path}/runs")
        shards_df = (
            spark.read.schema(_SHARD_SCHEMA)
            .parquet(f"{path}/shards")
            .join(broadcast_if_small(runs_df), "run")
        )
        self._shards = shards_df.withColumn(
            "start", F.col("run_start") + F.col("offset")
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32) per doc."""

        def decode(shard: _Shard) -> Iterator[Columns]:
            ids = serialize_ids(shard.matrix.decode(), shard.offsets)
            yield shard.doc_ids, shard.start + shard.offsets[:-1], np.diff(
                shard.offsets
            ), ids

        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return _map_shards(self._shards, decode, schema)

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return the ``token`` and ``doc_id`` at each ``position`` in ``[start, end)``."""

        def read_tokens(shard: _Shard) -> Iterator[Columns]:
            lower = max(start - shard.start, 0)
            upper = min(end - shard.start, shard.matrix.length)
            for positions in _chunk_range(lower, upper):
                yield shard.start + positions, shard.matrix.access(
                    positions
                ), shard.doc_ids.take(shard.row_at(positions))

        overlaps = (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
        schema = "position bigint, token bigint, doc_id bigint"
        return _map_shards(self._shards.filter(overlaps), read_tokens, schema)

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the corpus-wide ``count`` of each given ``token``."""
        tokens = sorted(set(tokens))

        def count_tokens(shard: _Shard) -> Iterator[Columns]:
            yield tokens, [shard.matrix.count(token) for token in tokens]

        shard_counts_df = _map_shards(
            self._shards, count_tokens, "token bigint, count bigint"
        )
        return shard_counts_df.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and in-document ``offset``."""

        def locate(shard: _Shard) -> Iterator[Columns]:
            for ranks in _chunk_range(0, shard.matrix.count(token)):
                pos = shard.matrix.select(token, ranks)
                doc_idx = shard.row_at(pos)
                yield shard.start + pos, shard.doc_ids.take(
                    doc_idx
                ), pos - shard.offsets[doc_idx]

        return _map_shards(
            self._shards, locate, "position bigint, doc_id bigint, offset bigint"
        )


class _Shard:
    def __init__(self, batch: pa.RecordBatch, row_idx: int):
        self.start = batch["start"][row_idx].as_py()
        self.doc_ids = batch["doc_ids"][row_idx].values
        self.offsets = np.append(
            0, np.cumsum(batch["lengths"][row_idx].values.to_numpy())
        )
        self.matrix = WaveletMatrix(
            batch["planes"][row_idx].as_py(), int(self.offsets[-1])
        )

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1


def _map_shards(shards_df: DataFrame, query_fn, schema: str) -> DataFrame:
    def query_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_idx in range(batch.num_rows):
                yield from query_fn(_Shard(batch, row_idx))

    return map_partitions(shards_df, query_partition, schema)


def _chunk_range(start: int, end: int) -> Iterator[np.ndarray]:
    for chunk_start in range(start, end, _LOOKUPS_PER_STEP):
        yield np.arange(chunk_start, min(chunk_start + _LOOKUPS_PER_STEP, end))


def _shards(
    batches: Iterable[pa.RecordBatch], encoder: DocumentEncoder, shard_tokens: int
) -> Iterator[Columns]:
    run_id = TaskContext.get().partitionId()
    offset = 0
    for documents in _shard_documents(batches, encoder, shard_tokens):
        doc_ids, token_arrays = zip(*documents)
        matrix = WaveletMatrix.of(
            np.concatenate(token_arrays), encoder.max_id.bit_length()
        )
        planes = [plane.packed for plane in matrix.planes]
        yield [run_id], [offset], [matrix.length], [doc_ids], [
            [*map(len, token_arrays)]
        ], [planes]
        offset += matrix.length


def _shard_documents(
    batches: Iterable[pa.RecordBatch], encoder: DocumentEncoder, shard_tokens: int
) -> Iterator[list[tuple[int | None, np.ndarray]]]:
    documents, n_tokens = [], 0
    for doc_id, token_ids in encoder.documents(batches):
        documents.append((doc_id, token_ids))
        n_tokens += len(token_ids)
        if n_tokens >= shard_tokens:
            yield documents
            documents, n_tokens = [], 0
    if documents:
        yield documents

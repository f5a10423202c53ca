"""Encode and decode documents with the BPE automaton, without a shuffle.

The automaton is compiled once and broadcast; its size depends only on the vocabulary. Token IDs are
stored as little-endian unsigned 32-bit integers in a binary column. No special tokens are added,
but any that appear literally in the text are encoded as their IDs. Null or empty text produces no
IDs, and null IDs decode to an empty string. See the package docstring for other edge cases.
"""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import Columns, flatten_bytes, map_batches
from tallyhouse.llm.bpe_automaton import ByteLevelCodec
from tallyhouse.llm.corpus import doc_id, texts
from tallyhouse.llm.tokens import serialize_ids


def encode_documents(
    docs: DataFrame, tokenizer_path: str | None = None, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each document and return its ``doc_id``, ``n_tokens`` and ``ids``.

    If ``with_decoded`` is set, also decode the IDs into a ``decoded`` column in the same pass.
    """
    codec = _broadcast_codec(docs, tokenizer_path)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = codec.value.encode(batch["text"])
        columns = [batch["doc_id"], np.diff(offsets), serialize_ids(ids, offsets)]
        return [*columns, codec.value.decode(ids, offsets)] if with_decoded else columns

    schema = "doc_id bigint, n_tokens bigint, ids binary"
    return map_batches(
        texts(docs),
        encode_batch,
        f"{schema}, decoded string" if with_decoded else schema,
    )


def decode_documents(
    encoded: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``."""
    codec = _broadcast_codec(encoded, tokenizer_path)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        data, offsets = flatten_bytes(batch["ids"])
        return batch["doc_id"], codec.value.decode(data.view("<u4"), offsets // 4)

    df = encoded.select(doc_id(), F.coalesce("ids", F.lit(b"")).alias("ids"))
    return map_batches(df, decode_batch, "doc_id bigint, text string")


def _broadcast_codec(df: DataFrame, tokenizer_path: str | None) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(ByteLevelCodec(tokenizer_path))

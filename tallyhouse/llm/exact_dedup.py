"""Exact text deduplication with stateful streaming, using only DataFrame operations.

The stream reads a directory of immutable Parquet files. Its keyed state is stored on disk in
RocksDB and never expires. For each digest, the state holds the row count, the largest ``doc_id``
and the locator (file and row) of the first occurrence, but not the text. When a digest recurs, both
texts are fetched by locator and compared byte for byte. On a hash collision, that digest's rows are
grouped by full text instead.

Texts are compared without normalization, and null is treated as empty. Among duplicates, the row
with the largest ``doc_id`` is kept, with null ids sorting lowest; ties go to the last row stored.
Other edge cases follow the package's input handling rules.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.llm.corpus import doc_id, stored, text_or_empty
from tallyhouse.operators.skew import HotKeys, broadcast_if_small
from tallyhouse.settings import MAX_FILES_PER_BATCH, using_settings
from tallyhouse.sinks.merges import append_idempotent
from tallyhouse.streaming.job import StreamJob
from tallyhouse.workspace import materialize

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise each partition's state store preallocates megabytes of disk, even when nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


class ExactDeduplicator(StreamJob):
    """Deduplicates the documents at ``source``, storing its state and ledger under ``path``.

    Args:
        source: A Parquet file or directory. Each run reads only new files.
        digest: Hashes a text to a binary state key. Results are exact even with hash collisions.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        source: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        super().__init__(spark, path)
        self._source = str(source).rstrip("/")
        self._digest = digest
        self._schema = spark.read.parquet(self._source).select("doc_id", "text").schema
        self._ledger = self.table("ledger")
        self._collisions = self.table("collisions")

    def run(self) -> DataFrame:
        """Process new files and return ``verdicts`` for all rows ingested so far."""
        self.catch_up(self.stream())
        if not self._ledger.exists():
            self.update(self.prepare(self._documents().limit(0)), batch_id=-1)
        return self.verdicts()

    def stream(self) -> DataFrame:
        """Return a stream of documents and their locators for ``start`` or ``catch_up``."""
        parent, sep, name = self._source.rpartition("/")
        reader = self.spark.readStream.schema(self._schema)
        reader = reader.option("maxFilesPerTrigger", MAX_FILES_PER_BATCH.of(self.spark))
        # A streaming source path must be a directory, but a glob can also match a single file.
        return _with_locator(
            reader.parquet(f"{parent}{sep}{{{name}}}", recursiveFileLookup=True)
        )

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        with using_settings(self.spark, _ROCKSDB_STATE_CONF):
            return super().start(stream, every)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Return an ``arrival`` row per input row, plus the new state of each affected digest."""
        records = stream.select(
            self._digest(F.col("text")).alias("digest"),
            F.struct("doc_id", "locator").alias("arrival"),
        )
        # Ordering by batch timestamp keeps the first occurrence stable across micro-batches.
        timestamped = records.withColumn("seen_at", F.current_timestamp())
        states = timestamped.groupBy("digest").agg(
            F.count("*").alias("group_size"),
            F.max("arrival").alias("keeper"),
            F.min(F.struct("seen_at", "arrival.locator"))["locator"].alias(
                "first_copy"
            ),
        )
        return records.unionByName(states, allowMissingColumns=True)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        append_idempotent(self._collisions, self._colliding_digests(batch), batch_id)
        append_idempotent(self._ledger, batch, batch_id)

    def verdicts(self) -> DataFrame:
        """Return the deduplication result, with one row per document.

        Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator``.
        """
        ledger = self._ledger.read()
        records = ledger.filter(F.isnotnull("arrival")).select("digest", "arrival")
        groups = stored(
            ledger.filter(F.isnull("arrival"))
            .groupBy("digest")
            .agg(
                F.max("group_size").alias("group_size"), F.max("keeper").alias("keeper")
            )
        )
        hot_keys = HotKeys(groups, "digest", weight="group_size")
        collisions = self._collisions.read().distinct()
        if collisions.isEmpty():
            result = hot_keys.salted_join(records, groups)
        else:
            verified = hot_keys.salted_join(
                records, groups.join(collisions, "digest", "left_anti")
            )
            colliding = hot_keys.salted_join(records, collisions, "left_semi")
            result = verified.unionByName(self._grouped_by_text(colliding))
        return result.select(
            "arrival.doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (F.col("arrival.locator") == F.col("keeper.locator")).alias("kept"),
            "digest",
            "arrival.locator",
        )

    def _colliding_digests(self, batch: DataFrame) -> DataFrame:
        """Return digests for which a text in this batch differs from the first occurrence."""
        duplicates = batch.filter(F.col("group_size") > 1)
        records = batch.filter(F.isnotnull("arrival")).select(
            "digest", "arrival.locator"
        )
        hot_keys = HotKeys(duplicates, "digest", weight="group_size")
        matched = hot_keys.salted_join(
            records, duplicates.select("digest"), "left_semi"
        )
        locators = matched.unionByName(
            duplicates.select("digest", F.col("first_copy").alias("locator"))
        )
        unique_texts = (
            self._with_text(locators.distinct()).select("digest", "text").distinct()
        )
        return (
            unique_texts.groupBy("digest")
            .count()
            .filter(F.col("count") > 1)
            .select("digest")
        )

    def _grouped_by_text(self, records: DataFrame) -> DataFrame:
        rows = stored(self._with_text(records.select("*", "arrival.locator")))
        groups = rows.groupBy("text").agg(
            F.count("*").alias("group_size"), F.max("arrival").alias("keeper")
        )
        return HotKeys(rows, "text").salted_join(rows, groups).drop("text", "locator")

    def _with_text(self, locators: DataFrame) -> DataFrame:
        """Look up the text for each ``locator``, scanning only the referenced files."""
        locators = materialize(locators)
        files = [
            file for (file,) in locators.select("locator.file").distinct().collect()
        ]
        docs = (
            self._documents().filter(F.col("locator.file").isin(files)).drop("doc_id")
        )
        if docs.select("locator.file").distinct().count() < len(files):
            raise FileNotFoundError(
                f"Files with earlier documents are gone from {self._source}"
            )
        return docs.join(broadcast_if_small(locators), "locator")

    def _documents(self) -> DataFrame:
        reader = self.spark.read.schema(self._schema)
        return _with_locator(reader.parquet(self._source, recursiveFileLookup=True))


def _with_locator(docs: DataFrame) -> DataFrame:
    file_path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    locator = F.struct(file_path.alias("file"), row_index.alias("row"))
    return docs.select(doc_id(), text_or_empty(), locator.alias("locator"))

"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sinks.tables import Table


class StreamJob(ABC):
    """A streaming job that merges each micro-batch into tables under one directory.

    Exports can arrive weeks late and still change a result, so no watermark is used. State is
    retained indefinitely, mostly in partitioned tables, where it uses no executor memory.
    Spark replays an interrupted micro-batch, so ``update`` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def table(self, name: str, partition_by: str | None = None, *sort_by: str) -> Table:
        return Table(self.spark, f"{self.path}/{name}", partition_by, sort_by)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one prepared micro-batch into the target tables."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        Without a ``trigger_interval``, the query processes all available data and then stops.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/_stream_checkpoint")
            .foreachBatch(self.update)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, blocking until the query terminates."""
        self.start(stream_df).awaitTermination()

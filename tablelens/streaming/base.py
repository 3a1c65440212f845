"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablelens.plans.staging import discarding_staged


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a ``foreachBatch`` writer that cleans up staged tables after each micro-batch."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with discarding_staged():
            handler(batch_df, batch_id)

    return stream.writeStream.foreachBatch(process_with_cleanup)


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``state_folder``."""

    def __init__(self, spark: SparkSession, state_folder: str) -> None:
        self.spark = spark
        self.state_folder = state_folder

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` ("30 seconds"), or ``availableNow`` if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self.state_folder}/progress"
        )
        return writer.trigger(**trigger).start()

    def follow(
        self, stream: DataFrame, interval: str | None, callback: Callable[[], None]
    ) -> None:
        """Start the query and await termination, calling ``callback`` once per ``interval``."""
        seconds_sql = (
            "SELECT unix_millis(timestamp_millis(0) + CAST(:every AS INTERVAL)) / 1000"
        )
        seconds = (
            self.spark.sql(seconds_sql, {"every": interval}).first()[0]
            if interval
            else None
        )
        query = self.start(stream, interval)
        try:
            while seconds is not None and not query.awaitTermination(
                max(round(seconds), 1)
            ):
                callback()
            query.awaitTermination()
        finally:
            query.stop()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's stored result as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to ``stream`` and configure its sink."""

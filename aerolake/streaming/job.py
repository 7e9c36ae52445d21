"""Shared ``foreachBatch`` runner for incremental jobs."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aerolake.sources.files import require_paths

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_settings_lock = threading.Lock()


@dataclass(frozen=True)
class IncrementalJob:
    """Passes each micro-batch from ``source`` to ``write`` and checkpoints its progress.

    Spark commits a batch to the checkpoint directory ``progress`` only after ``write`` returns.
    After a crash in between, the next run replays the same rows with the same load id, so a
    ``write`` that is idempotent per load id stores every row exactly once.

    Set ``state_partitions`` for a stateful ``source``. Adaptive query execution cannot coalesce
    state partitions, and each writes files for every batch, so the session default is rarely right.
    """

    source: DataFrame
    write: Callable[[DataFrame, str], None]
    progress: str
    output_mode: str = "append"
    state_partitions: int | None = None

    def __post_init__(self) -> None:
        require_paths(progress=self.progress)

    def run(self) -> None:
        """Process all available data, then stop. Nothing is written if there is no new data."""
        self._start(availableNow=True).awaitTermination()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Process new data in the background until the returned query is stopped."""
        return self._start(processingTime=interval)

    def _start(self, **trigger: bool | str) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch ids restart with each checkpoint directory; the query id keeps load ids unique.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self.write(batch_df, f"{query_id}-{batch_id:08d}")

        writer = self.source.writeStream.outputMode(self.output_mode).foreachBatch(
            write_batch
        )
        # A query copies the session config when it starts.
        with _override_shuffle_partitions(
            self.source.sparkSession, self.state_partitions
        ):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", self.progress)
                .start()
            )


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, count: int | None
) -> Iterator[None]:
    with _settings_lock:
        original_count = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, count or original_count)
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_count)

"""Streaming job runner that uses snapshots for exactly-once output."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from voltledger.session import create_local_df, session_defaults
from voltledger.sources.scratch import scratch_scope
from voltledger.sources.snapshots import Snapshot

BATCH_ID = "batch_id"

_BEFORE_FIRST_BATCH = -1
_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _stream_defaults(spark: SparkSession) -> dict[str, str]:
    parallelism = spark.sparkContext.defaultParallelism
    return {
        # Without a watermark, state is never evicted, so it has to be stored off-heap.
        f"{_STATE_STORE}.providerClass": _ROCKSDB,
        f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
        # The file source lists every file in a batch again, by default with one task per file.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism),
    }


class StreamJob:
    """Publishes ``step(snapshot, batch)`` at ``location`` exactly once per micro-batch.

    Each batch has a ``batch_id`` column. The id is also committed with the output, so a batch that
    Spark replays after a failure is detected and has no effect. The checkpoint is stored at the
    same location. ``settings`` apply during a run, unless already set on the session. The previous
    snapshot is retained for active readers; older output from this application is deleted.
    """

    def __init__(
        self,
        stream: DataFrame,
        location: str,
        step: Callable[[Snapshot, DataFrame], Snapshot],
        settings: Mapping[str, str] | None = None,
    ):
        self._stream = stream
        self._step = step
        self._settings = {**_stream_defaults(stream.sparkSession), **(settings or {})}
        self._snapshot = Snapshot(stream.sparkSession, str(location))

    @contextmanager
    def _started(self, **trigger: Any) -> Iterator[StreamingQuery]:
        spark = self._stream.sparkSession
        self._snapshot = Snapshot.latest(spark, self._snapshot.location)
        with session_defaults(spark, self._settings):
            query = (
                self._stream.writeStream.outputMode("update")
                .option("checkpointLocation", f"{self._snapshot.location}/_progress")
                .foreachBatch(self._on_batch)
                .trigger(**trigger)
                .start()
            )
            try:
                yield query
            finally:
                query.stop()

    def run_every(
        self, seconds: int, meanwhile: Callable[[], None] = lambda: None
    ) -> None:
        """Run indefinitely from the checkpoint, calling ``meanwhile`` about once per interval."""
        with self._started(processingTime=f"{seconds} seconds") as query:
            while not query.awaitTermination(max(1, seconds)):
                meanwhile()

    def run_available(self) -> None:
        """Process all available data and stop. The output is created even if there is no input."""
        with self._started(availableNow=True) as query:
            query.awaitTermination()
        if BATCH_ID not in self._snapshot.properties:
            empty_batch = create_local_df(
                self._stream.sparkSession, [], self._stream.schema
            )
            self._publish(empty_batch, _BEFORE_FIRST_BATCH)

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id > self._snapshot.properties.get(BATCH_ID, _BEFORE_FIRST_BATCH):
            self._publish(batch, batch_id)
        else:
            # Stateful operators commit their state only if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()

    def _publish(self, batch: DataFrame, batch_id: int) -> None:
        batch_with_id = batch.withColumn(BATCH_ID, lit(batch_id).cast("long"))
        with scratch_scope():
            draft = self._step(self._snapshot, batch_with_id)
        published = draft.with_properties(**{BATCH_ID: batch_id}).publish()
        self._snapshot = published.free_superseded(self._snapshot)

"""Replay a stored table into a stream's input directory for backfills and restart testing."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from voltledger.session import session_defaults
from voltledger.sources.files import SharedPath, TemporaryFolder
from voltledger.sources.landing import land_exports, stream_landed_exports
from voltledger.sources.tables import stream_feed
from voltledger.streaming.jobs import StreamJob

DELIVERIES = 3

_BYTES_PER_STATE_STORE = 2**30

JobFactory = Callable[[DataFrame], StreamJob]


def _replay_deliveries(
    staging_dir: SharedPath, input_dir: SharedPath, job: StreamJob
) -> None:
    """Move each staged delivery into ``input_dir``, restarting the job to process it.

    The job still runs once if there are no deliveries.
    """
    deliveries = [
        name for name in staging_dir.names() if not name.startswith(("_", "."))
    ]
    for name in deliveries:
        (staging_dir / name).move_to(input_dir / uuid.uuid4().hex)
        job.run_available()
    if not deliveries:
        job.run_available()


def _delivery_id(key: Column, num_deliveries: int) -> Column:
    return pmod(xxhash64(key), lit(num_deliveries))


def replay_feed(
    feed: DataFrame,
    input_dir: str,
    job_factory: JobFactory,
    num_deliveries: int = DELIVERIES,
) -> None:
    """Replay the feed through a streaming job in hash-partitioned deliveries.

    Row order is not preserved, so duplicates may arrive in different deliveries.

    Spark opens one state store per shuffle partition and never merges them. The partition count
    scales with the size of the feed unless it is already configured on the session.
    """
    spark = feed.sparkSession
    staging_dir = TemporaryFolder(spark, input_dir, "_outbox")
    deliveries = feed.withColumn(
        "delivery", _delivery_id(monotonically_increasing_id(), num_deliveries)
    )
    deliveries.write.partitionBy("delivery").mode("append").parquet(str(staging_dir))
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        staging_dir.size() // _BYTES_PER_STATE_STORE,
    )
    with session_defaults(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        _replay_deliveries(
            staging_dir,
            SharedPath(spark, input_dir),
            job_factory(stream_feed(spark, input_dir)),
        )


def replay_exports(
    exports: DataFrame,
    input_dir: str,
    job_factory: JobFactory,
    num_deliveries: int = DELIVERIES,
) -> None:
    """Write the exports as files and replay them through a streaming job in arbitrary order."""
    spark = exports.sparkSession
    staging_dir = TemporaryFolder(spark, input_dir, "_outbox")
    land_exports(
        exports, str(staging_dir), _delivery_id(col("file_id"), num_deliveries)
    )
    _replay_deliveries(
        staging_dir,
        SharedPath(spark, input_dir),
        job_factory(stream_landed_exports(spark, input_dir)),
    )

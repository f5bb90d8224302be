"""Size estimates that operators use to choose between a simple and a scalable strategy.

Estimates are based on the size of a DataFrame's input files, as reported by ``explain("cost")``.
"""

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, zeroifnull

from voltledger.session import shuffle_partitions

# Cap the session's broadcast threshold, since compressed files are many times larger in memory.
MAX_BROADCAST_BYTES = 16 * 2**20

# Per-task sort limits, in shuffled rows and in compressed input bytes.
TASK_ROWS = 500_000
TASK_FILE_BYTES = 16 * 2**20

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 2**22


def _get_optimized_plan(table: DataFrame) -> JavaObject:
    return table._jdf.queryExecution().optimizedPlan()


def size_in_bytes(table: DataFrame) -> int:
    """Return the larger of the total input file size and Spark's estimated output size.

    Spark underestimates the size of a narrow projection of a wide, highly compressed table.
    """
    plan = _get_optimized_plan(table)
    leaves = plan.collectLeaves()
    nodes = [plan, *(leaves.apply(index) for index in range(leaves.size()))]
    estimated_size, *input_sizes = (
        int(str(node.stats().sizeInBytes())) for node in nodes
    )
    return max(estimated_size, sum(input_sizes))


def fits_broadcast(table: DataFrame) -> bool:
    """Check the table's size against the broadcast threshold and ``MAX_BROADCAST_BYTES``."""
    sql_conf = table.sparkSession._jsparkSession.sessionState().conf()
    return size_in_bytes(table) <= min(
        sql_conf.autoBroadcastJoinThreshold(), MAX_BROADCAST_BYTES
    )


def is_stored(table: DataFrame) -> bool:
    """Return whether the plan is a scan with no transformations, so its size is exact."""
    return _get_optimized_plan(table).children().isEmpty()


def needs_shuffle(table: DataFrame) -> bool:
    """Return whether the optimized plan contains an aggregate, join, window or sort."""
    return bool(
        re.search(
            r"\b(Aggregate|Join|Window|Sort)\b", _get_optimized_plan(table).toString()
        )
    )


def repartition_small_input(table: DataFrame) -> DataFrame:
    """Repartition an input too small to split across all cores, before expensive per-row work."""
    cores = table.sparkSession.sparkContext.defaultParallelism
    leaves_cores_idle = size_in_bytes(table) < cores * _MIN_SPLIT_BYTES / 2
    return table.repartition(cores) if leaves_cores_idle else table


def estimate_sort_tasks(rows: int) -> int:
    """Estimate the number of tasks needed to sort the given number of rows in memory."""
    return math.ceil(rows / TASK_ROWS)


@contextmanager
def bounded_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily limit scan and shuffle partition sizes so that each task can sort in memory.

    ``rows`` is the number of rows to shuffle. Session settings that give smaller tasks are kept.
    """
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    overrides = {
        "spark.sql.files.maxPartitionBytes": min(split_bytes, TASK_FILE_BYTES),
        "spark.sql.shuffle.partitions": max(
            shuffle_partitions(spark), estimate_sort_tasks(rows)
        ),
    }
    # AQE coalesces partitions by compressed size, down to one per core, regardless of row count.
    if estimate_sort_tasks(rows) > spark.sparkContext.defaultParallelism:
        overrides["spark.sql.adaptive.coalescePartitions.enabled"] = False
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def estimate_shuffle_buffer_rows(scan_df: DataFrame, num_partitions: int) -> int:
    """Estimate the maximum rows a task buffers when shuffling a scan under ``bounded_tasks``.

    Up to the bypass merge threshold, Spark streams rows to the shuffle files. Above it, each task
    buffers its entire input, which is at least one Parquet row group regardless of split size.
    """
    spark = scan_df.sparkSession
    threshold = spark.sparkContext.getConf().get(
        "spark.shuffle.sort.bypassMergeThreshold", "200"
    )
    if num_partitions <= int(threshold):
        return 0
    with bounded_tasks(spark, rows=0):
        partition_counts = scan_df.groupBy(spark_partition_id()).count()
        return partition_counts.agg(zeroifnull(F.max("count"))).first()[0]


def rows_scanned(table: DataFrame) -> int:
    """Run a single-table filter and return the rows read after data skipping, or 0 if no scan."""
    execution = table.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    metric = (
        execution.executedPlan().collectLeaves().head().metrics().get("numOutputRows")
    )
    return metric.get().value() if metric.isDefined() else 0

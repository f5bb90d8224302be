"""Helpers for working with the caller's SparkSession."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")


def session_builder() -> SparkSession.Builder:
    """Return a session builder that leaves master, memory and shuffle partitions to the cluster.

    DataFrame debugging is disabled because capturing the Python call site of every column
    expression slows down plan construction.
    """
    builder = SparkSession.builder.appName("voltledger")
    return builder.config("spark.python.sql.dataFrameDebugging.enabled", "false")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which operators use to size their splits."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def create_local_df(
    spark: SparkSession, rows: Iterable[dict[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows without starting Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, submitting each as soon as it is yielded."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

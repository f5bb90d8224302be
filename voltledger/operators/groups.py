"""Reduce groups of wide rows in tasks of bounded size, regardless of the input file layout.

Spark's map-side reduction sorts or hashes a task's entire input before the shuffle. A task reads at
least one Parquet row group, which can hold millions of highly compressed rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from voltledger.operators.joins import split_hot_keys
from voltledger.sizing import bounded_tasks, estimate_sort_tasks


def reduce_groups(
    df: DataFrame,
    group_key: Column,
    reducer: Callable[[DataFrame], DataFrame],
    count: int,
) -> DataFrame:
    """Apply ``reducer``, which must process groups independently and reduce before its shuffle.

    If ``count``, the approximate row count, is too large for one task, the input is repartitioned
    first. Regular groups are partitioned by ``group_key`` and need no second shuffle. Hot groups
    are spread across all tasks, and only their partially reduced rows are shuffled again.
    """
    if estimate_sort_tasks(count) <= 1:
        return reducer(df)
    num_partitions = max(
        estimate_sort_tasks(count), df.sparkSession.sparkContext.defaultParallelism
    )
    with bounded_tasks(df.sparkSession, count):
        regular_df, hot_df = split_hot_keys(df, group_key)
    reduced_df = reducer(regular_df.repartition(num_partitions, group_key))
    if hot_df is None:
        return reduced_df
    # The partition ID separates duplicate rows and, unlike a random salt, is stable on task retry.
    salted_df = hot_df.repartition(
        num_partitions, F.hash(*df.columns), spark_partition_id()
    )
    return reduced_df.union(reducer(salted_df))

"""Select the top N rows or the latest row of each group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from voltledger.functions.columns import ColumnOrName
from voltledger.operators.ordered import ordered_scan, rows_before


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return each group's first ``limit`` rows by ascending ``order_by``, with 1-based ``rank_no``.

    Ties beyond the limit are dropped. Up to a threshold, Spark applies the group limit before the
    shuffle, so hot keys cause no skew; larger limits are ranked in slices with ``ordered_scan``.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit <= threshold:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn("rank_no", rank).where(col("rank_no") <= limit)
    return (
        ordered_scan(df, keys, order_by, rank_no=rows_before())
        .where(col("rank_no") < limit)
        .withColumn("rank_no", (col("rank_no") + 1).cast("int"))
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], version_cols: Sequence[str]
) -> DataFrame:
    """Return the highest-version row for each key. Spark limits each group before the shuffle."""
    newest_first = Window.partitionBy(*keys).orderBy(*map(desc, version_cols))
    return (
        df.withColumn("_age", row_number().over(newest_first))
        .where("_age = 1")
        .drop("_age")
    )

"""Exact interpolated quantiles, computed without holding a group's values in one task."""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, floor, lit, struct, when
from pyspark.sql.types import DecimalType

# A band spans 10**BAND_DIGITS representable values. For a column of up to twelve digits, that
# limits both the values per band and the bands per group to about a million.
BAND_DIGITS = 6


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str | None = None,
    *,
    few_values: bool = False,
    **quantiles: float,
) -> DataFrame:
    """Compute ``n``, ``total`` and each named quantile of the non-null values in each group.

    ``value`` is an integer or decimal column. Quantile q lies at the zero-based position q*(n-1)
    among the sorted values and is returned as an exact decimal. Each row counts ``weight`` times.

    Values are counted, and the counts are summed per band of adjacent values. The bands' cumulative
    counts show which ones contain a target position, and only those are sorted. Set ``few_values``
    for low-cardinality columns, such as whole miles, where one running total per group is enough.
    """
    value_type = rows.schema[value].dataType
    decimal_type = (
        value_type if isinstance(value_type, DecimalType) else DecimalType(19, 0)
    )
    probabilities = {name: Decimal(str(q)) for name, q in quantiles.items()}
    positions = {name: (col("n") - 1) * lit(q) for name, q in probabilities.items()}

    def count_preceding(*window_cols: str) -> Column:
        window = Window.partitionBy(*window_cols[:-1]).orderBy(window_cols[-1])
        return F.sum("count").over(window) - col("count")

    def contains_rank(rank: Column) -> Column:
        return (col("below") <= rank) & (rank < col("below") + col("count"))

    def interpolate(name: str) -> Column:
        position = positions[name]
        scale = -probabilities[name].as_tuple().exponent
        low = F.max(when(contains_rank(floor(position)), col("value")))
        high = F.max(when(contains_rank(ceil(position)), col("value")))
        fraction = (position - floor(position)).cast(DecimalType(scale + 1, scale))
        result_type = DecimalType(
            decimal_type.precision + scale, decimal_type.scale + scale
        )
        return (low + (high - low) * fraction).cast(result_type).alias(name)

    def summarise(ranked: DataFrame) -> DataFrame:
        groups = ranked.groupBy("group", "n", "total").agg(*map(interpolate, quantiles))
        return groups.select("group.*", "n", "total", *quantiles)

    band_width = 10.0 ** (BAND_DIGITS - decimal_type.scale)
    counts = (
        rows.where(col(value).isNotNull())
        .groupBy(*keys, value)
        .agg((F.sum(weight) if weight else count("*")).alias("count"))
        .select(
            struct(*keys).alias("group"),
            coalesce(floor(col(value) / band_width), lit(0)).alias("band"),
            col(value).cast(decimal_type).alias("value"),
            "count",
        )
    )
    group_window = Window.partitionBy("group")
    if few_values:
        totals = {
            "below": count_preceding("group", "value"),
            "n": F.sum("count").over(group_window),
            "total": F.sum(col("value") * col("count")).over(group_window),
        }
        return summarise(counts.withColumns(totals))
    target_bands = (
        counts.groupBy("group", "band")
        .agg(
            F.sum("count").alias("count"),
            F.sum(col("value") * col("count")).alias("total"),
        )
        .withColumns(
            {
                "below": count_preceding("group", "band"),
                "n": F.sum("count").over(group_window),
                "total": F.sum("total").over(group_window),
            }
        )
        .where(
            reduce(
                or_,
                (
                    contains_rank(floor(p)) | contains_rank(ceil(p))
                    for p in positions.values()
                ),
            )
        )
        .drop("count")
    )
    count_below = col("below") + count_preceding("group", "band", "value")
    return summarise(
        counts.join(target_bands, ["group", "band"]).withColumn("below", count_below)
    )


def exact_medians(
    rows: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Compute the per-group median of each of ``value_cols`` as a double, in a single scan."""
    counts = rows.groupBy(*keys, *value_cols).agg(
        F.sum(weight or lit(1)).alias("count")
    )
    unpivoted = counts.unpivot([*keys, "count"], list(value_cols), "_column", "_value")
    return (
        exact_quantiles(
            unpivoted, [*keys, "_column"], "_value", weight="count", median=0.5
        )
        .groupBy(*keys)
        .agg(
            *(
                F.max(when(col("_column") == name, col("median")))
                .cast("double")
                .alias(name)
                for name in value_cols
            )
        )
    )

"""General-purpose column expression helpers."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    explode,
    lit,
    struct,
    transform,
    when,
)

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def let(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating an expensive ``expr`` once however often it is used."""
    return transform(array(expr), func)[0]


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column and block predicate pushdown so that later filters do not recompute it.

    Spark pushes a filter through a projection by inlining the expression, but not through explode.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names of the true conditions, or ``''`` if none match."""
    return concat_ws(
        ",", *(when(conditions[name], name) for name in sorted(conditions))
    )


def count_true(*conditions: Column) -> Column:
    """Count the conditions that are true for each row."""
    return sum((when(condition, 1).otherwise(0) for condition in conditions), lit(0))


def max_by_weight(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Return the group's highest-weighted non-null value, breaking ties by lowest value."""
    value = as_column(value)
    sort_key = struct((-as_column(weight)).alias("rank"), value.alias("value"))
    return F.min(when(value.isNotNull(), sort_key))["value"]


def sum_where(condition: Column, weight: ColumnOrName) -> Column:
    """Sum ``weight`` over the rows matching the condition, returning 0 if there are none."""
    return coalesce(F.sum(when(condition, as_column(weight))), lit(0))


def has_multiple_values(col: ColumnOrName) -> Column:
    """Check whether a group's values differ. A variance could be nonzero from rounding error."""
    return F.min(col) < F.max(col)

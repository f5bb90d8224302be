"""Ordered window functions over groups of any size.

A plain window sorts each group in one task, or all rows if there are no groups. ``ordered_scan``
range-partitions large groups into slices at sampled boundaries and runs the window within each
slice. Each slice is also summarised in one row, the same window runs over those few summaries, and
its result is joined back to the slices.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from statistics import median_low

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    from_json,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    rank,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from voltledger.functions.columns import ColumnOrName, as_column
from voltledger.operators.joins import lookup_join
from voltledger.session import shuffle_partitions
from voltledger.sizing import size_in_bytes
from voltledger.sources.scratch import materialize

BOUNDARIES_PER_PARTITION = 16
MAX_BOUNDARIES = 32_767

_LARGE_GROUP_BOUNDARIES = 3
_NEGLIGIBLE_ROWS = 1000
_SAMPLED_BYTES_PER_BOUNDARY = 2**16


@dataclass(frozen=True)
class WindowFunction:
    """A window function of ``value``, with the rules for computing it slice by slice."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    counts_copies: bool = False


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def sum_before(value: ColumnOrName) -> WindowFunction:
    """Return the sum over the group's preceding rows, or 0 for its first row."""
    return WindowFunction(
        as_column(value),
        over=lambda value, window: zeroifnull(
            F.sum(value).over(_preceding_frame(window))
        ),
        summarise=lambda value, _: F.sum(value),
        merge=lambda local, carryover: local + zeroifnull(carryover),
        counts_copies=True,
    )


def rows_before() -> WindowFunction:
    """Return the 0-based row number within the group."""
    return sum_before(lit(1))


def max_before(value: ColumnOrName) -> WindowFunction:
    """Return the maximum over the group's preceding rows."""
    return WindowFunction(
        as_column(value),
        over=lambda value, window: F.max(value).over(_preceding_frame(window)),
        summarise=lambda value, _: F.max(value),
        merge=greatest,
    )


def previous_row(*columns: ColumnOrName) -> WindowFunction:
    """Return the previous row's ``columns`` as a struct, or null for the group's first row."""
    return WindowFunction(
        struct(*columns),
        over=lambda value, window: lag(value).over(window),
        summarise=max_by,
        merge=coalesce,
    )


def next_row(*columns: ColumnOrName) -> WindowFunction:
    """Return the next row's ``columns`` as a struct, or null for the group's last row."""
    return WindowFunction(
        struct(*columns),
        over=lambda value, window: lead(value).over(window),
        summarise=min_by,
        merge=coalesce,
    )


def group_size(weight: str | None = None) -> WindowFunction:
    """Return the number of rows in the whole group, counting each row ``weight`` times."""
    return WindowFunction(
        F.col(weight) if weight else lit(1),
        over=lambda value, window: F.sum(value).over(_unbounded_frame(window)),
        summarise=lambda value, _: F.sum(value),
        merge=lambda local, carryover: coalesce(carryover, local),
        counts_copies=True,
    )


def _pick_boundaries(df: DataFrame, count: int) -> list[Row]:
    """Return up to ``count`` sort keys in order, one per hash bucket, with its size as ``rows``."""
    key_hash = xxhash64("_place")
    return (
        df.groupBy(pmod(key_hash, lit(count)))
        .agg(min_by("_place", key_hash).alias("cut"), F.count("*").alias("rows"))
        .orderBy("cut")
        .select("cut.tag", to_json("cut").alias("text"), "rows")
        .take(count)
    )


def _sample_boundaries(df: DataFrame) -> list[Row]:
    """Sample up to ``MAX_BOUNDARIES`` boundaries. They affect partitioning only, never the result.

    A large input is downsampled first, unless it turns out to have far fewer rows than estimated.
    """
    count = min(
        MAX_BOUNDARIES,
        BOUNDARIES_PER_PARTITION * shuffle_partitions(df.sparkSession) - 1,
    )
    sort_keys = df.select("_place")
    fraction = count * _SAMPLED_BYTES_PER_BOUNDARY / max(1, size_in_bytes(sort_keys))
    boundaries = (
        _pick_boundaries(sort_keys.sample(fraction, seed=0), count)
        if fraction < 1
        else []
    )
    return (
        boundaries if len(boundaries) == count else _pick_boundaries(sort_keys, count)
    )


def _large_group_boundaries(boundaries: Sequence[Row]) -> list[Row]:
    """Keep the boundaries of large groups. A group with few boundaries fits in one partition."""
    group_counts = Counter(b.tag for b in boundaries)
    return [b for b in boundaries if group_counts[b.tag] >= _LARGE_GROUP_BOUNDARIES]


def _in_split_group(boundaries: Sequence[Row]) -> Column:
    return F.col("_place.tag").isin(sorted({b.tag for b in boundaries}))


def _has_hot_sort_key(boundaries: Sequence[Row]) -> bool:
    """Detect a bucket skewed by duplicates, which cannot be split and must be dropped first."""
    sizes = [b.rows for b in boundaries]
    return bool(sizes) and max(sizes) > 2 * median_low([0, *sizes]) + _NEGLIGIBLE_ROWS


def _assign_slices(df: DataFrame, boundaries: Sequence[Row]) -> DataFrame:
    """Add ``_slice``, the number of boundaries below the row's sort key; null in unsplit groups.

    This is a binary search with one projection per level, which stays in generated code. The
    boundaries are literals in the plan, so a retried task assigns every row to the same slice.
    """
    # Cast sort keys to the exact type of the parsed boundaries to avoid a copy per comparison.
    sort_key_type = df.schema["_place"].dataType.simpleString()
    sliced = df.withColumns(
        {
            "_place": F.col("_place").cast(sort_key_type),
            "_slice": when(_in_split_group(boundaries), 0),
        }
    )
    for bit in reversed(range(len(boundaries).bit_length())):
        level_json = ",".join(b.text for b in boundaries[2**bit - 1 :: 2 ** (bit + 1)])
        pivot = get(
            from_json(lit(f"[{level_json}]"), f"array<{sort_key_type}>"), "_slice"
        )
        above_pivot = when(pivot < F.col("_place"), 1).otherwise(0)
        sliced = sliced.withColumn("_slice", 2 * F.col("_slice") + above_pivot)
    return sliced


def _compute_carryover(
    sliced: DataFrame,
    boundaries: Sequence[Row],
    funcs: Mapping[str, WindowFunction],
    drop_copies: bool,
) -> DataFrame:
    """Compute the values carried into each slice of a split group from its other slices.

    Each boundary adds at most two summary rows, which bounds the size of the window and the result.
    """
    values = sliced.where(_in_split_group(boundaries)).select(
        "_group",
        "_slice",
        "_place",
        *(f.value.alias(name) for name, f in funcs.items()),
    )
    if drop_copies and any(f.counts_copies for f in funcs.values()):
        values = values.distinct()
    sort_key = F.col("_place")
    window = Window.partitionBy("_group").orderBy("_slice")
    return (
        values.groupBy("_group", "_slice")
        .agg(
            *(
                f.summarise(F.col(name), sort_key).alias(name)
                for name, f in funcs.items()
            )
        )
        .select(
            "_group",
            "_slice",
            *(
                f.over(F.col(name), window).alias(f"_carried_{name}")
                for name, f in funcs.items()
            ),
        )
    )


def _join_carryover(scanned: DataFrame, carryover: DataFrame) -> DataFrame:
    """Join the carryover values to their slices.

    An all-numeric carryover is bounded in size by the number of boundaries, so it is safe to
    broadcast. Strings and structs need a size check first.
    """
    join_keys = ["_group", "_slice"]
    if all(isinstance(field.dataType, NumericType) for field in carryover.schema):
        return scanned.join(broadcast(carryover), join_keys, "left")
    return lookup_join(scanned, materialize(carryover), join_keys, "left")


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *,
    drop_copies: bool = False,
    **funcs: WindowFunction,
) -> DataFrame:
    """Add one column per window function, partitioned by ``keys`` in ascending ``order_by`` order.

    Without keys, all rows form one group. Negate a numeric column to sort it descending. With
    ``drop_copies``, rows that match on ``keys`` and ``order_by`` are duplicates and count once.
    ``df`` is shuffled once, and a few of its columns are scanned up to twice more, so materialize
    it first if it is costly.
    """
    group_key = struct(*keys) if keys else lit(0)
    sort_cols = [as_column(col).alias(f"term_{i}") for i, col in enumerate(order_by)]
    keyed = df.withColumns(
        {
            "_group": group_key,
            "_place": struct(xxhash64(group_key).alias("tag"), *sort_cols),
        }
    )
    sample = _sample_boundaries(keyed)
    boundaries = _large_group_boundaries(sample)
    sliced = _assign_slices(keyed, boundaries)

    window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    scanned = sliced.drop("_group", "_place")
    if drop_copies and _has_hot_sort_key(sample):
        scanned = scanned.distinct()
    elif drop_copies:
        is_first_occurrence = row_number().over(window) == rank().over(window)
        scanned = scanned.withColumn("_is_first", is_first_occurrence).where(
            "_is_first"
        )
    scanned = scanned.withColumns(
        {name: f.over(f.value, window) for name, f in funcs.items()}
    )
    if boundaries:
        carryover = _compute_carryover(sliced, boundaries, funcs, drop_copies)
        scanned = _join_carryover(
            scanned.withColumn("_group", group_key), carryover
        ).withColumns(
            {
                name: f.merge(F.col(name), F.col(f"_carried_{name}"))
                for name, f in funcs.items()
            }
        )
    return scanned.select(*df.columns, *funcs)

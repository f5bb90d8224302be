"""Upsert by key for tables without native ``MERGE`` support."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, max_by, struct

from voltledger.operators.groups import reduce_groups


def collapse_changes(
    changes: DataFrame, key: str, order_by: Sequence[str], count: int = 0
) -> DataFrame:
    """Return one row per key, with its latest values and its earliest ``order_by`` values.

    ``order_by`` names integer columns; rows that match on them are duplicates and count once. Rows
    with a null key are all kept. If ``count``, the approximate row count, is given, a large input
    is repartitioned before any task sorts it.
    """
    # Group null-key rows by their ordering columns so they don't all end up in one task.
    by_key = concat(key, lit("="))
    by_order = concat_ws(",", *reversed(order_by))
    group_key = coalesce(by_key, by_order)
    value_cols = [name for name in changes.columns if name not in order_by]
    first = F.min(struct(*order_by)).alias("first")
    last = max_by(struct(*value_cols), struct(*order_by)).alias("last")

    def collapse(df: DataFrame) -> DataFrame:
        return df.groupBy(group_key).agg(first, last).select("first.*", "last.*")

    return reduce_groups(changes, group_key, collapse, count)


def upsert(
    target: DataFrame, changes: DataFrame, key: str, lasting: Sequence[str]
) -> DataFrame:
    """Upsert ``changes``, which must have the columns of ``target`` and at most one row per key.

    A matched change overwrites all target rows with its key, even with nulls, except in the
    ``lasting`` columns. Unmatched changes are inserted. This uses a single join, which does not
    shuffle a side that is bucketed by the key.
    """
    old, new = col("_old"), col("_new")
    sides = [
        df.select(key, struct(*target.columns).alias(name))
        for df, name in ((target, "_old"), (changes, "_new"))
    ]
    original = coalesce(old, new)
    latest = coalesce(new, old)
    merged = [
        (original if name in lasting else latest)[name].alias(name)
        for name in target.columns
    ]
    return sides[0].join(sides[1], key, "full").select(merged)

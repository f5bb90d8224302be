"""Filtered reads of the stored table, with metrics on the number of rows scanned."""

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from voltledger.schema import KEY
from voltledger.session import run_concurrently
from voltledger.sizing import rows_scanned
from voltledger.sources.buckets import ROWS_PART, find_existing_buckets
from voltledger.sources.snapshots import Snapshot

_SHOWN = (
    "id",
    KEY,
    "county",
    "city",
    "zip_code",
    "latitude",
    "longitude",
    "make",
    "model",
)
_log = logging.getLogger(__name__)


def lookup_by_key(snapshot: Snapshot, key: str) -> DataFrame:
    """Return the rows for a vehicle key, using bucket pruning if the table is bucketed."""
    buckets = find_existing_buckets(
        snapshot, snapshot.spark.range(1).select(lit(key).alias(KEY))
    )
    df = buckets.read() if buckets else snapshot.read(ROWS_PART)
    return df.where(col(KEY) == key)


def lookup_by_values(df: DataFrame, **values: str) -> DataFrame:
    """Return rows matching all given column values. Filters are pushed down to the Parquet scan."""
    return reduce(
        DataFrame.where, (col(name) == value for name, value in values.items()), df
    )


def log_rows_scanned(
    lookups: Mapping[str, DataFrame], table: DataFrame, phase: str
) -> None:
    """Run each lookup and log how many of the table's rows it scanned."""
    scans = (partial(rows_scanned, df) for df in lookups.values())
    total, *scanned_counts = run_concurrently(table.sparkSession, [table.count, *scans])
    for name, scanned in zip(lookups, scanned_counts):
        _log.info(
            "%s, the lookup by %s reads %d of %d rows", phase, name, scanned, total
        )


def union_lookups(lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Union the lookup results, tagging each row with its lookup name."""
    tagged_dfs = (
        df.select(lit(name).alias("lookup"), *_SHOWN) for name, df in lookups.items()
    )
    return reduce(DataFrame.union, tagged_dfs)

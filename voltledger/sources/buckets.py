"""Storage bucketed by vehicle key, so that the cost of a load scales with the data it changes.

Each Spark bucket is one file. A load reads only the buckets containing its keys, joins them without
a shuffle, and leaves the other files untouched. Rows with a null key are never updated, so they are
stored separately as append-only data.
"""

import dataclasses
import math
import re
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, lit, pmod

from voltledger.functions.geo import z_order
from voltledger.schema import KEY, REGISTRATIONS
from voltledger.session import run_concurrently, session_defaults
from voltledger.sizing import bounded_tasks, estimate_shuffle_buffer_rows, size_in_bytes
from voltledger.sources.files import SharedPath
from voltledger.sources.scratch import materialize
from voltledger.sources.snapshots import Snapshot, paths_to_glob

ROWS_PART = "registrations"
LOCATION = "location"
BUCKET_BYTES = 2**27

# A single task sorts each bucket, and a row of 25 bytes on disk takes hundreds in memory.
BUCKET_ROWS = 250_000

_MAX_BUCKETS = "spark.sql.sources.bucketing.maxBuckets"
_BUCKET_FILE = re.compile(r"part-.*_(\d+)\.c\d+[^_/]*parquet")
_GROUPS_PER_FILE, _LEAST_GROUP_ROWS = 64, 200

# Rebucket once the table has doubled, since its buckets then reach the per-task sort limit.
_REBUCKET_GROWTH_FACTOR = 2

# A shuffle map task may buffer this many buckets' worth of rows. Typical splits stay within it.
_MAX_BUFFERED_BUCKETS = 6

# A planned write would replace our sort order with a sort on bucket ID alone.
_PRESERVE_ORDER_SETTINGS = {"spark.sql.optimizer.plannedWrite.enabled": "false"}


@dataclasses.dataclass(frozen=True)
class Layout:
    """Bucketing and sort order settings for the table.

    The bucket count starts at ``min_buckets`` and grows with the table. More buckets make small
    loads cheaper.

    ``order`` lists the sort columns, where ``location`` means Z-order by coordinates. Every load
    writes buckets in this order with small row groups, so selective reads can skip most of them.
    """

    min_buckets: int = 8
    order: Sequence[str] = ()


def _get_layout(snapshot: Snapshot) -> Layout:
    return Layout(**snapshot.properties.get("layout", {}))


def _bucket_id(key: Column | str, count: int) -> Column:
    return pmod(F.hash(key), lit(count))


def _list_bucket_files(snapshot: Snapshot) -> dict[int, str]:
    """Map bucket IDs, parsed from Spark's file names, to paths. Empty buckets have no file."""
    paths = snapshot.parts[ROWS_PART].get("files", [])
    return {int(_BUCKET_FILE.search(path)[1]): path for path in paths}


def _repartition_by_bucket(scan_df: DataFrame, count: int) -> DataFrame:
    """Repartition to one partition per bucket, regardless of the input file layout.

    If a task would buffer too many rows, stage them in small files to parallelise the shuffle.
    """
    if (
        estimate_shuffle_buffer_rows(scan_df, count)
        > _MAX_BUFFERED_BUCKETS * BUCKET_ROWS
    ):
        scan_df = materialize(scan_df, maxRecordsPerFile=BUCKET_ROWS)
    return scan_df.repartition(count, KEY)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only for catalog tables. Dropping an external table keeps its files.
    """
    name = f"voltledger_buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@dataclasses.dataclass(frozen=True)
class BucketSelection:
    """A subset of a table's ``count`` buckets.

    ``chosen`` holds the selected bucket IDs, or None to rebucket the whole table.
    """

    snapshot: Snapshot
    count: int
    chosen: Collection[int] | None = None

    def read(self) -> DataFrame:
        """Read the selected buckets with one partition per bucket."""
        spark = self.snapshot.spark
        files = _list_bucket_files(self.snapshot)
        paths = [
            f"{self.snapshot.location}/{files[n]}"
            for n in self.chosen or ()
            if n in files
        ]
        if not paths:
            predicate = isnotnull(KEY) & lit(self.chosen is None)
            return _repartition_by_bucket(
                self.snapshot.read(ROWS_PART).where(predicate), self.count
            )
        with _temp_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({REGISTRATIONS.toDDL()}) USING parquet "
                f"CLUSTERED BY ({KEY}) INTO {self.count} BUCKETS LOCATION :location",
                {"location": paths_to_glob(paths)},
            )
            return spark.table(name)

    def _write_keyed(self, rows: DataFrame, table_rows: int) -> list[str]:
        spark = self.snapshot.spark
        folder = self.snapshot.new_folder(ROWS_PART)
        options = {"path": f"{self.snapshot.location}/{folder}", "maxRecordsPerFile": 0}
        if sort_cols := [
            z_order() if c == LOCATION else c for c in _get_layout(self.snapshot).order
        ]:
            rows = rows.sortWithinPartitions(*sort_cols)
            rows_per_group = table_rows // (self.count * _GROUPS_PER_FILE)
            options["parquet.block.row.count.limit"] = max(
                _LEAST_GROUP_ROWS, rows_per_group
            )
        with _temp_table_name(spark) as name, session_defaults(
            spark, _PRESERVE_ORDER_SETTINGS
        ):
            rows.write.bucketBy(self.count, KEY).saveAsTable(name, "parquet", **options)
        file_names = SharedPath(spark, options["path"]).names()
        return [
            f"{folder}/{name}" for name in file_names if _BUCKET_FILE.fullmatch(name)
        ]

    def write(
        self, keyed_df: DataFrame, new_null_key_df: DataFrame, **appends: DataFrame
    ) -> Snapshot:
        """Return a draft snapshot with the selected buckets overwritten by ``keyed_df``."""
        snapshot = self.snapshot
        existing_df = self.snapshot.read(ROWS_PART)
        table_rows = existing_df.count() if _get_layout(snapshot).order else 0
        if self.chosen is None:
            null_key_df = existing_df.where(isnull(KEY)).union(new_null_key_df)
            retained_files = []
            write_unbucketed = partial(
                snapshot.write, {ROWS_PART: null_key_df}, appends
            )
        else:
            retained_files = [
                path
                for n, path in _list_bucket_files(snapshot).items()
                if n not in self.chosen
            ]
            write_unbucketed = partial(
                snapshot.write, append={ROWS_PART: new_null_key_df, **appends}
            )
        write_keyed = partial(self._write_keyed, keyed_df, table_rows)
        # A task that shuffles to several hundred buckets buffers its entire input.
        with bounded_tasks(snapshot.spark, rows=0):
            new_files, draft = run_concurrently(
                snapshot.spark, [write_keyed, write_unbucketed]
            )
        draft = draft.with_part(
            ROWS_PART, buckets=self.count, files=[*retained_files, *new_files]
        )
        if len(_list_bucket_files(draft)) != len(retained_files) + len(new_files):
            raise ValueError(
                "the rows must come in one partition for each of these buckets"
            )
        return draft


def _target_bucket_count(snapshot: Snapshot, *incoming_dfs: DataFrame) -> int:
    tables = [snapshot.read(ROWS_PART), *incoming_dfs]
    buckets_by_size = math.ceil(sum(map(size_in_bytes, tables)) / BUCKET_BYTES)
    row_count = reduce(DataFrame.union, (table.select() for table in tables)).count()
    max_buckets = int(snapshot.spark.conf.get(_MAX_BUCKETS))
    return min(
        max_buckets,
        max(
            _get_layout(snapshot).min_buckets,
            buckets_by_size,
            math.ceil(row_count / BUCKET_ROWS),
        ),
    )


def select_all_buckets(snapshot: Snapshot) -> BucketSelection:
    """Select the whole table for rebucketing, with a bucket count based on its current size."""
    return BucketSelection(snapshot, _target_bucket_count(snapshot))


def find_existing_buckets(
    snapshot: Snapshot, rows: DataFrame
) -> BucketSelection | None:
    """Return the current buckets for the keys in ``rows``, or None if the table is unbucketed."""
    if not (num_buckets := snapshot.parts[ROWS_PART].get("buckets")):
        return None
    bucket_ids = (
        rows.where(isnotnull(KEY)).select(_bucket_id(KEY, num_buckets)).distinct()
    )
    return BucketSelection(
        snapshot, num_buckets, {bucket for (bucket,) in bucket_ids.collect()}
    )


def select_buckets_for_keys(snapshot: Snapshot, rows: DataFrame) -> BucketSelection:
    """Select the buckets for the keys in ``rows``, or the whole table if it needs (re)bucketing."""
    target_count = _target_bucket_count(snapshot, rows)
    if target_count > _REBUCKET_GROWTH_FACTOR * snapshot.parts[ROWS_PART].get(
        "buckets", 0
    ):
        return BucketSelection(snapshot, target_count)
    return find_existing_buckets(snapshot, rows)

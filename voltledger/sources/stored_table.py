"""The registrations table, stored as snapshots and registered in the Spark catalog."""

from __future__ import annotations

import dataclasses
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltledger.schema import REGISTRATIONS
from voltledger.session import create_local_df
from voltledger.sources.buckets import ROWS_PART, Layout, select_all_buckets
from voltledger.sources.scratch import scratch_scope
from voltledger.sources.snapshots import Snapshot, paths_to_glob
from voltledger.sources.tables import table_path


class StoredTable:
    """A typed table that is updated atomically by publishing snapshots.

    Each snapshot also stores ``last_id``, the last id allocated to a record.
    ``name`` has the form ``namespace.table``; by default it is derived from the location.
    """

    def __init__(self, spark: SparkSession, location: str, name: str | None = None):
        self.spark = spark
        self.location = str(location)
        self.name = (
            name
            or f"ev_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}.{ROWS_PART}"
        )

    def create(self) -> StoredTable:
        """Create the namespace and an empty table if missing. Existing rows are preserved."""
        snapshot = self.snapshot()
        if ROWS_PART not in snapshot.parts:
            snapshot = self._emptied(snapshot).publish()
        self.spark.sql(
            "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
            {"name": self.name.rpartition(".")[0], "location": snapshot.location},
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({REGISTRATIONS.toDDL()}) "
            "USING parquet LOCATION :location",
            {"name": self.name, "location": paths_to_glob(snapshot.folders(ROWS_PART))},
        )
        self._point_catalog_at(snapshot)
        return self

    def snapshot(self) -> Snapshot:
        """Load the latest published snapshot from disk."""
        return Snapshot.latest(self.spark, self.location)

    def rows(self) -> DataFrame:
        """Read the current snapshot's rows. Later loads do not affect the returned DataFrame."""
        return self.snapshot().read(ROWS_PART)

    def publish(self, draft: Snapshot) -> Snapshot:
        """Commit a draft snapshot and update the table's catalog entry, if it has one."""
        published = draft.publish()
        if self.spark.catalog.tableExists(self.name):
            self._point_catalog_at(published)
        return published

    def import_rows(self, df: DataFrame) -> StoredTable:
        """Reinitialize the table from rows that already have ids. New ids follow the maximum."""
        return self._start_from(
            self._blank(self.snapshot()).write({ROWS_PART: df.to(REGISTRATIONS)})
        )

    def adopt_files(self, path: str) -> StoredTable:
        """Like ``import_rows``, but zero-copy: files are read in place until the first change."""
        return self._start_from(
            self._blank(self.snapshot()).adopt(ROWS_PART, path, REGISTRATIONS)
        )

    def arrange(self, layout: Layout) -> StoredTable:
        """Rewrite the table with the given layout, which all later loads preserve."""
        snapshot = self.snapshot().with_properties(layout=dataclasses.asdict(layout))
        buckets = select_all_buckets(snapshot)
        with scratch_scope():
            self.publish(
                buckets.write(buckets.read(), snapshot.read(ROWS_PART).limit(0))
            )
        return self

    def reset(self) -> None:
        """Truncate the table, clear its load history and restart ids at 1."""
        self.publish(self._emptied(self.snapshot()))

    def _start_from(self, draft: Snapshot) -> StoredTable:
        max_id = draft.read(ROWS_PART).agg(F.max("id")).first()[0]
        self.publish(draft.with_properties(last_id=max_id or 0))
        return self

    def _blank(self, snapshot: Snapshot) -> Snapshot:
        return dataclasses.replace(snapshot, parts={}).with_properties(last_id=0)

    def _emptied(self, snapshot: Snapshot) -> Snapshot:
        return self._blank(snapshot).write(
            {ROWS_PART: create_local_df(self.spark, [], REGISTRATIONS)}
        )

    def _point_catalog_at(self, snapshot: Snapshot) -> None:
        self.spark.sql(
            "ALTER TABLE IDENTIFIER(:name) SET LOCATION :location",
            {"name": self.name, "location": paths_to_glob(snapshot.folders(ROWS_PART))},
        )


def create_working_table(
    spark: SparkSession, data_dir: str, work_dir: str
) -> StoredTable:
    """Create a writable table in ``work_dir``, seeded with the registrations in ``data_dir``."""
    table = StoredTable(spark, f"{work_dir}/table")
    return table.adopt_files(table_path(data_dir, "registrations")).create()

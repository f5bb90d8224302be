"""Stage feeds and exports in a common format: raw records plus a validation status per load.

Validation runs before deduplication by key, so an invalid record rejects its load even if a later
record would supersede it. Staging does not shuffle records, and each export is parsed only once.
"""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    localtimestamp,
    struct,
    when,
)

from voltledger.functions.columns import sum_where
from voltledger.functions.vehicles import has_key
from voltledger.operators.joins import lookup_join
from voltledger.operators.numbering import build_position_bitmap, bitmap_cardinality
from voltledger.plans.loading.cleaning import validate_records, is_valid
from voltledger.schema import KEY, RAW_FIELDS
from voltledger.session import session_defaults
from voltledger.sources.landing import SMALL_FILE_SETTINGS
from voltledger.sources.scratch import materialize
from voltledger.sources.snapshots import Snapshot

LINEAGE_COLUMNS = ("load_id", "record_no")

_LOAD_STATUS_COLUMNS = ("load_id", "loaded_at", "records", "invalid_records", "reason")
_log = logging.getLogger(__name__)


@dataclasses.dataclass(frozen=True)
class StagedLoads:
    """Loads that are ready to be applied.

    ``records`` has ``load_id``, ``record_no`` and the raw fields. ``record_no`` orders records
    within a load: it is the position in an export, or the ``seq`` in a feed, where duplicates of
    a record share the same value.

    ``words`` holds each load's record numbers as bitmap words from ``build_position_bitmap``.

    ``loads`` has ``load_id``, ``loaded_at``, the counts ``records`` and ``invalid_records``, and
    ``reason``, which is null unless the load is rejected. Only loads listed here are applied.
    """

    records: DataFrame
    words: DataFrame
    loads: DataFrame

    def where(self, condition: Column) -> StagedLoads:
        """Filter loads by a predicate on ``load_id``, which is pushed down to the record scan."""
        dfs = (self.records, self.words, self.loads)
        return StagedLoads(*(df.where(condition) for df in dfs))

    def with_verdicts(self, loads: DataFrame) -> StagedLoads:
        """Return a copy with the same records and a filtered or stricter set of load statuses."""
        return dataclasses.replace(
            self, loads=materialize(loads.select(*_LOAD_STATUS_COLUMNS))
        )

    def accepted(self) -> DataFrame:
        """Return the loads that will be applied."""
        return self.loads.where(col("reason").isNull())

    def rejected(self) -> DataFrame:
        """Return the loads that were rejected and will not be applied."""
        return self.loads.where(col("reason").isNotNull())

    def accepted_records(self) -> DataFrame:
        """Return the records that belong to accepted loads."""
        return lookup_join(
            self.records, self.accepted().select("load_id"), ["load_id"], "semi"
        )


def _validate_loads(
    bitmaps: DataFrame, group_cols: Sequence[str], unreadable: Column
) -> DataFrame:
    """Compute the record counts and rejection reason for each load.

    ``unreadable`` is an aggregate expression giving the load's read error, or null if it has none.
    """
    error = F.min(when(~is_valid(), struct("first", "faults")))
    reason = concat(
        lit("record "), error["first"], lit(" has invalid "), error["faults"]
    )
    counts = {
        "records": F.sum(bitmap_cardinality()),
        "invalid_records": sum_where(~is_valid(), bitmap_cardinality()),
    }
    return bitmaps.groupBy(*group_cols).agg(
        *(
            when(unreadable.isNull(), n).otherwise(0).alias(name)
            for name, n in counts.items()
        ),
        coalesce(unreadable, reason).alias("reason"),
    )


def _build_staged_loads(
    records: DataFrame, bitmaps: DataFrame, loads: DataFrame
) -> StagedLoads:
    return StagedLoads(
        records.where(col("record_no").isNotNull()).select(
            *LINEAGE_COLUMNS, *RAW_FIELDS
        ),
        bitmaps.select("load_id", "word", "bits").dropna(),
        materialize(loads.select(*_LOAD_STATUS_COLUMNS)),
    )


def stage_feed(feed: DataFrame, runs: DataFrame | None = None) -> StagedLoads:
    """Stage a record feed. The feed is read again when its loads are applied.

    ``loaded_at`` is the start time of the load's run, or null if the load is missing from ``runs``.
    If ``runs`` is None, all loads get the current timestamp.
    """
    return stage_checked_feed(feed, validate_records(feed), runs)


def stage_checked_feed(
    feed: DataFrame, validated: DataFrame, runs: DataFrame | None = None
) -> StagedLoads:
    """Like ``stage_feed``, but reuse ``load_id``, ``seq`` and ``faults`` from ``validated``."""
    records, validated = (
        df.withColumnRenamed("seq", "record_no") for df in (feed, validated)
    )
    bitmaps = materialize(
        build_position_bitmap(validated, ["load_id", "faults"], "record_no")
    )
    loads = _validate_loads(bitmaps, ["load_id"], unreadable=lit(None))
    if runs is None:
        loads = loads.withColumn("loaded_at", localtimestamp())
    else:
        loads = loads.join(
            runs.withColumnRenamed("started_at", "loaded_at"), "load_id", "left"
        )
    return _build_staged_loads(records, bitmaps, loads)


def stage_exports(df: DataFrame) -> StagedLoads:
    """Stage ``export_records`` output as one load per file, timestamped with its fetch time."""
    load_cols = ("load_id", "loaded_at")
    renamed = df.withColumnsRenamed({"file_id": "load_id", "fetched_at": "loaded_at"})
    with session_defaults(df.sparkSession, SMALL_FILE_SETTINGS):
        records = materialize(validate_records(renamed))
    bitmaps = materialize(
        build_position_bitmap(
            records, [*load_cols, "file_fault", "faults"], "record_no"
        )
    )
    return _build_staged_loads(
        records,
        bitmaps,
        _validate_loads(bitmaps, load_cols, unreadable=F.max("file_fault")),
    )


def publish_export_records(df: DataFrame, location: str) -> DataFrame:
    """Publish ``export_records`` output and a list of unreadable files; return readable records."""
    with session_defaults(df.sparkSession, SMALL_FILE_SETTINGS):
        draft = Snapshot.latest(df.sparkSession, location).write({"records": df})
    file_errors = draft.read("records").select("file_id", "file_fault").dropna()
    file_errors = file_errors.groupBy("file_id").agg(
        F.max("file_fault").alias("file_fault")
    )
    staging = draft.write({"unreadable": file_errors}).publish()
    _log.info("unreadable files are listed in %s", *staging.folders("unreadable"))
    records = staging.read("records").where(col("record_no").isNotNull())
    readable = lookup_join(records, staging.read("unreadable"), ["file_id"], "anti")
    return readable.select("file_id", col("record_no").cast("int"), *RAW_FIELDS)


def reject_repeated_keys(staged: StagedLoads) -> StagedLoads:
    """Also reject loads with duplicate keys instead of keeping the latest record per key."""
    duplicates = (
        staged.records.where(has_key())
        .groupBy("load_id", KEY)
        .agg((F.min("record_no") < F.max("record_no")).alias("is_repeated"))
        .where("is_repeated")
        .groupBy("load_id")
        .agg(format_string("key '%s' is repeated", F.min(KEY)).alias("repeat"))
    )
    loads = staged.loads.join(duplicates, "load_id", "left")
    return staged.with_verdicts(
        loads.withColumn("reason", coalesce("reason", "repeat"))
    )

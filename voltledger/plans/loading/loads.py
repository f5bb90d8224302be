"""Apply staged loads to the stored table.

The result is equivalent to applying each load atomically, in order. The latest record for a key
supplies its values and the first determines its id and creation time, so any number of loads needs
only one merge and one rewrite of the affected buckets.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from voltledger.functions.columns import sum_where
from voltledger.functions.vehicles import has_key
from voltledger.operators.joins import lookup_join
from voltledger.operators.merge import collapse_changes, upsert
from voltledger.operators.numbering import number_positions
from voltledger.plans.loading.cleaning import clean_records
from voltledger.plans.loading.staging import LINEAGE_COLUMNS, StagedLoads
from voltledger.schema import KEY, REGISTRATIONS
from voltledger.sizing import bounded_tasks
from voltledger.sources.buckets import select_buckets_for_keys
from voltledger.sources.scratch import materialize, scratch_scope
from voltledger.sources.snapshots import Snapshot
from voltledger.sources.stored_table import ROWS_PART, StoredTable

LOAD_REPORT = "load_report"

_LOGGED_REJECTIONS = 20
_log = logging.getLogger(__name__)


class DraftedLoads(NamedTuple):
    """An unpublished post-load snapshot and its inserted rows, tagged with ``load_id``."""

    draft: Snapshot
    inserted: DataFrame


def assign_ids(records: DataFrame, staged: StagedLoads, last_id: int) -> DataFrame:
    """Add ``id`` and ``created_at`` to any subset of the distinct accepted records.

    Every accepted record consumes a sequential id after ``last_id``, even if it is not inserted.
    """
    load_times = staged.accepted().select(
        "load_id", col("loaded_at").alias("created_at")
    )
    bitmaps = materialize(lookup_join(staged.words, load_times, ["load_id"]))
    numbered = number_positions(records, bitmaps, *LINEAGE_COLUMNS)
    return numbered.withColumn("id", col("number") + last_id).drop("number")


def describe_rejections(staged: StagedLoads) -> list[str]:
    """Return messages for the first few rejected loads. The saved load report has the full list."""
    rejected = staged.rejected().orderBy("load_id").select("load_id", "reason")
    return [
        f"load {row.load_id}: {row.reason}" for row in rejected.take(_LOGGED_REJECTIONS)
    ]


def _count_and_log_accepted(staged: StagedLoads) -> int:
    total, accepted, rejected = staged.loads.agg(
        zeroifnull(F.sum("records")),
        sum_where(col("reason").isNull(), "records"),
        count("reason"),
    ).first()
    _log.info(
        "%d records offered, %d accepted, %d loads rejected", total, accepted, rejected
    )
    if rejected:
        _log.warning("left out %s", "; ".join(describe_rejections(staged)))
    return accepted


def draft_loads(snapshot: Snapshot, staged: StagedLoads) -> DraftedLoads:
    """Write the upserted table and the load report to a draft snapshot without publishing it."""
    accepted_count = _count_and_log_accepted(staged)
    last_id = snapshot.properties["last_id"]
    existing = snapshot.read(ROWS_PART)
    report = {LOAD_REPORT: staged.loads}
    if not accepted_count:
        empty_df = existing.limit(0).withColumn("load_id", lit(None).cast("long"))
        return DraftedLoads(snapshot.write(append=report), empty_df)

    cleaned = clean_records(
        collapse_changes(
            staged.accepted_records(), KEY, LINEAGE_COLUMNS, accepted_count
        )
    )
    with bounded_tasks(cleaned.sparkSession, accepted_count):
        changes = materialize(assign_ids(cleaned, staged, last_id).drop("record_no"))
    rows = changes.select(REGISTRATIONS.names)
    buckets = select_buckets_for_keys(snapshot, changes)
    keyed_rows = rows.where(has_key()).repartition(buckets.count, KEY)
    target_rows = buckets.read()
    merged = upsert(target_rows, keyed_rows, KEY, lasting=["id", "created_at"])
    draft = buckets.write(merged, rows.where(~has_key()), **report)
    keyed_changes = changes.where(has_key()).repartition(buckets.count, KEY)
    keyed_inserts = keyed_changes.join(
        target_rows.select(KEY).hint("merge"), KEY, "anti"
    )
    inserted = changes.where(~has_key()).unionByName(keyed_inserts)
    return DraftedLoads(
        draft.with_properties(last_id=last_id + accepted_count), inserted
    )


def apply_loads(table: StoredTable, staged: StagedLoads) -> DataFrame:
    """Apply the accepted loads, publish the table, and return the published rows."""
    with scratch_scope():
        return table.publish(draft_loads(table.snapshot(), staged).draft).read(
            ROWS_PART
        )

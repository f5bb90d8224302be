"""Idempotent loading that can resume after a failure at any point.

A ledger of completed loads is published in the same snapshot as the rows, so the two are always
consistent and a restart applies exactly the loads missing from the ledger.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from voltledger.functions.vehicles import has_key
from voltledger.operators.ordered import max_before, ordered_scan, sum_before
from voltledger.plans.loading.loads import draft_loads
from voltledger.plans.loading.staging import StagedLoads
from voltledger.sizing import bounded_tasks
from voltledger.sources.scratch import materialize, scratch_scope
from voltledger.sources.snapshots import Snapshot
from voltledger.sources.stored_table import ROWS_PART, StoredTable

LEDGER = "ledger"


def ledger_entries(
    loads: DataFrame, existing: DataFrame, inserted: DataFrame
) -> DataFrame:
    """Build one ledger entry per load, with running totals over the existing and inserted rows."""
    aggregates = (
        count("*").alias("rows"),
        count_if(~has_key()).alias("keyless"),
        F.max("id").alias("max_id"),
    )
    baseline = existing.agg(*aggregates).first()
    load_stats = loads.join(
        inserted.groupBy("load_id").agg(*aggregates), "load_id", "left"
    )
    with bounded_tasks(load_stats.sparkSession, baseline.rows):
        load_stats = materialize(load_stats.fillna(0, ["rows", "keyless"]))
    running_totals = ordered_scan(
        load_stats,
        [],
        ["load_id"],
        earlier_rows=sum_before("rows"),
        earlier_keyless=sum_before("keyless"),
        earlier_id=max_before("max_id"),
    )
    return running_totals.select(
        "load_id",
        when(col("reason").isNull(), "committed")
        .otherwise("rolled_back")
        .alias("status"),
        "records",
        (col("earlier_rows") + col("rows") + baseline.rows).alias("table_rows"),
        (col("earlier_keyless") + col("keyless") + baseline.keyless).alias(
            "keyless_rows"
        ),
        greatest("earlier_id", "max_id", lit(baseline.max_id)).alias("max_id"),
    )


def pending_loads(snapshot: Snapshot, staged: StagedLoads) -> StagedLoads:
    """Return the loads not yet recorded in the snapshot's ledger as committed or rolled back."""
    if LEDGER not in snapshot.parts:
        return staged
    return staged.with_verdicts(
        staged.loads.join(snapshot.read(LEDGER), "load_id", "anti")
    )


def draft_pending_loads(snapshot: Snapshot, staged: StagedLoads) -> Snapshot | None:
    """Write pending loads and their ledger entries to a draft, or return None if up to date."""
    with scratch_scope():
        staged = pending_loads(snapshot, staged)
        if LEDGER in snapshot.parts and staged.loads.isEmpty():
            return None
        draft, inserted = draft_loads(snapshot, staged)
        entries = ledger_entries(staged.loads, snapshot.read(ROWS_PART), inserted)
        return draft.write(append={LEDGER: entries})


def resume_loads(table: StoredTable, staged: StagedLoads) -> DataFrame:
    """Apply any pending loads and return the published ledger."""
    draft = draft_pending_loads(table.snapshot(), staged)
    if draft is not None:
        table.publish(draft)
    return table.snapshot().read(LEDGER)

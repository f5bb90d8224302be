"""Audit which rows of the stored table a load inserted, updated, rewrote or left unchanged."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from voltledger.operators.joins import lookup_join
from voltledger.plans.loading.loads import apply_loads
from voltledger.plans.loading.staging import StagedLoads
from voltledger.schema import KEY, REGISTRATIONS
from voltledger.sources.snapshots import written_in_version
from voltledger.sources.stored_table import StoredTable

_log = logging.getLogger(__name__)


def apply_and_audit_loads(table: StoredTable, staged: StagedLoads) -> DataFrame:
    """Apply the loads and return every row with its ``load_action`` and a ``rewritten`` flag."""
    baseline = table.snapshot()
    rows = apply_loads(table, staged).withColumn(
        "rewritten", written_in_version() > baseline.version
    )
    accepted_count = (
        table.snapshot().properties["last_id"] - baseline.properties["last_id"]
    )
    counts = rows.agg(count_if("rewritten"), count_if(~col("rewritten"))).first()
    _log.info(
        "%d records offered, %d rows written, %d left in place", accepted_count, *counts
    )

    loaded_keys = (
        staged.accepted_records().select(KEY, lit("updated").alias("action")).distinct()
    )
    insert_action = when(col("id") > baseline.properties["last_id"], "inserted")
    return lookup_join(rows, loaded_keys, [KEY], "left").select(
        *REGISTRATIONS.names,
        coalesce(insert_action, "action", lit("kept")).alias("load_action"),
        "rewritten",
    )

"""Pipeline orchestration: optional reset, table creation, optional load and optional reports."""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from voltledger.plans.loading.loads import LOAD_REPORT, apply_loads, describe_rejections
from voltledger.plans.loading.resuming import pending_loads, resume_loads
from voltledger.plans.loading.staging import StagedLoads
from voltledger.plans.reports.publishing import (
    ReportLimits,
    publish_reports,
    read_report,
)
from voltledger.session import create_local_df, run_concurrently
from voltledger.sources.scratch import scratch_scope
from voltledger.sources.snapshots import Snapshot
from voltledger.sources.stored_table import StoredTable

_RUN_LOG_SCHEMA = (
    "load_id long, status string, offered long, inserted long, updated long, table_rows long, "
    "reported boolean, top_county string, top_county_count long"
)
_log = logging.getLogger(__name__)


class LoadRejected(Exception):
    """Raised when a load is rejected. No rows are loaded; the load report lists every reason."""


@dataclass(frozen=True)
class RunOptions:
    """Options that control which stages a run executes.

    With ``skip_rejected``, rejected loads do not fail the run. With ``resume``, completed loads
    are recorded in the table's ledger, and loads already recorded there are skipped.
    """

    reset: bool = False
    skip_load: bool = False
    skip_reports: bool = False
    skip_rejected: bool = False
    resume: bool = False
    limits: ReportLimits = ReportLimits()


def update_table(
    table: StoredTable, stage_fn: Callable[[], StagedLoads], options: RunOptions
) -> None:
    """Run the reset, create and load stages. ``stage_fn`` reads the source only when loading."""
    if options.reset:
        table.reset()
    table.create()
    if options.skip_load:
        return
    with scratch_scope():
        staged = (
            pending_loads(table.snapshot(), stage_fn())
            if options.resume
            else stage_fn()
        )
        rejections = [] if options.skip_rejected else describe_rejections(staged)
        if rejections:
            table.publish(
                table.snapshot().write(append={LOAD_REPORT: staged.rejected()})
            )
            raise LoadRejected("; ".join(rejections))
        load_fn = resume_loads if options.resume else apply_loads
        load_fn(table, staged)


def run_once(
    table: StoredTable,
    stage_fn: Callable[[], StagedLoads],
    reports_dir: str,
    options: RunOptions = RunOptions(),
) -> Snapshot | None:
    """Run the pipeline and return its published reports, if any. Stops at the first failure."""
    update_table(table, stage_fn, options)
    if options.skip_reports:
        return None
    return publish_reports(table.rows(), reports_dir, options.limits)


def _run_scheduled_load(
    table: StoredTable, staged: StagedLoads, run: Row, rows: int
) -> dict[str, Any]:
    """Update the table and return the run's initial log entry. ``rows`` is the prior row count."""
    status = "skipped" if run.skip_load else "loaded"
    try:
        stage_fn = partial(staged.where, col("load_id") == run.load_id)
        update_table(table, stage_fn, RunOptions(run.do_reset, run.skip_load))
    except LoadRejected as exc:
        _log.error("run %d failed: %s", run.load_id, exc)
        status = "failed"

    rows_before = 0 if run.do_reset else rows
    inserted = table.rows().count() - rows_before if status == "loaded" else 0
    return {
        "load_id": run.load_id,
        "status": status,
        "offered": 0 if run.skip_load else run.records,
        "inserted": inserted,
        "updated": run.records - inserted if status == "loaded" else 0,
        "table_rows": rows_before + inserted,
        "reported": status != "failed" and not run.skip_reports,
    }


def _publish_scheduled_reports(
    entry: dict[str, Any], rows: DataFrame, reports_dir: str
) -> dict[str, Any]:
    """Publish a run's reports, if any, and return its completed log entry."""
    if not entry["reported"]:
        return entry
    reports = publish_reports(rows, f"{reports_dir}/run-{entry['load_id']}")
    county, vehicle_count = read_report(reports, "top_counties").first() or (None, None)
    return {**entry, "top_county": county, "top_county_count": vehicle_count}


def run_schedule(
    table: StoredTable, staged: StagedLoads, runs: DataFrame, reports_dir: str
) -> DataFrame:
    """Execute the runs in order, each with its own load, and return one log row per run.

    A failed run does not stop later ones. Reports are written to ``reports_dir/run-<load_id>``.
    They read an immutable snapshot, so the next load can run concurrently with them. Intermediate
    snapshots are cleaned up at the end.
    """
    initial_snapshot = table.snapshot()
    record_counts = staged.loads.select("load_id", "records")
    schedule = (
        runs.drop("started_at")
        .join(record_counts, "load_id", "left")
        .fillna(0)
        .orderBy("load_id")
    )

    def load_and_yield_report_tasks() -> Iterator[Callable[[], dict[str, Any]]]:
        row_count = table.rows().count()
        for run in schedule.toLocalIterator():
            entry = _run_scheduled_load(table, staged, run, row_count)
            row_count = entry["table_rows"]
            yield partial(_publish_scheduled_reports, entry, table.rows(), reports_dir)

    log_entries = run_concurrently(table.spark, load_and_yield_report_tasks())
    table.snapshot().free_superseded(initial_snapshot)
    return create_local_df(
        table.spark, log_entries, StructType.fromDDL(_RUN_LOG_SCHEMA)
    )

"""Entry points for load jobs that read their input tables from a data directory.

Inputs are never modified. Each job writes under ``out_dir``, which defaults to a new directory in
the session's shared checkpoint directory.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx

from voltledger.functions.geo import z_order
from voltledger.plans.geography.grids import BoundingBox
from voltledger.plans.loading import holding, lookups, record_log
from voltledger.plans.loading.cleaning import validate_records, clean_records, is_valid
from voltledger.plans.loading.clustering import cluster_table
from voltledger.plans.loading.loads import apply_loads
from voltledger.plans.loading.quarantine import load_valid_records
from voltledger.plans.loading.resuming import draft_pending_loads, resume_loads
from voltledger.plans.loading.runs import RunOptions, run_once, run_schedule
from voltledger.plans.loading.small_load import apply_and_audit_loads
from voltledger.plans.loading.staging import (
    StagedLoads,
    publish_export_records,
    stage_exports,
    stage_feed,
)
from voltledger.plans.reports.publishing import stack_reports
from voltledger.schema import RAW_FIELDS
from voltledger.sources.buckets import LOCATION, Layout
from voltledger.sources.compaction import TARGET_FILE_BYTES
from voltledger.sources.landing import land_downloads, land_exports, read_landed_records
from voltledger.sources.scratch import job_folder
from voltledger.sources.stored_table import StoredTable, create_working_table
from voltledger.sources.tables import (
    deduplicate_records,
    read_download_chunks,
    read_export_archive,
    read_feed,
    read_load_runs,
    read_pending_records,
    read_registrations,
)

_log = logging.getLogger(__name__)


def _landed_records(spark: SparkSession, data_dir: str, job_dir: str) -> DataFrame:
    land_exports(read_export_archive(spark, data_dir), f"{job_dir}/landing")
    return read_landed_records(spark, f"{job_dir}/landing")


def _staged_feed(spark: SparkSession, data_dir: str) -> StagedLoads:
    return stage_feed(read_feed(spark, data_dir), read_load_runs(spark, data_dir))


def _populate_table(spark: SparkSession, data_dir: str, job_dir: str) -> StoredTable:
    table = StoredTable(spark, f"{job_dir}/table").create()
    return table.import_rows(read_registrations(spark, data_dir))


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated feed records with typed columns and an ``is_valid`` flag."""
    records = deduplicate_records(read_feed(spark, data_dir), "load_id", *RAW_FIELDS)
    return (
        clean_records(validate_records(records))
        .withColumn("is_valid", is_valid())
        .drop("faults")
    )


def read_export_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land the exports, stage their records as named raw fields, and report unreadable files."""
    job_dir = job_folder(spark, out_dir)
    return publish_export_records(
        _landed_records(spark, data_dir, job_dir), f"{job_dir}/staging"
    )


def create_stored_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create and populate the table, rerun its idempotent setup, and read it by name."""
    table = _populate_table(spark, data_dir, job_folder(spark, out_dir))
    return spark.table(table.create().name)


def cluster_by_location(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Z-order the stored table so that coordinate lookups can skip most files."""
    return cluster_table(
        create_working_table(spark, data_dir, job_folder(spark, out_dir)), z_order()
    )


def load_export_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert every valid JSON export into the stored table and return the updated table."""
    job_dir = job_folder(spark, out_dir)
    table = create_working_table(spark, data_dir, job_dir)
    return apply_loads(table, stage_exports(_landed_records(spark, data_dir, job_dir)))


def load_feed_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert every valid feed load into the stored table and return the updated table."""
    table = create_working_table(spark, data_dir, job_folder(spark, out_dir))
    return apply_loads(table, _staged_feed(spark, data_dir))


def full_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Truncate the stored table and rebuild it from the feed, restarting ids at 1."""
    table = _populate_table(spark, data_dir, job_folder(spark, out_dir))
    staged = _staged_feed(spark, data_dir)
    table.reset()
    return apply_loads(table, staged)


def load_with_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's valid records, quarantine the rest, and return each record's outcome."""
    table = create_working_table(spark, data_dir, job_folder(spark, out_dir))
    return load_valid_records(table, read_feed(spark, data_dir))


def resume_stopped_loads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate recovery from a crash between writing and publishing, and return the ledger.

    The first half of the loads is completed, and the rest is written but never published. The job
    then restarts twice, recovering its state from the table location alone. The first restart
    completes the pending loads and the second is a no-op.
    """
    table = create_working_table(spark, data_dir, job_folder(spark, out_dir))
    staged = _staged_feed(spark, data_dir)
    median_load_id = staged.loads.agg(percentile_approx("load_id", 0.5)).first()[0]
    resume_loads(table, staged.where(col("load_id") <= median_load_id))
    draft_pending_loads(table.snapshot(), staged)
    _log.info(
        "stopped before publishing; readers still see %d rows", table.rows().count()
    )

    resume_loads(StoredTable(spark, table.location), staged)
    return resume_loads(StoredTable(spark, table.location), staged)


def run_scheduled_loads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Execute the scheduled runs with their configured flags and return the run log."""
    job_dir = job_folder(spark, out_dir)
    return run_schedule(
        create_working_table(spark, data_dir, job_dir),
        _staged_feed(spark, data_dir),
        read_load_runs(spark, data_dir),
        f"{job_dir}/reports",
    )


def exports_to_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all JSON exports into an empty table and return the union of its six reports."""
    job_dir = job_folder(spark, out_dir)
    reports = run_once(
        StoredTable(spark, f"{job_dir}/table"),
        lambda: stage_exports(_landed_records(spark, data_dir, job_dir)),
        f"{job_dir}/reports",
        RunOptions(reset=True, skip_rejected=True),
    )
    return stack_reports(reports)


def load_one_large_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land each full registry download as a single file and upsert it atomically."""
    job_dir = job_folder(spark, out_dir)
    land_downloads(read_download_chunks(spark, data_dir), f"{job_dir}/landing")
    staged = stage_exports(read_landed_records(spark, f"{job_dir}/landing"))
    return apply_loads(create_working_table(spark, data_dir, job_dir), staged)


def hold_drifting_loads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fields: Sequence[str] = holding.REPORTED_FIELDS,
    threshold: float = 0.1,
) -> DataFrame:
    """Upsert the pending loads, holding back any whose value distributions have drifted."""
    table = create_working_table(spark, data_dir, job_folder(spark, out_dir))
    pending = read_pending_records(spark, data_dir)
    return holding.load_unless_drifted(table, pending, fields, threshold)


def upsert_small_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, buckets: int = 128
) -> DataFrame:
    """Upsert the latest valid export after all the others and report which rows it rewrote."""
    job_dir = job_folder(spark, out_dir)
    table = create_working_table(spark, data_dir, job_dir)
    staged = stage_exports(_landed_records(spark, data_dir, job_dir))
    latest_load_id = (
        staged.accepted().where("records > 0").agg(F.max("load_id")).first()[0]
    )
    is_latest = col("load_id").eqNullSafe(latest_load_id)
    apply_loads(table, staged.where(~is_latest))
    return apply_and_audit_loads(
        table.arrange(Layout(buckets)), staged.where(is_latest)
    )


def lookups_after_loads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    key: str = "999999999",
    box: BoundingBox = BoundingBox(),
    county: str = "Prellugarth",
    zip_code: str = "70624",
    city_model: tuple[str, str, str] = ("Orvicombe", "ORVELVION", "VASKIXOR"),
) -> DataFrame:
    """Load the feed into a table clustered by location and return the results of five lookups."""
    table = create_working_table(spark, data_dir, job_folder(spark, out_dir))
    city, make, model = city_model

    def run_lookups(phase: str) -> DataFrame:
        rows = table.rows()
        results = {
            "key": lookups.lookup_by_key(table.snapshot(), key),
            "box": rows.where(box.contains()),
            "county": lookups.lookup_by_values(rows, county=county),
            "zip": lookups.lookup_by_values(rows, zip_code=zip_code),
            "city_model": lookups.lookup_by_values(
                rows, city=city, make=make, model=model
            ),
        }
        lookups.log_rows_scanned(results, rows, phase)
        return lookups.union_lookups(results)

    table.arrange(Layout(order=[LOCATION]))
    run_lookups("before the loads")
    apply_loads(table, _staged_feed(spark, data_dir))
    return run_lookups("after the loads")


def compact_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Append each feed load, compact small files, and return control totals before and after."""
    snapshot = record_log.append_loads(
        read_feed(spark, data_dir), job_folder(spark, out_dir)
    )
    return record_log.compact_twice(snapshot, target_bytes)

"""Tests for how loads update the stored table and which outputs they write to disk."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, input_file_name, lit, regexp_replace

from tests.builders import START, record, collect_rows, run
from tests.comparing import assert_matches_definition, assert_same_rows, connect_duckdb
from voltledger.definitions import sql_definition
from voltledger.plans.history.fleet import archive_missing_vehicles
from voltledger.plans.loading import queries
from voltledger.plans.loading.loads import LOAD_REPORT, apply_loads
from voltledger.plans.loading.quarantine import QUARANTINE, load_valid_records
from voltledger.plans.loading.resuming import draft_pending_loads, resume_loads
from voltledger.plans.loading.runs import LoadRejected, RunOptions, run_once
from voltledger.plans.loading.staging import reject_repeated_keys, stage_feed
from voltledger.plans.quality.keyless import remove_keyless_duplicates
from voltledger.schema import KEY
from voltledger.sources.snapshots import Snapshot
from voltledger.sources.stored_table import StoredTable


@pytest.fixture
def table(spark, frames, tmp_path):
    rows = [{KEY: key, "city": city, "created_at": START} for key, city in ("AX", "BY")]
    return (
        StoredTable(spark, tmp_path / "table")
        .create()
        .import_rows(frames.vehicles(*rows))
    )


def collect_table_rows(table, *columns):
    return collect_rows(table.rows().orderBy("id"), "id", KEY, "city", *columns)


def test_upsert_keeps_latest_values_and_original_id_and_created_at(frames, table):
    feed_df = frames.feed(
        record(10, "A", city="Z"),
        record(20, "C", city="P"),
        record(20, "C", city="P"),
        record(30, None, city="Q"),
        record(1, "C", load_id=2, city="R"),
        record(2, "A", load_id=2),
        record(3, None, load_id=2, city="Q"),
        record(4, "", load_id=3),
    )
    apply_loads(table, stage_feed(feed_df, frames.runs(run(1), run(2))))
    assert collect_table_rows(table, "created_at") == [
        (1, "A", None, START),
        (2, "B", "Y", START),
        (4, "C", "R", run(1)["started_at"]),
        (5, None, "Q", run(1)["started_at"]),
        (8, None, "Q", run(2)["started_at"]),
        (9, "", None, None),
    ]


def test_reapplied_load_duplicates_only_null_key_records(frames, table):
    staged = stage_feed(
        frames.feed(record(1, None, city="Q"), record(2, "C", city="W"))
    )
    for _ in range(2):
        apply_loads(table, staged)
    assert collect_table_rows(table)[2:] == [
        (3, None, "Q"),
        (4, "C", "W"),
        (5, None, "Q"),
    ]


def test_invalid_record_rejects_load_even_if_superseded(frames, table):
    feed_df = frames.feed(
        record(1, "C", ev_type="Hydrogen"),
        record(2, "C"),
        record(3, "D", load_id=2),
        record(4, "A", load_id=2, base_msrp="1e10", electric_range="2147483648"),
        record(5, "E", load_id=3),
        record(6, "E", load_id=3),
        record(7, "F", load_id=4),
    )
    apply_loads(table, reject_repeated_keys(stage_feed(feed_df)))
    assert collect_table_rows(table) == [(1, "A", "X"), (2, "B", "Y"), (3, "F", None)]
    assert collect_rows(
        table.snapshot().read(LOAD_REPORT).orderBy("load_id"), "records", "reason"
    ) == [
        (2, "record 1 has invalid ev_type"),
        (2, "record 4 has invalid base_msrp,electric_range"),
        (2, "key 'E' is repeated"),
        (1, None),
    ]


def test_failed_run_commits_reset_and_skips_reports(frames, table, tmp_path):
    def stage_invalid_feed():
        return stage_feed(frames.feed(record(1, "C", ev_type=" ")))

    with pytest.raises(LoadRejected, match="ev_type"):
        run_once(
            table, stage_invalid_feed, tmp_path / "reports", RunOptions(reset=True)
        )
    assert table.rows().isEmpty() and not (tmp_path / "reports").exists()


def test_every_rejected_file_is_reported_once_with_its_reason(spark, odd_dir, tmp_path):
    queries.load_export_files(spark, odd_dir, tmp_path)
    report_df = Snapshot.latest(spark, tmp_path / "table").read(LOAD_REPORT)
    status = regexp_replace(coalesce("reason", lit("ok")), "record.*", "invalid")
    audit = connect_duckdb(odd_dir).sql(sql_definition("audit_export_files"))
    assert_same_rows(
        collect_rows(report_df, "load_id", status, "records"),
        audit.select("file_id, status, ifnull(records, 0)").fetchall(),
    )


def test_staging_lists_unreadable_files(spark, odd_dir, tmp_path):
    queries.read_export_records(spark, odd_dir, tmp_path)
    sections = connect_duckdb(odd_dir).sql(sql_definition("export_sections"))
    assert_same_rows(
        Snapshot.latest(spark, tmp_path / "staging").read("unreadable").collect(),
        sections.filter("file_fault IS NOT NULL")
        .select("file_id, file_fault")
        .fetchall(),
    )


def test_uncommitted_load_is_not_visible_and_is_applied_once_on_resume(
    spark, frames, table
):
    staged = stage_feed(
        frames.feed(record(1, None), record(2, "A"), record(3, None, load_id=2))
    )
    resume_loads(table, staged.where(col("load_id") == 1))
    committed_snapshot = table.snapshot()
    assert draft_pending_loads(committed_snapshot, staged) is not None
    assert table.snapshot() == committed_snapshot and table.rows().count() == 3

    reopened_table = StoredTable(spark, table.location)
    ledger = collect_rows(resume_loads(reopened_table, staged).orderBy("load_id"))
    assert ledger == [(1, "committed", 2, 3, 1, 3), (2, "committed", 1, 4, 2, 5)]
    final_snapshot = reopened_table.snapshot()
    resume_loads(reopened_table, staged)
    assert reopened_table.snapshot() == final_snapshot


def test_resumed_loads_match_uninterrupted_run(spark, odd_dir, tmp_path):
    queries.resume_stopped_loads(spark, odd_dir, tmp_path)
    resumed_df = StoredTable(spark, tmp_path / "table").rows()
    assert_matches_definition(resumed_df, "load_feed_records", odd_dir)


def test_quarantined_records_keep_raw_values_and_do_not_overwrite_rows(frames, table):
    feed_df = frames.feed(
        record(1, "A", city="Z", base_msrp="1,5"),
        record(2, "A", city="bad", base_msrp=" 1e10", ev_type="?"),
        record(3, None, city="Q"),
        record(3, None, city="Q"),
    )
    load_valid_records(table, feed_df)
    assert collect_table_rows(
        table, "base_msrp", col("created_at") == lit(str(START))
    ) == [
        (1, "A", "Z", Decimal(15), True),
        (2, "B", "Y", None, True),
        (4, None, "Q", None, False),
    ]
    quarantine_df = table.snapshot().read(QUARANTINE)
    assert collect_rows(quarantine_df, "seq", "base_msrp", "reasons") == [
        (2, " 1e10", "base_msrp,ev_type")
    ]


def test_archiving_moves_missing_vehicles_and_is_idempotent(frames, table):
    table.import_rows(frames.vehicles({KEY: "A"}, {KEY: "B"}, {KEY: None}, {KEY: "B"}))
    feed_df = frames.feed(record(1, "A"), record(2, " B"), record(3, None))
    for _ in range(2):
        assert sorted(collect_rows(archive_missing_vehicles(table, feed_df), "id")) == [
            (2,),
            (4,),
        ]
        assert collect_table_rows(table) == [(1, "A", None), (3, None, None)]


def test_keyless_deduplication_is_idempotent(frames, table):
    table.import_rows(frames.vehicles({}, {}, {"city": ""}, {KEY: ""}, {KEY: ""}))
    assert collect_rows(remove_keyless_duplicates(table)) == [(2, 1, 2)]
    assert remove_keyless_duplicates(table).isEmpty()
    assert [row[0] for row in collect_table_rows(table)] == [1, 3, 4, 5]


def test_clustering_enables_file_skipping_for_small_bounding_box(
    spark, medium_dir, settings
):
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        clustered_df = queries.cluster_by_location(spark, medium_dir)

    def overlaps(column, low, high):
        return (F.min(column) <= high) & (F.max(column) >= low)

    files_df = clustered_df.groupBy(input_file_name()).agg(
        (
            overlaps("latitude", 47.2, 47.4) & overlaps("longitude", -122.6, -122.4)
        ).alias("is_read")
    )
    assert files_df.count() == 8 and files_df.where("is_read").count() <= 3

"""Test that per-task data size and shuffle volume stay bounded as tables grow."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import isnotnull

from tests.builders import (
    START,
    build_export_json,
    export_files,
    record,
    collect_rows,
    run,
    write_tables,
)
from voltledger import sizing
from voltledger.plans.history.fleet import archive_missing_vehicles
from voltledger.plans.loading import loads, queries, resuming
from voltledger.plans.models.identities import resolve_identities
from voltledger.schema import KEY
from voltledger.sources import buckets, landing, scratch
from voltledger.sources.snapshots import Snapshot
from voltledger.sources.stored_table import StoredTable


@pytest.fixture
def data_dir(tmp_path):
    """Write a dataset with 400 existing vehicles and the same 40 new vehicles in every source."""
    existing_rows = [{"id": n, KEY: str(n), "state": "WA"} for n in range(400)]
    feed = [record(n, str(n), state="WA") for n in range(400, 440)]
    id_ranges = (range(400, 420), range(420, 440))
    exports = export_files(
        *(build_export_json([KEY], [[str(n)] for n in ids]) for ids in id_ranges)
    )
    return write_tables(
        tmp_path / "data",
        registrations=existing_rows,
        feed_records=feed,
        pending_records=feed,
        export_files=exports,
        load_runs=[run(1, skip_reports=True)],
    )


@pytest.fixture
def assert_small_buckets(spark, data_dir, tmp_path, monkeypatch):
    """Run a load job with a 20-row bucket target and check sizes (8 buckets would hold 55 each)."""

    def run_and_check(job, **options):
        monkeypatch.setattr(buckets, "BUCKET_ROWS", 20, raising=False)
        job(spark, data_dir, str(tmp_path / "out"), **options)
        files = (
            StoredTable(spark, tmp_path / "out/table")
            .snapshot()
            .parts[buckets.ROWS_PART]["files"]
        )
        row_counts = [
            pq.read_metadata(tmp_path / "out/table" / name).num_rows for name in files
        ]
        assert sum(row_counts) == 440 and max(row_counts) <= 40

    return run_and_check


def test_spatially_clustered_table_scales_buckets_with_row_count(assert_small_buckets):
    assert_small_buckets(queries.lookups_after_loads)


def test_load_with_quarantine_reduces_records_across_many_tasks(
    spark, assert_small_buckets, settings, monkeypatch
):
    file_counts = []

    def materialize_spy(df):
        materialized_df = scratch.materialize(df)
        file_counts.append(len(materialized_df.inputFiles()))
        return materialized_df

    monkeypatch.setattr(sizing, "TASK_ROWS", 2, raising=False)
    monkeypatch.setattr(loads, "materialize", materialize_spy)
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        original_conf = dict(spark.conf.getAll)
        assert_small_buckets(queries.load_with_quarantine)
        assert file_counts[-1] > 12 and dict(spark.conf.getAll) == original_conf


def test_ledger_key_comparison_scales_shuffle_partitions(
    spark, assert_small_buckets, monkeypatch
):
    partition_counts = []

    def materialize_spy(df):
        partition_counts.append(int(spark.conf.get("spark.sql.shuffle.partitions")))
        return scratch.materialize(df)

    monkeypatch.setattr(sizing, "TASK_ROWS", 20, raising=False)
    monkeypatch.setattr(resuming, "materialize", materialize_spy)
    assert_small_buckets(queries.resume_stopped_loads)
    assert max(partition_counts) == 20


def test_feed_load_scales_buckets_with_row_count(assert_small_buckets):
    assert_small_buckets(queries.load_feed_records)


def test_export_load_scales_buckets_with_row_count(assert_small_buckets):
    assert_small_buckets(queries.load_export_files)


def test_small_load_uses_more_than_minimum_bucket_count(assert_small_buckets):
    assert_small_buckets(queries.upsert_small_load, buckets=8)


def test_small_and_large_exports_share_one_streaming_source(spark, tmp_path):
    (inbox := tmp_path / "inbox").mkdir()
    (inbox / "1.json").write_text("{}")
    (inbox / "2.json").write_text(" " * 100)
    files_df = landing.stream_landed_exports(spark, inbox, chunk_bytes=1)
    actual = []

    def collect_batch(batch_df, _):
        actual.extend(
            collect_rows(batch_df, "file_id", "body", "length", isnotnull("uri"))
        )

    writer = files_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    query = writer.foreachBatch(collect_batch).trigger(availableNow=True).start()
    query.awaitTermination()
    assert sorted(actual) == [(1, "{}", None, False), (2, None, 100, True)]
    assert len(query.lastProgress["sources"]) == 1


def test_downloads_are_reassembled_without_sorting_chunk_content(
    frames, tmp_path, monkeypatch
):
    original_write = landing._write_files
    row_sizes = []

    def write_files_spy(chunks_df, folder, **options):
        row_sizes.extend(len(str(row)) for row in chunks_df.collect())
        original_write(chunks_df, folder, **options)

    monkeypatch.setattr(landing, "_write_files", write_files_spy)
    chunks = [f"{n}é" * 2000 * (n != 4) for n in range(12)]
    rows = [
        (n % 2, n, START, chunks[n]) for n in (7, 2, 9, 0, 11, 4, 1, 6, 3, 10, 5, 8)
    ]
    schema = "download_id long, chunk_id long, fetched_at timestamp_ntz, content string"
    landing.land_downloads(frames.of(schema, rows).repartition(3), tmp_path / "in box")
    file_contents = [
        path.read_bytes() for path in sorted((tmp_path / "in box").iterdir())
    ]
    assert file_contents == [
        "".join(chunks[download_id::2]).encode() for download_id in (0, 1)
    ]
    assert len(row_sizes) == 12 and max(row_sizes) < 1000


def test_drift_checked_load_scales_buckets_with_row_count(assert_small_buckets):
    assert_small_buckets(queries.hold_drifting_loads, fields=["state"])


def test_keyed_vehicle_fingerprints_are_not_materialized(frames, any_size, monkeypatch):
    original_write, row_counts = scratch._write, []

    def write_spy(df, owner):
        written_df = original_write(df, owner)
        row_counts.append(written_df.count())
        return written_df

    monkeypatch.setattr(scratch, "_write", write_spy)
    shared_fields = {"base_msrp": "5", "zip_code": "1", "city": "Birchwood"}
    keyed_records = (
        record(n, str(n), vin_1_10="TWIN", **shared_fields) for n in range(3, 51)
    )
    matching_pair = [
        record(1, "1", vin_1_10="AAAA", **shared_fields),
        record(2, None, vin_1_10="AAAA", **shared_fields),
    ]
    resolved_df = resolve_identities(
        frames.vehicles(), frames.feed(*matching_pair, *keyed_records)
    )
    expected = [(n, f"key:{1 if n == 2 else n}") for n in range(1, 51)]
    assert sorted(collect_rows(resolved_df, "record_id", "vehicle_id")) == expected
    assert max(row_counts) == 50


def test_scheduled_loads_scale_buckets_with_row_count(assert_small_buckets):
    assert_small_buckets(queries.run_scheduled_loads)


def test_archiving_does_not_shuffle_table_per_output(
    frames, any_size, tmp_path, monkeypatch
):
    original_write, plans = Snapshot.write, []

    def write_spy(snapshot, replace, append):
        output_dfs = [*replace.values(), *append.values()]
        plans.extend(
            df._jdf.queryExecution().executedPlan().toString() for df in output_dfs
        )
        return original_write(snapshot, replace, append)

    base_df = frames.vehicles(
        {"id": 1}, *({"id": n // 2, KEY: str(n)} for n in range(300))
    )
    table = StoredTable(frames.spark, tmp_path).import_rows(base_df.repartition(2))
    monkeypatch.setattr(Snapshot, "write", write_spy)
    archive_df = archive_missing_vehicles(
        table, frames.feed(*(record(n, str(n)) for n in range(0, 300, 3)))
    )
    assert sorted(collect_rows(archive_df, KEY)) == sorted(
        (str(n),) for n in range(300) if n % 3
    )
    assert (
        table.rows().count() == 101
        and base_df.exceptAll(table.rows().union(archive_df)).isEmpty()
    )
    assert len(plans) == 2 and not any("hashpartitioning" in plan for plan in plans)

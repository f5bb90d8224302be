"""Tests that a load keeps rows per task and per Parquet row group bounded as its input grows."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from tests.builders import (
    build_export_json,
    export_files,
    record,
    collect_rows,
    run,
    write_tables,
)
from voltledger import sizing
from voltledger.operators import joins
from voltledger.plans.loading import holding, queries
from voltledger.schema import KEY
from voltledger.session import session_defaults
from voltledger.sources import buckets
from voltledger.sources.files import SharedPath
from voltledger.sources.stored_table import StoredTable


def find_pre_shuffle_operators(node, ancestors=()):
    """Yield sorts and aggregates that read vehicle keys from a Parquet scan before any shuffle."""
    name, children = node.nodeName(), node.children()
    if name.startswith("Scan parquet") and KEY in node.schema().fieldNames():
        yield from (
            op for op in ancestors if re.match(f"Sort|HashAggregate.*{KEY}", op)
        )
    stage_operators = () if "Exchange" in name else (*ancestors, node.simpleString(100))
    for index in range(children.size()):
        yield from find_pre_shuffle_operators(children.apply(index), stage_operators)


@pytest.fixture
def unbounded_steps(monkeypatch):
    """Collect pre-shuffle sorts and aggregates from all Parquet writes, at 20 rows per task."""
    original_write = DataFrameWriter.parquet
    operators = []

    def spy_write(writer, path):
        plan = writer._df._jdf.queryExecution().executedPlan()
        is_adaptive = plan.nodeName() == "AdaptiveSparkPlan"
        operators.extend(
            find_pre_shuffle_operators(plan.initialPlan() if is_adaptive else plan)
        )
        original_write(writer, path)

    monkeypatch.setattr(sizing, "TASK_ROWS", 20)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return operators


@pytest.fixture
def dealt_files(monkeypatch):
    """Map each input file of a bucketed write to the row count of its largest row group."""
    original_write = buckets.BucketSelection._write_keyed
    max_row_group_sizes = {}

    def spy_write(selection, df, *args):
        for uri in df.inputFiles():
            row_groups = pq.read_metadata(uri).to_dict()["row_groups"]
            max_row_group_sizes[uri] = max(
                (group["num_rows"] for group in row_groups), default=0
            )
        return original_write(selection, df, *args)

    monkeypatch.setattr(buckets.BucketSelection, "_write_keyed", spy_write)
    return max_row_group_sizes


def test_feed_is_shuffled_before_sorting(spark, tmp_path, unbounded_steps):
    keys = ["hot", None, "", "7", *["hot"] * 30, "7", None]
    feed = [record(seq, key, city=str(seq)) for seq, key in enumerate(keys, 1)]
    data_dir = write_tables(tmp_path / "data", feed_records=feed * 2)
    loaded_df = queries.load_feed_records(spark, data_dir, str(tmp_path / "out"))
    expected = [
        (1, "hot", "34"),
        (2, None, "2"),
        (3, "", "3"),
        (4, "7", "35"),
        (36, None, "36"),
    ]
    assert sorted(collect_rows(loaded_df, "id", KEY, "city")) == expected
    assert unbounded_steps == []


def test_bounded_partitions_are_not_coalesced(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 100)
    row_count = 300 * spark.sparkContext.defaultParallelism
    with sizing.bounded_tasks(spark, row_count):
        partition_ids = collect_rows(
            spark.range(row_count).repartition("id"), spark_partition_id()
        )
    assert max(map(partition_ids.count, set(partition_ids))) < 200


def test_exports_are_shuffled_before_sorting(spark, tmp_path, unbounded_steps):
    records = [[str(n % 15), str(n)] for n in range(45)]
    exports = export_files(build_export_json([KEY, "city"], records))
    data_dir = write_tables(tmp_path / "data", export_files=exports)
    loaded_df = queries.load_export_files(spark, data_dir, str(tmp_path / "out"))
    expected = [(n + 1, str(n), str(n + 30)) for n in range(15)]
    assert sorted(collect_rows(loaded_df, "id", KEY, "city")) == expected
    assert unbounded_steps == []


def test_bucketing_reads_table_in_small_input_splits(frames, tmp_path, monkeypatch):
    original_write = buckets.BucketSelection._write_keyed
    split_counts = []

    def spy_write(selection, *args):
        split_counts.append(
            selection.snapshot.read(buckets.ROWS_PART).rdd.getNumPartitions()
        )
        return original_write(selection, *args)

    stored_df = frames.vehicles(*({"id": n, KEY: str(n)} for n in range(400)))
    table = StoredTable(frames.spark, tmp_path).import_rows(stored_df.repartition(4))
    monkeypatch.setattr(sizing, "TASK_FILE_BYTES", 4096)
    monkeypatch.setattr(buckets.BucketSelection, "_write_keyed", spy_write)
    with session_defaults(frames.spark, {"spark.sql.files.minPartitionNum": "1"}):
        table.arrange(buckets.Layout(16))
    assert min(split_counts) >= 4
    assert sorted(collect_rows(table.rows(), "id", KEY)) == [
        (n, str(n)) for n in range(400)
    ]


def test_load_splits_large_row_group_when_writing_many_buckets(
    spark, tmp_path, monkeypatch, dealt_files
):
    monkeypatch.setattr(buckets, "BUCKET_ROWS", 2)
    keys = [*map(str, range(400)), "7", "", None, None]
    stored = [{"id": n, KEY: key, "city": "old"} for n, key in enumerate(keys)]
    exports = export_files(
        build_export_json([KEY, "city"], [["7", "new"], ["400", "new"]])
    )
    data_dir = write_tables(
        tmp_path / "data", registrations=stored, export_files=exports
    )
    loaded_df = queries.load_export_files(spark, data_dir, str(tmp_path / "out"))
    expected = [(n, key, "new" if key == "7" else "old") for n, key in enumerate(keys)]
    assert sorted(collect_rows(loaded_df, "id", KEY, "city")) == [
        *expected,
        (405, "400", "new"),
    ]
    assert max(dealt_files.values()) == 2
    assert not any(SharedPath(spark, uri).exists() for uri in dealt_files)


@pytest.mark.parametrize(
    ("count", "rows", "held"), [(201, 400, 20), (201, 50, 50), (16, 400, 400)]
)
def test_bucketing_copies_input_only_when_too_large_for_a_task(
    frames, tmp_path, monkeypatch, dealt_files, count, rows, held
):
    monkeypatch.setattr(buckets, "BUCKET_ROWS", 20)
    stored_df = frames.vehicles(*({"id": n, KEY: str(n)} for n in range(rows)))
    table = StoredTable(frames.spark, tmp_path).import_rows(stored_df.coalesce(1))
    imported = set(table.rows().inputFiles())
    table.arrange(buckets.Layout(count))
    assert sorted(collect_rows(table.rows(), "id", KEY)) == [
        (n, str(n)) for n in range(rows)
    ]
    assert max(dealt_files.values()) == held
    remaining = {
        uri
        for uri in {*dealt_files, *imported}
        if SharedPath(frames.spark, uri).exists()
    }
    assert remaining == imported


def test_drift_checked_load_shuffles_records_and_stored_keys(
    spark, tmp_path, unbounded_steps
):
    stored = [{"id": n, KEY: str(n // 2), "state": "WA"} for n in range(40)]
    baseline = [record(n, str(n), state="WA") for n in range(10, 40)]
    drifted = [record(n, str(n), load_id=2, state="OR") for n in range(40, 70)]
    pending = [*baseline, *drifted, *drifted[:1] * 30]
    data_dir = write_tables(
        tmp_path / "data", registrations=stored, pending_records=pending
    )
    report_df = queries.hold_drifting_loads(
        spark, data_dir, str(tmp_path / "out"), ["state"]
    )
    report_rows = collect_rows(report_df, "load_id", "records", "status", "table_rows")
    assert sorted(report_rows) == [(1, 30, "loaded", 60), (2, 30, "held", 60)]
    held_df = StoredTable(spark, tmp_path / "out/table").snapshot().read(holding.HELD)
    assert sorted(collect_rows(held_df, "seq")) == [(n,) for n in range(40, 70)]
    assert unbounded_steps == []


def test_buckets_stay_within_task_row_limit_as_table_grows(
    spark, tmp_path, monkeypatch
):
    max_rows = 20 * sizing.TASK_ROWS // buckets.BUCKET_ROWS
    monkeypatch.setattr(buckets, "BUCKET_ROWS", 20)
    feed = [record(n, str(n), load_id=1 if n < 100 else 2) for n in range(600)]
    runs = [run(load_id, skip_reports=True) for load_id in (1, 2)]
    data_dir = write_tables(tmp_path / "data", feed_records=feed, load_runs=runs)
    queries.run_scheduled_loads(spark, data_dir, str(tmp_path / "out"))
    files = (
        StoredTable(spark, tmp_path / "out/table")
        .snapshot()
        .parts[buckets.ROWS_PART]["files"]
    )
    row_counts = [
        pq.read_metadata(tmp_path / "out/table" / name).num_rows for name in files
    ]
    assert sum(row_counts) == 600 and max(row_counts) <= max_rows

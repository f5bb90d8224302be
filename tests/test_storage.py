"""Test snapshots, stored tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import assert_true, col

from tests.builders import record, collect_rows, vehicles, write_tables
from voltledger.plans.loading.loads import apply_loads
from voltledger.plans.loading.staging import stage_feed
from voltledger.schema import KEY, REGISTRATIONS
from voltledger.sources.scratch import materialize, scratch_scope, shared_root
from voltledger.sources.snapshots import Snapshot
from voltledger.sources.stored_table import StoredTable, create_working_table


def test_draft_snapshot_is_not_visible_until_published(spark, tmp_path):
    initial = Snapshot.latest(spark, tmp_path).write({"a": spark.range(1)}).publish()
    draft = initial.write({"a": spark.range(5)}, append={"b": spark.range(2)})
    assert Snapshot.latest(spark, tmp_path).read("a").count() == 1

    draft.write(append={"b": spark.range(2)}).with_properties(step=2).publish()
    latest = Snapshot.latest(spark, tmp_path)
    assert (latest.read("a").count(), latest.read("b").count()) == (5, 4)
    assert latest.properties == {"step": 2}
    assert initial.read("a").count() == 1


def test_failed_write_leaves_latest_snapshot_unchanged(spark, tmp_path):
    initial = Snapshot.latest(spark, tmp_path).write({"a": spark.range(1)}).publish()
    failing_df = spark.range(100).where(assert_true(col("id") < 99).isNull())
    with pytest.raises(SparkRuntimeException):
        initial.write({"a": spark.range(5), "b": failing_df}).publish()
    assert Snapshot.latest(spark, tmp_path) == initial


def test_publish_rejects_stale_snapshot(spark, tmp_path):
    base_snapshot = Snapshot.latest(spark, tmp_path)
    base_snapshot.with_properties(writer=1).publish()
    with pytest.raises(FileExistsError):
        base_snapshot.with_properties(writer=2).publish()
    assert Snapshot.latest(spark, tmp_path).properties == {"writer": 1}


def test_catalog_table_reflects_latest_snapshot(spark, frames, tmp_path):
    name = "storage_test.registrations"
    table = StoredTable(spark, tmp_path / "it's here", name).create()
    assert spark.table(name).schema == REGISTRATIONS and spark.table(name).isEmpty()

    table.import_rows(frames.vehicles({"id": 4}, {"id": 9}))
    assert sorted(collect_rows(spark.table(name), "id")) == [(4,), (9,)]
    assert table.create().rows().count() == 2
    assert table.snapshot().properties["last_id"] == 9

    table.reset()
    assert spark.table(name).isEmpty() and table.snapshot().properties["last_id"] == 0


def test_working_table_uses_copy_on_write_for_source_files(spark, frames, tmp_path):
    source = Path(
        write_tables(tmp_path / "data", registrations=vehicles({"id": 7, KEY: "A"}))
    )
    original_contents = {path: path.read_bytes() for path in source.iterdir()}
    table = create_working_table(spark, source, tmp_path)
    assert collect_rows(spark.table(table.name), "id") == [(7,)]

    apply_loads(
        table, stage_feed(frames.feed(record(1, "A", city="Z"), record(2, "B")))
    )
    assert sorted(collect_rows(spark.table(table.name), "id", "city")) == [
        (7, "Z"),
        (9, None),
    ]
    table.reset()
    assert {path: path.read_bytes() for path in source.iterdir()} == original_contents


def test_table_creation_propagates_errors(spark, tmp_path):
    with pytest.raises(AnalysisException):
        StoredTable(spark, tmp_path, "too.many.name.parts").create()


def test_scratch_files_use_shared_root_and_are_deleted_on_scope_exit(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope():
        scoped_file = get_first_input_file(materialize(spark.range(3)))
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()
    assert unscoped_file.is_relative_to(urlparse(shared_root(spark)).path)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))

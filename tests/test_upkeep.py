"""Tests for the files that loads and table maintenance read, write and delete."""

import logging
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tests.builders import record, collect_rows
from tests.comparing import assert_matches_definition
from voltledger.operators.merge import upsert
from voltledger.plans.loading import queries
from voltledger.plans.loading.holding import HELD, load_unless_drifted
from voltledger.plans.loading.record_log import append_loads, compact_twice
from voltledger.plans.loading.small_load import apply_and_audit_loads
from voltledger.plans.loading.staging import stage_feed
from voltledger.schema import KEY, REGISTRATIONS
from voltledger.sources import snapshots
from voltledger.sources.buckets import Layout, select_buckets_for_keys
from voltledger.sources.snapshots import Snapshot
from voltledger.sources.stored_table import StoredTable


@pytest.fixture
def table(spark, frames, tmp_path):
    df = frames.vehicles(
        {}, *({KEY: str(n), "county": "AAAAAAAABC"[n % 10]} for n in range(99))
    )
    return (
        StoredTable(spark, tmp_path / "table")
        .create()
        .import_rows(df)
        .arrange(Layout(12))
    )


def test_small_load_rewrites_only_affected_buckets(spark, frames, table):
    files_before = set(table.rows().inputFiles())
    feed = frames.feed(record(1, "7", city="Z"), record(2, "new"), record(3, None))
    audit_df = apply_and_audit_loads(table, stage_feed(feed))
    assert len(files_before - set(table.rows().inputFiles())) <= 2
    changed_df = audit_df.where("load_action != 'kept'").orderBy("id")
    assert collect_rows(changed_df, "id", "city", "load_action", "rewritten") == [
        (9, "Z", "updated", True),
        (102, None, "inserted", True),
        (103, None, "inserted", True),
    ]
    assert (
        audit_df.where("rewritten").count() < 35
        and spark.table(table.name).count() == 102
    )


def test_upsert_shuffles_only_incoming_changes(frames, table, no_broadcast):
    changes_df = frames.vehicles({KEY: "7"}, {KEY: "8"}, {KEY: "new"})
    buckets = select_buckets_for_keys(table.snapshot(), changes_df)
    merged_df = upsert(
        buckets.read(), changes_df.repartition(buckets.count, KEY), KEY, ["id"]
    )
    plan = merged_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan


def test_incremental_upsert_of_latest_export_matches_full_load(spark, small_dir):
    audit_df = queries.upsert_small_load(spark, small_dir, buckets=40)
    assert_matches_definition(
        audit_df.select(REGISTRATIONS.names), "load_export_files", small_dir
    )
    assert audit_df.where("load_action != 'kept' AND NOT rewritten").isEmpty()


def test_lookups_remain_selective_after_loads(spark, large_dir, caplog):
    with caplog.at_level(logging.INFO, "voltledger"):
        queries.lookups_after_loads(spark, large_dir)
    scans = [entry.args for entry in caplog.records if "the lookup by" in entry.message]
    assert len(scans) == 10 and all(
        scanned <= total / 2 for *_, scanned, total in scans
    ), scans


def test_load_is_held_only_when_drift_exceeds_threshold(spark, frames, tmp_path):
    def make_load(load_id, counties, **fields):
        indexed_counties = enumerate(counties, start=100 * load_id)
        return [
            record(seq, None, load_id, county=name, **fields)
            for seq, name in indexed_counties
        ]

    existing_df = frames.vehicles(*({"county": name} for name in "AAAABBBBCC"))
    table = StoredTable(spark, tmp_path).create().import_rows(existing_df)
    feed = frames.feed(
        *make_load(1, "AAAAABBBBC"),
        *make_load(2, "AB"),
        *make_load(3, "Z", ev_type="?"),
    )
    assert sorted(collect_rows(load_unless_drifted(table, feed, ["county"]))) == [
        (1, "county", 10, 0.1, False, "loaded", 20),
        (2, "county", 2, 0.2, True, "held", 20),
        (3, "county", 1, 1.0, True, "rejected", 20),
    ]
    assert sorted(collect_rows(table.snapshot().read(HELD), "seq")) == [(200,), (201,)]


def test_compaction_is_idempotent_and_preserves_rows(frames, tmp_path):
    records = [record(n, str(n % 4), load_id=n % 3, base_msrp="1.5") for n in range(9)]
    appended = append_loads(
        frames.feed(*records * 2, record(9, "x", ev_type="?")), tmp_path
    )
    before, compacted, rerun = compact_twice(appended, 2**20).collect()
    assert (
        before[1:4] == compacted[1:4] == (9, 4, Decimal("13.5"))
        and before.data_files >= 3
    )
    assert (compacted.data_files, compacted.stale_files) == (1, 0) and rerun[
        1:
    ] == compacted[1:]
    assert Snapshot.latest(frames.spark, tmp_path).version == appended.version + 1


def test_appends_limit_folder_count_and_cleanup_skips_external_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshots, "MAX_FOLDERS", 4)
    external_dir = tmp_path / "log" / "v000000-earlier"
    external_dir.mkdir(parents=True)
    snapshot = Snapshot.latest(spark, tmp_path)
    for i in range(9):
        entry_df = spark.range(1).select(lit(i).alias("n"))
        snapshot = snapshot.write(append={"log": entry_df}).publish().free_superseded()
        assert len(list((tmp_path / "log").iterdir())) <= 5
    assert sorted(collect_rows(snapshot.read("log"))) == [(i,) for i in range(9)]
    assert snapshot.superseded() == [f"file:{external_dir}"]

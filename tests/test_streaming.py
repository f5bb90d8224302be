"""Test how streaming jobs handle late records, duplicate deliveries, failures and restarts."""

import os
import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from tests.builders import START, build_export_json, record, collect_rows
from voltledger.schema import KEY
from voltledger.sources.landing import SMALL_FILE_SETTINGS, stream_landed_exports
from voltledger.sources.large_exports import CHUNK_BYTES
from voltledger.sources.snapshots import Snapshot
from voltledger.sources.tables import stream_feed
from voltledger.streaming import activity, county_ranking, export_upsert, validation
from voltledger.streaming.jobs import StreamJob
from voltledger.streaming.keyed_part import KeyedPart


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def deliver(frames, inbox):
    def append_records(*records):
        frames.feed(*records).coalesce(1).write.mode("append").parquet(str(inbox))

    return append_records


def at(hours):
    return START + timedelta(hours=hours)


def test_batch_is_applied_exactly_once_on_failure_before_or_after_publish(
    spark, inbox, output, deliver, monkeypatch
):
    def create_job():
        stream_df = stream_feed(spark, inbox).dropDuplicates(["seq"])
        return StreamJob(
            stream_df, output, lambda snapshot, df: snapshot.write(append={"all": df})
        )

    original_publish = Snapshot.publish

    def fail_before_publish(draft):
        raise OSError("stopped")

    def fail_after_publish(draft):
        original_publish(draft)
        raise OSError("stopped")

    deliver(record(1, "A"), record(2, "B"))
    for failing_publish in (fail_before_publish, fail_after_publish):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Snapshot, "publish", failing_publish)
            create_job().run_available()

    deliver(record(2, "B"), record(3, "C"))
    create_job().run_available()
    written_df = Snapshot.latest(spark, output).read("all")
    assert sorted(collect_rows(written_df, "seq", "batch_id")) == [
        (1, 0),
        (2, 0),
        (3, 1),
    ]


def test_county_ranking_applies_updates_and_ignores_late_or_duplicate_records(
    spark, frames, inbox, output, deliver
):
    base_df = frames.vehicles(
        *({KEY: key, "county": county} for key, county in ("AX", "AY", "BX"))
    )

    def ingest_and_rank(*records):
        deliver(
            *(
                record(seq, key, state="WA", county=county)
                for seq, key, county in records
            )
        )
        county_ranking.rank_counties(
            stream_feed(spark, inbox), output, base_df
        ).run_available()
        return collect_rows(county_ranking.current_ranking(spark, output))

    assert ingest_and_rank((5, "A", "Z"), (6, None, "X")) == [("X", 2), ("Z", 2)]
    assert ingest_and_rank((4, "A", "Y"), (6, None, "X"), (7, "B", "Z")) == [
        ("Z", 3),
        ("X", 1),
    ]


def test_late_record_merges_two_bursts(spark, inbox, output, deliver):
    def ingest_and_get_bursts(*hours):
        deliver(*(record(hour, "A", updated_at=at(hour)) for hour in hours))
        activity.track_bursts(stream_feed(spark, inbox), output).run_available()
        return sorted(collect_rows(activity.update_bursts(spark, output).drop(KEY)))

    assert ingest_and_get_bursts(0, 1, 25, 26) == [
        (at(0), at(1), 2),
        (at(25), at(26), 2),
    ]
    assert ingest_and_get_bursts(12, 1, -3, 50) == [(at(-3), at(26), 6)]


@pytest.mark.parametrize("chunk_bytes", [2, CHUNK_BYTES])
def test_upsert_skips_stale_updates_and_records_rejected_files(
    spark, inbox, output, chunk_bytes
):
    def ingest_exports(**bodies):
        for name, body in bodies.items():
            (inbox / f"{name.removeprefix('file_')}.json").write_text(body)
        files_df = stream_landed_exports(spark, inbox, chunk_bytes)
        export_upsert.upsert_exports(files_df, output).run_available()

    fields = [KEY, "city", "ev_type"]
    ingest_exports(
        file_5=build_export_json(fields, [["A", None], [None, "Q"]]),
        file_6="",
        file_7="{",
    )
    ingest_exports(
        file_1=build_export_json(fields, [["A", "old"], ["B", "Y"], [None, "Q"]]),
        file_9=build_export_json(fields, [["A", "new"], ["C", "W", "Hydrogen"]]),
    )
    vehicles_df = export_upsert.current_vehicles(spark, output).orderBy(
        "file_id", "record_no"
    )
    assert collect_rows(vehicles_df, "file_id", KEY, "city") == [
        (1, "B", "Y"),
        (1, None, "Q"),
        (5, "A", None),
        (5, None, "Q"),
    ]
    export_upsert.record_empty_files(spark, inbox, output)
    assert sorted(collect_rows(export_upsert.rejected_files(spark, output))) == [
        (6, "empty"),
        (7, "not_json"),
        (9, "record 1 has invalid ev_type"),
    ]


def test_single_task_streams_thousands_of_files(spark, inbox, output):
    def count_files(snapshot, batch_df):
        return snapshot.with_properties(files=batch_df.count())

    for file_id in range(10_000):
        (inbox / f"{file_id}.json").write_text("{}")
    single_task_conf = {**SMALL_FILE_SETTINGS, "spark.sql.files.minPartitionNum": "1"}
    StreamJob(
        stream_landed_exports(spark, inbox), output, count_files, single_task_conf
    ).run_available()
    assert Snapshot.latest(spark, output).properties["files"] == 10_000


def test_small_upserts_append_and_large_upserts_trigger_compaction(spark, output):
    def make_batch(count, batch_id):
        return spark.range(0, count, 1, 1).withColumn("batch_id", lit(batch_id))

    part = KeyedPart("rows", keys=["id"])
    snapshot = part.upsert(
        part.upsert(Snapshot.latest(spark, output), make_batch(5000, 0)),
        make_batch(2, 1),
    )
    assert len(snapshot.folders("rows")) == 2
    assert dict(part.read(snapshot).groupBy("batch_id").count().collect()) == {
        0: 4998,
        1: 2,
    }

    snapshot = part.upsert(snapshot, make_batch(6000, 2))
    assert len(snapshot.folders("rows")) == 1
    assert dict(part.read(snapshot).groupBy("batch_id").count().collect()) == {2: 6000}


def backdate(files):
    for file in files:
        os.utime(file, (time.time() - timedelta(days=400).total_seconds(),) * 2)


def test_feed_file_with_old_modification_time_is_processed(
    spark, inbox, output, deliver
):
    deliver(record(1, "A"))
    validation.validate_feed(stream_feed(spark, inbox), output).run_available()
    existing_files = set(inbox.iterdir())
    deliver(record(1, "A"), record(2, "B"), record(2, "B"))
    backdate(set(inbox.iterdir()) - existing_files)
    validation.validate_feed(stream_feed(spark, inbox), output).run_available()
    assert sorted(collect_rows(Snapshot.latest(spark, output).read("clean"), KEY)) == [
        ("A",),
        ("B",),
    ]


def test_running_stream_detects_backdated_and_empty_exports(spark, inbox, output):
    def record_file_ids(snapshot, batch_df):
        rejected_df = batch_df.select("file_id", lit("x").alias("reason"))
        return snapshot.write(append={"rejected_files": rejected_df})

    def on_poll():
        export_upsert.record_empty_files(spark, inbox, output)
        batch_count = Snapshot.latest(spark, output).version
        if batch_count == 2 or time.time() > deadline:
            raise InterruptedError
        if batch_count == 1 and not (inbox / "3.json").exists():
            (inbox / "3.json").touch()
            (inbox / "late").write_text("{}")
            backdate([inbox / "late"])
            (inbox / "late").rename(inbox / "2.json")

    (inbox / "1.json").write_text("{}")
    deadline = time.time() + 60
    with pytest.raises(InterruptedError):
        StreamJob(
            stream_landed_exports(spark, inbox), output, record_file_ids
        ).run_every(1, on_poll)
    actual = sorted(collect_rows(export_upsert.rejected_files(spark, output)))
    assert actual == [(1, "x"), (2, "x"), (3, "empty")]

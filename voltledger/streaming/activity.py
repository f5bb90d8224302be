"""Streaming monitors of vehicle updates: weekly counts, update bursts and inactivity.

There is no watermark: late records are always accepted and correct the output table.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    extract,
    lit,
    struct,
    to_date,
    when,
    window,
)

from voltledger.functions.text import or_unknown
from voltledger.functions.vehicles import has_key
from voltledger.schema import KEY
from voltledger.sources.scratch import materialize
from voltledger.sources.snapshots import Snapshot
from voltledger.streaming.jobs import BATCH_ID, StreamJob
from voltledger.streaming.keyed_part import KeyedPart
from voltledger.streaming.redeliveries import first_deliveries

FIELDS = ("seq", KEY, "updated_at", "county")
SILENT_DAYS = 60

_DAY = timedelta(days=1)
_WINDOWS = KeyedPart("weekly_windows", keys=("window_start", "county"))
_LAST_SEEN = KeyedPart("last_sightings", keys=(KEY,))

# A burst that was merged into an earlier one remains as a tombstone with 0 records.
_BURSTS = KeyedPart("bursts", keys=(KEY, "first_at"))


def count_weekly_activity(feed: DataFrame, location: str) -> StreamJob:
    """Count records per county in seven-day sliding windows that start at every midnight."""
    window_counts = (
        feed.where(col("updated_at").isNotNull())
        .select(
            "seq", "updated_at", or_unknown("county"), (~has_key()).alias("is_keyless")
        )
        .transform(first_deliveries)
        .groupBy(window("updated_at", "7 days", "1 day"), "county")
        .agg(
            count("*").alias("records"),
            count_if("is_keyless").alias("keyless"),
            F.max("updated_at").alias("last_update"),
        )
        .select(col("window.start").alias("window_start"), "*")
        .drop("window")
    )
    return StreamJob(window_counts, location, _WINDOWS.upsert)


def weekly_activity(spark: SparkSession, location: str) -> DataFrame:
    """Return the window counts as of the latest batch."""
    return _WINDOWS.read(Snapshot.latest(spark, location)).drop(BATCH_ID)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Sessionize each key's spans, merging those less than a day apart into the earliest one."""
    key_window = Window.partitionBy(KEY).orderBy("first_at")
    previous_end = F.max("last_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    burst_window = Window.partitionBy(KEY, "burst_no")
    is_first_span = col("first_at") == F.min("first_at").over(burst_window)
    return (
        spans.withColumn("after_gap", col("first_at") - previous_end >= lit(_DAY))
        .withColumn("burst_no", count_if("after_gap").over(key_window))
        .select(
            KEY,
            "first_at",
            F.max("last_at").over(burst_window).alias("last_at"),
            when(is_first_span, F.sum("records").over(burst_window))
            .otherwise(0)
            .alias("records"),
            F.max(BATCH_ID).over(burst_window).alias(BATCH_ID),
        )
        .distinct()
    )


def _extend_bursts(snapshot: Snapshot, records: DataFrame) -> Snapshot:
    """Merge a batch of records into the stored bursts.

    A key never has two bursts in one calendar day, so records are pre-aggregated to one span per
    day, which limits skew from hot keys.
    """
    spans = materialize(
        records.groupBy(KEY, BATCH_ID, to_date("updated_at").alias("day"))
        .agg(
            F.min("updated_at").alias("first_at"),
            F.max("updated_at").alias("last_at"),
            count("*").alias("records"),
        )
        .drop("day")
    )
    if _BURSTS.name in snapshot.parts:
        existing_bursts = _BURSTS.read_for(snapshot, spans.select(KEY))
        spans = spans.unionByName(existing_bursts.where(col("records") > 0))
    return _BURSTS.upsert(snapshot, _merge_spans(spans))


def track_bursts(feed: DataFrame, location: str) -> StreamJob:
    """Track each key's bursts of updates under 24 hours apart. A late record may merge two."""
    records = feed.select("seq", KEY, "updated_at").dropna().transform(first_deliveries)
    return StreamJob(records, location, _extend_bursts)


def update_bursts(spark: SparkSession, location: str) -> DataFrame:
    """Return the bursts with at least two records, as of the latest batch."""
    return (
        _BURSTS.read(Snapshot.latest(spark, location))
        .where(col("records") > 1)
        .drop(BATCH_ID)
    )


def track_sightings(feed: DataFrame, location: str) -> StreamJob:
    """Track the latest timestamped record for each key.

    The null key is included because its records also advance the feed's maximum event time.
    """
    last_seen = (
        feed.where(col("updated_at").isNotNull())
        .groupBy(KEY)
        .agg(F.max(struct("updated_at", "seq", "county")).alias("latest"))
        .select(KEY, col("latest.updated_at").alias("last_seen"), "latest.county")
    )
    return StreamJob(last_seen, location, _LAST_SEEN.upsert)


def silent_vehicles(
    spark: SparkSession, location: str, days: int = SILENT_DAYS
) -> DataFrame:
    """Return keys inactive for at least ``days`` days as of the feed's maximum event time."""
    snapshot = Snapshot.latest(spark, location)
    max_event_time = snapshot.read(_LAST_SEEN.name).agg(F.max("last_seen")).scalar()
    return (
        _LAST_SEEN.read(snapshot)
        .withColumn(
            "silent_days", extract(lit("DAY"), max_event_time - col("last_seen"))
        )
        .where(has_key() & (col("silent_days") >= days))
        .drop(BATCH_ID)
    )

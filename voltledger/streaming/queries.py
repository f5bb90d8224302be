"""Entry points that run the streaming jobs by replaying a data folder's tables as streams.

Rows arrive out of order across several deliveries. Each job stops after every delivery and
restarts from its checkpoint. Results are read from the job's output tables.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from voltledger.sources.scratch import job_folder
from voltledger.sources.tables import read_export_archive, read_feed, read_registrations
from voltledger.streaming import (
    activity,
    county_ranking,
    export_upsert,
    utility_alerts,
    validation,
)
from voltledger.streaming.replay import replay_exports, replay_feed


def _run_feed_job(feed: DataFrame, out_dir: str | None, build_job: Callable) -> str:
    job_dir = job_folder(feed.sparkSession, out_dir)
    location = f"{job_dir}/output"
    replay_feed(feed, f"{job_dir}/inbox", partial(build_job, location=location))
    return location


def _read_activity_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir).select(*activity.FIELDS)


def stream_export_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert JSON exports into an initially empty table as they arrive, and return the table."""
    job_dir = job_folder(spark, out_dir)
    inbox = f"{job_dir}/inbox"
    location = f"{job_dir}/output"
    build_job = partial(export_upsert.upsert_exports, location=location)
    replay_exports(read_export_archive(spark, data_dir), inbox, build_job)
    export_upsert.record_empty_files(spark, inbox, location)
    return export_upsert.current_vehicles(spark, location)


def stream_validate_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Route each record to the clean or quarantine table, and return the totals per load."""
    location = _run_feed_job(
        read_feed(spark, data_dir), out_dir, validation.validate_feed
    )
    return validation.routing_totals(spark, location)


def stream_top_counties(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the county ranking as vehicles are added or relocated, and return the final result."""
    build_job = partial(
        county_ranking.rank_counties, registrations=read_registrations(spark, data_dir)
    )
    feed = read_feed(spark, data_dir).select(*county_ranking.FIELDS)
    return county_ranking.current_ranking(
        spark, _run_feed_job(feed, out_dir, build_job)
    )


def stream_weekly_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count updates per county in seven-day windows that slide by one day."""
    location = _run_feed_job(
        _read_activity_feed(spark, data_dir), out_dir, activity.count_weekly_activity
    )
    return activity.weekly_activity(spark, location)


def stream_utility_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert whenever the feed reports a different utility for a stored vehicle."""
    registrations = read_registrations(spark, data_dir)
    build_job = partial(
        utility_alerts.alert_on_utility_changes, registrations=registrations
    )
    feed = read_feed(spark, data_dir).select(*utility_alerts.FIELDS)
    return utility_alerts.utility_alerts(spark, _run_feed_job(feed, out_dir, build_job))


def stream_update_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find bursts in which consecutive updates to a vehicle are less than a day apart."""
    location = _run_feed_job(
        _read_activity_feed(spark, data_dir), out_dir, activity.track_bursts
    )
    return activity.update_bursts(spark, location)


def stream_silent_vehicles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find vehicles with no feed updates for at least 60 days."""
    location = _run_feed_job(
        _read_activity_feed(spark, data_dir), out_dir, activity.track_sightings
    )
    return activity.silent_vehicles(spark, location)

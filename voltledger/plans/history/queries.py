"""Entry points that run the history jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from voltledger.plans.history import changes, fleet, moves
from voltledger.plans.reports.business import utility_county_counts
from voltledger.sources.scratch import job_folder
from voltledger.sources.snapshots import Snapshot, publish_table
from voltledger.sources.stored_table import create_working_table
from voltledger.sources.tables import read_feed, read_load_runs, read_registrations


def preview_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which vehicles the feed would insert, update or leave unchanged."""
    return fleet.preview_merge(
        read_registrations(spark, data_dir), read_feed(spark, data_dir)
    )


def field_change_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the audit trail of field changes that an upsert discards."""
    change_log = changes.field_changes(read_feed(spark, data_dir))
    return publish_table(change_log, job_folder(spark, out_dir), "change_log")


def vehicle_address_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return each vehicle's address history with validity periods."""
    periods = changes.address_periods(read_feed(spark, data_dir))
    return publish_table(periods, job_folder(spark, out_dir), "address_history")


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving records that would overwrite newer data."""
    return changes.stale_records(read_feed(spark, data_dir))


def best_known_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's latest non-empty values, including those later overwritten by nulls."""
    registrations = read_registrations(spark, data_dir)
    feed = read_feed(spark, data_dir)
    return changes.best_known_values(registrations, feed)


def county_fleet_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles per county as of each run."""
    registrations = read_registrations(spark, data_dir)
    feed = read_feed(spark, data_dir)
    return fleet.county_fleet_by_run(
        registrations, feed, read_load_runs(spark, data_dir)
    )


def refresh_utility_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the utility-by-county summary, merge the feed into it, and return the count changes."""
    registrations = read_registrations(spark, data_dir)
    folder = job_folder(spark, out_dir)
    saved = publish_table(utility_county_counts(registrations), folder, "summary")
    flows = fleet.utility_flows(registrations, read_feed(spark, data_dir))
    draft = Snapshot.latest(spark, folder).write(
        {"flows": fleet.apply_utility_flows(saved, flows)}
    )
    non_empty = (
        draft.read("flows").where(col("n_after") > 0).withColumnRenamed("n_after", "n")
    )
    return (
        draft.write({"summary": non_empty.select(saved.columns)})
        .publish()
        .read("flows")
    )


def retire_missing_vehicles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive stored vehicles that are absent from the feed, and return the archive."""
    table = create_working_table(spark, data_dir, job_folder(spark, out_dir))
    return fleet.archive_missing_vehicles(table, read_feed(spark, data_dir))


def county_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicle moves between counties."""
    return moves.county_moves(
        read_registrations(spark, data_dir), read_feed(spark, data_dir)
    )


def zip_move_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score ZIP codes by PageRank over the graph of vehicle moves."""
    return moves.zip_move_rank(
        read_registrations(spark, data_dir), read_feed(spark, data_dir)
    )

"""Raise alerts when a feed record reports a different electric utility for a stored vehicle."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from voltledger.functions.text import is_non_empty
from voltledger.functions.vehicles import has_key
from voltledger.operators.joins import lookup_join
from voltledger.operators.ranking import latest_per_key
from voltledger.schema import KEY
from voltledger.sources.scratch import materialize
from voltledger.sources.snapshots import Snapshot
from voltledger.streaming.jobs import StreamJob
from voltledger.streaming.redeliveries import first_deliveries

FIELDS = ("seq", KEY, "electric_utility", "county", "updated_at")

_ALERTS = "alerts"
_STORED = "stored_utilities"


def _get_stored_utilities(registrations: DataFrame) -> DataFrame:
    rows = registrations.where(has_key()).select(
        KEY, "id", "electric_utility", "county"
    )
    latest = latest_per_key(rows, [KEY], ["id"]).where(is_non_empty("electric_utility"))
    return latest.toDF(KEY, "id", "old_utility", "old_county")


def _append_batch_alerts(
    registrations: DataFrame, snapshot: Snapshot, records: DataFrame
) -> Snapshot:
    if _STORED not in snapshot.parts:
        snapshot = snapshot.write({_STORED: _get_stored_utilities(registrations)})
    alerts = (
        lookup_join(materialize(records), snapshot.read(_STORED), [KEY])
        .where(col("old_utility") != col("new_utility"))
        .select(
            "seq",
            KEY,
            "id",
            "old_utility",
            "new_utility",
            "old_county",
            "new_county",
            "updated_at",
        )
    )
    return snapshot.write(append={_ALERTS: alerts})


def alert_on_utility_changes(
    feed: DataFrame, location: str, registrations: DataFrame
) -> StreamJob:
    """Build a job that appends one alert per record whose utility differs from the stored one.

    Redelivered records do not produce duplicate alerts.
    """
    records = (
        feed.where(has_key() & is_non_empty("electric_utility"))
        .select(*FIELDS)
        .withColumnsRenamed({"electric_utility": "new_utility", "county": "new_county"})
        .transform(first_deliveries)
    )
    return StreamJob(records, location, partial(_append_batch_alerts, registrations))


def utility_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Return all alerts raised so far."""
    return Snapshot.latest(spark, location).read(_ALERTS)

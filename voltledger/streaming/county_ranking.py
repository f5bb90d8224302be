"""A streaming county ranking. Each batch adjusts the counts for new and relocated vehicles."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from voltledger.functions.vehicles import has_key, in_home_state
from voltledger.operators.joins import lookup_join
from voltledger.operators.ranking import latest_per_key
from voltledger.plans.reports.business import TOP_COUNTIES, get_top_groups
from voltledger.schema import KEY
from voltledger.sources.scratch import materialize
from voltledger.sources.snapshots import Snapshot
from voltledger.streaming.jobs import StreamJob
from voltledger.streaming.keyed_part import KeyedPart
from voltledger.streaming.redeliveries import first_deliveries

FIELDS = (KEY, "seq", "state", "county")

_LOCATION_COLUMNS = ("state", "county")
_COUNTS = "county_counts"
_STORED = "stored_places"

# Each key's location from its latest feed record, and the number of table rows with that key.
_FEED_LOCATIONS = KeyedPart("fed_places", keys=(KEY,), version=("seq",))


def _county_totals(*count_dfs: DataFrame) -> DataFrame:
    combined = reduce(
        DataFrame.union, (df.select(*_LOCATION_COLUMNS, "count") for df in count_dfs)
    )
    totals = (
        combined.where(in_home_state())
        .groupBy(*_LOCATION_COLUMNS)
        .agg(F.sum("count").alias("count"))
    )
    return totals.where(col("count") > 0)


def _seed_snapshot(snapshot: Snapshot, registrations: DataFrame) -> Snapshot:
    draft = snapshot.write(
        {_STORED: registrations.groupBy(KEY, *_LOCATION_COLUMNS).count()}
    )
    return draft.write({_COUNTS: _county_totals(draft.read(_STORED))})


def _get_previous_locations(snapshot: Snapshot, keys: DataFrame) -> DataFrame:
    """Return each key's latest feed location, or else its stored locations with a null ``seq``."""
    stored_locations = lookup_join(snapshot.read(_STORED), keys, [KEY], "semi")
    stored_locations = stored_locations.withColumn("seq", lit(None).cast("long"))
    if _FEED_LOCATIONS.name not in snapshot.parts:
        return stored_locations
    feed_locations = _FEED_LOCATIONS.read_for(snapshot, keys)
    return feed_locations.unionByName(
        stored_locations.join(feed_locations, KEY, "anti")
    )


def _apply_batch(
    registrations: DataFrame, snapshot: Snapshot, batch: DataFrame
) -> Snapshot:
    if _STORED not in snapshot.parts:
        snapshot = _seed_snapshot(snapshot, registrations)
    dedup_keys = [KEY, when(~has_key(), col("seq"))]
    records = materialize(latest_per_key(batch.select(*FIELDS), dedup_keys, ["seq"]))
    keyed = records.where(has_key())
    keyless = records.where(~has_key())
    previous = materialize(_get_previous_locations(snapshot, keyed.select(KEY)))

    key_stats = previous.groupBy(KEY).agg(
        F.max("seq").alias("last_seq"), F.sum("count").alias("count")
    )
    upserts = materialize(
        keyed.join(key_stats, KEY, "left")
        .where(col("last_seq").isNull() | (col("seq") > col("last_seq")))
        .select(*records.columns, coalesce("count", lit(1)).alias("count"))
    )
    retractions = previous.join(upserts, KEY, "semi").withColumn("count", -col("count"))
    keyless_inserts = keyless.withColumn("count", lit(1))
    counts = _county_totals(
        snapshot.read(_COUNTS), upserts, retractions, keyless_inserts
    )
    return _FEED_LOCATIONS.upsert(snapshot, upserts).write({_COUNTS: counts})


def rank_counties(
    feed: DataFrame, location: str, registrations: DataFrame
) -> StreamJob:
    """Publish the home state's county counts after every batch, seeded from ``registrations``.

    Only keyless records need stateful deduplication. A redelivered keyed record is ignored because
    it is no newer than the latest record for its key.
    """
    feed = feed.select(*FIELDS)
    records = feed.where(has_key()).union(first_deliveries(feed.where(~has_key())))
    return StreamJob(records, location, partial(_apply_batch, registrations))


def current_ranking(
    spark: SparkSession, location: str, limit: int = TOP_COUNTIES
) -> DataFrame:
    """Return the top counties as of the latest batch."""
    return get_top_groups(
        Snapshot.latest(spark, location).read(_COUNTS), "county", limit
    )

"""Route every record of a streaming feed exactly once to the clean or quarantine table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from voltledger.functions.vehicles import has_key
from voltledger.operators.numbering import build_position_bitmap, exclude_positions
from voltledger.plans.loading.cleaning import validate_records, clean_records, is_valid
from voltledger.plans.loading.quarantine import QUARANTINE, quarantined_records
from voltledger.schema import KEY, MONEY_TOTAL
from voltledger.sources.scratch import materialize
from voltledger.sources.snapshots import Snapshot
from voltledger.sources.tables import deduplicate_records
from voltledger.streaming.jobs import StreamJob

CLEAN = "clean"

# Bitmap of routed ``seq`` values (one bit each), committed together with the records.
_SEEN = "seen"


def _route_batch(snapshot: Snapshot, records: DataFrame) -> Snapshot:
    if _SEEN in snapshot.parts:
        records = exclude_positions(records, snapshot.read(_SEEN), "seq")
    validated = materialize(
        validate_records(deduplicate_records(records, *records.drop("seq").columns))
    )
    outputs = {
        CLEAN: clean_records(validated.where(is_valid()).drop("faults")),
        QUARANTINE: quarantined_records(validated),
        _SEEN: build_position_bitmap(validated, [], "seq").drop("first"),
    }
    return snapshot.write(append=outputs)


def validate_feed(feed: DataFrame, location: str) -> StreamJob:
    """Build a job that cleans and appends valid records and quarantines invalid ones.

    Quarantined records keep their raw values and include the rejection reasons.
    """
    return StreamJob(feed, location, _route_batch)


def routing_totals(spark: SparkSession, location: str) -> DataFrame:
    """Compute control totals per load from the clean and quarantine tables."""
    snapshot = Snapshot.latest(spark, location)
    is_accepted = col("reasons").isNull()
    clean = snapshot.read(CLEAN).select("load_id", KEY, "latitude", "base_msrp")
    quarantined = snapshot.read(QUARANTINE).select("load_id", "reasons")
    return (
        clean.unionByName(quarantined, allowMissingColumns=True)
        .groupBy("load_id")
        .agg(
            count_if(is_accepted).alias("accepted"),
            count("reasons").alias("quarantined"),
            count_if(is_accepted & ~has_key()).alias("keyless"),
            count("latitude").alias("located"),
            F.sum("base_msrp").cast(MONEY_TOTAL).alias("msrp_total"),
        )
    )

"""Permissive loading that quarantines invalid records instead of rejecting the whole load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullif, when

from voltledger.functions.vehicles import has_key
from voltledger.plans.loading.cleaning import validate_records, is_valid
from voltledger.plans.loading.loads import draft_loads
from voltledger.plans.loading.staging import stage_checked_feed
from voltledger.schema import KEY
from voltledger.sources.scratch import materialize, scratch_scope
from voltledger.sources.stored_table import ROWS_PART, StoredTable
from voltledger.sources.tables import deduplicate_records

QUARANTINE = "quarantine"


def quarantined_records(validated: DataFrame) -> DataFrame:
    """Return raw rows that failed ``validate_records``, with the invalid columns in ``reasons``."""
    return validated.where(~is_valid()).withColumnRenamed("faults", "reasons")


def _record_outcomes(validation_results: DataFrame, existing: DataFrame) -> DataFrame:
    """Classify each record's outcome, joining back on the unique ``seq`` to avoid key skew."""
    existing_keys = (
        existing.where(has_key()).select(KEY, lit("updated").alias("won")).distinct()
    )
    latest_records = (
        validation_results.where(is_valid() & has_key())
        .groupBy(KEY)
        .agg(F.max("seq").alias("seq"))
        .join(existing_keys, KEY, "left")
        .select("seq", coalesce("won", lit("inserted")).alias("won"))
    )
    outcome = (
        when(~is_valid(), "quarantined")
        .when(~has_key(), "inserted")
        .otherwise(coalesce("won", lit("superseded")))
    )
    reasons = nullif("faults", lit(""))
    return (
        deduplicate_records(validation_results, KEY, "faults")
        .join(latest_records, "seq", "left")
        .select("seq", KEY, outcome.alias("outcome"), reasons.alias("reasons"))
    )


def load_valid_records(
    table: StoredTable, feed: DataFrame, load_id: int = 0
) -> DataFrame:
    """Upsert a feed's valid records as a single load and return every record's outcome.

    The table and the quarantined records are published atomically.
    """

    def to_valid_load(df: DataFrame) -> DataFrame:
        return df.where(is_valid()).withColumn("load_id", lit(load_id).cast("long"))

    snapshot = table.snapshot()
    validated = validate_records(feed)
    validation_results = materialize(validated.select("seq", KEY, "faults"))
    with scratch_scope():
        staged = stage_checked_feed(
            to_valid_load(validated), to_valid_load(validation_results)
        )
        draft = draft_loads(snapshot, staged).draft
    table.publish(
        draft.write(append={QUARANTINE: quarantined_records(validated).distinct()})
    )
    return _record_outcomes(validation_results, snapshot.read(ROWS_PART))

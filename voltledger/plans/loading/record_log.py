"""Write and compact an append-only table of all valid records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct
from pyspark.sql.types import StructType

from voltledger.plans.loading.cleaning import validate_records, clean_records, is_valid
from voltledger.schema import KEY, MONEY_TOTAL, RAW_FIELDS
from voltledger.session import create_local_df
from voltledger.sources.compaction import compact, disk_usage
from voltledger.sources.scratch import materialize, scratch_scope
from voltledger.sources.snapshots import Snapshot
from voltledger.sources.tables import deduplicate_records

RECORDS = "records"

_COMPACTION_STATS_SCHEMA = (
    "stage string, table_rows long, vehicle_keys long, msrp_total decimal(22, 2), "
    "data_files long, data_bytes long, stale_files long"
)


def append_loads(feed: DataFrame, location: str) -> Snapshot:
    """Clean and append the feed's valid records, publishing one snapshot per load."""
    snapshot = Snapshot.latest(feed.sparkSession, location)
    validated = validate_records(deduplicate_records(feed, "load_id", *RAW_FIELDS))
    with scratch_scope():
        valid = clean_records(validated.where(is_valid()).drop("faults"))
        valid = materialize(valid.sortWithinPartitions("load_id"))
        for (load_id,) in (
            valid.select("load_id").distinct().orderBy("load_id").toLocalIterator()
        ):
            load_records = valid.where(col("load_id") == load_id)
            snapshot = snapshot.write(append={RECORDS: load_records}).publish()
        return (
            snapshot
            if RECORDS in snapshot.parts
            else snapshot.write({RECORDS: valid}).publish()
        )


def _snapshot_stats(snapshot: Snapshot) -> dict:
    totals = snapshot.read(RECORDS).agg(
        count("*").alias("table_rows"),
        count_distinct(KEY).alias("vehicle_keys"),
        F.sum("base_msrp").cast(MONEY_TOTAL).alias("msrp_total"),
    )
    return totals.first().asDict() | disk_usage(snapshot, RECORDS).asDict()


def compact_twice(snapshot: Snapshot, target_bytes: int) -> DataFrame:
    """Run compaction twice and return control totals and disk usage before and after each run."""
    stats = [{"stage": "appended", **_snapshot_stats(snapshot)}]
    for stage in ("compacted", "rerun"):
        snapshot = compact(snapshot, RECORDS, target_bytes)
        stats.append({"stage": stage, **_snapshot_stats(snapshot)})
    return create_local_df(
        snapshot.spark, stats, StructType.fromDDL(_COMPACTION_STATS_SCHEMA)
    )

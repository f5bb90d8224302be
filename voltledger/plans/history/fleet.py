"""Effects of a feed on the stored fleet: merge previews, incremental counts and archiving."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    stack,
    struct,
    when,
    xxhash64,
)

from voltledger.functions.columns import count_true, concat_matching_names
from voltledger.functions.text import or_unknown
from voltledger.functions.vehicles import has_key
from voltledger.operators.joins import lookup_join
from voltledger.operators.numbering import mark_positions, build_position_bitmap
from voltledger.operators.ordered import ordered_scan, sum_before
from voltledger.operators.ranking import latest_per_key
from voltledger.plans.loading.cleaning import validate_records, clean_records, is_valid
from voltledger.schema import ATTRIBUTES, KEY, RAW_FIELDS
from voltledger.sizing import fits_broadcast
from voltledger.sources.scratch import materialize, scratch_scope
from voltledger.sources.stored_table import ROWS_PART, StoredTable

ARCHIVE = "archive"

_PAIR = ["electric_utility", "county"]


def preview_merge(registrations: DataFrame, feed: DataFrame) -> DataFrame:
    """Dry-run a merge of the latest valid feed records and return the action for each key."""
    attributes = struct(*ATTRIBUTES)
    stored = latest_per_key(
        registrations.where(has_key()).drop("created_at"), [KEY], ["id"]
    )
    valid = (
        validate_records(feed.where(has_key()))
        .where(is_valid())
        .select("seq", *RAW_FIELDS)
    )
    cleaned = clean_records(latest_per_key(valid, [KEY], ["seq"]))
    target = stored.select(KEY, "id", attributes.alias("old"))
    source = cleaned.select(KEY, "seq", attributes.alias("new"))
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "insert")
        .when(new.isNull(), "absent")
        .when(old != new, "update")
        .otherwise("unchanged")
    )
    changed = concat_matching_names(
        {name: ~old[name].eqNullSafe(new[name]) for name in ATTRIBUTES}
    )
    nulled_count = count_true(
        *(old[name].isNotNull() & new[name].isNull() for name in ATTRIBUTES)
    )
    return target.join(source, KEY, "full").select(
        KEY,
        "id",
        "seq",
        action.alias("merge_action"),
        when(old != new, changed).alias("changed_columns"),
        when(old != new, nulled_count).otherwise(0).alias("erased"),
    )


def _transfer_deltas(old: Column, new: Column, vehicle_count: Column) -> Column:
    """Emit two (``place``, ``change``) rows: a decrement for ``old``, an increment for ``new``."""
    return stack(lit(2), old, -vehicle_count, new, vehicle_count).alias(
        "place", "change"
    )


def utility_flows(registrations: DataFrame, feed: DataFrame) -> DataFrame:
    """Count the vehicles that upserting the feed adds to and removes from each utility-county."""
    group_key = struct(*map(or_unknown, _PAIR))
    stored = registrations.where(has_key()).groupBy(KEY, group_key.alias("old")).count()
    latest = (
        feed.where(has_key()).groupBy(KEY).agg(max_by(group_key, "seq").alias("new"))
    )
    keyless = feed.where(~has_key()).select("seq", group_key.alias("new")).distinct()
    old = col("old")
    new = col("new")
    delta = col("change")
    return (
        latest.join(stored, KEY, "left")
        .unionByName(keyless, allowMissingColumns=True)
        .where(~old.eqNullSafe(new))
        .select(_transfer_deltas(old, new, coalesce("count", lit(1))))
        .where(col("place").isNotNull())
        .select("place.*", "change")
        .groupBy(_PAIR)
        .agg(
            F.sum(greatest(delta, lit(0))).alias("arrived"),
            F.sum(greatest(-delta, lit(0))).alias("departed"),
        )
    )


def apply_utility_flows(summary: DataFrame, flows: DataFrame) -> DataFrame:
    """Incrementally update the count ``n`` per utility and county, without a full recount."""
    return (
        summary.withColumnRenamed("n", "n_before")
        .join(flows, _PAIR, "full")
        .fillna(0)
        .withColumn("n_after", col("n_before") + col("arrived") - col("departed"))
    )


def _run_numbers(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Map each load and run to ``run_no``, the zero-based index of the first run to include it."""
    loads = (
        feed.select("load_id", lit(0).alias("is_run"))
        .union(runs.select("load_id", lit(1)))
        .groupBy("load_id")
        .agg(F.max("is_run").alias("is_run"))
    )
    numbered = ordered_scan(
        materialize(loads), [], ["load_id"], run_no=sum_before("is_run")
    )
    return materialize(numbered)


def county_fleet_by_run(
    registrations: DataFrame, feed: DataFrame, runs: DataFrame
) -> DataFrame:
    """Count vehicles per county as of each run.

    To avoid rebuilding the fleet for each run, a county change emits deltas of -1 and +1, and their
    running totals give the counts. Both windows have at most one row per run in each partition.
    """
    run_numbers = _run_numbers(feed, runs)
    stored = registrations.select(
        KEY, "county", lit(0).alias("run_no"), lit(None).alias("load_id"), "id"
    ).withColumnRenamed("id", "seq")
    records = lookup_join(
        feed.select(KEY, "county", "load_id", "seq"), run_numbers, ["load_id"]
    )
    transitions = (
        stored.unionByName(records.drop("is_run"))
        .where(has_key())
        .groupBy(KEY, "run_no")
        .agg(max_by(or_unknown("county"), struct("load_id", "seq")).alias("new"))
        .withColumn("old", lag("new").over(Window.partitionBy(KEY).orderBy("run_no")))
    )
    county_window = Window.partitionBy("county").orderBy("changed_at")
    run_count = runs.count()
    running_totals = (
        transitions.where(col("run_no") < run_count)
        .select("run_no", _transfer_deltas(col("old"), col("new"), lit(1)))
        .where(col("place").isNotNull())
        .groupBy(col("place").alias("county"), col("run_no").alias("changed_at"))
        .agg(F.sum("change").alias("change"))
        .withColumn("vehicles", F.sum("change").over(county_window))
        .withColumn("until", lead("changed_at", default=run_count).over(county_window))
        .where(col("vehicles") > 0)
        .withColumn("run_no", explode(sequence("changed_at", col("until") - 1)))
    )
    delta = when(col("run_no") == col("changed_at"), col("change")).otherwise(0)
    return lookup_join(
        running_totals, run_numbers.where(col("is_run") == 1), ["run_no"]
    ).select(
        "load_id",
        "county",
        "vehicles",
        when(col("run_no") > 0, delta).alias("net_change"),
    )


def archive_missing_vehicles(table: StoredTable, feed: DataFrame) -> DataFrame:
    """Move keyed rows that are absent from the feed to the table's archive, and return the archive.

    The archive and table are published atomically, so a row is always in exactly one of them. The
    anti join uses only keys; its result is applied to the full rows as a bitmap of file positions.
    """
    snapshot = table.snapshot()
    stored = snapshot.read(ROWS_PART)
    position = {
        "file": xxhash64("_metadata.file_path"),
        "place": col("_metadata.row_index"),
    }
    with_position = stored.withColumns(position)
    with scratch_scope():
        keys = with_position.where(has_key()).select(KEY, *position)
        unmatched = lookup_join(
            keys, materialize(feed.select(KEY).distinct()), [KEY], "anti"
        )
        bitmap = materialize(
            build_position_bitmap(unmatched, ["file"], "place").drop("first")
        )
        marked = mark_positions(with_position, bitmap, "file", "place").drop(*position)
        if not fits_broadcast(bitmap):
            marked = materialize(marked)
        archived = marked.where("is_marked").select(stored.columns)
        remaining = marked.where("NOT is_marked").select(stored.columns)
        draft = snapshot.write({ROWS_PART: remaining}, append={ARCHIVE: archived})
    return table.publish(draft).read(ARCHIVE)

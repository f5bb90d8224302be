"""Quarantine loads whose value distributions drift from the stored table's.

When the source drops a field or renames a category, every record is still valid, and an upsert
would overwrite good values with bad ones. The problem shows only in the value distributions.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    isnotnull,
    lit,
    sort_array,
    stack,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from voltledger.operators.groups import reduce_groups
from voltledger.operators.joins import lookup_join
from voltledger.operators.ordered import ordered_scan, rows_before
from voltledger.plans.loading.cleaning import clean_records
from voltledger.plans.loading.loads import draft_loads
from voltledger.plans.loading.resuming import ledger_entries
from voltledger.plans.loading.staging import stage_feed
from voltledger.schema import RAW_FIELDS
from voltledger.sources.scratch import materialize, scratch_scope
from voltledger.sources.stored_table import ROWS_PART, StoredTable
from voltledger.sources.tables import deduplicate_records

DRIFT_REPORT = "drift_report"
HELD = "held_records"

# The columns that the six reports read.
REPORTED_FIELDS = (
    *("county", "city", "state", "zip_code", "make", "model"),
    *("ev_type", "electric_range", "base_msrp", "electric_utility"),
)

_DISTRIBUTION_KEYS = ["load_id", "field_name"]


def _value_counts(df: DataFrame, fields: Sequence[str], *keys: str) -> DataFrame:
    as_strings = df.select(*keys, *(col(name).cast("string") for name in fields))
    values = as_strings.unpivot(list(keys), list(fields), "field_name", "text")
    return materialize(
        values.groupBy(*keys, "field_name", struct("text").alias("value")).count()
    )


def _most_common_missing(incoming: DataFrame) -> DataFrame:
    """Return the lowest baseline frequency rank that is absent from each load and field.

    Of the stored values missing from a load, only the most frequent can produce the largest gap.
    """
    rank = col("rank")
    flags = stack(lit(3), rank, lit(1), rank + 1, lit(0), lit(0).cast("long"), lit(0))
    return (
        incoming.select(*_DISTRIBUTION_KEYS, flags.alias("rank", "taken"))
        .groupBy(*_DISTRIBUTION_KEYS, "rank")
        .agg(F.max("taken").alias("taken"))
        .where("taken = 0")
        .groupBy(_DISTRIBUTION_KEYS)
        .agg(F.min("rank").alias("rank"))
    )


def measure_drift(
    stored: DataFrame, records: DataFrame, fields: Sequence[str], threshold: float
) -> DataFrame:
    """Measure distribution drift from the stored table for each load and field.

    ``gap`` is the largest absolute difference in any value's relative frequency, and ``drifted`` is
    true when it exceeds ``threshold``. ``records`` must be deduplicated and cleaned. Null counts as
    a value, and an empty stored table gives a gap of zero.
    """
    counts = _value_counts(stored, fields).withColumnRenamed("count", "usual")
    order_by = [-col("usual"), "value.text"]
    baseline = materialize(
        ordered_scan(counts, ["field_name"], order_by, rank=rows_before())
    )
    counts = _value_counts(records, fields, "load_id")
    incoming = lookup_join(counts, baseline, ["field_name", "value"], "left")
    missing = lookup_join(
        _most_common_missing(incoming), baseline, ["field_name", "rank"]
    )
    sizes = counts.groupBy(_DISTRIBUTION_KEYS).agg(F.sum("count").alias("records"))

    n_load = col("records").cast("decimal(15)")
    n_stored = lit(stored.count()).cast("decimal(15)")
    scaled_gap = F.max(
        F.abs(zeroifnull("count") * n_stored - zeroifnull("usual") * n_load)
    )
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    return (
        lookup_join(
            incoming.unionByName(missing, allowMissingColumns=True),
            sizes,
            _DISTRIBUTION_KEYS,
        )
        .groupBy(*_DISTRIBUTION_KEYS, "records")
        .agg(
            zeroifnull(try_divide(scaled_gap.cast("double"), n_load * n_stored)).alias(
                "gap"
            ),
            (scaled_gap * denominator > n_load * n_stored * numerator).alias("drifted"),
        )
    )


def _deduplicate_feed(feed: DataFrame) -> DataFrame:
    return deduplicate_records(feed, "load_id", *RAW_FIELDS)


def load_unless_drifted(
    table: StoredTable,
    feed: DataFrame,
    fields: Sequence[str] = REPORTED_FIELDS,
    threshold: float = 0.1,
) -> DataFrame:
    """Upsert valid loads with no drifted fields, and return the drift report with load statuses.

    The table, the report and the raw records of quarantined loads are published atomically.
    """
    snapshot = table.snapshot()
    stored = snapshot.read(ROWS_PART)
    with scratch_scope():
        staged = stage_feed(feed)
        feed_row_count = feed.count()
        records = clean_records(
            reduce_groups(feed, col("seq"), _deduplicate_feed, feed_row_count)
        )
        gaps = materialize(measure_drift(stored, records, fields, threshold))
        field_names = array_join(sort_array(collect_list("field_name")), ",")
        drift = gaps.where("drifted").groupBy("load_id").agg(field_names.alias("drift"))
        status = when(isnotnull("reason"), "rejected").when(isnotnull("drift"), "held")
        reason = coalesce("reason", concat(lit("held for drift in "), "drift"))
        status_cols = {"status": status.otherwise("loaded"), "reason": reason}
        statuses = materialize(
            staged.loads.join(drift, "load_id", "left").withColumns(status_cols)
        )

        draft, inserted = draft_loads(snapshot, staged.with_verdicts(statuses))
        sizes = ledger_entries(statuses, stored, inserted).select(
            "load_id", "table_rows"
        )
        report = gaps.join(statuses.select("load_id", "status"), "load_id").join(
            sizes, "load_id"
        )
        quarantined = lookup_join(
            feed, statuses.where("status = 'held'"), ["load_id"], "semi"
        )
        quarantined = reduce_groups(
            quarantined, col("seq"), lambda df: df.distinct(), feed_row_count
        )
        draft = draft.write({DRIFT_REPORT: report}, append={HELD: quarantined})
    return table.publish(draft).read(DRIFT_REPORT)

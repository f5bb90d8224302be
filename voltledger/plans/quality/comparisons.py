"""Cross-source checks for issues that record-level validation cannot detect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, struct, when, zeroifnull

from voltledger.functions.columns import max_by_weight
from voltledger.functions.vehicles import has_key
from voltledger.operators.joins import lookup_join
from voltledger.operators.ranking import latest_per_key
from voltledger.plans.loading.cleaning import clean_records
from voltledger.schema import ATTRIBUTES, KEY, RAW_FIELDS
from voltledger.sources.exports import export_records
from voltledger.sources.scratch import materialize
from voltledger.sources.tables import deduplicate_records

DRIFT_FIELDS = ("state", "county", "make", "cafv_type", "electric_utility")


def load_drift(registrations: DataFrame, feed: DataFrame) -> DataFrame:
    """Measure per-field distribution drift between each load and the stored table.

    A dropped field or renamed category passes record-level validation but shifts the distribution.
    ``distance`` is the total variation distance: the share of the load's records that would need
    a different label for the distributions to match. ``top_gainer`` is the label, possibly null,
    with the largest increase in share, and ``top_gain`` is that increase.
    """

    def compute_shares(df: DataFrame, *keys: str) -> DataFrame:
        group_cols = [*keys, "field_name"]
        labels = df.unpivot(list(keys), list(DRIFT_FIELDS), "field_name", "text")
        counts = materialize(
            labels.groupBy(*group_cols, struct("text").alias("label")).count()
        )
        totals = counts.groupBy(group_cols).agg(F.sum("count").alias("records"))
        share = col("count") / col("records")
        return lookup_join(counts, totals, group_cols).withColumn("share", share)

    baseline = compute_shares(registrations).select(
        "field_name", "label", col("share").alias("usual")
    )
    incoming = compute_shares(
        deduplicate_records(feed, "load_id", *DRIFT_FIELDS), "load_id"
    )
    gain = greatest(col("share") - zeroifnull("usual"), lit(0.0))
    return (
        lookup_join(incoming, baseline, ["field_name", "label"], "left")
        .groupBy("load_id", "field_name", "records")
        .agg(
            F.sum(gain).alias("distance"),
            max_by_weight("label", gain)["text"].alias("top_gainer"),
            F.max(gain).alias("top_gain"),
        )
    )


def source_agreement(files: DataFrame, feed: DataFrame) -> DataFrame:
    """Reconcile the exports with the feed, per stored column, for vehicles present in both.

    Uses each source's latest record per key, cleaned so that number formatting is not a mismatch.
    """

    def get_latest_records(df: DataFrame, order_by: list[str], alias: str) -> DataFrame:
        latest = latest_per_key(
            df.where(has_key()).select(*order_by, *RAW_FIELDS), [KEY], order_by
        )
        return clean_records(latest).select(KEY, struct(*ATTRIBUTES).alias(alias))

    def compare_column(name: str) -> Column:
        export_value = col("exported")[name]
        feed_value = col("fed")[name]
        return (
            when(export_value.eqNullSafe(feed_value), "agreeing")
            .when(feed_value.isNull(), "only_in_exports")
            .when(export_value.isNull(), "only_in_feed")
            .otherwise("differing")
            .alias(name)
        )

    outcomes = ("agreeing", "differing", "only_in_exports", "only_in_feed")
    return (
        get_latest_records(export_records(files), ["file_id", "record_no"], "exported")
        .join(get_latest_records(feed, ["seq"], "fed").hint("merge"), KEY)
        .select(*map(compare_column, ATTRIBUTES))
        .unpivot([], None, "column_name", "outcome")
        .groupBy("column_name")
        .agg(*(count_if(col("outcome") == name).alias(name) for name in outcomes))
    )

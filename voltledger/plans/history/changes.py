"""Per-vehicle change history. Records are not validated here, so invalid ones are included.

The feed can be heavily skewed toward a placeholder key, so per-key ordering uses ``ordered_scan``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    lit,
    max_by,
    stack,
    struct,
    when,
)

from voltledger.functions.columns import count_true
from voltledger.functions.text import is_non_empty
from voltledger.functions.vehicles import has_key
from voltledger.operators.ordered import (
    group_size,
    max_before,
    next_row,
    ordered_scan,
    previous_row,
    rows_before,
)
from voltledger.schema import KEY, RAW_ATTRIBUTES, RAW_FIELDS
from voltledger.sources.scratch import materialize

VERSION = ("from_feed", "number")

_ADDRESS = ("state", "county", "city", "zip_code")
_DESCRIPTIVE_FIELDS = (
    "vin_1_10",
    "county",
    "city",
    "state",
    "zip_code",
    "make",
    "model",
    "electric_utility",
)


def vehicle_versions(
    registrations: DataFrame, feed: DataFrame, *fields: str
) -> DataFrame:
    """Union the given string fields of all keyed stored and feed rows, including redeliveries.

    The ``VERSION`` columns sort a key's stored rows by ``id``, then its feed records by ``seq``.
    """

    def select_versions(df: DataFrame, from_feed: bool, order_col: str) -> DataFrame:
        selected = df.where(has_key()).select(KEY, lit(from_feed), order_col, *fields)
        return selected.toDF(KEY, *VERSION, *fields)

    return select_versions(registrations, False, "id").union(
        select_versions(feed, True, "seq")
    )


def field_changes(feed: DataFrame) -> DataFrame:
    """Return one row per raw field that differs from the previous record with the same key."""
    with_previous = ordered_scan(
        feed.where(has_key()).select("seq", *RAW_FIELDS),
        [KEY],
        ["seq"],
        drop_copies=True,
        previous=previous_row("seq", *RAW_ATTRIBUTES),
    )
    previous = col("previous")
    stack_args = [
        arg for name in RAW_ATTRIBUTES for arg in (lit(name), previous[name], name)
    ]
    unpivoted = stack(lit(len(RAW_ATTRIBUTES)), *stack_args)
    return (
        with_previous.where(previous.isNotNull())
        .select(
            "seq",
            KEY,
            previous["seq"].alias("previous_seq"),
            unpivoted.alias("field_name", "old_value", "new_value"),
        )
        .where(~equal_null("old_value", "new_value"))
        .select("seq", "field_name", KEY, "previous_seq", "old_value", "new_value")
    )


def address_periods(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 address history for each vehicle, ordered by ``updated_at``."""
    order_by = ["updated_at", "seq"]
    records = ordered_scan(
        feed.dropna(subset=[KEY, "updated_at"]).select(KEY, *order_by, *_ADDRESS),
        [KEY],
        order_by,
        drop_copies=True,
        previous=previous_row(*_ADDRESS),
        place=rows_before(),
        end=group_size(),
    )
    changes = records.where(~equal_null("previous", struct(*_ADDRESS))).drop(
        "previous", "seq"
    )
    periods = ordered_scan(
        materialize(changes),
        [KEY],
        ["place"],
        earlier=rows_before(),
        following=next_row("updated_at", "place"),
    )
    return periods.select(
        KEY,
        (col("earlier") + 1).alias("version_no"),
        *_ADDRESS,
        col("updated_at").alias("valid_from"),
        col("following.updated_at").alias("valid_to"),
        (coalesce("following.place", "end") - col("place")).alias("records"),
    )


def stale_records(feed: DataFrame) -> DataFrame:
    """Find late-arriving records, whose ``updated_at`` precedes that of a prior record for the key.

    ``is_final`` marks those that are last for their key and so would remain after an upsert.
    """
    records = ordered_scan(
        feed.where(has_key()).select("seq", KEY, "load_id", "updated_at"),
        [KEY],
        ["seq"],
        drop_copies=True,
        newest_before=max_before("updated_at"),
        following=next_row("seq"),
    )
    return (
        records.where(col("updated_at") < col("newest_before"))
        .withColumn(
            "seconds_behind", (col("newest_before") - col("updated_at")).cast("long")
        )
        .withColumn("is_final", col("following").isNull())
        .drop("following")
    )


def best_known_values(registrations: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the latest non-empty value of each descriptive field per key.

    ``restored`` counts the values that are missing from the key's latest version.
    """

    def count_non_empty(get_column: Callable[[str], Column]) -> Column:
        return count_true(
            *(is_non_empty(get_column(name)) for name in _DESCRIPTIVE_FIELDS)
        )

    def get_latest_values(df: DataFrame, order_col: str, name: str) -> DataFrame:
        values = [
            max_by(field, when(is_non_empty(field), col(order_col))).alias(field)
            for field in _DESCRIPTIVE_FIELDS
        ]
        filled_count = max_by(count_non_empty(col), order_col).alias("filled_in_last")
        latest = (
            df.where(has_key())
            .groupBy(KEY)
            .agg(struct(*values, filled_count).alias(name))
        )
        return latest.hint("merge")

    def coalesce_field(name: str) -> Column:
        return coalesce(col("fed")[name], col("stored")[name])

    version_counts = (
        vehicle_versions(registrations, feed).distinct().groupBy(KEY).count()
    )
    return (
        version_counts.join(
            get_latest_values(registrations, "id", "stored"), KEY, "left"
        )
        .join(get_latest_values(feed, "seq", "fed"), KEY, "left")
        .select(
            KEY,
            *(coalesce_field(name).alias(name) for name in _DESCRIPTIVE_FIELDS),
            col("count").alias("versions"),
            (count_non_empty(coalesce_field) - coalesce_field("filled_in_last")).alias(
                "restored"
            ),
        )
    )

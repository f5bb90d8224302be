"""Unique numeric row keys, so that operators do not rely on the caller's ids being valid."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from voltledger.operators.joins import lookup_join
from voltledger.sources.scratch import materialize


@dataclass(frozen=True)
class KeyedRows:
    """Wraps ``rows``, with columns ``key``, ``id``, ``value`` and the full input ``row`` struct.

    Keys are unique, non-null, and follow id order, with null ids last.
    """

    rows: DataFrame
    keys_are_ids: bool

    def with_id_of(
        self, df: DataFrame, key_column: str, output_column: str
    ) -> DataFrame:
        """Add ``output_column`` with the id of the row that ``key_column`` references."""
        if self.keys_are_ids:
            return df.withColumn(
                output_column, col(key_column).cast(self.rows.schema["id"].dataType)
            )
        return lookup_join(
            df,
            self.rows.select("key", "id").toDF(key_column, output_column),
            [key_column],
        )


def assign_row_keys(df: DataFrame, id_column: str, value_column: str) -> KeyedRows:
    """Use integer ids as keys if they are unique and non-null; otherwise generate surrogate keys."""
    rows = df.select(id_column, value_column, struct("*")).toDF("id", "value", "row")
    invalid_ids = (
        rows.groupBy("id").count().where(col("id").isNull() | (col("count") > 1))
    )
    if (
        isinstance(rows.schema["id"].dataType, IntegralType)
        and invalid_ids.count() == 0
    ):
        return KeyedRows(
            rows.withColumn("key", col("id").cast("long")), keys_are_ids=True
        )
    ordered = rows.orderBy(asc_nulls_last("id"), xxhash64("value"))
    keyed = materialize(ordered.withColumn("key", monotonically_increasing_id()))
    return KeyedRows(keyed, keys_are_ids=False)


def shuffle_hash_join(
    wide_df: DataFrame, lookup_df: DataFrame, on: str = "key", how: str = "left"
) -> DataFrame:
    """Join wide rows to a narrow lookup table with one row per key.

    The lookup table grows with the corpus, so it is never broadcast. A shuffle hash join avoids
    sorting the wide rows.
    """
    return wide_df.join(lookup_df.hint("shuffle_hash"), on, how)

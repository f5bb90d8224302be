"""Direct imports of rows with existing ids, with uniqueness checks on ids and vehicle keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, isnotnull, lit, stack

from voltledger.schema import KEY, REGISTRATIONS
from voltledger.sources.snapshots import Snapshot, publish_table
from voltledger.sources.stored_table import ROWS_PART, StoredTable

_REPORT = "import_report"
_REPEATED = "repeated_values"


class ImportRejected(Exception):
    """Raised when an import would duplicate an id or vehicle key. The table is unchanged."""


def repeated_values(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return duplicate ids and vehicle keys in the union of both inputs, ignoring nulls."""
    tagged_dfs = [
        df.select("id", KEY, lit(is_stored).alias("is_stored"))
        for df, is_stored in ((existing, True), (incoming, False))
    ]
    values = stack(lit(2), lit("id"), col("id").cast("string"), lit(KEY), KEY)
    return (
        DataFrame.union(*tagged_dfs)
        .select(values.alias("column_name", "repeated_value"), "id", "is_stored")
        .where(isnotnull("repeated_value"))
        .groupBy("column_name", "repeated_value")
        .agg(
            count_if("is_stored").alias("stored_rows"),
            count_if(~col("is_stored")).alias("offered_rows"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
        .where(col("stored_rows") + col("offered_rows") > 1)
    )


def require_unique(
    table: StoredTable, existing: DataFrame, incoming: DataFrame
) -> None:
    """Publish the ``repeated_values`` report and raise ``ImportRejected`` if it is not empty."""
    location = f"{table.location}/{_REPORT}"
    if count := publish_table(
        repeated_values(existing, incoming), location, _REPEATED
    ).count():
        raise ImportRejected(
            f"{count} ids or vehicle keys are repeated; see {location}"
        )


def import_report(table: StoredTable) -> DataFrame:
    """Return the duplicates found by the last import. Empty if the import was accepted."""
    return Snapshot.latest(table.spark, f"{table.location}/{_REPORT}").read(_REPEATED)


def add_rows(table: StoredTable, incoming: DataFrame) -> None:
    """Append rows atomically, rejecting them all if any id or vehicle key would be duplicated."""
    snapshot = table.snapshot()
    incoming = incoming.to(REGISTRATIONS)
    existing = snapshot.read(ROWS_PART)
    require_unique(table, existing, incoming)
    draft = snapshot.write({ROWS_PART: existing.union(incoming)})
    last_id = greatest(F.max("id"), lit(snapshot.properties["last_id"]))
    table.publish(
        draft.with_properties(last_id=draft.read(ROWS_PART).agg(last_id).first()[0])
    )

"""Registration extracts partitioned by county, for consumers that need only one county."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    left,
    lit,
    regexp_replace,
    sha2,
    when,
)

from voltledger.functions.text import is_non_empty
from voltledger.schema import MONEY_TOTAL, REGISTRATIONS, UNKNOWN
from voltledger.sources.snapshots import Snapshot

EXTRACTS = "extracts"
MANIFEST = "manifest"


def _county_label() -> Column:
    return when(is_non_empty("county"), col("county")).otherwise(UNKNOWN)


def _folder_name(label: Column) -> Column:
    """Build a partition directory name from a readable slug and a hash of the exact label.

    Labels that differ only in case or Unicode form would collide on some file systems, and long
    ones would exceed the name length limit. The original value stays in the ``county`` column.
    """
    slug = left(regexp_replace(label, "[^A-Za-z0-9]+", "_"), lit(40))
    return concat_ws("-", slug, sha2(label, 256))


def write_county_extracts(registrations: DataFrame, location: str) -> Snapshot:
    """Publish the extracts, replacing earlier ones, with control totals from the written files.

    The rebalance hint keeps each small county in one file and splits large ones across tasks.
    """
    rebalanced = registrations.hint("rebalance", "county")
    with_partition_col = rebalanced.withColumn(
        "county_folder", _folder_name(_county_label())
    )
    draft = Snapshot.latest(registrations.sparkSession, location).write(
        {EXTRACTS: with_partition_col}, partition_by=["county_folder"]
    )
    manifest = (
        draft.read(EXTRACTS)
        .groupBy(_county_label().alias("county_label"), "county_folder")
        .agg(
            count("*").alias("vehicles"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            count("base_msrp").alias("priced"),
            F.sum("base_msrp").cast(MONEY_TOTAL).alias("msrp_total"),
        )
    )
    return draft.write({MANIFEST: manifest}).publish().free_superseded()


def read_county_extract(snapshot: Snapshot, county_label: str) -> DataFrame:
    """Read one county's rows, scanning only its partition directory."""
    entry = snapshot.read(MANIFEST).where(col("county_label") == county_label).first()
    if entry is None:
        raise KeyError(f"no extract for county {county_label!r}")
    partition_path = (
        f"{snapshot.folders(EXTRACTS)[0]}/county_folder={entry.county_folder}"
    )
    return snapshot.spark.read.schema(REGISTRATIONS).parquet(partition_path)

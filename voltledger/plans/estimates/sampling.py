"""Samples for manual audit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit, xxhash64

from voltledger.functions.text import or_unknown
from voltledger.operators.ranking import top_per_group

SAMPLE_SIZE = 50


def county_sample(
    registrations: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` vehicles per county, with weights that sum to the table's row count.

    Rows are ranked by a seeded hash of ``id``, so the sample is independent of row order and
    partitioning.
    """
    vehicles = registrations.select(or_unknown("county"), "id")
    sampled = top_per_group(
        vehicles, ["county"], [xxhash64(lit(seed), "id"), "id"], size
    )
    county_rows = col("count")
    return sampled.join(vehicles.groupBy("county").count(), "county").select(
        "county",
        col("rank_no").alias("draw_no"),
        "id",
        county_rows.alias("county_rows"),
        (county_rows / least(county_rows, lit(size))).alias("weight"),
    )

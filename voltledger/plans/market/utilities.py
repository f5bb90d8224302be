"""Per-utility analyses. The multi-valued utility column is aggregated before it is exploded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, coalesce, col, explode, lit, size, when

from voltledger.functions.columns import sum_where
from voltledger.functions.text import or_unknown, split_names
from voltledger.operators.graph import connected_components
from voltledger.operators.joins import lookup_join
from voltledger.schema import UNKNOWN
from voltledger.sources.scratch import materialize


def utility_shares(registrations: DataFrame) -> DataFrame:
    """Count vehicles per utility and county; weighted counts split shared vehicles evenly."""
    names, count = col("names"), col("count")
    shares = materialize(
        registrations.groupBy("electric_utility", or_unknown("county"))
        .count()
        .withColumn("names", split_names("electric_utility"))
        .withColumn("names", when(size(names) > 0, names).otherwise(lit([UNKNOWN])))
        .select(
            "county",
            count,
            size(names).alias("sharing"),
            explode(names).alias("utility"),
        )
        .groupBy("utility", "county")
        .agg(
            F.sum(count).alias("vehicles"),
            sum_where(col("sharing") == 1, count).alias("sole_vehicles"),
            F.sum(count / col("sharing")).alias("weighted_vehicles"),
        )
    )
    county_totals = shares.groupBy("county").agg(
        F.sum("weighted_vehicles").alias("of_county")
    )
    return lookup_join(shares, county_totals, ["county"]).select(
        *shares.columns,
        (col("weighted_vehicles") / col("of_county")).alias("county_share")
    )


def utility_networks(registrations: DataFrame) -> DataFrame:
    """Group utilities into connected components linked by shared vehicles.

    Each name in a utility list gets an edge to the list's minimum name, which avoids generating
    all pairs. Vehicles are attributed only to that name, so a network does not double-count them.
    """
    edges = materialize(
        registrations.groupBy("electric_utility")
        .count()
        .withColumn("names", split_names("electric_utility"))
        .withColumn("target", array_min("names"))
        .select("count", "target", explode("names").alias("source"))
    )
    utilities = materialize(
        edges.groupBy(col("source").alias("node"))
        .agg(sum_where(col("source") == col("target"), "count").alias("carried"))
        .join(connected_components(edges), "node", "left")
        .withColumn("network", coalesce("component", "node"))
    )
    networks = utilities.groupBy("network").agg(
        F.count("*").alias("members"), F.sum("carried").alias("network_vehicles")
    )
    return lookup_join(utilities, networks, ["network"]).select(
        col("node").alias("utility"), *networks.columns
    )

"""Suggest imputations for missing values based on similar vehicles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, zeroifnull

from voltledger.functions.columns import max_by_weight
from voltledger.functions.text import is_non_empty
from voltledger.functions.vehicles import has_assessed_range
from voltledger.operators.joins import lookup_join
from voltledger.operators.peers import PeerLevels
from voltledger.schema import UNKNOWN


def suggest_missing_counties(registrations: DataFrame) -> DataFrame:
    """Suggest the ZIP code's most frequent county, with its share, where the county is missing."""
    has_county = is_non_empty("county") & (col("county") != UNKNOWN)
    county_by_zip = (
        registrations.where(has_county & is_non_empty("zip_code"))
        .groupBy("zip_code", "county")
        .count()
        .groupBy("zip_code")
        .agg(
            F.sum("count").alias("peers"),
            max_by_weight("county", "count").alias("proposed_county"),
            (F.max("count") / F.sum("count")).alias("support"),
        )
    )
    missing_county = registrations.where(~has_county).select("id", "zip_code")
    return lookup_join(missing_county, county_by_zip, ["zip_code"], "left").select(
        "id",
        "zip_code",
        zeroifnull("peers").alias("peers"),
        "proposed_county",
        "support",
    )


def suggest_missing_ranges(registrations: DataFrame) -> DataFrame:
    """Suggest the closest peer group's median assessed range for each vehicle without one."""
    levels = PeerLevels(
        model_year=["ev_type", "make", "model", "model_year"],
        model=["ev_type", "make", "model"],
        type=["ev_type"],
    )
    medians = levels.medians(
        registrations.where(has_assessed_range()), "electric_range"
    )
    missing_range = registrations.where(~has_assessed_range().eqNullSafe(True)).select(
        "id", "ev_type", "make", "model", "model_year"
    )
    closest_peers = coalesce(*levels.peers())
    return levels.attach(missing_range, medians).select(
        "id",
        coalesce(closest_peers["level"], lit("none")).alias("basis"),
        zeroifnull(closest_peers["n"]).alias("donors"),
        closest_peers["median"].alias("filled_range"),
    )

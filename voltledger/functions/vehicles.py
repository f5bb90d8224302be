"""Shared column expressions for stored vehicle records."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from voltledger.schema import BEV, EV_TYPES, HOME_STATE, KEY


def in_home_state() -> Column:
    """Check whether the state exactly matches the home state code."""
    return col("state") == HOME_STATE


def has_key() -> Column:
    """Check whether the vehicle key is non-null. Empty or padded strings are valid keys."""
    return col(KEY).isNotNull()


def has_known_type() -> Column:
    """Check whether the vehicle type is one of the two canonical labels."""
    return col("ev_type").isin(*EV_TYPES)


def is_bev() -> Column:
    """Check whether the vehicle is a battery electric vehicle (BEV)."""
    return col("ev_type") == BEV


def is_priced() -> Column:
    """Check whether the list price is positive. The publisher uses 0 for a missing price."""
    return col("base_msrp") > 0


def has_assessed_range() -> Column:
    """Check whether the range is positive. The publisher uses 0 until it has been assessed."""
    return col("electric_range") > 0


def mean_price() -> Column:
    """Compute the group's unrounded mean list price. Equal exact means give identical doubles."""
    return F.sum(col("base_msrp") * 100).cast("double") / (count("base_msrp") * 100)

"""Six sorted reports that answer the registry's five business questions.

Strings are compared exactly and sorted by code point. Zero ranges and prices are treated as valid.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc
from pyspark.sql.types import DecimalType

from voltledger.functions.numbers import exact_mean
from voltledger.functions.text import or_unknown
from voltledger.functions.vehicles import has_known_type, in_home_state
from voltledger.operators.quantiles import exact_quantiles
from voltledger.operators.ranking import top_per_group
from voltledger.schema import MONEY

TOP_COUNTIES = 20
TOP_MODELS_PER_CITY = 5
TOP_ZIP_CODES = 50
MIN_PRICES_PER_ZIP = 10
TOP_UTILITIES = 20
TOP_COUNTIES_PER_UTILITY = 5


def get_top_groups(counts: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Return the top ``limit`` values of ``label_col`` by ``count``.

    Nulls become ``Unknown`` after aggregation, so they stay separate from a stored ``Unknown``.
    """
    return (
        counts.select(or_unknown(label_col), col("count").alias("ev_count"))
        .orderBy(desc("ev_count"), label_col)
        .limit(limit)
    )


def _top_n_per_group(
    counts: DataFrame, group_col: str, label_cols: list[str], limit: int
) -> DataFrame:
    top_rows = top_per_group(counts, [group_col], [-col("n"), *label_cols], limit)
    return top_rows.orderBy(group_col, "rank_no").drop("rank_no")


def city_model_counts(registrations: DataFrame) -> DataFrame:
    """Count home-state vehicles by city, make and model, where all three are non-null."""
    group_cols = ["city", "make", "model"]
    complete_rows = registrations.where(in_home_state()).select(group_cols).dropna()
    return complete_rows.groupBy(group_cols).agg(count("*").alias("n"))


def utility_county_counts(registrations: DataFrame) -> DataFrame:
    """Count vehicles by utility label and county, grouping nulls with a stored ``Unknown``."""
    group_cols = [or_unknown("electric_utility"), or_unknown("county")]
    return registrations.groupBy(group_cols).agg(count("*").alias("n"))


def price_statistics_by_zip(registrations: DataFrame) -> DataFrame:
    """Compute MSRP count, mean, median and 90th percentile per ZIP code, exact to the cent."""
    rows_with_zip = registrations.where(col("zip_code").isNotNull())
    return exact_quantiles(
        rows_with_zip, ["zip_code"], "base_msrp", median=0.5, p90=0.9
    ).select(
        "zip_code",
        "n",
        exact_mean("total", "n", MONEY).alias("avg_msrp"),
        col("median").cast(MONEY).alias("median_msrp"),
        col("p90").cast(MONEY).alias("p90_msrp"),
    )


def top_counties(registrations: DataFrame, limit: int = TOP_COUNTIES) -> DataFrame:
    """Return the top home-state counties by vehicle count."""
    counts = registrations.where(in_home_state()).groupBy("county").count()
    return get_top_groups(counts, "county", limit)


def top_models_per_city(
    registrations: DataFrame, limit: int = TOP_MODELS_PER_CITY
) -> DataFrame:
    """Return the most common makes and models in each home-state city."""
    return _top_n_per_group(
        city_model_counts(registrations), "city", ["make", "model"], limit
    )


def range_by_type(registrations: DataFrame) -> DataFrame:
    """Compute the mean and median electric range per vehicle type (BEV and PHEV)."""
    known_type_rows = registrations.where(has_known_type())
    return (
        exact_quantiles(
            known_type_rows, ["ev_type"], "electric_range", few_values=True, median=0.5
        )
        .select(
            "ev_type",
            col("n").alias("vehicles"),
            exact_mean("total", "n", DecimalType(10, 2)).alias("avg_electric_range"),
            col("median").cast("double").alias("median_range"),
        )
        .orderBy("ev_type")
    )


def msrp_by_zip(
    registrations: DataFrame,
    limit: int = TOP_ZIP_CODES,
    min_prices: int = MIN_PRICES_PER_ZIP,
) -> DataFrame:
    """Return the top ZIP codes by mean MSRP, among those with at least ``min_prices`` prices."""
    return (
        price_statistics_by_zip(registrations)
        .where(col("n") >= min_prices)
        .orderBy(desc("avg_msrp"), "zip_code")
        .limit(limit)
    )


def top_utilities(registrations: DataFrame, limit: int = TOP_UTILITIES) -> DataFrame:
    """Return the top utility labels by vehicle count. Multi-utility values are not split."""
    counts = registrations.groupBy("electric_utility").count()
    return get_top_groups(counts, "electric_utility", limit)


def top_counties_per_utility(
    registrations: DataFrame, limit: int = TOP_COUNTIES_PER_UTILITY
) -> DataFrame:
    """Return the top counties by vehicle count for each utility label."""
    return _top_n_per_group(
        utility_county_counts(registrations), "electric_utility", ["county"], limit
    )

"""Spatial analyses by ZIP code. A code's centre is the median of its vehicles' valid locations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    try_divide,
    var_pop,
    when,
)

from voltledger.functions.columns import (
    sum_where,
    has_multiple_values,
    with_pushdown_barrier,
)
from voltledger.functions.geo import great_circle_km, is_valid_location
from voltledger.functions.vehicles import is_bev, is_priced, mean_price
from voltledger.operators.joins import lookup_join
from voltledger.operators.quantiles import exact_medians
from voltledger.operators.spatial import nearest_centres, sum_within_radius
from voltledger.sources.scratch import materialize

_POINT = ["latitude", "longitude"]
_CENTRE = ["centre_latitude", "centre_longitude"]
_PLACEHOLDER_CODES = ("", "00000")


def _is_well_formed_zip() -> Column:
    code = col("zip_code")
    return (
        code.isNotNull() & code.rlike(r"\A[0-9]{5}\z") & ~code.isin(*_PLACEHOLDER_CODES)
    )


def zip_centres(registrations: DataFrame, weight: str | None = None) -> DataFrame:
    """Return each ZIP code's median latitude and longitude, which are robust to outliers."""
    geocoded = registrations.where(
        is_valid_location() & ~col("zip_code").isin(*_PLACEHOLDER_CODES)
    )
    medians = exact_medians(geocoded, ["zip_code"], _POINT, weight)
    return materialize(medians.toDF("zip_code", *_CENTRE))


def geocode_faults(registrations: DataFrame, max_distance_km: float = 50) -> DataFrame:
    """Find coordinates that are missing, zero, swapped, out of range or far from the ZIP centre."""
    latitude, longitude = map(col, _POINT)
    distance = when(is_valid_location(), great_circle_km(*_POINT, *_CENTRE))
    fault = (
        when(latitude.isNull() | longitude.isNull(), "missing")
        .when(
            is_valid_location(),
            when(col("distance_km") > max_distance_km, "far_from_zip"),
        )
        .when((latitude == 0) & (longitude == 0), "zero")
        .when(is_valid_location(longitude, latitude), "swapped")
        .otherwise("out_of_range")
    )
    points = registrations.select("id", "zip_code", *_POINT)
    with_centres = lookup_join(points, zip_centres(registrations), ["zip_code"], "left")
    return (
        with_pushdown_barrier(with_centres, "distance_km", distance)
        .select("id", "zip_code", fault.alias("fault"), "distance_km")
        .where(col("fault").isNotNull())
    )


def vehicles_near_centres(registrations: DataFrame, radius_km: float = 10) -> DataFrame:
    """Count vehicles within ``radius_km`` of each ZIP centre, in total and from other ZIP codes."""
    points = materialize(
        registrations.where(is_valid_location())
        .groupBy("zip_code", *_POINT)
        .agg(count("*").alias("count"), count_if(is_bev()).alias("bev"))
    )
    centres = zip_centres(points, weight="count")
    nearby = sum_within_radius(
        points, centres, radius_km, vehicles=col("count"), bev=col("bev")
    )
    same_zip_counts = (
        lookup_join(points, centres, ["zip_code"])
        .groupBy("zip_code")
        .agg(
            sum_where(great_circle_km(*_POINT, *_CENTRE) <= radius_km, "count").alias(
                "own"
            )
        )
    )
    return (
        lookup_join(centres, nearby, _CENTRE, "left")
        .join(same_zip_counts, "zip_code")
        .fillna(0, ["vehicles", "bev"])
        .withColumn("from_other_zips", col("vehicles") - col("own"))
        .select("zip_code", *_CENTRE, "vehicles", "from_other_zips", "bev")
    )


def propose_zip_codes(registrations: DataFrame) -> DataFrame:
    """Match each geocoded vehicle that lacks a well-formed ZIP code to the nearest ZIP centre."""
    geocoded = registrations.where(is_valid_location()).select(
        "id", "zip_code", *_POINT
    )
    invalid_zip_rows = geocoded.where(~_is_well_formed_zip())
    centres = zip_centres(geocoded.where(_is_well_formed_zip())).toDF(
        "nearest_zip", *_CENTRE
    )
    nearest = nearest_centres(invalid_zip_rows, centres, "nearest_zip")
    return lookup_join(invalid_zip_rows, nearest, _POINT, "left").select(
        "id", "zip_code", "nearest_zip", "distance_m"
    )


def price_hot_spots(
    registrations: DataFrame, radius_km: float = 25, min_prices: int = 10
) -> DataFrame:
    """Compute local Moran's I of mean MSRP per ZIP code.

    It is positive when a ZIP code and its neighbours deviate from the mean in the same direction.
    """
    zip_prices = materialize(
        registrations.where(is_priced())
        .groupBy("zip_code")
        .agg(count("*").alias("prices"), mean_price().alias("mean_msrp"))
        .where(col("prices") >= min_prices)
        .join(zip_centres(registrations), "zip_code")
    )
    # Radius sums include the ZIP code's own value. Use decimals so it can be subtracted exactly.
    msrp = col("mean_msrp")
    decimal_msrp = col("mean_msrp").cast("decimal(28, 16)")
    zip_points = zip_prices.withColumnsRenamed(dict(zip(_CENTRE, _POINT)))
    nearby = sum_within_radius(
        zip_points, zip_prices, radius_km, n=lit(1), total=decimal_msrp
    )
    neighbour_msrp = try_divide(
        (col("total") - decimal_msrp).cast("double"), col("n") - 1
    )
    mean, variance = zip_prices.agg(
        avg(msrp), when(has_multiple_values(msrp), var_pop(msrp))
    ).first()
    return lookup_join(zip_prices, nearby, _CENTRE).select(
        "zip_code",
        msrp,
        (col("n") - 1).alias("neighbours"),
        neighbour_msrp.alias("neighbour_msrp"),
        ((msrp - mean) * (neighbour_msrp - mean) / variance).alias("local_moran"),
    )

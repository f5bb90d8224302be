"""Fleet composition by area. Every job pre-aggregates registrations into counts."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    least,
    lit,
    max_by,
    sequence,
    to_json,
    when,
    zeroifnull,
)

from voltledger.functions.columns import sum_where
from voltledger.functions.numbers import exact_mean
from voltledger.functions.text import or_unknown
from voltledger.functions.vehicles import in_home_state, has_assessed_range, is_bev
from voltledger.operators.joins import lookup_join
from voltledger.operators.ordered import ordered_scan, rows_before
from voltledger.operators.quantiles import exact_quantiles
from voltledger.operators.similarity import most_similar
from voltledger.plans.reports.business import city_model_counts
from voltledger.schema import MONEY, PHEV
from voltledger.sources.scratch import materialize

_AREA = ("state", "county", "city")
_PRODUCT = ["make", "model"]


def area_rollup(registrations: DataFrame) -> DataFrame:
    """Roll up vehicle, type and model counts and mean price by city, county, state and overall."""
    count_exprs = {
        "vehicles": count("*"),
        "bev": count_if(is_bev()),
        "phev": count_if(col("ev_type") == PHEV),
    }
    by_model = registrations.groupBy(*map(or_unknown, _AREA), *_PRODUCT).agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        count("base_msrp").alias("prices"),
        F.sum("base_msrp").alias("price_total"),
    )
    area_level = (
        when(col("state").isNull(), "total")
        .when(col("county").isNull(), "state")
        .when(col("city").isNull(), "county")
        .otherwise("city")
    )
    # A rollup of empty input has no grand total, so add a dummy row that affects no aggregate.
    return (
        by_model.unionByName(
            registrations.sparkSession.range(1), allowMissingColumns=True
        )
        .rollup(*_AREA)
        .agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in count_exprs),
            count_distinct(*_PRODUCT).alias("models"),
            exact_mean(F.sum("price_total"), F.sum("prices"), MONEY).alias("avg_msrp"),
        )
        .where((col("vehicles") > 0) | (grouping("state") == 1))
        .select(area_level.alias("area_level"), "*")
    )


def model_spread(registrations: DataFrame) -> DataFrame:
    """Return each model's statewide rank and its share and lift in each city."""
    counts = materialize(city_model_counts(registrations))
    ranked_models = ordered_scan(
        counts.groupBy(_PRODUCT).agg(F.sum("n").alias("of_model")),
        [],
        [-col("of_model"), *_PRODUCT],
        ahead=rows_before(),
    )
    city_totals = counts.groupBy("city").agg(F.sum("n").alias("of_city"))
    statewide_share = col("of_model") / counts.agg(F.sum("n")).scalar()
    share_of_city = col("n") / col("of_city")
    return lookup_join(
        lookup_join(counts, city_totals, ["city"]), ranked_models, _PRODUCT
    ).select(
        *_PRODUCT,
        "city",
        "n",
        (col("ahead") + 1).alias("model_rank"),
        (col("n") / col("of_model")).alias("share_of_model"),
        share_of_city.alias("share_of_city"),
        (share_of_city / statewide_share).alias("lift"),
    )


def _previous_year_window(key: str) -> WindowSpec:
    return (
        Window.partitionBy(key)
        .orderBy(col("model_year").cast("long"))
        .rangeBetween(-1, -1)
    )


def model_year_growth(registrations: DataFrame) -> DataFrame:
    """Count vehicles by county and model year, with running totals and year-over-year growth."""
    by_county = Window.partitionBy("county")
    vehicles = col("vehicles")
    previous_vehicles = col("previous_vehicles")
    return (
        registrations.where(in_home_state() & col("model_year").isNotNull())
        .groupBy(or_unknown("county"), "model_year")
        .agg(count("*").alias("vehicles"))
        .withColumn("cumulative", F.sum(vehicles).over(by_county.orderBy("model_year")))
        .withColumn(
            "cumulative_share", col("cumulative") / F.sum(vehicles).over(by_county)
        )
        .withColumn(
            "previous_vehicles", F.sum(vehicles).over(_previous_year_window("county"))
        )
        .withColumn("growth", (vehicles - previous_vehicles) / previous_vehicles)
        .fillna(0, "previous_vehicles")
    )


def make_concentration(registrations: DataFrame) -> DataFrame:
    """Return each city's top make share, Herfindahl index and number of makes covering 80%.

    Makes with equal vehicle counts are grouped into tiers, so a city with n vehicles has fewer
    than sqrt(2n) rows to sort.
    """
    size = col("size")
    makes = col("tier_makes")
    vehicles = col("vehicles")
    by_city = Window.partitionBy("city")
    tier_total = size * makes
    tiers = (
        registrations.where(in_home_state())
        .dropna(subset=["city", "make"])
        .groupBy("city", "make")
        .agg(count("*").alias("size"))
        .groupBy("city", "size")
        .agg(count("*").alias("tier_makes"), F.min("make").alias("first_make"))
        .withColumn("vehicles", F.sum(tier_total).over(by_city))
        .withColumn(
            "above", F.sum(tier_total).over(by_city.orderBy(size.desc())) - tier_total
        )
    )
    scaled_shortfall = 4 * vehicles - 5 * col("above")
    makes_needed = call_function("div", scaled_shortfall + 5 * size - 1, 5 * size)
    return tiers.groupBy("city", "vehicles").agg(
        F.sum(makes).alias("makes"),
        max_by("first_make", size).alias("top_make"),
        F.max(size / vehicles).alias("top_share"),
        least(F.sum(makes * (size / vehicles) ** 2), lit(1.0)).alias("concentration"),
        sum_where(scaled_shortfall > 0, least(makes, makes_needed)).alias(
            "makes_for_80"
        ),
    )


def range_by_model_year(registrations: DataFrame) -> DataFrame:
    """Compute range quantiles per type and model year, using assessed vehicles only."""
    keys = ["ev_type", "model_year"]
    valid_df = registrations.dropna(subset=keys)
    probs = {"p10_range": 0.1, "median_range": 0.5, "p90_range": 0.9}
    quantiles = exact_quantiles(
        valid_df.where(has_assessed_range()), keys, "electric_range", **probs
    )
    median = col("median_range")
    return (
        valid_df.groupBy(keys)
        .agg(count("*").alias("vehicles"))
        .join(quantiles, keys, "left")
        .select(
            *keys,
            "vehicles",
            zeroifnull("n").alias("assessed"),
            *(col(name).cast("double") for name in probs),
        )
        .withColumn(
            "median_gain", median - F.max(median).over(_previous_year_window("ev_type"))
        )
    )


def district_eligibility(registrations: DataFrame) -> DataFrame:
    """Build a contingency table of district by clean-fuel category, with expected counts.

    Zero-count cells are included. Category indices are exploded per district and used as a join
    key, so neither dimension has to fit on a single node.
    """
    keys = ["legislative_district", "cafv_type"]
    in_state_df = registrations.where(in_home_state())
    counts = materialize(in_state_df.groupBy(*map(or_unknown, keys)).count())
    categories = counts.groupBy("cafv_type").agg(F.sum("count").alias("of_category"))
    category_count, total = categories.agg(count("*"), F.sum("of_category")).first()
    category_indices = sequence(lit(0).cast("long"), lit(category_count - 1))
    cells = (
        counts.groupBy("legislative_district")
        .agg(F.sum("count").alias("of_district"))
        .withColumn("category_no", explode(category_indices))
    )
    indexed_categories = ordered_scan(
        categories, [], ["cafv_type"], category_no=rows_before()
    )
    vehicles = zeroifnull("count")
    return (
        lookup_join(cells, indexed_categories, ["category_no"])
        .join(counts, keys, "left")
        .select(
            *keys,
            vehicles.alias("vehicles"),
            (vehicles / col("of_district")).alias("district_share"),
            (col("of_district").cast("double") * col("of_category") / total).alias(
                "expected"
            ),
        )
    )


def similar_cities(
    registrations: DataFrame, limit: int = 3, min_vehicles: int = 10
) -> DataFrame:
    """Return each city's nearest neighbours by cosine similarity of make and model counts."""
    counts = materialize(city_model_counts(registrations))
    eligible = (
        counts.groupBy("city")
        .agg(F.sum("n").alias("n"))
        .where(col("n") >= min_vehicles)
    )
    features = lookup_join(counts, eligible, ["city"], "semi").select(
        col("city").alias("item"),
        to_json(array(*_PRODUCT)).alias("feature"),
        col("n").alias("weight"),
    )
    return most_similar(features, limit).toDF(
        "city", "rank_no", "other_city", "similarity"
    )

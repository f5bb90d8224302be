"""List price analyses by area and electric range."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    col,
    count,
    count_if,
    covar_pop,
    exp,
    explode,
    lit,
    log,
    regr_intercept,
    regr_slope,
    stddev_pop,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from voltledger.functions.columns import has_multiple_values
from voltledger.functions.text import or_unknown
from voltledger.functions.vehicles import (
    in_home_state,
    has_assessed_range,
    is_bev,
    is_priced,
    mean_price,
)
from voltledger.operators.joins import lookup_join
from voltledger.operators.kmeans import kmeans, nearest_centroid
from voltledger.operators.ordered import group_size, ordered_scan, sum_before
from voltledger.sources.scratch import materialize

MIN_GROUP_SIZE = 10
SEGMENTS = 5

_PRODUCT = ["make", "model"]


def zip_variance_share(registrations: DataFrame) -> DataFrame:
    """Run a one-way ANOVA of price by ZIP code, with and without unpriced (zero MSRP) vehicles."""
    zip_stats = materialize(
        registrations.dropna(subset=["zip_code", "base_msrp"])
        .withColumn("scope", explode(array(lit("all"), when(is_priced(), "positive"))))
        .groupBy("scope", "zip_code")
        .agg(
            count("*").alias("n"),
            mean_price().alias("mean"),
            when(has_multiple_values("base_msrp"), var_pop("base_msrp"))
            .otherwise(0.0)
            .alias("variance"),
        )
        .where(col("n") >= MIN_GROUP_SIZE)
    )
    n = col("n")
    ss_between = col("between")
    ss_within = col("within")
    ss_between_expr = F.sum(n * (col("mean") - col("overall")) ** 2)

    def compute_anova(scope: str) -> DataFrame:
        groups = zip_stats.where(col("scope") == scope)
        grand_mean = groups.agg(F.sum(n * col("mean")) / F.sum(n)).scalar()
        sums = groups.withColumn("overall", grand_mean).agg(
            zeroifnull(F.sum(n)).alias("vehicles"),
            count("*").alias("zips"),
            F.max("overall").alias("mean_msrp"),
            when(has_multiple_values("mean"), ss_between_expr)
            .otherwise(0.0)
            .alias("between"),
            F.sum(n * col("variance")).alias("within"),
        )
        return sums.select(
            lit(scope).alias("scope"),
            "vehicles",
            "zips",
            "mean_msrp",
            try_divide(ss_between, ss_between + ss_within).alias("eta_squared"),
            try_divide(
                try_divide(ss_between, col("zips") - 1),
                try_divide(ss_within, col("vehicles") - col("zips")),
            ).alias("f_statistic"),
        )

    return compute_anova("all").union(compute_anova("positive"))


def _price_decile(counts: DataFrame) -> Column:
    """Build a decile expression for ``base_msrp`` from at most ten collected lower bounds."""
    prices = ordered_scan(
        counts.groupBy("base_msrp").agg(F.sum("count").alias("n")),
        [],
        ["base_msrp"],
        cheaper=sum_before("n"),
        total=group_size("n"),
    )
    bucket = call_function("div", 10 * col("cheaper"), col("total"))
    decile = lit(1)
    for decile_no, cutoff in sorted(
        prices.groupBy(bucket + 1).agg(F.min("base_msrp")).collect()
    ):
        decile = when(col("base_msrp") >= cutoff, decile_no).otherwise(decile)
    return decile


def price_deciles(registrations: DataFrame) -> DataFrame:
    """Return each county's distribution over statewide price deciles. Ties share a decile."""
    priced = registrations.where(in_home_state() & is_priced())
    counts = materialize(priced.groupBy(or_unknown("county"), "base_msrp").count())
    vehicles = F.sum("count")
    return counts.groupBy("county", _price_decile(counts).alias("decile")).agg(
        vehicles.alias("vehicles"),
        (vehicles / F.sum(vehicles).over(Window.partitionBy("county"))).alias(
            "county_share"
        ),
        F.min("base_msrp").alias("min_msrp"),
        F.max("base_msrp").alias("max_msrp"),
    )


def price_range_fit(registrations: DataFrame) -> DataFrame:
    """Fit a least-squares regression of price on range for each make and vehicle type."""
    price, miles = "base_msrp", "electric_range"
    correlation = try_divide(
        covar_pop(price, miles), stddev_pop(price) * stddev_pop(miles)
    )
    return (
        registrations.where(is_priced() & has_assessed_range())
        .dropna(subset=["make", "ev_type"])
        .groupBy("make", "ev_type")
        .agg(
            count("*").alias("vehicles"),
            when(has_multiple_values(miles), regr_slope(price, miles)).alias(
                "dollars_per_mile"
            ),
            when(has_multiple_values(miles), regr_intercept(price, miles)).alias(
                "intercept"
            ),
            when(
                has_multiple_values(miles) & has_multiple_values(price), correlation
            ).alias("correlation"),
        )
        .where(col("vehicles") >= MIN_GROUP_SIZE)
    )


def zip_price_premium(registrations: DataFrame, iterations: int = 10) -> DataFrame:
    """Return each ZIP code's price index, both raw and adjusted for model mix.

    Log price is decomposed into model and ZIP fixed effects by alternating means. Each iteration
    reads pre-aggregated data with one row per ZIP code and model.
    """
    cells = materialize(
        registrations.where(is_priced())
        .dropna(subset=["zip_code", *_PRODUCT])
        .groupBy("zip_code", *_PRODUCT)
        .agg(count("*").alias("n"), F.sum(log("base_msrp")).alias("log_total"))
    )
    mean_log = F.sum("log_total") / F.sum("n")
    mean_residual = (mean_log - F.sum(col("n") * col("effect")) / F.sum("n")).alias(
        "effect"
    )

    zip_effects = cells.select("zip_code", lit(0.0).alias("effect")).distinct()
    for _ in range(iterations):
        model_effects = (
            lookup_join(cells, zip_effects, ["zip_code"])
            .groupBy(_PRODUCT)
            .agg(mean_residual)
        )
        zip_effects = (
            lookup_join(cells, model_effects, _PRODUCT)
            .groupBy("zip_code")
            .agg(mean_residual)
        )

    zip_stats = cells.groupBy("zip_code").agg(
        F.sum("n").alias("vehicles"), mean_log.alias("level")
    )
    return zip_stats.join(zip_effects, "zip_code").select(
        "zip_code",
        "vehicles",
        exp(col("level") - cells.agg(mean_log).scalar()).alias("raw_index"),
        exp("effect").alias("premium"),
    )


def market_segments(registrations: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """Cluster ZIP codes by standardised price, model year and BEV share; segment 1 is cheapest."""
    features = {
        "mean_msrp": mean_price(),
        "mean_year": F.sum("model_year") / count("*"),
        "bev_share": count_if(is_bev()) / count("*"),
    }
    zip_stats = materialize(
        registrations.where(is_priced())
        .dropna(subset=["zip_code", "model_year", "ev_type"])
        .groupBy("zip_code")
        .agg(
            count("*").alias("vehicles"),
            *(expr.alias(name) for name, expr in features.items())
        )
        .where(col("vehicles") >= MIN_GROUP_SIZE)
    )
    # Cast the mean and stddev to float so that summation order cannot change the segments.
    scaling_stats = zip_stats.agg(
        *(
            when(
                has_multiple_values(name),
                array(avg(name), stddev_pop(name)).cast("array<float>"),
            )
            for name in features
        )
    ).first()
    z_scores = [
        (col(name) - stats[0]) / stats[1] if stats else lit(0.0)
        for name, stats in zip(features, scaling_stats)
    ]
    centroids = kmeans(zip_stats, z_scores, lit(1), segments, tolerance=0.0)
    return zip_stats.withColumn(
        "segment", nearest_centroid(z_scores, centroids)["index"] + 1
    )

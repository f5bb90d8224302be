"""Data quality checks on stored registrations for issues that load validation does not catch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, length, lit, max_by, struct, when
from pyspark.sql.types import DecimalType

from voltledger.functions.columns import max_by_weight, sum_where
from voltledger.functions.text import strip
from voltledger.functions.vehicles import is_priced
from voltledger.operators.joins import lookup_join
from voltledger.operators.quantiles import exact_quantiles

_MODEL_COLUMNS = ["make", "model", "model_year"]


def column_profile(df: DataFrame) -> DataFrame:
    """Compute null and distinct counts for every column in a single scan.

    String columns also get blank and padded counts, maximum length and the most frequent value.
    """
    column_names = df.columns
    value, stripped = col("value"), strip("value")
    value_counts = (
        df.select(*(col(name).cast("string") for name in column_names))
        .unpivot([], column_names, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    zero_counts = df.sparkSession.range(1).select(
        explode(lit(column_names)).alias("column_name"), lit(0).alias("count")
    )
    string_metrics = {
        "blank_count": sum_where(stripped == "", "count"),
        "padded_count": sum_where((stripped != "") & (stripped != value), "count"),
        "max_length": F.max(length(value)),
        "top_value": max_by_weight(value, "count"),
        "top_count": F.max(when(value.isNotNull(), col("count"))),
    }
    is_string = col("column_name").isin(
        [name for name, dtype in df.dtypes if dtype == "string"]
    )
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            sum_where(value.isNull(), "count").alias("null_count"),
            count(value).alias("distinct_count"),
            *(
                when(is_string, metric).alias(name)
                for name, metric in string_metrics.items()
            ),
        )
    )


def vin_conflicts(registrations: DataFrame) -> DataFrame:
    """Find vehicles whose make, model or year differs from their VIN prefix's strict majority."""
    complete_rows = registrations.select("id", "vin_1_10", *_MODEL_COLUMNS).dropna()
    majority_models = (
        complete_rows.groupBy("vin_1_10", *_MODEL_COLUMNS)
        .count()
        .groupBy("vin_1_10")
        .agg(
            max_by(struct(*_MODEL_COLUMNS), "count").alias("expected"),
            F.max("count").alias("agreeing"),
            F.sum("count").alias("prefix_rows"),
        )
        .where(col("prefix_rows").between(col("agreeing") + 1, 2 * col("agreeing") - 1))
    )
    return (
        lookup_join(complete_rows, majority_models, ["vin_1_10"])
        .where(struct(*_MODEL_COLUMNS) != col("expected"))
        .select(
            *complete_rows.columns,
            col("expected.make").alias("expected_make"),
            col("expected.model").alias("expected_model"),
            col("expected.model_year").alias("expected_year"),
            "agreeing",
            "prefix_rows",
        )
    )


def price_outliers(
    registrations: DataFrame, iqr_multiplier: int = 3, min_peers: int = 10
) -> DataFrame:
    """Find prices more than ``iqr_multiplier`` IQRs outside [Q1, Q3] per make, model and year."""
    priced = (
        registrations.where(is_priced())
        .select("id", *_MODEL_COLUMNS, "base_msrp")
        .dropna()
    )
    quartiles = (
        exact_quantiles(priced, _MODEL_COLUMNS, "base_msrp", q1=0.25, q3=0.75)
        .where(col("n") >= min_peers)
        .select(
            *_MODEL_COLUMNS,
            col("n").alias("peers"),
            *(col(name).cast(DecimalType(14, 4)) for name in ("q1", "q3")),
        )
    )
    price = col("base_msrp")
    margin = (col("q3") - col("q1")) * iqr_multiplier
    side = when(price < col("q1") - margin, "low").when(
        price > col("q3") + margin, "high"
    )
    return (
        lookup_join(priced, quartiles, _MODEL_COLUMNS)
        .where(side.isNotNull())
        .select(*priced.columns, "peers", "q1", "q3", side.alias("side"))
    )

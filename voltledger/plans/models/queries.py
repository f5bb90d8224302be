"""Entry points that run the models on the tables in a data directory.

Prediction jobs also log their held-out accuracy and write it under ``out_dir``.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from voltledger.plans.models import anomalies, forecasting, identities, imputation
from voltledger.sources.scratch import job_folder
from voltledger.sources.snapshots import publish_table
from voltledger.sources.tables import read_feed, read_registrations

ACCURACY = "accuracy"

_log = logging.getLogger(__name__)


def _report_accuracy(
    predictions: imputation.Predictions, out_dir: str | None
) -> DataFrame:
    job_dir = job_folder(predictions.rows.sparkSession, out_dir)
    for metrics in publish_table(predictions.accuracy, job_dir, ACCURACY).collect():
        _log.info("held-out accuracy: %s", metrics.asDict())
    return predictions.rows


def predict_msrp(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Estimate every vehicle's list price, including where it is missing or zero."""
    return _report_accuracy(
        imputation.predict_prices(read_registrations(spark, data_dir), seed), out_dir
    )


def predict_range(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Estimate every vehicle's electric range, including where it is not yet assessed."""
    return _report_accuracy(
        imputation.predict_ranges(read_registrations(spark, data_dir), seed), out_dir
    )


def classify_ev_type(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Classify every vehicle as BEV or PHEV, including where the type is missing."""
    return _report_accuracy(
        imputation.classify_types(read_registrations(spark, data_dir), seed), out_dir
    )


def forecast_county_additions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast each county's new vehicles for three four-week periods, with a backtest."""
    return _report_accuracy(
        forecasting.forecast_additions(read_registrations(spark, data_dir)), out_dir
    )


def score_unusual_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stored vehicles by anomaly score across model, year, type, range, price and location."""
    return anomalies.rank_anomalies(read_registrations(spark, data_dir))


def resolve_vehicle_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a vehicle ID to every stored row and feed record, even with missing or invalid keys."""
    registrations = read_registrations(spark, data_dir)
    feed = read_feed(spark, data_dir)
    return identities.resolve_identities(registrations, feed)

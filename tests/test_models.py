"""Tests for the ML models: held-out accuracy, data leakage and synthetic cases."""

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, when, xxhash64

from tests.builders import START, record, collect_rows
from tests.comparing import assert_same_rows, connect_duckdb
from voltledger.plans.models import (
    anomalies,
    forecasting,
    identities,
    imputation,
    queries,
)
from voltledger.schema import BEV, KEY, PHEV
from voltledger.sources.snapshots import Snapshot
from voltledger.sources.tables import read_feed, read_registrations


def join_registrations(predictions_df, data_dir):
    stored_pdf = connect_duckdb(data_dir).sql("FROM registrations").df()
    pdf = predictions_df.toPandas().merge(
        stored_pdf, on="id", suffixes=("_copy", ""), validate="1:1"
    )
    train, test = (pdf[pdf.split == split] for split in ("train", "test"))
    assert (
        len(pdf) == len(stored_pdf)
        and 0.18 < len(test) / (len(train) + len(test)) < 0.22
    )
    return pdf, train, test


def test_msrp_model_beats_overall_median_baseline(spark, medium_dir, tmp_path):
    pdf, train, test = join_registrations(
        queries.predict_msrp(spark, medium_dir, tmp_path), medium_dir
    )
    assert ((pdf.split != "unlabelled") == (pdf.base_msrp > 0)).all()
    mae = (test.predicted_msrp - test.base_msrp).abs().mean()
    baseline_mae = (train.base_msrp.median() - test.base_msrp).abs().mean()
    assert (pdf.predicted_msrp > 0).all() and mae <= 0.6 * baseline_mae
    reported_metrics = Snapshot.latest(spark, tmp_path).read(queries.ACCURACY).first()
    assert tuple(reported_metrics) == pytest.approx((len(test), mae, baseline_mae))


def test_range_model_beats_per_type_median_baseline(spark, medium_dir, tmp_path):
    pdf, train, test = join_registrations(
        queries.predict_range(spark, medium_dir, tmp_path), medium_dir
    )
    medians = train.groupby(train.ev_type.fillna("")).electric_range.median()
    mae = (test.predicted_range - test.electric_range).abs().mean()
    baseline_mae = (
        (test.ev_type.fillna("").map(medians) - test.electric_range).abs().mean()
    )
    assert (pdf.predicted_range > 0).all() and mae <= 0.85 * baseline_mae
    reported_metrics = Snapshot.latest(spark, tmp_path).read(queries.ACCURACY).first()
    assert tuple(reported_metrics) == pytest.approx((len(test), mae, baseline_mae))


def test_ev_type_classifier_meets_balanced_accuracy_threshold(spark, medium_dir):
    pdf, _, test = join_registrations(
        queries.classify_ev_type(spark, medium_dir), medium_dir
    )
    assert pdf.bev_probability.between(0, 1).all()
    assert ((pdf.bev_probability >= 0.5) == (pdf.predicted_type == BEV)).all()
    assert (test.predicted_type == test.ev_type).groupby(
        test.ev_type
    ).mean().mean() >= 0.85


@pytest.mark.parametrize(
    ("model", "target", "other_value"),
    [
        (imputation.predict_prices, "base_msrp", Decimal(77)),
        (imputation.predict_ranges, "electric_range", 77),
        (imputation.classify_types, "ev_type", PHEV),
    ],
)
def test_held_out_labels_do_not_leak_into_model(
    spark, odd_dir, model, target, other_value
):
    stored_df = read_registrations(spark, odd_dir)
    predictions = model(stored_df).rows.drop(target).collect()
    assert None not in {row[2] for row in predictions}
    is_held_out = col("id").isin([row.id for row in predictions if row.split == "test"])
    modified_df = stored_df.withColumn(
        target, when(is_held_out, other_value).otherwise(col(target))
    )
    assert_same_rows(model(modified_df).rows.drop(target).collect(), predictions)


def test_backtest_beats_last_value_baseline(spark, large_dir):
    forecast = forecasting.forecast_additions(read_registrations(spark, large_dir))
    counts = connect_duckdb(large_dir).sql("""
        SELECT county, -(age // 28), count(*)
        FROM (SELECT ifnull(county, 'Unknown') AS county,
                     max(created_at::DATE) OVER () - created_at::DATE AS age
              FROM registrations WHERE state = 'WA' AND created_at NOTNULL)
        GROUP BY ALL
    """)
    actual = {(county, period): n for county, period, n in counts.fetchall()}
    rows = forecast.rows.collect()
    assert_same_rows(
        (row[:3] for row in rows),
        [
            (county, period, actual.get((county, period), 0) if period <= 0 else None)
            for county in {county for county, _ in actual}
            for period in range(-2, 4)
        ],
    )
    backtest = [row for row in rows if row.period_no <= 0]
    error = sum(abs(row.forecast - row.actual) for row in backtest)
    baseline_error = sum(
        abs(actual.get((row.county, -3), 0) - row.actual) for row in backtest
    )
    assert error <= 0.9 * baseline_error
    assert tuple(forecast.accuracy.first()) == pytest.approx((error, baseline_error))


def test_forecast_ignores_bulk_load_outlier_and_backtest_has_no_lookahead(frames):
    additions = {"Ash": [500, 11, 12, 13, 14, 15, 16, 17, 18], "New": [0] * 8 + [1]}
    rows = (
        {"county": county, "created_at": START + timedelta(days=28 * period)}
        for county, counts in additions.items()
        for period, count in enumerate(counts)
        for _ in range(count)
    )
    backtest_df = forecasting.forecast_additions(frames.vehicles(*rows)).rows.where(
        "period_no <= 0"
    )
    forecasts = [
        value
        for (value,) in collect_rows(
            backtest_df.orderBy("county", "period_no"), "forecast"
        )
    ]
    assert forecasts == pytest.approx([16, 17, 18, 0, 0, 0])


def test_injected_anomalies_rank_first_with_expected_reasons(frames):
    base_row = {
        "make": "Acme",
        "model": "One",
        "model_year": 2022,
        "ev_type": BEV,
        "electric_range": 200,
        "base_msrp": Decimal(40000),
        "zip_code": "98001",
        "county": "Ash",
        "latitude": Decimal("47.5"),
        "longitude": Decimal("-122.5"),
    }
    anomalous = {
        "model": {"model": "Unheard"},
        "model_year": {"model_year": 1990},
        "ev_type": {"ev_type": PHEV},
        "electric_range": {"electric_range": 9999},
        "base_msrp": {"base_msrp": Decimal(400000)},
        "county": {"county": "Elm"},
        "position": {"latitude": Decimal(30)},
    }
    benign = [{"make": " ACME"}, {"base_msrp": Decimal(0)}, {"electric_range": 210}]
    overrides = [*anomalous.values(), *benign, dict.fromkeys(base_row), *[{}] * 50]
    ranked = anomalies.rank_anomalies(
        frames.vehicles(*({**base_row, **override} for override in overrides))
    ).collect()
    ranked.sort()
    assert [row.rank_no for row in ranked] == list(range(1, len(overrides) + 1))
    assert {row.id: row.main_reason for row in ranked[:7]} == dict(
        enumerate(anomalous, start=1)
    )
    assert {(row.score, row.main_reason) for row in ranked[7:]} == {(0, None)}


def test_identity_resolution_handles_invalid_keys_address_changes_and_typos(frames):
    def build_registration(key, vin, zip_code):
        return {
            KEY: key,
            "vin_1_10": vin,
            "zip_code": zip_code,
            "base_msrp": Decimal(5),
        }

    def build_feed_record(seq, key, vin, zip_code, city=None):
        return record(
            seq, key, vin_1_10=vin, zip_code=zip_code, base_msrp=" 5.0", city=city
        )

    stored_df = frames.vehicles(
        build_registration("7", "AAAA", "1"),
        build_registration("8", "TWIN", "3"),
        build_registration("9", "TWIN", "3"),
        {},
    )
    feed_df = frames.feed(
        build_feed_record(11, " 07", "AAAA", "2"),
        build_feed_record(12, None, "aaaa", "2-0417"),
        build_feed_record(13, "999", "AAAA", "1"),
        build_feed_record(14, "999", "BBBB", "4", "Birchwood"),
        build_feed_record(15, "", "BBBB", None, "BIRCHWOD"),
        build_feed_record(16, "999", "CCCC", "4"),
        build_feed_record(17, None, "TWIN", "3"),
    )
    resolved_df = identities.resolve_identities(stored_df, feed_df).orderBy("record_id")
    assert collect_rows(resolved_df, "record_id", "vehicle_id", "matched_by") == [
        (1, "key:7", "key"),
        (2, "key:8", "key"),
        (3, "key:9", "key"),
        (4, "stored:4", "unkeyed"),
        (11, "key:7", "key"),
        (12, "key:7", "fingerprint"),
        (13, "key:7", "fingerprint"),
        (14, "feed:14", "unkeyed"),
        (15, "feed:14", "unkeyed"),
        (16, "feed:16", "unkeyed"),
        (17, "feed:17", "unkeyed"),
    ]


def test_fingerprint_matching_recovers_masked_keys(spark, medium_dir):
    stored_df = read_registrations(spark, medium_dir)
    feed_df = read_feed(spark, medium_dir)
    is_masked = (xxhash64("seq") > 2**63 * 0.9) & (col(KEY) != "999999999")
    true_keys = dict(
        feed_df.where(is_masked)
        .join(stored_df, KEY, "semi")
        .select("seq", KEY)
        .collect()
    )
    masked_df = feed_df.withColumn(KEY, when(~is_masked, col(KEY)))
    resolved_df = identities.resolve_identities(stored_df, masked_df).where(
        "matched_by = 'fingerprint'"
    )
    matches = [
        row
        for row in resolved_df.collect()
        if row.source == "feed" and row.record_id in true_keys
    ]
    correct_count = sum(
        row.vehicle_id == f"key:{true_keys[row.record_id]}" for row in matches
    )
    assert correct_count >= 0.98 * len(matches) and correct_count >= 0.75 * len(
        true_keys
    )

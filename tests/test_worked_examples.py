"""Small test cases with hand-computed results, independent of the SQL definitions."""

from datetime import timedelta
from decimal import Decimal

import pytest

from tests.builders import START, record, run, vehicles, write_tables
from tests.comparing import assert_same_rows
from voltledger.catalog import named_queries
from voltledger.plans.models.imputation import predict_ranges
from voltledger.schema import KEY


@pytest.fixture
def result(spark, tmp_path):
    def run_query(name, **tables):
        return named_queries()[name](spark, write_tables(tmp_path, **tables)).collect()

    return run_query


def day(offset):
    return START + timedelta(days=offset)


def test_late_arriving_record_starts_new_address_period(result):
    moves = [(1, "Ash", 1), (2, "Ash", 2), (3, "Ash", 9), (4, "Elm", 5), (4, "Elm", 5)]
    feed = [
        record(seq, "A", city=city, updated_at=day(offset))
        for seq, city, offset in moves
    ]
    assert_same_rows(
        result(
            "vehicle_address_history",
            feed_records=[*feed, record(5, "A", city="Undated")],
        ),
        [
            ("A", 1, None, None, "Ash", None, day(1), day(5), 2),
            ("A", 2, None, None, "Elm", None, day(5), day(9), 1),
            ("A", 3, None, None, "Ash", None, day(9), None, 1),
        ],
    )


def test_county_fleet_counts_reflect_moves_and_new_vehicles(result):
    stored = vehicles(
        {KEY: "A", "county": "X"}, {KEY: "B", "county": "X"}, {"county": "X"}
    )
    feed = [
        record(1, "A", 2, county="Y"),
        record(2, "C", 3),
        record(3, "B", 4, county="Y"),
    ]
    tables = {
        "registrations": stored,
        "feed_records": feed,
        "load_runs": [run(1), run(2), run(4)],
    }
    assert_same_rows(
        result("county_fleet_by_run", **tables),
        [
            (1, "X", 2, None),
            (2, "X", 1, -1),
            (2, "Y", 1, 1),
            (4, "Y", 2, 1),
            (4, "Unknown", 1, 1),
        ],
    )


def test_keyless_row_matches_only_when_candidate_is_unique(result):
    prices = [("A", 10), ("B", 20), (None, 10), (None, None), (None, 30)]
    rows = [
        {KEY: key, "vin_1_10": "V", "zip_code": "1", "base_msrp": p}
        for key, p in prices
    ]
    assert_same_rows(
        result("match_keyless_rows", registrations=vehicles(*rows, {"zip_code": "1"})),
        [(3, 1, "A"), (4, 2, None), (5, 0, None), (6, 0, None)],
    )


def test_misspelling_maps_only_to_name_ten_times_as_frequent(result):
    cities = ["Ashby"] * 9 + [" ASHBY", "Ashbi", "Ashly", "Ashly", " "]
    rows = vehicles(*({"county": "X", "city": city} for city in cities))
    merged = [
        ("X", city, n, "Ashby")
        for city, n in (("Ashby", 9), (" ASHBY", 1), ("Ashbi", 1))
    ]
    actual = result("city_spelling_map", registrations=rows)
    assert_same_rows(actual, [*merged, ("X", "Ashly", 2, "Ashly")])


def test_equal_prices_share_a_decile(result):
    prices = [("X", 10), ("X", 10), (None, 10), ("X", 20), ("X", 30), ("X", 0)]
    rows = vehicles(
        *({"county": county, "base_msrp": price} for county, price in prices)
    )
    expected = [("X", 1, 2, 0.5, 10), ("Unknown", 1, 1, 1.0, 10)]
    expected += [("X", 7, 1, 0.25, 20), ("X", 9, 1, 0.25, 30)]
    assert_same_rows(
        result("price_deciles_by_county", registrations=rows),
        [(*row, Decimal(price), Decimal(price)) for *row, price in expected],
    )


def test_schedule_continues_after_failed_run_without_rolling_back_reset(result):
    feed = [
        *(record(seq, key, 1, state="WA", county="Y") for seq, key in enumerate("AB")),
        record(3, "C", 2, ev_type="Steam"),
        record(4, "D", 3),
        record(5, "E", 4),
    ]
    runs = [
        run(1),
        run(2, do_reset=True),
        run(3, skip_reports=True),
        run(4, skip_load=True),
    ]
    stored = vehicles({KEY: "A", "county": "X"})
    assert_same_rows(
        result(
            "run_scheduled_loads",
            registrations=stored,
            feed_records=feed,
            load_runs=runs,
        ),
        [
            (1, "loaded", 2, 1, 1, 2, True, "Y", 2),
            (2, "failed", 1, 0, 0, 0, False, None, None),
            (3, "loaded", 1, 1, 0, 1, False, None, None),
            (4, "skipped", 0, 0, 0, 1, True, None, None),
        ],
    )


def test_forecast_follows_linear_trend_despite_initial_bulk_load(result):
    counts = [500, *range(2, 21)]
    rows = [
        {"created_at": day(28 * i)}
        for i, count in enumerate(counts)
        for _ in range(count)
    ]
    forecasts = sorted(
        result("forecast_county_additions", registrations=vehicles(*rows))
    )
    assert [row.forecast for row in forecasts] == pytest.approx(
        [18, 19, 20, 21, 22, 23], abs=1e-3
    )


def test_range_baseline_distinguishes_null_from_unknown_type(frames):
    rows = [{"electric_range": 20}, {"ev_type": "Unknown", "electric_range": 200}]
    assert (
        predict_ranges(frames.vehicles(*rows * 50)).accuracy.first().baseline_error == 0
    )

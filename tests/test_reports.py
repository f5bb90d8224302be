"""Test report labels, tie-breaking, rounding, sort order and persistence."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.builders import collect_rows
from tests.comparing import assert_same_rows, connect_duckdb
from voltledger.definitions import sql_definition
from voltledger.plans.reports import business, extracts
from voltledger.plans.reports.adhoc import run_sql
from voltledger.plans.reports.publishing import publish_reports, read_report
from voltledger.schema import BEV, PHEV
from voltledger.sources.tables import read_registrations


def test_null_and_literal_unknown_are_grouped_separately_except_per_utility(frames):
    df = frames.vehicles(
        {}, {}, {"county": "Unknown"}, {"county": "Unknown", "state": "wa"}
    )
    assert collect_rows(business.top_counties(df)) == [("Unknown", 2), ("Unknown", 1)]
    assert collect_rows(business.top_counties_per_utility(df)) == [
        ("Unknown", "Unknown", 4)
    ]


def test_ties_are_broken_by_code_point_order(frames):
    models = [
        "\N{AUTOMOBILE}",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
        "a",
        "B",
        "",
        None,
    ]
    df = frames.vehicles(
        *({"city": "Birch", "make": "Acme", "model": m} for m in models)
    )
    top_models = collect_rows(business.top_models_per_city(df, limit=4), "model")
    assert top_models == [("",), ("B",), ("a",), (models[1],)]


def test_range_by_type_includes_zeros_and_returns_null_on_mean_overflow(frames):
    ranges = [(BEV, miles) for miles in (0, 100, 201, 300, None)] + [
        (PHEV, 2**31 - 1)
    ] * 2
    df = frames.vehicles(
        *({"ev_type": kind, "electric_range": miles} for kind, miles in ranges)
    )
    assert collect_rows(business.range_by_type(df)) == [
        (BEV, 4, Decimal("150.25"), 150.5),
        (PHEV, 2, None, 2**31 - 1),
    ]


def test_msrp_by_zip_rounds_to_cents_and_requires_ten_prices(frames):
    prices = {
        "even": [Decimal(1000 * n) for n in range(1, 11)],
        "half": [Decimal("1.00"), Decimal("1.01")] * 5,
        "nine": [Decimal(1)] * 9 + [None],
    }
    rows = (
        {"zip_code": code, "base_msrp": price}
        for code in prices
        for price in prices[code]
    )
    assert collect_rows(business.msrp_by_zip(frames.vehicles(*rows))) == [
        ("even", 10, 5500, 5500, 9100),
        ("half", 10, *[Decimal("1.01")] * 3),
    ]


def test_published_reports_preserve_sort_order(spark, medium_dir, tmp_path):
    reports = publish_reports(read_registrations(spark, medium_dir), tmp_path)
    assert len(reports.parts) == 6
    for name in reports.parts:
        expected = connect_duckdb(medium_dir).sql(sql_definition(name)).fetchall()
        files = sorted((tmp_path / name).glob("*/*.parquet"))
        assert [
            tuple(row.values()) for row in pq.read_table(files).to_pylist()
        ] == expected
        assert collect_rows(read_report(reports, name)) == expected


def test_run_sql_binds_parameters_as_literals(frames):
    # Synthetic state value that mimics a SQL injection attempt.
    payload = "WA' OR '1'='1"
    df = frames.vehicles({}, {"state": payload}, {"state": "\\"})
    named_param_sql = "SELECT id FROM ev_registrations WHERE state = :state"
    assert collect_rows(run_sql(df, named_param_sql, {"state": payload})) == [(2,)]
    assert collect_rows(run_sql(df, named_param_sql, {"state": "\\"})) == [(3,)]
    assert collect_rows(
        run_sql(df, "SELECT id FROM cars ORDER BY id LIMIT ?", [1], "cars")
    ) == [(1,)]
    assert collect_rows(
        run_sql(df, "SELECT count(*), '{x}' FROM ev_registrations")
    ) == [(3, "{x}")]


def test_extracts_are_partitioned_by_county_and_overwritten_on_rerun(frames, tmp_path):
    long_label = "\N{AUTOMOBILE}" * 300
    labels = [
        "Ash",
        "ash",
        "007",
        "7",
        "../a=%2F",
        "__HIVE_DEFAULT_PARTITION__",
        long_label,
    ]
    df = frames.vehicles(*({"county": label} for label in [*labels, "", None]))
    extracts.write_county_extracts(frames.vehicles({"county": "Gone"}), tmp_path)
    published = extracts.write_county_extracts(df, tmp_path)

    expected = df.collect()
    footers = (
        pq.read_metadata(file) for file in (tmp_path / "extracts").rglob("*.parquet")
    )
    assert sum(footer.num_rows for footer in footers) == len(expected)
    for label, row in zip(labels, expected):
        assert extracts.read_county_extract(published, label).collect() == [row]
    assert_same_rows(
        extracts.read_county_extract(published, "Unknown").collect(), expected[-2:]
    )
    with pytest.raises(KeyError):
        extracts.read_county_extract(published, "Gone")

"""Validate service points, charging sites and market segments against the source data."""

import numpy as np
import pytest

from tests.brute_force import min_mean_distance, best_kmeans_cost
from tests.comparing import connect_duckdb
from voltledger.definitions import sql_definition
from voltledger.plans.geography import queries as geography
from voltledger.plans.market import queries as market

KM_PER_DEGREE = np.array([111.2, 75.8])


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_home_state_points(data_dir):
    vehicles = (
        connect_duckdb(data_dir)
        .sql(sql_definition("located_vehicles"))
        .filter("state = 'WA'")
    )
    columns = (
        "county, latitude::DOUBLE AS north, longitude::DOUBLE AS east, count(*) AS n"
    )
    return vehicles.aggregate(columns, "county, north, east").df()


def test_service_points_minimize_mean_distance(spark, data_dir):
    counties = dict(list(load_home_state_points(data_dir).groupby("county")))
    result = geography.county_service_point(spark, data_dir).collect()
    assert sorted(row.county for row in result) == sorted(counties)
    for county, vehicle_count, *site, mean_km in result:
        coords = counties[county][["north", "east"]].values
        weights = counties[county].n.values
        distances = np.linalg.norm((coords - site) * KM_PER_DEGREE, axis=1)
        assert vehicle_count == weights.sum()
        assert mean_km == pytest.approx(np.average(distances, weights=weights))
        if len(coords) == 1:
            assert (site, mean_km) == (coords[0].tolist(), 0)
        assert mean_km <= min_mean_distance(coords * KM_PER_DEGREE, weights) * (
            1 + 1e-6
        )


def test_charging_sites_converge_and_are_near_optimal(spark, data_dir):
    points_pdf = load_home_state_points(data_dir)
    points = points_pdf[["north", "east"]].values * KM_PER_DEGREE
    weights = points_pdf.n.values
    sites = sorted(geography.charging_sites(spark, data_dir).collect())
    coords = [(site.latitude, site.longitude) for site in sites]
    assert [site.site_no for site in sites] == list(range(1, 21)) and coords == sorted(
        coords
    )

    sq_distances = ((points[:, None] - coords * KM_PER_DEGREE) ** 2).sum(axis=2)
    for index, site in enumerate(sites):
        mask = sq_distances.argmin(axis=1) == index
        assert site.vehicles == weights[mask].sum() > 0
        assert site.squared_km == pytest.approx(
            weights[mask] @ sq_distances[mask, index], abs=1e-6
        )
        centroid = np.average(points[mask], axis=0, weights=weights[mask])
        assert np.linalg.norm(centroid - coords[index] * KM_PER_DEGREE) <= 1
    cost = sum(site.squared_km for site in sites)
    assert cost <= 1.1 * best_kmeans_cost(points, weights, 20)


def test_market_segments_are_ordered_by_price_and_near_optimal(spark, data_dir):
    expected = (
        connect_duckdb(data_dir)
        .sql(sql_definition("zip_market_profiles"))
        .order("zip_code")
        .df()
    )
    result = market.zip_market_segments(spark, data_dir).orderBy("zip_code").toPandas()
    assert result.zip_code.tolist() == expected.zip_code.tolist()
    assert np.allclose(result.iloc[:, 1:5], expected.iloc[:, 1:], rtol=1e-12)

    mean_prices = result.groupby("segment").mean_msrp.mean()
    assert (
        mean_prices.index.tolist() == [1, 2, 3, 4, 5]
        and mean_prices.is_monotonic_increasing
    )
    features = expected.iloc[:, 2:]
    features = (features - features.mean()) / features.std(ddof=0)
    cost = (
        (features - features.groupby(result.segment).transform("mean")) ** 2
    ).values.sum()
    assert cost <= 1.1 * best_kmeans_cost(features.values, np.ones(len(features)), 5)

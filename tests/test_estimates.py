"""Check that sketches and samples match exact results within their documented error bounds."""

import math
from collections import Counter, defaultdict
from itertools import combinations
from statistics import median

import pytest
from pyspark.sql.functions import col, lit, when

from tests.builders import record, collect_rows, write_tables
from tests.comparing import assert_same_rows, connect_duckdb
from voltledger.plans.estimates import queries, sampling, sketches
from voltledger.schema import KEY
from voltledger.sources.tables import read_registrations


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_grouped_values(data_dir, statement):
    """Run a DuckDB query and group the last column's non-null values by the other columns."""
    groups = defaultdict(list)
    for *key, value in connect_duckdb(data_dir).sql(statement).fetchall():
        if value is not None:
            groups[key[0] if len(key) == 1 else tuple(key)].append(value)
    return groups


def test_price_quantiles_are_within_rank_error_bound(spark, data_dir):
    statement = "SELECT zip_code, base_msrp FROM registrations WHERE zip_code NOTNULL"
    prices = query_grouped_values(data_dir, statement)
    expected = {
        zip_code: values for zip_code, values in prices.items() if len(values) >= 10
    }
    expected[None] = [price for values in prices.values() for price in values]
    result = queries.approx_msrp_by_zip(spark, data_dir).collect()
    assert_same_rows(
        (row[:2] for row in result), ((k, len(v)) for k, v in expected.items())
    )
    for zip_code, n, *estimates in result:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in expected[zip_code]
            assert (
                sum(price <= estimate for price in expected[zip_code])
                >= (quantile - 0.005) * n - 1
            )
            assert (
                sum(price < estimate for price in expected[zip_code])
                <= (quantile + 0.005) * n + 1
            )


def test_distinct_vehicle_counts_are_within_five_percent(spark, data_dir):
    keys = query_grouped_values(
        data_dir, f"SELECT load_id, ifnull(county, 'Unknown'), {KEY} FROM feed_records"
    )
    result = sorted(queries.approx_distinct_vehicles(spark, data_dir).collect())
    assert [row[:2] for row in result] == sorted(keys)
    seen = defaultdict(set)
    for load_id, county, vehicle_count, cumulative_count in result:
        seen[county].update(keys[load_id, county])
        assert vehicle_count == pytest.approx(
            len(set(keys[load_id, county])), rel=0.05, abs=2
        )
        assert cumulative_count == pytest.approx(len(seen[county]), rel=0.05, abs=2)


def test_incremental_loads_merge_into_saved_sketches(spark, tmp_path):
    first_dir = write_tables(
        tmp_path / "1", feed_records=[record(1, "A"), record(2, "")]
    )
    second_dir = write_tables(
        tmp_path / "2", feed_records=[record(3, "A", 2), record(4, "B", 2)]
    )
    for load_dir in (first_dir, second_dir, second_dir):
        result = queries.approx_distinct_vehicles(spark, load_dir, tmp_path / "saved")
    assert sorted(collect_rows(result)) == [(1, "Unknown", 2, 2), (2, "Unknown", 2, 3)]


def assert_frequent_items(result, counts):
    total = counts.total()
    estimates = {row[:3]: row.deliveries for row in result}
    assert {row.total_rows for row in result} == {total}
    assert {item for item, n in counts.items() if n >= 0.005 * total} <= set(estimates)
    for item, estimate in estimates.items():
        assert (
            counts[item] >= 0.004 * total
            and abs(estimate - counts[item]) <= 0.001 * total
        )


def test_finds_all_frequent_models(spark, data_dir):
    items = (
        connect_duckdb(data_dir)
        .sql("SELECT make, model, model_year FROM feed_records")
        .fetchall()
    )
    counts = Counter(item for item in items if None not in item)
    assert_frequent_items(
        queries.approx_frequent_models(spark, data_dir).collect(), counts
    )


def test_finds_frequent_models_in_high_cardinality_data(spark):
    row_id = col("id")
    model = when(row_id % 200 == 0, -1).when(row_id % 260 == 1, -2).otherwise(row_id)
    feed = spark.range(200_000).select(lit("Acme"), model.cast("string"), lit("2020"))
    feed = feed.toDF("make", "model", "model_year")
    assert_frequent_items(
        sketches.frequent_models(feed).collect(), Counter(collect_rows(feed))
    )


def assert_overlaps(result, keys):
    assert sorted(row[:2] for row in result) == list(combinations(sorted(keys), 2))
    for a, b, approx_union, approx_intersection in result:
        union = len({*keys[a], *keys[b]})
        intersection = len({*keys[a]} & {*keys[b]})
        assert max(
            abs(approx_union - union), abs(approx_intersection - intersection)
        ) <= max(2, 0.04 * union)
        assert 0 <= approx_intersection <= approx_union


def test_load_overlap_covers_every_pair(spark, data_dir):
    keys = query_grouped_values(data_dir, f"SELECT load_id, {KEY} FROM feed_records")
    assert_overlaps(queries.approx_load_overlap(spark, data_dir).collect(), keys)


def test_load_overlap_when_cardinality_exceeds_sketch_size(spark):
    keys = {1: range(300_000), 2: range(200_000, 400_000), 3: range(10**6, 10**6 + 5)}
    first_df, second_df, third_df = (
        spark.range(key_range.start, key_range.stop).select(
            lit(load_id), col("id").cast("string")
        )
        for load_id, key_range in keys.items()
    )
    feed = first_df.union(second_df).union(third_df).toDF("load_id", KEY)
    assert_overlaps(sketches.load_overlap(feed).collect(), keys)


def test_stratified_sample_is_complete_and_unbiased(spark, data_dir):
    ids_by_county = query_grouped_values(
        data_dir, "SELECT ifnull(county, 'Unknown'), id FROM registrations"
    )
    samples = defaultdict(list)
    for row in queries.county_audit_sample(spark, data_dir).collect():
        samples[row.county].append(row)
    below_median = []
    for county, ids in ids_by_county.items():
        rows, sample_size, median_id = samples[county], min(50, len(ids)), median(ids)
        assert sorted(row.draw_no for row in rows) == list(range(1, sample_size + 1))
        assert len({row.id for row in rows} & set(ids)) == sample_size
        assert {row[3:] for row in rows} == {(len(ids), len(ids) / sample_size)}
        below_median += [row.id < median_id for row in rows if len(ids) > 50]
    assert abs(sum(below_median) / len(below_median) - 0.5) <= 0.01 + 2 / math.sqrt(
        len(below_median)
    )


def test_sample_depends_on_seed_but_not_partitioning(spark, odd_dir):
    df = read_registrations(spark, odd_dir)
    baseline = sorted(sampling.county_sample(df, 5, seed=1).collect())
    assert (
        sorted(sampling.county_sample(df.repartition(7), 5, seed=1).collect())
        == baseline
    )
    assert sorted(sampling.county_sample(df, 5, seed=2).collect()) != baseline

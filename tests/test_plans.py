"""Test the physical plan properties that job performance depends on."""

import re

import pytest

from tests.builders import record
from voltledger.catalog import named_queries
from voltledger.plans.geography.zip_areas import vehicles_near_centres
from voltledger.plans.history.changes import field_changes
from voltledger.sources.tables import read_feed, read_registrations

QUERIES = named_queries()


def executed_plan(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("\n+- == Initial Plan ==")[0]


@pytest.fixture
def plan_of(spark, small_dir):
    return lambda name: executed_plan(QUERIES[name](spark, small_dir))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_counties", {"county", "state"}),
        ("top_models_per_city", {"city", "state", "make", "model"}),
        ("range_by_type", {"ev_type", "electric_range"}),
        ("msrp_by_zip", {"zip_code", "base_msrp"}),
        ("top_utilities", {"electric_utility"}),
        ("top_counties_per_utility", {"county", "electric_utility"}),
    ],
)
def test_report_uses_single_scan_with_column_pruning(plan_of, name, columns):
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan_of(name))
    assert [set(re.findall(r"(\w+)#", scan)) for scan in scans] == [columns]


def test_filters_are_pushed_down_to_scan(plan_of, settings):
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        assert "EqualTo(state,WA)" in plan_of("top_counties")
        assert "LessThanOrEqual(longitude,-121.500000)" in plan_of("vehicles_in_box")


def test_rankings_apply_limit_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of("top_counties")
    for name in ("top_models_per_city", "county_audit_sample"):
        assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


def test_field_changes_shuffles_once_by_key_and_slice(spark, large_dir):
    plan = executed_plan(field_changes(read_feed(spark, large_dir)))
    exchanges = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    assert [re.findall(r"(\w+)#", keys) for keys in exchanges] == [
        ["dol_vehicle_id", "_slice"]
    ]


def test_slice_boundary_join_respects_broadcast_threshold(frames, no_broadcast):
    feed_df = frames.feed(
        *(record(seq, "7", city=f"Town {seq}") for seq in range(1, 501))
    )
    changes_df = field_changes(feed_df)
    plan = executed_plan(changes_df)
    assert "Join" in plan and "Broadcast" not in plan
    assert changes_df.count() == 499


def test_vehicles_near_centres_reads_each_row_once(spark, small_dir):
    vehicles_df = read_registrations(spark, small_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    assert vehicles_near_centres(
        vehicles_df.mapInArrow(count_rows, vehicles_df.schema)
    ).collect()
    assert rows_read.value == vehicles_df.count()


def test_range_by_type_plan_has_no_join(plan_of):
    assert "Join" not in plan_of("range_by_type")


@pytest.mark.parametrize(
    ("name", "parser"),
    [
        ("check_numeric_bounds", "RLIKE(geocoded_column"),
        ("resolve_field_positions", "RLIKE(body"),
    ],
)
def test_text_is_parsed_once_without_python_udfs(plan_of, name, parser):
    plan = plan_of(name)
    assert plan.count(parser) == 1 and not re.search("Python|Pandas|Arrow", plan)

"""Check that every query with a SQL definition returns exactly the same rows as that SQL."""

import pytest

from tests.comparing import assert_matches_definition
from voltledger.catalog import named_queries
from voltledger.definitions import has_definition

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_definition(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, medium_dir, name):
    assert_matches_definition(QUERIES[name](spark, medium_dir), name, medium_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_salted_joins_and_dst(
    spark, odd_dir, settings, no_broadcast, name
):
    with settings({"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert_matches_definition(QUERIES[name](spark, odd_dir), name, odd_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    if name in QUERIES_WITH_SQL:
        assert_matches_definition(result, name, empty_dir)
    elif name == "compact_table":
        assert [row.table_rows for row in result.collect()] == [0, 0, 0]
    else:
        assert result.collect() == []

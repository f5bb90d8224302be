"""Fixtures for the corpus operators."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.plain import DOCS_SCHEMA

# Column names used by the operators themselves, plus one that requires quoting.
CONFLICTING_COLUMNS = "key id value row item spans score lang_pred n_hit pseudonyms length offset a.b".split()


@pytest.fixture(scope="session")
def with_clashes():
    """Return a function that adds columns whose names may collide with operator columns."""
    return lambda df: df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )


@pytest.fixture(scope="session")
def documents(frames, with_clashes):
    """Return a factory for ``(doc_id, text)`` DataFrames with extra conflicting columns."""
    return lambda rows: with_clashes(frames.of(DOCS_SCHEMA, rows))


@pytest.fixture(scope="session")
def sample(medium_dir):
    """Return a function that reads the selected columns of a sample table as tuples."""

    def read_columns(table, *columns):
        rows = pq.read_table(
            f"{medium_dir}/{table}.parquet", columns=list(columns)
        ).to_pylist()
        return [tuple(row.values()) for row in rows]

    return read_columns

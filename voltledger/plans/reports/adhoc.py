"""Run ad hoc parameterized SQL against the registrations table."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

Values = Mapping[str, Any] | Sequence[Any]


def run_sql(
    registrations: DataFrame,
    statement: str,
    params: Values | None = None,
    table_name: str = "ev_registrations",
) -> DataFrame:
    """Run a SQL statement with ``registrations`` exposed as the temp view ``table_name``.

    ``params`` is a mapping for ``:name`` markers or a sequence for ``?`` markers. Values are
    bound as parameters and never interpolated into the SQL text.
    """
    spark = registrations.sparkSession
    sql_args = dict(params) if isinstance(params, Mapping) else list(params or [])
    registrations.createTempView(table_name)
    try:
        return spark.sql(statement, sql_args or None)
    finally:
        spark.catalog.dropTempView(table_name)

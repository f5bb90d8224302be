"""Cluster the stored table so that selective queries can use data skipping in place of an index.

Parquet stores min/max statistics per column and row group, and Spark skips row groups that cannot
match a filter. This is effective when similar values are co-located. The global sort order lasts
only until the next load; ``StoredTable.arrange`` sets an order that loads preserve.
"""

from pyspark.sql import DataFrame

from voltledger.functions.columns import ColumnOrName, as_column
from voltledger.sources.stored_table import ROWS_PART, StoredTable


def cluster_table(table: StoredTable, *order_by: ColumnOrName) -> DataFrame:
    """Rewrite the table sorted by ``order_by``, and return the published rows.

    ``id`` is the final sort key, so that a heavily skewed value is spread across many files.
    """
    snapshot = table.snapshot()
    exprs = {f"_order_{i}": as_column(column) for i, column in enumerate(order_by)}
    ordered = (
        snapshot.read(ROWS_PART).withColumns(exprs).orderBy(*exprs, "id").drop(*exprs)
    )
    return table.publish(snapshot.write({ROWS_PART: ordered})).read(ROWS_PART)

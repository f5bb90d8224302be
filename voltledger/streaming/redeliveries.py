"""Deduplicate a streaming feed, however far apart the duplicate records arrive."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def first_deliveries(feed: DataFrame) -> DataFrame:
    """Deduplicate the stream by ``seq``, storing only that key in state.

    Unlike its batch form, streaming ``dropDuplicates`` does no partial aggregation before the
    shuffle, so a heavily duplicated record would skew one task. To limit this, each Arrow batch
    is deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["seq"].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return feed.mapInArrow(deduplicate_batches, feed.schema).dropDuplicates(["seq"])

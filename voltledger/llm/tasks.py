"""Running vectorised Python on a table's texts, a few megabytes at a time."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voltledger.llm.arrays import text_slices, rebatch_by_group
from voltledger.sources.files import TemporaryFolder
from voltledger.sources.scratch import shared_root

Columns = Sequence[Any]
Batches = Iterator[pa.RecordBatch]

_ARCHIVE = "voltledger-tasks.zip"


def _ship_package(spark: SparkSession) -> None:
    """Let the executors import this package, also where it is not installed on them."""
    package = Path(__file__).parents[1]
    context = spark.sparkContext
    if not package.is_dir() or any(
        name.endswith(_ARCHIVE) for name in context.listFiles
    ):
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", strict_timestamps=False) as archive:
        for module in package.rglob("*.py"):
            archive.write(module, module.relative_to(package.parent))
    path = TemporaryFolder(spark, shared_root(spark), "voltledger-code") / _ARCHIVE
    path.create_bytes(content.getvalue())
    context.addPyFile(str(path))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column.cast(kind) if isinstance(column, pa.Array) else pa.array(column, kind)
        for column, kind in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_batches(
    rows: DataFrame, compute: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """``mapInArrow`` for a function that yields plain columns in the order of ``schema``."""
    _ship_package(rows.sparkSession)
    types = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Batches) -> Batches:
        return (_to_record_batch(columns, types) for columns in compute(batches))

    run.__name__ = compute.__name__
    return rows.mapInArrow(run, schema)


def _iter_text_chunks(batches: Batches) -> Iterator[list[pa.Array]]:
    for batch in batches:
        yield from (batch[part].columns for part in text_slices(batch.column(0)))


def map_texts(
    rows: DataFrame, compute: Callable[..., Columns], schema: str
) -> DataFrame:
    """The rows that ``compute(*columns)`` makes of each chunk. The first column holds the texts."""

    def run(batches: Batches) -> Iterator[Columns]:
        return (compute(*chunk) for chunk in _iter_text_chunks(batches))

    run.__name__ = compute.__name__
    return map_batches(rows, run, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    compute: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Shuffle bounded groups, and hand ``compute`` many whole ones at a time with their offsets."""

    def run(batches: Batches) -> Iterator[Columns]:
        for batch, offsets in rebatch_by_group(batches, keys):
            yield from compute(batch, offsets)

    run.__name__ = compute.__name__
    return map_batches(
        rows.repartition(*keys).sortWithinPartitions(*keys, *order), run, schema
    )


def add_computed_columns(
    rows: DataFrame,
    inputs: Sequence[Column | str],
    compute: Callable[..., Columns],
    schema: str,
) -> DataFrame:
    """Add the columns that ``compute(*inputs)`` gives row for row, replacing any of their names.

    The first input holds the texts. The table's other columns never leave the JVM.
    """
    _ship_package(rows.sparkSession)
    fields = StructType.fromDDL(schema)
    types = to_arrow_schema(fields)

    def run(*columns: pa.Array) -> pa.Array:
        parts = [
            _to_record_batch(
                compute(*(column[part] for column in columns)), types
            ).to_struct_array()
            for part in text_slices(columns[0])
        ]
        return pa.concat_arrays(parts or [pa.array([], pa.struct(types))])

    run.__name__ = compute.__name__
    # Spark would otherwise copy the call into every later filter on its result.
    once = arrow_udf(run, fields).asNondeterministic()
    spare = f"_{uuid.uuid4().hex}"
    added = {name: col(spare)[name] for name in fields.names}
    return rows.withColumn(spare, once(*inputs)).withColumns(added).drop(spare)


def sum_counters(
    rows: DataFrame, tally: Callable[..., Iterable[tuple[np.ndarray, Any]]], size: int
) -> np.ndarray:
    """Totals of ``size`` counters, to which ``tally(*columns)`` adds ``(slots, amounts)``.

    Each task adds up its own texts and Spark adds up the tasks, so only ``size`` numbers are
    collected. The first column holds the texts.
    """

    def add_up(batches: Batches) -> Iterator[Columns]:
        totals = np.zeros(size, np.int64)
        for chunk in _iter_text_chunks(batches):
            for slots, amounts in tally(*chunk):
                np.add.at(totals, slots, amounts)
        yield np.flatnonzero(totals), totals[totals != 0]

    partial = map_batches(rows, add_up, "slot int, amount long")
    summed = partial.groupBy("slot").agg(F.sum("amount").alias("amount")).toArrow()
    totals = np.zeros(size, np.int64)
    totals[summed["slot"].to_numpy()] = summed["amount"].to_numpy()
    return totals

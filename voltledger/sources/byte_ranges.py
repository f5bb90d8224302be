"""Read byte ranges of JSON files on the executors and summarise their nesting.

Spark's built-in readers split files only at line breaks, which a JSON document may not contain.
Each input row identifies a file by ``uri`` and a range within it by two byte offsets.
"""

import sys
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

_NESTING_SCHEMA = """
    uri string, start long, quotes long,
    cases array<struct<rise: long, lowest: long, commas: long, cut: long, has_colon: boolean>>
"""

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _open(uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)


def _read_masking_escapes(uri: str, start: int, end: int) -> np.ndarray:
    """Read a byte range and mask escaped quotes, even if the escape begins before the range."""
    with _open(uri) as file:
        offset = start
        while offset > 0 and file.read_at(1, offset - 1) == b"\\":
            offset -= 1
        text = (
            file.read_at(end - offset, offset)
            .replace(b"\\\\", b"  ")
            .replace(b'\\"', b"  ")
        )
    return np.frombuffer(text, np.uint8)[start - offset :]


def _summarise_range_nesting(uri: str, start: int, end: int) -> dict[str, Any]:
    data = _read_masking_escapes(uri, start, end)
    token_offsets = np.flatnonzero(np.isin(data, list(b'"[]{},:')))
    is_quote = data[token_offsets] == ord('"')
    cases = []
    for starts_in_string in (0, 1):
        tokens = np.where(
            is_quote.cumsum() % 2 == starts_in_string, data[token_offsets], 0
        )
        depth_deltas = np.isin(tokens, list(b"[{")).astype(int) - np.isin(
            tokens, list(b"]}")
        )
        depths = depth_deltas.cumsum()
        min_depth = depths.min(initial=0)
        comma_offsets = (
            start + token_offsets[(depths == min_depth) & (tokens == ord(","))]
        )
        cases.append(
            {
                "rise": depth_deltas.sum(),
                "lowest": min_depth,
                "commas": len(comma_offsets),
                "cut": comma_offsets[0] if len(comma_offsets) else None,
                "has_colon": ord(":") in tokens[depths == min_depth],
            }
        )
    return {"uri": uri, "start": start, "quotes": is_quote.sum(), "cases": cases}


def summarise_nesting(stretches: DataFrame) -> DataFrame:
    """Return the number of ``quotes`` and two nesting ``cases`` per ``start``-``end`` byte range.

    The first case assumes the range starts outside a string, the second inside. Each has the net
    depth change (``rise``) and minimum depth (``lowest``), relative to the start of the range.
    At the minimum depth, it also reports the comma count (``commas``), the offset of the first
    comma (``cut``) and whether a colon occurs (``has_colon``).
    """
    schema = StructType.fromDDL(_NESTING_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summaries = [
                _summarise_range_nesting(**byte_range)
                for byte_range in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(summaries, arrow_schema)

    return stretches.select("uri", "start", "end").mapInArrow(summarise_batches, schema)


def with_bytes(stretches: DataFrame, name: str, start: str, end: str) -> DataFrame:
    """Add a column with the bytes between two offset columns. Tasks buffer one range at a time."""

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, row in enumerate(batch.select(["uri", start, end]).to_pylist()):
                with _open(row["uri"]) as file:
                    content = file.read_at(row[end] - row[start], row[start])
                yield batch.take([index]).append_column(
                    name, pa.array([content], pa.binary())
                )

    schema = StructType([*stretches.schema, StructField(name, BinaryType())])
    return stretches.mapInArrow(read_ranges, schema)

"""Vectorised helpers for the work inside a task.

Many texts or lists are held as one flat array with ``offsets``: item ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**21


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each flat value, the item that it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges ``start`` to ``start + length``, one range after the other."""
    shifts = (starts + lengths - lengths.cumsum()).repeat(lengths)
    return shifts + np.arange(len(shifts))


def row_change_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any column. The first row does."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each item's values; 0 for an empty item."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled])
    return sums


def runs(mask: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and stops of the longest true stretches that cross none of the ``cuts``."""
    joined = np.zeros(len(mask) + 1, bool)
    joined[1:-1] = mask[1:] & mask[:-1]
    joined[cuts] = False
    return np.flatnonzero(mask > joined[:-1]), np.flatnonzero(mask > joined[1:]) + 1


def range_coverage_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in any of the ranges. These may overlap and be unordered."""
    order = np.argsort(starts, kind="stable")
    reach = np.maximum.accumulate(np.concatenate([[0], stops[order]]))
    edges = np.column_stack(
        [reach, np.maximum(np.append(starts[order], size), reach)]
    ).ravel()
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one. ``mix(a) + b`` hashes the pair ``a, b``."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed


class RaggedArray(NamedTuple):
    """A column of number lists."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.ListArray, field: str | None = None) -> Self:
        """The lists of an Arrow column, or one ``field`` of their structs. Null is empty."""
        flat = column.flatten() if field is None else column.flatten().field(field)
        return cls(
            flat.to_numpy(),
            lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy()),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each list."""
        return self.offsets[1:] - self.offsets[:-1]

    def part(self, rows: slice) -> Self:
        """These consecutive lists alone."""
        offsets = self.offsets[rows.start : rows.stop + 1]
        return type(self)(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])


def flatten_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of a text or binary column end to end, with their offsets. Null is empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, index, data = filled.buffers()
    offsets = np.frombuffer(index, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary cell per item, holding the raw bytes of its values."""
    index = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(index), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """One list cell per item."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def span_column(
    starts: np.ndarray, stops: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Ordered flat spans as one list per item, counted from the item's own beginning."""
    bounds = np.searchsorted(starts, offsets)
    origin = offsets[parent_indices(bounds)]
    spans = pa.StructArray.from_arrays(
        [starts - origin, stops - origin], ["start", "stop"]
    )
    return list_column(spans, bounds)


def span_mask(spans: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """Which flat places the spans of a ``span_column`` cover."""
    starts = RaggedArray.of(spans, "start")
    stops = RaggedArray.of(spans, "stop")
    origin = offsets[parent_indices(starts.offsets)]
    return range_coverage_mask(
        offsets[-1], starts.values + origin, stops.values + origin
    )


def cut_out(
    data: bytes, offsets: np.ndarray, removed: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Each text's longest spans of ``removed`` bytes, and its other bytes joined."""
    starts, stops = runs(removed, offsets)
    gone_before = lengths_to_offsets(stops - starts)[np.searchsorted(starts, offsets)]
    kept = binary_column(np.frombuffer(data, np.uint8)[~removed], offsets - gone_before)
    return span_column(starts, stops, offsets), kept


def chunk_slices(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> list[slice]:
    """Consecutive items in stretches of about ``limit``, which only a last item may exceed."""
    starts = np.flatnonzero(row_change_mask(lengths_to_offsets(sizes)[:-1] // limit))
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


def text_slices(texts: pa.Array) -> list[slice]:
    """Stretches of whole texts that are small enough to work on at once."""
    return chunk_slices(pc.binary_length(texts).fill_null(0).to_numpy())


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches that are sorted by numeric ``keys`` between groups, and give their offsets.

    This lets a task work on thousands of small groups at once. Each group must be of bounded size.
    """
    held = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*held, batch]) if held else batch
        starts = np.flatnonzero(
            row_change_mask(*(rows[key].to_numpy() for key in keys))
        )
        if len(starts) > 1:
            yield rows[: starts[-1]], starts
        held = [rows[starts[-1] :]]
    for rows in held:
        yield rows, np.array([0, len(rows)])

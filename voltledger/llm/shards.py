"""Numbering pairs and looking up numbers, in tables too large for any one machine.

Numbers travel in rows of ``part`` and ``cell``, where a cell holds a few compressed arrays. A block
of input names each of its distinct pairs once, to the shard that a hash of the pair picks. So even
the commonest pair adds only one entry per block to its shard. A shard replies in the order in which
it was asked, so that no pair travels twice.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from voltledger.llm.arrays import row_change_mask
from voltledger.llm.tasks import Batches, Columns, map_batches, map_groups
from voltledger.sources.scratch import materialize, release

Arrays = list[np.ndarray]

CELLS = "part long, cell binary"

_PRIME = 2**31 - 1
_NO_BLOCK = -1


def pack(*arrays: np.ndarray) -> bytes:
    """One cell of whole or floating numbers.

    Bytes of equal rank lie together, to compress well, and ranks that hold only zeros are left out.
    """
    header, planes = [len(arrays)], []
    for array in arrays:
        floating = array.dtype == np.float64
        bits = np.ascontiguousarray(array.view(np.int64) if floating else array, "<i8")
        used = int(np.bitwise_or.reduce(bits))
        header += [floating, len(bits), used]
        planes += [bits.view(np.uint8)[rank::8] for rank in _nonzero_byte_planes(used)]
    data = np.concatenate([np.array(header, "<i8").view(np.uint8), *planes])
    return len(data).to_bytes(8) + pa.compress(data, "zstd", asbytes=True)


def unpack(cell: bytes) -> Arrays:
    """The arrays of a cell, as 64-bit numbers."""
    size = int.from_bytes(cell[:8])
    data = np.frombuffer(pa.decompress(cell[8:], size, "zstd", asbytes=True), np.uint8)
    arrays = []
    start = 8 + 24 * int(data[:8].view("<i8")[0])
    for floating, length, used in data[8:start].view("<i8").reshape(-1, 3).tolist():
        whole = np.zeros(8 * length, np.uint8)
        for rank in _nonzero_byte_planes(used):
            whole[rank::8] = data[start : start + length]
            start += length
        arrays.append(whole.view("<f8" if floating else "<i8"))
    return arrays


def _nonzero_byte_planes(bits: int) -> list[int]:
    return [rank for rank in range(8) if (bits >> 8 * rank) & 0xFF]


def _shard_index(
    head: Column | np.ndarray, tail: np.ndarray | int, count: int
) -> Column | np.ndarray:
    return (head % _PRIME * 663_608_941 + tail % _PRIME * 889_516_853) % _PRIME % count


def _factorize_pairs(
    heads: np.ndarray, tails: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each pair's number among the distinct pairs, in order of appearance, and a place of each."""
    tail_codes, kinds = pd.factorize(tails)
    codes, distinct = pd.factorize(pd.factorize(heads)[0] * len(kinds) + tail_codes)
    places = np.empty(len(distinct), np.int64)
    places[codes] = np.arange(len(codes))
    return codes, places


def _argsort_by_shard(shard: np.ndarray) -> np.ndarray:
    return np.argsort(
        shard.astype(np.min_scalar_type(shard.max(initial=0))), kind="stable"
    )


def _scatter_to_shards(sender: int, shard: np.ndarray, *columns: np.ndarray) -> Columns:
    """For each shard, a cell of the sender and of its share of the columns."""
    order = _argsort_by_shard(shard)
    starts = np.flatnonzero(row_change_mask(shard[order]))
    picks = (order[start:stop] for start, stop in pairwise([*starts, len(order)]))
    cells = [
        pack(np.array([sender]), *(column[own] for column in columns)) for own in picks
    ]
    return shard[order[starts]], cells


def _reassemble_replies(
    shard: np.ndarray, replies: dict[int, np.ndarray], dtype: type
) -> np.ndarray:
    """The shards' replies to what was dealt, in the first order; 0 where a shard gave none."""
    order = _argsort_by_shard(shard)
    values = np.zeros(len(shard), dtype)
    for start, reply in zip(
        np.searchsorted(shard[order], list(replies)), replies.values()
    ):
        values[order[start : start + len(reply)]] = reply
    return values


def map_cells(
    cells: DataFrame, compute: Callable[[int, Arrays], Columns], schema: str
) -> DataFrame:
    """The rows that ``compute(part, arrays)`` makes of each cell."""

    def run(batches: Batches) -> Iterator[Columns]:
        rows = (row for batch in batches for row in zip(batch["part"], batch["cell"]))
        return (compute(part.as_py(), unpack(cell.as_py())) for part, cell in rows)

    run.__name__ = compute.__name__
    return map_batches(cells, run, schema)


def pack_partitions(rows: DataFrame) -> DataFrame:
    """One cell of the other columns for each ``part``, which must be of bounded size."""

    def gather_parts(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        columns = [column.to_numpy() for column in batch.drop_columns("part").columns]
        cells = [
            pack(*(own[start:stop] for own in columns))
            for start, stop in pairwise(offsets)
        ]
        yield batch["part"].take(offsets[:-1]), cells

    return map_groups(rows, ["part"], [], gather_parts, CELLS)


def cogroup_cells(
    homes: DataFrame,
    sent: DataFrame,
    compute: Callable[[int, Arrays, list[Arrays]], Iterable[tuple[int, bytes]]],
) -> DataFrame:
    """The cells that ``compute`` makes of each part, its one home cell and those sent to it."""

    def run(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        for start, stop in pairwise(offsets):
            if batch["is_sent"][start].as_py():
                continue
            home, *others = (unpack(cell.as_py()) for cell in batch["cell"][start:stop])
            if made := list(compute(batch["part"][start].as_py(), home, others)):
                yield list(zip(*made))

    run.__name__ = compute.__name__
    both = homes.withColumn("is_sent", lit(False)).union(
        sent.withColumn("is_sent", lit(True))
    )
    return map_groups(both, ["part"], ["is_sent"], run, CELLS)


class Numbered(NamedTuple):
    """The new ``blocks``, and ``id``, ``head``, ``tail`` and ``n`` of the frequent ``pairs``."""

    blocks: DataFrame
    pairs: DataFrame


def assign_pair_ids(
    blocks: DataFrame,
    pairs_of: Callable[[Arrays], Arrays],
    update: Callable[[Arrays, Arrays, np.ndarray], Iterable[np.ndarray]],
    shards: int,
    min_count: int,
    first_id: int,
) -> Numbered:
    """Give an id, from ``first_id`` on, to every pair that all blocks count ``min_count`` times.

    ``pairs_of(block)`` begins with the heads, tails and counts of a block's distinct pairs. Then
    ``update(block, pairs, ids)`` makes the new block, where id -1 marks a pair that is too rare.
    No block's ``part`` may be negative.
    """

    def ask(part: int, block: Arrays) -> Columns:
        heads, tails, counts, *_ = pairs_of(block)
        return _scatter_to_shards(
            part, _shard_index(heads, tails, shards), heads, tails, counts
        )

    def ids_of(places: np.ndarray, shard: int) -> np.ndarray:
        return np.where(places > 0, first_id + (places - 1) * shards + shard, -1)

    def reply(shard: int, questions: Iterable[Arrays]) -> Columns:
        senders, *columns = zip(*questions)
        cuts = np.cumsum([len(own) for own in columns[0]])[:-1]
        heads, tails, counts = (np.concatenate(columns.pop(0)) for _ in range(3))
        codes, firsts = _factorize_pairs(heads, tails)
        totals = np.bincount(codes, counts).astype(np.int64)
        kept = totals >= max(min_count, 1)
        places = kept.cumsum() * kept
        cells = [pack(np.array([shard]), own) for own in np.split(places[codes], cuts)]
        rows = firsts[kept]
        frequent = pack(
            ids_of(places[kept], shard), heads[rows], tails[rows], totals[kept]
        )
        return np.append(senders, _NO_BLOCK), [*cells, frequent]

    def add_up(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        for start, stop in pairwise(offsets):
            questions = (unpack(cell.as_py()) for cell in batch["cell"][start:stop])
            yield reply(batch["part"][start].as_py(), questions)

    def take_in(
        part: int, block: Arrays, replies: list[Arrays]
    ) -> Iterator[tuple[int, bytes]]:
        pairs = pairs_of(block)
        by_shard = {shard: ids_of(places, shard) for (shard,), places in replies}
        ids = _reassemble_replies(_shard_index(*pairs[:2], shards), by_shard, np.int64)
        yield part, pack(*update(block, pairs, ids))

    def list_pairs(_: int, frequent: Arrays) -> Columns:
        return frequent

    counted = materialize(
        map_groups(map_cells(blocks, ask, CELLS), ["part"], [], add_up, CELLS)
    )
    is_reply = col("part") != _NO_BLOCK
    pairs = map_cells(
        counted.where(~is_reply), list_pairs, "id long, head long, tail long, n long"
    )
    updated = cogroup_cells(blocks, counted.where(is_reply), take_in)
    numbered = Numbered(materialize(updated), materialize(pairs))
    release(counted)
    return numbered


def shard_weights(table: DataFrame, shards: int) -> DataFrame:
    """One cell for each shard of a table that has one ``weight`` per ``id``."""
    return pack_partitions(
        table.select(_shard_index(col("id"), 0, shards).alias("part"), "id", "weight")
    )


def look_up_weights(
    blocks: DataFrame,
    ids_of: Callable[[Arrays], np.ndarray],
    update: Callable[[Arrays, np.ndarray], Iterable[np.ndarray]],
    shards: int,
    stored: DataFrame,
) -> DataFrame:
    """The blocks after ``update(block, weights)``, with a weight for each of a block's ids.

    ``stored`` comes from ``shard_weights``. Ids that it lacks get 0.
    """

    def ask(part: int, block: Arrays) -> Columns:
        ids = ids_of(block)
        return _scatter_to_shards(part, _shard_index(ids, 0, shards), ids)

    def reply(
        shard: int, known: Arrays, questions: list[Arrays]
    ) -> Iterator[tuple[int, bytes]]:
        if not questions:
            return
        senders, asked = zip(*questions)
        weights = np.append(known[1], 0.0)[
            pd.Index(known[0]).get_indexer(np.concatenate(asked))
        ]
        cuts = np.cumsum([len(own) for own in asked])[:-1]
        for (sender,), own in zip(senders, np.split(weights, cuts)):
            yield sender, pack(np.array([shard]), own)

    def take_in(
        part: int, block: Arrays, replies: list[Arrays]
    ) -> Iterator[tuple[int, bytes]]:
        by_shard = {shard: weights for (shard,), weights in replies}
        weights = _reassemble_replies(
            _shard_index(ids_of(block), 0, shards), by_shard, np.float64
        )
        yield part, pack(*update(block, weights))

    return cogroup_cells(
        blocks, cogroup_cells(stored, map_cells(blocks, ask, CELLS), reply), take_in
    )

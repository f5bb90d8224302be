"""Pack tokenized documents into context windows using best-fit decreasing.

See Ding et al., "Fewer Truncations Improve Language Modeling", 2024. Only documents longer than a
window are split. The pieces are hash-partitioned into shards of bounded size. Each shard places its
pieces longest first, each in the open window with the least remaining capacity that fits it. Only
the lengths pass through that step; the tokens are joined to their placements afterwards.
"""

from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from voltledger.llm.arrays import binary_column, lengths_to_offsets, concat_ranges
from voltledger.llm.keys import shuffle_hash_join
from voltledger.llm.tasks import Batches, Columns, map_batches, map_texts
from voltledger.llm.tokenizing import TOKEN_DTYPE, shared_encoder
from voltledger.sources.scratch import materialize

SHARD_PIECES = 2**15


class WindowCapacityTree:
    """Max segment tree that indexes windows by remaining capacity."""

    def __init__(self, capacity: int):
        self.count = 0
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._roomiest = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def _update(self, remaining: int) -> None:
        tree = self._roomiest
        node = self._leaves + remaining
        tree[node] = remaining if self._with_room[remaining] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._roomiest[2 * node] < length)
        return node - self._leaves

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return its window and offset, opening a new window if none fits it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens fits no window of {self._capacity}"
            )
        if self._roomiest[1] < length:
            window, remaining = self.count, self._capacity
            self.count += 1
        else:
            remaining = self._tightest(length)
            window = self._with_room[remaining].pop()
            self._update(remaining)
        if remaining > length:
            self._with_room[remaining - length].append(window)
            self._update(remaining - length)
        return window, self._capacity - remaining


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 2048,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split into full windows plus any remainder.

    Returns one row per piece: the id, ``start``, ``length``, ``doc_tokens`` and ``ids``, encoded as
    little-endian uint32. The tokenizer file is read on the driver and broadcast to the executors.

    A null or empty text yields only ``eos_id``. Each row is a separate document, even if its id is
    null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize(texts: pa.Array, ids: pa.Array) -> Columns:
        tokens = shared_encoder(broadcast_tokenizer.value).encode(texts)
        doc_lengths = tokens.lengths + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(texts)), piece_counts)
        starts = capacity * concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(capacity, doc_lengths[doc_indices] - starts)
        tokens_with_eos = np.insert(tokens.values, tokens.offsets[1:], eos_id)
        token_bytes = binary_column(tokens_with_eos, lengths_to_offsets(lengths))
        return (
            ids.take(doc_indices),
            starts,
            lengths,
            doc_lengths[doc_indices],
            token_bytes,
        )

    rows = docs.select(text_column, id_column)
    schema = (
        f"id {rows.dtypes[1][1]}, start long, length long, doc_tokens long, ids binary"
    )
    return map_texts(rows, tokenize, schema).withColumnRenamed("id", id_column)


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    A sequence's pieces are contiguous from offset 0; sequence ids may have gaps. Ties in length are
    broken by a hash of the row, so the result does not depend on partitioning or retries. Duplicate
    rows are placed separately. All columns are preserved, except that any existing ``sequence_id``
    and ``offset`` are overwritten. Empty input returns no rows.
    """
    row_structs = pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    key = monotonically_increasing_id().alias("key")
    rows = materialize(
        row_structs.select("row", "row.length", xxhash64("row").alias("tie"), key)
    )
    n_shards = rows.count() // shard_pieces + 1

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        current_shard = windows = None
        for batch in batches:
            sequence_ids, offsets = [], []
            for shard, length in zip(
                batch["shard"].to_pylist(), batch["length"].to_pylist()
            ):
                if shard != current_shard:
                    current_shard = shard
                    windows = WindowCapacityTree(capacity)
                window, offset = windows.place(length)
                sequence_ids.append(window * n_shards + shard)
                offsets.append(offset)
            yield batch["key"], sequence_ids, offsets

    sharded = (
        rows.drop("row")
        .withColumn("shard", pmod("tie", lit(n_shards)))
        .repartition("shard")
    )
    ordered = sharded.sortWithinPartitions("shard", desc("length"), "tie", "key")
    placements = map_batches(
        ordered, pack_partition, "key long, sequence_id long, offset long"
    )
    return shuffle_hash_join(rows, placements).select("row.*", "sequence_id", "offset")


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return token ``ids`` padded to ``capacity`` and piece ``lengths`` per ``sequence_id``."""
    parts = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(np.full(capacity, pad_id, TOKEN_DTYPE).tobytes())
    padded = substring(
        concat(concatenated, padding), 1, capacity * TOKEN_DTYPE.itemsize
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id", padded.alias("ids"), col("parts.length").alias("lengths")
        )
    )

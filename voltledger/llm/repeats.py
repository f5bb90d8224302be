"""Exact substring deduplication across a corpus, using suffix arrays.

A *window* is a byte string of the minimum duplicate length. A single task cannot sort the suffixes
of a whole corpus, so the text is partitioned into small shards that co-locate identical windows:

1. A window's *anchor* (its minimizer) is the minimum hash of its half-length substrings. Identical
   windows share an anchor, so windows whose anchor occurs only once are unique and are skipped.
2. An anchor's partition key, ``home``, identifies one region of one document that contains it.
   Adjacent windows with the same ``home`` are merged into a passage, and passages are deduplicated.
3. A suffix array is built over each partition's passages, making identical windows adjacent.
4. Skewed partitions are salted into several shards. Each shard emits 128-bit fingerprints of its
   distinct windows, which are then counted across shards.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    floor,
    length,
    make_valid_utf8,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from voltledger.llm import arrays
from voltledger.llm.arrays import (
    RaggedArray,
    row_change_mask,
    range_coverage_mask,
    flatten_bytes,
    concat_ranges,
    runs,
)
from voltledger.llm.keys import shuffle_hash_join, assign_row_keys
from voltledger.llm.suffix_sort import suffix_arrays
from voltledger.llm.tasks import Columns, map_groups, map_texts
from voltledger.operators.joins import lookup_join
from voltledger.sources.scratch import materialize, materialize_with_cleanup

SHARD_BYTES = 2**14

_HOME_BYTES = 2**10
_PASSAGE_WINDOWS = 2**12
_SORT_BATCH_SIZE = 2**20
_HASH_BATCH_SIZE = 2**15
_COMPARE_BATCH_SIZE = 2**12


def _doubling_shifts(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that merge windows pairwise from ``width`` up to ``target_width``."""
    while width < target_width:
        yield min(width, target_width - width)
        width *= 2


def _window_hashes(data: bytes, width: int, seed: int = 0) -> np.ndarray:
    """Hash the ``width`` bytes (at least 8) starting at each position, zero-padding the end."""
    padded = data + bytes(width)
    hashes = np.ndarray(len(padded) - 8, "<u8", padded, strides=1) ^ np.uint64(seed)
    for shift in _doubling_shifts(8, width):
        hashes = arrays.mix_hashes(hashes[:-shift]) + hashes[shift:]
    return hashes


def _find_anchors(data: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and the positions where the anchor occurrence changes.

    Windows between two such positions are distinct, as each has the anchor at a different offset.
    """
    anchors = np.empty(len(data), np.uint64)
    anchor_at_start = np.empty(len(data), bool)
    for start in range(0, len(data), _HASH_BATCH_SIZE):
        count = min(_HASH_BATCH_SIZE, len(data) - start)
        chunk = data[start : start + count + width].ljust(count + width)
        min_hashes = hashes = _window_hashes(chunk, width // 2)
        for shift in _doubling_shifts(1, width - width // 2 + 1):
            min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
        anchors[start : start + count] = min_hashes[:count]
        anchor_at_start[start : start + count] = min_hashes[:count] == hashes[:count]
    return anchors.view(np.int64), np.flatnonzero(
        row_change_mask(anchors) | np.roll(anchor_at_start, 1)
    )


def _window_start_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the start positions where a full window fits within its document."""
    return range_coverage_mask(
        offsets[-1], offsets[:-1], np.maximum(offsets[1:] - width + 1, offsets[:-1])
    )


def _split_ranges(
    starts: np.ndarray, stops: np.ndarray, max_length: int
) -> tuple[np.ndarray, ...]:
    """Split ranges into chunks of up to ``max_length``; return source indices, starts and stops."""
    chunk_counts = -((starts - stops) // max_length)
    source_idx = np.repeat(np.arange(len(starts)), chunk_counts)
    chunk_starts = starts[source_idx] + max_length * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    return (
        source_idx,
        chunk_starts,
        np.minimum(chunk_starts + max_length, stops[source_idx]),
    )


def _find_candidate_ranges(docs: DataFrame, width: int) -> DataFrame:
    """Return, per ``key``, the sorted ranges of windows whose anchor occurs more than once."""

    def extract_anchor_ranges(texts: pa.Array, keys: pa.Array) -> Columns:
        data, offsets = flatten_bytes(texts)
        anchors, boundaries = _find_anchors(data, width)
        starts, stops = runs(
            _window_start_mask(offsets, width), np.concatenate([offsets, boundaries])
        )
        doc_idx = np.searchsorted(offsets, starts, "right") - 1
        return (
            anchors[starts],
            keys.to_numpy()[doc_idx],
            starts - offsets[doc_idx],
            stops - starts,
        )

    schema = "anchor long, key long, start int, windows int"
    anchor_ranges = materialize(
        map_texts(docs.select("value", "key"), extract_anchor_ranges, schema)
    )
    partition_key = shiftright(xxhash64("key"), 1) + floor(col("start") / _HOME_BYTES)
    anchor_partitions = (
        anchor_ranges.groupBy("anchor")
        .agg(F.count("*").alias("occurrences"), F.min(partition_key).alias("home"))
        .where("occurrences > 1")
        .drop("occurrences")
    )
    window_range = struct(
        "start", (col("start") + col("windows")).alias("stop"), "home"
    )
    return (
        lookup_join(anchor_ranges, anchor_partitions, ["anchor"])
        .groupBy("key")
        .agg(sort_array(collect_list(window_range)).alias("shared"))
    )


def _deduplicate_passages(
    docs: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Return the distinct ``(home, passage)`` pairs with their number of ``copies``.

    ``key`` and ``start`` locate the passage, and are only meaningful when ``copies`` is 1.
    """

    def extract_passages(texts: pa.Array, keys: pa.Array, ranges: pa.Array) -> Columns:
        data, offsets = flatten_bytes(texts)
        starts, stops, partition_keys = (
            RaggedArray.of(ranges, f).values for f in ("start", "stop", "home")
        )
        doc_idx = arrays.parent_indices(RaggedArray.of(ranges, "start").offsets)
        is_first = row_change_mask(doc_idx, partition_keys) | (
            starts != np.roll(stops, 1)
        )
        passage_ranges = _split_ranges(
            starts[is_first], stops[np.roll(is_first, -1)], _PASSAGE_WINDOWS
        )
        source_idx, starts, stops = passage_ranges
        doc_idx = doc_idx[is_first][source_idx]
        lengths = stops - starts + width - 1
        content = np.frombuffer(data, np.uint8)[
            concat_ranges(offsets[doc_idx] + starts, lengths)
        ]
        passages = arrays.binary_column(content, arrays.lengths_to_offsets(lengths))
        return (
            partition_keys[is_first][source_idx],
            passages,
            keys.to_numpy()[doc_idx],
            starts,
        )

    texts = shuffle_hash_join(docs, candidates, how="inner").select(
        "value", "key", "shared"
    )
    return (
        map_texts(
            texts, extract_passages, "home long, passage binary, key long, start int"
        )
        .groupBy("home", "passage")
        .agg(
            F.count("*").alias("copies"),
            F.min("key").alias("key"),
            F.min("start").alias("start"),
        )
    )


def _same_window_as_previous(
    data: np.ndarray, suffixes: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the sorted suffixes that start with the same window as their predecessor."""
    windows = sliding_window_view(data, width)
    matches_prev = np.zeros(len(suffixes), bool)
    for start in range(1, len(suffixes), _COMPARE_BATCH_SIZE):
        batch = windows[suffixes[start - 1 : start + _COMPARE_BATCH_SIZE]]
        matches_prev[start : start + _COMPARE_BATCH_SIZE] = (
            batch[1:] == batch[:-1]
        ).all(axis=1)
    return matches_prev


def _classify_shard_windows(
    batch: pa.RecordBatch, shard_offsets: np.ndarray, width: int
) -> Iterator[Columns]:
    """Yield unique window ranges for unsalted shards, and each distinct window of salted ones."""
    data, offsets = flatten_bytes(batch["passage"])
    key, start, copies, salts = (
        batch[n].to_numpy() for n in ("key", "start", "copies", "salts")
    )
    content = np.frombuffer(data, np.uint8)
    lengths = np.diff(offsets)
    suffixes = suffix_arrays(content, offsets[shard_offsets])
    suffixes = suffixes[_window_start_mask(offsets, width)[suffixes]]
    matches_prev = _same_window_as_previous(content, suffixes, width)
    is_unique = np.zeros(len(data), bool)
    is_salted = np.repeat(salts > 1, lengths)
    is_unique[suffixes] = ~(matches_prev | np.roll(matches_prev, -1))
    is_unique &= np.repeat(copies == 1, lengths)

    def to_doc_positions(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        passage_idx = np.searchsorted(offsets, positions, "right") - 1
        return key[passage_idx], start[passage_idx] + positions - offsets[passage_idx]

    starts, stops = runs(is_unique & ~is_salted, offsets)
    doc_keys, doc_positions = to_doc_positions(starts)
    yield doc_keys, doc_positions, stops - starts, pa.nulls(len(doc_keys)), pa.nulls(
        len(doc_keys)
    )
    distinct_starts = np.sort(suffixes[~matches_prev & is_salted[suffixes]])
    if len(distinct_starts):
        fingerprints = [
            _window_hashes(data, width, seed)[distinct_starts].view(np.int64)
            for seed in (1, 2)
        ]
        yield *to_doc_positions(distinct_starts), is_unique[distinct_starts].astype(
            np.int32
        ), *fingerprints


def _find_unique_windows(
    passages: DataFrame, width: int, shard_bytes: int
) -> DataFrame:
    """Return, per ``key``, the ranges of windows in ``passages`` that occur exactly once."""

    def classify_shards(
        batch: pa.RecordBatch, shard_offsets: np.ndarray
    ) -> Iterator[Columns]:
        shard_sizes = arrays.segment_sums(
            pc.binary_length(batch["passage"]).to_numpy(), shard_offsets
        )
        for chunk in arrays.chunk_slices(shard_sizes, _SORT_BATCH_SIZE):
            offsets = shard_offsets[chunk.start : chunk.stop + 1]
            yield from _classify_shard_windows(
                batch[offsets[0] : offsets[-1]], offsets - offsets[0], width
            )

    num_salts = ceil(F.sum(length("passage")) / shard_bytes).alias("salts")
    partition_stats = passages.groupBy("home").agg(
        num_salts, F.min("copies").alias("fewest")
    )
    sharded = lookup_join(
        passages, partition_stats.where("fewest = 1").drop("fewest"), ["home"]
    )
    sharded = sharded.withColumn("salt", pmod(xxhash64("passage"), "salts"))
    schema = "key long, start int, windows int, high long, low long"
    classified = materialize(
        map_groups(sharded, ["home", "salt"], [], classify_shards, schema)
    )
    range_columns = ("key", "start", "windows")
    unique_across_shards = (
        classified.where(col("high").isNotNull())
        .groupBy("high", "low")
        .agg(
            F.count("*").alias("shards"),
            *(F.min(name).alias(name) for name in range_columns),
        )
        .where("shards = 1 AND windows = 1")
    )
    window_range = struct("start", (col("start") + col("windows")).alias("stop"))
    return (
        classified.where(col("high").isNull())
        .select(*range_columns)
        .union(unique_across_shards.select(*range_columns))
        .groupBy("key")
        .agg(collect_list(window_range).alias("unique"))
    )


def _classify_windows(docs: DataFrame, width: int, shard_bytes: int) -> DataFrame:
    """Return window ranges per ``key``. Duplicates are in ``shared`` but not in ``unique``."""
    candidates = materialize_with_cleanup(lambda: _find_candidate_ranges(docs, width))
    passages = materialize(_deduplicate_passages(docs, candidates, width))
    return candidates.join(
        _find_unique_windows(passages, width, shard_bytes), "key", "left"
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove duplicate substrings of at least ``min_bytes`` from every document.

    Returns each row's id, ``n_bytes``, the removed ``spans``, ``kept_bytes`` and ``kept_text``.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also occurs at
    another position, in any document. All occurrences are removed, including overlapping ones, and
    matches never cross document boundaries. ``spans`` are the maximal removed ranges, as
    ``[start, stop)``. In ``kept_text``, partially removed characters become U+FFFD.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Each row is a
    separate document even if its id is null or duplicated, so duplicate rows all lose their text.
    Other columns are ignored, and empty input returns no rows.
    """
    if min_bytes < 16:
        raise ValueError("min_bytes must be at least 16")

    def remove_spans(
        texts: pa.Array, ids: pa.Array, candidates: pa.Array, unique: pa.Array
    ) -> Columns:
        data, offsets = flatten_bytes(texts)
        is_duplicate = arrays.span_mask(candidates, offsets) & ~arrays.span_mask(
            unique, offsets
        )
        starts, stops = runs(is_duplicate, offsets)
        removal_mask = range_coverage_mask(len(data), starts, stops + min_bytes - 1)
        return ids, np.diff(offsets), *arrays.cut_out(data, offsets, removal_mask)

    keyed_docs = assign_row_keys(docs, id_column, text_column).rows
    classified = materialize_with_cleanup(
        lambda: _classify_windows(keyed_docs, min_bytes, shard_bytes)
    )
    deduplicated = map_texts(
        shuffle_hash_join(keyed_docs, classified).select(
            "value", "id", "shared", "unique"
        ),
        remove_spans,
        f"id {dict(keyed_docs.dtypes)['id']}, n_bytes long, "
        "spans array<struct<start: long, stop: long>>, kept_bytes binary",
    )
    kept_text = make_valid_utf8(col("kept_bytes").cast("string"))
    return deduplicated.withColumn("kept_text", kept_text).withColumnRenamed(
        "id", id_column
    )
